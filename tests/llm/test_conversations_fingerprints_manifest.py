"""Conversation repair, document fingerprints and the dataset manifest against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from inspectra.llm import conversation_repair, fingerprints, merkle

TURNS = "conv_id long, turn long, role string, text string, edit string"
FULL = {"u": "user", "a": "assistant"}
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def _conversations():
    """Made-up turns: shuffled roles, missing values, copies, one long conversation and one without numbers."""
    rng = random.Random(5)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 12) if conv else 300):
            text = rng.choice(["Yes.", "No", "  ", "", None, "What?\n", f"Turn {turn}.", f"Cut off {turn}", f"Line {turn}\nand more!"])
            number = None if conv == 3 or rng.random() < 0.03 else turn * rng.choice([1, 1, 1, 2]) + (5000 if turn > 150 else 0)
            rows += [(conv, number, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                      text, "x")] * rng.choice([1, 1, 1, 1, 3])
    return rows


def _faulted(rows):
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, hashlib.md5(f"{r[1]}\n{r[2]}".encode()).digest()))
    seen, out = set(), []
    for turn, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((turn, role, text, fault))
    return out


def _insert(states):
    for _ in range(3):
        for state, (cost, edits, turns) in list(states.items()):
            after = FOLLOWS[state]
            found = (cost + 3, edits + "I", (*turns, FULL[after] + ":"))
            if after not in states or found[:2] < states[after][:2]:
                states[after] = found
    return states


def _cheapest(rows):
    """Try every edit of every turn, keeping the best way to reach each state."""
    states = {"": (0, "", ())}
    for _, role, text, fault in rows:
        found = {}
        for state, (cost, edits, turns) in _insert(states).items():
            moves = [(state, cost + 4, "D", turns)]
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                after = FOLLOWS[state]
                if role[:1] == after or (role[:1] == "s" and state == ""):
                    moves.append((role[:1], cost, "K", (*turns, f"{role}:{text}")))
                moves.append((after, cost + 3, "R", (*turns, f"{FULL[after]}:{text}")))
            for after, spent, edit, written in moves:
                if after not in found or (spent, edits + edit) < found[after][:2]:
                    found[after] = (spent, edits + edit, written)
        states = found
    return min(v for k, v in _insert(states).items() if k in ("", "a"))


def test_repairs_equal_brute_force(spark):
    rows = _conversations()
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    got = {r["conv_id"]: r for r in conversation_repair.repair_report(turns).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        own = _faulted([row[1:4] for row in rows if row[0] == conv])
        cost, edits, written = _cheapest(own)
        assert (r.cost, r.audit) == (cost, edits)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(written).encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [
            sum(row[3] == fault for row in own) for fault in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        known = [row[0] for row in own if row[0] is not None]
        assert r.gaps == (max(known) - min(known) + 1 - len(set(known)) if known else 0)


def test_long_conversations_may_be_split_between_tasks(spark):
    turns = spark.createDataFrame(_conversations(), TURNS)
    plans = conversation_repair.repair_plans(turns)
    assert plans.where("conv_id = 0").select(F.size("edits")).first()[0] > 1
    order = ["conv_id", "stretch", "step"]
    split, whole = (conversation_repair.repaired_turns(turns, plans, w).orderBy(*order).collect() for w in (False, True))
    assert split == whole and {r.edit for r in whole} == set("DIKR")


def test_no_turns_no_repairs(spark):
    assert conversation_repair.repair_report(spark.createDataFrame([], TURNS)).count() == 0


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_follows_the_shared_shingles(spark):
    rng = random.Random(3)
    rows = [(0, None, "", "s"), (1, " \n", None, "s"), (2, "A  b", "a b", "s"), (3, "a b", "a c", "s"), (4, "é" * 90_000, "x", "s")]
    for i in range(5, 80):
        text = rng.choices("abcdefghijklmnopqrst", k=rng.choice([6, 40, 400, 9000 if i == 50 else 90]))
        other = [w if rng.random() > 0.001 * i else "new" for w in text]
        rows.append((i, " ".join(text), "\t".join(other), "s"))
    pairs = spark.createDataFrame(rows, "doc_id long, text string, other string, text_block string").repartition(3)
    got = {r.doc_id: r for r in fingerprints.compared(pairs, "text", ["other"]).collect()}
    errors = []
    for i, text, other, _ in rows:
        a, b = _shingles(text), _shingles(other)
        exact = len(a & b) / len(a | b) if a or b else 1.0
        errors.append(abs(got[i].other_likeness - exact))
        assert got[i].other_similarity == (pytest.approx(exact) if exact >= 0.75 else None)
        assert (got[i].text_fingerprint == got[i].other_fingerprint) >= (a == b) and got[i].text_block == "s"
    assert max(errors) < 0.2 and sum(errors) / len(errors) < 0.04
    assert fingerprints.compared(pairs.limit(0), "text", ["other"]).count() == 0


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(places):
            begin = i // 8 * 8
            proofs[k].append(("".join(nodes[begin:i]), "".join(nodes[i + 1:begin + 8])))
            places[k] = i // 8
        nodes = [_hash("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string, root string"


def test_manifest_equals_a_plain_tree(spark):
    langs = [None, "", "a", "é", *(["en"] * 6)]
    rows = [(3 * i, None if i % 7 else "s", langs[i % 10] if i > 20 else "en", i, None if i == 30 else f"Tëxt {i}", "x")
            for i in range(700)] + [(9999, "s", "lone", 4, "text", "x")]
    leaves = {r: _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:5])) for r in rows}
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append(r)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: _tree([leaves[r] for r in groups[lang]]) for lang in order}
    root, tops = _tree([trees[lang][0] for lang in order])
    original = spark.createDataFrame(rows, DOCUMENTS).repartition(6)
    found = original.where("doc_id != 6").withColumn("text", F.when(F.col("doc_id") == 9, "changed").otherwise(F.col("text")))
    got = {r.doc_id: r for r in merkle.check(original, found).collect()}
    for lang, top in zip(order, tops):
        for r, proof in zip(groups[lang], trees[lang][1]):
            row = got.pop(r[0])
            assert (row.leaf, row.subroot, row.root) == (leaves[r], trees[lang][0], root)
            assert [tuple(p) for p in row.proof] == proof + top
            assert row.verified == (r[0] not in (6, 9)) and (row.folded_root is None) == (r[0] == 6)
    assert not got


def test_manifest_of_few_or_repeated_rows(spark):
    one = spark.createDataFrame([(1, "s", None, 1, "a", "x")], DOCUMENTS)
    row = merkle.manifest(one).first()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert merkle.manifest(one.limit(0)).count() == 0
    repeated = merkle.check(one.union(one), one.union(one)).collect()
    assert len(repeated) == 2 and all(r.verified and len(r.proof) == 1 for r in repeated)
