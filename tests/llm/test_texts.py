"""Operators on documents against brute force, on small made-up texts with odd rows among them."""

from __future__ import annotations

import math
import random
import re
import zlib
from importlib import resources

import numpy as np
import pyarrow as pa
import pytest

from inspectra.llm import decontamination, jaccard_join, license_scan, mixing, quality, secret_scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, score string, block long"


def _words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(n)]


def _changed(words, places):
    return [w + "x" if i in places else w for i, w in enumerate(words)]


@pytest.fixture(scope="module")
def texts():
    """Near copies that link in chains, exact copies, short, blank and very long texts."""
    out = []
    for k in range(12):
        base = _words(random.Random(k).choice((6, 30, 120, 700)), k)
        out += [base, base]
        for step in range(5):
            base = _changed(base, {(7 * step + 3) % len(base), (31 * step + 90) % len(base)})
            out.append(base)
    joined = [" ".join(w) for w in out]
    return [*joined, None, "", " \t\n ", "One", "one", "a b c d", "A  b\nc d", "x" * 50_000, " ".join(_words(30_000, 99))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "hot" if i % 3 else None, "s", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "lost id", "hot", None, None)], SCHEMA).repartition(3)


def _sets(texts):
    for text in texts:
        words = tuple(WORD.findall((text or "").lower()))
        yield {words[i:i + 5] for i in range(len(words) - 4)} or ({words} if words else set())


def test_near_copies_equal_brute_force(documents, texts):
    sets = list(_sets(texts))
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(documents).collect()}
    assert got.pop(None) == (1, None)
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_no_documents_no_groups(spark):
    assert jaccard_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_without_an_id_of_their_own_are_kept_unless_they_are_copies(spark):
    a, b, c, d, e = (" ".join(_words(40, 700 + k)) for k in range(5))
    rows = [(1, a), (2, a), (None, a + " more"), (None, b), (None, b), (7, c), (7, d), (7, d), (8, d), (None, e), (9, None)]
    kept = jaccard_join.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 6 and {tuple(r) for r in kept} == {(1, a), (None, b), (7, c), (8, d), (None, e), (9, None)}


def test_benchmark_passages_are_found_and_clean_texts_left_alone(spark):
    items = {k: _words(20 + 9 * k, 500 + k) for k in range(6)}
    noise = [_words(200, 900 + k) for k in range(12)]
    docs = [(k, " ".join(noise[k][:50 + k] + items[k] + noise[k][50 + k:])) for k in items]
    docs += [(10 + k, " ".join(noise[6 + k][:9] + _changed(items[k], {1}) + noise[6 + k][9:]).upper()) for k in (3, 4)]
    docs += [(20 + k, " ".join(noise[k])) for k in items] + [(30, None), (31, ""), (32, " ".join(items[5][:15])), (None, "a b")]
    benchmark = spark.createDataFrame([*((k, " ".join(w)) for k, w in items.items()), (90, "too short"), (91, None)],
                                      "item_id long, text string")
    found = decontamination.benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {*((k, k) for k in items), (13, 3), (14, 4)}
    assert {r.doc_id: (r.first_word, r.n_words) for r in found}[2] == (53, len(items[2]))


def test_short_items_and_cut_off_copies_are_found(spark):
    short, long, noise = _words(5, 801), _words(30, 802), _words(40, 803)
    docs = [(k, " ".join(noise[:k] + short + noise[k:])) for k in range(4)]
    docs += [(10, " ".join(long[:-1])), (11, " ".join(noise + long[:-2])), (12, " ".join(long[:15])), (13, " ".join(noise))]
    benchmark = spark.createDataFrame([(1, " ".join(short)), (2, " ".join(long))], "item_id long, text string")
    found = decontamination.benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in found} == {
        *((k, 1, k + 1, 5) for k in range(4)), (10, 2, 1, 29), (11, 2, 41, 28)}


def test_poisson_repetitions_reach_the_target_shares(spark):
    docs = spark.range(30_000).selectExpr("id doc_id", "'abc' text", "if(id % 10 = 0, null, 'hot') source", "1 copy")
    weights = spark.createDataFrame([("hot", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.mixed_sources(docs, weights)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 15_000) < 700 for n in counts.values())
    times = mixed.where("source is null").groupBy("doc_id").count().collect()
    assert abs(1 - len(times) / 3000 - math.exp(-5)) < 0.01
    assert mixed.exceptAll(mixing.mixed_sources(docs.repartition(7), weights)).count() == 0
    assert mixing.mixed_sources(docs.limit(0)).count() == 0


def test_quality_is_learnt_and_held_out_rows_are_right(spark):
    texts = [" ".join(_words(60, k)) if k % 3 else " ".join(w.upper() + "!!" for w in _words(60, k)) for k in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(400)] + [(3, None), (None, 1)],
                                   "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.quality_scores(docs, labels).collect()}
    held_out = [k for k in range(400) if zlib.crc32(str(k).encode()) % 5 == 0]
    assert all(got[k].held_out == (k in held_out) for k in range(400))
    assert sum(got[k].predicted == (k % 3 > 0) for k in held_out) >= 0.95 * len(held_out)
    assert len(got) == 402 and all(0 <= r.score <= 1 for r in got.values())
    assert {r.score for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_secrets_equal_a_plain_search(spark):
    # made-up credentials
    texts = ["é password = 'abcdefghijkl' x", "token: secret: abcdefghijklmno", "API-KEY=short apikey=0123456789abcdef01", None,
             "", "AKIAABCDEFGHIJKLMN AKIAshort " + "ab12" * 5, "-----BEGIN RSA PRIVATE KEY-----", "PASSWD:aaaaaaaaaaaa" * 2]
    rules = (("assign", r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]{0,})""", 12),
             ("access", "(AKIA[A-Z0-9]+)", 18), ("hex", "([0-9a-f]+)", 16))
    got = secret_scan.secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in got:
        text = texts[row.doc_id] or ""
        spans = sorted((m.start(), k, m.end()) for k, (_, p, least) in enumerate(rules)
                       for m in re.finditer(p, text) if len(m[1]) >= least)
        mine = [s for s in row.spans.split(",") if s and s.split(":")[0] in ("assign", "access", "hex")]
        assert mine == [f"{rules[k][0]}:{a}:{b}" for a, k, b in spans]
    assert {r.doc_id for r in got if "private_key" in r.spans} == {6}


def test_licences_come_from_the_file_or_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
             ("a/x.py", "code"), ("a/b/c/d.py", None), ("a/b/e.py", "x\nReleased under the MIT License."), ("z.py", ""),
             (None, "text")]
    got = {r.path: (r.license, r.found_in) for r in
           license_scan.licenses_of_files(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got["a/x.py"] == ("MIT", "a/LICENSE") and got["a/b/c/d.py"] == ("Apache-2.0", "a/b/COPYING")
    assert got["a/b/e.py"] == ("MIT", "a/b/e.py") and got["z.py"] == got[None] == (None, None)


def _licences(spark, files):
    rows = spark.createDataFrame(files, "path string, text string").repartition(3)
    return {r.path: r.license for r in license_scan.licenses_of_files(rows).collect()}


def test_licence_texts_headers_and_versions_are_told_apart(spark):
    full = {f.name.removesuffix(".txt"): f.read_text() for f in
            resources.files("inspectra.llm").joinpath("license_texts").iterdir()}
    apache = full["Apache-2.0"][full["Apache-2.0"].index("Licensed under the Apache License"):]
    gnu = full["GPL-2.0"][full["GPL-2.0"].index("This program is free software"):].split("\n\n")[0]
    files = {f"{name}/LICENSE": (name, f"Copyright (c) 2019 Some Owner\n\n{text}") for name, text in full.items()}
    files |= {f"{name}/src/a.c": (name, "int a;") for name in full}
    files |= {
        "h/apache.py": ("Apache-2.0", "".join(f"# {line}\n" for line in apache.splitlines()) + "import os\n"),
        "h/gnu.c": ("GPL-2.0", "/* A tool.\n *\n" + "".join(f" * {line}\n" for line in gnu.splitlines()) + " */\nint main;"),
        "h/bsd2.c": ("BSD-2-Clause", f"/*\n{full['BSD-2-Clause']}*/\nint b;"),
        "h/bsd3.c": ("BSD-3-Clause", f"/*\n{full['BSD-3-Clause']}*/\nint b;"),
        "l/title": ("MIT", "MIT License"), "l/spdx": ("MIT", "// SPDX-License-Identifier: MIT\nint c;"),
        "l/later": ("GPL-2.0", "# SPDX-License-Identifier: GPL-2.0-or-later"),
        "l/other": (None, "# SPDX-License-Identifier: Zlib"),
        "l/grant": ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
        "l/bsd": ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are"),
        "l/gnu2": ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        "l/gnu3": ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
        "l/cc": ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        "l/nc": ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), "l/none": (None, "the general public may use this software")}
    assert _licences(spark, [(path, text) for path, (_, text) in files.items()]) == {p: n for p, (n, _) in files.items()}


def test_common_words_around_a_notice_do_not_hide_it_in_large_trees(spark):
    notice = "You may use this file for your own work under the Apache License, Version 2.0."
    prose = "you may use this file for your own work under the sun"
    assert _licences(spark, [(f"{k}.txt", prose) for k in range(3000)] + [("a.txt", notice)])["a.txt"] == "Apache-2.0"
