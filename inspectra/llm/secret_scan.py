"""Find passwords, access keys and other secrets in texts by regular expressions and a trigram index.

From each rule's regular expression follows a Boolean query over trigrams: those
of its fixed parts must all occur, and of alternatives one must. Postings list
the documents that hold each such trigram; intersecting them leaves the few
documents in which a rule can match, and only there it runs. A rule without
mandatory trigrams runs over every text. All steps are DataFrame expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.llm.shared import BROADCAST_IDS, small, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret; ``value_length`` is the least length of the pattern's second group, where it has one."""

    kind: str
    pattern: str
    value_length: int = 0


#: The first three are counted and digested on their own; the others only add spans.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("repository_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

#: A Boolean query in disjunctive form: one of these sets of trigrams must occur as a whole.
Query = frozenset[frozenset[str]]


def trigram_query(pattern: str) -> Query:
    """What must occur, in lower case, in every text that ``pattern`` matches; one empty set if nothing must."""
    def literals(parts) -> list[list[str]]:
        """Ways to read the pattern, each as its runs of fixed characters."""
        ways: list[list[str]] = [[""]]
        for op, value in parts:
            name = str(op)
            if name == "LITERAL":
                ways = [[*runs[:-1], runs[-1] + chr(value).lower()] for runs in ways]
            elif name == "SUBPATTERN" or name == "BRANCH":
                inner = ([w for part in value[1] for w in literals(part)] if name == "BRANCH" else literals(value[-1]))
                ways = [[*runs[:-1], runs[-1] + way[0], *way[1:]] for runs in ways for way in inner]
            elif name == "MAX_REPEAT" and value[:2] == (0, 1) and len(value[2]) == 1 and str(value[2][0][0]) == "LITERAL":
                ways = [w for runs in ways for w in (runs, [*runs[:-1], runs[-1] + chr(value[2][0][1]).lower()])]
            else:
                ways = [[*runs, ""] for runs in ways]
        return ways

    sets = {frozenset(run[i:i + 3] for run in way for i in range(len(run) - 2))
            for way in literals(re._parser.parse(pattern))}
    return frozenset(s for s in sets if not any(other < s for other in sets))


def candidate_rules(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id`` and ``rules``, the kinds that its trigrams allow; only kinds with mandatory trigrams."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    queries = {kind: query for kind, query in queries.items() if frozenset() not in query}
    needed = sorted({t for query in queries.values() for s in query for t in s})
    present = F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in needed])
    postings = (documents.select("doc_id", F.lower("text").alias("lowered"))
                .select("doc_id", F.explode(F.array_compact(present)).alias("trigram")))
    found = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("found"))

    def holds(query: Query) -> Column:
        return reduce(Column.__or__, [F.size(F.array_intersect("found", F.array(*map(F.lit, sorted(s))))) == len(s)
                                      for s in sorted(query, key=sorted)])

    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(kind)) for kind, q in queries.items()]))
    return found.select("doc_id", kinds.alias("rules")).where(F.size("rules") > 0)


def _spans(rule: Rule, order: int) -> Column:
    """Matches of a rule in ``text`` as (start, order, end), counted in code points."""
    found = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    gaps = F.split("text", rule.pattern, -1)
    # zip_with ends with the gap after the last match, which has no match of its own
    steps = F.zip_with(found, gaps, lambda match, gap: F.struct(
        F.coalesce(F.length(match), F.lit(0)).alias("long"), F.length(gap).alias("gap"),
        (F.length(F.regexp_extract(match, rule.pattern, 2)) >= rule.value_length if rule.value_length
         else match.isNotNull()).alias("good")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int>>").alias("spans"))
    return F.aggregate(steps, start, lambda done, s: F.struct(
        (done["at"] + s["gap"] + s["long"]).alias("at"),
        F.when(s["good"], F.concat(done["spans"], F.array(F.struct(
            (done["at"] + s["gap"]).alias("start"), F.lit(order).alias("kind"),
            (done["at"] + s["gap"] + s["long"]).alias("end"))))).otherwise(done["spans"]).alias("spans")))["spans"]


def _listed(spans: Column, kinds: list[str]) -> Column:
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(documents: DataFrame, more_rules: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """One row per row of ``documents`` (``doc_id``, ``text``) with its secrets as ``kind:start:end``.

    ``n_assign``, ``n_access`` and ``n_hex`` count the base kinds, ``base_sha256``
    digests their list and ``spans`` lists all kinds by start. Starts and ends are
    code points, ends exclusive. A NULL text counts as empty and has none.
    Repeated rows and rows without ``doc_id`` are scanned like any other.
    """
    rules = (*BASE_RULES, *more_rules)
    kinds = [rule.kind for rule in rules]
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    allowed = stored(candidate_rules(texts, rules), "secret-candidates").withColumnRenamed("doc_id", "_of")
    joined = texts.join(small(allowed, BROADCAST_IDS), F.col("doc_id").eqNullSafe(F.col("_of")), "left")
    empty = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    columns = []
    for order, rule in enumerate(rules):
        indexed = frozenset() not in trigram_query(rule.pattern)
        may = F.array_contains("rules", rule.kind) if indexed else F.col("text").rlike(rule.pattern)
        columns.append(F.when(may, _spans(rule, order)).otherwise(empty).alias(rule.kind))
    found = joined.select("doc_id", *columns)
    base = F.concat(*[rule.kind for rule in BASE_RULES])
    return found.select(
        "doc_id", *[F.size(rule.kind).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(_listed(base, kinds), 256).alias("base_sha256"), _listed(F.concat(*kinds), kinds).alias("spans"))
