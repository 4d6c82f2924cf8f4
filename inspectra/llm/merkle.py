"""A Merkle manifest of a dataset: one hash that vouches for every row, and a short proof for each of them.

Every row is hashed to a leaf. The leaves of a group (such as a language), in order of their id, are hashed in
runs of eight, level by level, until one node is left; the groups' last nodes are hashed likewise to one root.
Whoever keeps the root can later tell from a row and its proof alone whether the row is still as it was.

Proofs are found by pointer jumping: each node first holds its siblings and points to its parent. A self-join
then gives every node what its ancestor holds and points to, so the distance doubles until all reach the top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspectra.llm.shared import small, stored

#: How many nodes are hashed together.
RUN = 8
#: Rows that may be broadcast where nodes meet their ancestors or group; each takes a few kilobytes at most.
BROADCAST_ROWS = 10_000
PROOF = "array<struct<left:string,right:string>>"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(columns: tuple[str, ...] = COLUMNS) -> Column:
    """The hash of a row; every value is written with its length, so no two rows give the same bytes."""
    parts = []
    for name in columns:
        value = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their place ``pos`` (from 0) in their group and the group's size ``n``.

    Rows are sorted in ranges over all tasks, so that a group may be of any size.
    """
    ranged = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                    .withColumn("at", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("at", 33)
    stretches = ranged.groupBy(group, part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(
        group, "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy(group)).alias("n"))
    return (ranged.withColumn("part", part).join(small(stretches, BROADCAST_ROWS), [group, "part"])
            .withColumn("pos", F.col("at") + F.col("shift")).drop("at", "shift", "part"))


def _beside(run: Column, place: Column) -> Column:
    """What stands left and right of one node in its run."""
    return F.struct(F.array_join(F.slice(run, 1, place), "").alias("left"),
                    F.array_join(F.slice(run, place + 2, RUN), "").alias("right"))


def _branches(runs: list[DataFrame]) -> DataFrame:
    """The nodes above the leaves, each with its ``path`` of siblings up to the ``top`` of its tree."""
    nodes = None
    for level, table in enumerate(runs, 1):
        last = table.where("n = 1").select("tree", F.lit(level).alias("level"), "pos", F.array().cast(PROOF).alias("path"),
                                           F.lit(level).alias("up"), F.col("digest").alias("top"))
        nodes = last if nodes is None else nodes.unionByName(last)
        if level > 1:
            below = table.select("tree", F.lit(level - 1).alias("level"), "pos", "run", "digest",
                                 F.posexplode("run").alias("place", "node"))
            nodes = nodes.unionByName(below.select(
                "tree", "level", (F.col("pos") * RUN + F.col("place")).alias("pos"),
                F.array(_beside(F.col("run"), F.col("place"))).alias("path"), F.lit(level).alias("up"),
                F.col("digest").alias("top")))
    reach = 1
    while reach < len(runs):
        nodes = stored(nodes, "hash-paths")
        ancestors = nodes.where(F.col("level") > reach).select(
            "tree", F.col("level").alias("up"), F.col("pos").alias("up_pos"), F.col("path").alias("more"),
            F.col("up").alias("next"), F.col("top").alias("next_top"))
        up_pos = F.expr(f"shiftright(pos, {RUN.bit_length() - 1} * (up - level))")
        nodes = (nodes.withColumn("up_pos", up_pos).join(small(ancestors, BROADCAST_ROWS), ["tree", "up", "up_pos"], "left")
                 .select("tree", "level", "pos", F.concat("path", F.coalesce("more", F.array().cast(PROOF))).alias("path"),
                         F.coalesce("next", "up").alias("up"), F.coalesce("next_top", "top").alias("top")))
        reach *= 2
    return nodes.where("level = 1").select("tree", "pos", "path", "top")


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Add to each leaf (``tree, pos, n, digest``) its ``proof`` and the ``top`` of its tree.

    The proof lists, from the leaf upwards, the hashes left and right of the node in its run.
    """
    runs, level, width = [], leaves.select("tree", "pos", "n", "digest"), leaves.agg(F.max("n")).first()[0] or 0
    while width > 1:
        run = F.array_sort(F.collect_list(F.struct("pos", "digest")))["digest"]
        level = stored(level.where("n > 1").groupBy("tree", F.floor(F.col("pos") / RUN).alias("pos"))
                       .agg(F.ceil(F.max("n") / RUN).alias("n"), run.alias("run"))
                       .withColumn("digest", F.sha2(F.array_join("run", ""), 256)), "hash-runs")
        runs.append(level)
        width = -(-width // RUN)
    if not runs:
        return leaves.withColumns({"proof": F.array().cast(PROOF), "top": F.col("digest")})
    parents = runs[0].select("tree", "pos", "run").join(_branches(runs), ["tree", "pos"])
    parents = parents.select("tree", F.col("pos").alias("parent"), "run", "path", F.col("top").alias("top"))
    beside = _beside(F.col("run"), (F.col("pos") % RUN).cast("int"))
    return (leaves.withColumn("parent", F.floor(F.col("pos") / RUN)).join(parents, ["tree", "parent"], "left")
            .withColumn("proof", F.when(F.col("run").isNull(), F.array().cast(PROOF))
                        .otherwise(F.concat(F.array(beside), "path")))
            .withColumn("top", F.coalesce("top", "digest")).drop("parent", "run", "path"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def manifest(rows: DataFrame, group: str = "lang", order: str = "doc_id",
             columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """One row per row of ``rows``: its id, ``leaf``, ``subroot`` (of its group), ``root`` and ``proof``.

    A NULL value has a mark of its own; NULL groups come first and form one group. Rows that share an id are
    ordered by their hash, so exact repeats are told apart only by their place. Other columns than ``columns``
    are neither hashed nor returned. An empty table has an empty manifest.
    """
    return _proved(rows.select(F.col(order), _tree(group), leaf_hash(columns).alias("digest")), order).drop("now")


def check(original: DataFrame, found: DataFrame, group: str = "lang", order: str = "doc_id",
          columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """The manifest of ``original``, and whether the rows of ``found`` still lead to its root.

    ``folded_root`` is what a row of ``found`` and the original proof lead to, NULL if the row is gone; ``verified``
    tells whether that is the root. If ``found`` repeats an id, its row with the smallest hash counts.
    """
    now = found.groupBy(F.col(order).alias("found_id")).agg(F.min(leaf_hash(columns)).alias("now"))
    rows = original.select(F.col(order), _tree(group), leaf_hash(columns).alias("digest"))
    leaves = rows.join(now, rows[order].eqNullSafe(now["found_id"]), "left").drop("found_id")
    proved = _proved(leaves, order).withColumn("folded_root", folded(F.col("now"), F.col("proof")))
    return proved.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("now")


def _tree(group: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("tree")


def _proved(leaves: DataFrame, order: str) -> DataFrame:
    inner = with_proofs(numbered(leaves, "tree", [order, "digest"]))
    tops = stored(inner.where("pos = 0").select(F.lit("").alias("tree"), F.col("tree").alias("branch"),
                                                F.col("top").alias("digest")), "hash-tops")
    outer = with_proofs(numbered(tops, "tree", ["branch"])).select(
        F.col("branch").alias("tree"), F.col("proof").alias("outer"), F.col("top").alias("root"))
    return (inner.join(small(outer, BROADCAST_ROWS), "tree").withColumn("proof", F.concat("proof", "outer"))
            .withColumnsRenamed({"digest": "leaf", "top": "subroot"}).drop("tree", "pos", "n", "outer"))
