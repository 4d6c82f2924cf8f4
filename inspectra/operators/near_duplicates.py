"""Near-copy detection for notes written for different properties.

A note's shingles are its runs of three lower-cased words. Near copies differ in
few of them, so they agree in most parts of their shingle sets and share a bucket
for that; notes with identical shingles share one more. No bucket is expanded into its pairs. First every note checks one
candidate per bucket: the least note of another property. Only notes that find no
partner this way are then compared with everything in their buckets; what lies in
a bucket counts once per distinct text there, and large buckets are split into
parts, so crowded buckets lose nothing and no task holds a whole one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.session import checkpoint_root, ship_package

MIN_WORDS = 12
THRESHOLD = 0.9
#: Shingles of a bucket that one task compares at once (8 bytes each).
PART_SHINGLES = 2_000_000
#: Keys up to which more parts have to agree in a bucket, which leaves fewer unlike notes there.
MOST_KEYS = 36


def shingles(text, width: int = 3):
    """Hashes of the distinct runs of ``width`` consecutive lower-cased, whitespace-split words, in order."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    n = F.size(words)
    # the runs come from shifted copies, as an expression inside the lambda would split the text again for each run
    runs = F.arrays_zip(*(F.slice(words, k + 1, F.greatest(n - width + 1, F.lit(0))) for k in range(width)))
    return F.when(n >= width, F.array_sort(F.array_distinct(F.transform(
        runs, lambda run: F.xxhash64(F.concat_ws(" ", *(run[str(k)] for k in range(width))))))))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def _agreeing(differ: int) -> int:
    """How many parts must agree for sets that differ in ``differ`` shingles: as many as ``MOST_KEYS`` permits."""
    return next((n for n in (4, 3, 2) if comb(differ + n, n) <= MOST_KEYS), 1)


def bucket_keys(sets: pa.Array, threshold: float) -> list[np.ndarray]:
    """The bucket keys of each non-empty shingle set; sets with a Jaccard similarity of ``threshold`` share one.

    Such sets are of similar size, so each set meets those of its own size class and of both neighbours. In a class,
    the size bounds the number ``d`` of shingles that only one of two sets has. Dealt into ``d + n`` parts by their
    hashes, all shingles of at least ``n`` parts agree, so there is a key for each choice of ``n`` parts.
    """
    sizes = np.diff(sets.offsets.to_numpy())
    shingle = _mixed(sets.flatten().to_numpy().view(np.uint64))
    step = -log(threshold) * 1.0001
    own_class = np.floor(np.log(sizes) / step).astype(np.int64)
    found: list[list[np.ndarray]] = [[] for _ in sizes]
    for size_class in (own_class, own_class + 1):
        differ = np.floor(np.exp((size_class + 1) * step) * 2 * (1 - threshold) / (1 + threshold) + 1e-9).astype(np.int64)
        parts = differ + np.array([_agreeing(d) for d in range(differ.max(initial=0) + 1)])[differ]
        first = np.cumsum(parts) - parts
        sums = np.zeros(parts.sum(), np.uint64)
        np.add.at(sums, np.repeat(first, sizes) + (shingle % np.repeat(parts, sizes).astype(np.uint64)).astype(np.int64), shingle)
        for c in np.unique(size_class):
            rows = np.flatnonzero(size_class == c)
            n = parts[rows[0]]
            chosen = np.array(list(combinations(range(n), int(n - differ[rows[0]]))))
            part = sums[first[rows][:, None] + np.arange(n)]
            keys = _mixed(_mixed(part + np.arange(1, n + 1, dtype=np.uint64))[:, chosen].sum(axis=2, dtype=np.uint64)
                          + _mixed(np.arange(len(chosen), dtype=np.uint64) + np.uint64(int(c) << 32)))
            filled = part[:, chosen].any(axis=2)
            for row, key, full in zip(rows, keys, filled):
                found[row].append(key[full])
    return [np.concatenate(keys) for keys in found]


def _with_buckets(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = [k.view(np.int64) for k in bucket_keys(batch.column("sh"), threshold)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64()))],
                                                 names=[*batch.schema.names, "buckets"])
    return run


def _least_similar(threshold: float):
    """Per asking set, the least note of another property among ``others`` that is similar enough."""
    def compare(asking: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(others):
            sizes = others["sh"].map(len).to_numpy()
            starts = np.cumsum(sizes) - sizes
            known, codes = np.unique(np.concatenate(others["sh"].to_list()), return_inverse=True)
            ids, owners = others["note_id"].to_numpy(), others["property_id"].to_numpy()
            for set_id, owner, own in zip(asking["set_id"], asking["property_id"], asking["sh"]):
                held = np.isin(known, own)
                common = np.add.reduceat(held[codes], starts, dtype=np.int64)
                good = (common >= threshold * (len(own) + sizes - common)) & (owners != owner)
                if good.any():
                    found.append((set_id, ids[good].min()))
        return pd.DataFrame(found, columns=["set_id", "partner_id"])
    return compare


def _first_partners(notes: DataFrame, threshold: float) -> DataFrame:
    """``inspection_id``, ``partner_id`` of notes similar to the least note of another property in a bucket."""
    keys = notes.select("inspection_id", "property_id", F.explode(F.array_append("buckets", F.col("set_id"))).alias("bucket"))
    per_prop = keys.groupBy("bucket", "property_id").agg(F.min("inspection_id").alias("pid_min"))
    first = per_prop.groupBy("bucket").agg(F.min(F.struct("pid_min", "property_id")).alias("m1"))
    second = (per_prop.join(first, "bucket").filter(F.col("property_id") != F.col("m1.property_id"))
              .groupBy("bucket").agg(F.min("pid_min").alias("m2")))
    cands = (keys.join(first.join(second, "bucket"), "bucket")
             .select("inspection_id",
                     F.when(F.col("property_id") != F.col("m1.property_id"), F.col("m1.pid_min"))
                      .otherwise(F.col("m2")).alias("partner_id")).distinct())
    left = notes.select("inspection_id", "sh")
    right = notes.select(F.col("inspection_id").alias("partner_id"), F.col("sh").alias("psh"))
    common = F.size(F.array_intersect("sh", "psh"))
    return (cands.join(left, "inspection_id").join(right, "partner_id")
            .filter(common >= threshold * (F.size("sh") + F.size("psh") - common))
            .groupBy("inspection_id").agg(F.min("partner_id").alias("partner_id")))


def _remaining_partners(notes: DataFrame, found: DataFrame, threshold: float) -> DataFrame:
    """``set_id``, ``partner_id`` for shingle sets of notes not in ``found``, from all that shares a bucket."""
    # a set that two properties share has found its partners already, so each of these has one property
    asking = (notes.join(found, "inspection_id", "left_anti").dropDuplicates(["set_id"])
              .select("set_id", "property_id", "sh", F.explode("buckets").alias("bucket")))
    least = notes.groupBy("set_id", "property_id").agg(F.min("inspection_id").alias("note_id"))
    rank = F.row_number().over(Window.partitionBy("set_id").orderBy("note_id"))
    least = least.withColumn("rank", rank).filter("rank <= 2").drop("rank")
    placed = (notes.dropDuplicates(["set_id"]).select("set_id", F.size("sh").alias("size"),
                                                      F.explode("buckets").alias("bucket")))
    # of two sets in a bucket, each was the other's first candidate
    shared = (placed.join(asking.select("bucket").distinct(), "bucket", "left_semi").groupBy("bucket")
              .agg(F.count("*").alias("sets"), F.ceil(F.sum("size") / PART_SHINGLES).cast("int").alias("parts"))
              .filter("sets > 2").select("bucket", "parts").checkpoint())
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    asking = asking.join(shared, "bucket").withColumn("asks", own).withColumn("part", every).drop("parts")
    others = (placed.select("set_id", "bucket").join(shared, "bucket").withColumn("part", own)
              .withColumn("asks", every).drop("parts").join(least, "set_id")
              .join(notes.dropDuplicates(["set_id"]).select("set_id", "sh"), "set_id"))
    by = ["bucket", "asks", "part"]
    # toDF gives the columns identities of their own, which a cogroup of related tables needs
    others = others.select(*by, "note_id", "property_id", "sh").toDF(*by, "note_id", "property_id", "sh")
    return (asking.groupBy(*by).cogroup(others.groupBy(*by))
            .applyInPandas(_least_similar(threshold), "set_id long, partner_id long")
            .groupBy("set_id").agg(F.min("partner_id").alias("partner_id")))


def near_duplicate_notes(notes: DataFrame, threshold: float = THRESHOLD, min_words: int = MIN_WORDS) -> DataFrame:
    """Notes with a near copy (shingle Jaccard >= threshold) under another property, with the least partner found."""
    checkpoint_root(notes.sparkSession)
    ship_package(notes.sparkSession)
    words = F.size(F.filter(F.split(F.lower("inspector_notes"), r"\s+"), lambda w: w != ""))
    docs = (notes.filter(F.col("property_id").isNotNull() & F.col("inspector_notes").isNotNull())
            .filter(words >= max(min_words, 3))
            .select("inspection_id", "property_id", shingles(F.col("inspector_notes")).alias("sh"))
            .withColumn("set_id", F.xxhash64("sh")))
    described = docs.mapInArrow(_with_buckets(threshold), "inspection_id long, property_id string, sh array<long>, "
                                                            "set_id long, buckets array<long>").checkpoint()
    first = _first_partners(described, threshold).checkpoint()
    more = _remaining_partners(described, first, threshold)
    rest = (described.join(first, "inspection_id", "left_anti").join(more, "set_id")
            .select("inspection_id", "partner_id"))
    return described.select("inspection_id", "property_id").join(first.unionByName(rest), "inspection_id")
