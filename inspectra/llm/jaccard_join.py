"""Link documents whose sets of word shingles are similar, and group what is linked.

Parity sketches stand in for the sets. XOR-ing a hash of every shingle into one
of many blocks keeps each block unchanged unless the sets differ there, so two
similar sets agree in some block; documents are joined on equal blocks, with the
number of blocks set per band of set sizes. A dense sketch holds one parity bit
per slot; the Hamming distance of two of them never exceeds the symmetric
difference of the sets, which discards most false candidates. What is left is
verified on the shingle sets themselves.

Only the groups matter, so no bucket is expanded into all its pairs at first:
every document is tried against one other document of its buckets. Later passes
look only at buckets that still hold documents of different groups and try
every pair that the sketches allow. The blocks themselves can miss a pair by
chance: at most about one in 6,600 where a text holds another at exactly the
threshold, by a Poisson estimate, and more similar ones far more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.llm.shared import BROADCAST_IDS, keep_ids, prepare_python, small, stored
from inspectra.llm.words import mix, shingle_sets
from inspectra.operators.graph import component_labels

#: Two documents are linked if their sets have this percentage of all their shingles in common.
PERCENT = 75
#: Blocks per document and band of sizes.
BLOCKS = 32
#: Up to this many shingles a set is joined on its smallest hashes, of which two similar sets always share one.
SHORT = 20
#: Members of a bucket that one group of rows may hold; larger buckets are split into pairs of parts.
PART = 2000

_SETS = "doc_id long, n_shingles long, set_id long, sketch binary, blocks array<long>"


def sketch_of(shingles: np.ndarray) -> bytes:
    """One parity bit per slot, four slots or more per shingle; halves XOR to the sketch of half the slots."""
    slots = 1 << min(18, max(6, int(len(shingles) - 1).bit_length() + 2))
    counts = np.bincount((shingles & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches of different lengths as rows of equal length."""
    width = min(map(len, sketches))
    rows = []
    for sketch in sketches:
        row = np.frombuffer(sketch, np.uint64)
        while len(row) * 8 > width:
            row = row[:len(row) // 2] ^ row[len(row) // 2:]
        rows.append(row)
    return np.stack(rows)


def block_keys(shingles: np.ndarray, percent: int = PERCENT, blocks: int = BLOCKS) -> np.ndarray:
    """Join keys of a set: hashes of blocks with two shingles or more, in each band of sizes a partner may be in."""
    n, keys = len(shingles), []
    if 0 < n <= SHORT:
        keys.append(mix(shingles[:n - (percent * n + 99) // 100 + 1] ^ np.uint64(SHORT)))
    if n * 100 >= percent * SHORT:
        top = n.bit_length() - 1
        for band in (top, top - 1) if percent * n < 100 << top else (top,):
            width = max(2, (1 << band) // 2)
            seeds = np.arange(1, -(-blocks // width) + 1, dtype=np.uint64)
            hashes = mix(shingles[None, :] + mix(seeds)[:, None])
            block = ((hashes >> np.uint64(36)) % np.uint64(width)).astype(np.int64)
            block += np.arange(len(seeds))[:, None] * width
            keep = block < blocks
            block, hashes = block[keep], hashes[keep]
            order = np.argsort(block, kind="stable")
            block, hashes = block[order], hashes[order]
            starts = np.flatnonzero(np.append(True, block[1:] != block[:-1])) if len(block) else block
            if len(starts):
                several = np.diff(np.append(starts, len(block))) > 1
                tokens = np.bitwise_xor.reduceat(hashes, starts)
                keys.append(mix(tokens ^ (block[starts] + (band + 1) * 4096).astype(np.uint64))[several])
    return np.unique(np.concatenate(keys)) if keys else shingles[:0]


def _describe(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text"))
            ids = [int((np.bitwise_xor.reduce(s) ^ mix(s).sum() + np.uint64(len(s))).view(np.int64)) if len(s) else 0
                   for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()),
                 pa.array([sketch_of(s) for s in sets], pa.binary()),
                 pa.array([block_keys(s, percent).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_id", "sketch", "blocks"])
    return run


def _close(distance, n_a, n_b, percent: int):
    """Whether sizes and a lower bound of the symmetric difference still allow the similarity."""
    return ((distance * (100 + percent) <= (n_a + n_b) * (100 - percent))
            & (100 * np.minimum(n_a, n_b) >= percent * np.maximum(n_a, n_b)))


def _sketches_allow(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
            distance = np.array([int(np.bitwise_count(np.bitwise_xor(*folded([x, y]))).sum()) for x, y in zip(
                batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist())], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(_close(distance, n_a, n_b, percent), pa.bool_()))
    return run


def _pairs_in_buckets(percent: int, nearest: bool):
    """Pairs of different groups that the sketches allow, from rows sorted by bucket; ``nearest``: one per row."""
    def pairs(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids, groups, sizes = (rows.column(c).to_numpy() for c in ("id", "component", "n_shingles"))
        if len(ids) < 2 or (groups == groups[0]).all():
            return
        sketches = folded(rows.column("sketch").to_pylist())
        for i in range(len(ids) - (not nearest)):
            rest = slice(0 if nearest else i + 1, None)
            distance = np.bitwise_count(sketches[rest] ^ sketches[i]).sum(axis=1, dtype=np.int64)
            good = np.flatnonzero(_close(distance, sizes[rest], sizes[i], percent) & (groups[rest] != groups[i]))
            if len(good):
                other = ids[rest][good[[np.argmin(distance[good])]] if nearest else good]
                yield np.minimum(other, ids[i]), np.maximum(other, ids[i])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.Table] = []
        last = None

        def flush(parts: list[pa.Table]):
            found = list(pairs(pa.concat_tables(parts))) if parts else []
            for k in range(0, len(found), 512):
                a, b = (np.concatenate(x) for x in zip(*found[k:k + 512]))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            keys = np.stack([table.column(c).to_numpy() for c in ("block", "low", "high")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            edges = [0, *cuts.tolist(), table.num_rows]
            for a, b in zip(edges[:-1], edges[1:]):
                key = tuple(keys[:, a])
                if key != last:
                    yield from flush(kept)
                    kept, last = [], key
                kept.append(table.slice(a, b - a))
        yield from flush(kept)
    return run


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())],
            names=["id", "shingles"])


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))
    return run


def _verified(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of the stored ``pairs`` whose whole shingle sets are similar enough."""
    ids = stored(pairs.select(F.col("a").alias("doc_id")).distinct()
                 .union(pairs.select("b").distinct()).distinct(), "candidate-ids")
    sets = stored(keep_ids(docs, ids, "doc_id").mapInArrow(_shingles, "id long, shingles binary"), "candidate-sets")
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"))
    return stored(both.mapInArrow(_similar(percent), "a long, b long").distinct(), "links")


def _groups(links: DataFrame) -> DataFrame:
    """``(id, component)`` of every linked document."""
    ends = links.select(F.explode(F.array("a", "b")).alias("id"), F.col("b").alias("via"))
    return component_labels(ends, "id", "via")


def similar_documents(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, its number of shingles and the least ``doc_id`` reachable by links.

    Needs ``doc_id`` and ``text``; other columns are ignored. A NULL, empty or
    blank text has no shingles and stands alone. Rows that repeat a ``doc_id``
    stay, and count as one document that is linked by any of its texts. Rows
    without ``doc_id`` are grouped with equal sets only. ``percent`` must be 75 or more.
    """
    spark = documents.sparkSession
    prepare_python(spark)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(docs.mapInArrow(_describe(percent), _SETS), "shingle-sketches")
    filled = sets.where("n_shingles > 0")
    least = stored(filled.groupBy("set_id").agg(F.min("doc_id").alias("id")), "distinct-sets")

    keys = filled.select("set_id", F.explode("blocks").alias("block"))
    shared = (keys.groupBy("block").agg(F.min("set_id").alias("x"), F.max("set_id").alias("y"))
              .where("x < y").select("block"))
    members = stored(keys.join(shared, "block").distinct().join(least.where("id is not null"), "set_id")
                     .select("block", "id"), "bucket-members")

    first = members.groupBy("block").agg(F.min("id").alias("a"))
    tried = (members.join(first, "block").where("id > a").groupBy("id", "a").count()
             .groupBy("id").agg(F.max_by("a", F.struct("count", -F.col("a"))).alias("a")))
    sketches = filled.select("doc_id", "n_shingles", "sketch").dropDuplicates(["doc_id"])
    side = {x: sketches.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"),
                               F.col("sketch").alias(f"sketch_{x}")) for x in "ab"}
    pairs = (tried.select("a", F.col("id").alias("b")).join(side["a"], "a").join(side["b"], "b")
             .mapInArrow(_sketches_allow(percent), "a long, b long"))
    links = _verified(stored(pairs, "first-pairs"), docs, percent)

    for nearest in (True, False):
        groups = _groups(links)
        placed = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        mixed = (placed.groupBy("block").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                             F.count("*").alias("size")).where("x < y"))
        parts = F.ceil(F.col("size") / PART).cast("int")
        own = F.pmod(F.xxhash64("id"), parts).cast("int")
        spread = (placed.join(mixed.select("block", "size"), "block").withColumn("own", own)
                  .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
                  .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
        found = (spread.join(sketches.withColumnRenamed("doc_id", "id"), "id")
                 .select("block", "low", "high", "id", "component", "n_shingles", "sketch")
                 .repartition("block", "low", "high").sortWithinPartitions("block", "low", "high")
                 .mapInArrow(_pairs_in_buckets(percent, nearest), "a long, b long").distinct())
        links = links.unionByName(_verified(stored(found, "open-pairs"), docs, percent))

    groups = least.join(_groups(links), "id", "left").select(
        "set_id", F.coalesce("component", "id").alias("component"))
    return (sets.select("doc_id", "n_shingles", "set_id")
            .join(groups, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def _with_own_ids(documents: DataFrame) -> DataFrame:
    """``documents`` with ``_id``: ``doc_id`` where one text has it, otherwise a hash of both above usual ids."""
    text = F.xxhash64("text")
    several = stored(documents.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("x"), F.max(text).alias("y"))
                     .where("x < y").select(F.col("doc_id").alias("_several")), "ids-of-several-texts")
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    return (documents.join(small(several, BROADCAST_IDS), F.col("doc_id") == F.col("_several"), "left")
            .withColumn("_shared", F.col("doc_id").isNull() | F.col("_several").isNotNull())
            .withColumn("_id", F.when(F.col("_shared"), hashed).otherwise(F.col("doc_id").cast("long"))).drop("_several"))


def first_of_each_group(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row of ``documents`` per group of similar texts: the least ``doc_id`` that only one text has.

    Rows without ``doc_id``, and different texts that share one, are compared like all
    others; where a group has no other rows, a hash decides. Rows that are equal in
    ``doc_id`` and text are kept once.
    """
    rows = _with_own_ids(documents)
    texts = rows.select(F.col("_id").alias("doc_id"), "text", "_shared")
    once = texts.where("_shared").dropDuplicates(["doc_id"]).unionByName(texts.where("not _shared"))
    first = similar_documents(once, percent).where("doc_id = component_id").select(F.col("doc_id").alias("_id")).distinct()
    kept = rows.join(first, "_id", "left_semi")
    same = Window.partitionBy("_id").orderBy(F.xxhash64("text"))
    return kept.withColumn("_row", F.row_number().over(same)).where("_row = 1").select(documents.columns)
