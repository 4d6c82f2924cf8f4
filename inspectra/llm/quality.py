"""Score the quality of documents with a kernel model over text statistics.

Each text becomes a few statistics (shares of capitals, symbols and digits,
repetition, word lengths). Random Fourier features approximate a Gaussian kernel
over them, so ridge regression in that space bends like a kernel machine while
its normal equations stay one small matrix that partitions sum. Isotonic
regression on rows the ridge fit has not seen turns its output into the share
of good documents at that output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.llm.shared import keep_ids, prepare_python, stored
from inspectra.llm.words import hash_words, text_bytes

#: Cosine features, ridge penalty, and the most labelled rows a model is fitted on (a hash sample beyond).
FOURIER, PENALTY, TRAINING_ROWS = 384, 1.0, 200_000
#: Partitions whose sums the fit adds up; each sends one matrix of FOURIER squared numbers.
SUMMING_PARTITIONS = 12
#: A document is predicted to be good from this score on.
GOOD = 0.3

_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:'\"()-", b"!?", b"|",
           b"#$%&*+/<=>@\\^_`{}~[]", b"\n", b" "]
N_STATISTICS = 1 + len(_GROUPS) + 9


def _group_of_bytes() -> np.ndarray:
    table = np.full(256, len(_GROUPS), np.uint8)
    for k, group in enumerate(_GROUPS):
        table[list(group)] = k
    return table


GROUP_OF_BYTE = _group_of_bytes()


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``N_STATISTICS`` numbers per text; NULL and empty texts give zeros."""
    data, bounds = text_bytes(column)
    words, first = hash_words(data, bounds)
    out = np.zeros((len(column), N_STATISTICS))
    for i in range(len(column)):
        text, own = data[bounds[i]:bounds[i + 1]], words[first[i]:first[i + 1]]
        if not len(text):
            continue
        counts = np.bincount(GROUP_OF_BYTE[text], minlength=len(_GROUPS) + 1)
        row = [np.log1p(len(text)), *np.sqrt(counts[:len(_GROUPS)] / len(text))]
        if len(own):
            ordered = np.sort(own)
            runs = np.diff(np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True]))))
            n = len(own)
            pairs = np.sort(own[1:] * np.uint64(3) + own[:-1]) if n > 1 else own
            row += [np.log1p(n), len(text) / n / 10, np.log(len(runs) + 1) / np.log(n + 1), runs.max() / n,
                    np.sqrt((own[1:] == own[:-1]).mean()) if n > 1 else 0.0,
                    (pairs[1:] == pairs[:-1]).mean() if len(pairs) > 1 else 0.0,
                    np.sqrt(((runs / n) ** 2).sum()), counts[0] / max(1, counts[0] + counts[1]),
                    np.log1p(counts[6]) / 10]
        else:
            row += [0.0] * 9
        out[i] = row
    return out


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = text_statistics(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(rows), pa.list_(pa.float64()))],
                                         names=["doc_id", "statistics"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class FourierRidge:
    """Ridge regression on cosine features of standardised statistics; ``weights`` are set by the fit."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, features: int = FOURIER, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.directions = rng.normal(size=(len(mean), features)) / np.sqrt(len(mean))
        self.phases = rng.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(waves), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights


def _fit(rows: DataFrame, penalty: float) -> FourierRidge:
    """Solve the normal equations that the partitions of ``rows`` (statistics, label) sum."""
    moments = rows.select(F.posexplode("statistics")).groupBy("pos").agg(
        F.avg("col").alias("mean"), F.stddev_pop("col").alias("spread")).orderBy("pos").collect()
    model = FourierRidge(np.array([r["mean"] for r in moments]), np.array([r["spread"] for r in moments]))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                z = model.features(_matrix(batch.column("statistics")))
                total = total + z.T @ np.column_stack([z, batch.column("label").to_numpy()])
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    size = len(model.weights)
    parts = rows.repartition(SUMMING_PARTITIONS).mapInArrow(sums, "sums binary").collect()
    total = sum(np.frombuffer(p["sums"], np.float64).reshape(size, size + 1) for p in parts)
    ridge = penalty * np.eye(size)
    ridge[-1, -1] = 1e-6
    model.weights = np.linalg.solve(total[:, :size] + ridge, total[:, size])
    return model


def _known_labels(labels: DataFrame, training_rows: int) -> DataFrame:
    """``doc_id`` and ``label`` of about ``training_rows`` labelled documents at most, without the held-out fold."""
    known = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
             .agg(F.min("quality").cast("double").alias("label"), F.max("quality").alias("most"))
             .where("label = most").where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0).select("doc_id", "label"))
    kept = min(1.0, training_rows / max(known.count(), 1))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < kept * 1_000_000)


def _learn(described: DataFrame, known: DataFrame, penalty: float) -> Callable[[np.ndarray], np.ndarray]:
    """Fit and calibrate on the labelled rows of ``described``; the result turns statistics into scores."""
    rows = stored(described.join(known, "doc_id").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(4))),
                  "labelled-statistics")
    if rows.select("part").distinct().count() < 4:
        return lambda statistics: np.full(len(statistics), 0.5)
    model = _fit(rows.where("part > 0"), penalty)
    raw = rows.where("part = 0").mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays(
            [pa.array(model.raw(_matrix(b.column("statistics")))), b.column("label")], names=["raw", "label"])
            for b in batches if b.num_rows), "raw double, label double")
    steps = IsotonicRegression(featuresCol="raw", labelCol="label").fit(stored(raw, "calibration"))
    edges, shares = steps.boundaries.toArray(), np.clip(steps.predictions.toArray(), 0, 1)
    final = _fit(rows, penalty)

    def score(statistics: np.ndarray) -> np.ndarray:
        raw = final.raw(statistics)
        # a slight slope keeps documents on one calibrated step in the order of the model's output
        return 0.98 * np.interp(raw, edges, shares) + 0.02 / (1 + np.exp(-4 * (raw - 0.5)))

    return score


def quality_scores(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
                   penalty: float = PENALTY) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every row of ``documents``.

    Learns from ``labels`` (``doc_id``, ``quality`` 0 or 1) of documents whose
    ``crc32(doc_id) % 5`` is not 0; those with 0 are held out. NULL labels and
    repeated label rows that disagree are left out. NULL and empty texts are
    scored like any other. Rows without ``doc_id`` count as held out. Without
    any usable label every score is 0.5. Other columns are ignored.
    """
    prepare_python(documents.sparkSession)
    described = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                       .mapInArrow(_statistics, "doc_id long, statistics array<double>"), "text-statistics")
    score_of = _learn(described, _known_labels(labels, training_rows), penalty)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(score_of(_matrix(batch.column("statistics"))))], names=["doc_id", "score"])

    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    return described.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= GOOD, 1).otherwise(0).alias("predicted"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are not predicted to be of low quality, with all their columns.

    Each row is judged by its own text, so rows without ``doc_id`` and rows that
    share one are decided singly. Only labelled texts are read for the fit; all
    rows are then filtered where they are read, without a shuffle.
    """
    prepare_python(documents.sparkSession)
    known = stored(_known_labels(labels, TRAINING_ROWS), "known-labels")
    labelled = keep_ids(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), known.select("doc_id"), "doc_id")
    score_of = _learn(labelled.mapInArrow(_statistics, "doc_id long, statistics array<double>"), known, PENALTY)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(score_of(text_statistics(batch.column("text"))) >= GOOD))

    return documents.mapInArrow(keep, documents.schema)
