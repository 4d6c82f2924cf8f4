"""Mix sources to target weights by replicating every document a Poisson number of times.

A source's target share and its size give the mean number of times its
documents should repeat. Each document inverts the Poisson distribution with
that mean at a number hashed from its id and the seed, so the same seed gives
the same mixture however the table is partitioned, and no counts need to be
agreed between tasks. The copies are then spread over all partitions at random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Target shares are proportional to a source's characters to this power: 1 keeps them, 0 makes all sources equal.
FLATTENING = 0.7
#: Means above this are drawn as the sum of several Poisson numbers, so that one table of 110 steps serves all.
LARGEST_MEAN, STEPS = 32.0, 110
#: Sources whose rates are broadcast; a longer list is joined with a shuffle.
BROADCAST_SOURCES = 10_000


def _uniform(*key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / float(1 << 53)


def repetition_rates(documents: DataFrame, weights: DataFrame | None = None,
                     flattening: float = FLATTENING) -> DataFrame:
    """``source`` and ``rate``, the mean repetitions that give each source its share of an equally long corpus.

    ``weights`` has ``source`` and ``weight``; a source it lacks gets none. Without
    it, weights follow from the sources' sizes by ``flattening``. NULL is a source.
    """
    sizes = documents.groupBy("source").agg(F.sum(F.length("text") + 1).cast("double").alias("size"))
    sizes = sizes.withColumn("size", F.coalesce("size", F.lit(1.0)))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(flattening)))
    else:
        wanted = weights.groupBy(F.col("source").alias("_source")).agg(F.sum("weight").cast("double").alias("weight"))
        sizes = (sizes.join(wanted, F.col("source").eqNullSafe(F.col("_source")), "left")
                 .withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))))
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    return sizes.join(F.broadcast(total)).select(
        "source", F.coalesce(F.try_divide(F.col("weight") * F.col("all_size"), F.col("all_weight") * F.col("size")),
                             F.lit(0.0)).alias("rate"))


def _poisson_steps(mean: Column) -> Column:
    """The distribution function at 0, 1, 2, ... as an array."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("steps"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(STEPS)), start,
        lambda a, k: F.struct((a["p"] * mean / k).alias("p"),
                              F.concat(a["steps"], F.array(F.element_at(a["steps"], -1) + a["p"] * mean / k))
                              .alias("steps")))["steps"]


def mixed_sources(documents: DataFrame, weights: DataFrame | None = None, flattening: float = FLATTENING,
                  seed: int = 0) -> DataFrame:
    """Copies of the rows of ``documents`` in random order, with a column ``copy`` (from 1).

    Needs ``doc_id``, ``text`` and ``source``; all columns are kept. If there is a
    ``copy`` among them, the new column is called ``copy_`` instead. Rows with the
    same ``doc_id`` repeat equally often; a NULL id or text counts as a value.
    """
    columns, copy = documents.columns, "copy"
    while copy in columns:
        copy += "_"
    rates = (repetition_rates(documents, weights, flattening)
             .withColumn("_draws", F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int"))
             .withColumn("_steps", _poisson_steps(F.col("rate") / F.col("_draws")))
             .select(F.col("source").alias("_of"), "_draws", "_steps"))
    if rates.select("_of").limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    count = F.aggregate(
        F.sequence(F.lit(1), F.col("_draws")), F.lit(0),
        lambda total, draw: total + F.size(F.filter(
            "_steps", lambda step: step <= _uniform(F.col("doc_id"), F.lit(seed), draw))))
    order = F.xxhash64(F.lit(seed), "doc_id", copy, F.lit("order"))
    return (documents.select(columns).join(rates, F.col("source").eqNullSafe(F.col("_of")))
            .withColumn("_count", count).where("_count > 0")
            .select(*columns, F.explode(F.sequence(F.lit(1), F.col("_count"))).alias(copy))
            .repartition(order).sortWithinPartitions(order))
