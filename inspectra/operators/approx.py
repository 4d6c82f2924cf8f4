"""Bounded-error aggregates for very large groups: distinct counts and quantiles.

HyperLogLog sketches and ``percentile_approx`` (a Greenwald-Khanna summary) keep
a bounded state per group that merges map-side, so a room with millions of photos
costs a few kilobytes instead of a shuffle of every distinct id. A sketch starts
as a list of the few ids it has seen, so the many small rooms take little memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.functions.columns import hours_between
from inspectra.operators.scoring import ROOM_KEYS

# Sketches have up to 2 ** SKETCH_BITS registers, for a relative standard deviation of about 0.6%.
SKETCH_BITS = 15
# Quantile sketch accuracy: rank error is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def _distinct(column: str, bits: int) -> Column:
    """About how many different values there are, '' included and NULL not."""
    value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, bits))


def approx_room_inventory(images: DataFrame, notes: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """The room inventory with sketched distinct counts; groups and NULL rules are exact."""
    photo_groups = images.groupBy(*ROOM_KEYS).agg(
        _distinct("image_name", bits).alias("image_based_count"))
    note_groups = notes.groupBy(*ROOM_KEYS).agg(
        _distinct("inspection_id", bits).alias("inspection_based_count"))
    joined = photo_groups.join(note_groups, ROOM_KEYS, "full")
    return joined.select(
        *ROOM_KEYS,
        F.greatest(F.coalesce("image_based_count", F.lit(0)),
                   F.coalesce("inspection_based_count", F.lit(0))).cast("bigint").alias("room_count"),
        F.col("image_based_count").cast("bigint"),
        F.col("inspection_based_count").cast("bigint"))


def approx_score_quantiles(property_scores: DataFrame, quantiles=(0.5, 0.9, 0.99),
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and upper percentiles of property totals, with the exact count of totals."""
    totals = property_scores.filter(F.col("total_property_severity_score").isNotNull())
    agg = totals.agg(
        F.count("*").alias("properties"),
        F.percentile_approx("total_property_severity_score", list(quantiles), accuracy).alias("q"))
    rows = agg.select("properties", F.posexplode(F.array(*[F.lit(float(q)) for q in quantiles])).alias("i", "quantile"),
                      "q")
    return rows.select(
        "quantile", F.col("properties").cast("bigint"),
        F.when(F.col("properties") > 0, F.get(F.col("q"), F.col("i"))).cast("decimal(28,2)").alias("total"))


def landing_delay_percentiles(logs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per landing month: note count and the median and 95th percentile landing delay in hours."""
    delays = logs.select(F.trunc(F.to_date("uploaded_at"), "month").alias("month"),
                         hours_between(F.col("inspected_at"), F.col("uploaded_at")).alias("delay"))
    g = delays.groupBy("month").agg(
        F.count("*").alias("notes"),
        F.percentile_approx("delay", [0.5, 0.95], accuracy).alias("p"))
    return g.select("month", F.col("notes").cast("bigint"), F.col("p")[0].alias("p50_hours"),
                    F.col("p")[1].alias("p95_hours"))
