"""Scores at past moments and the changes between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def band_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Properties whose total or band differs between two score tables (absent means NULL)."""
    a = before.select("property_id", F.col("total_property_severity_score").alias("total_before"),
                      F.col("risk_category").alias("band_before"))
    b = after.select("property_id", F.col("total_property_severity_score").alias("total_after"),
                     F.col("risk_category").alias("band_after"))
    joined = a.join(b, "property_id", "full")
    same = F.col("total_before").eqNullSafe(F.col("total_after")) & F.col("band_before").eqNullSafe(F.col("band_after"))
    return joined.filter(~same).select("property_id", "total_before", "band_before", "total_after", "band_after")
