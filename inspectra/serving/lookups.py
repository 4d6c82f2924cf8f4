"""Answers to the everyday questions: a property's score, its rooms, its photos, properties by band.

Requested ids arrive as a DataFrame with a ``property_id`` column, so a request
of any size is a join rather than a literal list in the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def id_frame(spark: SparkSession, ids: list[str]) -> DataFrame:
    """A one-column DataFrame of requested property ids."""
    return spark.createDataFrame([(i,) for i in ids], "property_id string")


def property_score_lookup(ids: DataFrame, property_scores: DataFrame) -> DataFrame:
    """Total score and band per distinct requested id; NULL when the property has no score."""
    return ids.select("property_id").distinct().join(property_scores, "property_id", "left").select(
        "property_id", "total_property_severity_score", "risk_category")


def room_breakdown(ids: DataFrame, room_scores: DataFrame) -> DataFrame:
    """Room-by-room scores of the requested properties."""
    return room_scores.join(ids.select("property_id").distinct(), "property_id", "left_semi")


def property_images(ids: DataFrame, images: DataFrame, photo_labels: DataFrame) -> DataFrame:
    """Photos of the requested properties with room, path and current labels."""
    mine = images.join(ids.select("property_id").distinct(), "property_id", "left_semi")
    labels = photo_labels.select("image_name", F.col("image_defect.labels").alias("labels"))
    return mine.join(labels, "image_name", "left").select(
        "property_id", "room_name", "image_name", "image_path", "labels")


def properties_by_risk_band(property_scores: DataFrame, register: DataFrame,
                            bands: list[str] | tuple = ("High", "Medium")) -> DataFrame:
    """Properties in the requested bands, once per distinct registered (address, owner)."""
    details = register.select("property_id", "address", "owner_name").distinct()
    chosen = property_scores.filter(F.col("risk_category").isin(list(bands)))
    return chosen.join(details, "property_id", "left").select(
        "property_id", "total_property_severity_score", "risk_category", "address", "owner_name")
