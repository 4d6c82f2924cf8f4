"""Room inventory, room defects and weighted room and property risk scores.

The scoring rules:

* A defect counts once per property and room, whether one note, many notes or
  notes and photos report it. Duplicates are removed before case is folded, so
  ``Crack`` and ``crack`` in one room both count.
* Labels match weights case-insensitively without trimming; unknown labels drop
  out. A room with no matching label has no score row; ``no damage`` alone
  scores 0.
* The room count is the larger of the distinct photos and distinct notes of the
  room, so more evidence of a defect in a room type lowers its per-room score.
* Rooms are rounded to cents first (half away from zero, exact decimals); the
  property total is the exact sum of the rounded rooms, and its band is taken
  from the total. NULL keys form their own groups but never match.

Scale: every step is an aggregation with map-side partial combine, so a hot
property (a tower block with a tenth of all evidence) reaches the shuffle as a
handful of partial rows per task. The count-distinct aggregations first shuffle
on (group, id), which spreads a hot group over all reducers. The only join with
a small side is the weight lookup, broadcast behind a checked row bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.functions.columns import risk_band, small_dimension
from inspectra.schemas import HIGH_THRESHOLD, MEDIUM_THRESHOLD

ROOM_KEYS = ["property_id", "room_name"]


def room_inventory(images: DataFrame, notes: DataFrame) -> DataFrame:
    """Per property and room: distinct photos, distinct notes and the larger of the two.

    ``images`` are photo records (all landings); ``notes`` are the current notes.
    Groups are matched on both keys with plain equality, so a NULL key yields one
    row per source.
    """
    photo_groups = images.groupBy(*ROOM_KEYS).agg(
        F.count_distinct("image_name").alias("image_based_count"))
    note_groups = notes.groupBy(*ROOM_KEYS).agg(
        F.count_distinct("inspection_id").alias("inspection_based_count"))
    joined = photo_groups.join(note_groups, ROOM_KEYS, "full")
    return joined.select(
        *ROOM_KEYS,
        F.greatest(F.coalesce("image_based_count", F.lit(0)),
                   F.coalesce("inspection_based_count", F.lit(0))).cast("bigint").alias("room_count"),
        F.col("image_based_count").cast("bigint"),
        F.col("inspection_based_count").cast("bigint"),
    )


def photo_findings(images: DataFrame, photo_labels: DataFrame) -> DataFrame:
    """One row per photo record and element of its current label list.

    A label row gives its defects to every record with the same name, under
    every property that record names.
    """
    labelled = photo_labels.select(
        "image_name", F.col("image_defect.labels").alias("labels")).filter(F.size("labels") > 0)
    return (images.select(*ROOM_KEYS, "image_name").filter(F.col("image_name").isNotNull())
            .join(labelled, "image_name")
            .select(*ROOM_KEYS, "image_name", F.explode("labels").alias("defect")))


def note_findings(notes: DataFrame, note_labels: DataFrame) -> DataFrame:
    """One row per current note and element of its current label list."""
    labelled = note_labels.select(
        "inspection_id", F.col("note_defect.labels").alias("labels"),
        "note_sentiment").filter(F.size("labels") > 0)
    return (notes.select("inspection_id", *ROOM_KEYS)
            .join(labelled, "inspection_id")
            .select(*ROOM_KEYS, "inspection_id", "note_sentiment",
                    F.explode("labels").alias("defect")))


def room_defects(images: DataFrame, photo_labels: DataFrame,
                 notes: DataFrame, note_labels: DataFrame) -> DataFrame:
    """Distinct (property, room, defect) across photo and note labels, labels as stored."""
    photo = photo_findings(images, photo_labels).select(*ROOM_KEYS, "defect")
    note = note_findings(notes, note_labels).select(*ROOM_KEYS, "defect")
    return photo.unionByName(note).distinct()


def weight_table(weights: DataFrame) -> DataFrame:
    """Weights keyed by their lower-cased defect, broadcast when provably small."""
    keyed = weights.select(F.lower("defect").alias("defect_key"), F.col("severity").cast("int"))
    table, _ = small_dimension(keyed)
    return table


def raw_room_severity(defects: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum of the weights of each room's distinct defects (case-insensitive match)."""
    matched = defects.join(weight_table(weights), F.lower(F.col("defect")) == F.col("defect_key"))
    return matched.groupBy(*ROOM_KEYS).agg(
        F.sum("severity").cast("bigint").alias("raw_severity_score"))


def room_risk(raw: DataFrame, inventory: DataFrame) -> DataFrame:
    """Raw severity over room count, rounded half away from zero to cents, in exact decimals."""
    joined = raw.join(inventory.select(*ROOM_KEYS, "room_count"), ROOM_KEYS)
    numerator = F.col("raw_severity_score").cast("decimal(18,0)")
    denominator = F.nullif(F.col("room_count"), F.lit(0)).cast("decimal(18,0)")
    score = F.round(F.try_divide(numerator, denominator), 2).cast("decimal(18,2)")
    return joined.select(
        *ROOM_KEYS,
        score.alias("room_severity_score"),
        F.col("room_count").alias("rooms_of_this_type"),
        F.col("raw_severity_score").alias("raw_score_before_normalization"),
    )


def property_risk(room_scores: DataFrame, high=HIGH_THRESHOLD, medium=MEDIUM_THRESHOLD) -> DataFrame:
    """Exact sum of each property's rounded room scores, with its risk band."""
    totals = room_scores.groupBy("property_id").agg(
        F.sum("room_severity_score").cast("decimal(28,2)").alias("total_property_severity_score"))
    return totals.withColumn(
        "risk_category", risk_band(F.col("total_property_severity_score"), high, medium))


def score_rooms(images: DataFrame, photo_labels: DataFrame, notes: DataFrame,
                note_labels: DataFrame, weights: DataFrame,
                inventory: DataFrame | None = None) -> DataFrame:
    """Room scores from records, current labels and weights.

    ``inventory`` defaults to the inventory of the same records; pass a frozen
    one to score against a snapshot.
    """
    defects = room_defects(images, photo_labels, notes, note_labels)
    raw = raw_room_severity(defects, weights)
    if inventory is None:
        inventory = room_inventory(images, notes)
    return room_risk(raw, inventory)
