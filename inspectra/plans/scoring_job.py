"""The batch scoring job: stored records and labels to stored room and property scores.

Order: current notes and current labels (latest-wins merges), the room
inventory, distinct room defects, raw severity, room scores, property scores.
``write_scores`` materialises the inventory, room scores and property scores in
that order and hands back DataFrames over the written files, so later reports
read stored results instead of re-running the plan.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from inspectra.operators import current, scoring
from inspectra.schemas import HIGH_THRESHOLD, MEDIUM_THRESHOLD
from inspectra.sources.tables import InspectionTables


@dataclass
class ScoreSet:
    """Everything the scores are derived from, and the scores, as DataFrames."""

    notes: DataFrame
    note_labels: DataFrame
    photo_labels: DataFrame
    images: DataFrame
    inventory: DataFrame
    defects: DataFrame
    raw: DataFrame
    room_scores: DataFrame
    property_scores: DataFrame


def compute_scores(tables: InspectionTables, weights: DataFrame | None = None,
                   high=HIGH_THRESHOLD, medium=MEDIUM_THRESHOLD,
                   cutoff=None, inventory: DataFrame | None = None) -> ScoreSet:
    """Lazily derive the whole score chain from the stored tables.

    ``cutoff`` keeps only rows landed or labelled at or before that moment, which
    reproduces the scores as they stood then. ``inventory`` replaces the room
    inventory (for a frozen snapshot); ``weights`` and the thresholds replace the
    default severity policy.
    """
    logs, images = tables.inspection_logs, tables.image_raw
    note_issues, photo_issues = tables.inspection_logs_issues, tables.image_issues
    if cutoff is not None:
        logs = current.as_of(logs, "uploaded_at", cutoff)
        images = current.as_of(images, "uploaded_at", cutoff)
        note_issues = current.as_of(note_issues, "labeled_at", cutoff)
        photo_issues = current.as_of(photo_issues, "labeled_at", cutoff)
    notes, _ = current.current_notes(logs)
    note_labels, _ = current.current_note_labels(note_issues)
    photo_labels, _ = current.current_photo_labels(photo_issues)
    if weights is None:
        weights = tables.defect_weights
    inv = inventory if inventory is not None else scoring.room_inventory(images, notes)
    defects = scoring.room_defects(images, photo_labels, notes, note_labels)
    raw = scoring.raw_room_severity(defects, weights)
    room_scores = scoring.room_risk(raw, inv)
    property_scores = scoring.property_risk(room_scores, high, medium)
    return ScoreSet(notes, note_labels, photo_labels, images, inv, defects, raw,
                    room_scores, property_scores)


def write_scores(spark: SparkSession, scores: ScoreSet, out_dir: str,
                 high=HIGH_THRESHOLD, medium=MEDIUM_THRESHOLD) -> ScoreSet:
    """Write the inventory, then room scores, then property scores, each read back.

    Each stage is derived from the stored output of the one before, so the
    property scores are exactly the sum of the stored room scores.
    """
    out = {f.name: getattr(scores, f.name) for f in fields(scores)}
    out["inventory"] = _write(spark, scores.inventory, f"{out_dir}/room_inventory")
    out["room_scores"] = _write(spark, scoring.room_risk(scores.raw, out["inventory"]),
                                f"{out_dir}/room_risk_scores")
    out["property_scores"] = _write(spark, scoring.property_risk(out["room_scores"], high, medium),
                                    f"{out_dir}/property_risk_scores")
    return ScoreSet(**out)


def _write(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
