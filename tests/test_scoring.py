"""Scoring rules on hand-built rows, and the score chain against expected-result SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from duck_sql import assert_matches

from inspectra import jobs
from inspectra.operators import scoring
from inspectra.plans import scoring_sql
from inspectra.schemas import DEFAULT_WEIGHTS, IMAGE_ISSUES, IMAGE_RAW, INSPECTION_LOGS, INSPECTION_LOGS_ISSUES

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def _notes(spark, rows):
    return spark.createDataFrame(
        [(i, p, r, f"note {i}", T0, T0) for i, p, r in rows], INSPECTION_LOGS)


def _note_labels(spark, rows):
    return spark.createDataFrame(
        [(i, f"note {i}", "negative", None if labels is None else (labels,), T0) for i, labels in rows],
        INSPECTION_LOGS_ISSUES)


def _photos(spark, rows):
    return spark.createDataFrame([(None, p, r, name, T0) for name, p, r in rows], IMAGE_RAW)


def _photo_labels(spark, rows):
    return spark.createDataFrame([(None, name, (labels,), T0) for name, labels in rows], IMAGE_ISSUES)


def _weights(spark):
    return spark.createDataFrame(DEFAULT_WEIGHTS, "defect string, severity int")


@pytest.fixture(scope="module")
def golden(spark):
    """A small worked case: sources combine per room, counts divide, bands are inclusive."""
    notes = _notes(spark, [
        (1, "P1", "Kitchen"), (2, "P1", "Bathroom"), (3, "P2", "Bedroom"), (4, "P2", "Bedroom"),
        (5, "P2", "Bedroom"), (6, "P3", "Balcony"), (7, "P4", "Kitchen"), (8, "P5", None),
        (9, "P6", "Kitchen"), (10, "P6", "Bedroom"), (11, "P7", "")])
    note_labels = _note_labels(spark, [
        (1, ["exposed_wiring", "leak"]), (2, ["leak", "mold", "crack"]), (3, ["crack", "termite"]),
        (4, ["crack"]), (5, ["no damage"]), (6, ["no damage"]), (7, ["Crack"]), (8, ["leak"]),
        (9, ["Exposed Wiring"]), (10, []), (11, ["mold"])])
    photos = _photos(spark, [("a.png", "P1", "Kitchen"), ("b.png", "P2", "Living Room"),
                             ("c.png", "P4", "Kitchen"), ("d.png", "P5", None)])
    photo_labels = _photo_labels(spark, [("a.png", ["leak", "mold"]), ("b.png", ["exposed_wiring", "mold"]),
                                         ("c.png", ["crack", "termite"]), ("d.png", ["leak"])])
    rooms = scoring.score_rooms(photos, photo_labels, notes, note_labels, _weights(spark))
    props = scoring.property_risk(rooms)
    inventory = scoring.room_inventory(photos, notes)
    return rooms, props, inventory


def test_golden_room_scores(golden):
    rooms, _, _ = golden
    got = {(r.property_id, r.room_name): (r.room_severity_score, r.rooms_of_this_type, r.raw_score_before_normalization)
           for r in rooms.collect()}
    assert got == {
        ("P1", "Kitchen"): (Decimal("11.00"), 1, 11),
        ("P1", "Bathroom"): (Decimal("9.00"), 1, 9),
        ("P2", "Bedroom"): (Decimal("2.33"), 3, 7),
        ("P2", "Living Room"): (Decimal("7.00"), 1, 7),
        ("P3", "Balcony"): (Decimal("0.00"), 1, 0),
        ("P4", "Kitchen"): (Decimal("10.00"), 1, 10),
        ("P7", ""): (Decimal("2.00"), 1, 2),
    }


def test_golden_property_bands(golden):
    _, props, _ = golden
    got = {r.property_id: (r.total_property_severity_score, r.risk_category) for r in props.collect()}
    assert got == {
        "P1": (Decimal("20.00"), "High"), "P2": (Decimal("9.33"), "Low"), "P3": (Decimal("0.00"), "Low"),
        "P4": (Decimal("10.00"), "Medium"), "P7": (Decimal("2.00"), "Low"),
    }


def test_null_rooms_give_one_inventory_row_per_source(golden):
    _, _, inventory = golden
    p5 = [(r.image_based_count, r.inspection_based_count) for r in inventory.collect() if r.property_id == "P5"]
    assert sorted(p5, key=repr) == sorted([(1, None), (None, 1)], key=repr)


def _rooms_of(spark, raw_and_counts):
    raw = spark.createDataFrame([("P", f"R{i}", r) for i, (r, _) in enumerate(raw_and_counts)],
                                "property_id string, room_name string, raw_severity_score bigint")
    inv = spark.createDataFrame([("P", f"R{i}", n, n, n) for i, (_, n) in enumerate(raw_and_counts)],
                                "property_id string, room_name string, room_count bigint, "
                                "image_based_count bigint, inspection_based_count bigint")
    return scoring.room_risk(raw, inv)


def test_rooms_are_rounded_before_summing(spark):
    props = scoring.property_risk(_rooms_of(spark, [(10, 3), (10, 3), (10, 3)])).first()
    assert props.total_property_severity_score == Decimal("9.99") and props.risk_category == "Low"


def test_half_rounds_up(spark):
    assert _rooms_of(spark, [(5, 8)]).first().room_severity_score == Decimal("0.63")


def test_decimal_sum_hits_threshold_exactly(spark):
    props = scoring.property_risk(_rooms_of(spark, [(2, 1), (18, 5), (14, 5), (8, 5)])).first()
    assert props.total_property_severity_score == Decimal("10.00") and props.risk_category == "Medium"


def test_zero_count_gives_null_score_and_low_band(spark):
    room = _rooms_of(spark, [(7, 0)])
    assert room.first().room_severity_score is None
    props = scoring.property_risk(room).first()
    assert props.total_property_severity_score is None and props.risk_category == "Low"


def test_repeated_label_rows_change_nothing(spark, golden):
    rooms, _, _ = golden
    notes = _notes(spark, [(1, "P1", "Kitchen")])
    labels = _note_labels(spark, [(1, ["leak"])])
    twice = labels.unionByName(labels)
    photos = _photos(spark, [])
    plabels = _photo_labels(spark, [])
    a = scoring.score_rooms(photos, plabels, notes, labels, _weights(spark)).collect()
    b = scoring.score_rooms(photos, plabels, notes, twice, _weights(spark)).collect()
    assert a == b


@pytest.mark.parametrize("name,sql", [
    ("build_room_inventory", scoring_sql.BUILD_ROOM_INVENTORY_SQL),
    ("room_defects", scoring_sql.ROOM_DEFECTS_SQL),
    ("raw_room_severity", scoring_sql.RAW_ROOM_SEVERITY_SQL),
    ("room_risk_scores", scoring_sql.ROOM_RISK_SCORES_SQL),
    ("property_risk_scores", scoring_sql.PROPERTY_RISK_SCORES_SQL),
    ("current_inspection_notes", scoring_sql.CURRENT_INSPECTION_NOTES_SQL),
    ("current_note_issues", scoring_sql.CURRENT_NOTE_ISSUES_SQL),
    ("current_image_issues", scoring_sql.CURRENT_IMAGE_ISSUES_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_score_chain_matches_duckdb_sql(spark, data_dir_for, name, sql, scale):
    root = data_dir_for(scale)
    assert_matches(getattr(jobs, name)(spark, root), root, sql)


def test_row_order_and_partitioning_do_not_matter(spark, data_dir_for):
    from pyspark.sql import functions as F

    from inspectra.plans import scoring_job
    from inspectra.sources.tables import InspectionTables

    t = InspectionTables.load(spark, data_dir_for("odd"))
    base = scoring_job.compute_scores(t)
    shuffled = InspectionTables(**{
        name: getattr(t, name).repartition(7).orderBy(F.rand(11)).repartition(3)
        for name in ("property_register", "inspection_logs", "inspection_logs_issues", "image_raw",
                     "image_issues", "stage_files", "defect_weights")})
    other = scoring_job.compute_scores(shuffled)
    assert sorted(base.room_scores.collect()) == sorted(other.room_scores.collect())
    assert sorted(base.property_scores.collect()) == sorted(other.property_scores.collect())
