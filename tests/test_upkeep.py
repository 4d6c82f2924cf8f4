"""Erasing properties and landing model responses, on small rows made up for the tests."""

from __future__ import annotations

from inspectra.plans.model_responses import land_note_responses
from inspectra.plans.property_upkeep import erase_properties
from inspectra.serving.lookups import id_frame
from inspectra.session import new_run_dir
from inspectra.sources.tables import InspectionTables, read_table


def test_erasing_again_erases_nothing(spark, odd_dir):
    tables = InspectionTables.load(spark, odd_dir)
    wanted = [r.property_id for r in tables.property_register.limit(3).collect()]
    ids = id_frame(spark, [f"  {i.lower()} " for i in wanted])
    first, second = new_run_dir(spark, "erase"), new_run_dir(spark, "erase")
    erased = {r.table_name: r.rows_erased for r in erase_properties(spark, tables, ids, first).collect()}
    assert erased["property_register"] >= 3
    kept = {name: read_table(spark, first, name) for name in erased}
    again = erase_properties(spark, InspectionTables(defect_weights=tables.defect_weights, **kept), ids, second)
    assert {r.rows_erased for r in again.collect()} == {0}


def test_unreadable_responses_are_set_aside_and_tables_grow(spark):
    good = '{"categories": [{"sentiment": "mixed"}]}'
    rows = [(1, '{"labels": ["Crack ", null]}', good), (2, None, None), (3, '{"labels": null}', '{"categories": []}'),
            (4, '{"labels": ["leak"]', good), (5, "", good), (6, '{"labels": ["leak"]}', "not json"),
            (7, '{"labels": 5}', good)]
    responses = spark.createDataFrame(
        [(d, s, i, "a note", None) for i, d, s in rows],
        "defect_response string, sentiment_response string, inspection_id long, inspector_notes string, "
        "labeled_at timestamp")
    out = new_run_dir(spark, "responses")
    got = {r.inspection_id: (r.note_defect and r.note_defect.labels, r.note_sentiment)
           for r in land_note_responses(spark, responses, out).collect()}
    assert got == {1: (["Crack ", None], "mixed"), 2: (None, None), 3: (None, None)}
    unread = spark.read.parquet(f"{out}/unreadable_responses")
    assert sorted(r.inspection_id for r in unread.collect()) == [4, 5, 6, 7]
    assert land_note_responses(spark, responses, out).count() == 6
