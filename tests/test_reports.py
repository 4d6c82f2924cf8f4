"""Reports, views, history and lookups against expected-result SQL in DuckDB on small and odd tables."""

from __future__ import annotations

import pytest
from duck_sql import duck_rows

from inspectra import jobs
from inspectra.plans import scoring_job
from inspectra.serving import lookups
from inspectra.sources.tables import InspectionTables


def test_lookups_for_requested_ids(spark, data_dir_for):
    root = data_dir_for("odd")
    s = scoring_job.compute_scores(InspectionTables.load(spark, root))
    ids = lookups.id_frame(spark, ["PRP-VSH-TWR-H00001", "PRP-NONE-000000", "PRP-VSH-TWR-H00001"])
    got = {r.property_id: r.risk_category for r in lookups.property_score_lookup(ids, s.property_scores).collect()}
    assert set(got) == {"PRP-VSH-TWR-H00001", "PRP-NONE-000000"} and got["PRP-NONE-000000"] is None
    rooms = lookups.room_breakdown(ids, s.room_scores).collect()
    assert rooms and {r.property_id for r in rooms} == {"PRP-VSH-TWR-H00001"}
    photos = lookups.property_images(ids, s.images, s.photo_labels)
    want = duck_rows(root, "SELECT COUNT(*) FROM image_raw WHERE property_id = 'PRP-VSH-TWR-H00001'")[0][0]
    assert photos.count() == want


def test_ad_hoc_sql_binds_parameters(spark, data_dir_for):
    root = data_dir_for("sf0.001")
    high = jobs.ad_hoc_sql_questions(spark, root, args={"min_score": 20}).collect()
    assert all(r.total_score >= 20 for r in high)
    assert len(high) == jobs.ad_hoc_sql_questions(
        spark, root, "SELECT * FROM property_overview WHERE total_score >= :m", {"m": 20}).count()
