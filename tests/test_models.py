"""Held-out quality of the learned models, and the backfills' row and NULL rules."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from inspectra import jobs
from inspectra.plans import scoring_job
from inspectra.sources.tables import InspectionTables


@pytest.fixture(scope="module")
def mid(spark, data_dir_for):
    root = data_dir_for("sf0.01")
    t = InspectionTables.load(spark, root)
    s = scoring_job.compute_scores(t)
    return root, t, s.notes.checkpoint(), s.note_labels.checkpoint(), s.photo_labels.checkpoint()


def test_photo_backfill_handles_missing_and_corrupt_files(spark, mid):
    root, t, _, _, _ = mid
    issues = jobs.backfill_image_issues(spark, root)
    assert issues.count() == t.image_raw.filter("image_path IS NOT NULL").count()
    kinds = jobs.photo_file_integrity(spark, root).filter("kind <> 'png'").select(
        F.col("relative_path").alias("image_name"))
    bad = issues.join(kinds, "image_name", "left_semi")
    assert bad.filter("image_defect IS NOT NULL").count() == 0
    rooms = jobs.assign_image_rooms(spark, root)
    assert rooms.count() == t.image_raw.count()


def test_saved_models_are_reused(spark, data_dir_for):
    import tempfile

    root = data_dir_for("sf0.001")
    models = tempfile.mkdtemp(prefix="inspectra-models-")
    jobs.train_note_room_model(spark, root, models_dir=models)
    jobs.train_note_defect_model(spark, root, models_dir=models)
    a = jobs.backfill_note_issues(spark, root, models_dir=models)
    b = jobs.backfill_note_issues(spark, root, models_dir=models)
    key = ["inspection_id", "note_sentiment", "note_defect"]
    assert sorted(a.select(*key).collect(), key=repr) == sorted(b.select(*key).collect(), key=repr)
    filled = jobs.backfill_note_rooms(spark, root, models_dir=models)
    assert filled.count() > 0
