"""Photos of any format, recycled pictures, and problems without a label."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from inspectra.operators import recycled
from inspectra.plans import scoring_job
from inspectra.reports import exposure, unlisted_defects
from inspectra.sources import pictures
from inspectra.sources.tables import InspectionTables


@pytest.fixture(scope="module")
def camera_photos(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/camera_photos.parquet")


def test_photos_in_a_table_are_decoded_as_files_are_but_without_files(spark, camera_photos):
    root = tempfile.mkdtemp(prefix="inspectra-photo-files-")
    photos = camera_photos.filter(exposure.is_whole(F.col("content"))).limit(40).collect()
    for k, photo in enumerate(photos):
        with open(f"{root}/{k}", "wb") as f:
            f.write(photo.content)
    files = {int(r.relative_path): r.picture for r in pictures.stored_pictures(spark, root).collect()}
    table = spark.createDataFrame([(k, photo.content) for k, photo in enumerate(photos)] + [(-1, b"no photo"), (-2, None)],
                                  "k int, content binary")
    rows = {r.k: r.picture for r in table.select("k", pictures.decoded(spark, F.col("content")).alias("picture")).collect()}
    assert rows.pop(-1) is None and rows.pop(-2) is None
    assert {k: picture for k, picture in rows.items() if picture} == files and {p.channels for p in files.values()} >= {1, 3}
    read = exposure.photo_exposure(camera_photos).inputFiles()
    assert read and all("camera_photos" in name for name in read)


def test_unlisted_problems_are_found_and_remarks_left_out(spark, mid_dir):
    """Rust and damp are made up: added to notes with and without a listed defect. So is a remark on all kinds of notes."""
    t = InspectionTables.load(spark, mid_dir)
    s = scoring_job.compute_scores(t)
    rust, damp, remark = F.col("inspection_id") % 50 == 0, F.col("inspection_id") % 70 == 1, F.col("inspection_id") % 30 == 2
    notes = s.notes.withColumn("inspector_notes", F.when(rust, F.concat("inspector_notes", F.lit(" Rust on the railing.")))
                               .when(damp, "Bedroom: damp patch near the door.").when(
                                   remark, F.concat("inspector_notes", F.lit(" Owner was told."))).otherwise(F.col("inspector_notes")))
    none = F.struct(F.array(F.lit("no damage")).alias("labels"))
    labels = s.note_labels.withColumns({"note_sentiment": F.when(rust | damp, "negative").otherwise(F.col("note_sentiment")),
                                        "note_defect": F.when(damp, none).otherwise(F.col("note_defect"))})
    found = {r.phrase: r for r in unlisted_defects.unlisted_defects(notes, labels, t.defect_weights).collect()}
    assert any("rust" in phrase for phrase in found) and any("damp patch" in phrase for phrase in found)
    assert not any(word in phrase for phrase in found for word in ("owner", "crack", "mold", "leak", "wiring"))
    assert all(phrase in r.example.lower() and r.properties >= 3 for phrase, r in found.items())
    assert unlisted_defects.unlisted_defects(notes.limit(0), labels, t.defect_weights).count() == 0


def test_pictures_that_agree_in_one_row_are_not_compared(spark):
    rng = np.random.default_rng(3)
    colours = rng.integers(-2 ** 63, 2 ** 63, (400, 3)) & ~0xFF  # the last row of each is dark
    pictures = spark.createDataFrame([tuple(map(int, row)) for row in colours], "red long, green long, blue long")
    samples = pictures.select(F.explode(recycled._samples()).alias("sample"))
    assert samples.groupBy("sample").count().filter("count > 1").count() < 20
