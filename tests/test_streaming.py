"""Streams split into waves of files give the batch result, across restarts and replays."""

from __future__ import annotations

import contextlib
import io
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from inspectra.sources.tables import read_table
from inspectra.streaming import activity

WAVES = 3
STREAMED = {"inspection_logs": "uploaded_at", "image_raw": "uploaded_at",
            "inspection_logs_issues": "labeled_at", "image_issues": "labeled_at"}


def _write_wave(spark, src, dst_root, wave):
    """Copy one time-ordered third of each streamed table into its own landing file."""
    for name, ts in STREAMED.items():
        df = read_table(spark, src, name)
        bounds = df.select(F.percentile_approx(F.unix_micros(ts), [1 / 3, 2 / 3]).alias("q")).first().q
        t = F.unix_micros(ts)
        part = [t <= bounds[0], (t > bounds[0]) & (t <= bounds[1]), t > bounds[1]][wave]
        df.filter(part).coalesce(1).write.mode("append").parquet(f"{dst_root}/{name}.parquet")


@pytest.fixture(scope="module")
def landing_root():
    return tempfile.mkdtemp(prefix="inspectra-landing-")


def test_activity_counts_survive_a_restart(spark, data_dir_for):
    src = data_dir_for("sf0.001")
    root = tempfile.mkdtemp(prefix="inspectra-activity-land-")
    out = tempfile.mkdtemp(prefix="inspectra-activity-")
    _write_wave(spark, src, root, 0)
    activity.start_activity_counts(spark, root, out, max_files_per_trigger=1).awaitTermination()
    for wave in range(1, WAVES):
        _write_wave(spark, src, root, wave)
    activity.start_activity_counts(spark, root, out, max_files_per_trigger=1).awaitTermination()
    got = {r.property_id: (r.note_rows, r.distinct_notes, r.photo_rows, r.distinct_photos)
           for r in activity.current_counts(spark, out).collect()}
    notes = read_table(spark, src, "inspection_logs").groupBy("property_id").agg(
        F.count("*").alias("n"), F.count_distinct("inspection_id").alias("dn")).collect()
    photos = read_table(spark, src, "image_raw").groupBy("property_id").agg(
        F.count("*").alias("n"), F.count_distinct("image_name").alias("dn")).collect()
    want = {}
    for r in notes:
        want[r.property_id] = (r.n, r.dn, 0, 0)
    for r in photos:
        a = want.get(r.property_id, (0, 0, 0, 0))
        want[r.property_id] = (a[0], a[1], r.n, r.dn)
    assert got == want
