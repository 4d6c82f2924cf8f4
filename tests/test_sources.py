"""Photo store listing, declared tables, appends by name and JSON model output at the edge."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from inspectra.functions.columns import first_label, labels_from_json, sentiment_from_json
from inspectra.sources.photo_store import list_store, read_store
from inspectra.sources.tables import append_by_name, create_table


def test_store_listing_gives_paths_below_the_root(spark):
    root = tempfile.mkdtemp(prefix="inspectra-store-")
    os.makedirs(os.path.join(root, "batch_01"))
    files = {"a b.png": b"\x89PNG-not-really", "batch_01/c.png": b"xyz", "notes.txt": b"hello"}
    for rel, data in files.items():
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(data)
    listed = {r.relative_path: r.size_bytes for r in list_store(spark, root).collect()}
    assert listed == {rel: len(data) for rel, data in files.items()}
    content = {r.relative_path: bytes(r.content) for r in read_store(spark, root).collect()}
    assert content == files
    assert {r.relative_path for r in list_store(spark, root, "*.png").collect()} == {"a b.png", "batch_01/c.png"}


def test_declared_table_and_append_by_name(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="inspectra-table-"), "image_issues")
    assert create_table(spark, path, "image_issues").count() == 0
    rows = spark.createDataFrame([((["crack"],), "b.png", "@S/b.png")],
                                 "image_defect struct<labels: array<string>>, image_name string, image_path string")
    append_by_name(rows, path, "image_issues")
    got = spark.read.parquet(path).collect()
    assert got[0].image_name == "b.png" and got[0].image_path == "@S/b.png" and got[0].labeled_at is None


def test_json_model_output_never_fails(spark):
    # Model outputs made up for the test, including malformed text.
    texts = [(None,), ("{}",), ('{"labels": []}',), ("{not json",), ('{"labels": ["leak", "mold"]}',)]
    df = spark.createDataFrame(texts, "t string")
    got = [r.first for r in df.select(first_label(labels_from_json(F.col("t"))).alias("first")).collect()]
    assert got == [None, None, None, None, "leak"]
    s = spark.createDataFrame([('{"categories": [{"sentiment": "negative"}, {"sentiment": "mixed"}]}',),
                               ('{"categories": []}',), (None,)], "t string")
    assert [r.s for r in s.select(sentiment_from_json(F.col("t")).alias("s")).collect()] == ["negative", None, None]


def test_timestamps_are_utc_days(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23, 30),)], "t timestamp")
    assert df.select(F.to_date("t")).first()[0] == dt.date(2025, 1, 1)
