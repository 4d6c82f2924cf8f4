"""Running per-property counts of landed notes and photo records.

Exact distinct counts over an unbounded stream need the set of keys seen so
far; it is kept as an append-only log of first sightings of (property, id).
Each micro-batch logs its row counts and the keys it sees for the first time
(anti-joined, NULL-safe, against earlier batches only, so a replay recounts
nothing), and the current counts are sums over the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from inspectra.schemas import IMAGE_RAW, INSPECTION_LOGS
from inspectra.streaming import logs
from inspectra.streaming.case_files import from_envelope, to_envelope
from inspectra.streaming.landing import table_stream, with_trigger

INCREMENTS = T.StructType([
    T.StructField("property_id", T.StringType()), T.StructField("note_rows", T.LongType()),
    T.StructField("photo_rows", T.LongType()), T.StructField("new_notes", T.LongType()),
    T.StructField("new_photos", T.LongType()), T.StructField("last_uploaded_at", T.TimestampType())])
#: Hash buckets of the keys seen so far.
BUCKETS = 32
KEYS = T.StructType([T.StructField("property_id", T.StringType()), T.StructField("key", T.StringType())])


def _first_seen(spark: SparkSession, keys: DataFrame, log_dir: str, batch_id: int) -> DataFrame:
    """Keys not seen before, logged for later batches; only the hash buckets of ``keys`` are read."""
    seen = logs.read_buckets(spark, log_dir, KEYS, batch_id - 1, keys.select("key").distinct(), "key", BUCKETS)
    cond = keys["property_id"].eqNullSafe(seen["property_id"]) & (keys["key"] == seen["key"])
    new = keys.join(seen, cond, "left_anti").checkpoint()
    logs.write_buckets(new, log_dir, batch_id, "key", BUCKETS)
    return new


def activity_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark = batch.sparkSession
    batch = batch.checkpoint()
    notes = from_envelope(batch, "inspection_logs")
    photos = from_envelope(batch, "image_raw")
    note_keys = notes.select("property_id", F.col("inspection_id").cast("string").alias("key")).distinct()
    photo_keys = (photos.filter(F.col("image_name").isNotNull())
                  .select("property_id", F.col("image_name").alias("key")).distinct())
    new_notes = _first_seen(spark, note_keys, f"{out_dir}/note_keys", batch_id)
    new_photos = _first_seen(spark, photo_keys, f"{out_dir}/photo_keys", batch_id)

    def part(df, note_rows, photo_rows, nn, np_, ts):
        return df.select("property_id", F.lit(note_rows).cast("bigint").alias("note_rows"),
                         F.lit(photo_rows).cast("bigint").alias("photo_rows"),
                         F.lit(nn).cast("bigint").alias("new_notes"), F.lit(np_).cast("bigint").alias("new_photos"),
                         (F.col("uploaded_at") if ts else F.lit(None).cast("timestamp")).alias("last_uploaded_at"))

    rows = (part(notes, 1, 0, 0, 0, True).unionByName(part(photos, 0, 1, 0, 0, True))
            .unionByName(part(new_notes, 0, 0, 1, 0, False)).unionByName(part(new_photos, 0, 0, 0, 1, False)))
    inc = rows.groupBy("property_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("note_rows", "photo_rows", "new_notes", "new_photos")],
        F.max("last_uploaded_at").alias("last_uploaded_at"))
    logs.write_batch(inc, f"{out_dir}/increments", batch_id)


def start_activity_counts(spark: SparkSession, landing_root: str, out_dir: str, trigger: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    notes = to_envelope(table_stream(spark, landing_root, "inspection_logs", INSPECTION_LOGS,
                                     max_files_per_trigger), "inspection_logs")
    photos = to_envelope(table_stream(spark, landing_root, "image_raw", IMAGE_RAW, max_files_per_trigger),
                         "image_raw")
    writer = notes.unionByName(photos).writeStream.foreachBatch(
        lambda df, bid: activity_batch(df, bid, out_dir)).option(
        "checkpointLocation", f"{out_dir}/_checkpoints/activity")
    return with_trigger(writer, trigger).start()


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    inc = logs.read_log(spark, f"{out_dir}/increments", INCREMENTS)
    return inc.groupBy("property_id").agg(
        F.sum("note_rows").cast("bigint").alias("note_rows"),
        F.sum("new_notes").cast("bigint").alias("distinct_notes"),
        F.sum("photo_rows").cast("bigint").alias("photo_rows"),
        F.sum("new_photos").cast("bigint").alias("distinct_photos"),
        F.max("last_uploaded_at").alias("last_uploaded_at"))
