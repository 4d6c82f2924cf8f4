"""Upkeep of property ids: file evidence under registered ids, and erase properties on request.

Ids are compared folded: lower-cased and without leading and trailing spaces.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.functions.columns import small_dimension
from inspectra.operators.current import current_notes
from inspectra.plans import scoring_job
from inspectra.plans.scoring_sql import scoring_ctes
from inspectra.sources.tables import InspectionTables, table_path

RECONCILE_PROPERTY_IDS_SQL = f"""
WITH registered AS (SELECT DISTINCT property_id FROM property_register),
strays AS (
  SELECT property_id FROM image_raw UNION SELECT property_id FROM inspection_logs
  EXCEPT SELECT property_id FROM registered),
matches AS (
  SELECT s.property_id, CASE WHEN COUNT(r.property_id) = 1 THEN MAX(r.property_id) END AS registered_id
  FROM strays s LEFT JOIN registered r ON LOWER(TRIM(s.property_id)) = LOWER(TRIM(r.property_id))
  WHERE s.property_id IS NOT NULL GROUP BY s.property_id),
moved_logs AS (
  SELECT l.* REPLACE (COALESCE(m.registered_id, l.property_id) AS property_id)
  FROM inspection_logs l LEFT JOIN matches m ON l.property_id = m.property_id),
moved_images AS (
  SELECT i.* REPLACE (COALESCE(m.registered_id, i.property_id) AS property_id)
  FROM image_raw i LEFT JOIN matches m ON i.property_id = m.property_id),
{scoring_ctes()},
{scoring_ctes("after_", logs="moved_logs", images="moved_images")}
SELECT m.property_id, m.registered_id,
       (SELECT COUNT(*) FROM current_notes n WHERE n.property_id = m.property_id) AS notes,
       (SELECT COUNT(DISTINCT image_name) FROM image_raw i WHERE i.property_id = m.property_id) AS photos,
       b.total_property_severity_score AS total_before, a.total_property_severity_score AS total_after
FROM matches m
LEFT JOIN property_risk_scores b ON b.property_id = m.registered_id
LEFT JOIN after_property_risk_scores a ON a.property_id = m.registered_id
"""


def folded(property_id: Column) -> Column:
    return F.lower(F.trim(property_id))


def stray_ids(tables: InspectionTables) -> DataFrame:
    """Ids of notes and photos that the register lacks, with the one registered id they fold to, if any."""
    registered = tables.property_register.select("property_id").distinct()
    used = (tables.image_raw.select("property_id").distinct()
            .unionByName(tables.inspection_logs.select("property_id").distinct()).distinct())
    by_key = (registered.groupBy(folded(F.col("property_id")).alias("id_key"))
              .agg(F.min("property_id").alias("registered_id"), F.count("*").alias("ids"))
              .filter("ids = 1").drop("ids"))
    return (used.filter("property_id IS NOT NULL").join(registered, "property_id", "left_anti")
            .withColumn("id_key", folded(F.col("property_id")))
            .join(by_key, "id_key", "left").select("property_id", "registered_id"))


def with_registered_ids(records: DataFrame, strays: DataFrame) -> DataFrame:
    """``records`` with stray property ids replaced by their registered ones."""
    known, _ = small_dimension(strays.filter("registered_id IS NOT NULL"))
    return (records.join(known, "property_id", "left")
            .withColumn("property_id", F.coalesce("registered_id", "property_id")).select(records.columns))


def reconcile_property_ids(spark: SparkSession, tables: InspectionTables, out_dir: str) -> DataFrame:
    """Write note and photo records with registered ids below ``out_dir``; report every stray id.

    The report counts the current notes and distinct photos of each stray id and
    gives the registered property's total score before and after the move.
    """
    strays = _written(spark, stray_ids(tables), f"{out_dir}/stray_ids.parquet")
    moved = replace(tables, **{
        name: _written(spark, with_registered_ids(getattr(tables, name), strays), table_path(out_dir, name))
        for name in ("inspection_logs", "image_raw")})
    notes, _ = current_notes(tables.inspection_logs)
    notes = notes.groupBy("property_id").agg(F.count("*").alias("notes"))
    photos = tables.image_raw.groupBy("property_id").agg(F.count_distinct("image_name").alias("photos"))

    def totals(of: InspectionTables, name: str) -> DataFrame:
        return scoring_job.compute_scores(of).property_scores.select(
            F.col("property_id").alias("registered_id"), F.col("total_property_severity_score").alias(name))

    return (strays.join(notes, "property_id", "left").join(photos, "property_id", "left")
            .join(totals(tables, "total_before"), "registered_id", "left")
            .join(totals(moved, "total_after"), "registered_id", "left")
            .select("property_id", "registered_id", F.coalesce("notes", F.lit(0)).alias("notes"),
                    F.coalesce("photos", F.lit(0)).alias("photos"), "total_before", "total_after"))


def _only_erased(records: DataFrame, erased: DataFrame, key: Column) -> DataFrame:
    """Keys that only records of erased properties carry."""
    return (records.withColumn("id_key", folded(F.col("property_id")))
            .join(erased.withColumn("is_erased", F.lit(True)), "id_key", "left")
            .groupBy(key.alias("key")).agg(F.every(F.coalesce("is_erased", F.lit(False))).alias("gone"))
            .filter("gone AND key IS NOT NULL").select("key"))


def _without(rows: DataFrame, keys: DataFrame, key: Column) -> DataFrame:
    """``rows`` whose ``key`` is not among ``keys``; the rows themselves stay in place if ``keys`` are few."""
    few, _ = small_dimension(keys)
    return rows.withColumn("_key", key).join(few.toDF("_key"), "_key", "left_anti").select(rows.columns)


def erase_properties(spark: SparkSession, tables: InspectionTables, ids: DataFrame, out_dir: str) -> DataFrame:
    """Write all tables without the properties in ``ids`` below ``out_dir``, and the scores of what remains.

    Labels and photo files go only if no remaining note or photo record uses
    them. Returns the rows before and the rows erased for each table.
    """
    erased = ids.select(folded(F.col("property_id")).alias("id_key")).filter("id_key IS NOT NULL").distinct()
    property_key = folded(F.col("property_id"))
    named = tables.image_raw.filter("image_name != ''")
    file_name = F.lower(F.substring_index("relative_path", "/", -1))
    remaining = {
        "property_register": _without(tables.property_register, erased, property_key),
        "inspection_logs": _without(tables.inspection_logs, erased, property_key),
        "image_raw": _without(tables.image_raw, erased, property_key),
        "inspection_logs_issues": _without(
            tables.inspection_logs_issues,
            _only_erased(tables.inspection_logs, erased, F.col("inspection_id")), F.col("inspection_id")),
        "image_issues": _without(
            tables.image_issues, _only_erased(named, erased, F.col("image_name")), F.col("image_name")),
        "stage_files": _without(
            tables.stage_files, _only_erased(named, erased, F.lower("image_name")), file_name),
    }
    kept = {name: _written(spark, rows, table_path(out_dir, name)) for name, rows in remaining.items()}
    scoring_job.write_scores(spark, scoring_job.compute_scores(replace(tables, **kept)), f"{out_dir}/scores")

    report = None
    for name, rows in kept.items():
        before = getattr(tables, name).agg(F.count("*").alias("rows_before"), F.count("*").alias("rows_erased"))
        after = rows.agg(F.lit(0).cast("bigint").alias("rows_before"), (-F.count("*")).alias("rows_erased"))
        both = before.unionByName(after).select(F.lit(name).alias("table_name"), "*")
        report = both if report is None else report.unionByName(both)
    return report.groupBy("table_name").agg(F.sum("rows_before").alias("rows_before"),
                                            F.sum("rows_erased").alias("rows_erased"))


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
