"""Data-quality reports over the landed records, labels, register and photo store.

They explain why a score looks the way it does: corrected notes, late landings,
label churn, orphans, unknown labels, photo names without files and so on.
Every report is a grouped aggregation or a semi/anti join on exact keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.functions.columns import MICROS_PER_HOUR, hours_between, id_text, photo_file_kind
from inspectra.operators.scoring import weight_table
from inspectra.schemas import ROOMS

LATE_HOURS = 48


def _is_late(hours: int = LATE_HOURS):
    return (F.unix_micros("uploaded_at") - F.unix_micros("inspected_at")) > F.lit(hours * MICROS_PER_HOUR)


def data_quality_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: rows, NULLs, empty strings and distinct non-NULL values.

    One aggregation per table computes every column's figures in a single scan.
    Binary values (file bytes) are counted by their SHA-256 digest and length,
    so the distinct count shuffles 32-byte keys instead of whole files.
    """
    out = None
    for table_name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count("*").alias("__rows")]
        for i, f in enumerate(fields):
            c = F.col(f.name)
            aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
            kind = f.dataType.typeName()
            aggs.append((F.count(F.when(c == "", 1)) if kind == "string" else F.lit(None).cast("bigint")).alias(f"e{i}"))
            if kind == "binary":
                c = F.when(c.isNotNull(), F.struct(F.sha2(c, 256), F.octet_length(c)))
            aggs.append((F.lit(None).cast("bigint") if kind == "struct" else F.count_distinct(c)).alias(f"d{i}"))
        row = df.agg(*aggs)
        entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                     F.col(f"n{i}").cast("bigint").alias("nulls"),
                                     F.col(f"e{i}").cast("bigint").alias("empty_strings"),
                                     F.col(f"d{i}").cast("bigint").alias("distinct_values"))
                            for i, f in enumerate(fields)])
        part = row.select(F.lit(table_name).alias("table_name"), F.col("__rows").cast("bigint").alias("row_count"),
                          F.explode(entries).alias("e")).select(
            "table_name", "e.column_name", "row_count", "e.nulls", "e.empty_strings", "e.distinct_values")
        out = part if out is None else out.unionByName(part)
    return out


def register_conflicts(register: DataFrame) -> DataFrame:
    """Property ids registered more than once: exact repeats versus differing details."""
    g = register.groupBy("property_id").agg(
        F.count("*").alias("register_rows"),
        F.count_distinct(F.struct("address", "owner_name")).alias("distinct_rows"))
    return g.filter("register_rows > 1").select(
        "property_id", F.col("register_rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
        (F.col("register_rows") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"))


def corrected_notes_report(logs: DataFrame) -> DataFrame:
    """Notes landed in more than one version, and whether room or property changed."""
    versions = logs.distinct()
    g = versions.groupBy("inspection_id").agg(
        F.count("*").alias("versions"),
        F.min("uploaded_at").alias("first_uploaded_at"),
        F.max("uploaded_at").alias("last_uploaded_at"),
        F.count_distinct(F.struct("room_name")).alias("rooms"),
        F.count_distinct(F.struct("property_id")).alias("props"))
    return g.filter("versions > 1").select(
        "inspection_id", F.col("versions").cast("bigint"), "first_uploaded_at", "last_uploaded_at",
        (F.col("rooms") > 1).alias("room_changed"), (F.col("props") > 1).alias("property_changed"))


def late_notes(logs: DataFrame, hours: int = LATE_HOURS) -> DataFrame:
    """Distinct landed note rows that arrived more than ``hours`` after they were written."""
    return logs.filter(_is_late(hours)).distinct().select(
        "inspection_id", "property_id", "inspected_at", "uploaded_at",
        hours_between(F.col("inspected_at"), F.col("uploaded_at")).alias("delay_hours"))


def daily_landing_volume(logs: DataFrame, images: DataFrame, hours: int = LATE_HOURS) -> DataFrame:
    """Rows landed per UTC day and source, with late notes counted."""
    notes = logs.select(F.to_date("uploaded_at").alias("landing_date"), F.lit("note").alias("source"),
                        _is_late(hours).cast("int").alias("late"))
    photos = images.select(F.to_date("uploaded_at").alias("landing_date"), F.lit("photo").alias("source"),
                           F.lit(None).cast("int").alias("late"))
    return notes.unionByName(photos).groupBy("landing_date", "source").agg(
        F.count("*").alias("rows_landed"), F.sum("late").cast("bigint").alias("late_rows"))


def room_name_variants(notes: DataFrame, images: DataFrame, rooms: list[str] = ROOMS) -> DataFrame:
    """Stored room names other than the standard five, per source."""
    def part(df, source):
        return df.select(F.lit(source).alias("source"), "room_name", "property_id")

    both = part(notes, "note").unionByName(part(images, "photo"))
    odd = both.filter(F.col("room_name").isNull() | ~F.col("room_name").isin(rooms))
    return odd.groupBy("source", "room_name").agg(
        F.count("*").alias("records"), F.count_distinct("property_id").alias("properties"))


def _label_set(labels):
    return F.array_sort(F.array_distinct(labels))


def label_churn(note_issues: DataFrame, photo_issues: DataFrame) -> DataFrame:
    """Notes and photos labelled more than once with different label sets."""
    notes = note_issues.select(F.lit("note").alias("source"), id_text(F.col("inspection_id")).alias("record_id"),
                               _label_set(F.col("note_defect.labels")).alias("s"), "labeled_at")
    photos = photo_issues.filter(F.col("image_name").isNotNull()).select(
        F.lit("photo").alias("source"), F.col("image_name").alias("record_id"),
        _label_set(F.col("image_defect.labels")).alias("s"), "labeled_at")
    g = notes.unionByName(photos).groupBy("source", "record_id").agg(
        F.count("*").alias("label_rows"),
        F.count_distinct(F.struct("s")).alias("label_sets"),
        F.min("labeled_at").alias("first_labeled_at"),
        F.max("labeled_at").alias("last_labeled_at"))
    return g.filter("label_sets > 1").select(
        "source", "record_id", F.col("label_rows").cast("bigint"), F.col("label_sets").cast("bigint"),
        "first_labeled_at", "last_labeled_at")


def orphan_label_rows(logs: DataFrame, note_issues: DataFrame, images: DataFrame,
                      photo_issues: DataFrame) -> DataFrame:
    """Label rows whose note or photo record does not exist."""
    note_orphans = note_issues.join(logs.select("inspection_id"), "inspection_id", "left_anti").select(
        F.lit("note").alias("source"), id_text(F.col("inspection_id")).alias("record_id"), "labeled_at")
    names = images.select("image_name").filter(F.col("image_name").isNotNull())
    photo_orphans = photo_issues.join(names, "image_name", "left_anti").select(
        F.lit("photo").alias("source"), F.col("image_name").alias("record_id"), "labeled_at")
    return note_orphans.unionByName(photo_orphans).groupBy("source", "record_id").agg(
        F.count("*").alias("label_rows"), F.max("labeled_at").alias("last_labeled_at"))


def unknown_defect_labels(note_issues: DataFrame, photo_issues: DataFrame, weights: DataFrame) -> DataFrame:
    """Stored label elements that match no weight (NULL included), per source."""
    def elements(df, source, col):
        return (df.select(F.col(f"{col}.labels").alias("labels"))
                .withColumn("row_id", F.monotonically_increasing_id())
                .select(F.lit(source).alias("source"), "row_id", F.explode("labels").alias("label")))

    els = elements(note_issues, "note", "note_defect").unionByName(elements(photo_issues, "photo", "image_defect"))
    w = weight_table(weights)
    unknown = els.join(w.select("defect_key"), F.lower("label") == F.col("defect_key"), "left_anti")
    per_row = unknown.groupBy("source", "label", "row_id").agg(F.count("*").alias("n"))
    return per_row.groupBy("source", "label").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count("*").alias("label_rows"))


def unlabelled_backlog(notes: DataFrame, note_labels: DataFrame, images: DataFrame,
                       photo_labels: DataFrame) -> DataFrame:
    """Current notes and photo records that have no label row yet."""
    note_part = notes.join(note_labels.select("inspection_id"), "inspection_id", "left_anti").select(
        F.lit("note").alias("source"), id_text(F.col("inspection_id")).alias("record_id"),
        "property_id", F.col("uploaded_at").alias("first_uploaded_at"))
    photo_part = (images.filter(F.col("image_name").isNotNull())
                  .join(photo_labels.select("image_name"), "image_name", "left_anti")
                  .groupBy("image_name", "property_id").agg(F.min("uploaded_at").alias("first_uploaded_at"))
                  .select(F.lit("photo").alias("source"), F.col("image_name").alias("record_id"),
                          "property_id", "first_uploaded_at"))
    return note_part.unionByName(photo_part)


def shared_image_names(images: DataFrame) -> DataFrame:
    """Photo names recorded under two or more properties."""
    named = images.filter(F.col("image_name").isNotNull() & (F.col("image_name") != ""))
    records = named.groupBy("image_name").agg(F.count("*").alias("records"))
    props = (named.filter(F.col("property_id").isNotNull()).select("image_name", "property_id").distinct()
             .groupBy("image_name").agg(F.count("*").alias("properties"),
                                        F.array_sort(F.collect_list("property_id")).alias("property_ids"))
             .filter("properties >= 2"))
    return props.join(records, "image_name").select(
        "image_name", F.col("properties").cast("bigint"), "property_ids", F.col("records").cast("bigint"))


def _path_suffixes(path):
    """Every tail of a path that follows a '/'."""
    parts = F.split(path, "/")
    n = F.size(parts)
    return F.transform(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                       lambda i: F.array_join(F.slice(parts, i, n), "/"))


def missing_photo_files(images: DataFrame, files: DataFrame) -> DataFrame:
    """Photo names with no file at exactly that path, with case-variant and folder hints."""
    names = (images.filter(F.col("image_name").isNotNull() & (F.col("image_name") != ""))
             .groupBy("image_name").agg(F.count("*").alias("records")))
    paths = files.select("relative_path")
    missing = names.join(paths, names["image_name"] == paths["relative_path"], "left_anti")
    lowered = paths.select(F.lower("relative_path").alias("lp")).distinct()
    tails = (paths.filter(F.col("relative_path").contains("/"))
             .select(F.explode(_path_suffixes(F.col("relative_path"))).alias("tail")).distinct())
    return (missing
            .join(lowered.withColumn("cv", F.lit(True)), F.lower("image_name") == F.col("lp"), "left")
            .join(tails.withColumn("ff", F.lit(True)), F.col("image_name") == F.col("tail"), "left")
            .select("image_name", F.col("records").cast("bigint"),
                    F.coalesce("cv", F.lit(False)).alias("case_variant_file"),
                    F.coalesce("ff", F.lit(False)).alias("folder_file")))


def list_photo_store(files: DataFrame) -> DataFrame:
    """Every stored file with its path, size and modification time."""
    return files.select("relative_path", F.octet_length("content").cast("bigint").alias("size_bytes"),
                        "last_modified")


def unreferenced_store_files(images: DataFrame, files: DataFrame) -> DataFrame:
    """Stored files that no photo record names exactly."""
    names = images.select(F.col("image_name").alias("relative_path")).filter(F.col("relative_path").isNotNull())
    return list_photo_store(files).join(names, "relative_path", "left_anti")


def photo_file_integrity(files: DataFrame) -> DataFrame:
    """Classify each stored file by its bytes."""
    return files.select("relative_path", F.octet_length("content").cast("bigint").alias("size_bytes"),
                        photo_file_kind(F.col("content")).alias("kind"))


def duplicate_photo_content(files: DataFrame) -> DataFrame:
    """Files whose bytes equal another file's, with the group's first path and size.

    Files are equal if their SHA-256 digests and lengths are, so the bytes are
    read where they lie and never shuffled.
    """
    keyed = files.filter(F.octet_length("content") > 0).select(
        "relative_path", F.sha2("content", 256).alias("digest"), F.octet_length("content").alias("size"))
    groups = keyed.groupBy("digest", "size").agg(
        F.min("relative_path").alias("group_first_path"), F.count("*").alias("group_size"))
    return keyed.join(groups.filter("group_size > 1"), ["digest", "size"]).select(
        "relative_path", "group_first_path", F.col("group_size").cast("bigint"))
