"""Land the JSON responses of the note labelling models in the typed note label table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.functions.columns import (
    LABELS_JSON_SCHEMA, SENTIMENT_JSON_SCHEMA, labels_from_json, sentiment_from_json, unreadable_json)
from inspectra.sources.tables import append_by_name, create_table, read_table, table_path


def land_note_responses(spark: SparkSession, responses: DataFrame, out_dir: str) -> DataFrame:
    """Append readable responses to the note label table below ``out_dir`` and return that table.

    ``responses`` has ``inspection_id``, ``inspector_notes``, ``labeled_at`` and
    the JSON texts ``defect_response`` and ``sentiment_response``, in any column
    order. A NULL response gives a NULL label. If either text is no valid JSON
    of the expected form, the row goes to ``unreadable_responses`` as it came.
    """
    bad = (unreadable_json(F.col("defect_response"), LABELS_JSON_SCHEMA)
           | unreadable_json(F.col("sentiment_response"), SENTIMENT_JSON_SCHEMA))
    responses.filter(bad).write.mode("append").parquet(f"{out_dir}/unreadable_responses")
    create_table(spark, table_path(out_dir, "inspection_logs_issues"), "inspection_logs_issues")
    labels = responses.filter(~bad).select(
        "inspection_id", "inspector_notes", "labeled_at",
        labels_from_json(F.col("defect_response")).alias("note_defect"),
        sentiment_from_json(F.col("sentiment_response")).alias("note_sentiment"))
    append_by_name(labels, table_path(out_dir, "inspection_logs_issues"), "inspection_logs_issues")
    return read_table(spark, out_dir, "inspection_logs_issues")
