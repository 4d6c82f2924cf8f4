"""Evidence for an answer: photo captions with file checks, and per-property summary prompts.

``evidence_manifest`` turns any result with an image-name column into photo
evidence; ``summary_prompts`` builds one bounded prompt per group, and
``complete_prompts`` sends them to a caller's text model in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.schemas import SUMMARY_MAX_ROWS
from inspectra.session import ship_package

IMAGE_COLUMN = "image_name"


def _title(name: str) -> str:
    return name.replace("_", " ").title()


def evidence_manifest(result: DataFrame, files: DataFrame, image_column: str = IMAGE_COLUMN) -> DataFrame:
    """Per result row with a non-empty image name: its caption and whether the file exists.

    The image column is found without regard to case. The caption joins every
    other non-NULL column as ``**Title Cased Name:** value`` with `` | ``; a row
    with no such value is captioned with its image name.
    """
    col = next((c for c in result.columns if c.upper() == image_column.upper()), None)
    if col is None:
        raise ValueError(f"result has no {image_column} column")
    others = [c for c in result.columns if c != col]
    parts = [F.when(F.col(c).isNotNull(), F.concat(F.lit(f"**{_title(c)}:** "), F.col(c).cast("string")))
             for c in others]
    any_value = F.lit(False)
    for c in others:
        any_value = any_value | F.col(c).isNotNull()
    caption = F.when(any_value, F.concat_ws(" | ", *parts)).otherwise(F.col(col)) if others else F.col(col)
    rows = result.filter(F.col(col).isNotNull() & (F.col(col) != ""))
    stored = files.select(F.col("relative_path"), F.lit(True).alias("_found"))
    return (rows.join(stored, rows[col] == stored["relative_path"], "left")
            .select(F.col(col).alias("image_name"), caption.alias("caption"),
                    F.coalesce("_found", F.lit(False)).alias("file_found")))


DEFAULT_QUESTION = "Summarise the inspection findings of this property."


def data_note(n: F.Column, max_rows: int = SUMMARY_MAX_ROWS) -> F.Column:
    return F.when(n > max_rows, F.format_string(f"(Showing first {max_rows} of %d rows)", n)) \
        .otherwise(F.format_string("(Total: %d rows)", n))


def summary_prompts(findings: DataFrame, question: str = DEFAULT_QUESTION,
                    max_rows: int = SUMMARY_MAX_ROWS) -> DataFrame:
    """One prompt per property from its findings, capped at ``max_rows`` rows with a count note.

    Rows are ordered by severity (highest first, unweighted last), room, record,
    defect and source. ``row_number() <= max_rows`` lets Spark cut each group to
    its first rows before and after the shuffle, so a property with millions of
    findings still sends only a bounded number of rows to one task; the full
    count comes from a separate aggregation.
    """
    keyed = findings.filter(F.col("property_id").isNotNull())
    order = [F.col("severity").desc_nulls_last(), F.col("room_name").asc_nulls_first(),
             F.col("record_id").asc(), F.col("defect").asc(), F.col("source").asc()]
    ranked = keyed.withColumn("rank", F.row_number().over(Window.partitionBy("property_id").orderBy(*order)))
    line = F.concat_ws(" | ", F.coalesce(F.col("room_name"), F.lit("(no room)")), F.col("source"),
                       F.col("record_id"), F.col("defect"),
                       F.coalesce(F.col("severity").cast("string"), F.lit("unweighted")))
    top = ranked.filter(F.col("rank") <= max_rows).groupBy("property_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "rank", F.concat_ws("/", "record_id", "defect").alias("shown"), line.alias("line")))).alias("rows"))
    counts = keyed.groupBy("property_id").agg(F.count("*").alias("row_count"))
    joined = counts.join(top, "property_id")
    note = data_note(F.col("row_count"), max_rows)
    prompt = F.concat(
        F.lit("The owner of a property must decide what to repair first. From its inspection findings, name the "
              "most urgent repairs, the rooms they are in and what can wait.\n\nTask: " + question + "\n\nFindings "),
        note, F.lit(":\nroom | source | record | defect | severity\n"),
        F.array_join(F.transform("rows", lambda r: r["line"]), "\n"))
    return joined.select("property_id", F.col("row_count").cast("bigint"), note.alias("data_note"),
                         F.transform("rows", lambda r: r["shown"]).alias("shown"), prompt.alias("prompt"))


def complete_prompts(prompts: DataFrame, model: Callable[[list[str]], list[str]],
                     key: str = "property_id") -> DataFrame:
    """Complete each prompt with ``model`` (a batch function) on the executors.

    The model is called once per Arrow batch; a failing batch is retried row by
    row so one bad prompt yields its own error instead of failing the job.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = pdf["prompt"].tolist()
            try:
                outs, errs = list(model(texts)), [None] * len(texts)
            except Exception:
                outs, errs = [], []
                for t in texts:
                    try:
                        outs.append(model([t])[0])
                        errs.append(None)
                    except Exception as exc:
                        outs.append(None)
                        errs.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({key: pdf[key], "summary": outs, "error": errs})

    ship_package(prompts.sparkSession)
    return prompts.select(key, "prompt").mapInPandas(
        run, f"{key} string, summary string, error string")


def extractive_summary(prompts: list[str]) -> list[str]:
    """A stand-in text model: a short summary counting the defects listed in each prompt.

    It lets the summary job run end to end without a hosted model; replace it
    with a client of a real text-generation endpoint.
    """
    out = []
    for p in prompts:
        lines = p.split("room | source | record | defect | severity\n", 1)[-1].splitlines()
        counts: dict[str, int] = {}
        worst = None
        for ln in lines:
            cells = ln.split(" | ")
            if len(cells) != 5:
                continue
            counts[cells[3]] = counts.get(cells[3], 0) + 1
            if worst is None and cells[4] != "unweighted":
                worst = (cells[3], cells[0], cells[4])
        if not counts:
            out.append("No findings to summarise.")
            continue
        listed = ", ".join(f"{k} ({v})" for k, v in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0])))
        head = f"Most severe: {worst[0]} in {worst[1]} (weight {worst[2]}). " if worst else ""
        out.append(f"{head}Findings shown: {listed}.")
    return out
