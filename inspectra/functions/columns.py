"""Column expressions shared by the operators. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.schemas import HIGH_THRESHOLD, MEDIUM_THRESHOLD

MICROS_PER_HOUR = 3_600_000_000.0


def risk_band(total: Column, high=HIGH_THRESHOLD, medium=MEDIUM_THRESHOLD) -> Column:
    """Ordered bands with inclusive lower bounds; a NULL total falls through to Low."""
    return (F.when(total >= F.lit(high), "High")
            .when(total >= F.lit(medium), "Medium")
            .otherwise("Low"))


def blank(col: Column) -> Column:
    """NULL or exactly ''; whitespace is not blank."""
    return F.coalesce(col, F.lit("")) == ""


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours, with fractions."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_HOUR)


def id_text(col: Column) -> Column:
    """A numeric id in plain decimal digits."""
    return col.cast("string")


def photo_file_kind(content: Column) -> Column:
    """Classify file bytes: png, truncated_png, jpeg, empty or other.

    A complete PNG starts with the 8-byte signature and ends with the 12-byte
    IEND chunk; only the bytes decide, never the file name.
    """
    png_head = F.unhex(F.lit("89504E470D0A1A0A"))
    png_tail = F.unhex(F.lit("0000000049454E44AE426082"))
    jpeg_head = F.unhex(F.lit("FFD8FF"))
    size = F.octet_length(content)
    head8 = F.substring(content, 1, 8)
    tail12 = F.when(size >= 12, F.substring(content, -12, 12))
    return (F.when(size == 0, "empty")
            .when((head8 == png_head) & (size >= 20) & (tail12 == png_tail), "png")
            .when(head8 == png_head, "truncated_png")
            .when(F.substring(content, 1, 3) == jpeg_head, "jpeg")
            .otherwise("other"))


def small_dimension(df: DataFrame, max_rows: int = 100_000) -> tuple[DataFrame, bool]:
    """Return ``(df, True)`` with a broadcast hint when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a big table;
    beyond the bound the caller's plan keeps a shuffle join.
    """
    bounded = df.limit(max_rows + 1).count() <= max_rows
    return (F.broadcast(df), True) if bounded else (df, False)


LABELS_JSON_SCHEMA = "struct<labels: array<string>>"
SENTIMENT_JSON_SCHEMA = "struct<categories: array<struct<sentiment: string>>>"


def labels_from_json(text: Column) -> Column:
    """Label output stored as JSON text (``{"labels": [...]}``) as ``STRUCT<labels: ARRAY<STRING>>``.

    NULL, ``{}``, ``{"labels": []}`` and malformed text never fail: they give a
    NULL or empty list, so the first label is NULL.
    """
    return F.from_json(text, LABELS_JSON_SCHEMA, {"mode": "PERMISSIVE"})


def unreadable_json(text: Column, schema: str) -> Column:
    """Whether ``text`` is given but is no valid JSON of the form ``schema`` (a struct type)."""
    fields = f"{schema.removesuffix('>')}, _unread: string>"
    parsed = F.from_json(text, fields, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unread"})
    return text.isNotNull() & ((F.trim(text) == "") | parsed.getField("_unread").isNotNull())


def first_label(labels_struct: Column) -> Column:
    """The first label of a label struct, NULL when there is none."""
    return F.get(labels_struct.getField("labels"), 0)


def sentiment_from_json(text: Column) -> Column:
    """The first category's sentiment of a sentiment result stored as JSON text."""
    parsed = F.from_json(text, SENTIMENT_JSON_SCHEMA, {"mode": "PERMISSIVE"})
    return F.get(parsed.getField("categories"), 0).getField("sentiment")
