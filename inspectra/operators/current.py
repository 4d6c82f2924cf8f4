"""Latest-wins merge of landed or labelled rows by key.

Notes land again when corrected, and the labelling service relabels notes and
photos; the current state of a key is the row with the greatest landing or
labelling time. Two differing rows that share that greatest time are a
conflict: the key is withheld and reported instead of picking one at random.

The merge is one aggregation per key: it keeps the full row with the
largest ``(time, fingerprint)`` and only the fingerprint with the largest time
and smallest fingerprint. If both fingerprints agree, the key has one winner;
otherwise it is a conflict. ``max`` and ``min`` combine map-side, so a key
landed millions of times still sends one partial row per task, exact repeats
cancel without a separate ``distinct``, and each row crosses the shuffle once.
The fingerprint is a 96-bit pair of independent hashes of all non-key columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_value(col: Column) -> Column:
    return F.unix_micros(col)


def fingerprint(df: DataFrame, cols: list[str]) -> Column:
    """A 96-bit fingerprint of the values of ``cols`` (two independent hashes).

    Hash functions skip NULLs, so a flag per column tells which are NULL, and
    lists and structs are hashed as JSON that spells out theirs.
    """
    nested = {f.name for f in df.schema if f.dataType.typeName() in ("array", "map", "struct")}
    values = [F.to_json(F.struct(c), {"ignoreNullFields": "false"}) if c in nested else F.col(c) for c in cols]
    values += [F.col(c).isNull() for c in cols]
    return F.struct(F.xxhash64(*values).alias("h1"), F.hash(*values).alias("h2"))


def merge_latest(df: DataFrame, key: list[str] | str, order_col: str,
                 columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Return ``(current, conflicts)`` for rows of ``df`` merged by ``key``.

    ``current`` has the columns of ``df`` with one row per key whose latest rows
    agree. ``conflicts`` has the same columns and holds the distinct rows of
    each conflicting key at its latest time. Merging ``current``, ``conflicts``
    and new rows again gives exactly the result of merging all rows ever seen,
    so the merge can run batch by batch.

    With ``columns``, ``current`` has only these; rows that differ in others still conflict.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    columns = columns or df.columns
    kept = [c for c in columns if c not in keys]
    t = _order_value(F.col(order_col))
    fp = fingerprint(df, others)
    merged = df.groupBy(*keys).agg(
        F.max(F.struct(t.alias("t"), fp.alias("f"), F.struct(*[F.col(c) for c in kept]).alias("r"))).alias("hi"),
        F.min(F.struct((-t).alias("t"), fp.alias("f"))).alias("lo"),
    )
    agree = F.col("hi.f") == F.col("lo.f")
    current = merged.filter(agree).select(*keys, *[F.col(f"hi.r.{c}").alias(c) for c in kept])
    tied = merged.filter(~agree).select(*keys, F.col("hi.t").alias("_t"))
    conflicts = (df.join(tied, keys)
                 .filter(_order_value(F.col(order_col)) == F.col("_t")).drop("_t").distinct())
    return current.select(*columns), conflicts.select(*df.columns)


def current_notes(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest landing of each note by ``inspection_id``."""
    return merge_latest(logs, "inspection_id", "uploaded_at")


def current_note_labels(issues: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest labelling of each note by ``inspection_id``."""
    return merge_latest(issues, "inspection_id", "labeled_at")


def current_photo_labels(issues: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest labelling of each photo by ``image_name``; rows without a name match nothing."""
    named = issues.filter(F.col("image_name").isNotNull())
    current, conflicts = merge_latest(named, "image_name", "labeled_at")
    cols = ["image_name"] + [c for c in issues.columns if c != "image_name"]
    return current.select(*cols), conflicts


def as_of(df: DataFrame, time_col: str, cutoff) -> DataFrame:
    """Rows landed or labelled at or before ``cutoff``."""
    return df.filter(F.col(time_col) <= F.lit(cutoff).cast("timestamp"))
