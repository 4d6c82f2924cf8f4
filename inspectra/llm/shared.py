"""Helpers that several corpus operators use: Arrow batch sizes, stored intermediate tables, checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.session import new_run_dir, ship_package

#: Rows and bytes that one Arrow batch may carry to a Python worker, so that long texts can't fill its memory.
BATCH_ROWS, BATCH_BYTES = 4000, 4 << 20

#: Ids that may be broadcast as a filter (at most 16 MB); larger sets are joined with a shuffle.
BROADCAST_IDS = 2_000_000


def prepare_python(spark: SparkSession) -> None:
    """Bound the Arrow batches and make the package importable in the Python workers of a local session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    ship_package(spark)


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back: computed once, safe when executors are lost."""
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}/table"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def keep_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in the stored table ``ids``; broadcast only if its row count is small."""
    return df.join(small(ids, BROADCAST_IDS), column, "left_semi")


def small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` rows; otherwise Spark joins it with a shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
