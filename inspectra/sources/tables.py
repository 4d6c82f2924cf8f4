"""Reading the stored inspection tables.

Each table is a Parquet dataset named ``<name>.parquet`` below a root folder.
Tables are read with their declared schema, so a job never depends on schema
inference and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under its declared schema (if it has one)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


@dataclass
class InspectionTables:
    """The seven stored tables of the inspection service, as lazy DataFrames."""

    property_register: DataFrame
    inspection_logs: DataFrame
    inspection_logs_issues: DataFrame
    image_raw: DataFrame
    image_issues: DataFrame
    stage_files: DataFrame
    defect_weights: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "InspectionTables":
        return cls(**{name: read_table(spark, root, name) for name in TABLE_SCHEMAS})


def create_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Create an empty table with the declared schema of ``name`` at ``path``; a table already there stays."""
    empty = spark.createDataFrame([], TABLE_SCHEMAS[name])
    empty.write.mode("ignore").parquet(path)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def append_by_name(df: DataFrame, path: str, name: str) -> None:
    """Append rows to a table by column name, in the declared column order and types.

    Columns missing from ``df`` are written as NULL; the source's own column
    order never matters.
    """
    schema = TABLE_SCHEMAS[name]
    cols = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    df.select(*cols).write.mode("append").parquet(path)
