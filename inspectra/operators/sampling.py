"""Seeded, exact-size stratified sampling without a per-stratum sort.

Each row gets a pseudo-random 64-bit order key from a hash of (seed, id), so a
row's chance of selection is the same within its stratum and the same seed
always draws the same rows. Stratum ``s`` with ``n`` rows keeps its
``k = ceil(fraction * n)`` smallest keys.

Finding the k-th smallest key does not sort a stratum in one task: a histogram
over the top 16 bits of the key (at most 65,536 cells per stratum) locates the
cell that holds the k-th key; cells below it are taken whole and only the rows
of that one boundary cell (about n / 65,536 of them) are ranked.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions.columns import small_dimension

CELL_BITS = 16


def stratified_sample(df: DataFrame, strata: str, id_col: str, fraction: float, seed: int) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` rows of each stratum, chosen uniformly by a seeded hash."""
    keyed = df.withColumn("_u", F.xxhash64(F.lit(int(seed)), F.col(id_col))) \
              .withColumn("_cell", F.shiftright("_u", 64 - CELL_BITS))
    hist = keyed.groupBy(strata, "_cell").agg(F.count("*").alias("_c"))
    w = Window.partitionBy(strata).orderBy("_cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_cum", F.sum("_c").over(w)) \
              .withColumn("_n", F.sum("_c").over(Window.partitionBy(strata)))
    k = F.ceil(F.col("_n").cast("decimal(38,0)") * F.lit(Decimal(str(fraction)))).cast("bigint")
    cum = cum.withColumn("_k", k)
    boundary = (cum.filter((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
                .select(strata, F.col("_cell").alias("_bcell"), (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_need")))
    boundary, _ = small_dimension(boundary)
    marked = keyed.join(boundary, strata)
    whole = marked.filter(F.col("_cell") < F.col("_bcell"))
    edge = marked.filter(F.col("_cell") == F.col("_bcell"))
    edge = edge.withColumn("_r", F.row_number().over(
        Window.partitionBy(strata).orderBy("_u", id_col))).filter(F.col("_r") <= F.col("_need"))
    cols = df.columns
    return whole.select(*cols).unionByName(edge.select(*cols))
