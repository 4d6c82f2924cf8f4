"""Find photos that show the same picture although their bytes differ, such as resized or newly saved ones.

Each picture is reduced to 192 bits (see ``functions.png.picture_layout``), in which copies differ little and other
pictures a lot. Two pictures are compared if they agree in one of 36 samples of 32 bits, which holds for all but about
one copy in 150. Each sample is spread over the whole picture: neighbouring bits often agree, as many rooms are light
above and dark below, and would bring together pictures that have nothing else in common.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions.png import picture_layout
from inspectra.session import ship_package

BITS = ["red", "green", "blue"]
#: Copies differ in up to this many of the 192 bits.
MOST_DIFFERENT = 20
#: Bits in a sample, and how often all 192 bits are dealt into samples.
SAMPLE_BITS, DEALS = 32, 6


def _samples() -> Column:
    """One hash per sample of bits, the same in all pictures that agree in it."""
    rng, hashes = random.Random(5), []
    for _ in range(DEALS):
        dealt = rng.sample(range(192), 192)
        for k in range(0, 192, SAMPLE_BITS):
            chosen = [sum(1 << bit % 64 for bit in dealt[k:k + SAMPLE_BITS] if bit // 64 == c) for c in range(3)]
            masks = [F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long") for mask in chosen]
            hashes.append(F.xxhash64(F.lit(len(hashes)), *(F.col(c).bitwiseAND(m) for c, m in zip(BITS, masks))))
    return F.array(*hashes)


def _same_picture(other: str) -> Column:
    differs = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"{other}.{c}"))) for c in BITS), F.lit(0))
    return differs.between(1, MOST_DIFFERENT)


def recycled_photos(files: DataFrame) -> DataFrame:
    """``relative_path`` of each PNG that shows the picture of another one, and that one as ``partner_path``.

    Only one partner is given, however many there are, so no group of copies is expanded into pairs. Files with the
    same bits are partners at once. The rest are first compared with two pictures of each sample they share, and only
    those left without a partner with all pictures that share one. Unreadable files are passed over.
    """
    ship_package(files.sparkSession)
    prints = (files.select("relative_path", picture_layout(F.col("content")).alias("p")).select("relative_path", "p.*")
              .filter(F.col("red").isNotNull()).checkpoint())
    pictures = (prints.groupBy(*BITS).agg(F.min("relative_path").alias("low"), F.max("relative_path").alias("high"))
                .withColumn("picture", F.xxhash64(*BITS)).checkpoint())
    alike = Window.partitionBy("sample")
    shared = (pictures.select("picture", F.explode(_samples()).alias("sample"))
              .select("picture", "sample", F.min("picture").over(alike).alias("first"), F.max("picture").over(alike).alias("last"))
              .filter("first < last").checkpoint())
    other = pictures.select(F.col("picture").alias("other_picture"), F.struct("low", *BITS).alias("other"))
    found = (shared.select("picture", F.explode(F.array("first", "last")).alias("other_picture"))
             .filter("picture != other_picture").distinct().join(pictures, "picture").join(other, "other_picture")
             .filter(_same_picture("other")).groupBy(*BITS).agg(F.min("other.low").alias("near")).checkpoint())
    alone = pictures.filter("low = high").join(found, BITS, "left_anti").select("picture", *BITS)
    others = shared.select("sample", F.col("picture").alias("other_picture")).join(other, "other_picture")
    late = (shared.select("picture", "sample").join(alone, "picture").join(others, "sample").filter(_same_picture("other"))
            .groupBy(*BITS).agg(F.min("other.low").alias("late")))
    partners = pictures.join(found, BITS, "left").join(late, BITS, "left")
    partner = F.when(F.col("low") == F.col("high"), F.coalesce("near", "late")).when(
        F.col("relative_path") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    return prints.join(partners, BITS).select("relative_path", partner.alias("partner_path")).filter(
        F.col("partner_path").isNotNull())
