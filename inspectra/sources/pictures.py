"""Decode photos of any common format (JPEG, PNG and others).

``stored_pictures`` opens a photo store with Spark's ``image`` source, which reads files. ``decoded`` is for photos
whose bytes lie in a table: a function in Java (``java/DecodePicture.java``) decodes each where it is, with the same
result. After a change to it, compile it against Spark's jars and pack it as ``java/pictures.jar``.
"""

from __future__ import annotations

import functools
import os
import pkgutil
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.functions.png import features_of_each
from inspectra.session import ship_package
from inspectra.sources.photo_store import relative_path

PICTURE = "image.height, image.width, image.nChannels AS channels, image.data"


def stored_pictures(spark: SparkSession, root: str) -> DataFrame:
    """``relative_path`` and ``picture`` of every readable photo below ``root``."""
    files = spark.read.format("image").option("recursiveFileLookup", "true").option("dropInvalid", "true").load(root)
    path = F.url_decode(F.regexp_replace("image.origin", r"\+", "%2B"))
    return files.select(relative_path(path, root).alias("relative_path"), F.expr(f"struct({PICTURE})").alias("picture"))


@functools.cache
def _decoder_jar() -> str:
    """A copy of the decoder's jar as a file, as the package itself may be imported from an archive."""
    path = os.path.join(tempfile.mkdtemp(prefix="inspectra-jar-"), "pictures.jar")
    with open(path, "wb") as f:
        f.write(pkgutil.get_data("inspectra.sources", "java/pictures.jar"))
    return path


def decoded(spark: SparkSession, content: Column) -> Column:
    """The ``picture`` in a photo's bytes; NULL if they can't be decoded."""
    spark.sql(f"ADD JAR '{_decoder_jar()}'")
    spark.udf.registerJavaFunction("decode_picture", "inspectra.DecodePicture",
                                   "height int, width int, channels int, data binary")
    return F.call_function("decode_picture", content)


def _pixels(picture: pd.DataFrame):
    """The pixels of each picture, height x width x RGB; grey counts as three equal colours, transparency is ignored."""
    for height, width, channels, data in zip(picture.height, picture.width, picture.channels, picture.data):
        pixels = np.frombuffer(data, np.uint8).reshape(height, width, channels)
        yield np.repeat(pixels, 3, axis=2) if channels == 1 else pixels[:, :, 2::-1]


def exposure(picture: Column) -> Column:
    """``brightness`` (mean of all colours) and ``contrast`` (deviation of the pixels' grey value), 0 to 255.

    Both are NULL where there is no picture.
    """

    @F.pandas_udf("brightness double, contrast double")
    def measure(pictures: pd.DataFrame) -> pd.DataFrame:
        shown = pictures.dropna().astype({"height": int, "width": int, "channels": int})
        grey = [pixels.mean(axis=2) for pixels in _pixels(shown)]
        return pd.DataFrame({"brightness": [g.mean() for g in grey], "contrast": [g.std() for g in grey]},
                            index=shown.index, dtype="float64").reindex(pictures.index)

    return measure.asNondeterministic()(picture)


def picture_pixels(pictures: DataFrame) -> DataFrame:
    """The features by which the photo models label a picture, as ``pixels`` in place of ``picture``."""
    ship_package(pictures.sparkSession)

    @F.pandas_udf("array<float>")
    def reduce(column: pd.DataFrame) -> pd.Series:
        return features_of_each(_pixels(column))

    return pictures.withColumn("pixels", reduce.asNondeterministic()(F.col("picture"))).drop("picture")
