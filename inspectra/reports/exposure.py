"""Check photos before they are labelled: their size, how bright they are and how much they show."""

from __future__ import annotations

import struct

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.functions.png import SIGNATURE
from inspectra.session import ship_package
from inspectra.sources import pictures

#: JPEG markers without a length: restarts and the start of an image.
BARE_MARKERS = {0x01, *range(0xD0, 0xD9)}
END = 0xD9


def has_end(data: bytes) -> bool:
    """Whether a JPEG or PNG reaches its end marker; previews inside the header don't count, bytes after it neither."""
    if data.startswith(SIGNATURE):
        at = 8
        while at + 12 <= len(data):
            length, kind = struct.unpack_from(">I4s", data, at)
            at += 12 + length
            if kind == b"IEND":
                return at <= len(data)
        return False
    if not data.startswith(b"\xff\xd8"):
        return False
    at = 2
    while 0 <= at < len(data) - 1:
        marker = data[at + 1]
        if data[at] != 0xFF or marker in (0x00, 0xFF):
            at = data.find(b"\xff", at + 1)
        elif marker == END:
            return True
        elif marker in BARE_MARKERS:
            at += 2
        elif at + 4 > len(data):
            return False
        else:
            at += 2 + struct.unpack_from(">H", data, at + 2)[0]
    return False


def is_whole(content: Column) -> Column:
    check = F.pandas_udf(lambda column: column.map(lambda data: data is not None and has_end(bytes(data))), "boolean")
    return check.asNondeterministic()(content)


def photo_exposure(photos: DataFrame) -> DataFrame:
    """One row per photo: ``width``, ``height``, ``brightness`` and ``contrast``, all NULL if it can't be read whole.

    Brightness is the mean of all colours, contrast the standard deviation of the pixels' mean colour, both from 0 to
    255. The format is taken from the bytes, never from the name.
    """
    spark = photos.sparkSession
    ship_package(spark)
    whole = F.when(is_whole(F.col("content")), F.col("content"))
    return (photos.select("photo_path", "property_id", whole.alias("content"))
            .select("photo_path", "property_id", pictures.decoded(spark, F.col("content")).alias("picture"))
            .select("photo_path", "property_id", "picture.width", "picture.height",
                    pictures.exposure(F.col("picture")).alias("e"))
            .select("photo_path", "property_id", "width", "height", "e.brightness", "e.contrast"))
