"""Declared table schemas and the default scoring policy."""

from __future__ import annotations

from pyspark.sql import types as T

LABELS = T.StructType([T.StructField("labels", T.ArrayType(T.StringType()))])

PROPERTY_REGISTER = T.StructType([
    T.StructField("property_id", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("owner_name", T.StringType()),
])

INSPECTION_LOGS = T.StructType([
    T.StructField("inspection_id", T.LongType()),
    T.StructField("property_id", T.StringType()),
    T.StructField("room_name", T.StringType()),
    T.StructField("inspector_notes", T.StringType()),
    T.StructField("inspected_at", T.TimestampType()),
    T.StructField("uploaded_at", T.TimestampType()),
])

INSPECTION_LOGS_ISSUES = T.StructType([
    T.StructField("inspection_id", T.LongType()),
    T.StructField("inspector_notes", T.StringType()),
    T.StructField("note_sentiment", T.StringType()),
    T.StructField("note_defect", LABELS),
    T.StructField("labeled_at", T.TimestampType()),
])

IMAGE_RAW = T.StructType([
    T.StructField("image_path", T.StringType()),
    T.StructField("property_id", T.StringType()),
    T.StructField("room_name", T.StringType()),
    T.StructField("image_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
])

IMAGE_ISSUES = T.StructType([
    T.StructField("image_path", T.StringType()),
    T.StructField("image_name", T.StringType()),
    T.StructField("image_defect", LABELS),
    T.StructField("labeled_at", T.TimestampType()),
])

STAGE_FILES = T.StructType([
    T.StructField("relative_path", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("last_modified", T.TimestampType()),
])

DEFECT_WEIGHTS = T.StructType([
    T.StructField("defect", T.StringType()),
    T.StructField("severity", T.IntegerType()),
])

TABLE_SCHEMAS = {
    "property_register": PROPERTY_REGISTER,
    "inspection_logs": INSPECTION_LOGS,
    "inspection_logs_issues": INSPECTION_LOGS_ISSUES,
    "image_raw": IMAGE_RAW,
    "image_issues": IMAGE_ISSUES,
    "stage_files": STAGE_FILES,
    "defect_weights": DEFECT_WEIGHTS,
}

# The five standard room names a classifier may assign.
ROOMS = ["Kitchen", "Living Room", "Bedroom", "Balcony", "Bathroom"]

# The defect vocabulary of the labelling models.
DEFECTS = ["crack", "mold", "leak", "exposed_wiring", "no damage", "termite"]

# Default severity weight of each defect.
DEFAULT_WEIGHTS = [
    ("exposed_wiring", 5),
    ("leak", 4),
    ("crack", 3),
    ("termite", 4),
    ("mold", 2),
    ("no damage", 0),
]

# Lower bounds of the High and Medium risk bands; anything else is Low.
HIGH_THRESHOLD = 20
MEDIUM_THRESHOLD = 10

# Prefix of a resolved photo path in the file store.
STORE_PREFIX = "@RAW_DATA_IMAGES/"

# Sentiment values a note can carry.
SENTIMENTS = ["positive", "negative", "neutral", "mixed"]

# Rows shown to a summary model per group.
SUMMARY_MAX_ROWS = 50
