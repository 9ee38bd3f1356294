"""The detection record and the shapes of the tables the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 28 detection columns, in the order staging files and the published
# table use them.
DETECTION_FIELDS: list[tuple[str, object]] = [
    ("source_type", StringType()),
    ("source_id", StringType()),
    ("frame_number", IntegerType()),
    ("class_id", IntegerType()),
    ("class_name", StringType()),
    ("confidence", DoubleType()),
    ("x_min", IntegerType()),
    ("y_min", IntegerType()),
    ("x_max", IntegerType()),
    ("y_max", IntegerType()),
    ("width", IntegerType()),
    ("height", IntegerType()),
    ("area_pixels", IntegerType()),
    ("frame_width", IntegerType()),
    ("frame_height", IntegerType()),
    ("bbox_area_ratio", DoubleType()),
    ("center_x", DoubleType()),
    ("center_y", DoubleType()),
    ("center_x_norm", DoubleType()),
    ("center_y_norm", DoubleType()),
    ("position_region", StringType()),
    ("dominant_color_name", StringType()),
    ("dom_r", IntegerType()),
    ("dom_g", IntegerType()),
    ("dom_b", IntegerType()),
    ("timestamp_sec", DoubleType()),
    ("ingestion_date", StringType()),
    ("detection_id", StringType()),
]

DETECTION_COLUMNS: list[str] = [name for name, _ in DETECTION_FIELDS]

DETECTION_SCHEMA = StructType(
    [StructField(name, dtype, True) for name, dtype in DETECTION_FIELDS]
)

# A null in any of these drops a staged row.
KEY_COLUMNS: list[str] = [
    "source_type",
    "source_id",
    "class_id",
    "class_name",
    "confidence",
    "detection_id",
]

# Staged rows carry their file and 1-based data line ahead of the record.
STAGED_COLUMNS: list[str] = ["staging_file", "line_no", *DETECTION_COLUMNS]
STAGED_SCHEMA = StructType(
    [StructField("staging_file", StringType()), StructField("line_no", LongType()), *DETECTION_SCHEMA.fields]
)

# Loaded rows carry their file and, for video, the 10-second window index.
LOADED_COLUMNS: list[str] = ["staging_file", *DETECTION_COLUMNS, "window_10s"]

# Published rows carry the batch file and the window index.
PUBLISHED_COLUMNS: list[str] = ["batch_file", *DETECTION_COLUMNS, "window_10s"]

# The published row identity used when collapsing replayed loads.
ROW_IDENTITY: list[str] = [*DETECTION_COLUMNS, "window_10s"]

HEADER_MARK = "class_name"


def require_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raise ValueError naming every required column the frame lacks.

    Extra columns pass through and order does not matter; the check needs no
    Spark job.
    """
    wanted = DETECTION_COLUMNS if columns is None else columns
    present = set(df.columns)
    missing = [c for c in wanted if c not in present]
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))
    return df

# How CSV files are written, and read again: quotes are doubled, and spaces and
# line breaks within a value stay.
CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
