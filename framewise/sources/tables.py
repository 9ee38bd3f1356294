"""Reading the detection system's tables from a folder of Parquet files.

Each table is one `<name>.parquet` under the folder. Readers select only the
columns a job needs, so the scan prunes columns and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "class_names",
    "media_files",
    "frames",
    "detector_boxes",
    "staging_files",
    "checkpoint_lines",
    "staged_detections",
    "detections",
)


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """One table of the folder as a DataFrame."""
    return spark.read.parquet(table_path(table_dir, name))
