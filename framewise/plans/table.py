"""The published detection table in the catalog: registration and compaction."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from framewise.operators.audit import compact_detection_table
from framewise.schema import CSV_OPTIONS, DETECTION_FIELDS


# Spark's CSV reader takes this text for null, besides nothing between two commas.
# By default that is empty text, which quotes would then not keep apart from null.
NO_TEXT = "null:6f0b0b0e-93b5-4b53-9d2c-5a3c5d1f7a11"


def _ddl_columns() -> str:
    return ", ".join(f"`{n}` {t.simpleString().upper()}" for n, t in DETECTION_FIELDS)


def register_detection_table(
    spark: SparkSession,
    location: str,
    database: str = "detection_analytics",
    table: str = "detections",
    file_format: str = "csv",
) -> DataFrame:
    """Create the database if absent, drop and recreate the external table, return it.

    The table declares the 28 detection columns in order and reads every file
    at the location, positionally for CSV (a header line reads as data, a
    29th field is ignored). Dropping an external table leaves its files, and
    files published later are visible after a refresh, with no load step.
    """
    name = f"`{database}`.`{table}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    options = ""
    if file_format == "csv":
        options = (
            "OPTIONS (header 'false', escape '\"', multiLine 'true', mode 'PERMISSIVE', "
            "ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')"
        )
    spark.sql(
        f"CREATE TABLE {name} ({_ddl_columns()}) USING {file_format} {options} "
        f"LOCATION '{location}'"
    )
    spark.catalog.refreshTable(f"{database}.{table}")
    return spark.table(f"{database}.{table}")


def register_batch_table(spark: SparkSession, folder: str, database: str, table: str) -> DataFrame:
    """One external table of the 28 columns over all CSV batches of `load.export_batches`.

    Image and video batches below `folder` are read alike: each file's header
    line is skipped, and so is the window_10s that ends the lines of videos.
    Nothing between two commas is null, a pair of quotes is empty text. The
    table is created anew; its files stay when it is dropped.
    """
    name = f"`{database}`.`{table}`"
    options = {**CSV_OPTIONS, "multiLine": "true", "recursiveFileLookup": "true", "nullValue": NO_TEXT}
    listed = ", ".join(f"'{key}' = {_quoted(value)}" for key, value in options.items())
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({_ddl_columns()}) USING csv OPTIONS ({listed}) LOCATION {_quoted(folder)}")
    return spark.table(f"{database}.{table}")


def _quoted(value: str) -> str:
    text = value.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n")
    return f"'{text}'"


CSV_TABLE_WRITE = {
    "header": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def compact_table(
    spark: SparkSession, table_name: str, new_location_root: str, file_format: str = "csv"
) -> DataFrame:
    """Rewrite a published table without header rows and with replayed copies collapsed.

    The compacted rows are written, in the table's own file format and column
    order, to a fresh folder first; only after that write has committed is the
    table pointed at it, so readers never see a half-written table. The old
    files are left in place.
    """
    target = f"{new_location_root.rstrip('/')}/compacted-{uuid.uuid4().hex[:12]}"
    compacted = compact_detection_table(spark.table(table_name))
    writer = compacted.write.format(file_format)
    if file_format == "csv":
        writer = writer.options(**CSV_TABLE_WRITE)
    writer.save(target)
    spark.sql(f"ALTER TABLE {table_name} SET LOCATION '{target}'")
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)
