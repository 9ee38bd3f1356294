"""Reading published detection files as the table's positional CSV scan returns them.

Each line binds positionally to the 28 detection columns and an optional
29th field, window_10s (28-field lines leave it null). Header lines are read
as data rows, as the table shows them; `drop_header_rows` removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from framewise.schema import DETECTION_SCHEMA, PUBLISHED_COLUMNS

LINE_SCHEMA = StructType(list(DETECTION_SCHEMA.fields) + [StructField("window_10s", IntegerType())])


def read_detection_files(spark: SparkSession, location: str) -> DataFrame:
    """batch_file, the 28 columns and window_10s for every line of every file at `location`."""
    lines = (
        spark.read.schema(LINE_SCHEMA)
        .options(
            header="false",
            escape='"',
            multiLine="true",
            mode="PERMISSIVE",
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            recursiveFileLookup="true",
        )
        .csv(location)
    )
    return lines.withColumn("batch_file", F.col("_metadata.file_name")).select(*PUBLISHED_COLUMNS)
