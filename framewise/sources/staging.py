"""Sources for the loader: staging CSV files, their listing and the loaded-files record.

Staging CSVs are read with a header and bound by column name per file, so a
file with reordered or extra columns loads correctly. Each row keeps the file
it came from and an order key that follows the file's line order.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from framewise.schema import DETECTION_FIELDS, require_columns

# Text that the classification writer's CSV reader treats as missing.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def decoded_file_path() -> F.Column:
    """The scanned file's path as the file listing spells it.

    `_metadata.file_path` is percent-encoded; a literal '+' is protected
    before decoding so it is not read as a space.
    """
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))


def staging_name(path: F.Column) -> F.Column:
    """The staging file that a stored file belongs to: all parts of a classification run are one."""
    return F.regexp_replace(path, r"/(detections_[^/]+\.csv)/[^/]+$", "/$1")


def list_staging_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The staging folder's files as (file_path, file_name, is_dir, size_bytes, modified_at).

    A classification run writes a folder `detections_<run>.csv` of part files.
    It is listed as one file, once `detections_<run>.done` beside it says that
    it is complete. Other folders are not entered. Only the listing is read;
    file contents are pruned away.
    """
    place = re.escape(re.sub(r"^\w+:(//[^/]*)?", "", folder).strip("/"))
    stored = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .where(F.col("path").rlike(f"(^|/){place}/(detections_[^/]+[.](csv|done)/)?[^/]+$"))
        .select("path", "length", "modificationTime", F.substring_index("path", "/", -2).alias("end"))
    )
    done = r"^(detections_[^/]+)[.]done/"
    complete = stored.where(F.col("end").rlike(done)).select(F.regexp_extract("end", done, 1).alias("run")).distinct()
    run = F.regexp_extract("end", r"^(detections_[^/]+)[.]csv/", 1)
    parts = stored.where(~F.col("end").rlike(done)).withColumn("run", run)
    files = parts.where("run = ''").unionByName(parts.join(complete, "run", "left_semi"))
    return files.groupBy(staging_name(F.col("path")).alias("file_path")).agg(
        F.sum("length").alias("size_bytes"), F.max("modificationTime").alias("modified_at")
    ).select(
        "file_path",
        F.substring_index("file_path", "/", -1).alias("file_name"),
        F.lit(False).alias("is_dir"),
        "size_bytes",
        "modified_at",
    )


def _as_value(col: str, dtype) -> F.Column:
    text = F.col(col)
    text = F.when(~text.isin(MISSING_TOKENS), text)
    if isinstance(dtype, StringType):
        return text.alias(col)
    # Integers may be written as '3.0' once a column held a null.
    if dtype.typeName() == "integer":
        return text.try_cast("double").try_cast("int").alias(col)
    return text.try_cast(dtype.simpleString()).alias(col)


def _dense_line_numbers(part: DataFrame) -> DataFrame:
    """Replace a split-local order with 1-based line numbers per file.

    Rows of one split are contiguous and in file order within a task, so the
    row's position in its split is its id minus the split's smallest id; the
    splits' row counts, summed in file order, give each split's offset. The
    per-split table has one row per split and joins back by broadcast when
    AQE measures it small.
    """
    from pyspark.sql import Window

    splits = part.groupBy("staging_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")
    )
    before = Window.partitionBy("staging_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = part.join(offsets, on=["staging_file", "_block"])
    return numbered.withColumn(
        "line_no", F.col("_offset") + (F.col("_seq") - F.col("_first")) + F.lit(1)
    ).drop("_block", "_seq", "_n", "_first", "_offset")


def read_staging_csv(
    spark: SparkSession, paths: list[str], split_files: bool = False
) -> DataFrame:
    """Rows of staging CSV files as (staging_file, line_no, 28 detection columns).

    Files are grouped by header line and each group is read as text with its
    own column names, then unioned by name; a missing required column raises
    ValueError. Missing-value tokens become null.

    By default each file is parsed whole by one task (quoted newlines are
    allowed) and line_no is an order key that follows the file's line order.
    With `split_files`, large files are parsed by many tasks (no quoted
    newlines) and line_no is the exact 1-based data line, from a second,
    count-only pass over the splits. The parts of a classification run are one
    file, in the order of their names.
    """
    if not paths:
        schema = StructType(
            [StructField("staging_file", StringType()), StructField("line_no", LongType())]
            + [StructField(n, t) for n, t in DETECTION_FIELDS]
        )
        return spark.createDataFrame([], schema)
    heads = (
        spark.read.text(paths)
        .select(
            decoded_file_path().alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            "value",
            F.monotonically_increasing_id().alias("seq"),
        )
        .where(F.col("block") == 0)
        .groupBy("file")
        .agg(F.min_by("value", "seq").alias("header"))
    )
    groups: dict[str, list[str]] = {}
    for row in heads.collect():
        groups.setdefault(row["header"], []).append(row["file"])
    options = dict(CSV_OPTIONS, multiLine="false" if split_files else "true")
    frames = []
    for header, files in groups.items():
        part = spark.read.options(**options).csv(files)
        require_columns(part)
        if split_files:
            keyed = part.select(
                staging_name(decoded_file_path()).alias("staging_file"),
                F.struct("_metadata.file_path", "_metadata.file_block_start").alias("_block"),
                F.monotonically_increasing_id().alias("_seq"),
                *[_as_value(n, t) for n, t in DETECTION_FIELDS],
            )
            frames.append(
                _dense_line_numbers(keyed).select(
                    "staging_file", "line_no", *[n for n, _ in DETECTION_FIELDS]
                )
            )
            continue
        frames.append(
            part.select(
                staging_name(decoded_file_path()).alias("staging_file"),
                # multiLine keeps each file in one split, so the id rises
                # with the line order inside a file.
                F.monotonically_increasing_id().alias("line_no"),
                *[_as_value(n, t) for n, t in DETECTION_FIELDS],
            )
        )
    out = frames[0]
    for part in frames[1:]:
        out = out.unionByName(part)
    return out

