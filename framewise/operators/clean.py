"""Cleaning staged detections, file by file, in the loader's rule order.

Rules, in order: drop rows with a null key (or NaN confidence); keep
0 <= confidence <= 1; keep boxes with non-negative minimum corners and positive
size; then keep the first row of each detection_id within a file. Filters run
before deduplication, so an invalid first copy never hides a valid later one.
Derived columns are never recomputed.

Every rule is a native predicate; only deduplication shuffles, on
(staging_file, detection_id).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.timing import finite_or_null
from framewise.schema import KEY_COLUMNS

FILE = "staging_file"
ORDER = "line_no"


def null_key_rule() -> Column:
    """True when all six keys are present and confidence is a number."""
    cond = F.lit(True)
    for name in KEY_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    return cond & ~F.isnan("confidence")


def confidence_rule() -> Column:
    """0 <= confidence <= 1, both ends kept; NaN and null fail."""
    c = F.col("confidence")
    return c.isNotNull() & ~F.isnan(c) & (c >= 0.0) & (c <= 1.0)


def box_rule() -> Column:
    """x_min >= 0, y_min >= 0, x_max > x_min, y_max > y_min on stored ints; nulls fail."""
    return (
        (F.col("x_min") >= 0)
        & (F.col("y_min") >= 0)
        & (F.col("x_max") > F.col("x_min"))
        & (F.col("y_max") > F.col("y_min"))
    )


def source_type_rule() -> Column:
    """source_type is exactly 'image' or 'video'."""
    return F.col("source_type").isin("image", "video")


def missing_time() -> Column:
    """A video row whose timestamp_sec is null or NaN."""
    return (F.col("source_type") == "video") & finite_or_null("timestamp_sec").isNull()


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows lacking any key value or with a NaN confidence."""
    return df.where(null_key_rule())


def filter_confidence(df: DataFrame) -> DataFrame:
    """Keep rows with confidence in the closed interval [0, 1]."""
    return df.where(confidence_rule())


def filter_valid_boxes(df: DataFrame) -> DataFrame:
    """Keep rows whose integer box has non-negative minimum corners and positive size."""
    return df.where(box_rule())


def split_by_source_type(df: DataFrame) -> DataFrame:
    """Keep the two kinds the loader writes, 'image' and 'video', matched exactly."""
    return df.where(source_type_rule())


def first_copy_rank(within: tuple[str, ...] = (FILE,), order_by: str = ORDER) -> Column:
    """Rank of a row among rows of the same detection_id in the same file."""
    w = Window.partitionBy(*within, "detection_id").orderBy(F.col(order_by).asc())
    return F.row_number().over(w)


def first_copies(
    df: DataFrame, within: tuple[str, ...] = (FILE,), order_by: str = ORDER
) -> DataFrame:
    """Of rows that all have a detection_id, the one with the smallest line_no per id and file.

    The rank uses a row_number window, which Spark plans with a per-group limit
    before the shuffle.
    """
    return df.withColumn("_rank", first_copy_rank(within, order_by)).where("_rank = 1").drop("_rank")


def dedup_detections(
    df: DataFrame, within: tuple[str, ...] = (FILE,), order_by: str = ORDER
) -> DataFrame:
    """Keep the row with the smallest line_no per detection_id within each file.

    Rows with a null detection_id are all kept.
    """
    kept = first_copies(df.where(F.col("detection_id").isNotNull()), within, order_by)
    return kept.unionByName(df.where(F.col("detection_id").isNull()))


def filtered_rows(df: DataFrame) -> DataFrame:
    """Rows passing the three row rules, before deduplication."""
    return df.where(null_key_rule() & confidence_rule() & box_rule())


def deciding_rows(df: DataFrame) -> DataFrame:
    """Rows that can stay or can reject their file; cleaning these alone gives the same result."""
    return df.where(null_key_rule() & (F.col("frame_number").isNull() | (confidence_rule() & box_rule())))


@dataclass
class CleanResult:
    """Rows kept by cleaning, and the files rejected whole, with the reason."""

    rows: DataFrame
    rejected: DataFrame


def rejected_files(df: DataFrame) -> DataFrame:
    """Files with a row that passes the null rule but lacks a frame_number."""
    return (
        df.where(null_key_rule() & F.col("frame_number").isNull())
        .groupBy(FILE)
        .agg(F.count(F.lit(1)).alias("null_frame_rows"))
        .withColumn("reason", F.lit("null frame_number"))
    )


def clean_detections(df: DataFrame) -> CleanResult:
    """The loader's cleaning per file; files with a null frame_number are rejected.

    The rejected set is one row per file, a small aggregate that AQE can
    broadcast when it proves small; the anti join removes those files' rows.
    """
    rejected = rejected_files(df)
    rows = first_copies(filtered_rows(df))
    rows = rows.join(rejected.select(FILE), on=FILE, how="left_anti")
    return CleanResult(rows=rows, rejected=rejected)


def cleaning_report(df: DataFrame) -> DataFrame:
    """Per file: rows read and rows removed by each rule, charged to the first rule that fails.

    File rejection is not applied here.
    """
    # A null comparison fails a rule, so each rule is made two-valued here.
    passes_null = F.coalesce(null_key_rule(), F.lit(False))
    passes_conf = F.coalesce(confidence_rule(), F.lit(False))
    passes_box = F.coalesce(box_rule(), F.lit(False))
    stage = (
        F.when(~passes_null, F.lit(1))
        .when(~passes_conf, F.lit(2))
        .when(~passes_box, F.lit(3))
        .otherwise(F.lit(0))
    )
    flagged = df.select(FILE, "detection_id", stage.alias("_stage"))
    # Every copy after the first of an id in a file is a duplicate: per group,
    # its size minus one. Both steps are partial aggregates, so a hot id is
    # combined before the shuffle.
    duplicates = (
        flagged.where("_stage = 0")
        .groupBy(FILE, "detection_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy(FILE)
        .agg(F.sum(F.col("_copies") - 1).cast("bigint").alias("dropped_duplicate"))
    )
    counts = flagged.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(F.col("_stage") == 1, 1)).alias("dropped_null_key"),
        F.count(F.when(F.col("_stage") == 2, 1)).alias("dropped_confidence"),
        F.count(F.when(F.col("_stage") == 3, 1)).alias("dropped_box"),
    )
    out = counts.join(duplicates, on=FILE, how="left").fillna(0, subset=["dropped_duplicate"])
    return out.select(
        FILE,
        "rows_in",
        "dropped_null_key",
        "dropped_confidence",
        "dropped_box",
        "dropped_duplicate",
        (
            F.col("rows_in")
            - F.col("dropped_null_key")
            - F.col("dropped_confidence")
            - F.col("dropped_box")
            - F.col("dropped_duplicate")
        ).alias("rows_out"),
    )


def bad_row_files(df: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Files the loader cannot load: a null frame_number, or a video row without a time.

    null_frame_rows counts rows passing the null rule with a null frame_number;
    null_time_rows counts rows kept by full cleaning (as if the file were not
    rejected) that are video rows with a null or NaN timestamp_sec.
    """
    null_frames = (
        df.where(null_key_rule())
        .groupBy(FILE)
        .agg(F.count(F.when(F.col("frame_number").isNull(), 1)).alias("null_frame_rows"))
    )
    if kept is None:
        kept = first_copies(filtered_rows(df))
    null_times = kept.groupBy(FILE).agg(
        F.count(F.when(missing_time(), 1)).alias("null_time_rows")
    )
    both = null_frames.join(null_times, on=FILE, how="full").fillna(
        0, subset=["null_frame_rows", "null_time_rows"]
    )
    return both.where((F.col("null_frame_rows") > 0) | (F.col("null_time_rows") > 0)).select(
        FILE,
        F.col("null_frame_rows").cast("bigint"),
        F.col("null_time_rows").cast("bigint"),
    )


# DuckDB statements of the same results over the table `staged_detections`.

_PASSES_NULL_SQL = (
    "source_type IS NOT NULL AND source_id IS NOT NULL AND class_id IS NOT NULL "
    "AND class_name IS NOT NULL AND confidence IS NOT NULL AND NOT isnan(confidence) "
    "AND detection_id IS NOT NULL"
)
_PASSES_CONF_SQL = "confidence >= 0 AND confidence <= 1"
_PASSES_BOX_SQL = "x_min >= 0 AND y_min >= 0 AND x_max > x_min AND y_max > y_min"

CLEANED_CTE_SQL = f"""
nk AS (SELECT * FROM staged_detections WHERE {_PASSES_NULL_SQL}),
rej AS (SELECT DISTINCT staging_file FROM nk WHERE frame_number IS NULL),
fl AS (SELECT * FROM nk WHERE {_PASSES_CONF_SQL} AND {_PASSES_BOX_SQL}),
dd AS (SELECT * FROM fl QUALIFY row_number() OVER (
         PARTITION BY staging_file, detection_id ORDER BY line_no) = 1),
cleaned AS (SELECT * FROM dd WHERE staging_file NOT IN (SELECT staging_file FROM rej))
"""

DROP_NULL_KEYS_SQL = f"SELECT * FROM staged_detections WHERE {_PASSES_NULL_SQL}"

FILTER_CONFIDENCE_SQL = (
    "SELECT * FROM staged_detections WHERE confidence IS NOT NULL AND NOT isnan(confidence) "
    f"AND {_PASSES_CONF_SQL}"
)

FILTER_VALID_BOXES_SQL = f"SELECT * FROM staged_detections WHERE {_PASSES_BOX_SQL}"

DEDUP_DETECTIONS_SQL = """
SELECT * FROM staged_detections WHERE detection_id IS NULL
UNION ALL
SELECT * FROM staged_detections WHERE detection_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY staging_file, detection_id ORDER BY line_no) = 1
"""

SPLIT_BY_SOURCE_TYPE_SQL = (
    "SELECT * FROM staged_detections WHERE source_type IN ('image', 'video')"
)

CLEAN_DETECTIONS_SQL = f"WITH {CLEANED_CTE_SQL} SELECT * FROM cleaned"

BAD_ROW_FILES_SQL = f"""
WITH {CLEANED_CTE_SQL},
a AS (SELECT staging_file, COUNT(*) FILTER (WHERE frame_number IS NULL) AS null_frame_rows
      FROM nk GROUP BY 1),
b AS (SELECT staging_file, COUNT(*) FILTER (WHERE source_type = 'video'
        AND (timestamp_sec IS NULL OR NOT isfinite(timestamp_sec))) AS null_time_rows FROM dd GROUP BY 1)
SELECT staging_file, COALESCE(a.null_frame_rows, 0) AS null_frame_rows,
       COALESCE(b.null_time_rows, 0) AS null_time_rows
FROM a FULL JOIN b USING (staging_file)
WHERE COALESCE(a.null_frame_rows, 0) > 0 OR COALESCE(b.null_time_rows, 0) > 0
"""

CLEANING_REPORT_SQL = f"""
WITH s AS (SELECT *, CASE WHEN NOT ({_PASSES_NULL_SQL}) THEN 1
                          WHEN NOT ({_PASSES_CONF_SQL}) THEN 2
                          WHEN NOT COALESCE({_PASSES_BOX_SQL}, false) THEN 3 ELSE 0 END AS st
           FROM staged_detections),
d AS (SELECT staging_file, COUNT(*) AS dup FROM (
        SELECT staging_file, row_number() OVER (PARTITION BY staging_file, detection_id
               ORDER BY line_no) AS rk FROM s WHERE st = 0) WHERE rk > 1 GROUP BY 1),
c AS (SELECT staging_file, COUNT(*) AS rows_in,
             COUNT(*) FILTER (WHERE st = 1) AS dropped_null_key,
             COUNT(*) FILTER (WHERE st = 2) AS dropped_confidence,
             COUNT(*) FILTER (WHERE st = 3) AS dropped_box FROM s GROUP BY 1)
SELECT c.staging_file, rows_in, dropped_null_key, dropped_confidence, dropped_box,
       COALESCE(dup, 0) AS dropped_duplicate,
       rows_in - dropped_null_key - dropped_confidence - dropped_box - COALESCE(dup, 0) AS rows_out
FROM c LEFT JOIN d USING (staging_file)
"""
