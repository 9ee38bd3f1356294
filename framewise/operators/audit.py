"""Audits of staged and published detections: repeated ids, name collisions,
late arrivals, derived columns that disagree with their corners, replays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.geometry import geometry_columns
from framewise.functions.naming import name_stem
from framewise.functions.timing import finite_or_null, window_index
from framewise.operators.analytics import drop_header_rows
from framewise.schema import ROW_IDENTITY


def duplicate_id_audit(cleaned: DataFrame) -> DataFrame:
    """Ids kept by cleaning in two or more staging files (media classified twice)."""
    per_file = cleaned.groupBy("detection_id", "staging_file").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_file.groupBy("detection_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("n").cast("bigint").alias("rows"),
            F.min("staging_file").alias("first_file"),
        )
        .where(F.col("files") >= 2)
    )


def batch_name_collisions(staged: DataFrame) -> DataFrame:
    """Stems shared by two or more distinct video names.

    Each group is the set of distinct names sharing one stem, so the sorted
    list collected per stem is bounded by the number of such names.
    """
    names = (
        staged.where((F.col("source_type") == "video") & F.col("source_id").isNotNull())
        .select(name_stem("source_id").alias("stem"), "source_id")
        .distinct()
    )
    return (
        names.groupBy("stem")
        .agg(
            F.count(F.lit(1)).alias("sources"),
            F.sort_array(F.collect_list("source_id")).alias("source_ids"),
        )
        .where(F.col("sources") >= 2)
    )


def late_window_arrivals(cleaned: DataFrame, files: DataFrame, seconds: int = 10) -> DataFrame:
    """Video windows whose rows came from two or more staging files, with arrival times."""
    per_file = (
        cleaned.where(
            (F.col("source_type") == "video") & finite_or_null("timestamp_sec").isNotNull()
        )
        .withColumn("window_10s", window_index("timestamp_sec", seconds))
        .groupBy("source_id", "window_10s", "staging_file")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    times = files.select(F.col("file_path").alias("staging_file"), "modified_at")
    joined = per_file.join(times, on="staging_file", how="left")
    return (
        joined.groupBy("source_id", "window_10s")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("n").cast("bigint").alias("rows"),
            F.min("modified_at").alias("first_arrival"),
            F.max("modified_at").alias("last_arrival"),
        )
        .where(F.col("files") >= 2)
    )


AUDITED_COLUMNS = [
    "width",
    "height",
    "area_pixels",
    "bbox_area_ratio",
    "center_x",
    "center_y",
    "center_x_norm",
    "center_y_norm",
    "position_region",
]

DOUBLE_COLUMNS = {"bbox_area_ratio", "center_x", "center_y", "center_x_norm", "center_y_norm"}
RELATIVE_TOLERANCE = 1e-9


def _differs(stored: Column, expected: Column, is_double: bool) -> Column:
    if not is_double:
        return stored.isNull() | ~stored.eqNullSafe(expected)
    scale = F.greatest(F.abs(stored), F.abs(expected))
    gap = F.abs(stored - expected)
    return (
        stored.isNull()
        | F.isnan(stored)
        | (F.abs(stored) == float("inf"))
        | expected.isNull()
        | (gap > F.lit(RELATIVE_TOLERANCE) * scale)
    )


def derived_column_audit(staged: DataFrame) -> DataFrame:
    """Rows whose stored size, area, centre, ratio or cell disagree with their corners.

    Considered rows have all four corners and a positive frame size. The
    recomputation follows the box geometry rules; mismatched names are listed
    in column order.
    """
    considered = staged.where(
        F.col("x_min").isNotNull()
        & F.col("y_min").isNotNull()
        & F.col("x_max").isNotNull()
        & F.col("y_max").isNotNull()
        & (F.col("frame_width") > 0)
        & (F.col("frame_height") > 0)
    )
    expected = geometry_columns("x_min", "y_min", "x_max", "y_max", "frame_width", "frame_height")
    flags = [
        F.when(_differs(F.col(c), expected[c], c in DOUBLE_COLUMNS), F.lit(c))
        for c in AUDITED_COLUMNS
    ]
    audited = considered.select(
        "staging_file",
        "line_no",
        "detection_id",
        F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("mismatched"),
    )
    return audited.where(F.size("mismatched") > 0)


def _row_group_key() -> Column:
    """Two hashes of a published row's 29 values; nulls compare equal.

    Hashing skips nulls, so each value goes in with a flag that says whether it
    is null; otherwise a value could move to the next column unnoticed. The key
    lets the first shuffle carry two longs instead of 29 columns.
    """
    values = [v for c in ROW_IDENTITY for v in (F.col(c), F.col(c).isNull())]
    return F.struct(
        F.xxhash64(*values).alias("h1"), F.xxhash64(F.lit("fw"), *values).alias("h2")
    )


def table_replay_report(df: DataFrame) -> DataFrame:
    """Batch files with data rows that also appear in another batch file.

    Rows are keyed by their full value (29 columns) on the map side and
    counted per (key, file). Per key, a window gives the number of files and
    an order-independent signature of that set of files; for other_files,
    keys are collapsed to their distinct file sets first, so a huge group of
    identical copies costs one set, and pairs are formed only between the
    files of one distinct set.
    """
    per_file = (
        drop_header_rows(df)
        .select(_row_group_key().alias("g"), "batch_file")
        .groupBy("g", "batch_file")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_key = Window.partitionBy("g")
    tagged = per_file.select(
        "batch_file",
        "n",
        F.count(F.lit(1)).over(by_key).alias("k"),
        F.concat_ws(
            ":",
            F.count(F.lit(1)).over(by_key),
            F.sum(F.xxhash64("batch_file").cast("decimal(38,0)")).over(by_key),
            F.sum(F.xxhash64(F.lit("fw"), "batch_file").cast("decimal(38,0)")).over(by_key),
        ).alias("s"),
    )
    rows = tagged.groupBy("batch_file").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("k") >= 2, F.col("n")).otherwise(0)).cast("bigint").alias(
            "replayed_rows"
        ),
    )
    sets = tagged.where(F.col("k") >= 2).select("s", "batch_file").distinct()
    pairs = (
        sets.alias("a")
        .join(sets.alias("b"), on="s")
        .where(F.col("a.batch_file") != F.col("b.batch_file"))
        .select(F.col("a.batch_file").alias("batch_file"), F.col("b.batch_file").alias("other"))
        .distinct()
    )
    others = pairs.groupBy("batch_file").agg(F.count(F.lit(1)).alias("other_files"))
    return rows.join(others, on="batch_file").where(F.col("replayed_rows") > 0).select(
        "batch_file", "rows", "replayed_rows", "other_files"
    )


TABLE_REPLAY_REPORT_SQL = """
WITH d AS (SELECT * FROM detections WHERE class_name IS NOT NULL AND class_name <> 'class_name'),
g AS (SELECT batch_file, source_type, source_id, frame_number, class_id, class_name, confidence,
        x_min, y_min, x_max, y_max, width, height, area_pixels, frame_width, frame_height,
        bbox_area_ratio, center_x, center_y, center_x_norm, center_y_norm, position_region,
        dominant_color_name, dom_r, dom_g, dom_b, timestamp_sec, ingestion_date, detection_id,
        window_10s, COUNT(*) AS n FROM d GROUP BY ALL),
k AS (SELECT *, COUNT(*) OVER (PARTITION BY source_type, source_id, frame_number, class_id,
        class_name, confidence, x_min, y_min, x_max, y_max, width, height, area_pixels,
        frame_width, frame_height, bbox_area_ratio, center_x, center_y, center_x_norm,
        center_y_norm, position_region, dominant_color_name, dom_r, dom_g, dom_b, timestamp_sec,
        ingestion_date, detection_id, window_10s) AS files FROM g),
o AS (SELECT a.batch_file, COUNT(DISTINCT b.batch_file) AS other_files
      FROM k a JOIN k b ON a.batch_file <> b.batch_file
       AND a.source_type IS NOT DISTINCT FROM b.source_type
       AND a.source_id IS NOT DISTINCT FROM b.source_id
       AND a.frame_number IS NOT DISTINCT FROM b.frame_number
       AND a.class_id IS NOT DISTINCT FROM b.class_id
       AND a.class_name IS NOT DISTINCT FROM b.class_name
       AND a.confidence IS NOT DISTINCT FROM b.confidence
       AND a.x_min IS NOT DISTINCT FROM b.x_min AND a.y_min IS NOT DISTINCT FROM b.y_min
       AND a.x_max IS NOT DISTINCT FROM b.x_max AND a.y_max IS NOT DISTINCT FROM b.y_max
       AND a.width IS NOT DISTINCT FROM b.width AND a.height IS NOT DISTINCT FROM b.height
       AND a.area_pixels IS NOT DISTINCT FROM b.area_pixels
       AND a.frame_width IS NOT DISTINCT FROM b.frame_width
       AND a.frame_height IS NOT DISTINCT FROM b.frame_height
       AND a.bbox_area_ratio IS NOT DISTINCT FROM b.bbox_area_ratio
       AND a.center_x IS NOT DISTINCT FROM b.center_x AND a.center_y IS NOT DISTINCT FROM b.center_y
       AND a.center_x_norm IS NOT DISTINCT FROM b.center_x_norm
       AND a.center_y_norm IS NOT DISTINCT FROM b.center_y_norm
       AND a.position_region IS NOT DISTINCT FROM b.position_region
       AND a.dominant_color_name IS NOT DISTINCT FROM b.dominant_color_name
       AND a.dom_r IS NOT DISTINCT FROM b.dom_r AND a.dom_g IS NOT DISTINCT FROM b.dom_g
       AND a.dom_b IS NOT DISTINCT FROM b.dom_b
       AND a.timestamp_sec IS NOT DISTINCT FROM b.timestamp_sec
       AND a.ingestion_date IS NOT DISTINCT FROM b.ingestion_date
       AND a.detection_id IS NOT DISTINCT FROM b.detection_id
       AND a.window_10s IS NOT DISTINCT FROM b.window_10s
      GROUP BY 1)
SELECT r.batch_file, r.rows, r.replayed_rows, o.other_files
FROM (SELECT batch_file, SUM(n) AS rows, SUM(CASE WHEN files >= 2 THEN n ELSE 0 END) AS replayed_rows
      FROM k GROUP BY 1) r JOIN o USING (batch_file)
WHERE r.replayed_rows > 0
"""


def compact_detection_table(df: DataFrame) -> DataFrame:
    """Published data rows with replayed copies collapsed to one (batch_file ignored).

    The distinct runs as a partial aggregate, so copies are combined on the
    map side before the shuffle.
    """
    columns = [c for c in ROW_IDENTITY if c in df.columns]
    return drop_header_rows(df).select(*columns).distinct()


DERIVED_COLUMN_AUDIT_SQL = """
WITH c AS (SELECT *, greatest(x_max::BIGINT - x_min, 1) AS ew, greatest(y_max::BIGINT - y_min, 1) AS eh
           FROM staged_detections
           WHERE x_min IS NOT NULL AND y_min IS NOT NULL AND x_max IS NOT NULL AND y_max IS NOT NULL
             AND frame_width > 0 AND frame_height > 0),
e AS (SELECT *, ew * eh AS ea, x_min + ew / 2.0 AS ecx, y_min + eh / 2.0 AS ecy FROM c),
f AS (SELECT *, ea::DOUBLE / greatest(frame_width::BIGINT * frame_height, 1) AS er,
             ecx / frame_width AS exn, ecy / frame_height AS eyn FROM e),
g AS (SELECT *, (CASE WHEN eyn < 1/3 THEN 'top' WHEN eyn < 2/3 THEN 'middle' ELSE 'bottom' END)
             || '-' || (CASE WHEN exn < 1/3 THEN 'left' WHEN exn < 2/3 THEN 'center' ELSE 'right' END)
             AS epr FROM f),
m AS (SELECT staging_file, line_no, detection_id, list_filter([
        CASE WHEN width IS NULL OR width <> ew THEN 'width' END,
        CASE WHEN height IS NULL OR height <> eh THEN 'height' END,
        CASE WHEN area_pixels IS NULL OR area_pixels <> ea THEN 'area_pixels' END,
        CASE WHEN bbox_area_ratio IS NULL OR isnan(bbox_area_ratio) OR isinf(bbox_area_ratio)
               OR abs(bbox_area_ratio - er) > 1e-9 * greatest(abs(bbox_area_ratio), abs(er))
             THEN 'bbox_area_ratio' END,
        CASE WHEN center_x IS NULL OR isnan(center_x) OR isinf(center_x)
               OR abs(center_x - ecx) > 1e-9 * greatest(abs(center_x), abs(ecx)) THEN 'center_x' END,
        CASE WHEN center_y IS NULL OR isnan(center_y) OR isinf(center_y)
               OR abs(center_y - ecy) > 1e-9 * greatest(abs(center_y), abs(ecy)) THEN 'center_y' END,
        CASE WHEN center_x_norm IS NULL OR isnan(center_x_norm) OR isinf(center_x_norm)
               OR abs(center_x_norm - exn) > 1e-9 * greatest(abs(center_x_norm), abs(exn))
             THEN 'center_x_norm' END,
        CASE WHEN center_y_norm IS NULL OR isnan(center_y_norm) OR isinf(center_y_norm)
               OR abs(center_y_norm - eyn) > 1e-9 * greatest(abs(center_y_norm), abs(eyn))
             THEN 'center_y_norm' END,
        CASE WHEN position_region IS NULL OR position_region <> epr THEN 'position_region' END
      ], lambda x: x IS NOT NULL) AS mismatched FROM g)
SELECT * FROM m WHERE len(mismatched) > 0
"""

BATCH_NAME_COLLISIONS_SQL = """
WITH n AS (SELECT DISTINCT
             CASE WHEN regexp_matches(source_id, '^\\.*[^.].*\\.[^.]*$', 's')
                  THEN regexp_extract(source_id, '^(\\.*[^.].*)\\.[^.]*$', 1, 's')
                  ELSE source_id END AS stem, source_id
           FROM staged_detections WHERE source_type = 'video' AND source_id IS NOT NULL)
SELECT stem, COUNT(*) AS sources, list_sort(list(source_id)) AS source_ids
FROM n GROUP BY stem HAVING COUNT(*) >= 2
"""

COMPACT_DETECTION_TABLE_SQL = """
SELECT DISTINCT source_type, source_id, frame_number, class_id, class_name, confidence, x_min,
       y_min, x_max, y_max, width, height, area_pixels, frame_width, frame_height,
       bbox_area_ratio, center_x, center_y, center_x_norm, center_y_norm, position_region,
       dominant_color_name, dom_r, dom_g, dom_b, timestamp_sec, ingestion_date, detection_id,
       window_10s
FROM detections WHERE class_name IS NOT NULL AND class_name <> 'class_name'
"""

REGISTERED_TABLE_SQL = """
SELECT source_type, source_id, frame_number, class_id, class_name, confidence, x_min, y_min,
       x_max, y_max, width, height, area_pixels, frame_width, frame_height, bbox_area_ratio,
       center_x, center_y, center_x_norm, center_y_norm, position_region, dominant_color_name,
       dom_r, dom_g, dom_b, timestamp_sec, ingestion_date, detection_id
FROM detections
"""
