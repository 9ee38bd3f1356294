"""Analytic queries over the published detection table.

Every query is a native aggregation: a pruned scan with pushed filters, then
a partial (map-side) and a final aggregate, so a hot source or class is
combined before it is shuffled. Two-level queries (peaks per frame) shuffle
twice, the second time carrying only per-frame counts.

Each query has a DuckDB statement beside it that states the same result over
the table registered as a view named `detections`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.functions.timing import window_start
from framewise.schema import HEADER_MARK

PERSON = "person"


def data_rows() -> Column:
    """Rows that are data, not CSV header lines read as data (null class names excluded)."""
    return F.col("class_name").isNotNull() & (F.col("class_name") != HEADER_MARK)


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Remove header lines read as data; replayed rows are kept."""
    return df.where(data_rows())


def is_class(name: str) -> Column:
    """class_name equals the name exactly; a plain comparison, so scans can push it down."""
    return F.col("class_name") == name


def is_video() -> Column:
    """source_type is exactly 'video'."""
    return F.col("source_type") == "video"


def filter_detections(
    df: DataFrame, class_name: str | None = None, source_type: str | None = None
) -> DataFrame:
    """Rows of one class and/or source type, matched exactly; pushed down to the scan."""
    if class_name is not None:
        df = df.where(is_class(class_name))
    if source_type is not None:
        df = df.where(F.col("source_type") == source_type)
    return df


def _ordered(df: DataFrame, ordered: bool, *keys) -> DataFrame:
    """The result sorted by its keys, or as it is when a caller needs no order."""
    return df.orderBy(*keys) if ordered else df


def objects_per_class(df: DataFrame, ordered: bool = True) -> DataFrame:
    """class_name, total_objetos: rows per class, largest first."""
    counts = (
        drop_header_rows(df)
        .groupBy("class_name")
        .agg(F.count(F.lit(1)).alias("total_objetos"))
    )
    return _ordered(counts, ordered, F.desc("total_objetos"), F.asc("class_name"))


OBJECTS_PER_CLASS_SQL = """
SELECT class_name, COUNT(*) AS total_objetos
FROM detections
WHERE class_name IS NOT NULL AND class_name <> 'class_name'
GROUP BY class_name
ORDER BY total_objetos DESC, class_name
"""


def detections_per_source(
    df: DataFrame, class_name: str = PERSON, ordered: bool = True
) -> DataFrame:
    """source_id, total_detecciones_persona: boxes of the class per source, images included."""
    counts = (
        df.where(is_class(class_name))
        .groupBy("source_id")
        .agg(F.count(F.lit(1)).alias("total_detecciones_persona"))
    )
    return _ordered(counts, ordered, F.desc("total_detecciones_persona"), F.asc("source_id"))


DETECTIONS_PER_SOURCE_SQL = """
SELECT source_id, COUNT(*) AS total_detecciones_persona
FROM detections
WHERE class_name = 'person'
GROUP BY source_id
ORDER BY total_detecciones_persona DESC, source_id
"""


def persons_per_frame(df: DataFrame, class_name: str = PERSON) -> DataFrame:
    """source_id, frame_number, persons: boxes of the class in each frame."""
    return (
        df.where(is_class(class_name))
        .groupBy("source_id", "frame_number")
        .agg(F.count(F.lit(1)).alias("persons"))
    )


def peak_per_source(df: DataFrame, class_name: str = PERSON, ordered: bool = True) -> DataFrame:
    """source_id, max_personas_simultaneas: the largest per-frame count of the class."""
    peaks = (
        persons_per_frame(df, class_name)
        .groupBy("source_id")
        .agg(F.max("persons").alias("max_personas_simultaneas"))
    )
    return _ordered(peaks, ordered, F.desc("max_personas_simultaneas"), F.asc("source_id"))


PEAK_PER_SOURCE_SQL = """
SELECT source_id, MAX(n) AS max_personas_simultaneas
FROM (SELECT source_id, frame_number, COUNT(*) AS n FROM detections
      WHERE class_name = 'person' GROUP BY source_id, frame_number) t
GROUP BY source_id
ORDER BY max_personas_simultaneas DESC, source_id
"""


def mean_area_per_class(df: DataFrame, ordered: bool = True) -> DataFrame:
    """class_name, area_media_pixels, ratio_area_medio: stored values averaged per class."""
    means = (
        drop_header_rows(df)
        .groupBy("class_name")
        .agg(
            F.avg("area_pixels").alias("area_media_pixels"),
            F.avg("bbox_area_ratio").alias("ratio_area_medio"),
        )
    )
    return _ordered(means, ordered, F.desc_nulls_last("area_media_pixels"), F.asc("class_name"))


MEAN_AREA_PER_CLASS_SQL = """
SELECT class_name, AVG(area_pixels) AS area_media_pixels,
       AVG(bbox_area_ratio) AS ratio_area_medio
FROM detections
WHERE class_name IS NOT NULL AND class_name <> 'class_name'
GROUP BY class_name
ORDER BY area_media_pixels DESC, class_name
"""


def colors_per_class(df: DataFrame, ordered: bool = True) -> DataFrame:
    """class_name, dominant_color_name, total: rows per class and stored colour name."""
    counts = (
        drop_header_rows(df)
        .groupBy("class_name", "dominant_color_name")
        .agg(F.count(F.lit(1)).alias("total"))
    )
    return _ordered(
        counts, ordered, F.desc("total"), F.asc("class_name"), F.asc("dominant_color_name")
    )


COLORS_PER_CLASS_SQL = """
SELECT class_name, dominant_color_name, COUNT(*) AS total
FROM detections
WHERE class_name IS NOT NULL AND class_name <> 'class_name'
GROUP BY class_name, dominant_color_name
ORDER BY total DESC, class_name, dominant_color_name
"""


def video_rows(df: DataFrame, seconds: int = 10) -> DataFrame:
    """Video rows with window_start_sec, floor(t / seconds) * seconds (null for null/NaN)."""
    return df.where(is_video()).withColumn(
        "window_start_sec", window_start("timestamp_sec", seconds)
    )


def objects_per_window(df: DataFrame, seconds: int = 10, ordered: bool = True) -> DataFrame:
    """source_id, window_start_sec, objetos_en_ventana: rows per video window, loads summed."""
    counts = (
        video_rows(df, seconds)
        .groupBy("source_id", "window_start_sec")
        .agg(F.count(F.lit(1)).alias("objetos_en_ventana"))
    )
    return _ordered(counts, ordered, "source_id", "window_start_sec")


_WINDOW_SQL = (
    "CASE WHEN timestamp_sec IS NULL OR NOT isfinite(timestamp_sec) THEN NULL "
    "ELSE CAST(floor(timestamp_sec / 10) * 10 AS BIGINT) END"
)

OBJECTS_PER_WINDOW_SQL = f"""
SELECT source_id, {_WINDOW_SQL} AS window_start_sec, COUNT(*) AS objetos_en_ventana
FROM detections
WHERE source_type = 'video'
GROUP BY 1, 2
ORDER BY source_id, window_start_sec
"""


def person_activity_per_window(
    df: DataFrame, class_name: str = PERSON, seconds: int = 10
) -> DataFrame:
    """source_id, window_start_sec, persons, peak_persons per video window."""
    per_frame = (
        video_rows(df.where(is_class(class_name)), seconds)
        .groupBy("source_id", "window_start_sec", "frame_number")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_frame.groupBy("source_id", "window_start_sec").agg(
        F.sum("n").cast("bigint").alias("persons"), F.max("n").alias("peak_persons")
    )


PERSON_ACTIVITY_PER_WINDOW_SQL = f"""
SELECT source_id, w AS window_start_sec, CAST(SUM(n) AS BIGINT) AS persons,
       MAX(n) AS peak_persons
FROM (SELECT source_id, {_WINDOW_SQL} AS w, frame_number, COUNT(*) AS n
      FROM detections WHERE source_type = 'video' AND class_name = 'person'
      GROUP BY 1, 2, 3) t
GROUP BY 1, 2
"""


def objects_per_window_per_class(df: DataFrame, seconds: int = 10) -> DataFrame:
    """source_id, window_start_sec, class_name, objects."""
    return (
        video_rows(drop_header_rows(df), seconds)
        .groupBy("source_id", "window_start_sec", "class_name")
        .agg(F.count(F.lit(1)).alias("objects"))
    )


OBJECTS_PER_WINDOW_PER_CLASS_SQL = f"""
SELECT source_id, {_WINDOW_SQL} AS window_start_sec, class_name, COUNT(*) AS objects
FROM detections
WHERE source_type = 'video' AND class_name IS NOT NULL AND class_name <> 'class_name'
GROUP BY 1, 2, 3
"""


def region_counts_per_class(df: DataFrame) -> DataFrame:
    """class_name, position_region, total: rows per class and stored 3x3 cell."""
    return (
        drop_header_rows(df)
        .groupBy("class_name", "position_region")
        .agg(F.count(F.lit(1)).alias("total"))
    )


REGION_COUNTS_PER_CLASS_SQL = """
SELECT class_name, position_region, COUNT(*) AS total
FROM detections
WHERE class_name IS NOT NULL AND class_name <> 'class_name'
GROUP BY 1, 2
"""


def objects_per_frame(df: DataFrame, class_name: str = PERSON) -> DataFrame:
    """source_id, frame_number, objects, persons in every frame with data rows."""
    return (
        drop_header_rows(df)
        .groupBy("source_id", "frame_number")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.count(F.when(is_class(class_name), 1)).alias("persons"),
        )
    )


OBJECTS_PER_FRAME_SQL = """
SELECT source_id, frame_number, COUNT(*) AS objects,
       COUNT(*) FILTER (WHERE class_name = 'person') AS persons
FROM detections
WHERE class_name IS NOT NULL AND class_name <> 'class_name'
GROUP BY 1, 2
"""


def peak_frames_per_source(df: DataFrame, class_name: str = PERSON) -> DataFrame:
    """source_id, frame_number, persons for every frame reaching its source's peak.

    The per-source peak is a small aggregate joined back null-safely to the
    per-frame counts; AQE broadcasts it when its size allows.
    """
    frames = persons_per_frame(df, class_name)
    peaks = frames.groupBy("source_id").agg(F.max("persons").alias("_peak"))
    joined = frames.join(
        peaks.withColumnRenamed("source_id", "_sid"),
        on=frames["source_id"].eqNullSafe(F.col("_sid")),
        how="inner",
    )
    return joined.where(F.col("persons") == F.col("_peak")).select(
        "source_id", "frame_number", "persons"
    )


PEAK_FRAMES_PER_SOURCE_SQL = """
WITH f AS (SELECT source_id, frame_number, COUNT(*) AS persons FROM detections
           WHERE class_name = 'person' GROUP BY 1, 2),
     p AS (SELECT source_id, MAX(persons) AS peak FROM f GROUP BY 1)
SELECT f.source_id, f.frame_number, f.persons
FROM f JOIN p ON f.source_id IS NOT DISTINCT FROM p.source_id AND f.persons = p.peak
"""


def top_busy_windows(df: DataFrame, k: int = 10, seconds: int = 10) -> DataFrame:
    """The video windows whose object count is at least the k-th largest, ties included.

    The threshold comes from a distributed top-k (each partition keeps k rows)
    as a scalar subquery; no group is collected.
    """
    windows = (
        video_rows(df, seconds)
        .groupBy("source_id", "window_start_sec")
        .agg(F.count(F.lit(1)).alias("objetos_en_ventana"))
    )
    threshold = (
        windows.select("objetos_en_ventana")
        .orderBy(F.desc("objetos_en_ventana"))
        .limit(k)
        .agg(F.min("objetos_en_ventana"))
        .scalar()
    )
    return windows.where(F.col("objetos_en_ventana") >= threshold).orderBy(
        F.desc("objetos_en_ventana"), "source_id", "window_start_sec"
    )


TOP_BUSY_WINDOWS_SQL = f"""
WITH w AS (SELECT source_id, {_WINDOW_SQL} AS window_start_sec, COUNT(*) AS objetos_en_ventana
           FROM detections WHERE source_type = 'video' GROUP BY 1, 2)
SELECT * FROM w
WHERE objetos_en_ventana >= (SELECT MIN(objetos_en_ventana) FROM
      (SELECT objetos_en_ventana FROM w ORDER BY objetos_en_ventana DESC LIMIT 10))
ORDER BY objetos_en_ventana DESC, source_id, window_start_sec
"""


def approx_sources_per_class(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """class_name, sources: HyperLogLog++ estimate of distinct source_id per class."""
    return (
        drop_header_rows(df)
        .groupBy("class_name")
        .agg(F.approx_count_distinct("source_id", rsd=rsd).cast("bigint").alias("sources"))
    )


def source_summary(df: DataFrame, class_name: str = PERSON) -> DataFrame:
    """Per (source_id, source_type): detections, frames, persons, time span, runs.

    Rows are first reduced to one per (source, type, frame, run); the two
    distinct counts then run over that much smaller set.
    """
    t = F.when(~F.isnan("timestamp_sec"), F.col("timestamp_sec"))
    keyed = drop_header_rows(df).groupBy(
        "source_id", "source_type", "frame_number", "ingestion_date"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(is_class(class_name), 1)).alias("p"),
        F.min(t).alias("t0"),
        F.max(t).alias("t1"),
    )
    return keyed.groupBy("source_id", "source_type").agg(
        F.sum("n").cast("bigint").alias("detections"),
        F.countDistinct("frame_number").alias("frames"),
        F.sum("p").cast("bigint").alias("persons"),
        F.min("t0").alias("first_sec"),
        F.max("t1").alias("last_sec"),
        F.countDistinct("ingestion_date").alias("runs"),
    )


SOURCE_SUMMARY_SQL = """
SELECT source_id, source_type, COUNT(*) AS detections,
       COUNT(DISTINCT frame_number) AS frames,
       COUNT(*) FILTER (WHERE class_name = 'person') AS persons,
       MIN(CASE WHEN isnan(timestamp_sec) THEN NULL ELSE timestamp_sec END) AS first_sec,
       MAX(CASE WHEN isnan(timestamp_sec) THEN NULL ELSE timestamp_sec END) AS last_sec,
       COUNT(DISTINCT ingestion_date) AS runs
FROM detections
WHERE class_name IS NOT NULL AND class_name <> 'class_name'
GROUP BY 1, 2
"""


def rows_per_load(df: DataFrame) -> DataFrame:
    """Per (ingestion_date, source_type): rows, distinct sources, distinct batch files."""
    keyed = (
        drop_header_rows(df)
        .groupBy("ingestion_date", "source_type", "source_id", "batch_file")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return keyed.groupBy("ingestion_date", "source_type").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.countDistinct("source_id").alias("sources"),
        F.countDistinct("batch_file").alias("batch_files"),
    )


ROWS_PER_LOAD_SQL = """
SELECT ingestion_date, source_type, COUNT(*) AS rows,
       COUNT(DISTINCT source_id) AS sources, COUNT(DISTINCT batch_file) AS batch_files
FROM detections
WHERE class_name IS NOT NULL AND class_name <> 'class_name'
GROUP BY 1, 2
"""


def class_mix_per_source(df: DataFrame) -> DataFrame:
    """source_id, class_name, total, share of the source's rows."""
    from pyspark.sql import Window

    counts = drop_header_rows(df).groupBy("source_id", "class_name").agg(
        F.count(F.lit(1)).alias("total")
    )
    per_source = Window.partitionBy("source_id")
    return counts.withColumn(
        "share", F.col("total").cast("double") / F.sum("total").over(per_source).cast("double")
    )


CLASS_MIX_PER_SOURCE_SQL = """
SELECT source_id, class_name, COUNT(*) AS total,
       COUNT(*) * 1.0 / SUM(COUNT(*)) OVER (PARTITION BY source_id) AS share
FROM detections
WHERE class_name IS NOT NULL AND class_name <> 'class_name'
GROUP BY 1, 2
"""


def rerun_overlap_per_source(df: DataFrame) -> DataFrame:
    """Per source: runs, ids, ids published by two or more runs, and rows.

    A run is a distinct ingestion_date. Rows are reduced to one per
    (source, id, run) before the per-source counts.
    """
    keyed = (
        drop_header_rows(df)
        .groupBy("source_id", "detection_id", "ingestion_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_id = keyed.groupBy("source_id", "detection_id").agg(
        F.count("ingestion_date").alias("dates"), F.sum("n").alias("n")
    )
    per_source = per_id.groupBy("source_id").agg(
        F.count("detection_id").alias("ids"),
        F.count(F.when(F.col("detection_id").isNotNull() & (F.col("dates") >= 2), 1)).alias(
            "ids_in_several_runs"
        ),
        F.sum("n").cast("bigint").alias("rows"),
    )
    runs = keyed.groupBy("source_id").agg(F.countDistinct("ingestion_date").alias("runs"))
    joined = per_source.join(
        runs.withColumnRenamed("source_id", "_sid"),
        on=per_source["source_id"].eqNullSafe(F.col("_sid")),
    )
    return joined.select("source_id", "runs", "ids", "ids_in_several_runs", "rows")


RERUN_OVERLAP_PER_SOURCE_SQL = """
WITH d AS (SELECT * FROM detections WHERE class_name IS NOT NULL AND class_name <> 'class_name'),
     i AS (SELECT source_id, detection_id, COUNT(DISTINCT ingestion_date) AS dates
           FROM d WHERE detection_id IS NOT NULL GROUP BY 1, 2)
SELECT s.source_id, s.runs, s.ids, COALESCE(m.several, 0) AS ids_in_several_runs, s.rows
FROM (SELECT source_id, COUNT(DISTINCT ingestion_date) AS runs,
             COUNT(DISTINCT detection_id) AS ids, COUNT(*) AS rows FROM d GROUP BY 1) s
LEFT JOIN (SELECT source_id, COUNT(*) FILTER (WHERE dates >= 2) AS several FROM i GROUP BY 1) m
  ON s.source_id IS NOT DISTINCT FROM m.source_id
"""


def confidence_profile_per_class(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per class: detections, mean, smallest and largest confidence, approximate median.

    NaN confidences are left out of the statistics. The median comes from
    Spark's percentile sketch; its rank error is at most 1 / accuracy of the
    class's count.
    """
    c = F.when(~F.isnan("confidence"), F.col("confidence"))
    return (
        drop_header_rows(df)
        .groupBy("class_name")
        .agg(
            F.count(F.lit(1)).alias("detections"),
            F.avg(c).alias("mean_confidence"),
            F.min(c).alias("min_confidence"),
            F.max(c).alias("max_confidence"),
            F.percentile_approx(c, 0.5, accuracy).alias("median_confidence"),
        )
    )


def class_dwell_per_source(df: DataFrame, seconds: int = 10) -> DataFrame:
    """Per video and class: detections, first and last second seen, windows with the class.

    Rows are reduced to one per (source, class, window) before the per-class
    counts, so the distinct window count runs on the smaller set.
    """
    t = F.when(~F.isnan("timestamp_sec"), F.col("timestamp_sec"))
    per_window = (
        video_rows(drop_header_rows(df), seconds)
        .groupBy("source_id", "class_name", "window_start_sec")
        .agg(F.count(F.lit(1)).alias("n"), F.min(t).alias("t0"), F.max(t).alias("t1"))
    )
    return per_window.groupBy("source_id", "class_name").agg(
        F.sum("n").cast("bigint").alias("detections"),
        F.min("t0").alias("first_sec"),
        F.max("t1").alias("last_sec"),
        F.count("window_start_sec").alias("windows"),
    )


CLASS_DWELL_PER_SOURCE_SQL = f"""
SELECT source_id, class_name, COUNT(*) AS detections,
       MIN(CASE WHEN isnan(timestamp_sec) THEN NULL ELSE timestamp_sec END) AS first_sec,
       MAX(CASE WHEN isnan(timestamp_sec) THEN NULL ELSE timestamp_sec END) AS last_sec,
       COUNT(DISTINCT {_WINDOW_SQL}) AS windows
FROM detections
WHERE source_type = 'video' AND class_name IS NOT NULL AND class_name <> 'class_name'
GROUP BY 1, 2
"""
