"""What videos show over time: changes of scene, and activity by the site's own clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.timing import finite_or_null, window_index
from framewise.operators.analytics import PERSON, data_rows, is_video
from framewise.operators.audit import compact_detection_table


def class_transitions_per_source(detections: DataFrame, seconds: int = 10) -> DataFrame:
    """Per video: windows with detections, and how their sets of classes change.

    A transition is a window whose set of class names differs from that of the
    window with detections before it; appeared and vanished add up the classes
    gained and lost. Rows without a time are left out. Only one row per window
    reaches the ordered step, so a long-running camera stays small there.
    """
    seen = (
        detections.where(data_rows() & is_video())
        .select("source_id", "class_name", window_index("timestamp_sec", seconds).alias("at"))
        .where("at is not null")
        .groupBy("source_id", "at")
        .agg(F.array_sort(F.collect_set("class_name")).alias("classes"))
    )
    before = F.lag("classes").over(Window.partitionBy("source_id").orderBy("at"))
    changed = seen.withColumn("before", before).select(
        "source_id",
        F.coalesce(F.col("before") != F.col("classes"), F.lit(False)).cast("long").alias("changed"),
        F.coalesce(F.size(F.array_except("classes", "before")), F.lit(0)).alias("gained"),
        F.coalesce(F.size(F.array_except("before", "classes")), F.lit(0)).alias("lost"),
    )
    return changed.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("changed").alias("transitions"),
        F.sum(F.greatest("gained", F.lit(0))).cast("long").alias("appeared"),
        F.sum(F.greatest("lost", F.lit(0))).cast("long").alias("vanished"),
    )


CLASS_TRANSITIONS_PER_SOURCE_SQL = """
WITH w AS (SELECT source_id, floor(timestamp_sec / 10) AS k, list_sort(list(DISTINCT class_name)) AS c
           FROM detections WHERE source_type = 'video' AND class_name <> 'class_name' AND isfinite(timestamp_sec)
           GROUP BY ALL),
p AS (SELECT *, lag(c) OVER (PARTITION BY source_id ORDER BY k) AS b FROM w)
SELECT source_id, count(*) AS windows, count(*) FILTER (c <> b) AS transitions,
       CAST(sum(CASE WHEN b IS NULL THEN 0 ELSE len(list_filter(c, lambda x: NOT list_contains(b, x))) END) AS BIGINT) AS appeared,
       CAST(sum(CASE WHEN b IS NULL THEN 0 ELSE len(list_filter(b, lambda x: NOT list_contains(c, x))) END) AS BIGINT) AS vanished
FROM p GROUP BY source_id
"""


def activity_by_local_hour(detections: DataFrame, recordings: DataFrame) -> DataFrame:
    """Objects and persons in video per site, camera, local date and hour.

    Replayed loads count once. The local time is the recording's start plus the
    time into the video plus the site's lead over UTC, reckoned in microseconds,
    so the session's time zone plays no part. What is unknown is null; every row
    is counted. Rows are added up per frame before the groups are.
    """
    moment = F.try_add(
        F.unix_micros("started_at") + F.col("utc_offset_min").cast("long") * 60_000_000,
        F.round(finite_or_null("timestamp_sec") * 1e6).try_cast("long"),
    )
    hour = F.floor(F.col("moment") / F.lit(3_600_000_000))
    known = recordings.select("source_id", "site", "camera_id", "started_at", "utc_offset_min")
    placed = (
        compact_detection_table(detections)
        .where(is_video())
        .join(known, "source_id", "left")
        .withColumn("moment", moment)
        .withColumn("local_date", F.date_add(F.lit("1970-01-01").cast("date"), F.floor(hour / 24).cast("int")))
        .withColumn("local_hour", F.pmod(hour, F.lit(24)).cast("int"))
    )
    keys = ["site", "camera_id", "local_date", "local_hour"]
    frames = placed.groupBy(*keys, "source_id", "frame_number").agg(
        F.count(F.lit(1)).alias("objects"), F.count_if(F.col("class_name") == PERSON).alias("persons")
    )
    return frames.groupBy(*keys).agg(
        F.sum("objects").alias("objects"), F.sum("persons").alias("persons"), F.max("persons").alias("peak_persons")
    )


ACTIVITY_BY_LOCAL_HOUR_SQL = """
WITH d AS (SELECT DISTINCT * EXCLUDE (batch_file) FROM detections
           WHERE class_name IS NOT NULL AND class_name <> 'class_name'),
t AS (SELECT d.source_id, d.frame_number, d.class_name, r.site, r.camera_id,
             epoch_us(r.started_at) + CAST(round(CASE WHEN isfinite(timestamp_sec) THEN timestamp_sec END * 1e6) AS BIGINT)
               + r.utc_offset_min::BIGINT * 60000000 AS m
      FROM d LEFT JOIN recordings r USING (source_id) WHERE source_type = 'video'),
f AS (SELECT site, camera_id, CAST(make_timestamp(m) AS DATE) AS local_date, CAST(hour(make_timestamp(m)) AS INTEGER) AS local_hour,
             source_id, frame_number, count(*) AS o, count(*) FILTER (class_name = 'person') AS p
      FROM t GROUP BY ALL)
SELECT site, camera_id, local_date, local_hour, CAST(sum(o) AS BIGINT) AS objects, CAST(sum(p) AS BIGINT) AS persons,
       max(p) AS peak_persons
FROM f GROUP BY ALL
"""


VISIT_GAP_SEC = 10
# Microseconds from 1970 of the first and last moment that a timestamp can name.
FIRST_MOMENT, LAST_MOMENT = -62_135_596_800_000_000, 253_402_300_799_999_999


def class_visits_per_camera(detections: DataFrame, recordings: DataFrame, gap_sec: int = VISIT_GAP_SEC) -> DataFrame:
    """When each class was in front of each camera, by the clock, from first to last sight.

    A visit goes on as long as the next sight follows within `gap_sec`, also
    from one video into the next. Repeated rows and replayed loads count once.
    Only rows with a time, an id and a recording whose start is known take part.
    """
    started = recordings.where("started_at is not null").select("source_id", "site", "camera_id", "started_at")
    moment = F.try_add(F.unix_micros("started_at"), F.round(finite_or_null("timestamp_sec") * 1e6).try_cast("long"))
    camera = ["site", "camera_id", "class_name"]
    seen = (
        detections.where(data_rows() & is_video() & F.col("detection_id").isNotNull())
        .join(started, "source_id")
        .select(*camera, moment.alias("moment"), "source_id", "frame_number", "detection_id")
        .where(F.col("moment").between(FIRST_MOMENT, LAST_MOMENT))
        .distinct()
    )
    in_order = Window.partitionBy(*camera).orderBy("moment")
    fresh = F.coalesce(F.col("moment") - F.lag("moment").over(in_order) > gap_sec * 1_000_000, F.lit(True))
    visits = seen.withColumn("fresh", fresh.cast("long")).withColumn(
        "visit", F.sum("fresh").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    frames = visits.groupBy(*camera, "visit", "source_id", "frame_number").agg(
        F.min("moment").alias("first"), F.max("moment").alias("last"), F.countDistinct("detection_id").alias("objects")
    )
    spans = frames.groupBy(*camera, "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.countDistinct("source_id").alias("videos"), F.max("objects").alias("peak_objects"),
    )
    ids = visits.groupBy(*camera, "visit").agg(F.countDistinct("detection_id").alias("detections"))
    both = spans.alias("s").join(
        ids.alias("i"), F.expr(" and ".join(f"s.{c} <=> i.{c}" for c in (*camera, "visit")))
    )
    return both.select(
        *(f"s.{c}" for c in camera), F.timestamp_micros("first").alias("first_seen"),
        F.timestamp_micros("last").alias("last_seen"), "videos", "detections", "peak_objects",
    )


CLASS_VISITS_PER_CAMERA_SQL = """
WITH d AS (SELECT DISTINCT site, camera_id, class_name, source_id, frame_number, detection_id,
                  epoch_us(started_at) + CAST(round(timestamp_sec * 1e6) AS BIGINT) AS m
           FROM detections JOIN recordings USING (source_id)
           WHERE source_type = 'video' AND class_name <> 'class_name' AND detection_id IS NOT NULL
             AND isfinite(timestamp_sec) AND started_at IS NOT NULL),
g AS (SELECT *, CASE WHEN m - lag(m) OVER w <= 10000000 THEN 0 ELSE 1 END AS fresh FROM d
      WINDOW w AS (PARTITION BY site, camera_id, class_name ORDER BY m)),
v AS (SELECT *, sum(fresh) OVER (PARTITION BY site, camera_id, class_name ORDER BY m) AS visit FROM g),
f AS (SELECT site, camera_id, class_name, visit, source_id, frame_number, count(DISTINCT detection_id) AS n FROM v GROUP BY ALL),
p AS (SELECT site, camera_id, class_name, visit, max(n) AS peak_objects FROM f GROUP BY ALL),
s AS (SELECT site, camera_id, class_name, visit, make_timestamp(min(m)) AS first_seen, make_timestamp(max(m)) AS last_seen,
             count(DISTINCT source_id) AS videos, count(DISTINCT detection_id) AS detections FROM v GROUP BY ALL)
SELECT s.* EXCLUDE (visit), peak_objects FROM s JOIN p USING (site, camera_id, class_name, visit)
"""
