"""Properties that hold for any input: partitioning, peaks, windows and batches."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from framewise.operators import analytics
from framewise.schema import DETECTION_SCHEMA
from framewise.sources.tables import read_table


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(parts=st.integers(min_value=1, max_value=17))
def test_results_do_not_depend_on_partitioning(spark, sf001, parts):
    table = read_table(spark, sf001, "detections")
    shuffled = table.repartition(parts)
    assert _same(analytics.peak_per_source(table), analytics.peak_per_source(shuffled))
    assert _same(analytics.source_summary(table), analytics.source_summary(shuffled))


def test_peak_never_exceeds_total(spark, sf001):
    table = read_table(spark, sf001, "detections")
    joined = analytics.peak_per_source(table).join(
        analytics.detections_per_source(table), "source_id"
    )
    assert joined.where(
        F.col("max_personas_simultaneas") > F.col("total_detecciones_persona")
    ).count() == 0


_ROW = st.fixed_dictionaries(
    {
        "source_type": st.sampled_from(["video", "image", "Video", None]),
        "source_id": st.sampled_from(["a.mp4", "b.avi", "c.png", None]),
        "frame_number": st.one_of(st.none(), st.integers(0, 40)),
        "class_name": st.sampled_from(["person", "car", "class_name", "Person", None]),
        "timestamp_sec": st.one_of(st.none(), st.just(float("nan")), st.floats(0, 60)),
    }
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(_ROW, max_size=30))
def test_window_class_counts_sum_to_window_counts(spark, rows):
    full = [tuple(r.get(f.name) for f in DETECTION_SCHEMA.fields) for r in rows]
    df = spark.createDataFrame(full, DETECTION_SCHEMA)
    per_class = analytics.objects_per_window_per_class(df).groupBy(
        "source_id", "window_start_sec"
    ).agg(F.sum("objects").cast("bigint").alias("objetos_en_ventana"))
    named = df.where(F.col("class_name").isNotNull() & (F.col("class_name") != "class_name"))
    assert _same(per_class, analytics.objects_per_window(named).select(*per_class.columns))
    frames = analytics.objects_per_frame(df)
    peaks = analytics.peak_per_source(df)
    top = frames.groupBy(F.col("source_id").alias("sid")).agg(F.max("persons").alias("m"))
    check = peaks.join(top, peaks["source_id"].eqNullSafe(top["sid"]))
    assert check.where(F.col("m") != F.col("max_personas_simultaneas")).count() == 0


_STAGED = st.fixed_dictionaries(
    {
        "staging_file": st.sampled_from(["a.csv", "b.csv"]),
        "source_type": st.sampled_from(["video", "image", "audio", None]),
        "source_id": st.sampled_from(["v.mp4", "p.png", None]),
        "frame_number": st.one_of(st.none(), st.integers(0, 5)),
        "class_id": st.sampled_from([0, 2, None]),
        "class_name": st.sampled_from(["person", "car", None]),
        "confidence": st.sampled_from([0.0, 0.5, 1.0, 1.5, -0.1, float("nan"), None]),
        "x_min": st.sampled_from([0, 5, -1, None]),
        "y_min": st.sampled_from([0, 3]),
        "x_max": st.sampled_from([5, 10, 0]),
        "y_max": st.sampled_from([3, 8]),
        "timestamp_sec": st.sampled_from([0.0, 9.99, 10.0, float("nan"), None]),
        "detection_id": st.sampled_from(["d1", "d2", "d3", None]),
    }
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(_STAGED, min_size=1, max_size=25))
def test_cleaning_agrees_with_statements_on_generated_rows(spark, rows):
    import os
    import tempfile

    from framewise.operators import clean
    from oracle import compare

    folder = tempfile.mkdtemp(prefix="framewise-generated-")
    full = []
    for line_no, r in enumerate(rows, start=1):
        rec = {f.name: r.get(f.name) for f in DETECTION_SCHEMA.fields}
        full.append((r["staging_file"], line_no, *[rec[f.name] for f in DETECTION_SCHEMA.fields]))
    schema = "staging_file string, line_no long, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in DETECTION_SCHEMA.fields
    )
    staged = spark.createDataFrame(full, schema)
    staged.coalesce(1).write.parquet(os.path.join(folder, "staged_detections.parquet"))
    table = spark.read.parquet(os.path.join(folder, "staged_detections.parquet"))
    for job, sql in (
        (lambda df: clean.clean_detections(df).rows, clean.CLEAN_DETECTIONS_SQL),
        (clean.cleaning_report, clean.CLEANING_REPORT_SQL),
        (clean.bad_row_files, clean.BAD_ROW_FILES_SQL),
        (clean.dedup_detections, clean.DEDUP_DETECTIONS_SQL),
    ):
        ok, message = compare(job(table), folder, sql)
        assert ok, message


_PUBLISHED = st.fixed_dictionaries(
    {
        "batch_file": st.sampled_from(["b1.csv", "b2.csv", "b3.csv"]),
        "source_type": st.sampled_from(["video", "image", "source_type", None]),
        "source_id": st.sampled_from(["v.mp4", "w.mp4", "p.png", None]),
        "frame_number": st.one_of(st.none(), st.integers(0, 3)),
        "class_name": st.sampled_from(["person", "car", "class_name", None]),
        "timestamp_sec": st.sampled_from([0.0, 9.99, 10.0, 25.0, float("nan"), None]),
        "ingestion_date": st.sampled_from(["2026-01-01 00:00:00", "2026-02-01", None]),
        "detection_id": st.sampled_from(["v_0_0", "v_1_0", None]),
        "window_10s": st.sampled_from([0, 1, None]),
    }
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(_PUBLISHED, min_size=1, max_size=30), copies=st.integers(1, 3))
def test_analytics_agree_with_statements_on_generated_rows(spark, rows, copies):
    import os
    import tempfile

    from framewise.operators import analytics, audit
    from framewise.schema import PUBLISHED_COLUMNS
    from oracle import compare
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    folder = tempfile.mkdtemp(prefix="framewise-generated-published-")
    fields = [StructField("batch_file", StringType())] + list(DETECTION_SCHEMA.fields) + [
        StructField("window_10s", IntegerType())
    ]
    # Made-up rows; the first rows repeat in another batch file as a replayed load would.
    data = [tuple(r.get(c) for c in PUBLISHED_COLUMNS) for r in rows]
    data += [("b9.csv", *row[1:]) for row in data[:copies]]
    spark.createDataFrame(data, StructType(fields)).coalesce(1).write.parquet(
        os.path.join(folder, "detections.parquet")
    )
    table = spark.read.parquet(os.path.join(folder, "detections.parquet"))
    for job, sql in (
        (analytics.objects_per_window, analytics.OBJECTS_PER_WINDOW_SQL),
        (analytics.person_activity_per_window, analytics.PERSON_ACTIVITY_PER_WINDOW_SQL),
        (analytics.peak_frames_per_source, analytics.PEAK_FRAMES_PER_SOURCE_SQL),
        (analytics.source_summary, analytics.SOURCE_SUMMARY_SQL),
        (analytics.rerun_overlap_per_source, analytics.RERUN_OVERLAP_PER_SOURCE_SQL),
        (analytics.top_busy_windows, analytics.TOP_BUSY_WINDOWS_SQL),
        (audit.table_replay_report, audit.TABLE_REPLAY_REPORT_SQL),
        (audit.compact_detection_table, audit.COMPACT_DETECTION_TABLE_SQL),
    ):
        ok, message = compare(job(table), folder, sql)
        assert ok, f"{job.__name__}: {message}"


_CORNER = st.sampled_from([-5.5, -0.9, 0.0, 0.5, 3.0, 10.0, 33.4, 1e10, float("nan")])


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    boxes=st.lists(st.tuples(_CORNER, _CORNER, _CORNER, _CORNER), min_size=1, max_size=12),
    size=st.sampled_from([(30, 30), (1, 1), (64, 48)]),
)
def test_geometry_agrees_with_statements_on_generated_boxes(spark, boxes, size):
    import os
    import tempfile

    from framewise.operators import audit
    from framewise.operators.boxes import BOX_GEOMETRY_SQL, box_geometry
    from oracle import compare

    folder = tempfile.mkdtemp(prefix="framewise-generated-boxes-")
    w, h = size
    box_rows = [(1, 0, [(x1, y1, x2, y2, 0.5, 0) for x1, y1, x2, y2 in boxes])]
    spark.createDataFrame(
        box_rows,
        "media_id long, frame_number int, boxes array<struct<x1: double, y1: double, "
        "x2: double, y2: double, confidence: double, class_id: int>>",
    ).write.parquet(os.path.join(folder, "detector_boxes.parquet"))
    spark.createDataFrame(
        [(1, 0, w, h, 3, bytearray(w * h * 3))],
        "media_id long, frame_number int, frame_width int, frame_height int, channels int, "
        "pixels binary",
    ).write.parquet(os.path.join(folder, "frames.parquet"))
    got = box_geometry(
        spark.read.parquet(os.path.join(folder, "detector_boxes.parquet")),
        spark.read.parquet(os.path.join(folder, "frames.parquet")),
    )
    ok, message = compare(got, folder, BOX_GEOMETRY_SQL)
    assert ok, message

    # Stored rows built from the recomputed geometry, so the audit finds nothing,
    # plus copies with one field changed, which it must flag.
    geo = got.where("x_min IS NOT NULL AND y_min IS NOT NULL AND x_max IS NOT NULL "
                    "AND y_max IS NOT NULL AND width IS NOT NULL AND height IS NOT NULL "
                    "AND area_pixels IS NOT NULL")
    staged = geo.selectExpr(
        "'f.csv' AS staging_file", "CAST(object_index AS BIGINT) AS line_no", "x_min", "y_min",
        "x_max", "y_max", "width", "height", "area_pixels", f"{w} AS frame_width",
        f"{h} AS frame_height", "bbox_area_ratio", "center_x", "center_y", "center_x_norm",
        "center_y_norm", "position_region", "CAST(object_index AS STRING) AS detection_id",
    )
    changed = staged.selectExpr(*[c if c != "width" else "width + 1 AS width" for c in staged.columns])
    changed = changed.withColumn("line_no", changed["line_no"] + 1000)
    table = staged.unionByName(changed)
    table.write.parquet(os.path.join(folder, "staged_detections.parquet"))
    reread = spark.read.parquet(os.path.join(folder, "staged_detections.parquet"))
    ok, message = compare(audit.derived_column_audit(reread), folder, audit.DERIVED_COLUMN_AUDIT_SQL)
    assert ok, message
    flagged = audit.derived_column_audit(reread).collect()
    assert {r["line_no"] for r in flagged} == {r["line_no"] for r in changed.collect()}
