"""Boundary cases of the column rules and of cleaning, one rule per case."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from framewise.functions.color import color_name, name_color_py
from framewise.functions.geometry import geometry_columns, truncate_corner
from framewise.functions.timing import frame_timestamp, window_index, window_start
from framewise.operators import clean
from framewise.schema import DETECTION_COLUMNS, DETECTION_SCHEMA, require_columns

COLORS = [
    ((39, 39, 39), "black"),
    ((40, 40, 40), "gray"),
    ((215, 215, 215), "gray"),
    ((216, 216, 216), "white"),
    ((124, 100, 100), "gray"),
    ((125, 100, 100), "other"),
    ((0, 0, 0), "black"),
    ((90, 90, 10), "red"),
    ((200, 99, 99), "red"),
    ((200, 100, 99), "other"),
    ((10, 90, 90), "green"),
    ((99, 99, 200), "blue"),
    ((100, 100, 0), "yellow"),
    ((255, 254, 0), "other"),
]


def test_color_rules(spark):
    rows = [(r, g, b, 1, want) for (r, g, b), want in COLORS] + [(0, 0, 0, 0, "unknown")]
    df = spark.createDataFrame(rows, "r int, g int, b int, n long, want string")
    got = df.select(color_name("r", "g", "b", "n").alias("got"), "want", "r", "g", "b", "n")
    for row in got.collect():
        assert row["got"] == row["want"], row
        assert name_color_py(row["r"], row["g"], row["b"], row["n"]) == row["want"]


GEOMETRY = [
    ((-0.9, 0.9, 10.9, 20.9), (0, 0, 10, 20), (10, 20), (5.0, 10.0), "top-left"),
    ((-1.0, 0.0, 11.0, 20.0), (-1, 0, 11, 20), (12, 20), (5.0, 10.0), "top-left"),
    ((5.1, 5.0, 5.9, 9.0), (5, 5, 5, 9), (1, 4), (5.5, 7.0), "top-left"),
    ((310.0, 170.0, 330.0, 190.0), (310, 170, 330, 190), (20, 20), (320.0, 180.0), "middle-center"),
    ((630.0, 350.0, 650.0, 370.0), (630, 350, 650, 370), (20, 20), (640.0, 360.0), "bottom-right"),
    ((950.0, 530.0, 1000.0, 600.0), (950, 530, 1000, 600), (50, 70), (975.0, 565.0), "bottom-right"),
]


def test_geometry_rules(spark):
    rows = [(*raw, 960, 540) for raw, *_ in GEOMETRY]
    df = spark.createDataFrame(rows, "x1 double, y1 double, x2 double, y2 double, w int, h int")
    corners = df.select(
        *[truncate_corner(c).alias(n) for c, n in zip(("x1", "y1", "x2", "y2"), ("a", "b", "c", "d"))],
        "w", "h",
    )
    geo = corners.select("a", "b", "c", "d", *[
        v.alias(k) for k, v in geometry_columns("a", "b", "c", "d", "w", "h").items()
    ])
    for row, (_, ints, size, centre, region) in zip(geo.collect(), GEOMETRY):
        assert (row["a"], row["b"], row["c"], row["d"]) == ints
        assert (row["width"], row["height"]) == size
        assert (row["center_x"], row["center_y"]) == centre
        assert row["position_region"] == region
        assert row["area_pixels"] == size[0] * size[1]
        assert row["bbox_area_ratio"] == pytest.approx(size[0] * size[1] / (960 * 540))


def test_exact_third_is_middle(spark):
    df = spark.createDataFrame([(0, 0, 2, 2, 3, 3)], "a int, b int, c int, d int, w int, h int")
    row = df.select(geometry_columns("a", "b", "c", "d", "w", "h")["position_region"]).first()
    # Centre (1, 1) on a 3 x 3 frame is exactly 1/3 in both directions.
    assert row[0] == "middle-center"


def test_null_corner_gives_null_geometry(spark):
    df = spark.createDataFrame([(None, 0, 2, 2, 3, 3)], "a int, b int, c int, d int, w int, h int")
    cols = geometry_columns("a", "b", "c", "d", "w", "h")
    row = df.select(*[v.alias(k) for k, v in cols.items()]).first().asDict()
    for name in ("width", "area_pixels", "bbox_area_ratio", "center_x", "center_x_norm",
                 "position_region"):
        assert row[name] is None, name
    assert row["height"] == 2


def test_time_and_windows(spark):
    rows = [(299, 30.0), (300, 30.0), (250, 0.0), (250, -1.0), (250, float("nan")), (250, None)]
    df = spark.createDataFrame(rows, "f int, fps double")
    out = df.select(frame_timestamp("f", "fps").alias("t")).select(
        "t", window_index("t").alias("w"), window_start("t").alias("s")
    ).collect()
    assert out[0]["t"] == pytest.approx(299 / 30) and out[0]["w"] == 0 and out[0]["s"] == 0
    for row in out[1:]:
        assert row["t"] == 10.0 and row["w"] == 1 and row["s"] == 10


def test_window_of_missing_time_is_null(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (9.99,)], "t double")
    got = [r[0] for r in df.select(window_start("t")).collect()]
    assert got == [None, None, 0]


def _staged(spark, rows):
    base = {c: None for c in DETECTION_COLUMNS}
    full = []
    for i, r in enumerate(rows):
        rec = dict(base)
        rec.update(
            source_type="image", source_id="img1.jpg", frame_number=0, class_id=0,
            class_name="person", confidence=0.9, x_min=10, y_min=20, x_max=50, y_max=80,
            width=40, height=60, area_pixels=2400, frame_width=640, frame_height=480,
            detection_id="A",
        )
        rec.update(r)
        full.append(("f1.csv", r.get("line_no", i + 1), *[rec[c] for c in DETECTION_COLUMNS]))
    schema = "staging_file string, line_no long, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in DETECTION_SCHEMA.fields
    )
    return spark.createDataFrame(full, schema)


def test_two_row_parity(spark):
    df = _staged(spark, [
        {"confidence": 0.9},
        {"source_type": None, "source_id": "img2.jpg", "confidence": 1.1},
    ])
    out = clean.clean_detections(df).rows.collect()
    assert len(out) == 1 and out[0]["detection_id"] == "A" and out[0]["confidence"] == 0.9


@pytest.mark.parametrize(
    "change, kept",
    [
        ({"source_type": None}, False),
        ({"class_name": None}, False),
        ({"confidence": float("nan")}, False),
        ({"confidence": 1.0}, True),
        ({"confidence": 0.0}, True),
        ({"confidence": 1.0000001}, False),
        ({"confidence": -0.1}, False),
        ({"x_min": None}, False),
        ({"x_min": -1}, False),
        ({"x_max": 10}, False),
        ({"x_max": 5000}, True),
        ({"source_type": "audio"}, True),
        ({"class_name": "person "}, True),
    ],
)
def test_single_rule(spark, change, kept):
    out = clean.clean_detections(_staged(spark, [change])).rows.count()
    assert out == (1 if kept else 0)


def test_invalid_first_copy_does_not_hide_valid_second(spark):
    df = _staged(spark, [{"confidence": 1.5}, {"confidence": 0.4}])
    out = clean.clean_detections(df).rows.collect()
    assert [r["confidence"] for r in out] == [0.4]


def test_first_copy_kept_by_line(spark):
    df = _staged(spark, [{"line_no": 7, "confidence": 0.2}, {"line_no": 3, "confidence": 0.6}])
    out = clean.dedup_detections(df).collect()
    assert [r["line_no"] for r in out] == [3]


def test_null_ids_all_kept_by_dedup(spark):
    df = _staged(spark, [{"detection_id": None}, {"detection_id": None}])
    assert clean.dedup_detections(df).count() == 2


def test_null_frame_rejects_file(spark):
    df = _staged(spark, [{"detection_id": "A"}, {"detection_id": "B", "frame_number": None}])
    result = clean.clean_detections(df)
    assert result.rows.count() == 0
    assert [r["staging_file"] for r in result.rejected.collect()] == ["f1.csv"]


def test_cleaning_is_idempotent(spark, sf001):
    from framewise.sources.tables import read_table

    staged = read_table(spark, sf001, "staged_detections")
    once = clean.clean_detections(staged).rows
    twice = clean.clean_detections(once).rows
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([(1,)], "source_type int")
    with pytest.raises(ValueError, match="confidence"):
        require_columns(df)


def test_nan_confidence_is_not_a_key_value(spark):
    df = _staged(spark, [{"confidence": math.nan}])
    assert clean.drop_null_keys(df).count() == 0
    assert df.where(F.col("confidence").isNull()).count() == 0


def test_stem_collisions_and_late_arrivals(spark):
    import datetime as dt

    from framewise.operators.audit import batch_name_collisions, late_window_arrivals

    rows = _staged(spark, [
        {"source_type": "video", "source_id": "x.mp4", "detection_id": "1", "timestamp_sec": 3.0},
        {"source_type": "video", "source_id": "x.avi", "detection_id": "2", "timestamp_sec": 3.0},
        {"source_type": "video", "source_id": "x.mp4", "detection_id": "3", "timestamp_sec": 4.0},
        {"source_type": "video", "source_id": ".cam", "detection_id": "4", "timestamp_sec": 1.0},
        {"source_type": "image", "source_id": "x.png", "detection_id": "5"},
    ])
    found = batch_name_collisions(rows).collect()
    assert [(r["stem"], r["sources"], r["source_ids"]) for r in found] == [
        ("x", 2, ["x.avi", "x.mp4"])
    ]
    # The same window of x.mp4 arrives again in a second, later file.
    later = rows.where("detection_id = '3'").withColumn("staging_file", F.lit("f2.csv"))
    both = rows.unionByName(later)
    files = spark.createDataFrame(
        [("f1.csv", dt.datetime(2026, 3, 1)), ("f2.csv", dt.datetime(2026, 4, 1))],
        "file_path string, modified_at timestamp",
    )
    late = late_window_arrivals(both, files).collect()
    assert [(r["source_id"], r["window_10s"], r["files"], r["rows"]) for r in late] == [
        ("x.mp4", 0, 2, 3)
    ]
    assert late[0]["first_arrival"] < late[0]["last_arrival"]


def test_infinite_time_changes_no_other_row(spark):
    """A row whose time is infinite, or too large for a window, counts in a window without a start."""
    from framewise.operators import analytics, scenes
    from framewise.schema import PUBLISHED_COLUMNS

    def table(*times):
        rows = [
            {"source_type": "video", "source_id": "v.mp4", "frame_number": i, "class_name": "person",
             "detection_id": str(i), "timestamp_sec": t}
            for i, t in enumerate(times)
        ]
        kinds = {f.name: f.dataType for f in DETECTION_SCHEMA}
        frame = spark.createDataFrame(
            [tuple(r.get(c) for c in PUBLISHED_COLUMNS) for r in rows],
            ", ".join(f"{c} {kinds[c].simpleString() if c in kinds else 'string' if c == 'batch_file' else 'int'}"
                      for c in PUBLISHED_COLUMNS),
        )
        return frame

    odd = table(3.0, 12.0, float("inf"), float("-inf"), 1e300)
    windows = {r["window_start_sec"]: r["objetos_en_ventana"] for r in analytics.objects_per_window(odd).collect()}
    assert windows == {0: 1, 10: 1, None: 3}
    assert analytics.objects_per_window_per_class(odd).count() == 3
    assert analytics.person_activity_per_window(odd).count() == 3
    recordings = spark.sql("SELECT 'v.mp4' AS source_id, 's' AS site, 1L AS camera_id, "
                           "TIMESTAMP '2026-01-01 10:00:00' AS started_at, 0 AS utc_offset_min")
    hours = {r["local_hour"]: r["objects"] for r in scenes.activity_by_local_hour(odd, recordings).collect()}
    assert hours == {10: 2, None: 3}
