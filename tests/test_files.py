"""Staging CSV files, incremental loads, restarts, batch exports and the catalog table."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from framewise.plans.table import compact_table, register_detection_table
from framewise.schema import DETECTION_COLUMNS
from framewise.sources.staging import read_staging_csv


def _row(**over) -> dict:
    rec = {c: "" for c in DETECTION_COLUMNS}
    rec.update(
        source_type="video", source_id="cam.mp4", frame_number="0", class_id="0",
        class_name="person", confidence="0.9", x_min="10", y_min="20", x_max="50", y_max="80",
        width="40", height="60", area_pixels="2400", frame_width="640", frame_height="480",
        bbox_area_ratio="0.0078125", center_x="30.0", center_y="50.0", center_x_norm="0.046875",
        center_y_norm="0.1041", position_region="top-left", dominant_color_name="red",
        dom_r="255", dom_g="0", dom_b="0", timestamp_sec="0.0",
        ingestion_date="2026-01-01 00:00:00", detection_id="cam.mp4_0_0",
    )
    rec.update({k: str(v) for k, v in over.items()})
    return rec


def _quote(v: str) -> str:
    if any(ch in v for ch in ',"\n') or v != v.strip():
        return '"' + v.replace('"', '""') + '"'
    return v


def _write_csv(path: str, rows: list[dict], columns: list[str] | None = None) -> None:
    cols = columns or DETECTION_COLUMNS
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(cols) + "\n")
        for r in rows:
            fh.write(",".join(_quote(r.get(c, "")) for c in cols) + "\n")


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="framewise-staging-")


def test_reordered_and_extra_columns_bind_by_name(spark, folder):
    a = os.path.join(folder, "a.csv")
    b = os.path.join(folder, "b.csv")
    _write_csv(a, [_row(detection_id="x_0_0")])
    reordered = list(reversed(DETECTION_COLUMNS)) + ["extra"]
    _write_csv(b, [dict(_row(detection_id="y_0_0", confidence="0.5"), extra="1")], reordered)
    df = read_staging_csv(spark, [a, b])
    got = {r["detection_id"]: r["confidence"] for r in df.collect()}
    assert got == {"x_0_0": 0.9, "y_0_0": 0.5}


def test_missing_column_raises(spark, folder):
    path = os.path.join(folder, "c.csv")
    cols = [c for c in DETECTION_COLUMNS if c != "confidence"]
    _write_csv(path, [_row()], cols)
    with pytest.raises(ValueError, match="confidence"):
        read_staging_csv(spark, [path])


def test_text_round_trip_and_missing_tokens(spark, folder):
    path = os.path.join(folder, "d.csv")
    # Made-up names holding a comma, quotes, a backslash, spaces and a plus.
    odd = 'gate, "north" \\ cam +1 .mp4'
    _write_csv(path, [_row(source_id=odd, class_name="NA", frame_number="3.0")])
    row = read_staging_csv(spark, [path]).first()
    assert row["source_id"] == odd
    assert row["class_name"] is None
    assert row["frame_number"] == 3


def test_file_order_is_kept_for_first_copy(spark, folder):
    path = os.path.join(folder, "e.csv")
    rows = [_row(detection_id="d", confidence=str(0.1 * (i + 1))) for i in range(5)]
    _write_csv(path, rows)
    from framewise.operators.clean import dedup_detections

    out = dedup_detections(read_staging_csv(spark, [path])).collect()
    assert [round(r["confidence"], 3) for r in out] == [0.1]


def _load_setup(spark, folder, names):
    staging = os.path.join(folder, "staging")
    os.makedirs(staging, exist_ok=True)
    for i, name in enumerate(names):
        _write_csv(
            os.path.join(staging, name),
            [_row(detection_id=f"{name}_{k}", timestamp_sec=str(k * 4.0)) for k in range(5)]
            + [_row(detection_id=f"{name}_img", source_type="image", source_id="p.jpg")],
        )
    return staging


def test_register_and_compact(spark, folder):
    location = os.path.join(folder, "published")
    rows = [_row(detection_id="r1"), _row(detection_id="r1"), _row(detection_id="r2")]
    header = {c: c for c in DETECTION_COLUMNS}
    os.makedirs(location)
    with open(os.path.join(location, "part-1.csv"), "w") as fh:
        for r in [header, *rows]:
            fh.write(",".join(_quote(r[c]) for c in DETECTION_COLUMNS) + ",1\n")
    table = register_detection_table(spark, location, database="fw_test", table="t")
    assert table.count() == 4
    assert table.where(F.col("class_name") == "class_name").count() == 1
    spark.sql("DROP TABLE fw_test.t")
    assert os.path.exists(os.path.join(location, "part-1.csv"))
    register_detection_table(spark, location, database="fw_test", table="t")
    compacted = compact_table(spark, "fw_test.t", os.path.join(folder, "compact"))
    assert compacted.count() == 2
    assert os.path.exists(os.path.join(location, "part-1.csv"))


def test_command_line_load_and_report(spark, folder, capsys):
    from framewise.__main__ import main

    staging = _load_setup(spark, folder, ["c1.csv"])
    table = os.path.join(folder, "table")
    record = os.path.join(folder, "record")
    main(["load", "--staging", staging, "--table", table, "--record", record])
    main(["load", "--staging", staging, "--table", table, "--record", record])
    out = capsys.readouterr().out
    assert "loaded 6 rows from 1 files" in out and "loaded 0 rows from 0 files" in out
    main(["report", "--table", table])
    assert "-- objects_per_window" in capsys.readouterr().out


def test_split_reads_number_lines_exactly(spark, folder):
    from framewise.operators.clean import clean_detections

    path = os.path.join(folder, "big.csv")
    rows = [
        _row(detection_id=f"d{i % 150}", confidence=f"0.{(i * 7) % 10}", x_min=str(i % 40))
        for i in range(600)
    ]
    _write_csv(path, rows)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        blocks = spark.read.option("header", "true").csv(path).select(
            "_metadata.file_block_start"
        ).distinct().count()
        assert blocks > 1
        split = read_staging_csv(spark, [path], split_files=True)
        got = sorted((r["line_no"], r["detection_id"]) for r in split.collect())
        assert got == [(i + 1, f"d{i % 150}") for i in range(600)]
        whole = read_staging_csv(spark, [path])
        a = clean_detections(split).rows.drop("line_no")
        b = clean_detections(whole).rows.drop("line_no")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
