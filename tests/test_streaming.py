"""Streamed queries over arriving files equal their batch results, across restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from framewise.operators import analytics
from framewise.operators.clean import clean_detections
from framewise.schema import STAGED_SCHEMA
from framewise.sources.tables import read_table
from framewise.streaming import aggregates
from framewise.streaming.staging import stream_clean_staging, stream_load_part_files


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_restart_counts_each_file_once(spark, sf001):
    table = read_table(spark, sf001, "detections")
    # The table's rows split into five files that arrive in two rounds.
    parts = table.withColumn("_part", F.abs(F.xxhash64("batch_file")) % 5)
    source = tempfile.mkdtemp(prefix="framewise-stream-src-")
    for k in range(5):
        parts.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(
            os.path.join(source, f"round{k // 3}", f"p{k}")
        )
    work = tempfile.mkdtemp(prefix="framewise-stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    checkpoints = {n: os.path.join(work, f"ck-{n}") for n in aggregates.STREAM_QUERIES}
    sinks = {n: os.path.join(work, f"sink-{n}") for n in aggregates.STREAM_QUERIES}

    def land(round_no):
        for k in range(5):
            if k // 3 != round_no:
                continue
            folder = os.path.join(source, f"round{round_no}", f"p{k}")
            for name in os.listdir(folder):
                if name.endswith(".parquet"):
                    os.link(os.path.join(folder, name), os.path.join(landing, f"p{k}-{name}"))

    def run(name, compact=False):
        stream = aggregates.read_file_stream(spark, landing, table.schema)
        return aggregates.maintain(
            spark, name, stream, sinks[name], checkpoints[name], compact=compact
        )

    land(0)
    for name in aggregates.STREAM_QUERIES:
        run(name, compact=True)
    land(1)
    results = {name: run(name) for name in aggregates.STREAM_QUERIES}
    again = {name: run(name, compact=True) for name in aggregates.STREAM_QUERIES}

    assert _same(results["objects_per_class"], analytics.objects_per_class(table))
    assert _same(results["objects_per_window"], analytics.objects_per_window(table))
    assert _same(results["peak_per_source"], analytics.peak_per_source(table))
    assert _same(results["person_activity"], analytics.person_activity_per_window(table))
    for name in aggregates.STREAM_QUERIES:
        assert _same(results[name], again[name])


def _land(spark, rows, parts: int, folder: str, first: int = 0) -> None:
    """Write rows as that many files of a flat folder, spread without regard to their staging file."""
    work = tempfile.mkdtemp(prefix="framewise-parts-")
    os.makedirs(folder, exist_ok=True)
    spread = rows.withColumn("_part", F.pmod(F.xxhash64("line_no", "detection_id"), F.lit(parts)))
    for k in range(parts):
        spread.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(os.path.join(work, str(k)))
        for name in os.listdir(os.path.join(work, str(k))):
            if name.endswith(".parquet"):
                os.link(os.path.join(work, str(k), name), os.path.join(folder, f"part{first + k}.parquet"))


def test_cleaning_holds_across_the_parts_of_a_file(spark, sf001):
    staged = read_table(spark, sf001, "staged_detections")
    work = tempfile.mkdtemp(prefix="framewise-stream-clean-")
    landing = os.path.join(work, "landing")
    _land(spark, staged, 3, landing)
    args = dict(
        spark=spark, source=landing, store=os.path.join(work, "store"),
        checkpoint=os.path.join(work, "ck"), max_files_per_trigger=1,
    )
    stream_clean_staging(**args)
    got, want = stream_clean_staging(**args), clean_detections(staged)
    assert _same(got.rows.select(*staged.columns), want.rows.select(*staged.columns))
    assert _same(got.rejected, want.rejected)


def _load_parts(spark, landing: str, work: str, files):
    stream = aggregates.read_file_stream(spark, landing, STAGED_SCHEMA, max_files_per_trigger=1)
    return stream_load_part_files(
        spark, stream, files, f"{work}/store", f"{work}/published", f"{work}/checkpoint"
    )


def test_a_late_row_replaces_a_copy_or_rejects_its_file(spark):
    # All rows are made up for this test.
    def row(file, line, **other):
        values = dict(
            staging_file=file, line_no=line, source_type="image", source_id="a.jpg", frame_number=0,
            class_id=0, class_name="person", confidence=0.5, x_min=0, y_min=0, x_max=5, y_max=5, detection_id="a",
        ) | other
        return tuple(values.get(name) for name in STAGED_SCHEMA.names)

    work = tempfile.mkdtemp(prefix="framewise-stream-late-")
    landing = os.path.join(work, "landing")
    files = spark.createDataFrame([(f"/s/{n}.csv", f"{n}.csv", False) for n in "pqr"], "file_path string, file_name string, is_dir boolean")

    def load(number, *rows):
        _land(spark, spark.createDataFrame(rows, STAGED_SCHEMA), 1, landing, first=number)
        got = _load_parts(spark, landing, work, files)
        shown = {(r.staging_file[3], r.detection_id, r.confidence) for r in got.rows.collect()}
        return shown, {r.staging_file[3] for r in got.rejected.collect()}

    first = load(0, row("/s/p.csv", 5), row("/s/q.csv", 1), row("/s/r.csv", 9, source_type="video"), row("/s/other.csv", 1))
    assert first == ({("p", "a", 0.5), ("q", "a", 0.5)}, {"r"})
    # An earlier line arrives late; a row without a frame rejects q; the first copy in r has a time.
    second = load(
        1, row("/s/p.csv", 2, confidence=0.7), row("/s/p.csv", 1, confidence=7.0),
        row("/s/q.csv", 2, frame_number=None, confidence=3.0), row("/s/r.csv", 3, source_type="video", timestamp_sec=12.0),
    )
    assert second == ({("p", "a", 0.7), ("r", "a", 0.5)}, {"q"})


def test_stream_clean_staging_csv_files(spark):
    import sys

    sys.path.insert(0, os.path.dirname(__file__))
    from test_files import _row, _write_csv

    from framewise.sources.staging import read_staging_csv

    work = tempfile.mkdtemp(prefix="framewise-stream-csv-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for k in range(3):
        rows = [_row(detection_id=f"id{i % 4}", confidence=f"0.{i + 1}") for i in range(6)]
        rows.append(_row(detection_id="bad", confidence="1.5"))
        _write_csv(os.path.join(landing, f"s{k}.csv"), rows)
    args = dict(
        spark=spark, source=landing, store=os.path.join(work, "store"),
        checkpoint=os.path.join(work, "ck"), file_format="csv",
    )
    stream_clean_staging(**args)
    got = stream_clean_staging(**args).rows.drop("line_no")
    staged = read_staging_csv(spark, [os.path.join(landing, f"s{k}.csv") for k in range(3)])
    want = clean_detections(staged).rows.drop("line_no")
    assert got.count() == 12
    assert _same(got, want)
