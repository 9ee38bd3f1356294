"""Tables stored as folders, files of any date, run folders and odd names; row identity with nulls."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from framewise.operators import analytics, audit
from framewise.operators.clean import clean_detections
from framewise.plans import jobs, report
from framewise.sources.tables import read_table


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_read_folder_tables_and_files_of_any_date(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="framewise-folders-")
    for name in ("detections", "staged_detections"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    parts = [f for f in os.listdir(f"{folder}/detections.parquet") if f.endswith(".parquet")]
    os.utime(f"{folder}/detections.parquet/{parts[0]}", (0, 0))
    table = read_table(spark, folder, "detections")
    assert _same(jobs.stream_objects_per_class_job(spark, folder), analytics.objects_per_class(table))
    staged = read_table(spark, folder, "staged_detections")
    assert _same(jobs.stream_clean_staging_job(spark, folder), clean_detections(staged).rows)


def test_a_value_in_the_next_column_is_another_row(spark, sf0001):
    row = read_table(spark, sf0001, "detections").where("class_name = 'person'").limit(1)
    one = row.withColumns({"batch_file": F.lit("a"), "dom_r": F.lit(5), "dom_g": F.lit(None).cast("int")})
    two = row.withColumns({"batch_file": F.lit("b"), "dom_r": F.lit(None).cast("int"), "dom_g": F.lit(5)})
    assert audit.table_replay_report(one.union(two)).count() == 0
    assert audit.table_replay_report(one.union(one.withColumn("batch_file", F.lit("b")))).count() == 2


def test_report_prints_every_row(spark, sf0001, capsys):
    table = read_table(spark, sf0001, "detections")
    report.print_report(table)
    printed = capsys.readouterr().out.split("-- objects_per_window")[1].strip().split("\n")
    assert len(printed) == analytics.objects_per_window(table).count() + 1
