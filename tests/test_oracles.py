"""Every job with a stated result against its DuckDB statement, on two table sets."""

from __future__ import annotations

import os

import pytest
from framewise.plans import jobs
from framewise.sources.tables import read_table


def test_approx_sources_within_error(spark, sf001):
    approx = {
        r["class_name"]: r["sources"] for r in jobs.approx_sources_per_class_job(spark, sf001).collect()
    }
    from framewise.operators.analytics import drop_header_rows
    from framewise.sources.tables import read_table
    from pyspark.sql import functions as F

    exact = {
        r["class_name"]: r["n"]
        for r in drop_header_rows(read_table(spark, sf001, "detections"))
        .groupBy("class_name")
        .agg(F.countDistinct("source_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.15 * n


def test_confidence_profile_against_direct_statistics(spark, sf001):
    import duckdb

    profile = {r["class_name"]: r for r in jobs.confidence_profile_per_class_job(spark, sf001).collect()}
    con = duckdb.connect()
    path = os.path.join(sf001, "detections.parquet")
    rows = con.execute(
        f"""SELECT class_name, COUNT(*), AVG(CASE WHEN isnan(confidence) THEN NULL ELSE confidence END),
                   list(confidence ORDER BY confidence) FILTER (WHERE NOT isnan(confidence))
            FROM read_parquet('{path}')
            WHERE class_name IS NOT NULL AND class_name <> 'class_name' GROUP BY 1"""
    ).fetchall()
    assert set(profile) == {r[0] for r in rows}
    for name, count, mean, values in rows:
        got = profile[name]
        assert got["detections"] == count
        values = [v for v in (values or []) if v is not None]
        if not values:
            assert got["median_confidence"] is None
            continue
        assert got["mean_confidence"] == pytest.approx(mean)
        assert got["min_confidence"] == values[0] and got["max_confidence"] == values[-1]
        rank = sum(1 for v in values if v <= got["median_confidence"])
        assert abs(rank - len(values) / 2) <= max(1, len(values) / 1000) + 1


def test_analytics_report_holds_the_six_results(spark, sf001):
    import json

    from framewise.plans.report import REPORT_QUERIES
    from framewise.sources.tables import read_table

    table = read_table(spark, sf001, "detections")
    report = jobs.detection_analytics_report_job(spark, sf001).collect()
    for name, query in REPORT_QUERIES.items():
        got = sorted(json.dumps(json.loads(r["row"]), sort_keys=True)
                     for r in report if r["query"] == name)
        want = sorted(json.dumps(json.loads(r[0]), sort_keys=True)
                      for r in query(table).selectExpr("to_json(struct(*))").collect())
        assert got == want, name


def test_sorted_results_come_in_order(spark, sf001):
    rows = jobs.objects_per_class_job(spark, sf001).collect()
    counts = [r["total_objetos"] for r in rows]
    assert counts == sorted(counts, reverse=True)
    windows = [(r["source_id"], r["window_start_sec"]) for r in jobs.objects_per_window_job(spark, sf001).collect()]
    assert windows == sorted(windows, key=lambda k: (k[0] is not None, k[0] or "", k[1] is not None, k[1] or 0))
    means = [r["area_media_pixels"] for r in jobs.mean_area_per_class_job(spark, sf001).collect()]
    assert means == sorted(means, reverse=True)
