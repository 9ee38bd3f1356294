"""The six analytic queries over the published table, run as one job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.operators import analytics

REPORT_QUERIES = {
    "objects_per_class": analytics.objects_per_class,
    "detections_per_source": analytics.detections_per_source,
    "peak_per_source": analytics.peak_per_source,
    "mean_area_per_class": analytics.mean_area_per_class,
    "colors_per_class": analytics.colors_per_class,
    "objects_per_window": analytics.objects_per_window,
}


def analytics_report(detections: DataFrame) -> DataFrame:
    """All six result sets as one frame of (query, row), each row as JSON text.

    The six aggregates run in one job without their final sorts, which a
    union would not keep; each set's order is its own query's.
    """
    parts = [
        query(detections, ordered=False).select(
            F.lit(name).alias("query"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row")
        )
        for name, query in REPORT_QUERIES.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def print_report(detections: DataFrame) -> None:
    """Print every row of each result set, in its own order, as tab-separated text.

    Rows come to the driver one partition at a time.
    """
    for name, query in REPORT_QUERIES.items():
        result = query(detections)
        print(f"-- {name}", *result.columns, sep="\t")
        for row in result.toLocalIterator():
            print(*row, sep="\t")
