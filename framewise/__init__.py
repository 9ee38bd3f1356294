"""framewise: object-detection analytics as composable Spark DataFrame jobs.

The package turns detector output over images and videos into flat detection
records, cleans and deduplicates staged records, loads them incrementally into
a published table, and answers analytic questions over that table, in batch
or as Structured Streaming queries.
"""

from framewise.schema import DETECTION_COLUMNS, DETECTION_SCHEMA, KEY_COLUMNS

__all__ = ["DETECTION_COLUMNS", "DETECTION_SCHEMA", "KEY_COLUMNS"]
