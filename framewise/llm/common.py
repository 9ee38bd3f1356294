"""Helpers the text operators share: word splitting, memoised lookups, table access."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from framewise.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write a frame below the cluster's shared folder and read it back.

    Later stages then start from files that outlive any executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def forgetting(memo: dict, batches: Iterator) -> Iterator:
    """The batches of a task; after the last one, what the task remembered is freed.

    Spark uses a Python worker for many tasks, of later jobs too, which need the memory.
    """
    yield from batches
    memo.clear()
    pa.default_memory_pool().release_unused()


class Memo(dict):
    """A dict that computes missing values; it starts afresh once it holds `limit` keys."""

    def __init__(self, make: Callable, limit: int = 500_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()


def utf8(batch: pa.RecordBatch, column: str) -> Iterator[bytes]:
    """The column's texts as UTF-8 bytes, one at a time; null counts as empty."""
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""


# bytes.split() and bytes.lower() know only ASCII: they split at \x20 and
# \x09-\x0D and lower A-Z, and leave every other character as it is.
def words(text: bytes) -> list[bytes]:
    return text.split()
