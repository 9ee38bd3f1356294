"""Cleaning and loading staged detections as they arrive as a stream.

The rules for a staging file hold across all its rows, and a file may still be
written when its first rows arrive. So each micro-batch only drops rows that
can never matter and keeps the others in a store, in a `batch_id=<n>` folder of
its own with overwrite: a batch replayed after a restart replaces itself. What
has arrived of a file is then judged as a whole. Within the store rows lie in
slots by staging file, so that a load reads the slots of its own files only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from framewise.operators.clean import CleanResult, bad_row_files, clean_detections, deciding_rows
from framewise.plans.load import LoadResult, load_rows, loadable_files
from framewise.plans.published import PublishedTable
from framewise.schema import LOADED_COLUMNS, STAGED_COLUMNS, STAGED_SCHEMA
from framewise.sources.staging import read_staging_csv
from framewise.streaming.aggregates import read_file_stream

# The fixed schema of Spark's binaryFile source; only `path` is read.
BINARY_FILE_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modificationTime", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)
SLOTS = 64
STORED_SCHEMA = StructType([*STAGED_SCHEMA.fields, StructField("batch_id", LongType()), StructField("slot", IntegerType())])


def keep_arrivals(batch: DataFrame, store: str, batch_id: int) -> None:
    """Add a batch's rows to the store, less those that no rule can need."""
    slot = F.pmod(F.xxhash64("staging_file"), F.lit(SLOTS)).cast("int")
    (
        deciding_rows(batch.select(*STAGED_COLUMNS)).withColumn("slot", slot)
        .hint("rebalance", "slot")
        .write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy("slot")
        .parquet(f"{store}/batch_id={batch_id}")
    )


def read_arrivals(spark: SparkSession, store: str) -> DataFrame:
    """The stored rows of all batches so far, with their batch_id and slot."""
    try:
        return spark.read.schema(STORED_SCHEMA).parquet(store)
    except AnalysisException:  # nothing has arrived yet
        return spark.createDataFrame([], STORED_SCHEMA)


def _run(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand every batch that is available to `write`, then stop."""
    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_clean_staging(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    file_format: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> CleanResult:
    """Take in every staged file available under `source`; return all rows so far, cleaned.

    With file_format 'parquet', files hold staged rows (staging_file, line_no,
    28 columns), and the rows of a staging file may be spread over many of
    them. With 'csv', files are whole staging CSVs: the stream carries only
    their paths, and each batch reads them by header.
    """
    if file_format == "csv":
        reader = (
            spark.readStream.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .option("maxFileAge", "100000d")
            .option("pathGlobFilter", glob or "*.csv")
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        stream = reader.load(source).select("path")
    else:
        stream = read_file_stream(spark, source, STAGED_SCHEMA, file_format, glob, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        if file_format == "csv":
            batch = read_staging_csv(spark, [r["path"] for r in batch.select("path").collect()])
        keep_arrivals(batch, store, batch_id)

    _run(stream, write, checkpoint)
    return clean_detections(read_arrivals(spark, store).select(*STAGED_COLUMNS))


def stream_load_part_files(
    spark: SparkSession,
    staged: DataFrame,
    files: DataFrame,
    store: str,
    location: str,
    checkpoint: str,
) -> LoadResult:
    """Load a stream of staged rows into the published table while their files are still written.

    `files` lists the staging files. After each batch the files that it brought
    rows of are loaded again from all their parts so far. That replaces what the
    table showed of them: a first copy that arrives last takes the place of a
    later one, and a row that rejects its file takes all its rows away. A
    batch costs as much as the files in its slots, not as the whole history.
    Compact the table only when no file is still being written.

    Returns the table's rows and the files rejected so far.
    """
    names = loadable_files(files).select(F.col("file_path").alias("staging_file")).distinct()
    table = PublishedTable(spark, location)

    def write(batch: DataFrame, batch_id: int) -> None:
        keep_arrivals(batch, store, batch_id)
        arrived = read_arrivals(spark, store)
        fresh = arrived.where(F.col("batch_id") == batch_id)
        slots = [r["slot"] for r in fresh.select("slot").distinct().collect()]  # SLOTS at most
        if not slots:
            return
        touched = names.join(fresh, "staging_file", "left_semi")
        so_far = arrived.where(F.col("slot").isin(slots)).select(*STAGED_COLUMNS)
        result = load_rows(so_far.join(touched, "staging_file", "left_semi"))
        table.publish(result.rows, touched)
        result.rejected.unpersist()

    _run(staged, write, checkpoint)
    arrived = read_arrivals(spark, store).join(names, "staging_file", "left_semi")
    return LoadResult(rows=table.rows().select(*LOADED_COLUMNS), rejected=bad_row_files(arrived))
