"""Structured Streaming versions of the analytic queries, over arriving files.

Published files are read as a file stream with no watermark, so late rows for
an old window or frame still count. Each query keeps its counts in the state
store and emits, per micro-batch, the keys whose counts changed (update
mode). A foreachBatch sink writes each batch's updates to its own
`batch_id=<n>` folder with overwrite, so a batch replayed after a restart
replaces itself. Counts only grow, so the final value of a key is the largest
value ever emitted for it, and two-level results (peaks over frames) are
computed from the final per-frame counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from framewise.operators.analytics import PERSON, data_rows, is_class, is_video
from framewise.functions.timing import window_start


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of files arriving under `path`.

    Files with old modification times are still read (maxFileAge is raised),
    as a loader would load them.
    """
    reader = spark.readStream.format(file_format).schema(schema).option("maxFileAge", "100000d")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def _batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def run_update_stream(aggregated: DataFrame, sink: str, checkpoint: str) -> None:
    """Run an aggregating stream over all available files, then stop.

    The checkpoint holds the file log and the state, so a later run picks up
    only new files and never counts a file twice.
    """
    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_ids(spark: SparkSession, folder_glob: str, column: str) -> DataFrame | None:
    """The partition numbers present under a glob, from the listing alone."""
    try:
        base = folder_glob.split(f"/{column}=")[0]
        return (
            spark.read.format("binaryFile")
            .option("basePath", base)
            .load(folder_glob)
            .select(column)
        )
    except AnalysisException:
        return None


def _latest_base(spark: SparkSession, sink: str) -> int | None:
    ids = _batch_ids(spark, f"{sink}/_base/upto=*", "upto")
    if ids is None:
        return None
    row = ids.agg(F.max("upto").alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"])


def read_updates(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """The updates a result needs: the newest compacted base plus the batches after it.

    Empty before the first batch.
    """
    base = _latest_base(spark, sink)
    parts = []
    if base is not None:
        parts.append(spark.read.schema(schema).parquet(f"{sink}/_base/upto={base}"))
    try:
        batches = spark.read.option("basePath", sink).parquet(f"{sink}/batch_id=*")
        if base is not None:
            batches = batches.where(F.col("batch_id") > base)
        parts.append(batches.select(*schema.fieldNames()))
    except AnalysisException:
        pass
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def compact_updates(spark: SparkSession, sink: str, keys: list[str], value: str) -> int | None:
    """Fold all updates so far into one base of final counts per key.

    The base is written as `_base/upto=<last batch>` and read in place of the
    batches it covers, so reading a result stays bounded as batches pile up.
    Batch folders are left in place. Returns the last batch folded in.
    """
    ids = _batch_ids(spark, f"{sink}/batch_id=*", "batch_id")
    if ids is None:
        return None
    row = ids.agg(F.max("batch_id").alias("m")).first()
    if row is None or row["m"] is None:
        return None
    upto = int(row["m"])
    schema = spark.read.parquet(f"{sink}/batch_id={upto}").schema
    updates = read_updates(spark, sink, schema)
    folded = latest_counts(updates, keys, value)
    ordered = folded.select(*schema.fieldNames())
    base = _latest_base(spark, sink)
    if base is None or base < upto:
        ordered.write.parquet(f"{sink}/_base/upto={upto}")
    return upto


def latest_counts(updates: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The final count per key: the largest value emitted for it."""
    return updates.groupBy(*keys).agg(F.max(value).alias(value))


def class_counts_stream(rows: DataFrame) -> DataFrame:
    return rows.where(data_rows()).groupBy("class_name").agg(
        F.count(F.lit(1)).alias("total_objetos")
    )


def window_counts_stream(rows: DataFrame, seconds: int = 10) -> DataFrame:
    return (
        rows.where(is_video())
        .withColumn("window_start_sec", window_start("timestamp_sec", seconds))
        .groupBy("source_id", "window_start_sec")
        .agg(F.count(F.lit(1)).alias("objetos_en_ventana"))
    )


def frame_person_stream(rows: DataFrame, class_name: str = PERSON) -> DataFrame:
    return (
        rows.where(is_class(class_name))
        .groupBy("source_id", "frame_number")
        .agg(F.count(F.lit(1)).alias("persons"))
    )


def window_frame_person_stream(
    rows: DataFrame, class_name: str = PERSON, seconds: int = 10
) -> DataFrame:
    return (
        rows.where(is_video() & is_class(class_name))
        .withColumn("window_start_sec", window_start("timestamp_sec", seconds))
        .groupBy("source_id", "window_start_sec", "frame_number")
        .agg(F.count(F.lit(1)).alias("persons"))
    )


def objects_per_class_result(updates: DataFrame) -> DataFrame:
    return latest_counts(updates, ["class_name"], "total_objetos")


def objects_per_window_result(updates: DataFrame) -> DataFrame:
    return latest_counts(updates, ["source_id", "window_start_sec"], "objetos_en_ventana")


def peak_per_source_result(updates: DataFrame) -> DataFrame:
    frames = latest_counts(updates, ["source_id", "frame_number"], "persons")
    return frames.groupBy("source_id").agg(F.max("persons").alias("max_personas_simultaneas"))


def person_activity_result(updates: DataFrame) -> DataFrame:
    frames = latest_counts(updates, ["source_id", "window_start_sec", "frame_number"], "persons")
    return frames.groupBy("source_id", "window_start_sec").agg(
        F.sum("persons").cast("bigint").alias("persons"),
        F.max("persons").alias("peak_persons"),
    )


# name -> (keys, count column) of the updates each stream writes
UPDATE_KEYS = {
    "objects_per_class": (["class_name"], "total_objetos"),
    "objects_per_window": (["source_id", "window_start_sec"], "objetos_en_ventana"),
    "peak_per_source": (["source_id", "frame_number"], "persons"),
    "person_activity": (["source_id", "window_start_sec", "frame_number"], "persons"),
}

# name -> (stream aggregate, final result from updates)
STREAM_QUERIES = {
    "objects_per_class": (class_counts_stream, objects_per_class_result),
    "objects_per_window": (window_counts_stream, objects_per_window_result),
    "peak_per_source": (frame_person_stream, peak_per_source_result),
    "person_activity": (window_frame_person_stream, person_activity_result),
}


def maintain(
    spark: SparkSession,
    name: str,
    source: DataFrame,
    sink: str,
    checkpoint: str,
    compact: bool = False,
) -> DataFrame:
    """Run one streamed query over the files available now and return its current result.

    With `compact`, the updates so far are folded into a base first.
    """
    aggregate, result = STREAM_QUERIES[name]
    aggregated = aggregate(source)
    run_update_stream(aggregated, sink, checkpoint)
    if compact:
        keys, value = UPDATE_KEYS[name]
        compact_updates(spark, sink, keys, value)
    return result(read_updates(spark, sink, aggregated.schema))
