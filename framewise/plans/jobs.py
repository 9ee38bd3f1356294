"""Jobs over a folder of the detection system's tables, one per question.

Each job takes a SparkSession and the folder holding the tables
(`<name>.parquet`), reads what it needs and returns a DataFrame. Jobs that
write (loads, exports, streams) write below the shared folder named by
spark.checkpoint.dir, each run in a fresh subfolder, and return what they
wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.operators import analytics, audit, batches, boxes, clean, redaction, scenes, scoring, tracks
from framewise.plans import classify, load, report
from framewise.plans.record import LoadRecord
from framewise.plans.table import register_batch_table
from framewise.schema import DETECTION_SCHEMA, STAGED_COLUMNS, STAGED_SCHEMA
from framewise.session import scratch_path
from framewise.sources import media
from framewise.sources.tables import read_table
from framewise.streaming import aggregates
from framewise.streaming.staging import stream_clean_staging, stream_load_part_files

# Fixed run stamps for classification jobs whose output is compared run to run.
IMAGE_PASS_STAMP = "2026-01-01 00:00:00"
VIDEO_PASS_STAMP = "2026-01-01 00:00:01"


def _detections(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "detections")


def _staged(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "staged_detections")


# Published-table analytics.


def objects_per_class_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return analytics.objects_per_class(_detections(spark, table_dir))


def detections_per_source_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return analytics.detections_per_source(_detections(spark, table_dir))


def peak_per_source_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return analytics.peak_per_source(_detections(spark, table_dir))


def mean_area_per_class_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return analytics.mean_area_per_class(_detections(spark, table_dir))


def colors_per_class_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return analytics.colors_per_class(_detections(spark, table_dir))


def objects_per_window_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return analytics.objects_per_window(_detections(spark, table_dir))


def person_activity_per_window_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return analytics.person_activity_per_window(_detections(spark, table_dir))


def objects_per_window_per_class_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return analytics.objects_per_window_per_class(_detections(spark, table_dir))


def region_counts_per_class_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return analytics.region_counts_per_class(_detections(spark, table_dir))


def objects_per_frame_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return analytics.objects_per_frame(_detections(spark, table_dir))


def drop_header_rows_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return analytics.drop_header_rows(_detections(spark, table_dir))


def peak_frames_per_source_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return analytics.peak_frames_per_source(_detections(spark, table_dir))


def top_busy_windows_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return analytics.top_busy_windows(_detections(spark, table_dir))


def approx_sources_per_class_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return analytics.approx_sources_per_class(_detections(spark, table_dir))


def source_summary_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return analytics.source_summary(_detections(spark, table_dir))


def rows_per_load_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return analytics.rows_per_load(_detections(spark, table_dir))


def class_mix_per_source_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return analytics.class_mix_per_source(_detections(spark, table_dir))


def rerun_overlap_per_source_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return analytics.rerun_overlap_per_source(_detections(spark, table_dir))


def confidence_profile_per_class_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return analytics.confidence_profile_per_class(_detections(spark, table_dir))


def class_dwell_per_source_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return analytics.class_dwell_per_source(_detections(spark, table_dir))


def class_transitions_per_source_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return scenes.class_transitions_per_source(_detections(spark, table_dir))


def activity_by_local_hour_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return scenes.activity_by_local_hour(
        _detections(spark, table_dir), read_table(spark, table_dir, "recordings")
    )


def class_visits_per_camera_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return scenes.class_visits_per_camera(
        _detections(spark, table_dir), read_table(spark, table_dir, "recordings")
    )


def table_replay_report_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return audit.table_replay_report(_detections(spark, table_dir))


def detection_analytics_report_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return report.analytics_report(_detections(spark, table_dir))


# Staged-row cleaning and audits.


def drop_null_keys_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean.drop_null_keys(_staged(spark, table_dir))


def filter_confidence_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean.filter_confidence(_staged(spark, table_dir))


def filter_valid_boxes_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean.filter_valid_boxes(_staged(spark, table_dir))


def dedup_detections_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean.dedup_detections(_staged(spark, table_dir))


def clean_detections_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean.clean_detections(_staged(spark, table_dir)).rows.select(*STAGED_COLUMNS)


def split_by_source_type_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean.split_by_source_type(_staged(spark, table_dir))


def bad_row_files_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean.bad_row_files(_staged(spark, table_dir))


def cleaning_report_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean.cleaning_report(_staged(spark, table_dir))


def derived_column_audit_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return audit.derived_column_audit(_staged(spark, table_dir))


def assign_window_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return batches.assign_window(_staged(spark, table_dir)).select(
        "staging_file", "line_no", "detection_id", "window_10s", "window_start_sec",
        "window_end_sec",
    )


def duplicate_id_audit_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return audit.duplicate_id_audit(clean.clean_detections(_staged(spark, table_dir)).rows)


def batch_name_collisions_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return audit.batch_name_collisions(_staged(spark, table_dir))


def late_window_arrivals_job(spark: SparkSession, table_dir: str) -> DataFrame:
    cleaned = clean.clean_detections(_staged(spark, table_dir)).rows
    return audit.late_window_arrivals(cleaned, read_table(spark, table_dir, "staging_files"))


# Loading.


def pending_files_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return load.pending_files(
        read_table(spark, table_dir, "staging_files"),
        read_table(spark, table_dir, "checkpoint_lines"),
        _staged(spark, table_dir),
    )


def load_staging_files_job(spark: SparkSession, table_dir: str) -> DataFrame:
    location = scratch_path(spark, "published")
    exports = scratch_path(spark, "batches")
    result = load.load_staging_files(
        _staged(spark, table_dir),
        read_table(spark, table_dir, "staging_files"),
        location,
        batches=exports,
    )
    load.release(result)
    return result.rows


def _loadable_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """What a load of all files would publish."""
    names = load.loadable_files(read_table(spark, table_dir, "staging_files")).select(F.col("file_path").alias("staging_file"))
    return load.load_rows(_staged(spark, table_dir).join(names, "staging_file", "left_semi")).rows


def csv_batch_table_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of a load of all files, exported as CSV batches and read back through one table."""
    exports = scratch_path(spark, "batches")
    load.export_batches(_loadable_rows(spark, table_dir), exports)
    return register_batch_table(spark, exports, "detection_analytics", "detection_batches")


def batch_manifest_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return batches.batch_manifest(_loadable_rows(spark, table_dir))


def _incremental(spark: SparkSession, table_dir: str):
    record = LoadRecord(
        spark,
        scratch_path(spark, "loaded-files"),
        initial=read_table(spark, table_dir, "checkpoint_lines"),
    )
    outcome = load.load_incremental(
        spark,
        _staged(spark, table_dir),
        read_table(spark, table_dir, "staging_files"),
        record,
        scratch_path(spark, "published"),
        batches=scratch_path(spark, "batches"),
    )
    return record, outcome


def load_staging_incremental_job(spark: SparkSession, table_dir: str) -> DataFrame:
    _, outcome = _incremental(spark, table_dir)
    return outcome.rows


def checkpoint_after_load_job(spark: SparkSession, table_dir: str) -> DataFrame:
    record, _ = _incremental(spark, table_dir)
    return load.record_after_load(read_table(spark, table_dir, "checkpoint_lines"), record)


def dedup_across_loads_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return load.dedup_across_loads(
        _loadable_rows(spark, table_dir), read_table(spark, table_dir, "staging_files"), _detections(spark, table_dir)
    )


# Media, detector output and classification.


def _listing(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "media_files")


def scan_images_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return media.scan_images(_listing(spark, table_dir))


def scan_videos_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return media.scan_videos(_listing(spark, table_dir))


def read_image_frames_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return media.read_image_frames(_listing(spark, table_dir), read_table(spark, table_dir, "frames"))


def explode_video_frames_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return media.explode_video_frames(
        _listing(spark, table_dir), read_table(spark, table_dir, "frames")
    )


def media_decode_report_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return media.media_decode_report(
        _listing(spark, table_dir),
        read_table(spark, table_dir, "frames"),
        read_table(spark, table_dir, "detector_boxes"),
    )


def video_window_coverage_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return media.video_window_coverage(
        _listing(spark, table_dir),
        read_table(spark, table_dir, "frames"),
        read_table(spark, table_dir, "detector_boxes"),
    )


def gap_windows_per_video_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return media.gap_windows_per_video(
        _listing(spark, table_dir),
        read_table(spark, table_dir, "frames"),
        _detections(spark, table_dir),
    )


def explode_boxes_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return boxes.explode_boxes(read_table(spark, table_dir, "detector_boxes"))


def label_classes_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return boxes.label_classes(
        read_table(spark, table_dir, "detector_boxes"), read_table(spark, table_dir, "class_names")
    )


def unknown_class_report_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return boxes.unknown_class_report(
        read_table(spark, table_dir, "detector_boxes"), read_table(spark, table_dir, "class_names")
    )


def box_geometry_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return boxes.box_geometry(
        read_table(spark, table_dir, "detector_boxes"), read_table(spark, table_dir, "frames")
    )


def roi_mean_color_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return boxes.roi_mean_color(
        read_table(spark, table_dir, "detector_boxes"), read_table(spark, table_dir, "frames")
    )


def _classify(spark: SparkSession, table_dir: str, staging: str) -> str | None:
    """Write the records of one classification run to a staging folder."""
    records = classify.classify_media(
        _listing(spark, table_dir),
        read_table(spark, table_dir, "frames"),
        read_table(spark, table_dir, "detector_boxes"),
        read_table(spark, table_dir, "class_names"),
        IMAGE_PASS_STAMP,
        VIDEO_PASS_STAMP,
    )
    return classify.write_staging(spark, records, staging, "20260101_000000", scratch_path(spark, "classified"))


def classify_media_job(spark: SparkSession, table_dir: str) -> DataFrame:
    written = _classify(spark, table_dir, scratch_path(spark, "staging"))
    if written is None:
        return spark.createDataFrame([], DETECTION_SCHEMA)
    return classify.read_staging_run(spark, written)


def classify_and_load_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Classify all media into an empty staging folder, load that folder, and return what the table gains."""
    staging = scratch_path(spark, "staging")
    if _classify(spark, table_dir, staging) is None:
        return spark.createDataFrame([], DETECTION_SCHEMA).withColumn("window_10s", F.lit(None).cast("int"))
    outcome = load.load_staging_folder(
        spark, staging, LoadRecord(spark, scratch_path(spark, "loaded-files")), scratch_path(spark, "published")
    )
    return outcome.rows.drop("staging_file")


def track_objects_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return tracks.track_objects(_listing(spark, table_dir), read_table(spark, table_dir, "detector_boxes"))


def count_line_crossings_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return tracks.count_line_crossings(
        _listing(spark, table_dir),
        read_table(spark, table_dir, "frames"),
        read_table(spark, table_dir, "detector_boxes"),
    )


def best_picture_per_track_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return tracks.best_picture_per_track(
        _listing(spark, table_dir),
        read_table(spark, table_dir, "frames"),
        read_table(spark, table_dir, "detector_boxes"),
    )


def redact_persons_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return redaction.redact_persons(
        _listing(spark, table_dir),
        read_table(spark, table_dir, "frames"),
        read_table(spark, table_dir, "detector_boxes"),
        read_table(spark, table_dir, "class_names"),
    )


def average_precision_per_class_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return scoring.average_precision_per_class(
        read_table(spark, table_dir, "detector_boxes"), read_table(spark, table_dir, "annotated_boxes")
    )


def calibrate_confidence_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return scoring.calibrate_confidence(
        read_table(spark, table_dir, "detector_boxes"),
        read_table(spark, table_dir, "annotated_boxes"),
        _detections(spark, table_dir),
    )


# Streams over arriving files.

FILES_PER_BATCH = 1000


def table_files(table_dir: str, name: str) -> str:
    """A pattern that matches a table stored as one file or as a folder of part files.

    A stream lists what a pattern matches; a plain path must be a folder.
    """
    return f"{table_dir}/{name}.parque[t]"


def _stream_detections(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    schema = _detections(spark, table_dir).schema
    source = aggregates.read_file_stream(
        spark, table_files(table_dir, "detections"), schema, max_files_per_trigger=FILES_PER_BATCH
    )
    return aggregates.maintain(
        spark, name, source, scratch_path(spark, f"stream-{name}"),
        scratch_path(spark, f"stream-{name}-checkpoint"),
    )


def stream_objects_per_window_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return _stream_detections(spark, table_dir, "objects_per_window")


def stream_objects_per_class_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return _stream_detections(spark, table_dir, "objects_per_class")


def stream_peak_per_source_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return _stream_detections(spark, table_dir, "peak_per_source")


def stream_person_activity_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return _stream_detections(spark, table_dir, "person_activity")


def stream_clean_staging_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return stream_clean_staging(
        spark,
        table_files(table_dir, "staged_detections"),
        scratch_path(spark, "stream-clean"),
        scratch_path(spark, "stream-clean-checkpoint"),
    ).rows.select(*STAGED_COLUMNS)


def stream_load_part_files_job(spark: SparkSession, table_dir: str) -> DataFrame:
    arriving = aggregates.read_file_stream(
        spark, table_files(table_dir, "staged_detections"), STAGED_SCHEMA, max_files_per_trigger=FILES_PER_BATCH
    )
    return stream_load_part_files(
        spark,
        arriving,
        read_table(spark, table_dir, "staging_files"),
        scratch_path(spark, "stream-load"),
        scratch_path(spark, "published"),
        scratch_path(spark, "stream-load-checkpoint"),
    ).rows
