"""Command line: `python -m framewise <classify|load|report> ...`.

classify  decode an image folder, run a detector and write one staging CSV run
load      load unrecorded staging CSVs into the published table and record them
report    print the six analytic result sets over the published table
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib

from pyspark.sql import SparkSession

from framewise.session import RECOMMENDED_CONF


def _session(app: str) -> SparkSession:
    """The active session as it is, or a new one with the recommended settings."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _factory(spec: str):
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name or "make_detector")


def classify(args) -> None:
    from framewise.plans.classify import classify_with_detector, union_detections, write_staging
    from framewise.session import scratch_path
    from framewise.sources.media import (
        accepted,
        decode_image_folder,
        decode_videos,
        list_media_folder,
        with_decoded_fps,
        VIDEO_EXTENSIONS,
        VIDEO_FOLDER,
    )

    spark = _session("framewise-classify")
    detector = _factory(args.detector)
    names = spark.createDataFrame(
        list(detector().names.items()), "class_id int, class_name string"
    )
    now = dt.datetime.now()
    image_stamp = now.strftime("%Y-%m-%d %H:%M:%S")
    listing = list_media_folder(spark, args.images, "images")
    records = classify_with_detector(
        listing.drop("path"), decode_image_folder(spark, args.images), names, detector,
        image_stamp, image_stamp,
    )
    if args.videos:
        video_stamp = dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")
        videos = list_media_folder(spark, args.videos, VIDEO_FOLDER)
        wanted = accepted(videos, VIDEO_FOLDER, VIDEO_EXTENSIONS)
        decoded = decode_videos(wanted, _factory(args.decoder), segment_frames=args.segment_frames)
        video_records = classify_with_detector(
            with_decoded_fps(videos.drop("path"), decoded), decoded, names, detector,
            video_stamp, video_stamp,
        )
        records = union_detections(records, video_records)
    run_id = now.strftime("%Y%m%d_%H%M%S")
    written = write_staging(spark, records, args.staging, run_id, scratch_path(spark, "classify"))
    print(written or "no detections; nothing written")


def load(args) -> None:
    from framewise.plans import load as loader
    from framewise.plans.record import LoadRecord

    spark = _session("framewise-load")
    outcome = loader.load_staging_folder(
        spark, args.staging, LoadRecord(spark, args.record), args.table, split_files=args.split_files,
        files_per_publish=args.files_per_publish, batches=args.batches,
    )
    print(f"loaded {outcome.rows.count()} rows from {outcome.processed.count()} files")
    outcome.rejected.show(truncate=False)


def report(args) -> None:
    from framewise.plans.load import read_published
    from framewise.plans.report import print_report

    spark = _session("framewise-report")
    print_report(read_published(spark, args.table))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="framewise")
    sub = parser.add_subparsers(dest="command", required=True)
    c = sub.add_parser("classify")
    c.add_argument("--images", required=True)
    c.add_argument("--staging", required=True)
    c.add_argument("--videos")
    c.add_argument("--decoder", help="module:function that reads videos; needed with --videos")
    c.add_argument("--segment-frames", type=int, default=None)
    c.add_argument("--detector", required=True, help="module:factory of the object detector")
    c.set_defaults(run=classify)
    ld = sub.add_parser("load")
    ld.add_argument("--staging", required=True)
    ld.add_argument("--table", required=True)
    ld.add_argument("--record", required=True)
    ld.add_argument("--batches")
    ld.add_argument("--files-per-publish", type=int, default=None)
    ld.add_argument("--split-files", action="store_true",
                    help="parse large staging files in many tasks (no quoted newlines)")
    ld.set_defaults(run=load)
    r = sub.add_parser("report")
    r.add_argument("--table", required=True)
    r.set_defaults(run=report)
    args = parser.parse_args(argv)
    if getattr(args, "videos", None) and not args.decoder:
        parser.error("--videos needs --decoder")
    args.run(args)


if __name__ == "__main__":
    main()
