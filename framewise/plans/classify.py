"""The classification job: detector boxes on accepted media to detection records.

Accepted media come from the listing alone. Frames of accepted media meet
their box lists; pixels cross to Python once per frame, either to run the
detector and average box colours in one pass, or, when boxes are already
known, to average colours only. Everything after that, class names, geometry,
times and ids, is native and runs in generated code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from framewise.functions.color import color_name
from framewise.functions.detectors import Detector, to_bgr
from framewise.functions.naming import class_label, detection_id
from framewise.functions.timing import effective_fps
from framewise.operators.boxes import (
    BOX_STRUCT,
    FRAME_KEY,
    MEAN_COLOR_SCHEMA,
    class_dictionary,
    box_stats,
    frame_colors,
    with_geometry,
)
from framewise.schema import CSV_OPTIONS, DETECTION_COLUMNS, DETECTION_SCHEMA
from framewise.sources.media import accepted_media

DETECTED_SCHEMA = StructType(
    [
        StructField("media_id", LongType()),
        StructField("frame_number", IntegerType()),
        StructField("boxes", ArrayType(BOX_STRUCT)),
    ]
)


def _boxes_records(found) -> list[dict]:
    return [
        {"x1": float(b[0]), "y1": float(b[1]), "x2": float(b[2]), "y2": float(b[3]),
         "confidence": float(b[4]), "class_id": int(b[5])}
        for b in found
    ]


def detect_objects(frames: DataFrame, make_detector: Callable[[], Detector]) -> DataFrame:
    """media_id, frame_number, boxes: the detector's output on every frame, in its order."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detector = make_detector()
        for pdf in batches:
            boxes = [
                _boxes_records(detector.detect(to_bgr(bytes(px), int(w), int(h), int(c))))
                for px, w, h, c in zip(
                    pdf["pixels"], pdf["frame_width"], pdf["frame_height"], pdf["channels"]
                )
            ]
            yield pd.DataFrame(
                {"media_id": pdf["media_id"], "frame_number": pdf["frame_number"], "boxes": boxes}
            )

    cols = [*FRAME_KEY, "frame_width", "frame_height", "channels", "pixels"]
    return frames.select(*cols).mapInPandas(run, DETECTED_SCHEMA)


def detect_and_score(frames: DataFrame, make_detector: Callable[[], Detector]) -> DataFrame:
    """Detector and box colours in one Python pass per frame (no pixel shuffle)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detector = make_detector()
        for pdf in batches:
            all_boxes, all_colors = [], []
            for px, w, h, c in zip(
                pdf["pixels"], pdf["frame_width"], pdf["frame_height"], pdf["channels"]
            ):
                raw = bytes(px)
                found = _boxes_records(detector.detect(to_bgr(raw, int(w), int(h), int(c))))
                all_boxes.append(found)
                all_colors.append(box_stats(raw, int(w), int(h), int(c), found))
            out = pdf[["media_id", "frame_number", "frame_width", "frame_height"]].copy()
            out["boxes"] = all_boxes
            out["colors"] = all_colors
            yield out

    cols = [*FRAME_KEY, "frame_width", "frame_height", "channels", "pixels"]
    return frames.select(*cols).mapInPandas(run, MEAN_COLOR_SCHEMA)


def build_detections(
    scored: DataFrame,
    listing: DataFrame,
    class_names: DataFrame,
    image_stamp: str,
    video_stamp: str,
) -> DataFrame:
    """The 28 detection columns, in order, from scored frames of accepted media."""
    media = accepted_media(listing).select(
        "media_id",
        "source_type",
        F.col("file_name").alias("source_id"),
        effective_fps("container_fps").alias("fps"),
    )
    per_box = scored.join(media, on="media_id", how="inner").select(
        "source_type",
        "source_id",
        "frame_number",
        "fps",
        "frame_width",
        "frame_height",
        F.posexplode(F.arrays_zip("boxes", "colors")).alias("object_index", "bc"),
    )
    flat = per_box.select(
        "*",
        *[F.col("bc.boxes")[f].alias(f) for f in ("x1", "y1", "x2", "y2", "confidence", "class_id")],
        *[F.col("bc.colors")[f].alias(f) for f in ("pixel_count", "dom_r", "dom_g", "dom_b")],
    ).drop("bc")
    named = flat.join(class_dictionary(class_names), on="class_id", how="left")
    shaped = with_geometry(named)
    is_image = F.col("source_type") == "image"
    return shaped.select(
        "source_type",
        "source_id",
        "frame_number",
        "class_id",
        class_label("_dict_name", "class_id").alias("class_name"),
        "confidence",
        "x_min",
        "y_min",
        "x_max",
        "y_max",
        "width",
        "height",
        "area_pixels",
        "frame_width",
        "frame_height",
        "bbox_area_ratio",
        "center_x",
        "center_y",
        "center_x_norm",
        "center_y_norm",
        "position_region",
        color_name("dom_r", "dom_g", "dom_b", "pixel_count").alias("dominant_color_name"),
        "dom_r",
        "dom_g",
        "dom_b",
        F.when(is_image, F.lit(0.0))
        .otherwise(F.col("frame_number").cast("double") / F.col("fps"))
        .alias("timestamp_sec"),
        F.when(is_image, F.lit(image_stamp)).otherwise(F.lit(video_stamp)).alias("ingestion_date"),
        detection_id("source_id", "frame_number", "object_index").alias("detection_id"),
    )


def classify_media(
    listing: DataFrame,
    frames: DataFrame,
    boxes: DataFrame,
    class_names: DataFrame,
    image_stamp: str,
    video_stamp: str,
) -> DataFrame:
    """Detection records for known detector boxes on accepted media frames."""
    wanted = accepted_media(listing).select("media_id")
    known = boxes.join(wanted, on="media_id", how="left_semi")
    scored = frame_colors(known, frames)
    return build_detections(scored, listing, class_names, image_stamp, video_stamp)


def classify_with_detector(
    listing: DataFrame,
    frames: DataFrame,
    class_names: DataFrame,
    make_detector: Callable[[], Detector],
    image_stamp: str,
    video_stamp: str,
) -> DataFrame:
    """Detection records from running a detector on accepted media frames."""
    wanted = accepted_media(listing).select("media_id")
    scored = detect_and_score(frames.join(wanted, on="media_id", how="left_semi"), make_detector)
    return build_detections(scored, listing, class_names, image_stamp, video_stamp)


def union_detections(images: DataFrame, videos: DataFrame) -> DataFrame:
    """Image and video records of one run together, duplicates kept."""
    return images.select(*DETECTION_COLUMNS).unionByName(videos.select(*DETECTION_COLUMNS))


def write_staging(
    spark: SparkSession, detections: DataFrame, folder: str, run_id: str, scratch: str
) -> str | None:
    """Write one run's records as a folder `detections_<run_id>.csv` of CSV files with a header.

    The records are first written to `scratch` so inference runs once; no
    staging output is written when the run found nothing. A marker beside the
    folder, `detections_<run_id>.done`, follows once all its files are
    complete: loads take the run from then on, as one file. Returns the folder.
    """
    detections.select(*DETECTION_COLUMNS).write.parquet(scratch)
    done = spark.read.parquet(scratch)
    if done.isEmpty():
        return None
    run = f"{folder.rstrip('/')}/detections_{run_id}"
    done.write.options(**CSV_OPTIONS).csv(f"{run}.csv")
    spark.createDataFrame([(run_id,)], "value string").coalesce(1).write.text(f"{run}.done")
    return f"{run}.csv"


def read_staging_run(spark: SparkSession, folder: str) -> DataFrame:
    """The 28 columns of a staging run folder written by write_staging."""
    return (
        spark.read.schema(DETECTION_SCHEMA)
        .options(**CSV_OPTIONS, multiLine="true")
        .csv(folder)
    )
