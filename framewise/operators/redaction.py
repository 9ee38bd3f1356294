"""Blacking out persons in frames, so that footage can be shown to others."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.operators.analytics import PERSON
from framewise.operators.boxes import FRAME_KEY, explode_boxes
from framewise.sources.media import accepted_media

NEAR_FRAMES = 5  # a person found this many frames away is hidden too
COLORS = 3  # channels that are colours; a fourth is alpha


def black_out(pixels: bytes, width: int, height: int, channels: int, boxes: list[dict]) -> tuple[bytes, int]:
    """The pixels with all boxes black, and how many pixels that hides. Corners are cut to whole pixels."""
    hidden = np.zeros((height, width), bool)
    for box in boxes:
        corners = [box[c] for c in ("x1", "y1", "x2", "y2")]
        if all(c is not None and math.isfinite(c) for c in corners):
            left, top, right, bottom = (int(min(max(c, 0), side)) for c, side in zip(corners, (width, height) * 2))
            hidden[top:bottom, left:right] = True
    if not hidden.any():
        return pixels, 0
    stored = np.frombuffer(pixels, np.uint8).copy()
    image = stored[: width * height * channels].reshape(height, width, channels)
    image[hidden, :COLORS] = 0
    return stored.tobytes(), int(hidden.sum())


def redact_persons(
    listing: DataFrame, frames: DataFrame, boxes: DataFrame, class_names: DataFrame, near: int = NEAR_FRAMES
) -> DataFrame:
    """Every frame of accepted media with all persons black, also those found only `near` frames away.

    The detector misses a person now and then, so each frame hides the boxes of
    its neighbours as well. Alpha and the size of a frame stay. Boxes with a null
    or infinite corner hide nothing. Boxes travel to the frames' rows; each
    frame's pixels cross to Python once.
    """
    persons = class_names.where(F.col("class_name") == PERSON).select("class_id").distinct()
    found = explode_boxes(boxes).join(persons, "class_id", "left_semi")
    per_frame = (
        found.select("media_id", "frame_number", F.struct("x1", "y1", "x2", "y2").alias("box"))
        .groupBy(*FRAME_KEY)
        .agg(F.collect_set("box").alias("boxes"))
        .select("media_id", F.explode(F.sequence(F.col("frame_number") - near, F.col("frame_number") + near)).alias("frame_number"), "boxes")
        .groupBy(*FRAME_KEY)
        .agg(F.flatten(F.collect_list("boxes")).alias("boxes"))
    )
    media = accepted_media(listing).select("media_id", F.col("file_name").alias("source_id"))
    wanted = frames.join(media, "media_id").join(per_frame, FRAME_KEY, "left")
    kept = ["media_id", "frame_number", "source_id", "frame_width", "frame_height", "channels"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pixels, hidden = [], []
            for row in batch.select(["frame_width", "frame_height", "channels", "pixels", "boxes"]).to_pylist():
                made, count = black_out(row["pixels"], row["frame_width"], row["frame_height"], row["channels"], row["boxes"] or [])
                pixels.append(made)
                hidden.append(count)
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(pixels, pa.binary()), pa.array(hidden, pa.int64())], [*kept, "pixels", "hidden_pixels"])

    shape = "media_id long, frame_number int, source_id string, frame_width int, frame_height int, channels int, pixels binary, hidden_pixels long"
    return wanted.select(*kept, "pixels", "boxes").mapInArrow(run, shape)
