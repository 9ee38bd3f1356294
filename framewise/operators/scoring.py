"""Scoring a detector against hand-marked frames: average precision and calibrated confidence.

Detections meet the marks of their frame once, frame by frame. What follows
needs a rank over all detections of a class, so the rows are dealt over tasks
in ranges of that order, and each range adds what the ranges before it hold.
No task reads a whole class.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.operators.analytics import drop_header_rows
from framewise.operators.boxes import FRAME_KEY
from framewise.operators.tracks import CORNERS, overlaps
from framewise.session import materialize

MIN_OVERLAP = 0.5
PLACE = ["media_id", "frame_number", "object_index"]


def surest_first() -> list[Column]:
    """The order of a class's detections; ties by frame, then by place in the detector's list."""
    return [F.desc("confidence"), *map(F.asc, PLACE)]


def surest_last() -> list[Column]:
    return [F.asc("confidence"), *map(F.desc, PLACE)]


def _corners(boxes: list[dict]) -> np.ndarray:
    values = [[math.nan if b[c] is None else b[c] for c in CORNERS] for b in boxes]
    return np.array(values, float).reshape(len(boxes), 4)


def match_frame(found: list[dict], marks: list[dict], min_overlap: float) -> list[int]:
    """1 for each detection, in the order given, that takes a free mark of its class."""
    shared = overlaps(_corners(found), _corners(marks))
    classes = np.array([m["class_id"] for m in marks], np.int64)
    free = np.ones(len(marks), bool)
    matched = []
    for box, near in zip(found, shared):
        near = np.where(free & (classes == box["class_id"]), near, -1.0)
        best = int(near.argmax()) if len(marks) else -1
        hit = best >= 0 and near[best] >= min_overlap
        if hit:
            free[best] = False
        matched.append(int(hit))
    return matched


def match_detections(boxes: DataFrame, marked: DataFrame, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """Every detection in a marked frame, with `matched`: 1 if it takes a mark, else 0.

    In each frame the surest detection chooses first, ties in list order. It
    takes the free mark of its class that it overlaps most, if by at least
    `min_overlap`; ties go to the mark listed first. Boxes without a class and
    detections without a confidence take no part. A frame stored twice counts once.
    """
    marks = marked.dropDuplicates(FRAME_KEY).select(*FRAME_KEY, F.col("boxes").alias("marks"))
    frames = marks.join(boxes.dropDuplicates(FRAME_KEY).select(*FRAME_KEY, "boxes"), FRAME_KEY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for frame in batch.to_pylist():
                found = [
                    {**b, "object_index": i, "media_id": frame["media_id"], "frame_number": frame["frame_number"]}
                    for i, b in enumerate(frame["boxes"] or [])
                    if b and b["class_id"] is not None and b["confidence"] is not None and not math.isnan(b["confidence"])
                ]
                found.sort(key=lambda b: -b["confidence"])
                marks = [m for m in frame["marks"] or [] if m and m["class_id"] is not None]
                for box, hit in zip(found, match_frame(found, marks, min_overlap)):
                    rows.append({**box, "matched": hit})
            yield pa.RecordBatch.from_pylist(rows, schema=MATCHED)

    return frames.select(*FRAME_KEY, "boxes", "marks").mapInArrow(
        run, "media_id long, frame_number int, object_index int, class_id int, confidence double, matched int"
    )


MATCHED = pa.schema(
    [("media_id", pa.int64()), ("frame_number", pa.int32()), ("object_index", pa.int32()), ("class_id", pa.int32()),
     ("confidence", pa.float64()), ("matched", pa.int32())]
)


def average_precision_per_class(boxes: DataFrame, marked: DataFrame, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """Marks, detections, matches and average precision of each class.

    With a class's detections ranked by confidence, precision at a rank is the
    share matched so far; average precision is the mean, over the marks, of the
    best precision at or after the rank that finds them (0 for those not found).
    It is 0 without detections and null without marks.
    """
    spark = boxes.sparkSession
    dealt = (
        match_detections(boxes, marked, min_overlap)
        .repartitionByRange("class_id", *surest_first())
        .withColumn("part", F.spark_partition_id())
    )
    # Written once, so that all that follows sees the same ranges.
    rows = materialize(dealt, spark, "ranked-detections")
    part = Window.partitionBy("class_id", "part")
    earlier = Window.partitionBy("class_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("class_id", "part").agg(F.count(F.lit(1)).alias("n"), F.sum("matched").alias("hits")).select(
        "class_id", "part",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ranks_before"),
        F.coalesce(F.sum("hits").over(earlier), F.lit(0)).alias("hits_before"),
    )
    in_rank = part.orderBy(*surest_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rank = F.col("ranks_before") + F.count(F.lit(1)).over(in_rank)
    precision = (F.col("hits_before") + F.sum("matched").over(in_rank)) / rank
    from_the_end = part.orderBy(*surest_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = (
        rows.join(before, ["class_id", "part"])
        .withColumn("precision", precision)
        .withColumn("best", F.max("precision").over(from_the_end))
    )
    # A later range may hold a better precision: it lifts every match that lies below it.
    later = Window.partitionBy("class_id").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    peaks = best.groupBy("class_id", "part").agg(F.max("precision").alias("peak")).select(
        "class_id", "part", F.max("peak").over(later).alias("later_best")
    )
    scored = best.join(peaks, ["class_id", "part"]).groupBy("class_id").agg(
        F.count(F.lit(1)).alias("detections"),
        F.sum("matched").alias("matched"),
        F.sum(F.col("matched") * F.greatest("best", "later_best")).alias("gain"),
    )
    marks = marked.dropDuplicates(FRAME_KEY).select(F.explode("boxes.class_id").alias("class_id")).where("class_id is not null")
    truths = marks.groupBy("class_id").agg(F.count(F.lit(1)).alias("truths"))
    return truths.join(scored, "class_id", "full").select(
        "class_id",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("truths", "detections", "matched")),
        F.when(F.col("truths") > 0, F.coalesce("gain", F.lit(0.0)) / F.col("truths")).alias("average_precision"),
    )


def calibrate_confidence(boxes: DataFrame, marked: DataFrame, detections: DataFrame) -> DataFrame:
    """Each published detection with the probability that it is right.

    The probability is learned from marked frames: of all functions that never
    fall as confidence rises, the one closest to the outcomes in squared
    distance. Between two confidences seen there it keeps the value of the
    lower one, and below the lowest that of the lowest. It is null without a
    confidence, or if nothing could be learned.
    """
    largest = F.lit(sys.float_info.max)
    outcomes = (
        match_detections(boxes, marked)
        .groupBy(F.greatest(-largest, F.least(largest, "confidence")).alias("confidence"))
        .agg(F.avg("matched").alias("share"), F.count(F.lit(1)).cast("double").alias("weight"))
    )
    outcomes = materialize(outcomes, boxes.sparkSession, "confidence-outcomes")
    known = F.when(~F.isnan("confidence"), F.col("confidence"))
    rows = drop_header_rows(detections)
    if outcomes.isEmpty():
        probability = F.lit(None).cast("double")
    else:
        curve = IsotonicRegression(featuresCol="confidence", labelCol="share", weightCol="weight").fit(outcomes)
        values = [float(v) for v in curve.predictions]
        # The first step reaches down to minus infinity; one more at the end keeps a single value a valid curve.
        steps = [-math.inf, *(float(b) for b in curve.boundaries[1:]), math.nextafter(math.inf, 0), math.inf]
        values.append(values[-1])
        rows = Bucketizer(splits=steps, inputCol="known", outputCol="step", handleInvalid="keep").transform(rows.withColumn("known", known))
        probability = F.when(F.col("known").isNotNull(), F.get(F.lit(values), F.col("step").cast("int")))
    return rows.select("batch_file", "detection_id", "source_id", "class_name", "confidence", probability.alias("probability"))
