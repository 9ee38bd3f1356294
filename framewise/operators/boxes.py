"""Detector boxes: one row per box, class labels, geometry and mean colour.

Boxes arrive as one row per frame with the detector's list in its own output
order; `posexplode` gives each box its 0-based index, which names the
detection and is never re-sorted. Geometry is native; only the mean colour of
a box needs pixels and runs in a Python worker, per frame, over Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from framewise.functions.color import color_name
from framewise.functions.geometry import geometry_columns, truncate_corner
from framewise.functions.naming import class_label, fallback_class_name

BOX_FIELDS = ["x1", "y1", "x2", "y2", "confidence", "class_id"]
FRAME_KEY = ["media_id", "frame_number"]

# Largest class dictionary joined by broadcast; larger ones use a shuffle join.
MAX_BROADCAST_CLASSES = 100_000


def explode_boxes(boxes: DataFrame, keep: tuple[str, ...] = tuple(FRAME_KEY)) -> DataFrame:
    """One row per list element with object_index, its 0-based position; empty lists give nothing."""
    exploded = boxes.select(*keep, F.posexplode("boxes").alias("object_index", "box"))
    return exploded.select(
        *keep,
        F.col("object_index").cast("int").alias("object_index"),
        *[F.col("box")[f].alias(f) for f in BOX_FIELDS],
    )


def box_counts_per_frame(boxes: DataFrame) -> DataFrame:
    """media_id, frame_number, n_boxes (0 for an empty list)."""
    return boxes.select(*FRAME_KEY, F.coalesce(F.size("boxes"), F.lit(0)).alias("n_boxes"))


def class_dictionary(class_names: DataFrame) -> DataFrame:
    """The class dictionary, broadcast when its row count proves it small."""
    names = class_names.select("class_id", F.col("class_name").alias("_dict_name"))
    if names.limit(MAX_BROADCAST_CLASSES + 1).count() <= MAX_BROADCAST_CLASSES:
        return F.broadcast(names)
    return names


def label_classes(boxes: DataFrame, class_names: DataFrame) -> DataFrame:
    """class_id, class_name, boxes, frames for every class id the detector emitted."""
    per_frame = (
        explode_boxes(boxes)
        .groupBy("class_id", *FRAME_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_class = per_frame.groupBy("class_id").agg(
        F.sum("n").cast("bigint").alias("boxes"), F.count(F.lit(1)).alias("frames")
    )
    named = per_class.join(class_dictionary(class_names), on="class_id", how="left")
    return named.select(
        "class_id",
        F.when(F.col("class_id").isNotNull(), class_label("_dict_name", "class_id")).alias(
            "class_name"
        ),
        "boxes",
        "frames",
    )


def unknown_class_report(boxes: DataFrame, class_names: DataFrame) -> DataFrame:
    """Class ids absent from the dictionary, with boxes, frames and media counts."""
    per_frame = (
        explode_boxes(boxes)
        .where(F.col("class_id").isNotNull())
        .groupBy("class_id", *FRAME_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    unknown = per_frame.join(class_dictionary(class_names), on="class_id", how="left_anti")
    per_media = unknown.groupBy("class_id", "media_id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("f")
    )
    return per_media.groupBy("class_id").agg(
        fallback_class_name(F.first("class_id")).alias("fallback_name"),
        F.sum("n").cast("bigint").alias("boxes"),
        F.sum("f").cast("bigint").alias("frames"),
        F.count(F.lit(1)).alias("media"),
    ).select("class_id", "fallback_name", "boxes", "frames", "media")


def frame_sizes(frames: DataFrame) -> DataFrame:
    """media_id, frame_number, frame_width, frame_height (pixels pruned away)."""
    return frames.select(*FRAME_KEY, "frame_width", "frame_height")


def box_geometry(boxes: DataFrame, frames: DataFrame) -> DataFrame:
    """Integer corners, size, area, centre, ratio, normalised centre and cell of every box.

    Frame sizes join the per-frame box lists before exploding, so the join
    carries one row per frame rather than per box, and no pixels.
    """
    sized = boxes.join(frame_sizes(frames), on=FRAME_KEY, how="inner")
    exploded = explode_boxes(sized, keep=(*FRAME_KEY, "frame_width", "frame_height"))
    return with_geometry(exploded).select(
        *FRAME_KEY,
        "object_index",
        "x_min",
        "y_min",
        "x_max",
        "y_max",
        "width",
        "height",
        "area_pixels",
        "bbox_area_ratio",
        "center_x",
        "center_y",
        "center_x_norm",
        "center_y_norm",
        "position_region",
    )


def with_geometry(exploded: DataFrame) -> DataFrame:
    """Add truncated corners and derived geometry to rows with x1..y2 and frame size."""
    corners = exploded.withColumns(
        {
            "x_min": truncate_corner("x1"),
            "y_min": truncate_corner("y1"),
            "x_max": truncate_corner("x2"),
            "y_max": truncate_corner("y2"),
        }
    )
    return corners.withColumns(
        geometry_columns("x_min", "y_min", "x_max", "y_max", "frame_width", "frame_height")
    )


_STATS = StructType(
    [
        StructField("pixel_count", LongType()),
        StructField("dom_r", IntegerType()),
        StructField("dom_g", IntegerType()),
        StructField("dom_b", IntegerType()),
    ]
)

BOX_STRUCT = StructType(
    [
        StructField("x1", DoubleType()),
        StructField("y1", DoubleType()),
        StructField("x2", DoubleType()),
        StructField("y2", DoubleType()),
        StructField("confidence", DoubleType()),
        StructField("class_id", IntegerType()),
    ]
)

MEAN_COLOR_SCHEMA = StructType(
    [
        StructField("media_id", LongType()),
        StructField("frame_number", IntegerType()),
        StructField("frame_width", IntegerType()),
        StructField("frame_height", IntegerType()),
        StructField("boxes", ArrayType(BOX_STRUCT)),
        StructField("colors", ArrayType(_STATS)),
    ]
)

SCORED_COLUMNS = [f.name for f in MEAN_COLOR_SCHEMA.fields]


def _trunc_int(v) -> int | None:
    if v is None:
        return None
    try:
        f = float(v)
    except (TypeError, ValueError):
        return None
    if not np.isfinite(f):
        return None
    return int(f)


def region_mean(
    pixels: bytes, width: int, height: int, channels: int, box: dict
) -> tuple[int, int, int, int]:
    """(pixel_count, r, g, b) of a box clipped to the frame; upper bounds exclusive.

    Pixels are row-major with `channels` bytes per pixel: B,G,R; grey; or
    B,G,R,alpha. Means are truncated to int. An empty region gives zeros.
    """
    x1, y1, x2, y2 = (_trunc_int(box.get(k)) for k in ("x1", "y1", "x2", "y2"))
    if None in (x1, y1, x2, y2) or width <= 0 or height <= 0:
        return 0, 0, 0, 0
    c0, c1 = max(x1, 0), min(x2, width)
    r0, r1 = max(y1, 0), min(y2, height)
    if c1 - c0 <= 0 or r1 - r0 <= 0:
        return 0, 0, 0, 0
    img = np.frombuffer(pixels, dtype=np.uint8, count=width * height * channels)
    region = img.reshape(height, width, channels)[r0:r1, c0:c1]
    count = region.shape[0] * region.shape[1]
    sums = region.reshape(count, channels).sum(axis=0, dtype=np.int64)
    if channels == 1:
        v = int(sums[0]) // count
        return count, v, v, v
    b, g, r = (int(s) // count for s in sums[:3])
    return count, r, g, b


def box_stats(pixels: bytes, width: int, height: int, channels: int, boxes) -> list[dict]:
    """Mean-colour stats of each box of one frame, in list order."""
    stats = []
    for box in boxes if boxes is not None else []:
        n, r, g, b = region_mean(pixels, width, height, channels, box)
        stats.append({"pixel_count": n, "dom_r": r, "dom_g": g, "dom_b": b})
    return stats


def _mean_colors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        colors = [
            box_stats(bytes(px), int(w), int(h), int(ch), bxs)
            for w, h, ch, px, bxs in zip(
                pdf["frame_width"], pdf["frame_height"], pdf["channels"], pdf["pixels"],
                pdf["boxes"],
            )
        ]
        out = pdf[["media_id", "frame_number", "frame_width", "frame_height", "boxes"]].copy()
        out["colors"] = colors
        yield out


def frame_colors(boxes: DataFrame, frames: DataFrame) -> DataFrame:
    """Per frame, its size, its box list and the mean-colour stats of each box.

    Only frames with at least one box take part, so pixels of empty frames
    never move. Each frame's pixels cross to Python once, together with its
    box list; only the boxes and a few integers per box come back.
    """
    found = boxes.where(F.size("boxes") > 0)
    joined = found.join(
        frames.select(*FRAME_KEY, "frame_width", "frame_height", "channels", "pixels"),
        on=FRAME_KEY,
        how="inner",
    ).select(*FRAME_KEY, "frame_width", "frame_height", "channels", "pixels", "boxes")
    return joined.mapInPandas(_mean_colors, MEAN_COLOR_SCHEMA)


def roi_mean_color(boxes: DataFrame, frames: DataFrame) -> DataFrame:
    """Per box: pixel_count, truncated mean dom_r, dom_g, dom_b and the colour name."""
    stats = frame_colors(boxes, frames).select(
        *FRAME_KEY, F.posexplode("colors").alias("object_index", "s")
    )
    return stats.select(
        *FRAME_KEY,
        F.col("object_index").cast("int").alias("object_index"),
        F.col("s.pixel_count").alias("pixel_count"),
        F.col("s.dom_r").alias("dom_r"),
        F.col("s.dom_g").alias("dom_g"),
        F.col("s.dom_b").alias("dom_b"),
        color_name("s.dom_r", "s.dom_g", "s.dom_b", "s.pixel_count").alias(
            "dominant_color_name"
        ),
    )


# DuckDB statements of the same results over the tables as views.

EXPLODED_CTE_SQL = """
ex AS (SELECT media_id, frame_number, CAST(i - 1 AS INTEGER) AS object_index,
              boxes[i].x1 AS x1, boxes[i].y1 AS y1, boxes[i].x2 AS x2, boxes[i].y2 AS y2,
              boxes[i].confidence AS confidence, boxes[i].class_id AS class_id
       FROM detector_boxes, range(1, len(boxes) + 1) t(i))
"""

EXPLODE_BOXES_SQL = f"WITH {EXPLODED_CTE_SQL} SELECT * FROM ex"

LABEL_CLASSES_SQL = f"""
WITH {EXPLODED_CTE_SQL}
SELECT ex.class_id,
       CASE WHEN ex.class_id IS NULL THEN NULL
            ELSE COALESCE(MIN(n.class_name), 'class_' || ex.class_id) END AS class_name,
       COUNT(*) AS boxes, COUNT(DISTINCT (media_id, frame_number)) AS frames
FROM ex LEFT JOIN class_names n ON ex.class_id = n.class_id
GROUP BY ex.class_id
"""

UNKNOWN_CLASS_REPORT_SQL = f"""
WITH {EXPLODED_CTE_SQL}
SELECT class_id, 'class_' || class_id AS fallback_name, COUNT(*) AS boxes,
       COUNT(DISTINCT (media_id, frame_number)) AS frames, COUNT(DISTINCT media_id) AS media
FROM ex WHERE class_id IS NOT NULL AND class_id NOT IN (SELECT class_id FROM class_names)
GROUP BY 1
"""

BOX_GEOMETRY_SQL = f"""
WITH {EXPLODED_CTE_SQL},
c AS (SELECT ex.media_id, ex.frame_number, object_index,
             TRY_CAST(trunc(x1) AS INTEGER) AS x_min, TRY_CAST(trunc(y1) AS INTEGER) AS y_min,
             TRY_CAST(trunc(x2) AS INTEGER) AS x_max, TRY_CAST(trunc(y2) AS INTEGER) AS y_max,
             f.frame_width AS w, f.frame_height AS h
      FROM ex JOIN frames f ON ex.media_id = f.media_id AND ex.frame_number = f.frame_number),
s AS (SELECT *,
             CASE WHEN x_min IS NULL OR x_max IS NULL THEN NULL
                  ELSE greatest(x_max::BIGINT - x_min, 1)::INTEGER END AS width,
             CASE WHEN y_min IS NULL OR y_max IS NULL THEN NULL
                  ELSE greatest(y_max::BIGINT - y_min, 1)::INTEGER END AS height FROM c),
t AS (SELECT *, (width::BIGINT * height)::INTEGER AS area_pixels,
             x_min + width / 2.0 AS center_x, y_min + height / 2.0 AS center_y FROM s),
u AS (SELECT *, area_pixels::DOUBLE / greatest(w::BIGINT * h, 1) AS bbox_area_ratio,
             center_x / w AS center_x_norm, center_y / h AS center_y_norm FROM t)
SELECT media_id, frame_number, object_index, x_min, y_min, x_max, y_max, width, height,
       area_pixels, bbox_area_ratio, center_x, center_y, center_x_norm, center_y_norm,
       CASE WHEN center_x_norm IS NULL OR center_y_norm IS NULL THEN NULL ELSE
       (CASE WHEN center_y_norm < 1/3 THEN 'top' WHEN center_y_norm < 2/3 THEN 'middle'
             ELSE 'bottom' END) || '-' ||
       (CASE WHEN center_x_norm < 1/3 THEN 'left' WHEN center_x_norm < 2/3 THEN 'center'
             ELSE 'right' END) END AS position_region
FROM u
"""
