"""Linking boxes across the frames of a video into tracks, one track per object.

Only boxes of one class compete for a track, and a track dies once its class
has been out of sight for a few frames. So the boxes of a video split into
independent scenes, by class and at every such gap, and a long video spreads
over many tasks. Each task reads its scenes frame by frame, sorted, and keeps
only the live tracks in memory, however long a scene lasts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.operators.boxes import FRAME_KEY, explode_boxes
from framewise.sources.media import VIDEO_EXTENSIONS, VIDEO_FOLDER, accepted

MAX_GAP = 5  # frame numbers that a live track may lie back
MIN_OVERLAP = 0.3
TRACK_KEY = ["media_id", "first_frame", "first_object_index"]
CORNERS = ["x1", "y1", "x2", "y2"]


def usable_box() -> Column:
    """A box with a class, finite corners and a size."""
    fine = F.col("class_id").isNotNull()
    for corner in CORNERS:
        fine = fine & ~F.isnan(corner) & (F.abs(corner) < float("inf"))
    return fine & (F.col("x2") > F.col("x1")) & (F.col("y2") > F.col("y1"))


def overlaps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared area / area of the union of every box of `a` with every box of `b`, as rows and columns.

    Boxes are rows (x1, y1, x2, y2). The overlap is 0 where a corner is not
    finite or a box has no size.
    """
    with np.errstate(all="ignore"):
        shared = np.minimum(a[:, None, 2:], b[None, :, 2:]) - np.maximum(a[:, None, :2], b[None, :, :2])
        shared = np.clip(shared, 0, None).prod(axis=2)
        sizes = [np.where((x[:, 2:] > x[:, :2]).all(1) & np.isfinite(x).all(1), (x[:, 2:] - x[:, :2]).prod(1), np.nan) for x in (a, b)]
        ratio = shared / (sizes[0][:, None] + sizes[1][None, :] - shared)
    return np.nan_to_num(ratio, nan=0.0, posinf=0.0)


class Linker:
    """The live tracks of one scene; `step` joins the boxes of the next frame to them."""

    def __init__(self, max_gap: int, min_overlap: float):
        self.max_gap, self.min_overlap = max_gap, min_overlap
        self.tracks = np.zeros((0, 3), np.int64)  # last frame, first frame, first box
        self.last = np.zeros((0, 4))

    def step(self, frame: int, positions: np.ndarray, boxes: np.ndarray) -> np.ndarray:
        """First frame and first box of the track that each box joins or begins."""
        live = self.tracks[:, 0] >= frame - self.max_gap
        tracks, last = self.tracks[live], self.last[live]
        joined = np.full(len(boxes), -1)
        if len(tracks):
            shared = overlaps(last, boxes)
            track, box = np.nonzero(shared >= self.min_overlap)
            order = np.lexsort((positions[box], tracks[track, 2], tracks[track, 1], -shared[track, box]))
            taken = set()
            for t, b in zip(track[order].tolist(), box[order].tolist()):
                if joined[b] < 0 and t not in taken:
                    joined[b] = t
                    taken.add(t)
        fresh = joined < 0
        joined[fresh] = len(tracks) + np.arange(fresh.sum())
        begun = np.c_[np.full(fresh.sum(), frame), np.full(fresh.sum(), frame), positions[fresh]]
        self.tracks, self.last = np.r_[tracks, begun], np.r_[last, boxes[fresh]]
        self.tracks[joined, 0], self.last[joined] = frame, boxes
        return self.tracks[joined, 1:]


def link_boxes(boxes: DataFrame, max_gap: int = MAX_GAP, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """Every usable box with the track it belongs to, named by the track's first frame and box.

    `boxes` has media_id, frame_number and the detector's list `boxes`. Frames
    of a media_id are taken in ascending order. A live track and a box of equal
    class join if they overlap by `min_overlap`: the pair with the largest
    overlap first, then the next among those still free; ties go to the older
    track, then to the earlier box. A box left over begins a track. Boxes
    without class, size or finite corners take no part; a frame stored twice
    counts once.
    """
    usable = explode_boxes(boxes).where(usable_box() & F.col("media_id").isNotNull() & F.col("frame_number").isNotNull())
    in_order = Window.partitionBy("media_id", "class_id").orderBy("frame_number")
    gap = F.col("frame_number") - F.lag("frame_number").over(in_order) > max_gap
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scenes = usable.withColumn("cut", F.coalesce(gap, F.lit(True)).cast("long")).withColumn("scene", F.sum("cut").over(so_far))
    scene_key = ["media_id", "class_id", "scene"]
    sorted_boxes = (
        scenes.select(*scene_key, "frame_number", "object_index", *CORNERS, "confidence")
        .repartition(*scene_key)
        .sortWithinPartitions(*scene_key, "frame_number", "object_index")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scene, linker, waiting = None, None, []
        for batch in batches:
            # The last frame of a batch may go on in the next one.
            table = pa.Table.from_batches([*waiting, batch]).combine_chunks()
            frame_keys = np.c_[tuple(table.column(c).to_numpy() for c in (*scene_key, "frame_number"))]
            starts = np.flatnonzero(np.r_[True, (frame_keys[1:] != frame_keys[:-1]).any(1)])
            waiting = table.slice(starts[-1]).to_batches()
            scene, linker, done = _link(table, frame_keys, starts, scene, linker, max_gap, min_overlap)
            yield from done
        if waiting:
            table = pa.Table.from_batches(waiting)
            frame_keys = np.c_[tuple(table.column(c).to_numpy() for c in (*scene_key, "frame_number"))]
            yield from _link(table, frame_keys, np.array([0, table.num_rows]), scene, linker, max_gap, min_overlap)[2]

    fields = "media_id long, class_id int, scene long, frame_number int, object_index int, " + ", ".join(f"{c} double" for c in CORNERS)
    linked = sorted_boxes.mapInArrow(run, f"{fields}, confidence double, first_frame int, first_object_index int")
    return linked.drop("scene")


def _link(
    table: pa.Table, frame_keys: np.ndarray, starts: np.ndarray, scene, linker: Linker | None, max_gap: int, min_overlap: float
) -> tuple[object, Linker | None, list[pa.RecordBatch]]:
    """Link the frames that begin at all `starts` but the last, going on from the scene before."""
    positions = table.column("object_index").to_numpy()
    corners = np.c_[tuple(table.column(c).to_numpy() for c in CORNERS)]
    kept, firsts = [], []
    for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        here = tuple(frame_keys[begin, :3].tolist())
        if here != scene:
            scene, linker = here, Linker(max_gap, min_overlap)
        rows = begin + np.unique(positions[begin:end], return_index=True)[1]
        kept.append(rows)
        firsts.append(linker.step(int(frame_keys[begin, 3]), positions[rows], corners[rows]))
    if not kept:
        return scene, linker, []
    first = np.concatenate(firsts).astype(np.int32)
    out = table.take(np.concatenate(kept))
    out = out.append_column("first_frame", pa.array(first[:, 0])).append_column("first_object_index", pa.array(first[:, 1]))
    return scene, linker, out.combine_chunks().to_batches()


def video_boxes(listing: DataFrame, boxes: DataFrame) -> DataFrame:
    """The detector's box lists in accepted videos."""
    videos = accepted(listing, VIDEO_FOLDER, VIDEO_EXTENSIONS).select("media_id")
    return boxes.select(*FRAME_KEY, "boxes").join(videos, "media_id", "left_semi")


def with_source(listing: DataFrame, rows: DataFrame) -> DataFrame:
    """Add source_id, the file name of each media_id."""
    return rows.join(listing.select("media_id", F.col("file_name").alias("source_id")), "media_id")


def track_objects(listing: DataFrame, boxes: DataFrame) -> DataFrame:
    """One row per track of the accepted videos: where it begins and ends, and its number of boxes."""
    tracks = link_boxes(video_boxes(listing, boxes)).groupBy(*TRACK_KEY, "class_id").agg(
        F.max("frame_number").alias("last_frame"), F.count(F.lit(1)).alias("boxes")
    )
    return with_source(listing, tracks).select(
        "media_id", "source_id", "first_frame", "first_object_index", "class_id", "last_frame", "boxes"
    )


def count_line_crossings(listing: DataFrame, frames: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per video and class, the tracks that end on the other side of the picture's middle.

    A box is on the right if its centre is at least half the width of its own
    frame. Only a track's first and last box count, so one that trembles on the
    line, or comes back, does not cross. A track whose first or last frame has
    no known width counts in `tracks` only.
    """
    spot = F.struct("frame_number", ((F.col("x1") + F.col("x2")) / 2).alias("center"))
    ends = link_boxes(video_boxes(listing, boxes)).groupBy(*TRACK_KEY, "class_id").agg(F.min(spot).alias("from"), F.max(spot).alias("to"))
    for end in ("from", "to"):
        widths = frames.select("media_id", F.col("frame_number").alias("at"), "frame_width")
        side = F.col(f"{end}.center") >= F.col("frame_width") / 2
        ends = ends.withColumn("at", F.col(f"{end}.frame_number")).join(widths, ["media_id", "at"], "left")
        ends = ends.withColumn(f"{end}_right", side).drop("at", "frame_width")
    counts = ends.groupBy("media_id", "class_id").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count_if(~F.col("from_right") & F.col("to_right")).alias("to_right"),
        F.count_if(F.col("from_right") & ~F.col("to_right")).alias("to_left"),
    )
    return with_source(listing, counts).select("media_id", "source_id", "class_id", "tracks", "to_right", "to_left")


def clipped(corner: str, side: str) -> Column:
    """A corner cut to a whole pixel and moved into the frame."""
    return F.greatest(F.lit(0.0), F.least(F.col(corner), F.col(side).cast("double"))).cast("int")


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each frame's pixels by those of its region."""
    names = ["pixels", "frame_width", "frame_height", "channels", "left", "top", "picture_width", "picture_height"]
    for batch in batches:
        pictures = []
        for pixels, width, height, channels, left, top, columns, rows in zip(*(batch.column(n) for n in names)):
            size = (height.as_py(), width.as_py(), channels.as_py())
            image = np.frombuffer(pixels.as_buffer(), np.uint8, count=int(np.prod(size))).reshape(size)
            pictures.append(image[top.as_py() :, left.as_py() :][: rows.as_py(), : columns.as_py()].tobytes())
        kept = [n for n in batch.schema.names if n != "pixels"]
        yield pa.record_batch([*(batch.column(n) for n in kept), pa.array(pictures, pa.binary())], [*kept, "picture"])


def best_picture_per_track(listing: DataFrame, frames: DataFrame, boxes: DataFrame) -> DataFrame:
    """Cut out each track's box of highest confidence, as the pixels are stored.

    Corners are cut to whole pixels and clipped to the frame; boxes outside it
    take no part, and a track of such boxes alone has no row. Null and NaN
    confidences rank below every number, ties go to the earlier frame. The
    boxes are chosen from frame sizes alone, so that pixels are read only for
    frames that give a picture.
    """
    best = F.struct(
        F.coalesce(~F.isnan("confidence"), F.lit(False)).alias("known"), "confidence", -F.col("frame_number"),
        "frame_number", "left", "top", (F.col("right") - F.col("left")).alias("picture_width"),
        (F.col("bottom") - F.col("top")).alias("picture_height"),
    )
    chosen = (
        link_boxes(video_boxes(listing, boxes))
        .join(frames.select(*FRAME_KEY, "frame_width", "frame_height"), FRAME_KEY)
        .withColumns(
            {
                "left": clipped("x1", "frame_width"), "right": clipped("x2", "frame_width"),
                "top": clipped("y1", "frame_height"), "bottom": clipped("y2", "frame_height"),
            }
        )
        .where("right > left and bottom > top")
        .groupBy(*TRACK_KEY, "class_id")
        .agg(F.max(best).alias("best"))
        .select(*TRACK_KEY, "class_id", "best.*")
    )
    wanted = ["frame_number", "confidence", "left", "top", "picture_width", "picture_height"]
    seen = chosen.select(*TRACK_KEY, "class_id", *wanted).join(frames, FRAME_KEY)
    slim = seen.select(*TRACK_KEY, "class_id", *wanted, "frame_width", "frame_height", "channels", "pixels")
    fields = "media_id long, first_frame int, first_object_index int, class_id int, frame_number int, confidence double"
    sizes = "picture_width int, picture_height int, frame_width int, frame_height int, channels int"
    cut = slim.mapInArrow(_cut_out, f"{fields}, left int, top int, {sizes}, picture binary")
    return cut.drop("left", "top", "frame_width", "frame_height")
