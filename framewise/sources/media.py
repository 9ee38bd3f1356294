"""Media sources: folder listings, accepted images and videos, decoded frames.

A listing has one row per folder entry: (media_id, folder, file_name, is_dir,
size_bytes, modified_at, container_fps, declared_frames). Accepting a file
looks only at the listing, so nothing is opened before it is needed. Frames
are one row per decoded frame; jobs select their sizes without the pixels
wherever the pixels are not needed, so no exchange carries them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.functions.timing import effective_fps, window_index
from framewise.sources.staging import decoded_file_path

# File endings a classification run reads, compared in lower case.
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png")
VIDEO_EXTENSIONS = (".mp4", ".avi", ".mov", ".mkv")

IMAGE_FOLDER = "images"
VIDEO_FOLDER = "videos"

LISTING_COLUMNS = ["media_id", "file_name", "size_bytes", "modified_at"]


def _ends_with_any(name: Column, endings: tuple[str, ...]) -> Column:
    lowered = F.lower(name)
    cond = F.lit(False)
    for end in endings:
        cond = cond | lowered.endswith(end)
    return cond


def accepted(listing: DataFrame, folder: str, endings: tuple[str, ...]) -> DataFrame:
    """Regular files of one folder whose name ends in one of the endings, any case."""
    return listing.where(
        ~F.col("is_dir")
        & (F.col("folder") == folder)
        & _ends_with_any(F.col("file_name"), endings)
    )


def scan_images(listing: DataFrame) -> DataFrame:
    """media_id, file_name, size_bytes, modified_at of every accepted image.

    Names starting with '_' count; empty or unreadable files are still listed.
    """
    return accepted(listing, IMAGE_FOLDER, IMAGE_EXTENSIONS).select(*LISTING_COLUMNS)


def scan_videos(listing: DataFrame) -> DataFrame:
    """media_id, file_name, size_bytes, modified_at of every accepted video."""
    return accepted(listing, VIDEO_FOLDER, VIDEO_EXTENSIONS).select(*LISTING_COLUMNS)


def accepted_media(listing: DataFrame) -> DataFrame:
    """Accepted images and videos with source_type, container_fps and declared_frames."""
    images = accepted(listing, IMAGE_FOLDER, IMAGE_EXTENSIONS).withColumn(
        "source_type", F.lit("image")
    )
    videos = accepted(listing, VIDEO_FOLDER, VIDEO_EXTENSIONS).withColumn(
        "source_type", F.lit("video")
    )
    cols = ["media_id", "source_type", "file_name", "container_fps", "declared_frames"]
    return images.select(*cols).unionByName(videos.select(*cols))


def read_image_frames(listing: DataFrame, frames: DataFrame) -> DataFrame:
    """One frame record per accepted image that decoded; unreadable files are skipped."""
    images = accepted(listing, IMAGE_FOLDER, IMAGE_EXTENSIONS).select("media_id", "file_name")
    sizes = frames.select("media_id", "frame_width", "frame_height", "channels")
    return images.join(sizes, on="media_id", how="inner").select(
        "media_id",
        F.lit("image").alias("source_type"),
        F.col("file_name").alias("source_id"),
        F.lit(0).alias("frame_number"),
        "frame_width",
        "frame_height",
        "channels",
        F.lit(0.0).alias("timestamp_sec"),
    )


def explode_video_frames(listing: DataFrame, frames: DataFrame) -> DataFrame:
    """One row per decoded frame of an accepted video, with fps and time offset.

    fps is container_fps when above 0, else 25.0; timestamp_sec is
    frame_number / fps. No frame is sampled away.
    """
    videos = accepted(listing, VIDEO_FOLDER, VIDEO_EXTENSIONS).select(
        "media_id", "file_name", effective_fps("container_fps").alias("fps")
    )
    sizes = frames.select("media_id", "frame_number", "frame_width", "frame_height")
    return videos.join(sizes, on="media_id", how="inner").select(
        "media_id",
        F.lit("video").alias("source_type"),
        F.col("file_name").alias("source_id"),
        "frame_number",
        "fps",
        (F.col("frame_number").cast("double") / F.col("fps")).alias("timestamp_sec"),
        "frame_width",
        "frame_height",
    )


def list_media_folder(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """A listing of one media folder, read from storage without file contents.

    Rows have the media listing's columns plus `path`, the file's full path.
    Hidden-file rules of Spark's file sources apply: names starting with '_'
    or '.' are not listed, unlike a plain directory walk.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "false")
        .load(path)
        .select("path", "length", "modificationTime")
    )
    name = F.substring_index("path", "/", -1)
    return files.select(
        F.xxhash64("path").alias("media_id"),
        F.lit(folder).alias("folder"),
        name.alias("file_name"),
        F.lit(False).alias("is_dir"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.lit(None).cast("double").alias("container_fps"),
        F.lit(None).cast("int").alias("declared_frames"),
        F.col("path"),
    )


def decode_image_folder(spark: SparkSession, path: str) -> DataFrame:
    """Decode a folder of images with Spark's image source into frame rows.

    Returns (media_id, frame_number, frame_width, frame_height, channels,
    pixels) with B,G,R byte order; files that fail to decode are dropped.
    media_id is the same hash of the file path as in `list_media_folder`.
    """
    glob = "*.{[jJ][pP][gG],[jJ][pP][eE][gG],[pP][nN][gG]}"
    images = (
        spark.read.format("image")
        .option("dropInvalid", True)
        .option("pathGlobFilter", glob)
        .load(path)
    )
    return images.select(
        F.xxhash64(decoded_file_path()).alias("media_id"),
        F.lit(0).alias("frame_number"),
        F.col("image.width").alias("frame_width"),
        F.col("image.height").alias("frame_height"),
        F.col("image.nChannels").alias("channels"),
        F.col("image.data").alias("pixels"),
    )


def media_decode_report(listing: DataFrame, frames: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per accepted file: declared and decoded frames, frames with boxes, boxes, status."""
    decoded = frames.groupBy("media_id").agg(F.count(F.lit(1)).alias("decoded_frames"))
    found = boxes.groupBy("media_id").agg(
        F.count(F.when(F.size("boxes") > 0, 1)).alias("frames_with_boxes"),
        F.sum(F.coalesce(F.size("boxes"), F.lit(0))).cast("bigint").alias("boxes"),
    )
    media = accepted_media(listing).select(
        "media_id",
        "source_type",
        "file_name",
        F.when(F.col("source_type") == "video", F.col("declared_frames")).alias(
            "declared_frames"
        ),
    )
    out = media.join(decoded, "media_id", "left").join(found, "media_id", "left")
    out = out.fillna(0, subset=["decoded_frames", "frames_with_boxes", "boxes"])
    status = (
        F.when(F.col("decoded_frames") == 0, F.lit("unreadable"))
        .when(
            (F.col("source_type") == "video")
            & F.col("declared_frames").isNotNull()
            & (F.col("decoded_frames") < F.col("declared_frames")),
            F.lit("cut_short"),
        )
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "media_id",
        "source_type",
        "file_name",
        F.col("declared_frames").cast("int"),
        F.col("decoded_frames").cast("bigint"),
        F.col("frames_with_boxes").cast("bigint"),
        F.col("boxes").cast("bigint"),
        status.alias("status"),
    )


def video_window_coverage(
    listing: DataFrame, frames: DataFrame, boxes: DataFrame, seconds: int = 10
) -> DataFrame:
    """Per accepted video and window: decoded frames, frames with boxes, boxes, share."""
    video_frames = explode_video_frames(listing, frames).select(
        "media_id",
        "source_id",
        "frame_number",
        F.floor(F.col("timestamp_sec") / F.lit(float(seconds))).cast("int").alias("window_10s"),
    )
    counts = boxes.select(
        "media_id", "frame_number", F.coalesce(F.size("boxes"), F.lit(0)).alias("n")
    )
    joined = video_frames.join(counts, ["media_id", "frame_number"], "left").fillna(
        0, subset=["n"]
    )
    return (
        joined.groupBy("media_id", "source_id", "window_10s")
        .agg(
            F.count(F.lit(1)).alias("frames"),
            F.count(F.when(F.col("n") > 0, 1)).alias("active_frames"),
            F.sum("n").cast("bigint").alias("boxes"),
        )
        .withColumn(
            "active_share", F.col("active_frames").cast("double") / F.col("frames").cast("double")
        )
    )


# DuckDB statements of the same results over the tables as views.

_IMAGE_OK_SQL = (
    "NOT is_dir AND folder = 'images' AND (suffix(lower(file_name), '.jpg') "
    "OR suffix(lower(file_name), '.jpeg') OR suffix(lower(file_name), '.png'))"
)
_VIDEO_OK_SQL = (
    "NOT is_dir AND folder = 'videos' AND (suffix(lower(file_name), '.mp4') "
    "OR suffix(lower(file_name), '.avi') OR suffix(lower(file_name), '.mov') "
    "OR suffix(lower(file_name), '.mkv'))"
)
_FPS_SQL = (
    "CASE WHEN container_fps > 0 AND NOT isnan(container_fps) THEN container_fps ELSE 25.0 END"
)

SCAN_IMAGES_SQL = (
    f"SELECT media_id, file_name, size_bytes, modified_at FROM media_files WHERE {_IMAGE_OK_SQL}"
)
SCAN_VIDEOS_SQL = (
    f"SELECT media_id, file_name, size_bytes, modified_at FROM media_files WHERE {_VIDEO_OK_SQL}"
)

READ_IMAGE_FRAMES_SQL = f"""
SELECT m.media_id, 'image' AS source_type, m.file_name AS source_id, 0 AS frame_number,
       f.frame_width, f.frame_height, f.channels, 0.0::DOUBLE AS timestamp_sec
FROM media_files m JOIN frames f USING (media_id) WHERE {_IMAGE_OK_SQL}
"""

EXPLODE_VIDEO_FRAMES_SQL = f"""
SELECT m.media_id, 'video' AS source_type, m.file_name AS source_id, f.frame_number,
       {_FPS_SQL} AS fps, f.frame_number / ({_FPS_SQL}) AS timestamp_sec,
       f.frame_width, f.frame_height
FROM media_files m JOIN frames f USING (media_id) WHERE {_VIDEO_OK_SQL}
"""

MEDIA_DECODE_REPORT_SQL = f"""
WITH acc AS (SELECT media_id, 'image' AS source_type, file_name, NULL::INTEGER AS declared_frames
             FROM media_files WHERE {_IMAGE_OK_SQL}
             UNION ALL
             SELECT media_id, 'video', file_name, declared_frames FROM media_files
             WHERE {_VIDEO_OK_SQL}),
d AS (SELECT media_id, COUNT(*) AS n FROM frames GROUP BY 1),
b AS (SELECT media_id, COUNT(*) FILTER (WHERE len(boxes) > 0) AS fb, SUM(len(boxes)) AS nb
      FROM detector_boxes GROUP BY 1)
SELECT acc.media_id, source_type, file_name, declared_frames, COALESCE(d.n, 0) AS decoded_frames,
       COALESCE(b.fb, 0) AS frames_with_boxes, COALESCE(b.nb, 0)::BIGINT AS boxes,
       CASE WHEN COALESCE(d.n, 0) = 0 THEN 'unreadable'
            WHEN source_type = 'video' AND declared_frames IS NOT NULL
                 AND COALESCE(d.n, 0) < declared_frames THEN 'cut_short'
            ELSE 'ok' END AS status
FROM acc LEFT JOIN d USING (media_id) LEFT JOIN b USING (media_id)
"""

VIDEO_WINDOW_COVERAGE_SQL = f"""
WITH v AS (SELECT m.media_id, m.file_name AS source_id, f.frame_number,
                  CAST(floor(f.frame_number / ({_FPS_SQL}) / 10) AS INTEGER) AS window_10s
           FROM media_files m JOIN frames f USING (media_id) WHERE {_VIDEO_OK_SQL})
SELECT v.media_id, source_id, window_10s, COUNT(*) AS frames,
       COUNT(*) FILTER (WHERE len(b.boxes) > 0) AS active_frames,
       COALESCE(SUM(len(b.boxes)), 0)::BIGINT AS boxes,
       COUNT(*) FILTER (WHERE len(b.boxes) > 0) / COUNT(*) AS active_share
FROM v LEFT JOIN detector_boxes b USING (media_id, frame_number)
GROUP BY 1, 2, 3
"""


DECODED_FRAME_DDL = (
    "media_id long, frame_number int, fps double, frame_width int, frame_height int, "
    "channels int, pixels binary"
)


def video_segments(videos: DataFrame, segment_frames: int | None = None) -> DataFrame:
    """(media_id, path, start, stop) work units for decoding.

    With `segment_frames` and a known declared_frames, a video is split into
    segments of that many frames so that one long video spreads over many
    tasks; otherwise it is one unit from frame 0 to the end (stop null).
    """
    declared = F.col("declared_frames")
    if segment_frames:
        starts = F.when(
            declared.isNotNull() & (declared > 0),
            F.sequence(F.lit(0), declared - 1, F.lit(segment_frames)),
        ).otherwise(F.array(F.lit(0)))
        units = videos.select("media_id", "path", declared, F.explode(starts).alias("start"))
        stop = F.when(declared.isNotNull() & (declared > 0), F.col("start") + segment_frames)
        return units.select("media_id", "path", "start", stop.alias("stop"))
    return videos.select("media_id", "path", F.lit(0).alias("start"), F.lit(None).cast("int").alias("stop"))


def decode_videos(videos: DataFrame, decoder, segment_frames: int | None = None,
                  frames_per_batch: int = 16) -> DataFrame:
    """One row per decoded frame of each video, numbered from 0, with its fps.

    `videos` holds media_id, path and declared_frames. `decoder(path, start,
    stop)` returns (fps, iterator of height x width x channels uint8 arrays for
    frames start, start + 1, ...), stopping at stop or at the first frame it
    cannot read, or None when the file cannot be opened. Work units are
    spread across tasks by media and segment, and frames leave the worker in
    small Arrow batches. Segments match one sequential decode when read
    failures are terminal, as in a clip cut short.
    """
    import pandas as pd

    def run(batches):
        for units in batches:
            for mid, path, start, stop in zip(
                units["media_id"], units["path"], units["start"], units["stop"]
            ):
                stop = None if pd.isna(stop) else int(stop)
                opened = decoder(path, int(start), stop)
                if opened is None:
                    continue
                fps, frames = opened
                rows = []
                for offset, frame in enumerate(frames):
                    h, w = frame.shape[:2]
                    c = 1 if frame.ndim == 2 else frame.shape[2]
                    rows.append((int(mid), int(start) + offset, float(fps), int(w), int(h), int(c),
                                 frame.tobytes()))
                    if len(rows) >= frames_per_batch:
                        yield pd.DataFrame(rows, columns=_DECODED_COLUMNS)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=_DECODED_COLUMNS)

    units = video_segments(videos, segment_frames).repartition("media_id", "start")
    return units.mapInPandas(run, DECODED_FRAME_DDL)


_DECODED_COLUMNS = [
    "media_id", "frame_number", "fps", "frame_width", "frame_height", "channels", "pixels"
]


def gap_windows_per_video(
    listing: DataFrame, frames: DataFrame, detections: DataFrame, seconds: int = 10
) -> DataFrame:
    """Windows inside each accepted video's decoded frames with no published detection.

    A video's windows run from 0 to the window of its last decoded frame
    (fps as in explode_video_frames); published rows are matched by
    source_id = file name. The window list per video is generated from its
    length, so it grows with the video, not with the number of rows.
    """
    span = (
        explode_video_frames(listing, frames)
        .groupBy("media_id", "source_id")
        .agg(
            F.floor(F.max("timestamp_sec") / F.lit(float(seconds))).cast("int").alias("last_window"),
            F.count(F.lit(1)).alias("frames"),
        )
    )
    windows = span.select(
        "media_id",
        "source_id",
        F.explode(F.sequence(F.lit(0), F.col("last_window"))).alias("window_10s"),
    )
    seen = (
        detections.where((F.col("source_type") == "video") & F.col("class_name").isNotNull()
                         & (F.col("class_name") != "class_name"))
        .select(
            "source_id",
            window_index("timestamp_sec", seconds).alias("window_10s"),
        )
        .where(F.col("window_10s").isNotNull())
        .distinct()
    )
    gaps = windows.join(seen, on=["source_id", "window_10s"], how="left_anti")
    return gaps.select(
        "media_id",
        "source_id",
        "window_10s",
        (F.col("window_10s").cast("bigint") * seconds).alias("window_start_sec"),
    )


GAP_WINDOWS_PER_VIDEO_SQL = f"""
WITH v AS (SELECT m.media_id, m.file_name AS source_id,
                  CAST(floor(MAX(f.frame_number / ({_FPS_SQL})) / 10) AS INTEGER) AS last_window
           FROM media_files m JOIN frames f USING (media_id) WHERE {_VIDEO_OK_SQL}
           GROUP BY 1, 2),
w AS (SELECT media_id, source_id, CAST(unnest(range(0, last_window + 1)) AS INTEGER) AS window_10s
      FROM v),
s AS (SELECT DISTINCT source_id, CAST(floor(timestamp_sec / 10) AS INTEGER) AS window_10s
      FROM detections WHERE source_type = 'video' AND class_name IS NOT NULL
        AND class_name <> 'class_name' AND isfinite(timestamp_sec))
SELECT media_id, source_id, window_10s, CAST(window_10s AS BIGINT) * 10 AS window_start_sec
FROM w WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.source_id = w.source_id
                         AND s.window_10s = w.window_10s)
"""


def with_decoded_fps(listing: DataFrame, decoded: DataFrame) -> DataFrame:
    """The listing with container_fps filled from the frame rate decode_videos reported.

    A folder listing read from storage knows no frame rate; the decoder does.
    One row per video is aggregated from the decoded frames and joined back.
    """
    rates = decoded.groupBy("media_id").agg(F.max("fps").alias("_decoded_fps"))
    joined = listing.join(rates, on="media_id", how="left")
    return joined.withColumn(
        "container_fps", F.coalesce(F.col("container_fps"), F.col("_decoded_fps"))
    ).drop("_decoded_fps")
