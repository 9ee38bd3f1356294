"""Media: image folders, mean box colour against a direct loop, and a detector on painted frames."""

from __future__ import annotations

import os
import struct
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from framewise.operators.boxes import region_mean, roi_mean_color
from framewise.plans.classify import classify_with_detector, detect_objects
from framewise.sources.media import decode_image_folder, list_media_folder, scan_images



def _region_detector():
    """A made-up detector for these tests; defined in here so that tasks get it by value."""

    class ColorRegionDetector:
        """Boxes around regions whose colour differs from the frame's background.

        The background is the most common colour (quantised to `step` levels per
        channel). Each other quantised colour covering at least `min_pixels`
        pixels gives one box around its pixels, with class 0 and a confidence
        equal to the share of the box those pixels fill. Boxes are listed by
        decreasing pixel count. It is a deterministic baseline that needs no
        model weights, not a trained detector.
        """

        names = {0: "object"}

        def __init__(self, step: int = 32, min_pixels: int = 16):
            self.step = step
            self.min_pixels = min_pixels

        def detect(self, frame: np.ndarray) -> list[tuple]:
            q = (frame // self.step).astype(np.int32)
            levels = 256 // self.step + 1
            codes = (q[:, :, 0] * levels + q[:, :, 1]) * levels + q[:, :, 2]
            values, counts = np.unique(codes, return_counts=True)
            if len(values) < 2:
                return []
            background = values[np.argmax(counts)]
            order = np.argsort(-counts, kind="stable")
            boxes: list[tuple] = []
            for i in order:
                code, n = values[i], int(counts[i])
                if code == background or n < self.min_pixels:
                    continue
                ys, xs = np.nonzero(codes == code)
                x1, x2 = int(xs.min()), int(xs.max()) + 1
                y1, y2 = int(ys.min()), int(ys.max()) + 1
                fill = n / float((x2 - x1) * (y2 - y1))
                boxes.append((float(x1), float(y1), float(x2), float(y2), fill, 0))
            return boxes

    return ColorRegionDetector


ColorRegionDetector = _region_detector()


def _png(path: str, rgb: np.ndarray) -> None:
    h, w, _ = rgb.shape
    raw = b"".join(b"\x00" + rgb[y].astype(np.uint8).tobytes() for y in range(h))

    def chunk(kind: bytes, data: bytes) -> bytes:
        body = kind + data
        return struct.pack(">I", len(data)) + body + struct.pack(">I", zlib.crc32(body))

    header = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
    with open(path, "wb") as fh:
        fh.write(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw))
                 + chunk(b"IEND", b""))


def test_image_folder_listing_and_decode(spark):
    folder = tempfile.mkdtemp(prefix="framewise-images-")
    img = np.zeros((4, 6, 3), dtype=np.uint8)
    img[:, :, 0] = 200  # red in R,G,B order
    _png(os.path.join(folder, "B.PNG"), img)
    _png(os.path.join(folder, "with space+plus.png"), img)
    with open(os.path.join(folder, "broken.jpg"), "wb") as fh:
        fh.write(b"not an image")  # deliberately corrupt file for the test
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("text")
    listing = list_media_folder(spark, folder, "images")
    names = sorted(r["file_name"] for r in scan_images(listing).collect())
    assert names == ["B.PNG", "broken.jpg", "with space+plus.png"]
    frames = decode_image_folder(spark, folder).collect()
    assert len(frames) == 2
    for f in frames:
        assert (f["frame_width"], f["frame_height"], f["channels"]) == (6, 4, 3)
        px = np.frombuffer(f["pixels"], dtype=np.uint8).reshape(4, 6, 3)
        assert (px[0, 0] == [0, 0, 200]).all()  # stored as B,G,R


def _slow_mean(px, w, h, c, box):
    x0, y0 = max(int(box["x1"]), 0), max(int(box["y1"]), 0)
    x1, y1 = min(int(box["x2"]), w), min(int(box["y2"]), h)
    img = np.frombuffer(px, dtype=np.uint8).reshape(h, w, c)
    vals = [img[y, x] for y in range(y0, y1) for x in range(x0, x1)]
    if not vals:
        return 0, 0, 0, 0
    n = len(vals)
    if c == 1:
        v = sum(int(p[0]) for p in vals) // n
        return n, v, v, v
    b = sum(int(p[0]) for p in vals) // n
    g = sum(int(p[1]) for p in vals) // n
    r = sum(int(p[2]) for p in vals) // n
    return n, r, g, b


def test_region_mean_matches_direct_loop():
    rng = np.random.default_rng(7)
    for channels in (1, 3, 4):
        w, h = 13, 9
        px = rng.integers(0, 256, size=w * h * channels, dtype=np.uint8).tobytes()
        for _ in range(40):
            x1, x2 = sorted(rng.uniform(-8, 20, size=2))
            y1, y2 = sorted(rng.uniform(-8, 15, size=2))
            box = {"x1": x1, "y1": y1, "x2": x2, "y2": y2}
            assert region_mean(px, w, h, channels, box) == _slow_mean(px, w, h, channels, box)


def test_negative_max_corner_is_empty():
    px = bytes(3 * 4 * 4)
    assert region_mean(px, 4, 4, 3, {"x1": -5.0, "y1": 0.0, "x2": -1.0, "y2": 3.0}) == (0, 0, 0, 0)


def _frames_df(spark, frames):
    return spark.createDataFrame(
        frames,
        "media_id long, frame_number int, frame_width int, frame_height int, channels int, "
        "pixels binary",
    )


BOXES_DDL = (
    "media_id long, frame_number int, boxes array<struct<x1: double, y1: double, x2: double, "
    "y2: double, confidence: double, class_id: int>>"
)


def test_mean_colour_truncates_and_orders_channels(spark):
    # One red pixel and one black pixel, B,G,R bytes.
    px = bytes([0, 0, 255, 0, 0, 0])
    frames = _frames_df(spark, [(1, 0, 2, 1, 3, bytearray(px))])
    boxes = spark.createDataFrame(
        [(1, 0, [(0.0, 0.0, 2.0, 1.0, 0.9, 0), (1.0, 0.0, 1.0, 1.0, 0.5, 0)])], BOXES_DDL
    )
    rows = sorted(roi_mean_color(boxes, frames).collect(), key=lambda r: r["object_index"])
    assert (rows[0]["dom_r"], rows[0]["dom_g"], rows[0]["dom_b"]) == (127, 0, 0)
    assert rows[0]["dominant_color_name"] == "red" and rows[0]["pixel_count"] == 2
    assert rows[1]["pixel_count"] == 0 and rows[1]["dominant_color_name"] == "unknown"


def _painted(w=40, h=30):
    img = np.full((h, w, 3), 128, dtype=np.uint8)
    img[5:15, 4:20] = (0, 0, 250)  # red block, B,G,R
    img[18:28, 25:38] = (250, 0, 0)  # blue block
    return img


def test_detector_finds_painted_blocks():
    found = ColorRegionDetector().detect(_painted())
    assert [tuple(map(int, b[:4])) for b in found] == [(4, 5, 20, 15), (25, 18, 38, 28)]
    assert all(b[4] == 1.0 and b[5] == 0 for b in found)


def test_classify_with_detector(spark):
    img = _painted()
    frames = _frames_df(spark, [(9, k, 40, 30, 3, bytearray(img.tobytes())) for k in range(3)])
    listing = spark.createDataFrame(
        [(9, "videos", "yard cam.MP4", False, 1, None, 0.0, 3)],
        "media_id long, folder string, file_name string, is_dir boolean, size_bytes long, "
        "modified_at timestamp, container_fps double, declared_frames int",
    )
    names = spark.createDataFrame([(0, "object")], "class_id int, class_name string")
    out = classify_with_detector(listing, frames, names, ColorRegionDetector, "s1", "s2")
    rows = out.orderBy("detection_id").collect()
    assert len(rows) == 6
    first = rows[0]
    assert first["detection_id"] == "yard cam.MP4_0_0"
    assert first["dominant_color_name"] == "red" and first["timestamp_sec"] == 0.0
    assert first["ingestion_date"] == "s2"
    assert {r["timestamp_sec"] for r in rows} == {0.0, 1 / 25, 2 / 25}
    plain = detect_objects(frames, ColorRegionDetector)
    assert plain.select(F.size("boxes")).distinct().collect()[0][0] == 2


@pytest.mark.parametrize("channels", [1, 4])
def test_grey_and_alpha_frames(spark, channels):
    w, h = 3, 2
    if channels == 1:
        px = bytes([10, 20, 30, 40, 50, 60])
        want = (6, 35, 35, 35)
    else:
        px = bytes([1, 2, 3, 255] * 6)
        want = (6, 3, 2, 1)
    assert region_mean(px, w, h, channels, {"x1": 0.0, "y1": 0.0, "x2": 3.0, "y2": 2.0}) == want


def test_decode_videos_whole_and_segmented(spark):
    from framewise.sources.media import decode_videos

    def _stack_decoder(path, start, stop):
        """Reads a test clip stored as a NumPy stack; a broken file cannot be opened."""
        import numpy

        try:
            stack = numpy.load(path, mmap_mode="r")
        except (OSError, ValueError):
            return None
        end = len(stack) if stop is None else min(stop, len(stack))
        return 30.0, (numpy.asarray(stack[i]) for i in range(start, end))

    folder = tempfile.mkdtemp(prefix="framewise-clips-")
    rng = np.random.default_rng(3)
    full = rng.integers(0, 256, size=(23, 4, 5, 3), dtype=np.uint8)
    np.save(os.path.join(folder, "long.npy"), full)
    np.save(os.path.join(folder, "short.npy"), full[:5])  # cut short: declares 9
    with open(os.path.join(folder, "broken.npy"), "wb") as fh:
        fh.write(b"not a clip")  # deliberately unreadable file for the test
    videos = spark.createDataFrame(
        [(1, os.path.join(folder, "long.npy"), 23), (2, os.path.join(folder, "short.npy"), 9),
         (3, os.path.join(folder, "broken.npy"), 4), (4, os.path.join(folder, "gone.npy"), None)],
        "media_id long, path string, declared_frames int",
    )
    whole = decode_videos(videos, _stack_decoder)
    split = decode_videos(videos, _stack_decoder, segment_frames=4)
    assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0
    counts = {r["media_id"]: r["count"] for r in whole.groupBy("media_id").count().collect()}
    assert counts == {1: 23, 2: 5}
    row = whole.where("media_id = 1 AND frame_number = 17").first()
    assert bytes(row["pixels"]) == full[17].tobytes() and row["fps"] == 30.0

    from framewise.sources.media import explode_video_frames, with_decoded_fps

    listing = videos.selectExpr(
        "media_id", "'videos' AS folder", "concat('clip', media_id, '.mp4') AS file_name",
        "false AS is_dir", "0L AS size_bytes", "CAST(NULL AS timestamp) AS modified_at",
        "CAST(NULL AS double) AS container_fps", "declared_frames",
    )
    timed = explode_video_frames(with_decoded_fps(listing, whole), whole)
    last = timed.where("media_id = 1 AND frame_number = 22").first()
    assert last["fps"] == 30.0 and last["timestamp_sec"] == 22 / 30


def _table_colours(folder):
    """Brute-force mean colours of every box in the tables, keyed by (media, frame, index)."""
    import duckdb

    con = duckdb.connect()
    frames = con.execute(
        f"SELECT media_id, frame_number, frame_width, frame_height, channels, pixels "
        f"FROM read_parquet('{folder}/frames.parquet')"
    ).fetchall()
    by_frame = {(m, f): (w, h, c, bytes(p)) for m, f, w, h, c, p in frames}
    boxes = con.execute(
        f"SELECT media_id, frame_number, boxes FROM read_parquet('{folder}/detector_boxes.parquet')"
    ).fetchall()
    out = {}
    for m, f, bxs in boxes:
        if (m, f) not in by_frame:
            continue
        w, h, c, px = by_frame[(m, f)]
        for i, box in enumerate(bxs):
            out[(m, f, i)] = _slow_mean(px, w, h, c, box)
    return out


def test_roi_mean_color_on_tables(spark, sf001):
    from framewise.functions.color import name_color_py
    from framewise.plans import jobs

    want = _table_colours(sf001)
    got = {
        (r["media_id"], r["frame_number"], r["object_index"]): r
        for r in jobs.roi_mean_color_job(spark, sf001).collect()
    }
    assert set(got) == set(want)
    for key, (n, r, g, b) in want.items():
        row = got[key]
        assert (row["pixel_count"], row["dom_r"], row["dom_g"], row["dom_b"]) == (n, r, g, b)
        assert row["dominant_color_name"] == name_color_py(r, g, b, n)


def test_classify_media_on_tables(spark, sf001):
    import duckdb

    from framewise.operators.boxes import BOX_GEOMETRY_SQL
    from framewise.plans import jobs
    from framewise.sources.media import _FPS_SQL, _IMAGE_OK_SQL, _VIDEO_OK_SQL

    con = duckdb.connect()
    for name in ("media_files", "frames", "detector_boxes", "class_names"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    con.execute(f"CREATE VIEW geo AS {BOX_GEOMETRY_SQL}")
    expected = con.execute(
        f"""
        WITH acc AS (SELECT media_id, 'image' AS source_type, file_name, NULL::DOUBLE AS fps
                     FROM media_files WHERE {_IMAGE_OK_SQL}
                     UNION ALL SELECT media_id, 'video', file_name, {_FPS_SQL}
                     FROM media_files WHERE {_VIDEO_OK_SQL}),
        ex AS (SELECT media_id, frame_number, CAST(i - 1 AS INTEGER) AS object_index,
                      boxes[i].class_id AS class_id, boxes[i].confidence AS confidence
               FROM detector_boxes, range(1, len(boxes) + 1) t(i))
        SELECT acc.source_type, acc.file_name || '_' || ex.frame_number || '_' || ex.object_index
                 AS detection_id, ex.media_id, ex.frame_number, ex.object_index,
               COALESCE(n.class_name, 'class_' || ex.class_id) AS class_name, ex.confidence,
               geo.x_min, geo.width, geo.center_y_norm, geo.position_region,
               CASE WHEN acc.source_type = 'image' THEN 0.0 ELSE ex.frame_number / acc.fps END
                 AS timestamp_sec
        FROM ex JOIN acc USING (media_id)
        JOIN geo USING (media_id, frame_number, object_index)
        LEFT JOIN class_names n ON n.class_id = ex.class_id
        """
    ).fetchall()
    colours = _table_colours(sf001)
    got = {(r["source_type"], r["detection_id"]): r for r in jobs.classify_media_job(spark, sf001).collect()}
    assert len(got) == len(expected)
    for st_, did, mid, fno, idx, cname, conf, xmin, width, cyn, region, ts in expected:
        row = got[(st_, did)]
        assert row["class_name"] == cname and row["confidence"] == conf
        assert row["x_min"] == xmin and row["width"] == width
        assert row["position_region"] == region
        assert row["center_y_norm"] == pytest.approx(cyn, rel=1e-12)
        assert row["timestamp_sec"] == pytest.approx(ts, rel=1e-12)
        n, r, g, b = colours[(mid, fno, idx)]
        assert (row["dom_r"], row["dom_g"], row["dom_b"]) == (r, g, b)


def test_command_line_classify_images(spark, capsys):
    from framewise.__main__ import main

    folder = tempfile.mkdtemp(prefix="framewise-cli-images-")
    staging = tempfile.mkdtemp(prefix="framewise-cli-staging-")
    img = _painted()[:, :, ::-1].copy()  # R,G,B for the PNG writer
    _png(os.path.join(folder, "yard.png"), img)
    main(["classify", "--detector", f"{__name__}:ColorRegionDetector", "--images", folder, "--staging", staging])
    written = capsys.readouterr().out.strip().splitlines()[-1]
    from framewise.plans.classify import read_staging_run

    rows = read_staging_run(spark, written).orderBy("detection_id").collect()
    assert [r["detection_id"] for r in rows] == ["yard.png_0_0", "yard.png_0_1"]
    assert [r["dominant_color_name"] for r in rows] == ["red", "blue"]


def test_no_detections_write_no_staging_file(spark):
    from framewise.plans.classify import classify_with_detector, write_staging

    blank = np.full((10, 10, 3), 90, dtype=np.uint8)
    frames = _frames_df(spark, [(5, 0, 10, 10, 3, bytearray(blank.tobytes()))])
    listing = spark.createDataFrame(
        [(5, "images", "empty.png", False, 1, None, None, None)],
        "media_id long, folder string, file_name string, is_dir boolean, size_bytes long, "
        "modified_at timestamp, container_fps double, declared_frames int",
    )
    names = spark.createDataFrame([(0, "object")], "class_id int, class_name string")
    records = classify_with_detector(listing, frames, names, ColorRegionDetector, "s", "s")
    staging = tempfile.mkdtemp(prefix="framewise-empty-staging-")
    scratch = os.path.join(tempfile.mkdtemp(prefix="framewise-empty-scratch-"), "run")
    assert write_staging(spark, records, staging, "20260101_000000", scratch) is None
    assert os.listdir(staging) == []
