"""Tracks, crossings, pictures and detector scores against plain loops over made-up videos."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from framewise.operators import redaction, scoring, tracks

BOXES = "array<struct<x1 double, y1 double, x2 double, y2 double, confidence double, class_id int>>"
MARKS = "array<struct<x1 double, y1 double, x2 double, y2 double, class_id int>>"
WIDTH, HEIGHT = 16, 12


def listing(spark, count: int):
    rows = [(i, "videos", f"v{i}.mp4", False) for i in range(count)] + [(count, "images", "p.png", False)]
    table = spark.createDataFrame(rows, "media_id long, folder string, file_name string, is_dir boolean")
    return table.withColumns({"container_fps": F.lit(25.0), "declared_frames": F.lit(60)})


def made_up_video(seed: int) -> dict[int, list[tuple]]:
    """Objects on whole pixels, so that overlaps tie often; boxes without class or size, and gaps of all lengths."""
    draw = random.Random(seed)
    frames, number = {}, 0
    for _ in range(60):
        number += draw.choice([1, 1, 1, 1, 2, 5, 6, 9])
        boxes = []
        for _ in range(draw.randrange(6)):
            x, y = draw.randrange(-4, 14, 2), draw.randrange(-4, 6, 2)
            score = draw.choice([0.5, 0.25, 0.75, None, float("nan")])
            boxes.append((float(x), float(y), x + draw.choice([6.0, 8.0, 0.0]), y + 6.0, score, draw.choice([1, 1, 2, None])))
        boxes += draw.choice([[], [(0.0, 0.0, float("inf"), 5.0, 0.5, 1)], [(None, 0.0, 4.0, 5.0, 0.5, 1)]])
        frames[number] = boxes
    return frames


def overlap(a, b) -> float:
    w, h = min(a[2], b[2]) - max(a[0], b[0]), min(a[3], b[3]) - max(a[1], b[1])
    sizes = [(x[2] - x[0], x[3] - x[1]) for x in (a, b)]
    if w <= 0 or h <= 0 or any(s <= 0 for size in sizes for s in size):
        return 0.0
    return w * h / (sizes[0][0] * sizes[0][1] + sizes[1][0] * sizes[1][1] - w * h)


def linked(frames: dict[int, list[tuple]]) -> dict[tuple[int, int], list[tuple[int, int, tuple]]]:
    """All tracks of a video, all classes together: (frame, position, box) lists by first frame and box."""
    found: dict[tuple[int, int], list] = {}
    for frame in sorted(frames):
        boxes = {
            i: b for i, b in enumerate(frames[frame])
            if None not in b[:4] and b[5] is not None and np.isfinite(b[:4]).all() and b[2] > b[0] and b[3] > b[1]
        }
        live = {k: t[-1][2] for k, t in found.items() if t[-1][0] >= frame - 5}
        while True:
            pairs = [(-overlap(last, b), key, i) for key, last in live.items() for i, b in boxes.items()
                     if last[5] == b[5] and overlap(last, b) >= 0.3]
            if not pairs:
                break
            _, key, i = min(pairs)
            found[key].append((frame, i, boxes.pop(i)))
            del live[key]
        for i, box in boxes.items():
            found[frame, i] = [(frame, i, box)]
    return found


@pytest.fixture(scope="module")
def videos():
    return {i: made_up_video(i) for i in range(5)}


@pytest.fixture(scope="module")
def boxes(spark, videos):
    rows = [(m, f, b) for m, frames in videos.items() for f, b in frames.items()]
    rows += [(5, 0, [(0.0, 0.0, 5.0, 5.0, 0.9, 1)]), (0, 1_000, []), (0, 1_001, None)]
    return spark.createDataFrame([*rows, rows[0]], f"media_id long, frame_number int, boxes {BOXES}")


@pytest.fixture(scope="module")
def pictures(spark, videos):
    def pixels(media: int, frame: int) -> bytes:
        return np.random.default_rng([media, frame]).integers(0, 256, WIDTH * HEIGHT * 3, np.uint8).tobytes()

    rows = [(m, f, WIDTH, HEIGHT, 3, pixels(m, f)) for m, frames in videos.items() for f in frames]
    return spark.createDataFrame(
        rows, "media_id long, frame_number int, frame_width int, frame_height int, channels int, pixels binary"
    )


@pytest.mark.parametrize("batch", [3, 10_000])
def test_tracks_equal_a_plain_loop(spark, videos, boxes, batch):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = sorted(map(tuple, tracks.track_objects(listing(spark, 5), boxes).collect()))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    want = sorted(
        (m, f"v{m}.mp4", *key, track[0][2][5], track[-1][0], len(track))
        for m, frames in videos.items() for key, track in linked(frames).items()
    )
    assert got == want and any(row[-1] > 3 for row in want)


def test_crossings_equal_a_plain_loop(spark, videos, boxes, pictures):
    want = defaultdict(lambda: [0, 0, 0])
    for m, frames in videos.items():
        for track in linked(frames).values():
            sides = [(track[end][2][0] + track[end][2][2]) / 2 >= WIDTH / 2 for end in (0, -1)]
            counts = want[m, f"v{m}.mp4", track[0][2][5]]
            counts[0] += 1
            counts[1] += sides == [False, True]
            counts[2] += sides == [True, False]
    got = tracks.count_line_crossings(listing(spark, 5), pictures, boxes).collect()
    assert sorted(map(tuple, got)) == sorted((*k, *v) for k, v in want.items())
    blind = tracks.count_line_crossings(listing(spark, 5), pictures.limit(0), boxes).collect()
    assert {tuple(r)[3:] for r in blind} == {(v[0], 0, 0) for v in want.values()}


def test_pictures_equal_a_plain_loop(spark, videos, boxes, pictures):
    stored = {(r.media_id, r.frame_number): np.frombuffer(r.pixels, np.uint8).reshape(HEIGHT, WIDTH, 3) for r in pictures.collect()}
    want = []
    for m, frames in videos.items():
        for key, track in linked(frames).items():
            seen = []
            for frame, _, b in track:
                cut = stored[m, frame][max(int(b[1]), 0) : max(int(b[3]), 0), max(int(b[0]), 0) : max(int(b[2]), 0)]
                if cut.size:
                    score = -1.0 if b[4] is None or np.isnan(b[4]) else b[4]
                    seen.append((-score, frame, cut))
            if seen:
                _, frame, cut = min(seen, key=lambda s: s[:2])
                want.append((m, *key, track[0][2][5], frame, cut.shape[1], cut.shape[0], 3, cut.tobytes()))
    found = tracks.best_picture_per_track(listing(spark, 5), pictures, boxes).drop("confidence").collect()
    assert sorted((*tuple(r)[:-1], bytes(r.picture)) for r in found) == sorted(want)


def test_long_video_is_split_at_gaps_and_by_class(spark):
    """A class that pauses for more than the gap starts a scene of its own, which another task may read."""
    rows = [(0, f, [(0.0, 0.0, 9.0, 9.0, 0.5, 1), (0.0, 0.0, 9.0, 9.0, 0.5, 2)]) for f in range(0, 600) if f % 20 < 10]
    frames = spark.createDataFrame(rows, f"media_id long, frame_number int, boxes {BOXES}")
    where = tracks.link_boxes(frames).withColumn("task", F.spark_partition_id())
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert where.select("task").distinct().count() > 4
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


@pytest.fixture(scope="module")
def marked(spark, videos):
    """Made-up marks: the boxes of every third frame, some moved, lost or given twice, one frame without any."""
    draw, rows = random.Random(7), [(9, 0, [(0.0, 0.0, 5.0, 5.0, 7)]), (0, 1_001, [])]
    for m, frames in videos.items():
        for frame in list(frames)[::3]:
            marks = []
            for b in frames[frame]:
                moved = [None if c is None else c + draw.choice([0.0, 1.0, 2.0]) for c in b[:4]]
                marks += [(*moved, b[5])] * draw.choice([0, 1, 1, 2])
            rows.append((m, frame, marks))
    return rows, spark.createDataFrame(rows, f"media_id long, frame_number int, boxes {MARKS}")


def outcomes(videos, marks) -> list[tuple]:
    """(class, -confidence, media, frame, position, matched) in rank order."""
    free = {(m, f): list(b) for m, f, b in marks}
    ranked = sorted(
        (b[5], -b[4], m, f, i) for m, frames in videos.items() for f, boxes in frames.items() for i, b in enumerate(boxes)
        if (m, f) in free and b[5] is not None and b[4] is not None and not np.isnan(b[4])
    )
    found = []
    for rank in ranked:
        kind, _, m, f, i = rank
        box = videos[m][f][i]
        fine = None not in box[:4] and np.isfinite(box[:4]).all()
        near = [
            overlap(box, t) if fine and t and t[4] == kind and None not in t[:4] and np.isfinite(t[:4]).all() else 0.0
            for t in free[m, f]
        ]
        hit = bool(near) and max(near) >= 0.5
        if hit:
            free[m, f][near.index(max(near))] = None
        found.append((*rank, int(hit)))
    return found


def test_average_precision_equals_a_plain_loop(spark, videos, boxes, marked):
    rows, table = marked
    ranked = outcomes(videos, rows)
    truths = defaultdict(int)
    for _, _, marks in rows:
        for mark in marks:
            truths[mark[4]] += mark[4] is not None
    want = {}
    for kind in {k for k in truths if k is not None} | {r[0] for r in ranked}:
        hits = np.array([r[-1] for r in ranked if r[0] == kind])
        precision = np.cumsum(hits) / np.arange(1, len(hits) + 1)
        gain = sum(precision[i:].max() for i in np.flatnonzero(hits))
        want[kind] = (truths[kind], len(hits), int(hits.sum()), gain / truths[kind] if truths[kind] else None)
    result = scoring.average_precision_per_class(boxes, table)
    got = {r.class_id: tuple(r)[1:] for r in result.collect()}
    assert got.keys() == want.keys() and 7 in got
    for kind, values in want.items():
        assert got[kind] == pytest.approx(values)


def test_classes_share_ranges_of_the_ranking(spark):
    """One class with all rows still lies in several ranges, and the score does not depend on their number."""
    rows = [(0, f, [(0.0, 0.0, 5.0, 5.0, (f * 37 % 101) / 101, 1)]) for f in range(400)]
    marks = [(0, f, [(0.0, 0.0, 5.0, 5.0 + (f % 3) * 6, 1)]) for f in range(400)]
    found = spark.createDataFrame(rows, f"media_id long, frame_number int, boxes {BOXES}")
    marked = spark.createDataFrame(marks, f"media_id long, frame_number int, boxes {MARKS}")
    scores = []
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for parts in (1, 13):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            scores.append(scoring.average_precision_per_class(found, marked).first()["average_precision"])
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert scores[0] == pytest.approx(scores[1]) and 0 < scores[0] < 1


def pooled(points: dict[float, tuple[int, int]]) -> dict[float, float]:
    """Least-squares non-decreasing curve: the largest mean that ends at or starts before each point."""
    order = sorted(points)
    hits, counts = (np.array([points[c][i] for c in order], float) for i in (0, 1))
    return {
        c: max(min(hits[a : b + 1].sum() / counts[a : b + 1].sum() for b in range(i, len(order))) for a in range(i + 1))
        for i, c in enumerate(order)
    }


def test_calibration_equals_the_direct_formula(spark, boxes, videos, marked):
    rows, table = marked
    points = defaultdict(lambda: (0, 0))
    for _, negative, *_, hit in outcomes(videos, rows):
        points[-negative] = (points[-negative][0] + hit, points[-negative][1] + 1)
    curve = pooled(points)
    asked = [0.0, 0.25, 0.3, 0.5, 0.74, 0.75, 1.0, None, float("nan"), float("inf")]
    published = spark.createDataFrame(
        [("f", str(i), "v", "person", c) for i, c in enumerate(asked)] + [("f", "x", "v", "class_name", None)],
        "batch_file string, detection_id string, source_id string, class_name string, confidence double",
    )
    got = {int(r.detection_id): r.probability for r in scoring.calibrate_confidence(boxes, table, published).collect()}
    for i, confidence in enumerate(asked):
        if confidence is None or np.isnan(confidence):
            assert got[i] is None
        else:
            below = [c for c in sorted(curve) if c <= confidence]
            assert got[i] == pytest.approx(curve[below[-1] if below else min(curve)])
    nothing = scoring.calibrate_confidence(boxes, table.limit(0), published).collect()
    assert len(nothing) == len(asked) and all(r.probability is None for r in nothing)


def test_many_confidences_calibrate_exactly(spark):
    draw = random.Random(3)
    rows = [(0, f, [(0.0, 0.0, 5.0, 5.0, draw.random(), 1)]) for f in range(300)]
    marks = [(0, f, [(0.0, 0.0, 5.0, 5.0, 1)] if draw.random() < rows[f][2][0][4] else []) for f in range(300)]
    points = {r[2][0][4]: (len(m[2]), 1) for r, m in zip(rows, marks)}
    published = spark.createDataFrame(
        [("f", repr(c), "v", "person", c) for c in points],
        "batch_file string, detection_id string, source_id string, class_name string, confidence double",
    )
    found = scoring.calibrate_confidence(
        spark.createDataFrame(rows, f"media_id long, frame_number int, boxes {BOXES}"),
        spark.createDataFrame(marks, f"media_id long, frame_number int, boxes {MARKS}"),
        published,
    ).collect()
    want = pooled(points)
    assert all(r.probability == pytest.approx(want[r.confidence]) for r in found)
    assert sum(r.probability for r in found) == pytest.approx(sum(hit for hit, _ in points.values()))


@pytest.mark.parametrize("channels", [1, 3, 4])
def test_persons_are_black_also_in_neighbouring_frames(spark, videos, boxes, channels):
    frames = {(m, f): np.random.default_rng([m, f]).integers(1, 256, (HEIGHT, WIDTH, channels), np.uint8) for m, v in videos.items() for f in v}
    stored = spark.createDataFrame(
        [(m, f, WIDTH, HEIGHT, channels, p.tobytes()) for (m, f), p in frames.items()] + [(77, 0, 1, 1, 1, b"x")],
        "media_id long, frame_number int, frame_width int, frame_height int, channels int, pixels binary",
    )
    names = spark.createDataFrame([(1, "person"), (2, "Person")], "class_id int, class_name string")
    got = {(r.media_id, r.frame_number): r for r in redaction.redact_persons(listing(spark, 5), stored, boxes, names).collect()}
    assert got.keys() == frames.keys()
    for (m, f), pixels in frames.items():
        want, hidden = pixels.copy(), np.zeros((HEIGHT, WIDTH), bool)
        for near in range(f - 5, f + 6):
            for b in videos[m].get(near, []):
                if b[5] == 1 and None not in b[:4] and np.isfinite(b[:4]).all():
                    hidden[max(int(b[1]), 0) : max(int(b[3]), 0), max(int(b[0]), 0) : max(int(b[2]), 0)] = True
        want[hidden, :3] = 0
        assert bytes(got[m, f].pixels) == want.tobytes() and got[m, f].hidden_pixels == hidden.sum()
