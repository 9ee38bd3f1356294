"""Clusters, hard negatives and mixes against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from framewise.llm import centroid_clustering, hard_negatives, mixing, vector_search


def vectors(spark, rows):
    """Vectors with extra columns whose names clash with internal ones."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, label int, embedding array<float>, point string, known int")


def odd_vectors(count: int, size: int) -> list[tuple]:
    """Vectors on a coarse grid, so that scores and distances tie; some repeated, some of no use."""
    rng = np.random.default_rng(size)
    grid = (rng.integers(-2, 3, (count, size)) / 8).tolist()
    rows = [(i, int(rng.integers(0, 3)), v) for i, v in enumerate(grid)]
    rows += [(count, 1, rows[0][2]), (count + 1, 2, rows[1][2]), rows[5], (count + 2, None, rows[2][2]), (count + 3, 1, None)]
    bad = [[math.nan] * size, [math.inf] + [0.0] * (size - 1), [None] * size, [3e38] * size, [0.5] * (size - 1), []]
    return rows + [(count + 4 + i, 1, v) for i, v in enumerate(bad)] + [(count + 20, 9, [0.0] * size)]


def whole(vector: list, scale: int, size: int) -> np.ndarray | None:
    if vector is None or len(vector) != size or None in vector or not np.isfinite(vector).all() or max(map(abs, vector)) > 1e4:
        return None
    return np.floor(np.array(vector, np.float64) * scale).astype(np.int64)


def clusters(rows: list[tuple], count: int, rounds: int, size: int) -> list[tuple]:
    kept = [(i, p) for i, _, v in rows if (p := whole(v, 64, size)) is not None]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1].tolist()))
    centres = [p for _, p in order[:count]]
    for turn in range(rounds + 1):
        found = []
        for i, point in kept:
            apart = [int(((point - c) ** 2).sum()) for c in centres]
            found.append((i, apart.index(min(apart)), min(apart)))
        if turn < rounds:
            members = [[p for (_, p), f in zip(kept, found) if f[1] == k] for k in range(len(centres))]
            centres = [np.array([sum(int(p[d]) for p in m) // len(m) for d in range(size)]) if m else c for m, c in zip(members, centres)]
    spread = defaultdict(int)
    for _, cluster, apart in found:
        spread[cluster] += apart
    digests = [hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in centres]
    return sorted((i, c, d, spread[c], sum(spread.values()), digests[c]) for i, c, d in found)


@pytest.mark.parametrize("count", [1, 6, 500])
def test_clusters_match_brute_force(spark, count):
    rows = odd_vectors(150, 8)
    got = centroid_clustering.cluster_vectors(vectors(spark, rows).repartition(5), dimensions=8, count=count)
    assert sorted(map(tuple, got.collect())) == clusters(rows, count, 3, 8)


def test_clusters_of_nothing(spark):
    got = centroid_clustering.cluster_vectors(vectors(spark, [(1, 1, None), (2, 1, [1.0])]), dimensions=8)
    assert got.collect() == [] and len(got.columns) == 6


def test_pivots_spare_most_distances():
    rng = np.random.default_rng(0)
    centres = rng.integers(-400, 400, (16, 64))
    points = centres[rng.integers(0, 16, 5_000)] + rng.integers(-9, 10, (5_000, 64))
    pivots = centroid_clustering.choose_pivots(centres, 8)
    cluster, distance, measured = centroid_clustering.nearest_centroids(
        points, centroid_clustering.pivot_distances(points, pivots), centres, pivots
    )
    apart = ((points[:, None] - centres[None]) ** 2).sum(2)
    assert (cluster == apart.argmin(1)).all() and (distance == apart.min(1)).all()
    assert measured < 2 * len(points)


def mined(rows: list[tuple], step: int, size: int) -> list[tuple]:
    kept = [(i, k, p) for i, k, v in rows if k is not None and (p := whole(v, 256, size)) is not None]
    found = []
    anchors = {}
    for i, k, p in kept:
        if i % step == 0:
            anchors[i] = min(anchors.get(i, (k, p.tolist())), (k, p.tolist()))
    for anchor, (kind, point) in anchors.items():
        scored = sorted((-int(p @ np.array(point)), i, k) for i, k, p in kept if i != anchor)
        for top, positive, _ in [s for s in scored if s[2] == kind][:5]:
            close = [(s, i) for s, i, k in scored if k != kind and 80 * -top <= 100 * -s <= 100 * -top][:5]
            found += [(anchor, positive, rank, i, -top, -s) for rank, (s, i) in enumerate(close, 1)]
    return sorted(found)


@pytest.mark.parametrize("size, block", [(8, 10_000), (8, 40), (19, 64)])
def test_hard_negatives_match_brute_force(spark, size, block):
    rows = odd_vectors(200, size)
    table = vectors(spark, rows).repartition(3)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = hard_negatives.hard_negatives(table, table.vec_id % 4 == 0, block=block).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    want = mined(rows, 4, size)
    assert sorted(map(tuple, got)) == want and len(want) > 100


def test_hard_negatives_of_nothing(spark):
    table = vectors(spark, [(0, 1, None), (4, None, [1.0])])
    got = hard_negatives.hard_negatives(table, table.vec_id % 4 == 0)
    assert got.collect() == [] and len(got.columns) == 6
    alone = vectors(spark, [(0, 1, [1.0, 2.0])])
    assert hard_negatives.hard_negatives(alone, alone.vec_id % 4 == 0).collect() == []


def test_threshold_index_skips_rows_and_dimensions():
    rng = np.random.default_rng(1)
    rows = np.floor(rng.normal(size=(3_000, 64)) * np.linspace(60, 1, 64)).astype(float)
    anchors = rows[:20]
    exact = anchors @ rows.T
    floors = np.partition(exact, -30, axis=1)[:, -30]
    anchor, row, score = hard_negatives.ThresholdIndex(rows).search(anchors, floors)
    assert sorted(zip(anchor, row)) == sorted(zip(*np.nonzero(exact >= floors[:, None])))
    assert (score == exact[anchor, row]).all()


def documents(spark, rows):
    return spark.createDataFrame([(*r, "x", 2) for r in rows], "doc_id long, text string, source string, target string, size int")


def corpus() -> list[tuple]:
    """Made-up sources of many sizes: one holds a third of all rows, one is a single document, one has no words."""
    draw = random.Random(5)
    names = ["a", "B", "é", "\U0001f600", None, "hot", "hot", "hot", "small"]
    rows = [(i, "w " * int(draw.paretovariate(1.2) * 20), draw.choice(names)) for i in range(3_000)]
    return rows + [(3_001, "one\x0btwo three", "single"), (3_002, None, "empty"), (3_003, "", "empty"), (3_004, " \t", "a"), rows[7], rows[7]]


def shares(sizes: dict, total: float) -> dict:
    """Targets by sharing again and again, as long as one is above twice its size."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [s for s in sizes if s is None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: dict = {}
    while True:
        open_ = [s for s in order if s not in full]
        left = total - sum(full.values())
        targets = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_} | full
        above = [s for s in open_ if targets[s] > 2 * sizes[s]]
        if not above:
            return targets
        full |= {s: 2 * sizes[s] for s in above}


def test_mix_meets_its_targets(spark):
    rows = corpus()
    got = mixing.mix_sources(documents(spark, rows)).collect()
    words = [len((t or "").encode().split()) for _, t, _ in rows]
    assert sorted((r.doc_id, r["size"]) for r in got) == sorted((r[0], n) for r, n in zip(rows, words))
    sizes: dict = defaultdict(int)
    for (_, _, source), n in zip(rows, words):
        sizes[source] += n
    want = shares(sizes, 1.5 * sum(words))
    source_of = {i: s for i, _, s in rows}
    taken: dict = defaultdict(int)
    longest: dict = defaultdict(int)
    for r in got:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[source] += r.taken
        longest[source] = max(longest[source], r["size"])
    for source, target in want.items():
        assert abs(taken[source] - target) <= longest[source] / 2 + 1e-5 * target
    again = mixing.mix_sources(documents(spark, rows).repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_mix_rates_are_tilted_exponentially(spark):
    """The rates of a source follow one tilt, add up to the target, and no other rates stay closer to one."""
    sizes = spark.createDataFrame([(i, "s", i % 9 + 1) for i in range(900)], "doc_id long, source string, size long")
    for share in (0.3, 0.9, 1.4, 1.9):
        target = share * 4_500
        state = spark.createDataFrame([("s", 4_500, target)], "source string, source_size long, target double")
        tilt = mixing.solve_tilts(sizes, state, 2).first()["tilt"]
        rates = np.minimum(2, np.exp(tilt * np.arange(1, 10)))
        assert 100 * (rates * np.arange(1, 10)).sum() == pytest.approx(target, rel=1e-5)


def test_mix_of_nothing(spark):
    assert mixing.mix_sources(documents(spark, [])).collect() == []
    empty = mixing.mix_sources(documents(spark, [(1, None, "a"), (2, "", None)])).collect()
    assert sorted(map(tuple, empty)) == [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]


@pytest.mark.parametrize("groups", [0, 200])
def test_neighbours_over_many_blocks(spark, groups):
    """Evenly spread and clustered vectors: queries meet every block of rows, and the radius rules most rows out."""
    rng = np.random.default_rng(groups)
    vectors = rng.normal(size=(20_000, 64))
    if groups:
        vectors = vectors[rng.integers(0, groups, len(vectors))] + 0.3 * vectors
    vectors = (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = vector_search.nearest_vectors(table, F.col("vec_id") % 100 == 0).toPandas()
        sample = table.limit(8_192).toArrow()
        coder = vector_search.Coder(vectors[:8_192].astype(float), 1.0)
        apart = vector_search.neighbour_distances(table, sample, coder, 20)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    exact = vectors[::100].astype(float) @ vectors.T.astype(float)
    exact[np.arange(200), np.arange(0, 20_000, 100)] = -np.inf
    want = np.argsort(-exact, axis=1, kind="stable")[:, :20]
    got = {q: set(part.vec_id) for q, part in found.groupby("query_id")}
    assert len(found) == 4_000
    assert np.mean([len(got[100 * i] & {*row}) / 20 for i, row in enumerate(want.tolist())]) >= 0.95
    radius = int(np.quantile(apart, vector_search.RECALL, method="higher"))
    codes = coder.row_codes(vectors.astype(float))
    assert (vector_search.bits_apart(codes[::100, None], codes[None]) <= radius).mean() < 0.4
