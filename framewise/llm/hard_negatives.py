"""Hard negatives: rows of another label that score almost as high as an anchor's own kind.

An inverted index lists, for each dimension, the rows that have something to
say there. A row's last dimensions are left out where their length, times the
anchor's, could not reach the threshold alone. Scores add up dimension by
dimension, and a row drops out once what is left cannot lift it over the
threshold. The threshold starts high and falls until enough rows are found, so
most rows are never scored in full.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewise.llm.common import read_table, settle

SCALE = 256  # components are counted in steps of 1 / SCALE
POSITIVES = NEGATIVES = 5
NEAREST_SHARE = 80  # a negative scores at least this percentage of the positive
LABELS = 10
ANCHOR_STEP, MISLABELLED_STEP = 100, 7
BLOCK = 8_192  # rows, and anchors, that one task compares
TOGETHER = 128  # anchors that are scored at a time
GROUP = 32  # dimensions that are added before rows are ruled out
FIRST_ROWS = 1_024  # scored in full, so that the threshold starts where it may hold
LARGEST = 2**21  # larger components would not give exact scores
FALL, LAST_SHARE = 0.7, 0.02  # a threshold's next value, and its end, as a share of the highest score that lengths allow


class ThresholdIndex:
    """Rows of integer vectors, searched for scores from a threshold on."""

    def __init__(self, rows: np.ndarray):
        # Strong dimensions come first, so that what is left of a row is soon short.
        self.turn = np.argsort(-(rows**2).sum(0), kind="stable")
        self.rows = rows[:, self.turn]
        self.rest = self._rest(self.rows)

    @staticmethod
    def _rest(rows: np.ndarray) -> np.ndarray:
        """Length of each row from every dimension on, a trifle too long so that rounding cuts nothing."""
        squares = np.cumsum((rows**2)[:, ::-1], axis=1)[:, ::-1]
        return np.sqrt(np.c_[squares, np.zeros(len(rows))]) * (1 + 1e-9)

    def search(self, anchors: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of all pairs that score at least the anchor's floor."""
        anchors = anchors[:, self.turn]
        rest = self._rest(anchors)
        # From `depth` on, what is left of a row cannot reach any floor: those dimensions are not listed.
        depth = (self.rest >= (floors / np.maximum(rest[:, 0], 1e-9)).min()).sum(1).clip(max=self.rows.shape[1])
        # Sorted by depth, the rows listed for a dimension are the beginning of this order.
        order = np.argsort(-depth, kind="stable")[: np.count_nonzero(depth)]
        depth = depth[order]
        partial = np.zeros((len(anchors), len(order)))
        possible = np.ones(partial.shape, bool)
        for begin in range(0, depth.max(initial=0), GROUP):
            end = min(begin + GROUP, depth.max(initial=0))
            listed = np.searchsorted(-depth, -begin)
            values = self.rows[order[:listed], begin:end] * (np.arange(begin, end) < depth[:listed, None])
            partial[:, :listed] += anchors[:, begin:end] @ values.T
            # What is left of an anchor and a row, multiplied, is the most that their score can still gain.
            deep = np.searchsorted(-depth, -end, side="right")
            possible = partial.copy()
            possible[:, :deep] += np.outer(rest[:, end], self.rest[order[:deep], end])
            possible[:, deep:] += rest[:, depth[deep:]] * self.rest[order[deep:], depth[deep:]]
            possible = possible >= floors[:, None]
            going = possible.any(0)
            if going.mean() < 0.5:  # rows that no anchor can still take leave the lists
                order, depth, partial, possible = order[going], depth[going], partial[:, going], possible[:, going]
        anchor, place = np.nonzero(possible)
        row = order[place]
        score = (anchors[anchor] * self.rows[row]).sum(1)
        enough = score >= floors[anchor]
        return anchor[enough], row[enough], score[enough].astype(np.int64)


def best_rows(group: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of each group's `count` highest scores, ties by smaller id."""
    order = np.lexsort((ids, -score, group))
    starts = np.r_[True, group[order][1:] != group[order][:-1]]
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(starts, np.arange(len(order)), 0))
    return order[place < count]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def _numbers(table: pa.Table, *columns: str) -> list[np.ndarray]:
    return [table.column(c).to_numpy() for c in columns]


def nearest_of_kind(anchors: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """Each anchor's `count` best rows of its own label: the threshold falls until they are found.

    It starts at the score that the last of them has among the first rows.
    """
    index = ThresholdIndex(_matrix(rows.column("point")))
    ids, labels = _numbers(rows, "vec_id", "label")
    own, kinds = _numbers(anchors, "vec_id", "label")
    points = _matrix(anchors.column("point"))
    first = np.arange(min(FIRST_ROWS, len(ids)))
    wanted = np.array([min(count, np.count_nonzero((labels == k) & (ids != a))) for a, k in zip(own, kinds)], np.int64)
    found = []
    for begin in range(0, len(own), TOGETHER):
        open_ = begin + np.flatnonzero(wanted[begin : begin + TOGETHER])
        most = np.sqrt((points[open_] ** 2).sum(1)) * index.rest[:, 0].max(initial=0)
        fits = (labels[first] == kinds[open_, None]) & (ids[first] != own[open_, None])
        seen = np.where(fits, points[open_][:, index.turn] @ index.rows[first].T, -np.inf)
        floors = -np.partition(-seen, min(count, len(first)) - 1, axis=1)[:, min(count, len(first)) - 1] if len(open_) else most
        floors = np.where(floors > -np.inf, floors, most * FALL)
        while len(open_):
            anchor, row, score = index.search(points[open_], floors)
            anchor = open_[anchor]
            fits = (labels[row] == kinds[anchor]) & (ids[row] != own[anchor])
            anchor, row, score = anchor[fits], row[fits], score[fits]
            full = np.bincount(anchor, minlength=len(own)) >= wanted
            best = best_rows(anchor, score, ids[row], count)
            best = best[full[anchor[best]]]
            found.append((own[anchor[best]], ids[row[best]], score[best]))
            still = ~full[open_]
            open_, most, floors = open_[still], most[still], floors[still] * FALL
            floors = np.where(floors > most * LAST_SHARE, floors, -np.inf)
    return _pairs(found, "anchor_id", "positive_id", "positive_score")


def negatives_in_windows(anchors: pa.Table, rows: pa.Table, count: int, share: int) -> pa.Table:
    """For each positive score of an anchor, the `count` best rows of other labels in its window.

    An anchor's threshold falls from its lowest positive towards the end of that
    one's window, until all its windows are full.
    """
    index = ThresholdIndex(_matrix(rows.column("point")))
    ids, labels = _numbers(rows, "vec_id", "label")
    own, kinds = _numbers(anchors, "vec_id", "label")
    points = _matrix(anchors.column("point"))
    windows = [sorted({p for p in scores if p >= 0}, reverse=True) for scores in anchors.column("positive_scores").to_pylist()]
    slots = max(map(len, windows), default=0)
    tops = np.array([w + [-1] * (slots - len(w)) for w in windows], np.int64).reshape(len(own), slots)
    ends = -(-share * tops // 100)
    lowest = np.array([w[-1] if w else -1 for w in windows], np.int64)
    least = -(-share * lowest // 100)
    missing = tops >= 0
    found = []
    for begin in range(0, len(own), TOGETHER):
        for depth in (0.25, 0.5, 0.75, 1.0):
            open_ = begin + np.flatnonzero(missing[begin : begin + TOGETHER].any(1))
            if not len(open_):
                break
            floors = np.ceil(lowest[open_] - depth * (lowest[open_] - least[open_]))
            anchor, row, score = index.search(points[open_], floors)
            reached = np.full(len(own), np.inf)
            reached[open_] = floors
            anchor = open_[anchor]
            other = labels[row] != kinds[anchor]
            anchor, row, score = anchor[other], row[other], score[other]
            for slot in range(slots):
                inside = np.flatnonzero(missing[anchor, slot] & (score <= tops[anchor, slot]) & (score >= ends[anchor, slot]))
                full = np.bincount(anchor[inside], minlength=len(own)) >= count
                full = missing[:, slot] & (full | (reached <= ends[:, slot]))
                best = inside[best_rows(anchor[inside], score[inside], ids[row[inside]], count)]
                best = best[full[anchor[best]]]
                found.append((own[anchor[best]], tops[anchor[best], slot], ids[row[best]], score[best]))
                missing[full, slot] = False
    return _pairs(found, "anchor_id", "positive_score", "negative_id", "negative_score")


def _pairs(found: list[tuple[np.ndarray, ...]], *names: str) -> pa.Table:
    columns = [np.concatenate([np.zeros(0, np.int64), *parts]) for parts in zip(*found)] or [np.zeros(0, np.int64)] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], list(names))


def usable(column: str) -> Column:
    """Vectors that hold something, all of it finite and not too large."""
    fine = F.forall(column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double") * SCALE) < LARGEST), F.lit(False)))
    return F.coalesce((F.size(column) > 0) & fine, F.lit(False))


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, share: int = NEAREST_SHARE, block: int = BLOCK
) -> DataFrame:
    """For each anchor and each of its best rows of equal label, the rows of other labels that come closest.

    `rows` has vec_id, label and embedding. Components become floor(256 * x);
    the score is the inner product with the anchor. A negative scores at most
    as much as the positive and at least `share` percent of it. Higher scores
    come first, ties go to the smaller vec_id. Rows without an id, a label or a
    vector, with null or non-finite components, or with ones beyond LARGEST
    steps take no part, nor do vectors of another length than most. Of rows that
    share an id each is found; such an anchor is asked once, and never finds its
    own id. All rows are compared with all anchors, in blocks of bounded size.
    """
    spark = rows.sparkSession
    known = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding")).withColumn("asked", is_anchor)
    sizes = known.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.count_if("asked").alias("asked"))
    usual = sizes.orderBy(F.desc("n"), "size").first()
    if usual is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    slim = known.where(F.size("embedding") == usual["size"]).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), steps.alias("point"), "asked"
    )
    row_blocks, anchor_blocks = (-(-max(1, n) // block) for n in (usual["n"], usual["asked"]))
    place = F.xxhash64("vec_id", F.lit("block"))

    def number(blocks: int) -> Column:
        return F.pmod(place, F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    one_each = slim.where("asked").groupBy("vec_id").agg(F.min(F.struct("label", "point")).alias("row")).select("vec_id", "row.*")
    anchors = settle(one_each, "anchors")

    def compare(asked: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], shape: str) -> DataFrame:
        """Run `search` on every block of anchors with every block of rows."""
        left = asked.withColumn("a", number(anchor_blocks)).select("*", every(row_blocks).alias("r"))
        right = slim.drop("asked").withColumn("r", number(row_blocks)).select("*", every(anchor_blocks).alias("a"))
        return left.groupBy("r", "a").cogroup(right.groupBy("r", "a")).applyInArrow(search, shape)

    near = compare(
        anchors, lambda a, r: nearest_of_kind(a, r, positives), "anchor_id long, positive_id long, positive_score long"
    )
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    kept = settle(near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives).drop("n"), "positives")
    scores = kept.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("positive_scores"))
    close = compare(
        anchors.join(scores, "vec_id"), lambda a, r: negatives_in_windows(a, r, negatives, share),
        "anchor_id long, positive_score long, negative_id long, negative_score long",
    )
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    ranked = close.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return kept.join(ranked, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every ANCHOR_STEP-th embedding.

    Every MISLABELLED_STEP-th row carries the next label instead of its own.
    """
    own = F.col("label")
    label = F.when(F.col("vec_id") % MISLABELLED_STEP == 0, (own + 1) % LABELS).otherwise(own)
    rows = read_table(spark, folder, "embeddings").withColumn("label", label)
    return hard_negatives(rows, F.col("vec_id") % ANCHOR_STEP == 0)
