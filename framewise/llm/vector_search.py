"""Nearest neighbours by inner product with multi-index hashing of learned binary codes.

Vectors become 64-bit codes: an extra component evens out their lengths, a
rotation learned on a sample makes signs keep as much as possible, and signs
are the bits. The code splits into substrings of 8 bits, each with an index of
its own. Two codes at most r bits apart have, by the pigeonhole principle, a
substring at most r / 8 bits apart, so probing those buckets finds every code
within the radius. Exact inner products rank what was found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewise.llm.common import read_table

NEAREST = 20
QUERY_STEP = 20  # every row whose id it divides is a query
SAMPLE_ROWS = 8_192  # vectors that the rotation is learned from
SAMPLE_QUERIES = 200  # of these, the neighbours among all rows give the radius
RECALL = 0.98  # share of those neighbours that the radius must reach
BLOCK = 8_192
DISTANCE = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)[None, :])


def bits_apart(codes: np.ndarray, others: np.ndarray | np.int64) -> np.ndarray:
    """In how many bits codes differ. Counted unsigned: numpy counts the bits of a negative number's absolute value."""
    return np.bitwise_count((codes ^ others).view(np.uint64))


class Coder:
    """Rotated sign codes."""

    def __init__(self, sample: np.ndarray, longest: float):
        self.longest = longest
        rows = self._even(sample)
        self.mean = rows.mean(0)
        rows = rows - self.mean
        self.bits = min(64, rows.shape[1])
        _, axes = np.linalg.eigh(rows.T @ rows)
        axes = axes[:, ::-1][:, : self.bits]
        shadow = rows @ axes
        turn = np.linalg.qr(np.random.default_rng(0).normal(size=(self.bits, self.bits)))[0]
        for _ in range(30):  # iterative quantisation: signs, then the rotation closest to them
            left, _, right = np.linalg.svd(np.where(shadow @ turn > 0, 1.0, -1.0).T @ shadow)
            turn = (left @ right).T
        self.turn = axes @ turn

    def _even(self, rows: np.ndarray) -> np.ndarray:
        """Add a component that makes all lengths equal, so that nearness is an angle."""
        rest = np.maximum(self.longest**2 - (rows**2).sum(1), 0)
        return np.c_[rows, np.sqrt(rest)]

    def _codes(self, rows: np.ndarray) -> np.ndarray:
        signs = np.packbits((rows - self.mean) @ self.turn > 0, axis=1)
        return np.pad(signs, ((0, 0), (0, 8 - signs.shape[1]))).view(np.int64)[:, 0]

    def row_codes(self, rows: np.ndarray) -> np.ndarray:
        return self._codes(self._even(rows))

    def query_codes(self, rows: np.ndarray) -> np.ndarray:
        return self._codes(np.c_[rows, np.zeros(len(rows))])


class SubstringIndex:
    """For each 8-bit substring, the rows in each of its 256 buckets."""

    def __init__(self, codes: np.ndarray, bits: int, radius: int):
        self.codes, self.radius = codes, radius
        self.parts = (bits + 7) // 8
        self.reach = radius // self.parts
        pieces = codes.view(np.uint8).reshape(-1, 8)
        self.buckets = []
        for part in range(self.parts):
            order = np.argsort(pieces[:, part], kind="stable")
            cuts = np.searchsorted(pieces[order, part], np.arange(257))
            self.buckets.append([order[a:b] for a, b in zip(cuts[:-1], cuts[1:])])
        self.probed: dict[tuple[int, int], np.ndarray] = {}

    def _probe(self, part: int, value: int) -> np.ndarray:
        """Rows whose substring differs from `value` in few enough bits."""
        if (part, value) not in self.probed:
            near = np.flatnonzero(DISTANCE[value] <= self.reach)
            self.probed[part, value] = np.concatenate([self.buckets[part][v] for v in near])
        return self.probed[part, value]

    def within(self, code: np.int64) -> np.ndarray:
        """Every row whose code is at most `radius` bits from `code`."""
        met = np.zeros(len(self.codes), bool)
        for part, value in enumerate(np.array([code]).view(np.uint8)[: self.parts].tolist()):
            met[self._probe(part, value)] = True
        found = np.flatnonzero(met)
        return found[bits_apart(self.codes[found], code) <= self.radius]


def usable(column: str) -> Column:
    """Vectors with a direction: not null or empty, all components finite, not all zero."""
    value = F.col(column)
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(value, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in getattr(column, "chunks", [column])] or [np.zeros(0)])
    return flat.astype(np.float64).reshape(len(column), -1)


def neighbour_distances(rows: DataFrame, sample: pa.Table, coder: Coder, nearest: int) -> np.ndarray:
    """How many bits the codes of the sample's queries and of their true nearest rows differ in.

    Every task compares its rows with the same few queries and sends the best.
    """
    asked = sample.slice(0, SAMPLE_QUERIES)
    own, queries = asked.column("vec_id").to_numpy(), _matrix(asked.column("embedding"))
    codes = coder.query_codes(queries)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, apart = np.full((len(own), nearest), -np.inf), np.full((len(own), nearest), 64, np.int32)
        for batch in batches:
            vectors = _matrix(batch.column("embedding"))
            near = np.where(own[:, None] == batch.column("vec_id").to_numpy()[None, :], -np.inf, queries @ vectors.T)
            bits = bits_apart(codes[:, None], coder.row_codes(vectors)[None, :])
            best, apart = np.c_[best, near], np.c_[apart, bits]
            top = np.argpartition(-best, nearest - 1, axis=1)[:, :nearest]
            best, apart = np.take_along_axis(best, top, 1), np.take_along_axis(apart, top, 1)
        query, place = np.nonzero(best > -np.inf)
        columns = [pa.array(query, pa.int32()), pa.array(best[query, place]), pa.array(apart[query, place], pa.int32())]
        yield pa.record_batch(columns, ["query", "score", "apart"])

    found = rows.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(measure, "query int, score double, apart int")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "apart")
    return found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= nearest).select("apart").toArrow().column(0).to_numpy()


def nearest_vectors(rows: DataFrame, is_query: Column, nearest: int = NEAREST) -> DataFrame:
    """query_id, rank, vec_id and score of each query's nearest other rows.

    `rows` has vec_id and embedding. Nearness is the inner product in double
    precision; ties go to the smaller vec_id. Rows without a usable vector or
    id, and vectors of another length than most, take no part. The rotation
    comes from SAMPLE_ROWS vectors, the radius from the nearest of all rows to
    SAMPLE_QUERIES of them; every row is indexed. Where the
    radius holds fewer rows of a block than are wanted, the whole block is
    ranked. Rows that share an id are each found; such an id is asked once,
    and a query never finds its own id.
    """
    spark = rows.sparkSession
    slim = rows.select("vec_id", "embedding", is_query.alias("asked")).where(usable("embedding") & F.col("vec_id").isNotNull())
    sizes = slim.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("n"), F.count_if("asked").alias("asked"),
        F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") ** 2))).alias("longest"),
    )
    usual = sizes.orderBy(F.desc("n"), "size").first()
    shape = "query_id long, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    slim = slim.where(F.size("embedding") == usual["size"])
    sample = slim.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select(F.col("vec_id").cast("long"), "embedding").toArrow()
    coder = Coder(_matrix(sample.column("embedding")), usual["longest"])
    apart = neighbour_distances(slim, sample, coder, nearest)
    radius = int(np.quantile(apart, RECALL, method="higher")) if apart.size else 64

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("embedding"))
            codes = [pa.array(coder.row_codes(vectors)), pa.array(coder.query_codes(vectors))]
            yield pa.record_batch([*batch.columns, *codes], [*batch.schema.names, "code", "query_code"])

    kind = slim.schema["embedding"].dataType.simpleString()
    coded = slim.select(F.col("vec_id").cast("long"), "embedding", "asked").mapInArrow(
        encode, f"vec_id long, embedding {kind}, asked boolean, code long, query_code long"
    )
    # All queries meet all rows block by block: a grid of cells of bounded size. Block
    # numbers have one type on both sides, or equal ones would be dealt to different tasks.
    row_blocks, query_blocks = (-(-max(1, n) // BLOCK) for n in (usual["n"], usual["asked"]))
    block = F.xxhash64("vec_id", F.lit("block"))
    dealt_rows = coded.select(
        "vec_id", "embedding", "code", F.pmod(block, F.lit(row_blocks)).cast("int").alias("r"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q"),
    )
    dealt_queries = coded.where("asked").dropDuplicates(["vec_id"]).select(
        "vec_id", "embedding", F.col("query_code").alias("code"), F.pmod(block, F.lit(query_blocks)).cast("int").alias("q"),
        F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("r"),
    )

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        asked, best, scores = [], [], []
        if queries.num_rows and block.num_rows:
            ids, vectors = block.column("vec_id").to_numpy(), _matrix(block.column("embedding"))
            index = SubstringIndex(block.column("code").to_numpy(), coder.bits, radius)
            own, wanted = queries.column("vec_id").to_numpy(), _matrix(queries.column("embedding"))
            for query, vector, code in zip(own, wanted, queries.column("code").to_numpy()):
                found = index.within(code)
                found = found[ids[found] != query]
                if len(found) < nearest:
                    found = np.flatnonzero(ids != query)
                near = (vectors[found] * vector).sum(1)
                if len(near) > nearest:
                    kept = near >= np.partition(near, -nearest)[-nearest]
                    found, near = found[kept], near[kept]
                order = np.lexsort((ids[found], -near))[:nearest]
                asked.append(np.full(len(order), query))
                best.append(ids[found][order])
                scores.append(near[order])
        columns = [np.concatenate([np.zeros(0, kind), *parts]) for kind, parts in ((np.int64, asked), (np.int64, best), (np.float64, scores))]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    found = dealt_queries.groupBy("r", "q").cogroup(dealt_rows.groupBy("r", "q")).applyInArrow(search, shape)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other embeddings of every QUERY_STEP-th embedding."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
