"""Find benchmark items inside documents, also where their wording was changed.

Documents are cut into overlapping passages, each a TF-IDF vector over the
words of the benchmark. Items are cut into parts of about that length, so that a
long item is as easy to meet as a short one. A randomised SVD, whose sketch
Spark adds up over all passages in one pass, gives a latent space in which
rewordings stay close. Where a passage is near a part by cosine, the whole item
is laid over the text: a longest common subsequence of words and a check of the
item's answer (its last sentence) decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm.common import forgetting, read_table, utf8

PASSAGE, STEP = 32, 16  # words
PART = 32  # words of an item's part, at least; under twice as many
SKETCH, RANK = 144, 128
COSINE = 0.5
LEAST_PART = 0.2  # of a part's latent length that a passage must reach along it
WORDS_SHARE, ANSWER_SHARE = 0.7, 0.5  # of an item's words, and of its answer's, found in order
COMMON_SHARE = 0.05  # words in more items than this do not tell items apart
LEAST_TERMS = 8  # telling words of a part: the longer half of those left, but so many at least
PARTS_AT_ONCE = 2_000
TERMS_PER_ROW, SUMS_PER_TERM_ROW = 512, 64
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
MARKS = b".,;:!?\"'()[]{}*"  # around a word, they do not count


def plain(word: bytes) -> bytes:
    return word.strip(MARKS)


def plain_words(text: bytes) -> list[bytes]:
    return [w for w in map(plain, text.lower().split()) if w]


class Item:
    """A benchmark item as words, ready for longest common subsequences by bit arithmetic."""

    def __init__(self, item_id: int, text: str):
        self.item_id, self.words = item_id, plain_words(text.encode())
        sentences = [s for part in SENTENCE_END.split(text) if (s := plain_words(part.encode()))]
        self.answer = sentences[-1] if sentences else []
        n_parts = max(1, len(self.words) // PART)
        edges = [len(self.words) * i // n_parts for i in range(n_parts + 1)]
        self.parts = [self.words[a:b] for a, b in zip(edges, edges[1:])]
        self.places = [{w: a + i for i, w in reversed(list(enumerate(p)))} for a, p in zip(edges, self.parts)]
        self.masks, self.answer_masks = self._masks(self.words), self._masks(self.answer)

    @staticmethod
    def _masks(tokens: list[bytes]) -> dict[bytes, int]:
        masks: dict[bytes, int] = {}
        for i, word in enumerate(tokens):
            masks[word] = masks.get(word, 0) | 1 << i
        return masks

    @staticmethod
    def _common(masks: dict[bytes, int], size: int, tokens: list[bytes]) -> int:
        """Length of the longest common subsequence: one bit per item word, one addition per text word."""
        full = open_ = (1 << size) - 1
        for word in tokens:
            if hit := open_ & masks.get(word, 0):
                open_ = ((open_ + hit) | (open_ - hit)) & full
        return size - open_.bit_count()

    def begin(self, tokens: list[bytes], start: int, part: int) -> int | None:
        """Where the item would begin in a text whose passage at `start` resembles a part of it.

        Words that both have vote on the offset; None if no word is shared.
        """
        place = self.places[part]
        votes = [start + i - place[w] for i, w in enumerate(tokens[start : start + PASSAGE]) if w in place and len(w) > 3]
        votes = votes or [start + i - place[w] for i, w in enumerate(tokens[start : start + PASSAGE]) if w in place]
        return sorted(votes)[len(votes) // 2] if votes else None

    def match(self, tokens: list[bytes], begin: int) -> tuple[float, float, int, int]:
        """Shares of item and answer found around `begin`, the first word looked at and the number of words."""
        size = len(self.words)
        slack = 2 + size // 5
        first = max(0, begin - slack)
        region = tokens[first : first + size + 2 * slack]
        found = self._common(self.masks, size, region) / size
        answer = self._common(self.answer_masks, len(self.answer), region) / len(self.answer)
        return found, answer, first, len(region)


class Benchmark:
    """Items, their telling words, and after fitting the latent space."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [i for i in (Item(item_id, text) for item_id, text in items) if i.words]
        self.parts = [(at, part) for at, item in enumerate(self.items) for part in range(len(item.parts))]
        held_by: dict[bytes, int] = {}
        for item in self.items:
            for word in set(item.words):
                held_by[word] = held_by.get(word, 0) + 1
        most = max(2, COMMON_SHARE * len(self.items))
        telling = set()
        for item in self.items:
            for part in item.places:
                rare = [w for w in part if held_by[w] <= most]
                longest = sorted(rare if len(rare) >= LEAST_TERMS else part, key=lambda w: (-len(w), w))
                telling.update(longest[: max(LEAST_TERMS, len(longest) // 2)])
        self.terms = {w: i for i, w in enumerate(sorted(telling))}

    def entries(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Passage number and term of every telling word; a word lies in up to two passages."""
        # The few terms stay in the processor's cache; a table of all words seen would not.
        terms = np.fromiter(map(self.terms.get, map(bytes.strip, tokens, repeat(MARKS)), repeat(-1)), np.int64, len(tokens))
        at = np.flatnonzero(terms >= 0)
        block, terms = at // STEP, terms[at]
        before = block > 0
        return np.concatenate([block, block[before] - 1]), np.concatenate([terms, terms[before]])

    def vectors(self) -> np.ndarray:
        rows = np.zeros((len(self.parts), len(self.terms)), np.float32)
        for row, (item, part) in zip(rows, self.parts):
            for word in self.items[item].parts[part]:
                if word in self.terms:
                    row[self.terms[word]] += 1
        return rows

    def fit(self, sketch: np.ndarray, spread: np.ndarray, probes: np.ndarray, passages: int) -> None:
        """Latent axes from `sketch`, the passages' T'T times `probes`, by the Nystroem method.

        The items' parts join the passages with as much weight as all of those
        have, so that the axes tell items apart.
        """
        idf = np.log1p(max(passages, 1) / np.maximum(spread, 1))
        items = self.vectors() * idf
        items /= np.linalg.norm(items, axis=1, keepdims=True) + 1e-12
        weight = max(1.0, float((spread * idf**2).sum())) / len(items)
        random = probes / idf[:, None]
        image = idf[:, None] * sketch + weight * (items.T @ (items @ random))
        shift = 1e-6 * np.linalg.norm(image)
        image = image + shift * random
        core = random.T @ image
        values, turn = np.linalg.eigh((core + core.T) / 2)
        good = values > values[-1] * 1e-9
        axes, sizes, _ = np.linalg.svd(image @ (turn[:, good] / np.sqrt(values[good])), full_matrices=False)
        axes = axes[:, :RANK][:, sizes[:RANK] > 0]
        self.axes = np.ascontiguousarray((idf[:, None] * axes).T, np.float32)
        latent = self.vectors() @ self.axes.T
        self.lengths = np.linalg.norm(latent, axis=1) + 1e-12
        self.latent = latent / self.lengths[:, None]


def probes(terms: int) -> np.ndarray:
    return np.random.default_rng(0).choice(np.array([-1.0, 1.0]), (terms, SKETCH))


def sketch_passages(texts: DataFrame, known: Benchmark) -> tuple[np.ndarray, np.ndarray, int]:
    """T'T times the probes, passages per term, and the number of passages, over all texts.

    Each task adds up its passages, then Spark adds the tasks' sums in two steps.
    """
    size = len(known.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.ascontiguousarray(probes(size).T, np.float32)
        total, count = np.zeros((size, SKETCH + 1)), 0
        for batch in forgetting({}, batches):
            rows, terms, first = [], [], 0
            for text in utf8(batch, "text"):
                tokens = text.lower().split()
                row, term = known.entries(tokens)
                rows.append(row + first)
                terms.append(term)
                first += -(-len(tokens) // STEP)
            row, term, count = np.concatenate(rows), np.concatenate(terms), count + first
            order = np.argsort(row, kind="stable")
            row, term = row[order], term[order]
            for at in range(0, len(row), 100_000):
                r, t = row[at : at + 100_000], term[at : at + 100_000]
                starts = np.flatnonzero(np.r_[True, r[1:] != r[:-1]])
                # Sums run along the last axis, where numpy adds neighbours in memory.
                passage = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(r)]))
                seen = np.add.reduceat(random[:, t], starts, axis=1)[:, passage]
                by_term = np.argsort(t, kind="stable")
                edges = np.flatnonzero(np.r_[True, np.diff(t[by_term]) > 0])
                total[t[by_term][edges], :SKETCH] += np.add.reduceat(seen[:, by_term], edges, axis=1).T
                total[:, SKETCH] += np.bincount(t, minlength=size)
        parts = range(0, size, TERMS_PER_ROW)
        sums = [total[p : p + TERMS_PER_ROW].tobytes() for p in parts]
        yield pa.record_batch([pa.array(list(parts), pa.int32()), pa.array(sums, pa.binary()), pa.array([count] * len(sums), pa.int64())], ["part", "sums", "n"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(v.as_buffer()) for v in table.column("sums")], axis=0)
        return pa.table([table.column("part").slice(0, 1), pa.array([total.tobytes()], pa.binary()), pa.array([sum(table.column("n").to_pylist())])], ["part", "sums", "n"])

    shape = "part int, sums binary, n long"
    made = texts.select("text").mapInArrow(run, shape).withColumn("salt", F.spark_partition_id() % SUMS_PER_TERM_ROW)
    added = made.groupBy("part", "salt").applyInArrow(add, shape).groupBy("part").applyInArrow(add, shape)
    rows = added.orderBy("part").collect()
    total = np.concatenate([np.frombuffer(r["sums"]).reshape(-1, SKETCH + 1) for r in rows]) if rows else np.zeros((size, SKETCH + 1))
    return total[:, :SKETCH], total[:, SKETCH], rows[0]["n"] if rows else 0


def _search(texts: DataFrame, known: Benchmark) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(known)
    names = ["doc_id", "item_id", "words_share", "answer_share", "first_word", "n_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        least = LEAST_PART * own.lengths.min() * (1 - 1e-6) if own.items else 0.0
        for batch in forgetting({}, batches):
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch, "text")):
                tokens = text.lower().split()
                row, term = own.entries(tokens)
                if not len(row):
                    continue
                order = np.argsort(row, kind="stable")
                row = row[order]
                starts = np.concatenate([[0], np.flatnonzero(row[1:] != row[:-1]) + 1])
                latent = np.add.reduceat(own.axes[:, term[order]], starts, axis=1)
                length = np.sqrt(np.einsum("ij,ij->j", latent, latent))
                # A passage reaches no farther along any part than it is long.
                long = np.flatnonzero(length >= least)
                along = latent[:, long].T @ own.latent.T
                passage, at = np.nonzero(along >= COSINE * length[long, None])
                far = along[passage, at] >= LEAST_PART * own.lengths[at]
                near = np.stack([long[passage[far]], at[far]], axis=1)
                best: dict[int, tuple] = {}
                words = list(map(plain, tokens)) if len(near) else []
                places = set()
                for passage, at in near.tolist():
                    item, part = own.parts[at]
                    places.add((item, own.items[item].begin(words, int(row[starts[passage]]) * STEP, part)))
                for item, begin in places:
                    if begin is None:
                        continue
                    match = own.items[item].match(words, begin)
                    if match[0] >= WORDS_SHARE and match[1] >= ANSWER_SHARE:
                        best[item] = max(best.get(item, match), match)
                found += [(doc_id, own.items[item].item_id, *match) for item, match in best.items()]
            columns = zip(*found) if found else [[]] * len(names)
            yield pa.record_batch([pa.array(list(c), f.type) for c, f in zip(columns, fields)], names)

    kind = texts.schema["doc_id"].dataType.simpleString()
    fields = [pa.field("doc_id", {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind])]
    fields += [pa.field(n, t) for n, t in zip(names[1:], (pa.int64(), pa.float64(), pa.float64(), pa.int32(), pa.int32()))]
    return texts.mapInArrow(run, f"doc_id {kind}, item_id long, words_share double, answer_share double, first_word int, n_words int")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document and benchmark item that it holds, with where and how closely.

    `docs` has doc_id and text, `benchmark` item_id and text. words_share and
    answer_share are the parts of the item and of its last sentence that stand
    in order in the n_words words from first_word (from 0) on. Case and
    punctuation do not count. Null and empty texts hold and match nothing.
    Repeated documents each give their rows. About PARTS_AT_ONCE parts of items
    are taken at a time, so a larger benchmark takes more passes and no more memory.
    """
    texts = docs.select("doc_id", "text")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null and item_id is not null")
    parts = F.greatest(F.lit(1), F.floor(F.size(F.split("text", r"\s+")) / PART))
    groups = -(-(items.agg(F.sum(parts)).first()[0] or 0) // PARTS_AT_ONCE)
    found = None
    for group in range(groups):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).orderBy("item_id", "text")
        known = Benchmark([tuple(r) for r in part.collect()])
        if not known.items:
            continue
        sketch, spread, passages = sketch_passages(texts, known)
        known.fit(sketch, spread, probes(len(known.terms)), passages)
        leaks = _search(texts, known)
        found = leaks if found is None else found.union(leaks)
    if found is None:
        return _search(texts.limit(0), Benchmark([]))
    return found


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
