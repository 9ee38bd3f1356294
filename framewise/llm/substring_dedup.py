"""Remove passages of 50 or more words that an earlier document already has.

Hashing every 50-word window of a corpus would shuffle one row per word. A
difference cover avoids that: with period 31 and the six positions below, any
two places in two texts agree, at one of the next 31 shifts, on a position in
the cover. Every repeated 50-word window therefore holds a shared 20-word
anchor that starts on a cover position in both texts. Only anchors are
compared over the whole corpus; where one is shared, it is extended to the
50-word windows around it, and those decide exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from framewise.llm.common import Memo, forgetting, read_table, settle, utf8, words

WINDOW = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)  # every difference modulo 31 occurs between two of these
ANCHOR = WINDOW - PERIOD + 1
BASE = 0x9E3779B97F4A7C17  # odd, so it has an inverse modulo 2**64
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


class RollingHash:
    """64-bit hashes of all runs of a given number of words, by prefix sums."""

    def __init__(self) -> None:
        self.ids = Memo(xxhash.xxh64_intdigest)
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        self.up, self.down = (np.full(size, base, np.uint64) for base in (BASE, pow(BASE, -1, 1 << 64)))
        for powers in (self.up, self.down):
            powers[0] = 1
            np.cumprod(powers, out=powers)

    def word_ids(self, text: bytes) -> np.ndarray:
        self.ids.trim()
        tokens = words(text)
        return np.fromiter(map(self.ids.__getitem__, tokens), np.uint64, len(tokens))

    def runs(self, ids: np.ndarray, length: int) -> np.ndarray:
        """The hash of the run that starts at each word; empty if there are fewer words."""
        if len(ids) < length:
            return np.zeros(0, np.int64)
        if len(ids) > len(self.up):
            self._grow(2 * len(ids))
        sums = np.zeros(len(ids) + 1, np.uint64)
        np.cumsum(ids * self.up[: len(ids)], out=sums[1:])
        return ((sums[length:] - sums[:-length]) * self.down[: len(ids) - length + 1]).view(np.int64)


@lru_cache(maxsize=1)
def rolling() -> RollingHash:
    return RollingHash()


def anchors(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the anchors of a text, and where they start."""
    found = rolling().runs(ids, ANCHOR) if len(ids) >= WINDOW else np.zeros(0, np.int64)
    at = np.flatnonzero(np.isin(np.arange(len(found)) % PERIOD, COVER))
    return found[at], at


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of `size` places lie in a run of `length` that begins at one of `starts`."""
    steps = np.zeros(size + length + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return np.cumsum(steps)[:size] > 0


def windows_around(text: bytes, shared: np.ndarray) -> np.ndarray:
    """Hashes of the 50-word windows that hold one of the shared anchors."""
    ids = rolling().word_ids(text)
    found, at = anchors(ids)
    hashes = rolling().runs(ids, WINDOW)
    first = at[np.isin(found, shared)] - (WINDOW - ANCHOR)
    reach = covered(first + WINDOW, WINDOW - ANCHOR + 1, len(hashes) + WINDOW)[WINDOW:]
    return np.unique(hashes[reach])


def cut_windows(text: bytes, repeats: np.ndarray) -> tuple[bytes, int]:
    """The text without the words in windows whose hash repeats; how many words went."""
    ids = rolling().word_ids(text)
    gone = covered(np.flatnonzero(np.isin(rolling().runs(ids, WINDOW), repeats)), WINDOW, len(ids))
    if not gone.any():
        return text, 0
    spans = [m.span() for m in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
    kept, at = [], 0
    for first, after in edges.reshape(-1, 2).tolist():
        kept.append(text[at : spans[first][0]])
        at = spans[after][0] if after < len(spans) else spans[-1][1]
    return b"".join(kept) + text[at:], int(gone.sum())


def _arrays(docs: DataFrame, of: Callable[[bytes, np.ndarray], np.ndarray], name: str, given: str | None) -> DataFrame:
    """One row for each value that `of` finds in a text, with the text's doc_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in forgetting(rolling().ids, batches):
            known = batch.column(given) if given else [None] * batch.num_rows
            found = [of(t, k.values.to_numpy() if given else None) for t, k in zip(utf8(batch, "text"), known)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int64)
            for start in range(0, len(found), 200):  # values of few texts at a time
                stop = min(start + 200, len(found))
                flat = np.concatenate(found[start:stop])
                lists = pa.ListArray.from_arrays(pa.array(ends[start : stop + 1] - ends[start], pa.int32()), pa.array(flat))
                yield pa.record_batch([batch.column("doc_id").slice(start, stop - start), lists], ["doc_id", name])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, {name} array<long>").select("doc_id", F.explode(name).alias(name))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """For each document with windows that a smaller doc_id also has: their hashes, as `repeats`."""
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    marked = _arrays(texts, lambda text, _: np.unique(anchors(rolling().word_ids(text))[0]), "anchor", None)
    ends = [F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")]
    shared = settle(marked.groupBy("anchor").agg(*ends).where("first_id < last_id").select("anchor"), "anchors")
    held = marked.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    around = settle(_arrays(texts.join(held, "doc_id"), windows_around, "window", "anchors"), "windows")
    twice = around.groupBy("window").agg(*ends).where("first_id < last_id").select("window", "first_id")
    again = around.join(settle(twice, "repeats"), "window").where("doc_id > first_id")
    return again.groupBy("doc_id").agg(F.collect_set("window").alias("repeats"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each row with all its columns, n_words and n_removed; text lacks the repeated passages.

    A word goes if it lies in 50 consecutive words that also stand in a row
    with a smaller doc_id. Windows are judged on the given texts, not on what
    is left of them. White space between kept words stays. Columns named n_words
    or n_removed are replaced. Null texts stay
    null with 0 words; rows with a null doc_id stay whole and repeat nothing;
    rows that share a doc_id do not affect each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in forgetting(rolling().ids, batches):
            texts, sizes, gone = [], [], []
            for text, repeats in zip(batch.column("text").cast(pa.binary()), batch.column(mark)):
                text, n = text.as_py(), 0
                sizes.append(len(words(text or b"")))
                if repeats.is_valid and text:
                    text, n = cut_windows(text, repeats.values.to_numpy())
                texts.append(text)
                gone.append(n)
            made = {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(gone, pa.int64())}
            yield pa.record_batch([made[n] if n in made else batch.column(n) for n in names], names)

    docs = docs.drop("n_words", "n_removed")
    mark = "repeats"
    while mark in docs.columns:
        mark += "_"
    shape = StructType([*docs.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    names = shape.names
    return docs.join(repeated_windows(docs).withColumnRenamed("repeats", mark), "doc_id", "left").mapInArrow(run, shape)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document, and a digest of the words it keeps."""
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    done = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
