"""Group near-duplicate texts by SimHash fingerprints that differ in few bits.

Two fingerprints at most 2r bits apart both have some third value within r
bits: they meet in the middle. So every distinct fingerprint emits all values
in its ball of radius r, and fingerprints that emit the same value are links.
Emitted values are shuffled by their leading bits: only a fingerprint and the
wanted leading bits travel, and the values below them are made in the task
that compares them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm.common import read_table, settle, utf8, words
from framewise.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
BALLS_PER_GROUP = 2_000_000  # emitted values aimed at in one comparison group


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set where over half of the shingles' XXH64 hashes have it set; 0 without words."""
    tokens = words(text.lower())
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.r_[0, ends[:-1] + 1][: max(1, len(tokens) - shingle_words + 1)].tolist()
    ends = ends[min(len(tokens), shingle_words) - 1 :].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends)])
    ones = np.zeros(BITS, np.int64)
    packed = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    for at in range(0, len(packed), 255):  # sums of 255 bits still fit in a byte
        ones += np.add.reduce(np.unpackbits(packed[at : at + 255], axis=1), axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(ones * 2 > len(packed)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (long, the 64 bits as a signed number) of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t, shingle_words) for t in utf8(batch, "text")), np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    slim = docs.select("doc_id", "text")
    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(run, f"doc_id {kind}, fingerprint long")


def ball(bits: range, radius: int) -> np.ndarray:
    """Every mask that flips at most `radius` of the given bits, with its number of flips."""
    masks = [(sum(1 << b for b in chosen), n) for n in range(radius + 1) for chosen in combinations(bits, n)]
    return np.array([m for m, _ in masks], np.uint64), np.array([n for _, n in masks])


def meeting_links(
    values: np.ndarray, lead: int, lead_bits: int, radius: int, max_distance: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints whose balls share a value that starts with `lead`.

    They are at most `max_distance` bits apart: 2 * radius, as when it is not
    given, or one less. All that share a value are compared with the one nearest
    to it. For the odd distance that is enough: two fingerprints so close share
    a value less than `radius` from one of them, and what lies so near a value
    is close enough to all that share it.

    Returns each linked fingerprint with the smallest one it is connected to,
    at most one link for each fingerprint, so a dense group adds no pairs.
    """
    low_bits = BITS - lead_bits
    low, flips = ball(range(low_bits), radius)
    apart = (values >> np.uint64(low_bits)) ^ np.uint64(lead)
    left = radius - np.bitwise_count(apart).astype(int)
    emitted, owner, away = [], [], []
    for budget in range(radius + 1):
        at = np.flatnonzero(left == budget)
        masks = low[flips <= budget]
        base = values[at] & np.uint64((1 << low_bits) - 1)
        emitted.append((base[:, None] ^ masks[None, :]).ravel())
        owner.append(np.repeat(at, len(masks)))
        away.append(np.tile(radius - budget + flips[flips <= budget], len(at)))
    emitted, owner, away = np.concatenate(emitted), np.concatenate(owner), np.concatenate(away)
    order = np.argsort(emitted)
    emitted, ranked = emitted[order], (away * len(values) + owner)[order]
    starts = np.flatnonzero(np.r_[True, emitted[1:] != emitted[:-1]][: len(emitted)])
    shared = np.diff(np.r_[starts, len(emitted)])
    nearest = np.repeat(np.minimum.reduceat(ranked, starts) if len(starts) else ranked, shared)
    other = ranked != nearest
    pairs = np.unique(np.stack([ranked[other], nearest[other]], 1) % len(values), axis=0)
    a, b = pairs[:, 0], pairs[:, 1]
    near = np.bitwise_count(values[a] ^ values[b]) <= (2 * radius if max_distance is None else max_distance)
    a, b = a[near], b[near]
    label = np.arange(len(values))
    while True:
        least = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            break
    moved = np.flatnonzero(label != np.arange(len(values)))
    return values[moved], values[label[moved]]


def fingerprint_links(distinct: DataFrame, count: int, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most `max_distance` bits apart.

    `distinct` has one row per fingerprint; `count`, its rows, only decides how
    finely the work is split. An odd distance is met by balls of the next larger
    radius.
    """
    radius = (max_distance + 1) // 2
    emitted = count * len(ball(range(BITS), radius)[0])
    lead_bits = int(np.clip(np.ceil(np.log2(max(1, emitted / BALLS_PER_GROUP))), 6, 24))
    leads, _ = ball(range(lead_bits), radius)
    shift = BITS - lead_bits
    own = F.shiftrightunsigned("fingerprint", shift)
    dealt = distinct.select("fingerprint", F.explode(F.array(*[own.bitwiseXOR(F.lit(int(m))) for m in leads])).alias("lead"))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        values = np.sort(table.column("fingerprint").to_numpy().view(np.uint64))
        a, b = meeting_links(values, key[0].as_py(), lead_bits, radius, max_distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.groupBy("lead").applyInArrow(run, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of each row.

    component_id is the smallest doc_id reachable over fingerprints at most
    `max_distance` bits apart. Letter case of A-Z is ignored. Texts without
    words, null ones among them, have fingerprint 0 and link like any other.
    Rows with a null doc_id get a component but never name one; a component
    of only such rows is null. Repeated rows keep their rows.
    """
    marked = settle(fingerprints(docs, shingle_words), "fingerprints")
    distinct = settle(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    links = fingerprint_links(distinct.select("fingerprint"), distinct.count(), max_distance)
    parts = connected_components(links).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = settle(placed.join(smallest, "component").select("fingerprint", "component_id"), "components")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, its fingerprint as 16 hex digits."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
