"""Score whole texts with a language model that the same corpus trains.

Every text is split and encoded once, and all later steps read its subwords.
Counts of words, subwords and neighbouring subwords come from every training
document, and the attention model learns from all of them: tasks train on
their own documents, and the mean of their weights goes on. Each text is then
scored once, in overlapping windows, next to a plain word-frequency score. Only
the most frequent words and pairs of subwords travel to every task; the others
meet their counts in a join.
"""

from __future__ import annotations

import base64
import copy
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from framewise.llm import attention
from framewise.llm.byte_bpe import read_ranks
from framewise.llm.common import Memo, read_table, settle, utf8, words

FOLDS, HELD_OUT_FOLD = 7, 2
FREQUENT_WORDS = 200_000  # words whose counts are sent to every task
FREQUENT_PAIRS = 1_000_000  # pairs of subwords whose counts are
LESSONS = (0, 1, 4, 16)  # sixteenths of the training documents; weights are averaged at each bound
LEARNING_RATE = 0.01
LEAST_READ = 3_000_000  # subwords to learn from in all; a smaller corpus is read up to four times
TASK_SUBWORDS = 1_000_000  # subwords that a task learns from before its weights count, about, where there are as many
IN_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
PATTERN = IN_WORDS + r"|\s+(?!\S)|\s+"
KEPT_WORDS = 1_000_000  # distinct words that a Python worker remembers
WORD_SLOTS = 1 << 20
WORD, SUBWORD, PAIR = 0, 1, 2


class Subwords:
    """Subword ids of words, each encoded with a space before it; `end` closes a text."""

    def __init__(self, rank_file: bytes):
        import tiktoken

        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines())}
        # Without its part for spaces the pattern matches faster; only words that hold rare Unicode spaces need that part.
        plain, spaced = (tiktoken.Encoding("subwords", pat_str=p, mergeable_ranks=ranks, special_tokens={}).encode_ordinary for p in (IN_WORDS, PATTERN))
        self.end = max(ranks.values()) + 1

        def encode(word: bytes) -> bytes:
            text = " " + word.decode()
            return array("H", plain(text) if len(text.split()) == 1 else spaced(text)).tobytes()

        self.known = Memo(encode, KEPT_WORDS)
        self.closing = array("H", [self.end]).tobytes()
        self.opening = np.zeros(self.end + 1, bool)  # only the first subword of a word starts with a space
        self.opening[[self.end, *(r for t, r in ranks.items() if t.startswith(b" "))]] = True
        self.codes = np.random.default_rng(0).integers(0, 1 << 64, self.end + 1, np.uint64)

    def pack(self, tokens: list[bytes]) -> bytes:
        return b"".join([*map(self.known.__getitem__, tokens), self.closing])

    def encode(self, tokens: list[bytes]) -> np.ndarray:
        return unpack([self.pack(tokens)])

    def word_keys(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word of whole texts starts, and a 64-bit hash of its subwords; the end of a text is a word."""
        first = np.flatnonzero(self.opening[ids])
        lengths = np.diff(first, append=len(ids))
        place = np.arange(len(ids)) - np.repeat(first, lengths)
        powers = np.cumprod(np.r_[np.uint64(1), np.full(lengths.max(initial=0), 0x9E3779B97F4A7C17, np.uint64)])
        return first, np.add.reduceat(self.codes[ids] * powers[place], first).view(np.int64) if len(ids) else first


def unpack(texts: list[bytes]) -> np.ndarray:
    """Subword ids of packed texts, one after the other."""
    return np.frombuffer(b"".join(texts), np.uint16).astype(np.int64)


@lru_cache(maxsize=1)
def subwords(rank_file: bytes) -> Subwords:
    return Subwords(rank_file)


def encoded(texts: DataFrame, rank_file: bytes) -> DataFrame:
    """The same rows with `subwords`, two bytes for each, in place of `text`. A-Z count as a-z."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = subwords(rank_file)
        for batch in batches:
            units.known.trim()
            packed = pa.array([units.pack(words(t.lower())) for t in utf8(batch, "text")], pa.binary())
            yield batch.drop_columns("text").append_column("subwords", packed)

    return texts.mapInArrow(run, texts.drop("text").schema.add("subwords", BinaryType()))


def held_out(doc_id: str) -> Column:
    """Whether a document is kept out of training: a seventh, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(True))


def corpus_counts(texts: DataFrame, rank_file: bytes) -> DataFrame:
    """kind, key and n: how often each word, subword and pair of subwords occurs in encoded texts.

    Each task adds up its own counts before they are shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = subwords(rank_file)
        units.known.clear()  # the words are encoded by now, and counting needs the memory
        size = units.end + 1
        single, words_read, pairs_read, held = np.zeros(size, np.int64), [], [], 0
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        known = {WORD: none, PAIR: none}

        def told(kind: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(n)], ["kind", "key", "n"])

        def add(kind: int, read: list[np.ndarray]) -> None:
            if read:
                keys, n = np.unique(np.concatenate(read), return_counts=True)
                every, place = np.unique(np.concatenate([known[kind][0], keys.astype(np.int64)]), return_inverse=True)
                known[kind] = every, np.bincount(place, np.concatenate([known[kind][1], n])).astype(np.int64)
                read.clear()

        for part in (batch.slice(at, 500) for batch in batches for at in range(0, batch.num_rows, 500)):
            ids = unpack(part.column("subwords").to_pylist())
            words_read.append(units.word_keys(ids)[1])
            pairs_read.append((np.r_[units.end, ids] * size)[:-1].astype(np.uint32) + ids.astype(np.uint32))  # a text ends as the next one starts
            single += np.bincount(ids, minlength=size)
            held += len(ids)
            if held > 5_000_000:
                held = 0
                add(WORD, words_read)
                add(PAIR, pairs_read)
                for kind in known:
                    if len(known[kind][0]) > 2_000_000:
                        yield told(kind, *known[kind])
                        known[kind] = none
        add(WORD, words_read)
        add(PAIR, pairs_read)
        yield told(WORD, *known[WORD])
        yield told(PAIR, *known[PAIR])
        yield told(SUBWORD, np.arange(size), single)

    few = texts.select("subwords").coalesce(2 * texts.sparkSession.sparkContext.defaultParallelism)  # the fewer tasks, the fewer counts to add up
    counted = few.mapInArrow(run, "kind int, key long, n long")
    return counted.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _top(counts: DataFrame, kind: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys (ascending) and counts of the most frequent entries of a kind."""
    rows = counts.where(F.col("kind") == kind).orderBy(F.desc("n"), "key").limit(most).select("key", "n").toArrow()
    keys, n = rows.column("key").to_numpy(), rows.column("n").to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order]


class Scorer:
    """What every task needs to score texts; its size does not grow with the corpus."""

    def __init__(self, rank_file: bytes, model: attention.Attention, shares: attention.SubwordShares, frequent: tuple[np.ndarray, np.ndarray]):
        self.rank_file, self.model, self.shares = rank_file, model, shares
        keys, counts = frequent
        order = np.argsort(counts, kind="stable")  # of words that meet in a slot the most frequent stays
        self.keys, self.logs = np.zeros(WORD_SLOTS, np.int64), np.full(WORD_SLOTS, np.nan)
        self.keys[self._slot(keys[order])], self.logs[self._slot(keys[order])] = keys[order], np.log10(counts[order] + 1)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return keys & (WORD_SLOTS - 1)

    def word_logs(self, keys: np.ndarray) -> np.ndarray:
        """log10(count + 1) of each frequent word, else NaN."""
        slot = self._slot(keys)
        return np.where(self.keys[slot] == keys, self.logs[slot], np.nan)

    def score(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """log10 probability of each text; where its rare pairs stand, the pairs, and their shares without their counts."""
        classes, start = self.shares.classes, subwords(self.rank_file).end
        by_class = self.model.log_probabilities(*attention.cut(classes[ids], classes[start], lengths))
        within, place, pairs, shares = self.shares.log_probabilities(ids, start)
        firsts = np.cumsum(lengths) - lengths
        return np.add.reduceat(by_class + within.astype(np.float64), firsts) / np.log(10), place, pairs, shares


def learn(texts: DataFrame, size: int, rank_file: bytes, classes: np.ndarray, model: attention.Attention) -> int:
    """Train on all of `texts`, encoded or not, which hold `size` subwords; returns how many were read.

    Each task starts from the weights so far; their mean, by subwords read, replaces them.
    """
    start, read_in_all = subwords(rank_file).end, 0
    times = min(4, -(-LEAST_READ // max(1, size)))
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(LESSONS[-1]))
    if "subwords" not in texts.columns:
        texts = encoded(texts, rank_file)
    for first, end in [*zip(LESSONS, LESSONS[1:])] * times:
        known = texts.sparkSession.sparkContext.broadcast((classes, model))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            classes, shared = known.value
            own = copy.deepcopy(shared)  # a Python worker keeps the broadcast for its next task
            read = (classes[unpack([text])] for batch in batches for text in batch.column("subwords").to_pylist())
            seen = own.learn(read, classes[start], LEARNING_RATE)
            if seen:
                weights = own.weights.astype(np.float64)
                yield pa.record_batch([pa.array(np.arange(len(weights))), pa.array(weights * seen), pa.array(np.full(len(weights), seen))], ["place", "weight", "seen"])

        tasks = max(1, size * (end - first) // LESSONS[-1] // TASK_SUBWORDS)
        lesson = texts.where((turn >= first) & (turn < end)).select("subwords").coalesce(tasks)
        learned = lesson.mapInArrow(run, "place long, weight double, seen long").groupBy("place").agg((F.sum("weight") / F.sum("seen")).alias("weight"), F.sum("seen").alias("seen")).toArrow()
        model.weights[learned.column("place").to_numpy()] = learned.column("weight").to_numpy()
        read_in_all += learned.column("seen")[0].as_py() if len(learned) else 0
        known.destroy()
    return read_in_all


def train(texts: DataFrame, counts: DataFrame, rank_file: bytes) -> Scorer:
    """Fit classes, attention and shares on all of `texts`, encoded, whose counts are `counts`.

    What comes to the driver is bounded by the number of subwords.
    """
    units = subwords(rank_file)
    size = units.end + 1
    single, frequent_pairs, frequent = _top(counts, SUBWORD, size), _top(counts, PAIR, FREQUENT_PAIRS), _top(counts, WORD, FREQUENT_WORDS)
    total = np.zeros(size)
    total[single[0]] = single[1]
    pairs = counts.where(F.col("kind") == PAIR).select(F.expr(f"key div {size}").alias("before"), (F.col("key") % size).alias("after"), "n")
    top = attention.frequent_subwords(total).tolist()
    company = pairs.where(F.col("before").isin(top) | F.col("after").isin(top)).toArrow()
    classes = attention.subword_classes(total, *(company.column(c).to_numpy() for c in ("before", "after", "n")))
    groups = attention.SINGLE + attention.GROUPED
    of_class = texts.sparkSession.createDataFrame(pa.table({"after": np.arange(size), "class": classes}))
    place = F.col("before") * groups + F.col("class")
    followed = pairs.join(F.broadcast(of_class), "after").groupBy(place.alias("place")).agg(F.sum("n").alias("n")).toArrow()
    after = np.zeros(size * groups)
    after[followed.column("place").to_numpy()] = followed.column("n").to_numpy()
    after = after.reshape(size, groups)
    class_pairs = np.stack([np.bincount(classes, after[:, c], groups) for c in range(groups)], 1)
    model = attention.Attention(class_pairs)
    learn(texts, int(total.sum()), rank_file, classes, model)
    return Scorer(rank_file, model, attention.SubwordShares(classes, total, after, *frequent_pairs), frequent)


def score_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Score each row by a model of the rows outside the held-out fold.

    Returns doc_id, held_out, n_tokens (words and the end of the text), n_known
    (tokens that occur in training), train_tokens, base_score (add-one word
    frequencies) and score (the model's), both log10 probabilities. A-Z count as
    a-z. A null or empty text is its end alone. Rows with a null doc_id are held
    out. Repeated rows keep their rows.
    """
    slim = docs.select("doc_id", "text", held_out("doc_id").alias("held_out"))
    texts = settle(encoded(slim, rank_file), "subwords")
    learned = texts.where("not held_out")
    counts = settle(corpus_counts(learned, rank_file), "counts")
    of_words = counts.where(F.col("kind") == WORD)
    tokens, distinct = of_words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scorer = docs.sparkSession.sparkContext.broadcast(train(learned, counts, rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, units = scorer.value, subwords(rank_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 50):
                part = batch.slice(start, 50)
                packed = part.column("subwords").to_pylist()
                ids, lengths = unpack(packed), np.array([len(t) // 2 for t in packed])
                ends = np.cumsum(lengths)
                first, keys = units.word_keys(ids)
                logs = own.word_logs(keys)
                rare = np.flatnonzero(np.isnan(logs))
                of_text = first.searchsorted(ends - lengths)
                scores, place, pairs, shares = own.score(ids, lengths)

                def lists(places: np.ndarray, values: np.ndarray) -> pa.Array:
                    return pa.ListArray.from_arrays(pa.array(np.r_[0, places.searchsorted(ends)].astype(np.int32)), pa.array(values))

                columns = [
                    part.column("doc_id"), part.column("held_out"), part.column("row"),
                    pa.array(np.diff(of_text, append=len(first))),
                    pa.array(np.add.reduceat((logs > 0).astype(np.int64), of_text)),
                    pa.array(np.add.reduceat(np.nan_to_num(logs), of_text)),
                    pa.array(scores),
                    lists(first[rare], keys[rare]), lists(place, pairs.astype(np.int64)), lists(place, shares),
                ]
                yield pa.record_batch(columns, ["doc_id", "held_out", "row", "n_tokens", "n_known", "logs", "score", "rare", "pairs", "shares"])

    kind = slim.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, held_out boolean, row long, n_tokens long, n_known long, logs double, score double, rare array<long>, pairs array<long>, shares array<float>"
    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    scored = settle(numbered.mapInArrow(run, shape), "scores")
    rare_words = scored.select("row", F.lit(WORD).alias("kind"), F.explode("rare").alias("key"), F.lit(None).cast("float").alias("share"))
    rare_pairs = scored.select("row", F.explode(F.arrays_zip("pairs", "shares")).alias("p")).select(
        "row", F.lit(PAIR).alias("kind"), F.col("p.pairs").alias("key"), F.col("p.shares").alias("share")
    )
    is_word = F.col("kind") == WORD
    known = rare_words.unionAll(rare_pairs).join(counts, ["kind", "key"]).groupBy("row").agg(
        F.count_if(is_word).alias("more_known"),
        F.sum(F.when(is_word, F.log10(F.col("n") + 1))).alias("more_logs"),
        F.sum(F.when(~is_word, F.log10(1 + F.col("n") / F.col("share")))).alias("more_score"),
    )
    zero = F.lit(0)
    logs = F.col("logs") + F.coalesce("more_logs", zero)
    return scored.drop("rare", "pairs", "shares").join(known, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", zero)).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document beside its word-frequency score."""
    return score_documents(read_table(spark, folder, "documents"), read_ranks())
