"""Score texts for toxicity by their sentences, learning from document labels alone.

Labels say that a document is toxic, not where. Each sentence gets its own
probability, and a document is toxic unless all its sentences are harmless:
P = 1 - prod(1 - p_s). Training this noisy-or against document labels teaches
the sentence model, which then also points to the offending sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm.common import Memo, forgetting, read_table, utf8

THRESHOLD = 0.3
SAMPLE_ROWS = 6_000  # labelled rows of each class that training may use, at most about
FEATURES = 1 << 18
FOLDS, HELD_OUT_FOLD = 4, 2
EPOCHS = 12
LEAST_DOCUMENTS = 3  # a feature of fewer training documents keeps weight 0
SHRINKAGE = 3e-4
PUNCTUATION = b".,;:!?\"'()[]"
SENTENCE_END = re.compile(rb"[.!?]+(?=[\x20\x09-\x0D]|$)|[\n\r]")


def word_features(word: bytes) -> tuple[int, ...]:
    """Feature numbers of a word: itself and its first letters, which catch its other forms."""
    word = word.strip(PUNCTUATION)
    letters = word.decode("utf-8", "replace")
    parts = {word, *(letters[:n].encode() + b"*" for n in (4, 5, 6) if len(letters) > n)} if word else ()
    return tuple(xxhash.xxh32_intdigest(p) % FEATURES for p in parts)


def sentences(text: bytes) -> list[list[bytes]]:
    """The words of each sentence that has any, A-Z lowered."""
    return [found for part in SENTENCE_END.split(text.lower()) if (found := part.split())]


class NoisyOr:
    """Weights of sentence features; a document's score follows from its sentences'."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias
        self.words = Memo(lambda w: float(sum(weights[f] for f in word_features(w))))

    def sentence_scores(self, text: bytes) -> np.ndarray:
        self.words.trim()
        z = np.array([sum(map(self.words.__getitem__, s)) for s in sentences(text)]) + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    @staticmethod
    def combine(scores: np.ndarray) -> float:
        return float(-np.expm1(np.log1p(-np.minimum(scores, 1 - 1e-12)).sum()))


def fit(features: list[np.ndarray], lengths: list[np.ndarray], labels: np.ndarray, weights: np.ndarray) -> NoisyOr:
    """Minimise the weighted cross-entropy of document labels with Adam.

    `features[i]` lists the features of document i's sentences one after the
    other, `lengths[i]` how many each sentence has.
    """
    w, bias = np.zeros(FEATURES + 1), -6.0
    w[FEATURES] = bias
    mean, spread, step = np.zeros_like(w), np.zeros_like(w), 0
    held_by = np.bincount(np.concatenate([np.unique(f) for f in features]), minlength=FEATURES)
    used = np.append(held_by >= LEAST_DOCUMENTS, True)
    rng = np.random.default_rng(0)
    size = max(32, len(labels) // 24)
    for _ in range(EPOCHS):
        for chosen in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // size)):
            flat = np.concatenate([features[i] for i in chosen])
            per_sentence = np.concatenate([lengths[i] for i in chosen])
            owner = np.repeat(np.arange(len(chosen)), [len(lengths[i]) for i in chosen])
            sentence = np.repeat(np.arange(len(per_sentence)), per_sentence)
            z = np.bincount(sentence, w[flat], len(per_sentence)) + w[FEATURES]
            p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            harm = np.bincount(owner, np.logaddexp(0, z), len(chosen))  # -log P(no harmful sentence)
            slope = np.where(labels[chosen] == 1, -1 / np.expm1(np.clip(harm, 1e-6, 50)), 1.0) * weights[chosen]
            by_sentence = slope[owner] * p / weights[chosen].sum()
            gradient = np.bincount(flat, by_sentence[sentence], FEATURES + 1)
            gradient[FEATURES] = by_sentence.sum()
            gradient[:FEATURES] += SHRINKAGE * w[:FEATURES]
            gradient *= used
            step += 1
            mean = 0.9 * mean + 0.1 * gradient
            spread = 0.99 * spread + 0.01 * gradient**2
            w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return NoisyOr(w[:FEATURES].astype(np.float32), float(w[FEATURES]))


def held_out(doc_id: str) -> Column:
    """Whether a document's label is never learned from: a quarter, by the CRC-32 of its id."""
    fold = F.crc32(F.col(doc_id).cast("string")) % FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> NoisyOr:
    """Fit on labelled documents outside the held-out fold.

    Of each class about `sample_rows` rows at most are used, chosen by a hash
    of their id; the loss weighs them back to the class sizes. Null labels are
    left out. Without both classes every text scores about 0.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out("doc_id")).select("doc_id", "toxic").distinct()
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return NoisyOr(np.zeros(FEATURES, np.float32), -12.0)
    share = {label: min(1.0, sample_rows / n) for label, n in sizes.items()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    drawn = known.where(draw < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Memo(word_features)
        for batch in batches:
            seen.trim()
            flat, counts = [], []
            for text in utf8(batch, "text"):
                found = [[f for w in s for f in seen[w]] for s in sentences(text)]
                flat.append(np.array([f for s in found for f in s], np.int32).tobytes())
                counts.append(np.array([len(s) for s in found], np.int32).tobytes())
            yield pa.record_batch([batch.column("toxic"), pa.array(flat, pa.binary()), pa.array(counts, pa.binary())], ["toxic", "features", "lengths"])

    # About `sample_rows` ids of each class at most, so that no text is shuffled.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("toxic", "text")
    rows = sample.mapInArrow(run, "toxic int, features binary, lengths binary").toArrow()
    truth = rows.column("toxic").to_numpy()
    features, lengths = ([np.frombuffer(v.as_buffer(), np.int32) for v in rows.column(c)] for c in ("features", "lengths"))
    return fit(features, lengths, truth, np.where(truth == 1, 1 / share[1], 1 / share[0]))


@lru_cache(maxsize=1)
def _model(weights: bytes, bias: float) -> NoisyOr:
    return NoisyOr(np.frombuffer(weights, np.float32), bias)


def score(docs: DataFrame, model: NoisyOr, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, score (0 to 1), predicted (1 from `threshold` on) and the offending sentences.

    `offending` lists sentences (numbered from 0) whose own score reaches the
    threshold. Null and empty texts have no sentence and score 0. Repeated rows
    and null ids keep their rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.tobytes(), model.bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _model(*shared.value)
        for batch in forgetting(own.words, batches):
            found = [own.sentence_scores(t) for t in utf8(batch, "text")]
            scores = pa.array([own.combine(s) for s in found], pa.float64())
            places = pa.array([np.flatnonzero(s >= threshold).tolist() for s in found], pa.list_(pa.int32()))
            yield pa.record_batch([batch.column("doc_id"), scores, places], ["doc_id", "score", "offending"])

    slim = docs.select("doc_id", "text")
    kind = slim.schema["doc_id"].dataType.simpleString()
    scored = slim.mapInArrow(run, f"doc_id {kind}, score double, offending array<int>")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; `held_out` marks those whose labels were not learned from."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, read_table(spark, folder, "labels"))
    return score(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted", "offending")
