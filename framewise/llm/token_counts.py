"""Count tokens of a byte-level BPE with word ends, without building the tokens.

Each distinct pre-token is a run of symbols in one flat numpy array. In every
round each run merges all occurrences of its own lowest-ranked pair at once;
runs without a mergeable pair leave. What is left of a run is its token count.
Merging all occurrences at once equals merging them one by one because no
merge can create a pair of lower rank than its own (checked on loading).
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm.common import read_table

TOKEN_LIMIT = 2048
NONE = np.iinfo(np.int64).max
KEPT_COUNTS = 400_000  # distinct words whose counts a Python worker remembers


class MergeTable:
    """Vocabulary and merge ranks as sorted arrays."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        self.vocab = vocab
        self.size = max(vocab.values()) + 1
        made: set[str] = set()
        for left, right in merges:
            if left + right in made:
                raise ValueError(f"two merges make {left + right!r}")
            for part in (left, right):
                if len(part.removesuffix("</w>")) > 1 and part not in made:
                    raise ValueError(f"{part!r} is merged before it is made")
            made.add(left + right)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.made = np.array([vocab[a + b] for a, b in merges], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; NONE where the pair never merges."""
        if not len(self.keys):
            return np.full(len(left), NONE)
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def count(self, runs: list[list[int]]) -> np.ndarray:
        """Symbols that survive in each run once nothing merges any more."""
        lengths = np.array([len(r) for r in runs], np.int64)
        symbols = np.fromiter((s for r in runs for s in r), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(runs)), lengths)
        left = lengths.copy()
        while len(symbols) > 1:
            rank = np.full(len(symbols), NONE)
            rank[:-1] = self.rank(symbols[:-1], symbols[1:])
            rank[:-1][owner[:-1] != owner[1:]] = NONE
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(owner)])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            chosen = (rank == lowest) & (lowest != NONE)
            # Of overlapping pairs (as in "aaa") the leftmost, third, ... merge.
            at = np.flatnonzero(chosen)
            fresh = np.r_[True, np.diff(at) > 1] if len(at) else np.zeros(0, bool)
            run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            if not len(at):
                break
            symbols[at] = self.made[rank[at]]
            left -= np.bincount(owner[at], minlength=len(left))
            keep = lowest != NONE
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return left


class TokenCounter:
    """Counts tokens of whole texts as the tokenizers library gives them."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.table = MergeTable(spec["model"]["vocab"], merges)
        self.end = spec["model"]["end_of_word_suffix"] or ""
        library = Tokenizer.from_str(definition)
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        # Special strings inside a text are tokens of their own.
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.pretokens: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def _pretokens(self, piece: str) -> list[str]:
        word = piece.rstrip(",.")
        if word.isascii() and word.isalpha():
            return [word.lower(), piece[len(word):]] if len(word) < len(piece) else [word.lower()]
        return [t for t, _ in self.split(self.normalize(piece))]

    def _learn(self, pieces: list[str]) -> None:
        """Count the tokens of pieces not met before, merging each distinct pre-token once."""
        cut = [self._pretokens(p) for p in pieces]
        new = list({t for tokens in cut for t in tokens} - self.pretokens.keys())
        vocab, end = self.table.vocab, self.end
        runs = [[*map(vocab.__getitem__, t[:-1]), vocab[t[-1] + end]] for t in new]
        self.pretokens.update(zip(new, self.table.count(runs).tolist()))
        known = self.pretokens
        self.pieces.update((p, sum([known[t] for t in tokens])) for p, tokens in zip(pieces, cut))

    def count(self, texts: Iterable[str]) -> list[int]:
        """Tokens of each text. Cutting at spaces is safe: no pre-token holds white space."""
        split, extra = [], []
        for text in texts:
            found = self.special.findall(text)
            split.append((self.special.sub(" ", text) if found else text).split(" "))
            extra.append(len(found))
        if len(self.pieces) > KEPT_COUNTS:
            self.pieces.clear()
            self.pretokens.clear()
        self._learn(list(set().union(*split) - self.pieces.keys()))
        return [n + sum(map(self.pieces.__getitem__, pieces)) for n, pieces in zip(extra, split)]


@lru_cache(maxsize=2)
def counter(definition: str) -> TokenCounter:
    """One counter per Python worker, so distinct words are merged once."""
    return TokenCounter(definition)


def token_counts(docs: DataFrame, definition: str, slice_rows: int = 500) -> DataFrame:
    """doc_id, n_bytes and n_tokens of each row's whole text.

    `definition` is the JSON text of a tokenizer file. A null text counts as
    empty (0 bytes, 0 tokens); repeated rows and null ids each keep their row;
    other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(definition).count
        for batch in batches:
            for start in range(0, batch.num_rows, slice_rows):
                part = batch.slice(start, slice_rows)
                tokens = count(t or "" for t in part.column("text").to_pylist())
                yield pa.record_batch([part.column("doc_id"), part.column("n_bytes"), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    kind = sized.schema["doc_id"].dataType.simpleString()
    return sized.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of TOKEN_LIMIT."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    counted = token_counts(read_table(spark, folder, "documents"), definition)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
