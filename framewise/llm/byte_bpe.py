"""Encode whole texts with a byte-level BPE vocabulary of ranks, and decode the ids.

The tokenizers library works on characters, so each byte stands for one
printable character. A rank file merges any two neighbours whose bytes join to
a ranked token; the library wants pairs, so every split of a token into two
earlier tokens becomes a merge, in rank order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm.common import read_table

KEPT_PIECES = 500_000  # distinct pieces whose ids a Python worker remembers
PIECES_TOGETHER = 50  # new pieces that the library encodes as one text
UINT32 = np.dtype("<u4")


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 itself, the rest from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class ByteVocabulary:
    """The tokens of a rank file as characters and, by the reversed byte table, as bytes."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        characters = byte_characters()
        self.ranks = {"".join(map(characters.__getitem__, base64.b64decode(token))): int(rank) for token, rank in lines}
        byte_of = {c: b for b, c in enumerate(characters)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for spelled, rank in self.ranks.items():
            self.tokens[rank] = bytes(map(byte_of.__getitem__, spelled))
        self.lengths = np.array([len(t) for t in self.tokens])

    def decode(self, ids: bytes) -> bytes:
        """The bytes of a text. Characters that several tokens share come together again."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, UINT32).tolist()))

    def offsets(self, ids: bytes) -> list[tuple[int, int]]:
        """Start and end character of each token; tokens that share a character both cover it."""
        raw = np.frombuffer(self.decode(ids), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.lengths[np.frombuffer(ids, UINT32)])
        starts = np.r_[0, ends[:-1]].astype(int) if len(ends) else ends
        return list(zip(character[starts].tolist(), (character[ends - 1] + 1).tolist()))


class ByteBPE(ByteVocabulary):
    """Encodes texts too. Only this part needs the library and its merges, which take most of the memory."""

    def __init__(self, rank_file: bytes):
        from tokenizers import Tokenizer, models, pre_tokenizers

        super().__init__(rank_file)
        ranks, merges = self.ranks, []
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            for cut in range(1, len(token)):
                left, right = token[:cut], token[cut:]
                if ranks.get(left, rank) < rank and ranks.get(right, rank) < rank:
                    merges.append((left, right))
        self.tokenizer = Tokenizer(models.BPE(ranks, merges))
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.known: dict[str, bytes] = {}

    @staticmethod
    def pieces(text: str) -> list[str]:
        """Cut a text before each space that a word follows; no token spans such a place."""
        first, *rest = text.split(" ")
        pieces = [first]
        for part in rest:
            if part and not part[0].isspace():
                pieces.append(" " + part)
            else:
                pieces[-1] += " " + part
        return pieces

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces.

        Pieces that start with a space and a word may follow any other, so many
        go to the library as one text, and token lengths tell where each ends.
        """
        alone = [p for p in pieces if p[:1] != " " or p[1:2].isspace() or len(p) < 2]
        joint = list(set(pieces).difference(alone))
        together = ["".join(joint[at : at + PIECES_TOGETHER]) for at in range(0, len(joint), PIECES_TOGETHER)]
        found = self.tokenizer.encode_batch_fast(alone + together, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, UINT32), *(np.array(e.ids, UINT32) for e in found)])
        ordered = alone + joint
        ends = np.cumsum([len(p.encode()) for p in ordered])
        cuts = (4 * np.searchsorted(np.cumsum(self.lengths[ids]), ends, side="right")).tolist()
        raw = ids.tobytes()
        self.known.update((p, raw[a:b]) for p, a, b in zip(ordered, [0, *cuts], cuts))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        cut = [self.pieces(t) for t in texts]
        new = [p for p in set().union(*cut) if p not in self.known]
        for start in range(0, len(new), 10_000):
            self._learn(new[start : start + 10_000])
        return [b"".join(map(self.known.__getitem__, p)) for p in cut]


@lru_cache(maxsize=2)
def tokenizer(rank_file: bytes) -> ByteBPE:
    """One tokenizer per Python worker."""
    return ByteBPE(rank_file)


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> ByteVocabulary:
    """One vocabulary per Python worker that decodes."""
    return ByteVocabulary(rank_file)


SLICE_ROWS = 500
ENCODED, DECODED = "n_tokens long, ids binary", "decoded binary"


def _encode(batches: Iterator[pa.RecordBatch], own: ByteBPE) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            ids = own.encode([t or "" for t in part.column("text").to_pylist()])
            sizes = pa.array([len(i) // 4 for i in ids], pa.int64())
            yield pa.record_batch([part.column("doc_id"), sizes, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], own: ByteVocabulary) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            texts = [own.decode(ids or b"") for ids in part.column("ids").to_pylist()]
            yield pa.record_batch([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])


def _with_id(df: DataFrame, *columns: str) -> str:
    return ", ".join([f"doc_id {df.schema['doc_id'].dataType.simpleString()}", *columns])


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """doc_id, n_tokens and ids (binary: little-endian unsigned 32-bit) of each row.

    `rank_file` holds a base64 token and its rank per line. A null or empty text
    has no ids. Strings that look like special tokens are ordinary text.
    Repeated rows and null ids keep their rows; other columns are not read.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _encode(batches, tokenizer(rank_file)), _with_id(docs, ENCODED)
    )


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """The columns of `encode_documents` and `decoded`, the bytes that the ids stand for."""
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        lambda batches: _decode(batches, vocabulary(rank_file)), _with_id(encoded, ENCODED, DECODED)
    )


def encode_and_decode(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """The result of `encode_documents` and then `decode_documents`, with one Python worker a task instead of two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(rank_file)
        return _decode(_encode(batches, own), own)

    return docs.select("doc_id", "text").mapInArrow(run, _with_id(docs, ENCODED, DECODED))


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode each row; digests of its ids and of its decoded bytes."""
    return encode_and_decode(docs, read_ranks(tokenizer_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return round_trip(read_table(spark, folder, "documents"))
