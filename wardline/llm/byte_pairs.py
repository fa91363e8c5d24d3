"""Byte-level BPE: texts to token ids and back.

A text is split into pieces (words with their leading space, numbers, runs of
signs or white space), and each piece is merged on its own: as long as two
neighbouring parts make a token, the pair of the lowest rank is joined, the
leftmost first.  Most pieces repeat, so a task remembers the ids of those it has
met.  Every text is encoded where it is read: nothing is shuffled, and no
dictionary has to hold the words of the whole corpus.
"""

from __future__ import annotations

import base64
import json
import math
import os
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.tables import documents

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Where a text may be cut: contractions, words, numbers, signs and white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces whose ids a task remembers at a time, and the characters of the longest of them.
REMEMBERED_PIECES, REMEMBERED_LENGTH = 1 << 18, 64
#: Bytes of the longest piece whose merges are found by going over all its pairs.
SCANNED_LENGTH = 256
#: Characters of text whose ids are handed on together, unless one text is longer.
BLOCK_CHARACTERS = 1 << 22


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The byte strings of a rank file and their ranks; a token's id is its rank."""
    with open(path or default_ranks(), "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def _long_parts(piece: bytes, ranks: dict[bytes, int], below: float) -> list[bytes]:
    """The same for a long unbroken run: its merges wait in a heap, so that none is looked for twice."""
    size = len(piece)
    ends, before = [*range(1, size + 1)], [*range(-1, size - 1)]
    merges = [(rank, at, at + 2) for at in range(size - 1) if (rank := ranks.get(piece[at : at + 2], below)) < below]
    heapify(merges)
    while merges:
        _, start, end = heappop(merges)
        middle = ends[start]
        if not middle or middle == size or ends[middle] != end:
            continue  # one of the two parts has been merged otherwise
        ends[start], ends[middle] = end, 0
        if end < size:
            before[end] = start
            if (rank := ranks.get(piece[start : ends[end]], below)) < below:
                heappush(merges, (rank, start, ends[end]))
        if start and (rank := ranks.get(piece[before[start] : end], below)) < below:
            heappush(merges, (rank, before[start], end))
    return [piece[start:end] for start, end in enumerate(ends) if end]


def merged_parts(piece: bytes, ranks: dict[bytes, int], below: float = math.inf) -> list[bytes]:
    """The tokens that merging leaves of ``piece``, by all merges or only those of a rank ``below`` a limit."""
    if len(piece) > SCANNED_LENGTH:
        return _long_parts(piece, ranks, below)
    rank, cuts = ranks.get, [*range(len(piece) + 1)]
    pairs = [rank(piece[at : at + 2], math.inf) for at in range(len(piece) - 1)]
    while pairs and (least := min(pairs)) < below:
        at = pairs.index(least)
        del pairs[at], cuts[at + 1]
        if at:
            pairs[at - 1] = rank(piece[cuts[at - 1] : cuts[at + 1]], math.inf)
        if at < len(pairs):
            pairs[at] = rank(piece[cuts[at] : cuts[at + 2]], math.inf)
    return [piece[start:end] for start, end in pairwise(cuts)]


def halves(piece: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge makes ``piece``: what all merges of lower rank leave of it."""
    parts = merged_parts(piece, ranks, ranks[piece])
    if len(parts) != 2:
        raise ValueError(f"no merges lead to the token {piece!r}")
    return parts[0], parts[1]


class PieceIds(dict):
    """The ids of pieces of text as little-endian 32-bit numbers, merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = b"".join(self.ranks[part].to_bytes(4, "little") for part in merged_parts(piece.encode(), self.ranks))
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def _encoder(ranks: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, ids_of = regex.compile(PIECES).findall, PieceIds(ranks).__getitem__

        def block() -> pa.RecordBatch:
            ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype=np.int32)
            tokens = np.frombuffer(b"".join(packed), "<u4").astype(np.int32)
            arrays = [pa.array(doc_ids, pa.int64()), pa.ListArray.from_arrays(ends, tokens), pa.array(packed, pa.binary())]
            return pa.record_batch(arrays, ["doc_id", "tokens", "ids"])

        doc_ids, packed, length = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = (text.as_py() or b"").decode("utf-8", "replace")
                doc_ids.append(doc_id)
                packed.append(b"".join(map(ids_of, find(text))))
                length += len(text)
                if length >= BLOCK_CHARACTERS:
                    yield block()
                    doc_ids, packed, length = [], [], 0
        if doc_ids:
            yield block()

    return encoded


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, tokens, ids`` for every row of ``docs``: the token ids of its whole text.

    ``tokens`` is an array of numbers, ``ids`` the same as little-endian unsigned
    32-bit numbers.  Null and empty texts have no tokens; repeated rows and null
    ids stay as they are; other columns of ``docs`` play no part.  A vocabulary
    with a token that no merges lead to is refused.
    """
    for piece in ranks:
        if len(piece) > 1:
            halves(piece, ranks)
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return narrow.mapInArrow(_encoder(ranks), "doc_id long, tokens array<int>, ids binary")


def decoded(tokens: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of token ids stands for: the byte strings of the ids, one after another."""
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = base64.b64encode(piece).decode()
    literal = F.from_json(F.lit(json.dumps(pieces)), "array<binary>")
    # Text functions join bytes as they are, whether they read as text or not.
    return F.array_join(F.transform(tokens, lambda token: F.get(literal, token).cast("string")), "").cast("binary")


def document_ids(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Token counts and digests of the whole ``documents`` table, encoded and decoded again."""
    ranks = read_ranks(path)
    tokens = encode(documents(spark, folder), ranks)
    return tokens.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2(decoded(F.col("tokens"), ranks), 256).alias("decoded_sha256"))
