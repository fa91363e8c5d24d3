"""Tokenize documents and pack them into sequences of a fixed length.

Best-fit decreasing puts each piece, longest first, into the open sequence with
the least room that still holds it.  Which document a length belongs to plays no
part in that, so the packing is worked out once over the number of pieces of
each length, at most one number per token of a sequence, and every piece then
looks up its place by its rank among the pieces of its length.  The result is
the same as packing all pieces one after another in a single process.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardline.llm.running import running_total, shuffled_bucket
from wardline.llm.tables import documents
from wardline.session import reliable_checkpoint

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words a task remembers the token ids of.
REMEMBERED_WORDS = 500_000
#: Texts whose tokens are held before they are handed on.
TEXTS_AT_ONCE = 1000


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordIds(dict):
    """Token ids of words, worked out when a word is first looked up.

    For tokenizers whose pieces never span white space.  A word of Latin letters
    with closing punctuation, which is most of them, goes straight to the merge
    table; any other word takes the tokenizer's full path.  Ids are little-endian
    unsigned 32-bit numbers, one after another.
    """

    _PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS):
        super().__init__()
        self._remembered = remembered
        self._tokenizer = Tokenizer.from_str(definition)
        self._merge = self._tokenizer.model.tokenize
        self._parts: dict[str, bytes] = {"": b""}
        self._ids = [number.to_bytes(4, "little") for number in range(self._tokenizer.get_vocab_size())]
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = map(chr, range(0xC0, 0x100))
        self._bytes = {ord(letter): level.pre_tokenize_str(letter)[0][0] for letter in letters}

    def _part(self, part: str) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            merged = self._merge(part if part.isascii() else part.translate(self._bytes))
            ids = self._parts[part] = b"".join([self._ids[token.id] for token in merged])
        return ids

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if plain := self._PLAIN.fullmatch(text):
            letters, closing = plain.groups()
            ids = self._part(letters.lower()) + self._part(closing)
        else:
            ids = b"".join([self._ids[number] for number in self._tokenizer.encode(text, add_special_tokens=False).ids])
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole UTF-8 text."""
        if len(self) > self._remembered:
            self.clear()
            self._parts = {"": b""}
        return b"".join(map(self.__getitem__, text.split()))


def _narrowed(ids: bytes) -> bytes:
    return np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def _token_pieces(batches: Iterator[pa.RecordBatch], definition: str, length: int, compact: bool, remembered: int) -> Iterator[pa.RecordBatch]:
    encoder = WordIds(definition, remembered)
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "ids"]
    parts = (batch.slice(at, TEXTS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, TEXTS_AT_ONCE))
    for batch in parts:
        ids, rows = batch.column(0).to_pylist(), []
        for doc_id, text in zip(ids, batch.column(1)):
            tokens = encoder.encode(text.as_py() or b"") + end
            for piece, at in enumerate(range(0, len(tokens), 4 * length)):
                rows.append((doc_id, piece, at // 4, _narrowed(tokens[at : at + 4 * length]) if compact else tokens[at : at + 4 * length]))
        if rows:
            types = (pa.int64(), pa.int32(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)


def token_pieces(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text", compact: bool = False, remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """``doc_id, piece, start, ids``: the tokens of every text, cut only where longer than ``length``.

    A document's ids are those of its text followed by the end-of-document id, so
    a null or empty text gives one piece of one token.  ``ids`` holds them as
    little-endian unsigned 32-bit numbers, or 16-bit ones if ``compact``, which
    suits vocabularies of up to 65,536 pieces.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return narrow.mapInArrow(
        partial(_token_pieces, definition=definition, length=length, compact=compact, remembered=remembered), "doc_id long, piece int, start long, ids binary"
    )


class OpenSequences:
    """Groups of open sequences by the room they have left, with a segment tree to find the tightest fit."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._groups: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self._filled = [False] * (2 * self._leaves)

    def _mark(self, room: int) -> None:
        node = room + self._leaves
        self._filled[node] = bool(self._groups[room])
        while node > 1:
            node //= 2
            self._filled[node] = self._filled[2 * node] or self._filled[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if count:
            self._groups[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        group = self._groups[room].pop()
        self._mark(room)
        return group

    def tightest(self, length: int) -> int | None:
        """The least room of ``length`` or more that any open sequence has."""
        node = length + self._leaves
        if self._filled[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self._filled[node + 1]:
                node += 1
                while node < self._leaves:
                    node = 2 * node if self._filled[2 * node] else 2 * node + 1
                return node - self._leaves
            node //= 2
        return None


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go: runs of ranks that share a pattern.

    ``counts`` has the number of pieces of each length.  In a row of the result,
    the piece of ``length`` with rank ``rank + i`` goes to sequence
    ``first + i // each`` at offset ``used + i % each * length``.
    """
    open_sequences, opened, runs = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, count = 0, counts[length]
        while rank < count:
            room = open_sequences.tightest(length)
            if room is None:
                new = -(-(count - rank) // (capacity // length))
                open_sequences.add(capacity, opened, new)
                opened += new
                continue
            first, sequences = open_sequences.take(room)
            each = room // length
            filled = min(sequences, (count - rank) // each)
            if filled:
                runs.append((length, rank, each, first, capacity - room))
                rank += filled * each
                open_sequences.add(room - each * length, first, filled)
            rest = count - rank
            if filled < sequences and 0 < rest < each:
                runs.append((length, rank, each, first + filled, capacity - room))
                rank = count
                open_sequences.add(room - rest * length, first + filled, 1)
                filled += 1
            open_sequences.add(room, first + filled, sequences - filled)
    return pd.DataFrame(runs, columns=["length", "rank", "each", "first", "used"], dtype="int64")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``doc_id``, a ``piece`` number and a ``length``.

    Sequences hold at most ``capacity`` tokens and their pieces leave no gaps.
    Lengths lie between 1 and ``capacity``.  Rows that repeat are packed one by
    one; an empty table gives an empty result.
    """
    counts = {row[0]: row[1] for row in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    runs = best_fit_decreasing(counts, capacity)
    starts = (runs["length"] * (1 << 44) + runs["rank"]).to_numpy()
    by_start = np.argsort(starts, kind="stable")
    starts, each, first, used = (x[by_start] for x in (starts, *(runs[c].to_numpy() for c in ("each", "first", "used"))))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = length.to_numpy() * (1 << 44) + rank.to_numpy()
        run = np.searchsorted(starts, at, side="right") - 1
        past = at - starts[run]
        return pd.DataFrame({"sequence_id": first[run] + past // each[run],
                             "offset": used[run] + past % each[run] * length.to_numpy()})

    order, bucket = shuffled_bucket("doc_id", "piece")
    ranked = running_total(pieces.withColumn("_order", order).withColumn("_bucket", bucket), "length", "_bucket",
                           ["_order", "doc_id", "piece"], F.lit(1), "_rank")
    placed = ranked.withColumn("_place", place(F.col("length").cast("long"), F.col("_rank").cast("long")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def document_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every token of the whole ``documents`` table stands in sequences of 2048 tokens."""
    pieces = token_pieces(documents(spark, folder), tokenizer).select(
        "doc_id", "piece", "start",
        F.expr("cast(octet_length(ids) div 4 as bigint)").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
    )
    return pack(reliable_checkpoint(pieces))
