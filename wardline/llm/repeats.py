"""Remove passages that an earlier document, or an earlier place, already has.

Any 20 consecutive words that occur earlier go.  Comparing every such window
across the corpus would move the corpus many times over, so recompression (Jez,
"Recompression: a simple and powerful technique for word equations", 2016) first
finds the windows that can have a copy at all.  In each round neighbouring
symbols merge into a longer one if the first belongs to one half of all symbols
and the second to the other half.  Halves and names depend on the symbols alone,
by hashing, so equal passages get equal symbols everywhere but at their ends,
without the tasks having to agree.

A symbol is formed under the sight of a few words around it.  A window that
contains a symbol together with those words, and whose symbol occurs nowhere
else, has no copy.  Only the other windows are compared, by hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.tables import documents

WINDOW_WORDS = 20
ROUNDS = 4
#: Shorter symbols recur by chance too often to tell anything.
SYMBOL_WORDS = 4
#: Words worked on at a time, more only for a longer document.
CHUNK_WORDS = 1 << 20

_FIRST, _SECOND, _THIRD = map(np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of pairs of numbers."""
    value = (first * _SECOND) ^ ((second + _THIRD) * _FIRST)
    value ^= value >> np.uint64(31)
    value *= _THIRD
    return value ^ (value >> np.uint64(29))


def symbols(words: np.ndarray, owner: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Name, start, end, and first and last seen word of each symbol after some rounds.

    ``words`` are hashes of the words of several documents in a row and ``owner``
    tells them apart.  Equal runs of words that include all a symbol has seen hold
    that symbol at the same place.  What reaches a document's edge counts as having
    seen a window beyond it.
    """
    name, start = words.copy(), np.arange(len(words))
    end = start + 1
    low, high = start.copy(), end.copy()
    for turn in range(rounds):
        first = _mixed(name, np.array([turn], np.uint64)) >> np.uint64(63) == 0
        whose = owner[start]
        joined = whose[1:] == whose[:-1]
        # A run of one symbol never merges within itself: both ends are of the same half.
        leads = np.append(first[:-1] & ~first[1:] & joined, False)
        follows = np.append(False, leads[:-1])
        # A symbol left alone has looked at the neighbour it might have merged with.
        right, left = first & ~leads, ~first & ~follows
        next_high = np.append(np.where(joined, high[1:], high[:-1] + WINDOW_WORDS), high[-1:] + WINDOW_WORDS)
        last_low = np.append(low[:1] - WINDOW_WORDS, np.where(joined, low[:-1], low[1:] - WINDOW_WORDS))
        new_high, new_low = np.where(right, np.maximum(high, next_high), high), np.where(left, np.minimum(low, last_low), low)
        at = np.nonzero(leads)[0]
        name[at] = _mixed(name[at], name[at + 1])
        end[at] = end[at + 1]
        new_high[at] = np.maximum(high[at], high[at + 1])
        new_low[at] = np.minimum(low[at], low[at + 1])
        kept = ~follows
        name, start, end, low, high = name[kept], start[kept], end[kept], new_low[kept], new_high[kept]
    return name, start, end, low, high


def telling_symbols(words: np.ndarray, owner: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Name, start, and first and last seen word of the symbols that a window can hold with all they saw."""
    if not len(words):
        return words, *(np.zeros(0, np.int64),) * 3
    name, start, end, low, high = symbols(words, owner)
    told = (high - low <= window) & (end - start >= min(SYMBOL_WORDS, window // 4))
    return name[told], start[told], low[told], high[told]


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """A hash of every run of ``window`` words, by the word it starts at."""
    total = np.zeros(max(len(words) - window + 1, 0), np.uint64)
    for offset in range(window):
        total = total * _FIRST + words[offset : offset + len(total)]
        total ^= total >> np.uint64(32)
    return total


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Documents in groups: rows and ids, marked places, word hashes, owner of each word, first word of each document."""

    def group(held: list[tuple]) -> tuple:
        counts = [len(hashes) for *_, hashes in held]
        firsts = np.cumsum([0, *counts])
        return (np.array([doc[:2] for doc in held], np.int64), [doc[2] for doc in held],
                np.concatenate([doc[3] for doc in held]), np.repeat(np.arange(len(held)), counts), firsts)

    held, size = [], 0
    for batch in batches:
        marks = batch.column(3) if batch.num_columns > 3 else [None] * batch.num_rows
        for row, doc_id, text, mark in zip(*batch.columns[:3], marks):
            found = (text.as_py() or b"").split()
            if doc_id.as_py() is None or not found:
                continue
            places = mark.values.to_numpy(zero_copy_only=False) if mark is not None and mark.is_valid else None
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
            held.append((row.as_py(), doc_id.as_py(), places, hashes))
            size += len(found)
            if size >= CHUNK_WORDS:
                yield group(held)
                held, size = [], 0
    if held:
        yield group(held)


def _one_of_each(key: np.ndarray, doc: np.ndarray, at: np.ndarray, with_first: bool) -> pa.RecordBatch:
    """Rows for a comparison by key across tasks; ``doc`` has the row and the id of each key's document.

    Of equal keys only the first row keeps it.  The others are known to have an
    earlier copy: they get a key of their own and the complement of their place.
    A key that fills the corpus thus sends one row per chunk of words.  With
    ``with_first``, the first row is also sent as known to have a copy.
    """
    row, doc_id = doc.T
    order = np.lexsort((at, row, doc_id, key))
    same = key[order[1:]] == key[order[:-1]]
    copy = np.append(False, same)[: len(key)]
    known = copy | np.append(same, False)[: len(key)] if with_first else copy
    # In the order of the text, neighbours share their document and compress well.
    first, known = np.sort(order[~copy]), np.sort(order[known])
    own = _mixed(row[known].view(np.uint64), at[known].astype(np.uint64))
    sent = np.concatenate([first, known])
    keys = np.concatenate([key[first], own]).view(np.int64)
    places = np.concatenate([at[first], ~at[known]])
    return pa.record_batch([pa.array(keys), pa.array(doc_id[sent]), pa.array(row[sent]), pa.array(places, pa.int32())],
                           ["key", "doc_id", "row", "at"])


def _symbol_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for docs, _, words, owner, firsts in _chunks(batches):
        name, start, _, _ = telling_symbols(words, owner, window)
        whose = owner[start]
        yield _one_of_each(name, docs[whose], start - firsts[whose], with_first=True)


def _window_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for docs, marks, words, owner, firsts in _chunks(batches):
        name, start, low, high = telling_symbols(words, owner, window)
        shared = np.zeros(len(words) + 1, bool)
        for first, places in zip(firsts, marks):
            if places is not None:
                shared[first + places] = True
        single = ~shared[start]
        # Windows from high - window to low hold all that the symbol saw.
        steps = np.zeros(len(words) + window + 1, np.int64)
        np.add.at(steps, np.maximum(high[single] - window, 0), 1)
        np.add.at(steps, low[single] + 1, -1)
        hashes = window_hashes(words, window)
        open_windows = (np.cumsum(steps)[: len(hashes)] == 0) & (owner[: len(hashes)] == owner[len(words) - len(hashes) :])
        at = np.nonzero(open_windows)[0]
        yield _one_of_each(hashes[at], docs[owner[at]], at - firsts[owner[at]], with_first=False)


def _shared_rows(batches: Iterator[pa.RecordBatch], with_first: bool) -> Iterator[pa.RecordBatch]:
    """Places whose key stands at another place too; they come sorted by key, document and place."""
    key = first_row = first_at = None
    told = True
    for batch in batches:
        keys, rows, ats = (batch.column(i).to_numpy() for i in range(3))
        if not len(keys):
            continue
        if key is not None:  # goes on from the last batch
            keys, rows, ats = np.append(key, keys), np.append(first_row, rows), np.append(first_at, ats)
        new = np.append(True, keys[1:] != keys[:-1])
        lead = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
        later = (rows != rows[lead]) | (ats != ats[lead])
        found = later | (ats < 0)
        if with_first:
            heads = np.unique(lead[later])
            found[heads[(heads > 0) | (key is None) | (not told)]] = True
        if key is not None:
            found[0] = with_first and bool(found[0]) and not told
        yield pa.record_batch([pa.array(rows[found]), pa.array(np.where(ats < 0, ~ats, ats)[found], pa.int32())], ["row", "at"])
        last = int(lead[-1])
        told = bool(later[last:].any()) or (last == 0 and key is not None and told)
        key, first_row, first_at = keys[last], rows[last], ats[last]


def _shared_places(rows: DataFrame, with_first: bool) -> DataFrame:
    """``row, places``: where a document's keys stand elsewhere too, or only where they stand earlier."""
    found = (
        rows.repartition("key")
        .sortWithinPartitions("key", "doc_id", "row", "at")
        .select("key", "row", "at")
        .mapInArrow(partial(_shared_rows, with_first=with_first), "row long, at int")
    )
    return found.groupBy("row").agg(F.collect_list("at").alias("places"))


def _digests(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, places in zip(batch.column(1), batch.column(2)):
            words = (text.as_py() or b"").split()
            kept = words
            if places.is_valid:
                steps = np.zeros(len(words) + 1, np.int64)
                starts = np.unique(places.values.to_numpy(zero_copy_only=False))
                starts = starts[starts + window <= len(words)]
                steps[starts] += 1
                np.subtract.at(steps, starts + window, 1)
                kept = [word for word, covered in zip(words, np.cumsum(steps)) if not covered]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.record_batch(
            [batch.column(0), *(pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.binary())))],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each text without the passages that stand earlier.

    Words are what ASCII white space divides; ``kept`` joins the remaining ones
    with single spaces, as UTF-8.  A word goes if any ``window`` words around it
    also start earlier: in a document with a smaller id, or further up in the same
    one.  Null and blank texts have no words.  Documents without an id stay whole
    and take no part; rows that repeat an id are documents of their own, one after
    the other.  An empty table gives an empty result; other columns play no part.
    """
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).cast("binary").alias("text"),
    )
    # One shuffle of the texts serves both joins, so a row has the same number everywhere.
    texts = numbered.repartition("row")
    rows = "key long, doc_id long, row long, at int"
    shared = _shared_places(texts.mapInArrow(partial(_symbol_rows, window=window), rows), with_first=True)
    marked = texts.join(shared.hint("merge"), "row", "left")
    repeated = _shared_places(marked.mapInArrow(partial(_window_rows, window=window), rows), with_first=False)
    return texts.join(repeated.hint("merge"), "row", "left").drop("row").mapInArrow(
        partial(_digests, window=window), "doc_id long, n_words long, n_removed long, kept binary"
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What the whole ``documents`` table keeps once repeated passages of 20 words are gone."""
    return without_repeats(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
