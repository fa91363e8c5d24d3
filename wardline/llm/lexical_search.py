"""Ranked lexical search: the best documents of a corpus for each of a set of questions.

A first pass over the texts stores an index of the questions' terms: blocks of
documents with the terms they hold.  A second pass searches each block.  There a
term is a bitmap of documents, and bitmap operations part the documents by the
set of terms they match, the mask.  A mask has a highest score any of its
documents can reach; masks are taken up from the highest downwards, their
documents scored exactly, and the search of a question ends when no mask left
can reach its list.
"""

from __future__ import annotations

import heapq
import math
import string
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.tables import documents
from wardline.operators.ranking import top_k
from wardline.session import scratch_path
from wardline.sources.extracts import read_table

BEST = 50
#: Documents in a block of the index.
BLOCK = 8192
#: Documents of a mask's group that are scored without parting them further.
SCORED_AT_ONCE = 4
#: Questions, and bytes of their texts, that are searched in one pass.
QUESTIONS_AT_ONCE, BYTES_AT_ONCE = 10_000, 1 << 26

#: Every ASCII character but letters and digits parts terms; capitals A-Z count as small letters.
_TERM_BYTES = bytes.maketrans(
    bytes(byte for byte in range(128) if chr(byte) not in string.ascii_letters + string.digits) + string.ascii_uppercase.encode(),
    b" " * (128 - 62) + string.ascii_lowercase.encode())


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in their order, repeats included."""
    return (text or b"").translate(_TERM_BYTES).split()


def _indexed(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    doc_ids, lengths, ends, found, counts = [], [], [], [], []

    def block() -> pa.RecordBatch:
        whole = [pa.array([column], pa.list_(kind)) for column, kind in (
            (doc_ids, pa.int64()), (lengths, pa.int64()), (ends, pa.int32()), (found, pa.int32()), (counts, pa.int32()))]
        return pa.record_batch(whole, ["doc_ids", "lengths", "ends", "terms", "counts"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = terms(text.as_py())
            times = Counter(map(numbers.get, words))
            times.pop(None, None)
            doc_ids.append(doc_id)
            lengths.append(len(words))
            found += times.keys()
            counts += times.values()
            ends.append(len(found))
            if len(doc_ids) == BLOCK:
                yield block()
                doc_ids, lengths, ends, found, counts = [], [], [], [], []
    if doc_ids:
        yield block()


class Block:
    """Documents of the index, with the terms' bitmaps and highest gains."""

    def __init__(self, row: dict, weights: np.ndarray, documents: int, all_terms: int):
        self.doc_ids, self.ends, self.terms = row["doc_ids"], row["ends"], row["terms"]
        sizes = np.diff(self.ends, prepend=0)
        owners = np.repeat(np.arange(len(sizes)), sizes)
        lengths = np.repeat(50 + 50 * np.array(row["lengths"], np.int64) * documents // max(all_terms, 1), sizes)
        counts = row["counts"].astype(np.int64)
        self.gains = weights[self.terms] * (1_000_000_000 * counts // (1000 * counts + 20 * lengths))
        order = np.argsort(self.terms, kind="stable")
        numbers, starts = np.unique(self.terms[order], return_index=True)
        self.highest = dict(zip(numbers.tolist(), np.maximum.reduceat(self.gains[order], starts).tolist() if len(starts) else []))
        self.bitmaps = {}
        for number, held in zip(numbers.tolist(), np.split(owners[order], starts[1:])):
            bits = np.zeros(len(sizes), np.uint8)
            bits[held] = 1
            self.bitmaps[number] = int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
        self._gains: dict[int, dict[int, int]] = {}

    def score(self, at: int, question: list[int]) -> int:
        """The exact score of one document."""
        if at not in self._gains:
            own = slice(self.ends[at - 1] if at else 0, self.ends[at])
            self._gains[at] = dict(zip(self.terms[own].tolist(), self.gains[own].tolist()))
        own = self._gains[at]
        return sum(own[term] for term in question if term in own)

    def search(self, question: list[int], best: list[tuple]) -> None:
        """Bring this block's documents into ``best``, a heap of the question's best so far."""
        question = sorted((term for term in question if term in self.bitmaps), key=self.highest.__getitem__, reverse=True)
        anywhere = reduce(int.__or__, (self.bitmaps[term] for term in question), 0)
        # Groups of documents whose masks agree in their first terms, by the highest score still open to them.
        groups = [(-sum(self.highest[term] for term in question), 0, anywhere)]
        while groups:
            bound, parted, group = heapq.heappop(groups)
            if len(best) == BEST and -bound < best[0][0]:
                return
            if parted == len(question) or group.bit_count() <= SCORED_AT_ONCE:
                while group:
                    at = (group & -group).bit_length() - 1
                    group &= group - 1
                    doc_id = self.doc_ids[at]
                    entry = (self.score(at, question), doc_id is not None, -(doc_id or 0))
                    if entry[0] > 0:
                        (heapq.heappush if len(best) < BEST else heapq.heappushpop)(best, entry)
                continue
            term = question[parted]
            with_term = group & self.bitmaps[term]
            if with_term:
                heapq.heappush(groups, (bound, parted + 1, with_term))
            if group != with_term:
                heapq.heappush(groups, (bound + self.highest[term], parted + 1, group ^ with_term))


def _searched(batches: Iterator[pa.RecordBatch], questions: list[list[int]], weights: np.ndarray, documents: int,
              all_terms: int) -> Iterator[pa.RecordBatch]:
    best: list[list[tuple]] = [[] for _ in questions]
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: column[at].values.to_numpy(zero_copy_only=False) for name, column in zip(batch.schema.names, batch.columns)
                   if name != "doc_ids"}
            block = Block(row | {"doc_ids": batch.column("doc_ids")[at].as_py()}, weights, documents, all_terms)
            for question, own in zip(questions, best):
                block.search(question, own)
    rows = [(number, -minus if named else None, score) for number, own in enumerate(best) for score, named, minus in own]
    if rows:
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64()))]
        yield pa.record_batch(columns, ["question", "doc_id", "score"])


def _search_portion(docs: DataFrame, questions: DataFrame) -> DataFrame:
    """The ranked lists of questions that are few enough to go to every task."""
    spark = docs.sparkSession
    asked = [(row.item_id, list(dict.fromkeys(terms(bytes(row.text or b""))))) for row in questions.collect()]
    numbers = {term: number for number, term in enumerate(dict.fromkeys(term for _, own in asked for term in own))}
    path = scratch_path(spark, "search-index")
    kinds = "doc_ids array<long>, lengths array<long>, ends array<int>, terms array<int>, counts array<int>"
    docs.mapInArrow(partial(_indexed, numbers=numbers), kinds).write.parquet(path)
    index = spark.read.parquet(path)
    size = index.select(F.explode("lengths").alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holders = np.zeros(len(numbers), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * size[0] + 2) / (2 * held + 1))) for held in holders.tolist()], np.int64)
    search = partial(_searched, questions=[[numbers[term] for term in own] for _, own in asked], weights=weights,
                     documents=size[0], all_terms=size[1] or 0)
    found = index.mapInArrow(search, "question long, doc_id long, score long")
    ranked = top_k(found, ["question"], [F.desc("score"), F.asc_nulls_last("doc_id")], BEST, spread_col="doc_id")
    names = spark.createDataFrame([(number, item_id) for number, (item_id, _) in enumerate(asked)], "question long, item_id long")
    return ranked.join(F.broadcast(names), "question").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, questions: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the 50 best documents for each row of ``questions`` (item_id, text).

    Rare terms weigh more, repeats of a term count less and less, and long
    documents need more of them.  Documents without any term of a question are
    not in its list; equal scores go by ascending id, null ids last.  Null and
    empty texts match nothing; a question or document that stands twice is
    listed twice.  Questions are searched in as many passes as their number and
    size ask for.
    """
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    asked = questions.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    rows, size = asked.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    portions = 1 + max(rows // QUESTIONS_AT_ONCE, (size or 0) // BYTES_AT_ONCE)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(portions))
    return reduce(DataFrame.unionByName, (_search_portion(narrow, asked.where(part == number)) for number in range(portions)))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table ranked for every row of ``benchmark``."""
    return search(documents(spark, folder), read_table(spark, folder, "benchmark"))
