"""SimHash fingerprints and groups of documents whose fingerprints nearly agree.

Fingerprints are compared exactly, in tiles.  The 64 bits are cut into four
quarters; two fingerprints that differ in at most ``radius`` bits have quarter
population counts that differ by at most ``radius`` in sum.  Fingerprints are
therefore filed under their four counts, and a tile only meets tiles whose
counts lie within the radius.  What is left is compared by exclusive-or and bit
counts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.components import label_groups
from wardline.llm.tables import documents
from wardline.session import reliable_checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints in a tile; two tiles make a quarter of a million pairs.
TILE = 512


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed number.

    A-Z is lower-cased, words are split at ASCII white space, and each run of
    ``shingle_words`` words votes with the bits of its XXH64, repeats included.
    A shorter text votes as a whole.  A null text and one without words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), map(b" ".join, shingles)), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start : start + 65536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every text, one row per input row."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return narrow.mapInArrow(each, "doc_id long, bits long")


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two tiles whose fingerprints differ in at most ``radius`` bits."""
    # Of a signed number, numpy counts the bits of its absolute value.
    differing = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64)[None, :])
    rows, columns = np.nonzero(differing <= radius)
    return rows, columns


def spanning_links(rows: np.ndarray, columns: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``count`` links that connect the same positions as all the given pairs."""
    label = np.arange(count)
    while True:
        least = np.minimum(label[rows], label[columns])
        lower = label.copy()
        np.minimum.at(lower, rows, least)
        np.minimum.at(lower, columns, least)
        lower = lower[lower]
        if np.array_equal(lower, label):
            moved = np.nonzero(label != np.arange(count))[0]
            return moved, label[moved]
        label = lower


def _tile_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile, others in zip(batch.column("tile"), batch.column("other")):
            left = tile.values.to_numpy(zero_copy_only=False)
            right = others.values.to_numpy(zero_copy_only=False)
            rows, columns = close_pairs(left, right, radius)
            if len(rows):
                both = np.concatenate([left, right])
                ends = spanning_links(rows, columns + len(left), len(both))
                yield pa.record_batch([pa.array(both[end]) for end in ends], ["first", "second"])


def links(prints: DataFrame, radius: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """``first, second``: pairs of distinct ``bits`` that connect all fingerprints within ``radius``.

    Every pair of tiles reports a spanning set of its close pairs, so a large
    group of near copies gives links in proportion to its size, not its square.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("bits", 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]
    filed = prints.select("bits", F.array(*quarters).alias("counts"))
    # At most 17^4 combinations of counts exist, whatever the number of fingerprints.
    tiles = filed.groupBy("counts").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("tiles"))
    filled = (
        filed.join(F.broadcast(tiles), "counts")
        .groupBy("counts", F.pmod(F.xxhash64("bits"), "tiles").cast("int").alias("part"))
        .agg(F.collect_list("bits").alias("tile"))
    )
    # Each pair of count combinations is met from one side only.
    near = [step for step in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, step)) <= radius]
    steps = F.array(*(F.array(*map(F.lit, step)) for step in near if step >= (0, 0, 0, 0)))
    asking = (
        filled.withColumn("step", F.explode(steps))
        .select("counts", "part", F.col("tile").alias("other"),
                F.zip_with("counts", "step", lambda count, step: count + step).alias("target"))
        .join(F.broadcast(tiles.withColumnRenamed("counts", "target")), "target")
        .withColumn("target_part", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .where((F.col("counts") != F.col("target")) | (F.col("part") <= F.col("target_part")))
        .select(F.col("target").alias("counts"), F.col("target_part").alias("part"), "other")
    )
    pairs = filled.join(asking, ["counts", "part"]).select("tile", "other")
    return pairs.mapInArrow(partial(_tile_links, radius=radius), "first long, second long").where("first <> second")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id reachable over links.  Null, empty and
    blank texts share the fingerprint 0.  Rows without an id keep a null
    component unless another row of their group has one; an empty table gives an
    empty result; other columns of ``docs`` play no part.
    """
    prints = reliable_checkpoint(fingerprints(docs, id_col, text_col, shingle_words))
    members = label_groups(prints, "bits", links(prints.select("bits").distinct(), radius))
    return members.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(documents(spark, folder))
