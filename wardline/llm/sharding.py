"""Shards of nearly equal bytes by range partitioning at sampled splitters.

Records are ordered by a hash of their text, so equal texts lie side by side and
usually stay in one shard.  A size-weighted sample of that order gives the
splitters of many narrow ranges.  Ranges that still hold too many bytes are
sampled again and subdivided, inside one text if need be, so a text that fills a
third of the table is spread over several shards.  Consecutive ranges then fill
the shards.
"""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.tables import documents
from wardline.session import reliable_checkpoint

SHARDS = 16
#: Ranges aimed at for each shard; a shard's bytes are off by about one range.
RANGES_PER_SHARD = 64
#: A range of more than this many times its fair share is subdivided.
OVERFULL = 2.0
SAMPLING_SEED = 7

LOWEST = -(1 << 63)


def _range_of(splitters: list[tuple[int, int]]) -> Column:
    """The number of the range a record's (text_key, tie) falls in."""

    @F.pandas_udf("int")
    def place(key: pd.Series, tie: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(splitters, pair) for pair in zip(key, tie)], dtype="int32")

    return place("text_key", "tie")


def _sampled_splitters(records: DataFrame, bytes_each: float, seed: int) -> set[tuple[int, int]]:
    """Splitters about every ``bytes_each`` bytes, from a sample that takes larger records more often.

    A record is drawn with a probability of its size over ``bytes_each``, so the
    sample has about one record per range however many records there are.  The
    first record drawn of a text starts a range before that text; more draws of
    the same text split inside it.
    """
    draw = F.shiftrightunsigned(F.xxhash64("text_key", "tie", F.lit(seed)), 11) / F.lit(float(1 << 53))
    drawn = records.where(draw < F.col("size") / F.lit(bytes_each)).select("text_key", "tie").distinct()
    splitters: set[tuple[int, int]] = set()
    last = None
    for key, tie in sorted((row.text_key, row.tie) for row in drawn.collect()):
        splitters.add((key, tie if key == last else LOWEST))
        last = key
    return splitters


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text",
                   ranges_per_shard: int = RANGES_PER_SHARD) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one, shards hold nearly equal sums of
    it, and ``slot`` counts from 0 without gaps in each shard.  A null text counts
    as an empty one.  Rows that repeat an id and text are placed one by one.  An
    empty table gives an empty result; other columns play no part.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = reliable_checkpoint(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_key"),
            # Spreads copies of one text evenly, even if they share their id too.
            F.xxhash64(F.col(id_col), F.monotonically_increasing_id(), F.lit(SAMPLING_SEED)).alias("tie"),
        )
    )
    total = records.agg(F.sum("size")).first()[0] or 0
    fair = max(1.0, total / (shards * ranges_per_shard))
    splitters = _sampled_splitters(records, fair, SAMPLING_SEED)
    while True:
        ranged = records.withColumn("range", _range_of(sorted(splitters)))
        held = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        overfull = held.where((F.col("bytes") > OVERFULL * fair) & (F.col("rows") > 1)).select("range")
        full = [row[0] for row in overfull.collect()]
        inside = ranged.where(F.col("range").isin(full)) if full else None
        more = _sampled_splitters(inside, fair / 4, SAMPLING_SEED + len(splitters)) - splitters if full else set()
        if not more:
            break
        splitters |= more
    # One row per range, so these windows see about shards * ranges_per_shard rows.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("bytes").over(before), F.lit(0)) + F.col("bytes") / 2
    dealt = held.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(max(total, 1)))).cast("int"))
    within = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.select("range", "shard", F.coalesce(F.sum("rows").over(within), F.lit(0)).alias("first_slot"))
    order = Window.partitionBy("range").orderBy("text_key", "tie")
    return (
        ranged.withColumn("place", F.row_number().over(order) - 1)
        .join(starts, "range")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot"))
    )


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` as Parquet with one folder per shard of ``placed``; ids must be unique."""
    shard = placed.select(F.col("doc_id").alias(id_col), "shard")
    docs.drop("shard").join(shard, id_col).repartition("shard", F.pmod(F.xxhash64(id_col), F.lit(64))).write.partitionBy(
        "shard"
    ).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes over the whole ``documents`` table.

    ``grown_shard`` is null: byte ranges move when the number of shards changes.
    """
    return shard_by_bytes(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
