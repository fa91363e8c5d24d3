"""Mix sources to target weights along a low-discrepancy schedule.

The mix is a sequence of slots of equal word counts.  Slot k falls on the k-th
golden-ratio point of the unit interval, and the interval is divided among the
sources by their shares, so every stretch of the mix holds each source in
nearly its share.  A source's documents are shuffled, laid end to end and cut
into blocks of a slot's size; its r-th slot takes its r-th block.  A source that
must give more words than it has starts over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.running import running_total, shuffled_bucket
from wardline.llm.tables import documents, numbered
from wardline.session import reliable_checkpoint

BLOCK_WORDS = 1024
#: No source gives more than this many times its own size.
MAX_REPEATS = 3
#: Weights of the sources in order, repeating.
WEIGHTS = (1, 2, 3)
SHUFFLE_SEED = 20240131

#: 2^31 over the golden ratio: steps of this size, modulo 2^31, spread evenly.
GOLDEN_STEP = 1327217885
#: The unit interval is also cut into cells, so that points meet sources by equality.
CELLS = 4096

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source_no, source, source_size, target, low, high`` for every source.

    ``sizes`` has a row per source with ``source`` and ``source_size``.  Sources
    in code-point order, null last, weigh 1, 2, 3, repeating, and share the sum
    of all sizes.  A target stops at ``MAX_REPEATS`` times its source's size and
    the excess goes to the others by weight: the common level is found by filling
    sources in the order in which they reach their limit.  ``low`` and ``high``
    bound the source's share of the unit interval.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    limits = (
        sizes.withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.get(weights, (F.col("source_no") - 1) % len(WEIGHTS)))
        .withColumn("limit", F.col("source_size") * MAX_REPEATS)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    everything = Window.partitionBy()
    filling = Window.orderBy("full_at", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(filling), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0))
    levels = limits.withColumn("level", left / open_weight)
    # Past the first source below its limit, too much counts as given away and the level only falls.
    common = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    target = F.least(F.col("limit").cast("double"), F.col("weight") * common)
    targets = levels.withColumn("target", F.coalesce(target, F.lit(0.0)))
    up_to = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    high = F.sum("target").over(up_to) / F.greatest(F.sum("target").over(everything), F.lit(1.0))
    return (
        targets.withColumn("high", high)
        .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0)))
        .select("source_no", "source", "source_size", "target", "low", "high")
    )


def _slots(spark: SparkSession, count: int, targets: DataFrame) -> DataFrame:
    """``source_no, block, slot``: the slots of the mix, numbered from 0 within their source."""
    point = (F.col("slot") % (1 << 31)) * GOLDEN_STEP % (1 << 31) / float(1 << 31)
    points = spark.range(count).withColumnRenamed("id", "slot").withColumn("point", point)
    spans = targets.where("high > low").select(
        "source_no", "low", "high",
        F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell"),
    )
    owned = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(spans, "cell")
        .where("point >= low and point < high")
        .select("source_no", "slot", F.shiftright("slot", 14).alias("stretch"))
    )
    return running_total(owned, "source_no", "stretch", ["slot"], F.lit(1), "block").select("source_no", "block", "slot")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        block_words: int = BLOCK_WORDS, row_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes, and the mix made of them.

    The first table has ``row, doc_id, size, source_size, target``, one row per
    row of ``docs``; ``row`` is what ``row_col`` holds, or a new number.  The second has ``position, row, doc_id, word_from, words``:
    which words of which document stand at which slot of the mix.  Each source
    gives its target, rounded to whole words.  Null texts have size 0 and appear
    only in the first table; a null source is a source of its own; rows that
    repeat an id are documents of their own.  An empty table gives two empty
    ones; other columns play no part.
    """
    spark = docs.sparkSession
    sized = reliable_checkpoint(
        docs.select(
            (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"),
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
        )
    )
    targets = reliable_checkpoint(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    placed = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "row", "doc_id", "size", "source_no", "source_size", "target"
    )
    order, bucket = shuffled_bucket("doc_id", F.lit(SHUFFLE_SEED))
    shuffled = placed.where("size > 0").withColumn("order", order).withColumn("bucket", bucket)
    laid = running_total(shuffled, "source_no", "bucket", ["order", "doc_id", "row"], F.col("size"), "begin")
    wanted = F.round("target").cast("long")
    passes = F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)))
    copies = (
        laid.select("*", passes.alias("pass"))
        .withColumn("from", F.col("begin") + F.col("pass") * F.col("source_size"))
        .withColumn("to", F.least(F.col("from") + F.col("size"), wanted))
        .where(F.col("from") < F.col("to"))
    )
    size = F.lit(block_words)
    blocks = F.explode(F.sequence(F.floor(F.col("from") / size), F.floor((F.col("to") - 1) / size)))
    pieces = (
        copies.select("*", blocks.alias("block"))
        .withColumn("piece_from", F.greatest("from", F.col("block") * size))
        .withColumn("piece_to", F.least("to", (F.col("block") + 1) * size))
    )
    total = sized.agg(F.sum("size")).first()[0] or 0
    count = -(-total // block_words)
    slots = _slots(spark, count, targets)
    # The points give a source its share of slots to within a few; blocks beyond them close the mix.
    mixed = pieces.join(slots, ["source_no", "block"], "left").select(
        F.coalesce("slot", F.col("block") + count).alias("position"),
        "row", "doc_id",
        (F.col("piece_from") - F.col("from")).alias("word_from"),
        (F.col("piece_to") - F.col("piece_from")).alias("words"),
    )
    return placed.select("row", "doc_id", "size", "source_size", "target"), mixed


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as often as the mix takes them, with the same columns.

    A document stands once for each time it is taken.  The one within which its
    source reaches its target is taken whole, so no text is cut.  Documents
    without words drop out.  Rows that repeat an id or have none are documents of
    their own.
    """
    stored = numbered(docs)
    placed, mixed = mix(stored, row_col="_row")
    taken = mixed.groupBy("row").agg(F.sum("words").alias("_taken"))
    words = placed.join(taken, "row").select(F.col("row").alias("_row"), "_taken", F.col("size").alias("_size"))
    copies = F.explode(F.sequence(F.lit(0), F.floor((F.col("_taken") - 1) / F.col("_size"))))
    return stored.join(words, "_row").withColumn("_copy", copies).select(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of the whole ``documents`` table takes from each document, and where they stand in it."""
    placed, mixed = mix(documents(spark, folder))
    taken = mixed.groupBy("row").agg(F.sum("words").alias("taken"), F.sort_array(F.collect_set("position")).alias("positions"))
    return placed.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.coalesce("positions", F.array()).alias("positions"),
    )
