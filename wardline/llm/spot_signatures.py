"""Document fingerprints from spot signatures.

After Theobald et al., "SpotSigs: Robust and Efficient Near Duplicate Detection
in Large Web Collections" (2008): each common word in a text anchors a signature,
made of that word and the next content words.  Running text is full of such
spots, while menus and lists have few, so the set of signatures describes what
a page says.  Two texts are as alike as their sets (Jaccard).

Sets that differ much in length cannot be alike.  The search for near-duplicates
therefore files sets by length, in bands so wide that alike sets lie in the same
band or in neighbouring ones, and only compares sets of such bands that share a
signature among their rarest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.components import label_groups
from wardline.session import reliable_checkpoint

#: Common words of the corpus languages (English, German, French, Spanish).
ANCHORS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "was", "with", "on", "as", "are", "this", "be", "by", "it", "at", "from",
    "der", "die", "das", "und", "zu", "den", "ein", "eine", "von", "mit", "dem", "ist", "des", "im", "nicht",
    "le", "la", "les", "de", "et", "un", "une", "du", "que", "qui", "est", "dans", "pour", "par", "sur",
    "el", "los", "las", "y", "en", "una", "por", "con", "para", "del", "se", "al", "no", "su",
)
CHAIN_WORDS = 2
#: Near-duplicates share at least this part of their signatures.
LIKENESS = 0.8
#: White space and the punctuation around words.
BETWEEN_WORDS = r"[\x20\x09-\x0D.,;:!?()\x22]+"


def signatures(docs: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add ``out``: the sorted hashes of the text's distinct spot signatures.

    A text without a spot, such as a short or an empty one, has one signature made
    of the whole text, so different texts stay different.  A null text counts as
    an empty one.  All other columns stay as they are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words, spots, content = (f"_{out}_{name}" for name in ("words", "spots", "content"))
    anchors = [F.lit(anchor) for anchor in ANCHORS]

    def chain(spot: Column, before: Column) -> Column:
        # As many content words lie before a spot as words do, less the spots among them.
        first = spot["at"] - before
        following = F.slice(content, first + 1, CHAIN_WORDS)
        return F.when(F.size(following) == CHAIN_WORDS, F.xxhash64(spot["word"], following))

    marked = (
        docs.withColumn(words, F.split(F.lower(text), BETWEEN_WORDS))
        .withColumn(spots, F.filter(
            F.transform(words, lambda word, at: F.when(word.isin(*anchors), F.struct(word.alias("word"), at.alias("at")))),
            lambda spot: spot.isNotNull()))
        .withColumn(content, F.filter(words, lambda word: ~word.isin(*anchors)))
    )
    found = marked.withColumn(out, F.array_sort(F.array_distinct(F.array_compact(F.transform(spots, chain)))))
    return found.withColumn(out, F.when(F.size(out) > 0, F.col(out)).otherwise(F.array(F.xxhash64(text)))).drop(words, spots, content)


def fingerprint(signature_set: Column) -> Column:
    """A short name for a set of signatures: 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(F.xxhash64(signature_set)), 16, "0"))


def likeness(left: Column, right: Column, least: float = 0.0) -> Column:
    """The Jaccard likeness of two signature sets, from 0 to 1.

    Pairs that cannot reach ``least``, judging by the lengths of their sets alone,
    give 0 without a look at the members.
    """
    shorter, longer = F.least(F.size(left), F.size(right)), F.greatest(F.size(left), F.size(right))
    shared = F.size(F.array_intersect(left, right))
    jaccard = shared / (F.size(left) + F.size(right) - shared)
    return F.when(shorter / longer < F.lit(least), 0.0).otherwise(jaccard)


def _filed(sets: DataFrame, least: float) -> DataFrame:
    """``signature, band, home, node, size``: each set under its rarest signatures, in its own band of lengths and the next.

    Two sets that are alike share one of the signatures that would be left over if
    all others were shared, in any common order; the rarest first keeps lists short.
    """
    spread = sets.select("node", F.size("signatures").alias("size"), F.explode("signatures").alias("signature"))
    counts = spread.groupBy("signature").agg(F.count(F.lit(1)).alias("count"))
    ordered = spread.join(counts, "signature").groupBy("node", "size").agg(
        F.sort_array(F.collect_list(F.struct("count", "signature"))).alias("ordered"))
    left_over = (F.col("size") - F.ceil(F.col("size") * least - 1e-6) + 1).cast("int")
    band = F.floor(F.log("size") / (1.001 * max(-math.log(least), 1e-6))).cast("int")
    return (
        ordered.select("node", "size", band.alias("own"), F.explode(F.slice("ordered", F.lit(1), left_over)["signature"]).alias("signature"))
        .select("*", F.explode(F.array("own", F.col("own") + 1)).alias("band"))
        .select("signature", "band", (F.col("own") == F.col("band")).alias("home"), "node", "size")
    )


def _alike(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs ``first, second`` whose sets are alike, after a look at ``first_size`` and ``second_size``."""
    sizes = F.least("first_size", "second_size") / F.greatest("first_size", "second_size")
    possible = pairs.where(sizes >= least).select("first", "second").distinct()
    left = sets.select(F.col("node").alias("first"), F.col("signatures").alias("left"))
    right = sets.select(F.col("node").alias("second"), F.col("signatures").alias("right"))
    return (
        possible.join(left, "first").join(right, "second")
        .where(likeness(F.col("left"), F.col("right"), least) >= least)
        .select("first", "second")
    )


def links(sets: DataFrame, least: float = LIKENESS) -> DataFrame:
    """``first, second``: pairs of ``node`` that connect all sets whose likeness is ``least`` or more.

    ``sets`` has distinct ``node`` numbers with their ``signatures``.  The sets filed
    in one place are first compared with a single one of them, which joins most of a
    large group of near copies.  Pairs are then only formed where different groups
    still meet, so such a group never gives all its pairs.
    """
    filed = reliable_checkpoint(_filed(sets, least))
    place = ["signature", "band"]
    leaders = filed.groupBy(*place).agg(F.min(F.struct("node", "size")).alias("leader"))
    led = filed.join(leaders, place).where(F.col("node") != F.col("leader.node")).select(
        F.col("node").alias("first"), F.col("size").alias("first_size"),
        F.col("leader.node").alias("second"), F.col("leader.size").alias("second_size"))
    found = reliable_checkpoint(_alike(led, sets, least))

    nodes = sets.select(F.col("node").alias("doc_id"), "node")
    grouped = filed.join(label_groups(nodes, "node", found).select("node", F.col("component_id").alias("group")), "node")
    mixed = grouped.groupBy(*place).agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    meeting = grouped.join(mixed.select(*place), place, "left_semi")
    first, second = (
        meeting.select(*place, *(F.col(name).alias(f"{side}_{name}") for name in ("home", "node", "size", "group")))
        for side in ("first", "second"))
    rest = (
        first.where("first_home").join(second, place)
        .where("first_group <> second_group and (not second_home or first_node < second_node)")
        .select(F.col("first_node").alias("first"), "first_size", F.col("second_node").alias("second"), "second_size")
    )
    return found.union(_alike(rest, sets, least))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = LIKENESS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose signature sets have a likeness of ``least`` or more are linked;
    ``component_id`` is the smallest id reachable over links.  Null and empty texts
    are equal and form one group.  Rows without an id keep a null component unless
    another row of their group has one.  An empty table gives an empty result, and
    other columns of ``docs`` play no part.
    """
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = reliable_checkpoint(
        signatures(narrow, "text", "signatures").select("doc_id", F.xxhash64("signatures").alias("node"), "signatures"))
    sets = signed.select("node", "signatures").dropDuplicates(["node"])
    members = label_groups(signed.select("doc_id", "node"), "node", links(sets, least))
    return members.select("doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")
