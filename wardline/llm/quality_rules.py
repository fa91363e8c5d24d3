"""Quality rules whose cutoffs are proven on labelled texts to spare good ones.

A rule set rejects a text if one of its measures lies beyond a cutoff.  How far
the cutoffs can be pulled in is settled per stratum (here: language) on texts
labelled good.  One half proposes sets of cutoffs, from lenient to strict.  The
other half tests them in that order, and a set counts as safe if an exact
binomial bound puts its share of wrongly rejected good texts below the limit.
Testing in a fixed order and stopping at the first failure needs no correction
within a stratum; across strata the error is divided by their number
(Bonferroni), so all limits hold together with the stated confidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.tables import documents, labels
from wardline.session import reliable_checkpoint

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: At most this share of a stratum's good texts may be rejected ...
MAX_FALSE_REJECTION = 0.02
#: ... with all strata together wrong at most this often.
ERROR = 0.05
#: Shares of good texts that a single measure's cutoff leaves on its good side, from lenient to strict.
LEVELS = (1.0, 0.9995, 0.999, 0.998, 0.996, 0.993, 0.99, 0.98)

#: Rows of cutoffs, of about 100 bytes each, that are sent to every task; more are joined by stratum.
MOST_SENT = 100_000

SYMBOLS = "#*$%&|<>"
CAPITALS = "A-Z"
MARKS = r"!?:;=_~^\x5B\x5D{}\x5C/"
SPACES = "\x20\t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"

MEASURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "common_word_share": "1 - n_distinct_words / greatest(sqrt(n_words), 1)",
}


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows that stand twice or more, given the hash of each window by place."""
    last = F.size(hashes) - 1
    sorted_windows = F.sort_array(F.transform(hashes, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))

    def cover(windows: Column) -> Column:
        def twice(window: Column, place: Column) -> Column:
            same_before = (place > 0) & (F.get(windows, place - 1)["value"] == window["value"])
            same_after = (place < last) & (F.get(windows, place + 1)["value"] == window["value"])
            return F.coalesce(same_before, F.lit(False)) | F.coalesce(same_after, F.lit(False))

        places = F.sort_array(F.transform(F.filter(windows, twice), lambda window: window["at"]))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
        return F.aggregate(
            places, start,
            lambda state, at: F.struct((at + REPEAT_WINDOW).alias("end"),
                                       (state["total"] + at + REPEAT_WINDOW - F.greatest(state["end"], at)).alias("total")),
            lambda state: state["total"],
        )

    # Sorting is only needed where a window stands twice at all.
    found = F.element_at(F.transform(F.array(sorted_windows), cover), 1)
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), found).otherwise(0)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules look at; a null text counts as an empty one.

    Words are what ASCII white space divides and lines what line feeds divide.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))

    def counted_signs(characters: str) -> Column:
        return (F.length("_signs") - F.length(F.regexp_replace("_signs", f"[{characters}]+", ""))).cast("long")

    split = docs.withColumns({
        "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN)),
        # What few characters the rules count, so that the whole text is only searched once.
        "_signs": F.regexp_replace(text, f"[^{SYMBOLS}{CAPITALS}{MARKS}]+", ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    })
    hashed = split.withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
    # Past the last word there is nothing to hash, so the shorter windows at the end equal no other.
    windows = F.transform("_hashes", lambda word, at: F.xxhash64(word, *(F.get("_hashes", at + i) for i in range(1, REPEAT_WINDOW))))
    return hashed.withColumn("_windows", windows).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": counted_signs(SYMBOLS),
        "n_capitals": counted_signs(CAPITALS),
        "n_marks": counted_signs(MARKS),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_distinct_words": F.size(F.array_distinct("_hashes")).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_windows")).cast("long"),
    }).drop("_words", "_signs", "_lines", "_hashes", "_windows")


def at_most(rejected: Column, tested: Column, share: float) -> Column:
    """The chance of ``rejected`` or fewer out of ``tested`` if each is rejected with chance ``share``.

    Meant for fewer than ``share * tested`` rejections: from the last term down, each is smaller.
    """
    last = F.when(rejected > 0, F.aggregate(
        F.sequence(F.lit(1), F.greatest(rejected, F.lit(1)).cast("int")), F.lit(0.0),
        lambda total, at: total + F.log((tested - at + 1) / at),
    )).otherwise(0.0) + rejected * F.log(F.lit(share)) + (tested - rejected) * F.log(F.lit(1 - share))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))
    terms = F.aggregate(
        F.sequence(F.lit(0), rejected.cast("int")), start,
        lambda state, down: F.struct(
            (state["term"] * (rejected - down) / (tested - rejected + down + 1) * ((1 - share) / share)).alias("term"),
            (state["total"] + state["term"]).alias("total")),
        lambda state: state["total"],
    )
    return F.exp(last) * terms


def _to_every_text(cutoffs: DataFrame) -> DataFrame:
    """Stored cutoffs, sent whole to every task if they are few, so that no stratum's texts have to meet in one."""
    stored = reliable_checkpoint(cutoffs)
    return F.broadcast(stored) if stored.count() <= MOST_SENT else stored


def _beyond(cuts: Column) -> Column:
    """Whether a measured text lies beyond one of the cutoffs."""
    return F.greatest(*(F.col(name) > F.get(cuts, at) for at, name in enumerate(MEASURES)))


def safe_cutoffs(good: DataFrame, limit: float = MAX_FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """``stratum, cuts``: the strictest proven cutoffs of each stratum that has any.

    ``good`` has a ``doc_id``, a ``stratum`` and the measures of texts labelled good.
    """
    halves = good.withColumn("proposes", F.xxhash64("doc_id", F.lit(3)) % 2 == 0)
    shares = F.array(*map(F.lit, LEVELS))
    proposed = (
        halves.where("proposes")
        .groupBy("stratum")
        .agg(*(F.percentile_approx(name, shares, 10_000).alias(name) for name in MEASURES))
        .select("stratum", F.posexplode(F.arrays_zip(*MEASURES)).alias("level", "cuts"))
        .select("stratum", "level", F.array(*(F.col("cuts")[name].cast("double") for name in MEASURES)).alias("cuts"))
    )
    tested = (
        halves.where("not proposes")
        .join(_to_every_text(proposed), "stratum")
        .groupBy("stratum", "level", "cuts")
        .agg(F.count(F.lit(1)).alias("tested"), F.count_if(_beyond(F.col("cuts"))).alias("rejected"))
    )
    strata = F.size(F.collect_set("stratum").over(Window.partitionBy()))
    few = F.col("rejected") < F.col("tested") * limit
    proven = F.when(few, at_most(F.col("rejected"), F.col("tested"), limit) <= F.lit(error) / strata).otherwise(False)
    in_order = Window.partitionBy("stratum").orderBy("level")
    return (
        tested.withColumn("safe", proven)
        .withColumn("all_safe", F.every("safe").over(in_order))
        .where("all_safe")
        .groupBy("stratum")
        .agg(F.max_by("cuts", "level").alias("cuts"))
    )


def judge(docs: DataFrame, judged: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """The counts of every text, ``base_failed`` and ``kept``.

    ``judged`` has ``doc_id`` and ``quality`` (1 is good).  Texts under 20 words or
    with over 30 % of words in repeated runs fail outright; the others are kept
    unless proven cutoffs of their stratum reject them.  A stratum without enough
    labels to prove anything keeps them all; a null stratum is one of its own.
    Null texts count as empty, repeated rows are judged one by one, and an empty
    table gives an empty result.
    """
    plain = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
                        F.col(text_col).alias("text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = reliable_checkpoint(
        measure(plain).drop("text").withColumn("base_failed", failed)
        .withColumns({name: F.expr(formula) for name, formula in MEASURES.items()})
    )
    good = judged.where("quality = 1").select("doc_id").distinct()
    cutoffs = safe_cutoffs(measured.where("not base_failed").join(good, "doc_id"))
    return (
        measured.join(_to_every_text(cutoffs), "stratum", "left")
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(_beyond(F.col("cuts")), F.lit(False)))
        .drop("stratum", "cuts")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for the whole ``documents`` table, with cutoffs per language."""
    return judge(documents(spark, folder), labels(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
