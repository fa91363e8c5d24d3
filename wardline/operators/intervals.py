"""Runs of consecutive dates and overlap joins of time intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def date_runs(dates: DataFrame, key: str, date_col: str) -> DataFrame:
    """Label maximal runs of consecutive calendar dates per ``key``.

    ``dates`` must hold each (key, date) once.  Adds ``run_id``, the date minus
    its position in the key's ordered dates, which is constant within a run
    (the classic gaps-and-islands trick).  The window partitions by the key,
    so one employee's dates are sorted in one task.
    """
    w = Window.partitionBy(key).orderBy(date_col)
    return dates.select("*", F.date_sub(F.col(date_col), F.row_number().over(w)).alias("run_id"))


def day_buckets(start, end):
    """The calendar days an interval [start, end) touches, as an array of dates."""
    last = (end - F.expr("INTERVAL 1 MICROSECOND")).cast("date")
    return F.sequence(start.cast("date"), F.greatest(start.cast("date"), last))


def meeting_intervals(intervals: DataFrame) -> DataFrame:
    """The intervals (k, s, e) that overlap another one of their key, per calendar day they touch.

    Adds the day as ``bucket``.  Rows are shuffled once, by key and day, and sorted
    there by (s, e): an interval overlaps an earlier one if any earlier one ends
    after its start, and a later one if the next one starts before its end.
    Repeats of an interval stand next to each other and count once.
    """
    touched = intervals.select("k", "s", "e", F.explode(day_buckets(F.col("s"), F.col("e"))).alias("bucket"))
    day = Window.partitionBy("k", "bucket").orderBy("s", "e")
    repeated = F.lag("s").over(day).eqNullSafe(F.col("s")) & F.lag("e").over(day).eqNullSafe(F.col("e"))
    once = touched.withColumn("repeated", repeated).where(~F.col("repeated"))
    earlier_end = F.max("e").over(day.rowsBetween(Window.unboundedPreceding, -1))
    seen = once.select("k", "bucket", "s", "e", earlier_end.alias("earlier_end"), F.lead("s").over(day).alias("next_start"))
    return seen.where((F.col("earlier_end") > F.col("s")) | (F.col("next_start") < F.col("e"))).select("k", "bucket", "s", "e")


def overlapping_pairs(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Pairs of distinct intervals of the same ``key`` that overlap in time.

    An output-sensitive range join; no candidate pair is formed that does
    not overlap.  Few intervals overlap any other, so those that stand alone are
    left out first.  Every other interval is a *start* in the day bucket it
    starts on, and a *span* in every day bucket it touches.  Within one bucket,
    sort the starts by (start, end): the partners of a span interval a are
    exactly the starts b with (b.start, b.end) after (a.start, a.end) and
    b.start before a.end, a contiguous run of that order.  Two running
    counts over the bucket give the run's first and last rank; the span
    emits those ranks and joins the starts on (key, bucket, rank).  Each
    overlapping pair meets in the bucket of the later start only, so it is
    found once.  Windows and joins are keyed by (key, day): one key's
    intervals of one day.

    Returns key, first_in, first_out, second_in, second_out, with first the
    smaller (start, end).  Repeated intervals count once.
    """
    iv = intervals.select(F.col(key).alias("k"), F.col(start).alias("s"), F.col(end).alias("e"))
    meeting = meeting_intervals(iv)
    # Events of one bucket: starts (kind 0) and spans (kind 1).
    kinds = F.when(F.col("s").cast("date") == F.col("bucket"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1)))
    events = meeting.select("*", F.explode(kinds).alias("kind"))
    is_start = (F.col("kind") == 0).cast("long")
    bucket = Window.partitionBy("k", "bucket")
    upto = Window.unboundedPreceding
    # Starts at or before (s, e) in (start, end) order; spans sort after equal starts.
    before = F.sum(is_start).over(bucket.orderBy("s", "e", "kind").rowsBetween(upto, 0))
    # Starts strictly before the span's end; spans sort before equal start times.
    below_end = F.sum(is_start).over(
        bucket.orderBy(F.when(F.col("kind") == 1, F.col("e")).otherwise(F.col("s")), F.col("kind").desc())
        .rowsBetween(upto, 0)
    )
    counted = events.select("*", before.alias("n_before"), below_end.alias("n_below_end"))
    runs = counted.where(F.col("kind") == 1).select(
        "k", "bucket", "s", "e", (F.col("n_before") + 1).alias("lo"), F.col("n_below_end").alias("hi")
    ).where(F.col("hi") >= F.col("lo"))
    wanted = runs.select("k", "bucket", "s", "e", F.explode(F.sequence("lo", "hi")).alias("rank"))
    ranked = counted.where(F.col("kind") == 0).select(
        "k", "bucket", F.col("s").alias("b_s"), F.col("e").alias("b_e"), F.col("n_before").alias("rank")
    )
    pairs = wanted.join(ranked, ["k", "bucket", "rank"], "inner")
    return pairs.select(
        F.col("k").alias(key),
        F.col("s").alias("first_in"),
        F.col("e").alias("first_out"),
        F.col("b_s").alias("second_in"),
        F.col("b_e").alias("second_out"),
    )


# A week of hours is held as three 56-bit masks (bits stay clear of the sign).
_PART_BITS = 56
_WEEK_HOURS = 168


def _hour_index(ts, week):
    """Whole hours from the Monday ``week`` (a date) to the zone-free timestamp ``ts``."""
    return F.datediff(ts.cast("date"), week) * 24 + F.hour(ts)


def weekly_hour_masks(df: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Clock hours touched by intervals [start, end), as OR-combined masks per key and week.

    Each interval is cut at week boundaries; each piece sets the bits of the
    hours it overlaps in its week.  Grouping OR-combines the masks map-side,
    so the shuffle carries one row per key and week instead of one per
    hour, and a hot key collapses before it moves.
    """
    s, e = F.col(start), F.col(end)
    last = e - F.expr("INTERVAL 1 MICROSECOND")
    first_week = F.date_trunc("week", s.cast("date")).cast("date")
    last_week = F.date_trunc("week", last.cast("date")).cast("date")
    pieces = df.select(*keys, s.alias("_s"), last.alias("_l"),
                       F.explode(F.sequence(first_week, last_week, F.expr("INTERVAL 7 DAYS"))).alias("week"))
    lo = F.greatest(_hour_index(F.col("_s"), F.col("week")), F.lit(0))
    hi = F.least(_hour_index(F.col("_l"), F.col("week")), F.lit(_WEEK_HOURS - 1))
    masks = []
    for part in range(3):
        base = part * _PART_BITS
        a = F.greatest(lo, F.lit(base)) - base
        b = F.least(hi, F.lit(base + _PART_BITS - 1)) - base
        one = F.lit(1).cast("long")
        bits = F.call_function("shiftleft", one, b + 1) - F.call_function("shiftleft", one, a)
        masks.append(F.when(a <= b, bits).otherwise(F.lit(0).cast("long")).alias(f"m{part}"))
    cut = pieces.select(*keys, "week", *masks)
    return cut.groupBy(*keys, "week").agg(*[F.bit_or(f"m{p}").alias(f"m{p}") for p in range(3)])


def hours_of_masks(masks: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key and whole-hour start set in its weekly masks (zone-free timestamps)."""
    hours = F.filter(
        F.sequence(F.lit(0), F.lit(_WEEK_HOURS - 1)),
        lambda h: F.call_function(
            "shiftright",
            F.when(h < _PART_BITS, F.col("m0")).when(h < 2 * _PART_BITS, F.col("m1")).otherwise(F.col("m2")),
            h % _PART_BITS,
        ).bitwiseAND(F.lit(1)) == 1,
    )
    exploded = masks.select(*keys, "week", F.explode(hours).alias("h"))
    start = F.col("week").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("h"))
    return exploded.select(*keys, start.alias("hour_start"))
