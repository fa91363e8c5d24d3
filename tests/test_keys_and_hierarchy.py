"""Dense keys under any partitioning, and the management tree walks."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from wardline.operators.hierarchy import chain_tops, manager_links
from wardline.plans.hierarchy import build_org_headcount_rollup
from wardline.schemas import EMPLOYEE_COLUMNS


def _roster(spark, pairs, terminated=()):
    rows = []
    for emp, mgr in pairs:
        values = dict.fromkeys(EMPLOYEE_COLUMNS)
        values.update(employee_id=emp, manager_employee_id=mgr,
                      terminated_date="06-07-2021" if emp in terminated else "01-01-1700")
        rows.append(tuple(values[c] for c in EMPLOYEE_COLUMNS))
    schema = ", ".join(f"{c} string" for c in EMPLOYEE_COLUMNS)
    return spark.createDataFrame(rows, schema)


# A tree 1 <- 2 <- 3 <- 4, a self-managed 5, a dangling manager on 6,
# a cycle 7 -> 8 -> 9 -> 7 and 10 hanging below the cycle.
PAIRS = [("1", "-"), ("2", "1"), ("3", "2"), ("4", "3"), ("5", "5"), ("6", "77"), ("7", "9"), ("8", "7"),
         ("9", "8"), ("10", "7")]


def _brute_ancestors(pairs):
    roster = {e for e, _ in pairs}
    up = {e: (m if m in roster and m != e else None) for e, m in pairs}
    out = {}
    for e in roster:
        seen, cur = [], up[e]
        while cur is not None and cur not in seen:
            seen.append(cur)
            cur = up[cur]
        out[e] = seen
    return up, out


def test_chain_tops(spark):
    got = {r.employee_id: (r.depth, r.top_manager_id, r.in_cycle)
           for r in chain_tops(manager_links(_roster(spark, PAIRS))).collect()}
    assert got["1"] == (0, "1", False) and got["4"] == (3, "1", False)
    assert got["5"] == (0, "5", False) and got["6"] == (0, "6", False)
    for e in ("7", "8", "9", "10"):
        assert got[e] == (None, None, True)


@pytest.mark.parametrize("seed", [None, 1, 2, 3])
def test_rollup_matches_brute_force(spark, seed):
    """The small example, then a tree of long chains, then random links with cycles of several lengths."""
    draw = random.Random(seed)
    pairs = PAIRS if seed is None else [(str(at), str(draw.randrange(60) if seed > 1 else max(at - draw.randrange(1, 4), 0))) for at in range(60)]
    up, above = _brute_ancestors(pairs)
    gone = {"4"} if seed is None else {str(draw.randrange(60)) for _ in range(20)}
    below = {manager: [own for own in above if own != manager and manager in above[own]] for manager in above}
    expected = {manager: (sum(boss == manager for boss in up.values()), len(own), len(set(own) - gone))
                for manager, own in below.items() if manager in up.values()}
    rows = build_org_headcount_rollup(_roster(spark, pairs, terminated=gone)).collect()
    assert {row.manager_id: tuple(row)[1:] for row in rows} == expected


def test_overlapping_pairs_match_brute_force(spark):
    import random

    from wardline.operators.intervals import overlapping_pairs

    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = set()
    for emp in ("a", "b", "c"):
        for _ in range(60):
            start = base + dt.timedelta(minutes=15 * rng.randrange(0, 4 * 24 * 6))
            length = dt.timedelta(minutes=15 * rng.randrange(1, 4 * 30))
            rows.add((emp, start, start + length))
    # Equal starts, touching ends and a multi-day interval.
    rows |= {("d", base, base + dt.timedelta(hours=2)), ("d", base, base + dt.timedelta(hours=3)),
             ("d", base + dt.timedelta(hours=3), base + dt.timedelta(hours=4)),
             ("d", base - dt.timedelta(days=2), base + dt.timedelta(hours=1))}
    df = spark.createDataFrame(sorted(rows), "employee_id string, in_ts timestamp_ntz, out_ts timestamp_ntz")
    got = {tuple(r) for r in overlapping_pairs(df, "employee_id", "in_ts", "out_ts").collect()}
    want = set()
    for e1, s1, t1 in rows:
        for e2, s2, t2 in rows:
            if e1 == e2 and (s1, t1) < (s2, t2) and s2 < t1 and s1 < t2:
                want.add((e1, s1, t1, s2, t2))
    assert got == want
    assert len(want) > 50


def test_only_overlapping_intervals_are_compared(spark):
    """Repeats, touching ends and rows without a key make no pair."""
    from wardline.operators.intervals import meeting_intervals, overlapping_pairs

    day = dt.datetime(2024, 1, 1)
    at = [day + dt.timedelta(hours=h) for h in range(48)]
    alone = [("a", at[1], at[3]), ("a", at[1], at[3]), ("a", at[3], at[4]), ("b", at[1], at[9])]
    night = [("c", at[20], at[30]), ("c", at[20], at[30]), ("c", at[26], at[32])]
    no_key = [(None, at[1], at[3]), (None, at[2], at[4])]
    df = spark.createDataFrame(alone + night + no_key, "k string, s timestamp_ntz, e timestamp_ntz")
    met = {tuple(r) for r in meeting_intervals(df.where("k IS NOT NULL")).select("k", "s", "e").collect()}
    assert met == {("c", at[20], at[30]), ("c", at[26], at[32])}
    pairs = [tuple(r) for r in overlapping_pairs(df, "k", "s", "e").collect()]
    assert pairs == [("c", at[20], at[30], at[26], at[32])]
    # Starts and spans share one shuffle of all intervals; the two others hold only what overlaps.
    plan = overlapping_pairs(df, "k", "s", "e")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(k") == 4


def test_weekly_hour_masks_match_hour_by_hour(spark):
    from wardline.operators.intervals import hours_of_masks, weekly_hour_masks

    h = dt.timedelta(hours=1)
    sunday = dt.datetime(2024, 1, 7, 22, 30)
    rows = [
        ("c", "x", sunday, sunday + 5 * h),                       # crosses into Monday's week
        ("c", "x", sunday + 2 * h, sunday + 3 * h),               # overlaps the first
        ("c", "y", dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 1, 0)),    # ends on the hour
        ("c", "y", dt.datetime(2024, 1, 3, 6, 0), dt.datetime(2024, 1, 12, 7, 15)),  # more than a week
        ("d", "x", dt.datetime(2024, 1, 4, 23, 59), dt.datetime(2024, 1, 5, 0, 1)),
    ]
    df = spark.createDataFrame(rows, "cc string, emp string, s timestamp_ntz, e timestamp_ntz")
    got = {tuple(r) for r in hours_of_masks(weekly_hour_masks(df, ["cc", "emp"], "s", "e"), ["cc", "emp"]).collect()}
    want = set()
    for cc, emp, s, e in rows:
        t = s.replace(minute=0, second=0, microsecond=0)
        while t < e:
            want.add((cc, emp, t))
            t += h
    assert got == want
