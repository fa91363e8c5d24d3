"""Approximate reports stay inside their error bounds; the database round trip is exact."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardline.operators.lines import dated_lines, typed_lines
from wardline.plans.approx import (
    build_approx_distinct_staff_by_cost_center,
    build_approx_hours_quantiles_by_cost_center,
    build_approx_top_cost_centers,
)
from wardline.sources.extracts import timesheet_extract


def test_distinct_staff_within_five_percent(spark, small_folder):
    ts = timesheet_extract(spark, small_folder)
    approx = {(r.cost_center, r.month): r.approx_employees for r in build_approx_distinct_staff_by_cost_center(ts).collect()}
    exact = {(r.cost_center, r.month): r.n for r in dated_lines(ts).groupBy(
        "cost_center", F.trunc("work_date", "month").alias("month")).agg(F.count_distinct("employee_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_error(spark, small_folder):
    ts = timesheet_extract(spark, small_folder)
    got = {r.cost_center: r for r in build_approx_hours_quantiles_by_cost_center(ts).collect()}
    values = {}
    for r in typed_lines(ts).where(F.col("is_wrk") & F.col("hours").isNotNull()).select("cost_center", "hours").collect():
        values.setdefault(r.cost_center, []).append(r.hours)
    assert got.keys() == values.keys()
    for cc, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cc].lines == n
        for q, v in ((0.5, got[cc].p50), (0.9, got[cc].p90), (0.99, got[cc].p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters(spark, small_folder):
    ts = timesheet_extract(spark, small_folder)
    wrk = typed_lines(ts).where(F.col("is_wrk") & F.col("cost_center").isNotNull())
    total = wrk.count()
    exact = {r.cost_center: r["count"] for r in wrk.groupBy("cost_center").count().collect()}
    got = {r.cost_center: r.approx_lines for r in build_approx_top_cost_centers(ts).collect()}
    assert {c for c, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[c] >= 0.009 * total and abs(got[c] - exact[c]) <= 0.001 * total for c in got)
