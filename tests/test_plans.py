"""Physical plan checks: no Python in the hot path, no Cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from wardline.plans import facts, time_patterns
from wardline.sources.extracts import timesheet_extract


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned_and_filtered(spark, small_folder):
    plan = _plan(time_patterns.missing_punch_out(spark, small_folder))
    assert "PushedFilters: [EqualNullSafe(paycode,WRK)" in plan
    plan = _plan(facts.team_line_count(spark, small_folder))
    assert "ReadSchema: struct<cost_center:string,punch_apply_date:string>" in plan


def test_fact_lines_join_their_day_without_broadcast(spark, small_folder):
    plan = _plan(facts.fact_timesheet(spark, small_folder))
    assert "SortMergeJoin [line_employee" in plan
    assert "BroadcastHashJoin [line_employee" not in plan
    # Day measures are a map-side-combined aggregate, not a window over the lines.
    assert "windowspecdefinition(employee_id" not in plan


def test_fact_lines_are_not_shuffled_with_their_day_measures(spark, small_folder):
    """Lines look up their team by cost centre while they are narrow, below the join with their day."""
    plan = _plan(facts.fact_timesheet(spark, small_folder))
    by_day = plan.index("SortMergeJoin [line_employee")
    assert by_day < plan.index("Join [cost_center")
    assert "Exchange hashpartitioning" not in plan[:by_day]


def test_day_measures_are_added_up_in_place(spark, small_folder):
    """Only aggregates of a fixed size are; one that also collects lists sorts all lines instead."""
    plan = _plan(facts.day_measures(timesheet_extract(spark, small_folder)))
    sums = [line for line in plan.splitlines() if "sum(" in line and "Aggregate(" in line]
    assert sums and all(" HashAggregate(" in line or "- HashAggregate(" in line for line in sums)
