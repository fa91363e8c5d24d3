"""Walking the manager links of the roster with iterative joins.

Each step is one distributed join; lineage is cut after every step with a
reliable checkpoint so the plan does not grow with the number of steps.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import manager_reference
from wardline.session import reliable_checkpoint


def manager_links(roster: DataFrame) -> DataFrame:
    """employee_id -> manager_id, where the manager is another roster employee.

    Other references (NULL, '', '-', own id, an id outside the roster) make
    the employee a top, with a NULL manager_id.
    """
    ref = roster.select("employee_id", manager_reference("manager_employee_id", "employee_id").alias("ref"))
    known = roster.select(F.col("employee_id").alias("ref"), F.lit(True).alias("known"))
    return ref.join(known, "ref", "left").select(
        "employee_id", F.when(F.col("known"), F.col("ref")).alias("manager_id")
    )


def _jumped(links: DataFrame) -> DataFrame:
    """Where every employee's chain leads: ``jump``, ``span`` and whether a top is ``reached``.

    Every employee keeps a jump target and the number of links it spans; each
    round doubles the span by joining the target's own jump.  After
    ceil(log2(n)) + 1 rounds every chain that ends at a top has reached it; the
    others have run into a cycle, and their jumps land on all of its members.
    """
    n = links.count()
    state = reliable_checkpoint(
        links.select(
            "employee_id",
            F.coalesce(F.col("manager_id"), F.col("employee_id")).alias("jump"),
            F.when(F.col("manager_id").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("span"),
            F.col("manager_id").isNull().alias("reached"),
        )
    )
    # The target of a jump is a top when it has no manager; mark rows whose
    # first jump already lands on a top.
    tops = state.where(F.col("reached")).select(F.col("employee_id").alias("jump"), F.lit(True).alias("jump_top"))
    state = reliable_checkpoint(
        state.join(tops, "jump", "left").select(
            "employee_id", "jump", "span", (F.col("reached") | F.coalesce(F.col("jump_top"), F.lit(False))).alias("reached")
        )
    )
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    for _ in range(rounds):
        pending = state.where(~F.col("reached"))
        if pending.isEmpty():
            break
        target = state.select(
            F.col("employee_id").alias("jump"), F.col("jump").alias("t_jump"),
            F.col("span").alias("t_span"), F.col("reached").alias("t_reached"),
        )
        stepped = pending.join(target, "jump", "inner").select(
            "employee_id",
            F.col("t_jump").alias("jump"),
            (F.col("span") + F.col("t_span")).alias("span"),
            F.col("t_reached").alias("reached"),
        )
        state = reliable_checkpoint(state.where(F.col("reached")).unionByName(stepped))
    return state


def chain_tops(links: DataFrame) -> DataFrame:
    """Depth and top of every employee's management chain; chains that run into a cycle have neither.

    Returns employee_id, depth, top_manager_id, in_cycle.
    """
    return _jumped(links).select(
        "employee_id",
        F.when(F.col("reached"), F.col("span")).cast("int").alias("depth"),
        F.when(F.col("reached"), F.col("jump")).alias("top_manager_id"),
        (~F.col("reached")).alias("in_cycle"),
    )


def _tree_totals(placed: DataFrame, measures: list[str]) -> DataFrame:
    """The sums of ``measures`` over all employees below each one, passed up from the deepest level.

    ``placed`` has employee_id, manager_id, depth and the measures.  A level's
    rows are read once and send one row per manager, so the work is linear in the
    employees, however deep they stand.
    """
    levels, received = [], None
    for depth in range(placed.agg(F.max("depth")).first()[0] or 0, -1, -1):
        rows = placed.where(F.col("depth") == depth)
        rows = rows.join(received, "employee_id", "left") if received is not None else rows.withColumns(
            {f"below_{name}": F.lit(0).cast("long") for name in measures})
        own = reliable_checkpoint(rows.na.fill(0, [f"below_{name}" for name in measures]))
        levels.append(own)
        received = own.where(F.col("manager_id").isNotNull()).groupBy(F.col("manager_id").alias("employee_id")).agg(
            *[F.sum(F.col(name) + F.col(f"below_{name}")).alias(f"below_{name}") for name in measures])
    return reduce(DataFrame.unionByName, levels)


def _cycle_names(links: DataFrame) -> DataFrame:
    """The smallest member of each one's cycle; every employee in ``links`` is on one."""
    state = reliable_checkpoint(links.select("employee_id", F.col("manager_id").alias("jump"), F.least("employee_id", "manager_id").alias("cycle")))
    for _ in range(math.ceil(math.log2(max(state.count(), 2)))):
        target = state.select(F.col("employee_id").alias("jump"), F.col("jump").alias("next"), F.col("cycle").alias("other"))
        state = reliable_checkpoint(state.join(target, "jump").select(
            "employee_id", F.col("next").alias("jump"), F.least("cycle", "other").alias("cycle")))
    return state.select("employee_id", "cycle")


def totals_below(links: DataFrame, members: DataFrame, measures: list[str]) -> DataFrame:
    """``employee_id`` and, as ``below_*``, the sums of ``measures`` over everyone below each employee.

    ``members`` has the measures per employee_id.  Without cycles this is one pass
    up the tree.  The members of a cycle are all below each other, and so is
    whoever reports to any of them: the cycle is cut open, each member's tree is
    summed, and all members share the sum, less themselves.
    """
    jumps = _jumped(links)
    on_cycle = reliable_checkpoint(jumps.where(~F.col("reached")).select(F.col("jump").alias("employee_id")).distinct())
    if on_cycle.isEmpty():
        depths = jumps.select("employee_id", F.col("span").alias("depth"))
        return _tree_totals(links.join(depths, "employee_id").join(members, "employee_id"), measures).select(
            "employee_id", *[f"below_{name}" for name in measures])
    cut = reliable_checkpoint(links.join(on_cycle.withColumn("cut", F.lit(True)), "employee_id", "left").select(
        "employee_id", F.when(F.col("cut").isNull(), F.col("manager_id")).alias("manager_id")))
    depths = _jumped(cut).select("employee_id", F.col("span").alias("depth"))
    trees = _tree_totals(cut.join(depths, "employee_id").join(members, "employee_id"), measures)
    named = trees.join(_cycle_names(links.join(on_cycle, "employee_id", "left_semi")), "employee_id", "left")
    whole = named.where(F.col("cycle").isNotNull()).groupBy("cycle").agg(
        *[F.sum(F.col(name) + F.col(f"below_{name}")).alias(f"all_{name}") for name in measures])
    return named.join(whole, "cycle", "left").select("employee_id", *[
        F.coalesce(F.col(f"all_{name}") - F.col(name), F.col(f"below_{name}")).alias(f"below_{name}") for name in measures])
