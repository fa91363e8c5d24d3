"""Top-k per group without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank",
          spread_col: str = "employee_id", buckets: int = 64) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered 1..k.

    Two phases: each group is first split into ``buckets`` hash buckets of
    ``spread_col`` and cut to k rows per bucket, so no task sorts a whole hot
    group; the survivors (at most k x buckets per group) are then ranked.
    ``order`` must be a total order for the ranks to be deterministic.
    """
    bucket = F.pmod(F.hash(F.col(spread_col)), F.lit(buckets))
    w1 = Window.partitionBy(*group_cols, bucket).orderBy(*order)
    local = df.where(F.lit(True)).select("*", F.row_number().over(w1).alias("_local_rank")).where(
        F.col("_local_rank") <= k
    )
    w2 = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    ranked = local.select("*", F.row_number().over(w2).cast("int").alias(rank_col))
    return ranked.where(F.col(rank_col) <= k).drop("_local_rank")
