"""Running totals inside groups of any size.

A window over a whole group sorts the group in one task, and one source or one
key can hold a third of all rows.  Here a group is cut into buckets that follow
the wanted order, rows are summed inside their bucket, and each bucket is
shifted by the total of the buckets before it.  The bucket totals are the only
thing a task ever sees of a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group: str, bucket: str, order: list[str], value: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its group.

    ``group`` and ``bucket`` are never-null columns; buckets must be numbered in
    the order of their rows.  Rows that tie in ``order`` follow in any order.
    """
    keys = [group, bucket]
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(*keys)
        .agg(F.sum(value).alias("_total"))
        .select(*keys, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    )
    summed = df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (
        summed.join(offsets, keys)
        .withColumn(out, F.col("_inside") + F.col("_offset"))
        .drop("_inside", "_offset")
    )


def shuffled_bucket(*columns: Column | str, bits: int = 12) -> tuple[Column, Column]:
    """A hash that puts rows in a repeatable random order, and its leading ``bits`` as bucket."""
    order = F.xxhash64(*columns)
    return order, F.shiftright(order, 64 - bits).cast("int")
