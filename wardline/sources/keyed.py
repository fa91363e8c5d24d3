"""Stored tables that are merged by key.

Rows are filed under a hash of their key.  A merge reads only the buckets its
changes fall into, writes them anew beside the old ones, and then names all
current buckets in one step.  So a merge costs what its changes touch, reading
never replays earlier changes, and a merge that stops midway leaves the table as
it was.  How old and new rows of a key combine is the caller's rule; if it gives
the same result however often a change comes, a merge can be repeated safely.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.versions import Version, current_version, read_published

BUCKETS = 64


def _buckets(spark: SparkSession, root: str) -> list:
    """Where the rows of each bucket stand: one small row per bucket of the table."""
    return read_published(spark, root, "buckets").collect() if current_version(spark, root) else []


def _read(spark: SparkSession, rows: list, schema) -> DataFrame:
    paths = [row.path for row in rows if row.path]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_keyed(spark: SparkSession, root: str, schema) -> DataFrame:
    """The table as the last complete merge left it; empty before the first."""
    return _read(spark, _buckets(spark, root), schema)


def merge_keyed(changes: DataFrame, root: str, key: list[str], combine: Callable[[DataFrame], DataFrame],
                buckets: int = BUCKETS) -> None:
    """Merge ``changes`` into the table at ``root``.

    ``combine`` gets the stored and the new rows of the touched buckets and
    returns one row per key.  ``key`` decides the bucket and may be a part of
    the whole key.  The number of buckets is fixed when the table is first written.
    """
    spark = changes.sparkSession
    places = {row.bucket: row for row in _buckets(spark, root)}
    count = len(places) or buckets
    bucket = F.pmod(F.xxhash64(*key), F.lit(count)).cast("int")
    touched = [row.bucket for row in changes.select(bucket.alias("bucket")).distinct().collect()]
    if not touched:
        return
    stored = _read(spark, [places[number] for number in touched if number in places], changes.schema)
    merged = combine(stored.unionByName(changes)).select(*changes.columns)
    version = Version(spark, root)
    merged.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{version.folder}/rows")
    new = {number: f"{version.folder}/rows/bucket={number}" for number in touched}
    paths = [(number, new.get(number) or (places[number].path if places else None)) for number in range(count)]
    version.write("buckets", spark.createDataFrame(paths, "bucket int, path string").coalesce(1))
    version.publish()
