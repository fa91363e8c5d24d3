"""The corpus tables the jobs of this package read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import scratch_path
from wardline.sources.extracts import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars: one row per document."""
    return read_table(spark, folder, "documents")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, quality, toxic: 0/1 judgements of some documents."""
    return read_table(spark, folder, "labels")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row as ``_row``, stored so that every reading finds the same numbers."""
    path = scratch_path(docs.sparkSession, "numbered-documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)
