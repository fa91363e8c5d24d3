"""From raw documents to training sequences: filter, deduplicate, mask, mix and pack.

Each stage takes the documents its predecessor kept; all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import mixing, packing, personal_data, simhash, toxicity
from wardline.llm.tables import numbered
from wardline.session import reliable_checkpoint, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject; it learns from the folder's labels."""
    model = toxicity.documents_model(spark, folder, docs)
    return docs.where(toxicity.toxicity(model) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the first with the smallest id, or the first if none has an id."""
    stored = numbered(docs)
    groups = simhash.near_duplicates(stored, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = stored.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(least.alias("least"))
    return stored.join(kept.select("least._row"), "_row", "left_semi").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.mask(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as their source's target weight asks for."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: the tokens of every piece (16-bit ids) and its place in a sequence."""
    pieces = packing.token_pieces(docs, compact=True, remembered=300_000).select(
        "doc_id", "piece", "start", F.expr("cast(octet_length(ids) div 2 as bigint)").alias("length"), F.col("ids").alias("tokens"))
    return packing.pack(reliable_checkpoint(pieces))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each stage's result is stored and read again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
