"""From raw documents to packed training sequences, in four stages.

Toxic documents go, then all but one document of each near-duplicate group; private
data in the rest is replaced, and what is left is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.packing import pack_texts
from salesloom.llm.shingle_join import shingle_components
from salesloom.llm.surrogates import replace_private_data, surrogate_key
from salesloom.llm.toxicity import score_toxicity
from salesloom.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is more likely clean than toxic, judged by the table of labels."""
    scored = score_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.filter(F.col("toxicity") < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, or one without an id if none has any.

    Rows are told apart by a hash of all their columns, not by id, so of several texts with
    one id, or without, each is judged by itself.  Of rows equal in all columns one stays.
    Rows without words are in no group and all stay.
    """
    work_dir(spark)
    keyed = docs.withColumn("_row", F.xxhash64(*docs.columns))
    groups = (
        shingle_components(keyed.select(F.col("_row").alias("doc_id"), "text"))
        .groupBy(F.col("doc_id").alias("_row"))
        .agg(F.min("component_id").alias("component"), F.count_if(F.col("n_shingles") > 0).alias("copies"))
    )
    ids = keyed.groupBy("_row").agg(F.min("doc_id").alias("id"))
    rows = groups.join(ids, "_row").checkpoint()
    first = rows.groupBy("component").agg(F.min_by("_row", F.struct(F.col("id").isNull(), "id", "_row")).alias("first"))
    others = rows.join(first, "component").filter(F.col("_row") != F.col("first")).select("_row")
    repeated = rows.filter("copies > 1").join(others, "_row", "left_anti").select("_row")
    once = keyed.join(others.unionByName(repeated), "_row", "left_anti")
    return once.unionByName(keyed.join(repeated, "_row", "left_semi").distinct()).select(docs.columns)


def replace_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for private data."""
    clean = replace_private_data(docs, surrogate_key(spark)).drop("n_replaced")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", replace_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again in the shared work folder."""
    folder = f"{work_dir(spark)}/corpus-{spark.sparkContext.applicationId}-{spark.sql('select uuid()').first()[0]}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
