"""Sharding by extendible hashing: buckets split on one more hash bit until each fits its byte limit.

The directory is worked out on bytes per hash prefix, not on rows: prefixes a few
bits longer than an even split needs are summed up, and every bucket is the shortest
prefix whose rows fit.  Where such a long prefix still holds too much, more bits are
taken.  Rows whose ids and texts are equal have equal hashes and cannot be split so;
if they alone exceed the limit, they fill numbered pages of one bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.session import work_dir

SHARD_BYTES = 32 << 20
#: Bits beyond an even split, and bits added while a prefix holds too much.
SPARE_BITS = 4


def _prefix(code: str, depth: int) -> Column:
    return F.shiftrightunsigned(code, 64 - depth)


def shard_texts(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``(doc_id, shard, page, n_bytes)`` for every row of ``docs``.

    ``shard`` is the hash prefix, as bits, that all its rows and no others have; with
    ``page`` (0 but for equal rows that overflow) it names a shard of at most
    ``shard_bytes`` bytes of ``text`` in UTF-8.  A text longer than that has a page to
    itself.  A null text has no bytes.  Rows are placed by ``doc_id`` and ``text``;
    other columns are ignored.
    """
    work_dir(docs.sparkSession)
    rows = docs.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("code"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    ).checkpoint()
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(1, total / shard_bytes)))) + SPARE_BITS
    while True:
        cells = (
            rows.groupBy(_prefix("code", depth).alias("cell"))
            .agg(F.sum("n_bytes").alias("held"), (F.min("code") != F.max("code")).alias("mixed"))
            .checkpoint()
        )
        if depth >= 60 or cells.filter(F.col("mixed") & (F.col("held") > shard_bytes)).isEmpty():
            break
        depth += SPARE_BITS

    levels = cells.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(depth)))).withColumn(
        "bits", F.expr(f"shiftrightunsigned(cell, {depth} - level)")
    )
    buckets = levels.groupBy("level", "bits").agg(F.sum("held").alias("bucket_bytes"))
    directory = (
        levels.join(buckets, ["level", "bits"])
        .filter((F.col("bucket_bytes") <= shard_bytes) | (F.col("level") == depth))
        .groupBy("cell")
        .agg(F.min(F.struct("level", "bits", "bucket_bytes")).alias("bucket"))
        .select(
            "cell",
            F.when(F.col("bucket.level") == 0, "")
            .otherwise(F.expr("lpad(bin(bucket.bits), bucket.level, '0')"))
            .alias("shard"),
            (F.col("bucket.bucket_bytes") > shard_bytes).alias("overflows"),
        )
    )
    placed = rows.withColumn("cell", _prefix("code", depth)).join(directory, "cell")
    copy = F.row_number().over(Window.partitionBy("code").orderBy("doc_id")) - 1
    per_page = F.greatest(F.lit(1), F.floor(F.lit(shard_bytes) / F.col("n_bytes")))
    paged = placed.filter("overflows").withColumn("page", F.floor(copy / per_page).cast("int"))
    return (
        placed.filter("not overflows")
        .withColumn("page", F.lit(0))
        .unionByName(paged)
        .select("doc_id", "shard", "page", "n_bytes")
    )


def document_shards(spark, sf_dir: str) -> DataFrame:
    """Shards for the whole ``documents`` table."""
    return shard_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
