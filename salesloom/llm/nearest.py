"""Exact top-k search by histogram selection.

Query vectors are scored against all candidates, block by block.  Each pass counts
the scores of a query in bins over the range that holds its k-th best one, and the
next pass looks only into the bin where it lies, until the k-th score is known
exactly.  The last pass keeps what reaches it, and ties go to the smallest ids.
Between passes only counts of the highest bins are exchanged, never scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.llm.embedding_groups import usable
from salesloom.session import work_dir

QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 4096
BINS = 256


def _packed(vectors: DataFrame, block_rows: int) -> DataFrame:
    """``(size, block, packed, rows)``: vectors of one length in blocks, as bytes."""
    blocks = vectors.count() // block_rows + 1

    def pack(key, table):
        order = np.argsort(table["vec_id"].to_numpy())
        flat = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(order), -1)[order]
        low = table["low"].to_numpy()[order]
        ids = table["vec_id"].to_numpy()[order]
        return pa.table({"size": [key[0].as_py()], "block": [key[1].as_py()], "ids": [ids.tobytes()],
                         "low": [low.tobytes()], "vectors": [flat.tobytes()]},
                        schema=pa.schema([("size", pa.int32()), ("block", pa.int64()), ("ids", pa.binary()),
                                          ("low", pa.binary()), ("vectors", pa.binary())]))

    return (
        vectors.withColumn("size", F.size("vector"))
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        .groupBy("size", "block")
        .applyInArrow(pack, "size int, block long, ids binary, low binary, vectors binary")
    )


def _scored(queries: DataFrame, candidates: DataFrame, answer, schema: str) -> DataFrame:
    """``answer(query ids, low bounds, candidate ids, scores)`` for every block of queries and of candidates."""
    asked = _packed(queries, QUERY_BLOCK).select("size", "block", *(F.col(c).alias(f"q_{c}") for c in ("ids", "low", "vectors")))
    held = candidates.withColumnRenamed("block", "candidate_block")
    blocks = asked.select("size", "block").groupBy("size").agg(F.collect_list("block").alias("blocks"))
    met = (
        held.join(blocks, "size")
        .withColumn("block", F.explode("blocks"))
        .select("size", "candidate_block", "block")
        .repartition("candidate_block", "block")
        .join(asked, ["size", "block"])
        .join(held, ["size", "candidate_block"])
        .select("q_ids", "q_low", "q_vectors", "ids", "vectors")
    )

    def score(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                asked_ids, low, asked_vectors, ids, vectors = (batch[i][row].as_py() for i in range(5))
                asked_ids, low, ids = (np.frombuffer(x, np.int64) for x in (asked_ids, low, ids))
                left = np.frombuffer(asked_vectors, np.int64).reshape(len(asked_ids), -1)
                right = np.frombuffer(vectors, np.int64).reshape(len(ids), -1)
                limit = float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1]
                if limit < 2**53:
                    scores = (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
                else:
                    scores = left @ right.T
                for a in range(0, len(asked_ids), 128):
                    yield answer(asked_ids[a : a + 128], low[a : a + 128], ids, scores[a : a + 128])

    return met.mapInArrow(score, schema)


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each query.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of long); the rows for which
    the SQL condition ``is_query`` holds are the queries, and every row with another
    ``vec_id`` and a vector as long is a candidate.  Ties go to the smaller ``vec_id``.
    A query with fewer candidates gets all of them.  Null and empty vectors, and those
    with null components, take no part.  Scores must fit into 64 bits.
    """
    work_dir(vectors.sparkSession)
    whole = F.coalesce(F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0), F.lit(False))
    rows = vectors.select("vec_id", "vector").filter(F.col("vec_id").isNotNull() & whole).checkpoint()
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    longest = rows.agg(F.max(square)).first()[0] or 0.0
    bound = int(longest * 1.000001) + 1
    candidates = _packed(rows.withColumn("low", F.lit(0).cast("long")), CANDIDATE_BLOCK).checkpoint()
    queries = rows.filter(is_query).dropDuplicates(["vec_id"])
    state = queries.select("vec_id", F.lit(-bound).cast("long").alias("low"), F.lit(0).cast("long").alias("above"))
    width = 2 * bound + 1
    while width > 1:
        span, width = width, -(-width // BINS)

        def count(asked, low, ids, scores, span=span, width=width):
            past = scores - low[:, None]
            outside = (past < 0) | (past >= span) | (asked[:, None] == ids[None, :])
            flat = np.where(outside, 0, past // width + 1) + np.arange(len(asked))[:, None] * (BINS + 1)
            counts = np.bincount(flat.ravel(), minlength=len(asked) * (BINS + 1)).reshape(len(asked), -1)[:, 1:]
            better = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
            row, at = np.nonzero((counts > 0) & (better < k))
            return pa.RecordBatch.from_arrays(
                [pa.array(asked[row]), pa.array(at.astype(np.int32)), pa.array(counts[row, at])], ["vec_id", "bin", "n"]
            )

        counted = _scored(queries.join(state.drop("above"), "vec_id"), candidates, count, "vec_id long, bin int, n long")
        better = Window.partitionBy("vec_id").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
        reached = (
            counted.groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))
            .withColumn("before", F.coalesce(F.sum("n").over(better), F.lit(0)))
            .join(state, "vec_id")
            .filter(F.col("above") + F.col("before") < k)
            .groupBy("vec_id")
            .agg(
                F.min(F.struct("bin", (F.col("above") + F.col("before")).alias("above"))).alias("at"),
                (F.sum("n") + F.max("above") >= k).alias("full"),
            )
        )
        state = (
            state.withColumnRenamed("above", "was").join(reached, "vec_id", "left")
            .select(
                "vec_id",
                (F.col("low") + F.when(F.col("full"), F.col("at.bin") * F.lit(width)).otherwise(0)).cast("long").alias("low"),
                F.when(F.col("full"), F.col("at.above")).otherwise(F.col("was")).alias("above"),
            )
            .checkpoint()
        )

    def keep(asked, low, ids, scores):
        scores = np.where(asked[:, None] == ids[None, :], np.iinfo(np.int64).min, scores)
        tied = scores == low[:, None]
        kept = (scores > low[:, None]) | (tied & (np.cumsum(tied, axis=1) <= k))
        row, at = np.nonzero(kept)
        return pa.RecordBatch.from_arrays(
            [pa.array(asked[row]), pa.array(ids[at]), pa.array(scores[row, at])], ["query_id", "vec_id", "score"]
        )

    found = _scored(queries.join(state.drop("above"), "vec_id"), candidates, keep, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all ``embeddings``, on components in 64ths."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = table.filter(usable("embedding")).select("vec_id", scaled.alias("vector"))
    return top_inner_products(vectors, "vec_id % 20 = 0")
