"""Near-duplicate vectors through an index of pivot permutations.

A sample of the vectors serves as pivots, and each vector is described by its few
nearest ones.  Similar vectors have nearly the same nearest pivots, so the inverted
lists are kept per pair of pivots: a list holds the vectors that have both among
their nearest, and two vectors meet if they share at least two.  Within a list all
cosines are computed exactly.  Two vectors that meet in several lists count only in
that of their first two shared pivots.

Equal vectors are one entry of the index with a weight.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.blocks import GROUP, meeting_blocks
from salesloom.llm.words import runs
from salesloom.operators.components import linked_components
from salesloom.session import work_dir

#: Pivots are a hash sample of the vectors, twice the square root of their number, and at most so many.
MOST_PIVOTS = 16_384
NEAREST = 5
CLOSE_PIVOTS = 0.7
BLOCK_VECTORS = 1024


def usable(vector: str) -> Column:
    """Whether a vector has components, all of them finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _spread_out(points: np.ndarray) -> np.ndarray:
    """Unit vectors of those points that are not close to an earlier one.

    Close pivots would describe similar vectors by different ones.
    """
    units = points / np.linalg.norm(points, axis=1)[:, None]
    kept = np.zeros_like(units)
    count = 0
    for unit in units:
        if not count or (kept[:count] @ unit).max() < CLOSE_PIVOTS:
            kept[count] = unit
            count += 1
    return kept[:count]


def _published(vectors: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """A row for each vector and each two of its nearest pivots."""

    def describe(batches):
        for batch in batches:
            sizes = np.diff(batch["vector"].offsets.to_numpy()) if batch.num_rows else np.zeros(0, int)
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                points = _matrix(part["vector"])
                unit = points / np.linalg.norm(points, axis=1)[:, None]
                near = np.argsort(-(unit @ pivots[size].T), axis=1, kind="stable")[:, :NEAREST].astype(np.int64)
                near = np.sort(near, axis=1)
                if near.shape[1] < 2:
                    near = np.column_stack((near, near + 1))
                pairs = list(combinations(range(near.shape[1]), 2))
                repeated = part.take(pa.array(np.repeat(np.arange(len(near)), len(pairs))))
                lists = np.stack([(size << 40) + (near[:, a] << 20) + near[:, b] for a, b in pairs], axis=1).ravel()
                listed = pa.array(np.repeat(near, len(pairs), axis=0).tolist(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*repeated.columns, pa.array(lists), listed], ["vec_id", "vector", "weight", "list", "near"]
                )

    return vectors.mapInArrow(
        describe, "vec_id long, vector array<double>, weight long, list long, near array<long>"
    )


def _links(least_cosine: float):
    """Exact links within the lists of one group: per vector the weight it links to there, and a root to tie it to."""

    def compare(table: pa.Table) -> pa.Table:
        lists = table["list"].to_numpy()
        order = np.argsort(lists, kind="stable")
        ids, weights, own = (table[c].to_numpy() for c in ("vec_id", "weight", "own"))
        across = table["high"][0].as_py() != table["low"][0].as_py()
        found = []
        cuts = runs(lists[order])
        for a, b in zip(cuts, cuts[1:], strict=False):
            at = order[a:b]
            if len(at) < 2:
                continue
            part = table.take(pa.array(at))
            points, near = _matrix(part["vector"]), _matrix(part["near"]).astype(np.int64)
            norms = np.linalg.norm(points, axis=1)
            x, y = np.nonzero(np.triu(points @ points.T / norms[:, None] / norms[None, :] >= least_cosine, 1))
            if across:
                x, y = x[own[at][x] != own[at][y]], y[own[at][x] != own[at][y]]
            first, second = (int(lists[at[0]]) >> 20) & 0xFFFFF, int(lists[at[0]]) & 0xFFFFF
            earlier = np.zeros(len(x), bool)
            for i in range(near.shape[1]):
                pivot = near[x, i]
                counts = (pivot < second) & (pivot != first)
                earlier |= counts & (near[y] == pivot[:, None]).any(axis=1)
            x, y = x[~earlier], y[~earlier]
            if not len(x):
                continue
            w = weights[at]
            linked = np.bincount(x, w[y], len(at)) + np.bincount(y, w[x], len(at))
            root, before = np.arange(len(at)), None
            while before is None or (root != before).any():
                before = root.copy()
                np.minimum.at(root, x, before[y])
                np.minimum.at(root, y, before[x])
            used = linked > 0
            found.append((ids[at][used], ids[at][root[used]], linked[used].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("vec_id", "root", "linked"), columns, strict=True)))

    return compare


def embedding_groups(vectors: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers); other
    columns are ignored.  Vectors link when their cosine is at least
    ``least_cosine``.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest ``vec_id`` that links reach, and ``kept`` marks
    the row that has it.  Null, empty and zero vectors, and those with null or
    non-finite components, link with nothing; nor do vectors of different length.
    """
    work_dir(vectors.sparkSession)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).withColumn(
        "vector", F.when(usable("vector") & F.exists("vector", lambda x: x != 0), F.col("vector"))
    )
    unique = (
        rows.filter(F.col("vector").isNotNull() & F.col("vec_id").isNotNull())
        .groupBy("vector")
        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("weight"))
        .select("vec_id", "vector", "weight")
        .checkpoint()
    )
    wanted = min(int(2 * unique.count() ** 0.5) + NEAREST, MOST_PIVOTS)
    sample = unique.select("vector").orderBy(F.xxhash64("vector")).limit(wanted).collect()
    pivots: dict[int, list] = {}
    for row in sample:
        pivots.setdefault(len(row[0]), []).append(row[0])
    for (size,) in unique.select(F.size("vector")).distinct().collect():
        pivots.setdefault(size, [[1.0] * size])
    units = {size: _spread_out(np.array(found)) for size, found in pivots.items()}

    lists = _published(unique, units)
    found = (
        meeting_blocks(lists, "list", "vec_id", BLOCK_VECTORS)
        .groupBy(*GROUP)
        .applyInArrow(_links(least_cosine), "vec_id long, root long, linked long")
        .checkpoint()
    )
    components = linked_components(found, "vec_id", "root")
    linked = found.groupBy(F.col("vec_id").alias("node")).agg(F.sum("linked").alias("linked"))
    entries = (
        unique.join(linked, unique.vec_id == linked.node, "left")
        .drop("node")
        .join(components, unique.vec_id == components.node, "left")
        .select(
            "vector",
            (F.coalesce("linked", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    return rows.join(entries, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def near_duplicate_vectors(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return embedding_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
