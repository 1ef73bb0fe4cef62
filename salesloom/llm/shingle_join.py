"""Near-duplicate texts: an exact self-join on the Jaccard similarity of word shingles.

Two texts are linked when ``100 * |A & B| >= percent * |A | B|`` for their sets
of distinct shingles.  PartEnum signatures avoid comparing all texts: sets of
similar size meet in a size band, whose shingle domain is cut into parts.  Linked
sets differ in so few shingles that several parts are equal in both, so each set
publishes enumerated subsets (of one part each) as signatures.

1. Each text becomes a set id, so exact copies are one set from here on.
2. Signatures are dealt out by hash into shards of bounded size.  Sets that share
   fewer signatures than linked sets must share are dropped.
3. Sets of a band that share signatures, directly or through others, form clusters.  Each
   set is tied to its signature's smallest holder only, never to all holders.
4. Within a cluster, in blocks, sets whose rarest shingles meet are compared exactly, and
   each block returns one link per set.  Texts that only quote the same passages do not meet.

Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.blocks import GROUP, meeting_blocks
from salesloom.llm.words import mix, runs, word_blocks
from salesloom.operators.components import linked_components
from salesloom.session import work_dir

#: Bytes of text whose signatures one shard takes on average.
SHARD_TEXT_BYTES = 32 << 20

#: Sets compared with each other at once.
BLOCK_SETS = 2048

_STEP = 0x9FB21C651E98DF25


def shingle_sets(texts: pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order.

    A text with fewer words than ``width`` has one shingle, its whole word
    sequence; a text without words has none.
    """
    powers = [np.uint64(pow(_STEP, i, 1 << 64)) for i in range(width)]
    for _, words, bounds in word_blocks(texts):
        spans = max(len(words) - width + 1, 0)
        mixed = np.zeros(spans, np.uint64)
        for i in range(width):
            mixed += words[i : i + spans] * powers[i]
        mixed = mix(mixed)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(mixed[a : b - width + 1])
            elif b > a:
                short = (words[a:b] * np.array(powers[: b - a])).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(b - a)]))
            else:
                yield words[:0]


def set_id(shingles: np.ndarray) -> int:
    """Signed 64-bit identity of a shingle set; 0 stands for the empty set."""
    if not len(shingles):
        return 0
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def size_bands(percent: int, largest: int) -> list[int]:
    """First sizes of the bands, each about 1.5 times the one before, up to beyond ``largest``."""
    edges = [1]
    while edges[-1] <= largest * 100 // percent:
        edges.append(edges[-1] * 3 // 2 + 1)
    return [*edges, edges[-1] * 3 // 2 + 1]


def signatures(shingles: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """For each size band of one set: its signatures there, and how many of them any linked set shares.

    With at most ``differ`` shingles in only one of two linked sets, at most
    ``differ`` of their parts are unequal.  If both publish their
    ``differ + shared`` largest parts, in one order for all sets, they publish
    ``shared`` in common.  Large parts come first because a passage that unrelated
    texts quote rarely fills one alone.  A set with too few filled parts publishes
    them all and the empty ones too, and need not share a certain number.
    """
    size = len(shingles)
    most, least = size * 100 // percent, -(-size * percent // 100)
    edges = size_bands(percent, size)
    bands = {int(np.searchsorted(edges, n, "right")) - 1 for n in (size, most)}
    must_share = 1 + (size + least) * (100 - percent) // (100 + percent) // 4
    for band in bands:
        top = edges[band + 1] - 1
        differ = (size + min(most, top)) * (100 - percent) // (100 + percent)
        if not differ:
            continue
        parts = 2 * top * (100 - percent) // (100 + percent) * 5 // 4 + 3
        part = (shingles % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = runs(part[order])
        held = np.diff(cuts)
        at = part[order[cuts[:-1]]]
        content = mix(np.add.reduceat(mix(shingles[order]), cuts[:-1]) + at.astype(np.uint64))
        published = differ + 1 + differ // 4
        enough = len(held) >= published
        if enough:
            content = content[np.lexsort((content, -held))[:published]]
        else:
            empty = np.setdiff1d(np.arange(parts), at).astype(np.uint64)
            content = np.concatenate((content, mix(empty)))
        yield band, mix(content + np.uint64(band)), must_share if enough else 1


def text_sets(docs: DataFrame, width: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, set_id)`` per row of ``docs``; a null text counts as empty."""

    def measure(batches):
        for batch in batches:
            sizes, ids = [], []
            for s in shingle_sets(batch["text"], width):
                sizes.append(len(s))
                ids.append(set_id(s))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())],
                ["doc_id", "n_shingles", "set_id"],
            )

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, n_shingles long, set_id long")


def _dealt_signatures(docs: DataFrame, width: int, percent: int, shards: int) -> DataFrame:
    """``(shard, keys, owners, needs)``: packed signatures, their sets' ids, and what these must share by band.

    ``needs`` holds the number of signatures to share times 256, plus the band.
    """

    def publish(batches):
        seen = set()
        for batch in batches:
            keys, owners, needs = [], [], []
            for s in shingle_sets(batch["text"], width):
                owner = set_id(s)
                if len(s) and owner not in seen:
                    seen.add(owner)
                    for band, own, need in signatures(s, percent):
                        keys.append(own)
                        owners.append(np.full(len(own), owner, np.int64))
                        needs.append(np.full(len(own), need * 256 + band, np.int32))
            if not keys:
                continue
            columns = [np.concatenate(c) for c in (keys, owners, needs)]
            shard = ((columns[0] >> np.uint64(32)) % np.uint64(shards)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            cuts = runs(shard[order])
            packed = [
                pa.array([c[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())
                for c in columns
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard[order[cuts[:-1]]]) if len(order) else pa.array([], pa.int32()), *packed],
                ["shard", "keys", "owners", "needs"],
            )

    return docs.select("text").mapInArrow(publish, "shard int, keys binary, owners binary, needs binary")


def _unpacked(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _shared(table: pa.Table) -> pa.Table:
    """The holders of every signature that at least two sets of a shard publish."""
    keys, owners, needs = (
        _unpacked(table[name], kind)
        for name, kind in (("keys", np.int64), ("owners", np.int64), ("needs", np.int32))
    )
    order = np.argsort(keys)
    cuts = runs(keys[order])
    order = order[np.repeat(np.diff(cuts) > 1, np.diff(cuts))]
    order = order[np.lexsort((owners[order], keys[order]))]
    keys, owners, needs = keys[order], owners[order], needs[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    keys, owners, needs = keys[fresh], owners[fresh], needs[fresh]
    cuts = runs(keys)
    several = np.repeat(np.diff(cuts) > 1, np.diff(cuts))
    return pa.table({"key": keys[several], "owner": owners[several], "need": needs[several]})


def _clusters(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(set_id, cluster)`` of sets that may be linked; linked sets have a cluster in common.

    Clusters are formed within size bands, so that they do not chain sets of all sizes.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = text_bytes // SHARD_TEXT_BYTES + 1
    shared = (
        _dealt_signatures(docs, width, percent, shards)
        .groupBy("shard")
        .applyInArrow(_shared, "key long, owner long, need int")
        .checkpoint()
    )
    shared = shared.withColumn("node", F.xxhash64("owner", F.col("need") % 256))
    enough = shared.groupBy("node").agg(
        F.count(F.lit(1)).alias("n"), F.floor(F.max("need") / 256).alias("need"), F.min("owner").alias("set_id")
    )
    enough = enough.filter("n >= need").select("node", "set_id")
    kept = shared.select("key", "node").join(enough, "node").select("key", "node")
    first = kept.groupBy("key").agg(F.min("node").alias("first"))
    ties = kept.join(first, "key").filter(F.col("node") != F.col("first"))
    return linked_components(ties, "node", "first").join(enough, "node").select("set_id", F.col("component").alias("cluster"))


def _groups(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Indices of sets that may be linked, directly or through others, in groups of two or more.

    Linked sets share at least ``percent`` of the shingles of each.  So if every set leaves
    out one shingle less than these, and all prefer to leave out what many sets hold, two
    linked sets still have a shingle in common.
    """
    sizes = np.array([len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rarity = np.empty(len(held), np.int64)
    rarity[np.argsort(held, kind="stable")] = np.arange(len(held))
    row, column = np.divmod(np.sort(np.repeat(np.arange(len(sets)), sizes) * len(held) + rarity[column]), len(held))
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rare = place <= np.repeat(sizes * (100 - percent) // 100, sizes)
    order = np.argsort(column[rare], kind="stable")
    row, cuts = row[rare][order], runs(column[rare][order])
    group, before = np.arange(len(sets)), None
    while before is None or (group != before).any():
        before = group.copy()
        np.minimum.at(group, row, np.repeat(np.minimum.reduceat(group[row], cuts[:-1]), np.diff(cuts)))
        group = group[group]
    order = np.argsort(group, kind="stable")
    return [g for g in np.split(order, runs(group[order])[1:-1]) if len(g) > 1]


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    sizes = [len(s) for s in sets]
    row = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    cuts = runs(values[order])
    several = np.repeat(np.diff(cuts) > 1, np.diff(cuts))
    column = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))[several]
    row = row[order][several]
    common = np.zeros((len(sets), len(sets)), np.float32)
    at = runs(column)
    step = 4096
    for a in range(0, len(at) - 1, step):
        b = min(a + step, len(at) - 1)
        held = np.zeros((len(sets), b - a), np.float32)
        held[row[at[a] : at[b]], np.repeat(np.arange(b - a), np.diff(at[a : b + 1]))] = 1
        common += held @ held.T
    return common.astype(np.int32)


def _roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first one that links reach."""
    sizes = np.array([len(s) for s in sets], np.int32)
    common = _common(sets)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    root, before = np.arange(len(sets)), None
    while before is None or (root != before).any():
        before = root
        root = np.where(linked, root[None, :], len(sets)).min(axis=1)
    return root


def _links(percent: int):
    """Exact links within a group of sets, as one ``(set_id, root)`` row per linked set."""

    def compare(table: pa.Table) -> pa.Table:
        clusters, ids = table["cluster"].to_numpy(), table["set_id"].to_numpy()
        order = np.lexsort((ids, clusters))
        fresh = np.ones(len(ids), bool)
        fresh[1:] = (np.diff(ids[order]) != 0) | (np.diff(clusters[order]) != 0)
        order = order[fresh]
        shingles = table["shingles"]
        found, roots = [ids[:0]], [ids[:0]]
        cuts = runs(clusters[order])
        for a, b in zip(cuts, cuts[1:], strict=False):
            sets = [np.frombuffer(shingles[i].as_py(), np.uint64) for i in order[a:b].tolist()]
            for group in _groups(sets, percent):
                own = ids[order[a:b][group]]
                root = _roots([sets[i] for i in group.tolist()], percent)
                linked = root != np.arange(len(root))
                found.append(own[linked])
                roots.append(own[root[linked]])
        return pa.table({"set_id": np.concatenate(found), "root": np.concatenate(roots)})

    return compare


def _packed_sets(docs: DataFrame, width: int) -> DataFrame:
    """``(set_id, shingles)`` with the sorted 64-bit hashes as bytes."""

    def pack(batches):
        for batch in batches:
            sets = list(shingle_sets(batch["text"], width))
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["set_id", "shingles"],
            )

    return docs.select("text").mapInArrow(pack, "set_id long, shingles binary")


def shingle_components(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    ``component_id`` is the smallest ``doc_id`` that links reach, itself
    included.  A null or empty text has no shingles and links with nothing.
    Repeated rows are each returned.  A row without a ``doc_id`` passes links on, but
    has no id to lend.
    """
    work_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sets = text_sets(docs, width).checkpoint()
    clusters = _clusters(docs, width, percent).checkpoint()

    placed = meeting_blocks(clusters, "cluster", "set_id", BLOCK_SETS)
    one_each = sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(clusters, "set_id", "left_semi")
    unnamed = one_each.filter("doc_id is null").select("set_id")
    packed = _packed_sets(docs.join(one_each, "doc_id", "left_semi"), width).unionByName(
        _packed_sets(docs.filter("doc_id is null"), width).join(unnamed, "set_id", "left_semi").dropDuplicates(["set_id"])
    )
    links = (
        placed.join(packed, "set_id")
        .groupBy(*GROUP)
        .applyInArrow(_links(percent), "set_id long, root long")
    )
    found = linked_components(links, "set_id", "root").select(F.col("node").alias("set_id"), "component")

    grouped = sets.join(found, "set_id", "left").withColumn(
        "component", F.when(F.col("set_id") != 0, F.coalesce("component", "set_id"))
    )
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def near_duplicates(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return shingle_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
