"""Removing passages that an earlier text, or an earlier place of the same text, already holds.

A passage is repeated if its windows of ``window`` words are.  Windows are searched
level by level: short ones first, and only those that are repeated at one length are
extended to twice that length, until the full length is reached or none is left.  At
a shorter length a window is represented by the least hash among its parts of that
length.  Equal windows pick equal parts, wherever they start, and neighbouring
windows mostly share one, so few parts are compared for each text.

Texts are packed into rows of bounded size.  Each row sends its distinct hashes to
shards, one list for each shard, and gets back one bit for each.  A passage that many
texts share is sent once by each row that holds it.  Hashes have 64 bits: of ``n``
windows, about one in ``2 ** 64 / n`` is taken for a repeat by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.blocks import packed_texts, unpacked_texts
from salesloom.llm.words import mix, powers, runs, text_slices, word_blocks
from salesloom.session import work_dir

WINDOW = 20
#: Parts are compared from this many words on.
SHORTEST = 5
#: Text packed into one row, and text whose windows one shard takes on average.
ROW_BYTES, SHARD_BYTES = 8 << 20, 32 << 20

FIRST_ID = -(1 << 63)
ANSWERS = "array<struct<length: int, shard: long, asked: int, bits: binary>>"
REMOVED = "doc_id long, n_words long, passages array<struct<start: long, length: long>>, kept string"


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every ``length`` consecutive words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    up, down = powers(len(words))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)])))
    count = len(words) - length + 1
    return mix((sums[length:] - sums[:-length]) * down[:count])


def least_parts(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` neighbouring hashes, the position of the least one, by its high half; the first of equal ones."""
    least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: reach - width], least[width - reach :])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


class Windows:
    """The windows of some texts, ordered by ``doc_id`` and place, that may be repeated."""

    def __init__(self, texts: pa.ChunkedArray, window: int, shards: int) -> None:
        blocks = list(word_blocks(texts, fold=False))
        self.words = np.concatenate([np.zeros(0, np.uint64), *(words for _, words, _ in blocks)])
        self.bounds = np.concatenate([[0], *(np.diff(bounds) for _, _, bounds in blocks)]).cumsum()
        self.window, self.shards = window, shards
        starts = np.arange(max(len(self.words) - window + 1, 0))
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))[: len(starts)]
        self.starts = starts[starts + window <= ends]

    def parts(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions to ask about, ordered by shard, their hashes, and for each window the index of its position."""
        hashes = window_hashes(self.words, length)
        if not len(self.starts):
            return self.starts, hashes[:0], self.starts
        picked = least_parts(hashes, self.window - length + 1)[self.starts] if length < self.window else self.starts
        places, part = np.unique(picked, return_inverse=True)
        _, first, same = np.unique(hashes[places], return_index=True, return_inverse=True)
        order = np.lexsort((first, hashes[places[first]] % np.uint64(self.shards)))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.often = np.bincount(same)[order] > 1
        self.is_first = np.zeros(len(places), bool)
        self.is_first[first] = True
        return places[first[order]], hashes[places[first[order]]], rank[same][part]

    def keep_repeated(self, length: int, found: np.ndarray) -> None:
        """Keep the windows whose part is repeated, given what the shards found."""
        _, _, part = self.parts(length)
        if len(part):
            self.starts = self.starts[(found | self.often)[part]]

    def covered(self, found: np.ndarray) -> np.ndarray:
        """Which words lie in a window that also starts earlier."""
        _, _, part = self.parts(self.window)
        later = self.starts[found[part] | ~self.is_first] if len(part) else self.starts
        change = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(change, later, 1)
        np.add.at(change, later + self.window, -1)
        return np.cumsum(change[:-1]) > 0


def _unpack(row: dict, levels: list[int], window: int, shards: int) -> tuple[pa.Table, Windows, np.ndarray]:
    """The texts of a packed row, the windows that all but the last of the answered levels left, and the last answer."""
    table = unpacked_texts(row["texts"])
    windows = Windows(table["text"], window, shards)
    found = np.zeros(0, bool)
    answers = sorted(row["answers"] or [], key=lambda a: (a["length"], a["shard"]))
    for length in levels:
        bits = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["asked"]) for a in answers if a["length"] == length]
        found = np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool)
        if length < window:
            windows.keep_repeated(length, found)
    return table, windows, found


def _ask(rows: DataFrame, length: int, before: list[int], window: int, shards: int) -> DataFrame:
    """Per packed row and shard one bit for each distinct part: whether it is repeated, or at full length starts earlier."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                table, windows, _ = _unpack(row, before, window, shards)
                places, hashes, _ = windows.parts(length)
                ids = table["doc_id"].fill_null(FIRST_ID).to_numpy()
                owners = ids[np.searchsorted(windows.bounds, places, "right") - 1] if length == window else places[:0]
                shard = (hashes % np.uint64(shards)).astype(np.int64)
                cuts = runs(shard)
                lists = list(zip(cuts, cuts[1:], strict=False))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(lists), pa.int64()),
                        pa.array(shard[cuts[:-1]], pa.int64()),
                        pa.array([hashes[a:b].tobytes() for a, b in lists], pa.binary()),
                        pa.array([pa.compress(owners[a:b].tobytes(), "zstd", asbytes=True) for a, b in lists], pa.binary()),
                    ],
                    ["part", "shard", "hashes", "owners"],
                )

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        hashes = [np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()]
        asked = [len(h) for h in hashes]
        order = np.argsort(np.concatenate(hashes), kind="stable")
        cuts = runs(np.concatenate(hashes)[order])
        sizes = np.diff(cuts)
        if length < window:
            found = np.repeat(sizes > 1, sizes)
        else:
            packed = zip(table["owners"].to_pylist(), asked, strict=True)
            owners = np.concatenate([np.frombuffer(pa.decompress(o, 8 * n, "zstd"), np.int64) for o, n in packed])[order]
            least = np.repeat(np.minimum.reduceat(owners, cuts[:-1]), sizes)
            first = np.minimum.reduceat(np.where(owners == least, np.arange(len(owners)), len(owners)), cuts[:-1])
            found = np.ones(len(owners), bool)
            found[first] = False
        bits = np.empty(len(order), bool)
        bits[order] = found
        ends = np.cumsum(asked)
        return pa.table(
            {
                "part": table["part"],
                "length": pa.array([length] * len(asked), pa.int32()),
                "shard": table["shard"],
                "asked": pa.array(asked, pa.int32()),
                "repeated": pa.array([int(bits[e - n : e].sum()) for e, n in zip(ends, asked, strict=True)], pa.int32()),
                "bits": pa.array([np.packbits(bits[e - n : e]).tobytes() for e, n in zip(ends, asked, strict=True)], pa.binary()),
            }
        )

    lists = rows.mapInArrow(ask, "part long, shard long, hashes binary, owners binary")
    kind = "part long, length int, shard long, asked int, repeated int, bits binary"
    return lists.groupBy("shard").applyInArrow(answer, kind).checkpoint()


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, passages, kept`` for every row of ``docs``.

    A word goes if some ``window`` consecutive words around it also start earlier: in a
    text with a smaller ``doc_id``, or earlier in the same text.  All texts are judged as
    they came in.  ``passages`` has the start (a word number from 0) and length of each
    stretch that goes, and ``kept`` the other words joined by single spaces.  Words are
    split at ASCII white space and compared as they are.

    A null text has no words.  Rows without a ``doc_id`` come before all others, and of
    rows that share one, or have none, any may come first, but one keeps the passage.
    Other columns are ignored.
    """
    work_dir(docs.sparkSession)
    shards = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES + 1
    packed = packed_texts(docs.select("doc_id", "text"), ROW_BYTES)
    levels = [window]
    while levels[0] % 2 == 0 and levels[0] >= 2 * SHORTEST:
        levels.insert(0, levels[0] // 2)
    rows, answers, answered = packed.withColumn("answers", F.lit(None).cast(ANSWERS)), None, []
    for length in levels:
        found = _ask(rows, length, answered, window, shards)
        answers = found if answers is None else answers.unionByName(found)
        answered = [*answered, length]
        lists = answers.groupBy("part").agg(F.collect_list(F.struct("length", "shard", "asked", "bits")).alias("answers"))
        rows = packed.join(lists, "part", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                table, windows, found = _unpack(row, answered, window, shards)
                gone = windows.covered(found)
                yield from _kept(table, gone, windows.bounds)

    return rows.mapInArrow(remove, REMOVED)


def _kept(table: pa.Table, gone: np.ndarray, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The texts of one packed row without the words that go, some at a time."""
    at = 0
    for batch in table.combine_chunks().to_batches():
        for part in text_slices(batch, batch.num_rows):
            kept, passages = [], []
            for i, text in enumerate(part["text"].to_pylist(), at):
                words, drop = (text or "").encode().split(), gone[bounds[i] : bounds[i + 1]]
                edges = np.flatnonzero(np.diff(np.concatenate(([0], drop, [0])))).tolist()
                passages.append([{"start": a, "length": b - a} for a, b in zip(edges[::2], edges[1::2], strict=True)])
                for a, b in reversed(list(zip(edges[::2], edges[1::2], strict=True))):
                    del words[a:b]
                kept.append(b" ".join(words).decode())
            span = pa.struct([("start", pa.int64()), ("length", pa.int64())])
            sizes = np.diff(bounds[at : at + part.num_rows + 1])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(passages, pa.list_(span)), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "passages", "kept"],
            )
            at += part.num_rows


def document_repeats(spark, sf_dir: str) -> DataFrame:
    """How many words of each of ``documents`` repeat an earlier passage, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("passages", F.lit(0).cast("long"), lambda total, p: total + p["length"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
