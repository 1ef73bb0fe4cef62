"""Packing tokenised texts into as few fixed-length sequences as possible.

Texts are cut into pieces no longer than a sequence.  Pieces are dealt out into
groups of bounded size, and each group packs its own by best-fit decreasing.
Dual-feasible functions give a lower bound on the sequences a group needs; a group
that meets it is certified.  Groups with gaps then exchange: the pieces of their
unfilled sequences, and of the emptiest sequence of a certified group, are dealt
out anew and packed again, until all sequences together meet the bound of the whole
table, one group held all that was left, or an exchange saves next to nothing.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.bpe import BATCH_TEXTS, Encoder, read_tokenizer
from salesloom.llm.words import text_slices
from salesloom.session import work_dir

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
#: Pieces that one group packs on average.
GROUP_PIECES = 100_000

#: An exchange that saves less than this share of its sequences is the last.
LEAST_SAVED = 0.001

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long, open boolean"


def lower_bound(counts: np.ndarray) -> int:
    """Fewest sequences for ``counts[n]`` pieces of each length ``n`` up to the capacity ``len(counts) - 1``.

    The highest of two families of bounds.  For each threshold, pieces longer than the
    capacity less the threshold fill a sequence, other pieces above half need one each,
    and what pieces down to the threshold do not fit beside those needs more.  For each
    ``k``, a piece longer than ``j`` parts of ``k + 1`` takes at least ``j`` parts of ``k``,
    so pieces from a third to half of a sequence count as half of one.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    number = np.concatenate(([0], np.cumsum(counts)))
    tokens = np.concatenate(([0], np.cumsum(counts * sizes)))
    half = capacity // 2
    small = np.arange(half + 1)
    alone = number[-1] - number[half + 1]
    beside = tokens[capacity - small + 1] - tokens[half + 1]
    paired = number[capacity - small + 1] - number[half + 1]
    rest = tokens[half + 1] - tokens[small]
    extra = rest - (paired * capacity - beside)
    best = int(alone + max(0, (-(-extra // capacity)).max()))
    for k in range(1, 33):
        parts, even = np.divmod((k + 1) * sizes, capacity)
        weight = int((counts * np.where(even == 0, k * sizes, parts * capacity)).sum())
        best = max(best, -(-weight // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, and the free space of each sequence."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, count = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = spaces >> need
        if fitting:
            space = need + (fitting & -fitting).bit_length() - 1
            at = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, at = capacity, count
            count += 1
        sequence[i], offset[i] = at, capacity - space
        if not by_space[space - need]:
            spaces |= 1 << (space - need)
        by_space[space - need].append(at)
    free = np.zeros(count, np.int64)
    for space, held in enumerate(by_space):
        free[held] = space
    return sequence, offset, free


def text_pieces(docs: DataFrame, capacity: int, tokenizer: str | None) -> DataFrame:
    """The pieces of every text's ids, each text closed by the end id; a null text counts as empty."""
    told = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def cut(batches):
        encoder = Encoder(told.value)
        for whole in batches:
            for batch in text_slices(whole, BATCH_TEXTS):
                ids, bounds = encoder.encode(batch["text"].to_pylist())
                rows = []
                for doc_id, a, b in zip(batch["doc_id"].to_pylist(), bounds.tolist(), bounds[1:].tolist(), strict=False):
                    own = np.append(ids[a:b], np.int32(END_OF_TEXT)).astype("<i4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start : start + capacity]
                        rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
                columns = zip(*rows, strict=True)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def _pack(pieces: DataFrame, groups: int, round_number: int, capacity: int) -> DataFrame:
    """One round: every group packs its pieces and marks the sequences it would exchange as open."""

    def pack(key, table):
        lengths = table["length"].to_numpy()
        sequence, offset, free = best_fit_decreasing(lengths, capacity)
        certified = len(free) <= lower_bound(np.bincount(lengths, minlength=capacity + 1))
        is_open = np.zeros(len(free), bool) if certified else free > 0
        is_open[np.argmax(free)] |= free.max() > 0
        first = (round_number << 56) + (key[0].as_py() << 28)
        return (
            table.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            .append_column("sequence_id", pa.array(sequence + first))
            .append_column("offset", pa.array(offset))
            .append_column("open", pa.array(is_open[sequence]))
        )

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(round_number)), F.lit(groups))
    return pieces.withColumn("group", group).groupBy("group").applyInArrow(pack, PLACED)


def pack_texts(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``start`` counts the text's ids before the piece, and ``offset`` is the piece's
    place in its sequence, without gaps from 0.  Only texts longer than a sequence are
    cut.  A null or empty text is one piece with the end id.  Every row of ``docs`` is
    packed, repeated ones too; other columns are ignored.  ``tokenizer`` is the path of
    a tokenizer's JSON file.
    """
    work_dir(docs.sparkSession)
    pieces = text_pieces(docs, capacity, tokenizer).checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    bound, left = lower_bound(counts), int(counts.sum())
    groups, round_number, settled = left // GROUP_PIECES + 1, 0, []
    final, exchanged = 0, None
    while True:
        placed = _pack(pieces, groups, round_number, capacity).checkpoint()
        if groups == 1:
            settled.append(placed)
            break
        used, closed, left = placed.agg(
            F.count_if(F.col("offset") == 0), F.count_if((F.col("offset") == 0) & ~F.col("open")), F.count_if("open")
        ).first()
        if final + used <= bound or (exchanged and used > exchanged * (1 - LEAST_SAVED)):
            settled.append(placed)
            break
        final, exchanged = final + closed, used - closed
        settled.append(placed.filter(~F.col("open")))
        pieces = placed.filter("open").drop("sequence_id", "offset", "open")
        groups, round_number = left // GROUP_PIECES + 1, round_number + 1
    packed = settled[0]
    for more in settled[1:]:
        packed = packed.unionByName(more)
    return packed.drop("open")


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences."""
    return pack_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
