"""Scoring texts with a bigram language model learned from the same corpus.

The model is a hierarchical Dirichlet smoothing of counts:

    p(w)     = (c(w) + 1) / (N + V + 1)
    p(w | v) = (c(v w) + strength * p(w)) / (c(v) + strength)

Texts are packed into rows of bounded size.  Each row asks the shards once for each
distinct word it holds, then once for each distinct pair, and sends along how often
it saw them in training texts.  So a word or pair that fills the corpus costs no more
than one entry for each row.  A shard takes whole contexts; a context with more
tokens than a shard should take is split by the word that follows.

A shard keeps its pairs in an n-gram trie: one increasing sequence of contexts and one
of ``(position of the context, code of the next word)``, both in Elias-Fano form, and
the smoothed share ``c(v w) / (c(v) + strength)`` of each pair in 16 bits; what ``p(w)``
adds to it is known where the text is.  A pair is found by a successor search among the
children of its context, on the compact form.  No count is pruned.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.blocks import packed_texts, unpacked_texts
from salesloom.llm.words import mix, runs, word_blocks
from salesloom.session import work_dir

#: Text packed into one row, and text whose words one shard takes on average.
ROW_BYTES, SHARD_BYTES = 8 << 20, 20 << 20
#: A context with more tokens is split; so the list of these contexts has one entry for as many tokens at most.
SHARD_TOKENS = 1 << 22

END, START = np.uint64(1), np.uint64(2)
#: Shares are stored as logarithms, in multiples of this step and 16 bits; the highest value says that a pair is unknown.
STEP = 1 / 2048
UNKNOWN = 65535


def _mapped(values: np.ndarray) -> np.ndarray:
    """The values in a memory map of their own, given back to the system when dropped."""
    if not values.nbytes:
        return values
    area = np.frombuffer(mmap.mmap(-1, values.nbytes), values.dtype)
    area[:] = values.ravel()
    return area.reshape(values.shape)


def _stored(shares: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log10(shares) / STEP), 0, UNKNOWN - 1).astype(np.uint16)


class EliasFano:
    """An increasing sequence of 64-bit numbers: whole low bytes, and the rest as gaps in a bit vector.

    In the bit vector each number is a one, after as many zeros as its high part says.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.size = len(values)
        spread = int(values[-1]) // max(self.size, 1) if self.size else 0
        self.low_bytes = min(-(-spread.bit_length() // 8), 7)
        low = np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, : self.low_bytes]
        self.low = _mapped(np.ascontiguousarray(low))
        high = (values >> np.uint64(8 * self.low_bytes)).astype(np.int64)
        self.highest = int(high[-1]) if self.size else -1
        bits = np.zeros(-(-(self.highest + self.size + 1) // 64) * 64, np.uint8)
        bits[high + np.arange(self.size)] = 1
        self.gaps = _mapped(np.packbits(bits, bitorder="little").view("<u8"))
        ones = np.cumsum(np.bitwise_count(self.gaps), dtype=np.int64)
        self.zeros = _mapped(64 * np.arange(1, len(ones) + 1) - ones)

    def _below(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have a high part below each of ``high``: the ones before that many zeros."""
        word = np.minimum(np.searchsorted(self.zeros, high), len(self.zeros) - 1)
        left = high - np.where(word > 0, self.zeros[word - 1], 0)
        free, at = ~self.gaps[word], np.zeros(len(high), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            part = (free >> at.astype(np.uint64)) & np.uint64((1 << step) - 1)
            held = np.bitwise_count(part).astype(np.int64)
            skip = held < left
            left -= np.where(skip, held, 0)
            at += np.where(skip, step, 0)
        return np.where(high > 0, 64 * word + at + 1 - high, 0)

    def _low(self, at: np.ndarray) -> np.ndarray:
        full = np.zeros((len(at), 8), np.uint8)
        full[:, : self.low_bytes] = self.low[at]
        return full.view("<u8").ravel()

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Position of each wanted number, or -1: a binary search for its successor among those with its high part."""
        if not self.size:
            return np.full(len(wanted), -1)
        high = (wanted >> np.uint64(8 * self.low_bytes)).astype(np.int64)
        low = wanted & np.uint64((1 << 8 * self.low_bytes) - 1)
        inside = high <= self.highest
        high = np.where(inside, high, 0)
        first = self._below(high)
        last = np.where(high < self.highest, self._below(np.minimum(high + 1, self.highest)), self.size)
        end = last
        for _ in range(int((last - first).max(initial=0)).bit_length()):
            middle = (first + last) // 2
            less = (first < last) & (self._low(np.minimum(middle, self.size - 1)) < low)
            first, last = np.where(less, middle + 1, first), np.where(less, last, middle)
        found = inside & (first < end) & (self._low(np.minimum(first, self.size - 1)) == low)
        return np.where(found, first, -1)


class Trie:
    """The training pairs of one shard, with their smoothed shares ``c(v w) / (c(v) + strength)``.

    Pairs may be repeated; their counts are added up.  ``split`` has the count of each
    context of which other shards hold a part.
    """

    def __init__(self, contexts, codes, counts, split: dict[int, int], strength: float) -> None:
        known, parent = np.unique(contexts, return_inverse=True)
        self.contexts = EliasFano(known)
        sizes = np.bincount(parent, counts, len(known))
        for at in np.flatnonzero(np.isin(known, np.array(list(split), np.uint64))).tolist():
            sizes[at] = split[int(known[at])]
        pairs, same = np.unique(_child(parent, codes), return_inverse=True)
        self.pairs = EliasFano(pairs)
        sizes = sizes[(pairs >> np.uint64(32)).astype(np.int64)]
        self.shares = _mapped(_stored(np.bincount(same, counts, len(pairs)) / (sizes + strength)))

    def look_up(self, contexts: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The stored share of each pair; ``contexts[i]`` has the next ``lengths[i]`` of ``codes``."""
        parent = np.repeat(self.contexts.find(contexts), lengths)
        known = np.flatnonzero(parent >= 0)
        found = np.full(len(codes), UNKNOWN, np.uint16)
        at = self.pairs.find(_child(parent[known], codes[known]))
        found[known[at >= 0]] = self.shares[at[at >= 0]]
        return found


def _child(parent: np.ndarray, code: np.ndarray) -> np.ndarray:
    return (parent.astype(np.uint64) << np.uint64(32)) | code.astype(np.uint64)


class Tokens:
    """The tokens of a packed row: words and one end per text, as positions in the row's distinct words."""

    def __init__(self, texts: bytes, shards: int) -> None:
        self.table, self.shards = unpacked_texts(texts), shards
        words, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, hashes, bounds in word_blocks(self.table["text"]):
            words.append(np.insert(np.maximum(hashes, np.uint64(3)), bounds[1:], END))
            sizes.append(np.diff(bounds) + 1)
        self.sizes = np.concatenate(sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words, self.index = np.unique(np.concatenate(words), return_inverse=True)
        self.learn = np.repeat(~self.table["held_out"].to_numpy(), self.sizes)
        self.word_shard = (self.words % np.uint64(shards)).astype(np.int64)
        self.word_order = np.argsort(self.word_shard, kind="stable")

    def word_counts(self) -> np.ndarray:
        """How often each distinct word occurs in training texts of the row."""
        return np.bincount(self.index[self.learn], minlength=len(self.words))

    def deal_pairs(self, split: dict[int, int], most: int) -> None:
        """Make the distinct pairs and give each to a shard: that of its context, or one of several if the context is split."""
        before = np.empty_like(self.index)
        before[1:] = self.index[:-1]
        before[self.starts] = len(self.words)
        names = np.append(self.words, START)
        pairs, self.pair = np.unique(before * len(names) + self.index, return_inverse=True)
        self.context, self.word = pairs // len(names), pairs % len(names)
        parts = np.ones(len(names), np.uint64)
        for at in np.flatnonzero(np.isin(names, np.array(list(split), np.uint64))).tolist():
            parts[at] = split[int(names[at])] // most + 1
        part = mix(self.words[self.word]) % parts[self.context]
        self.pair_shard = (mix(names[self.context] + part) % np.uint64(self.shards)).astype(np.int64)
        self.pair_order = np.argsort(self.pair_shard, kind="stable")


def _packed(values: np.ndarray, kind: type) -> bytes:
    return pa.compress(np.ascontiguousarray(values, kind).tobytes(), "zstd", asbytes=True)


def _unpacked(values: bytes, kind: type, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(values, count * np.dtype(kind).itemsize, "zstd"), kind)


def _per_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _answer(row: dict, name: str, kind: type) -> np.ndarray:
    """What the shards answered to a packed row, in their order."""
    lists = sorted(row[name] or [], key=lambda a: a["shard"])
    return np.concatenate([np.zeros(0, kind), *(_unpacked(a["found"], kind, a["asked"]) for a in lists)])


def _with_answers(rows: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    lists = answers.groupBy("part").agg(F.collect_list(F.struct("shard", "asked", "found")).alias(name))
    return rows.join(lists, "part", "left")


def _count_words(rows: DataFrame, shards: int, most: int) -> DataFrame:
    """Per packed row and shard the training counts of the row's words.

    ``tokens`` and ``kinds`` add up to those of all words, and ``often`` has the words with over ``most`` tokens.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _per_row(batches):
            tokens = Tokens(row["texts"], shards)
            order, counts = tokens.word_order, tokens.word_counts()
            cuts = runs(tokens.word_shard[order])
            lists = [order[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_pydict(
                {
                    "part": [row["part"]] * len(lists),
                    "shard": [int(tokens.word_shard[at[0]]) for at in lists],
                    "asked": [len(at) for at in lists],
                    "words": [tokens.words[at].tobytes() for at in lists],
                    "counts": [_packed(counts[at], np.int64) for at in lists],
                },
                pa.schema([("part", pa.int64()), ("shard", pa.int64()), ("asked", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())]),
            )

    def answer(table: pa.Table) -> pa.Table:
        asked = table["asked"].to_pylist()
        words = np.concatenate([np.frombuffer(w, np.uint64) for w in table["words"].to_pylist()])
        counts = [_unpacked(c, np.int64, n) for c, n in zip(table["counts"].to_pylist(), asked, strict=True)]
        words, same = np.unique(words, return_inverse=True)
        sums = np.bincount(same, np.concatenate(counts)).astype(np.int64)
        ends = np.cumsum(asked)
        once = [1, *[0] * (len(asked) - 1)]
        often = [{"word": w, "count": c} for w, c in zip(words[sums > most].view(np.int64).tolist(), sums[sums > most].tolist(), strict=True)]
        return pa.table(
            {
                "part": table["part"], "shard": table["shard"], "asked": table["asked"],
                "found": pa.array([_packed(sums[same[e - n : e]], np.int64) for e, n in zip(ends, asked, strict=True)], pa.binary()),
                "tokens": pa.array([int(sums.sum()) * x for x in once], pa.int64()),
                "kinds": pa.array([int((sums > 0).sum()) * x for x in once], pa.int64()),
                "often": pa.array([often * x for x in once], pa.list_(pa.struct([("word", pa.int64()), ("count", pa.int64())]))),
            }
        )

    lists = rows.mapInArrow(ask, "part long, shard long, asked long, words binary, counts binary")
    kind = "part long, shard long, asked long, found binary, tokens long, kinds long, often array<struct<word: long, count: long>>"
    return lists.groupBy("shard").applyInArrow(answer, kind).checkpoint()


def _score_pairs(rows: DataFrame, shards: int, split: dict[int, int], most: int, strength: float) -> DataFrame:
    """Per packed row and shard the stored shares of the row's pairs."""
    lists = ("contexts", "lengths", "codes", "counts")
    kinds = (np.uint64, np.int32, np.uint32, np.int32)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _per_row(batches):
            tokens = Tokens(row["texts"], shards)
            tokens.deal_pairs(split, most)
            names = np.append(tokens.words, START)
            codes = (mix(tokens.words) >> np.uint64(32)).astype(np.uint32)
            counts = np.bincount(tokens.pair[tokens.learn], minlength=len(tokens.word))
            cuts = runs(tokens.pair_shard[tokens.pair_order])
            for a, b in zip(cuts, cuts[1:], strict=False):
                at = tokens.pair_order[a:b]
                starts = runs(tokens.context[at])
                context, word = tokens.context[at[starts[:-1]]], tokens.word[at]
                columns = (names[context], np.diff(starts), codes[word], counts[at])
                held = {"part": [row["part"]], "shard": [int(tokens.pair_shard[at[0]])], "asked": [len(at)], "held": [len(context)]}
                packed = {n: [_packed(c, k)] for n, c, k in zip(lists, columns, kinds, strict=True)}
                yield pa.RecordBatch.from_pydict(held | packed)

    def answer(table: pa.Table) -> pa.Table:
        rows = table.num_rows

        def column(i: int, name: str, kind: type) -> np.ndarray:
            count = table["held" if name in ("contexts", "lengths") else "asked"][i].as_py()
            return _unpacked(table[name][i].as_py(), kind, count)

        parts = []
        for i in range(rows):
            contexts, lengths, codes, counts = (column(i, n, k) for n, k in zip(lists, kinds, strict=True))
            seen = counts > 0
            parts.append((np.repeat(contexts, lengths)[seen], codes[seen], counts[seen]))
        trie = Trie(*(np.concatenate(p) for p in zip(*parts, strict=True)), split, strength)
        del parts
        found = [trie.look_up(*(column(i, n, k) for n, k in zip(lists[:3], kinds, strict=False))) for i in range(rows)]
        return table.select(["part", "shard", "asked"]).append_column("found", pa.array([_packed(f, np.uint16) for f in found], pa.binary()))

    binary = ", ".join(f"{name} binary" for name in lists)
    dealt = rows.mapInArrow(ask, f"part long, shard long, asked long, held long, {binary}")
    return dealt.groupBy("shard").applyInArrow(answer, "part long, shard long, asked long, found binary").checkpoint()


def bigram_scores(docs: DataFrame, strength: float = 100.0) -> DataFrame:
    """Base-10 log-probability of every text under a model learned from those not held out.

    ``docs`` has ``doc_id`` (long), ``text`` and ``held_out`` (boolean; null: false); other
    columns are ignored.  Returns one row for each row of ``docs``, repeated ids and rows
    without one too: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``, where ``n_tokens`` counts the words and one end token, ``n_known`` those seen
    in training, and ``base_score`` is the add-one unigram score.  A null text is empty
    and scores its end token.
    """
    work_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    shards = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES + 1
    most = SHARD_TOKENS
    rows = packed_texts(docs, ROW_BYTES)
    counted = _count_words(rows, shards, most)
    total, kinds = (n or 0 for n in counted.agg(F.sum("tokens"), F.sum("kinds")).first())
    space = total + kinds + 1
    often = counted.select(F.explode("often").alias("often")).select("often.word", "often.count").collect()
    split = {word % (1 << 64): count for word, count in often}
    if int(END) in split:
        split[int(START)] = split[int(END)]
    shares = _score_pairs(rows, shards, split, most, strength)
    rows = _with_answers(_with_answers(rows, counted, "words"), shares, "pairs")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _per_row(batches):
            tokens = Tokens(row["texts"], shards)
            tokens.deal_pairs(split, most)
            counts = np.zeros(len(tokens.words) + 1, np.int64)
            counts[tokens.word_order] = _answer(row, "words", np.int64)
            counts[-1] = counts[0]
            found = np.empty(len(tokens.word), np.uint16)
            found[tokens.pair_order] = _answer(row, "pairs", np.uint16)
            share = (counts + 1) / space
            joint = np.where(found == UNKNOWN, 0, 10.0 ** (-STEP * found))
            scores = np.log10(joint + strength * share[tokens.word] / (counts[tokens.context] + strength))
            alone = np.log10(share)
            sums = [
                np.add.reduceat(x, tokens.starts)
                for x in ((counts[tokens.index] > 0).astype(np.int64), alone[tokens.index], scores[tokens.pair])
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    *(tokens.table[name].combine_chunks() for name in ("doc_id", "held_out")),
                    pa.array(tokens.sizes), pa.array(sums[0]), pa.array(np.full(len(tokens.sizes), total)),
                    pa.array(sums[1]), pa.array(sums[2]),
                ],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    kind = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.mapInArrow(score, kind)


def held_out_scores(spark, sf_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table; the ids whose CRC-32 leaves 2 modulo 7 are held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return bigram_scores(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2))
