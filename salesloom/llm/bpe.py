"""Byte-pair encoding of whole partitions of texts, and decoding.

Every distinct word of a partition is encoded once, all of them together.  Their
symbols lie in one array, with an index from each mergeable pair to all of its
positions.  Merges are applied in ascending rank; each one rewrites all its
positions at once and files the pairs that arise there under their own, always
higher, ranks.  Texts are then put together from the ids of their words.

The tokenizer is read from its JSON file: NFC, lower case, white space dropped,
the split pattern below, byte-level symbols, and a suffix on a word's last symbol.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections import defaultdict
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.words import runs

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Texts handed back to Spark at a time.
BATCH_TEXTS = 500


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    symbols = {b: chr(b) for b in shown}
    for b in range(256):
        symbols.setdefault(b, chr(256 + len(symbols) - len(shown)))
    return [symbols[b] for b in range(256)]


class Encoder:
    """Encodes the words of one partition; words met before are remembered."""

    def __init__(self, tokenizer_json: str) -> None:
        told = json.loads(tokenizer_json)
        vocab, suffix = told["model"]["vocab"], told["model"]["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else m for m in told["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t for t, i in {**vocab, **self.special}.items()}
        self.inner = np.array([vocab[c] for c in byte_symbols()], np.int32)
        self.last = np.array([vocab[c + suffix] for c in byte_symbols()], np.int32)
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        pairs, first = np.unique(pairs, return_index=True)
        self.pairs, self.ranks = pairs, first.astype(np.int32)
        self.rank_kind = np.uint16 if len(merges) <= 1 << 16 else np.int32
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.words: dict[bytes, int] = defaultdict()
        self.words.default_factory = self.words.__len__
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], -1)

    def _merge_all(self, symbols: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """Apply every merge inside the words of ``symbols``; a symbol merged away becomes -1."""
        n = len(symbols)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        ends = np.zeros(n + 1, bool)
        ends[word_ends - 1] = True
        after[:n][ends[:n]] = n
        before[1:][ends[:n]] = n
        before[0] = n
        symbols = np.append(symbols, -1)
        mark = np.full(n + 1, -1)
        where: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def file(positions: np.ndarray) -> None:
            positions = positions[(positions < n) & (after[positions] < n)]
            rank = self._rank(symbols[positions], symbols[after[positions]])
            positions, rank = positions[rank >= 0], rank[rank >= 0].astype(self.rank_kind)
            order = np.argsort(rank, kind="stable")
            positions, rank = positions[order], rank[order]
            cuts = runs(rank).tolist()
            for r, a, b in zip(rank[cuts[:-1]].tolist(), cuts, cuts[1:], strict=False):
                if r not in where:
                    where[r] = []
                    heapq.heappush(active, r)
                where[r].append(positions[a:b])

        file(np.arange(n))
        while active:
            r = heapq.heappop(active)
            held = where.pop(r)
            at = held[0]
            if len(held) > 1:
                at = np.concatenate(held)
                mark[at] = np.arange(len(at))
                at = at[mark[at] == np.arange(len(at))]
            nxt = after[at]
            at = at[(nxt < n) & (symbols[at] >= 0)]
            at = at[self._rank(symbols[at], symbols[after[at]]) == r]
            if len(at) > 1 and symbols[at[0]] == symbols[after[at[0]]]:
                at = self._leftmost(np.sort(at), after)
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = self.merged[r], -1
            after[at] = after[gone]
            before[after[at]] = at
            mark[at] = -2
            left = before[at]
            left = left[mark[left] != -2]
            mark[at] = -1
            file(np.concatenate((at, left)))
        return symbols[:n]

    @staticmethod
    def _leftmost(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of positions whose pairs overlap in a run of one symbol, every second one."""
        chained = np.zeros(len(at), bool)
        chained[1:] = after[at[:-1]] == at[1:]
        starts = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
        return at[(np.arange(len(at)) - starts) % 2 == 0]

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words, all together."""
        spans, owner, fixed = [], [], []
        for i, word in enumerate(words):
            if word.isalpha():
                spans.append(word.lower())
                owner.append(i)
                continue
            text = word.decode()
            parts = self.find_special.split(text) if self.find_special and "<" in text else [text]
            for part in parts:
                if part in self.special:
                    spans.append(b"\0")
                    fixed.append((len(owner), self.special[part]))
                    owner.append(i)
                    continue
                part = unicodedata.normalize("NFC", part)
                part = "".join(map(str.lower, part)) if "Σ" in part else part.lower()
                for piece in [part] if part.isalpha() else SPLIT.findall(part):
                    spans.append(piece.encode())
                    owner.append(i)
        symbols = np.frombuffer(b"".join(spans), np.uint8)
        lengths = np.fromiter(map(len, spans), np.int64, len(spans))
        ends = np.cumsum(lengths)
        first = self.inner[symbols]
        if len(ends):
            first[ends - 1] = self.last[symbols[ends - 1]]
            found = self._merge_all(first, ends)
            for i, token in fixed:
                found[ends[i] - 1] = token
        else:
            found = first
        kept = found >= 0
        per_word = np.bincount(np.repeat(owner, lengths)[kept], minlength=len(words)) if len(ends) else np.zeros(len(words), np.int64)
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(per_word)))
        self.ids = np.concatenate((self.ids, found[kept].astype(np.int32)))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's bounds in them; a null is an empty text."""
        known = self.words
        first_new = len(known)
        placed, counts = [], []
        for text in texts:
            words = (text or "").encode().split()
            placed.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
            counts.append(len(words))
        if len(known) > first_new:
            self._learn(list(islice(known, first_new, None)))
        words = np.concatenate(placed) if placed else np.zeros(0, np.int32)
        starts, sizes = self.starts[words], self.starts[words + 1] - self.starts[words]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(total)]
        return ids, np.concatenate(([0], ends))[np.cumsum([0, *counts])]

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by spaces, which is how this tokenizer's file, having no decoder, decodes."""
        return " ".join([self.tokens[i] for i in ids])


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON; by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row of ``docs``.

    ``ids`` are the token ids of the whole text without special tokens added, and
    ``decoded`` is what they decode to.  A null text counts as empty: no ids, and an
    empty string.  ``tokenizer`` is the path of the tokenizer's JSON file, which
    only the driver reads.
    """
    told = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def encode(batches):
        encoder = Encoder(told.value)
        for whole in batches:
            for a in range(0, whole.num_rows, BATCH_TEXTS):
                batch = whole.slice(a, BATCH_TEXTS)
                ids, bounds = encoder.encode(batch["text"].to_pylist())
                tokens = ids.tolist()
                decoded = [encoder.decode(tokens[i:j]) for i, j in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"],
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                        pa.array(decoded, pa.string()),
                    ],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def document_tokens(spark, sf_dir: str) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document."""
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
