"""Repeated passages on small texts, against a dictionary of all windows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from salesloom.llm import repeated_passages
from salesloom.llm.repeated_passages import document_repeats, least_parts, remove_repeats


def expected(rows: list[tuple[int, str | None]], window: int) -> dict[int, tuple[int, str]]:
    """Removed and kept words of each text, by walking through all windows in order."""
    seen: set[tuple[str, ...]] = set()
    found = {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = [w.decode() for w in (text or "").encode().split()]
        gone = set()
        for at in range(len(words) - window + 1):
            part = tuple(words[at : at + window])
            if part in seen:
                gone.update(range(at, at + window))
            seen.add(part)
        found[doc_id] = (len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return found


def made_texts(rng: random.Random, count: int) -> list[str]:
    shared = [rng.choices("abcdefgh", k=rng.randint(3, 60)) for _ in range(12)]
    texts = []
    for _ in range(count):
        words: list[str] = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(shared) if rng.random() < 0.5 else rng.choices("abcdefghijklmnopqrst", k=rng.randint(1, 40))
        texts.append(rng.choice((" ", "\n ")).join(words))
    return texts


@pytest.mark.parametrize(("window", "row_bytes"), [(20, 8 << 20), (20, 300), (7, 2000), (12, 1)])
def test_removed_words_match_a_full_search(spark, monkeypatch, window, row_bytes):
    monkeypatch.setattr(repeated_passages, "ROW_BYTES", row_bytes)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 5000)
    rng = random.Random(window + row_bytes)
    texts = [None, "", " \t", "a b " * 40, "A b " * 40, "w " * 3000, "é\x1cq " * 30, *made_texts(rng, 120)]
    texts += texts[10:30]
    ids = rng.sample(range(1000), len(texts))
    rows = list(zip(ids, texts, strict=True))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_words int").repartition(5)
    want = expected(rows, window)
    got = remove_repeats(docs, window).collect()
    assert sorted(r.doc_id for r in got) == sorted(ids)
    for row in got:
        removed, kept = want[row.doc_id]
        assert (sum(p.length for p in row.passages), row.kept) == (removed, kept)
        assert row.n_words == removed + len(kept.split(" ") if kept else [])
    assert sum(removed for removed, _ in want.values()) > 1000


def test_rows_that_share_an_id_keep_one_copy(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (None, text), (1, text), (1, text), (2, "some other words")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert len(got) == 5
    assert [r.doc_id for r in got if r.kept == text] == [None]
    assert sum(r.kept == "" for r in got) == 3


def test_least_parts_are_the_first_of_the_least():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 6, 200, dtype=np.uint64) << np.uint64(40)
    for width in (1, 2, 3, 11, 16):
        want = [i + int(np.argmin(hashes[i : i + width])) for i in range(200 - width + 1)]
        assert least_parts(hashes, width).tolist() == want


def test_document_repeats(spark, sf0001):
    got = document_repeats(spark, sf0001).collect()
    assert len(got) >= 200 and all(r.n_removed <= r.n_words for r in got)
    assert any(r.kept_sha256 == hashlib.sha256(b"").hexdigest() for r in got)
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
