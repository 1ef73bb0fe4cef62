"""Periodic runs on small texts, against a search of every stretch and every period."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

from salesloom.llm.periodic_runs import collapse_runs, run_report


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs, by comparing words one period apart for each period."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if equal:
                continue
            length = i - start + period
            part = words[start : start + length]
            shorter = any(part[q:] == part[:-q] for q in range(1, period))
            if i > start and length >= max(24, 3 * period) and not shorter:
                found.append((start, length, period))
            start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_text(rng: random.Random) -> str:
    words: list[str] = []
    for _ in range(rng.randint(0, 6)):
        passage = rng.choices("abcd" if rng.random() < 0.5 else "abcdefghijklmnop", k=rng.randint(1, 12))
        words += [passage[i % len(passage)] for i in range(rng.choice((3, rng.randint(0, 60))))]
    return rng.choice((" ", "\n", " \t ")).join(words)


def test_runs_match_a_full_search(spark):
    rng = random.Random(1)
    odd = [None, "", " \n", "a " * 23, "a " * 24, "A a " * 30, "é\x1c " * 30, "x " * 50_000, "a b c " * 8 + "a b"]
    rows = [*enumerate(odd + [made_text(rng) for _ in range(600)]), (None, "a " * 30), (3, "b " * 30)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, runs int")
    got = collapse_runs(docs).collect()
    assert len(got) == len(rows)
    total = 0
    for (doc_id, text), row in zip(rows, got, strict=True):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = every_run(words) if len(words) < 5000 else [(0, 50_000, 1)]
        total += len(runs)
        assert row.doc_id == doc_id and [tuple(r) for r in row.runs] == runs
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (row.strongest and tuple(row.strongest)) == best
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert total > 300


def test_run_report(spark):
    docs = spark.createDataFrame([(1, "x " + "a b c " * 9 + "a"), (2, "plain\ttext"), (3, None)], "doc_id long, text string")
    first, second, third = run_report(docs).orderBy("doc_id").collect()
    assert first[1:6] == (1, 1, 28, 3, 9333)
    assert first.runs_sha256 == hashlib.sha256(b"1,28,3\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"x a b c").hexdigest()
    assert second[1:6] == (0, None, None, None, None)
    assert second.collapsed_sha256 == hashlib.sha256(b"plain text").hexdigest()
    assert third.runs_sha256 == third.collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_report(docs.limit(0)).count() == 0
