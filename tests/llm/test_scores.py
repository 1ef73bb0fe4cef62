"""Language-model scores, toxicity and top-k search on small tables."""

from __future__ import annotations

import math
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesloom.llm import language_model
from salesloom.llm.language_model import EliasFano, bigram_scores
from salesloom.llm.nearest import top_inner_products
from salesloom.llm.toxicity import document_toxicity, maximal_segments, score_toxicity


def test_scores_match_counts(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("the cat sat on a mat dog ran far".split(), k=rng.randint(1, 30))) for _ in range(40)]
    rows = [(i, t, i % 4 == 0) for i, t in enumerate(texts)] + [(40, None, False), (41, "", True), (42, "unseen words", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    got = {r.doc_id: r for r in bigram_scores(docs, strength=5.0).collect()}
    counts, pairs, starts = Counter(), Counter(), 0
    for _, text, held in rows:
        tokens = [*(text or "").split(), "</s>"]
        if not held:
            counts.update(tokens)
            pairs.update(zip(["<s>", *tokens], tokens, strict=False))
            starts += 1
    total, space = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    context = counts | {"<s>": starts}
    for doc_id, text, held in rows:
        tokens = [*(text or "").split(), "</s>"]
        base = sum(math.log10((counts[t] + 1) / space) for t in tokens)
        score = sum(
            math.log10((pairs[v, t] + 5 * (counts[t] + 1) / space) / (context.get(v, 0) + 5))
            for v, t in zip(["<s>", *tokens], tokens, strict=False)
        )
        row = got[doc_id]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held, len(tokens), total)
        assert row.n_known == sum(counts[t] > 0 for t in tokens)
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(score, abs=0.001 * len(tokens))


def test_scores_do_not_depend_on_the_number_of_shards(spark, monkeypatch):
    rng = random.Random(8)
    copied = [f"w{i}" for i in range(30)]
    texts = [" ".join(copied)] * 60
    for i in range(30):
        texts.append(" ".join([*copied[:i], f"edit{rng.randrange(9)}", *copied[i:]]))
    rows = [(i, t, i >= 60) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    whole = {r.doc_id: r for r in bigram_scores(docs).collect()}
    for name, size in (("SHARD_BYTES", 1000), ("ROW_BYTES", 2000), ("SHARD_TOKENS", 20)):
        monkeypatch.setattr(language_model, name, size)
    for row in bigram_scores(docs).collect():
        one = whole[row.doc_id]
        assert (row.n_tokens, row.n_known) == (one.n_tokens, one.n_known)
        assert row.n_known == 31
        assert (row.base_score, row.score) == pytest.approx((one.base_score, one.score))


def test_rows_without_an_id_and_with_a_repeated_one_stay(spark):
    rows = [(1, "a b c", False), (1, "a b d", False), (None, "a b c", True), (None, "x", True), (1, "a b c", False), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(3)
    got = bigram_scores(docs).collect()
    counts = sorted((r.doc_id or 0, r.held_out, r.n_tokens, r.n_known) for r in got)
    assert counts == [(0, True, 2, 1), (0, True, 4, 4), *[(1, False, 4, 4)] * 3, (2, False, 1, 1)]
    assert {r.train_tokens for r in got} == {13}
    assert len({r.score for r in got if r.n_tokens == 4}) == 2


def test_scores_without_texts_or_training(spark):
    schema = "doc_id long, text string, held_out boolean"
    assert bigram_scores(spark.createDataFrame([], schema)).count() == 0
    row = bigram_scores(spark.createDataFrame([(1, "a b", True)], schema)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)


def test_elias_fano_finds_its_numbers():
    rng = np.random.default_rng(0)
    assert (EliasFano(np.zeros(0, np.uint64)).find(np.arange(3, dtype=np.uint64)) == -1).all()
    for top in (1, 5, 1000, 1 << 20, 1 << 62):
        for size in (1, 30, 5000):
            values = np.unique(rng.integers(0, top, size, dtype=np.uint64))
            held = EliasFano(values)
            assert (held.find(values) == np.arange(len(values))).all()
            absent = np.setdiff1d(np.concatenate((values + np.uint64(1), rng.integers(0, 1 << 63, 50, dtype=np.uint64))), values)
            assert (held.find(absent) == -1).all()
    close = np.concatenate((np.arange(1000, dtype=np.uint64), np.arange(300, dtype=np.uint64) + np.uint64(1 << 60)))
    assert (EliasFano(close).find(close) == np.arange(1300)).all()


def best_segment(scores: list[float]) -> float:
    return max(sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1))


def test_maximal_segments_hold_the_best_one():
    rng = random.Random(2)
    for _ in range(300):
        hits = [float(rng.randint(1, 9)) for _ in range(rng.randint(1, 7))]
        gaps = [-float(rng.randint(0, 9)) for _ in hits]
        found = maximal_segments(hits, gaps)
        flat = [x for pair in zip(gaps, hits, strict=True) for x in pair]
        assert max(s for _, _, s in found) == pytest.approx(best_segment(flat))
        assert all(a[1] < b[0] for a, b in zip(found, found[1:], strict=False))


def all_segments(scores: list[float], first: int = 0) -> list[tuple[int, int, float]]:
    """The best segment, and those of what lies before and after it."""
    spans = [(sum(scores[a : b + 1]), -a, b) for a in range(len(scores)) for b in range(a, len(scores))]
    best, a, b = max(spans, default=(0, 0, 0))
    if best <= 0:
        return []
    return [*all_segments(scores[:-a], first), (first - a, first + b, best), *all_segments(scores[b + 1 :], first + b + 1)]


def test_all_maximal_segments_are_found():
    rng = random.Random(3)
    for _ in range(300):
        hits = [rng.random() for _ in range(rng.randint(1, 9))]
        gaps = [-rng.random() * rng.choice((0.5, 2)) for _ in hits]
        flat = [x for pair in zip(gaps, hits, strict=True) for x in pair]
        want = [((a - 1) // 2, (b - 1) // 2, pytest.approx(score)) for a, b, score in all_segments(flat)]
        assert maximal_segments(hits, gaps) == want


def test_many_hits_take_linear_time():
    began = time.process_time()
    assert len(maximal_segments([1.0] * 80_000, [-2.0] * 80_000)) == 80_000
    assert time.process_time() - began < 2


def test_toxicity_on_held_out_documents(spark, sf001):
    scored = document_toxicity(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    right = scored.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")))
    assert right.first()[0] > 0.95


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (2, "", 5.0), (3, "some text", 5.0)], "doc_id long, text string, toxicity double")
    rows = score_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int")).collect()
    assert len(rows) == 3 and all(r.toxicity < 0.5 and not r.toxic_passages for r in rows)


def test_top_scores_match_brute_force(spark):
    rng = np.random.default_rng(4)
    points = rng.integers(-3, 4, (300, 6))
    rows = [(i, [int(x) for x in v]) for i, v in enumerate(points)] + [(500, None), (520, []), (540, [1, None]), (560, [7])]
    found = top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), "vec_id % 20 = 0", k=7)
    got: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 300, 20))
    for query, best in got.items():
        scores = points @ points[query]
        order = [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != query][:7]
        assert best == [(i, int(scores[i])) for i in order]
