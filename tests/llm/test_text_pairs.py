"""Near-duplicate texts and vectors against brute force, with odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from salesloom.llm import shingle_join
from salesloom.llm.embedding_groups import embedding_groups


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def components(ids: list[int], linked) -> dict[int, int]:
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def test_texts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 16)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts: list[str | None] = [None, "", "  \t ", "one", "ONE", "one two", "a b c d e", "a b c d e f"]
    passage = " ".join(rng.choices(words, k=40))
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(10, 160))
        for edits in (0, 1, 2, 3, 4):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        texts.append(" ".join(base[:20]) + " " + passage)
    long_text = " ".join(rng.choices(words, k=20_000))
    texts += [long_text, long_text + " end"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    sets = [shingles(t) for t in texts]

    def linked(a: int, b: int) -> bool:
        return bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])

    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.shingle_components(docs).collect()}
    root = components(list(range(len(texts))), linked)
    assert got == {i: (len(sets[i]), root[i]) for i in root}
    assert len(set(root.values())) < len(texts)


def test_rows_without_an_id_pass_links_on(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, words), (None, words[15:]), (None, words[15:]), (3, words[30:]), (9, words[60:])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in shingle_join.shingle_components(docs).collect())
    assert got == [(0, 1), (0, 1), (1, 1), (3, 1), (9, 9)]


def test_no_texts(spark):
    assert shingle_join.shingle_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 16))
    rows = [base[i % 30] + rng.normal(size=16) * 0.05 * (i // 30) for i in range(150)]
    rows += [rows[0], np.zeros(16)]
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    data += [(900, None), (901, []), (902, [1.0, None]), (903, [float("nan")] * 16), (904, [1.0]), (905, [2.0])]
    got = {r.vec_id: r for r in embedding_groups(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    assert set(got) == {i for i, _ in data}

    def linked(a: int, b: int) -> bool:
        x, y = rows[a], rows[b]
        norm = np.linalg.norm(x) * np.linalg.norm(y)
        return a != b and norm > 0 and x @ y >= 0.95 * norm

    ids = list(range(len(rows)))
    expected = [sum(linked(a, b) for b in ids) for a in ids]
    found = [got[i].n_links for i in ids]
    assert all(f <= e for f, e in zip(found, expected, strict=True))
    assert sum(found) >= 0.9 * sum(expected) > 0
    assert [got[i].n_links for i in (151, 900, 901, 902, 903, 904, 905)] == [0, 0, 0, 0, 0, 1, 1]
    assert got[905].component_id == 904 and not got[905].kept and got[904].kept


def test_a_set_in_two_neighbouring_clusters_links_in_both():
    sets = {1: np.arange(72), 5: np.arange(88), 9: np.arange(104)}
    rows = [(1, 1), (1, 5), (1, 5), (2, 5), (2, 9)]
    table = pa.table(
        {
            "cluster": [c for c, _ in rows],
            "set_id": [s for _, s in rows],
            "shingles": [sets[s].astype(np.uint64).tobytes() for _, s in rows],
        }
    )
    found = shingle_join._links(80)(table).to_pylist()
    assert found == [{"set_id": 5, "root": 1}, {"set_id": 9, "root": 5}]
