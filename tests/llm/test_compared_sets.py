"""Which shingle sets of a cluster are compared with each other."""

import numpy as np
import pyarrow as pa

from salesloom.llm import shingle_join


def test_sets_that_only_quote_the_same_passage_are_not_compared(monkeypatch):
    draw = np.random.default_rng(3)
    passage = draw.integers(0, 1 << 62, 200, np.uint64)
    sets = [np.unique(np.concatenate((passage, draw.integers(0, 1 << 62, 200, np.uint64)))) for _ in range(50)]
    sets.append(np.sort(draw.permutation(sets[7])[:360]))
    compared = []
    common = shingle_join._common
    monkeypatch.setattr(shingle_join, "_common", lambda some: compared.append(len(some)) or common(some))
    table = pa.table(
        {"cluster": [1] * 51, "set_id": list(range(51)), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())}
    )
    assert shingle_join._links(80)(table).to_pylist() == [{"set_id": 50, "root": 7}]
    assert compared == [2]


def test_grouped_sets_have_the_links_of_all_pairs():
    draw = np.random.default_rng(5)
    base = [draw.integers(0, 3000, n, np.uint64) for n in (1, 4, 5, 30, 200)]
    sets = [np.unique(np.concatenate((b[draw.random(len(b)) < 0.93], b[:1], draw.integers(0, 3000, len(b) // 20, np.uint64)))) for b in base * 12]
    group_of = {i: k for k, group in enumerate(shingle_join._groups(sets, 80)) for i in group.tolist()}
    linked = 0
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
                linked += 1
                assert group_of[i] == group_of[j]
    assert linked > 50
