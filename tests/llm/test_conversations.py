"""Conversation repair against every possible sequence of edits.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from functools import cache

import pytest

from salesloom.llm.conversations import Endings, repair_conversations, repair_report

SOUND = re.compile(r"(s?(ua)+)?")
GAPS = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]


@cache
def cheapest(turns: tuple[tuple[str, str], ...]) -> tuple[int, str, tuple]:
    """Least cost, first cheapest edits, and what they leave, by trying all edits of each turn and all inserts between."""
    options = []
    for role, fault in turns:
        more = 3 * (fault == "truncated")
        own = [(4, "D", ())]
        if fault in ("", "truncated"):
            own += [(more, "K", (role,)), (3 + more, "R", ("user",)), (3 + more, "R", ("assistant",))]
        options.append(own)
    best = None
    for edits in itertools.product(*options):
        for gaps in itertools.product(GAPS, repeat=len(turns) + 1):
            cost = sum(e[0] for e in edits) + 3 * sum(map(len, gaps))
            if best and cost > best[0]:
                continue
            audit = "I" * len(gaps[0]) + "".join(e[1] + "I" * len(g) for e, g in zip(edits, gaps[1:], strict=True))
            left = [(r, None) for r in gaps[0]]
            for i, (edit, gap) in enumerate(zip(edits, gaps[1:], strict=True)):
                left += [(r, i) for r in edit[2]] + [(r, None) for r in gap]
            if SOUND.fullmatch("".join((r or "?")[0] for r, _ in left)) and (not best or (cost, audit) < best[:2]):
                best = (cost, audit, tuple(left))
    return best


def faults(turns: list[tuple[str, str]]) -> list[str]:
    seen, found = set(), []
    for role, text in turns:
        last = text.encode().strip()[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in b".!?" else "truncated")
        seen.add((role, text))
    return found


def made_conversation(rng: random.Random) -> list[tuple[int | None, str | None, str | None]]:
    turns = sorted((rng.choice([None, *range(9)]) for _ in range(rng.randint(1, 3))), key=lambda t: (t is not None, t or 0))
    texts = ["Yes.", "No?", "and so", "Oh! \n", "", " \t", "stop.\x1c", None]
    return [(t, rng.choice(["user", "assistant", "system", "tool", "", None]), rng.choice(texts)) for t in turns]


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(3)
    talks = {i: made_conversation(rng) for i in range(150)}
    talks[None] = [(0, "user", "Hi."), (1, "assistant", "Hello.")]
    rows = [(c, *turn, "extra") for c, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    report = {r.conv_id: r for r in repair_report(frame).collect()}
    repaired: dict[int, list] = {}
    for r in repair_conversations(frame).orderBy("conv_id", "position").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(report) == set(talks)
    for conv_id, talk in talks.items():
        filled = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in talk]
        ordered = sorted(filled, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        turns = [(r, x) for _, r, x in ordered]
        found = faults(turns)
        cost, audit, left = cheapest(tuple((r, f) for (r, _), f in zip(turns, found, strict=True)))
        row = report[conv_id]
        assert (row.cost, row.audit) == (cost, audit)
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(found.count, ("blank", "duplicate", "truncated")))
        pairs = [a[0][:1] + b[0][:1] for a, b in itertools.pairwise(turns)]
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        numbers = {t for t, _, _ in talk if t is not None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        after = [(role, "" if i is None else turns[i][1]) for role, i in left]
        assert repaired.get(conv_id, []) == after
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in after).encode()).hexdigest()


def test_shared_endings_change_nothing():
    rng = random.Random(4)
    signatures = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 12))) for _ in range(2000)]
    shared = Endings()
    for signature in sorted(signatures):
        assert shared.repair(signature) == Endings().repair(signature)
    assert len(shared.known) < 200


def test_one_very_long_conversation(spark):
    turns = spark.range(40_000).selectExpr("7L as conv_id", "id div 2 as turn", "if(id div 2 % 2 = 0, 'user', 'assistant') as role",
                                           "concat('Text ', id div 2, '.') as text")
    row = repair_report(turns).first()
    assert (row.gaps, row.duplicate, row.illegal, row.cost) == (0, 20_000, 20_000, 80_000)
    assert row.audit == "KD" * 20_000
    assert repair_conversations(turns).count() == 20_000


@pytest.mark.parametrize("report", [repair_report, repair_conversations])
def test_no_conversations(spark, report):
    assert report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
