"""The text rules agree with plain-Python statements of them on generated strings."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from salesloom.functions import addressing_title, clean_title, full_name, split_first_space

PIECES = st.sampled_from(["", " ", "  ", ".", "..", "Mr", "ms", "Sra", "Müller", "é", "é", "\t", "12", "Elm", "MR."])
TEXT = st.one_of(st.none(), st.lists(PIECES, max_size=6).map("".join))


def split_expected(line):
    if line is None:
        return None, None
    if " " not in line:
        return None, line
    before, _, after = line.partition(" ")
    return before, after


def clean_expected(title):
    if title is None:
        return None
    t = re.sub(r"^\s+", "", title)
    while t and (t[-1] == "." or re.match(r"\s", t[-1])):
        t = t[:-1]
    return t or None


def salutation_expected(title, last):
    if last is None:
        return None
    return "Dear " + last if title is None else f"{title}. {last}"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=30, max_size=60))
def test_text_rules_match_python(spark, rows):
    df = spark.createDataFrame(rows, "title string, first string, last string")
    before, after = split_first_space("last")
    got = df.select(
        "title",
        "first",
        "last",
        before.alias("before"),
        after.alias("after"),
        clean_title("title").alias("clean"),
        addressing_title("title", "last").alias("salutation"),
        full_name("first", "last").alias("full"),
    ).collect()
    for r in got:
        assert (r.before, r.after) == split_expected(r["last"])
        assert r.clean == clean_expected(r.title)
        assert r.salutation == salutation_expected(r.title, r["last"])
        expected_full = None if r.first is None or r["last"] is None else f"{r.first} {r['last']}"
        assert r.full == expected_full
