"""Duplicate contact groups equal a brute-force union-find over the same rules."""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata

import pyarrow.parquet as pq

from salesloom.plans.contacts import contact_duplicate_groups
from salesloom.sources import schemas as S
from salesloom.sources.tables import SalesTables


def _keys(row) -> list[str]:
    keys = []
    email = (row["email"] or "").strip(" ").lower()
    if email:
        keys.append("e|" + email)
    digits = re.sub(r"[^0-9]", "", row["phone"] or "")
    if len(digits) >= 7 and row["last_name"] is not None:
        last = unicodedata.normalize("NFC", row["last_name"].strip(" ").lower())
        keys.append(f"p|{digits}|{last}")
    return keys


def brute_force_groups(rows) -> dict[int, tuple[int, int]]:
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        parent.setdefault(r["contact_id"], r["contact_id"])
        for k in _keys(r):
            if k in owner:
                a, b = find(owner[k]), find(r["contact_id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = r["contact_id"]
    members = {}
    for c in parent:
        members.setdefault(find(c), []).append(c)
    out = {}
    for group in members.values():
        if len(group) >= 2:
            for c in group:
                out[c] = (min(group), len(group))
    return out


def _frame_groups(df) -> dict[int, tuple[int, int]]:
    return {r.contact_id: (r.group_id, r.group_size) for r in df.collect()}


def test_groups_on_sample(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, f"{S.CONTACT}.parquet")).to_pylist()
    got = _frame_groups(contact_duplicate_groups(SalesTables(spark, sf001)))
    assert got == brute_force_groups(rows)


def test_groups_on_odd_rows(spark):
    # Made-up contacts for the test: case and space variants of one e-mail, phone
    # formats, a chain that links through e-mail then phone, composed and
    # decomposed accents, short phones and empty e-mails that must not link.
    people = [
        (1, "Ann@Example.com ", "555-123-4567", "Smith"),
        (2, "ann@example.com", None, "Other"),
        (3, None, "(555) 123 4567", " smith"),
        (4, "", "555 1234567", "Jones"),
        (5, "", "12-34", "Jones"),
        (6, None, "12 34", "Jones"),
        (7, "x@y.org", "0049 30 1234567", "Müller"),
        (8, "z@y.org", "0049301234567", "Müller"),
        (9, None, None, "Solo"),
        (10, "ANN@EXAMPLE.COM", "999", "Else"),
    ]
    rows = [
        {"contact_id": i, "email": e, "phone": p, "last_name": l} for i, e, p, l in people
    ]
    ts = dt.datetime(2024, 1, 1)
    frame = spark.createDataFrame(
        [(i, False, None, "F", None, l, None, e, 0, p, ts) for i, e, p, l in people],
        S.SCHEMAS[S.CONTACT],
    )
    got = _frame_groups(contact_duplicate_groups(SalesTables(spark, frames={S.CONTACT: frame})))
    expected = brute_force_groups(rows)
    assert got == expected
    assert expected[3] == (1, 4) and expected[8] == (7, 2) and 5 not in expected
