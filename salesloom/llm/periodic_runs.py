"""Finding stretches of text that repeat the same words over and over, and collapsing them.

A run is a stretch of words that are identical ``period`` words apart, at least
three periods and ``MIN_WORDS`` words long, which no neighbouring word extends.
Every word of a run occurs in it at least three times.  So a word that occurs less
often in its segment, at first the whole text, is in no run and splits the segment.
Segments are split again until all of their words are frequent enough, which leaves
nothing of most texts.  What survives is scanned lag by lag.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.words import mix, runs, text_slices, word_blocks

MIN_WORDS = 24
MIN_PERIODS = 3
#: Texts handed back to Spark at a time.
BATCH_TEXTS = 1000

RUN = "struct<start: long, length: long, period: long>"
COLLAPSED = f"doc_id long, runs array<{RUN}>, strongest {RUN}, collapsed string"


def frequent_segments(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
    """``(start, end)`` of the segments of texts ``words[bounds[i]:bounds[i + 1]]`` that may hold runs."""
    at = np.arange(len(words))
    segment = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    while len(at):
        key = mix(words[at] + mix(segment.astype(np.uint64)))
        _, index, counts = np.unique(key, return_inverse=True, return_counts=True)
        stays = counts[index] >= MIN_PERIODS
        at, segment = at[stays], segment[stays]
        breaks = np.ones(len(at), bool)
        breaks[1:] = (np.diff(at) > 1) | (segment[1:] != segment[:-1])
        segment = np.cumsum(breaks) - 1
        long_enough = np.bincount(segment)[segment] >= MIN_WORDS if len(at) else stays[:0]
        at, segment = at[long_enough], segment[long_enough]
        if stays.all() and long_enough.all():
            break
    cuts = runs(segment)
    return [(int(at[a]), int(at[b - 1]) + 1) for a, b in zip(cuts, cuts[1:], strict=False)]


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a segment, shortest periods first.

    A run holds two whole blocks next to each other that start at multiples of its
    period and are equal.  Only lags with such blocks are compared word by word.  A
    stretch inside a run found before repeats that run's shorter period.
    """
    n = len(words)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * _powers(n))))
    shift = _powers(n)
    inside = np.zeros(n, np.int64)
    found = []
    for lag in range(1, n // MIN_PERIODS + 1):
        blocks = np.arange(0, n - 2 * lag + 1, lag)
        blocks = blocks[words[blocks] == words[blocks + lag]]
        blocks = blocks[inside[blocks] < blocks + 2 * lag]
        if not len(blocks):
            continue
        first = sums[blocks + lag] - sums[blocks]
        if not (first * shift[lag] == sums[blocks + 2 * lag] - sums[blocks + lag]).any():
            continue
        same = np.zeros(n - lag + 2, np.int8)
        same[1:-1] = words[:-lag] == words[lag:]
        edges = np.diff(same)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + lag
        fits = (ends - starts >= max(MIN_WORDS, MIN_PERIODS * lag)) & (inside[np.minimum(starts, n - 1)] < ends)
        for start, end in zip(starts[fits].tolist(), ends[fits].tolist(), strict=True):
            found.append((start, end - start, lag))
            np.maximum(inside[start:], end, out=inside[start:])
    return found


def _powers(n: int) -> np.ndarray:
    powers = np.full(n + 1, 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)[: max(n, 1)]


def runs_of_texts(texts: pa.Array) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of each text that has any, by its index in the column, ordered by start and period."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    for first, words, bounds in word_blocks(texts, fold=False):
        for a, b in frequent_segments(words, bounds):
            text = int(np.searchsorted(bounds, a, "right")) - 1
            shift = a - int(bounds[text])
            held = [(start + shift, length, period) for start, length, period in periodic_runs(words[a:b])]
            if held:
                found.setdefault(first + text, []).extend(held)
    return {i: sorted(held, key=lambda r: (r[0], r[2])) for i, held in found.items()}


def collapse(words: list[bytes], held: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that only repeat: of each run the first period stays, unless another run drops it."""
    drop = np.zeros(len(words), bool)
    for start, length, period in held:
        drop[start + period : start + length] = True
    return [word for word, gone in zip(words, drop.tolist(), strict=True) if not gone]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, strongest, collapsed`` for every row of ``docs``, repeated rows too.

    ``runs`` has the start (a word number from 0), length and period of each run, by
    start and period.  ``strongest`` is the run with most periods; of equal ones the
    first, then that with the shortest period; null without runs.  ``collapsed`` is the
    text without the words that only repeat, joined by single spaces.  Words are split
    at ASCII white space and compared as they are.  A null or empty text has no runs
    and collapses to the empty string.  Other columns are ignored.
    """

    def scan(batches):
        for whole in batches:
            for batch in text_slices(whole, BATCH_TEXTS):
                found = runs_of_texts(batch["text"])
                texts, strongest = [], []
                for i, text in enumerate(batch["text"].to_pylist()):
                    words, held = (text or "").encode().split(), found.get(i)
                    texts.append(b" ".join(collapse(words, held) if held else words).decode())
                    strongest.append(min(held, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if held else None)
                run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"],
                        pa.array([found.get(i, []) for i in range(batch.num_rows)], pa.list_(run)),
                        pa.array(strongest, run),
                        pa.array(texts, pa.string()),
                    ],
                    ["doc_id", "runs", "strongest", "collapsed"],
                )

    return docs.select("doc_id", "text").mapInArrow(scan, COLLAPSED)


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: how many runs, the strongest one, and digests of all runs and of the collapsed text."""
    strongest = F.col("strongest")
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return collapse_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        strongest["start"].alias("start"),
        strongest["length"].alias("length"),
        strongest["period"].alias("period"),
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
