"""Toxic passages as maximum-scoring segments of word log-odds.

From labelled texts, each word gets the logarithm of how much likelier a toxic
text is to hold it than a clean one, smoothed with a Dirichlet prior.  The prior
of a word is what its stem (its first bytes) shows, so an inflected form never
seen before inherits the evidence of its relatives.  Only significant log-odds
are kept; every other word costs a small constant.

One linear scan over a text finds all maximal scoring segments.  Because the
scores are log-likelihood ratios, the best segment of a clean text of ``n`` words
follows an extreme-value law around ``log(n)``; what a segment scores above that is
evidence.  The sum of it is turned into a probability by a logistic curve fitted
on the labelled texts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesloom.llm.words import word_blocks
from salesloom.session import work_dir

#: At most so many labelled rows, chosen by hash, are learned from.  An entry of the lexicon needs
#: several of them to be significant, so the lexicon stays small enough to send to every task.
LABELLED_ROWS = 50_000
STEM_BYTES = 4
#: Least log-odds of an entry, in standard errors and as such; milder leanings come from topics and copies.
SIGNIFICANT, STRONG = 3.0, 1.5
#: Weight of the prior in labelled texts, and the score of a word without evidence.
PRIOR_TEXTS, NEUTRAL = 4.0, -0.05

PASSAGES = T.ArrayType(T.StructType([
    T.StructField("first_word", T.IntegerType()),
    T.StructField("last_word", T.IntegerType()),
    T.StructField("evidence", T.DoubleType()),
]))


def _presence(batches):
    """How many toxic and clean texts of a batch hold each word, beside the word's stem."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        words, stems, labels = [], [], []
        for first, hashes, bounds in word_blocks(batch["text"], STEM_BYTES):
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                own, at = np.unique(hashes[0, a:b], return_index=True)
                words.append(own)
                stems.append(hashes[1, a:b][at])
                labels.append(np.full(len(own), toxic[first + i], bool))
        if not words:
            continue
        words, stems, labels = (np.concatenate(x) for x in (words, stems, labels))
        kinds, at, index = np.unique(words, return_index=True, return_inverse=True)
        counts = [np.bincount(index[m], minlength=len(kinds)).astype(np.int64) for m in (labels, ~labels)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(kinds.view(np.int64)), pa.array(stems[at].view(np.int64)), *map(pa.array, counts)],
            ["word", "stem", "toxic", "clean"],
        )


def _log_odds(toxic: Column, clean: Column, prior: Column, texts: tuple[int, int]) -> tuple[Column, Column]:
    """Log-odds against the corpus with ``prior`` as the expected toxic share, and their standard error."""
    with_prior = toxic + PRIOR_TEXTS * prior, clean + PRIOR_TEXTS * (1 - prior)
    odds = F.log(with_prior[0] / with_prior[1]) - math.log(texts[0] / texts[1])
    return odds, F.sqrt(1 / with_prior[0] + 1 / with_prior[1])


def learn_lexicon(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of words and stems with evidence, and their log-odds.

    ``labelled`` has ``text`` and a boolean ``toxic``.  Without texts of both kinds
    the lexicon is empty.
    """
    clean, toxic = labelled.agg(
        F.count_if(~F.col("toxic")), F.count_if("toxic")
    ).first()
    if not clean or not toxic:
        return np.zeros(0, np.uint64), np.zeros(0)
    texts = toxic, clean
    share = toxic / (toxic + clean)
    counts = (
        labelled.select("text", "toxic")
        .mapInArrow(_presence, "word long, stem long, toxic long, clean long")
        .groupBy("word")
        .agg(F.min("stem").alias("stem"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .checkpoint()
    )
    stems = counts.groupBy("stem").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    odds, error = _log_odds(F.col("t"), F.col("c"), F.lit(share), texts)
    stems = stems.select(
        "stem",
        ((F.col("t") + PRIOR_TEXTS * share) / (F.col("t") + F.col("c") + PRIOR_TEXTS)).alias("prior"),
        F.when((odds > SIGNIFICANT * error) & (odds > STRONG), odds).otherwise(0.0).alias("odds"),
    )
    odds, error = _log_odds(F.col("toxic"), F.col("clean"), F.col("prior"), texts)
    own = (
        counts.join(stems.withColumnRenamed("odds", "stem_odds"), "stem")
        .select("word", odds.alias("odds"), F.abs(odds / error).alias("strength"), "stem_odds")
        .filter((F.col("strength") > SIGNIFICANT) & (F.abs(F.col("odds") - F.col("stem_odds")) > 1))
        .filter((F.col("odds") > STRONG) | (F.col("stem_odds") > 0))
    )
    found = (
        own.select("word", F.greatest("odds", F.lit(NEUTRAL)).alias("odds"))
        .unionByName(stems.filter("odds > 0").select(F.bitwise_not("stem").alias("word"), "odds"))
        .toPandas()
    )
    keys = found["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found["odds"].to_numpy(np.float64)[order]


def maximal_segments(scores: list[float], gaps: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence, as ``(first, last, score)`` over its positive items.

    ``gaps[i]`` is the (negative) sum between item ``i - 1`` and item ``i``.  Candidates
    are kept with the running sums before and after them, and with the position of the
    nearest earlier one that starts lower.  A new one is merged into that if it ends lower.
    Links are followed instead of all candidates, so the time grows with the items alone.
    """
    kept: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for i, (score, gap) in enumerate(zip(scores, gaps, strict=True)):
        low = total + gap
        total = low + score
        first, start = i, low
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= start:
                j = kept[j][4]
            if j < 0 or kept[j][3] >= total:
                break
            first, start = kept[j][0], kept[j][2]
            del kept[j:]
        kept.append((first, i, start, total, j))
    return [(first, last, high - low) for first, last, low, high, _ in kept]


def _passages(texts: pa.Array, keys: np.ndarray, odds: np.ndarray) -> list[list[dict]]:
    """The significant passages of each text."""
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    if not len(keys):
        return found

    def look_up(hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return np.where(keys[at] == hashes, odds[at], np.nan)

    for first, hashes, bounds in word_blocks(texts, STEM_BYTES):
        score = look_up(hashes[0])
        score = np.where(np.isnan(score), look_up(~hashes[1]), score)
        hits = np.flatnonzero(score > 0)
        owner = np.searchsorted(bounds, hits, "right") - 1
        for text in np.unique(owner).tolist():
            at = hits[slice(*np.searchsorted(owner, [text, text + 1]))]
            between = np.diff(at, prepend=bounds[text] - 1) - 1
            length = int(bounds[text + 1] - bounds[text])
            for a, b, value in maximal_segments(score[at].tolist(), (between * NEUTRAL).tolist()):
                evidence = value - math.log(length)
                if evidence > 0:
                    found[first + text].append({
                        "first_word": int(at[a] - bounds[text]), "last_word": int(at[b] - bounds[text]), "evidence": evidence,
                    })
    return found


def with_passages(docs: DataFrame, lexicon: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` with ``toxic_passages``: the significant passages of ``text``, by word position."""
    keys, odds = lexicon
    kept = docs.drop("toxic_passages")
    schema = T.StructType([*kept.schema.fields, T.StructField("toxic_passages", PASSAGES)])

    def scan(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        kind = to_arrow_type(PASSAGES)
        for batch in batches:
            found = pa.array(_passages(batch["text"], keys, odds), kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "toxic_passages"])

    return kept.mapInArrow(scan, schema)


def total_evidence() -> Column:
    """Evidence of all passages together; 0 without any."""
    return F.aggregate("toxic_passages", F.lit(0.0), lambda total, p: total + p["evidence"])


def fit_curve(scored: DataFrame) -> tuple[float, float]:
    """Slope and intercept of P(toxic) as a logistic function of the evidence.

    The texts are first counted by evidence in steps of a quarter, so what reaches
    the driver does not grow with them.
    """
    step = F.least(F.floor(F.sqrt(total_evidence()) * 4), F.lit(400))
    rows = scored.groupBy(step.alias("x")).agg(F.count(F.lit(1)).alias("n"), F.count_if("toxic").alias("t")).collect()
    x, n, t = (np.array([float(r[i]) for r in rows]) for i in range(3))
    if not n.sum():
        return 0.0, -1.0
    x = np.column_stack((x / 4, np.ones(len(x))))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (t - n * p) - 0.01 * beta
        beta = beta + np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``toxic_passages`` and ``toxicity``, the probability from 0 to 1 that the text is toxic.

    ``docs`` has ``doc_id`` and ``text``; columns of the added names are replaced.
    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1, null: ignored) for texts to learn
    from.  A null or empty text has no passages.  Without labels of both kinds every
    text gets the same score below one half.
    """
    spark = docs.sparkSession
    work_dir(spark)
    chosen = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(LABELLED_ROWS)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    lexicon = learn_lexicon(labelled)
    slope, level = fit_curve(with_passages(labelled, lexicon))
    logit = F.sqrt(total_evidence()) * slope + level
    return with_passages(docs, lexicon).withColumn("toxicity", 1 / (1 + F.exp(-logit)))


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones whose id's CRC-32 is no multiple of five."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out)
    return score_toxicity(docs, labels).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"),
    )
