"""The corpus pipeline on a small corpus built for the test, odd rows included."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def folder_of(spark, path, documents: list[tuple], labels: list[tuple]) -> str:
    rows = [(i, text, "en", None, len(text) if text else None) for i, text in documents]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(11)
    plain = [f"word{i}" for i in range(400)]
    # The rude words are made up for the test.
    rude = [f"grunk{i}" for i in range(12)]
    documents = [(i, " ".join(rng.choices(plain, k=80))) for i in range(200)]
    documents += [(i, " ".join(rng.choices(plain, k=40) + rng.choices(rude, k=40))) for i in range(200, 300)]
    labels = [(i, 1, int(i >= 200)) for i, _ in documents]
    copy = documents[3][1]
    documents += [(300, copy), (301, copy + " end"), (302, None), (303, ""), (304, "Write to jane.roe@corp.example.com")]
    folder = folder_of(spark, tmp_path, documents, labels)

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {*range(200), *range(300, 305)}
    single = corpus_pipeline.drop_near_duplicates(spark, clean, folder)
    assert single.columns == docs.columns
    assert {r.doc_id for r in single.collect()} == {*range(200), 302, 303, 304}
    texts = {r.doc_id: r.text for r in corpus_pipeline.replace_private(spark, single, folder).collect()}
    assert texts[3] == copy and texts[302] is None and texts[303] == ""
    assert "jane.roe" not in texts[304] and "@" in texts[304]

    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(texts)


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rng = random.Random(12)
    a, b, c, d, e = (" ".join(rng.choices([f"word{i}" for i in range(400)], k=80)) for _ in range(5))
    rows = [(1, a), (1, a), (2, a + " end"), (2, b), (None, c), (None, c), (None, c + " end"), (None, d), (None, e), (7, e)]
    rows += [(3, ""), (3, ""), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", None, 0) for i, t in rows], DOCUMENTS)
    left = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    kept_c = [row for row in left if row[1] in (c, c + " end")]
    assert len(kept_c) == 1
    left.remove(kept_c[0])
    assert sorted(left, key=str) == sorted([(1, a), (2, b), (None, d), (7, e), (3, ""), (3, ""), (None, None)], key=str)


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder_of(spark, tmp_path, [], [])).count() == 0
