"""Looking for names in a table of texts."""

from pyspark.sql import functions as F

from salesloom.llm import surrogates


def test_texts_without_a_name_are_not_searched_for_all_private_data(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "_found", lambda: F.raise_error(F.lit("searched")).cast("array<string>"))
    # The address is made up for the test.
    docs = spark.createDataFrame([(1, "write to someone@example.org before 2024"), (2, None)], "doc_id long, text string")
    assert surrogates._redrawn(docs, "key", 3) == {}
