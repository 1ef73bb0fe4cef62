"""Wall-clock parameters do not move with the session time zone."""

from __future__ import annotations

import datetime as dt

from salesloom.operators.customers import as_of_column
from salesloom.plans.merging import batch_index


def test_as_of_and_batch_index_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.range(1).select(
                as_of_column(dt.datetime(2023, 12, 31, 23, 59, 59), None).alias("a"),
                as_of_column("2024-07-01", None).alias("b"),
            ).first()
            assert row.a == dt.datetime(2023, 12, 31, 23, 59, 59)
            assert row.b == dt.datetime(2024, 7, 1)
            df = spark.createDataFrame([(dt.datetime(1970, 1, 2, 0, 0, 1),)], "modified_date timestamp_ntz")
            assert df.select(batch_index(dt.timedelta(days=1)).alias("b")).first().b == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
