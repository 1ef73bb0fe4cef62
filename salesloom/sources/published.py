"""Writing result tables so that readers switch from one version to the next atomically.

Each publish writes a new, never-overwritten folder under ``<root>/<name>/``
and then points the catalog view ``name`` at it with ``CREATE OR REPLACE
VIEW name AS SELECT * FROM parquet.`<folder>```.  The pointer change is a
single catalog operation, so a reader sees either the old or the new version,
never a half-written one, and a failed write leaves the old version in place.
Partitions are discovered from the folder itself, so no partition metadata can
go stale between versions.  Older version folders are kept for the operator's
retention policy.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def new_version_id() -> str:
    """A sortable, unique folder name for one run."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def publish_table(
    df: DataFrame, name: str, root: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` under ``root`` and switch to it."""
    if not _NAME.match(name):
        raise ValueError(f"table name {name!r} is not a plain identifier")
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{name}/{new_version_id()}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    quoted = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{quoted}`")
    return spark.table(name)
