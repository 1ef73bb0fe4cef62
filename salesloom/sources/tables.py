"""Loading raw tables from a folder of Parquet files or from given DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from salesloom.session import ship_with_tasks
from salesloom.sources import schemas as S

ship_with_tasks(__name__)


class SchemaMismatchError(ValueError):
    """A stored table does not carry the declared column names and types."""


def _shape(schema) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def table_path(base_dir: str, name: str) -> str:
    """Location of one table: ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def files_lacking_columns(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """The Parquet files under ``path`` that lack a column of ``names``, with the columns they lack.

    Executors read one footer per file, so a file that would otherwise be filled
    up with nulls is found however many files there are.
    """

    def lacking(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch["path"]:
                store, inner = FileSystem.from_uri(file.replace("file:/", "file:///", 1) if "://" not in file else file)
                stored = {name.lower() for name in pq.read_schema(inner, filesystem=store).names}
                lost = [name for name in names if name.lower() not in stored]
                if lost:
                    yield pd.DataFrame({"path": [file], "columns": [", ".join(lost)]})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select("path")
    return files.mapInPandas(lacking, "path string, columns string")


def read_table(spark: SparkSession, base_dir: str, name: str, strict: bool = False) -> DataFrame:
    """Read one raw table with its declared schema.

    With ``strict`` the schema of every stored file is compared with the declared
    one first.  Any difference in column names or types raises
    :class:`SchemaMismatchError` instead of being coerced; files whose types
    contradict each other raise Spark's own error.
    """
    declared = S.schema_of(name)
    path = table_path(base_dir, name)
    if strict:
        stored = spark.read.option("mergeSchema", "true").parquet(path).schema
        if sorted(_shape(stored)) != sorted(_shape(declared)):
            raise SchemaMismatchError(
                f"{path}: stored columns {_shape(stored)} differ from declared {_shape(declared)}"
            )
        odd = files_lacking_columns(spark, path, declared.names).first()
        if odd:
            raise SchemaMismatchError(f"{odd.path}: columns {odd['columns']} are missing")
    return spark.read.schema(declared).parquet(path)


def catalog_table(spark: SparkSession, qualified: str, name: str) -> DataFrame:
    """A table of the session catalog (``database.table`` or ``catalog.database.table``).

    Only the declared columns are kept, cast to their declared types, so a
    catalog table with extra columns or wider types feeds the reports alike.
    """
    declared = S.schema_of(name)
    df = spark.table(qualified)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


class SalesTables:
    """The nine raw tables, by logical name, read lazily.

    Reads ``<base_dir>/<name>.parquet`` with the declared schema, or the
    catalog tables ``<catalog>.<name>``, or wraps DataFrames passed in
    ``frames`` (for example rows built in a test).  Reading
    is lazy: a report that never touches a table never scans it.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        strict: bool = False,
        catalog: str | None = None,
    ):
        if base_dir is None and frames is None and catalog is None:
            raise ValueError("give base_dir, catalog or frames")
        self.spark = spark
        self.base_dir = base_dir
        self.catalog = catalog
        self.strict = strict
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.catalog is not None:
                self._frames[name] = catalog_table(self.spark, f"{self.catalog}.{name}", name)
            elif self.base_dir is not None:
                self._frames[name] = read_table(self.spark, self.base_dir, name, self.strict)
            else:
                raise KeyError(f"table {name!r} was not given")
        return self._frames[name]

    def with_frame(self, name: str, df: DataFrame) -> "SalesTables":
        """A copy in which one table is replaced by ``df``."""
        copy = SalesTables(self.spark, self.base_dir, self._frames, self.strict, self.catalog)
        copy._frames[name] = df
        return copy

    @property
    def territory(self) -> DataFrame:
        return self[S.TERRITORY]

    @property
    def province(self) -> DataFrame:
        return self[S.PROVINCE]

    @property
    def tax_rate(self) -> DataFrame:
        return self[S.TAX_RATE]

    @property
    def account(self) -> DataFrame:
        return self[S.ACCOUNT]

    @property
    def individual(self) -> DataFrame:
        return self[S.INDIVIDUAL]

    @property
    def contact(self) -> DataFrame:
        return self[S.CONTACT]

    @property
    def customer_address(self) -> DataFrame:
        return self[S.CUSTOMER_ADDRESS]

    @property
    def address(self) -> DataFrame:
        return self[S.ADDRESS]

    @property
    def orders(self) -> DataFrame:
        return self[S.ORDERS]
