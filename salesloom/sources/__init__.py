"""Reading the raw tables with their declared schemas."""

from salesloom.sources.schemas import SCHEMAS, schema_of
from salesloom.sources.tables import SalesTables, SchemaMismatchError, read_table

__all__ = ["SCHEMAS", "SalesTables", "SchemaMismatchError", "read_table", "schema_of"]
