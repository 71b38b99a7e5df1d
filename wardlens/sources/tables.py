"""Reading the clinical tables with their declared schemas.

A table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of part
files). Reading checks the file schema against the declaration and fails on
any difference instead of coercing, so a changed extract stops the job before
it produces wrong numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardlens.sources.schemas import TABLE_SCHEMAS


# A tables location naming a catalog database instead of a folder.
CATALOG_PREFIX = "catalog:"


class SchemaMismatchError(ValueError):
    """A table's stored columns or types differ from its declaration."""


def table_path(tables_dir: str, name: str) -> str:
    """Where a folder of tables keeps ``name``; for a catalog database the table's full name with the same prefix."""
    if tables_dir.startswith(CATALOG_PREFIX):
        return f"{tables_dir}.{name}"
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatchError unless names and types agree column by column."""
    got = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = sorted(set(want) - set(got))
    extra = sorted(set(got) - set(want))
    wrong = sorted(
        f"{col}: {got[col].simpleString()} (declared {want[col].simpleString()})"
        for col in set(got) & set(want)
        if got[col] != want[col]
    )
    if missing or extra or wrong:
        raise SchemaMismatchError(
            f"table {name!r} does not match its declared schema: "
            f"missing={missing} extra={extra} wrong_types={wrong}"
        )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one clinical table and return its declared columns in declared order.

    ``tables_dir`` is a folder of Parquet tables, or ``catalog:<database>`` to
    read the tables registered in a catalog database (``<database>.<name>``).
    """
    declared = TABLE_SCHEMAS[name]
    path = table_path(tables_dir, name)
    df = spark.table(path.removeprefix(CATALOG_PREFIX)) if path.startswith(CATALOG_PREFIX) else spark.read.parquet(path)
    check_schema(name, df.schema, declared)
    return df.select(*declared.fieldNames())


class ClinicalTables:
    """Lazily read, schema-checked clinical tables of one folder.

    Each attribute (``encounters``, ``patients`` ...) reads its table on first
    use; the DataFrames are lazy plans, so nothing is scanned until a query
    runs, and each query reads only the columns and row groups it needs.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise KeyError(f"unknown clinical table {name!r}")
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)
