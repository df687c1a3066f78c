"""The SQL catalog over a lake: one schema per layer, one external table per
stored folder, and a helper to run inspection SQL over named tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _ddl_columns(schema: StructType) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def external_table(
    spark: SparkSession,
    schema_name: str,
    table: str,
    path: str,
    fmt: str = "parquet",
    columns: StructType | None = None,
    replace: bool = True,
    schema_location: str | None = None,
) -> str:
    """Create the schema if needed, then declare ``schema.table`` over the
    files at ``path``.  Columns are matched by name on read, so a file's column
    order does not matter.  Dropping the table leaves the files.  Returns the
    qualified name."""
    qualified = f"{_quote(schema_name)}.{_quote(table)}"
    where = f" LOCATION '{schema_location}'" if schema_location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(schema_name)}{where}")
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    cols = f"({_ddl_columns(columns)})" if columns is not None else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} {cols} USING {fmt} LOCATION '{path}'")
    return qualified


def drop_table(spark: SparkSession, schema_name: str, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_quote(schema_name)}.{_quote(table)}")


def declare_layer_tables(
    spark: SparkSession,
    tables: Iterable[tuple[str, str, str, StructType]],
    schema_prefix: str = "",
) -> DataFrame:
    """Declare typed external tables: ``tables`` yields (layer, table, path,
    columns).  Each layer becomes a schema ``<prefix><layer>`` located in the
    layer's folder.  Returns the declared tables (schema, table, location,
    column count) as a DataFrame."""
    rows = []
    for layer, table, path, columns in tables:
        layer_folder = path.rstrip("/").rsplit("/", 1)[0]
        name = external_table(
            spark, f"{schema_prefix}{layer}", table, path, "parquet", columns, schema_location=layer_folder
        )
        rows.append((f"{schema_prefix}{layer}", table, name, path, len(columns.fields)))
    return spark.createDataFrame(
        rows, "schema_name string, table_name string, qualified_name string, location string, column_count int"
    )


def query_tables(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run SQL (CTEs and subqueries included) over named DataFrames, referred
    to in the text as ``{name}``, and over catalog tables."""
    return spark.sql(sql, **dict(tables or {}))
