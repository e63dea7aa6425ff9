"""Access to the stored tables of a folder, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table.  Filters and projections applied later are
    pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(tables_dir, name))


def scan_table(spark: SparkSession, source: str) -> DataFrame:
    """Read every row and column of a table, by catalog name or by path."""
    if "/" in source or ":" in source:
        return spark.read.parquet(source)
    return spark.table(source)
