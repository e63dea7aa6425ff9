"""Relational database tables through Spark's JDBC source.

``read_table_in_ranges`` reads a table in parallel ranges of a numeric or
date column: Spark gives the first range the values below its bound plus
the nulls and the last range everything from its bound up, so every row is
read exactly once, whatever the bounds, and exact repeats stay repeated.

``export_new_rows`` copies a table into a database table keyed by one
column: it creates the table with a primary key if it is missing, reads the
keys already present (also in parallel ranges), and appends only rows whose
key is new, so running it again changes nothing.

These functions need a JDBC driver on the classpath and a reachable
database; the connection URL and properties are arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    """Smallest and largest value of ``column``, computed by the database."""
    query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    row = spark.read.jdbc(url, f"({query}) bounds", properties=properties).first()
    return row[0], row[1]


def read_table_in_ranges(
    spark: SparkSession, url: str, table: str, column: str, partitions: int, properties: dict
) -> DataFrame:
    """Read a whole table in ``partitions`` parallel ranges of ``column``."""
    lo, hi = column_bounds(spark, url, table, column, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=str(lo),
        upperBound=str(hi),
        numPartitions=max(1, partitions),
        properties=properties,
    )


def create_keyed_table(spark: SparkSession, url: str, create_sql: str, properties: dict) -> None:
    """Run ``CREATE TABLE IF NOT EXISTS ...`` (with its primary key) in the database.

    Spark's JDBC writer cannot declare a key, so the statement runs as the
    session-init statement of a one-row probe read.
    """
    options = dict(properties, sessionInitStatement=create_sql)
    spark.read.jdbc(url, "(SELECT 1 AS one) probe", properties=options).collect()


# Statement that creates the purchase table the dashboard reads, keyed by id.
TRANSACTIONS_TABLE_SQL = (
    "CREATE TABLE IF NOT EXISTS {table} ("
    "transaction_id BIGINT NOT NULL PRIMARY KEY, customer_id BIGINT, "
    "transaction_date DATE, amount DECIMAL(10,2))"
)


def export_new_rows(
    rows: DataFrame, url: str, table: str, key: str, create_sql: str, partitions: int, properties: dict
) -> None:
    """Create the keyed table if missing, then append the rows whose ``key``
    it does not hold yet; rows already there are left unchanged."""
    spark = rows.sparkSession
    create_keyed_table(spark, url, create_sql.format(table=table), properties)
    present = read_table_in_ranges(spark, url, table, key, partitions, properties).select(key)
    new = rows.join(present, key, "left_anti").dropDuplicates([key])
    new.write.mode("append").jdbc(url, table, properties=properties)


def sales_from_database(spark: SparkSession, url: str, table: str, partitions: int, properties: dict) -> DataFrame:
    """The nine-column sales table read in parallel ranges of its date."""
    return read_table_in_ranges(spark, url, table, "date", partitions, properties)
