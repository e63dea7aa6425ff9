"""Retention metrics that follow the purchase table batch by batch.

Every count behind the metrics is a sum over customers.  So after a batch of the
ingest, only the customers it touched are counted again, as they were before it
and as they are now, and the differences are stored as the batch's own.  The
metrics are the sum of all differences: a few rows for each pair of months,
however many purchases the table holds.

Two folders are kept: ``months`` with purchases per customer and month, and
``cells`` with the counts.  A retried batch replaces its own part of both.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.retention import CELL_COUNTS, customer_months, metric_cells, metrics_of_cells, sum_cells
from tillroll.streaming.batches import BATCH, others, read_batches, write_batch
from tillroll.streaming.customer_metrics import MONTH_COUNTS
from tillroll.streaming.transaction_ingest import BASE, read_target

CELLS = T.StructType(
    [T.StructField("kind", T.StringType(), True), T.StructField("cohort", T.DateType(), True), T.StructField("month", T.DateType(), True)]
    + [T.StructField(c, T.LongType(), True) for c in CELL_COUNTS]
)


def _times(df: DataFrame, columns: list[str], factor: int) -> DataFrame:
    return df.withColumns({c: F.col(c) * factor for c in columns})


def start(spark: SparkSession, target: str, root: str) -> None:
    """Count the rows that the purchase table started with."""
    write_batch(customer_months(read_target(spark, target).filter(F.col(BATCH) == BASE)), f"{root}/months", BASE)
    write_batch(metric_cells(read_batches(spark, f"{root}/months", MONTH_COUNTS).drop(BATCH)), f"{root}/cells", BASE)


def _changed_months(spark: SparkSession, target: str, tag: str) -> DataFrame:
    """Purchases per customer and month that a batch added, less those whose row it replaced."""
    rows = read_target(spark, target)
    new = rows.filter(F.col(BATCH) == tag)
    replaced = new.filter(F.col("replaces").isNotNull()).select("transaction_id", F.col("replaces").alias(BATCH), "id_bucket")
    buckets = [r.id_bucket for r in replaced.select("id_bucket").distinct().collect()]
    added = customer_months(new)
    if not buckets:
        return added
    old = others(rows, tag).filter(F.col("id_bucket").isin(buckets)).join(replaced, ["transaction_id", BATCH, "id_bucket"], "left_semi")
    return added.unionByName(_times(customer_months(old), ["purchases"], -1))


def add_batch(spark: SparkSession, target: str, root: str, tag: str) -> None:
    """Count the customers of an ingested batch again and store what changed."""
    write_batch(_changed_months(spark, target, tag), f"{root}/months", tag)
    stored = read_batches(spark, f"{root}/months", MONTH_COUNTS)
    touched = stored.filter(F.col(BATCH) == tag).select(F.col("customer_id").alias("touched")).distinct()
    theirs = stored.join(touched, F.col("customer_id").eqNullSafe(F.col("touched")), "left_semi")

    earlier = F.when(F.col(BATCH) != tag, F.col("purchases"))
    # Both states of the customers come from one reading of the stored months.
    sums = theirs.groupBy("customer_id", "month").agg(F.sum("purchases").alias("now"), F.sum(earlier).alias("before"))
    sums = sums.persist(StorageLevel.MEMORY_AND_DISK)

    def cells(purchases: str) -> DataFrame:
        return metric_cells(sums.select("customer_id", "month", F.col(purchases).alias("purchases")).filter("purchases > 0"))

    try:
        differences = cells("now").unionByName(_times(cells("before"), CELL_COUNTS, -1))
        write_batch(sum_cells(differences), f"{root}/cells", tag)
    finally:
        sums.unpersist()


def current(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three metric tables over everything counted so far."""
    return metrics_of_cells(read_batches(spark, f"{root}/cells", CELLS))
