"""Running customer metrics over a stream of appended purchases.

Each batch writes its purchases per customer and month.  These counts add up,
so both metrics are exact whatever the arrival order, the batch split and the
restarts, and Spark keeps no state between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.calendar import month_label, month_start, month_start_text
from tillroll.functions.rates import percent_half_up
from tillroll.streaming.batches import batch_tag, read_batches, run_token, write_batch

MONTH_COUNTS = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("month", T.DateType(), True),
        T.StructField("purchases", T.LongType(), True),
    ]
)


def start_month_counts(purchases: DataFrame, out: str, checkpoint: str):
    """Keep purchase counts per customer-month of a purchase stream; returns the query."""
    token = run_token(checkpoint)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        counts = batch.groupBy("customer_id", month_start("transaction_date").alias("month"))
        write_batch(counts.agg(F.count(F.lit(1)).alias("purchases")), out, batch_tag(token, epoch_id))

    return (
        purchases.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _month_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, MONTH_COUNTS).groupBy("customer_id", "month").agg(
        F.sum("purchases").alias("purchases")
    )


def active_customers(spark: SparkSession, out: str) -> DataFrame:
    """Distinct known customers per month ('yyyy-MM-01') over everything read."""
    per_month = _month_counts(spark, out).groupBy("month").agg(F.count("customer_id").alias("active_customers"))
    return per_month.select(month_start_text("month").alias("month"), "active_customers")


def running_repurchase_rate(spark: SparkSession, out: str) -> DataFrame:
    """Monthly repurchase rate over everything read, null month first."""
    per_month = _month_counts(spark, out).groupBy("month").agg(
        F.count_if(F.col("purchases") >= 2).cast("bigint").alias("repeat_buyers"),
        F.count(F.lit(1)).alias("buyers"),
    )
    return per_month.select(
        "month", month_label("month").alias("label"), percent_half_up("repeat_buyers", "buyers").alias("repurchase_rate")
    ).orderBy(F.col("month").asc_nulls_first()).select(F.col("label").alias("month"), "repurchase_rate")
