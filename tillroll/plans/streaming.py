"""Streaming jobs over the stored tables.

The purchase topic is replayed into an offline topic folder.  The live metrics
get it one calendar month of records at a time, and the ingest catches up after
every append - as a consumer does while a producer writes.
Purchase and sales tables are streamed straight from their stored files.
Every job returns its final table, read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.messages import parse_messages, record_outcomes
from tillroll.plans.messages import PARSED_MESSAGES_SQL, TABLE_AFTER_INGEST_SQL
from tillroll.plans.retention import (
    REPURCHASE_RATE_SQL,
    RETENTION_METRICS_LONG_SQL,
    read_published_metrics,
    write_metrics,
)
from tillroll.plans.sales import CLEAN_STORE_SALES_SQL
from tillroll.schemas import RAW_STORE_SALES, TRANSACTIONS
from tillroll.sources import sales_table, topic
from tillroll.sources.tables import read_table, table_path
from tillroll.streaming import customer_metrics, live_retention, sales_ingest
from tillroll.streaming import transaction_ingest as ingest
from tillroll.streaming.batches import batch_tag, run_token, table_stream
from tillroll.workspace import new_run_folder

# Stop point of the interrupted ingest run, in append time (UTC).
RESTART_CUTOFF = dt.datetime(2024, 11, 15, tzinfo=dt.timezone.utc)


def _month_chunks(records: DataFrame) -> list[DataFrame]:
    """The records split by calendar month of their append time, oldest first.

    Only the list of months (bounded by the calendar) reaches the driver.
    """
    month = F.trunc(F.to_date("kafka_timestamp"), "month")
    months = [r.m for r in records.select(month.alias("m")).distinct().orderBy("m").collect()]
    return [records.filter(month == m) for m in months]


class _Ingest:
    """One ingest setup: topic folder, target, quarantine and checkpoint."""

    def __init__(self, spark: SparkSession, tables_dir: str, job: str):
        self.spark = spark
        self.root = new_run_folder(spark, job)
        self.topic = f"{self.root}/topic"
        self.target = f"{self.root}/purchases"
        self.quarantine = f"{self.root}/quarantine"
        self.records = read_table(spark, tables_dir, "purchase_messages")
        ingest.create_transaction_table(spark, self.target, read_table(spark, tables_dir, "purchase_transactions"))

    def publish(self, records: DataFrame) -> None:
        topic.append_records(records, self.topic)

    def catch_up(self, checkpoint: str, after_batch=None, batch_bytes: int = 64 << 30) -> None:
        query = ingest.start_transaction_ingest(
            topic.subscribe_folder(self.spark, self.topic, batch_bytes),
            self.target,
            self.quarantine,
            checkpoint,
            after_batch=after_batch,
        )
        query.awaitTermination()

    def table(self) -> DataFrame:
        return ingest.read_transaction_table(self.spark, self.target)


def transaction_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the whole topic into the purchase table."""
    job = _Ingest(spark, tables_dir, "transaction_ingest")
    job.publish(job.records)
    job.catch_up(f"{job.root}/checkpoint")
    return job.table()


def transaction_ingest_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest up to the cutoff, stop, then restart from the same checkpoint
    after the rest of the topic has arrived."""
    job = _Ingest(spark, tables_dir, "transaction_ingest_restart")
    checkpoint = f"{job.root}/checkpoint"
    before = F.coalesce(F.col("kafka_timestamp") < F.lit(RESTART_CUTOFF), F.lit(False))
    job.publish(job.records.filter(before))
    job.catch_up(checkpoint)
    job.publish(job.records.filter(~before))
    job.catch_up(checkpoint)
    return job.table()


def transaction_topic_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the whole topic, then read it again from the earliest offset
    with a fresh checkpoint; the table does not change."""
    job = _Ingest(spark, tables_dir, "transaction_replay")
    job.publish(job.records)
    job.catch_up(f"{job.root}/checkpoint")
    job.catch_up(f"{job.root}/checkpoint-replay")
    return job.table()


def topic_ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the whole topic, account for every record of each topic partition,
    and fail unless the tables that the ingest wrote agree."""
    job = _Ingest(spark, tables_dir, "ingest_reconciliation")
    job.publish(job.records)
    job.catch_up(f"{job.root}/checkpoint")
    before = read_table(spark, tables_dir, "purchase_transactions")
    record_outcomes(parse_messages(job.records), before).write.parquet(f"{job.root}/outcomes")
    outcomes = spark.read.parquet(f"{job.root}/outcomes")
    ingest.check_ingest(outcomes, before.count(), job.target, job.quarantine)
    return outcomes


def merge_purchase_batches(spark: SparkSession, tables_dir: str, batches: int = 20, merge_every: int = 8) -> DataFrame:
    """Ingest the topic in many small batches, and merge their files now and
    then and once at the end; the table is the same as without merges."""
    job = _Ingest(spark, tables_dir, "merge_batches")
    checkpoint = f"{job.root}/checkpoint"
    merger = ingest.BatchMerger(job.target, run_token(checkpoint))

    def merge_some(session: SparkSession, epoch_id: int) -> None:
        if epoch_id % merge_every == merge_every - 1:
            merger.merge(session)

    job.publish(job.records.repartition(batches))
    # Files of at least one byte make a batch each.
    job.catch_up(checkpoint, after_batch=merge_some, batch_bytes=1)
    merger.merge(spark)
    return job.table()


def live_retention_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the topic and republish the three retention metrics after every
    committed batch; return the metrics as last published.

    Only the customers of a batch are counted again, see ``live_retention``.
    """
    job = _Ingest(spark, tables_dir, "live_retention")
    metrics = f"{job.root}/metrics"
    checkpoint = f"{job.root}/checkpoint"
    token = run_token(checkpoint)
    live_retention.start(spark, job.target, metrics)

    def republish(session: SparkSession, epoch_id: int) -> None:
        version = batch_tag(token, epoch_id)
        live_retention.add_batch(session, job.target, metrics, version)
        write_metrics(live_retention.current(session, metrics), f"{metrics}/versions/{version}")
        # A new row for each version in full: readers always find the one before.
        row = session.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
        row.write.mode("append").parquet(f"{metrics}/published")

    for chunk in _month_chunks(job.records):
        job.publish(chunk)
        job.catch_up(checkpoint, after_batch=republish)
    return read_current_metrics(spark, metrics)


def read_current_metrics(spark: SparkSession, metrics: str) -> DataFrame:
    """The metric tables of the version most recently published in full."""
    published = spark.read.parquet(f"{metrics}/published")
    version = published.agg(F.max_by("version", "published_at").alias("version")).first().version
    return read_published_metrics(spark, f"{metrics}/versions/{version}")


def streaming_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers per month, kept by a stream over the purchase table."""
    root = new_run_folder(spark, "running_active_customers")
    stream = table_stream(spark, table_path(tables_dir, "purchase_transactions"), TRANSACTIONS)
    customer_metrics.start_month_counts(stream, f"{root}/counts", f"{root}/checkpoint").awaitTermination()
    return customer_metrics.active_customers(spark, f"{root}/counts")


def streaming_repurchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly repurchase rate, kept by a stream over the purchase table."""
    root = new_run_folder(spark, "running_repurchase")
    stream = table_stream(spark, table_path(tables_dir, "purchase_transactions"), TRANSACTIONS)
    customer_metrics.start_month_counts(stream, f"{root}/counts", f"{root}/checkpoint").awaitTermination()
    return customer_metrics.running_repurchase_rate(spark, f"{root}/counts")


def _running_profit(spark: SparkSession, tables_dir: str, report: str) -> DataFrame:
    root = new_run_folder(spark, f"running_{report}_profit")
    stream = table_stream(spark, table_path(tables_dir, "raw_store_sales"), RAW_STORE_SALES)
    sales_ingest.start_running_profit(stream, f"{root}/partials", f"{root}/checkpoint").awaitTermination()
    return sales_ingest.running_profit_report(spark, f"{root}/partials", report)


def streaming_location_daily_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily profit per location, kept by a stream over the raw sales lines."""
    return _running_profit(spark, tables_dir, "location")


def streaming_store_daily_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily profit per store, kept by a stream over the raw sales lines."""
    return _running_profit(spark, tables_dir, "store")


def ingest_arrived_sales_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every arrival of the delivered files into the incremental sales
    table, later arrivals replacing earlier ones."""
    root = new_run_folder(spark, "sales_file_ingest")
    table = f"{root}/sales"
    sales_table.create_loaded_sales_table(spark, table, read_table(spark, tables_dir, "loaded_store_sales"))
    stream = table_stream(spark, table_path(tables_dir, "raw_store_sales"), RAW_STORE_SALES)
    sales_ingest.ingest_sales_lines(stream, table, f"{root}/quarantine", f"{root}/checkpoint")
    return sales_table.read_loaded_sales(spark, table)


# -- the same final results in SQL, over views named like the stored tables ---

TRANSACTION_STREAM_INGEST_SQL = TABLE_AFTER_INGEST_SQL
TRANSACTION_INGEST_RESTART_SQL = TABLE_AFTER_INGEST_SQL
TRANSACTION_TOPIC_REPLAY_SQL = TABLE_AFTER_INGEST_SQL
MERGE_PURCHASE_BATCHES_SQL = TABLE_AFTER_INGEST_SQL

TOPIC_INGEST_RECONCILIATION_SQL = f"""
WITH p AS (
  SELECT *, transaction_id IN (SELECT transaction_id FROM purchase_transactions) AS known,
         row_number() OVER (PARTITION BY reason IS NULL, transaction_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS n
  FROM ({PARSED_MESSAGES_SQL}) m)
SELECT kafka_partition, MAX(kafka_offset) AS last_offset, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE reason IS NULL AND NOT known AND n = 1) AS stored,
       COUNT(*) FILTER (WHERE reason IS NULL AND known) AS already_stored,
       COUNT(*) FILTER (WHERE reason IS NULL AND NOT known AND n > 1) AS repeated,
       COUNT(*) FILTER (WHERE reason IS NOT NULL) AS quarantined
FROM p GROUP BY kafka_partition
"""

LIVE_RETENTION_REFRESH_SQL = f"WITH purchase_transactions AS ({TABLE_AFTER_INGEST_SQL}) {RETENTION_METRICS_LONG_SQL}"

STREAMING_MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT strftime(transaction_date, '%Y-%m-01') AS month,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM purchase_transactions GROUP BY strftime(transaction_date, '%Y-%m-01')
"""

STREAMING_REPURCHASE_RATE_SQL = REPURCHASE_RATE_SQL

STREAMING_LOCATION_DAILY_PROFIT_SQL = f"""
SELECT date, store_location, CAST(SUM(sp) AS DECIMAL(28,2)) AS lc_sp, CAST(SUM(cp) AS DECIMAL(28,2)) AS lc_cp,
       CAST(SUM(sp) - SUM(cp) AS DECIMAL(29,2)) AS lc_profit
FROM ({CLEAN_STORE_SALES_SQL}) c GROUP BY date, store_location
ORDER BY date NULLS FIRST, store_location NULLS FIRST
"""

STREAMING_STORE_DAILY_PROFIT_SQL = f"""
SELECT date, store_id, CAST(SUM(sp) AS DECIMAL(28,2)) AS st_sp, CAST(SUM(cp) AS DECIMAL(28,2)) AS st_cp,
       CAST(SUM(sp) - SUM(cp) AS DECIMAL(29,2)) AS st_profit
FROM ({CLEAN_STORE_SALES_SQL}) c GROUP BY date, store_id
ORDER BY date NULLS FIRST, store_id NULLS FIRST
"""

INGEST_ARRIVED_SALES_FILES_SQL = f"""
SELECT store_id, store_location, product_category, product_id, mrp, cp, discount, sp, date,
       CAST(NULL AS VARCHAR) AS load_id
FROM loaded_store_sales
UNION ALL
SELECT c.store_id, c.store_location, c.product_category, c.product_id, c.mrp, c.cp, c.discount, c.sp, c.date,
       c.file_name
FROM ({CLEAN_STORE_SALES_SQL}) c
JOIN (SELECT file_name, MAX(arrived_at) AS arrived_at FROM raw_store_sales GROUP BY file_name) l
  ON c.file_name = l.file_name AND c.arrived_at = l.arrived_at
"""
