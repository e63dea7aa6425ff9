"""Purchase topic jobs over the stored tables, in batch.

Jobs read ``purchase_messages`` (the topic as recorded, in the Kafka record
layout) and ``purchase_transactions`` (the keyed purchase table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import messages as M
from tillroll.operators import retention as R
from tillroll.plans.retention import COHORT_RETENTION_SQL
from tillroll.sources import topic
from tillroll.sources.tables import read_table
from tillroll.workspace import new_run_folder


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded topic."""
    return read_table(spark, tables_dir, "purchase_messages")


def stored_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored purchase table."""
    return read_table(spark, tables_dir, "purchase_transactions")


def decode_transaction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid purchase messages of the recorded topic as typed transactions."""
    return M.decode_transactions(topic_records(spark, tables_dir))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid records with their reason, written to their own table and read back."""
    folder = new_run_folder(spark, "message_quarantine")
    M.quarantine_messages(topic_records(spark, tables_dir)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def new_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first arrival of every transaction id not yet stored."""
    decoded = M.decode_transactions(topic_records(spark, tables_dir))
    return M.new_transactions(decoded, stored_transactions(spark, tables_dir))


def conflicting_transaction_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids sent with different payloads, for audit."""
    decoded = M.decode_transactions(topic_records(spark, tables_dir))
    return M.conflicting_payloads(decoded, stored_transactions(spark, tables_dir))


def table_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase table with the new transactions of the topic added."""
    decoded = M.decode_transactions(topic_records(spark, tables_dir))
    return M.table_after_ingest(decoded, stored_transactions(spark, tables_dir))


def cohort_retention_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort retention over the purchase table after the topic's ingest."""
    return R.cohort_retention(table_after_ingest(spark, tables_dir))


def cohort_restatement_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort month, the cohort-retention cells the topic's ingest restates."""
    stored = stored_transactions(spark, tables_dir)
    decoded = M.decode_transactions(topic_records(spark, tables_dir))
    return M.cohort_restatement(R.cohort_retention(stored), R.cohort_retention(M.table_after_ingest(decoded, stored)))


def cohort_moves_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose cohort month changes when the topic is ingested."""
    stored = stored_transactions(spark, tables_dir)
    decoded = M.decode_transactions(topic_records(spark, tables_dir))
    return M.cohort_moves(stored, M.new_transactions(decoded, stored))


def topic_append_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between purchase date and topic append time, per append month."""
    return M.append_lag(M.decode_transactions(topic_records(spark, tables_dir)))


def publish_transactions_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every stored row as a JSON-lines message, then decode what was
    published."""
    folder = new_run_folder(spark, "published_topic")
    topic.publish_json_lines(M.encode_transactions(stored_transactions(spark, tables_dir)), folder)
    return M.decode_transactions(topic.read_json_lines(spark, folder), keep=[])


# -- the same results in SQL, over views named like the stored tables ---------

_INT = "regexp_full_match({x}, '-?[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL"
_DATE = "regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({x} AS DATE) IS NOT NULL"
_AMOUNT = (
    r"regexp_full_match({x}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND TRY_CAST({x} AS DECIMAL(10,2)) IS NOT NULL"
)

PARSED_MESSAGES_SQL = f"""
WITH m AS (
  SELECT kafka_partition, kafka_offset, kafka_timestamp, TRY(decode(value)) AS text FROM purchase_messages),
j AS (SELECT *, CASE WHEN json_valid(text) THEN text END AS js FROM m),
o AS (SELECT *, CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj FROM j),
f AS (
  SELECT *, json_keys(obj) AS keys,
         json_extract_string(obj, '$.transaction_id') AS t_id,
         json_extract_string(obj, '$.customer_id') AS c_id,
         json_extract_string(obj, '$.transaction_date') AS t_date,
         json_extract_string(obj, '$.amount') AS amt
  FROM o)
SELECT kafka_partition, kafka_offset, kafka_timestamp, text,
       CASE WHEN {_INT.format(x="t_id")} THEN CAST(t_id AS BIGINT) END AS transaction_id,
       CASE WHEN {_INT.format(x="c_id")} THEN CAST(c_id AS BIGINT) END AS customer_id,
       CASE WHEN {_DATE.format(x="t_date")} THEN CAST(t_date AS DATE) END AS transaction_date,
       CASE WHEN {_AMOUNT.format(x="amt")} THEN CAST(amt AS DECIMAL(10,2)) END AS amount,
       CASE WHEN obj IS NULL THEN 'not_json'
            WHEN NOT (list_contains(keys, 'transaction_id') AND list_contains(keys, 'customer_id')
                      AND list_contains(keys, 'transaction_date') AND list_contains(keys, 'amount'))
              THEN 'missing_key'
            WHEN t_id IS NULL THEN 'null_id'
            WHEN NOT ({_INT.format(x="t_id")})
              OR (c_id IS NOT NULL AND NOT ({_INT.format(x="c_id")}))
              OR (t_date IS NOT NULL AND NOT ({_DATE.format(x="t_date")}))
              OR (amt IS NOT NULL AND NOT ({_AMOUNT.format(x="amt")}))
              THEN 'bad_value' END AS reason
FROM f
"""

DECODE_TRANSACTION_MESSAGES_SQL = f"""
SELECT kafka_partition, kafka_offset, CAST(kafka_timestamp AS TIMESTAMP) AS kafka_timestamp, transaction_id, customer_id, transaction_date, amount
FROM ({PARSED_MESSAGES_SQL}) p WHERE reason IS NULL
"""

QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT kafka_partition, kafka_offset, CAST(kafka_timestamp AS TIMESTAMP) AS kafka_timestamp, text AS value, reason
FROM ({PARSED_MESSAGES_SQL}) p WHERE reason IS NOT NULL
"""

NEW_TRANSACTIONS_SQL = f"""
SELECT transaction_id, customer_id, transaction_date, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS n
  FROM ({DECODE_TRANSACTION_MESSAGES_SQL}) d) f
WHERE n = 1 AND transaction_id NOT IN (SELECT transaction_id FROM purchase_transactions)
"""

TABLE_AFTER_INGEST_SQL = f"""
SELECT transaction_id, customer_id, transaction_date, amount FROM purchase_transactions
UNION ALL
{NEW_TRANSACTIONS_SQL}
"""

CONFLICTING_TRANSACTION_PAYLOADS_SQL = f"""
WITH d AS ({DECODE_TRANSACTION_MESSAGES_SQL}),
u AS (
  SELECT transaction_id, customer_id, transaction_date, amount, 1 AS message, FALSE AS is_stored FROM d
  UNION ALL
  SELECT transaction_id, customer_id, transaction_date, amount, 0, TRUE FROM purchase_transactions
  WHERE transaction_id IN (SELECT transaction_id FROM d))
SELECT transaction_id, CAST(SUM(message) AS BIGINT) AS messages,
       CAST(COUNT(DISTINCT (customer_id, transaction_date, amount)) AS BIGINT) AS payloads,
       bool_or(is_stored) AS stored
FROM u GROUP BY transaction_id
HAVING COUNT(DISTINCT (customer_id, transaction_date, amount)) >= 2
"""

COHORT_MOVES_AFTER_INGEST_SQL = f"""
WITH n AS ({NEW_TRANSACTIONS_SQL}),
o AS (SELECT customer_id, strftime(MIN(transaction_date), '%Y-%m') AS c FROM purchase_transactions
      WHERE customer_id IS NOT NULL GROUP BY customer_id),
a AS (SELECT customer_id, strftime(MIN(transaction_date), '%Y-%m') AS c FROM (
        SELECT customer_id, transaction_date FROM purchase_transactions
        UNION ALL SELECT customer_id, transaction_date FROM n) x
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT a.customer_id, o.c AS old_cohort_month, a.c AS new_cohort_month
FROM a LEFT JOIN o ON a.customer_id = o.customer_id
WHERE o.c IS DISTINCT FROM a.c
"""

PUBLISH_TRANSACTIONS_TOPIC_SQL = """
SELECT transaction_id, customer_id, transaction_date, amount FROM purchase_transactions
"""


COHORT_RETENTION_AFTER_INGEST_SQL = (
    f"WITH purchase_transactions AS ({TABLE_AFTER_INGEST_SQL}) {COHORT_RETENTION_SQL}"
)

COHORT_RESTATEMENT_IMPACT_SQL = f"""
WITH b AS ({COHORT_RETENTION_SQL}),
a AS (WITH purchase_transactions AS ({TABLE_AFTER_INGEST_SQL}) {COHORT_RETENTION_SQL})
SELECT coalesce(a.cohort_month, b.cohort_month) AS cohort_month,
       CAST(COUNT(b.cohort_month) AS BIGINT) AS cells_before,
       CAST(COUNT(a.cohort_month) AS BIGINT) AS cells_after,
       CAST(COUNT(*) FILTER (WHERE a.cohort_month IS NULL OR b.cohort_month IS NULL
                              OR a.customers <> b.customers OR a.retention_rate <> b.retention_rate)
            AS BIGINT) AS changed_cells
FROM b FULL JOIN a
  ON a.cohort_month = b.cohort_month AND a.transaction_month IS NOT DISTINCT FROM b.transaction_month
GROUP BY coalesce(a.cohort_month, b.cohort_month)
ORDER BY cohort_month
"""
