"""Retention metrics over the stored purchase table.

Each job reads ``purchase_transactions`` from a folder of stored tables.  The
``*_SQL`` constants state the same results in plain SQL over a view of that
table; they serve as an independent check of the DataFrame plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import retention as R
from tillroll.sources.tables import read_table
from tillroll.workspace import new_run_folder


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored purchase table."""
    return read_table(spark, tables_dir, "purchase_transactions")


def active_customer_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (customer, month) pairs with a purchase, month as 'yyyy-MM-01'."""
    return R.active_customer_months(purchases(spark, tables_dir))


def next_month_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active customer-month, with the customer id again when the customer also buys next month."""
    return R.next_month_activity(purchases(spark, tables_dir))


def retention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the distinct active customers and those who also buy the next month."""
    return R.retention_counts(purchases(spark, tables_dir))


def mom_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month retention rate, rounded half up to four decimals, null month first."""
    return R.mom_retention(purchases(spark, tables_dir))


def first_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's earliest non-null purchase date."""
    return R.first_purchases(purchases(spark, tables_dir))


def _stored_first_purchases(tx: DataFrame) -> DataFrame:
    folder = new_run_folder(tx.sparkSession, "first_purchases")
    R.known_first_purchases(tx).write.parquet(folder)
    return tx.sparkSession.read.parquet(folder)


def assign_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase of a known customer with its cohort month and purchase month."""
    tx = purchases(spark, tables_dir)
    return R.assign_cohorts(tx, _stored_first_purchases(tx))


def cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct known customers per cohort month."""
    return R.cohort_sizes(purchases(spark, tables_dir))


def attach_cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled purchases of known cohorts with their cohort's size."""
    tx = purchases(spark, tables_dir)
    return R.attach_cohort_sizes(tx, _stored_first_purchases(tx))


def cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cohort members active per (cohort month, purchase month)."""
    return R.cohort_activity(purchases(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort members active per month and their share of the cohort."""
    return R.cohort_retention(purchases(spark, tables_dir))


def monthly_purchase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per (customer, month), month as 'yyyy-MM'."""
    return R.monthly_purchase_counts(purchases(spark, tables_dir))


def repeat_buyer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, buyers with two or more purchases and all buyers."""
    return R.repeat_buyer_counts(purchases(spark, tables_dir))


def repurchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of a month's buyers who bought at least twice that month."""
    return R.repurchase_rate(purchases(spark, tables_dir))


def cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per (cohort month, purchase month) and per cohort member."""
    return R.cohort_revenue(purchases(spark, tables_dir))


def monthly_customer_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, retained, returned and lost customers of every calendar month."""
    return R.monthly_customer_movements(purchases(spark, tables_dir))


def repurchase_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat customers of each cohort, and quartiles of the days until they buy again."""
    return R.repurchase_timing(purchases(spark, tables_dir))


def approx_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct active customers per month."""
    return R.approx_monthly_active_customers(purchases(spark, tables_dir))


def publish_retention_metrics(tx: DataFrame, folder: str) -> DataFrame:
    """Write each metric as its own table below ``folder``, replacing the
    previous version whole, and return the published tables in long form.

    The purchases are reduced to customer-months once and stored; all three
    metrics are computed from that reduction.
    """
    spark = tx.sparkSession
    R.customer_months(tx).write.mode("overwrite").parquet(f"{folder}/customer_months")
    months = spark.read.parquet(f"{folder}/customer_months")
    write_metrics(
        {
            "mom_retention": R.mom_retention_of(months),
            "cohort_retention": R.cohort_retention_of(months),
            "repurchase_rate": R.repurchase_rate_of(months),
        },
        folder,
    )
    return read_published_metrics(spark, folder)


def write_metrics(metrics: dict[str, DataFrame], folder: str) -> None:
    """Write each metric as its own table below ``folder``."""
    for name, df in metrics.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")


def read_published_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The three metric tables published below ``folder``, in long form."""
    tables = [spark.read.parquet(f"{folder}/{name}") for name in ("mom_retention", "cohort_retention", "repurchase_rate")]
    return R.long_form(*tables)


def retention_metrics_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the three metrics over the stored table and publish them."""
    folder = new_run_folder(spark, "retention_metrics")
    return publish_retention_metrics(purchases(spark, tables_dir), folder)


# -- the same results in SQL, over a view named purchase_transactions --------

_MONTHS_SQL = """
    SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month
    FROM purchase_transactions
"""

ACTIVE_CUSTOMER_MONTHS_SQL = """
SELECT DISTINCT customer_id, strftime(transaction_date, '%Y-%m-01') AS month
FROM purchase_transactions
"""

NEXT_MONTH_ACTIVITY_SQL = f"""
WITH m AS ({_MONTHS_SQL})
SELECT a.customer_id, strftime(a.month, '%Y-%m-01') AS month, b.customer_id AS retained_customer_id
FROM m a LEFT JOIN m b
  ON a.customer_id = b.customer_id AND CAST(a.month + INTERVAL 1 MONTH AS DATE) = b.month
"""

RETENTION_COUNTS_SQL = f"""
WITH m AS ({_MONTHS_SQL})
SELECT strftime(a.month, '%Y-%m-01') AS current_month,
       CAST(COUNT(DISTINCT a.customer_id) AS BIGINT) AS current_month_customers,
       CAST(COUNT(DISTINCT b.customer_id) AS BIGINT) AS retained_customers
FROM m a LEFT JOIN m b
  ON a.customer_id = b.customer_id AND CAST(a.month + INTERVAL 1 MONTH AS DATE) = b.month
GROUP BY a.month
"""

MOM_RETENTION_SQL = f"""
SELECT current_month,
       CASE WHEN current_month IS NULL OR current_month_customers = 0 THEN 0.0
            ELSE CAST((2000000 * retained_customers + current_month_customers)
                      // (2 * current_month_customers) AS DOUBLE) / 10000 END AS retention_rate
FROM ({RETENTION_COUNTS_SQL}) r
ORDER BY current_month NULLS FIRST
"""

FIRST_PURCHASES_SQL = """
SELECT customer_id, MIN(transaction_date) AS first_purchase_date
FROM purchase_transactions
GROUP BY customer_id
"""

ASSIGN_COHORTS_SQL = """
WITH f AS (
  SELECT customer_id, MIN(transaction_date) AS first_purchase_date
  FROM purchase_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT t.transaction_id, t.customer_id,
       strftime(f.first_purchase_date, '%Y-%m') AS cohort_month,
       strftime(t.transaction_date, '%Y-%m') AS transaction_month
FROM purchase_transactions t JOIN f ON t.customer_id = f.customer_id
"""

COHORT_SIZES_SQL = f"""
SELECT cohort_month, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS cohort_size
FROM ({ASSIGN_COHORTS_SQL}) c
GROUP BY cohort_month
"""

ATTACH_COHORT_SIZES_SQL = f"""
SELECT c.transaction_id, c.customer_id, c.cohort_month, c.transaction_month, s.cohort_size
FROM ({ASSIGN_COHORTS_SQL}) c JOIN ({COHORT_SIZES_SQL}) s ON c.cohort_month = s.cohort_month
"""

COHORT_ACTIVITY_SQL = f"""
SELECT cohort_month, transaction_month, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM ({ASSIGN_COHORTS_SQL}) c
WHERE cohort_month IS NOT NULL
GROUP BY cohort_month, transaction_month
"""

COHORT_RETENTION_SQL = f"""
SELECT a.cohort_month, a.transaction_month, a.customers,
       CAST((2000000 * a.customers + s.cohort_size) // (2 * s.cohort_size) AS DOUBLE) / 10000
         AS retention_rate
FROM ({COHORT_ACTIVITY_SQL}) a JOIN ({COHORT_SIZES_SQL}) s ON a.cohort_month = s.cohort_month
ORDER BY a.cohort_month, a.transaction_month NULLS FIRST
"""

MONTHLY_PURCHASE_COUNTS_SQL = """
SELECT customer_id, strftime(transaction_date, '%Y-%m') AS month,
       CAST(COUNT(*) AS BIGINT) AS purchase_count
FROM purchase_transactions
GROUP BY customer_id, strftime(transaction_date, '%Y-%m')
"""

REPEAT_BUYER_COUNTS_SQL = f"""
SELECT month,
       CAST(COUNT(*) FILTER (WHERE purchase_count > 1) AS BIGINT) AS repeat_buyers,
       CAST(COUNT(*) AS BIGINT) AS buyers
FROM ({MONTHLY_PURCHASE_COUNTS_SQL}) m
GROUP BY month
"""

REPURCHASE_RATE_SQL = f"""
SELECT month, CAST((2000000 * repeat_buyers + buyers) // (2 * buyers) AS DOUBLE) / 10000
                AS repurchase_rate
FROM ({REPEAT_BUYER_COUNTS_SQL}) r
ORDER BY month NULLS FIRST
"""

RETENTION_METRICS_LONG_SQL = f"""
SELECT 'mom_retention' AS metric, CAST(NULL AS VARCHAR) AS cohort_month, current_month AS period,
       CAST(NULL AS BIGINT) AS customers, retention_rate AS rate
FROM ({MOM_RETENTION_SQL}) q
UNION ALL
SELECT 'cohort_retention', cohort_month, transaction_month, customers, retention_rate
FROM ({COHORT_RETENTION_SQL}) q
UNION ALL
SELECT 'repurchase_rate', NULL, month, NULL, repurchase_rate
FROM ({REPURCHASE_RATE_SQL}) q
"""

COHORT_REVENUE_SQL = f"""
WITH c AS ({ASSIGN_COHORTS_SQL}),
s AS ({COHORT_SIZES_SQL}),
cells AS (
  SELECT c.cohort_month, c.transaction_month, SUM(t.amount) AS revenue
  FROM c JOIN purchase_transactions t ON c.transaction_id = t.transaction_id
  WHERE c.cohort_month IS NOT NULL
  GROUP BY c.cohort_month, c.transaction_month)
SELECT cohort_month, transaction_month, cohort_size, revenue,
       CAST(CAST(CASE WHEN rc >= 0 THEN (2 * rc + cohort_size) // (2 * cohort_size)
                      ELSE -((2 * (-rc) + cohort_size) // (2 * cohort_size)) END AS DECIMAL(22,0)) * 0.01
            AS DECIMAL(20,2)) AS revenue_per_member
FROM (
  SELECT cells.cohort_month, cells.transaction_month, s.cohort_size,
         CAST(cells.revenue AS DECIMAL(20,2)) AS revenue, CAST(cells.revenue * 100 AS BIGINT) AS rc
  FROM cells JOIN s ON cells.cohort_month = s.cohort_month) x
ORDER BY cohort_month, transaction_month NULLS FIRST
"""

MONTHLY_CUSTOMER_MOVEMENTS_SQL = """
WITH a AS (SELECT DISTINCT customer_id AS c, date_trunc('month', transaction_date)::DATE AS m FROM purchase_transactions
           WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
f AS (SELECT c, MIN(m) AS first FROM a GROUP BY c),
k AS (SELECT unnest(generate_series((SELECT MIN(m) FROM a), (SELECT MAX(m) FROM a), INTERVAL 1 MONTH))::DATE AS m)
SELECT strftime(k.m, '%Y-%m-01') AS month,
       (SELECT COUNT(*) FROM a WHERE a.m = k.m) AS active_customers,
       (SELECT COUNT(*) FROM f WHERE f.first = k.m) AS new_customers,
       (SELECT COUNT(*) FROM a JOIN a b ON a.c = b.c AND b.m = a.m - INTERVAL 1 MONTH WHERE a.m = k.m) AS retained_customers,
       (SELECT COUNT(*) FROM a JOIN f ON a.c = f.c LEFT JOIN a b ON a.c = b.c AND b.m = a.m - INTERVAL 1 MONTH
        WHERE a.m = k.m AND f.first < k.m AND b.c IS NULL) AS returned_customers,
       (SELECT COUNT(*) FROM a LEFT JOIN a b ON a.c = b.c AND b.m = a.m + INTERVAL 1 MONTH
        WHERE a.m = k.m - INTERVAL 1 MONTH AND b.c IS NULL) AS lost_customers
FROM k ORDER BY month
"""

REPURCHASE_TIMING_SQL = """
WITH p AS (SELECT customer_id, transaction_date AS d,
                  row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date) AS n
           FROM purchase_transactions WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
w AS (SELECT customer_id, strftime(MIN(d), '%Y-%m') AS cohort_month,
             datediff('day', MIN(d), MAX(d) FILTER (WHERE n = 2)) AS wait
      FROM p WHERE n <= 2 GROUP BY customer_id)
SELECT cohort_month, COUNT(*) AS customers, COUNT(wait) AS repeat_customers,
       CAST(quantile_disc(wait, 0.25) AS INT) AS days_p25, CAST(quantile_disc(wait, 0.5) AS INT) AS days_p50,
       CAST(quantile_disc(wait, 0.75) AS INT) AS days_p75
FROM w GROUP BY cohort_month ORDER BY cohort_month
"""
