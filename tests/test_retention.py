"""Retention metrics against SQL, on the stored tables and on hand-made rows."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_over
from tillroll.operators import retention as R
from tillroll.plans import retention as P
from tillroll.schemas import TRANSACTIONS

CASES = [
    (P.active_customer_months, P.ACTIVE_CUSTOMER_MONTHS_SQL, False),
    (P.next_month_activity, P.NEXT_MONTH_ACTIVITY_SQL, False),
    (P.retention_counts, P.RETENTION_COUNTS_SQL, False),
    (P.mom_retention, P.MOM_RETENTION_SQL, True),
    (P.first_purchases, P.FIRST_PURCHASES_SQL, False),
    (P.assign_cohorts, P.ASSIGN_COHORTS_SQL, False),
    (P.cohort_sizes, P.COHORT_SIZES_SQL, False),
    (P.attach_cohort_sizes, P.ATTACH_COHORT_SIZES_SQL, False),
    (P.cohort_activity, P.COHORT_ACTIVITY_SQL, False),
    (P.cohort_retention, P.COHORT_RETENTION_SQL, True),
    (P.monthly_purchase_counts, P.MONTHLY_PURCHASE_COUNTS_SQL, False),
    (P.repeat_buyer_counts, P.REPEAT_BUYER_COUNTS_SQL, False),
    (P.repurchase_rate, P.REPURCHASE_RATE_SQL, True),
    (P.retention_metrics_refresh, P.RETENTION_METRICS_LONG_SQL, False),
    (P.cohort_revenue, P.COHORT_REVENUE_SQL, True),
    (P.monthly_customer_movements, P.MONTHLY_CUSTOMER_MOVEMENTS_SQL, True),
    (P.repurchase_timing, P.REPURCHASE_TIMING_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duckdb_over(tables), sql, ordered=ordered)


def _tx(spark):
    # Made-up purchases for the test.
    d = dt.date.fromisoformat
    rows = [
        (0, 1, d("2023-12-31"), 10),
        (1, 1, d("2024-01-01"), 20),
        (2, 1, d("2024-01-31"), 0),
        (3, 1, d("2024-02-29"), 5),
        (4, 2, d("2023-12-15"), 7),
        (5, 2, d("2024-02-10"), 8),
        (6, 3, d("2024-01-10"), 9),
        (7, 3, d("2024-01-10"), 9),
        (8, 4, d("2023-12-01"), 3),
        (9, None, d("2024-04-02"), 4),
        (10, None, d("2024-04-03"), 4),
        (11, 2, None, 6),
        (12, 5, None, 1),
    ]
    rows = [(a, b, c, decimal.Decimal(e)) for a, b, c, e in rows]
    return spark.createDataFrame(rows, TRANSACTIONS)


def test_edge_cases_by_hand(spark):
    """Year boundary, leap day, skipped and empty months, same-day repeats,
    zero amounts, unknown customers and unknown dates."""
    tx = _tx(spark)
    assert [tuple(r) for r in R.mom_retention(tx).collect()] == [
        (None, 0.0),
        ("2023-12-01", 33.3333),
        ("2024-01-01", 50.0),
        ("2024-02-01", 0.0),
        ("2024-04-01", 0.0),
    ]
    assert [tuple(r) for r in R.cohort_retention(tx).collect()] == [
        ("2023-12", None, 1, 33.3333),
        ("2023-12", "2023-12", 3, 100.0),
        ("2023-12", "2024-01", 1, 33.3333),
        ("2023-12", "2024-02", 2, 66.6667),
        ("2024-01", "2024-01", 1, 100.0),
    ]
    assert [tuple(r) for r in R.repurchase_rate(tx).collect()] == [
        (None, 0.0),
        ("2023-12", 0.0),
        ("2024-01", 100.0),
        ("2024-02", 0.0),
        ("2024-04", 100.0),
    ]
    sizes = {r.cohort_month: r.cohort_size for r in R.cohort_sizes(tx).collect()}
    assert sizes == {"2023-12": 3, "2024-01": 1, None: 1}


def test_window_form_equals_join_form(spark, sf_medium):
    """The look-ahead window gives the same pairs as the self-join on next month."""
    tx = P.purchases(spark, sf_medium)
    months = R.customer_months(tx).select("customer_id", "month")
    a, b = months.alias("a"), months.alias("b")
    from pyspark.sql import functions as F

    joined = a.join(
        b,
        (F.col("a.customer_id") == F.col("b.customer_id")) & (F.add_months("a.month", 1) == F.col("b.month")),
        "left",
    ).select("a.customer_id", "a.month", F.col("b.customer_id").alias("r"))
    flagged = R.with_next_month_flag(R.customer_months(tx)).select(
        "customer_id", "month", F.when(F.col("retained"), F.col("customer_id")).alias("r")
    )
    assert joined.exceptAll(flagged).count() == 0
    assert flagged.exceptAll(joined).count() == 0


def test_approx_active_customers_within_bound(spark, odd_dir):
    tx = P.purchases(spark, odd_dir)
    from pyspark.sql import functions as F

    exact = (
        tx.groupBy(F.concat(F.date_format("transaction_date", "yyyy-MM"), F.lit("-01")).alias("month"))
        .agg(F.countDistinct("customer_id").alias("exact"))
    )
    est = R.approx_monthly_active_customers(tx)
    both = exact.join(est, exact.month.eqNullSafe(est.month), "full").collect()
    assert len(both) == exact.count() == est.count()
    for r in both:
        assert abs(r.active_customers_estimate - r.exact) <= 0.05 * r.exact


def test_rates_within_bounds_and_first_month_full(spark, sf_medium):
    cr = P.cohort_retention(spark, sf_medium).collect()
    assert all(0 <= r.retention_rate <= 100 for r in cr)
    assert all(r.retention_rate == 100.0 for r in cr if r.cohort_month == r.transaction_month)
    mom = P.mom_retention(spark, sf_medium).collect()
    assert all(0 <= r.retention_rate <= 100 for r in mom)


def test_publishing_replaces_the_previous_version(spark, sf_small):
    from tillroll.workspace import new_run_folder

    folder = new_run_folder(spark, "publish-twice")
    tx = P.purchases(spark, sf_small)
    P.publish_retention_metrics(tx, folder)
    smaller = tx.filter(F.col("transaction_date") < F.lit("2024-01-01"))
    expected = R.retention_metrics_long(smaller)
    P.publish_retention_metrics(smaller, folder)
    published = P.read_published_metrics(spark, folder)
    assert sorted(map(tuple, published.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
