"""Customer movements and repurchase timing on purchases made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.test_plans import physical_plan
from tillroll.operators import retention as R
from tillroll.schemas import TRANSACTIONS
from tillroll.sources.tables import read_table


def purchases(spark, *rows):
    dates = [(i, c, None if d is None else dt.date.fromisoformat(d), None) for i, (c, d) in enumerate(rows)]
    return spark.createDataFrame(dates, TRANSACTIONS)


def test_movements_cover_months_without_purchases(spark):
    tx = purchases(
        spark, (1, "2023-11-30"), (1, "2023-12-01"), (2, "2023-11-02"), (2, "2023-11-02"), (1, "2024-03-05"), (3, "2024-03-06"),
        (2, "2024-04-01"), (None, "2024-08-01"), (4, None),
    )
    got = [tuple(r) for r in R.monthly_customer_movements(tx).collect()]
    assert got == [
        ("2023-11-01", 2, 2, 0, 0, 0), ("2023-12-01", 1, 0, 1, 0, 1), ("2024-01-01", 0, 0, 0, 0, 1), ("2024-02-01", 0, 0, 0, 0, 0),
        ("2024-03-01", 2, 1, 0, 1, 0), ("2024-04-01", 1, 0, 0, 1, 2),
    ]
    assert R.monthly_customer_movements(tx.filter("customer_id is null")).count() == 0


def test_movements_add_up(spark, sf_medium):
    tx = read_table(spark, sf_medium, "purchase_transactions")
    rows = R.monthly_customer_movements(tx).collect()
    known = tx.filter("customer_id is not null and transaction_date is not null")
    assert sum(r.new_customers for r in rows) == known.select("customer_id").distinct().count()
    for last, r in zip([None, *rows], rows):
        assert r.active_customers == r.new_customers + r.retained_customers + r.returned_customers
        assert r.retained_customers + r.lost_customers == (last.active_customers if last else 0)


def test_waits_run_from_the_first_purchase_to_the_second(spark):
    tx = purchases(
        spark, (1, "2024-01-01"), (1, "2024-01-01"), (1, "2024-05-01"), (2, "2024-01-30"), (2, "2024-02-09"), (2, "2024-02-10"),
        (3, "2024-01-05"), (4, "2024-01-06"), (4, "2024-01-26"), (5, "2024-01-06"), (5, "2024-02-05"), (6, "2024-02-29"),
        (None, "2024-02-01"), (6, None),
    )
    assert [tuple(r) for r in R.repurchase_timing(tx).collect()] == [("2024-01", 5, 4, 0, 10, 20), ("2024-02", 1, 0, None, None, None)]


def test_only_the_first_days_of_a_customer_are_shuffled(spark, sf_small):
    plan = physical_plan(R.repurchase_timing(read_table(spark, sf_small, "purchase_transactions")))
    limits = [line for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert any("Partial" in line for line in limits) and any("Final" in line for line in limits)


def test_a_busy_customer_is_one_row_for_each_wait(spark):
    tx = spark.range(20_000).select(
        F.col("id").alias("transaction_id"), (F.col("id") % 100 * (F.col("id") % 3 > 0).cast("int")).alias("customer_id"),
        F.expr("date_add(date'2024-01-01', cast(id % 60 as int))").alias("transaction_date"), F.lit(1).alias("amount"),
    )
    want = {}
    for i in range(20_000):
        want.setdefault(i % 100 * (i % 3 > 0), []).append(dt.date(2024, 1, 1) + dt.timedelta(days=i % 60))
    repeats = sorted((sorted(x)[1] - min(x)).days for x in want.values())
    got = R.repurchase_timing(tx).agg(F.sum("customers"), F.sum("repeat_customers")).first()
    assert tuple(got) == (len(want), len(repeats))
