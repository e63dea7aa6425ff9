"""The daily profit batch: results against SQL, reruns, snapshots and files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_over
from tillroll.plans import daily as D
from tillroll.sources import sales_table
from tillroll.sources.tables import read_table
from tillroll.streaming.batches import write_batch
from tillroll.workspace import new_run_folder

CASES = [
    (D.daily_store_profit_job, D.DAILY_STORE_PROFIT_JOB_SQL),
    (D.profit_report_snapshots, D.PROFIT_REPORT_SNAPSHOTS_SQL),
    (D.reload_sales_delivery, D.RELOAD_SALES_DELIVERY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duckdb_over(tables), sql)


def test_rerun_changes_nothing_and_files_match(spark, sf_small):
    log = read_table(spark, sf_small, "store_deliveries")
    day = log.agg(F.max("run_date")).first()[0]
    job = D.DailyProfit(new_run_folder(spark, "daily-rerun"))
    raw = read_table(spark, sf_small, "raw_store_sales")
    loaded = read_table(spark, sf_small, "loaded_store_sales")
    first = job.run(raw, lambda: log, loaded, day).collect()
    table_once = sales_table.read_loaded_sales(spark, job.table).count()
    second = job.run(raw, lambda: log, loaded, day).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    assert sales_table.read_loaded_sales(spark, job.table).count() == table_once
    files = job.report_files(spark)
    assert files.count() == len(first)
    # The report files hold the rows in key order, numbered from 1.
    store = files.filter(F.col("report") == "store").orderBy("line_no").collect()
    keys = [(r.date, r.group_key) for r in store]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or ""))
    assert [r.line_no for r in store] == list(range(1, len(store) + 1))


def test_missing_delivery_is_reported(spark, sf_small):
    log = read_table(spark, sf_small, "store_deliveries")
    day = log.agg(F.max("run_date")).first()[0]
    with pytest.raises(D.DeliveryMissing):
        D.wait_for_delivery(lambda: log, day, timeout_s=0.0, files=10**6)
    with pytest.raises(D.DeliveryMissing):
        D.wait_for_delivery(lambda: log, dt.date(1999, 1, 1), timeout_s=0.0)


def test_empty_rerun_replaces_snapshot(spark, sf_small):
    job = D.DailyProfit(new_run_folder(spark, "empty-snapshot"))
    log = read_table(spark, sf_small, "store_deliveries")
    raw = read_table(spark, sf_small, "raw_store_sales")
    loaded = read_table(spark, sf_small, "loaded_store_sales")
    real_day = log.agg(F.max("run_date")).first()[0]
    job.run(raw, lambda: log, loaded, real_day)
    empty = spark.createDataFrame([], loaded.schema)
    for load in (sales_table.INITIAL, real_day.isoformat()):
        for kind in ("lines", "sums"):
            write_batch(empty, f"{job.table}/{kind}", load)
    job.report(spark, real_day)
    assert job.history(spark).filter(F.col("run_date") == real_day).count() == 0


def test_a_log_ahead_of_its_lines_changes_nothing(spark, sf_small):
    log = read_table(spark, sf_small, "store_deliveries")
    raw = read_table(spark, sf_small, "raw_store_sales")
    day = log.agg(F.max("run_date")).first()[0]
    ahead = log.union(log.withColumn("arrived_at", F.expr("arrived_at + interval 9 days")))
    job = D.DailyProfit(new_run_folder(spark, "log-ahead"))
    got = job.run(raw, lambda: ahead, read_table(spark, sf_small, "loaded_store_sales"), day)
    assert_same_rows(got, duckdb_over(sf_small), D.DAILY_STORE_PROFIT_JOB_SQL)
