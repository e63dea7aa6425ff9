"""Invariants: results do not depend on partitioning; plain loads add up."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators import cleaning as C
from tillroll.operators import messages as M
from tillroll.operators import profit as PR
from tillroll.operators import retention as R
from tillroll.sources import sales_table
from tillroll.sources.tables import read_table
from tillroll.workspace import new_run_folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    tx = read_table(spark, odd_dir, "purchase_transactions")
    sales = read_table(spark, odd_dir, "loaded_store_sales")
    records = read_table(spark, odd_dir, "purchase_messages")
    for transform, table in [
        (R.mom_retention, tx),
        (R.cohort_retention, tx),
        (R.repurchase_rate, tx),
        (PR.profit_reports, sales),
        (M.decode_transactions, records),
    ]:
        one = _rows(transform(table.coalesce(1)))
        many = _rows(transform(table.repartition(13)))
        assert one == many, transform.__name__


def test_loading_twice_doubles_the_loaded_profit(spark, sf_small):
    raw = read_table(spark, sf_small, "raw_store_sales")
    clean = C.clean_sales(raw, on_error="drop")
    path = new_run_folder(spark, "double-load")
    sales_table.create_sales_table(spark, path)
    sales_table.bulk_load_sales(clean, path)
    once = {(r.date, r.store_id): r.st_profit for r in PR.store_profit(sales_table.read_sales_table(spark, path)).collect()}
    sales_table.bulk_load_sales(clean, path)
    twice = {(r.date, r.store_id): r.st_profit for r in PR.store_profit(sales_table.read_sales_table(spark, path)).collect()}
    assert once.keys() == twice.keys()
    assert all((twice[k] is None and once[k] is None) or twice[k] == 2 * once[k] for k in once)
    assert sales_table.read_sales_table(spark, path).count() == 2 * clean.count()


def test_totals_agree_across_reports(spark, odd_dir):
    long = PR.profit_reports(read_table(spark, odd_dir, "loaded_store_sales"))
    totals = long.groupBy("report").agg(F.sum("total_sp").alias("sp"), F.sum("total_cp").alias("cp")).collect()
    assert len({(r.sp, r.cp) for r in totals}) == 1
