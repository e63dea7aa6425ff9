"""Physical plans: no Python rows, no all-pairs joins, no single-task windows,
filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tillroll.plans import daily, messages, model, retention, sales

BATCH_JOBS = [
    retention.active_customer_months,
    retention.next_month_activity,
    retention.retention_counts,
    retention.mom_retention,
    retention.first_purchases,
    retention.assign_cohorts,
    retention.cohort_sizes,
    retention.attach_cohort_sizes,
    retention.cohort_activity,
    retention.cohort_retention,
    retention.monthly_purchase_counts,
    retention.repeat_buyer_counts,
    retention.repurchase_rate,
    retention.approx_monthly_active_customers,
    retention.monthly_customer_movements,
    retention.repurchase_timing,
    sales.redelivery_profit_changes,
    sales.double_loaded_sales,
    sales.clean_store_locations,
    sales.extract_product_ids,
    sales.parse_money_amounts,
    sales.clean_store_sales,
    sales.sales_delivery_audit,
    sales.redelivered_sales_files,
    sales.location_daily_profit,
    sales.store_daily_profit,
    sales.ranked_location_profit,
    sales.ranked_store_profit,
    sales.profit_report_preview,
    messages.decode_transaction_messages,
    messages.new_transactions,
    messages.conflicting_transaction_payloads,
    messages.cohort_retention_after_ingest,
    messages.cohort_moves_after_ingest,
]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_plan_stays_in_the_jvm_and_partitioned(spark, sf_small, job):
    plan = physical_plan(job(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    import datetime as dt

    from tillroll.sources.tables import read_table

    log = read_table(spark, sf_small, "store_deliveries")
    plan = physical_plan(daily.delivered_files(log, dt.date(2024, 1, 1)))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(run_date", plan)
    plan = physical_plan(retention.repurchase_rate(spark, sf_small))
    assert re.search(r"ReadSchema: struct<customer_id:bigint,transaction_date:date>", plan)


def test_both_reports_share_one_scan(spark, sf_small):
    from tillroll.operators.profit import profit_reports

    plan = physical_plan(profit_reports(sales.loaded_sales(spark, sf_small)))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_model_plan_has_no_python_rows(spark, sf_small):
    plan = physical_plan(model.next_month_return_model(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ingest_reads_only_the_batch_id_range(spark, sf_small):
    from tillroll.sources.tables import read_table
    from tillroll.streaming import transaction_ingest as ingest
    from tillroll.workspace import new_run_folder

    root = new_run_folder(spark, "pushdown")
    ingest.create_transaction_table(spark, f"{root}/t", read_table(spark, sf_small, "purchase_transactions"))
    handler = ingest.IngestBatch(f"{root}/t", f"{root}/q", "tok")
    plan = physical_plan(handler.stored_rows(spark, "tok-0000000001", [0], 100, 200))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(transaction_id,100\)", plan)
    assert re.search(r"PartitionFilters: \[[^\]]*tok-0000000001", plan)
    assert re.search(r"PartitionFilters: \[[^\]]*id_bucket", plan)


def test_rows_where_equals_filter_and_parses_once(spark, sf_small):
    from pyspark.sql import functions as F

    from tillroll.operators.cleaning import typed_sales
    from tillroll.operators.rows import rows_where

    typed = typed_sales(sales.raw_sales(spark, sf_small))
    kept = rows_where(typed, lambda r: r["reason"].isNull())
    assert kept.exceptAll(typed.filter(F.col("reason").isNull())).count() == 0
    assert typed.filter(F.col("reason").isNull()).exceptAll(kept).count() == 0
    plan = physical_plan(kept)
    assert plan.count("regexp_replace(") == 1


def test_purchases_of_one_dominant_customer_are_split(spark, tmp_path):
    from pyspark.sql import functions as F

    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    # Two of three purchases are made by customer 0.
    customer = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 5000)
    tx = spark.range(0, 300_000, 1, 8).select(
        F.col("id").alias("transaction_id"), customer.alias("customer_id"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 300).cast("int")).alias("transaction_date"),
    )
    tx.write.parquet(str(tmp_path / "purchase_transactions.parquet"))
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        for job in (retention.assign_cohorts, retention.attach_cohort_sizes):
            result = job(spark, str(tmp_path))
            assert len(result.collect()) == 300_000
            assert "SortMergeJoin(skew=true)" in physical_plan(result)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
