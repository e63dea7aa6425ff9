"""The command-line runner."""

from __future__ import annotations

from tillroll.__main__ import jobs, main
from tillroll.workspace import new_run_folder


def test_lists_every_family_of_jobs():
    names = jobs()
    for name in ("cohort_retention", "store_daily_profit", "decode_transaction_messages",
                 "transaction_stream_ingest", "daily_store_profit_job", "next_month_return_model"):
        assert name in names


def test_runs_a_job_into_a_folder(spark, sf_small):
    out = new_run_folder(spark, "cli-test")
    assert main(["run", "repurchase_rate", "--tables", sf_small, "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["month", "repurchase_rate"]
