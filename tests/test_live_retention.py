"""Retention metrics kept up by differences against a full recount after every batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.test_plans import physical_plan
from tillroll.operators import retention as R
from tillroll.sources.tables import read_table
from tillroll.streaming import live_retention
from tillroll.streaming import transaction_ingest as ingest
from tillroll.streaming.batches import batch_tag
from tillroll.workspace import new_run_folder


def rows(df):
    return sorted(map(repr, df.collect()))


def test_differences_equal_a_full_recount(spark, odd_dir):
    root = new_run_folder(spark, "live-retention")
    records = read_table(spark, odd_dir, "purchase_messages")
    ingest.create_transaction_table(spark, f"{root}/t", read_table(spark, odd_dir, "purchase_transactions"))
    live_retention.start(spark, f"{root}/t", f"{root}/m")
    handler = ingest.IngestBatch(f"{root}/t", f"{root}/q", "run")
    # Later records first, so that batches replace rows of earlier ones; one batch is tried twice.
    newest = F.col("kafka_timestamp") >= "2024-11-15"
    for epoch, part in ((0, records.filter(newest)), (1, records.filter(~newest)), (1, records.filter(~newest))):
        handler(part, epoch)
        live_retention.add_batch(spark, f"{root}/t", f"{root}/m", batch_tag("run", epoch))
        got = live_retention.current(spark, f"{root}/m")
        table = ingest.read_transaction_table(spark, f"{root}/t")
        assert rows(R.long_form(*got.values())) == rows(R.retention_metrics_long(table))
    replaced = ingest.read_target(spark, f"{root}/t").filter(F.col("replaces").isNotNull())
    assert replaced.count() > 0


def test_a_batch_counts_only_its_own_customers(spark, odd_dir):
    root = new_run_folder(spark, "live-retention-small")
    records = read_table(spark, odd_dir, "purchase_messages")
    ingest.create_transaction_table(spark, f"{root}/t", read_table(spark, odd_dir, "purchase_transactions"))
    live_retention.start(spark, f"{root}/t", f"{root}/m")
    ingest.IngestBatch(f"{root}/t", f"{root}/q", "run")(records.limit(0), 0)
    live_retention.add_batch(spark, f"{root}/t", f"{root}/m", batch_tag("run", 0))
    cells = live_retention.read_batches(spark, f"{root}/m/cells", live_retention.CELLS)
    assert cells.filter(F.col("batch") != ingest.BASE).count() == 0 and cells.count() > 0


def test_a_batch_reads_the_stored_months_once(spark, monkeypatch):
    root = new_run_folder(spark, "live-retention-once")
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    # Customer 1 loses both purchases of January; one customer and one month are unknown.
    before = [(1, january, 2), (1, february, 1), (2, january, 1), (None, january, 1)]
    change = [(1, january, -2), (1, february, 1), (None, january, 1), (None, None, 3), (3, None, 1)]
    after = [(1, february, 2), (2, january, 1), (None, january, 2), (None, None, 3), (3, None, 1)]
    months = {k: spark.createDataFrame(v, live_retention.MONTH_COUNTS) for k, v in (("before", before), ("change", change), ("after", after))}
    live_retention.write_batch(months["before"], f"{root}/months", ingest.BASE)
    live_retention.write_batch(R.metric_cells(months["before"]), f"{root}/cells", ingest.BASE)
    plans = []

    def cells(rows):
        plans.append(physical_plan(rows))
        return R.metric_cells(rows)

    monkeypatch.setattr(live_retention, "_changed_months", lambda *_: months["change"])
    monkeypatch.setattr(live_retention, "metric_cells", cells)
    live_retention.add_batch(spark, f"{root}/t", root, "run-0000000000")
    assert len(plans) == 2 and all("InMemoryTableScan" in x for x in plans)
    kept = live_retention.read_batches(spark, f"{root}/cells", live_retention.CELLS)
    assert rows(R.sum_cells(kept)) == rows(R.sum_cells(R.metric_cells(months["after"])))
