"""Audits of repeated and corrected sales and of the topic's ingest, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import deliveries as D
from tillroll.operators import profit as P
from tillroll.operators.messages import parse_messages, record_outcomes
from tillroll.schemas import RAW_STORE_SALES, SALES
from tillroll.sources.tables import read_table
from tillroll.streaming import transaction_ingest as ingest
from tillroll.workspace import new_run_folder

DAY = dt.date(2024, 3, 1)


def sale(store, sp, cp, date=DAY):
    d = decimal.Decimal
    return (store, "Oakmere", "Toys", 1, d(9), d(cp), d(0), d(sp), date)


def line(file, hour, number, store, sp, cp="$1.00"):
    cells = (store, "Oakmere", "Toys", "P1", "$9.00", cp, "$0.00", sp, DAY.isoformat())
    return (file, dt.datetime(2024, 3, 2, hour), number, *cells)


def test_corrected_copies_restate_store_profits(spark):
    raw = spark.createDataFrame(
        [
            line("f", 1, 1, "A", "$5.00"), line("f", 1, 2, "B", "$5.00"), line("f", 1, 3, None, "$5.00"), line("f", 1, 4, "C", "$5.00"),
            line("f", 2, 1, "A", "$900.00"),
            line("f", 3, 1, "A", "$6.00"), line("f", 3, 2, "B", "$5.00"), line("f", 3, 3, None, "$4.00"), line("f", 3, 4, "C", "bad"),
            line("f", 3, 5, "D", "$1.00"), line("g", 1, 1, "A", "$2.00"),
        ],
        RAW_STORE_SALES,
    )
    loaded = spark.createDataFrame([sale("A", 10, 3), sale("A", 10, 3)], SALES)
    got = {r.store_id: (r.old_profit, r.new_profit) for r in D.redelivery_profit_changes(raw, loaded).collect()}
    # D sells at cost: its profit of zero is new, while B does not change at all.
    assert got == {"A": (19, 20), None: (4, 3), "C": (4, None), "D": (None, 0)}


def test_a_table_loaded_twice_shows_as_repeats(spark):
    rows = [sale("A", 10, 3), sale("A", 10, 3), sale("a", 10, 3), sale("B", 1, 5, dt.date(2024, 3, 2))]
    sales = spark.createDataFrame(rows, SALES)
    once = [tuple(r) for r in P.double_loaded_sales(sales).collect()]
    assert once == [(DAY, 3, 1, 21, 7), (dt.date(2024, 3, 2), 1, 0, -4, 0)]
    twice = [tuple(r) for r in P.double_loaded_sales(sales.union(sales)).collect()]
    assert [(d, n, r, p) for d, n, r, p, _ in twice] == [(d, 2 * n, r + n, 2 * p) for d, n, r, p, _ in once]


def test_a_lost_row_fails_the_reconciliation(spark, odd_dir):
    root = new_run_folder(spark, "reconciliation")
    records, before = (read_table(spark, odd_dir, t) for t in ("purchase_messages", "purchase_transactions"))
    ingest.create_transaction_table(spark, f"{root}/table", before)
    handler = ingest.IngestBatch(f"{root}/table", f"{root}/quarantine", "run")
    half = F.col("kafka_offset") % 2 == 0
    handler(records.filter(half), 0)
    handler(records.filter(~half), 1)
    outcomes = record_outcomes(parse_messages(records), before)
    ingest.check_ingest(outcomes, before.count(), f"{root}/table", f"{root}/quarantine")

    stored = ingest.current_rows(ingest.read_target(spark, f"{root}/table"))
    lost = stored.filter(F.col("batch") != ingest.BASE).agg(F.min("transaction_id")).first()[0]
    for name, gone in (("new", lost), ("old", before.agg(F.min("transaction_id")).first()[0])):
        stored.filter(F.col("transaction_id") != gone).write.partitionBy("id_bucket", "batch").parquet(f"{root}/{name}")
        with pytest.raises(ingest.IngestMismatch):
            ingest.check_ingest(outcomes, before.count(), f"{root}/{name}", f"{root}/quarantine")
