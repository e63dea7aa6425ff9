"""Merges of the purchase table's batches: readers, stops, replaced rows and the number of files."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_over
from tests.test_plans import physical_plan
from tillroll.plans.streaming import TRANSACTION_STREAM_INGEST_SQL
from tillroll.schemas import TOPIC_RECORD
from tillroll.sources.tables import read_table
from tillroll.streaming import transaction_ingest as ingest
from tillroll.workspace import new_run_folder


def rows(df):
    return sorted(map(repr, df.collect()))


def files(spark, target):
    return len(spark.read.parquet(target).inputFiles())


def test_merges_change_no_row_and_bound_the_files(spark, odd_dir, monkeypatch):
    root = new_run_folder(spark, "merges")
    table = f"{root}/t"
    records = read_table(spark, odd_dir, "purchase_messages")
    ingest.create_transaction_table(spark, table, read_table(spark, odd_dir, "purchase_transactions"))
    started = files(spark, table)
    handler, merger = ingest.IngestBatch(table, f"{root}/q", "run"), ingest.BatchMerger(table, "run")
    # The newest records come first, so later batches replace rows of merged ones.
    part = F.pmod(F.hash("kafka_offset"), F.lit(3)) + F.when(F.col("kafka_timestamp") < "2024-11-15", 3).otherwise(0)
    for epoch in range(6):
        handler(records.filter(part == epoch), epoch)
        if epoch % 2:
            before = ingest.read_transaction_table(spark, table)
            want = rows(before)
            if epoch == 3:
                def stop(df, folder, tag):
                    raise KeyboardInterrupt

                with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
                    patch.setattr(ingest, "write_batch", stop)
                    merger.merge(spark)
                assert rows(ingest.read_transaction_table(spark, table)) == want
            merger.merge(spark)
            # A reader that began before the merge still finds its files.
            assert rows(before) == want == rows(ingest.read_transaction_table(spark, table))
    assert_same_rows(ingest.read_transaction_table(spark, table), duckdb_over(odd_dir), TRANSACTION_STREAM_INGEST_SQL)
    # What the table started with, the last merge, and what that merge made unneeded.
    buckets = ingest.read_target(spark, table).select("id_bucket").distinct().count()
    assert files(spark, table) <= started + 4 * buckets
    handler(records, 6)
    assert_same_rows(ingest.read_transaction_table(spark, table), duckdb_over(odd_dir), TRANSACTION_STREAM_INGEST_SQL)


def purchases(spark, *sent):
    """Made-up purchase messages: (transaction id, amount, hour or None, topic partition or None)."""
    message = '{{"transaction_id": {}, "customer_id": 1, "transaction_date": "2024-03-01", "amount": {}}}'
    rows = [
        ("purchases", partition, 7, hour and dt.datetime(2024, 3, 1, hour), None, message.format(i, amount).encode())
        for i, amount, hour, partition in sent
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_lookups_and_merged_tables_read_stored_rows_once(spark):
    root = new_run_folder(spark, "merges-once")
    table = f"{root}/t"
    first = spark.createDataFrame([(1, 1, None, None)], "transaction_id long, customer_id long, transaction_date date, amount decimal(10,2)")
    ingest.create_transaction_table(spark, table, first)
    handler, merger = ingest.IngestBatch(table, f"{root}/q", "run"), ingest.BatchMerger(table, "run")
    # Id 2 is replaced twice; the rows between arrive later than its current one.  Id 3 has no time once, id 4 no partition.
    handler(purchases(spark, (1, 10, 1, 0), (2, 20, 9, 0), (3, 30, 5, 0), (4, 40, 5, 1)), 0)
    handler(purchases(spark, (2, 21, 5, 0), (2, 22, 8, 0), (3, 31, None, 0), (4, 41, 5, None)), 1)
    handler(purchases(spark, (2, 23, 7, 0), (3, 32, 1, 0), (4, 42, 5, 0)), 2)
    handler(purchases(spark, (2, 24, 3, 0), (2, 24, 3, 0)), 3)
    want = {1: None, 2: 24, 3: 31, 4: 41}
    assert dict(ingest.read_transaction_table(spark, table).select("transaction_id", "amount").collect()) == want
    assert physical_plan(handler.stored_rows(spark, "run-0000000004", [0], 1, 4)).count("FileScan parquet") == 1
    merger.merge(spark)
    merged = ingest.read_transaction_table(spark, table)
    assert dict(merged.select("transaction_id", "amount").collect()) == want
    # The search for replaced rows leaves out the files of merges.
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        scans = re.findall("FileScan parquet.*", physical_plan(ingest.read_transaction_table(spark, table)))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    search = [x for x in scans if "replaces:string" in x]
    assert len(search) == 1 and re.search(r"(?<!OR )NOT StartsWith\(batch#\d+, merged\)", search[0])
