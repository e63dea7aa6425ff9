"""Streaming jobs: final tables against SQL, batch splits, restarts and retries."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_over
from tillroll.plans import streaming as P
from tillroll.schemas import RAW_STORE_SALES, TRANSACTIONS
from tillroll.sources import topic
from tillroll.sources.tables import read_table
from tillroll.streaming import customer_metrics, sales_ingest
from tillroll.streaming import transaction_ingest as ingest
from tillroll.workspace import new_run_folder

CASES = [
    (P.transaction_stream_ingest, P.TRANSACTION_STREAM_INGEST_SQL, False),
    (P.transaction_ingest_restart, P.TRANSACTION_INGEST_RESTART_SQL, False),
    (P.transaction_topic_replay, P.TRANSACTION_TOPIC_REPLAY_SQL, False),
    (P.merge_purchase_batches, P.MERGE_PURCHASE_BATCHES_SQL, False),
    (P.topic_ingest_reconciliation, P.TOPIC_INGEST_RECONCILIATION_SQL, False),
    (P.live_retention_refresh, P.LIVE_RETENTION_REFRESH_SQL, False),
    (P.streaming_monthly_active_customers, P.STREAMING_MONTHLY_ACTIVE_CUSTOMERS_SQL, False),
    (P.streaming_repurchase_rate, P.STREAMING_REPURCHASE_RATE_SQL, True),
    (P.streaming_location_daily_profit, P.STREAMING_LOCATION_DAILY_PROFIT_SQL, False),
    (P.streaming_store_daily_profit, P.STREAMING_STORE_DAILY_PROFIT_SQL, False),
    (P.ingest_arrived_sales_files, P.INGEST_ARRIVED_SALES_FILES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duckdb_over(tables), sql, ordered=ordered)


def _split_files(df, folder, parts):
    """Store ``df`` as ``parts`` files, each appended separately."""
    df = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        df.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_running_metrics_do_not_depend_on_batch_split(spark, odd_dir):
    tx = read_table(spark, odd_dir, "purchase_transactions")
    root = new_run_folder(spark, "split-test")
    _split_files(tx, f"{root}/source", 5)
    for n, name in [(1, "one"), (3, "three")]:
        stream = spark.readStream.schema(TRANSACTIONS).option("maxFilesPerTrigger", n).parquet(f"{root}/source")
        customer_metrics.start_month_counts(stream, f"{root}/{name}", f"{root}/{name}-ck").awaitTermination()
    one = customer_metrics.running_repurchase_rate(spark, f"{root}/one")
    three = customer_metrics.running_repurchase_rate(spark, f"{root}/three")
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, three.collect()), key=str)
    assert one.count() > 1


def _in_two_runs(table, schema, root, start):
    """Run ``start`` on the first half of a table's rows, and again from the
    same checkpoint once the rest has arrived."""
    half = F.pmod(F.xxhash64(*table.columns), F.lit(2))
    for part in (0, 1):
        table.filter(half == part).write.mode("append").parquet(f"{root}/source")
        stream = table.sparkSession.readStream.schema(schema).parquet(f"{root}/source")
        start(stream, f"{root}/out", f"{root}/ck").awaitTermination()


def test_running_profit_survives_a_restart(spark, sf_small):
    root = new_run_folder(spark, "profit-restart")
    _in_two_runs(read_table(spark, sf_small, "raw_store_sales"), RAW_STORE_SALES, root, sales_ingest.start_running_profit)
    for report, sql in (
        ("store", P.STREAMING_STORE_DAILY_PROFIT_SQL), ("location", P.STREAMING_LOCATION_DAILY_PROFIT_SQL),
    ):
        assert_same_rows(sales_ingest.running_profit_report(spark, f"{root}/out", report), duckdb_over(sf_small), sql)


def test_running_customer_metrics_survive_a_restart(spark, odd_dir):
    root = new_run_folder(spark, "customers-restart")
    tx = read_table(spark, odd_dir, "purchase_transactions")
    _in_two_runs(tx, TRANSACTIONS, root, customer_metrics.start_month_counts)
    con = duckdb_over(odd_dir)
    assert_same_rows(customer_metrics.active_customers(spark, f"{root}/out"), con, P.STREAMING_MONTHLY_ACTIVE_CUSTOMERS_SQL)
    assert_same_rows(customer_metrics.running_repurchase_rate(spark, f"{root}/out"), con, P.STREAMING_REPURCHASE_RATE_SQL)


def test_first_arrival_wins_in_any_batch_order(spark, sf_small):
    records = read_table(spark, sf_small, "purchase_messages")
    root = new_run_folder(spark, "batch-order")
    ingest.create_transaction_table(spark, f"{root}/t", read_table(spark, sf_small, "purchase_transactions"))
    handler = ingest.IngestBatch(f"{root}/t", f"{root}/q", "tok")
    third = F.ntile(3).over(Window.orderBy(F.desc("kafka_timestamp"), "kafka_partition", "kafka_offset"))
    parts = records.withColumn("part", third).persist()
    for part in (1, 2, 3, 3):
        handler(parts.filter(F.col("part") == part).drop("part"), min(part, 3))
    parts.unpersist()
    assert_same_rows(ingest.read_transaction_table(spark, f"{root}/t"), duckdb_over(sf_small), P.TRANSACTION_STREAM_INGEST_SQL)


def test_a_batch_in_one_file_is_decoded_by_many_tasks(spark, sf_small, monkeypatch):
    root = new_run_folder(spark, "one-file")
    topic.append_records(read_table(spark, sf_small, "purchase_messages").coalesce(1), f"{root}/topic")
    tasks, parse = [], ingest.parse_messages

    def counted(records, keep):
        tasks.append(records.rdd.getNumPartitions())
        return parse(records, keep)

    monkeypatch.setattr(ingest, "parse_messages", counted)
    stream = topic.subscribe_folder(spark, f"{root}/topic")
    # So few records would otherwise be put together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ingest.start_transaction_ingest(stream, f"{root}/t", f"{root}/q", f"{root}/ck").awaitTermination()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert min(tasks) > 1


def test_retried_batch_stores_nothing_twice(spark, sf_small):
    stored = read_table(spark, sf_small, "purchase_transactions")
    records = read_table(spark, sf_small, "purchase_messages")
    root = new_run_folder(spark, "retry-test")
    ingest.create_transaction_table(spark, f"{root}/t", stored)
    handler = ingest.IngestBatch(f"{root}/t", f"{root}/q", "tok")
    handler(records, 0)
    handler(records, 0)
    handler(records, 1)
    table = ingest.read_transaction_table(spark, f"{root}/t")
    assert table.count() == table.select("transaction_id").distinct().count()
    assert_same_rows(table, duckdb_over(sf_small), P.TRANSACTION_STREAM_INGEST_SQL)
    quarantined = ingest.read_quarantine(spark, f"{root}/q")
    assert quarantined.count() == quarantined.select("kafka_partition", "kafka_offset").distinct().count()


def test_restart_quarantines_each_record_once(spark, odd_dir):
    records = read_table(spark, odd_dir, "purchase_messages")
    root = new_run_folder(spark, "restart-quarantine")
    before = F.col("kafka_timestamp") < F.lit(P.RESTART_CUTOFF)
    ingest.create_transaction_table(spark, f"{root}/t", read_table(spark, odd_dir, "purchase_transactions"))
    for part in (records.filter(before), records.filter(~before)):
        topic.append_records(part, f"{root}/topic")
        ingest.start_transaction_ingest(
            topic.subscribe_folder(spark, f"{root}/topic"), f"{root}/t", f"{root}/q", f"{root}/ck"
        ).awaitTermination()
    from tillroll.operators.messages import quarantine_messages

    expected = quarantine_messages(records).count()
    got = ingest.read_quarantine(spark, f"{root}/q")
    assert got.count() == expected == got.select("kafka_partition", "kafka_offset").distinct().count()


def _land(raw, landing, prefix="arrival"):
    """Drop every arrival of ``raw`` into its own sub-folder as a headed CSV
    file named like the delivered file, with the arrival as its file time."""
    import csv
    import os

    from tillroll.schemas import RAW_SALES_HEADER, SALES_COLUMNS

    arrivals = {}
    for r in raw.orderBy("arrived_at", "line_no").collect():
        arrivals.setdefault((r.file_name, r.arrived_at), []).append([r[c] for c in SALES_COLUMNS])
    for i, ((name, at), lines) in enumerate(sorted(arrivals.items(), key=lambda kv: kv[0][1])):
        folder = os.path.join(landing, f"{prefix}-{i:05d}")
        os.makedirs(folder)
        path = os.path.join(folder, name)
        with open(path, "w", newline="", encoding="utf-8") as f:
            f.write(",".join(RAW_SALES_HEADER) + "\n")
            writer = csv.writer(f, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
            writer.writerows(lines)
        os.utime(path, (at.timestamp(), at.timestamp()))


def test_landing_folder_ingest_equals_table_stream(spark, sf_small):
    import os

    raw = read_table(spark, sf_small, "raw_store_sales")
    root = new_run_folder(spark, "landing-test")
    landing = root.replace("file:", "") + "/landing"
    _land(raw, landing)
    got = sales_ingest.ingest_arrived_files(
        spark, landing, f"{root}/t", f"{root}/q", f"{root}/ck",
        initial=read_table(spark, sf_small, "loaded_store_sales"),
    )
    assert_same_rows(got, duckdb_over(sf_small), P.INGEST_ARRIVED_SALES_FILES_SQL)
    # A rerun finds nothing new and leaves the table as it is.
    again = sales_ingest.ingest_arrived_files(spark, landing, f"{root}/t", f"{root}/q", f"{root}/ck")
    assert again.count() == got.count()
    assert os.path.isdir(landing)


def test_fail_mode_stops_on_a_repeated_id(spark, sf_small):
    records = read_table(spark, sf_small, "purchase_messages")
    root = new_run_folder(spark, "fail-mode")
    ingest.create_transaction_table(spark, f"{root}/t", read_table(spark, sf_small, "purchase_transactions"))
    handler = ingest.IngestBatch(f"{root}/t", f"{root}/q", "tok", on_duplicate="fail")
    with pytest.raises(ValueError, match="duplicate transaction id"):
        handler(records, 0)


@pytest.mark.parametrize("parts", [1, 3])
def test_every_invalid_line_is_quarantined_once(spark, sf_small, parts):
    """Also those of replaced arrivals, and when another run reads all again."""
    from tillroll.operators.cleaning import quarantine_sales
    from tillroll.sources import sales_table

    raw = read_table(spark, sf_small, "raw_store_sales")
    root = new_run_folder(spark, "file-quarantine")
    sales_table.create_loaded_sales_table(spark, f"{root}/t", read_table(spark, sf_small, "loaded_store_sales"))
    for run in ("one", "two"):
        handler = sales_ingest.SalesFileBatch(f"{root}/t", f"{root}/q", run)
        for part in range(parts):
            handler(raw.filter(F.col("line_no") % parts == part), part)
        sales_table.publish_arrivals(spark, f"{root}/t")
    expected = quarantine_sales(raw)
    got = sales_table.read_sales_quarantine(spark, f"{root}/q")
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    assert_same_rows(sales_table.read_loaded_sales(spark, f"{root}/t"), duckdb_over(sf_small), P.INGEST_ARRIVED_SALES_FILES_SQL)


def test_landing_ingest_resumes_after_a_stop(spark, sf_small):
    """Half of the deliveries arrive, the job runs and stops; the rest arrive
    and the job restarts from its checkpoint."""
    raw = read_table(spark, sf_small, "raw_store_sales")
    root = new_run_folder(spark, "landing-restart")
    landing = root.replace("file:", "") + "/landing"
    arrivals = sorted(r.arrived_at for r in raw.select("arrived_at").distinct().collect())
    cut = arrivals[len(arrivals) // 2]
    _land(raw.filter(F.col("arrived_at") <= cut), landing)
    args = (spark, landing, f"{root}/t", f"{root}/q", f"{root}/ck")
    first = sales_ingest.ingest_arrived_files(*args, initial=read_table(spark, sf_small, "loaded_store_sales")).count()
    _land(raw.filter(F.col("arrived_at") > cut), landing, prefix="later")
    got = sales_ingest.ingest_arrived_files(*args)
    assert got.count() >= first
    assert_same_rows(got, duckdb_over(sf_small), P.INGEST_ARRIVED_SALES_FILES_SQL)
