"""Loads of delivered files into the incremental sales table, stopped, split and repeated."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.plans.daily import DailyProfit
from tillroll.schemas import RAW_STORE_SALES
from tillroll.sources import sales_table
from tillroll.sources.tables import read_table
from tillroll.streaming.sales_ingest import SalesFileBatch
from tillroll.workspace import new_run_folder


def lines(spark, file, hour, count, price="$5.00"):
    """Made-up lines of one arrival of a file."""
    cells = ("S1", "Oakmere", "Toys", "P1", "$9.00", "$1.00", "$0.00", price, "2024-03-01")
    rows = [(file, dt.datetime(2024, 3, 2, hour), i, *cells) for i in range(1, count + 1)]
    return spark.createDataFrame(rows, RAW_STORE_SALES)


@pytest.fixture
def folders(spark):
    root = new_run_folder(spark, "sales-loads")
    sales_table.create_loaded_sales_table(spark, f"{root}/t")
    return f"{root}/t", f"{root}/q"


def prices(spark, table):
    rows = sales_table.read_loaded_sales(spark, table).groupBy("load_id", "sp").count().collect()
    return {(r.load_id, float(r.sp)): r["count"] for r in rows}


@pytest.mark.parametrize("written", ["lines", "quarantine"])
def test_a_load_that_stopped_leaves_nothing_behind(spark, folders, monkeypatch, written):
    table, quarantine = folders
    raw = lines(spark, "f", 1, 6)
    first, second = raw.filter("line_no <= 3"), raw.filter("line_no > 3")
    stopped = SalesFileBatch(table, quarantine, "one")
    stopped(first, 0)
    write = sales_table.write_batch

    def stop_after(df, root, tag):
        write(df, root, tag)
        if root == (f"{table}/lines" if written == "lines" else quarantine):
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(sales_table, "write_batch", stop_after)
        stopped(second, 1)
    again = SalesFileBatch(table, quarantine, "two")
    again(raw, 0)
    sales_table.publish_arrivals(spark, table)
    assert prices(spark, table) == {("f", 5.0): 6}


def test_a_new_copy_shows_only_when_it_is_whole(spark, folders):
    table, quarantine = folders
    SalesFileBatch(table, quarantine, "one")(lines(spark, "f", 1, 4), 0)
    sales_table.publish_arrivals(spark, table)
    copy = lines(spark, "f", 2, 3, "$7.00")
    later = SalesFileBatch(table, quarantine, "two")
    later(copy.filter("line_no = 1"), 0)
    assert prices(spark, table) == {("f", 5.0): 4}
    later(copy.filter("line_no > 1"), 1)
    assert prices(spark, table) == {("f", 5.0): 4}
    for _ in range(2):
        sales_table.publish_arrivals(spark, table)
        assert prices(spark, table) == {("f", 7.0): 3}


def test_loading_one_file_leaves_the_others(spark, tmp_path):
    job = DailyProfit(new_run_folder(spark, "two-files"))
    sales_table.create_loaded_sales_table(spark, job.table)
    names = ["f 1=a.csv", "f 1=a.csv.2", "g%20.csv"]
    raw = [lines(spark, name, 1, n) for n, name in enumerate(names, 1)]
    every = raw[0].union(raw[1]).union(raw[2])
    for name in [*names, names[0]]:
        job.load(every, every.filter(F.col("file_name") == name).select("file_name", "arrived_at").distinct(), name)
    assert prices(spark, job.table) == {(name, 5.0): n for n, name in enumerate(names, 1)}


def test_reports_add_up_stored_sums(spark):
    """A run reads its own new lines only; a replaced copy drops out of the sums."""
    job = DailyProfit(new_run_folder(spark, "stored-sums"))
    day = dt.date(2024, 3, 2)
    old, new, other = lines(spark, "f", 1, 4), lines(spark, "f", 2, 3, "$7.00"), lines(spark, "g", 3, 2)
    start = spark.createDataFrame([("S1", "Oakmere", "Toys", 1, 9, 1, 0, 11, dt.date(2024, 3, 1))], "store_id string, store_location string, product_category string, product_id int, mrp int, cp int, discount int, sp int, date date")
    start = start.select(*[F.col(c).cast("decimal(18,2)") if c in ("mrp", "cp", "discount", "sp") else F.col(c) for c in start.columns])

    def run(raw, date):
        log = raw.select("file_name", "arrived_at", F.lit(date).alias("run_date")).distinct()
        rows = job.run(raw, lambda: log, start, date).filter("report = 'store'").collect()
        return [(float(r.total_sp), float(r.total_cp)) for r in rows]

    assert run(old, day) == [(31, 5)]
    lines_read = f"{job.table}/lines"
    assert run(new, day + dt.timedelta(days=1)) == [(32, 4)]
    assert run(other, day + dt.timedelta(days=2)) == [(42, 6)]
    assert run(other, day + dt.timedelta(days=2)) == [(42, 6)]
    table = sales_table.read_loaded_sales(spark, job.table)
    assert float(table.agg(F.sum("sp")).first()[0]) == 42 and lines_read not in str(sales_table.read_sums(spark, job.table).inputFiles())


def test_a_load_keeps_raw_texts_of_invalid_lines_only(spark, odd_dir, monkeypatch):
    root = new_run_folder(spark, "raw-texts")
    held, valid = [], sales_table.valid_sales

    def seen(typed, keep):
        held.append(typed.groupBy(F.col("reason").isNull().alias("valid")).agg(F.count("raw_store_id").alias("texts")).collect())
        return valid(typed, keep)

    monkeypatch.setattr(sales_table, "valid_sales", seen)
    sales_table.load_sales(read_table(spark, odd_dir, "raw_store_sales"), f"{root}/t", f"{root}/q", "run", "run-1")
    texts = {r.valid: r.texts for r in held[0]}
    assert texts[True] == 0 < texts[False]


def test_a_run_without_others_reads_no_line_to_find_theirs(spark):
    root = new_run_folder(spark, "no-other-run")
    unread = F.raise_error(F.lit("a line was read")).cast("string")
    lines = spark.range(1).select(unread.alias("file_name"), F.current_timestamp().alias("arrived_at"), F.col("id").alias("line_no"))
    assert sales_table._lines_of_other_runs(lines, f"{root}/t", f"{root}/q", "run") is None
    own = spark.createDataFrame([("a.csv", dt.datetime(2024, 3, 2), "run-1")], sales_table.ARRIVALS)
    sales_table.write_batch(own, f"{root}/t/pending", "run-1")
    assert sales_table._lines_of_other_runs(lines, f"{root}/t", f"{root}/q", "run") is None
