"""Input at the edge of what the cleaning and decoding functions accept."""

from __future__ import annotations

import datetime as dt
import decimal
import time

from pyspark.sql import functions as F

from tillroll.functions.text import json_decimal, money
from tillroll.operators.messages import quarantine_messages
from tillroll.sources.csv_files import read_raw_sales_files, write_raw_sales_files
from tillroll.streaming.batches import run_token

GOOD = '{"transaction_id": 1, "customer_id": 2, "transaction_date": "2024-01-02", "amount": 3}'

REPEATED = GOOD[:-1] + ', "note": 1, "note": 2}'


def test_only_one_json_object_is_a_message(spark):
    # Values made up for this test.
    values = {
        GOOD: None, f" {GOOD}\n": None, GOOD[:-1] + ', "amount": 3}': None,
        GOOD + "}": "not_json", GOOD + ",{}": "not_json", GOOD + GOOD: "not_json", GOOD.replace('"', "'"): "not_json",
        GOOD.replace("2024-01-02", "2024\t01"): "not_json", REPEATED: None, REPEATED.replace('"', "'"): "not_json",
        REPEATED.replace('"transaction_id": 1', '"transaction_id": null, "note": "a\tb"'): "not_json",
        GOOD.replace("1,", '"1\\n",'): "bad_value", GOOD.replace("3}", '"3\\n"}'): "bad_value", f"[{GOOD}]": "not_json", "": "not_json",
    }
    now = dt.datetime(2024, 10, 1)
    rows = [(0, i, now, v.encode()) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_timestamp timestamp, value binary")
    found = {r["kafka_offset"]: r["reason"] for r in quarantine_messages(records).collect()}
    assert [found.get(i) for i in range(len(values))] == list(values.values())


def test_amounts_with_extreme_exponents_are_read_at_once(spark):
    texts = ["$1e-100000000", "1e100000000", "0e999999999999", "-1e-99999999999", "12.345", "1e3", "123456e-4", "0." + "0" * 50 + "1e52"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    began = time.time()
    got = [r["m"] for r in df.select("i", money("t").alias("m")).orderBy("i").collect()]
    assert time.time() - began < 20
    d = decimal.Decimal
    assert got == [d("0.00"), None, d("0.00"), d("0.00"), d("12.35"), d("1000.00"), d("12.35"), d("10.00")]
    assert df.select(json_decimal(F.lit("1e-100000000"))).first()[0] == 0


def test_numeric_file_names_stay_text(spark, tmp_path):
    row = ("007", dt.datetime(2024, 1, 1), 1, *"abcdefghi")
    names = "store_id store_location product_category product_id mrp cp discount sp date".split()
    schema = "file_name string, arrived_at timestamp, line_no long, " + ", ".join(f"{n} string" for n in names)
    write_raw_sales_files(spark.createDataFrame([row], schema), str(tmp_path / "files"))
    assert read_raw_sales_files(spark, str(tmp_path / "files")).first()["file_name"] == "007"


def test_an_emptied_checkpoint_gets_a_new_batch_name(spark, tmp_path):
    first = run_token(str(tmp_path / "checkpoint"))
    assert run_token(str(tmp_path / "checkpoint")) == first
    (tmp_path / "checkpoint").rename(tmp_path / "old")
    assert run_token(str(tmp_path / "checkpoint")) != first
