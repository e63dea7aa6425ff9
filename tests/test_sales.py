"""Sales cleaning, loading, files and profit reports against SQL and by hand."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_over
from tillroll.operators import cleaning as C
from tillroll.operators import profit as P
from tillroll.plans import sales as S

CASES = [
    (S.clean_store_locations, S.CLEAN_STORE_LOCATIONS_SQL, False),
    (S.extract_product_ids, S.EXTRACT_PRODUCT_IDS_SQL, False),
    (S.parse_money_amounts, S.PARSE_MONEY_AMOUNTS_SQL, False),
    (S.clean_store_sales, S.CLEAN_STORE_SALES_SQL, False),
    (S.quarantine_bad_sales, S.QUARANTINE_BAD_SALES_SQL, False),
    (S.sales_delivery_audit, S.SALES_DELIVERY_AUDIT_SQL, False),
    (S.redelivered_sales_files, S.REDELIVERED_SALES_FILES_SQL, False),
    (S.late_sales_lines, S.LATE_SALES_LINES_SQL, False),
    (S.redelivery_profit_changes, S.REDELIVERY_PROFIT_CHANGES_SQL, False),
    (S.double_loaded_sales, S.DOUBLE_LOADED_SALES_SQL, True),
    (S.store_location_variants, S.STORE_LOCATION_VARIANTS_SQL, False),
    (S.write_clean_sales_csv, S.WRITE_CLEAN_SALES_CSV_SQL, False),
    (S.bulk_load_sales, S.BULK_LOAD_SALES_SQL, False),
    (S.raw_sales_csv_roundtrip, S.RAW_SALES_CSV_ROUNDTRIP_SQL, False),
    (S.location_daily_profit, S.LOCATION_DAILY_PROFIT_SQL, True),
    (S.location_report_by_folded_name, S.LOCATION_REPORT_BY_FOLDED_NAME_SQL, True),
    (S.store_daily_profit, S.STORE_DAILY_PROFIT_SQL, True),
    (S.category_daily_profit, S.CATEGORY_DAILY_PROFIT_SQL, True),
    (S.ranked_location_profit, S.RANKED_LOCATION_PROFIT_SQL, True),
    (S.ranked_store_profit, S.RANKED_STORE_PROFIT_SQL, True),
    (S.profit_report_preview, S.PROFIT_REPORT_PREVIEW_SQL, False),
    (S.write_profit_reports_csv, S.WRITE_PROFIT_REPORTS_CSV_SQL, False),
    (S.ranked_profit_export, S.RANKED_PROFIT_EXPORT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duckdb_over(tables), sql, ordered=ordered)


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x string")


def test_location_cleaning_by_hand(spark):
    from tillroll.functions import clean_location

    # Made-up dirty location texts for the test.
    values = ["New York(", " Miami# ", "\tDenver*\n", "St. Louis", "Winston-Salem", "A & B", "São Paulo!", "a_b", "@#$", None]
    got = [r[0] for r in _one_column(spark, values).select(clean_location("x")).collect()]
    assert got == ["New York", "Miami", "Denver", "St Louis", "WinstonSalem", "A  B", "São Paulo", "a_b", "", None]
    again = [r[0] for r in spark.createDataFrame([(g,) for g in got], "x string").select(clean_location("x")).collect()]
    assert again == got


def test_product_ids_by_hand(spark):
    from tillroll.functions import first_digit_run, product_number

    # Made-up product id texts for the test.
    values = ["P123x456", "-42", "1.5", "007a", "abc", "99999999999x", "١٢٣", None]
    rows = _one_column(spark, values).select(first_digit_run("x").alias("t")).select("t", product_number("t")).collect()
    assert [tuple(r) for r in rows] == [
        ("123", 123),
        ("42", 42),
        ("1", 1),
        ("007", 7),
        ("abc", None),
        ("99999999999", None),
        ("١٢٣", None),
        (None, None),
    ]


def test_money_by_hand(spark):
    from tillroll.functions import money

    # Made-up dollar amount texts for the test.
    values = ["$31", "-$5.10", "5$", "$$5", "$ 7.5 ", "$1e3", "$1.005", "$1,200.00", "$", "$nan", "$inf", None, "12.34"]
    got = [r[0] for r in _one_column(spark, values).select(money("x")).collect()]
    D = decimal.Decimal
    assert got == [D("31.00"), D("-5.10"), D("5.00"), D("5.00"), D("7.50"), D("1000.00"), D("1.01"), None, None, None, None, None, D("12.34")]


def _raw(spark, rows):
    from tillroll.schemas import RAW_STORE_SALES

    t = dt.datetime(2024, 1, 2, 3, 4, 5)
    return spark.createDataFrame([("f.csv", t, i + 1, *r) for i, r in enumerate(rows)], RAW_STORE_SALES)


def test_validation_reasons_and_fail_mode(spark):
    # Made-up sales lines for the test; all but two are broken on purpose.
    good = ("KB1", "Oakmere(", "Toys", "P12", "$1.00", "$0.50", "$0", "$1.00", "2024-01-01")
    rows = [
        good,
        ("K" * 51,) + good[1:],
        good[:1] + (None,) + good[2:],
        good[:2] + ("c" * 51,) + good[3:],
        good[:3] + ("N/A",) + good[4:],
        good[:5] + ("$",) + good[6:],
        good[:8] + ("2024-02-30",),
        good[:8] + ("01/02/2024",),
        good,
    ]
    raw = _raw(spark, rows)
    reasons = [r.reason for r in C.quarantine_sales(raw).orderBy("line_no").collect()]
    assert reasons == ["store_id", "store_location", "product_category", "product_id", "cp", "date", "date"]
    assert C.clean_sales(raw, on_error="drop").count() == 2
    assert C.clean_sales(raw, on_error="drop").count() + C.quarantine_sales(raw).count() == raw.count()
    with pytest.raises(Exception, match="invalid sales line"):
        C.clean_sales(raw).select("date").collect()
    assert C.clean_sales(_raw(spark, [good, good])).count() == 2


def test_reports_reconcile_and_null_sums(spark, sf_medium):
    sales = S.loaded_sales(spark, sf_medium)
    loc = P.location_profit(sales).groupBy("date").agg(F.sum("lc_profit").alias("a"))
    st = P.store_profit(sales).groupBy("date").agg(F.sum("st_profit").alias("b"))
    assert loc.join(st, "date").filter(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    from tillroll.schemas import SALES

    D = decimal.Decimal
    rows = [("S1", "X", "c", 1, D(1), None, D(0), D(5), dt.date(2024, 1, 1)), ("S1", "X", "c", 1, D(1), None, D(0), D(-2), dt.date(2024, 1, 1))]
    r = P.store_profit(spark.createDataFrame(rows, SALES)).collect()[0]
    assert (r.st_sp, r.st_cp, r.st_profit) == (D("3.00"), None, None)


def test_ranked_export_refuses_overwrite(spark, sf_small):
    from tillroll.workspace import new_run_folder

    folder = new_run_folder(spark, "export-test")
    sales = S.loaded_sales(spark, sf_small)
    S.export_ranked_profit(sales, folder)
    before = S.read_ranked_exports(spark, folder).count()
    with pytest.raises(Exception):
        S.export_ranked_profit(sales, folder)
    assert S.read_ranked_exports(spark, folder).count() == before


def test_csv_rejects_reordered_header(spark):
    from tillroll.sources import csv_files
    from tillroll.workspace import new_run_folder

    folder = new_run_folder(spark, "header-test")
    df = spark.createDataFrame([("a", "b")], "STORE_LOCATION string, STORE_ID string")
    df.coalesce(1).write.options(**csv_files.WRITE_OPTIONS).option("header", "true").csv(folder)
    with pytest.raises(Exception):
        csv_files.read_raw_sales(spark, folder).collect()


def test_quarantine_mode_writes_and_keeps_valid(spark, sf_small):
    from tillroll.workspace import new_run_folder

    raw = S.raw_sales(spark, sf_small)
    folder = new_run_folder(spark, "quarantine-mode")
    valid = C.clean_sales(raw, on_error="quarantine", quarantine_path=folder)
    assert valid.count() + spark.read.parquet(folder).count() == raw.count()
    assert valid.count() == C.clean_sales(raw, on_error="drop").count()


def test_locations_that_differ_in_case_are_one(spark):
    from tillroll.operators.profit import folded_location_profit

    # Made-up sales for the test.
    rows = [("Oakmere", 5, 1), ("OAKMERE", 7, None), ("SÃO LENIRA", 1, 1), ("São Lenira", 2, 1), (None, 3, 1), ("", 4, None)]
    sales = spark.createDataFrame(rows, "store_location string, sp int, cp int").selectExpr(
        "date'2024-05-01' as date", "store_location", "cast(sp as decimal(18,2)) sp", "cast(cp as decimal(18,2)) cp"
    )
    got = [(r.store_location, r.lc_sp, r.lc_profit) for r in folded_location_profit(sales).collect()]
    assert got == [(None, 3, 2), ("", 4, None), ("oakmere", 12, 11), ("são lenira", 3, 1)]


def test_arrivals_without_a_valid_line_are_audited(spark, sf_small):
    from tillroll.operators.deliveries import late_sales_lines

    raw = S.raw_sales(spark, sf_small).limit(3).withColumn("date", F.lit("no date"))
    got = late_sales_lines(raw, S.deliveries(spark, sf_small)).collect()
    assert got and all((r.valid_lines, r.late_lines, r.oldest_date, r.max_lag_days) == (0, 0, None, None) for r in got)
