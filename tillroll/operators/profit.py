"""Daily revenue, cost and profit per location and per store.

Sums are exact decimals, so results do not depend on partitioning.  Profit is
the difference of the two sums, taken after aggregation: a group whose costs
are all null has a null profit, not its revenue.  Keys compare exactly
(case-sensitive, no trimming) and a null key is a group of its own.

When both reports are needed, ``profit_reports`` computes them with one
grouping-sets aggregate, so the large table is scanned and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.rates import round_money
from tillroll.schemas import SALES_COLUMNS

TOTAL = "decimal(28,2)"
PROFIT = "decimal(29,2)"

# Report name -> (grouping column, output column names for sp, cp, profit).
REPORTS = {
    "location": ("store_location", ("lc_sp", "lc_cp", "lc_profit")),
    "store": ("store_id", ("st_sp", "st_cp", "st_profit")),
}


def with_profit(totals: DataFrame, revenue: str, cost: str, out: str) -> DataFrame:
    """Add ``out`` = revenue - cost, computed after aggregation."""
    return totals.withColumn(out, (F.col(revenue) - F.col(cost)).cast(PROFIT))


def _daily(sales: DataFrame, key: str, names: tuple[str, str, str]) -> DataFrame:
    sp, cp, profit = names
    totals = sales.groupBy("date", key).agg(
        F.sum("sp").cast(TOTAL).alias(sp), F.sum("cp").cast(TOTAL).alias(cp)
    )
    return with_profit(totals, sp, cp, profit)


def sort_report(report: DataFrame, keys: list[str]) -> DataFrame:
    """Order a report by its keys, ascending, nulls first."""
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def location_profit(sales: DataFrame) -> DataFrame:
    """Revenue, cost and profit per (date, store_location), in key order."""
    return sort_report(_daily(sales, "store_location", REPORTS["location"][1]), ["date", "store_location"])


def folded_location_profit(sales: DataFrame) -> DataFrame:
    """``location_profit`` with locations that differ only in case as one,
    shown in lower case."""
    return location_profit(sales.select("date", F.lower("store_location").alias("store_location"), "sp", "cp"))


def store_profit(sales: DataFrame) -> DataFrame:
    """Revenue, cost and profit per (date, store_id), in key order."""
    return sort_report(_daily(sales, "store_id", REPORTS["store"][1]), ["date", "store_id"])


def profit_reports(sales: DataFrame) -> DataFrame:
    """Both reports in one long table: report, date, group_key, total_sp,
    total_cp, profit.

    One scan and one shuffle of the sales table: a grouping-sets aggregate
    groups by (date, location) and by (date, store) together, each row
    expanded once per grouping before the map-side partial aggregation.  The
    grouping id tells the two apart, so a null location or store id stays a
    group of its own.
    """
    keys = {report: key for report, (key, _) in REPORTS.items()}
    totals = sales.groupingSets(
        [["date", keys["location"]], ["date", keys["store"]]], "date", keys["location"], keys["store"]
    ).agg(
        F.sum("sp").cast(TOTAL).alias("total_sp"),
        F.sum("cp").cast(TOTAL).alias("total_cp"),
        F.grouping_id().alias("grouping"),
    )
    # The grouping id has a bit set for every column left out of the grouping:
    # 1 = store left out (location report), 2 = location left out (store report).
    report = F.when(F.col("grouping") == 1, F.lit("location")).otherwise(F.lit("store"))
    key = F.when(F.col("grouping") == 1, F.col(keys["location"])).otherwise(F.col(keys["store"]))
    return with_profit(totals, "total_sp", "total_cp", "profit").select(
        report.alias("report"), "date", key.alias("group_key"), "total_sp", "total_cp", "profit"
    )


def report_layout(long: DataFrame, report: str) -> DataFrame:
    """One report from the long table, with its own column names, in key order."""
    key, (sp, cp, profit) = REPORTS[report]
    layout = (
        long.filter(F.col("report") == report)
        .select(
            "date",
            F.col("group_key").alias(key),
            F.col("total_sp").alias(sp),
            F.col("total_cp").alias(cp),
            F.col("profit").alias(profit),
        )
    )
    return sort_report(layout, ["date", key])


def _ranked(sales: DataFrame, key: str, out: str) -> DataFrame:
    totals = sales.groupBy("date", key).agg(F.sum("sp").alias("s"), F.sum("cp").alias("c"))
    rounded = round_money(F.col("s") - F.col("c")).cast(PROFIT)
    return totals.select("date", key, rounded.alias(out)).orderBy(
        F.col(out).desc_nulls_last(), F.col("date").asc(), F.col(key).asc()
    )


def ranked_location_profit(sales: DataFrame) -> DataFrame:
    """Profit per (date, location), rounded to cents, highest first across all
    dates; ties by date then location.  No rank column and no limit."""
    return _ranked(sales, "store_location", "lc_profit")


def ranked_store_profit(sales: DataFrame) -> DataFrame:
    """Profit per (date, store), rounded to cents, highest first across all
    dates; ties by date then store id."""
    return _ranked(sales, "store_id", "st_profit")


def preview(report: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps its own first
    ``n`` rows and only those are merged, so nothing large is sorted.
    """
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


def profit_report_preview(sales: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each daily report, in (date, key) order, with
    their 1-based position."""
    keys, totals = ["date", "group_key"], ("total_sp", "total_cp", "profit")
    tops = [
        preview(_daily(sales, key, totals).select(F.lit(report).alias("report"), "date", F.col(key).alias("group_key"), *totals), keys, n)
        for report, (key, _) in REPORTS.items()
    ]
    order = [F.col(k).asc_nulls_first() for k in keys]
    numbered = tops[0].unionByName(tops[1]).withColumn(
        "position", F.row_number().over(Window.partitionBy("report").orderBy(*order))
    )
    return numbered.select(
        "report", F.col("position").cast("int").alias("position"), "date", "group_key", "total_sp", "total_cp", "profit"
    )


def double_loaded_sales(sales: DataFrame) -> DataFrame:
    """Lines of each sales date that repeat others exactly, and their profit.

    The table has no key, so a load that ran twice shows only as equal rows.  In
    a group of rows that agree in all nine columns, all but one are repeats;
    they may also be separate sales, so this only reports.  Equal rows are
    counted within the tasks first, so a block loaded many times stays small.
    """
    alike = sales.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("lines"))
    repeats = F.col("lines") - 1

    def profit_of(times: Column) -> Column:
        n = times.cast("decimal(15,0)")
        return (F.sum(F.col("sp") * n) - F.sum(F.col("cp") * n)).cast(PROFIT)

    return sort_report(
        alike.groupBy("date").agg(
            F.sum("lines").alias("sales_lines"), F.sum(repeats).alias("repeated_lines"),
            profit_of(F.col("lines")).alias("profit"), profit_of(repeats).alias("repeated_profit"),
        ),
        ["date"],
    )


def category_profit(sales: DataFrame) -> DataFrame:
    """Revenue, cost and profit per (date, product_category), in key order.

    The same exact sums as the location and store reports, by the product
    category that the sales table stores.
    """
    totals = sales.groupBy("date", "product_category").agg(
        F.sum("sp").cast(TOTAL).alias("cat_sp"), F.sum("cp").cast(TOTAL).alias("cat_cp")
    )
    return sort_report(with_profit(totals, "cat_sp", "cat_cp", "cat_profit"), ["date", "product_category"])
