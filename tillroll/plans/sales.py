"""Sales cleaning, loading and profit reports over the stored tables.

Jobs read ``raw_store_sales`` (delivered lines, all text),
``store_deliveries`` (the arrival log) and ``loaded_store_sales`` (the
clean table as earlier loads left it) from a folder of stored tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import cleaning as C
from tillroll.operators import deliveries as D
from tillroll.operators import profit as P
from tillroll.schemas import SALES_COLUMNS
from tillroll.sources import csv_files
from tillroll.sources import sales_table as S
from tillroll.sources.tables import read_table
from tillroll.workspace import new_run_folder


def raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered raw lines, all cells text."""
    return read_table(spark, tables_dir, "raw_store_sales")


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery log of raw sales files."""
    return read_table(spark, tables_dir, "store_deliveries")


def loaded_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean sales table as earlier loads left it."""
    return read_table(spark, tables_dir, "loaded_store_sales")


# -- cleaning ----------------------------------------------------------------


def clean_store_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and cleaned store location of every raw sales line."""
    return C.clean_store_locations(raw_sales(spark, tables_dir))


def extract_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw product id, its first run of digits, and the int product id of every line."""
    return C.extract_product_ids(raw_sales(spark, tables_dir))


def parse_money_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four dollar amounts of every raw line as exact decimals."""
    return C.parse_money_amounts(raw_sales(spark, tables_dir))


def clean_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid cleaned lines of every arrival.  Invalid lines are left out here;
    ``quarantine_bad_sales`` lists them."""
    return C.clean_sales(raw_sales(spark, tables_dir), on_error="drop")


def quarantine_bad_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid raw lines with their first failing field, written to their own
    table and read back."""
    folder = new_run_folder(spark, "sales_quarantine")
    C.quarantine_sales(raw_sales(spark, tables_dir)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def sales_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, valid lines and invalid lines of every arrival of a raw file."""
    return D.sales_delivery_audit(raw_sales(spark, tables_dir), deliveries(spark, tables_dir))


def redelivered_sales_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once and how many lines changed between copies."""
    return D.redelivered_sales_files(raw_sales(spark, tables_dir), deliveries(spark, tables_dir))


def late_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines per arrival dated more than a day before the run date."""
    return D.late_sales_lines(raw_sales(spark, tables_dir), deliveries(spark, tables_dir))


def redelivery_profit_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily store profits that change when the last copy of each file replaces the first."""
    return D.redelivery_profit_changes(raw_sales(spark, tables_dir), loaded_sales(spark, tables_dir))


def double_loaded_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly repeated lines per sales date, and the profit they add."""
    return P.double_loaded_sales(loaded_sales(spark, tables_dir))


def store_location_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores whose valid lines carry more than one cleaned location text."""
    return D.store_location_variants(raw_sales(spark, tables_dir))


# -- files -------------------------------------------------------------------


def write_clean_sales_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean lines as the headed hand-off CSV twice (the second
    write replaces the first) and read it back with the typed schema."""
    folder = new_run_folder(spark, "clean_sales_csv")
    clean = C.clean_sales(raw_sales(spark, tables_dir), on_error="drop").select(*SALES_COLUMNS)
    clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        csv_files.write_clean_sales(clean, folder)
        csv_files.write_clean_sales(clean, folder)
    finally:
        clean.unpersist()
    return csv_files.read_clean_sales(spark, folder)


def raw_sales_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every arrival as a headed CSV file and read all of them back."""
    folder = new_run_folder(spark, "raw_sales_files")
    csv_files.write_raw_sales_files(raw_sales(spark, tables_dir), folder)
    return csv_files.read_raw_sales_files(spark, folder)


# -- loading -----------------------------------------------------------------


def bulk_load_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all clean lines to a table holding the loaded sales, and return
    the table after the load."""
    path = new_run_folder(spark, "sales_table")
    S.create_sales_table(spark, path, loaded_sales(spark, tables_dir))
    S.bulk_load_sales(C.clean_sales(raw_sales(spark, tables_dir), on_error="drop"), path)
    return S.read_sales_table(spark, path)


# -- reports -----------------------------------------------------------------


def location_daily_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost and profit per (sales date, location) over the sales table."""
    return P.location_profit(loaded_sales(spark, tables_dir))


def location_report_by_folded_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost and profit per (sales date, location), upper and lower case alike."""
    return P.folded_location_profit(loaded_sales(spark, tables_dir))


def store_daily_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost and profit per (sales date, store) over the sales table."""
    return P.store_profit(loaded_sales(spark, tables_dir))


def category_daily_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost and profit per (sales date, product category) over the sales table."""
    return P.category_profit(loaded_sales(spark, tables_dir))


def ranked_location_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit per (sales date, location), rounded to cents, highest first."""
    return P.ranked_location_profit(loaded_sales(spark, tables_dir))


def ranked_store_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit per (sales date, store), rounded to cents, highest first."""
    return P.ranked_store_profit(loaded_sales(spark, tables_dir))


def profit_report_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five rows of each daily profit report, in key order."""
    return P.profit_report_preview(loaded_sales(spark, tables_dir))


_REPORT_FILE = {
    "location": T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("store_location", T.StringType()),
            T.StructField("lc_sp", T.DecimalType(28, 2)),
            T.StructField("lc_cp", T.DecimalType(28, 2)),
            T.StructField("lc_profit", T.DecimalType(29, 2)),
        ]
    ),
    "store": T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("store_id", T.StringType()),
            T.StructField("st_sp", T.DecimalType(28, 2)),
            T.StructField("st_cp", T.DecimalType(28, 2)),
            T.StructField("st_profit", T.DecimalType(29, 2)),
        ]
    ),
}


def write_profit_reports(long: DataFrame, folder: str) -> None:
    """Write both daily reports as headed CSV files in key order."""
    for report in P.REPORTS:
        layout = P.report_layout(long, report)
        csv_files.write_report(layout, f"{folder}/{report}", ["date", P.REPORTS[report][0]])


def read_profit_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Both report files read back, one row per data line."""
    parts = []
    for report, schema in _REPORT_FILE.items():
        names = [f.name for f in schema.fields]
        df = csv_files.read_report(spark, f"{folder}/{report}", schema)
        parts.append(
            df.select(
                F.lit(report).alias("report"),
                "line_no",
                "date",
                F.col(names[1]).alias("group_key"),
                F.col(names[2]).alias("total_sp"),
                F.col(names[3]).alias("total_cp"),
                F.col(names[4]).alias("profit"),
            )
        )
    return parts[0].unionByName(parts[1])


def write_profit_reports_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both reports twice (the second replaces the first) and read the
    files back."""
    folder = new_run_folder(spark, "profit_reports")
    long = P.profit_reports(loaded_sales(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_profit_reports(long, folder)
        write_profit_reports(long, folder)
    finally:
        long.unpersist()
    return read_profit_reports(spark, folder)


_EXPORT_FILE = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("group_key", T.StringType()),
        T.StructField("profit", T.DecimalType(29, 2)),
    ]
)


def export_ranked_profit(sales: DataFrame, folder: str) -> None:
    """Write both ranked exports as header-less CSV files; fails on an
    existing export."""
    csv_files.export_ranked_report(P.ranked_location_profit(sales), f"{folder}/location")
    csv_files.export_ranked_report(P.ranked_store_profit(sales), f"{folder}/store")


def read_ranked_exports(spark: SparkSession, folder: str) -> DataFrame:
    parts = [
        csv_files.read_report(spark, f"{folder}/{name}", _EXPORT_FILE, header=False).select(
            F.lit(name).alias("export"), "line_no", "date", "group_key", "profit"
        )
        for name in ("location", "store")
    ]
    return parts[0].unionByName(parts[1])


def ranked_profit_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export both ranked reports and read them back with line numbers."""
    folder = new_run_folder(spark, "ranked_exports")
    export_ranked_profit(loaded_sales(spark, tables_dir), folder)
    return read_ranked_exports(spark, folder)


# -- the same results in SQL, over views named like the stored tables ---------

# The Unicode White_Space characters plus U+001C-U+001F, as a regex class body.
_WS = (
    r"\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)


def _sql_strip(x: str) -> str:
    return "regexp_replace(" + x + ", '^[" + _WS + "]+|[" + _WS + "]+$', '', 'g')"


def _sql_location(x: str) -> str:
    return _sql_strip("regexp_replace(" + x + r", '[^\p{L}\p{N}_" + _WS + "]', '', 'g')")


def _sql_digits(x: str) -> str:
    return "CASE WHEN regexp_matches(" + x + r", '\p{Nd}') THEN regexp_extract(" + x + r", '\p{Nd}+') ELSE " + x + " END"


def _sql_product(t: str) -> str:
    return "CASE WHEN regexp_full_match(" + t + ", '[0-9]+') THEN TRY_CAST(" + t + " AS INTEGER) END"


def _sql_money(x: str) -> str:
    t = _sql_strip("replace(" + x + ", '$', '')")
    return (
        "CASE WHEN regexp_full_match(" + t + r", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
        "THEN TRY_CAST(" + t + " AS DECIMAL(18,2)) END"
    )


def _sql_date(x: str) -> str:
    return "CASE WHEN regexp_full_match(" + x + ", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(" + x + " AS DATE) END"


CLEAN_STORE_LOCATIONS_SQL = (
    "SELECT file_name, CAST(arrived_at AS TIMESTAMP) AS arrived_at, line_no, store_location AS store_location_raw, "
    + _sql_location("store_location")
    + " AS store_location FROM raw_store_sales"
)

EXTRACT_PRODUCT_IDS_SQL = (
    "SELECT file_name, CAST(arrived_at AS TIMESTAMP) AS arrived_at, line_no, product_id_raw, product_id_text, "
    + _sql_product("product_id_text")
    + " AS product_id FROM (SELECT file_name, arrived_at, line_no, product_id AS product_id_raw, "
    + _sql_digits("product_id")
    + " AS product_id_text FROM raw_store_sales) t"
)

PARSE_MONEY_AMOUNTS_SQL = (
    "SELECT file_name, CAST(arrived_at AS TIMESTAMP) AS arrived_at, line_no, "
    + ", ".join(_sql_money(c) + " AS " + c for c in ("mrp", "cp", "discount", "sp"))
    + " FROM raw_store_sales"
)

TYPED_SALES_SQL = (
    "SELECT file_name, arrived_at, line_no, store_id AS raw_store_id, store_location AS raw_store_location, "
    "product_category AS raw_product_category, product_id AS raw_product_id, mrp AS raw_mrp, cp AS raw_cp, "
    "discount AS raw_discount, sp AS raw_sp, date AS raw_date, store_id, "
    + _sql_location("store_location")
    + " AS store_location, product_category, "
    + _sql_product("(" + _sql_digits("product_id") + ")")
    + " AS product_id, "
    + ", ".join(_sql_money(c) + " AS " + c for c in ("mrp", "cp", "discount", "sp"))
    + ", "
    + _sql_date("date")
    + " AS date FROM raw_store_sales"
)

_REASON_SQL = """
CASE WHEN length(store_id) > 50 THEN 'store_id'
     WHEN raw_store_location IS NULL OR length(store_location) > 50 THEN 'store_location'
     WHEN length(product_category) > 50 THEN 'product_category'
     WHEN product_id IS NULL THEN 'product_id'
     WHEN mrp IS NULL THEN 'mrp'
     WHEN cp IS NULL THEN 'cp'
     WHEN discount IS NULL THEN 'discount'
     WHEN sp IS NULL THEN 'sp'
     WHEN date IS NULL THEN 'date' END"""

CHECKED_SALES_SQL = f"SELECT *, {_REASON_SQL} AS reason FROM ({TYPED_SALES_SQL}) t"

CLEAN_STORE_SALES_SQL = f"""
SELECT file_name, CAST(arrived_at AS TIMESTAMP) AS arrived_at, line_no, store_id, store_location, product_category, product_id,
       mrp, cp, discount, sp, date
FROM ({CHECKED_SALES_SQL}) c WHERE reason IS NULL
"""

QUARANTINE_BAD_SALES_SQL = f"""
SELECT file_name, CAST(arrived_at AS TIMESTAMP) AS arrived_at, line_no, raw_store_id AS store_id, raw_store_location AS store_location,
       raw_product_category AS product_category, raw_product_id AS product_id, raw_mrp AS mrp,
       raw_cp AS cp, raw_discount AS discount, raw_sp AS sp, raw_date AS date, reason
FROM ({CHECKED_SALES_SQL}) c WHERE reason IS NOT NULL
"""

SALES_DELIVERY_AUDIT_SQL = f"""
SELECT c.file_name, CAST(c.arrived_at AS TIMESTAMP) AS arrived_at, d.run_date, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid_lines,
       CAST(COUNT(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS invalid_lines
FROM ({CHECKED_SALES_SQL}) c
LEFT JOIN (SELECT DISTINCT file_name, arrived_at, run_date FROM store_deliveries) d
  ON c.file_name = d.file_name AND c.arrived_at = d.arrived_at
GROUP BY c.file_name, c.arrived_at, d.run_date
"""

REDELIVERED_SALES_FILES_SQL = """
WITH a AS (
  SELECT file_name, CAST(COUNT(DISTINCT arrived_at) AS BIGINT) AS arrivals,
         MIN(arrived_at) AS first_arrival, MAX(arrived_at) AS last_arrival
  FROM store_deliveries GROUP BY file_name HAVING COUNT(DISTINCT arrived_at) >= 2),
f AS (SELECT r.* FROM raw_store_sales r JOIN a ON r.file_name = a.file_name AND r.arrived_at = a.first_arrival),
l AS (SELECT r.* FROM raw_store_sales r JOIN a ON r.file_name = a.file_name AND r.arrived_at = a.last_arrival),
p AS (
  SELECT coalesce(f.file_name, l.file_name) AS file_name,
         f.file_name IS NULL OR l.file_name IS NULL
         OR f.store_id IS DISTINCT FROM l.store_id OR f.store_location IS DISTINCT FROM l.store_location
         OR f.product_category IS DISTINCT FROM l.product_category
         OR f.product_id IS DISTINCT FROM l.product_id OR f.mrp IS DISTINCT FROM l.mrp
         OR f.cp IS DISTINCT FROM l.cp OR f.discount IS DISTINCT FROM l.discount
         OR f.sp IS DISTINCT FROM l.sp OR f.date IS DISTINCT FROM l.date AS changed
  FROM f FULL JOIN l ON f.file_name = l.file_name AND f.line_no = l.line_no)
SELECT a.file_name, a.arrivals, CAST(a.first_arrival AS TIMESTAMP) AS first_arrival,
       CAST(a.last_arrival AS TIMESTAMP) AS last_arrival,
       CAST(coalesce((SELECT COUNT(*) FROM p WHERE p.file_name = a.file_name AND p.changed), 0) AS BIGINT)
         AS changed_lines
FROM a
"""

WRITE_CLEAN_SALES_CSV_SQL = f"""
SELECT store_id, store_location, product_category, product_id, mrp, cp, discount, sp, date
FROM ({CLEAN_STORE_SALES_SQL}) c
"""

BULK_LOAD_SALES_SQL = f"""
SELECT store_id, store_location, product_category, product_id, mrp, cp, discount, sp, date
FROM loaded_store_sales
UNION ALL
{WRITE_CLEAN_SALES_CSV_SQL}
"""

RAW_SALES_CSV_ROUNDTRIP_SQL = """
SELECT file_name, CAST(arrived_at AS TIMESTAMP) AS arrived_at, line_no, store_id, store_location, product_category, product_id,
       mrp, cp, discount, sp, date
FROM raw_store_sales
"""

LOCATION_DAILY_PROFIT_SQL = """
SELECT date, store_location, CAST(SUM(sp) AS DECIMAL(28,2)) AS lc_sp, CAST(SUM(cp) AS DECIMAL(28,2)) AS lc_cp,
       CAST(SUM(sp) - SUM(cp) AS DECIMAL(29,2)) AS lc_profit
FROM loaded_store_sales GROUP BY date, store_location
ORDER BY date NULLS FIRST, store_location NULLS FIRST
"""

LOCATION_REPORT_BY_FOLDED_NAME_SQL = """
SELECT date, lower(store_location) AS store_location, CAST(SUM(sp) AS DECIMAL(28,2)) AS lc_sp,
       CAST(SUM(cp) AS DECIMAL(28,2)) AS lc_cp, CAST(SUM(sp) - SUM(cp) AS DECIMAL(29,2)) AS lc_profit
FROM loaded_store_sales GROUP BY date, lower(store_location)
ORDER BY date NULLS FIRST, lower(store_location) NULLS FIRST
"""

STORE_DAILY_PROFIT_SQL = """
SELECT date, store_id, CAST(SUM(sp) AS DECIMAL(28,2)) AS st_sp, CAST(SUM(cp) AS DECIMAL(28,2)) AS st_cp,
       CAST(SUM(sp) - SUM(cp) AS DECIMAL(29,2)) AS st_profit
FROM loaded_store_sales GROUP BY date, store_id
ORDER BY date NULLS FIRST, store_id NULLS FIRST
"""

RANKED_LOCATION_PROFIT_SQL = """
SELECT date, store_location, CAST(ROUND(SUM(sp) - SUM(cp), 2) AS DECIMAL(29,2)) AS lc_profit
FROM loaded_store_sales GROUP BY date, store_location
ORDER BY lc_profit DESC NULLS LAST, date NULLS FIRST, store_location NULLS FIRST
"""

RANKED_STORE_PROFIT_SQL = """
SELECT date, store_id, CAST(ROUND(SUM(sp) - SUM(cp), 2) AS DECIMAL(29,2)) AS st_profit
FROM loaded_store_sales GROUP BY date, store_id
ORDER BY st_profit DESC NULLS LAST, date NULLS FIRST, store_id NULLS FIRST
"""

PROFIT_REPORTS_LONG_SQL = """
SELECT 'location' AS report, date, store_location AS group_key, CAST(SUM(sp) AS DECIMAL(28,2)) AS total_sp,
       CAST(SUM(cp) AS DECIMAL(28,2)) AS total_cp, CAST(SUM(sp) - SUM(cp) AS DECIMAL(29,2)) AS profit
FROM loaded_store_sales GROUP BY date, store_location
UNION ALL
SELECT 'store', date, store_id, CAST(SUM(sp) AS DECIMAL(28,2)), CAST(SUM(cp) AS DECIMAL(28,2)),
       CAST(SUM(sp) - SUM(cp) AS DECIMAL(29,2))
FROM loaded_store_sales GROUP BY date, store_id
"""

PROFIT_REPORT_PREVIEW_SQL = f"""
SELECT report, CAST(position AS INTEGER) AS position, date, group_key, total_sp, total_cp, profit FROM (
  SELECT *, row_number() OVER (PARTITION BY report ORDER BY date NULLS FIRST, group_key NULLS FIRST) AS position
  FROM ({PROFIT_REPORTS_LONG_SQL}) r) t
WHERE position <= 5
"""

WRITE_PROFIT_REPORTS_CSV_SQL = f"""
SELECT report, CAST(row_number() OVER (PARTITION BY report ORDER BY date NULLS FIRST, group_key NULLS FIRST)
                    AS BIGINT) AS line_no,
       date, group_key, total_sp, total_cp, profit
FROM ({PROFIT_REPORTS_LONG_SQL}) r
"""

RANKED_PROFIT_EXPORT_SQL = """
SELECT export, CAST(row_number() OVER (PARTITION BY export ORDER BY profit DESC NULLS LAST,
                                        date NULLS FIRST, group_key NULLS FIRST) AS BIGINT) AS line_no,
       date, group_key, profit
FROM (
  SELECT 'location' AS export, date, store_location AS group_key,
         CAST(ROUND(SUM(sp) - SUM(cp), 2) AS DECIMAL(29,2)) AS profit
  FROM loaded_store_sales GROUP BY date, store_location
  UNION ALL
  SELECT 'store', date, store_id, CAST(ROUND(SUM(sp) - SUM(cp), 2) AS DECIMAL(29,2))
  FROM loaded_store_sales GROUP BY date, store_id) e
"""

CATEGORY_DAILY_PROFIT_SQL = """
SELECT date, product_category, CAST(SUM(sp) AS DECIMAL(28,2)) AS cat_sp, CAST(SUM(cp) AS DECIMAL(28,2)) AS cat_cp,
       CAST(SUM(sp) - SUM(cp) AS DECIMAL(29,2)) AS cat_profit
FROM loaded_store_sales GROUP BY date, product_category
ORDER BY date NULLS FIRST, product_category NULLS FIRST
"""

LATE_SALES_LINES_SQL = f"""
SELECT c.file_name, CAST(c.arrived_at AS TIMESTAMP) AS arrived_at, d.run_date,
       CAST(COUNT(*) FILTER (WHERE c.reason IS NULL) AS BIGINT) AS valid_lines,
       CAST(COUNT(*) FILTER (WHERE c.reason IS NULL AND d.run_date - c.date > 1) AS BIGINT) AS late_lines,
       MIN(c.date) FILTER (WHERE c.reason IS NULL) AS oldest_date,
       MAX(CAST(d.run_date - c.date AS INTEGER)) FILTER (WHERE c.reason IS NULL) AS max_lag_days
FROM ({CHECKED_SALES_SQL}) c
LEFT JOIN (SELECT DISTINCT file_name, arrived_at, run_date FROM store_deliveries) d
  ON c.file_name = d.file_name AND c.arrived_at = d.arrived_at
GROUP BY c.file_name, c.arrived_at, d.run_date
"""

STORE_LOCATION_VARIANTS_SQL = f"""
SELECT store_id, CAST(COUNT(DISTINCT store_location) AS BIGINT) AS location_variants,
       list_sort(list(DISTINCT store_location)) AS locations, CAST(COUNT(*) AS BIGINT) AS lines
FROM ({CLEAN_STORE_SALES_SQL}) c
GROUP BY store_id
HAVING COUNT(DISTINCT store_location) >= 2
"""

REDELIVERY_PROFIT_CHANGES_SQL = f"""
WITH c AS (SELECT * FROM ({CHECKED_SALES_SQL}) x WHERE reason IS NULL),
a AS (SELECT file_name, MIN(arrived_at) AS first, MAX(arrived_at) AS last FROM raw_store_sales GROUP BY file_name),
o AS (SELECT date, store_id, SUM(sp) - SUM(cp) AS profit, COUNT(*) AS n FROM (
        SELECT date, store_id, sp, cp FROM loaded_store_sales UNION ALL
        SELECT date, store_id, sp, cp FROM c JOIN a ON c.file_name = a.file_name AND c.arrived_at = a.first) x GROUP BY ALL),
l AS (SELECT date, store_id, SUM(sp) - SUM(cp) AS profit, COUNT(*) AS n FROM (
        SELECT date, store_id, sp, cp FROM loaded_store_sales UNION ALL
        SELECT date, store_id, sp, cp FROM c JOIN a ON c.file_name = a.file_name AND c.arrived_at = a.last) x GROUP BY ALL)
SELECT coalesce(o.date, l.date) AS date, coalesce(o.store_id, l.store_id) AS store_id,
       CAST(o.profit AS DECIMAL(29,2)) AS old_profit, CAST(l.profit AS DECIMAL(29,2)) AS new_profit
FROM o FULL JOIN l ON o.date IS NOT DISTINCT FROM l.date AND o.store_id IS NOT DISTINCT FROM l.store_id
WHERE o.profit IS DISTINCT FROM l.profit OR o.n IS NULL OR l.n IS NULL
"""

DOUBLE_LOADED_SALES_SQL = """
SELECT date, COUNT(*) AS sales_lines, COUNT(*) FILTER (WHERE n > 1) AS repeated_lines,
       CAST(SUM(sp) - SUM(cp) AS DECIMAL(29,2)) AS profit,
       CAST(COALESCE(SUM(sp) FILTER (WHERE n > 1) - SUM(cp) FILTER (WHERE n > 1), 0) AS DECIMAL(29,2)) AS repeated_profit
FROM (SELECT *, row_number() OVER (PARTITION BY store_id, store_location, product_category, product_id, mrp, cp, discount,
                                   sp, date) AS n FROM loaded_store_sales) t
GROUP BY date ORDER BY date NULLS FIRST
"""
