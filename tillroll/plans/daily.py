"""The daily store profit batch and its reruns.

One daily run, for a run date D:

1. wait until D's delivery is in the delivery log;
2. create the sales table if it does not exist;
3. clean and validate the lines of the latest arrival of each of D's files
   whose lines have landed, writing invalid lines with their reason to the
   quarantine table;
4. load the valid lines, replacing what an earlier run for D loaded, so a
   rerun changes nothing;
5. report daily profit per location and per store over the whole table, from
   the sums that every load stores beside its lines, so only new lines are
   read; store both reports as a snapshot under D (replacing only D's snapshot)
   and write them as headed CSV files.

Cleaning, loading and reporting are each one distributed job; the driver
only decides which files belong to D.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.deliveries import latest_delivered_lines
from tillroll.operators.profit import profit_reports
from tillroll.plans.sales import CHECKED_SALES_SQL, read_profit_reports, write_profit_reports
from tillroll.schemas import PROFIT_REPORT
from tillroll.sources import sales_table
from tillroll.sources.snapshots import read_snapshots, snapshot_report
from tillroll.sources.tables import read_table
from tillroll.workspace import new_run_folder


class DeliveryMissing(RuntimeError):
    """The delivery of a run date did not arrive in time."""


def delivered_files(deliveries: DataFrame, run_date: dt.date) -> DataFrame:
    """Every logged arrival (file_name, arrived_at) of the files of ``run_date``."""
    return deliveries.filter(F.col("run_date") == F.lit(run_date)).select("file_name", "arrived_at").distinct()


def wait_for_delivery(
    deliveries: Callable[[], DataFrame], run_date: dt.date, timeout_s: float = 0.0, poll_s: float = 30.0, files: int = 1
) -> DataFrame:
    """Poll the delivery log until ``run_date`` has ``files`` files, or give up.

    ``deliveries`` re-reads the log on every poll.
    """
    deadline = time.monotonic() + timeout_s
    while True:
        arrivals = delivered_files(deliveries(), run_date)
        found = arrivals.select("file_name").distinct().count()
        if found >= files:
            return arrivals
        if time.monotonic() >= deadline:
            raise DeliveryMissing(f"{found} of {files} files delivered for run date {run_date}")
        time.sleep(poll_s)


class DailyProfit:
    """Folders of one deployment of the daily batch."""

    def __init__(self, root: str):
        self.table = f"{root}/sales"
        self.quarantine = f"{root}/quarantine"
        self.reports = f"{root}/reports"
        self.snapshots = f"{root}/snapshots"

    def load(self, raw: DataFrame, arrivals: DataFrame, load: str) -> None:
        """Clean the lines of each file's latest arrival and load them as
        ``load``, replacing what an earlier run loaded under that name."""
        sales_table.load_sales(latest_delivered_lines(raw, arrivals), self.table, self.quarantine, load, load, sums=True)

    def report(self, spark: SparkSession, run_date: dt.date) -> DataFrame:
        """Snapshot both reports under ``run_date``, write the CSV files and
        return the snapshot."""
        long = profit_reports(sales_table.read_sums(spark, self.table))
        path = snapshot_report(long, self.snapshots, run_date)
        snapshot = spark.read.schema(PROFIT_REPORT).parquet(path)
        write_profit_reports(snapshot, self.reports)
        return snapshot

    def run(
        self,
        raw: DataFrame,
        deliveries: Callable[[], DataFrame],
        loaded: DataFrame,
        run_date: dt.date,
        wait_s: float = 0.0,
        files: int = 1,
    ) -> DataFrame:
        """One daily run, once ``files`` files of ``run_date`` are in the log."""
        spark = raw.sparkSession
        arrivals = wait_for_delivery(deliveries, run_date, wait_s, files=files)
        sales_table.create_loaded_sales_table(spark, self.table, loaded, sums=True)
        self.load(raw, arrivals, run_date.isoformat())
        return self.report(spark, run_date)

    def history(self, spark: SparkSession) -> DataFrame:
        return read_snapshots(spark, self.snapshots, PROFIT_REPORT)

    def report_files(self, spark: SparkSession) -> DataFrame:
        return read_profit_reports(spark, self.reports)


def _latest_run_dates(deliveries: DataFrame, n: int) -> list[dt.date]:
    rows = deliveries.select("run_date").distinct().orderBy(F.desc("run_date")).limit(n).collect()
    return sorted(r.run_date for r in rows)


def _log_reader(spark: SparkSession, tables_dir: str) -> Callable[[], DataFrame]:
    def read() -> DataFrame:
        return read_table(spark, tables_dir, "store_deliveries")

    return read


def daily_store_profit_job(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Run the daily batch for ``run_date`` (default: the latest delivered
    run date) and return both reports over the whole table."""
    deliveries = _log_reader(spark, tables_dir)
    day = run_date or _latest_run_dates(deliveries(), 1)[0]
    job = DailyProfit(new_run_folder(spark, "daily_profit"))
    raw = read_table(spark, tables_dir, "raw_store_sales")
    loaded = read_table(spark, tables_dir, "loaded_store_sales")
    return job.run(raw, deliveries, loaded, day)


def profit_report_snapshots(spark: SparkSession, tables_dir: str, run_dates: list[dt.date] | None = None) -> DataFrame:
    """Run the daily batch for each run date in order (default: the three
    latest), rerun the last one, and return the whole snapshot history."""
    deliveries = _log_reader(spark, tables_dir)
    days = sorted(run_dates) if run_dates else _latest_run_dates(deliveries(), 3)
    job = DailyProfit(new_run_folder(spark, "profit_snapshots"))
    raw = read_table(spark, tables_dir, "raw_store_sales")
    loaded = read_table(spark, tables_dir, "loaded_store_sales")
    for day in days + days[-1:]:
        job.run(raw, deliveries, loaded, day)
    return job.history(spark).select("run_date", *PROFIT_REPORT.fieldNames())


def _default_reload_file(deliveries: DataFrame) -> str:
    """The most recently delivered file among those delivered more than once
    (the most recent file when none was)."""
    per_file = deliveries.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n"), F.max("arrived_at").alias("last")
    )
    row = per_file.orderBy((F.col("n") >= 2).desc(), F.desc("last"), "file_name").first()
    return row.file_name


def reload_sales_delivery(spark: SparkSession, tables_dir: str, file_name: str | None = None) -> DataFrame:
    """Load one delivered file twice; the table ends up as
    if it had been loaded once."""
    deliveries = read_table(spark, tables_dir, "store_deliveries")
    name = file_name or _default_reload_file(deliveries)
    arrivals = deliveries.filter(F.col("file_name") == name).select("file_name", "arrived_at").distinct()
    job = DailyProfit(new_run_folder(spark, "reload_delivery"))
    sales_table.create_loaded_sales_table(spark, job.table, read_table(spark, tables_dir, "loaded_store_sales"))
    raw = read_table(spark, tables_dir, "raw_store_sales")
    for _ in range(2):
        job.load(raw, arrivals, name)
    return sales_table.read_loaded_sales(spark, job.table)


# -- the same results in SQL, over views named like the stored tables ---------


def _reports_over(table_sql: str, extra: str = "") -> str:
    """Both daily reports in long form over the sales rows of ``table_sql``;
    ``extra`` is an additional grouping column kept in front."""
    lead = f"{extra}, " if extra else ""
    return f"""
SELECT {lead}'location' AS report, date, store_location AS group_key,
       CAST(SUM(sp) AS DECIMAL(28,2)) AS total_sp, CAST(SUM(cp) AS DECIMAL(28,2)) AS total_cp,
       CAST(SUM(sp) - SUM(cp) AS DECIMAL(29,2)) AS profit
FROM ({table_sql}) t GROUP BY {lead}date, store_location
UNION ALL
SELECT {lead}'store', date, store_id, CAST(SUM(sp) AS DECIMAL(28,2)), CAST(SUM(cp) AS DECIMAL(28,2)),
       CAST(SUM(sp) - SUM(cp) AS DECIMAL(29,2))
FROM ({table_sql}) t GROUP BY {lead}date, store_id
"""


_COLS = "store_id, store_location, product_category, product_id, mrp, cp, discount, sp, date"

_LANDED_SQL = """store_deliveries
           SEMI JOIN (SELECT file_name, arrived_at FROM raw_store_sales) landed USING (file_name, arrived_at)"""

_LATEST_DAY_TABLE_SQL = f"""
WITH f AS (SELECT file_name, MAX(arrived_at) AS arrived_at FROM {_LANDED_SQL}
           WHERE run_date = (SELECT MAX(run_date) FROM store_deliveries) GROUP BY file_name)
SELECT {_COLS} FROM loaded_store_sales
UNION ALL
SELECT {", ".join("c." + c.strip() for c in _COLS.split(","))}
FROM ({CHECKED_SALES_SQL}) c JOIN f ON c.file_name = f.file_name AND c.arrived_at = f.arrived_at
WHERE c.reason IS NULL
"""

DAILY_STORE_PROFIT_JOB_SQL = _reports_over(_LATEST_DAY_TABLE_SQL)

_LOADED_PER_RUN_SQL = " UNION ALL ".join(
    f"SELECT (SELECT run_date FROM r WHERE k = {k}) AS run_date, {_COLS} FROM loaded_store_sales "
    f"WHERE (SELECT COUNT(*) FROM r) >= {k}"
    for k in (1, 2, 3)
)

_SNAPSHOT_TABLES_SQL = f"""
WITH r AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS k FROM (
             SELECT run_date FROM (SELECT DISTINCT run_date FROM store_deliveries) d
             ORDER BY run_date DESC LIMIT 3) t),
f AS (SELECT file_name, MAX(run_date) AS run_date, MAX(arrived_at) AS arrived_at FROM {_LANDED_SQL}
      WHERE run_date IN (SELECT run_date FROM r) GROUP BY file_name),
c AS (SELECT x.*, f.run_date AS load_date
      FROM ({CHECKED_SALES_SQL}) x JOIN f ON x.file_name = f.file_name AND x.arrived_at = f.arrived_at
      WHERE x.reason IS NULL)
SELECT r.run_date, {", ".join("c." + c.strip() for c in _COLS.split(","))}
FROM r JOIN c ON c.load_date <= r.run_date
UNION ALL
{_LOADED_PER_RUN_SQL}
"""

PROFIT_REPORT_SNAPSHOTS_SQL = _reports_over(_SNAPSHOT_TABLES_SQL, extra="run_date")

RELOAD_SALES_DELIVERY_SQL = f"""
WITH per_file AS (SELECT file_name, COUNT(*) AS n, MAX(arrived_at) AS last FROM store_deliveries GROUP BY file_name),
pick AS (SELECT file_name, last AS arrived_at FROM per_file
         ORDER BY (n >= 2) DESC, last DESC, file_name LIMIT 1)
SELECT {_COLS}, CAST(NULL AS VARCHAR) AS load_id FROM loaded_store_sales
UNION ALL
SELECT {", ".join("c." + c.strip() for c in _COLS.split(","))}, c.file_name
FROM ({CHECKED_SALES_SQL}) c JOIN pick p ON c.file_name = p.file_name AND c.arrived_at = p.arrived_at
WHERE c.reason IS NULL
"""
