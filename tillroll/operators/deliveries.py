"""Audits of delivered raw sales files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import typed_sales, valid_sales
from tillroll.operators.profit import PROFIT
from tillroll.schemas import SALES_COLUMNS


def latest_delivered_lines(raw: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The raw lines of the latest of ``arrivals`` of each file, among those
    whose lines are there.

    ``arrivals`` (file_name, arrived_at) comes from the delivery log, which may
    name a copy before its lines have landed; the copy before it then counts.
    The scan is limited to the span of the file names.
    """
    span = arrivals.agg(F.min("file_name").alias("first"), F.max("file_name").alias("last")).first()
    near = raw.filter(F.col("file_name").between(span["first"], span["last"]))
    landed = near.select("file_name", "arrived_at").join(arrivals, ["file_name", "arrived_at"], "left_semi")
    latest = landed.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    return near.join(latest, ["file_name", "arrived_at"], "left_semi")


def sales_delivery_audit(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines, valid lines and invalid lines of every arrival of a raw file.

    Lines are counted per arrival first (a partial aggregate on the scan), so
    only one row per arrival meets the deliveries log in the join.
    """
    typed = typed_sales(raw, ["file_name", "arrived_at"])
    counts = typed.groupBy("file_name", "arrived_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).cast("bigint").alias("valid_lines"),
    )
    log = deliveries.select("file_name", "arrived_at", "run_date").dropDuplicates(["file_name", "arrived_at"])
    return counts.join(log, ["file_name", "arrived_at"], "left").select(
        "file_name",
        "arrived_at",
        "run_date",
        "lines",
        "valid_lines",
        (F.col("lines") - F.col("valid_lines")).alias("invalid_lines"),
    )


def redelivered_sales_files(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Files delivered more than once, and how many lines changed between
    their first and last copy.

    A line changed when any of its nine text cells differs (null equal to
    null) or it exists in only one of the two copies.  The raw lines are
    scanned once: lines of the first and the last copy of each re-delivered
    file are kept (the per-file arrival table is one row per file) and
    grouped by (file, line), so no join pairs the copies up.
    """
    arrivals = (
        deliveries.select("file_name", "arrived_at")
        .distinct()
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .filter(F.col("arrivals") >= 2)
    )
    is_first = F.col("arrived_at") == F.col("first_arrival")
    is_last = F.col("arrived_at") == F.col("last_arrival")
    cells = F.struct(*SALES_COLUMNS)
    copies = (
        raw.select("file_name", "arrived_at", "line_no", *SALES_COLUMNS)
        .join(arrivals.select("file_name", "first_arrival", "last_arrival"), "file_name")
        .filter(is_first | is_last)
    )
    per_line = copies.groupBy("file_name", "line_no").agg(
        F.max(F.when(is_first, cells)).alias("first_cells"),
        F.max(F.when(is_last, cells)).alias("last_cells"),
        F.max(is_first).alias("in_first"),
        F.max(is_last).alias("in_last"),
    )
    changed = ~(F.col("in_first") & F.col("in_last") & F.col("first_cells").eqNullSafe(F.col("last_cells")))
    per_file = per_line.groupBy("file_name").agg(F.count_if(changed).cast("bigint").alias("changed_lines"))
    return arrivals.join(per_file, "file_name", "left").select(
        "file_name",
        "arrivals",
        "first_arrival",
        "last_arrival",
        F.coalesce("changed_lines", F.lit(0).cast("bigint")).alias("changed_lines"),
    )


def redelivery_profit_changes(raw: DataFrame, loaded: DataFrame) -> DataFrame:
    """Daily store profits that differ once corrected copies replace the first.

    The old version of the sales table holds ``loaded`` and the valid lines of
    each file's first arrival, the new version those of its last arrival.  Per
    (date, store_id) whose profit differs: old_profit and new_profit, null where
    that version has no line.  Each line is read once and adds to the sums of
    the versions that hold it.
    """
    copies = raw.groupBy("file_name").agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
    marked = raw.join(copies, "file_name").select(
        *SALES_COLUMNS, (F.col("arrived_at") == F.col("first")).alias("old"), (F.col("arrived_at") == F.col("last")).alias("new")
    ).filter("old or new")
    versions = ["old", "new"]
    lines = valid_sales(typed_sales(marked, versions), versions).select("date", "store_id", "sp", "cp", *versions).unionByName(
        loaded.select("date", "store_id", "sp", "cp", *[F.lit(True).alias(v) for v in versions])
    )
    sums = lines.groupBy("date", "store_id").agg(
        *[
            (F.sum(F.when(F.col(v), F.col("sp"))) - F.sum(F.when(F.col(v), F.col("cp")))).cast(PROFIT).alias(f"{v}_profit")
            for v in versions
        ],
        *[F.max(v).alias(f"in_{v}") for v in versions],
    )
    same = F.col("old_profit").eqNullSafe(F.col("new_profit")) & (F.col("in_old") == F.col("in_new"))
    return sums.filter(~same).select("date", "store_id", "old_profit", "new_profit")


def late_sales_lines(raw: DataFrame, deliveries: DataFrame, max_days: int = 1) -> DataFrame:
    """Per arrival, the valid lines whose sales date lies more than
    ``max_days`` days before the arrival's run date.

    Stores are expected to deliver the previous day's sales; older lines
    land in old days' reports and restate them.  Per arrival: run_date,
    valid_lines, late_lines, the oldest sales date and the largest lag in
    days; an arrival without a valid line has zeros and nulls.  Lines are
    counted per arrival and date before they meet the delivery log.
    """
    valid = F.col("reason").isNull()
    days = typed_sales(raw, ["file_name", "arrived_at"]).groupBy(
        "file_name", "arrived_at", F.when(valid, F.col("date")).alias("date")
    ).agg(F.count_if(valid).alias("lines"))
    log = deliveries.select("file_name", "arrived_at", "run_date").dropDuplicates(["file_name", "arrived_at"])
    lag = F.datediff("run_date", "date")
    return days.join(log, ["file_name", "arrived_at"], "left").groupBy("file_name", "arrived_at", "run_date").agg(
        F.sum("lines").cast("bigint").alias("valid_lines"),
        F.sum(F.when(lag > max_days, F.col("lines")).otherwise(0)).cast("bigint").alias("late_lines"),
        F.min("date").alias("oldest_date"),
        F.max(lag).alias("max_lag_days"),
    )


def store_location_variants(raw: DataFrame) -> DataFrame:
    """Stores whose valid lines carry more than one cleaned location text.

    Cleaning keeps case and inner spelling, so a store can appear under
    'Oakmere' and 'OAKMERE'; the location report then splits it.  Per store:
    the number of variants, the variants in byte order, and its valid lines.
    The variant sets are built by partial aggregation, so a store with a
    tenth of all lines still adds only its few distinct texts per task.
    """
    lines = valid_sales(typed_sales(raw, []), [])
    return (
        lines.groupBy("store_id")
        .agg(
            F.count_distinct("store_location").alias("location_variants"),
            F.sort_array(F.collect_set("store_location")).alias("locations"),
            F.count(F.lit(1)).alias("lines"),
        )
        .filter(F.col("location_variants") >= 2)
    )
