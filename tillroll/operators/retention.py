"""Customer retention metrics over the purchase table.

All three dashboard metrics - month-over-month retention, cohort retention
and the monthly repurchase rate - need only one row per (customer, month)
with the number of purchases in it.  ``customer_months`` builds that
reduction first, as a hash aggregate with a map-side partial step, so that a
customer who buys very often (one customer may hold a third of all rows)
collapses to a handful of rows before anything is shuffled.  After it,
every exact distinct count is a plain row count, and the per-customer steps
are windows over at most one row per month of a customer's history.

Null semantics follow the dashboard SQL these metrics come from:

* retention counts only non-null customers, while a month whose buyers are
  all unknown still gets a row (with rate 0);
* a purchase with a null date falls into a null month;
* for the repurchase rate, all unknown customers of a month form one buyer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_label, month_start, month_start_text, next_month
from tillroll.functions.rates import percent_half_up


def customer_months(tx: DataFrame, customer: str = "customer_id", date: str = "transaction_date") -> DataFrame:
    """One row per (customer, calendar month) with its number of purchases.

    Columns: ``customer_id``, ``month`` (first day of the month, a date;
    null for null dates) and ``purchases``.  Null customers of a month form
    one row.  Zero and null amounts are purchases like any other.
    """
    return (
        tx.select(F.col(customer).alias("customer_id"), month_start(date).alias("month"))
        .groupBy("customer_id", "month")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )


def with_next_month_flag(months: DataFrame) -> DataFrame:
    """Mark each customer-month whose customer also buys the next month.

    Adds ``retained``: true when the same non-null customer has a row for the
    calendar month right after, false otherwise.  It looks one row ahead in
    the customer's own months, which replaces a self-join; a skipped month
    breaks the chain, and a null customer or month never matches.
    """
    by_customer = Window.partitionBy("customer_id").orderBy(F.col("month").asc_nulls_first())
    following = F.lead("month").over(by_customer)
    retained = F.col("customer_id").isNotNull() & F.coalesce(following == next_month("month"), F.lit(False))
    return months.withColumn("retained", retained)


# -- month-over-month retention ---------------------------------------------


def active_customer_months(tx: DataFrame) -> DataFrame:
    """Distinct (customer_id, month) pairs with a purchase; month as 'yyyy-MM-01'."""
    return customer_months(tx).select("customer_id", month_start_text("month").alias("month"))


def next_month_activity(tx: DataFrame) -> DataFrame:
    """Each active customer-month, paired with the customer's activity in the next month.

    ``retained_customer_id`` is the customer id when the customer buys again in
    the following calendar month, else null.
    """
    flagged = with_next_month_flag(customer_months(tx))
    return flagged.select(
        "customer_id",
        month_start_text("month").alias("month"),
        F.when(F.col("retained"), F.col("customer_id")).alias("retained_customer_id"),
    )


def _retention_counts(months: DataFrame) -> DataFrame:
    flagged = with_next_month_flag(months)
    return flagged.groupBy("month").agg(
        F.count("customer_id").alias("current_month_customers"),
        F.count(F.when(F.col("retained"), F.lit(1))).alias("retained_customers"),
    )


def retention_counts(tx: DataFrame) -> DataFrame:
    """Per month: distinct active customers and those who also buy next month.

    Only non-null customers are counted; a month of unknown buyers only shows
    0 and 0.  Counts are exact.
    """
    return _retention_counts(customer_months(tx)).select(
        month_start_text("month").alias("current_month"),
        "current_month_customers",
        "retained_customers",
    )


def mom_retention(tx: DataFrame) -> DataFrame:
    """Month-over-month retention, ordered by month with the null month first.

    ``retention_rate`` = 100 * retained / active, rounded half up to four
    decimals; 0.0 for a month without known customers, for the null month
    and for a month followed by a month without purchases.
    """
    return mom_retention_of(customer_months(tx))


def mom_retention_of(months: DataFrame) -> DataFrame:
    """``mom_retention`` from the ``customer_months`` reduction."""
    return _mom_rates(_retention_counts(months))


def _mom_rates(counts: DataFrame) -> DataFrame:
    rate = F.when(F.col("month").isNull(), F.lit(0.0)).otherwise(
        percent_half_up("retained_customers", "current_month_customers")
    )
    return counts.select(
        F.col("month"),
        month_start_text("month").alias("current_month"),
        rate.alias("retention_rate"),
    ).orderBy(F.col("month").asc_nulls_first()).drop("month")


# -- cohorts ----------------------------------------------------------------


def first_purchases(tx: DataFrame) -> DataFrame:
    """Each customer's earliest non-null purchase date (null customers form one row)."""
    return tx.groupBy("customer_id").agg(F.min("transaction_date").alias("first_purchase_date"))


def _known_customer_months(months: DataFrame) -> DataFrame:
    """Customer-months of known customers, each labelled with its cohort month."""
    by_customer = Window.partitionBy("customer_id")
    return (
        months
        .filter(F.col("customer_id").isNotNull())
        .withColumn("cohort", F.min("month").over(by_customer))
    )


def _cohort_cells(months: DataFrame) -> DataFrame:
    """Distinct members per (cohort, month), with the cohort's size attached.

    Every member is active in its own cohort month, so the size of a cohort
    is the count of its first cell.  That window runs over the aggregated
    cells - at most one row per pair of months - not over purchases.
    """
    cells = (
        _known_customer_months(months)
        .filter(F.col("cohort").isNotNull())
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return _with_cohort_size(cells)


def _with_cohort_size(cells: DataFrame) -> DataFrame:
    own_month = F.when(F.col("month") == F.col("cohort"), F.col("customers"))
    return cells.withColumn("cohort_size", F.max(own_month).over(Window.partitionBy("cohort")))


def cohort_activity(tx: DataFrame) -> DataFrame:
    """Distinct cohort members active per (cohort_month, transaction_month)."""
    return _cohort_cells(customer_months(tx)).select(
        month_label("cohort").alias("cohort_month"),
        month_label("month").alias("transaction_month"),
        "customers",
    )


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Cohort retention: members active per month and their share of the cohort.

    A customer's cohort is the month of the earliest non-null purchase date;
    unknown customers and customers with only null dates are left out.
    Cells without purchases have no row, and a member who skips months counts
    again on return.  Ordered by cohort, then month with the null month first.
    """
    return cohort_retention_of(customer_months(tx))


def cohort_retention_of(months: DataFrame) -> DataFrame:
    """``cohort_retention`` from the ``customer_months`` reduction."""
    return _cohort_rates(_cohort_cells(months))


def _cohort_rates(cells: DataFrame) -> DataFrame:
    return cells.select(
        "cohort",
        "month",
        month_label("cohort").alias("cohort_month"),
        month_label("month").alias("transaction_month"),
        "customers",
        percent_half_up("customers", "cohort_size").alias("retention_rate"),
    ).orderBy("cohort", F.col("month").asc_nulls_first()).drop("cohort", "month")


def cohort_sizes(tx: DataFrame) -> DataFrame:
    """Distinct known customers per cohort month, with a null cohort for
    customers whose dates are all null."""
    return _sizes_of(known_first_purchases(tx))


def _sizes_of(firsts: DataFrame) -> DataFrame:
    return firsts.groupBy(month_label("first_purchase_date").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_size")
    )


def known_first_purchases(tx: DataFrame) -> DataFrame:
    """``first_purchases`` of known customers."""
    return first_purchases(tx.select("customer_id", "transaction_date").filter(F.col("customer_id").isNotNull()))


def assign_cohorts(tx: DataFrame, firsts: DataFrame) -> DataFrame:
    """Label every purchase of a known customer with cohort and purchase month.

    ``firsts`` is the stored result of ``known_first_purchases``, one row per
    customer.  Stored, it has a shuffle of its own in the join, so adaptive
    execution can split the purchases of a customer who holds a large share of
    them.  Computed in the same plan, both sides would share one shuffle, which
    is never split.
    """
    return tx.filter(F.col("customer_id").isNotNull()).join(firsts, "customer_id", "inner").select(
        "transaction_id",
        "customer_id",
        month_label("first_purchase_date").alias("cohort_month"),
        month_label("transaction_date").alias("transaction_month"),
    )


def attach_cohort_sizes(tx: DataFrame, firsts: DataFrame) -> DataFrame:
    """Every labelled purchase with a known cohort, plus that cohort's size.

    The sizes table has one row per calendar month of the data, a bound set
    by the calendar and not by the data volume, so it is broadcast.
    """
    sizes = _sizes_of(firsts).filter(F.col("cohort_month").isNotNull())
    labelled = assign_cohorts(tx, firsts).filter(F.col("cohort_month").isNotNull())
    return labelled.join(F.broadcast(sizes), "cohort_month", "inner").select(
        "transaction_id", "customer_id", "cohort_month", "transaction_month", "cohort_size"
    )


# -- movements --------------------------------------------------------------


def monthly_customer_movements(tx: DataFrame) -> DataFrame:
    """How the active customers of each month differ from those of the month before.

    Per calendar month from the first purchase to the last, months without
    purchases included: active_customers, and of them those who are new, were
    retained from the month before, or returned after a gap; and the
    lost_customers of the month before.  Unknown customers and dates are left out.

    Each active month tells what the customer did in it, and when the next month
    is not active either, it also sends a loss there, so nothing is joined.
    """
    known = tx.select("customer_id", "transaction_date").filter(
        F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
    )
    by_customer = Window.partitionBy("customer_id").orderBy("month")
    before = F.lag("month").over(by_customer)
    kind = F.when(before.isNull(), "new").when(before == F.add_months("month", -1), "retained").otherwise("returned")
    stays = F.coalesce(F.lead("month").over(by_customer) == next_month("month"), F.lit(False))
    moves = customer_months(known).select("month", kind.alias("kind"), stays.alias("stays"))
    lost = F.struct(next_month("month").alias("month"), F.lit("lost").alias("kind"))
    events = moves.select(F.inline(F.when(F.col("stays"), F.array(F.struct("month", "kind"))).otherwise(F.array(F.struct("month", "kind"), lost))))
    kinds = ["new", "retained", "returned", "lost"]
    counts = events.groupBy("month").agg(*[F.count_if(F.col("kind") == k).cast("bigint").alias(k) for k in kinds])
    # One row per calendar month: small enough to be held as one map.
    active = F.when(F.col("new") + F.col("retained") + F.col("returned") > 0, F.col("month"))
    calendar = counts.agg(
        F.min(active).alias("first"), F.max(active).alias("last"),
        F.map_from_entries(F.collect_list(F.struct("month", F.struct(*kinds)))).alias("counts"),
    )
    months = calendar.select("counts", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    new, retained, returned, gone = (F.coalesce(F.col("counts")[F.col("month")][k], F.lit(0).cast("bigint")) for k in kinds)
    return months.select(
        month_start_text("month").alias("month"), (new + retained + returned).alias("active_customers"), new.alias("new_customers"),
        retained.alias("retained_customers"), returned.alias("returned_customers"), gone.alias("lost_customers"),
    ).orderBy("month")


# -- repurchase rate --------------------------------------------------------


def monthly_purchase_counts(tx: DataFrame) -> DataFrame:
    """Purchases per (customer_id, month), month as 'yyyy-MM'."""
    return customer_months(tx).select(
        "customer_id", month_label("month").alias("month"), F.col("purchases").alias("purchase_count")
    )


def _repeat_buyers(months: DataFrame) -> DataFrame:
    return months.groupBy("month").agg(
        F.count_if(F.col("purchases") >= 2).cast("bigint").alias("repeat_buyers"),
        F.count(F.lit(1)).alias("buyers"),
    )


def repeat_buyer_counts(tx: DataFrame) -> DataFrame:
    """Per month: buyers with two or more purchases, and all buyers.

    All unknown customers of a month count as one buyer.
    """
    return _repeat_buyers(customer_months(tx)).select(month_label("month").alias("month"), "repeat_buyers", "buyers")


def repurchase_rate(tx: DataFrame) -> DataFrame:
    """Share of a month's buyers who bought at least twice in that month.

    Ordered by month with the null month first.
    """
    return repurchase_rate_of(customer_months(tx))


def repurchase_rate_of(months: DataFrame) -> DataFrame:
    """``repurchase_rate`` from the ``customer_months`` reduction."""
    return _repurchase_rates(_repeat_buyers(months))


def _repurchase_rates(counts: DataFrame) -> DataFrame:
    return counts.select(
        "month",
        month_label("month").alias("month_label"),
        percent_half_up("repeat_buyers", "buyers").alias("repurchase_rate"),
    ).orderBy(F.col("month").asc_nulls_first()).select(
        F.col("month_label").alias("month"), "repurchase_rate"
    )


def repurchase_timing(tx: DataFrame) -> DataFrame:
    """How many customers of each cohort buy again, and after how many days.

    Per cohort month: customers, repeat_customers (two purchases or more) and
    exact quartiles of the days from the first purchase to the second, which are
    never interpolated.  Unknown customers and dates are left out.

    Purchases are reduced to days first, and each task keeps the two earliest
    days of a customer before anything is shuffled by customer.  Waits are
    counted before they are ranked, so a cohort is one row per length of wait.
    """
    days = tx.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()).groupBy(
        "customer_id", "transaction_date"
    ).agg(F.count(F.lit(1)).alias("purchases"))
    day = F.row_number().over(Window.partitionBy("customer_id").orderBy("transaction_date"))
    customers = days.withColumn("day", day).filter(F.col("day") <= 2).groupBy("customer_id").agg(
        F.min("transaction_date").alias("first"), F.max("transaction_date").alias("second"),
        F.max(F.when(F.col("day") == 1, F.col("purchases"))).alias("on_first"), F.count(F.lit(1)).alias("days"),
    )
    wait = F.when(F.col("on_first") > 1, F.lit(0)).when(F.col("days") > 1, F.datediff("second", "first"))
    waits = customers.groupBy(month_label("first").alias("cohort_month"), wait.alias("wait")).agg(F.count(F.lit(1)).alias("customers"))
    repeat = F.when(F.col("wait").isNotNull(), F.col("customers")).otherwise(F.lit(0))
    cohort = Window.partitionBy("cohort_month")
    ranked = waits.select(
        "*", repeat.alias("repeat"), F.sum(repeat).over(cohort.orderBy(F.col("wait").asc_nulls_first())).alias("reached"),
        F.sum(repeat).over(cohort).alias("total"),
    )
    quartiles = [
        F.min(F.when((F.col("repeat") > 0) & (4 * F.col("reached") >= q * F.col("total")), F.col("wait"))).alias(f"days_p{25 * q}")
        for q in (1, 2, 3)
    ]
    return ranked.groupBy("cohort_month").agg(
        F.sum("customers").alias("customers"), F.sum("repeat").alias("repeat_customers"), *quartiles
    ).orderBy("cohort_month")


def approx_monthly_active_customers(tx: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct known customers per month, from HyperLogLog++ sketches.

    Each task builds one sketch per month and only sketches are shuffled, so
    the cost does not depend on how often a customer buys.  With the default
    relative standard deviation of 1 %, estimates stay well within 5 % of the
    exact count; a month of unknown customers only is exactly 0.
    """
    return (
        tx.groupBy(month_start("transaction_date").alias("m"))
        .agg(F.approx_count_distinct("customer_id", relative_error).alias("estimate"))
        .select(
            month_start_text("m").alias("month"),
            F.col("estimate").cast("double").alias("active_customers_estimate"),
        )
    )


def retention_metrics_long(tx: DataFrame) -> DataFrame:
    """The three dashboard metrics in one long table.

    Columns: metric, cohort_month, period, customers, rate.  ``period`` is
    the metric's own month column; ``cohort_month`` and ``customers`` are set
    only for cohort retention.
    """
    return long_form(mom_retention(tx), cohort_retention(tx), repurchase_rate(tx))


def long_form(mom: DataFrame, cohorts: DataFrame, repurchase: DataFrame) -> DataFrame:
    """Stack the three metric tables into the long dashboard form."""
    null_text = F.lit(None).cast("string")
    null_count = F.lit(None).cast("bigint")
    return (
        mom.select(
            F.lit("mom_retention").alias("metric"),
            null_text.alias("cohort_month"),
            F.col("current_month").alias("period"),
            null_count.alias("customers"),
            F.col("retention_rate").alias("rate"),
        )
        .unionByName(
            cohorts.select(
                F.lit("cohort_retention").alias("metric"),
                F.col("cohort_month"),
                F.col("transaction_month").alias("period"),
                F.col("customers"),
                F.col("retention_rate").alias("rate"),
            )
        )
        .unionByName(
            repurchase.select(
                F.lit("repurchase_rate").alias("metric"),
                null_text.alias("cohort_month"),
                F.col("month").alias("period"),
                null_count.alias("customers"),
                F.col("repurchase_rate").alias("rate"),
            )
        )
    )


# -- the metrics kept up by differences --------------------------------------

CELL_KEY = ["kind", "cohort", "month"]
CELL_COUNTS = ["customers", "retained", "buyers", "repeat_buyers"]


def metric_cells(months: DataFrame) -> DataFrame:
    """The counts behind the three metrics, from ``customer_months`` rows.

    A row of kind 'month' has the customers of a month, those retained in the
    next, its buyers (all unknown customers are one) and repeat buyers; a row of
    kind 'cohort' has the members of a cohort active in a month.  Every count is
    a sum over customers, so the cells of two groups of customers add up.
    """
    labelled = with_next_month_flag(months).withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    monthly = labelled.groupBy("month").agg(
        F.count("customer_id").alias("customers"), F.count_if("retained").cast("bigint").alias("retained"),
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("purchases") >= 2).cast("bigint").alias("repeat_buyers"),
    )
    members = labelled.filter("customer_id is not null and cohort is not null").groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("customers")
    )
    none = F.lit(0).cast("bigint")
    return monthly.select(F.lit("month").alias("kind"), F.lit(None).cast("date").alias("cohort"), "month", *CELL_COUNTS).unionByName(
        members.select(F.lit("cohort").alias("kind"), "cohort", "month", "customers", *[none.alias(c) for c in CELL_COUNTS[1:]])
    )


def sum_cells(cells: DataFrame) -> DataFrame:
    """Cells added up, without those that come to nothing."""
    sums = cells.groupBy(*CELL_KEY).agg(*[F.sum(c).alias(c) for c in CELL_COUNTS])
    return sums.filter(" or ".join(f"{c} <> 0" for c in CELL_COUNTS))


def metrics_of_cells(cells: DataFrame) -> dict[str, DataFrame]:
    """The three metric tables from all cells of the purchase table."""
    total = sum_cells(cells)
    monthly = total.filter("kind = 'month'")
    members = _with_cohort_size(total.filter("kind = 'cohort'").select("cohort", "month", "customers"))
    return {
        "mom_retention": _mom_rates(
            monthly.select("month", F.col("customers").alias("current_month_customers"), F.col("retained").alias("retained_customers"))
        ),
        "cohort_retention": _cohort_rates(members),
        "repurchase_rate": _repurchase_rates(monthly.select("month", "repeat_buyers", "buyers")),
    }


def cohort_revenue(tx: DataFrame) -> DataFrame:
    """Spend of each first-purchase cohort in each month it bought in.

    Cohorts are as in ``cohort_retention``.  ``revenue`` sums the amounts of
    the cohort's purchases in the month (null amounts add nothing), and
    ``revenue_per_member`` divides it by the cohort size, rounded half up to
    cents.  Purchases are reduced to (customer, month) first, so a customer
    who buys very often costs one row per month.
    """
    known = tx.filter(F.col("customer_id").isNotNull())
    spend = known.groupBy("customer_id", month_start("transaction_date").alias("month")).agg(
        F.sum("amount").alias("spend")
    )
    labelled = spend.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id"))).filter(
        F.col("cohort").isNotNull()
    )
    cells = labelled.groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("spend").alias("revenue")
    )
    own_month = F.when(F.col("month") == F.col("cohort"), F.col("customers"))
    sized = cells.withColumn("cohort_size", F.max(own_month).over(Window.partitionBy("cohort")))
    per_member = F.round(F.col("revenue") / F.col("cohort_size"), 2).cast("decimal(20,2)")
    return sized.select(
        "cohort",
        "month",
        month_label("cohort").alias("cohort_month"),
        month_label("month").alias("transaction_month"),
        "cohort_size",
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        per_member.alias("revenue_per_member"),
    ).orderBy("cohort", F.col("month").asc_nulls_first()).drop("cohort", "month")
