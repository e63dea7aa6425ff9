"""The clean sales table, stored as Parquet.

Two layouts are supported:

* the plain nine-column table that a bulk load appends to (no key, repeats
  kept), and
* the incremental table, which loads deliveries of raw files.  Every load
  writes a partition of valid lines and then names the arrivals it read.
  Loading again under the same name replaces both.  Readers see the lines of
  each file's latest arrival, whatever the order of the loads, and a file whose
  latest copy has no valid line is empty.  Lines of a load that stopped before
  it named its arrivals never show.  The rows that the table started with have
  no load id.  On request, each load also stores the sums that profit reports
  add up, so that a report reads no lines again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.cleaning import LINE_KEY, invalid_sales, typed_sales, valid_sales
from tillroll.schemas import RAW_STORE_SALES, SALES, SALES_COLUMNS
from tillroll.streaming.batches import others, read_batches, write_batch

def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def create_sales_table(spark: SparkSession, path: str, initial: DataFrame | None = None) -> None:
    """Create the nine-column sales table at ``path`` unless it exists.

    ``initial`` rows, if given, become its first contents.
    """
    if table_exists(spark, path):
        return
    rows = initial if initial is not None else spark.createDataFrame([], SALES)
    rows.select(*SALES_COLUMNS).write.mode("errorifexists").parquet(path)


def bulk_load_sales(sales: DataFrame, path: str) -> None:
    """Append sales lines to the table, as a plain bulk load does.

    Existing rows are never touched, and loading the same lines twice stores
    them twice: the table has no key.
    """
    sales.select(*SALES_COLUMNS).write.mode("append").parquet(path)


def read_sales_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the nine-column sales table."""
    return spark.read.schema(SALES).parquet(path)


# -- incremental table with load ids ------------------------------------------

LOADED_LINES = T.StructType(SALES.fields + RAW_STORE_SALES.fields[:3])
# Which load read the lines of an arrival.
ARRIVALS = T.StructType(RAW_STORE_SALES.fields[:2] + [T.StructField("load", T.StringType(), True)])
ARRIVAL_KEY = ["file_name", "arrived_at", "load"]
# Revenue and cost per arrival, date, location and store.
SUM_KEY = ["file_name", "arrived_at", "date", "store_location", "store_id"]
SUMS = T.StructType(
    [f for c in SUM_KEY for f in LOADED_LINES.fields if f.name == c]
    + [T.StructField(c, T.DecimalType(28, 2), True) for c in ("sp", "cp")]
)
QUARANTINE = T.StructType(RAW_STORE_SALES.fields + [T.StructField("reason", T.StringType(), True)])
INITIAL = "initial"


def _write_sums(lines: DataFrame, path: str, load: str) -> None:
    sums = lines.groupBy(*SUM_KEY).agg(*[F.sum(c).cast("decimal(28,2)").alias(c) for c in ("sp", "cp")])
    write_batch(sums, f"{path}/sums", load)


def create_loaded_sales_table(spark: SparkSession, path: str, initial: DataFrame | None = None, sums: bool = False) -> None:
    """Create the incremental sales table, holding ``initial``, unless it exists."""
    if table_exists(spark, f"{path}/lines"):
        return
    rows = initial if initial is not None else spark.createDataFrame([], SALES)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_STORE_SALES.fields[:3]]
    rows = rows.select(*SALES_COLUMNS, *missing)
    if sums:
        _write_sums(rows, path, INITIAL)
    write_batch(rows, f"{path}/lines", INITIAL)


def _arrivals(spark: SparkSession, path: str, kind: str = "arrivals") -> DataFrame:
    return read_batches(spark, f"{path}/{kind}", ARRIVALS).select(*ARRIVAL_KEY)


def _lines_of_other_runs(typed: DataFrame, path: str, quarantine: str, run: str) -> DataFrame | None:
    """Keys of the lines that finished loads of other runs took from the same
    arrivals, or None when they took none, which the small tables of arrivals tell."""
    spark = typed.sparkSession
    seen = _arrivals(spark, path).unionByName(_arrivals(spark, path, "pending")).filter(~F.col("load").startswith(run))
    if seen.isEmpty():
        # A join with nothing would end before the lines are stored, so they would be cleaned again.
        return None
    seen = seen.distinct()
    again = seen.join(typed.select("file_name", "arrived_at").distinct(), ["file_name", "arrived_at"], "left_semi")
    span = again.agg(F.min("file_name").alias("first"), F.max("file_name").alias("last")).first()
    if span["first"] is None:
        return None
    stored = [read_batches(spark, f"{path}/lines", LOADED_LINES), read_batches(spark, quarantine, QUARANTINE)]
    near = F.col("file_name").between(span["first"], span["last"])
    keys = [x.filter(near).select(*LINE_KEY, F.col("batch").alias("load")) for x in stored]
    return keys[0].unionByName(keys[1]).join(seen, ARRIVAL_KEY, "left_semi").select(*LINE_KEY)


def load_sales(
    raw: DataFrame, path: str, quarantine: str, run: str, load: str, whole: bool = True, sums: bool = False
) -> None:
    """Clean raw lines and load them as ``load``, replacing what it held.

    Invalid lines go to ``quarantine``, those of replaced arrivals too.  A
    run's loads have names that start with ``run`` and together read every line
    once; lines that another run has taken are left out, so reading all
    deliveries again adds nothing.  The arrivals are written last: until then
    no reader sees the new lines.  When other loads may bring more lines of the
    same arrivals (``whole`` is false), they stay pending until
    ``publish_arrivals``.  ``sums`` stores the load's sums for ``read_sums`` too.
    """
    typed = typed_sales(raw, LINE_KEY)
    # Only invalid lines need their raw texts again.
    texts = {f"raw_{c}": F.when(F.col("reason").isNotNull(), F.col(f"raw_{c}")) for c in SALES_COLUMNS}
    typed = typed.withColumns(texts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        taken = _lines_of_other_runs(typed, path, quarantine, run)
        new = typed if taken is None else typed.join(taken, LINE_KEY, "left_anti")
        write_batch(invalid_sales(new, LINE_KEY), quarantine, load)
        write_batch(valid_sales(new, LINE_KEY).select(*LOADED_LINES.fieldNames()), f"{path}/lines", load)
        if sums:
            lines = read_batches(raw.sparkSession, f"{path}/lines", LOADED_LINES)
            _write_sums(lines.filter(F.col("batch") == load), path, load)
        arrivals = typed.select("file_name", "arrived_at", F.lit(load).alias("load")).distinct()
        write_batch(arrivals, f"{path}/{'arrivals' if whole else 'pending'}", load)
    finally:
        typed.unpersist()


def publish_arrivals(spark: SparkSession, path: str) -> None:
    """Show the lines of all pending arrivals, which are whole by now.

    One file names them all, so a reader sees either every new copy or none.
    """
    new = _arrivals(spark, path, "pending").join(_arrivals(spark, path), ARRIVAL_KEY, "left_anti")
    last = new.agg(F.max("load")).first()[0]
    if last is not None:
        write_batch(new.coalesce(1), f"{path}/arrivals", f"{last}-published")


def _shown(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """The rows of the initial table and of each file's latest arrival."""
    arrivals = _arrivals(spark, path)
    latest = arrivals.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    shown = arrivals.join(latest, ["file_name", "arrived_at"], "left_semi").withColumnRenamed("load", "batch")
    delivered = others(rows, INITIAL).join(shown, ["file_name", "arrived_at", "batch"], "left_semi")
    return rows.filter(F.col("batch") == INITIAL).unionByName(delivered.select(*rows.columns))


def read_loaded_sales(spark: SparkSession, path: str) -> DataFrame:
    """The incremental sales table; load_id is the delivered file's name."""
    lines = _shown(spark, path, read_batches(spark, f"{path}/lines", LOADED_LINES))
    return lines.select(*SALES_COLUMNS, F.col("file_name").alias("load_id"))


def read_sums(spark: SparkSession, path: str) -> DataFrame:
    """Revenue (sp) and cost (cp) of the same table, per date, location, store
    and arrival, from what the loads stored; a replaced arrival drops out."""
    return _shown(spark, path, read_batches(spark, f"{path}/sums", SUMS)).select("date", "store_location", "store_id", "sp", "cp")


def read_sales_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Raw lines that loads set aside, with the first failing field."""
    return read_batches(spark, quarantine, QUARANTINE).drop("batch")
