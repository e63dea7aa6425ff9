"""Streaming ingest of delivered raw sales files, and running profit reports.

``ingest_sales_lines`` loads every arrival of a raw sales file exactly once into
the incremental sales table, which shows the lines of each file's latest
arrival.  The result does not depend on how arrivals, or the lines of one
arrival, are split into micro-batches, nor on the order of the batches.  New
copies show once everything available is loaded, so never in part.

``start_running_profit`` keeps per-batch partial sums of revenue and cost per
(date, location, store).  Sums add up across batches, so the daily reports
are the sum of all partials, late lines for old days included, and a retried
batch simply overwrites its own partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.cleaning import typed_sales, valid_sales
from tillroll.operators.profit import REPORTS, TOTAL, with_profit
from tillroll.sources import sales_table
from tillroll.sources.csv_files import landed_sales_stream, with_line_numbers
from tillroll.streaming.batches import batch_tag, read_batches, run_token, write_batch

PARTIAL_SUMS = T.StructType(
    [
        T.StructField("date", T.DateType(), True),
        T.StructField("store_location", T.StringType(), True),
        T.StructField("store_id", T.StringType(), True),
        T.StructField("sp", T.DecimalType(28, 2), True),
        T.StructField("cp", T.DecimalType(28, 2), True),
    ]
)


class SalesFileBatch:
    """The ``foreachBatch`` function of the file ingest."""

    def __init__(self, table: str, quarantine: str, token: str):
        self.table, self.quarantine, self.token = table, quarantine, token

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if "line_no" not in batch.columns:
            # Lines of landed CSV files: number them per file.  Each file is
            # read whole by one task, so the batch is already spread by file.
            batch = with_line_numbers(batch, "line_no", "_file").drop("_file")
        load = batch_tag(self.token, epoch_id)
        sales_table.load_sales(batch, self.table, self.quarantine, self.token, load, whole=False)


def ingest_sales_lines(lines: DataFrame, table: str, quarantine: str, checkpoint: str) -> None:
    """Ingest a stream of raw sales lines (file_name, arrived_at, line_no and
    the nine text columns, or ``_file`` in place of line_no) into the
    incremental sales table, until everything available is loaded."""
    handler = SalesFileBatch(table, quarantine, run_token(checkpoint))
    query = (
        lines.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    sales_table.publish_arrivals(lines.sparkSession, table)


class ProfitBatch:
    """The ``foreachBatch`` function of the running profit reports."""

    def __init__(self, partials: str, token: str):
        self.partials, self.token = partials, token

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        good = valid_sales(typed_sales(batch, []), [])
        sums = good.groupBy("date", "store_location", "store_id").agg(
            F.sum("sp").cast(TOTAL).alias("sp"), F.sum("cp").cast(TOTAL).alias("cp")
        )
        write_batch(sums, self.partials, batch_tag(self.token, epoch_id))


def start_running_profit(lines: DataFrame, partials: str, checkpoint: str):
    """Keep partial sums of a stream of raw sales lines; returns the query."""
    handler = ProfitBatch(partials, run_token(checkpoint))
    return (
        lines.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def running_profit_report(spark: SparkSession, partials: str, report: str) -> DataFrame:
    """The daily report ('location' or 'store') over all partial sums so far."""
    key, (sp, cp, profit) = REPORTS[report]
    sums = read_batches(spark, partials, PARTIAL_SUMS).groupBy("date", key).agg(
        F.sum("sp").cast(TOTAL).alias(sp), F.sum("cp").cast(TOTAL).alias(cp)
    )
    return with_profit(sums, sp, cp, profit).orderBy("date", key)


def ingest_arrived_files(
    spark: SparkSession, landing_dir: str, table: str, quarantine: str, checkpoint: str, initial=None
):
    """Ingest every file that has arrived in ``landing_dir`` since the last
    run, exactly once, into the incremental sales table (created with
    ``initial`` rows if missing).  Run it after each delivery, or on a
    schedule; the checkpoint makes a rerun skip files already ingested."""
    sales_table.create_loaded_sales_table(spark, table, initial)
    ingest_sales_lines(landed_sales_stream(spark, landing_dir), table, quarantine, checkpoint)
    return sales_table.read_loaded_sales(spark, table)
