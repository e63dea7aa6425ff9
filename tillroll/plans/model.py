"""The next-month return model over the stored purchase table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.return_model import monthly_examples, next_month_return_scores
from tillroll.sources.tables import read_table
from tillroll.workspace import new_run_folder


def next_month_return_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores, for every customer active in the latest month, the chance of
    buying again next month, with the model's held-out AUC and accuracy.

    The examples are written once to the run folder and read back, so the
    optimizer's passes read stored rows instead of recomputing the windows.
    """
    folder = f"{new_run_folder(spark, 'return_model')}/examples"
    monthly_examples(read_table(spark, tables_dir, "purchase_transactions")).write.parquet(folder)
    return next_month_return_scores(spark.read.parquet(folder))
