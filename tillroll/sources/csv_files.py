"""CSV files: delivered raw sales files, the clean hand-off file and reports.

Options shared by every writer and reader keep text exact in both
directions: fields with commas, quotes or line breaks are quoted, quotes are
doubled, white space at the ends of a field is kept, a null is an empty
field and an empty string is a quoted empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import RAW_SALES_HEADER, RAW_SALES_TEXT, SALES, SALES_COLUMNS

WRITE_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# Spark's reader cannot tell a quoted empty field from a null when both map
# to the empty text, so a quoted empty field is read as this private-use
# marker first and turned back into the empty string.
EMPTY_MARK = "\ue000\ue001"

READ_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
    "multiLine": "true",
    "mode": "FAILFAST",
}


def _restore_empty(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(
        *[
            F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read CSV files with a fixed schema.

    With a header, ``enforceSchema`` is off, so a file whose header names or
    order differ from the schema is rejected instead of bound by position.
    """
    reader = spark.read.schema(schema).options(**READ_OPTIONS)
    if header:
        reader = reader.option("header", "true").option("enforceSchema", "false")
    df = reader.csv(path)
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return _restore_empty(df, text)


def with_line_numbers(df: DataFrame, out: str = "line_no", file_column: str | None = None) -> DataFrame:
    """Number the rows of every file from 1, in file order.

    Files are read whole (multi-line CSV cannot be split), and a task reads
    the files of its partition one after the other, so a row's position in
    its file is its running id minus the first running id of that file.  The
    first ids come from a small per-file aggregate joined back, which needs
    no sort and no shuffle of the rows.  ``df`` must come straight from a
    file read; ``file_column`` names a column that already holds the file
    path (otherwise the path is taken from the file metadata).
    """
    if file_column:
        tagged = df.withColumnRenamed(file_column, "_file")
    else:
        tagged = df.withColumn("_file", F.col("_metadata.file_path"))
    tagged = tagged.withColumn("_row", F.monotonically_increasing_id())
    firsts = tagged.groupBy("_file").agg(F.min("_row").alias("_first"))
    numbered = (
        tagged.join(firsts, "_file")
        .withColumn(out, F.col("_row") - F.col("_first") + 1)
        .drop("_row", "_first")
    )
    return numbered.withColumnRenamed("_file", file_column) if file_column else numbered


# -- raw sales files --------------------------------------------------------


def landed_sales_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream delivered sales CSV files from a landing folder.

    Every arrival is dropped into its own sub-folder of ``landing_dir`` (a
    re-delivered file keeps its name, and the stream source tracks files by
    path).  Each row carries the delivered file's name, its arrival time
    (the file's modification time) and its path in ``_file``; line numbers
    are added per micro-batch with ``with_line_numbers``.
    """
    stream = (
        spark.readStream.schema(RAW_SALES_TEXT)
        .options(**READ_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "false")
        .csv(f"{landing_dir.rstrip('/')}/*")
    )
    return _restore_empty(stream, RAW_SALES_HEADER).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        *[F.col(h).alias(h.lower()) for h in RAW_SALES_HEADER],
        F.col("_metadata.file_path").alias("_file"),
    )


def read_raw_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered sales CSV files: nine text columns named by the header."""
    df = read_csv(spark, path, RAW_SALES_TEXT)
    return df.select(*[F.col(h).alias(h.lower()) for h in RAW_SALES_HEADER])


def write_raw_sales_files(raw: DataFrame, folder: str) -> None:
    """Write every arrival of a raw sales table as one headed CSV file.

    Rows are shuffled by arrival, so each arrival lands in exactly one task
    and becomes one file, with its lines in line order.  The arrival is kept
    in the folder names (``file_name=.../arrived_us=...``).
    """
    arrival = ["file_name", "arrived_us"]
    (
        raw.select(
            "file_name",
            F.unix_micros("arrived_at").alias("arrived_us"),
            "line_no",
            *[F.col(c).alias(h) for c, h in zip(SALES_COLUMNS, RAW_SALES_HEADER)],
        )
        .repartition(*arrival)
        .sortWithinPartitions(*arrival, "line_no")
        .drop("line_no")
        .write.mode("overwrite")
        .options(**WRITE_OPTIONS)
        .option("header", "true")
        .partitionBy(*arrival)
        .csv(folder)
    )


def read_raw_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files written by ``write_raw_sales_files`` with the all-text
    schema, restoring file_name, arrived_at and line_no."""
    stored = T.StructType([*RAW_SALES_TEXT, T.StructField("file_name", T.StringType()), T.StructField("arrived_us", T.LongType())])
    df = read_csv(spark, folder, stored)
    df = with_line_numbers(df.select(*[F.col(h).alias(h.lower()) for h in RAW_SALES_HEADER], "file_name", "arrived_us"))
    return df.select(
        "file_name",
        F.timestamp_micros(F.col("arrived_us").cast("bigint")).alias("arrived_at"),
        "line_no",
        *SALES_COLUMNS,
    )


# -- clean sales hand-off file ----------------------------------------------


def write_clean_sales(sales: DataFrame, path: str) -> None:
    """Write clean sales lines as headed CSV, replacing what ``path`` held."""
    sales.select(*SALES_COLUMNS).write.mode("overwrite").options(**WRITE_OPTIONS).option("header", "true").csv(path)


def read_clean_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the clean hand-off CSV with the typed nine-column schema."""
    return read_csv(spark, path, SALES)


# -- reports ----------------------------------------------------------------


def write_report(report: DataFrame, path: str, keys: list[str]) -> None:
    """Write a report as one headed CSV file in key order, replacing the old one.

    The sort is distributed; only the final write of the already ordered
    rows happens in one task, because readers expect a single file.
    """
    (
        report.orderBy(*keys)
        .coalesce(1)
        .write.mode("overwrite")
        .options(**WRITE_OPTIONS)
        .option("header", "true")
        .csv(path)
    )


def export_ranked_report(report: DataFrame, path: str) -> None:
    """Write already ordered rows as one header-less CSV file.

    Fails, leaving the existing export unchanged, when ``path`` exists.
    """
    report.coalesce(1).write.mode("errorifexists").options(**WRITE_OPTIONS).option("header", "false").csv(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read a report file back, numbering its data lines from 1."""
    return with_line_numbers(read_csv(spark, path, schema, header=header)).drop("_file")
