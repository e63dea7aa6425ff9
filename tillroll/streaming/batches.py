"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"


# Characters Spark escapes as %XX in partition folder names.
_PATH_SPECIAL = set('"#%\'*/:=?\\\x7f{[]^') | {chr(c) for c in range(1, 32)}

# Folder name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_dir(column: str, value: str | None) -> str:
    """Folder name of one partition value, escaped the way Spark escapes it."""
    if value is None:
        return f"{column}={NULL_PARTITION}"
    escaped = "".join(f"%{ord(ch):02X}" if ch in _PATH_SPECIAL else ch for ch in value)
    return f"{column}={escaped}"


def run_token(checkpoint: str) -> str:
    """A random name for the batches of one checkpoint, kept inside its folder.

    It stays the same for every restart from the checkpoint.  When the folder
    is emptied and used again, the new run gets a new name, so its batches
    never replace those of the run before.
    """
    spark = SparkSession.active()
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/batch-name")
    store = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not store.exists(path):
        out = store.create(path, False)
        out.writeUTF(uuid.uuid4().hex[:12])
        out.close()
    stored = store.open(path)
    try:
        return stored.readUTF()
    finally:
        stored.close()


def batch_tag(token: str, epoch_id: int) -> str:
    return f"{token}-{epoch_id:010d}"


def write_batch(df: DataFrame, root: str, tag: str) -> None:
    """Replace the partition of one micro-batch below ``root``."""
    df.write.mode("overwrite").parquet(f"{root}/{partition_dir(BATCH, tag)}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All micro-batch partitions below ``root``, with the ``batch`` column."""
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.StringType(), True)])
    try:
        return spark.read.schema(full).option("basePath", root).parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], full)


def others(df: DataFrame, tag: str) -> DataFrame:
    """Rows of every batch but ``tag`` (pruned to partitions, not scanned)."""
    return df.filter(F.col(BATCH) != tag)


def table_stream(spark: SparkSession, path: str, schema: T.StructType, batch_bytes: int = 64 << 30) -> DataFrame:
    """Stream a stored Parquet table, whether a folder or a single file, about
    ``batch_bytes`` of files in a micro-batch."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", str(batch_bytes))
    stored = spark._jvm.org.apache.hadoop.fs.Path(path)
    if stored.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(stored).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)
