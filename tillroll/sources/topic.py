"""The purchase topic: Kafka in production, a folder of files offline.

Offline, a topic is a folder.  Records in the Kafka record layout (topic,
kafka_partition, kafka_offset, kafka_timestamp, key, value) are stored as
Parquet files, one file set per append, and a file stream over the folder
delivers them to Structured Streaming in the order they were appended.
Published messages can also go to a JSON-lines folder, one object per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import TOPIC_RECORD


def publish_json_lines(messages: DataFrame, folder: str) -> None:
    """Write message values as JSON lines, one record per line."""
    messages.select(F.col("value").cast("string").alias("value")).write.mode("overwrite").text(folder)


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a JSON-lines folder back as records with a binary value."""
    return spark.read.text(folder).select(F.col("value").cast("binary").alias("value"))


def publish_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send unkeyed messages to a Kafka topic (needs the Kafka connector)."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def subscribe_kafka(spark: SparkSession, servers: str, topic: str, batch_records: int = 100_000_000) -> DataFrame:
    """Stream a Kafka topic from its earliest offset (needs the Kafka connector),
    at most ``batch_records`` in a micro-batch.

    The record columns are renamed to the offline layout.
    """
    stream = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", str(batch_records))
        .load()
    )
    return stream.select(
        "topic",
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        "key",
        "value",
    )


def append_records(records: DataFrame, folder: str) -> None:
    """Append records in the Kafka layout to an offline topic folder."""
    records.select(*TOPIC_RECORD.fieldNames()).write.mode("append").parquet(folder)


def subscribe_folder(spark: SparkSession, folder: str, batch_bytes: int = 64 << 30) -> DataFrame:
    """Stream an offline topic folder, oldest files first, about ``batch_bytes``
    of files in a micro-batch."""
    return spark.readStream.schema(TOPIC_RECORD).option("maxBytesPerTrigger", str(batch_bytes)).parquet(folder)
