"""Streaming ingest of the purchase topic into the keyed purchase table.

Each micro-batch is decoded and validated.  Invalid records go to the
quarantine table with their reason (each record once, also across retries
and restarts).  Valid records are reduced to the first arrival of every
transaction id in the batch.  An id that the table started with keeps its row.
Any other id keeps the row of its first arrival, also when that record is read
after a later one: topic partitions are not read in the order of their
timestamps.  The row then names the batch whose row it replaces, and readers
leave the replaced row out, so a single write both adds and replaces.

The target is a Parquet folder partitioned by id bucket and by batch:
``batch=base`` holds the rows the table started with, and every micro-batch
writes its own partitions.  A bucket holds every 256th run of about a million
ids, so the number of folders does not grow with the ids.  The lookup of stored
ids reads only the buckets the batch touches (partition pruning) and, inside
them, only the batch's id span (Parquet statistics).  A retried batch overwrites
its own partitions and leaves them out of the lookup, so no id is ever stored
twice.  Replaying the topic with a fresh checkpoint adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.messages import ARRIVAL_ORDER, RECORD_KEY, first_arrivals, parse_messages
from tillroll.schemas import MESSAGE_FIELDS, TOPIC_RECORD, TRANSACTIONS
from tillroll.streaming.batches import batch_tag, others, read_batches, run_token, write_batch

QUARANTINE = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("kafka_timestamp", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)


# Neighbouring transaction ids that share a bucket, and the number of buckets.
ID_RUN = 1 << 20
ID_BUCKETS = 256

ARRIVAL = T.StructType([f for f in TOPIC_RECORD.fields if f.name in ARRIVAL_ORDER])
STORED = T.StructType(TRANSACTIONS.fields + ARRIVAL.fields + [T.StructField("replaces", T.StringType(), True)])
TARGET = T.StructType(
    STORED.fields + [T.StructField("id_bucket", T.IntegerType(), True), T.StructField("batch", T.StringType(), True)]
)
BASE = "base"
MERGED = "merged"
MERGES = T.StructType([T.StructField(c, T.StringType(), True) for c in ("old", "new")])


def id_bucket(column: str = "transaction_id") -> Column:
    """The target partition of an id."""
    return F.expr(f"cast(pmod(`{column}` div {ID_RUN}, {ID_BUCKETS}) as int)")


def write_target(rows: DataFrame, target: str, tag: str) -> None:
    """Write rows as batch ``tag``, replacing that batch's partitions only.

    Rows are gathered by bucket, and adaptive execution splits large buckets.
    """
    (
        rows.select(*STORED.fieldNames())
        .withColumn("id_bucket", id_bucket())
        .withColumn("batch", F.lit(tag))
        .hint("rebalance", "id_bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("id_bucket", "batch")
        .parquet(target)
    )


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """Every row ever stored, with its partition columns.

    Rows of merged batches count to the batch that holds them now, and ``replaces``
    names that batch too.
    """
    merged = merged_batches(spark, target)
    rows = spark.read.schema(TARGET).option("basePath", target).parquet(target)
    if merged is None:
        return rows
    if not merged:
        return rows.filter(~F.col("batch").startswith(MERGED))
    whole = F.col("batch").isin(sorted(set(merged.values()))) | ~F.col("batch").startswith(MERGED)
    now = F.create_map(*[F.lit(name) for pair in merged.items() for name in pair])
    return rows.filter(whole & ~F.col("batch").isin(list(merged))).withColumn(
        "replaces", F.coalesce(F.element_at(now, F.col("replaces")), F.col("replaces"))
    )


def current_rows(rows: DataFrame) -> DataFrame:
    """The rows of ``read_target`` that no later batch has replaced.

    No batch replaces a row that the table started with, so the join leaves those out.
    Rows of a merge replace none, so its files are not searched for replaced rows.
    """
    added = rows.filter(F.col("batch") != BASE)
    replacing = added.filter(~F.col("batch").startswith(MERGED) & F.col("replaces").isNotNull())
    replaced = replacing.select("transaction_id", F.col("replaces").alias("batch"))
    return rows.filter(F.col("batch") == BASE).unionByName(added.join(replaced, ["transaction_id", "batch"], "left_anti"))


def create_transaction_table(spark: SparkSession, target: str, initial: DataFrame | None = None) -> None:
    """Create the keyed purchase table unless it exists, holding ``initial``."""
    try:
        spark.read.parquet(target).schema
        return
    except AnalysisException:
        pass
    if initial is None or initial.isEmpty():
        # An empty table still needs its folder, so that readers find it.
        spark.createDataFrame([], STORED).write.mode("overwrite").parquet(f"{target}/id_bucket=0/batch={BASE}")
        return
    unknown = [F.lit(None).cast(f.dataType).alias(f.name) for f in STORED.fields[len(MESSAGE_FIELDS) :]]
    write_target(initial.select(*MESSAGE_FIELDS, *unknown), target, BASE)


def read_transaction_table(spark: SparkSession, target: str) -> DataFrame:
    """The purchase table: one row per transaction id."""
    return current_rows(read_target(spark, target)).select(*MESSAGE_FIELDS)


def merged_batches(spark: SparkSession, target: str) -> dict[str, str] | None:
    """The batch that now holds the rows of each merged batch, or None when no
    merge has ever begun.  One name for each batch, however large."""
    rows = read_batches(spark, f"{target}-merges", MERGES).collect()
    if not rows:
        return None
    found = {r.old: r.new for r in sorted((r for r in rows if r.old is not None), key=lambda r: r.new)}
    for old, new in found.items():
        while new in found:
            new = found[new]
        found[old] = new
    return found


class BatchMerger:
    """Merges the files of finished batches while readers and the ingest go on.

    A merge writes the current rows of all batches but the first into a new one,
    which no reader sees until one small file names the batches that it stands
    for.  From then on, readers take the new batch in place of those.  A merge
    that stops before that leaves the table as it was, and the next one writes
    the same batch again.  Merged files stay for readers that began before, and
    go with the next merge; only files of the ingest run ``token``, which owns
    the merger, and of its own merges are removed.

    Call ``merge`` between batches, for example as ``after_batch`` of the ingest.
    """

    def __init__(self, target: str, token: str):
        self.target, self.token = target, token
        self.unneeded: list[str] = []

    def merge(self, spark: SparkSession) -> None:
        added = read_target(spark, self.target).filter(F.col("batch") != BASE)
        rows = current_rows(added)
        old = [r.batch for r in added.select("batch").distinct().collect()]
        if len(old) < 2:
            self._remove(spark)
            return
        merged = merged_batches(spark, self.target)
        name = f"{MERGED}-{int(max(merged.values()).rsplit('-', 1)[1]) + 1 if merged else 0:09d}"
        if merged is None:
            # From now on, readers look whether a merge is complete.
            write_batch(spark.createDataFrame([(None, None)], MERGES), f"{self.target}-merges", "begun")
        write_target(rows.withColumn("replaces", F.lit(None).cast("string")), self.target, name)
        write_batch(spark.createDataFrame([(x, name) for x in old], MERGES).coalesce(1), f"{self.target}-merges", name)
        self._remove(spark)
        self.unneeded = [x for x in old if x.startswith((self.token, MERGED))]

    def _remove(self, spark: SparkSession) -> None:
        """Remove the files that the merge before this one made unneeded."""
        folder = spark._jvm.org.apache.hadoop.fs.Path(self.target)
        store = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        for batch in self.unneeded:
            pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{self.target}/id_bucket=*/batch={batch}")
            for found in store.globStatus(pattern):
                store.delete(found.getPath(), True)
        self.unneeded = []


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_batches(spark, quarantine, QUARANTINE).drop("batch")


class IngestMismatch(RuntimeError):
    """The purchase table or the quarantine does not hold what the topic says."""


def check_ingest(outcomes: DataFrame, before: int, target: str, quarantine: str) -> None:
    """Compare ``record_outcomes`` with the tables that the ingest wrote.

    Per topic partition, the table must hold as many rows as records were
    stored, and the quarantine as many as were set aside; the ``before`` rows
    that the table started with must still be there.
    """
    spark = outcomes.sparkSession
    rows = current_rows(read_target(spark, target)).groupBy((F.col("batch") == BASE).alias("old"), "kafka_partition").count()
    kept = rows.filter("old").agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    if kept != before:
        raise IngestMismatch(f"the purchase table started with {before} rows and now holds {kept} of them")
    found = rows.filter("not old").select("kafka_partition", F.col("count").alias("stored"), F.lit(0).alias("quarantined")).unionByName(
        read_quarantine(spark, quarantine).groupBy("kafka_partition").count()
        .select("kafka_partition", F.lit(0).alias("stored"), F.col("count").alias("quarantined"))
    )
    expected = outcomes.select("kafka_partition", (-F.col("stored")).alias("stored"), (-F.col("quarantined")).alias("quarantined"))
    differences = found.unionByName(expected).groupBy("kafka_partition").agg(F.sum("stored").alias("stored"), F.sum("quarantined").alias("quarantined"))
    wrong = differences.filter("stored <> 0 or quarantined <> 0").orderBy("kafka_partition").first()
    if wrong is not None:
        raise IngestMismatch(
            f"partition {wrong.kafka_partition}: {wrong.stored:+d} stored and {wrong.quarantined:+d} quarantined records against the topic"
        )


class IngestBatch:
    """The ``foreachBatch`` function of the ingest."""

    def __init__(
        self,
        target: str,
        quarantine: str,
        token: str,
        on_duplicate: str = "skip",
        after_batch: Callable[[SparkSession, int], None] | None = None,
    ):
        if on_duplicate not in ("skip", "fail"):
            raise ValueError(f"on_duplicate must be 'skip' or 'fail', not {on_duplicate!r}")
        self.target = target
        self.quarantine = quarantine
        self.token = token
        self.on_duplicate = on_duplicate
        self.after_batch = after_batch

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        tag = batch_tag(self.token, epoch_id)
        # A batch may come in one file or from few topic partitions: all cores decode it.
        spread = batch.hint("rebalance", "kafka_partition", "kafka_offset")
        parsed = parse_messages(spread, RECORD_KEY).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._quarantine(spark, parsed, tag)
            self._store(spark, parsed, tag)
        finally:
            parsed.unpersist()
        if self.after_batch is not None:
            self.after_batch(spark, epoch_id)

    def _quarantine(self, spark: SparkSession, parsed: DataFrame, tag: str) -> None:
        bad = parsed.filter(F.col("reason").isNotNull()).select(*RECORD_KEY, F.col("text").alias("value"), "reason")
        # Records quarantined before (by a replay of the same offsets) are
        # skipped; only the batch's offset range of the quarantine is read.
        bounds = bad.agg(F.min("kafka_offset").alias("lo"), F.max("kafka_offset").alias("hi")).first()
        if bounds is None or bounds.lo is None:
            write_batch(bad, self.quarantine, tag)
            return
        seen = (
            others(read_batches(spark, self.quarantine, QUARANTINE), tag)
            .filter(F.col("kafka_offset").between(bounds.lo, bounds.hi))
            .select("kafka_partition", "kafka_offset")
        )
        write_batch(bad.join(seen, ["kafka_partition", "kafka_offset"], "left_anti"), self.quarantine, tag)

    def stored_rows(self, spark: SparkSession, tag: str, buckets: list[int], lo: int, hi: int) -> DataFrame:
        """Rows of other batches, replaced ones too, within the given buckets
        (partition pruning) and between the ids ``lo`` and ``hi`` (Parquet statistics)."""
        return (
            others(read_target(spark, self.target), tag)
            .filter(F.col("id_bucket").isin(buckets))
            .filter(F.col("transaction_id").between(lo, hi))
        )

    def _store(self, spark: SparkSession, parsed: DataFrame, tag: str) -> None:
        decoded = parsed.filter(F.col("reason").isNull()).select(*RECORD_KEY, *MESSAGE_FIELDS)
        firsts = first_arrivals(decoded).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._store_firsts(spark, decoded, firsts, tag)
        finally:
            firsts.unpersist()

    def _store_firsts(self, spark: SparkSession, decoded: DataFrame, firsts: DataFrame, tag: str) -> None:
        # One row per bucket.
        touched = firsts.groupBy(id_bucket().alias("b")).agg(
            F.min("transaction_id").alias("lo"), F.max("transaction_id").alias("hi")
        ).collect()
        if not touched:
            return
        lo, hi = min(r.lo for r in touched), max(r.hi for r in touched)
        arrival = F.struct(*ARRIVAL_ORDER)
        stored = self.stored_rows(spark, tag, [r.b for r in touched], lo, hi).select(
            "transaction_id", arrival.alias("stored_arrival"), F.col("batch").alias("replaces")
        )
        if self.on_duplicate == "fail":
            repeated = decoded.groupBy("transaction_id").count().filter(F.col("count") > 1).limit(1).count()
            known = firsts.join(stored, "transaction_id", "left_semi").limit(1).count()
            if repeated or known:
                raise ValueError("duplicate transaction id in the topic")
        # A row is only ever replaced by an earlier arrival, so the earliest of an id's stored rows is its current one.
        order = F.row_number().over(Window.partitionBy("transaction_id").orderBy("stored_arrival"))
        current = firsts.join(stored, "transaction_id", "left").withColumn("n", order).filter("n = 1")
        earlier = (F.col("replaces") != BASE) & (arrival < F.col("stored_arrival"))
        new = current.filter(F.col("replaces").isNull() | earlier)
        write_target(new, self.target, tag)


def start_transaction_ingest(
    records: DataFrame,
    target: str,
    quarantine: str,
    checkpoint: str,
    on_duplicate: str = "skip",
    after_batch: Callable[[SparkSession, int], None] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the ingest of a stream of topic records; returns the query.

    ``records`` is a streaming DataFrame in the Kafka record layout (from
    ``sources.topic.subscribe_kafka`` or ``subscribe_folder``).  The target
    and quarantine are created if missing.  With ``available_now`` the query
    consumes what is there and stops; otherwise it runs on
    ``processing_time`` until stopped.
    """
    spark = records.sparkSession
    create_transaction_table(spark, target)
    handler = IngestBatch(target, quarantine, run_token(checkpoint), on_duplicate, after_batch)
    writer = records.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def kafka_transaction_ingest(
    spark: SparkSession,
    servers: str,
    topic_name: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    processing_time: str = "30 seconds",
):
    """Run the ingest continuously against a Kafka topic; returns the query.

    Needs the Kafka connector on the classpath.  The checkpoint records the
    consumed offsets, so a restarted job resumes where it stopped.
    """
    from tillroll.sources.topic import subscribe_kafka

    return start_transaction_ingest(
        subscribe_kafka(spark, servers, topic_name),
        target,
        quarantine,
        checkpoint,
        available_now=False,
        processing_time=processing_time,
    )
