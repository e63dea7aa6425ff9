"""Purchase messages: decoding, validation, deduplication and encoding.

A message value must be UTF-8 text holding one JSON object with the four
keys transaction_id, customer_id, transaction_date and amount (other keys
are ignored).  The fields are first read as text and then converted one by
one, so every field is checked even when a query later uses only some of
them.  A missing key is invalid, while an explicit JSON null in a field
other than the id is stored as null.

Arrival order is (kafka_timestamp, kafka_partition, kafka_offset); for every
transaction id the first arrival wins.  ``first_arrivals`` finds it with a
grouped ``min_by``, which aggregates partially on the map side, so an id
sent many times costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import iso_date, json_decimal, json_integer
from tillroll.operators.rows import rows_where
from tillroll.schemas import MESSAGE_FIELDS, MESSAGE_TEXT

RECORD_KEY = ["kafka_partition", "kafka_offset", "kafka_timestamp"]
ARRIVAL_ORDER = ["kafka_timestamp", "kafka_partition", "kafka_offset"]
PAYLOAD = ["customer_id", "transaction_date", "amount"]
STRICT_JSON = {
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "broken", "mode": "PERMISSIVE",
}

# A message in its usual form: one object with just the four keys, in order, and
# plain numbers.  It is strict JSON, whatever its values are.
USUAL_MESSAGE = (
    r'^\{"transaction_id": ?-?(0|[1-9][0-9]*), ?"customer_id": ?-?(0|[1-9][0-9]*), ?'
    r'"transaction_date": ?"[0-9-]*", ?"amount": ?-?(0|[1-9][0-9]*)(\.[0-9]+)?\}\z'
)


def _reason(usual: Column, text: Column, keys: Column, raw: Column) -> Column:
    # Spark's JSON functions stop at the end of the first value.  Inside an
    # array, a second value shows in the length, and text that breaks the
    # object off shows as a lost last member.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    framed = F.try_parse_json(F.concat(F.lit('{"v":['), text, F.lit('],"end":1}')))
    strict = F.try_variant_get(framed, "$.end", "int") == 1
    # An object that repeats a key is valid, but no variant holds it.  With
    # options set, Spark's reader is as strict, and reads every field.
    repeats = F.size(F.array_distinct(keys)) < F.size(keys)
    read = F.from_json(text, "transaction_id string, broken string", STRICT_JSON)
    repeats &= F.coalesce(read.isNotNull() & read["broken"].isNull(), F.lit(False))
    closes = F.regexp_like(text, F.lit(r"\}[ \t\n\r]*\z"))
    is_object = F.coalesce(
        text.isNotNull() & F.is_valid_utf8(text) & keys.isNotNull() & closes & alone & (F.coalesce(strict, F.lit(False)) | repeats),
        F.lit(False),
    )
    has_keys = F.coalesce(
        F.array_contains(keys, "transaction_id")
        & F.array_contains(keys, "customer_id")
        & F.array_contains(keys, "transaction_date")
        & F.array_contains(keys, "amount"),
        F.lit(False),
    )
    unreadable = F.lit(False)
    for field in MESSAGE_FIELDS:
        unreadable |= raw[field].isNotNull() & F.col(field).isNull()
    return (
        F.when(usual, F.when(unreadable, F.lit("bad_value")))
        .when(~is_object, F.lit("not_json"))
        .when(~has_keys, F.lit("missing_key"))
        .when(raw["transaction_id"].isNull(), F.lit("null_id"))
        .when(unreadable, F.lit("bad_value"))
    )


def parse_messages(records: DataFrame, keep: list[str] = RECORD_KEY) -> DataFrame:
    """Parse every record; adds the typed four fields, ``text`` and ``reason``
    (null for a valid record).

    Most messages have the usual form, so only the others are looked at closely.
    """
    text = F.col("value").cast("string")
    parsed = records.select(
        *keep,
        text.alias("text"),
        F.coalesce(text.rlike(USUAL_MESSAGE), F.lit(False)).alias("_usual"),
        F.from_json(text, MESSAGE_TEXT).alias("_raw"),
    )
    raw, usual = F.col("_raw"), F.col("_usual")
    typed = parsed.select(
        *keep,
        "text",
        "_usual",
        "_raw",
        F.when(~usual, F.json_object_keys("text")).alias("_keys"),
        json_integer(raw["transaction_id"]).alias("transaction_id"),
        json_integer(raw["customer_id"]).alias("customer_id"),
        iso_date(raw["transaction_date"]).alias("transaction_date"),
        json_decimal(raw["amount"]).alias("amount"),
    )
    return typed.select(*keep, "text", *MESSAGE_FIELDS, _reason(usual, F.col("text"), F.col("_keys"), raw).alias("reason"))


def decode_transactions(records: DataFrame, keep: list[str] = RECORD_KEY, on_error: str = "drop") -> DataFrame:
    """The valid records as typed transaction rows (exact re-deliveries each
    give a row).

    ``on_error="drop"`` leaves invalid records out (``quarantine_messages``
    lists them); ``on_error="fail"`` fails the job at the first invalid
    record, as a consumer without error handling stops.
    """
    parsed = parse_messages(records, keep).select(*keep, *MESSAGE_FIELDS, "reason")
    if on_error == "drop":
        return rows_where(parsed, lambda r: r["reason"].isNull()).select(*keep, *MESSAGE_FIELDS)
    if on_error != "fail":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")

    def keep_or_fail(row: Column) -> Column:
        message = F.concat(F.lit("invalid purchase message: "), row["reason"])
        return F.when(row["reason"].isNotNull(), F.raise_error(message)).otherwise(F.lit(True))

    return rows_where(parsed, keep_or_fail).select(*keep, *MESSAGE_FIELDS)


def quarantine_messages(records: DataFrame, keep: list[str] = RECORD_KEY) -> DataFrame:
    """The invalid records, with the value as text and the first reason that
    applies: not_json, missing_key, null_id or bad_value."""
    parsed = parse_messages(records, keep).select(*keep, F.col("text").alias("value"), "reason")
    return rows_where(parsed, lambda r: r["reason"].isNotNull())


def first_arrivals(decoded: DataFrame) -> DataFrame:
    """One row per transaction id: the payload of its first arrival, and when
    and where it arrived."""
    order = F.struct(*ARRIVAL_ORDER)
    firsts = decoded.groupBy("transaction_id").agg(F.min_by(F.struct(*PAYLOAD, *ARRIVAL_ORDER), order).alias("p"))
    return firsts.select("transaction_id", *[F.col("p")[c].alias(c) for c in PAYLOAD + ARRIVAL_ORDER])


def new_transactions(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """First arrivals of the ids not yet stored: what an ingest appends."""
    firsts = first_arrivals(decoded).select("transaction_id", *PAYLOAD)
    return firsts.join(stored.select("transaction_id"), "transaction_id", "left_anti")


def table_after_ingest(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored table plus the new transactions."""
    cols = ["transaction_id", *PAYLOAD]
    return stored.select(*cols).unionByName(new_transactions(decoded, stored).select(*cols))


def record_outcomes(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """What becomes of the records of each topic partition in an ingest.

    ``parsed`` comes from ``parse_messages``, and ``stored`` is the purchase
    table before the ingest.  Per kafka_partition: last_offset, records, and how
    many of them are stored (the first arrival of a new id), already_stored,
    repeated (a later arrival of a new id) or quarantined.  Records are counted
    per id and partition first, so an id sent very often is a few rows.
    """
    valid = F.col("reason").isNull()
    counts = parsed.groupBy("kafka_partition", valid.alias("valid"), F.when(valid, F.col("transaction_id")).alias("transaction_id")).agg(
        F.count(F.lit(1)).alias("records"), F.max("kafka_offset").alias("last_offset"), F.min(F.struct(*ARRIVAL_ORDER)).alias("first")
    )
    known = stored.select("transaction_id", F.lit(True).alias("known"))
    outcome = counts.join(known, "transaction_id", "left").withColumn(
        "earliest", F.min("first").over(Window.partitionBy("valid", "transaction_id", F.when(~F.col("valid"), F.col("kafka_partition"))))
    )
    new = F.col("valid") & F.col("known").isNull()
    stored_now = F.when(new & (F.col("first") == F.col("earliest")), F.lit(1)).otherwise(F.lit(0))

    def total(column: Column, name: str) -> Column:
        return F.sum(column).cast("bigint").alias(name)

    return outcome.groupBy("kafka_partition").agg(
        F.max("last_offset").alias("last_offset"),
        total(F.col("records"), "records"),
        total(stored_now, "stored"),
        total(F.when(F.col("valid") & F.col("known"), F.col("records")).otherwise(0), "already_stored"),
        total(F.when(new, F.col("records") - stored_now).otherwise(0), "repeated"),
        total(F.when(~F.col("valid"), F.col("records")).otherwise(0), "quarantined"),
    )


def conflicting_payloads(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """Transaction ids carried with two or more distinct payloads, counting
    the valid messages and the stored row (null equal to null)."""
    payload = F.struct(*PAYLOAD)
    sent = decoded.groupBy("transaction_id", payload.alias("payload")).agg(F.count(F.lit(1)).alias("messages"))
    kept = stored.select("transaction_id", payload.alias("stored_payload"), F.lit(True).alias("known"))
    known = F.coalesce(F.max("known"), F.lit(False))
    agrees = F.max(F.col("payload").eqNullSafe(F.col("stored_payload")))
    return (
        sent.join(kept, "transaction_id", "left")
        .groupBy("transaction_id")
        .agg(
            F.sum("messages").cast("bigint").alias("messages"),
            (F.count(F.lit(1)) + F.when(known & ~agrees, 1).otherwise(0)).cast("bigint").alias("payloads"),
            known.alias("stored"),
        )
        .filter(F.col("payloads") >= 2)
    )


def cohort_moves(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Customers whose cohort month changes when ``added`` rows join the table.

    One pass over both: per customer, the earliest stored date and the
    earliest date overall.  Customers seen only in ``added`` have a null old
    cohort.
    """
    both = stored.select("customer_id", "transaction_date", F.lit(True).alias("old")).unionByName(
        added.select("customer_id", "transaction_date", F.lit(False).alias("old"))
    )
    firsts = (
        both.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min(F.when(F.col("old"), F.col("transaction_date"))).alias("old_first"),
            F.min("transaction_date").alias("new_first"),
        )
    )
    old = F.date_format("old_first", "yyyy-MM")
    new = F.date_format("new_first", "yyyy-MM")
    return firsts.select(
        "customer_id", old.alias("old_cohort_month"), new.alias("new_cohort_month")
    ).filter(~F.col("old_cohort_month").eqNullSafe(F.col("new_cohort_month")))


def encode_transactions(tx: DataFrame) -> DataFrame:
    """One unkeyed message per row: a UTF-8 JSON object with the four fields,
    nulls written as explicit JSON nulls."""
    body = F.to_json(F.struct(*MESSAGE_FIELDS), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
    return tx.select(F.lit(None).cast("binary").alias("key"), body.cast("binary").alias("value"))


def append_lag(decoded: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How long purchases take to reach the topic, per month of append time
    (append dates are taken in the session time zone).

    For valid messages with a purchase date: the number of messages and the
    minimum, quartiles and maximum of the days between purchase date and
    append time.  Quartiles come from ``percentile_approx`` sketches, which
    stay the same size however many messages a month holds; their rank error
    is at most ``1 / accuracy``.  Late purchases move customers between
    cohorts, so this shows how far back dashboards get restated.
    """
    dated = decoded.filter(F.col("transaction_date").isNotNull()).select(
        F.date_format("kafka_timestamp", "yyyy-MM").alias("append_month"),
        F.datediff(F.to_date("kafka_timestamp"), "transaction_date").alias("lag_days"),
    )
    quartiles = F.percentile_approx("lag_days", [0.25, 0.5, 0.75], accuracy)
    return (
        dated.groupBy("append_month")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("lag_days").alias("min_lag_days"),
            quartiles.alias("q"),
            F.max("lag_days").alias("max_lag_days"),
        )
        .select(
            "append_month",
            "messages",
            "min_lag_days",
            F.col("q")[0].alias("p25_lag_days"),
            F.col("q")[1].alias("median_lag_days"),
            F.col("q")[2].alias("p75_lag_days"),
            "max_lag_days",
        )
    )


def cohort_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per cohort month, how many cohort-retention cells an ingest restates.

    ``before`` and ``after`` are cohort retention tables (cohort_month,
    transaction_month, customers, retention_rate).  A cell changes when it
    appears or disappears, or its customers or rate differ; a null month is
    a cell like any other.  Both inputs are small (one row per pair of
    months), so the full outer join costs nothing.
    """
    a = before.select(
        F.col("cohort_month").alias("a_cohort"), F.col("transaction_month").alias("a_month"),
        F.struct("customers", "retention_rate").alias("a_cell"),
    )
    b = after.select(
        F.col("cohort_month").alias("b_cohort"), F.col("transaction_month").alias("b_month"),
        F.struct("customers", "retention_rate").alias("b_cell"),
    )
    same_cell = F.col("a_cohort").eqNullSafe(F.col("b_cohort")) & F.col("a_month").eqNullSafe(F.col("b_month"))
    pairs = a.join(b, same_cell, "full")
    changed = ~F.coalesce(F.col("a_cell").eqNullSafe(F.col("b_cell")), F.lit(False))
    return (
        pairs.groupBy(F.coalesce("b_cohort", "a_cohort").alias("cohort_month"))
        .agg(
            F.count("a_cell").alias("cells_before"),
            F.count("b_cell").alias("cells_after"),
            F.count_if(changed).cast("bigint").alias("changed_cells"),
        )
        .orderBy("cohort_month")
    )
