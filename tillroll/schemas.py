"""Schemas of the stored tables and of the results."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
AMOUNT = T.DecimalType(10, 2)

# Header of a delivered sales CSV file, in file order.
RAW_SALES_HEADER = [
    "STORE_ID",
    "STORE_LOCATION",
    "PRODUCT_CATEGORY",
    "PRODUCT_ID",
    "MRP",
    "CP",
    "DISCOUNT",
    "SP",
    "DATE",
]

# The nine data columns of a sales line, lower-cased.
SALES_COLUMNS = [h.lower() for h in RAW_SALES_HEADER]
MONEY_COLUMNS = ["mrp", "cp", "discount", "sp"]

# One line of a delivered file: every cell still text.
RAW_SALES_TEXT = T.StructType([T.StructField(h, T.StringType(), True) for h in RAW_SALES_HEADER])

# A raw line together with the arrival it came with.
RAW_STORE_SALES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
        T.StructField("line_no", T.LongType(), False),
    ]
    + [T.StructField(c, T.StringType(), True) for c in SALES_COLUMNS]
)

# The clean nine-column sales table.
SALES = T.StructType(
    [
        T.StructField("store_id", T.StringType(), True),
        T.StructField("store_location", T.StringType(), True),
        T.StructField("product_category", T.StringType(), True),
        T.StructField("product_id", T.IntegerType(), True),
        T.StructField("mrp", MONEY, True),
        T.StructField("cp", MONEY, True),
        T.StructField("discount", MONEY, True),
        T.StructField("sp", MONEY, True),
        T.StructField("date", T.DateType(), True),
    ]
)

STORE_DELIVERIES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("run_date", T.DateType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
    ]
)

# The keyed purchase table.
TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType(), False),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("transaction_date", T.DateType(), True),
        T.StructField("amount", AMOUNT, True),
    ]
)

# A purchase topic record, as Kafka delivers it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("kafka_timestamp", T.TimestampType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# The four fields of a purchase message, read as text before validation.
MESSAGE_FIELDS = ["transaction_id", "customer_id", "transaction_date", "amount"]
MESSAGE_TEXT = T.StructType([T.StructField(f, T.StringType(), True) for f in MESSAGE_FIELDS])

# Long form of a daily profit report: both reports in one table.
PROFIT_REPORT = T.StructType(
    [
        T.StructField("report", T.StringType(), False),
        T.StructField("date", T.DateType(), True),
        T.StructField("group_key", T.StringType(), True),
        T.StructField("total_sp", T.DecimalType(28, 2), True),
        T.StructField("total_cp", T.DecimalType(28, 2), True),
        T.StructField("profit", T.DecimalType(29, 2), True),
    ]
)

# Long form of the three retention metrics.
RETENTION_METRICS = T.StructType(
    [
        T.StructField("metric", T.StringType(), False),
        T.StructField("cohort_month", T.StringType(), True),
        T.StructField("period", T.StringType(), True),
        T.StructField("customers", T.LongType(), True),
        T.StructField("rate", T.DoubleType(), True),
    ]
)
