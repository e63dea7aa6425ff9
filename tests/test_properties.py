"""Generated purchase and sales tables: DataFrame plans against plain SQL.

The tables mix unknown customers and dates, gaps, repeats on one day, and a
customer who makes a large share of all purchases.
"""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tillroll.operators import profit as PR
from tillroll.operators import retention as R
from tillroll.plans import retention as P
from tillroll.plans import sales as S
from tillroll.schemas import SALES, TRANSACTIONS

DAYS = [dt.date(2023, 11, 1) + dt.timedelta(days=d) for d in range(0, 200, 3)]

purchase = st.tuples(
    st.one_of(st.none(), st.sampled_from([1, 1, 1, 1, 2, 3, 4, 5, 6])),
    st.one_of(st.none(), st.sampled_from(DAYS)),
    st.one_of(st.none(), st.integers(min_value=0, max_value=500)),
)

RETENTION_CASES = [
    (R.active_customer_months, P.ACTIVE_CUSTOMER_MONTHS_SQL, False),
    (R.next_month_activity, P.NEXT_MONTH_ACTIVITY_SQL, False),
    (R.retention_counts, P.RETENTION_COUNTS_SQL, False),
    (R.mom_retention, P.MOM_RETENTION_SQL, True),
    (R.first_purchases, P.FIRST_PURCHASES_SQL, False),
    (lambda tx: R.assign_cohorts(tx, R.known_first_purchases(tx)), P.ASSIGN_COHORTS_SQL, False),
    (R.cohort_sizes, P.COHORT_SIZES_SQL, False),
    (lambda tx: R.attach_cohort_sizes(tx, R.known_first_purchases(tx)), P.ATTACH_COHORT_SIZES_SQL, False),
    (R.cohort_activity, P.COHORT_ACTIVITY_SQL, False),
    (R.cohort_retention, P.COHORT_RETENTION_SQL, True),
    (R.monthly_purchase_counts, P.MONTHLY_PURCHASE_COUNTS_SQL, False),
    (R.repeat_buyer_counts, P.REPEAT_BUYER_COUNTS_SQL, False),
    (R.repurchase_rate, P.REPURCHASE_RATE_SQL, True),
    (R.monthly_customer_movements, P.MONTHLY_CUSTOMER_MOVEMENTS_SQL, True),
    (R.repurchase_timing, P.REPURCHASE_TIMING_SQL, True),
]


def _purchases(spark, rows):
    full = [(i, c, d, None if a is None else decimal.Decimal(a)) for i, (c, d, a) in enumerate(rows)]
    arrow = pa.Table.from_pylist(
        [dict(zip(TRANSACTIONS.fieldNames(), r)) for r in full],
        schema=pa.schema(
            [("transaction_id", pa.int64()), ("customer_id", pa.int64()), ("transaction_date", pa.date32()),
             ("amount", pa.decimal128(10, 2))]
        ),
    )
    con = duckdb.connect()
    con.register("purchase_transactions", arrow)
    return spark.createDataFrame(full, TRANSACTIONS), con


@pytest.mark.slow
@settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(purchase, min_size=1, max_size=60))
def test_retention_metrics_equal_sql(spark, rows):
    tx, con = _purchases(spark, rows)
    for transform, sql, ordered in RETENTION_CASES:
        assert_same_rows(transform(tx), con, sql, ordered=ordered)


sale = st.tuples(
    st.sampled_from(["S1", "S1", "S1", "s1", "S2", None]),
    st.sampled_from(["Oakmere", "OAKMERE", "Kessel Bay", ""]),
    st.sampled_from(DAYS[:5]),
    st.one_of(st.none(), st.integers(min_value=-500, max_value=5000)),
    st.one_of(st.none(), st.integers(min_value=-500, max_value=5000)),
)


@pytest.mark.slow
@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(sale, min_size=1, max_size=40))
def test_profit_reports_equal_sql(spark, rows):
    def cents(v):
        return None if v is None else decimal.Decimal(v) / 100

    full = [(sid, loc, "c", 1, decimal.Decimal(1), cents(cp), decimal.Decimal(0), cents(sp), d) for sid, loc, d, sp, cp in rows]
    sales = spark.createDataFrame(full, SALES)
    arrow = pa.Table.from_pylist(
        [dict(zip(SALES.fieldNames(), r)) for r in full],
        schema=pa.schema(
            [("store_id", pa.string()), ("store_location", pa.string()), ("product_category", pa.string()),
             ("product_id", pa.int32()), ("mrp", pa.decimal128(18, 2)), ("cp", pa.decimal128(18, 2)),
             ("discount", pa.decimal128(18, 2)), ("sp", pa.decimal128(18, 2)), ("date", pa.date32())]
        ),
    )
    con = duckdb.connect()
    con.register("loaded_store_sales", arrow)
    assert_same_rows(PR.location_profit(sales), con, S.LOCATION_DAILY_PROFIT_SQL, ordered=True)
    assert_same_rows(PR.store_profit(sales), con, S.STORE_DAILY_PROFIT_SQL, ordered=True)
    assert_same_rows(PR.ranked_store_profit(sales), con, S.RANKED_STORE_PROFIT_SQL, ordered=True)
    assert_same_rows(PR.profit_reports(sales), con, S.PROFIT_REPORTS_LONG_SQL)


# Made-up message payloads for the test: well-formed, oddly written and broken.
json_number = st.sampled_from(["0", "7", "-3", "12.5", "12.50", "1e2", "1E-2", "007", "99999999999999999999", "1.005", "2.675"])
json_value = st.one_of(
    json_number,
    json_number.map(lambda n: f'"{n}"'),
    st.sampled_from(['"2024-02-29"', '"2024-02-30"', '"02/29/2024"', '"2023-13-01"', '"x"', "null", "true", "[1]", '{"a": 1}', '""']),
)
payload = st.one_of(
    st.dictionaries(
        st.sampled_from(["transaction_id", "customer_id", "transaction_date", "amount", "note"]),
        json_value,
        max_size=5,
    ).map(lambda d: "{" + ", ".join(f'"{k}": {v}' for k, v in d.items()) + "}"),
    st.sampled_from(["", "{", "[]", "null", "42", '"text"', ' {"transaction_id": 1, "customer_id": 2, "transaction_date": "2024-01-01", "amount": 3}\n']),
)


@pytest.mark.slow
@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.one_of(st.none(), payload), min_size=1, max_size=40))
def test_message_decoding_equals_sql(spark, values):
    from tillroll.operators import messages as M
    from tillroll.plans import messages as MP
    from tillroll.schemas import TOPIC_RECORD

    t0 = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("purchases", i % 3, i, t0 + dt.timedelta(minutes=i), None, None if v is None else v.encode("utf-8"))
        for i, v in enumerate(values)
    ]
    records = spark.createDataFrame(rows, TOPIC_RECORD)
    arrow = pa.Table.from_pylist(
        [dict(zip(TOPIC_RECORD.fieldNames(), r)) for r in rows],
        schema=pa.schema(
            [("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
             ("kafka_timestamp", pa.timestamp("us", tz="UTC")), ("key", pa.binary()), ("value", pa.binary())]
        ),
    )
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("purchase_messages", arrow)
    assert_same_rows(M.decode_transactions(records), con, MP.DECODE_TRANSACTION_MESSAGES_SQL)
    assert_same_rows(M.quarantine_messages(records), con, MP.QUARANTINE_BAD_MESSAGES_SQL)
