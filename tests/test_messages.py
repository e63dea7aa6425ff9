"""Purchase messages: decoding, quarantine, deduplication and encoding."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_over
from tillroll.operators import messages as M
from tillroll.plans import messages as P
from tillroll.schemas import MESSAGE_FIELDS, TOPIC_RECORD, TRANSACTIONS

CASES = [
    (P.decode_transaction_messages, P.DECODE_TRANSACTION_MESSAGES_SQL, False),
    (P.quarantine_bad_messages, P.QUARANTINE_BAD_MESSAGES_SQL, False),
    (P.new_transactions, P.NEW_TRANSACTIONS_SQL, False),
    (P.conflicting_transaction_payloads, P.CONFLICTING_TRANSACTION_PAYLOADS_SQL, False),
    (P.cohort_retention_after_ingest, P.COHORT_RETENTION_AFTER_INGEST_SQL, True),
    (P.cohort_moves_after_ingest, P.COHORT_MOVES_AFTER_INGEST_SQL, False),
    (P.cohort_restatement_impact, P.COHORT_RESTATEMENT_IMPACT_SQL, True),
    (P.publish_transactions_topic, P.PUBLISH_TRANSACTIONS_TOPIC_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir", "sf_medium"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duckdb_over(tables), sql, ordered=ordered)


def _records(spark, payloads):
    t0 = dt.datetime(2024, 10, 1)
    rows = [
        ("purchases", 0, i, t0 + dt.timedelta(minutes=i), None, None if p is None else p.encode("utf-8"))
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_reasons_and_first_arrival_by_hand(spark):
    # Made-up purchase messages for the test; several are broken on purpose.
    payloads = [
        '{"transaction_id":0,"customer_id":80,"transaction_date":"2024-06-01","amount":54}',
        '{"transaction_id":0,"customer_id":81,"transaction_date":"2024-06-02","amount":9}',
        '{"transaction_id":1,"customer_id":null,"transaction_date":"2024-06-02","amount":0,"x":1}',
        '{"transaction_id":2,"transaction_date":"2024-06-02","amount":1}',
        "{oops",
        '{"transaction_id":3,"customer_id":80,"transaction_date":"2024-02-30","amount":1}',
        '{"transaction_id":null,"customer_id":80,"transaction_date":"2024-02-01","amount":1}',
        ' {"transaction_id":"9","customer_id":"80","transaction_date":"2024-01-05","amount":12.505}\n',
        '{"transaction_id":4,"customer_id":80,"transaction_date":"01/05/2024","amount":1}',
        '{"transaction_id":5,"customer_id":80,"transaction_date":"2024-01-05","amount":1e12}',
        '{"a":1} trailing',
        "",
        None,
    ]
    records = _records(spark, payloads)
    reasons = [r.reason for r in M.quarantine_messages(records).orderBy("kafka_offset").collect()]
    assert reasons == ["missing_key", "not_json", "bad_value", "null_id", "bad_value", "bad_value", "not_json", "not_json", "not_json"]
    decoded = M.decode_transactions(records)
    assert decoded.count() + M.quarantine_messages(records).count() == records.count()
    stored = spark.createDataFrame([(1, 82, dt.date(2024, 6, 3), decimal.Decimal("7.00"))], TRANSACTIONS)
    new = {r.transaction_id: tuple(r)[1:] for r in M.new_transactions(decoded, stored).collect()}
    assert new == {
        0: (80, dt.date(2024, 6, 1), decimal.Decimal("54.00")),
        9: (80, dt.date(2024, 1, 5), decimal.Decimal("12.51")),
    }
    conflicts = {r.transaction_id: (r.messages, r.payloads, r.stored) for r in M.conflicting_payloads(decoded, stored).collect()}
    assert conflicts == {0: (2, 2, False), 1: (1, 2, True)}


def test_encoding_round_trip_keeps_nulls(spark):
    # Made-up purchases for the test.
    rows = [(7, None, None, None), (8, 3, dt.date(2024, 2, 29), decimal.Decimal("0.10"))]
    tx = spark.createDataFrame(rows, TRANSACTIONS)
    values = [r.value.decode() for r in M.encode_transactions(tx).collect()]
    assert '"customer_id":null' in values[0] and '"amount":null' in values[0]
    back = M.decode_transactions(M.encode_transactions(tx), keep=[])
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: r[0])


def test_fail_mode_stops_at_a_bad_message(spark, sf_small):
    records = P.topic_records(spark, sf_small)
    with pytest.raises(Exception, match="invalid purchase message"):
        M.decode_transactions(records, on_error="fail").collect()


def test_append_lag_against_exact_quartiles(spark, odd_dir):
    import numpy as np

    decoded = M.decode_transactions(P.topic_records(spark, odd_dir))
    got = {r.append_month: r for r in M.append_lag(decoded).collect()}
    lags = {}
    for r in decoded.filter("transaction_date is not null").select("kafka_timestamp", "transaction_date").collect():
        month = r.kafka_timestamp.strftime("%Y-%m")
        lags.setdefault(month, []).append((r.kafka_timestamp.date() - r.transaction_date).days)
    assert set(got) == set(lags)
    for month, values in lags.items():
        values = np.sort(np.array(values))
        row = got[month]
        assert row.messages == len(values)
        assert (row.min_lag_days, row.max_lag_days) == (values[0], values[-1])
        for q, value in [(0.25, row.p25_lag_days), (0.5, row.median_lag_days), (0.75, row.p75_lag_days)]:
            # The sketch returns a value whose rank is within 1/10000 of q.
            rank_lo = np.searchsorted(values, value, side="left") / len(values)
            rank_hi = np.searchsorted(values, value, side="right") / len(values)
            assert rank_lo - 1e-4 - 1 / len(values) <= q <= rank_hi + 1e-4 + 1 / len(values)


def test_conflicts_parse_the_topic_once(spark, odd_dir):
    from tests.test_plans import physical_plan
    from tillroll.plans import messages

    plan = physical_plan(messages.conflicting_transaction_payloads(spark, odd_dir))
    assert plan.count("purchase_messages.parquet") == 1


def test_usual_messages_are_checked_like_others(spark):
    # Messages made up for this test; a fifth key makes the same message unusual.
    usual = '{"transaction_id": %s, "customer_id": %s, "transaction_date": "%s", "amount": %s}'
    values = [
        ("1", "2", "2024-02-29", "3.005"), ("-1", "0", "2024-02-28", "-0"), ("1", "2", "2024-02-30", "3"), ("1", "2", "", "3"),
        ("9223372036854775808", "2", "2024-02-29", "3"), ("1", "2", "2024-02-29", "123456789.5"), ("01", "2", "2024-02-29", "3"),
        ("1", "2", "2024-02-29", "3."), ("1", "-", "2024-02-29", "3"),
    ]
    texts = [(i, usual % v, (usual % v)[:-1] + ', "note": 1}') for i, v in enumerate(values)]
    rows = spark.createDataFrame(texts, "n int, usual string, other string")
    fields = ["n", *MESSAGE_FIELDS, "reason"]
    got, want = (M.parse_messages(rows.withColumn("value", F.col(c).cast("binary")), ["n"]).select(*fields) for c in ("usual", "other"))
    assert sorted(got.collect()) == sorted(want.collect())
    assert [r.reason for r in got.orderBy("n").collect()] == [None, None] + ["bad_value"] * 4 + ["not_json"] * 3
