"""Declared schemas agree with the stored tables and with the job outputs."""

from __future__ import annotations

import pytest

from tillroll import schemas
from tillroll.plans import daily, retention
from tillroll.sources.tables import read_table


def _shape(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


@pytest.mark.parametrize(
    "table,schema",
    [
        ("raw_store_sales", schemas.RAW_STORE_SALES),
        ("store_deliveries", schemas.STORE_DELIVERIES),
        ("loaded_store_sales", schemas.SALES),
        ("purchase_transactions", schemas.TRANSACTIONS),
        ("purchase_messages", schemas.TOPIC_RECORD),
    ],
)
def test_stored_tables_have_the_declared_schema(spark, sf_small, table, schema):
    assert _shape(read_table(spark, sf_small, table).schema) == _shape(schema)


def test_outputs_have_the_declared_schema(spark, sf_small):
    assert _shape(retention.retention_metrics_refresh(spark, sf_small).schema) == _shape(schemas.RETENTION_METRICS)
    assert _shape(daily.daily_store_profit_job(spark, sf_small).schema) == _shape(schemas.PROFIT_REPORT)
