"""The next-month return model: labels by brute force and held-out quality."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators import return_model as M
from tillroll.sources.tables import read_table


def test_labels_match_brute_force(spark, odd_dir):
    tx = read_table(spark, odd_dir, "purchase_transactions")
    ex = M.monthly_examples(tx)
    pairs = {(r.customer_id, r.month) for r in tx.filter("customer_id is not null and transaction_date is not null")
             .select("customer_id", F.trunc("transaction_date", "month").alias("month")).distinct().collect()}
    last = max(m for _, m in pairs)
    for r in ex.collect():
        nxt = (r.month.replace(year=r.month.year + 1, month=1) if r.month.month == 12 else r.month.replace(month=r.month.month + 1))
        want = None if r.month >= last else float((r.customer_id, nxt) in pairs)
        assert r.label == want
    assert ex.count() == len(pairs)


def test_beats_base_rate_on_held_out_month(spark, sf_medium):
    tx = read_table(spark, sf_medium, "purchase_transactions")
    examples = M.monthly_examples(tx).persist()
    fitted = M.train(examples)
    assert fitted.holdout_auc > 0.6
    assert fitted.holdout_accuracy >= max(fitted.holdout_base_rate, 1 - fitted.holdout_base_rate) - 0.02
    scores = M.score_latest(fitted, examples)
    latest = examples.filter(F.col("label").isNull()).count()
    assert scores.count() == latest > 0
    assert scores.filter((F.col("return_probability") < 0) | (F.col("return_probability") > 1)).count() == 0
