"""A quality classifier learned from trusted good texts and unlabelled text.

Positive-unlabelled learning: only good examples are known, and the rest of
the corpus holds good and bad texts alike.  With the share of good texts (the
class prior) the risk on bad texts follows from the unlabelled ones less the
good ones among them.  That estimate is kept from falling below zero, since a
model that drives it there only fits noise.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm import text

_KINDS = 8
#: Lower case, upper case, digit, blank, line end, sentence mark, other sign, beyond ASCII.
_kind = np.full(256, 6, np.int64)
for _i, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r\x0b\x0c", b".,;:?'\"-()!", (), range(128, 256))):
    _kind[list(_bytes)] = _i
FEATURES = 256 + _KINDS * _KINDS + 6


def features(column: pa.Array) -> np.ndarray:
    """A row of numbers for each text: how often bytes and pairs of byte kinds
    occur, word lengths, and how much words and lines repeat."""
    data, offsets = text.byte_batch(column)
    out = np.zeros((len(offsets) - 1, FEATURES), np.float32)
    for first, last in text.text_blocks(offsets):
        part, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        n, sizes = last - first, np.diff(at)
        doc, kind = np.repeat(np.arange(n), sizes), _kind[part]
        share = np.maximum(sizes, 1)[:, None]
        out[first:last, :256] = np.bincount(doc * 256 + part, minlength=n * 256).reshape(n, 256) / share
        pairs = (doc * _KINDS + kind)[:-1] * _KINDS + kind[1:]
        out[first:last, 256 : 256 + _KINDS**2] = (
            np.bincount(pairs[doc[:-1] == doc[1:]], minlength=n * _KINDS**2).reshape(n, -1) / share
        )
        starts, ends, words = text.word_spans(part, at)
        codes, counts = text.word_codes(text.lower_ascii(part), starts, ends), np.diff(words)
        owner = np.repeat(np.arange(n), counts)
        for k, step in enumerate((1, 2, 3)):
            again = (codes[step:] == codes[:-step]) & (owner[step:] == owner[:-step])
            out[first:last, -6 + k] = np.bincount(owner[step:][again], minlength=n) / np.maximum(counts, 1)
        order = np.lexsort((codes, owner))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (codes[order][1:] != codes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        distinct = np.bincount(owner[order][fresh], minlength=n)
        out[first:last, -3] = np.log1p(counts) / 10
        out[first:last, -2] = np.log1p(distinct) / np.maximum(np.log1p(counts), 1)
        out[first:last, -1] = np.bincount(owner, ends - starts, n) / np.maximum(counts, 1) / 10
    return np.sqrt(out)


def _slopes(margin: np.ndarray) -> np.ndarray:
    """Derivative of log(1 + exp(margin))."""
    return (1 / (1 + np.exp(-np.clip(margin, -60, 60)))).astype(np.float32)


def learn(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 300, penalty: float = 1e-3) -> np.ndarray:
    """Weights (the last is the intercept) with the least non-negative risk."""
    centre, spread = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    p, u = (np.c_[(x - centre) / spread, np.ones(len(x), np.float32)].clip(-10, 10) for x in (good, unlabelled))
    weights, first, second = np.zeros(p.shape[1], np.float32), 0.0, 0.0
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        gp, gu = p @ weights, u @ weights
        of_bad = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        bad = u.T @ _slopes(gu) / len(u) - prior * (p.T @ _slopes(gp)) / len(p)
        # Where the estimate is below zero, step back from it.
        slope = -prior * (p.T @ _slopes(-gp)) / len(p) + bad if of_bad >= 0 else -bad
        slope = slope + penalty * np.r_[weights[:-1], 0]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights = (weights - 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    weights[:-1] /= spread
    weights[-1] -= centre @ weights[:-1]
    return weights


def fit(docs: DataFrame, good: DataFrame, prior: float, sample: int = 10_000) -> np.ndarray:
    """Learn from the texts of `docs`, of which `good` lists trusted ones by doc_id.

    Both sides are a fixed random sample of at most `sample` documents, drawn by
    a hash of doc_id, so their features fit the driver at any size of corpus.
    prior is the share of good texts in the corpus.  With no trusted or no other
    document at hand, every text gets the prior as its score.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    ids = docs.select(F.col("doc_id").cast("long")).where("doc_id is not null")
    trusted = good.select(F.col("doc_id").cast("long")).distinct()
    chosen = [
        x.orderBy(F.xxhash64("doc_id", F.lit(salt)), "doc_id").limit(sample).withColumn("trusted", F.lit(salt == 1))
        for salt, x in enumerate((ids, ids.join(trusted, "doc_id", "left_semi")))
    ]
    # At most 2 * sample ids, so they may be sent to every task.
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    def measured(batches):
        for batch in batches:
            rows = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("trusted"), pa.array([r.tobytes() for r in rows], pa.binary())], names=["trusted", "row"]
            )

    table = texts.select("trusted", "text").mapInArrow(measured, "trusted boolean, row binary").toArrow()
    rows = np.frombuffer(b"".join(table.column("row").to_pylist()), np.float32).reshape(-1, FEATURES)
    trusted = table.column("trusted").to_numpy().astype(bool)
    if trusted.all() or not trusted.any():
        return np.r_[np.zeros(FEATURES), np.log(prior / (1 - prior))].astype(np.float32)
    return learn(rows[trusted], rows[~trusted], prior)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add `score`, the probability that a text is good, to every row.

    Only the text counts, the whole of it; null and empty texts get one common
    score.  Other columns stay, except that one named score is replaced.
    """
    kept = docs.select(*(f"`{c}`" for c in docs.columns if c != "score"))

    def scored(batches):
        for batch in batches:
            margin = features(batch.column("text")) @ weights[:-1].astype(np.float64) + weights[-1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(margin, -60, 60))))], names=[*batch.schema.names, "score"]
            )

    return kept.mapInArrow(scored, StructType([*kept.schema]).add("score", "double"))
