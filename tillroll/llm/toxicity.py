"""Severity of toxic text by cumulative-link ordinal regression.

Labels only tell toxic texts from others.  The terms that set toxic texts apart
are found by counting, over the labelled documents at hand, how many of either kind
hold a term; a toxic text's grade, from 1 (mild) to 3 (severe), then follows
from how many such terms it has among its words.  One weight for each term, shared by
all grades, and an ordered threshold for each grade give the chance that a
text reaches it.  The expected severity is the sum of these chances.

Terms are words and word beginnings, so that inflected forms count too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm import text

GRADES = 3
#: Bytes of a word's beginning that make a term; 0 is the whole word.
BEGINNINGS = (0, 4, 5, 6)
SLOTS = 1 << 20
TERMS = 4096


@dataclass
class SeverityModel:
    """Terms, a weight for each and one for having any, and the ordered thresholds."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """For each text, the chance to reach each grade."""
        return 1 / (1 + np.exp(-np.clip(margins[:, None] - self.thresholds, -60, 60)))


def _terms(column: pa.Array):
    """For groups of texts: first row, word counts, and each distinct term's text,
    slot and count."""
    data, offsets = text.byte_batch(column)
    for first, last in text.text_blocks(offsets):
        part = text.lower_ascii(data[offsets[first] : offsets[last]])
        part = np.where(np.isin(part, np.frombuffer(b".,;:!?\"'()", np.uint8)), np.uint8(32), part)
        starts, ends, at = text.word_spans(part, offsets[first : last + 1] - offsets[first])
        doc = np.repeat(np.arange(last - first), np.diff(at))
        slots, owners = [], []
        for kind, size in enumerate(BEGINNINGS):
            long = ends - starts > size
            codes = text.word_codes(part, starts[long], np.minimum(ends[long], starts[long] + size) if size else ends[long])
            slots.append((text.mix(codes, kind) % np.uint64(SLOTS)).astype(np.int64))
            owners.append(doc[long])
        keys, counts = np.unique(np.concatenate(owners) * SLOTS + np.concatenate(slots), return_counts=True)
        yield first, np.diff(at), keys // SLOTS, keys % SLOTS, counts


def telling_terms(labelled: DataFrame, most: int = TERMS) -> np.ndarray:
    """Slots of at most `most` terms that toxic texts hold much more often.

    labelled: text and toxic (0 or 1).  Counts every one of them.
    """

    def count(batches):
        held = np.zeros((2, SLOTS), np.int64)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for first, _, doc, slot, _ in _terms(batch.column("text")):
                np.add.at(held, (toxic[doc + first], slot), 1)
        found = np.flatnonzero(held.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, held[0, found], held[1, found])], names=["slot", "clean", "toxic"])

    sizes = labelled.groupBy("toxic").count().collect()
    clean, toxic = (max([r["count"] for r in sizes if r["toxic"] == k], default=0) for k in (0, 1))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    counts = labelled.mapInArrow(count, "slot long, clean long, toxic long")
    best = (
        counts.groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .select("slot", (odds / error).alias("z"), odds.alias("odds")).where("z > 3 and odds > 3")
        .orderBy(F.desc("z"), "slot").limit(most).collect()
    )
    return np.sort(np.array([r["slot"] for r in best], np.int64))


def _features(column: pa.Array, terms: np.ndarray):
    """Word counts of all texts, and row, term and value of each term found."""
    words, rows, found, values = [], [], [], []
    for first, n, doc, slot, count in _terms(column):
        place = np.minimum(np.searchsorted(terms, slot), len(terms) - 1) if len(terms) else np.zeros(len(slot), np.int64)
        hit = terms[place] == slot if len(terms) else np.zeros(len(slot), bool)
        words.append(n)
        rows.append(doc[hit] + first)
        found.append(place[hit])
        values.append(np.log1p(count[hit]))
    return [np.concatenate([np.zeros(0, np.int64), *x]) for x in (words, rows, found, values)]


def _with_any(rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int):
    """The same features and one more, which each text with any term has."""
    some = np.unique(rows)
    return np.r_[rows, some], np.r_[terms, np.full(len(some), n_terms)], np.r_[values, np.ones(len(some))]


def fit_grades(grades: np.ndarray, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int, steps: int = 1500):
    """Weights and ordered thresholds with the greatest likelihood of the grades."""
    weights, thresholds = np.zeros(n_terms), np.arange(1.0, GRADES + 1)
    moments = np.zeros((2, n_terms + GRADES))
    for step in range(1, steps + 1):
        margins = np.bincount(rows, weights[terms] * values, len(grades))
        # Chance to reach each grade, between certainty and nothing.
        reach = 1 / (1 + np.exp(-np.clip(margins[:, None] - thresholds, -30, 30)))
        bounds = np.c_[np.ones(len(grades)), reach, np.zeros(len(grades))]
        slopes = bounds * (1 - bounds)
        at = np.arange(len(grades))
        chance = np.maximum(bounds[at, grades] - bounds[at, grades + 1], 1e-9)
        above, below = slopes[at, grades] / chance, slopes[at, grades + 1] / chance
        gradient = np.r_[
            -np.bincount(terms, (above - below)[rows] * values, n_terms) / len(grades) + 1e-5 * weights,
            [(above[grades == k].sum() - below[grades == k - 1].sum()) / len(grades) for k in range(1, GRADES + 1)],
        ]
        moments = np.array([0.9, 0.999])[:, None] * moments + np.array([0.1, 0.001])[:, None] * np.array([gradient, gradient**2])
        change = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        weights = weights - change[:n_terms]
        thresholds = np.maximum.accumulate(thresholds - change[n_terms:] + np.arange(GRADES) * 1e-6)
    return weights, thresholds


def drawn(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """toxic and text of about `most` labelled documents of either kind, or of all if fewer.

    A hash of doc_id decides, so the draw is the same in every run.  Only the ids
    drawn go to the tasks that read the texts; the texts themselves stay in place.
    """
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    share = F.when(F.col("toxic") == 1, most / max(sizes.get(1, 0), 1)).otherwise(most / max(sizes.get(0, 0), 1))
    ids = labels.where(place < share).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("toxic", "text")


def fit(docs: DataFrame, labels: DataFrame, term_sample: int = 100_000, sample: int = 10_000) -> SeverityModel:
    """Learn severity from the texts of `docs` that `labels` marks.

    labels: doc_id and toxic (0 or 1).  Terms come from about `term_sample`
    documents of either kind, and the regression uses about `sample` of either.
    Without toxic or without other texts, every text is as severe as the next.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)")
    terms = telling_terms(drawn(docs, labels, term_sample))

    def measure(batches):
        for batch in batches:
            words, rows, found, values = _features(batch.column("text"), terms)
            cuts = np.searchsorted(rows, np.arange(1, len(words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(words), *(pa.array([x.tobytes() for x in np.split(y, cuts)], pa.binary()) for y in (found, values))],
                names=["toxic", "words", "terms", "found"],
            )

    table = drawn(docs, labels, sample).mapInArrow(measure, "toxic int, words long, terms binary, found binary").toArrow()
    toxic, words = table.column("toxic").to_numpy(), table.column("words").to_numpy()
    found = [np.frombuffer(x, np.int64) for x in table.column("terms").to_pylist()]
    values = np.concatenate([np.zeros(0), *(np.frombuffer(x, np.float64) for x in table.column("found").to_pylist())])
    rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
    if not len(terms) or toxic.all():
        return SeverityModel(terms, np.zeros(len(terms) + 1), np.full(GRADES, 60.0))
    density = np.bincount(rows, values, len(found)) / np.sqrt(np.maximum(words, 1))
    cuts = np.quantile(density[toxic == 1], np.arange(1, GRADES) / GRADES)
    grades = np.where(toxic == 1, 1 + np.searchsorted(cuts, density), 0)
    return SeverityModel(terms, *fit_grades(grades, *_with_any(rows, np.concatenate(found), values, len(terms)), len(terms) + 1))


def grade(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add toxic_chance, severity (expected, 0 to 3) and grade to every row.

    Only the text counts, the whole of it; null texts are empty.  grade is the
    highest one that the text reaches with a chance of at least one half.  Other
    columns stay, but for those with these names.
    """
    added = ["toxic_chance", "severity", "grade"]
    kept = docs.select(*(f"`{c}`" for c in docs.columns if c not in added))

    def graded(batches):
        for batch in batches:
            words, *found = _features(batch.column("text"), model.terms)
            rows, found, values = _with_any(*found, len(model.terms))
            chances = model.chances(np.bincount(rows, model.weights[found] * values, len(words)))
            new = chances[:, 0], chances.sum(1), (chances >= 0.5).sum(1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, new)], names=[*batch.schema.names, *added])

    return kept.mapInArrow(graded, StructType([*kept.schema]).add("toxic_chance", "double").add("severity", "double").add("grade", "integer"))
