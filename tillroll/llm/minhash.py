"""Near-duplicate documents by min-max hashing of word shingles.

Each document's shingles are hashed once per permutation, and both the least
and the greatest value enter its signature, so a signature of 180 values
takes 90 evaluations.  Documents that agree in a band of values are compared
on their full shingle sets; only confirmed pairs become links.

Two documents at the threshold of 0.8 miss every band with a probability of
about 6 in 10 million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import text
from tillroll.llm.components import connected_components, saved

BANDS = 36
ROWS = 5
#: Documents of one bucket that are compared in one task at most, twice over.
TILE = 400

_random = np.random.default_rng(11)
_FACTORS = _random.integers(1, 1 << 63, BANDS * ROWS // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(1, 1 << 63, BANDS * ROWS // 2, dtype=np.uint64)
_WEIGHTS = _random.integers(1, 1 << 63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle fingerprints of each text: runs of `words`
    words, A-Z lower-cased; a shorter text is one shingle, an empty one none."""
    data, offsets = text.byte_batch(column)
    for first, last in text.text_blocks(offsets):
        part = text.lower_ascii(data[offsets[first] : offsets[last]])
        starts, ends, at = text.word_spans(part, offsets[first : last + 1] - offsets[first])
        running = text.sums(text.word_codes(part, starts, ends))
        for low, high in zip(at[:-1], at[1:]):
            starts = np.arange(low, max(high - words, low) + 1) if high > low else np.zeros(0, np.int64)
            yield np.unique(text.fingerprints(running, starts, np.minimum(starts + words, high)))


def signature_bands(codes: np.ndarray) -> np.ndarray:
    """One key for each band of a set's least and greatest hash values."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    greatest = np.zeros(len(_FACTORS), np.uint64)
    for a in range(0, len(codes), 4096):
        hashed = codes[a : a + 4096] * _FACTORS[:, None] + _SHIFTS[:, None]
        least, greatest = np.minimum(least, hashed.min(1)), np.maximum(greatest, hashed.max(1))
    bands = text.mix(np.concatenate([least, greatest]).reshape(BANDS, ROWS)) * _WEIGHTS
    return text.mix(bands.sum(1) + np.arange(BANDS, dtype=np.uint64))


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the shingle set, and its bands."""

    def sketch(batches):
        for batch in batches:
            rows = [[], [], [], []]
            for codes in shingles(batch.column("text"), words):
                rows[0].append(len(codes))
                rows[1].append(text.mix(codes, 1).sum())
                rows[2].append(text.mix(codes, 2).sum())
                rows[3].append(signature_bands(codes) if len(codes) else np.zeros(0, np.uint64))
            lengths = np.cumsum([0, *map(len, rows[3])])
            values = np.concatenate([np.zeros(0, np.uint64), *rows[3]]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.array(rows[0], np.int64)),
                    pa.array(np.array(rows[1], np.uint64).view(np.int64)),
                    pa.array(np.array(rows[2], np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(values)),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    )


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets connected by a similarity of at least percent/100.

    Counts the common members of one set and all others at a time, from lists
    of the sets that hold each member.  Sets inside the largest group so far
    need no count of their own once all others have had theirs.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, member = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(member, kind="stable")
    holders, first = owner[order], np.searchsorted(member[order], np.arange(member.max() + 2))
    own = np.concatenate([[0], np.cumsum(sizes)])
    group, done, links = np.arange(len(sets)), np.zeros(len(sets), bool), []
    while True:
        open_ = ~done & (group != np.bincount(group).argmax())
        if not open_.any():
            return links
        i = int(open_.argmax())
        done[i] = True
        mine = member[own[i] : own[i + 1]]
        lengths = first[mine + 1] - first[mine]
        steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        common = np.bincount(holders[np.repeat(first[mine], lengths) + steps], minlength=len(sets))
        near = np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))
        for j in near[group[near] != group[i]]:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets are similar.

    docs: doc_id and text; other columns are ignored.  Two documents are
    linked when the sets of their shingles of `words` words (A-Z lower-cased)
    share at least `percent` percent of their union.  Returns a row for each
    document: doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to) and kept (whether it is that document).

    Documents without words are linked with nothing.  Rows that repeat a
    doc_id count as one document with several texts.  A row without doc_id is
    linked with nothing and kept.

    Documents with equal sets are linked to the first of them and only that
    one is compared further.  A bucket of more than TILE documents is compared
    in pairs of parts, each in a task of its own.
    """
    sketch = saved(sketches(docs, words))
    found = sketch.where("n_shingles > 0 and doc_id is not null")
    first = found.groupBy("n_shingles", "set_a", "set_b").agg(
        F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands")
    )
    copies = found.join(first.drop("bands"), ["n_shingles", "set_a", "set_b"]).where("doc_id <> first")
    member = first.select("first", F.explode("bands").alias("band"))
    # Buckets with the same members need one comparison.
    buckets = (
        member.groupBy("band")
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("first")).alias("members"))
        .where("n > 1")
        .groupBy("n", "members")
        .agg(F.min("band").alias("band"))
        .withColumn("parts", F.ceil(F.col("n") / TILE))
    )
    part = F.pmod(F.xxhash64("first", F.lit(7)), "parts")
    others = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(F.least("part", other).alias("low"), F.greatest("part", other).alias("high")),
    )
    compared = (
        member.join(buckets, "band")
        .withColumn("part", part)
        .select("band", F.col("first").alias("doc_id"), F.explode(others).alias("tile"))
        .join(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id")
    )

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        sets = list(shingles(table.column("text"), words))
        kept = [i for i in order if len(sets[i])]
        links = linked_sets([sets[i] for i in kept], percent) if len(kept) > 1 else []
        ends = ids[np.array(kept, np.int64)][np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    links = compared.groupBy("band", "tile").applyInArrow(compare, "a long, b long")
    groups = connected_components(
        links.unionByName(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    )
    component = F.coalesce("component_id", "doc_id")
    return sketch.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
