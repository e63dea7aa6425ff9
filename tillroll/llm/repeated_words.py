"""Removal of word sequences that an earlier document holds already.

The texts form a de Bruijn graph whose edges are windows of `width` words.  A
document is a walk in it, cut into short paths: consecutive edges that share
their least inner sequence of INNER words, the path's node.  Equal edges
always lie at equal nodes.

* A node met in one document only holds no repeated edge.
* A path whose node has no other path does not branch.  It is compacted: all
  its edges repeat wherever the path does.
* Where a node branches, the paths share some edges.  They are looked up at
  one source coordinate for each path, its first place in the corpus.

Nodes, paths and edges meet in Spark joins, after partial aggregation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import text
from tillroll.llm.components import saved
from tillroll.llm.repeated_text import phrases

INNER = 16


def _word_batches(batch: pa.RecordBatch):
    """For groups of texts: the first row, and the codes and offsets of their words."""
    data, offsets = text.byte_batch(batch.column("text"))
    for first, last in text.text_blocks(offsets):
        part = data[offsets[first] : offsets[last]]
        starts, ends, at = text.word_spans(part, offsets[first : last + 1] - offsets[first])
        yield first, text.word_codes(part, starts, ends), at


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _paths(docs: DataFrame, width: int) -> DataFrame:
    """The paths of every document, in the order of its words."""

    def walk(batches):
        for batch in batches:
            for row, codes, at in _word_batches(batch):
                first, edges, node, path = phrases(codes, at, width, INNER, lambda part: part)
                doc = np.searchsorted(at, first, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).take(pa.array(doc + row)) for c in ("doc_id", "text_key")),
                        pa.array(first - at[doc]), pa.array(edges), _signed(node), _signed(path),
                    ],
                    names=["doc_id", "text_key", "first", "edges", "node", "path"],
                )

    return docs.where("doc_id is not null").mapInArrow(
        walk, "doc_id long, text_key long, first long, edges long, node long, path long"
    )


def _edges(docs: DataFrame, sources: DataFrame, width: int) -> DataFrame:
    """Every edge of the paths that begin at the given source coordinates."""
    wanted = sources.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "edges", "path")).alias("paths"))

    def look_up(batches):
        for batch in batches:
            for row, codes, at in _word_batches(batch):
                running = text.sums(codes)
                paths = batch.column("paths").slice(row, len(at) - 1)
                owner = np.repeat(np.arange(len(at) - 1), pa.compute.list_value_length(paths).to_numpy(zero_copy_only=False))
                first, edges, path = (x.to_numpy() for x in paths.flatten().flatten())
                step = np.arange(edges.sum()) - np.repeat(np.cumsum(edges) - edges, edges)
                start = np.repeat(first + at[owner], edges) + step
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(np.repeat(owner + row, edges))), pa.array(np.repeat(path, edges)),
                        pa.array(step), _signed(text.fingerprints(running, start, start + width)),
                    ],
                    names=["doc_id", "path", "step", "edge"],
                )

    return docs.join(wanted, ["doc_id", "text_key"]).select("doc_id", "text", "paths").mapInArrow(
        look_up, "doc_id long, path long, step long, edge long"
    )


def without_repeated_words(docs: DataFrame, width: int = 50) -> DataFrame:
    """Cut from each document the words that also stand in one with a smaller id.

    docs: doc_id and text; other columns are ignored.  A word is removed when a
    window of `width` words around it also starts in a document with a smaller
    doc_id.  Words are runs of anything but ASCII white space and compared as
    they are; windows never cross documents and are judged on the given texts.

    Returns doc_id, n_words, n_removed and kept, the other words joined by one
    space.  A null text has no words.  Rows with one doc_id never remove each
    other's words; a row without doc_id neither loses words nor removes any.
    """
    if width < INNER:
        raise ValueError(f"width must be at least {INNER}")
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    paths = _paths(docs, width)
    nodes = (
        paths.groupBy("node")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.min("path") < F.max("path")).alias("branches"))
        .where("low < high").select("node", "branches")
    )
    repeated = saved(paths.join(nodes, "node").drop("node"))
    source = (
        repeated.groupBy("path", "edges", "branches").agg(F.min(F.struct("doc_id", "text_key", "first")).alias("source"))
        .select("path", "edges", "branches", "source.*")
    )
    edges = _edges(docs, source.where("branches"), width)
    earliest = edges.groupBy("edge").agg(F.min("doc_id").alias("earliest"))
    shared = edges.join(earliest, "edge").where("earliest < doc_id").groupBy("path").agg(F.collect_list("step").alias("steps"))
    compacted = source.select("path", F.col("doc_id").alias("earliest")).join(shared, "path", "left")
    whole = F.array(F.struct(F.col("first").alias("at"), F.col("edges").alias("n")))
    single = F.transform("steps", lambda step: F.struct((F.col("first") + step).alias("at"), F.lit(1).cast("long").alias("n")))
    runs = (
        repeated.join(compacted, "path")
        .select("doc_id", "text_key", F.when(F.col("earliest") < F.col("doc_id"), whole).otherwise(single).alias("runs"))
        .where("runs is not null")
        .groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    )

    def cut(batches):
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for value, runs in zip(batch.column("text"), batch.column("runs")):
                words = (value.as_py() or "").encode().split()
                n_words.append(len(words))
                if runs.is_valid:
                    at, n = (x.to_numpy() for x in runs.values.flatten())
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + n + width - 1, -1)
                    words = [word for word, covered in zip(words, np.cumsum(change)) if not covered]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    return docs.join(runs, ["doc_id", "text_key"], "left").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string"
    )
