"""Removal of byte strings that an earlier document holds already.

The corpus is parsed without fixed delimiters: a rolling hash over every
string of TRIGGER bytes picks a trigger in each window of `width` bytes, and
the consecutive windows that share a trigger form one phrase.  A phrase
overlaps the next one by width - 1 bytes, so every window lies in exactly one
phrase, and equal windows lie in phrases with the same trigger.

Highly repetitive text has few distinct phrases.  They are put in order in
slices, one slice of the order to a task:

1. Phrases are sorted by trigger.  Most triggers occur in one document and
   need nothing more.
2. Where all phrases of a trigger are equal, the phrase is compared as a
   whole.  Where they differ, their suffixes are compared: each window of
   `width` bytes in them.  Sorting both by fingerprint puts equal strings side
   by side, and the first document of each decides for all others.

Documents are dealt to shelves by their id.  A shelf sends the keys of its
phrases, packed and without repeats, and gets one answer back for each.  So a
phrase that a third of all documents share is one entry for each shelf.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import text
from tillroll.llm.shelves import answered, distinct, packed, replies, shelf_of, shelves_and_buckets, unpacked

TRIGGER = 24
_NO_ID = np.iinfo(np.int64).max
_BLOCK = 1 << 18


def _least_in_windows(x: np.ndarray, n: int) -> np.ndarray:
    """The least of each n consecutive values."""
    width = 1
    while 2 * width <= n:
        x = np.minimum(x[:-width], x[width:])
        width *= 2
    return np.minimum(x[: len(x) - (n - width)], x[n - width :])


def phrases(data: np.ndarray, offsets: np.ndarray, width: int, inner: int = TRIGGER, codes=text.byte_codes):
    """First unit, number of windows, trigger and fingerprint of every phrase.

    data holds the units of all texts, and codes gives 64-bit codes of a part of them.
    """
    found = [[], [], [], []]
    # Long texts are cut at fixed distances from their start, so that a text has
    # the same phrases whatever stands before it.
    blocks = [
        (low, min(low + _BLOCK + width - 1, offsets[last]))
        for first, last in text.text_blocks(offsets, _BLOCK)
        for low in range(offsets[first], offsets[last] - width + 1, _BLOCK)
    ]
    for low, high in blocks:
        part = data[low:high]
        running = text.sums(codes(part))
        at = np.arange(len(part) - inner + 1)
        trigger = _least_in_windows(text.fingerprints(running, at, at + inner), width - inner + 1)
        inside = np.ones(len(trigger), bool)
        a, b = np.searchsorted(offsets, [low + 1, low + len(part)])
        for end in offsets[a:b] - low:  # windows that cross the end of a text
            inside[max(end - width + 1, 0) : end] = False
        new = np.ones(len(trigger) + 1, bool)
        new[1:-1] = (trigger[1:] != trigger[:-1]) | (inside[1:] != inside[:-1])
        edges = np.flatnonzero(new)
        starts, counts = edges[:-1], np.diff(edges)
        starts, counts = starts[inside[starts]], counts[inside[starts]]
        for kept, values in zip(
            found, (starts + low, counts, trigger[starts], text.fingerprints(running, starts, starts + counts + width - 1))
        ):
            kept.append(values)
    return [np.concatenate([np.zeros(0, kind), *x]) for kind, x in zip((np.int64, np.int64, np.uint64, np.uint64), found)]


def _windows(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, width: int):
    """First byte and fingerprint of each window of the given phrases."""
    at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    prints, a = np.empty(len(at), np.uint64), 0
    while a < len(at):
        b = int(np.searchsorted(at, at[a] + _BLOCK))
        running = text.sums(text.byte_codes(data[at[a] : at[b - 1] + width]))
        prints[a:b] = text.fingerprints(running, at[a:b] - at[a], at[a:b] - at[a] + width)
        a = b
    return at, prints


def without_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """Cut from each document what also stands in a document with a smaller id.

    docs: doc_id, text and any other columns.  A byte of a text (UTF-8) is
    removed when a string of `width` bytes around it also starts in a document
    with a smaller doc_id.  Strings never cross documents, and all are judged
    on the given texts, not on what is left of them.

    Returns doc_id, n_bytes, spans (start and end of each maximal removed
    run), kept (the other bytes, joined) and other (a struct of the remaining
    columns).  A null text is empty; rows with one doc_id never remove each
    other's text; a row without doc_id comes after all others.
    """
    if width < TRIGGER:
        raise ValueError(f"width must be at least {TRIGGER}")
    shelves, buckets = shelves_and_buckets(docs)
    rest: list[Column] = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    dealt = docs.select(
        shelf_of("doc_id", shelves),
        F.col("doc_id").cast("long"), "text", F.struct(*(rest or [F.lit(None).cast("int").alias("none")])).alias("other"),
    )

    def parsed(table: pa.Table):
        data, offsets = text.byte_batch(table.column("text"))
        ids = table.column("doc_id").fill_null(_NO_ID).to_numpy()
        starts, counts, triggers, prints = phrases(data, offsets, width)
        return data, offsets, ids, starts, counts, text.mix(triggers), prints

    def owners(ids, offsets, starts):
        return ids[np.searchsorted(offsets, starts, side="right") - 1]

    def ask_triggers(table: pa.Table) -> pa.Table:
        _, offsets, ids, starts, _, triggers, prints = parsed(table)
        keys, _, first, last, low, high = distinct(triggers, owners(ids, offsets, starts), prints)
        return packed(
            table.column("shelf")[0].as_py(), buckets, keys, keys=keys.astype(np.uint32), prints=low.astype(np.uint32),
            flags=((first < last) + 2 * (low < high)).astype(np.uint8),
        )

    def answer_triggers(asked: pa.Table) -> pa.Table:
        keys = unpacked(asked, "keys", np.uint32)
        prints, flags = (np.concatenate(unpacked(asked, *x)) for x in (("prints", np.uint32), ("flags", np.uint8)))
        found, place, low, high, _, differ = distinct(np.concatenate(keys), prints, flags & 2)
        _, _, _, shared = distinct(np.concatenate(keys), flags & 1)
        shared = (shared > 0) | (np.bincount(place, minlength=len(found)) > 1)
        return answered(asked, 1, (shared + 2 * (shared & ((low < high) | (differ > 0))))[place], [len(k) for k in keys])

    def strings(table: pa.Table, answers: pa.Table):
        """First byte, length, fingerprint and document of all strings to compare."""
        data, offsets, ids, starts, counts, triggers, prints = parsed(table)
        _, place = distinct(triggers)
        state = replies(answers, 1)[place] if len(place) else np.zeros(0, np.uint8)
        at, each = _windows(data, starts[state == 3], counts[state == 3], width)
        starts = np.concatenate([starts[state == 1], at])
        lengths = np.concatenate([counts[state == 1] + width - 1, np.full(len(at), width)])
        return data, offsets, starts, lengths, np.concatenate([prints[state == 1], each]), owners(ids, offsets, starts)

    def ask_strings(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        *_, prints, owner = strings(table, answers)
        keys, _, first, _ = distinct(prints, owner)
        return packed(key[0].as_py(), buckets, keys, keys=keys, first=first)

    def answer_strings(asked: pa.Table) -> pa.Table:
        keys = unpacked(asked, "keys", np.uint64)
        first = np.concatenate(unpacked(asked, "first", np.int64))
        _, place, least, _ = distinct(np.concatenate(keys), first)
        return answered(asked, 2, least[place] < first, [len(k) for k in keys])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        data, offsets, starts, lengths, prints, owner = strings(table, answers)
        _, place, first, _ = distinct(prints, owner)
        repeated = (first[place] < owner) | (replies(answers, 2)[place] > 0) if len(place) else np.zeros(0, bool)
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, starts[repeated], 1)
        np.add.at(change, (starts + lengths)[repeated], -1)
        removed = np.cumsum(change[:-1], dtype=np.int32) > 0
        spans, kept = [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            gone = removed[a:b]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            spans.append([{"start": int(x), "end": int(y)} for x, y in edges.reshape(-1, 2)])
            kept.append(data[a:b][~gone].tobytes())
        return pa.table({
            "doc_id": table.column("doc_id"), "n_bytes": np.diff(offsets),
            "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "kept": pa.array(kept, pa.binary()), "other": table.column("other"),
        })

    asked, reply = "bucket long, shelf long, {}", "shelf long, bucket long, step int, answer binary"
    shelf = dealt.repartition(buckets, "shelf").groupBy("shelf")
    triggers = (
        shelf.applyInArrow(ask_triggers, asked.format("keys binary, prints binary, flags binary"))
        .groupBy("bucket").applyInArrow(answer_triggers, reply)
    )
    repeats = (
        shelf.cogroup(triggers.groupBy("shelf")).applyInArrow(ask_strings, asked.format("keys binary, first binary"))
        .groupBy("bucket").applyInArrow(answer_strings, reply)
    )
    other = dealt.schema["other"].dataType.simpleString()
    return shelf.cogroup(triggers.unionByName(repeats).groupBy("shelf")).applyInArrow(
        cut, f"doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary, other {other}"
    )
