"""Questions of groups of documents about keys of the whole corpus.

Documents are dealt to shelves by their id.  In one task, a shelf collects the
keys that its documents hold, without repeats, and sends them out in slices of
packed numbers, one slice to a bucket.  A bucket sees all that the shelves know
of its keys and sends each shelf an answer for each key it asked about.  A key
that a third of all documents hold is thus one entry for each shelf.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Bytes of text on a shelf, and shelves for each bucket.
SHELF_BYTES, SHELVES = 4 << 20, 4


def shelves_and_buckets(docs: DataFrame, shelf_bytes: int = SHELF_BYTES, to_a_bucket: int = SHELVES) -> tuple[int, int]:
    """How many shelves and buckets the texts of docs need.

    The amount of text alone decides, not how Spark is set up, so a task holds
    one shelf of about shelf_bytes, or one longer text, at any time.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shelves = -(-size // shelf_bytes) or 1
    return shelves, -(-shelves // to_a_bucket)


def shelf_of(doc_id: str, shelves: int) -> Column:
    """The shelf of a document."""
    return F.pmod(F.xxhash64(doc_id), F.lit(shelves)).alias("shelf")


def _run_starts(sorted_keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])) if len(sorted_keys) else np.zeros(0, np.int64)


def distinct(keys: np.ndarray, *values: np.ndarray):
    """Distinct keys, the place of each input's key among them, and the least
    and greatest of the values for each key."""
    order = np.argsort(keys, kind="stable")
    first = _run_starts(keys[order])
    place = np.empty(len(keys), np.int64)
    place[order] = np.repeat(np.arange(len(first)), np.diff([*first, len(keys)]))
    extremes = [f.reduceat(v[order], first) if len(first) else v for v in values for f in (np.minimum, np.maximum)]
    return keys[order][first], place, *extremes


def packed(shelf: int, buckets: int, order: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """A row for each slice of an ascending order, the columns as packed arrays."""
    slices = np.searchsorted(order >> np.uint64(32), (np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(buckets))
    full = np.flatnonzero(np.diff(slices))
    cut = {k: pa.array([v[slices[i] : slices[i + 1]].tobytes() for i in full], pa.binary()) for k, v in columns.items()}
    return pa.table({"bucket": pa.array(full, pa.int64()), "shelf": pa.array(np.full(len(full), shelf), pa.int64()), **cut})


def unpacked(table: pa.Table, column: str, kind: type) -> list[np.ndarray]:
    """The packed arrays of a column."""
    return [np.frombuffer(x, kind) for x in table.column(column).to_pylist()]


def replies(answers: pa.Table, step: int) -> np.ndarray:
    """The answers of one step in the order in which the shelf asked."""
    table = answers.filter(pa.compute.equal(answers.column("step"), step)).sort_by("bucket")
    return np.concatenate([np.zeros(0, np.uint8), *unpacked(table, "answer", np.uint8)])


def answered(asked: pa.Table, step: int, answer: np.ndarray, lengths: list[int]) -> pa.Table:
    """A row back to each shelf, with one byte for each key in the order it asked."""
    parts = np.split(answer.astype(np.uint8), np.cumsum(lengths)[:-1])
    return pa.table({
        "shelf": asked.column("shelf"), "bucket": asked.column("bucket"),
        "step": pa.array(np.full(len(parts), step), pa.int32()), "answer": pa.array([x.tobytes() for x in parts], pa.binary()),
    })


def packed_counts(counts: np.ndarray) -> bytes:
    """Counts in the fewest bytes that hold the largest of them, compressed, since most are small."""
    return zlib.compress(counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes(), 1)


def unpacked_counts(values: list[bytes], lengths: list[int]) -> np.ndarray:
    """Counts that `packed_counts` packed, joined."""
    plain = ((zlib.decompress(x), n) for x, n in zip(values, lengths) if n)
    parts = [np.frombuffer(x, f"u{len(x) // n}").astype(np.int64) for x, n in plain]
    return np.concatenate([np.zeros(0, np.int64), *parts])


def as_gaps(keys: np.ndarray) -> bytes:
    """Ascending keys as the first one and the gaps between them, in the fewest bytes that hold the widest gap."""
    gaps = np.diff(keys)
    width = (int(gaps.max(initial=0)).bit_length() + 7) // 8
    return bytes([width]) + keys[:1].tobytes() + gaps.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def from_gaps(value: bytes, n: int) -> np.ndarray:
    """The n keys that `as_gaps` packed."""
    keys = np.zeros((n, 8), np.uint8)
    keys[0] = np.frombuffer(value, np.uint8, 8, 1)
    keys[1:, : value[0]] = np.frombuffer(value, np.uint8, offset=9).reshape(n - 1, value[0])
    return np.cumsum(keys.view(np.uint64)[:, 0], dtype=np.uint64)
