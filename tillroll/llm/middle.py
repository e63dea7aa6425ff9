"""Texts with their middle moved to the end, for training models to fill gaps.

A model that reads what stands before and after a gap, and then the gap, learns
to write into the middle of a text.  A text is cut in two places, a sentinel
is put before each of its three parts, and the parts change places in the same
byte array: two neighbouring blocks swap when each is reversed and then both
together.  The same rotation, taken back, restores the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import text

#: The sentinels before what precedes the gap, what follows it, and the gap.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Bytes of text that a task arranges at a time.
_BLOCK = 1 << 22
_RESULTS = ("text", "units", "form", "prefix_chars", "middle_chars", "restored")


def swap(data: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the neighbouring blocks start:cut and cut:end by three reversals."""
    for low, high in ((start, cut), (cut, end), (start, end)):
        block = data[low:high]
        block.reverse()
        data[low:high] = block


def arrange(value: bytes, first: int, second: int, form: str) -> bytearray:
    """The text with its part first:second at the end, behind the sentinels.

    form is psm for prefix, suffix, middle, and spm for suffix, prefix, middle.
    """
    data = bytearray(value)
    data[second:second] = SUFFIX
    data[first:first] = MIDDLE
    data[:0] = PREFIX
    suffix = second + len(PREFIX) + len(MIDDLE)
    swap(data, first + len(PREFIX) if form == "psm" else 0, suffix, len(data))
    return data


def restore(value: bytes, form: str) -> bytes:
    """The text that `arrange` was given; a plain text is itself."""
    if form == "plain":
        return value
    data = bytearray(value)
    if form == "psm":
        start = data.index(SUFFIX)
        cut = data.index(MIDDLE, start)
    else:
        start, cut = 0, data.index(PREFIX)
    suffix = start + len(data) - cut
    swap(data, start, cut, len(data))
    del data[suffix : suffix + len(SUFFIX)]
    middle = data.index(MIDDLE)
    del data[middle : middle + len(MIDDLE)]
    del data[: len(PREFIX)]
    return bytes(data)


def _cuts(data: np.ndarray, offsets: np.ndarray, *draws: np.ndarray):
    """Units of each text, and the bytes where its middle begins and ends.

    A unit is a word with the white space before it, or white space at the end.
    """
    _, ends, at = text.word_spans(data, offsets)
    words, size = np.diff(at), np.diff(offsets)
    last = np.concatenate([[0], ends])[at[1:]]
    units = words + (size > 0) * ((words == 0) | (last < offsets[1:]))
    chosen = np.sort([draw % (units + 1) for draw in draws], axis=0)
    behind = np.concatenate([ends, [0]])
    cuts = [
        np.where(n == 0, 0, np.where(n <= words, behind[np.minimum(at[:-1] + n - 1, len(ends))] - offsets[:-1], size))
        for n in chosen
    ]
    return units, *cuts


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _arranged(batches):
    """Batches of texts, draws and other columns, with the texts arranged."""
    for batch in batches:
        data, offsets = text.byte_batch(batch.column("text"))
        for first, last in text.text_blocks(offsets, _BLOCK):
            rows = batch.slice(first, last - first)
            part, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            one, two = (rows.column(f"cut_{i}").to_numpy() for i in (1, 2))
            units, low, high = _cuts(part, at, one, two)
            texts, forms, before, within = [], [], [], []
            for a, b, x, y, form in zip(at[:-1], at[1:], low, high, rows.column("form").to_pylist()):
                value = part[a:b].tobytes()
                if form == "plain" or not value or any(mark in value for mark in (PREFIX, SUFFIX, MIDDLE)):
                    texts.append(value)
                    forms.append("plain")
                    before.append(None)
                    within.append(None)
                    continue
                texts.append(bytes(arrange(value, x, y, form)))
                forms.append(form)
                before.append(_characters(part[a : a + x]))
                within.append(_characters(part[a + x : a + y]))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"), pa.array(texts, pa.string()), pa.array(units, pa.int64()), pa.array(forms, pa.string()),
                    pa.array(before, pa.int64()), pa.array(within, pa.int64()), rows.column("other"),
                ],
                names=["doc_id", *_RESULTS[:-1], "other"],
            )


def _restored(batches):
    """Batches of arranged texts with one more column, the texts as they were."""
    for batch in batches:
        data, offsets = text.byte_batch(batch.column("text"))
        forms = batch.column("form").fill_null("plain").to_pylist()
        texts = [restore(data[a:b].tobytes(), form) for a, b, form in zip(offsets[:-1], offsets[1:], forms)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "restored"])


def _draw(seed: int, part: int) -> Column:
    """One of eight random 32-bit numbers that a document's id and the seed fix."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return F.conv(F.substring(F.sha2(name.cast("binary"), 256), 8 * part + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42, restored: bool = False
) -> DataFrame:
    """Move the middle of about `percent` of 100 texts to their end.

    docs: doc_id, text and any other columns.  Of the texts that change,
    `suffix_first` of 100 begin with the suffix (form spm), the others with the
    prefix (psm).  Cuts lie between words; doc_id and seed alone decide, so
    reruns agree, and rows with one doc_id are treated alike.  Empty texts, and
    texts that hold a sentinel already, stay plain; a null text is empty.

    Returns doc_id, text as arranged, units (words, and white space at the
    end), form, prefix_chars and middle_chars (null if plain) and the other
    columns, without those that have a result's name.  With `restored`, a
    column of that name holds each text rebuilt from its arranged form.
    """
    form = F.when(_draw(seed, 2) % 100 >= percent, "plain").when(_draw(seed, 3) % 100 < suffix_first, "spm").otherwise("psm")
    kept = [c for c in docs.columns if c != "doc_id" and c not in _RESULTS]
    other = F.struct(*([F.col(f"`{c}`") for c in kept] or [F.lit(None).cast("int").alias("none")])).alias("other")
    source = docs.select("doc_id", "text", _draw(seed, 0).alias("cut_1"), _draw(seed, 1).alias("cut_2"), form.alias("form"), other)
    types = {f.name: f.dataType.simpleString() for f in source.schema}
    schema = (
        f"doc_id {types['doc_id']}, text string, units long, form string, prefix_chars long, middle_chars long, "
        f"other {types['other']}"
    )
    if restored:
        moved = source.mapInArrow(lambda batches: _restored(_arranged(batches)), f"{schema}, restored string")
    else:
        moved = source.mapInArrow(_arranged, schema)
    return moved.select("doc_id", *_RESULTS[: 6 if restored else 5], *(F.col(f"other.`{c}`") for c in kept))


def restore_order(arranged: DataFrame) -> DataFrame:
    """The texts as `fill_in_middle` was given them, from text and form.

    Other columns stay; a null text becomes empty.
    """
    rest = [c for c in arranged.columns if c not in ("text", "form", "restored")]
    source = arranged.select("text", "form", *(f"`{c}`" for c in rest))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema)
    return source.mapInArrow(_restored, f"{schema}, restored string").select(
        F.col("restored").alias("text"), *(f"`{c}`" for c in rest)
    )
