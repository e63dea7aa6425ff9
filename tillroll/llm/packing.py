"""Token sequences of one length, filled by documents laid end to end.

The corpus becomes one long row of tokens, cut at fixed distances.  Where a
document lies in that row is the sum of all tokens before it.  Two passes find
it without moving a text: each task that tokenizes a part of the corpus sums up
the tokens of its own documents, then the totals of the tasks are summed up.
A document that crosses a cut leaves a piece on either side.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import text
from tillroll.workspace import new_run_folder

#: New words after which a task forgets those it has not met since the last time.
REMEMBERED = 200_000
#: Bytes of text that a task tokenizes at a time.
_BLOCK = 1 << 22

# Kinds of bytes.  White space separates words; next to all others, the
# tokenizer's own rules decide.
_LETTER, _DIGIT, _SIGN, _SPACE, _OTHER = range(1, 6)
_kinds = np.full(256, _OTHER, np.uint8)
_kinds[33:127] = _SIGN
_kinds[ord("'")] = _OTHER
_kinds[[*range(65, 91), *range(97, 123)]] = _LETTER
_kinds[48:58] = _DIGIT
_kinds[list(text.SEPARATORS)] = _SPACE


def _kinds_of(data: np.ndarray) -> np.ndarray:
    """The kind of every byte of UTF-8 texts."""
    kinds = _kinds[data]
    # Accented letters up to U+00FF; the two signs among them stay.
    pair = np.flatnonzero(data[:-1] == 0xC3)
    pair = pair[(data[pair + 1] != 0x97) & (data[pair + 1] != 0xB7)]
    kinds[pair] = kinds[pair + 1] = _LETTER
    return kinds


def _is_one_run(word: bytes) -> bool:
    """Whether a word surely consists of letters only, also in lower case."""
    if word.isascii():
        return word.isalpha()
    value = word.decode("utf-8", "replace")
    return value.isalpha() and max(value) <= "\xff"


class WordTokenizer:
    """Token ids of texts from a tokenizer whose tokens never cross white space.

    It splits texts into runs of letters, digits and signs itself and asks the
    tokenizers library only about words that it has not met lately.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        vocabulary = self.library.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _ask(self, values: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(values, add_special_tokens=False)
        return [np.array(x.ids, np.uint32).tobytes() for x in found]

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words."""
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        new = []
        for word in words:
            if word in self.older:
                self.known[word] = self.older[word]
            else:
                new.append(word)
        # A run of letters ends with the one token that closes a word, so many can go at once.
        plain = [word for word in new if _is_one_run(word)]
        ids = np.frombuffer(self._ask([b" ".join(plain).decode()])[0], np.uint32)
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(plain):
            plain, ends = [], ends[:0]
        packed, low = ids.tobytes(), 0
        for word, high in zip(plain, (4 * ends).tolist()):
            self.known[word] = packed[low:high]
            low = high
        rest = [word for word in new if word not in self.known]
        self.known.update(zip(rest, self._ask([word.decode("utf-8", "replace") for word in rest])))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The ids of each text's tokens as packed 32-bit numbers."""
        kinds = _kinds_of(data)
        begins = np.ones(len(data), bool)
        before, kind = kinds[:-1], kinds[1:]
        begins[1:] = (before == _SPACE) | ((before != kind) | (kind == _DIGIT)) & (before <= _SIGN) & (kind <= _SIGN)
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        filled = kinds != _SPACE
        starts = np.flatnonzero(begins & filled)
        # All words without the white space between them, each once.
        places = np.cumsum(filled, dtype=np.int32)
        edges = np.append(places[starts] - 1, places[-1:]).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(text.lower_ascii(data[filled]))]
        ).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        ids = list(map(self.known.get, distinct))
        if None in ids:
            self._learn([word for word, found in zip(distinct, ids) if found is None])
            ids = [self.known[word] if found is None else found for word, found in zip(distinct, ids)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        first, place = np.cumsum(lengths) - lengths, words.indices.to_numpy()
        each = lengths[place]
        ends = np.concatenate([[0], np.cumsum(each)])
        tokens = np.frombuffer(b"".join(ids), np.uint32)[np.repeat(first[place] - ends[:-1], each) + np.arange(ends[-1])].tobytes()
        at = 4 * ends[np.searchsorted(starts, offsets)]
        out = [tokens[low:high] for low, high in zip(at[:-1].tolist(), at[1:].tolist())]
        # Special tokens are looked for before a text is split.
        marks = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
        for i in np.unique(np.searchsorted(offsets, marks, side="right") - 1).tolist():
            out[i] = self._ask([data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace")])[0]
        return out


@lru_cache(1)
def _tokenizer(content: str) -> WordTokenizer:
    return WordTokenizer(content)


def _tokenized(docs: DataFrame, tokenizer_file: str, end: int) -> DataFrame:
    """Each document's ids, the task that found them and the tokens before it there."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    closing = np.uint32(end).tobytes()

    def run(batches):
        tokenizer, task, before = _tokenizer(content.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            data, offsets = text.byte_batch(batch.column("text"))
            for first, last in text.text_blocks(offsets, _BLOCK):
                part = data[offsets[first] : offsets[last]]
                ids = [x + closing for x in tokenizer.encode(part, offsets[first : last + 1] - offsets[first])]
                tokens = np.array([len(x) // 4 for x in ids], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first), pa.array(ids, pa.binary()), pa.array(tokens),
                        pa.array(np.full(len(ids), task, np.int32)), pa.array(before + np.cumsum(tokens) - tokens),
                    ],
                    names=["doc_id", "ids", "doc_tokens", "task", "before"],
                )
                before += int(tokens.sum())

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, doc_tokens long, task int, before long")


def pack(docs: DataFrame, tokenizer_file: str, length: int = 4096, end: int = 2) -> DataFrame:
    """Lay the tokens of all documents end to end and cut them every `length` tokens.

    docs: doc_id and text; other columns are ignored.  Each document is
    followed by the id `end`, so a null or empty text is one token.  Every row
    is packed, also if its doc_id is null or comes again.  All sequences but
    the last are full, so that one alone needs padding.

    Returns a row for each piece of a document: doc_id, start (the document's
    tokens before it), length, doc_tokens (of the document, its end included),
    sequence_id, offset (tokens before it in the sequence), and ids, packed as
    unsigned 32-bit numbers with the lowest byte first.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "packing")
    _tokenized(docs, tokenizer_file, end).write.parquet(folder)
    found = spark.read.parquet(folder)
    totals = found.groupBy("task").agg(F.sum("doc_tokens").alias("total"))
    # One row for each task that tokenized: few enough for one window and for every executor.
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("earlier"))
    first = F.col("first")
    after = first + F.col("doc_tokens")

    def piece(sequence):
        start = F.greatest(sequence * length - first, F.lit(0))
        size = F.least((sequence + 1) * length, after) - first - start
        ids = F.substring("ids", (4 * start + 1).cast("int"), (4 * size).cast("int"))
        return F.struct(
            start.alias("start"), size.alias("length"), sequence.alias("sequence_id"),
            (first + start - sequence * length).alias("offset"), ids.alias("ids"),
        )

    sequences = F.sequence(F.expr(f"first div {length}"), F.expr(f"(first + doc_tokens - 1) div {length}"))
    placed = found.join(F.broadcast(tasks), "task").withColumn("first", F.col("earlier") + F.col("before"))
    pieces = placed.select("doc_id", "doc_tokens", F.explode(F.transform(sequences, piece)).alias("piece"))
    return pieces.select("doc_id", "piece.start", "piece.length", "doc_tokens", "piece.sequence_id", "piece.offset", "piece.ids")


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences: sequence_id, its ids in order (packed as in the
    pieces), and doc_ids and offsets, which tell where each piece begins.

    A sequence has as many pieces as tokens at most.
    """
    gathered = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("pieces"))
    return gathered.select(
        "sequence_id", F.aggregate("pieces.ids", F.lit(b""), lambda joined, ids: F.concat(joined, ids)).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"), F.col("pieces.offset").alias("offsets"),
    )
