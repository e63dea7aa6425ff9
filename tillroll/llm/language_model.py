"""Scoring texts with a word n-gram model learned from the corpus.

The model is a weighted automaton over phrases of up to three words.  Its
states are the histories that training holds: two words, one word or none.
From a state, an arc leads to every word seen after it.  For all other words a
failure arc, with a weight of its own, leads to the state with one word less;
the state without history has an arc for every word and one for unknown words.
A text is read once from left to right, carrying the state along.

Counts cover all training documents.  A group of documents asks for those that
its texts need, so the automaton is never in one place.  It asks for words and
pairs first.  Where no other group holds one of the pairs in a phrase of three
words, none holds the phrase, and its count needs no question.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import text
from tillroll.llm.shelves import (
    as_gaps, distinct, from_gaps, packed, packed_counts, shelf_of, shelves_and_buckets, unpacked, unpacked_counts,
)

#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(1)
#: Bytes of text on a shelf, and shelves for each bucket of counts.
SHELF_BYTES, SHELVES = 16 << 20, 2
#: Tokens whose weights are worked out at a time.
_BLOCK = 1 << 17
_WORDS, _PAIRS, _TRIPLES = 1, 2, 3


def _tokens(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each text's words (A-Z lower-cased) and end, and the texts' offsets."""
    data, offsets = text.byte_batch(column)
    codes, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, last in text.text_blocks(offsets):
        part = text.lower_ascii(data[offsets[first] : offsets[last]])
        starts, ends, at = text.word_spans(part, offsets[first : last + 1] - offsets[first])
        codes.append(np.insert(text.word_codes(part, starts, ends), at[1:], END))
        lengths.append(np.diff(at) + 1)
    return np.concatenate(codes), np.concatenate([[0], np.cumsum(np.concatenate(lengths))])


def _before(values: np.ndarray, offsets: np.ndarray, first) -> np.ndarray:
    """The value before each one; a text begins after `first`."""
    out = np.empty_like(values)
    out[1:] = values[:-1]
    out[offsets[:-1]] = first
    return out


class _Phrases:
    """The phrases of n words that end at each token of a shelf, and how often training holds them."""

    def __init__(self, keys: np.ndarray, learned: np.ndarray):
        self.keys, place = distinct(keys)
        self.place = place.astype(np.min_scalar_type(len(keys)))
        self.own = np.bincount(self.place[learned], minlength=len(self.keys))
        self.counts, self.shared = self.own.copy(), np.zeros(len(self.keys), bool)

    def at_tokens(self) -> np.ndarray:
        return self.counts[self.place]


class _Shelf:
    """The tokens of a group of documents with their phrases of one, two and three words."""

    def __init__(self, table: pa.Table):
        self.tokens, self.offsets = _tokens(table.column("text"))
        self.learned = np.repeat(table.column("training").to_numpy(), np.diff(self.offsets))
        self.pair_keys = text.mix(text.mix(_before(self.tokens, self.offsets, END), 2) + self.tokens, 3)
        self.words = _Phrases(text.mix(self.tokens, 1), self.learned)
        self.pairs = _Phrases(self.pair_keys, self.learned)

    def read_counts(self, answers: pa.Table) -> None:
        for kind, phrases in ((_WORDS, self.words), (_PAIRS, self.pairs)):
            phrases.counts, phrases.shared = _counts(answers, kind)

    def triples(self) -> _Phrases:
        """The phrases of three words; only those whose pairs both stand on other shelves may be shared."""
        # A first word has one end before it and no phrase of three: it gets a key that is never learned.
        first = np.zeros(len(self.tokens), bool)
        first[self.offsets[:-1]] = True
        keys = text.mix(text.mix(_before(self.pair_keys, self.offsets, 0), 4) + self.tokens, 5)
        keys[first] = 0
        found = _Phrases(keys, self.learned & ~first)
        shared = self.pairs.shared[self.pairs.place]
        found.shared[found.place] = shared & _before(shared, self.offsets, False)
        return found


def _questions(shelf: int, buckets: int, kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """A row to each bucket with the keys that it counts and how often this shelf trains on them."""
    rows = packed(shelf, buckets, keys, keys=keys, counts=counts)
    slices = [unpacked(rows, *x) for x in (("keys", np.uint64), ("counts", np.int64))]
    return pa.table({
        "bucket": rows.column("bucket"), "shelf": rows.column("shelf"), "kind": pa.array(np.full(rows.num_rows, kind), pa.int32()),
        "lengths": pa.array([len(x) for x in slices[0]], pa.int64()),
        "keys": pa.array([as_gaps(x) for x in slices[0]], pa.binary()),
        "counts": pa.array([packed_counts(x) for x in slices[1]], pa.binary()),
    })


def _counts(answers: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """How often training holds each phrase that the shelf asked about, and whether other shelves hold it."""
    own = answers.filter(pa.compute.equal(answers.column("kind"), kind)).sort_by("bucket")
    counts = unpacked_counts(own.column("counts").to_pylist(), own.column("lengths").to_pylist())
    return counts >> 1, counts & 1 > 0


def traverse(blocks) -> list[float]:
    """The log10 probability of each text, read from left to right.

    blocks yields columns of a stream of tokens: whether a text ends with the
    token, how many words of its history the longest known phrase with it has
    (-1 for an unknown word), the weight of that phrase's arc, and the weights of
    the failure arcs that leave the states of one and two words.
    """
    scores, state, total = [], 1, 0.0
    for columns in blocks:
        for ends, history, arc, after_one, after_two in zip(*(x.tolist() for x in columns)):
            if state == 2 and history < 2:
                total += after_two
                state = 1
            if state == 1 and history < 1:
                total += after_one
            total += arc
            state = min(history + 1, 2)
            if ends:
                scores.append(total)
                state, total = 1, 0.0
    return scores


def score_texts(docs: DataFrame, training: Column, pair_doubt: float = 500.0, triple_doubt: float = 100.0) -> DataFrame:
    """The log10 probability of every text.

    docs: doc_id, text and what `training` needs; training tells which rows the
    model learns from.  Tokens are the words of a text, A-Z lower-cased, and one
    end.  With c for counts in training, a word w has the probability

    * base(w) = (c(w) + 0.5) / (all tokens + 0.5 * (distinct tokens + 1)) without history,
    * p(w | h) = (c(h w) + pair_doubt * base(w)) / (c(h) + pair_doubt) after h,
    * p(w | g h) = (c(g h w) + triple_doubt * p(w | h)) / (c(g h) + triple_doubt) after g h,

    so the probabilities after any history sum to one.  An end stands before the
    first word of a text, and nothing before that end.

    Returns doc_id, training, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (of base alone) and score.  A null text is empty,
    and an empty text is one end.
    """
    if min(pair_doubt, triple_doubt) <= 0:
        raise ValueError("pair_doubt and triple_doubt must be above 0")
    shelves, buckets = shelves_and_buckets(docs, SHELF_BYTES, SHELVES)
    dealt = docs.select(
        shelf_of("doc_id", shelves), F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("training")
    )

    def ask(table: pa.Table) -> pa.Table:
        shelf, number = _Shelf(table), table.column("shelf")[0].as_py()
        return pa.concat_tables(
            _questions(number, buckets, kind, x.keys, x.own) for kind, x in ((_WORDS, shelf.words), (_PAIRS, shelf.pairs))
        )

    def ask_triples(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return questions.empty_table()
        shelf = _Shelf(table)
        shelf.read_counts(answers)
        triples = shelf.triples()
        return _questions(
            table.column("shelf")[0].as_py(), buckets, _TRIPLES, triples.keys[triples.shared], triples.own[triples.shared]
        )

    def answer(asked: pa.Table) -> pa.Table:
        kind, lengths = asked.column("kind")[0].as_py(), asked.column("lengths").to_pylist()
        keys = np.concatenate([from_gaps(*x) for x in zip(asked.column("keys").to_pylist(), lengths)])
        found, place = distinct(keys)
        # Sums of whole numbers below 2**53 are exact.
        counts = np.bincount(place, unpacked_counts(asked.column("counts").to_pylist(), lengths), len(found)).astype(np.int64)
        # The last bit of an answer tells whether several shelves hold the phrase.
        answers = (2 * counts + (np.bincount(place) > 1))[place]
        parts = [packed_counts(x) for x in np.split(answers, np.cumsum(lengths)[:-1])]
        to = asked.column("shelf").to_numpy()
        if kind == _WORDS:  # every shelf needs the totals of every bucket
            others = np.setdiff1d(np.arange(shelves), to)
            to, parts, lengths = np.concatenate([to, others]), parts + [b""] * len(others), lengths + [0] * len(others)
        return pa.table({
            "shelf": pa.array(to, pa.int64()), "bucket": pa.array(np.full(len(to), asked.column("bucket")[0].as_py()), pa.int64()),
            "kind": pa.array(np.full(len(to), kind), pa.int32()), "counts": pa.array(parts, pa.binary()),
            "lengths": pa.array(lengths, pa.int64()),
            "tokens": np.full(len(to), counts.sum()), "types": np.full(len(to), (counts > 0).sum()),
        })

    def read(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return result.empty_table()
        shelf = _Shelf(table)
        shelf.read_counts(answers)
        triples = shelf.triples()
        triples.counts[triples.shared] = _counts(answers, _TRIPLES)[0]
        totals = answers.filter(pa.compute.equal(answers.column("kind"), _WORDS))
        all_tokens, all_types = (pa.compute.sum(totals.column(x)).as_py() for x in ("tokens", "types"))

        offsets, last = shelf.offsets, shelf.tokens == END
        words, pairs, phrases = (x.at_tokens() for x in (shelf.words, shelf.pairs, triples))
        del shelf, triples
        histories = _before(words, offsets, words[offsets[1] - 1]), _before(pairs, offsets, 0)

        def base(words: np.ndarray) -> np.ndarray:
            return (words + 0.5) / (all_tokens + 0.5 * (all_types + 1))

        def weights():
            for low in range(0, len(words), _BLOCK):
                at = slice(low, low + _BLOCK)
                one, two = histories[0][at] + pair_doubt, histories[1][at] + triple_doubt
                after_none = base(words[at])
                after_one = (pairs[at] + pair_doubt * after_none) / one
                after_two = (phrases[at] + triple_doubt * after_one) / two
                known = np.select([phrases[at] > 0, pairs[at] > 0, words[at] > 0], [2, 1, 0], -1)
                arcs = np.select([known == 2, known == 1], [after_two, after_one], after_none)
                yield last[at], known, np.log10(arcs), np.log10(pair_doubt / one), np.log10(triple_doubt / two)

        return pa.table({
            "doc_id": table.column("doc_id"), "training": table.column("training"), "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat((words > 0).astype(np.int64), offsets[:-1]),
            "train_tokens": np.full(table.num_rows, all_tokens), "base_score": np.add.reduceat(np.log10(base(words)), offsets[:-1]),
            "score": pa.array(traverse(weights()), pa.float64()),
        })

    questions = pa.schema([
        ("bucket", pa.int64()), ("shelf", pa.int64()), ("kind", pa.int32()), ("lengths", pa.int64()), ("keys", pa.binary()),
        ("counts", pa.binary()),
    ])
    result = pa.schema([
        ("doc_id", pa.int64()), ("training", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
        ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()),
    ])
    asked = "bucket long, shelf long, kind int, lengths long, keys binary, counts binary"

    def answered(rows: DataFrame) -> DataFrame:
        return rows.groupBy("bucket", "kind").applyInArrow(
            answer, "shelf long, bucket long, kind int, counts binary, lengths long, tokens long, types long"
        ).repartition(shelves, "shelf")

    shelf = dealt.repartition(shelves, "shelf").groupBy("shelf")
    short = answered(shelf.applyInArrow(ask, asked))
    long = answered(shelf.cogroup(short.groupBy("shelf")).applyInArrow(ask_triples, asked))
    return shelf.cogroup(short.unionByName(long).groupBy("shelf")).applyInArrow(
        read, "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
