"""Phrases whose words stand together more often than chance, for each language.

Every run of up to `longest` words gets a fingerprint from prefix polynomials
(Rabin-Karp) modulo primes.  Tasks count equal fingerprints in their part of
the corpus, and one shuffle adds the counts up and keeps the place of one
occurrence.  A longer phrase comes no more often than the word pairs in it, so a
second pass over the texts counts only those whose pairs all come often enough.
Only frequent phrases are then read from their places in the texts; whatever
follows compares their words, not fingerprints.

Phrases of no words stand for the words themselves: their count is the number
of all words of a language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import text
from tillroll.workspace import new_run_folder

#: Characters that end a piece of text; no phrase crosses them.
STOPS = b".,;:!?\n\x0b\x0c\r"
#: Prime moduli of the polynomials.  The first two give the fingerprint, the
#: third tells different phrases with one fingerprint apart.
PRIMES = (2147483647, 2147483629, 2147483587)
#: The polynomials' bases, for the bytes of words and for the words of phrases.
#: With one base for both, "ad d" and "ae c" would be alike.
_BASES = ((1203948573, 982451653, 1640531527), (1597334677, 1103515245, 747796405))
#: Bytes of text in which a task counts before it sends anything.
_BLOCK = 3 << 22
#: Codes that share one running polynomial.
_STEP = 1 << 17
#: Bits that tell which word pairs may be frequent, and those of one page.  Pairs
#: that share a bit only cost the second pass some work: its counts are exact.
_BITS, _PAGE = 1 << 27, 1 << 19
#: Parts of a language's phrases that are ranked before all of them.
_RANKED_PARTS = 64

_plain = text.lower_ascii(np.arange(256, dtype=np.uint8))
_plain[list(STOPS)] = ord("\n")
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, prime: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of a base, and of its inverse."""
    if base not in _tables or len(_tables[base][0]) < n:
        found = []
        for base_or_inverse in (base, pow(base, -1, prime)):
            powers = np.ones(1, np.uint64)
            while len(powers) < max(n, 2 * _STEP):
                powers = np.concatenate([powers, powers * np.uint64(pow(base_or_inverse, len(powers), prime)) % np.uint64(prime)])
            found.append(powers)
        _tables[base] = tuple(found)
    return _tables[base][0][:n], _tables[base][1][:n]


def _values(base: int, which: int, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The polynomial's value for each run of codes, wherever it stands."""
    prime = np.uint64(PRIMES[which])
    powers, inverse = _powers(base, PRIMES[which], len(codes) + 1)
    running = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[:-1] % prime, out=running[1:])
    return (running[ends] - running[starts]) % prime * inverse[starts] % prime


def _word_values(which: int, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The polynomial's value for every word's bytes."""
    out, a = np.empty(len(starts), np.uint64), 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + _STEP, side="right")))
        low = starts[a]
        codes = data[low : ends[b - 1]].astype(np.uint64) + np.uint64(1)
        out[a:b] = _values(_BASES[0][which], which, codes, starts[a:b] - low, ends[a:b] - low)
        a = b
    return out


def _run_values(which: int, words: np.ndarray, n: int) -> np.ndarray:
    """The polynomial's value for each run of n words."""
    parts = [np.zeros(0, np.uint64)]
    for low in range(0, len(words) - n + 1, _STEP):
        part = words[low : low + _STEP + n - 1]
        at = np.arange(len(part) - n + 1)
        parts.append(_values(_BASES[1][which], which, part, at, at + n))
    return np.concatenate(parts)


class _Phrases:
    """The phrases of some texts, each told by its first word and its length."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        self.data = _plain[data]
        self.starts, self.ends, self.at = text.word_spans(self.data, offsets)
        stops = np.flatnonzero((self.data >= 10) & (self.data <= 13))
        piece = np.searchsorted(stops, self.starts)
        self.joined = piece[1:] == piece[:-1]
        inner = self.at[1:-1]
        self.joined[inner[(inner > 0) & (inner < len(self.starts))] - 1] = False
        self.languages = languages
        self.words = [_word_values(i, self.data, self.starts, self.ends) for i in range(len(PRIMES))]

    def owner(self, first: np.ndarray) -> np.ndarray:
        """The text of each word."""
        return np.searchsorted(self.at, first, side="right") - 1

    def join_only(self, bits: np.ndarray) -> None:
        """Let phrases hold only word pairs that have a bit."""
        first, _, prints, *_ = self.of_length(2)
        slots = prints & np.uint64(_BITS - 1)
        self.joined = np.zeros_like(self.joined)
        self.joined[first] = bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1

    def of_length(self, n: int):
        """First word, text, fingerprint, mark and weight of each phrase of n words."""
        if not n:
            owner = np.flatnonzero(np.diff(self.at))
            first, values = self.at[owner], [np.zeros(len(owner), np.uint64)] * len(PRIMES)
            weights = np.diff(self.at)[owner]
        else:
            whole = np.ones(max(len(self.starts) - n + 1, 0), bool)
            for i in range(n - 1):
                whole &= self.joined[i : i + len(whole)]
            first = np.flatnonzero(whole)
            values = [_run_values(i, words, n)[first] for i, words in enumerate(self.words)]
            owner, weights = self.owner(first), np.ones(len(first), np.int64)
        language = self.languages[owner]
        prints = text.mix((values[0] << np.uint64(31) | values[1]) + language, n)
        return first, owner, prints, (values[2] ^ language >> np.uint64(33)).astype(np.int32), weights


def _blocks(batch: pa.RecordBatch):
    """The phrases of groups of texts, with the first row of each group."""
    data, offsets = text.byte_batch(batch.column("text"))
    languages = batch.column("language").to_numpy().view(np.uint64)
    for a, b in text.text_blocks(offsets, _BLOCK):
        yield a, b, _Phrases(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], languages[a:b])


def _counted(lengths: range, pairs: Broadcast | None = None):
    """One row for each phrase of a block of texts, in the order of the texts.

    With pairs, phrases that hold a pair without a bit there are left out.
    """

    def run(batches):
        for batch in batches:
            places = batch.column("place").to_numpy()
            for a, _, phrases in _blocks(batch):
                if pairs is not None:
                    phrases.join_only(pairs.value)
                for n in lengths:
                    _, owner, prints, marks, weights = phrases.of_length(n)
                    if not len(prints):
                        continue
                    order = np.argsort(prints)
                    prints, marks = prints[order], marks[order]
                    new = np.flatnonzero(np.append(True, (prints[1:] != prints[:-1]) | (marks[1:] != marks[:-1])))
                    # Neighbours of one text have most bytes in common, which keeps the shuffle small.
                    first = np.minimum.reduceat(order, new)
                    by_text = np.argsort(first)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(prints[new][by_text].view(np.int64)), pa.array(marks[new][by_text]),
                            pa.array(np.add.reduceat(weights[order], new)[by_text]), pa.array(places[a + owner[first[by_text]]]),
                        ],
                        names=["print", "mark", "seen", "place"],
                    )

    return run


def _spelled(longest: int):
    """The words of the wanted phrases of each text."""

    def run(batches):
        for batch in batches:
            for a, b, phrases in _blocks(batch):
                wanted = batch.column("wanted").slice(a, b - a)
                row = np.repeat(np.arange(b - a), pa.compute.list_value_length(wanted).to_numpy(zero_copy_only=False))
                prints, marks, seen = (x.to_numpy() for x in wanted.flatten().flatten())
                counts = dict(zip(zip(row.tolist(), prints.tolist(), marks.tolist()), seen.tolist()))
                sought = np.unique(prints)
                rows, words, spelled, seen = [], [], [], []
                for n in range(longest + 1):
                    first, owner, prints, marks, _ = phrases.of_length(n)
                    prints = prints.view(np.int64)
                    near = np.flatnonzero(np.isin(prints, sought))
                    for i, *key in zip(first[near].tolist(), owner[near].tolist(), prints[near].tolist(), marks[near].tolist()):
                        count = counts.pop(tuple(key), None)
                        if count is not None:
                            rows.append(a + key[0])
                            words.append(n)
                            spelled.append(b" ".join(phrases.data[x:y].tobytes() for x, y in zip(phrases.starts[i : i + n], phrases.ends[i : i + n])))
                            seen.append(count)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("lang").take(pa.array(rows, pa.int64())), pa.array(words, pa.int32()),
                        pa.array(spelled, pa.string()), pa.array(seen, pa.int64()),
                    ],
                    names=["lang", "words", "phrase", "seen"],
                )

    return run


def _pair_bits(frequent: DataFrame) -> Broadcast:
    """A bit for each frequent phrase; their number is fixed, and so is what the driver gets."""

    def page(table: pa.Table) -> pa.Table:
        bits = np.zeros(_PAGE, np.uint8)
        bits[table.column("slot").to_numpy() % _PAGE] = 1
        return pa.table({"page": table.column("page")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    slots = frequent.select(F.col("print").bitwiseAND(F.lit(_BITS - 1)).alias("slot")).distinct()
    pages = slots.withColumn("page", F.expr(f"slot div {_PAGE}")).groupBy("page").applyInArrow(page, "page long, bits binary")
    found = np.zeros((_BITS // _PAGE, _PAGE // 8), np.uint8)
    for row in pages.collect():
        found[row.page] = np.frombuffer(row.bits, np.uint8)
    return frequent.sparkSession.sparkContext.broadcast(found.ravel())


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """lang, words (their number), phrase and seen (its count) of each phrase of
    up to `longest` words that comes at least `least` times in its language."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "phrases")
    lang = F.coalesce(F.col("lang"), F.lit("und"))
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("place"), F.coalesce("text", F.lit("")).alias("text"),
        lang.alias("lang"), F.xxhash64(lang).alias("language"),
    )
    pairs = None
    for name, lengths in (("pairs", range(min(longest, 2) + 1)), ("longer", range(3, longest + 1))):
        (
            texts.select("place", "text", "language").mapInArrow(_counted(lengths, pairs), "print long, mark int, seen long, place long")
            # Counts were added up within the tasks; what is left is mostly distinct.
            .repartition("print").groupBy("print", "mark").agg(F.sum("seen").alias("seen"), F.min("place").alias("place"))
            .where(F.col("seen") >= least).write.parquet(f"{folder}/counts/{name}")
        )
        pairs = pairs or _pair_bits(spark.read.parquet(f"{folder}/counts/{name}"))
    counts = spark.read.parquet(f"{folder}/counts/pairs", f"{folder}/counts/longer")
    wanted = counts.groupBy("place").agg(F.collect_list(F.struct("print", "mark", "seen")).alias("wanted"))
    # Rows that share a doc_id spell the same phrases.
    texts.join(wanted, "place").select("text", "lang", "language", "wanted").mapInArrow(
        _spelled(longest), "lang string, words int, phrase string, seen long"
    ).distinct().write.parquet(f"{folder}/phrases")
    return spark.read.parquet(f"{folder}/phrases")


def _part(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("split", start, length), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, absorbed: int = 50, top: int = 2000) -> DataFrame:
    """The `top` most telling phrases of each language.

    docs: doc_id, text and lang; other columns are ignored.  A-Z count as a-z;
    a null lang is "und", and null and empty texts hold no words.  Repeated
    rows count again.  Phrases have 2 to `longest` words, within a piece of text
    between STOPS, and come `least` times or more.

    Cut in two parts that come l and r times, a phrase that comes a times scores
    floor(1000000 * a * a / (l * r)); its lowest-scoring cut counts, the
    earliest of equal ones.  A phrase is dropped when a longer one that holds it
    comes at least `absorbed` times for each 100 of its own.

    Returns lang, rank, phrase (words joined by a space), a, l, r, n (words of
    the language) and score, by score, then a, then the phrase's bytes.
    """
    phrases = frequent_phrases(docs, longest, least)
    candidates = phrases.where("words >= 2").select("lang", "phrase", "words", F.col("seen").alias("a"), F.split("phrase", " ").alias("split"))
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _part(F.lit(1), F.col("cut")).alias("left"),
        _part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"),
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("seen").alias(count)), ["lang", side])
    exact = {c: f"cast({c} as decimal(19, 0))" for c in "alr"}
    score = F.expr(f"(cast(1000000 as decimal(7, 0)) * {exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))

    inner = F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")
    within = (
        candidates.where("words > 2").select("*", inner)
        .select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
        .groupBy("lang", _part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    )
    kept = (
        scored.join(within, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a")))
        .join(phrases.where("words = 0").select("lang", F.col("seen").alias("n")), "lang")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", F.pmod(F.hash("phrase"), F.lit(_RANKED_PARTS)).alias("part"))
    )
    order = F.desc("score"), F.desc("a"), "phrase"
    for keys in (("lang", "part"), ("lang",)):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return kept.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
