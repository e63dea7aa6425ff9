"""The training-data operators against plain versions, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe, language_model, minhash, mixing, near_vectors, neighbours, quality, repeated_text, repeated_words, toxicity,
)

SCHEMA = "doc_id long, text string, source string, shelf string, size string, score string"


def made_up_texts() -> list[tuple]:
    """Rows with shared passages, copies, odd texts and repeated or missing ids."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7)))
    shared = " ".join(word() for _ in range(120))
    texts = [" ".join(word() for _ in range(draw.randint(0, 90))) for _ in range(40)]
    texts += [f"{texts[i]} {shared[draw.randint(0, 80):]} {word()}" for i in range(20)]
    texts += [texts[3], texts[45], texts[45] + " end", "", None, "  \n\t", "x", "la " * 4000, "la " * 3000, "é" * 400, "ab" * 30_0000]
    rows = [(i, t, f"s{i % 4}" if i % 5 else None, "a", "b", "c") for i, t in enumerate(texts)]
    return rows + [rows[42], (None, texts[45], "s1", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3)


def removed(units: list[tuple], width: int) -> list[tuple]:
    """Units left of (doc_id, sequence) after the removal of repeated windows."""
    first = {}
    for i, x in units:
        for j in range(len(x) - width + 1):
            key = tuple(x[j : j + width]) if isinstance(x, list) else x[j : j + width]
            first[key] = min(i, first.get(key, i))
    out = []
    for i, x in units:
        gone = np.zeros(len(x), bool)
        for j in range(len(x) - width + 1):
            key = tuple(x[j : j + width]) if isinstance(x, list) else x[j : j + width]
            if first[key] < i:
                gone[j : j + width] = True
        out.append((i, [u for u, g in zip(x, gone) if not g]))
    return out


def test_repeated_bytes_go_from_later_documents(docs):
    rows = [(10**9 if r[0] is None else r[0], (r[1] or "").encode()) for r in made_up_texts()]
    got = [(10**9 if r.doc_id is None else r.doc_id, bytes(r.kept)) for r in repeated_text.without_repeats(docs).collect()]
    assert sorted(got) == sorted((i, bytes(x)) for i, x in removed(rows, 50))


def test_repeated_words_go_from_later_documents(docs):
    rows = [(r[0], (r[1] or "").encode().split()) for r in made_up_texts()]
    got = repeated_words.without_repeated_words(docs, 50).where("doc_id is not null").collect()
    want = removed([r for r in rows if r[0] is not None], 50)
    assert sorted((r.doc_id, r.kept) for r in got) == sorted((i, b" ".join(x).decode()) for i, x in want)


def test_near_duplicates_form_groups(docs):
    sets = {}
    for i, value, *_ in made_up_texts():
        words = (value or "").encode().lower().split()
        if i is not None:
            sets[i] = {tuple(words[j : j + 4]) for j in range(max(len(words) - 3, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = minhash.near_duplicates(docs, words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == docs.count()


def test_tokens_equal_the_library_and_decode_to_the_text(docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = docs.unionByName(docs.limit(1).withColumn("text", F.lit("a<|endoftext|> it's   12 日本 🙂")))
    tokenizer = Tokenizer.from_file(file)
    encoded = bpe.encode(odd.withColumn("copy", F.col("text")), file)
    rows = bpe.decode(encoded, file).collect()
    assert len(rows) == odd.count()
    for row in rows:
        assert row.ids == tokenizer.encode(row["copy"] or "", add_special_tokens=False).ids
        assert row.text == (row["copy"] or "")
    both = bpe.encode_and_decode(odd.withColumn("copy", F.col("text")), file)
    assert sorted(map(repr, both.select(rows[0].__fields__).collect())) == sorted(map(repr, rows))


class PlainModel:
    """Counts of phrases of up to three words in dictionaries, and the probabilities they give."""

    def __init__(self, texts, pair_doubt, triple_doubt):
        self.doubt, self.counts, self.histories = (pair_doubt, triple_doubt), Counter(), Counter()
        for tokens in map(self.tokens, texts):
            for i in range(1, len(tokens)):
                for n in range(min(i, 2) + 1):
                    self.counts[tokens[i - n : i + 1]] += 1
                    self.histories[tokens[i - n : i]] += 1
        self.kinds = {phrase[0] for phrase in self.counts if len(phrase) == 1}

    @staticmethod
    def tokens(text):
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        return ("", *re.findall(r"[^\x20\x09-\x0D]+", lower), "")

    def chance(self, history, word):
        if not history:
            return (self.counts[(word,)] + 0.5) / (self.histories[()] + 0.5 * (len(self.kinds) + 1))
        doubt = self.doubt[len(history) - 1]
        shorter = self.chance(history[1:], word)
        return (self.counts[(*history, word)] + doubt * shorter) / (self.histories[history] + doubt)

    def score(self, text, most=2):
        tokens = self.tokens(text)
        return sum(math.log10(self.chance(tokens[max(i - most, 0) : i], tokens[i])) for i in range(1, len(tokens)))


@pytest.mark.parametrize("shelf_bytes", [language_model.SHELF_BYTES, 40_000])
def test_text_scores_equal_a_plain_model(docs, monkeypatch, shelf_bytes):
    monkeypatch.setattr(language_model, "SHELF_BYTES", shelf_bytes)
    learned = F.col("doc_id") % 5 != 1
    rows = docs.select("doc_id", "text").collect()
    plain = PlainModel([r.text for r in rows if r.doc_id is not None and r.doc_id % 5 != 1], 3.0, 2.0)
    want = sorted(
        (-1 if r.doc_id is None else r.doc_id, len(plain.tokens(r.text)) - 1, plain.score(r.text), plain.score(r.text, 0)) for r in rows
    )
    got = language_model.score_texts(docs, learned, 3.0, 2.0).collect()
    found = sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.score, r.base_score) for r in got)
    assert [x[:2] for x in found] == [x[:2] for x in want]
    assert np.array(found) == pytest.approx(np.array(want), rel=1e-9)
    assert {r.train_tokens for r in got} == {plain.histories[()]}


def test_probabilities_after_any_history_sum_to_one():
    plain = PlainModel(["a b a b c", "b c a", "", "a b d"], 3.0, 2.0)
    histories = [(), ("",), ("a",), ("zz",), ("a", "b"), ("", "a"), ("c", "b"), ("zz", "a")]
    for history in histories:  # "other" stands for all unknown words
        assert sum(plain.chance(history, word) for word in [*plain.kinds, "other"]) == pytest.approx(1)


def test_counts_of_word_pairs_stay_apart(spark):
    # The keys of "git tot" and "furu gepu" have their lower 32 bits and their bucket in common.
    rows = [(1, "git tot"), (2, "furu"), (3, "gepu"), (4, "furu gepu")]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 4, 1.0, 1.0)
    got = {r.doc_id: r.score for r in scored.collect()}
    # Seven tokens of five kinds.  furu and gepu each came once in three texts, never in a row: from the state
    # "start furu", two failure arcs of one half each lead to gepu.
    assert got[4] == pytest.approx(np.log10([(1 + 0.15) / 4, 0.15 / 2 / 2, (1 + 0.35) / 2]).sum())


def test_sources_reach_their_targets(spark):
    rows = [(i, "word " * (1 + i % 7), f"s{min(i % 9, 4)}" if i % 11 else None) for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    per_source = mixed.groupBy("source").agg(
        F.sum("size").alias("size"), F.max("source_size").alias("known"), F.max("target").alias("target"),
        F.sum(F.col("size") * F.col("passes")).alias("taken"), F.max("passes").alias("most"),
    ).collect()
    assert sum(r.target for r in per_source) == pytest.approx(sum(r["size"] for r in per_source))
    for r in per_source:
        assert r["size"] == r.known and r.most <= 3 and r.target <= 3 * r.known + 1e-6 and abs(r.taken - r.target) <= 7
    assert mixed.exceptAll(mixed).count() == 0


def test_sources_of_one_size_and_weight_share_one_level(spark):
    sizes = spark.createDataFrame([(x, 100) for x in ("a", "b", "c", "d", "e", None)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets == {"a": 50, "b": 100, "c": 150, "d": 50, "e": 100, None: 150}


def test_near_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    rows = [(i, [float(x) for x in centres[i % 12] + 0.07 * draw.normal(size=16)], i % 2) for i in range(300)]
    rows += [(300 + i, rows[5][1], 1) for i in range(20)]
    rows += [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, rows[5][1], None)]
    got = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    x = np.array([np.float32(r[1]) for r in rows[:320]], np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    labels = np.array([r[2] for r in rows[:320]])
    near = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    group = np.arange(320)
    for _ in range(320):
        group = np.array([group[near[i]].min() for i in range(320)])
    assert near.sum() > 1000
    assert [(got[i].n_links, got[i].component_id) for i in range(320)] == [(near[i].sum() - 1, group[i]) for i in range(320)]
    assert all(got[i].n_links == 0 and got[i].kept for i in (400, 401, 402, 403))


def test_nearest_vectors_are_found(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(3000, 16)).astype(np.float32)
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)] + [(5000, None), (5001, [0.0] * 16), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), 5).collect()
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 100):
        near = unit @ unit[q]
        near[q] = -2
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(-near)[:5].tolist()))
    assert hits >= 0.9 * 150 and len(found) == 150


@pytest.mark.parametrize("n", [2, 4, 9])
def test_small_tables_give_as_many_neighbours_as_they_hold(spark, n):
    x = np.random.default_rng(n).normal(size=(n, 8))
    vectors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors, 5).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == {i: min(5, n - 1) for i in range(n)}


def test_repeated_rows_are_one_neighbour(spark):
    # Ids 1 to 8 lie ever further from id 0; 1 has many rows with slightly different vectors, and 2 many equal ones.
    rows = [(i, [1.0, 0.1 * i]) for i in range(9)] + [(1, [1.0, 0.1 + 0.001 * j]) for j in range(20)] + [(2, [1.0, 0.2])] * 20
    rows += [(20 + i, [1.0, 0.2]) for i in range(2)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.where("vec_id = 0"), 5, visited=1.0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 20, 21, 3]


def test_quality_is_learned_from_good_texts_only(spark):
    draw = random.Random(1)
    clean = lambda: " ".join(draw.choice("the cat sat on a mat by some old tree".split()) for _ in range(60)) + "."
    rows = [(i, clean() if i % 4 else clean().upper().replace(" ", "!! ")) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    weights = quality.fit(docs.where("doc_id < 800"), docs.where("doc_id < 800 and doc_id % 4 > 0"), 0.75)
    scored = quality.score(docs.where("doc_id >= 800").unionByName(spark.createDataFrame([(0, None)], docs.schema)), weights).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 4 > 0) for r in scored if r.text]
    assert len(scored) == 401 and sum(right) >= 0.97 * len(right)


def test_severity_grows_with_hostile_words(spark):
    draw = random.Random(2)
    # Words made up for this test stand for insults.
    def text(hostile: int) -> str:
        words = ["".join(draw.choice("abcdefgh") for _ in range(4)) for _ in range(50)] + [draw.choice(["zorkish", "zorkle", "vexan"]) for _ in range(hostile)]
        return " ".join(draw.sample(words, len(words)))

    rows = [(i, text((i % 8 == 0) * (1 + i % 3 * 3)), int(i % 8 == 0)) for i in range(1600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled, labelled)
    new = spark.createDataFrame([(0, text(0), "x"), (1, text(1), "x"), (2, text(8), "x"), (3, None, "x")], "doc_id long, text string, grade string")
    got = [r.severity for r in toxicity.grade(new, model).orderBy("doc_id").collect()]
    assert got[0] < 0.5 and got[3] < 0.5 and got[0] < got[1] < got[2] and got[2] > 1.5


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (
        repeated_text.without_repeats(docs), repeated_words.without_repeated_words(docs), minhash.near_duplicates(docs),
        bpe.encode(docs, file), language_model.score_texts(docs, F.lit(True)), mixing.mix_sources(docs),
        near_vectors.near_vectors(vectors), neighbours.nearest(vectors, vectors),
        quality.score(docs, quality.fit(docs, docs, 0.5)), toxicity.grade(docs, toxicity.fit(docs, docs)),
    ):
        assert result.count() == 0
