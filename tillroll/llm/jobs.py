"""Jobs that apply the operators of this package to a folder of stored tables.

Each takes the session and the folder; the tables are documents, labels and
embeddings.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe, collocations, language_model, middle, minhash, mixing, near_vectors, neighbours, packing, quality, repeated_text,
    repeated_words, toxicity,
)
from tillroll.sources.tables import read_table


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several fixed random parts."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def learned_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs with a quality score, learned from the labels and documents outside fold 2 of 4."""
    known = labels.where(~in_fold(4, 2) & F.col("quality").isNotNull())
    share = known.agg(F.avg("quality")).first()[0]
    prior = min(max(0.5 if share is None else share, 0.01), 0.99)
    return quality.score(docs, quality.fit(docs.where(~in_fold(4, 2)), known.where("quality = 1"), prior))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being a good text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = learned_quality(docs, read_table(spark, tables_dir, "labels"))
    return scored.select(
        "doc_id", in_fold(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without byte strings of earlier documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeated_text.without_repeats(docs, 50).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"), words=4, percent=80)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of every document's token ids and decoded text."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"))


def repeated_words_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without runs of 50 words of earlier documents."""
    kept = repeated_words.without_repeated_words(read_table(spark, tables_dir, "documents"), 50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a model of the documents outside fold 1 of 5."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = language_model.score_texts(docs, ~in_fold(5, 1))
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def toxic_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected severity, learned from labels outside fold 2 of 4."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~in_fold(4, 2) & F.col("toxic").isNotNull())
    model = toxicity.fit(docs, labels)
    return toxicity.grade(docs, model).select(
        "doc_id", in_fold(4, 2).alias("held_out"), F.col("toxic_chance").alias("score"),
        (F.col("toxic_chance") >= 0.5).cast("int").alias("predicted"), "severity", "grade",
    )


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with one label and a cosine of 0.98 or more."""
    return near_vectors.near_vectors(read_table(spark, tables_dir, "embeddings"), 0.98)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors found nearest to every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)


def gap_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document with its middle moved to the end, and moved back."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return middle.fill_in_middle(docs, restored=True).select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )


def telling_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most telling phrases of two and three words of each language."""
    found = collocations.collocations(read_table(spark, tables_dir, "documents"))
    return found.withColumn("rank", F.col("rank").cast("long"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read_table(spark, tables_dir, "documents"), file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
