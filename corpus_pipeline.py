"""From raw documents to token ids for training.

Each stage takes the session, the documents that the stage before it kept and
the folder of stored tables.  All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import bpe, jobs, minhash, mixing, repeated_text
from tillroll.sources.tables import read_table
from tillroll.workspace import new_run_folder


#: Rows that Spark hands to Python at a time.  Texts are long, and each task
#: holds a few such batches on either side.
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = "1000"
#: What stands for a broken character, and a code point that texts never use.
REPLACEMENT, SET_ASIDE = "\ufffd", "\ufdd0"


def with_others_packed(docs: DataFrame, *used: str) -> DataFrame:
    """The used columns, and the others in a struct, where no operator replaces them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used] or [F.lit(None).cast("int").alias("none")]
    return docs.select(*used, F.struct(*others).alias("other"))


def unpacked(rows: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """The given columns of rows whose others were packed."""
    return rows.select(*(F.col(c if c in used else f"other.`{c}`").alias(c) for c in columns))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds more likely bad than good.

    A null text is scored as an empty one and stays null.  As the first stage,
    it also sets how many rows go to Python at a time.
    """
    spark.conf.set(BATCH_SETTING, BATCH_ROWS)
    used = "doc_id", "text"
    scored = jobs.learned_quality(with_others_packed(docs, *used), read_table(spark, tables_dir, "labels"))
    return unpacked(scored.where("score >= 0.5"), docs.columns, *used)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat a doc_id stay or go together, except that only one of those
    that also have the same text stays.  Rows without a doc_id stay.
    """
    extra = minhash.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    # The order only makes the choice the same each time.
    others = F.to_json(F.struct(*(f"`{c}`" for c in docs.columns if c != "text")))
    copy = F.row_number().over(Window.partitionBy("doc_id", "text").orderBy(others))
    rows = docs.join(extra, "doc_id", "left_anti").select(F.struct("*").alias("row"), copy.alias("copy"))
    return rows.where("row.doc_id is null or copy = 1").select("row.*").select(*(f"`{c}`" for c in docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings of 50 bytes and more that an earlier document holds.

    Bytes of characters that a cut splits go too, and so do documents of which
    nothing but white space is left.  A null text becomes an empty one, and texts
    without a cut stay as they are.
    """
    cut = repeated_text.without_repeats(docs, 50)
    # Replacement characters that a text held before are set aside while those of split characters go.
    held = F.replace(F.col("kept").cast("string"), F.lit(REPLACEMENT), F.lit(SET_ASIDE))
    whole = F.replace(F.make_valid_utf8(held), F.lit(REPLACEMENT), F.lit(""))
    text = F.replace(whole, F.lit(SET_ASIDE), F.lit(REPLACEMENT))
    changed = F.size("spans") > 0
    columns = {
        "doc_id": F.col("doc_id"),
        "text": F.when(changed, text).otherwise(F.col("kept").cast("string")),
    } | {f: F.col(f"other.`{f}`") for f in docs.columns if f not in ("doc_id", "text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length(text)).otherwise(columns["n_chars"])
    kept = cut.where(~changed | F.coalesce(text, F.lit("")).rlike(r"\S"))
    return kept.select([columns[c].alias(c) for c in docs.columns])


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their targets.

    Null and empty texts are as long as no words, so they change no source's share.
    """
    used = "doc_id", "text", "source"
    mixed = mixing.mix_sources(with_others_packed(docs, *used)).where("passes > 0")
    repeated = mixed.withColumn("passes", F.explode(F.array_repeat(F.lit(1), F.col("passes"))))
    return unpacked(repeated, docs.columns, *used)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives its text again.

    A null or empty text has no ids.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    return bpe.encode_and_decode(docs.select("doc_id", "source", "text", digest.alias("digest")), file).select(
        "doc_id", "source", F.size("ids").alias("n_tokens"), "ids", (digest == F.col("digest")).alias("lossless")
    )


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    rows_before = spark.conf.get(BATCH_SETTING)
    try:
        for number, (_, stage) in enumerate(STAGES):
            stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    finally:
        spark.conf.set(BATCH_SETTING, rows_before)
    return docs
