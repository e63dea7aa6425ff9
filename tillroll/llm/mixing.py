"""Mixing sources of documents to target shares of the words.

Each source gets a target number of words.  Whole passes over the source come
first; the rest is a weighted sample without repeats, in which a document's
key is an exponential random number divided by its quality, and the smallest
keys are taken until their words reach what is left of the target.

The running sum of words is not taken over a source as a whole.  Keys fall
into bins, the sums of the bins tell which one holds the end of the sample, and
only the documents of that bin are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import saved

MOST_PASSES = 3
#: Documents in a bin, about.
BIN_ROWS = 1000


def count_words(text: Column | str) -> Column:
    """Number of words: runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: Column | str) -> Column:
    """A rough quality between 0.1 and 1 that falls with the signs per word."""
    signs = F.coalesce(F.regexp_count(text, F.lit(r"[#$%&*!|<>{}]")), F.lit(0))
    return F.greatest(F.lit(0.1), 1 / (1 + signs / F.greatest(count_words(text), F.lit(1))))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add each source's target to (source, source_size).

    Sources in order of their names, null last, weigh 1, 2, 3, 1, 2, 3 and so
    on, and share the sum of all sizes.  A target stops at MOST_PASSES times
    its source's size; the others share what that leaves, by weight.
    """
    everything = Window.partitionBy()
    named = Window.orderBy(F.col("source").asc_nulls_last())
    most = MOST_PASSES * F.col("source_size")
    by_limit = Window.orderBy("limit", "weight", F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    weighed = (
        sizes.withColumn("weight", (F.row_number().over(named) - 1) % 3 + 1)
        .withColumn("limit", most / F.col("weight"))
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(earlier), F.lit(0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))),
        )
        .withColumn("place", F.row_number().over(by_limit))
    )
    # Sources whose limit lies below the level reached so far stop there.
    level = F.min(F.when(F.col("limit") >= F.col("level"), F.struct("place", "level"))).over(everything)["level"]
    return weighed.withColumn("shared", level).select(
        "source", "source_size", F.least(most.cast("double"), F.col("shared") * F.col("weight")).alias("target")
    )


def mix_sources(docs: DataFrame, quality: Column | None = None, seed: int = 0) -> DataFrame:
    """Choose how often each document enters the mix.

    docs: doc_id, text, source and any other columns; quality: a positive
    number for each document, or `text_quality` of its text.  Adds size (words
    of the text, null: 0), source_size, target (words, of the source) and
    passes (0 to MOST_PASSES), in place of columns with these names.

    The last document of a source's sample enters if that brings the source
    closer to its target.  The same rows and seed give the same mix.  Rows
    with the same doc_id and text are taken together.  Null is a source.
    """
    quality = text_quality("text") if quality is None else quality
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    measured = docs.select(
        *(f"`{c}`" for c in docs.columns if c not in ("size", "source_size", "target", "passes")),
        count_words("text").alias("size"),
        F.struct(quality.cast("double").alias("quality"), (-F.log(chance) / quality).alias("key")).alias("draw"),
    )
    sizes = saved(measured.select("source", "size", "draw"))
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("draw.quality").alias("rate"),
        F.ceil(F.sum("draw.quality") / F.min("draw.quality") / BIN_ROWS).alias("bins"),
    )
    targets = source_targets(sources.select("source", "source_size"))
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = saved(
        sources.drop("source_size").join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .drop("name").withColumn("whole", F.floor(ratio))
        .withColumn("rest", F.when(F.col("whole") < MOST_PASSES, F.col("target") - F.col("whole") * F.col("source_size")).otherwise(0.0))
    )

    def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
        named = plan.withColumnRenamed("source", "name")
        share = 1 - F.exp(-F.col("draw.key") * F.col("rate"))
        return rows.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("bin", F.floor(share * F.col("bins")))

    placed = with_plan(sizes, plan)
    running = Window.partitionBy("source").orderBy("bin")
    last = (
        placed.groupBy("source", "bin", "rest").agg(F.sum("size").alias("words"))
        .withColumn("reached", F.sum("words").over(running))
        .where("reached >= rest and reached - words < rest")
        .select(F.col("source").alias("name"), F.col("bin").alias("last_bin"), (F.col("reached") - F.col("words")).alias("before"))
    )
    by_key = Window.partitionBy("source").orderBy("draw.key", "size").rowsBetween(Window.unboundedPreceding, 0)
    ends = (
        placed.join(last, F.col("source").eqNullSafe(F.col("name")) & (F.col("bin") == F.col("last_bin")))
        .withColumn("middle", F.col("before") + F.sum("size").over(by_key) - F.col("size") / 2)
        .groupBy("source", "last_bin").agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("draw.key"))).alias("last_key"))
        .withColumnRenamed("source", "name")
    )
    complete = saved(plan.join(ends, F.col("source").eqNullSafe(F.col("name")), "left").drop("name"))
    sampled = (F.col("bin") < F.col("last_bin")) | (F.col("bin") == F.col("last_bin")) & (F.col("draw.key") <= F.col("last_key"))
    kept = [f"`{c}`" for c in measured.columns if c != "draw"]
    return with_plan(measured, complete).select(
        *kept, "source_size", "target", (F.col("whole") + F.coalesce(sampled, F.lit(False)).cast("int")).cast("int").alias("passes")
    )
