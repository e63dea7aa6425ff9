"""Connected components of links between ids, by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """The rows kept in the session's shared checkpoint folder, so that later
    steps read them instead of repeating the work, also after an executor is lost."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches.

    links: columns a and b, ids in any order; repeated links and links of an
    id to itself are fine.  Returns (id, component_id) for every id in links,
    itself included when it is the smallest.

    Each round points the larger neighbours of an id at its smallest one, then
    the smaller ones too, until nothing changes.  An id with very many links
    is reduced by partial aggregation and its join may be split.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while True:
        after = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if after == before:
            break
        before = after
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(smallest, "u")
        edges = saved(
            smaller.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(smallest.select("u", F.col("m").alias("v")))
            .distinct()
        )
    roots = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
        roots.select("id", F.col("id").alias("component_id"))
    )
