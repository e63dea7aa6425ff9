"""Near-duplicate vectors by products of quantised tiles.

Vectors of one label are dealt to tiles, and each pair of tiles is a task.
There, unit vectors are rounded to 8-bit whole numbers, whose products are
exact.  The error that rounding leaves in a cosine is bounded from the lengths
of what was rounded off; only pairs that may reach the threshold within that
bound are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components, saved
from tillroll.llm.vectors import is_usable, matrix, unit_rows

#: Distinct vectors in a tile, about.
TILE = 2048
_BLOCK = 256


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit numbers, the scale of each row, the row's length as rounded, and the
    length of what was rounded off."""
    scale = np.abs(units).max(1) / 127
    codes = np.rint(units / scale[:, None]).astype(np.int8)
    rounded = codes * scale[:, None]
    return codes, scale, np.linalg.norm(rounded, axis=1), np.linalg.norm(units - rounded, axis=1)


def near_pairs(left: np.ndarray, right: np.ndarray, least: float):
    """Blocks of pairs (i, j) of unit rows with a cosine of at least `least`."""
    # Products of 8-bit numbers are exact in single precision up to 1040 of them.
    exact = np.float32 if left.shape[1] <= 1040 else np.float64
    a, a_scale, a_length, a_error = quantised(left)
    b, b_scale, b_length, b_error = quantised(right)
    b = b.astype(exact).T
    for i in range(0, len(left), _BLOCK):
        rows = slice(i, i + _BLOCK)
        about = (a[rows].astype(exact) @ b) * a_scale[rows, None] * b_scale
        bound = a_error[rows, None] * (b_length + b_error) + a_length[rows, None] * b_error + 1e-6
        x, y = np.nonzero(about + bound >= least)
        for part in range(0, len(x), 1 << 18):
            p, q = x[part : part + (1 << 18)] + i, y[part : part + (1 << 18)]
            near = np.einsum("ij,ij->i", left[p], right[q]) >= least
            yield p[near], q[near]


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of at least `least`.

    vectors: vec_id, embedding and label; other columns are ignored.  Returns
    for each row vec_id, n_links (other rows linked directly), component_id
    (the smallest vec_id that links lead to) and kept (whether it is that one).

    Rows without label or vec_id, and vectors that are null or zero or hold a
    component that is null or not finite, are linked with nothing and kept.
    Rows that repeat a vec_id share its group.

    Equal vectors are counted first and compared once for all of them.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable(F.col("embedding"))
    keys = [F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")]
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding", usable.alias("usable"))
    rows = rows.withColumn("a", F.when(F.col("usable"), keys[0])).withColumn("b", F.when(F.col("usable"), keys[1]))
    distinct = saved(
        rows.where("usable").groupBy("label", "a", "b").agg(
            F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
        )
    )
    tiles = distinct.groupBy("label").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    others = F.transform(
        F.sequence(F.lit(0), F.col("tiles") - 1),
        lambda other: F.struct(F.least("tile", other).alias("low"), F.greatest("tile", other).alias("high")),
    )
    dealt = distinct.join(tiles, "label").withColumn("tile", F.pmod(F.xxhash64("a", "b"), "tiles"))

    def compare(table: pa.Table) -> pa.Table:
        ids, copies = table.column("first").to_numpy(), table.column("copies").to_numpy()
        tile, pair = table.column("tile").to_numpy(), table.column("pair")[0].as_py()
        units = unit_rows(matrix(table.column("embedding")))
        low, high = np.flatnonzero(tile == pair["low"]), np.flatnonzero(tile == pair["high"])
        links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i, j in near_pairs(units[low], units[high], least):
            i, j = low[i], high[j]
            if pair["low"] == pair["high"]:
                i, j = i[i != j], j[i != j]
            else:
                np.add.at(links, j, copies[i])
            np.add.at(links, i, copies[j])
            while (apart := group[i] != group[j]).any():
                i, j = i[apart], j[apart]
                a, b = np.minimum(group[i], group[j]), np.maximum(group[i], group[j])
                np.minimum.at(group, b, a)
                while (group[group] != group).any():
                    group = group[group]
        found = np.flatnonzero(links)
        return pa.table({"first": ids[found], "other": ids[group[found]], "links": links[found]})

    found = saved(
        dealt.select("label", "first", "copies", "embedding", "tile", F.explode(others).alias("pair"))
        .groupBy("label", "pair").applyInArrow(compare, "first long, other long, links long")
    )
    counts = found.groupBy("first").agg(F.sum("links").alias("links"))
    row_links = (
        rows.select("vec_id", "label", "a", "b")
        .join(distinct.select("label", "a", "b", "first", "copies").join(counts, "first", "left"), ["label", "a", "b"], "left")
        .select("vec_id", "first", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    groups = connected_components(
        found.select(F.col("first").alias("a"), F.col("other").alias("b"))
        .unionByName(row_links.where("vec_id <> first").select(F.col("vec_id").alias("a"), F.col("first").alias("b")))
    )
    component = F.coalesce("component_id", "vec_id")
    return row_links.join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
        "vec_id", "n_links", component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )
