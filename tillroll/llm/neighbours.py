"""Approximate nearest neighbours by a forest of random-projection trees.

Trees are grown on a bounded sample; every row is then placed in a leaf of
each tree.  A query visits the leaves nearest to it over all trees, and the
rows found there are ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.vectors import is_usable, matrix, unit_rows

#: Vectors that trees are grown on at most.
SAMPLE = 20_000
TREES = 8
LEAF_ROWS = 5000


@dataclass
class Tree:
    """Inner nodes of a tree: a row goes to the second child where its product
    with the node's normal exceeds the threshold.  Children below zero are
    leaves; child -1 is leaf 0."""

    normals: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        at = np.zeros(len(rows), np.int64) if len(self.normals) else np.full(len(rows), -1)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            side = np.einsum("ij,ij->i", rows[inner], self.normals[node]) > self.thresholds[node]
            at[inner] = self.children[node, side.astype(np.int64)]
        return -at - 1


def grow_tree(sample: np.ndarray, leaf_rows: int, random: np.random.Generator) -> Tree:
    """Halve the sample along random directions until leaves hold few rows."""
    normals, thresholds, children, leaves = [], [], [], 0
    waiting = [(np.arange(len(sample)), None, 0)]
    while waiting:
        rows, parent, side = waiting.pop()
        node = len(normals)
        if len(rows) > leaf_rows:
            a, b = sample[random.choice(rows, 2, replace=False)]
            normal = a - b if np.any(a != b) else random.normal(size=sample.shape[1])
            normal = (normal / np.linalg.norm(normal)).astype(np.float32)
            along = np.einsum("ij,j->i", sample[rows], normal)
            threshold = np.median(along)
            upper = along > threshold
            if upper.any() and not upper.all():
                normals.append(normal)
                thresholds.append(threshold)
                children.append([0, 0])
                waiting += [(rows[~upper], node, 0), (rows[upper], node, 1)]
                if parent is not None:
                    children[parent][side] = node
                continue
        leaves += 1
        if parent is not None:
            children[parent][side] = -leaves
    shape = (-1, sample.shape[1]) if normals else (0, sample.shape[1])
    return Tree(np.array(normals, np.float32).reshape(shape), np.array(thresholds, np.float32), np.array(children, np.int64).reshape(-1, 2))


def nearest_leaves(forest: list[Tree], row: np.ndarray) -> Iterator[tuple[int, int]]:
    """All leaves of all trees, as (tree, leaf), the nearest to a row first.

    One queue holds the branches of all trees that the search passed by, by
    how far the row lies from them; the nearest branch is entered next.
    """
    margins = [tree.normals @ row - tree.thresholds for tree in forest]
    queue = [(0.0, i, 0 if len(tree.normals) else -1) for i, tree in enumerate(forest)]
    while queue:
        far, i, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[i][node]
            near = int(margin > 0)
            heapq.heappush(queue, (max(far, abs(margin)), i, int(forest[i].children[node, 1 - near])))
            node = int(forest[i].children[node, near])
        yield i, -node - 1


def leaves_to_visit(forest: list[Tree], known: dict, row: np.ndarray, own: int, k: int, least: int) -> list[tuple[int, int]]:
    """The `least` leaves nearest to a row, and more until they hold k vec_ids
    other than its own or none is left."""
    found, others = [], set()
    for leaf in nearest_leaves(forest, row):
        found.append(leaf)
        if len(others) < k:
            others |= known.get(leaf, set()) - {own}
        if len(found) >= least and len(others) >= k:
            break
    return found


def grow_forest(
    vectors: DataFrame, k: int, trees: int = TREES, sample: int = SAMPLE, leaf_rows: int = LEAF_ROWS
) -> tuple[list[Tree], dict[tuple[int, int], set[int]]]:
    """Trees over at most `sample` of the vectors, drawn by a hash of vec_id,
    and up to k + 1 of the vec_ids drawn for each (tree, leaf).

    A tree has 64 leaves, or more where those would hold over leaf_rows rows.
    """
    rows = vectors.count()
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vec_id", "embedding").toArrow()
    if not drawn.num_rows:
        return [], {}
    ids = drawn.column("vec_id").to_pylist()
    drawn = unit_rows(matrix(drawn.column("embedding"))).astype(np.float32)
    most = max(len(drawn) // max(64, rows // leaf_rows), 1)
    random = np.random.default_rng(5)
    forest, known = [grow_tree(drawn, most, random) for _ in range(trees)], defaultdict(set)
    for i, tree in enumerate(forest):
        for vec_id, leaf in zip(ids, tree.leaves(drawn).tolist()):
            if len(known[i, leaf]) <= k:
                known[i, leaf].add(vec_id)
    return forest, dict(known)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, visited: float = 0.25) -> DataFrame:
    """The k vectors found nearest to each query by cosine.

    vectors and queries: vec_id and embedding; other columns are ignored.  A
    query is not compared with the row of its own vec_id.  `visited` is the
    share of all leaves that a query visits; the more, the fewer neighbours it
    misses.  It visits more where these hold too few vectors, so it finds k
    neighbours, or all if there are fewer.  Rows that repeat a vec_id are one
    neighbour, as near as the nearest of them.  Returns query_id, rank (from 1; equal cosines by vec_id), vec_id and
    score.  Vectors that are null or zero, or hold a component that is null or
    not finite, take no part, nor do rows without vec_id.

    Of equal vectors only the k + 1 with the smallest ids can be among the
    nearest, so the others are left out of the leaves.
    """
    usable = F.col("vec_id").isNotNull() & is_usable(F.col("embedding"))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").where(usable)
    queries = queries.select(F.col("vec_id").cast("long"), "embedding").where(usable)
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = rows.distinct().withColumn("copy", copy).where(F.col("copy") <= k + 1).select("vec_id", "embedding")
    forest = rows.sparkSession.sparkContext.broadcast(grow_forest(distinct, k))

    def placed(search: bool):
        def place(batches):
            trees, known = forest.value
            least = max(int(visited * sum(len(t.normals) + 1 for t in trees)), len(trees))
            for batch in batches:
                units = unit_rows(matrix(batch.column("embedding"))).astype(np.float32)
                if search:
                    own = batch.column("vec_id").to_pylist()
                    found = [leaves_to_visit(trees, known, row, i, k, least) for row, i in zip(units, own)]
                    row = np.repeat(np.arange(len(found)), [len(x) for x in found])
                    tree, leaf = np.array([y for x in found for y in x], np.int64).reshape(-1, 2).T
                else:
                    leaf = np.concatenate([np.zeros(0, np.int64), *(t.leaves(units) for t in trees)])
                    row, tree = np.tile(np.arange(len(units)), len(trees)), np.repeat(np.arange(len(trees)), len(units))
                for a in range(0, len(row), 10_000):
                    part = batch.take(pa.array(row[a : a + 10_000]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(tree[a : a + 10_000]), pa.array(leaf[a : a + 10_000]), *part.columns],
                        names=["tree", "leaf", "vec_id", "embedding"],
                    )

        return place

    def rank(table: pa.Table, asked: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if table.num_rows and asked.num_rows:
            table = table.sort_by("vec_id")
            ids, units = table.column("vec_id").to_numpy(), unit_rows(matrix(table.column("embedding")))
            first = np.unique(ids, return_index=True)[1]
            most = min(k, len(first))
            asked_ids, asked_units = asked.column("vec_id").to_numpy(), unit_rows(matrix(asked.column("embedding")))
            for a in range(0, len(asked_ids), 256):
                near = asked_units[a : a + 256] @ units.T
                near[asked_ids[a : a + 256, None] == ids] = -2
                least = np.partition(np.maximum.reduceat(near, first, axis=1), -most, axis=1)[:, -most]
                for i, scores in enumerate(near):
                    best = np.flatnonzero(scores >= max(least[i] - 1e-12, -1.5))
                    exact = (units[best] * asked_units[a + i]).sum(1)
                    order = np.lexsort((ids[best], -exact))
                    order = order[np.sort(np.unique(ids[best][order], return_index=True)[1])[:k]]
                    for column, values in zip(out, (np.full(len(order), asked_ids[a + i]), ids[best][order], exact[order])):
                        column.append(values)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, out))))

    shape = f"tree long, leaf long, vec_id long, embedding {rows.schema['embedding'].dataType.simpleString()}"
    leaves = distinct.mapInArrow(placed(False), shape).groupBy("tree", "leaf")
    searches = queries.mapInArrow(placed(True), shape).groupBy("tree", "leaf")
    found = leaves.cogroup(searches).applyInArrow(rank, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
