"""Nearest neighbours by largest inner product, with a tree of k-means cells.

The tree is fitted on a bounded sample: k-means splits it, then each part
again, until a cell is small. Every vector of the table is put into its leaf.
A query visits leaves best first: a priority queue holds the cells seen so
far by the inner product of query and centre. How many leaves are visited is
calibrated: for some queries the true neighbours are found by comparing them
with the whole table, and the number is widened until the visited leaves hold
the wanted share of them.

A leaf's vectors and the queries that visit it are compared in tiles of
bounded size, so a crowded leaf is spread over many tasks. Of equal vectors
only as many as a query can return are compared.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwise.llm.tables import stored

#: Vectors that the tree is fitted on, at most; of these a leaf holds LEAF.
SAMPLE = 20_000
LEAF = 1024
BRANCHES = 8
#: Queries for calibration, and the share of their neighbours to be reached.
CALIBRATION = 200
RECALL = 0.96
#: Vectors and queries in one tile, at most on average.
TILE = 2048


@dataclass
class Tree:
    centers: np.ndarray
    children: list[list[int]]
    leaves: list[int]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf node of each vector: the nearest centre at every level."""
        at = np.zeros(len(vectors), np.int64)
        for node, below in enumerate(self.children):
            if below and (own := np.flatnonzero(at == node)).size:
                c = self.centers[below]
                at[own] = np.array(below)[np.argmax(vectors[own] @ c.T - (c * c).sum(1) / 2, axis=1)]
        return at

    def best_first(self, closeness: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves for a query, by its closeness to all centres."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                found.append(node)
            for child in self.children[node]:
                heapq.heappush(queue, (-closeness[child], child))
        return found


def _k_means(vectors: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centers = vectors[rng.choice(len(vectors), BRANCHES, replace=False)]
    for _ in range(10):
        own = np.argmax(vectors @ centers.T - (centers * centers).sum(1) / 2, axis=1)
        centers = np.array([vectors[own == k].mean(0) if (own == k).any() else centers[k] for k in range(BRANCHES)])
    return centers, np.argmax(vectors @ centers.T - (centers * centers).sum(1) / 2, axis=1)


def fit_tree(sample: np.ndarray, seed: int = 5) -> Tree:
    """Split by k-means from the root down; nodes are numbered top-down."""
    rng, centers, children, parts = np.random.default_rng(seed), [sample.mean(0)], [[]], [sample]
    node = 0
    while node < len(parts):
        part, parts[node] = parts[node], None
        if len(part) > LEAF:
            found, own = _k_means(part, rng)
            used = np.unique(own)
            if len(used) > 1:
                for k in used:
                    children[node].append(len(parts))
                    children.append([])
                    centers.append(found[k])
                    parts.append(part[own == k])
        node += 1
    return Tree(np.array(centers), children, [n for n, below in enumerate(children) if not below])


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest among ``rows``, equal scores by smaller id."""
    ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
    asked, points = queries["query_id"].to_numpy(), _matrix(queries["vector"])
    close = points @ vectors.T
    close[asked[:, None] == ids[None, :]] = -np.inf
    found = []
    for q, line in enumerate(close):
        least = np.partition(line, -k)[-k] if len(line) > k else -np.inf
        near = np.flatnonzero((line >= least - 1e-9 * max(1.0, abs(least))) & (line > -np.inf)) if least > -np.inf else np.flatnonzero(line > -np.inf)
        # The product of matrices may round equal vectors differently.
        exact = (vectors[near] * points[q]).sum(axis=1)
        best = np.lexsort((ids[near], -exact))[:k]
        found.append(pd.DataFrame({"query_id": asked[q], "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of all rows that can be compared: not null, not
    zero, only finite components, and of the most frequent length. An id that
    occurs more than once counts once, with its smallest vector."""
    plain = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        table.where(F.col("vec_id").isNotNull() & plain & F.exists("embedding", lambda x: x != 0))
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("embedding").alias("vector"))
    )
    rows = stored(rows, "vectors")
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("vector") == (lengths["n"] if lengths else 0))


def search(table: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``is_query`` holds:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score``. Fewer rows come back
    where there are fewer candidates, none for an empty table."""
    spark = table.sparkSession
    result = "query_id bigint, vec_id bigint, score double"
    rows = usable(table)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    tree = fit_tree(_matrix(sample["vector"]))
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "vector")

    def with_leaf(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(leaf=tree.leaf_of(_matrix(b["vector"])) if len(b) else [])

    same = Window.partitionBy("vector").orderBy("vec_id")
    distinct = rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    cells = stored(distinct.mapInPandas(with_leaf, "vec_id bigint, vector array<float>, leaf bigint"), "vector-cells")

    # Calibration: the true neighbours of some queries, and the leaves they lie in.
    asked = queries.orderBy(F.xxhash64("query_id"), "query_id").limit(CALIBRATION).toPandas()
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b) and len(asked):
                yield _nearest(asked, b, k).merge(b[["vec_id", "leaf"]], on="vec_id")

    true = cells.mapInPandas(compared, result + ", leaf bigint").withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).toPandas()
    order = {q: tree.best_first(c, len(tree.leaves)) for q, c in zip(asked["query_id"], _matrix(asked["vector"]) @ tree.centers.T)} if len(asked) else {}
    needed = np.sort([order[q].index(leaf) + 1 for q, leaf in zip(true["query_id"], true["leaf"])])
    visits = int(needed[int(np.ceil(RECALL * len(needed))) - 1]) if len(needed) else 1

    def visited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at in range(0, len(b), TILE):
                some = b.iloc[at : at + TILE]
                leaves = [tree.best_first(c, visits) for c in _matrix(some["vector"]) @ tree.centers.T]
                yield some.assign(leaf=leaves).explode("leaf").astype({"leaf": "int64"})

    visiting = stored(queries.mapInPandas(visited, "query_id bigint, vector array<float>, leaf bigint"), "vector-visits")

    # One row per leaf: into how many parts its vectors and its queries are cut.
    parts = lambda df, name: df.groupBy("leaf").agg(F.ceil(F.count("*") / TILE).alias(name))
    tiles = F.broadcast(parts(cells, "rows").join(parts(visiting, "asks"), "leaf"))
    part = lambda key, n: F.pmod(F.xxhash64(key), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    left = visiting.join(tiles, "leaf").withColumn("ask", part("query_id", "asks")).withColumn("row", every("rows"))
    right = cells.join(tiles, "leaf").withColumn("row", part("vec_id", "rows")).withColumn("ask", every("asks"))
    keys, found = ["leaf", "row", "ask"], ["query_id", "vec_id", "score"]

    def tile(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return _nearest(queries, rows, k)[found] if len(queries) and len(rows) else pd.DataFrame({c: [] for c in found})

    near = left.select(*keys, "query_id", "vector").groupBy(keys).cogroup(right.select(*keys, "vec_id", "vector").groupBy(keys)).applyInPandas(tile, result)
    return near.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
