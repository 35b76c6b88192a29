"""Exact search for the highest inner products by two cover trees.

Rows are dealt into blocks of bounded size.  Each task meets one block of
queries with one block of candidates and builds a cover tree over either: a
node covers its points within a radius around one of them.  The two radii bound
every inner product between two nodes, and a pair of nodes is skipped when even
that bound is below the worst score that any query of the node holds so far.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.session import cut_lineage

BLOCK_ROWS = 8192
LEAF_ROWS = 128
CHILDREN = 16
NOTHING = np.iinfo(np.int64).min


@dataclass
class Node:
    """Points of a block within ``radius`` of ``center``."""

    points: np.ndarray
    center: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    @property
    def norm(self) -> float:
        return float(np.linalg.norm(self.center))


def cover_tree(vectors: np.ndarray, points: np.ndarray) -> Node:
    """Split points until a node is small or all its points are equal.

    Centres of the children are taken one by one, each the point farthest from
    those before it, until half the radius covers all points or there are
    CHILDREN of them; so centres keep the distance that they cover.
    """
    at = vectors[points]
    distance = np.linalg.norm(at - at[0], axis=1)
    node = Node(points, at[0], float(distance.max()))
    if len(points) <= LEAF_ROWS or node.radius == 0:
        return node
    owner, half = np.zeros(len(points), np.int64), node.radius / 2
    for k in range(1, CHILDREN):
        far = int(distance.argmax())
        if distance[far] <= half:
            break
        new = np.linalg.norm(at - at[far], axis=1)
        owner[new < distance] = k
        distance = np.minimum(distance, new)
    node.children = [cover_tree(vectors, points[owner == k]) for k in np.unique(owner)]
    return node


class Best:
    """The k best (score, id) of each query so far; ties go to the smaller id."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.scores = np.full((n, k), NOTHING)
        self.ids = np.full((n, k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        hopeful = np.flatnonzero(scores.max(axis=1) >= self.scores[rows, -1])
        if not len(hopeful):
            return
        rows, scores = rows[hopeful], scores[hopeful]
        scores = np.hstack([self.scores[rows], scores])
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        order = np.lexsort((ids, ~scores), axis=1)[:, : self.k]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Best:
    """The k candidates with the highest inner product for each query, its own id left out; integer vectors."""
    best = Best(len(queries), k)
    # Products of small integers are exact as doubles, and much faster.
    exact = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1] < 2**52
    q, v = queries.astype(float), vectors.astype(float)

    def bound(a: Node, b: Node) -> float:
        return float(a.center @ b.center) + a.norm * b.radius + b.norm * a.radius + a.radius * b.radius

    todo = [(cover_tree(q, np.arange(len(q))), cover_tree(v, np.arange(len(v))))]
    while todo:
        a, b = todo.pop()
        limit = bound(a, b)
        if limit + 1e-9 * abs(limit) + 1 < best.scores[a.points, -1].min():
            continue
        if not a.children and not b.children:
            scores = (q[a.points] @ v[b.points].T).astype(np.int64) if exact else queries[a.points] @ vectors[b.points].T
            scores[query_ids[a.points][:, None] == ids[b.points]] = NOTHING
            best.add(a.points, scores, ids[b.points])
        elif a.children and (not b.children or a.radius > b.radius):
            todo += [(child, b) for child in a.children]
        else:  # the most promising pair is looked at first
            todo += sorted(((a, child) for child in b.children), key=lambda pair: bound(*pair))
    return best


def top_inner_products(rows: DataFrame, is_query: str, k: int = 5, identity: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, id, score) of the k rows with the highest inner product for each query row.

    ``vector`` is an array of integers and ``is_query`` a SQL condition on the
    rows.  Ties go to the smaller id; a query does not find rows with its own
    id; with fewer than k others it finds them all.  Rows whose id or vector is
    null take no part, and vectors only meet those of their own length.  Rows
    that repeat both id and vector count once; an id with several vectors is
    several candidates.
    """
    rows = rows.filter(F.col(identity).isNotNull() & F.col(vector).isNotNull())
    rows = rows.select(F.col(identity).alias("id"), F.col(vector).alias("v"), F.size(vector).alias("dim"), F.expr(is_query).alias("asks"))
    rows = cut_lineage(rows.groupBy("id", "v", "dim").agg(F.bool_or("asks").alias("asks")))
    n, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = max(1, -(-n // BLOCK_ROWS)), max(1, -(-n_queries // BLOCK_ROWS))
    place, all_of = F.xxhash64("id"), lambda m: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
    found = rows.select("id", "v", "dim", F.lit(False).alias("asks"), F.pmod(place, F.lit(blocks)).cast("int").alias("block"), all_of(query_blocks).alias("query_block"))
    asking = rows.filter("asks").select("id", "v", "dim", "asks", all_of(blocks).alias("block"), F.pmod(place, F.lit(query_blocks)).cast("int").alias("query_block"))

    def meet(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy(zero_copy_only=False)
        ids = table.column("id").to_numpy()
        vectors = table.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        if asks.all() or not asks.any() or not vectors.shape[1]:
            none = pa.array([], pa.int64())
            return pa.table([none] * 3, names=["query_id", "id", "score"])
        best = search(vectors[asks], ids[asks], vectors[~asks], ids[~asks], k)
        real = best.scores.ravel() > NOTHING
        owner = np.repeat(ids[asks], k)
        return pa.table([pa.array(x[real]) for x in (owner, best.ids.ravel(), best.scores.ravel())], names=["query_id", "id", "score"])

    each = found.union(asking).groupBy("dim", "block", "query_block").applyInArrow(meet, "query_id long, id long, score long").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return each.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(identity), "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding the 5 others with the highest inner product, in steps of 1/256."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("e"))
    finite = F.forall("e", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(finite).select("vec_id", F.transform("e", lambda x: F.floor(x * 256)).alias("vector"))
    return top_inner_products(rows, "vec_id % 50 = 0")
