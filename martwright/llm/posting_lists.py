"""Approximate nearest neighbours from balanced lists of vectors.

A sample is halved again and again until each part is small; means of the parts,
moved to the middle of what lies nearest to them, are the centres of as many
lists, all about equally long.  Every row joins the list of its nearest centre and
those of other centres that are hardly farther, so a neighbour across a border is
found in either list.  Centres are found by a walk over a graph in memory, and a
query reads only lists whose centres are not much farther than its nearest one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.session import materialize

#: Rows that the centres are learned from.  All rows are indexed.
SAMPLE_ROWS = 32_768
#: Mean rows of a list, and sampled rows that each list needs; beyond SAMPLE_ROWS / LEAST_SAMPLED lists, they grow longer.
LIST_ROWS, LEAST_SAMPLED = 512, 16
#: A row joins lists whose centres are at most so many times as far as its nearest one, and a query reads them.
COPY_RATIO, READ_RATIO = 1.01, 1.3
#: Lists that a query reads in any case, as its nearest centre may be a lone row.
LEAST_READ = 8
#: Links of a centre to near ones, and centres where every walk begins.
LINKS, ENTRIES = 16, 32
#: Rows and queries of a list that meet in one task, and queries that are held against its rows at once.
PART_ROWS, PART_QUERIES, STEP = 50_000, 10_000, 128


@dataclass
class Centres:
    """Where the lists' centres are, and the graph between them."""

    at: np.ndarray
    links: np.ndarray
    entries: np.ndarray


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0)


def _halves(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    """Means of ``parts`` equally large parts; neighbours in the list lie near each other."""
    middle = vectors.mean(axis=0)
    if parts < 2:
        return [middle]
    far = vectors[_squares(middle[None], vectors).argmax()]
    along = vectors @ (vectors[_squares(far[None], vectors).argmax()] - far)
    order, left = np.argsort(along, kind="stable"), parts // 2
    cut = len(vectors) * left // parts
    return _halves(vectors[order[:cut]], left) + _halves(vectors[order[cut:]], parts - left)


def fit_centres(sample: np.ndarray, lists: int) -> Centres:
    """Centres of ``lists`` lists, each linked to its nearest ones and to its neighbours in the order of the halves."""
    n = min(lists, len(sample))
    at = np.stack(_halves(sample, n))
    for _ in range(5):
        owner = np.concatenate([_squares(sample[i : i + 4096], at).argmin(axis=1) for i in range(0, len(sample), 4096)])
        size, sums = np.bincount(owner, minlength=n), np.zeros_like(at)
        np.add.at(sums, owner, sample)
        at = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], at)
    near = np.argsort(_squares(at, at), axis=1, kind="stable")[:, 1 : LINKS + 1]
    around = (np.arange(n)[:, None] + [-1, 1]) % n  # keeps the graph in one piece
    return Centres(at, np.hstack([near, around]), np.unique(np.linspace(0, n - 1, ENTRIES).astype(int)))


def _within(distance: np.ndarray, ratio: float, least: int) -> np.ndarray:
    """Which centres are at most ``ratio`` times as far as the nearest, or among the ``least`` nearest."""
    limit = ratio * distance.min(axis=1, keepdims=True)
    if least > 1:
        at = min(least, distance.shape[1]) - 1
        limit = np.maximum(limit, np.partition(distance, at, axis=1)[:, at : at + 1])
    return (distance <= limit) & np.isfinite(distance)


def centre_distances(centres: Centres, points: np.ndarray, ratio: float, least: int) -> np.ndarray:
    """Distance of each point to the centres met on its walk, and infinity to the others.

    All points walk at once.  A step looks at what is linked to the near centres so
    far, by ``ratio`` and ``least``, until there is no new one among them.
    """
    distance = np.full((len(points), len(centres.at)), np.inf)
    distance[:, centres.entries] = np.sqrt(_squares(points, centres.at[centres.entries]))
    left = np.zeros(distance.shape, bool)
    while True:
        row, centre = np.nonzero(_within(distance, ratio, least) & ~left)
        if not len(row):
            return distance
        left[row, centre] = True
        new = np.zeros(distance.shape, bool)
        new[np.repeat(row, centres.links.shape[1]), centres.links[centre].ravel()] = True
        row, centre = np.nonzero(new & np.isinf(distance))
        distance[row, centre] = np.sqrt(((points[row] - centres.at[centre]) ** 2).sum(axis=1))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _listed(centres: Centres, ratio: float, least: int = 1) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row once for every list whose centre is near enough."""
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                distance = centre_distances(centres, _matrix(part.column("v")), max(ratio, 1.1), least)
                row, centre = np.nonzero(_within(distance, ratio, least))
                chosen = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(centre)], [*chosen.schema.names, "list"])

    return place


def _nearest(k: int) -> Callable[[pa.Table], pa.Table]:
    def meet(table: pa.Table) -> pa.Table:
        """The k nearest rows of a part of a list for each of its queries."""
        asks = table.column("asks").to_numpy(zero_copy_only=False)
        vectors, ids = _matrix(table.column("v")), table.column("id").to_numpy()
        rows, row_ids, found = vectors[~asks], ids[~asks], []
        for start in range(0, np.count_nonzero(asks) if len(rows) else 0, STEP):
            queries, names = vectors[asks][start : start + STEP], ids[asks][start : start + STEP]
            rough = _squares(queries, rows)
            limit = np.partition(rough, k - 1, axis=1)[:, k - 1 : k] if k < len(rows) else np.inf
            # Rounding can't hide a row that is among the nearest by the exact measure.
            margin = 1e-9 * ((queries**2).sum(axis=1, keepdims=True) + (rows**2).sum(axis=1).max())
            query, row = np.nonzero(rough <= limit + margin)
            exact = np.sqrt(((queries[query] - rows[row]) ** 2).sum(axis=1))
            order = np.lexsort((row_ids[row], exact, query))
            query, row, exact = query[order], row[order], exact[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            found.append((names[query[best]], row_ids[row[best]], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table([pa.array(c) for c in columns], names=["question", "id", "score"])

    return meet


def nearest_neighbours(rows: DataFrame, is_query: str, k: int = 10, identity: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, id, score): for each query row about the k nearest others by Euclidean distance.

    ``is_query`` is a SQL condition on the rows.  Distances are exact, and equal
    ones go by the smaller id; what is approximate is only which rows are looked
    at.  A query does not find rows with its own id.  Rows take no part if their id
    is null, or if their vector is null, zero, of another length than most, or holds
    a null or a number that is not finite.  Equal rows count once.  Of equal vectors
    only the k + 1 with the least ids can be among the nearest, so only those are
    listed, and queries with equal vectors are one question.
    """
    spark = rows.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col(identity).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    key = F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector))
    usable = usable.select(F.col(identity).cast("long").alias("id"), F.col(vector).alias("v"), key.alias("key"), F.expr(is_query).alias("asks"))
    lengths = usable.groupBy(F.size("v").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    if lengths is None:
        return spark.createDataFrame([], f"query_id long, rank int, {identity} long, score double")
    dim, n = lengths
    usable = usable.filter(F.size("v") == dim)

    share = min(1.0, SAMPLE_ROWS / n)
    drawn = usable.filter(F.pmod(F.xxhash64(F.lit(2), "id"), F.lit(2**30)) < int(share * 2**30)).select("v").limit(2 * SAMPLE_ROWS).toArrow()
    sample = _matrix(drawn.column("v")) if drawn.num_rows else _matrix(usable.select("v").limit(1).toArrow().column("v"))
    centres = fit_centres(sample, max(1, min(-(-n // LIST_ROWS), len(sample) // LEAST_SAMPLED)))

    least = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    listed = usable.select("id", "v", "key").withColumn("place", least).filter(F.col("place") <= k + 1).select("id", "v")
    listed = materialize(spark, listed.mapInArrow(_listed(centres, COPY_RATIO), f"{listed._jdf.schema().toDDL()}, list long"), "vector_lists")
    asking = usable.filter("asks").select("id", "key").distinct()
    questions = usable.filter("asks").groupBy("key").agg(F.min_by("v", "id").alias("v"), F.min("id").alias("id"))
    questions = materialize(spark, questions, "questions")
    placed = questions.select("id", "v")
    placed = materialize(spark, placed.mapInArrow(_listed(centres, READ_RATIO, LEAST_READ), f"{placed._jdf.schema().toDDL()}, list long"), "read_lists")

    # There are at most SAMPLE_ROWS / LEAST_SAMPLED lists.
    parts = lambda table, size, name: table.groupBy("list").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    sizes = F.broadcast(parts(listed, PART_ROWS, "parts").join(parts(placed, PART_QUERIES, "query_parts"), "list"))
    place, all_of = F.xxhash64("id"), lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    found = listed.join(sizes, "list").select("id", "v", F.lit(False).alias("asks"), "list", F.pmod(place, "parts").cast("int").alias("part"), all_of("query_parts").alias("query_part"))
    asked = placed.join(sizes, "list").select("id", "v", F.lit(True).alias("asks"), "list", all_of("parts").alias("part"), F.pmod(place, "query_parts").cast("int").alias("query_part"))
    near = found.union(asked).groupBy("list", "part", "query_part").applyInArrow(_nearest(k + 1), "question long, id long, score double").distinct()

    ranked = lambda of: F.row_number().over(Window.partitionBy(of).orderBy("score", "id"))
    near = near.withColumn("rank", ranked("question")).filter(F.col("rank") <= k + 1).drop("rank")
    answers = asking.withColumnRenamed("id", "query_id").join(questions.select("key", F.col("id").alias("question")), "key").join(near, "question")
    answers = answers.filter("id <> query_id").withColumn("rank", ranked("query_id")).filter(F.col("rank") <= k)
    return answers.select("query_id", "rank", F.col("id").alias(identity), "score")


def close_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth embedding the 10 nearest others that its lists hold."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(rows, "vec_id % 100 = 0")
