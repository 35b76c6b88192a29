"""Rank all documents for many texts at once, adding up what the texts share only once.

Texts asked for have many terms in common.  Terms that occur together in several
of them are joined into pairs, pairs into larger sets, and so on until each text
is one node of a shared graph of sums.  Documents are scored in chunks: each node
holds one total per document of the chunk, taken from the two nodes below it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.cover_tree_search import NOTHING, Best
from martwright.llm.term_arrays import LETTERS_AND_DIGITS, term_counts
from martwright.llm.text_arrays import text_slices
from martwright.session import materialize

RESULTS = 20
#: Distinct terms of the texts that one pass over the documents looks for; more texts take more passes.
TERMS_PER_PASS = 200_000
#: A term is only joined with this many that follow it in the order of frequency.
REACH = 32
#: Totals held at once, over all nodes and the documents of a chunk.
CHUNK_CELLS = 8_000_000


@dataclass
class SharedSums:
    """Levels of sums over two earlier nodes, and the node that holds each set's total."""

    levels: list[np.ndarray]
    totals: np.ndarray
    n_nodes: int


def share_sums(sets: list[list[int]], n_leaves: int) -> SharedSums:
    """Plan the sums of several sets of leaves so that sums in common are taken once.

    Each round joins the pairs that most sets have in common.  A set without such
    a pair joins its neighbours, until one node is left of it.
    """
    sets, levels, n_nodes = [list(s) for s in sets], [], n_leaves
    while any(len(s) > 1 for s in sets):
        uses = Counter(node for s in sets for node in s)
        for s in sets:
            s.sort(key=lambda node: (-uses[node], node))
        close = [[(a, b) for i, a in enumerate(s) for b in s[i + 1 : i + 1 + REACH]] for s in sets]
        common = Counter(pair for pairs in close for pair in pairs)
        joined: dict[tuple[int, int], int] = {}
        for k, (s, pairs) in enumerate(zip(sets, close)):
            shared = sorted((p for p in pairs if common[p] > 1), key=lambda p: (-common[p], p))
            left, new = set(s), []
            for pair in shared or zip(s[::2], s[1::2]):
                if left.issuperset(pair):
                    left.difference_update(pair)
                    new.append(joined.setdefault(pair, n_nodes + len(joined)))
            sets[k] = [node for node in s if node in left] + new
        levels.append(np.array(list(joined)))
        n_nodes += len(joined)
    return SharedSums(levels, np.array([s[0] for s in sets], np.int64), n_nodes)


def _counted(vocabulary: pa.Array) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Length of each document in terms, and those of its terms that are looked for."""
        for part in text_slices(batches, "text"):
            text, code, n, words = term_counts(part.column("text"), LETTERS_AND_DIGITS)
            length = np.zeros(part.num_rows, np.int64)
            np.add.at(length, text, n)
            term = pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy()[code]
            wanted = term >= 0
            ends = pa.array(np.searchsorted(text[wanted], np.arange(part.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x[wanted])) for x in (term.astype(np.int32), n)]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(length), *lists], ["id", "length", "terms", "counts"])

    return count


def _ranked(items: np.ndarray, term: np.ndarray, weight: np.ndarray, sums: SharedSums, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``term`` and ``weight`` belong to the leaves of ``sums``."""
    n_terms = int(term.max()) + 1
    chunk = max(1, CHUNK_CELLS // (n_terms + sums.n_nodes))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items), k)
        for batch in batches:
            for start in range(0, batch.num_rows, chunk):
                part = batch.slice(start, chunk)
                terms, counts = part.column("terms"), part.column("counts").flatten().to_numpy()
                doc = np.repeat(np.arange(part.num_rows), pc.list_value_length(terms).to_numpy())
                single = np.zeros((n_terms, part.num_rows), np.int64)
                single[terms.flatten().to_numpy(), doc] = 1_000_000_000 * counts // (1000 * counts + 12 * part.column("damping").to_numpy()[doc])
                nodes = np.empty((sums.n_nodes, part.num_rows), np.int64)
                done = len(term)
                nodes[:done] = single[term] * weight[:, None]
                for level in sums.levels:
                    nodes[done : done + len(level)] = nodes[level[:, 0]] + nodes[level[:, 1]]
                    done += len(level)
                scores = nodes[sums.totals]
                scores[scores <= 0] = NOTHING
                best.add(np.arange(len(items)), scores, part.column("id").to_numpy())
        found = best.scores.ravel() > NOTHING
        columns = [np.repeat(items, k)[found], best.ids.ravel()[found], best.scores.ravel()[found]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item_id", "doc_id", "score"])

    return rank


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        text, code, n, words = term_counts(part.column("text"), LETTERS_AND_DIGITS)
        columns = [part.column("item").take(pa.array(text)), words.take(pa.array(code)).cast(pa.string()), pa.array(n)]
        yield pa.RecordBatch.from_arrays(columns, ["item", "term", "repeats"])


def _one_pass(docs: DataFrame, terms: list, k: int) -> DataFrame:
    """Ranks for the items of ``terms``, rows (item, term, repeats)."""
    spark = docs.sparkSession
    words = sorted({r.term for r in terms})
    number = {word: i for i, word in enumerate(words)}
    postings = docs.mapInArrow(_counted(pa.array(words, pa.large_string())), "id long, length long, terms array<int>, counts array<long>")
    postings = materialize(spark, postings.filter("length > 0"), "wanted_terms")
    n, length = postings.agg(F.count("*"), F.sum("length")).first()
    holding = {r.term: r["count"] for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}

    leaves: dict[tuple[int, int], int] = {}
    sets: dict[int, list[int]] = {}
    for r in terms:
        sets.setdefault(r.item, []).append(leaves.setdefault((number[r.term], r.repeats), len(leaves)))
    weight = [repeats * math.floor(1000 * math.log((2 * n + 2) / (2 * holding.get(term, 0) + 1))) for term, repeats in leaves]
    sums = share_sums(list(sets.values()), len(leaves))
    ranked = _ranked(np.array(list(sets)), np.array([term for term, _ in leaves]), np.array(weight), sums, k)
    damping = F.expr(f"75 + (25 * cast(length as decimal(19,0)) * {n}) div {length or 1}").alias("damping")
    return postings.select("id", damping, "terms", "counts").mapInArrow(ranked, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = RESULTS, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The k documents with the highest scores for the text of each item: (item_id, rank, doc_id, score).

    Terms are runs of letters and digits.  A document's score sums, over the
    item's terms with repeats, the term's rarity times a share that grows with its
    occurrences and shrinks with the document's length.  Documents that score 0
    are left out, and equal scores go by the smaller id.  Rows without an id take
    no part; null texts have no terms.  Documents that repeat an id are ranked one
    by one; items that repeat an id count as one item with the terms of all their
    different texts.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).filter("id is not null")
    asked = items.select(F.col(item_id).cast("long").alias("item"), F.col(text).alias("text")).filter("item is not null").distinct()
    asked = asked.mapInArrow(_item_terms, "item long, term string, repeats long").groupBy("item", "term").agg(F.sum("repeats").alias("repeats"))
    asked = materialize(docs.sparkSession, asked, "asked_terms")
    passes = max(1, math.ceil(asked.count() / TERMS_PER_PASS))
    dealt = (asked.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == i).orderBy("item", "term").collect() for i in range(passes))
    found = [_one_pass(docs, terms, k) for terms in dealt if terms]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.union, found).withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match the text of each benchmark item best."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(docs, items)
