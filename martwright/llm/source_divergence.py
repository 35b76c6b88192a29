"""How far the vocabulary of each source lies from that of the others in its language.

The terms of a language are dealt into blocks, and a block has an index from each
term to the sources that use it.  The distances of one source to all its peers
are one dense row of totals.  Its terms are scattered through the index into that
row, so no pair of postings is ever written out.  A term that a source lacks still
has a small share there, its baseline: the row starts from the distances between
baselines, and every occurrence corrects it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.term_arrays import LETTERS, term_counts
from martwright.llm.text_arrays import text_slices
from martwright.session import materialize

#: Documents of a language that a term must occur in to be looked at.
LEAST_DOCUMENTS = 30
#: Terms listed for each source.
LISTED_TERMS = 50
#: Shares are counted in steps of a thousand millionth, after adding PRIOR to every count.
SCALE, PRIOR = 1_000_000_000, 5
#: Bytes of text whose terms are counted together before Spark adds up the counts.
SLICE_BYTES = 8_000_000
#: Fewest and most (term, source) pairs of a block; between them it has 16 for each pair of sources.
LEAST_BLOCK, MOST_BLOCK = 50_000, 4_000_000
#: Postings that are scattered at once.
SCATTERED = 1_000_000


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source; a null term stands for the source itself."""
    for part in text_slices(batches, "text", SLICE_BYTES):
        lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
        groups, group = np.unique(lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy(), return_inverse=True)
        text, code, n, words = term_counts(part.column("text"), LETTERS)
        cells, where = np.unique(group[text] * max(len(words), 1) + code, return_inverse=True)
        total = np.zeros(len(cells), np.int64)
        np.add.at(total, where, n)
        owner = np.concatenate([cells // max(len(words), 1), np.arange(len(groups))])
        terms = pa.concat_arrays([words.take(pa.array(cells % max(len(words), 1))).cast(pa.string()), pa.nulls(len(groups), pa.string())])
        none = np.zeros(len(groups), np.int64)
        columns = [
            lang.dictionary.take(pa.array(groups[owner] // len(source.dictionary))),
            source.dictionary.take(pa.array(groups[owner] % len(source.dictionary))),
            terms,
            pa.array(np.concatenate([total, none])),
            pa.array(np.concatenate([np.bincount(where, minlength=len(cells)), none])),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def _distances(values: np.ndarray, points: np.ndarray) -> np.ndarray:
    """For each point the sum of its distances to all values."""
    values = np.sort(values)
    sums = np.concatenate([[0], np.cumsum(values)])
    below = np.searchsorted(values, points)
    return points * (2 * below - len(values)) + sums[-1] - 2 * sums[below]


def _rows_of_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For one block of terms: each source's row of distances to its peers.

    ``own`` holds what the source's own terms add against the baselines of the
    peer; the peer's row has the other half of it.
    """
    table = pa.Table.from_batches(list(batches)).combine_chunks()
    names = table.column("source").combine_chunks().dictionary_encode()
    source, share, base = names.indices.to_numpy(), table.column("share").to_numpy(), table.column("base").to_numpy()
    bases = np.zeros(len(names.dictionary), np.int64)
    bases[source] = base
    used = table.column("term").is_valid().to_numpy()
    terms = table.column("term").combine_chunks().filter(pa.array(used)).dictionary_encode()
    source, share, term = source[used], share[used], terms.indices.to_numpy()
    by_term = np.argsort(term, kind="stable")
    index = np.searchsorted(term[by_term], np.arange(len(terms.dictionary) + 1))
    peers, peer_shares = source[by_term], share[by_term]
    by_source = np.argsort(source, kind="stable")
    rows = np.searchsorted(source[by_source], np.arange(len(bases) + 1))
    lang = table.column("lang")[0]
    for me in range(len(bases)):
        mine = by_source[rows[me] : rows[me + 1]]
        gap = np.abs(bases[me] - bases)
        own = _distances(share[mine], bases) - len(mine) * gap
        common = len(terms.dictionary) * gap
        length = index[term[mine] + 1] - index[term[mine]]
        cuts = np.flatnonzero(np.diff(np.cumsum(length) // SCATTERED, prepend=0)).tolist()
        for a, b in zip([0, *cuts], [*cuts, len(mine)]):
            n = length[a:b]
            at = np.repeat(index[term[mine[a:b]]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            peer, theirs, ours = peers[at], peer_shares[at], np.repeat(share[mine[a:b]], n)
            np.add.at(common, peer, np.abs(ours - theirs) - np.abs(ours - bases[peer]) - np.abs(bases[me] - theirs) + gap[peer])
        columns = [pa.repeat(lang, len(bases)), pa.repeat(names.dictionary[me], len(bases)), names.dictionary, pa.array(own), pa.array(common)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "own", "common"])


def _share(count: str, total: str, terms: str) -> Column:
    """1 + floor(SCALE * (count + PRIOR) / (total + PRIOR * terms)), exactly, also for counts beyond 64 bits."""
    wide = lambda c: f"cast({c} as decimal(19,0))"
    return F.expr(f"1 + ({SCALE} * ({wide(count)} + {PRIOR})) div ({wide(total)} + {PRIOR} * {wide(terms)})")


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_documents: int = LEAST_DOCUMENTS, listed: int = LISTED_TERMS) -> DataFrame:
    """Peers and terms by which each source stands out: (lang, source, part, item, value, rank).

    Part ``pair`` has a row for each other source of the language, with the
    summed distance between the shares that terms have in either.  Part ``term``
    lists the terms that are more frequent than in the whole language, with the
    difference.  Ranks count from 1 for the greatest value, and equal values go
    by the item.  Nulls in any column are empty strings; a source without terms
    is compared like any other, and in a language without frequent terms all
    distances are 0.  Repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    found = rows.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    counts = materialize(spark, found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term_counts")

    frequent = counts.filter("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).filter(F.col("docs") >= least_documents).drop("docs")
    kept = materialize(spark, counts.drop("docs").join(frequent, ["lang", "term"]), "frequent_terms")
    groups = counts.filter("term is null").select("lang", "source")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("pairs"))
    groups = groups.join(totals, ["lang", "source"], "left").na.fill(0, ["total", "pairs"])
    terms = kept.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("pairs").alias("pairs"), F.count("*").alias("sources")).join(terms, "lang", "left").na.fill(0, ["terms"])
    size = F.greatest(F.lit(LEAST_BLOCK), F.least(F.lit(MOST_BLOCK), 16 * F.col("sources") * F.col("sources")))
    langs = langs.withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("pairs") / size)).cast("int")).drop("pairs", "sources")
    base = F.when(F.col("terms") > 0, _share("0", "total", "terms")).otherwise(0)
    groups = materialize(spark, groups.drop("pairs").join(langs, "lang").withColumn("base", base), "source_totals")

    shares = kept.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "terms"))
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block")
    postings = shares.select("lang", block, "source", "term", "share", "base")
    everyone = groups.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string"), F.lit(0).cast("long"), "base")
    rows = postings.union(everyone).groupBy("lang", "block").applyInArrow(_rows_of_totals, "lang string, source string, item string, own long, common long")
    rows = rows.filter("source <> item").select("lang", F.inline(F.array(
        F.struct("source", "item", (F.col("own") + F.col("common")).alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"), F.col("own").alias("value")))))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = rows.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(ranked))

    more = shares.withColumn("value", F.col("share") - _share("lang_n", "lang_total", "terms")).filter("value > 0")
    overused = more.select("lang", "source", F.col("term").alias("item"), "value", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")).alias("rank")).filter(F.col("rank") <= listed)
    part = lambda rows, name: rows.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
    return part(pairs, "pair").union(part(overused, "term"))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each source of the documents its distance to the others of its language and the terms it overuses."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
