"""Near duplicates by weighted MinHash of word shingles, banding and verification.

Shingles are runs of five words, weighted by how often a text has them.  The
similarity is the probability Jaccard index, which equals the plain Jaccard
index when no shingle repeats.  Each shingle sends arrivals of a Poisson process
of its weight to random registers; a register keeps its earliest arrival.  A
shingle stops as soon as its next arrival is later than every register, so long
texts cost little more than one arrival per shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.components import component_of
from martwright.llm.text_arrays import BASE, RollingHash, byte_symbols, mixed, text_buffer, text_slices, word_bounds
from martwright.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 16
ROWS_PER_BAND = 4
REGISTERS = BANDS * ROWS_PER_BAND
#: Registers in which two texts must agree to be compared outside their bands' first look: texts at SIMILARITY agree in fewer with a probability of 0.000004.
LEAST_AGREEMENT = 36
#: Rows of one side of a block of texts that are compared with each other, and shingles compared with a text at once.
BLOCK, COMPARED = 1024, 2_000_000


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text index, hash, count.  A shorter text has one shingle of all its words."""
    data, offsets = text_buffer(column)
    start, end, first = word_bounds(data, offsets)
    words = RollingHash(RollingHash(byte_symbols(data)).of(start, end))
    n_words = np.diff(first)
    n = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), n)
    at = np.repeat(first[:-1] - np.cumsum(n) + n, n) + np.arange(n.sum())
    hashed = words.of(at, np.minimum(at + SHINGLE_WORDS, first[1:][text]))
    order = np.lexsort((hashed, text))
    text, hashed = text[order], hashed[order]
    new = np.ones(len(order), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashed[1:] != hashed[:-1])
    return text[new], hashed[new], np.diff(np.append(np.flatnonzero(new), len(order)))


def signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """For each text the element with the earliest arrival in each register (0 where a text has no element)."""
    earliest = np.full(n_texts * size, np.inf)
    chosen = np.zeros(n_texts * size, np.uint64)
    time, state = np.zeros(len(element)), element
    while len(element):
        state = mixed(state + BASE)
        uniform = ((state >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52
        time = time - np.log(uniform) / weight
        register = text * size + (mixed(state) % np.uint64(size)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        chosen[register[won]] = element[won]
        more = time < earliest.reshape(n_texts, size).max(axis=1)[text]
        text, element, weight, time, state = text[more], element[more], weight[more], time[more], state[more]
    return chosen.reshape(n_texts, size)


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """One hash per text and band; texts agree in a band if they agree in all its registers."""
    registers = signature.reshape(len(signature), BANDS, ROWS_PER_BAND)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), registers.shape[:2])
    for i in range(ROWS_PER_BAND):
        out = mixed(out * BASE + registers[:, :, i])
    return out.view(np.int64)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact similarity of two weighted sets, each given as sorted elements and their weights.

    The sum over common elements i of 1 / sum_j max(x_j / x_i, y_j / y_i).
    With elements sorted by x_j / y_j, the first part of the inner sum takes y
    and the rest x, so running totals give all of them.
    """
    elements = np.union1d(a[0], b[0])
    x, y = np.zeros(len(elements)), np.zeros(len(elements))
    x[np.searchsorted(elements, a[0])] = a[1]
    y[np.searchsorted(elements, b[0])] = b[1]
    if not len(elements):
        return 1.0
    both = (x > 0) & (y > 0)
    ratio = np.divide(x, y, out=np.full(len(x), np.inf), where=y > 0)
    order = np.argsort(ratio)
    below = np.concatenate([[0], np.cumsum(y[order])])
    above = x.sum() - np.concatenate([[0], np.cumsum(x[order])])
    cut = np.searchsorted(ratio[order], ratio[both])
    return float((1 / (above[cut] / x[both] + below[cut] / y[both])).sum())


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        n = part.num_rows
        found = shingles(part.column("text"))
        signature = signatures(*found, n, REGISTERS)
        worded = np.bincount(found[0], minlength=n) > 0  # texts without words have no bands
        ends = np.concatenate([[0], np.cumsum(worded * BANDS)]).astype(np.int32)
        bands = pa.ListArray.from_arrays(ends, band_hashes(signature)[worded].ravel())
        sketch = pa.array([row.tobytes() for row in signature.astype(np.uint8)], pa.binary())
        columns = [*(part.column(c) for c in ("id", "copy_1", "copy_2")), bands, sketch]
        yield pa.RecordBatch.from_arrays(columns, ["id", "copy_1", "copy_2", "bands", "sketch"])


def _highest_similarities(mine: np.ndarray, total: float, element: np.ndarray, weight: np.ndarray, owner: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """For each of several sets a similarity to one set that the true one can't exceed; equal to it where nothing repeats.

    ``mine`` has the one set's weight for every element, and ``owner`` the set
    that an element belongs to.  Elements that only one side has can't overlap,
    which bounds each inner sum of the index from below.
    """
    x = mine[element]
    both = x > 0
    x, y, owner = x[both], weight[both], owner[both]
    my_rest, their_rest = (t - np.bincount(owner, w, len(totals)) for t, w in ((total, x), (totals, y)))
    return np.bincount(owner, 1 / np.maximum(total / x + their_rest[owner] / y, totals[owner] / y + my_rest[owner] / x), len(totals))


def _missing_links(table: pa.Table) -> pa.Table:
    """Links of a block between texts whose components differ: each asking text against all that answer.

    Only texts whose sketches agree as often as near duplicates' do are
    compared, and none that an earlier link of the block has joined already.
    """
    asks = table.column("asks").to_numpy(zero_copy_only=False)
    ids, parts = table.column("id").to_numpy(), table.column("component").to_numpy().copy()
    sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(ids), REGISTERS)
    text, element, weight = shingles(table.column("text"))
    cut, totals = np.searchsorted(text, np.arange(len(ids) + 1)), np.bincount(text, weight, len(ids))
    codes, size = np.unique(element, return_inverse=True)[1], np.diff(cut)
    mine = np.zeros(len(codes) + 1)
    others, links = np.flatnonzero(~asks), []
    answers = sketch[others]
    for i in np.flatnonzero(asks):
        near = others[(parts[others] != parts[i]) & ((answers == sketch[i]).sum(axis=1) >= LEAST_AGREEMENT)]
        if not len(near):
            continue
        own = slice(cut[i], cut[i + 1])
        mine[codes[own]] = weight[own]
        for some in np.split(near, np.flatnonzero(np.diff(np.cumsum(size[near]) // COMPARED)) + 1):
            owner = np.repeat(np.arange(len(some)), size[some])
            at = np.arange(len(owner)) + np.repeat(cut[some] - np.cumsum(size[some]) + size[some], size[some])
            highest = _highest_similarities(mine, totals[i], codes[at], weight[at], owner, totals[some])
            for j in some[highest >= SIMILARITY - 1e-9]:
                if parts[i] != parts[j] and probability_jaccard(*((element[cut[k] : cut[k + 1]], weight[cut[k] : cut[k + 1]]) for k in (i, j))) >= SIMILARITY:
                    links.append((ids[i], ids[j]))
                    parts[parts == parts[j]] = parts[i]
        mine[codes[own]] = 0
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similarities of pairs of texts; the texts of a batch are taken apart together."""
    for batch in batches:
        for part in text_slices(iter([batch]), "text_b"):
            sets = []
            for name in ("text_a", "text_b"):
                column = part.column(name)
                if name == "text_a":
                    column = column.dictionary_encode()
                    which, column = column.indices.to_numpy(), column.dictionary
                else:
                    which = np.arange(len(column))
                text, element, weight = shingles(column)
                cut = np.searchsorted(text, np.arange(len(column) + 1))
                sets.append([(element[cut[i] : cut[i + 1]], weight[cut[i] : cut[i + 1]]) for i in which])
            found = pa.array([probability_jaccard(a, b) for a, b in zip(*sets)], pa.float64())
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), found], ["a", "b", "similarity"])


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the similarity to pairs (a, b) of ids, given the texts (id, text)."""
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(_compared, "a long, b long, similarity double")


def missing_links(signed: DataFrame, texts: DataFrame, clusters: DataFrame, components: DataFrame) -> DataFrame:
    """Links (a, b) between texts of one cluster that have no component in common yet.

    In each cluster, all texts outside its largest component are held against
    all its texts, in blocks of bounded size, whose rows leave the task only
    where they link.  Texts of one component are linked already.
    """
    placed = clusters.toDF("id", "cluster").join(components.toDF("id", "component"), "id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "id"))
    sizes = placed.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    open_ = sizes.groupBy("cluster").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main")).filter("n > main.n")
    blocks = lambda n: F.ceil(n / BLOCK).cast("long")
    open_ = open_.select("cluster", F.col("main.component").alias("main"), blocks(F.col("n")).alias("blocks"), blocks(F.col("n") - F.col("main.n")).alias("ask_blocks"))
    rows = placed.join(open_, "cluster").join(signed.select("id", "sketch"), "id").join(texts, "id")
    place = F.pmod(F.xxhash64("id"), F.lit(2**31))
    all_of = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    answering = F.transform(all_of("ask_blocks"), lambda k: F.struct(F.lit(False).alias("asks"), F.pmod(place, "blocks").alias("block"), k.alias("ask_block")))
    asking = F.transform(all_of("blocks"), lambda k: F.struct(F.lit(True).alias("asks"), k.alias("block"), F.pmod(place, "ask_blocks").alias("ask_block")))
    sides = F.when(F.col("component") != F.col("main"), F.concat(answering, asking)).otherwise(answering)
    rows = rows.select("cluster", "id", "component", "sketch", "text", F.inline(sides))
    return rows.groupBy("cluster", "block", "ask_block").applyInArrow(_missing_links, "a long, b long")


def near_duplicate_classes(docs: DataFrame, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of near duplicates that each row belongs to: (id, class_id, class_size).

    Texts are linked when their five-word shingles are at least 0.8 alike, and
    classes are what links join; a class is called by its least id.  Equal texts
    are one text from the start, so copies never form pairs, not even texts
    without words.  A null text is like no other.  Ids are integers; rows that
    repeat an id give one row, and rows without an id none.
    """
    texts = docs.select(F.col(identity).cast("long").alias("id"), F.col(text).alias("text")).filter("id is not null")
    found = texts.select("id", "text", F.xxhash64("text", F.when(F.col("text").isNull(), F.col("id"))).alias("copy_1"), F.xxhash64(F.lit(1), "text").alias("copy_2"))
    found = cut_lineage(found.mapInArrow(_signed, "id long, copy_1 long, copy_2 long, bands array<long>, sketch binary"))
    signed = found.groupBy("copy_1", "copy_2").agg(F.min_by(F.struct("id", "bands", "sketch"), "id").alias("first"))
    copies = found.select("id", "copy_1", "copy_2").join(signed.select("copy_1", "copy_2", F.col("first.id").alias("text_id")), ["copy_1", "copy_2"])
    signed = signed.select("first.*")

    # First look: every text in a band against the first of them in one order of all
    # texts, so that the bands of a group lead to few pairs.
    entries = signed.select("id", F.explode("bands").alias("band"))
    leaders = entries.groupBy("band").agg(F.min_by("id", F.xxhash64("id")).alias("leader"), F.count("*").alias("n")).filter("n > 1")
    banded = cut_lineage(entries.join(leaders, "band"))
    pairs = banded.filter("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = cut_lineage(compare(pairs, texts).filter(F.col("similarity") >= SIMILARITY).select("a", "b"))

    # Second look: what else shares a band.  Texts linked to the same leader are linked already.
    joined = links.groupBy("b").agg(F.min("a").alias("a"))
    more = cut_lineage(missing_links(signed, texts, banded.filter("n > 2").select("id", "band"), joined))
    classes = component_of(links.union(more))
    named = copies.join(classes.toDF("text_id", "class_id"), "text_id", "left").select("id", F.coalesce("class_id", "text_id").alias("class_id")).distinct()
    sizes = named.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return named.join(sizes, "class_id").select(F.col("id").alias(identity), "class_id", "class_size")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the near-duplicate class it belongs to and that class's size."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
