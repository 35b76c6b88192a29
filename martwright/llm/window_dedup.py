"""Remove word sequences that an earlier document already has, by difference-cover anchors.

A window is a run of ``window`` consecutive words of one document.  Positions
are taken modulo a period, and only words at *cover* positions start an anchor.
The cover is chosen so that any two positions can be moved by the same small
step onto cover positions: two equal windows, wherever they lie, share an
anchor at the same place inside both.  Anchors are fewer than words, and only
around anchors that two documents share are whole windows compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.llm.key_exchange import Answers, Tiles, added_schema, in_other_tiles, with_columns
from martwright.llm.text_arrays import RollingHash, byte_symbols, text_buffer, text_slices, word_bounds

ADDED = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())]


def difference_cover(period: int) -> list[int]:
    """The smallest set of residues whose differences give every residue."""
    for size in range(1, period + 1):
        for rest in combinations(range(1, period), size - 1):
            cover = [0, *rest]
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return cover
    return [0]


class TileWords:
    """Hashes of the words of a tile, each with its document and place."""

    def __init__(self, docs: pa.Table, identity: str, text: str, window: int):
        self.window = window
        self.period = (window + 1) // 2
        self.cover = difference_cover(self.period)
        hashes, lengths = [], []
        for part in text_slices(docs.to_batches(), text):
            data, offsets = text_buffer(part.column(text))
            start, end, first = word_bounds(data, offsets)
            hashes.append(RollingHash(byte_symbols(data)).of(start, end))
            lengths.append(np.diff(first))
        ids = docs.column(identity).cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
        self.n_words = np.concatenate(lengths)
        self.total = int(self.n_words.sum())
        self.hash = RollingHash(np.concatenate(hashes))
        first = np.cumsum(self.n_words) - self.n_words
        self.place = np.arange(self.total) - np.repeat(first, self.n_words)
        self.left = np.repeat(self.n_words, self.n_words) - self.place
        self.doc = np.repeat(ids, self.n_words)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where anchors start, their distinct hashes, and which of those each one has."""
        length = self.window - self.period + 1
        at = np.flatnonzero(np.isin(self.place % self.period, self.cover) & (self.left >= length))
        keys, back = np.unique(self.hash.of(at, at + length), return_inverse=True)
        return at, keys, back

    def candidates(self, answers: Answers) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows around shared anchors: start, distinct hashes, which each has, least document of each."""
        at, keys, back = self.anchors()
        least, most = extremes(back, self.doc[at], len(keys))
        shared = np.zeros(self.total + self.period, bool)
        shared[at] = (answers.of(0, keys) | (least < most))[back]
        near = np.zeros(self.total, bool)
        for step in range(self.period):
            near |= shared[step : step + self.total]
        start = np.flatnonzero(near & (self.left >= self.window))
        keys, back = np.unique(self.hash.of(start, start + self.window), return_inverse=True)
        return start, keys, back, extremes(back, self.doc[start], len(keys))[0]

    def removed(self, answers: Answers) -> np.ndarray:
        """Whether each word lies in a window that a document with a smaller id has too."""
        start, keys, back, least = self.candidates(answers)
        start = start[answers.of(1, keys)[back] | (self.doc[start] > least[back])]
        edge = np.bincount(start, minlength=self.total + 1) - np.bincount(start + self.window, minlength=self.total + 1)
        return np.cumsum(edge[: self.total]) > 0


def extremes(group: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest value of each group."""
    least, most = np.full(n, np.iinfo(np.int64).max), np.full(n, np.iinfo(np.int64).min)
    np.minimum.at(least, group, value)
    np.maximum.at(most, group, value)
    return least, most


def in_earlier_document(keys: np.ndarray, document: np.ndarray, tile: np.ndarray) -> np.ndarray:
    """Keys that another tile sent with a smaller document id."""
    values, back = np.unique(keys, return_inverse=True)
    return extremes(back, document, len(values))[0][back] < document


def kept_words(docs: pa.Table, text: str, removed: np.ndarray) -> pa.Array:
    """Each text's remaining words, joined by single spaces."""
    parts, done = [], 0
    for part in text_slices(docs.to_batches(), text):
        data, offsets = text_buffer(part.column(text))
        start, end, first = word_bounds(data, offsets)
        kept = np.flatnonzero(~removed[done : done + len(start)])
        done += len(start)
        text_of = np.searchsorted(first, kept, side="right")
        more = np.append(text_of[1:] == text_of[:-1], False)[: len(kept)]
        edge = np.zeros(len(data) + 2, np.int8)
        edge[start[kept]] += 1
        edge[end[kept] + more] -= 1
        data = data.copy()
        data[end[kept[more]]] = 32
        mask = np.cumsum(edge[: len(data)], dtype=np.int8) > 0
        bounds = np.concatenate([[0], np.cumsum(mask)])[offsets]
        parts.append(pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[mask])))
    return pa.chunked_array([p.cast(pa.string()) for p in parts], pa.string())


def remove_repeated_windows(docs: DataFrame, identity: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Remove each word covered by a window that a document with a smaller id contains too.

    Words are runs without ASCII white space.  Windows are judged on the texts
    as given, not on what is left of them.  Adds ``n_words``, ``n_removed`` and
    ``kept_text`` (the other words, joined by single spaces), replacing columns
    of those names.  A null text counts as empty; texts shorter than a window
    stay whole.  Ids are integers; a null id counts as smaller than any other,
    and rows with the same id as one document.
    """
    schema = added_schema(docs, ADDED)
    tiles = Tiles(docs, identity, text)

    def anchors(table: pa.Table, answers: Answers):
        return TileWords(table, identity, text, window).anchors()[1], None

    def windows(table: pa.Table, answers: Answers):
        _, keys, _, least = TileWords(table, identity, text, window).candidates(answers)
        return keys, least

    def remove(table: pa.Table, answers: Answers) -> pa.Table:
        words = TileWords(table, identity, text, window)
        removed = words.removed(answers)
        bounds = np.concatenate([[0], np.cumsum(words.n_words)])
        n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[bounds])
        added = {"n_words": pa.array(words.n_words), "n_removed": pa.array(n_removed), "kept_text": kept_words(table, text, removed)}
        return with_columns(table, schema, added)

    tiles.ask(anchors, in_other_tiles)
    tiles.ask(windows, in_earlier_document)
    return tiles.finish(remove, schema)


def window_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many words earlier documents already have in runs of 13, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_windows(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
