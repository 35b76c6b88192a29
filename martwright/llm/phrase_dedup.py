"""Remove byte strings that occur more than once, found where triggers cut texts alike.

A rolling hash over a few bytes marks *triggers*, and triggers cut every text
into phrases.  Where two texts share a long string they share its triggers, so
they are cut alike inside it, whatever stands before.  All strings of the
searched length that see the same triggers start next to each other and form a
*stretch*; a few stretches stand for hundreds of start positions.

Suffix arrays of a phrase dictionary and of the parse would order the whole
corpus.  Here equal strings of the searched length only have to meet, so neither
is built.  Instead each key range sorts its stretches by their phrases and then
by the partial phrases around them, all as hashes:

* neighbours that agree in both are equal over their whole stretch;
* stretches alone with their phrases repeat nothing;
* stretches that agree in their phrases only, which happens at the ends of
  shared passages, are compared string by string.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.llm.key_exchange import Answers, Tiles, added_schema, in_other_tiles, with_columns
from martwright.llm.text_arrays import RollingHash, byte_symbols, text_buffer, text_slices

#: Bytes of a trigger, and the mean distance between two.
TRIGGER_BYTES = 8
TRIGGER_EVERY = 64

ADDED = [
    T.StructField("n_bytes", T.LongType()),
    T.StructField("n_removed", T.LongType()),
    T.StructField("n_spans", T.LongType()),
    T.StructField("kept_bytes", T.BinaryType()),
]


@dataclass
class Stretches:
    """Runs of start positions whose strings see the same triggers, in one slice of texts."""

    rolling: RollingHash
    start: np.ndarray
    count: np.ndarray
    phrases: np.ndarray
    whole: np.ndarray


def positions(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All of start, start + 1, .. start + count - 1, one run after the other."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def stretches_of(data: np.ndarray, offsets: np.ndarray, length: int) -> Stretches:
    rolling = RollingHash(byte_symbols(data))
    ends = np.arange(TRIGGER_BYTES, len(data) + 1)
    hashed = rolling.of(ends - TRIGGER_BYTES, ends)
    cuts = ends[(hashed >> np.uint64(40)) % np.uint64(TRIGGER_EVERY) == 0]
    text = np.searchsorted(offsets, cuts, side="left") - 1
    cuts = cuts[cuts - TRIGGER_BYTES >= offsets[text]]  # not across two texts

    # The triggers a string sees change where one enters at its end or leaves at its start.
    long = np.flatnonzero(np.diff(offsets) >= length)
    first, last = offsets[long], offsets[long + 1] - length
    change = np.unique(np.concatenate([first, cuts - length, cuts - TRIGGER_BYTES + 1]))
    of = np.searchsorted(first, change, side="right") - 1
    fits = (of >= 0) & (change <= last[np.maximum(of, 0)]) if len(long) else np.zeros(len(change), bool)
    start, of = change[fits], of[fits]
    count = np.minimum(np.append(start[1:], len(data) + 1), last[of] + 1) - start

    a = np.searchsorted(cuts, start + TRIGGER_BYTES)
    b = np.searchsorted(cuts, start + length, side="right") - 1
    bare = a > b  # without a trigger each string stands for itself
    if bare.any():
        single = positions(start[bare], count[bare])
        start, count = np.append(start[~bare], single), np.append(count[~bare], np.ones_like(single))
        a, b = np.append(a[~bare], np.ones_like(single)), np.append(b[~bare], np.zeros_like(single))
    whole = rolling.of(start, start + count - 1 + length)
    phrases = whole.copy()
    seen = a <= b
    phrases[seen] = rolling.of(cuts[a[seen]] - TRIGGER_BYTES, cuts[b[seen]])
    return Stretches(rolling, start, count, phrases, whole)


class TileStretches:
    """The stretches of all texts of a tile, and what other tiles say about them."""

    def __init__(self, docs: pa.Table, text: str, length: int, keep_first: bool):
        self.length, self.keep_first = length, keep_first
        self.slices = list(text_slices(docs.to_batches(), text))
        self.parts = []
        for part in self.slices:
            found = stretches_of(*text_buffer(part.column(text)), length)
            found.rolling = None  # made again where it is needed; it is many times the size of the text
            self.parts.append(found)
        self.phrases = np.concatenate([p.phrases for p in self.parts])
        self.whole = np.concatenate([p.whole for p in self.parts])
        self.text = text

        order = np.lexsort((self.whole, self.phrases))
        phrases, whole = self.phrases[order], self.whole[order]
        new = np.ones(len(order), bool)
        new[1:] = (phrases[1:] != phrases[:-1]) | (whole[1:] != whole[:-1])
        self.first = order[new]
        self.kind = np.empty(len(order), np.int64)
        self.kind[order] = np.cumsum(new) - 1
        if keep_first:  # sorting is stable, so the first of a kind comes first in the tile
            self.again = self.first[self.kind] != np.arange(len(order))
        else:
            self.again = (np.bincount(self.kind, minlength=len(self.first)) > 1)[self.kind]

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Twice each distinct pair of phrases and whole stretch: one entry for each of two answers."""
        return np.repeat(self.phrases[self.first], 2), np.repeat(self.whole[self.first], 2).view(np.int64)

    def sorted_out(self, answers: Answers) -> tuple[np.ndarray, np.ndarray]:
        """By stretch: whether all its strings are repeated; whether to compare them one by one."""
        bits = answers.of(0, self.keys()[0])
        repeated, compare = bits[::2], bits[1::2]
        chosen = np.zeros(len(self.kind), bool)
        chosen[self.first[compare]] = True
        return repeated[self.kind] | self.again, chosen

    def strings(self, answers: Answers) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Single strings to compare: slice, start, distinct hashes, which of those each one has."""
        _, chosen = self.sorted_out(answers)
        done, where, starts, hashes = 0, [], [], []
        for i, (part, found) in enumerate(zip(self.slices, self.parts)):
            mine = chosen[done : done + len(found.start)]
            done += len(found.start)
            if mine.any():
                start = positions(found.start[mine], found.count[mine])
                rolling = RollingHash(byte_symbols(text_buffer(part.column(self.text))[0]))
                where.append(np.full(len(start), i))
                starts.append(start)
                hashes.append(rolling.of(start, start + self.length))
        if not where:
            none = np.zeros(0, np.int64)
            return none, none, none.view(np.uint64), none
        keys, back = np.unique(np.concatenate(hashes), return_inverse=True)
        return np.concatenate(where), np.concatenate(starts), keys, back

    def removed(self, answers: Answers) -> list[np.ndarray]:
        """For each slice, whether each byte lies in a repeated string."""
        repeated, _ = self.sorted_out(answers)
        where, starts, keys, back = self.strings(answers)
        if self.keep_first:
            first = np.full(len(keys), len(back))
            np.minimum.at(first, back, np.arange(len(back)))
            again = answers.of(1, keys)[back] | (first[back] != np.arange(len(back)))
        else:
            again = (answers.of(1, keys) | (np.bincount(back, minlength=len(keys)) > 1))[back]
        done, out = 0, []
        for i, (part, found) in enumerate(zip(self.slices, self.parts)):
            mine = repeated[done : done + len(found.start)]
            done += len(found.start)
            single = starts[again & (where == i)]
            n = len(text_buffer(part.column(self.text))[0])
            begin = np.concatenate([found.start[mine], single])
            end = np.concatenate([(found.start + found.count - 1 + self.length)[mine], single + self.length])
            edge = np.bincount(begin, minlength=n + 1) - np.bincount(end, minlength=n + 1)
            out.append(np.cumsum(edge[:n]) > 0)
        return out


def sort_stretches(phrases: np.ndarray, whole: np.ndarray, tile: np.ndarray, keep_first: bool) -> np.ndarray:
    """Two answers for each stretch: does another tile have it, and must its strings be compared.

    With ``keep_first`` only an earlier tile counts.

    Of equal stretches in several tiles only the first is compared with others:
    that the rest are repeated is known already.
    """
    phrases, whole, tile = phrases[::2], whole[::2], tile[::2]
    order = np.lexsort((tile, whole, phrases))
    phrases, whole = phrases[order], whole[order]
    new_phrases, new_whole = np.ones(len(order), bool), np.ones(len(order), bool)
    new_phrases[1:] = phrases[1:] != phrases[:-1]
    new_whole[1:] = new_phrases[1:] | (whole[1:] != whole[:-1])
    of_phrases, of_whole = np.cumsum(new_phrases) - 1, np.cumsum(new_whole) - 1
    kinds = np.bincount(of_phrases, weights=new_whole)
    bits = np.zeros((len(order), 2), bool)
    bits[order, 0] = ~new_whole if keep_first else np.bincount(of_whole)[of_whole] > 1
    bits[order, 1] = new_whole & (kinds[of_phrases] > 1)
    return bits.ravel()


def in_earlier_tiles(keys: np.ndarray, extra: np.ndarray | None, tile: np.ndarray) -> np.ndarray:
    """Keys that a tile with a smaller number sent as well."""
    order = np.lexsort((tile, keys))
    again = np.zeros(len(keys), bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return again


def remove_repeated_strings(docs: DataFrame, identity: str = "doc_id", text: str = "text", length: int = 400, keep_first: bool = False) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes; strings do not cross texts, may overlap, and count
    when the other one is in the same text.  They are judged on the texts as
    given.  Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept_bytes``, replacing columns of those names.  A null text counts
    as empty; texts shorter than ``length`` stay whole.

    With ``keep_first`` one place of each string, the same in every run, doesn't
    count as repeated, so that a passage stays in one of the texts that share it.
    """
    schema = added_schema(docs, ADDED)
    tiles = Tiles(docs, identity, text)

    def remove(table: pa.Table, answers: Answers) -> pa.Table:
        tile = TileStretches(table, text, length, keep_first)
        columns = [[], [], [], []]
        for part, gone in zip(tile.slices, tile.removed(answers)):
            data, offsets = text_buffer(part.column(text))
            before = np.concatenate([[0], np.cumsum(gone)])[offsets]
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            inner = offsets[:-1][np.diff(offsets) > 0]
            opens[inner] = gone[inner]
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), part.num_rows, [None, pa.py_buffer((offsets - before).astype(np.int64)), pa.py_buffer(data[~gone])]
            )
            spans = np.diff(np.concatenate([[0], np.cumsum(opens)])[offsets])
            for column, values in zip(columns, (np.diff(offsets), np.diff(before), spans, kept.cast(pa.binary()))):
                column.append(pa.array(values))
        return with_columns(table, schema, {f.name: pa.chunked_array(c) for f, c in zip(ADDED, columns)})

    stretches = lambda table: TileStretches(table, text, length, keep_first)
    tiles.ask(lambda table, answers: stretches(table).keys(), lambda *sent: sort_stretches(*sent, keep_first))
    tiles.ask(lambda table, answers: (stretches(table).strings(answers)[2], None), in_earlier_tiles if keep_first else in_other_tiles)
    return tiles.finish(remove, schema)


def string_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many bytes lie in strings of 400 bytes that occur again, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    kept = remove_repeated_strings(docs)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
