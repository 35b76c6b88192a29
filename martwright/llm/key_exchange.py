"""Find out which keys of one part of a corpus also occur in other parts.

A corpus has about as many substring hashes as characters; a row for each would
make a shuffle many times the size of the text.  Here the documents are dealt
into *tiles* of a few megabytes.  Each tile sends its distinct keys, sorted and
packed into one array per key range, and gets back one bit per key.  Since it
can derive the same sorted keys again, the bits say all it needs.  A key that a
third of all documents share is sent once per tile, so no range grows with the
size of a group of copies.

Tiles and key ranges are groups of ordinary DataFrame groupings: they are
shuffled, spilled and, after a lost executor, computed again like any others.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TILE_BYTES = 8_000_000
TILE = "_tile"
BLOCKS = "_tile long, round int, span long, keys binary, extra binary"
ANSWERS = "_tile long, round int, span long, bits binary"
#: Keys of so many tiles meet in one range.
TILES_PER_SPAN = 3


class Tiles:
    """Documents dealt into tiles, and the rounds of questions about their keys."""

    def __init__(self, docs: DataFrame, identity: str, text: str, tile_bytes: int = TILE_BYTES):
        n_bytes = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
        self.count = max(1, -(-n_bytes // tile_bytes), min(12, n_bytes // 100_000))
        self.spans = max(1, self.count // TILES_PER_SPAN)
        tile = F.pmod(F.xxhash64(identity, text), F.lit(self.count))
        self.docs = docs.withColumn(TILE, tile).repartition(self._partitions(), TILE)
        self.columns = docs.columns
        self.answers: DataFrame | None = None
        self.round = 0

    def _partitions(self) -> int:
        return max(1, min(self.count, 100_000))

    def _with_answers(self, work: Callable, schema: str | T.StructType) -> DataFrame:
        grouped = self.docs.groupBy(TILE)
        if self.answers is None:
            return grouped.applyInArrow(lambda docs: work(docs, None), schema)
        answers = self.answers.repartition(self._partitions(), TILE)
        return grouped.cogroup(answers.groupBy(TILE)).applyInArrow(lambda docs, given: work(docs, given), schema)

    def ask(self, keys_of: Callable, decide: Callable) -> None:
        """Start a round.

        ``keys_of(docs, answers)`` gives a tile's sorted distinct keys and a
        second array of 64-bit values beside them or None; ``decide(keys,
        extra, tile)`` gets those of all tiles for one range of keys and
        returns a bit for each entry.
        """
        spans, number = self.spans, self.round

        def send(docs: pa.Table, given: pa.Table | None) -> pa.Table:
            tile = docs.column(TILE)[0].as_py() if docs.num_rows else 0
            keys, extra = keys_of(docs, Answers(given, spans))
            cuts = np.searchsorted(span_of(keys, spans), np.arange(spans + 1))
            rows = [
                (tile, number, s, keys[a:b].tobytes(), None if extra is None else extra[a:b].tobytes())
                for s, (a, b) in enumerate(zip(cuts, cuts[1:]))
                if b > a
            ]
            return pa.Table.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                ["_tile", "round", "span", "keys", "extra"],
            )

        def reply(blocks: pa.Table) -> pa.Table:
            parts = [np.frombuffer(k, np.uint64) for k in blocks.column("keys").to_pylist()]
            extras = [np.frombuffer(x, np.int64) for x in blocks.column("extra").to_pylist() if x is not None]
            sizes = [len(p) for p in parts]
            tile = np.repeat(blocks.column("_tile").to_numpy(), sizes)
            bits = decide(np.concatenate(parts), np.concatenate(extras) if extras else None, tile)
            packed = [np.packbits(b).tobytes() for b in np.split(bits, np.cumsum(sizes)[:-1])]
            return blocks.select(["_tile", "round", "span"]).append_column("bits", pa.array(packed, pa.binary()))

        blocks = self._with_answers(send, BLOCKS)
        new = blocks.groupBy("span").applyInArrow(reply, ANSWERS)
        self.answers = new if self.answers is None else self.answers.union(new)
        self.round += 1

    def finish(self, work: Callable, schema: T.StructType) -> DataFrame:
        """Apply ``work(docs, answers)``, which returns an Arrow table, to each tile."""
        spans = self.spans
        return self._with_answers(lambda docs, given: work(docs, Answers(given, spans)), schema)


def span_of(keys: np.ndarray, spans: int) -> np.ndarray:
    """The key range a key belongs to; it grows with the key."""
    return ((keys >> np.uint64(32)) * np.uint64(spans)) >> np.uint64(32)


class Answers:
    """The bits a tile got back, in the order of its sorted keys."""

    def __init__(self, table: pa.Table | None, spans: int):
        rows = table.to_pylist() if table is not None else []
        self.bits = {(r["round"], r["span"]): r["bits"] for r in rows}
        self.spans = spans

    def of(self, number: int, keys: np.ndarray) -> np.ndarray:
        sizes = np.bincount(span_of(keys, self.spans).astype(np.int64), minlength=self.spans)
        parts = [
            np.unpackbits(np.frombuffer(self.bits[number, s], np.uint8), count=n).astype(bool)
            for s, n in enumerate(sizes.tolist())
            if n
        ]
        return np.concatenate(parts) if parts else np.zeros(0, bool)


def in_other_tiles(keys: np.ndarray, extra: np.ndarray | None, tile: np.ndarray) -> np.ndarray:
    """Keys that more than one tile sent."""
    _, back, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[back] > 1


def added_schema(docs: DataFrame, added: list[T.StructField]) -> T.StructType:
    """The columns of docs, without those that are added, and then the added ones."""
    names = {f.name for f in added}
    return T.StructType([f for f in docs.schema if f.name not in names] + added)


def with_columns(docs: pa.Table, schema: T.StructType, added: dict[str, pa.Array]) -> pa.Table:
    """An Arrow table with the columns of ``schema``: the added ones, the rest as in docs."""
    return pa.table([added[f.name] if f.name in added else docs.column(f.name) for f in schema], names=schema.names)
