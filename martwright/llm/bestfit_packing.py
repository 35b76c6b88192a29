"""Pack texts into training sequences of several permitted lengths.

Pieces are placed from the longest to the shortest, each into the open sequence
that it fills best.  When none has room, a new one is opened in the permitted
length that will cost least per token once it is filled.  What will fill it is
judged by the sizes still to be placed, less those that sequences opened before
count on.  At the end every sequence shrinks to the least permitted length that
holds its contents.

Rows are dealt into groups by hash, and each group is packed on its own; with
thousands of pieces in a group the last sequences of a group hardly count.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.llm.text_arrays import text_buffer, text_slices, word_bounds
from martwright.session import cut_lineage

LENGTHS = (512, 1024, 2048, 4096)
GROUP_TOKENS = 4_000_000
#: Length at which attention, which grows with the square, costs as much as everything else.
ATTENTION_LENGTH = 8192


def cost(length: int) -> float:
    """What training on a sequence costs, in tokens of a very short one."""
    return length * (1 + length / ATTENTION_LENGTH)


class Unpromised:
    """Pieces by size that no open sequence counts on yet."""

    def __init__(self, sizes: np.ndarray):
        self.left = np.bincount(sizes).tolist()  # still to be placed, promised or not
        self.free = self.left.copy()
        self.some = sum(1 << size for size, n in enumerate(self.free) if n)  # bit s is set if free[s] is not 0

    def take(self, size: int, n: int) -> None:
        self.free[size] -= n
        if not self.free[size]:
            self.some &= ~(1 << size)

    def placed(self, size: int) -> None:
        self.left[size] -= 1
        if self.free[size] > self.left[size]:
            self.take(size, 1)

    def filling(self, room: int) -> list[tuple[int, int]]:
        """(size, number) of the pieces that would fill the room, always the longest that fits."""
        out = []
        fitting = self.some & ((2 << room) - 1)
        while fitting:
            size = fitting.bit_length() - 1
            n = min(self.free[size], room // size)
            out.append((size, n))
            room -= n * size
            fitting &= (1 << min(size, room + 1)) - 1
        return out


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, offset in it and its final length for each piece; pieces have 1 token at least and the greatest length at most."""
    lengths = sorted(lengths)
    order = np.argsort(-sizes, kind="stable")
    bin_of, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used: list[int] = []
    room: dict[int, list[int]] = {}
    has_room = 0  # bit r is set if an open sequence has room for exactly r more tokens
    rest = Unpromised(sizes)
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        rest.placed(size)
        fitting = has_room >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            at = room[free].pop()
            if not room[free]:
                has_room ^= 1 << free
        else:
            least = np.inf
            for length in lengths[bisect_left(lengths, size) :]:
                filling = rest.filling(length - size)
                filled = size + sum(s * n for s, n in filling)
                per_token = cost(lengths[bisect_left(lengths, filled)]) / filled
                if per_token < least:
                    least, free, promised = per_token, length, filling
            for s, n in promised:
                rest.take(s, n)
            at = len(used)
            used.append(0)
        bin_of[i], offset[i] = at, used[at]
        used[at] += size
        if free > size:
            room.setdefault(free - size, []).append(at)
            has_room |= 1 << (free - size)
    final = np.array(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, np.int64)
    return bin_of, offset, final[bin_of] if len(sizes) else final


PACKED = [
    T.StructField("piece", T.LongType()),
    T.StructField("begin", T.LongType()),
    T.StructField("size", T.LongType()),
    T.StructField("sequence_id", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("sequence_length", T.LongType()),
]


def pack_rows(rows: DataFrame, identity: str, tokens: str, lengths: tuple[int, ...] = LENGTHS, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Where the tokens of each row go: one row per piece, for ids and token counts.

    ``begin`` and ``size`` say which tokens of the row a piece holds, and
    ``position`` where it begins in its sequence.  Rows longer than the greatest
    length are cut into pieces, of which all but the last fill a sequence.
    Rows with no tokens, or null, get one piece of size 0 and no sequence.
    """
    most = max(lengths)
    rows = cut_lineage(rows.select(F.col(identity).alias("id"), F.greatest(F.coalesce(F.col(tokens).cast("long"), F.lit(0)), F.lit(0)).alias("tokens")))
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    groups = max(1, -(-total // group_tokens))
    pieces = rows.select("id", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("tokens") / most) - 1, F.lit(0)))).alias("piece"))
    pieces = pieces.withColumn("begin", F.col("piece") * most).withColumn("size", F.least(F.lit(most), F.col("tokens") - F.col("begin"))).drop("tokens")
    kind = rows.schema["id"]
    schema = T.StructType([kind, *PACKED])

    def pack_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        # Sorted, so that a group computed again after a lost executor is packed alike.
        table = table.sort_by([("id", "ascending"), ("piece", "ascending"), ("size", "ascending")])
        size = table.column("size").to_numpy()
        some = size > 0
        at, position, length = (np.zeros(len(size), np.int64) for _ in range(3))
        at[some], position[some], length[some] = pack(size[some], lengths)
        names = pa.array([f"{key[0].as_py()}-{b}" if s else None for b, s in zip(at.tolist(), some)], pa.string())
        return pa.table([*(table.column(c) for c in ("id", "piece", "begin", "size")), names, pa.array(position), pa.array(length)], names=schema.names)

    group = F.pmod(F.xxhash64("id", "piece"), F.lit(groups)).alias("group")
    packed = pieces.withColumn("group", group).groupBy("group").applyInArrow(lambda key, table: pack_group(key, table.drop(["group"])), schema)
    return packed.withColumnRenamed("id", identity)


def count_words(docs: DataFrame, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_words): the words of each text and one mark for its end; null texts have none."""
    schema = T.StructType([docs.schema[identity], T.StructField("n_words", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            n = np.diff(word_bounds(*text_buffer(part.column(text)))[2])
            yield pa.RecordBatch.from_arrays([part.column(identity), pa.array(n + (n > 0))], schema.names)

    return docs.select(identity, text).mapInArrow(count, schema)


def pack_words(docs: DataFrame, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """The training sequences that the words of each text go to; their lengths, too, are in words.

    A word is a run without ASCII white space, so writing without spaces counts
    as one.  To fill sequences by the tokens of a vocabulary, give their numbers
    to ``pack_rows``.
    """
    packed = pack_rows(count_words(docs, identity, text), identity, "n_words")
    return packed.withColumnsRenamed({"begin": "first_word", "size": "n_words", "sequence_length": "sequence_words"})


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequences that the words of each document go to."""
    return pack_words(spark.read.parquet(f"{tables_dir}/documents.parquet"))
