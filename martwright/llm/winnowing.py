"""Document fingerprints by winnowing, in DataFrame functions only.

Every run of K words is hashed, and of every WINDOW consecutive hashes the
least is chosen, the rightmost of equals.  Two texts that share K + WINDOW - 1
words in a row therefore always share a chosen hash, while only about one hash
in (WINDOW + 1) / 2 is kept.  Positions are kept beside the hashes, so that
matches can be located.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 5
#: A power of two: the minimum of a window comes from minima of its halves.
WINDOW = 4
#: Low bits of a chosen value that hold the position, counted backwards so that the least value is the rightmost.
POSITION_BITS = 20


def with_fingerprint(rows: DataFrame, text: str, out: str) -> DataFrame:
    """Add the winnowed hashes of a text as the array ``out``, in the order of the text, replacing a column of that name.

    Each element holds a hash in its high bits and its position (modulo 2**20)
    in the low ones.  A text with fewer than K words has one hash, of all its
    words; null texts count as empty.
    """
    words, hashes, least = f"_{out}_words", f"_{out}_hashes", f"_{out}_least"
    last = (1 << POSITION_BITS) - 1
    # Each step is a column of its own: a lambda computes what it refers to again for every element.
    rows = rows.withColumn(words, F.transform(F.split(F.coalesce(text, F.lit("")), " "), lambda w: F.xxhash64(w)))

    def gram(first: Column, i: Column) -> Column:
        hashed = F.xxhash64(first, *(F.get(words, i + j) for j in range(1, K)))
        return hashed.bitwiseAND(F.lit(~last)).bitwiseOR(F.lit(last) - i.cast("long") % (last + 1))

    starts = F.greatest(F.size(words) - (K - 1), F.lit(1))
    rows = rows.withColumn(hashes, F.transform(F.slice(words, F.lit(1), starts), gram))
    step = 1
    while step < WINDOW:
        rows = rows.withColumn(least, F.transform(hashes, lambda x, i: F.least(x, F.get(hashes, i + step)))).drop(hashes).withColumnRenamed(least, hashes)
        step *= 2
    windows = F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(1))
    return rows.withColumn(out, F.array_distinct(F.slice(hashes, F.lit(1), windows))).drop(words, hashes)


def chosen_hashes(fingerprint: str) -> Column:
    """The hashes of a fingerprint without their positions, each once."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, POSITION_BITS)))


def likeness(a: str, b: str) -> Column:
    """Share of hashes that two arrays of hashes have in common, from 0 to 1; 0 if one is null."""
    common = F.size(F.array_intersect(a, b))
    return F.coalesce(common / (F.size(a) + F.size(b) - common), F.lit(0.0))


def as_text(hashes: str) -> Column:
    """Hashes as one string of hexadecimal numbers."""
    return F.array_join(F.transform(hashes, lambda x: F.hex(x.bitwiseAND(F.lit((1 << 44) - 1)))), " ")
