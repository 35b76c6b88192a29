"""Neighbours in a key's dated history, safe against one very large key.

A plain window partitioned by the key puts every row of a key into one task.
When one customer holds a large share of all orders, that task holds the
same share of the data.  This module computes the same results (position,
previous and next value, centred rolling mean) without that bottleneck:

1. Positions.  Rows are counted per (key, date); a running sum over those
   per-day counts, partitioned by key, gives each day's offset.  That window
   sees one row per distinct day of a key, a number bounded by the calendar,
   not by the key's row count.  The position of a row is its day's offset
   plus its row number within (key, date), a window whose partitions are
   single days of a key.
2. Neighbours.  Positions are cut into chunks of ``chunk_rows``.  The few
   rows at each chunk edge are copied into the adjacent chunk as a halo, the
   window runs per (key, chunk), and only each chunk's own rows are kept.
   Keys shorter than a chunk are never copied.

Only keys longer than one chunk take this path.  They are found first with
one grouping (combined map-side); there are at most ``rows / chunk_rows``
of them, so their list is broadcast, and every other key is windowed the
plain way with a single shuffle.

Every result is exact; only the partitioning differs from the plain window.

:func:`bucketed_positions` applies the same offsets idea to any order that
can be cut into ordered buckets, such as ranking rows by a score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def dated_positions(df: DataFrame, key: str, date_col: str, tie_col: str,
                    position_col: str = "_position") -> DataFrame:
    """Add the 1-based position of each row in its key's (date, tie) order.

    NULL keys form one history of their own.  The key is carried as a filled
    value plus a NULL flag, so the day offsets join on plain equality and the
    window within each day reuses that join's partitioning.
    """
    key_type = df.schema[key].dataType
    if isinstance(key_type, (T.NumericType, T.StringType)):
        filled = F.coalesce(F.col(key), F.lit(0).cast(key_type))
    else:
        # other key types compare through their text form
        filled = F.coalesce(F.col(key).cast("string"), F.lit(""))
    # rows without a date come first, as in a plain window; the flag tells them from the filled-in day
    tagged = df.withColumns({"_kn": F.col(key).isNull(), "_kf": filled, "_dated": F.col(date_col).isNotNull(),
                             "_day": F.coalesce(F.col(date_col), F.lit("1970-01-01").cast(df.schema[date_col].dataType))})
    per_day = tagged.groupBy("_kf", "_kn", "_dated", "_day").agg(F.count(F.lit(1)).alias("_day_rows"))
    before_day = Window.partitionBy("_kf", "_kn").orderBy("_dated", "_day") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        F.col("_kf").alias("_off_kf"), F.col("_kn").alias("_off_kn"), F.col("_dated").alias("_off_dated"), F.col("_day").alias("_off_day"),
        F.coalesce(F.sum("_day_rows").over(before_day), F.lit(0)).alias("_day_offset"))
    joined = tagged.join(offsets, (F.col("_kf") == F.col("_off_kf")) & (F.col("_kn") == F.col("_off_kn"))
                         & (F.col("_dated") == F.col("_off_dated")) & (F.col("_day") == F.col("_off_day")), "inner")
    in_day = Window.partitionBy("_kf", "_kn", "_dated", "_day").orderBy(tie_col)
    return joined.withColumn(position_col, F.col("_day_offset") + F.row_number().over(in_day)) \
        .drop("_off_kf", "_off_kn", "_off_dated", "_off_day", "_day_offset", "_kf", "_kn", "_dated", "_day")


def _neighbour_columns(ordered: Window, before: int, after: int, date_col: str, value_col: str,
                       previous_col: str, next_col: str, rolling_col: str,
                       previous_date_col: str | None) -> list[Column]:
    frame = ordered.rowsBetween(-before, after)
    value = F.col(value_col)
    dates = [F.lag(date_col, 1).over(ordered).alias(previous_date_col)] if previous_date_col else []
    return [*dates, F.lag(value, 1).over(ordered).alias(previous_col),
            F.lead(value, 1).over(ordered).alias(next_col),
            F.try_divide(F.sum(value).over(frame).cast("double"),
                         F.count(value).over(frame).cast("double")).alias(rolling_col)]


def hot_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keys with more than ``min_rows`` rows, as a broadcast column ``_hot_key``.

    One grouping, combined map-side.  At most ``rows / min_rows`` keys qualify,
    which bounds what is broadcast.
    """
    return F.broadcast(df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
                       .where(F.col("_rows") > min_rows).select(F.col(key).alias("_hot_key")))


def split_hot(df: DataFrame, key: str, hot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ordinary keys and rows of hot keys (NULL keys compare equal)."""
    is_hot = F.col(key).eqNullSafe(F.col("_hot_key"))
    return df.join(hot, is_hot, "left_anti"), df.join(hot, is_hot, "left_semi")


def plain_neighbours(df: DataFrame, key: str, date_col: str, tie_col: str, value_col: str,
                     before: int = 2, after: int = 2, position_col: str = "position",
                     previous_col: str = "previous_value", next_col: str = "next_value",
                     rolling_col: str = "rolling_mean", previous_date_col: str | None = None) -> DataFrame:
    """The neighbour columns with one window per key, for keys of ordinary size."""
    ordered = Window.partitionBy(key).orderBy(date_col, tie_col)
    return df.select(
        "*", F.row_number().over(ordered).cast("long").alias(position_col),
        *_neighbour_columns(ordered, before, after, date_col, value_col, previous_col, next_col, rolling_col,
                                previous_date_col))


def ordered_neighbours(df: DataFrame, key: str, date_col: str, tie_col: str, value_col: str,
                       before: int = 2, after: int = 2, chunk_rows: int = 500_000,
                       position_col: str = "position", previous_col: str = "previous_value",
                       next_col: str = "next_value", rolling_col: str = "rolling_mean") -> DataFrame:
    """Position, previous and next value and centred rolling mean per key.

    The rolling mean covers positions p - before .. p + after that exist and
    averages their non-NULL values (NULL if none), as a double.  Keys with
    more than ``chunk_rows`` rows are split into chunks; the others use one
    plain window.
    """
    check_reach(before, after, chunk_rows)
    plain_rows, hot_rows = split_hot(df, key, hot_keys(df, key, chunk_rows))
    names = dict(position_col=position_col, previous_col=previous_col, next_col=next_col,
                 rolling_col=rolling_col)
    plain = plain_neighbours(plain_rows, key, date_col, tie_col, value_col, before, after, **names)
    chunked = chunked_neighbours(hot_rows, key, date_col, tie_col, value_col, before, after,
                                 chunk_rows, **names)
    return plain.unionByName(chunked)


def check_reach(before: int, after: int, chunk_rows: int) -> None:
    if chunk_rows <= max(before, 1) + max(after, 1):
        raise ValueError("chunk_rows must exceed the window reach")


def chunked_neighbours(df: DataFrame, key: str, date_col: str, tie_col: str, value_col: str,
                       before: int = 2, after: int = 2, chunk_rows: int = 500_000,
                       position_col: str = "position", previous_col: str = "previous_value",
                       next_col: str = "next_value", rolling_col: str = "rolling_mean",
                       previous_date_col: str | None = None) -> DataFrame:
    """The neighbour columns for long keys: positions from per-day offsets, chunked windows."""
    check_reach(before, after, chunk_rows)
    halo_back, halo_ahead = max(before, 1), max(after, 1)
    positioned = dated_positions(df, key, date_col, tie_col, "_pos")
    zero_based = F.col("_pos") - 1
    chunk = F.floor(zero_based / F.lit(chunk_rows)).cast("long")
    offset = F.pmod(zero_based, F.lit(chunk_rows))
    home = F.struct(chunk.alias("c"), F.lit(True).alias("home"))
    # a row near the start of its chunk is a following neighbour for the end of the previous chunk
    to_previous = F.when((offset < halo_ahead) & (chunk > 0),
                         F.struct((chunk - 1).alias("c"), F.lit(False).alias("home")))
    # a row near the end of its chunk is a preceding neighbour for the start of the next chunk
    to_next = F.when(offset >= F.lit(chunk_rows - halo_back),
                     F.struct((chunk + 1).alias("c"), F.lit(False).alias("home")))
    copies = F.filter(F.array(home, to_previous, to_next), lambda x: x.isNotNull())
    spread = positioned.withColumn("_copy", F.explode(copies)) \
        .withColumn("_chunk", F.col("_copy.c")).withColumn("_home", F.col("_copy.home")).drop("_copy")

    ordered = Window.partitionBy(key, "_chunk").orderBy("_pos")
    out = spread.select(
        "*", *_neighbour_columns(ordered, before, after, date_col, value_col, previous_col, next_col, rolling_col,
                                previous_date_col))
    return out.where(F.col("_home")).drop("_chunk", "_home") \
        .withColumn(position_col, F.col("_pos").cast("long")).drop("_pos")


def bucketed_positions(df: DataFrame, key: str, bucket: Column, order_cols: list,
                       position_col: str = "_position") -> DataFrame:
    """1-based position of each row within ``key`` by ``order_cols``.

    ``bucket`` must be non-decreasing along ``order_cols`` within a key
    (every row of a lower bucket sorts before every row of a higher one).
    Rows are counted per (key, bucket); a running sum over those counts gives
    each bucket's offset, and the row number within (key, bucket) adds the
    rest.  No window holds more than one bucket of one key, so a key with a
    large share of the rows is spread over as many tasks as it has buckets.
    """
    tagged = df.withColumn("_bucket", bucket)
    per_bucket = tagged.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        F.col(key).alias("_off_key"), F.col("_bucket").alias("_off_bucket"),
        F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset"))
    joined = tagged.join(offsets, F.col(key).eqNullSafe(F.col("_off_key"))
                         & (F.col("_bucket") == F.col("_off_bucket")), "inner")
    within = Window.partitionBy(key, "_bucket").orderBy(*order_cols)
    return joined.withColumn(position_col, F.col("_offset") + F.row_number().over(within)) \
        .drop("_off_key", "_off_bucket", "_offset", "_bucket")
