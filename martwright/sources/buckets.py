"""Stored tables laid out in buckets of their key, of which a merge replaces only some.

Rows lie in ``<path>/version=<v>/bucket=<b>/``.  A merge writes the buckets that
it changes as a new version and then publishes one layout record, a single file
that names the live version of every bucket.  Readers follow the newest record:
they see the table before the merge or after it, also when a merge stops midway.

Files of replaced versions stay, since earlier readers may still use them.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKETS = 64
LAYOUT_SCHEMA = ("keys array<string>, month_of string, buckets int, columns string, "
                 "live map<int,string>, published_at bigint")


def _bucket(keys: Sequence[str], buckets: int, month_of: str | None) -> Column:
    place = F.pmod(F.xxhash64(*keys), F.lit(buckets))
    if month_of is not None:
        place = place + F.coalesce(F.year(month_of) * 12 + F.month(month_of), F.lit(0)) * buckets
    return place.cast("int")


def _layout(spark: SparkSession, path: str) -> Row | None:
    try:
        # folders starting with an underscore are skipped when the table's rows are read
        records = spark.read.schema(LAYOUT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{path}/_layout")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return records.orderBy(F.desc("published_at")).first()


def _read(spark: SparkSession, path: str, columns: str, live: dict[int, str]) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(columns))
    if not live:
        return spark.createDataFrame([], schema)
    of_version: dict[str, list[int]] = {}
    for bucket, version in live.items():
        of_version.setdefault(version, []).append(bucket)
    stored = T.StructType([*schema, T.StructField("version", T.StringType()), T.StructField("bucket", T.IntegerType())])
    rows = spark.read.schema(stored).option("basePath", path).parquet(*[f"{path}/version={v}" for v in of_version])
    is_live = [(F.col("version") == v) & F.col("bucket").isin(b) for v, b in of_version.items()]
    return rows.where(reduce(lambda a, b: a | b, is_live)).select(schema.names)


def _write_version(df: DataFrame, path: str, bucket: Column) -> dict[int, str]:
    """Store ``df`` as a new version that nobody reads yet; the buckets that have rows."""
    version = f"v{uuid.uuid4().hex}"
    placed = df.withColumn("bucket", bucket)
    # bring the rows of a bucket together, so that not every task writes a file for it
    placed.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(f"{path}/version={version}")
    written = df.sparkSession.read.schema(placed.schema).parquet(f"{path}/version={version}")
    return {r["bucket"]: version for r in written.select("bucket").distinct().collect()}


def _publish(spark: SparkSession, path: str, keys: list[str], month_of: str | None, buckets: int,
             columns: str, live: dict[int, str]) -> None:
    record = spark.createDataFrame([(keys, month_of, buckets, columns, live, time.time_ns())], LAYOUT_SCHEMA)
    record.coalesce(1).write.parquet(f"{path}/_layout/{uuid.uuid4().hex}")


def write_bucketed(df: DataFrame, path: str, key: str | Sequence[str], buckets: int = DEFAULT_BUCKETS,
                   month_of: str | None = None) -> None:
    """Replace the table at ``path`` with ``df``, laid out in ``buckets`` by a hash of its key.

    With ``month_of``, a date column of the key, every month has that many
    buckets of its own, so that changes to few months leave the others alone.
    """
    path, keys = path.rstrip("/"), [key] if isinstance(key, str) else list(key)
    live = _write_version(df, path, _bucket(keys, buckets, month_of))
    _publish(df.sparkSession, path, keys, month_of, buckets, df.schema.json(), live)


def stored_layout(spark: SparkSession, path: str) -> tuple[list[str], int] | None:
    """The key columns and bucket count of the table at ``path``, if there is one."""
    layout = _layout(spark, path.rstrip("/"))
    return (layout["keys"], layout["buckets"]) if layout else None


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """The published rows of a bucketed table."""
    path = path.rstrip("/")
    layout = _layout(spark, path)
    if layout is None:
        raise FileNotFoundError(f"no bucketed table has been published at {path}")
    return _read(spark, path, layout["columns"], layout["live"])


def merge_into_buckets(spark: SparkSession, path: str, fresh: DataFrame, touched: DataFrame,
                       key: str | Sequence[str]) -> None:
    """Replace the rows of ``touched`` keys at ``path`` by ``fresh``.

    Keys in ``touched`` without a row in ``fresh`` are removed.  Only buckets
    that hold a touched key are read and written.  NULLs in keys compare equal.
    """
    path, keys = path.rstrip("/"), [key] if isinstance(key, str) else list(key)
    layout = _layout(spark, path)
    if layout is None:
        raise FileNotFoundError(f"no bucketed table has been published at {path}")
    if layout["keys"] != keys:
        raise ValueError(f"{path} is bucketed by {layout['keys']}, not {keys}")
    bucket = _bucket(keys, layout["buckets"], layout["month_of"])
    gone = touched.select(*keys).distinct()
    changed = {r["bucket"] for r in gone.select(bucket.alias("bucket")).distinct().collect()}
    current = _read(spark, path, layout["columns"], {b: v for b, v in layout["live"].items() if b in changed})
    same_key = reduce(lambda a, b: a & b, [current[k].eqNullSafe(gone[k]) for k in keys])
    fitted = fresh.select([F.col(f.name).cast(f.dataType) for f in current.schema])
    live = _write_version(current.join(gone, same_key, "left_anti").union(fitted), path, bucket)
    untouched = {b: v for b, v in layout["live"].items() if b not in changed}
    _publish(spark, path, keys, layout["month_of"], layout["buckets"], layout["columns"], untouched | live)
