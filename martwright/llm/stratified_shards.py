"""Deal rows into shards that all have the mixture of sources of the whole table.

Rows are shuffled by a seeded hash and ranked within their source.  The rank
divided by the size of the source says how far through its source a row lies,
and in the order of these fractions every stretch holds each source in
proportion.  Cutting that order into equal parts gives the shards.

Ranks come from counts of hash ranges and places within a range, so no source,
however large, has to be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.session import cut_lineage

#: Mean rows of a range in which places are counted.
RANGE_ROWS = 50_000
LEAST_RANGES = 64


def _numbered(rows: DataFrame, groups: list[str], part: str, order: list[str], out: str) -> DataFrame:
    """Number rows from 0 within their group, in the order of ``part`` and then of ``order``."""
    sizes = rows.groupBy(*groups, part).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    place = F.row_number().over(Window.partitionBy(*groups, part).orderBy(*order)) - 1
    return rows.withColumn("_place", place).join(sizes, [*groups, part]).withColumn(out, F.col("_before") + F.col("_place")).drop("_before", "_place")


def interleaved_shards(rows: DataFrame, shards: int, source: Column, order: list[Column], seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` (0, 1, .. within the shard), replacing columns of those names.

    Shards differ by one row at most.  ``order`` tells rows apart; rows equal in
    all of it may swap places.  A null source is a source of its own.
    """
    # Stored once: what follows reads the rows several times and must see the same ones.
    rows = cut_lineage(rows.drop("shard", "slot").withColumns({"_source": F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("")), "_hash": F.xxhash64(F.lit(seed), *order)}))
    n = rows.count()
    ranges = max(LEAST_RANGES, n // RANGE_ROWS)
    rows = rows.withColumn("_range", F.pmod(F.shiftrightunsigned("_hash", 20), F.lit(ranges)))
    rows = _numbered(rows, ["_source"], "_range", ["_hash"], "_rank")
    counts = rows.groupBy("_source").agg(F.count("*").alias("_size"))
    rows = rows.join(counts, "_source").withColumn("_through", (F.col("_rank") + 0.5) / F.col("_size"))
    rows = rows.withColumns({"_all": F.lit(0), "_range": F.floor(F.col("_through") * ranges)})
    rows = _numbered(rows, ["_all"], "_range", ["_through", "_source"], "_position")
    rows = rows.withColumn("shard", F.expr(f"cast(_position * {shards} div {max(n, 1)} as int)"))
    first = F.expr(f"(cast(shard as bigint) * {n} + {shards - 1}) div {shards}")
    return rows.withColumn("slot", F.col("_position") - first).drop("_source", "_hash", "_range", "_rank", "_size", "_through", "_all", "_position")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot; shards hold equally many documents of each source."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    dealt = interleaved_shards(docs, shards, F.col("source"), [F.col("doc_id"), F.col("text_crc32")])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")
