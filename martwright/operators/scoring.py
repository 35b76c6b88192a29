"""Group scoring: z-scores of a vector length within groups, staged adjustment.

Rows carry two integer values, a group and a random factor.  Each row gets
its vector length and a trig feature; per group, the mean and sample
deviation of the lengths give a z-score.  Staged modulus filters then thin
the rows, each stage jittering the length and shifting the trig feature,
and the rows are ranked by z-score within their group.

Plan notes
----------
* Group statistics are aggregated (map-side combined) and joined back rather
  than computed with a window partitioned by group: a window would put each
  whole group, one of which holds a tenth of the rows, into a single task.
* The z-score is computed over all rows of a group before any filter.
* Random jitter comes from a hash of a salt, the stage and the row id, so a
  row's value does not depend on partitioning and a recomputed task after a
  lost executor produces the same numbers.
* Statistics are joined by group and a hashed part of the group, so a group
  is spread over many tasks also where the statistics are not broadcast.
* Ranking happens once, after the last filter.  Keeping ranks up to k is
  planned as a partial top-k per map task before the shuffle; ranking every
  row goes through per-group counts of z-score buckets, so no task holds a
  whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions import all_divisible, trig_feature, uniform_int, unit_random, vector_length
from martwright.operators.sequences import bucketed_positions

DEFAULT_MODULI = (19, 18, 17, 16, 15)
GROUP_PARTS = 64


def with_features(rows: DataFrame) -> DataFrame:
    """Add vector_length and trig_result (both NULL when a value is NULL)."""
    return rows.withColumn("vector_length", vector_length("random_value1", "random_value2")) \
               .withColumn("trig_result", trig_feature("random_value1", "random_value2"))


def group_feature_stats(rows: DataFrame) -> DataFrame:
    """Per group: mean and deviation of length, trig sum, count, min and max values."""
    featured = with_features(rows)
    return featured.groupBy("group_id").agg(
        F.avg("vector_length").alias("avg_length"),
        F.stddev_samp("vector_length").alias("std_length"),
        F.sum("trig_result").alias("sum_trig"),
        F.count(F.lit(1)).alias("group_count"),
        F.min("random_value1").alias("min_val1"),
        F.max("random_value2").alias("max_val2"))


def group_zscore(rows: DataFrame) -> DataFrame:
    """Every row with vector_length, trig_result and its z-score in its group."""
    featured = with_features(rows)
    stats = featured.groupBy("group_id").agg(
        F.avg("vector_length").alias("_mean"), F.stddev_samp("vector_length").alias("_std")) \
        .withColumnRenamed("group_id", "_group") \
        .withColumn("_in_part", F.explode(F.sequence(F.lit(0), F.lit(GROUP_PARTS - 1))))
    parted = featured.withColumn("_part", F.pmod(F.xxhash64("id"), F.lit(GROUP_PARTS)).cast("int"))
    z = F.try_divide(F.col("vector_length") - F.col("_mean"), F.nullif(F.col("_std"), F.lit(0.0)))
    # rows without a group are a group of their own
    own = F.col("group_id").eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_in_part"))
    return parted.join(stats, own).withColumn("z_score", z).drop("_mean", "_std", "_part", "_group", "_in_part")


# z-scores are cut into buckets of this width for ranking, and rows without
# a z-score (ranked last, by id) into id ranges of this size
Z_BUCKET_WIDTH = 0.01
NULL_ID_RANGE = 1_000_000


def rank_by_zscore(scored: DataFrame, k: int | None = None,
                   bucket_width: float = Z_BUCKET_WIDTH) -> DataFrame:
    """Add rank_in_group (z ascending, NULLs last, ties by id); keep ranks <= k.

    With ``k``, a row-number filter is planned as a partial top-k per map
    task.  Without it every row is ranked, and the rank is built from
    per-group counts of z-score buckets plus a row number within the bucket
    (:func:`~martwright.operators.sequences.bucketed_positions`), so a group
    holding a large share of the rows is spread over many tasks.
    """
    order = [F.asc_nulls_last("z_score"), F.asc("id")]
    if k is not None:
        w = Window.partitionBy("group_id").orderBy(*order)
        return scored.withColumn("rank_in_group", F.row_number().over(w)) \
            .where(F.col("rank_in_group") <= k)
    bucket = F.when(F.col("z_score").isNull(),
                    F.lit(1 << 62) + F.floor(F.col("id") / F.lit(NULL_ID_RANGE))) \
        .otherwise(F.floor(F.col("z_score") / F.lit(bucket_width))).cast("long")
    return bucketed_positions(scored, "group_id", bucket, order, "rank_in_group") \
        .withColumn("rank_in_group", F.col("rank_in_group").cast("int"))


def lowest_z_per_group(rows: DataFrame, k: int = 100) -> DataFrame:
    """The k rows with the lowest z-score of each group."""
    return rank_by_zscore(group_zscore(rows), k).select("group_id", "rank_in_group", "id", "z_score")


def staged_adjustment(scored: DataFrame, moduli: Sequence[int] = DEFAULT_MODULI,
                      salt: str = "stage", k: int | None = None) -> DataFrame:
    """Apply the stages to z-scored rows and rank the survivors.

    Stage 0 keeps every row; stage i keeps the rows of stage i - 1 whose id is
    divisible by the i-th modulus.  Every stage adds sin(z, 0 when NULL) to the
    trig feature and multiplies the length by 1 + r/10 (stage 0) or 1 + r/20
    (later stages), r in [0, 1) drawn per row and stage.  With ``k`` only
    ranks up to k are kept.
    """
    stages = len(moduli) + 1
    shift = F.sin(F.coalesce(F.col("z_score"), F.lit(0.0)))
    factor = F.lit(1.0) + unit_random(f"{salt}:0", "id") / 10.0
    for i in range(1, stages):
        factor = factor * (F.lit(1.0) + unit_random(f"{salt}:{i}", "id") / 20.0)
    survivors = scored.where(all_divisible("id", moduli))
    adjusted = survivors.select(
        "id", "group_id", "z_score",
        (F.col("trig_result") + F.lit(float(stages)) * shift).alias("trig_adjusted"),
        (F.col("vector_length") * factor).alias("vector_length_adjusted"))
    return rank_by_zscore(adjusted, k)


def group_score_summary(adjusted: DataFrame, k: int = 100, max_groups: int = 1000) -> DataFrame:
    """Per group over ranks <= k: counts, mean length and z, trig range, rank sum.

    Ordered by group_id and cut to the ``max_groups`` smallest group ids.
    """
    kept = adjusted.where(F.col("rank_in_group") <= k)
    return kept.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("count_records"),
        F.avg("vector_length_adjusted").alias("avg_adjusted_length"),
        F.avg("z_score").alias("avg_z_score"),
        F.min("trig_adjusted").alias("min_trig_adjusted"),
        F.max("trig_adjusted").alias("max_trig_adjusted"),
        F.sum("rank_in_group").cast("long").alias("sum_ranks"),
    ).orderBy("group_id").limit(max_groups)


def group_scoring(rows: DataFrame, moduli: Sequence[int] = DEFAULT_MODULI, k: int = 100,
                  max_groups: int = 1000, salt: str = "stage") -> DataFrame:
    """z-score, staged adjustment, top-k per group and the per-group summary."""
    adjusted = staged_adjustment(group_zscore(rows), moduli, salt, k)
    return group_score_summary(adjusted, k, max_groups)


def id_range(rows: DataFrame, max_id: int = 10000) -> DataFrame:
    """Rows with id <= max_id (pushed down to the scan)."""
    return rows.where(F.col("id") <= F.lit(max_id))


def modulo_sample(rows: DataFrame, moduli: Sequence[int] = DEFAULT_MODULI) -> DataFrame:
    """Rows whose id is divisible by every modulus."""
    return rows.where(all_divisible("id", moduli))


def generated_values(ids: DataFrame, groups: int = 100, seed: str = "generated") -> DataFrame:
    """Fresh scoring values for a column of ids.

    Two integers in 1..1,000,000, a group in 1..groups and a factor in [0, 1),
    each drawn reproducibly from the id and the seed.
    """
    return ids.select(
        "id",
        uniform_int(1, 1_000_000, f"{seed}:v1", "id").alias("random_value1"),
        uniform_int(1, 1_000_000, f"{seed}:v2", "id").alias("random_value2"),
        uniform_int(1, groups, f"{seed}:g", "id").alias("group_id"),
        unit_random(f"{seed}:f", "id").alias("random_factor"))


def generate_score_rows(spark: SparkSession, n: int = 50_000, groups: int = 100,
                        seed: str = "generated") -> DataFrame:
    """``n`` generated scoring rows with ids 0 .. n-1."""
    return generated_values(spark.range(n), groups, seed)
