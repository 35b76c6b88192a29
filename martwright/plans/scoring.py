"""Scoring jobs over the stored scoring rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import scoring
from martwright.sources.landed import read_landed
from martwright.sources.tables import TableStore

SCORING_NAMESPACE = "scoring"


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landed(spark, base_dir, "score_rows")


def group_feature_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.group_feature_stats(_rows(spark, base_dir))


def group_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.group_zscore(_rows(spark, base_dir)).select(
        "id", "group_id", "vector_length", "trig_result", "z_score")


def lowest_z_per_group(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    return scoring.lowest_z_per_group(_rows(spark, base_dir), k)


def staged_score_adjustment(spark: SparkSession, base_dir: str,
                            moduli: Sequence[int] = scoring.DEFAULT_MODULI) -> DataFrame:
    scored = scoring.group_zscore(_rows(spark, base_dir))
    return scoring.staged_adjustment(scored, moduli).select(
        "id", "group_id", "z_score", "trig_adjusted", "vector_length_adjusted", "rank_in_group")


def score_rows_id_range(spark: SparkSession, base_dir: str, max_id: int = 10000) -> DataFrame:
    return scoring.id_range(_rows(spark, base_dir), max_id)


def score_rows_modulo_sample(spark: SparkSession, base_dir: str,
                             moduli: Sequence[int] = scoring.DEFAULT_MODULI) -> DataFrame:
    return scoring.modulo_sample(_rows(spark, base_dir), moduli)


def write_group_scores(rows: DataFrame, store: TableStore, build_id: str | None = None,
                       moduli: Sequence[int] = scoring.DEFAULT_MODULI, k: int = 100) -> DataFrame:
    store.write("group_scores", scoring.group_scoring(rows, moduli, k), build_id=build_id)
    return store.read("group_scores").orderBy("group_id")


def group_scoring(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Score all stored rows and write the per-group summary as group_scores."""
    return write_group_scores(_rows(spark, base_dir), TableStore(spark, root, SCORING_NAMESPACE))


def group_scoring_generated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score freshly drawn values for the ids of the stored scoring rows.

    The values, groups and factors are drawn anew from each id, so the run
    has the same size as the stored table but none of its values.
    """
    ids = _rows(spark, base_dir).select("id")
    return scoring.group_scoring(scoring.generated_values(ids))


_FEATURES = """
with featured as (
    select *, sqrt(cast(random_value1 as double) * random_value1
                   + cast(random_value2 as double) * random_value2) as vector_length,
           sin(random_value1 / 1000.0) * cos(random_value2 / 1000.0) as trig_result
    from score_rows
),
stats as (
    select group_id, avg(vector_length) as m, stddev_samp(vector_length) as s
    from featured group by group_id
),
scored as (
    select f.*, (f.vector_length - st.m) / nullif(st.s, 0) as z_score
    from featured f join stats st on f.group_id = st.group_id
)
"""

GROUP_FEATURE_STATS_SQL = _FEATURES + """
select group_id, avg(vector_length) as avg_length, stddev_samp(vector_length) as std_length,
       sum(trig_result) as sum_trig, count(*) as group_count, min(random_value1) as min_val1,
       max(random_value2) as max_val2
from featured group by group_id
"""

GROUP_ZSCORE_SQL = _FEATURES + """
select id, group_id, vector_length, trig_result, z_score from scored
"""

LOWEST_Z_PER_GROUP_SQL = _FEATURES + """
, ranked as (
    select group_id, cast(row_number() over (partition by group_id
                                             order by z_score asc nulls last, id) as integer)
               as rank_in_group, id, z_score
    from scored
)
select * from ranked where rank_in_group <= 100
"""

SCORE_ROWS_ID_RANGE_SQL = "select * from score_rows where id <= 10000"

SCORE_ROWS_MODULO_SAMPLE_SQL = """
select * from score_rows
where id % 19 = 0 and id % 18 = 0 and id % 17 = 0 and id % 16 = 0 and id % 15 = 0
"""
