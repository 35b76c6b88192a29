"""Group scoring and layered rollups on small built rows."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from martwright.operators import rollups, scoring
from martwright.plans import rollups as rollup_plans
from martwright.sources.landed import SCHEMAS
from martwright.sources.tables import TableStore


def score_rows(spark, n=400, groups=5):
    rows = []
    for i in range(n):
        v2 = None if i % 37 == 5 else (i * 7919) % 1_000_000 + 1
        rows.append((i, (i * 104729) % 1_000_000 + 1, v2, 1 + i % groups, 0.5))
    rows.append((n, 10, 10, 99, 0.1))                  # a one-row group
    rows += [(n + 1, 3, 4, 98, 0.1), (n + 2, 3, 4, 98, 0.1)]   # constant lengths
    return spark.createDataFrame(rows, SCHEMAS["score_rows"])


def test_zscore_nulls_and_mean_zero(spark):
    z = scoring.group_zscore(score_rows(spark))
    small = {r["id"]: r["z_score"] for r in z.where(F.col("group_id") >= 98).collect()}
    assert all(v is None for v in small.values())
    assert z.where("random_value2 is null").where("z_score is not null").count() == 0
    for r in z.groupBy("group_id").agg(F.avg("z_score").alias("m")).where("m is not null").collect():
        assert abs(r["m"]) < 1e-9


def test_staged_adjustment_against_pandas(spark):
    rows = score_rows(spark)
    moduli = (2, 3)
    out = scoring.staged_adjustment(scoring.group_zscore(rows), moduli).toPandas()
    z = scoring.group_zscore(rows).toPandas()
    kept = z[(z["id"] % 2 == 0) & (z["id"] % 3 == 0)].copy()
    assert sorted(out["id"]) == sorted(kept["id"])
    merged = out.merge(kept, on="id")
    shift = merged["z_score_y"].fillna(0).map(math.sin) * 3
    expected_trig = merged["trig_result"] + shift
    both = merged["trig_adjusted"].notna()
    assert (abs(merged.loc[both, "trig_adjusted"] - expected_trig[both]) < 1e-9).all()
    ratio = (merged["vector_length_adjusted"] / merged["vector_length"]).dropna()
    assert ((ratio >= 1) & (ratio < 1.1 * 1.05 ** 2)).all()
    # rank by z ascending, NULLs last, ties by id
    kept = kept.assign(zk=kept["z_score"].fillna(float("inf"))).sort_values(["group_id", "zk", "id"])
    kept["rank"] = kept.groupby("group_id").cumcount() + 1
    got = out.set_index("id")["rank_in_group"]
    assert all(got[i] == r for i, r in zip(kept["id"], kept["rank"]))


def test_jitter_is_reproducible(spark):
    rows = score_rows(spark)
    a = scoring.staged_adjustment(scoring.group_zscore(rows.repartition(1)), (2,)).orderBy("id").collect()
    b = scoring.staged_adjustment(scoring.group_zscore(rows.repartition(7)), (2,)).orderBy("id").collect()
    assert [(r["id"], r["rank_in_group"], r["vector_length_adjusted"]) for r in a] == \
        [(r["id"], r["rank_in_group"], r["vector_length_adjusted"]) for r in b]
    # group sums may be added in another order, so z-scores agree to rounding only
    assert [r["z_score"] for r in a] == pytest.approx([r["z_score"] for r in b], nan_ok=True)


def test_lowest_z_keeps_k_per_group(spark):
    out = scoring.lowest_z_per_group(score_rows(spark), k=10)
    counts = {r["group_id"]: r["count"] for r in out.groupBy("group_id").count().collect()}
    assert counts[1] == 10 and counts[99] == 1 and counts[98] == 2


def test_summary_with_default_moduli_keeps_id_zero_only(spark):
    out = scoring.group_scoring(score_rows(spark)).collect()
    assert len(out) == 1 and out[0]["count_records"] == 1


def test_generated_rows_in_range(spark):
    g = scoring.generate_score_rows(spark, 2000).agg(
        F.min("random_value1"), F.max("random_value1"), F.min("group_id"), F.max("group_id"),
        F.min("random_factor"), F.max("random_factor")).first()
    assert 1 <= g[0] and g[1] <= 1_000_000 and g[2] >= 1 and g[3] <= 100 and 0 <= g[4] and g[5] < 1


def test_means_of_means_and_record_counts(spark):
    t = dt.datetime(2020, 1, 1)
    sources = spark.createDataFrame(
        [("d", 1, 1, "x", t, None, 1.0, 10.0, None, None, None)] * 3
        + [("d", 2, 1, "x", t, None, 2.0, 20.0, None, None, None),
           ("d", 2, 2, None, t, None, None, None, None, None, None)],
        SCHEMAS["metric_sources"])
    graph = spark.createDataFrame([
        ("raw_a", "raw", "d", [], 1, "value_1", "value_2"),
        ("raw_b", "raw", "d", [], 2, "value_1", "value_2"),
        ("stg_a", "staging", "d", ["raw_a"], None, None, None),
        ("stg_b", "staging", "d", ["raw_b"], None, None, None),
        ("int_ab", "intermediate", "d", ["stg_a", "stg_b"], None, None, None),
        ("mart_x", "mart", "d", ["int_ab", "int_ab"], None, None, None),
    ], SCHEMAS["model_graph"])
    staged = rollups.staging_layer(rollups.raw_layer(sources, graph), graph)
    inter = rollups.intermediate_layer(staged, graph)
    row = inter.where("id = 1").first()
    assert row["enhanced_metric_2"] == 15.0 and row["record_count"] == 2 and row["enhanced_metric_1"] == 5.0
    null_name = inter.where("id = 2").first()
    assert null_name["name"] is None and null_name["enhanced_metric_1"] is None
    mart = {r["name"]: r for r in rollups.mart_layer(inter, graph).collect()}
    # a mart listing the same input twice reads it twice
    assert mart["x"]["total_records"] == 4 and mart["x"]["total_metric_1"] == 10.0
    adj = rollups.adjust_metrics(staged).where("model = 'stg_a'").first()
    assert adj["adjusted_metric_1"] == 4.5 and adj["normalized_metric_2"] == 110.0


def test_bucketed_rank_equals_plain_window(spark):
    from pyspark.sql import Window
    rows = score_rows(spark, n=900, groups=3)
    z = scoring.group_zscore(rows)
    # coarse buckets put many rows in one bucket, fine ones spread them
    for width in (0.01, 0.5, 5.0):
        got = {r["id"]: r["rank_in_group"] for r in scoring.rank_by_zscore(z, bucket_width=width).collect()}
        w = Window.partitionBy("group_id").orderBy(F.asc_nulls_last("z_score"), F.asc("id"))
        want = {r["id"]: r["r"] for r in z.select("id", F.row_number().over(w).alias("r")).collect()}
        assert got == want


def test_graph_problems_are_reported(spark):
    graph = spark.createDataFrame([
        ("raw_a", "raw", "d", [], 1, "value_1", "value_2"),
        ("stg_a", "staging", "d", ["raw_a"], None, None, None),
        ("stg_empty", "staging", "d", [], None, None, None),
        ("int_bad", "intermediate", "d", ["raw_a", "missing"], None, None, None),
    ], SCHEMAS["model_graph"])
    problems = {(r["model"], r["input"], r["problem"]) for r in rollups.graph_problems(graph).collect()}
    assert problems == {("stg_empty", None, "no inputs"), ("int_bad", "raw_a", "input from another layer"),
                        ("int_bad", "missing", "unknown input")}
    with pytest.raises(rollups.GraphError):
        rollups.validate_graph(graph)
    rollups.validate_graph(graph.where("model in ('raw_a', 'stg_a')"))


def test_lowest_ranks_equal_plain_window(spark):
    from pyspark.sql import Window
    z = scoring.group_zscore(score_rows(spark, n=900, groups=3))
    w = Window.partitionBy("group_id").orderBy(F.asc_nulls_last("z_score"), F.asc("id"))
    want = z.select("id", F.row_number().over(w).alias("rank")).where("rank <= 20")
    got = scoring.rank_by_zscore(z, k=20).select("id", F.col("rank_in_group").alias("rank"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_every_model_can_be_read_by_name(spark, scratch_dir):
    import datetime as dt
    from martwright.plans import rollups as rollup_jobs
    t = dt.datetime(2024, 1, 1)
    spark.createDataFrame([("d", 1, 1, "x", t, t, 1.0, 2.0, 3.0, 4.0, 5.0)], SCHEMAS["metric_sources"]) \
        .write.parquet(f"{scratch_dir}/in/metric_sources.parquet")
    spark.createDataFrame([
        ("raw_a", "raw", "d", [], 1, "value_1", "value_2"),
        ("raw_none", "raw", "d", [], 2, "value_1", "value_2"),          # a source without rows
        ("stg_a", "staging", "d", ["raw_a"], None, None, None),
    ], SCHEMAS["model_graph"]).write.parquet(f"{scratch_dir}/in/model_graph.parquet")
    rows = {r["model"]: r["rows"] for r in rollup_jobs.layered_rollup(spark, f"{scratch_dir}/in", scratch_dir).collect()}
    assert rows == {"raw_a": 1, "raw_none": 0, "stg_a": 1}
    assert rollup_jobs.read_model(spark, "stg_a", scratch_dir).first()["total_metric_1"] == 1.0
    empty = rollup_jobs.read_model(spark, "raw_none", scratch_dir)
    assert empty.count() == 0 and "metric_1" in empty.columns
    with pytest.raises(FileNotFoundError):
        rollup_jobs.read_model(spark, "other", scratch_dir)


def test_stored_rows_are_dealt_into_parts_that_follow_their_number(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(rollup_plans, "ROWS_PER_TASK", 100)
    store = TableStore(spark, scratch_dir)
    for copies, parts in ((2, 5), (10, 21)):
        rows = spark.range(100 * copies).selectExpr("'m' as model", "id", "'n' as name", "timestamp_ntz'2024-01-01 00:00:00' as created_at")
        store.write_parts("models", rows.union(rows), "model", ["m"])
        dealt = rollup_plans.rows_by_record(store, ["m"]).withColumn("part", F.spark_partition_id())
        assert dealt.rdd.getNumPartitions() == parts
        assert dealt.groupBy("id").agg(F.count_distinct("part").alias("parts"), F.count("id").alias("rows")) \
            .where("parts = 1 and rows = 2").count() == 100 * copies
