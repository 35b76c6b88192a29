"""Building all tables together, and bringing stored rollups up to date."""

import datetime as dt
import threading
import time

import pytest
from pyspark.sql import functions as F

from martwright.operators.quality import QualityCheckError
from martwright.plans import project, rollups
from martwright.sources.landed import SCHEMAS, read_landed
from martwright.sources.tables import TableStore

from .conftest import data_dir

GRAPH = [
    ("raw_a", "raw", "d", [], 1, "value_1", "value_2"),
    ("raw_b", "raw", "d", [], 2, "value_3", "value_4"),
    ("raw_none", "raw", "d", [], 3, "value_1", "value_2"),
    ("stg_a", "staging", "d", ["raw_a"], None, None, None),
    ("stg_ab", "staging", "d", ["raw_a", "raw_b", "raw_none"], None, None, None),
    ("stg_b", "staging", "d", ["raw_b"], None, None, None),
    ("int_b", "intermediate", "d", ["stg_b"], None, None, None),
    ("int_ab", "intermediate", "d", ["stg_a", "stg_ab"], None, None, None),
    ("mart_b", "mart", "d", ["int_b"], None, None, None),
    ("mart_ab", "mart", "d", ["int_ab", "int_b"], None, None, None),
]
NEW_DAY = dt.datetime(2024, 3, 1)


def metric_rows():
    """Made up for the test: source 1 has rows of the last day, source 2 has none, not even an update."""
    old = dt.datetime(2024, 1, 1)
    rows = [("d", 1 + i % 2, i % 5, f"n{i % 3}", old, None if i % 2 else old, 1.0 * i, 2.0, 3.0 * i, 4.0, None) for i in range(40)]
    return rows + [("d", 1, 9, "n1", old, NEW_DAY + dt.timedelta(hours=h), 5.0, None, 1.0, 1.0, 1.0) for h in (0, 0, 7)]


@pytest.fixture()
def tables(spark, scratch_dir):
    """The shop tables of a generated folder beside a small model graph."""
    folder = f"{scratch_dir}/in"
    spark.createDataFrame(metric_rows(), SCHEMAS["metric_sources"]).write.parquet(f"{folder}/metric_sources.parquet")
    spark.createDataFrame(GRAPH, SCHEMAS["model_graph"]).write.parquet(f"{folder}/model_graph.parquet")
    for name in ("shop_customers", "shop_orders", "shop_payments", "score_rows"):
        read_landed(spark, data_dir("sf0.001"), name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_steps_wait_for_what_they_read():
    running, most, ended, lock = set(), [0], [], threading.Lock()
    after = {"a": "", "b": "", "c": "ab", "d": "a", "e": "cd", "f": "", "g": "f"}
    steps = [project.Step(t, frozenset(needs), lambda: None) for t, needs in after.items()]

    def work(step):
        with lock:
            assert step.after <= set(ended)
            running.add(step.table)
            most[0] = max(most[0], len(running))
        time.sleep(0.05)
        with lock:
            running.remove(step.table)
            ended.append(step.table)

    project.run_steps(steps, work, 2)
    assert sorted(ended) == sorted(after) and most == [2]
    with pytest.raises(ValueError, match="wait for each other"):
        project.run_steps([project.Step("x", frozenset("y"), lambda: None), project.Step("y", frozenset("x"), lambda: None)], work, 2)


def test_no_step_starts_after_a_failure():
    begun = []

    def work(step):
        begun.append(step.table)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        project.run_steps([project.Step("a", frozenset(), lambda: None), project.Step("b", frozenset("a"), lambda: None)], work, 4)
    assert begun == ["a"]


def test_project_is_the_same_however_many_tables_are_built_at_once(spark, scratch_dir, tables):
    one = project.build_whole_project(spark, tables, scratch_dir, "one", at_once=1).collect()
    four = project.build_whole_project(spark, tables, scratch_dir, "four").collect()
    assert one == four and len(four) == 7 + len(GRAPH) and sum(r["checks"] for r in four) == 31
    rollups.layered_rollup(spark, tables, scratch_dir)
    stores = [TableStore(spark, scratch_dir, name) for name in ("one", "four")]
    for row in four:
        a, b = (store.read(row["table_name"]) for store in stores)
        assert b.count() == row["rows"] and sorted(a.collect(), key=str) == sorted(b.collect(), key=str)
        if row["table_name"] in {m[0] for m in GRAPH}:
            assert sorted(rollups.read_model(spark, row["table_name"], scratch_dir).collect(), key=str) == sorted(b.collect(), key=str)
    with pytest.raises(QualityCheckError):
        project.build_whole_project(spark, tables, scratch_dir, "strict", stop_on_failure=True)


def test_refresh_replaces_only_what_changed(spark, scratch_dir, tables):
    sources, graph = (read_landed(spark, tables, n) for n in ("metric_sources", "model_graph"))
    store = TableStore(spark, scratch_dir, "refreshed")
    rollups.build_models(sources.where(~F.coalesce(F.col("updated_at") >= NEW_DAY, F.lit(False))), graph, store)
    before = {r["table_name"]: r["path"] for r in store.published().collect()}
    got = {r["model"]: (r["rebuilt"], r["rows"]) for r in rollups.refresh_models(sources, graph, store).collect()}
    assert {m for m, (rebuilt, _) in got.items() if rebuilt} == {"raw_a", "stg_a", "stg_ab", "int_ab", "mart_ab"}
    full = {r["model"]: r["rows"] for r in rollups.layered_rollup(spark, tables, scratch_dir).collect()}
    assert {m: rows for m, (_, rows) in got.items()} == full
    fresh = TableStore(spark, scratch_dir, "refreshed")
    for model, (rebuilt, _) in got.items():
        assert sorted(fresh.read(model).collect(), key=str) == sorted(rollups.read_model(spark, model, scratch_dir).collect(), key=str)
    after = {r["table_name"]: r["path"] for r in store.published().collect()}
    assert {m for m in got if before[m] != after[m]} == {m for m, (rebuilt, _) in got.items() if rebuilt}
    later = F.lit("2025-01-01").cast("timestamp_ntz")
    again = rollups.refresh_models(sources, graph, store, later).collect()
    assert not any(r["rebuilt"] for r in again) and {r["model"]: r["rows"] for r in again} == full
