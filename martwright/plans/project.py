"""The whole project in one namespace: shop tables and rollup models, several built at once.

Every table is a step that names the tables it reads.  A step starts once those
are written and checked, so at any time up to ``at_once`` Spark jobs share the
cluster, and a small table doesn't wait for a large one that it has nothing to do
with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators import analytics, marts, quality, rollups, scoring, staging
from martwright.operators.quality import DECLARED_RULES, QualityCheckError, Rule
from martwright.sources.landed import read_landed
from martwright.sources.tables import TableStore

PROJECT_NAMESPACE = "project"
#: The raw metric rows by source, so that each raw model reads its own source only.
SOURCE_PARTS = "metric_source_parts"


@dataclass(frozen=True)
class Step:
    """A table, those that must be written and checked before it, and its rows."""

    table: str
    after: frozenset[str]
    rows: Callable[[], DataFrame]


def run_steps(steps: Iterable[Step], work: Callable[[Step], object], at_once: int) -> None:
    """Call ``work`` for every step after those it depends on, up to ``at_once`` of them at a time.

    When one fails, no other is started, and its error is raised once those
    that are running have ended.
    """
    waiting, done, running = {s.table: s for s in steps}, set(), {}
    with ThreadPoolExecutor(at_once) as pool:
        while waiting or running:
            ready = [s for s in waiting.values() if s.after <= done]
            for step in ready[: at_once - len(running)]:
                running[pool.submit(work, waiting.pop(step.table))] = step.table
            if not running:
                raise ValueError(f"tables that wait for each other or for unknown ones: {sorted(waiting)}")
            for ended in wait(running, return_when=FIRST_COMPLETED).done:
                ended.result()
                done.add(running.pop(ended))


def shop_steps(spark: SparkSession, base_dir: str, store: TableStore) -> list[Step]:
    landed = lambda name: read_landed(spark, base_dir, name)
    orders = lambda: marts.orders_mart(store.read("stg_orders"), store.read("stg_payments"))
    rows = {
        "stg_customers": ((), lambda: staging.stage_customers(landed("shop_customers"))),
        "stg_orders": ((), lambda: staging.stage_orders(landed("shop_orders"))),
        "stg_payments": ((), lambda: staging.stage_payments(landed("shop_payments"))),
        "customers": (("stg_customers", "stg_orders", "stg_payments"),
                      lambda: marts.customers_mart(store.read("stg_customers"), orders())),
        # its customers are checked against the customers mart
        "orders": (("stg_orders", "stg_payments", "customers"), orders),
        "customer_analytics": (("customers", "orders"),
                               lambda: analytics.customer_analytics(store.read("customers"), store.read("orders"))),
        "group_scores": ((), lambda: scoring.group_scoring(landed("score_rows"))),
    }
    return [Step(table, frozenset(after), build) for table, (after, build) in rows.items()]


def model_steps(spark: SparkSession, base_dir: str, store: TableStore) -> list[Step]:
    """One step per rollup model, and one that deals the metric rows out by source."""
    graph = read_landed(spark, base_dir, "model_graph")
    rollups.validate_graph(graph)
    layers = {"staging": rollups.staging_layer, "intermediate": rollups.intermediate_layer, "mart": rollups.mart_layer}

    def rows(model) -> DataFrame:
        own = graph.where(F.col("model") == model["model"])
        if model["layer"] == "raw":
            source = store.read(SOURCE_PARTS).where((F.col("domain") == model["domain"]) & (F.col("source_no") == model["source_no"]))
            return rollups.raw_layer(source, own, small_graph=True).drop("model")
        inputs = [store.read(name).withColumn("model", F.lit(name)) for name in dict.fromkeys(model["inputs"])]
        return layers[model["layer"]](reduce(DataFrame.unionByName, inputs), own, small_graph=True).drop("model")

    steps = [Step(m["model"], frozenset(m["inputs"] or [SOURCE_PARTS]), lambda m=m: rows(m)) for m in graph.collect()]
    return [Step(SOURCE_PARTS, frozenset(), lambda: read_landed(spark, base_dir, "metric_sources")), *steps]


def build_whole_project(spark: SparkSession, base_dir: str, root: str | None = None, namespace: str = PROJECT_NAMESPACE,
                        at_once: int = 4, stop_on_failure: bool = False, rules: Sequence[Rule] = DECLARED_RULES) -> DataFrame:
    """Build all tables into one namespace, up to ``at_once`` of them at a time, and check each.

    A table's declared checks run right after it is written, before any table
    that reads it starts.  With ``stop_on_failure`` a failed check ends the job in
    error; tables written before stay.  One row per table: table_name, rows,
    checks, failed_checks.
    """
    store = TableStore(spark, root, namespace)
    report: dict[str, tuple[str, int, int, int]] = {}

    def build(step: Step) -> None:
        if step.table == SOURCE_PARTS:
            by_source = ["domain", "source_no"]
            store.write(SOURCE_PARTS, step.rows().hint("rebalance", *map(F.col, by_source)), partition_by=by_source, count_rows=False)
            return
        version = store.stage(step.table, step.rows())
        store.publish({step.table: version})
        declared = [r for r in rules if r.table == step.table]
        needed = {r.table for r in declared} | {r.parent for r in declared if r.parent}
        checks = quality.quality_report(spark, {t: store.read(t) for t in needed}, declared).collect() if declared else []
        failed = [r for r in checks if not r["passed"]]
        if failed and stop_on_failure:
            raise QualityCheckError(f"{step.table}: {len(failed)} check(s) failed", failed)
        report[step.table] = step.table, version.rows, len(checks), len(failed)

    run_steps(shop_steps(spark, base_dir, store) + model_steps(spark, base_dir, store), build, at_once)
    return spark.createDataFrame(sorted(report.values()), "table_name string, rows bigint, checks bigint, failed_checks bigint")
