"""The daily shop build: staging tables, marts, report and group scores.

:func:`run_shop_build` writes each table into a target namespace of a
:class:`~martwright.sources.tables.TableStore` and runs the table's declared
checks right after it.  Later tables are computed from the stored earlier ones.

Restarting.  Every table is published only after it is fully written, under
the build id of its run.  Rerunning with the same build id and
``resume=True`` keeps the tables that run already published (they are
complete by construction), writes every other table anew and leaves
unpublished, half-written folders of the stopped run unread.  The end state
equals one uninterrupted run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import ORDER_STATUSES
from martwright.operators import analytics, marts, quality, scoring, staging
from martwright.operators.quality import DECLARED_RULES, QualityCheckError, Rule
from martwright.sources.landed import read_landed
from martwright.sources.seeds import load_seed
from martwright.sources.tables import TableStore, Version

BUILD_NAMESPACE = "shop_build"
ALL_TABLES = ("stg_customers", "stg_orders", "stg_payments", "customers", "orders",
              "customer_analytics", "group_scores")
CUSTOMER_TAGGED_TABLES = ("stg_customers", "stg_orders", "stg_payments", "customers")


@dataclass
class BuildResult:
    tables: DataFrame           # table_name, rows, checks, failed_checks
    checks: DataFrame           # table_name, column_name, check_name, failures, passed
    skipped: list[str]          # tables kept from an earlier run of the same build id
    unpublished: dict[str, list[str]]  # half-written folders left by a stopped run


def _builders(spark: SparkSession, base_dir: str, store: TableStore) -> dict[str, Callable[[], Version]]:
    def landed(name):
        return read_landed(spark, base_dir, name)

    @cache
    def orders_mart() -> Version:
        """Stored before the customers mart, which sums it, and published after it."""
        return store.stage("orders", marts.orders_mart(store.read("stg_orders"), store.read("stg_payments")), count_rows=False)

    def stored(name: str, rows: Callable[[], DataFrame]) -> Callable[[], Version]:
        return lambda: store.stage(name, rows(), count_rows=False)

    tables = {
        "stg_customers": lambda: staging.stage_customers(landed("shop_customers")),
        "stg_orders": lambda: staging.stage_orders(landed("shop_orders")),
        "stg_payments": lambda: staging.stage_payments(landed("shop_payments")),
        "customers": lambda: marts.customers_mart(store.read("stg_customers"), store.open(orders_mart())),
        "customer_analytics": lambda: analytics.customer_analytics(
            store.read("customers"), store.read("orders")),
        "group_scores": lambda: scoring.group_scoring(landed("score_rows")),
    }
    return {"orders": orders_mart} | {name: stored(name, rows) for name, rows in tables.items()}


def _rules_by_table(rules: Sequence[Rule], selected: Sequence[str]) -> dict[str, list[Rule]]:
    out: dict[str, list[Rule]] = {t: [] for t in selected}
    for r in rules:
        if r.table in out:
            out[r.table].append(r)
    return out


def run_shop_build(spark: SparkSession, base_dir: str, root: str | None = None,
                   namespace: str = BUILD_NAMESPACE, tables: Sequence[str] = ALL_TABLES,
                   rules: Sequence[Rule] = DECLARED_RULES, stop_on_failure: bool = False,
                   build_id: str | None = None, resume: bool = False) -> BuildResult:
    """Build ``tables`` in order, checking each one after it is written.

    ``stop_on_failure`` raises :class:`QualityCheckError` at the first table
    with a failed check; tables written before stay.  With ``resume`` and
    the ``build_id`` of a stopped run, tables that run published are kept.
    """
    store = TableStore(spark, root, namespace)
    build_id = build_id or uuid.uuid4().hex
    selected = [t for t in ALL_TABLES if t in tables]
    builders = _builders(spark, base_dir, store)
    table_rules = _rules_by_table(rules, selected)
    done_before = store.published_names(build_id) if resume else set()
    unpublished = {t: store.unpublished(t) for t in selected} if resume else {}

    written: list[str] = []
    skipped: list[str] = []
    reports: list[DataFrame] = []
    for table in selected:
        if table in done_before:
            skipped.append(table)
        else:
            store.publish({table: builders[table]()}, build_id)
        written.append(table)
        # a reference to a table that this build leaves out cannot be checked
        ready = [r for r in table_rules[table] if r.check != "relationships" or r.parent in written]
        if ready:
            needed = {r.table for r in ready} | {r.parent for r in ready if r.parent}
            report = quality.quality_report(spark, {t: store.read(t) for t in needed}, ready)
            rows = report.collect()
            reports.append(spark.createDataFrame(rows, quality.REPORT_SCHEMA))
            if stop_on_failure and any(not r["passed"] for r in rows):
                failed = [r for r in rows if not r["passed"]]
                raise QualityCheckError(f"build {build_id} stopped after {table}: "
                                        f"{len(failed)} check(s) failed", failed)

    checks = reduce(DataFrame.unionByName, reports) if reports else \
        spark.createDataFrame([], quality.REPORT_SCHEMA)
    # one job counts every table of the build
    published = reduce(DataFrame.unionByName, [
        store.read(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in selected])
    per_table = checks.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(~F.col("passed")).alias("failed_checks"))
    order = spark.createDataFrame([(t, i) for i, t in enumerate(selected)], "table_name string, _i int")
    summary = order.join(published, "table_name", "left").join(per_table, "table_name", "left") \
        .orderBy("_i").select(
            "table_name", F.col("rows").cast("long").alias("rows"),
            F.coalesce(F.col("checks"), F.lit(0)).cast("long").alias("checks"),
            F.coalesce(F.col("failed_checks"), F.lit(0)).cast("long").alias("failed_checks"))
    return BuildResult(summary, checks, skipped, unpublished)


def shop_build(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The whole daily build; one row per written table."""
    return run_shop_build(spark, base_dir, root).tables


def build_customer_tagged_models(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Build only the staging tables and the customers mart, with their checks."""
    return run_shop_build(spark, base_dir, root, namespace="customer_models",
                          tables=CUSTOMER_TAGGED_TABLES).tables


def resume_shop_build(spark: SparkSession, base_dir: str, build_id: str, root: str | None = None,
                      namespace: str = BUILD_NAMESPACE) -> BuildResult:
    """Finish a stopped build: keep its published tables, rebuild the rest."""
    return run_shop_build(spark, base_dir, root, namespace, build_id=build_id, resume=True)


def shop_quality_report(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """All declared checks over freshly built tables, one row per rule."""
    result = run_shop_build(spark, base_dir, root, namespace="quality_build")
    return result.checks


ORDERS_WRITE_RULES: list[Rule] = [
    Rule("orders", "order_id", "unique"),
    Rule("orders", "order_id", "not_null"),
    Rule("orders", "customer_id", "not_null"),
    Rule("orders", "amount", "not_null"),
    Rule("orders", "credit_card_amount", "not_null"),
    Rule("orders", "coupon_amount", "not_null"),
    Rule("orders", "bank_transfer_amount", "not_null"),
    Rule("orders", "gift_card_amount", "not_null"),
    Rule("orders", "status", "accepted_values", ORDER_STATUSES),
    Rule("orders", "customer_id", "relationships", parent="stg_customers", parent_column="customer_id"),
]


def checked_orders_write(spark: SparkSession, base_dir: str, root: str | None = None,
                         raise_on_failure: bool = True) -> DataFrame:
    """Write the orders mart, check the written table, fail on any violation.

    The check report is written (as ``orders_checks``) before the job fails,
    and the orders table stays written.
    """
    store = TableStore(spark, root, "checked")
    orders = marts.orders_mart(staging.stage_orders(read_landed(spark, base_dir, "shop_orders")),
                               staging.stage_payments(read_landed(spark, base_dir, "shop_payments")))
    store.write("orders", orders)
    customers = staging.stage_customers(read_landed(spark, base_dir, "shop_customers"))
    report = quality.quality_report(
        spark, {"orders": store.read("orders"), "stg_customers": customers}, ORDERS_WRITE_RULES) \
        .select("column_name", "check_name", "failures", "passed")
    store.write("orders_checks", report)
    stored = store.read("orders_checks")
    if raise_on_failure:
        quality.raise_on_failures(stored, "orders")
    return stored


def reported_orders_write(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write and check the orders mart, and only report what fails, so that a scheduler can go on."""
    return checked_orders_write(spark, base_dir, root, raise_on_failure=False)


LOAD_TARGETS = {"raw_customers": "shop_customers", "raw_orders": "shop_orders",
                "raw_payments": "shop_payments"}


def load_seed_files(spark: SparkSession, seed_dir: str, schemas: dict, root: str | None = None,
                    namespace: str = "raw") -> DataFrame:
    """Load ``<seed_dir>/<landed name>.csv`` into raw_customers, raw_orders, raw_payments.

    Each file is read strictly with its declared schema; a malformed row
    fails the job naming the file.  Returns table_name and rows loaded.
    """
    store = TableStore(spark, root, namespace)
    out = []
    for table, landed_name in LOAD_TARGETS.items():
        load_seed(spark, f"{seed_dir.rstrip('/')}/{landed_name}.csv", schemas[landed_name], store, table)
        out.append((table, store.read(table).count()))
    return spark.createDataFrame(out, "table_name string, rows bigint")
