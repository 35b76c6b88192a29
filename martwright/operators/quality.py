"""Data-quality checks: each returns the violating rows, and passes when empty.

Four kinds of rule are supported: ``unique`` (non-NULL values seen on more
than one row), ``not_null``, ``accepted_values`` (non-NULL values outside a
list, compared exactly) and ``relationships`` (non-NULL keys without a
parent).  :func:`quality_report` evaluates a list of rules over named tables
as one Spark job: all NOT NULL rules of a table share one aggregation pass,
and the other rules each reduce to a one-row count before they are unioned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import FREQUENCY_LABELS, ORDER_STATUSES, PAYMENT_METHODS, VALUE_LABELS


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    check: str                      # unique, not_null, accepted_values, relationships
    values: tuple = ()              # accepted values
    parent: str | None = None       # relationships: parent table
    parent_column: str | None = None
    options: dict = field(default_factory=dict, compare=False, hash=False)


# -- single checks ----------------------------------------------------------

def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur on two or more rows, with counts."""
    return df.where(F.col(column).isNotNull()).groupBy(column) \
        .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_not_null(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per (key, column_name) where that column is NULL."""
    cells = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return df.select(key, F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("column_name"))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact match), with row counts."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(*values)).groupBy(column) \
        .agg(F.count(F.lit(1)).alias("rows"))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``column`` matches no ``parent_column``."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


# -- declared rules of the shop tables ------------------------------------------

def _unique_and_not_null(table: str, column: str) -> list[Rule]:
    return [Rule(table, column, "unique"), Rule(table, column, "not_null")]


STAGING_RULES: list[Rule] = [
    *_unique_and_not_null("stg_customers", "customer_id"),
    *_unique_and_not_null("stg_orders", "order_id"),
    Rule("stg_orders", "status", "accepted_values", ORDER_STATUSES),
    *_unique_and_not_null("stg_payments", "payment_id"),
    Rule("stg_payments", "payment_method", "accepted_values", PAYMENT_METHODS),
]

CUSTOMERS_RULES: list[Rule] = _unique_and_not_null("customers", "customer_id")

ORDERS_RULES: list[Rule] = [
    *_unique_and_not_null("orders", "order_id"),
    Rule("orders", "customer_id", "not_null"),
    Rule("orders", "customer_id", "relationships", parent="customers", parent_column="customer_id"),
    Rule("orders", "status", "accepted_values", ORDER_STATUSES),
    Rule("orders", "amount", "not_null"),
    *[Rule("orders", f"{m}_amount", "not_null") for m in PAYMENT_METHODS],
]

ANALYTICS_RULES: list[Rule] = [
    Rule("customer_analytics", "order_month", "not_null"),
    Rule("customer_analytics", "frequency_segment", "not_null"),
    Rule("customer_analytics", "frequency_segment", "accepted_values", FREQUENCY_LABELS),
    Rule("customer_analytics", "value_segment", "not_null"),
    Rule("customer_analytics", "value_segment", "accepted_values", VALUE_LABELS),
    Rule("customer_analytics", "unique_customers", "not_null"),
    Rule("customer_analytics", "total_orders", "not_null"),
    Rule("customer_analytics", "total_revenue", "not_null"),
    Rule("customer_analytics", "revenue_share_by_segment", "not_null"),
]

GROUP_SCORE_RULES: list[Rule] = [
    Rule("group_scores", "group_id", "not_null"),
    Rule("group_scores", "count_records", "not_null"),
]

DECLARED_RULES: list[Rule] = (STAGING_RULES + CUSTOMERS_RULES + ORDERS_RULES
                              + ANALYTICS_RULES + GROUP_SCORE_RULES)

REPORT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint, passed boolean"


def rules_for(table: str, rules: Sequence[Rule] = DECLARED_RULES) -> list[Rule]:
    return [r for r in rules if r.table == table]


def _rule_failures(rule: Rule, tables: Mapping[str, DataFrame]) -> DataFrame:
    df = tables[rule.table]
    if rule.check == "unique":
        counted = check_unique(df, rule.column)
    elif rule.check == "accepted_values":
        counted = check_accepted_values(df, rule.column, rule.values)
    elif rule.check == "relationships":
        counted = check_relationships(df, rule.column, tables[rule.parent], rule.parent_column)
    else:
        raise ValueError(f"unknown check {rule.check!r}")
    return counted.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(rule.table).alias("table_name"), F.lit(rule.column).alias("column_name"),
        F.lit(rule.check).alias("check_name"), "failures")


def quality_report(spark: SparkSession, tables: Mapping[str, DataFrame],
                   rules: Sequence[Rule] = DECLARED_RULES) -> DataFrame:
    """One row per rule: table_name, column_name, check_name, failures, passed."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[str]] = {}
    for rule in rules:
        if rule.check == "not_null":
            by_table.setdefault(rule.table, []).append(rule.column)
        else:
            parts.append(_rule_failures(rule, tables))
    for table, columns in by_table.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}")
                                     for i, c in enumerate(columns)])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("failures"))
            for i, c in enumerate(columns)])).alias("r"))
        parts.append(stacked.select(F.lit(table).alias("table_name"), "r.column_name",
                                    F.lit("not_null").alias("check_name"), "r.failures"))
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)


class QualityCheckError(RuntimeError):
    """Raised when a checked write finds violations; carries the report rows."""

    def __init__(self, message: str, failed: list):
        super().__init__(message)
        self.failed = failed


def raise_on_failures(report: DataFrame, what: str) -> None:
    failed = report.where(~F.col("passed")).collect()
    if failed:
        names = ", ".join(f"{r['column_name']}:{r['check_name']}({r['failures']})" for r in failed)
        raise QualityCheckError(f"{what}: {len(failed)} check(s) failed: {names}", failed)


# -- data-shape reports -----------------------------------------------------

def landing_duplicates(df: DataFrame, key: str) -> DataFrame:
    """rows, distinct_keys, repeated_rows, versioned_keys of one landed table.

    Whole rows are grouped first (NULLs compare equal in grouping), then the
    distinct rows are grouped by key; both steps combine map-side.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = whole.groupBy(key).agg(F.sum("_copies").alias("_rows"),
                                     F.count(F.lit(1)).alias("_versions"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.coalesce(F.sum("_rows") - F.sum("_versions"), F.lit(0)).cast("long").alias("repeated_rows"),
        F.count_if(F.col("_versions") > 1).alias("versioned_keys"))


def metric_source_freshness(sources: DataFrame) -> DataFrame:
    """Per (domain, source_no): rows, entities, newest times, rows missing metrics."""
    values = [F.col(f"value_{i}") for i in range(1, 6)]
    missing = reduce(lambda a, b: a | b, [v.isNull() for v in values])
    return sources.groupBy("domain", "source_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.max("created_at").alias("latest_created_at"),
        F.max("updated_at").alias("latest_updated_at"),
        F.count_if(missing).alias("rows_missing_values"))


def quarantine_reasons(orders: DataFrame, customers: DataFrame,
                       statuses: Sequence[str] = ORDER_STATUSES) -> DataFrame:
    """Staged orders with the first reason that makes them invalid, else NULL."""
    known = customers.select(F.col("customer_id").alias("_known"))
    flagged = orders.join(known, F.col("customer_id") == F.col("_known"), "left")
    status = F.col("status")
    reason = (F.when(F.col("customer_id").isNull(), F.lit("null customer"))
              .when(F.col("_known").isNull(), F.lit("unknown customer"))
              .when(status.isNotNull() & ~status.isin(*statuses), F.lit("bad status")))
    return flagged.withColumn("reason", reason).drop("_known")
