"""Corrected payments applied to stored marts.

Three tables are stored together under one folder, in hash buckets of their
keys: the valid version of every payment, the orders mart and the customers
mart.  A batch of corrections reads the payments once, recomputes the orders
that a correction leaves or reaches and the customers behind them, and
replaces only the buckets that hold one of these.

Batches may come in any order and more than once: a payment's newest version
wins, and a correction wins over a landed version of the same moment.  The
payments are stored last, so a run that stops midway is simply run again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import PAYMENT_METHODS
from martwright.operators import marts, staging
from martwright.plans.upsert import build_orders_mart_at
from martwright.session import materialize
from martwright.sources.buckets import DEFAULT_BUCKETS, merge_into_buckets, read_bucketed, write_bucketed

PAYMENT_COLUMNS = ("id", "order_id", "payment_method", "amount", "loaded_at")
ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "status")
AMOUNT_COLUMNS = (*(f"{m}_amount" for m in PAYMENT_METHODS), "amount")


def store_correctable_marts(spark: SparkSession, root: str, customers: DataFrame, orders: DataFrame,
                            payments: DataFrame, buckets: int = DEFAULT_BUCKETS) -> None:
    """Build ``payments``, ``orders`` and ``customers`` under ``root`` from landed rows."""
    write_bucketed(staging.latest_version(payments.select(*PAYMENT_COLUMNS)), f"{root}/payments", "id", buckets)
    stored_orders = build_orders_mart_at(spark, f"{root}/orders", orders, payments, buckets)
    write_bucketed(marts.customers_mart(staging.stage_customers(customers), stored_orders),
                   f"{root}/customers", "customer_id", buckets)


def _differs(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> F.Column:
    return reduce(lambda a, b: a | b, [~left[c].eqNullSafe(right[c]) for c in columns])


def newer_payments(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections that replace or add a payment, with the order that the payment counted for before."""
    new, old = staging.latest_version(corrections.select(*PAYMENT_COLUMNS)).alias("new"), stored.alias("old")
    wins = old["id"].isNull() | ((new["loaded_at"] >= old["loaded_at"]) & _differs(new, old, PAYMENT_COLUMNS))
    return new.join(old, new["id"] == old["id"], "left").where(wins) \
        .select("new.*", old["order_id"].alias("order_before"))


def apply_corrections(spark: SparkSession, root: str, corrections: DataFrame) -> DataFrame:
    """Bring the marts under ``root`` up to date with corrected payments.

    ``corrections`` holds full later versions of payments, with the columns of
    the landed payments.  Returns one row per order of which an amount of the
    orders mart changed, with its total before and after.
    """
    payments = read_bucketed(spark, f"{root}/payments")
    newer = materialize(spark, newer_payments(payments, corrections), "newer_payments")
    reached = newer.select(F.explode(F.array("order_id", "order_before")).alias("order_id")) \
        .where("order_id is not null").distinct()
    # every payment of an order that a correction leaves or reaches
    earlier = materialize(spark, payments.join(reached, "order_id", "left_semi").select(*PAYMENT_COLUMNS), "earlier_payments")
    later = earlier.join(newer, "id", "left_anti").unionByName(newer.select(*PAYMENT_COLUMNS))
    orders = read_bucketed(spark, f"{root}/orders").select(*ORDER_COLUMNS).join(reached, "order_id", "left_semi")
    before = marts.orders_mart(orders, staging.stage_payments(earlier))
    after = marts.orders_mart(orders, staging.stage_payments(later))
    before = before.select("order_id", *[F.col(c).alias(f"{c}_before") for c in AMOUNT_COLUMNS])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{c}_before")) for c in AMOUNT_COLUMNS])
    changed = materialize(spark, after.join(before, "order_id").where(~same), "corrected_orders")

    merge_into_buckets(spark, f"{root}/orders", changed.select(*ORDER_COLUMNS, *AMOUNT_COLUMNS),
                       changed.select("order_id"), "order_id")
    owners = changed.select("customer_id").where("customer_id is not null").distinct()
    names = read_bucketed(spark, f"{root}/customers").select("customer_id", "first_name", "last_name")
    corrected = marts.customers_mart(names.join(owners, "customer_id", "left_semi"),
                                     read_bucketed(spark, f"{root}/orders").join(owners, "customer_id", "left_semi"))
    merge_into_buckets(spark, f"{root}/customers", corrected, owners, "customer_id")
    merge_into_buckets(spark, f"{root}/payments", newer.select(*PAYMENT_COLUMNS), newer.select("id"), "id")
    return changed.select("order_id", "customer_id", "order_date",
                          F.col("amount_before").cast("decimal(28,2)").alias("amount_before"),
                          F.col("amount").cast("decimal(28,2)").alias("amount_after"))
