"""Incremental upkeep of stored marts from records landed after their build.

A stored mart is laid out in hash buckets of its key.  An upsert finds the keys
touched by rows landed after ``since``, recomputes exactly those keys from all
landed rows that concern them, and replaces only the buckets that hold a touched
key (:mod:`martwright.sources.buckets`).

The recomputation reads the landed tables once each, filtered by semi-joins
against the touched keys; adaptive execution broadcasts the touched-key set
when it is small and shuffles otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators import marts, staging
from martwright.sources.buckets import DEFAULT_BUCKETS, merge_into_buckets, read_bucketed, write_bucketed


def ntz(t: dt.datetime) -> F.Column:
    """A zone-free timestamp literal, independent of the session time zone."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def _since(col: str, since: dt.datetime) -> F.Column:
    return F.col(col) > ntz(since)


def touched_orders(orders: DataFrame, payments: DataFrame, since: dt.datetime) -> DataFrame:
    """Order ids with a new version or a new payment version after ``since``.

    A payment whose new version points elsewhere also touches the order its
    earlier versions pointed to.
    """
    new_orders = orders.where(_since("loaded_at", since)).select(F.col("id").alias("order_id"))
    new_payment_ids = payments.where(_since("loaded_at", since)).select("id").distinct()
    payment_orders = payments.join(new_payment_ids, "id", "left_semi").select("order_id")
    return new_orders.unionByName(payment_orders).where(F.col("order_id").isNotNull()).distinct()


def recompute_orders(orders: DataFrame, payments: DataFrame, touched: DataFrame) -> DataFrame:
    """Orders-mart rows of the touched order ids, from all landed rows."""
    staged_orders = staging.stage_orders(
        orders.join(touched.select(F.col("order_id").alias("id")), "id", "left_semi"))
    candidate_payments = payments.join(touched, "order_id", "left_semi").select("id").distinct()
    staged_payments = staging.stage_payments(payments.join(candidate_payments, "id", "left_semi")) \
        .join(touched, "order_id", "left_semi")
    return marts.orders_mart(staged_orders, staged_payments)


def build_orders_mart_at(spark: SparkSession, path: str, orders: DataFrame, payments: DataFrame,
                         buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Build the orders mart from the given landed rows into a bucketed table."""
    mart = marts.orders_mart(staging.stage_orders(orders), staging.stage_payments(payments))
    write_bucketed(mart, path, "order_id", buckets)
    return read_bucketed(spark, path)


def upsert_orders_mart(spark: SparkSession, path: str, orders: DataFrame, payments: DataFrame,
                       since: dt.datetime) -> DataFrame:
    """Merge orders and payments landed after ``since`` into the stored orders mart."""
    touched = touched_orders(orders, payments, since)
    fresh = recompute_orders(orders, payments, touched)
    merge_into_buckets(spark, path, fresh, touched, "order_id")
    return read_bucketed(spark, path)


def touched_customers(customers: DataFrame, orders: DataFrame, payments: DataFrame,
                      since: dt.datetime) -> DataFrame:
    """Customer ids affected by rows landed after ``since``.

    New customer versions; every customer any version of a touched order
    points to (so an order moved between customers touches both).
    """
    new_customers = customers.where(_since("loaded_at", since)).select(F.col("id").alias("customer_id"))
    orders_hit = touched_orders(orders, payments, since)
    owners = orders.join(orders_hit.select(F.col("order_id").alias("id")), "id", "left_semi") \
        .select(F.col("user_id").alias("customer_id"))
    return new_customers.unionByName(owners).where(F.col("customer_id").isNotNull()).distinct()


def recompute_customers(customers: DataFrame, orders: DataFrame, payments: DataFrame,
                        touched: DataFrame) -> DataFrame:
    """Customers-mart rows of the touched customer ids, from all landed rows."""
    staged_customers = staging.stage_customers(
        customers.join(touched.select(F.col("customer_id").alias("id")), "id", "left_semi"))
    candidate_orders = orders.join(touched.select(F.col("customer_id").alias("user_id")),
                                   "user_id", "left_semi").select("id").distinct()
    staged_orders = staging.stage_orders(orders.join(candidate_orders, "id", "left_semi")) \
        .join(touched, "customer_id", "left_semi")
    order_ids = staged_orders.select("order_id")
    candidate_payments = payments.join(order_ids, "order_id", "left_semi").select("id").distinct()
    staged_payments = staging.stage_payments(payments.join(candidate_payments, "id", "left_semi")) \
        .join(order_ids, "order_id", "left_semi")
    return marts.customers_mart(staged_customers, marts.orders_mart(staged_orders, staged_payments))


def build_customers_mart_at(spark: SparkSession, path: str, customers: DataFrame, orders: DataFrame,
                            payments: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Build the customers mart from the given landed rows into a bucketed table."""
    mart = marts.customers_mart(
        staging.stage_customers(customers),
        marts.orders_mart(staging.stage_orders(orders), staging.stage_payments(payments)))
    write_bucketed(mart, path, "customer_id", buckets)
    return read_bucketed(spark, path)


def upsert_customers_mart(spark: SparkSession, path: str, customers: DataFrame, orders: DataFrame,
                          payments: DataFrame, since: dt.datetime) -> DataFrame:
    """Merge customer, order and payment rows landed after ``since`` into the customers mart."""
    touched = touched_customers(customers, orders, payments, since)
    fresh = recompute_customers(customers, orders, payments, touched)
    merge_into_buckets(spark, path, fresh, touched, "customer_id")
    return read_bucketed(spark, path)
