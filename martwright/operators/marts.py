"""Customer and order marts.

Aggregates are taken before joining: payments are summed per order before
they meet the orders, and orders are summed per customer before they meet the
customers.  Catalyst does not push aggregates through joins, and doing it by
hand also keeps split payments from multiplying order rows.  Every grouping
here is algebraic (min, max, count, sum), so Spark combines map-side and a
customer holding a large share of all orders costs one row per map task in
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions import PAYMENT_METHODS


def payment_method_totals(payments: DataFrame, methods: Sequence[str] = PAYMENT_METHODS,
                          total_name: str = "total_amount") -> DataFrame:
    """Per order_id of the payments: one sum per listed method and a total.

    A method's sum takes the amount where the method matches exactly and 0
    elsewhere, so an unused method gives 0; it is NULL only when every term
    is NULL.  The total adds all amounts, unlisted and NULL methods included.
    Conditional sums rather than ``pivot`` keep the 0 for unused methods and
    need no distinct-values pass.
    """
    aggs = [F.sum(F.when(F.col("payment_method") == F.lit(m), F.col("amount"))
                  .otherwise(F.lit(0))).alias(f"{m}_amount") for m in methods]
    aggs.append(F.sum("amount").alias(total_name))
    return payments.groupBy("order_id").agg(*aggs)


def orders_mart(orders: DataFrame, payments: DataFrame,
                methods: Sequence[str] = PAYMENT_METHODS) -> DataFrame:
    """One row per staged order with its amount per payment method and in total.

    Orders of unknown customers are kept; an order without payments has all
    amounts NULL; payments of unknown orders appear nowhere.
    """
    totals = payment_method_totals(payments.where(F.col("order_id").isNotNull()), methods, "amount")
    cols = ["order_id", "customer_id", "order_date", "status"] + [f"{m}_amount" for m in methods] + ["amount"]
    return orders.join(totals, "order_id", "left").select(*cols)


def customer_order_stats(orders: DataFrame) -> DataFrame:
    """Per customer_id on the orders (NULL is one group): first, latest, count."""
    return orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("most_recent_order"),
        F.count("order_id").alias("number_of_orders"))


def payment_owner(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Every payment with its order's customer and date; NULL for unknown orders."""
    owners = orders.select("order_id", "customer_id", "order_date")
    return payments.join(owners, "order_id", "left").select(
        "payment_id", "order_id", "payment_method", "amount", "customer_id", "order_date")


def customer_lifetime_value(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer (NULL for unmatched payments): sum of all payment amounts."""
    per_order = payments.groupBy("order_id").agg(F.sum("amount").alias("order_amount"))
    owned = per_order.join(orders.select("order_id", "customer_id"), "order_id", "left")
    return owned.groupBy("customer_id").agg(
        F.sum("order_amount").cast("decimal(28,2)").alias("total_amount"))


def customers_mart(customers: DataFrame, orders_mart_df: DataFrame) -> DataFrame:
    """One row per staged customer with order dates, order count and lifetime value.

    Built from the orders mart: its ``amount`` already sums each order's
    payments, so one grouping per customer yields both the order statistics
    and the lifetime value.  A customer without orders keeps NULL count and
    value (not 0); orders of unknown customers count nowhere.
    """
    per_customer = orders_mart_df.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("most_recent_order"),
        F.count("order_id").alias("number_of_orders"),
        F.sum("amount").cast("decimal(28,2)").alias("customer_lifetime_value"))
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id", "first_name", "last_name", "first_order", "most_recent_order",
        "number_of_orders", "customer_lifetime_value")


def unmatched_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments whose order is NULL ('null order') or unknown ('unknown order')."""
    known = orders.select("order_id")
    unknown = payments.where(F.col("order_id").isNotNull()).join(known, "order_id", "left_anti") \
        .withColumn("reason", F.lit("unknown order"))
    null_order = payments.where(F.col("order_id").isNull()).withColumn("reason", F.lit("null order"))
    cols = ["payment_id", "order_id", "payment_method", "amount", "reason"]
    return unknown.select(*cols).unionByName(null_order.select(*cols))
