"""Staging: keep the latest landed version of each record and rename columns.

Landed tables receive exact re-deliveries and later corrections of the same
key.  Staging keeps, per key, the row with the greatest ``loaded_at``; rows
equal in key and ``loaded_at`` are identical, so any of them will do.

The row-number filter is planned with a partial ``WindowGroupLimit`` before
the shuffle, so repeated versions are dropped on the map side and a key
delivered many times never reaches one task in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions import money_from_cents


def latest_version(df: DataFrame, key: str = "id", version_col: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the one with the greatest ``version_col``."""
    w = Window.partitionBy(key).orderBy(F.col(version_col).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1") \
             .drop("_version_rank")


def stage_customers(landed: DataFrame) -> DataFrame:
    """customer_id, first_name, last_name of each customer's latest version."""
    return latest_version(landed).select(
        F.col("id").alias("customer_id"), "first_name", "last_name")


def stage_orders(landed: DataFrame) -> DataFrame:
    """order_id, customer_id, order_date, status of each order's latest version."""
    return latest_version(landed).select(
        F.col("id").alias("order_id"), F.col("user_id").alias("customer_id"),
        "order_date", "status")


def stage_payments(landed: DataFrame) -> DataFrame:
    """payment_id, order_id, payment_method and amount in currency units."""
    return latest_version(landed).select(
        F.col("id").alias("payment_id"), "order_id", "payment_method",
        money_from_cents("amount").alias("amount"))
