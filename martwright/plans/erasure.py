"""Erasing customers' names from stored tables, replaced versions included."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.session import materialize
from martwright.sources.tables import TableStore

NAME_COLUMNS = ("first_name", "last_name")
# tables that hold customers' names, and their column with the customer's id
NAMED_TABLES = {"raw_customers": "id", "stg_customers": "customer_id", "customers": "customer_id"}


class NamesRemainError(RuntimeError):
    """A stored file may still hold a name that was to be erased."""


def _named() -> F.Column:
    return F.coalesce(*NAME_COLUMNS).isNotNull()


def erase_names(store: TableStore, requests: DataFrame, landed_table: str = "raw_customers",
                tables: Mapping[str, str] = NAMED_TABLES) -> DataFrame:
    """Blank the names of all customers in ``requests`` in every table of ``tables``.

    All tables change at the same moment.  Versions that this store wrote and
    has replaced are then removed, so nothing may still be reading them.
    Versions left by earlier runs are not this run's to remove: if there are
    any, the job ends in :class:`NamesRemainError`, which lists them, after the
    current tables have been erased.

    Returns one row per requested customer: the earliest request, the rows in
    ``landed_table`` and how many of them had a name.
    """
    spark, key = store.spark, tables[landed_table]
    asked = materialize(spark, requests.where("customer_id is not null").groupBy("customer_id")
                        .agg(F.min("requested_at").alias("requested_at")), "erasure_requests")
    held = store.read(landed_table).groupBy(F.col(key).alias("customer_id")).agg(
        F.count(F.lit(1)).alias("landed_rows"), F.count_if(_named()).alias("named_rows"))
    # stored before the names go, since it counts them
    audit = materialize(spark, asked.join(held, "customer_id", "left").select(
        "customer_id", "requested_at", F.coalesce("landed_rows", F.lit(0)).alias("landed_rows"),
        F.coalesce("named_rows", F.lit(0)).alias("named_rows")), "erasure_audit")

    ids = asked.select(F.col("customer_id").alias("_asked"))
    erased = {}
    for name, key in tables.items():
        rows = store.read(name)
        blanked = [F.when(F.col("_asked").isNull(), F.col(c)).alias(c) if c in NAME_COLUMNS else F.col(c) for c in rows.columns]
        erased[name] = store.stage(name, rows.join(ids, F.col(key) == F.col("_asked"), "left").select(*blanked))
    store.publish(erased)
    store.remove_replaced(list(tables))

    for name, key in tables.items():
        if not store.read(name).where(_named()).join(ids, F.col(key) == F.col("_asked"), "left_semi").isEmpty():
            raise NamesRemainError(f"{name} still holds names that were to be erased")
    leftover = [path for name in tables for path in store.replaced(name)]
    if leftover:
        raise NamesRemainError("remove these versions of earlier runs, which may hold erased names: " + ", ".join(leftover))
    return audit
