"""What was known at earlier moments, from the landed versions of each record.

A landed version is valid from its ``loaded_at`` until the next version of the
same key lands.  These operators read all versions once; none runs a job per
moment that is asked about.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions import money_from_cents, month_start


def versions(landed: DataFrame, key: str = "id") -> DataFrame:
    """Each landed version once, with ``next_loaded_at``, when the key's next one landed (NULL for the last).

    Repeated deliveries are combined before the shuffle, so a row delivered a
    million times is still one row of its window.
    """
    rest = [c for c in landed.columns if c not in (key, "loaded_at")]
    once = landed.groupBy(key, "loaded_at").agg(F.first(F.struct(*rest)).alias("_row")).select(key, "loaded_at", "_row.*")
    return once.withColumn("next_loaded_at", F.lead("loaded_at").over(Window.partitionBy(key).orderBy("loaded_at")))


def valid_at(moment: Column) -> Column:
    """Whether a version was the latest one landed before ``moment``."""
    return (F.col("loaded_at") < moment) & (F.col("next_loaded_at").isNull() | (F.col("next_loaded_at") >= moment))


def status_periods(orders: DataFrame) -> DataFrame:
    """Periods in which an order kept its status: order_id, status, valid_from, valid_to, is_current.

    Successive versions with an equal status (NULL equals NULL) are one period;
    a status that comes back later starts another.
    """
    history = Window.partitionBy("id").orderBy("loaded_at")
    # the first version has no status before it, not even NULL
    before = F.lag(F.struct("status")).over(history)
    starts = versions(orders).withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before.status").eqNullSafe(F.col("status")))
    ends = F.lead("loaded_at").over(history)
    return starts.select(F.col("id").alias("order_id"), "status", F.col("loaded_at").alias("valid_from"), ends.alias("valid_to")) \
        .withColumn("is_current", F.col("valid_to").isNull())


def closed_month_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order month: orders dated in it and their revenue, as known when the month closed.

    A month's view holds what landed before the first day of the next month.  An
    order version can only count in the month of its own date, so one test per
    version finds those that were valid at that month's close.
    """
    month = month_start("order_date")
    closed = versions(orders).withColumns({"order_month": month, "_close": F.add_months(month, 1).cast("timestamp_ntz")}) \
        .where(valid_at(F.col("_close"))).select(F.col("id").alias("order_id"), "order_month", "_close")
    paid = versions(payments).where(F.col("order_id").isNotNull()).join(closed, "order_id").where(valid_at(F.col("_close")))
    revenue = paid.groupBy("order_month").agg(F.sum(money_from_cents("amount")).cast("decimal(38,2)").alias("closed_revenue"))
    counted = closed.groupBy("order_month").agg(F.count(F.lit(1)).alias("closed_orders"))
    return counted.join(revenue, "order_month", "left")


def restated_months(closed: DataFrame, orders_mart: DataFrame) -> DataFrame:
    """Closed figures beside those of the current orders mart, and what later records changed."""
    current = orders_mart.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("current_orders"), F.sum("amount").cast("decimal(38,2)").alias("current_revenue"))
    zero = F.lit(0).cast("decimal(38,2)")
    change = F.coalesce("current_revenue", zero) - F.coalesce("closed_revenue", zero)
    return closed.join(current, "order_month", "full").select(
        "order_month", F.coalesce("closed_orders", F.lit(0)).alias("closed_orders"),
        F.coalesce("current_orders", F.lit(0)).alias("current_orders"), "closed_revenue", "current_revenue",
        change.cast("decimal(38,2)").alias("restatement"))


def compare_tables(before: DataFrame, after: DataFrame, key: str, table_name: str) -> DataFrame:
    """Differences of two versions of a table, one row per column other than its unique ``key``.

    added_rows, removed_rows and matched_rows count keys and repeat for each
    column; changed_rows counts matched rows whose values differ, NULL equal to
    NULL.  Both tables meet once, whatever the number of columns.
    """
    columns = [c for c in before.columns if c != key]
    side = lambda df, name: df.select(F.col(key).alias(f"{name}_key"), F.struct(*columns).alias(name))
    both = side(before, "before").join(side(after, "after"), F.col("before_key") == F.col("after_key"), "full")
    matched = F.col("before_key").isNotNull() & F.col("after_key").isNotNull()
    changed = [F.count_if(matched & ~F.col(f"before.`{c}`").eqNullSafe(F.col(f"after.`{c}`"))).alias(f"c{i}") for i, c in enumerate(columns)]
    counts = both.agg(F.count_if(F.col("before_key").isNull()).alias("added_rows"), F.count_if(F.col("after_key").isNull()).alias("removed_rows"),
                      F.count_if(matched).alias("matched_rows"), *changed)
    per_column = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("changed_rows")) for i, c in enumerate(columns)]))
    return counts.select("added_rows", "removed_rows", "matched_rows", per_column).select(
        F.lit(table_name).alias("table_name"), "column_name", "added_rows", "removed_rows", "matched_rows", "changed_rows")


def revenue_bridge(orders_mart: DataFrame, customers: DataFrame) -> DataFrame:
    """Each month's change in revenue, split by what the customers behind it did.

    Orders are summed per customer and month first.  A customer's month meets
    the one before through its window, and a month without an order after one
    with orders appears as a row of its own, so nothing is joined by month.
    """
    known = orders_mart.join(customers.select("customer_id"), "customer_id", "left_semi")
    monthly = known.groupBy("customer_id", month_start("order_date").alias("month")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("now"))
    history = Window.partitionBy("customer_id").orderBy("month")
    monthly = monthly.withColumns({"last_month": F.lag("month").over(history), "last": F.lag("now").over(history), "next_month": F.lead("month").over(history)})
    zero = F.lit(0).cast("decimal(38,2)")
    in_row = F.col("last_month") == F.add_months("month", -1)
    present = F.struct(
        F.col("month").alias("order_month"), F.when(in_row, F.col("last")).otherwise(zero).alias("previous"), "now",
        F.when(F.col("last_month").isNull(), "new").when(in_row, "stayed").otherwise("returned").alias("kind"))
    gone = F.struct(F.add_months("month", 1).alias("order_month"), F.col("now").alias("previous"), zero.alias("now"), F.lit("lapsed").alias("kind"))
    stays = F.col("next_month").eqNullSafe(F.add_months("month", 1))
    moves = monthly.select(F.inline(F.when(stays, F.array(present)).otherwise(F.array(present, gone))))
    span = known.agg(month_start(F.min("order_date")).alias("first"), month_start(F.max("order_date")).alias("last")).where("first is not null")
    months = span.select("last", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("order_month"))
    change = F.col("now") - F.col("previous")
    part = lambda name, value, *tests: F.coalesce(F.sum(F.when(reduce(lambda a, b: a & b, tests), value)), zero).cast("decimal(38,2)").alias(name)
    kind = F.col("kind")
    split = moves.groupBy("order_month").agg(
        part("previous_revenue", F.col("previous"), F.lit(True)), part("revenue", F.col("now"), F.lit(True)),
        part("new_revenue", change, kind == "new"), part("returned_revenue", change, kind == "returned"),
        part("increases", change, kind == "stayed", change > 0), part("decreases", change, kind == "stayed", change < 0),
        part("lapsed_revenue", change, kind == "lapsed"))
    amounts = [c for c in split.columns if c != "order_month"]
    return months.join(split, "order_month", "left").select("order_month", *[F.coalesce(c, zero).alias(c) for c in amounts])
