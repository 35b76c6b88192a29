"""Customer analytics: segments, order trends, monthly report and cohorts.

The flagship is :func:`customer_analytics`: per order month and customer
segment pair it reports order statistics, the lifetime profile of the pair
and the pair's share of the month's revenue.

Plan notes
----------
* Segment labels come from all-time totals in the customers mart; trends
  span a customer's whole history, across months.
* The lifetime profile belongs to the segment pair, not the month.  It is
  reduced to one row per pair (at most 16, one per label combination) before
  it is joined to the monthly rows, instead of joining every month to every
  customer of the pair and grouping again.
* Joins carry no broadcast hints: adaptive execution measures each side at
  run time and broadcasts only a side below its threshold, falling back to a
  shuffle join (with skew splitting) otherwise.  The exceptions are lists
  with a proven bound: customers longer than one chunk (at most rows / chunk
  rows of them) and their labels.
* The report joins labels to the orders before the history window, so the
  window reuses the join's partitioning by customer; per-month reports sum
  orders per customer and month before they meet the customers mart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions import (
    cents_as_double,
    days_between,
    frequency_segment,
    increase_flag,
    month_start,
    months_between_starts,
    safe_ratio,
    value_segment,
)
from martwright.operators.medians import median_of_counts
from martwright.operators.sequences import (
    chunked_neighbours,
    hot_keys,
    ordered_neighbours,
    plain_neighbours,
    split_hot,
)
from martwright.session import materialize

MONTHLY_COLUMNS = [
    "order_month", "frequency_segment", "value_segment", "unique_customers", "total_orders",
    "total_revenue", "avg_order_value", "order_value_stddev", "min_order_value",
    "max_order_value", "median_order_value", "orders_with_increased_value", "avg_rolling_amount",
]
PROFILE_COLUMNS = [
    "avg_customer_lifespan_days", "avg_daily_value_rate", "avg_days_between_orders",
    "new_customers_30_days", "customers_30_90_days", "customers_90_plus_days",
]
REPORT_COLUMNS = MONTHLY_COLUMNS + PROFILE_COLUMNS + ["monthly_total_revenue", "revenue_share_by_segment"]


def customer_segments(customers: DataFrame) -> DataFrame:
    """Frequency and value labels for every customers-mart row."""
    return customers.select(
        "customer_id",
        frequency_segment("number_of_orders").alias("frequency_segment"),
        value_segment("customer_lifetime_value").alias("value_segment"))


TREND_NAMES = dict(position_col="order_sequence", previous_col="previous_order_amount",
                   next_col="next_order_amount", rolling_col="rolling_avg_amount")


def _trend_columns(df: DataFrame, *extra: str | Column) -> DataFrame:
    return df.select(
        "order_id", "customer_id", "order_date", "amount", "previous_order_amount",
        "next_order_amount", F.col("order_sequence").cast("long").alias("order_sequence"),
        "rolling_avg_amount", increase_flag("amount", "previous_order_amount").alias("increased"),
        *extra)


def labelled_order_trends(orders: DataFrame, segments: DataFrame, chunk_rows: int = 500_000) -> DataFrame:
    """Order trends of known customers, each row with its customer's labels.

    ``first_in_month`` marks each customer's first order of a month.

    The labels are joined before the history window, so the window reuses the
    join's partitioning by customer instead of shuffling the orders again.
    Customers longer than one chunk are split off first: their orders take
    the chunked path and meet their labels through a broadcast of those few
    customers, so no join or window task holds a hot customer whole.
    Orders of customers without labels are dropped; a known customer's
    history holds only its own orders, so its trends are unchanged.
    """
    base = orders.select("order_id", "customer_id", "order_date", "amount")
    hot = hot_keys(base, "customer_id", chunk_rows)
    ordinary, long_histories = split_hot(base, "customer_id", hot)
    hot_labels = F.broadcast(segments.join(hot, F.col("customer_id") == F.col("_hot_key"), "left_semi"))
    plain = plain_neighbours(ordinary.join(segments, "customer_id", "inner"), "customer_id",
                             "order_date", "order_id", "amount", 2, 2, previous_date_col="_previous_date", **TREND_NAMES)
    chunked = chunked_neighbours(long_histories.join(hot_labels, "customer_id", "inner"), "customer_id",
                                 "order_date", "order_id", "amount", 2, 2, chunk_rows,
                                 previous_date_col="_previous_date", **TREND_NAMES)
    same_month = month_start("order_date").eqNullSafe(month_start("_previous_date"))
    first_in_month = ((F.col("order_sequence") == 1) | ~same_month).alias("first_in_month")
    return _trend_columns(plain.unionByName(chunked), "frequency_segment", "value_segment", first_in_month)


def order_trends(orders: DataFrame, chunk_rows: int = 500_000) -> DataFrame:
    """Every orders-mart row with its customer's neighbouring orders.

    A history is a customer's orders sorted by order_date then order_id
    (NULL customer_id is one history).  Adds previous and next amount, the
    1-based sequence, the centred five-order rolling mean and the increase
    flag.  See :mod:`martwright.operators.sequences` for how a customer with
    a very long history is split across tasks.
    """
    base = orders.select("order_id", "customer_id", "order_date", "amount")
    out = ordered_neighbours(base, "customer_id", "order_date", "order_id", "amount",
                             before=2, after=2, chunk_rows=chunk_rows, **TREND_NAMES)
    return _trend_columns(out)


def customer_order_increases(trends: DataFrame) -> DataFrame:
    """Per customer: orders and how many were larger than the one before."""
    return trends.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("increased").cast("long").alias("increased_orders"))


def customer_lifetime_analysis(customers: DataFrame) -> DataFrame:
    """Per customer: labels, lifespan in days, value per day and mean order gap."""
    lifespan = days_between("first_order", "most_recent_order")
    several = F.col("number_of_orders") > 1
    return customers.select(
        "customer_id",
        frequency_segment("number_of_orders").alias("frequency_segment"),
        value_segment("customer_lifetime_value").alias("value_segment"),
        "first_order", "most_recent_order", "number_of_orders", "customer_lifetime_value",
        lifespan.alias("customer_lifespan_days"),
        F.when(several, safe_ratio("customer_lifetime_value", lifespan)).alias("daily_value_rate"),
        F.when(several, safe_ratio(lifespan, F.col("number_of_orders") - 1)).alias("avg_days_between_orders"),
    )


def segment_lifetime_profile(lifetimes: DataFrame) -> DataFrame:
    """Per segment pair: mean lifespan, rate and gap, and lifespan band counts."""
    span = F.col("customer_lifespan_days")
    return lifetimes.groupBy("frequency_segment", "value_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(span.cast("double")).alias("avg_customer_lifespan_days"),
        F.avg("daily_value_rate").alias("avg_daily_value_rate"),
        F.avg("avg_days_between_orders").alias("avg_days_between_orders"),
        F.count_if(span <= 30).alias("new_customers_30_days"),
        F.count_if((span > 30) & (span <= 90)).alias("customers_30_90_days"),
        F.count_if(span > 90).alias("customers_90_plus_days"),
    )


def monthly_segment_analytics(orders: DataFrame, segments: DataFrame, approx: bool = False,
                              chunk_rows: int = 500_000) -> DataFrame:
    """Per order month and segment pair: customers, orders and amount statistics.

    Orders of customers missing from ``segments`` are dropped.  A customer is
    counted at the first order of a month, so that no distinct count is needed.
    The same pass over the orders counts each group's amounts, from which the
    median is taken without holding a group's amounts in one task.  With
    ``approx`` it is estimated from a mergeable sketch instead.
    """
    group = ["order_month", "frequency_segment", "value_segment"]
    # medians are taken over whole cents so that interpolation is exact
    joined = labelled_order_trends(orders, segments, chunk_rows) \
        .select("*", month_start("order_date").alias("order_month"), cents_as_double("amount").alias("cents"))
    amount = F.col("amount")
    statistics = [
        F.count_if("first_in_month").alias("unique_customers"),
        F.count("order_id").alias("total_orders"),
        F.sum(amount).alias("total_revenue"),
        F.try_divide(F.sum(amount).cast("double"), F.count(amount).cast("double")).alias("avg_order_value"),
        F.stddev_samp(amount.cast("double")).alias("order_value_stddev"),
        F.min(amount).alias("min_order_value"),
        F.max(amount).alias("max_order_value"),
        F.sum("increased").cast("long").alias("orders_with_increased_value"),
        F.avg("rolling_avg_amount").alias("avg_rolling_amount"),
    ]
    if approx:
        median = (F.percentile_approx("cents", 0.5, 10000) / 100.0).alias("median_order_value")
        return joined.groupBy(*group).agg(*statistics, median).select(*MONTHLY_COLUMNS)
    both = materialize(orders.sparkSession, joined.groupingSets([group, [*group, "cents"]], *group, "cents")
                       .agg(*statistics, F.grouping("cents").alias("all_amounts")), "monthly_amounts")
    medians = median_of_counts(both.where("all_amounts = 0"), group, "cents", "total_orders")
    same_group = reduce(lambda a, b: a & b, [F.col(f"g.{c}").eqNullSafe(F.col(f"m.{c}")) for c in group])
    return both.where("all_amounts = 1").alias("g").join(medians.alias("m"), same_group, "left") \
        .select("g.*", (F.col("median") / 100.0).alias("median_order_value")).select(*MONTHLY_COLUMNS)


def revenue_share(monthly: DataFrame) -> DataFrame:
    """Add the month's total revenue and each row's share of it.

    The window runs over the already grouped monthly rows, a few per month.
    """
    month = Window.partitionBy("order_month")
    total = F.sum("total_revenue").over(month)
    return monthly.withColumn("monthly_total_revenue", total) \
        .withColumn("revenue_share_by_segment", safe_ratio("total_revenue", "monthly_total_revenue"))


def customer_analytics(customers: DataFrame, orders: DataFrame, approx: bool = False,
                       chunk_rows: int = 500_000) -> DataFrame:
    """The monthly segment report with lifetime profile and revenue share.

    Sorted by order_month descending, then both labels ascending.
    """
    segments = customer_segments(customers)
    monthly = monthly_segment_analytics(orders, segments, approx, chunk_rows)
    profile = segment_lifetime_profile(customer_lifetime_analysis(customers)) \
        .select("frequency_segment", "value_segment", *PROFILE_COLUMNS)
    report = revenue_share(monthly.join(profile, ["frequency_segment", "value_segment"], "left"))
    return report.select(*REPORT_COLUMNS).orderBy(
        F.desc("order_month"), F.asc("frequency_segment"), F.asc("value_segment"))


def monthly_payment_method_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order month and payment method: payments, amount and share of the month."""
    matched = payments.join(orders.select("order_id", "order_date"), "order_id", "inner")
    per = matched.groupBy(month_start("order_date").alias("order_month"), "payment_method").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    month_total = F.sum("amount").over(Window.partitionBy("order_month"))
    return per.withColumn("share", safe_ratio(F.col("amount"), month_total))


def monthly_status_breakdown(orders: DataFrame) -> DataFrame:
    """Per order month and status (exact text): orders, paid orders, revenue."""
    return orders.groupBy(month_start("order_date").alias("order_month"), "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("amount").alias("paid_orders"),
        F.sum("amount").alias("revenue"))


def _known_customer_months(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per known customer and order month: orders and the sum of their amounts.

    Orders are summed per customer and month first (combined map-side) and
    only then matched to the customers mart, so the join sees one row per
    customer-month rather than every order.
    """
    per_month = orders.where(F.col("customer_id").isNotNull()) \
        .groupBy("customer_id", month_start("order_date").alias("month")).agg(
            F.count("order_id").alias("n"), F.sum("amount").alias("v"))
    return per_month.join(customers.select("customer_id"), "customer_id", "left_semi")


def first_order_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per first-order month and order month: active customers, orders, revenue."""
    # one row per active customer and month, so customers are counted, not deduplicated
    per_month = _known_customer_months(customers, orders) \
        .join(customers.select("customer_id", month_start("first_order").alias("cohort_month")),
              "customer_id", "inner")
    activity = per_month.groupBy("cohort_month", F.col("month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("n").alias("orders"),
        F.sum("v").alias("revenue"))
    sizes = customers.where(F.col("first_order").isNotNull()) \
        .groupBy(month_start("first_order").alias("cohort_month")) \
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    return activity.join(sizes, "cohort_month", "left").select(
        "cohort_month", "order_month",
        months_between_starts("cohort_month", "order_month").alias("months_since"),
        "active_customers", "orders", "revenue", "cohort_size")


def top_customers_by_month(customers: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """Per order month, the k known customers with the highest revenue.

    The rank filter is planned as a partial top-k before the shuffle, so
    each month moves at most k rows per map task.
    """
    per = _known_customer_months(customers, orders).select(
        F.col("month").alias("order_month"), "customer_id",
        F.col("v").cast("decimal(28,2)").alias("revenue"), F.col("n").alias("orders")) \
        .where(F.col("revenue").isNotNull())
    w = Window.partitionBy("order_month").orderBy(F.desc("revenue"), F.asc("customer_id"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("order_month", "rank", "customer_id", "revenue", "orders")


def customer_segment_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month, customers per segment pair using only orders up to that month.

    A customer's labels change only in months in which it orders, so each
    customer contributes +1 to its pair when its labels start and -1 when
    they are replaced.  Summing those steps per pair and month and running
    them forward per pair gives the counts; windows see at most one row per
    customer-month or pair-month, never all customers of a month.
    """
    monthly = _known_customer_months(customers, orders)
    upto = Window.partitionBy("customer_id").orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    labelled = monthly.select(
        "customer_id", "month",
        F.lead("month").over(Window.partitionBy("customer_id").orderBy("month")).alias("next_month"),
        frequency_segment(F.sum("n").over(upto)).alias("frequency_segment"),
        value_segment(F.sum("v").over(upto)).alias("value_segment"))
    starts = labelled.select("month", "frequency_segment", "value_segment", F.lit(1).alias("step"))
    ends = labelled.where(F.col("next_month").isNotNull()).select(
        F.col("next_month").alias("month"), "frequency_segment", "value_segment", F.lit(-1).alias("step"))
    steps = starts.unionByName(ends).groupBy("frequency_segment", "value_segment", "month") \
        .agg(F.sum("step").alias("step"))
    # steps hold at most one row per segment pair and month (16 pairs), so the
    # latest month is taken with a window over all of them
    pair = Window.partitionBy("frequency_segment", "value_segment").orderBy("month")
    running = steps.select(
        "frequency_segment", "value_segment", "month",
        F.sum("step").over(pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("customers"),
        F.lead("month").over(pair).alias("until"),
        F.max("month").over(Window.partitionBy()).alias("last_month"))
    last = F.coalesce(F.add_months(F.col("until"), -1), F.col("last_month"))
    spans = running.where(F.col("customers") > 0).select(
        F.explode(F.sequence(F.col("month"), last, F.expr("interval 1 month"))).alias("month"),
        "frequency_segment", "value_segment", F.col("customers").cast("long").alias("customers"))
    return spans


def late_landing_report(landed_orders: DataFrame) -> DataFrame:
    """Per order month: late first landings, longest lag and updated orders."""
    per_order = landed_orders.groupBy("id").agg(
        F.min("loaded_at").alias("first_landing"),
        F.count_distinct("loaded_at").alias("versions"),
        F.max_by("order_date", "loaded_at").alias("order_date"))
    landed_day = F.to_date("first_landing")
    return per_order.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(landed_day > F.last_day("order_date")).alias("late_orders"),
        F.max(days_between("order_date", landed_day)).alias("max_lag_days"),
        F.count_if(F.col("versions") > 1).alias("updated_orders"))


def repeat_purchase_cohorts(customers: DataFrame, orders: DataFrame,
                            windows_months: tuple[int, ...] = (1, 3, 6)) -> DataFrame:
    """Per first-order month: customers, and the share who ordered again within N months.

    A repeat is any order dated after the customer's first order date and no
    later than N calendar months after it.  Each customer is reduced to its
    first two order days (distinct days, then a row-number filter planned as
    a partial top-2 per map task), so no step holds a customer's whole
    history, and only then matched to the known customers.
    """
    days = orders.where(F.col("customer_id").isNotNull()).select("customer_id", "order_date").distinct()
    first_two = days.withColumn(
        "_r", F.row_number().over(Window.partitionBy("customer_id").orderBy("order_date"))) \
        .where(F.col("_r") <= 2)
    per_customer = first_two.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.when(F.count(F.lit(1)) == 2, F.max("order_date")).alias("second_order")) \
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    repeat = [F.count_if(F.col("second_order").isNotNull()
                         & (F.col("second_order") <= F.add_months("first_order", n))).alias(f"_r{n}")
              for n in windows_months]
    cohorts = per_customer.groupBy(month_start("first_order").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"), *repeat)
    return cohorts.select(
        "cohort_month", "customers",
        *[safe_ratio(f"_r{n}", "customers").alias(f"repeat_within_{n}_months") for n in windows_months])


def segment_payment_mix(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order month, segment pair and payment method: payments and amount.

    Payments reach their order (inner join on the order id) and the order its
    customer's labels; payments of unknown orders or customers are left out.
    """
    owned = payments.join(orders.select("order_id", "customer_id", "order_date"), "order_id", "inner") \
        .join(customer_segments(customers), "customer_id", "inner")
    return owned.groupBy(month_start("order_date").alias("order_month"), "frequency_segment",
                         "value_segment", "payment_method").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))


# Order amount bands: lower bounds in currency units, each band up to the next.
ORDER_VALUE_BANDS = (("under 10", None), ("10 to 50", 10), ("50 to 100", 50), ("100 and over", 100))


def order_value_bands(orders: DataFrame, bands=ORDER_VALUE_BANDS) -> DataFrame:
    """Per order month and amount band: orders and revenue.

    Bands are ordered by lower bound; an order falls in the last band whose
    bound its amount reaches.  Unpaid orders (NULL amount) form the band
    'unpaid'.  One grouping, combined map-side.
    """
    amount = F.col("amount")
    band = F.when(amount.isNull(), F.lit("unpaid"))
    for label, lower in reversed(bands):
        band = band.when(amount >= F.lit(lower), F.lit(label)) if lower is not None else band
    band = band.otherwise(F.lit(bands[0][0]))
    return orders.groupBy(month_start("order_date").alias("order_month"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))


#: Columns of customers by days since their latest order, with the least age of each band.
RECENCY_BANDS = {"days_0_30": 0, "days_31_90": 31, "days_91_180": 91, "days_181_365": 181, "days_over_365": 366}


def customer_recency_bands(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month end, customers by the days since their latest order up to then.

    A customer's latest order of a month counts until the customer's next month
    with orders.  While it does, it enters and leaves each band once, at month
    ends that follow from its date, so a few changes per customer and active
    month are summed up over the months instead of pairing every customer with
    every month.
    """
    known = orders.join(customers.select("customer_id"), "customer_id", "left_semi")
    month = lambda day: F.trunc(day, "month")
    latest = known.groupBy("customer_id", month("order_date").alias("month")).agg(F.max("order_date").alias("day"))
    following = F.lead("month").over(Window.partitionBy("customer_id").orderBy("month"))
    latest = latest.withColumn("until", F.coalesce(following, F.lit("9999-01-01").cast("date")))
    bounds = [*RECENCY_BANDS.values(), None]
    changes = []
    for name, low, high in zip(RECENCY_BANDS, bounds, bounds[1:]):
        # The first month end at which the order is that old lies in the month of the day it gets so old.
        enters = F.least("until", month(F.date_add("day", low)))
        leaves = F.least("until", month(F.date_add("day", high))) if high is not None else F.col("until")
        changes += [F.struct(enters.alias("month"), F.lit(name).alias("band"), F.lit(1).alias("change")),
                    F.struct(leaves.alias("month"), F.lit(name).alias("band"), F.lit(-1).alias("change"))]
    summed = latest.select(F.inline(F.array(*changes))).groupBy("month").agg(
        *[F.sum(F.when(F.col("band") == n, F.col("change")).otherwise(0)).alias(n) for n in RECENCY_BANDS])
    span = known.agg(month(F.min("order_date")).alias("first"), month(F.max("order_date")).alias("last")).where("first is not null")
    months = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row per month
    counts = months.join(summed, "month", "left").select(
        F.last_day("month").alias("month_end"), *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in RECENCY_BANDS])
    return counts.select("month_end", sum(F.col(n) for n in RECENCY_BANDS).alias("customers"), *RECENCY_BANDS)
