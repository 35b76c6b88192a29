"""Shop jobs: each takes a session and the folder of landed tables.

These are the entry points a scheduler calls.  A report that reads one mart
composes one lazy plan from the landed tables.  A report that reads both
marts along several branches first writes them to the checkpoint folder
(see :func:`_marts`), and jobs that build marts write them to a
:class:`~martwright.sources.tables.TableStore` and read the stored tables
back, so a mart that feeds several branches is computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import month_start
from martwright.operators import analytics, marts, staging
from martwright.session import materialize
from martwright.sources.landed import read_landed
from martwright.sources.tables import TableStore

SHOP_NAMESPACE = "shop"


@dataclass
class Staged:
    customers: DataFrame
    orders: DataFrame
    payments: DataFrame


def staged_tables(spark: SparkSession, base_dir: str) -> Staged:
    """The three staged tables as lazy DataFrames over the landed ones."""
    return Staged(
        customers=staging.stage_customers(read_landed(spark, base_dir, "shop_customers")),
        orders=staging.stage_orders(read_landed(spark, base_dir, "shop_orders")),
        payments=staging.stage_payments(read_landed(spark, base_dir, "shop_payments")),
    )


def _orders_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    st = staged_tables(spark, base_dir)
    return marts.orders_mart(st.orders, st.payments)


def _customers_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    st = staged_tables(spark, base_dir)
    return marts.customers_mart(st.customers, marts.orders_mart(st.orders, st.payments))


def _marts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Customers and orders marts, each computed once and cut from its lineage.

    Reports read the marts along several branches that need different
    columns; without a cut, column pruning gives every branch its own scan,
    deduplication and shuffle of the landed tables.  The marts are written
    as parquet to the cluster's checkpoint folder instead and read back by
    every branch.
    """
    st = staged_tables(spark, base_dir)
    orders = materialize(spark, marts.orders_mart(st.orders, st.payments), "orders_mart")
    customers = materialize(spark, marts.customers_mart(st.customers, orders), "customers_mart")
    return customers, orders


# -- staging --------------------------------------------------------------

def stage_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged_tables(spark, base_dir).customers


def stage_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged_tables(spark, base_dir).orders


def stage_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged_tables(spark, base_dir).payments


def write_staging(spark: SparkSession, base_dir: str, store: TableStore,
                  build_id: str | None = None) -> DataFrame:
    """Write stg_customers, stg_orders and stg_payments; report raw and staged rows."""
    landed = {name: read_landed(spark, base_dir, name)
              for name in ("shop_customers", "shop_orders", "shop_payments")}
    stagers = {"stg_customers": ("shop_customers", staging.stage_customers),
               "stg_orders": ("shop_orders", staging.stage_orders),
               "stg_payments": ("shop_payments", staging.stage_payments)}
    rows = []
    for table, (source, stage) in stagers.items():
        store.write(table, stage(landed[source]), build_id=build_id)
        raw_rows = landed[source].count()
        rows.append((table, raw_rows, store.read(table).count()))
    return spark.createDataFrame(rows, "table_name string, raw_rows bigint, staged_rows bigint")


def stage_shop_tables(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stage the landed shop tables into stored staging tables."""
    return write_staging(spark, base_dir, TableStore(spark, root, SHOP_NAMESPACE))


# -- marts ----------------------------------------------------------------

def customer_order_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.customer_order_stats(staged_tables(spark, base_dir).orders)


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    st = staged_tables(spark, base_dir)
    return marts.customer_lifetime_value(st.payments, st.orders)


def payment_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    st = staged_tables(spark, base_dir)
    return marts.payment_owner(st.payments, st.orders)


def order_payment_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.payment_method_totals(staged_tables(spark, base_dir).payments)


def unmatched_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    st = staged_tables(spark, base_dir)
    return marts.unmatched_payments(st.payments, st.orders)


def write_orders_mart(st: Staged, store: TableStore, build_id: str | None = None) -> DataFrame:
    store.write("orders", marts.orders_mart(st.orders, st.payments), build_id=build_id)
    return store.read("orders")


def write_customers_mart(st: Staged, orders: DataFrame, store: TableStore,
                         build_id: str | None = None) -> DataFrame:
    store.write("customers", marts.customers_mart(st.customers, orders), build_id=build_id)
    return store.read("customers")


def build_orders_mart(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write the orders mart in full and return the stored table."""
    store = TableStore(spark, root, SHOP_NAMESPACE)
    return write_orders_mart(staged_tables(spark, base_dir), store)


def build_customers_mart(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write the customers mart in full and return the stored table.

    The orders mart is written first and read back, since the customer
    totals are sums of stored order amounts.
    """
    store = TableStore(spark, root, SHOP_NAMESPACE)
    st = staged_tables(spark, base_dir)
    return write_customers_mart(st, write_orders_mart(st, store), store)


# -- analytics ------------------------------------------------------------

def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    customers = _customers_mart(spark, base_dir)
    return analytics.customer_segments(customers)


def order_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    # the trends read the mart along several branches, so it is computed once
    orders = materialize(spark, _orders_mart(spark, base_dir), "orders_mart")
    return analytics.order_trends(orders)


def customer_order_increases(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.customer_order_increases(order_trends(spark, base_dir))


def customer_lifetime_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    customers = _customers_mart(spark, base_dir)
    return analytics.customer_lifetime_analysis(customers)


def segment_lifetime_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    customers = _customers_mart(spark, base_dir)
    return analytics.segment_lifetime_profile(analytics.customer_lifetime_analysis(customers))


def monthly_segment_analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    customers, orders = _marts(spark, base_dir)
    segments = analytics.customer_segments(customers)
    return analytics.monthly_segment_analytics(orders, segments)


def monthly_revenue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    monthly = monthly_segment_analytics(spark, base_dir)
    return analytics.revenue_share(monthly).select(
        "order_month", "frequency_segment", "value_segment", "total_revenue",
        "monthly_total_revenue", "revenue_share_by_segment")


def customer_analytics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship report as one lazy plan over the landed tables."""
    customers, orders = _marts(spark, base_dir)
    return analytics.customer_analytics(customers, orders)


def write_customer_analytics(customers: DataFrame, orders: DataFrame, store: TableStore,
                             build_id: str | None = None, approx: bool = False) -> DataFrame:
    report = analytics.customer_analytics(customers, orders, approx=approx)
    store.write("customer_analytics", report, build_id=build_id)
    return store.read("customer_analytics").orderBy(
        F.desc("order_month"), F.asc("frequency_segment"), F.asc("value_segment"))


def build_customer_analytics(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write both marts, then the report built from the stored marts."""
    store = TableStore(spark, root, SHOP_NAMESPACE)
    st = staged_tables(spark, base_dir)
    orders = write_orders_mart(st, store)
    customers = write_customers_mart(st, orders, store)
    return write_customer_analytics(customers, orders, store)


def monthly_payment_method_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    st = staged_tables(spark, base_dir)
    return analytics.monthly_payment_method_mix(st.payments, st.orders)


def monthly_status_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = _orders_mart(spark, base_dir)
    return analytics.monthly_status_breakdown(orders)


def first_order_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    customers, orders = _marts(spark, base_dir)
    return analytics.first_order_cohorts(customers, orders)


def top_customers_by_month(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    customers, orders = _marts(spark, base_dir)
    return analytics.top_customers_by_month(customers, orders, k)


def customer_segment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    customers, orders = _marts(spark, base_dir)
    return analytics.customer_segment_history(customers, orders)


def late_landing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.late_landing_report(read_landed(spark, base_dir, "shop_orders"))


# -- estimates for very large inputs --------------------------------------

def approx_monthly_unique_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact orders and an HLL++ estimate of distinct customers per month."""
    orders = staged_tables(spark, base_dir).orders
    return orders.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd=0.01).cast("long").alias("approx_customers"))


def approx_monthly_median_order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact paid-order count and a quantile-sketch median amount per month."""
    orders = _orders_mart(spark, base_dir)
    paid = orders.where(F.col("amount").isNotNull())
    return paid.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("paid_orders"),
        (F.percentile_approx((F.col("amount") * 100).cast("double"), 0.5, 10000) / 100.0)
        .alias("approx_median"))


def approx_customer_analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship report with sketched distinct counts and medians."""
    customers, orders = _marts(spark, base_dir)
    return analytics.customer_analytics(customers, orders, approx=True)


# -- further reports -------------------------------------------------------

def repeat_purchase_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each first-order cohort that ordered again within 1, 3 and 6 months."""
    st = staged_tables(spark, base_dir)
    return analytics.repeat_purchase_cohorts(st.customers, st.orders)


def segment_payment_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and amount per month, segment pair and payment method."""
    st = staged_tables(spark, base_dir)
    orders = materialize(spark, marts.orders_mart(st.orders, st.payments), "orders_mart")
    return analytics.segment_payment_mix(marts.customers_mart(st.customers, orders), orders, st.payments)


def order_value_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per month in amount bands."""
    return analytics.order_value_bands(_orders_mart(spark, base_dir))


def customer_recency_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per month end by days since their latest order, to follow lapsing customers."""
    st = staged_tables(spark, base_dir)
    return analytics.customer_recency_bands(st.customers, st.orders)
