"""Shop jobs that look back: status periods, restated months, compared builds, reorder chances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators import history, marts, reorders, staging
from martwright.plans.shop import SHOP_NAMESPACE, staged_tables
from martwright.sources.landed import read_landed
from martwright.sources.tables import TableStore


def order_status_history(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write the periods of every order's statuses in full and return the stored table."""
    store = TableStore(spark, root, SHOP_NAMESPACE)
    store.write("order_status_history", history.status_periods(read_landed(spark, base_dir, "shop_orders")))
    return store.read("order_status_history")


def restated_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order month: revenue as known when the month closed, as known now, and the difference."""
    orders, payments = (read_landed(spark, base_dir, name) for name in ("shop_orders", "shop_payments"))
    mart = marts.orders_mart(staging.stage_orders(orders), staging.stage_payments(payments))
    return history.restated_months(history.closed_month_revenue(orders, payments), mart)


def marts_before(spark: SparkSession, base_dir: str, moment: dt.datetime | None) -> dict[str, tuple[str, DataFrame]]:
    """Key and rows of the customers and orders marts from what landed before ``moment`` (NULL: from everything)."""
    landed = [read_landed(spark, base_dir, name) for name in ("shop_customers", "shop_orders", "shop_payments")]
    if moment is not None:
        landed = [df.where(F.col("loaded_at") < F.lit(moment.isoformat(" ")).cast("timestamp_ntz")) for df in landed]
    customers, orders, payments = landed
    mart = marts.orders_mart(staging.stage_orders(orders), staging.stage_payments(payments))
    return {"customers": ("customer_id", marts.customers_mart(staging.stage_customers(customers), mart)), "orders": ("order_id", mart)}


def compare_shop_builds(spark: SparkSession, base_dir: str, moment: dt.datetime | None = None) -> DataFrame:
    """Compare the marts as they were before ``moment`` with those of today, per table and column.

    By default ``moment`` is the start of the month of the latest order.
    """
    if moment is None:
        last = read_landed(spark, base_dir, "shop_orders").agg(F.max("order_date")).first()[0]
        moment = dt.datetime(last.year, last.month, 1) if last else dt.datetime.min
    earlier, later = marts_before(spark, base_dir, moment), marts_before(spark, base_dir, None)
    reports = [history.compare_tables(rows, later[table][1], key, table) for table, (key, rows) in earlier.items()]
    return reports[0].union(reports[1])


def monthly_revenue_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's change in revenue by new, returned, growing, shrinking and lapsed customers."""
    st = staged_tables(spark, base_dir)
    return history.revenue_bridge(marts.orders_mart(st.orders, st.payments), st.customers)


def reorder_likelihood(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per customer the probability of an order in the 90 days after ``as_of``.

    By default ``as_of`` lies 90 days before the latest order, so the estimates can be compared with what happened.
    """
    st = staged_tables(spark, base_dir)
    orders = st.orders.join(st.customers.select("customer_id"), "customer_id", "left_semi")
    if as_of is None:
        last = orders.agg(F.max("order_date")).first()[0]
        as_of = (last or dt.date(1970, 4, 1)) - dt.timedelta(reorders.HORIZON_DAYS)
    return reorders.reorder_likelihood(orders, as_of)


ORDER_STATUS_HISTORY_SQL = """
with once as (select distinct id, status, loaded_at from shop_orders),
marked as (
    select *, case when row_number() over w = 1 or status is distinct from lag(status) over w then 1 else 0 end as starts
    from once window w as (partition by id order by loaded_at)
)
select id as order_id, status, loaded_at as valid_from, lead(loaded_at) over w as valid_to,
       lead(loaded_at) over w is null as is_current
from marked where starts = 1 window w as (partition by id order by loaded_at)
"""

# the marts of every month's close, worked out month by month
RESTATED_MONTHLY_REVENUE_SQL = """
with months as (
    select distinct cast(date_trunc('month', order_date) as date) as order_month from shop_orders
),
closes as (
    select order_month, cast(order_month + interval 1 month as timestamp) as close from months
    union all select order_month, timestamp '9999-01-01' from months
),
o as (
    select c.order_month, c.close, s.id, s.order_date,
           row_number() over (partition by c.order_month, c.close, s.id order by s.loaded_at desc) as r
    from closes c join shop_orders s on s.loaded_at < c.close
),
p as (
    select c.order_month, c.close, s.id, s.order_id, s.amount,
           row_number() over (partition by c.order_month, c.close, s.id order by s.loaded_at desc) as r
    from closes c join shop_payments s on s.loaded_at < c.close
),
paid as (select order_month, close, order_id, sum(amount) as cents from p where r = 1 group by all),
views as (
    select o.order_month, o.close, count(*) as orders, cast(sum(paid.cents) as decimal(38,0)) * 0.01 as revenue
    from o left join paid on paid.order_month = o.order_month and paid.close = o.close and paid.order_id = o.id
    where o.r = 1 and cast(date_trunc('month', o.order_date) as date) = o.order_month
    group by o.order_month, o.close
)
select order_month,
       cast(coalesce(sum(orders) filter (where year(close) < 9999), 0) as bigint) as closed_orders,
       cast(coalesce(sum(orders) filter (where year(close) = 9999), 0) as bigint) as current_orders,
       sum(revenue) filter (where year(close) < 9999) as closed_revenue,
       sum(revenue) filter (where year(close) = 9999) as current_revenue,
       coalesce(sum(revenue) filter (where year(close) = 9999), 0)
         - coalesce(sum(revenue) filter (where year(close) < 9999), 0) as restatement
from views group by order_month
"""
