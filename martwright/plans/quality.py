"""Quality jobs: checks of the landed, staged and mart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import ORDER_STATUSES, PAYMENT_METHODS
from martwright.operators import marts, quality
from martwright.operators.rollups import union_all
from martwright.plans.shop import SHOP_NAMESPACE, staged_tables
from martwright.plans.shop_sql import MART_CTES, STAGING_CTES, _with
from martwright.sources.landed import KEYS, read_landed
from martwright.sources.tables import TableStore

ORDERS_NOT_NULL = ["customer_id", "amount"] + [f"{m}_amount" for m in PAYMENT_METHODS]


def check_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key values seen on two or more rows of each landed shop table."""
    parts = []
    for table in ("shop_customers", "shop_orders", "shop_payments"):
        dupes = quality.check_unique(read_landed(spark, base_dir, table), KEYS[table])
        parts.append(dupes.select(F.lit(table).alias("table_name"),
                                  F.col(KEYS[table]).alias("key_value"), "rows"))
    return union_all(parts)


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """(order_id, column_name) of every forbidden NULL cell of the orders mart."""
    st = staged_tables(spark, base_dir)
    return quality.check_not_null(marts.orders_mart(st.orders, st.payments), "order_id", ORDERS_NOT_NULL)


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged statuses and payment methods outside their lists, with row counts."""
    st = staged_tables(spark, base_dir)
    status = quality.check_accepted_values(st.orders, "status", ORDER_STATUSES).select(
        F.lit("stg_orders").alias("table_name"), F.lit("status").alias("column_name"),
        F.col("status").alias("value"), "rows")
    method = quality.check_accepted_values(st.payments, "payment_method", PAYMENT_METHODS).select(
        F.lit("stg_payments").alias("table_name"), F.lit("payment_method").alias("column_name"),
        F.col("payment_method").alias("value"), "rows")
    return status.unionByName(method)


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged orders whose non-NULL customer is not a staged customer."""
    st = staged_tables(spark, base_dir)
    return quality.check_relationships(st.orders, "customer_id", st.customers, "customer_id") \
        .select("order_id", "customer_id")


def quarantine_invalid_orders(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write valid orders and the quarantine; return the quarantined orders."""
    st = staged_tables(spark, base_dir)
    store = TableStore(spark, root, SHOP_NAMESPACE)
    flagged = quality.quarantine_reasons(st.orders, st.customers)
    store.write("valid_orders", flagged.where(F.col("reason").isNull()).drop("reason"))
    store.write("quarantined_orders", flagged.where(F.col("reason").isNotNull()))
    return store.read("quarantined_orders").select(
        "order_id", "customer_id", "order_date", "status", "reason")


def landing_duplicates_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed table: rows, distinct keys, exact repeats, keys with versions."""
    parts = []
    for table in ("shop_customers", "shop_orders", "shop_payments", "feed_payloads", "task_records"):
        stats = quality.landing_duplicates(read_landed(spark, base_dir, table), KEYS[table])
        parts.append(stats.select(F.lit(table).alias("table_name"), "*"))
    return union_all(parts)


def metric_source_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.metric_source_freshness(read_landed(spark, base_dir, "metric_sources"))


CHECK_UNIQUE_KEYS_SQL = """
select 'shop_customers' as table_name, id as key_value, count(*) as rows
from shop_customers where id is not null group by id having count(*) > 1
union all
select 'shop_orders', id, count(*) from shop_orders where id is not null group by id having count(*) > 1
union all
select 'shop_payments', id, count(*) from shop_payments where id is not null group by id having count(*) > 1
"""

LANDING_DUPLICATES_REPORT_SQL = "\nunion all\n".join(
    f"""select '{t}' as table_name, count(*) as rows, count(distinct {k}) as distinct_keys,
       count(*) - (select count(*) from (select distinct * from {t})) as repeated_rows,
       (select count(*) from (select {k} from (select distinct * from {t}) group by {k}
                              having count(*) > 1)) as versioned_keys
from {t}""" for t, k in [("shop_customers", "id"), ("shop_orders", "id"), ("shop_payments", "id"),
                         ("feed_payloads", "payload_id"), ("task_records", "record_id")])

METRIC_SOURCE_FRESHNESS_SQL = """
select domain, source_no, count(*) as rows, count(distinct id) as distinct_ids,
       max(created_at) as latest_created_at, max(updated_at) as latest_updated_at,
       count(case when value_1 is null or value_2 is null or value_3 is null
                       or value_4 is null or value_5 is null then 1 end) as rows_missing_values
from metric_sources group by domain, source_no
"""

CHECK_NOT_NULL_SQL = _with(MART_CTES, "\nunion all\n".join(
    f"select order_id, '{c}' as column_name from orders_mart where {c} is null"
    for c in ORDERS_NOT_NULL))

CHECK_ACCEPTED_VALUES_SQL = _with(STAGING_CTES, """
select 'stg_orders' as table_name, 'status' as column_name, status as value, count(*) as rows
from stg_orders
where status is not null
  and status not in ('placed', 'shipped', 'completed', 'return_pending', 'returned')
group by status
union all
select 'stg_payments', 'payment_method', payment_method, count(*)
from stg_payments
where payment_method is not null
  and payment_method not in ('credit_card', 'coupon', 'bank_transfer', 'gift_card')
group by payment_method
""")

CHECK_RELATIONSHIPS_SQL = _with(STAGING_CTES, """
select o.order_id, o.customer_id from stg_orders o
where o.customer_id is not null
  and not exists (select 1 from stg_customers c where c.customer_id = o.customer_id)
""")

QUARANTINE_INVALID_ORDERS_SQL = _with(STAGING_CTES, """
, flagged as (
    select o.order_id, o.customer_id, o.order_date, o.status,
           case when o.customer_id is null then 'null customer'
                when c.customer_id is null then 'unknown customer'
                when o.status is not null and o.status not in
                     ('placed', 'shipped', 'completed', 'return_pending', 'returned') then 'bad status'
           end as reason
    from stg_orders o left join stg_customers c on o.customer_id = c.customer_id
)
select * from flagged where reason is not null
""")
