"""Sketch-based reports stay within their error bounds of the exact ones."""

import pytest
from pyspark.sql import functions as F

from martwright.operators import analytics
from martwright.plans import shop

from .conftest import data_dir

EXACT_COLUMNS = ["total_orders", "total_revenue", "avg_order_value", "order_value_stddev", "min_order_value",
                 "max_order_value", "orders_with_increased_value", "avg_rolling_amount",
                 "avg_customer_lifespan_days", "avg_daily_value_rate", "avg_days_between_orders",
                 "new_customers_30_days", "customers_30_90_days", "customers_90_plus_days",
                 "monthly_total_revenue", "revenue_share_by_segment"]
KEYS = ["order_month", "frequency_segment", "value_segment"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approximate_report_bounds(spark, sf):
    customers, orders = shop._marts(spark, data_dir(sf))
    exact = {tuple(r[k] for k in KEYS): r for r in analytics.customer_analytics(customers, orders).collect()}
    approx = {tuple(r[k] for k in KEYS): r for r in
              analytics.customer_analytics(customers, orders, approx=True).collect()}
    assert exact.keys() == approx.keys()
    amounts = analytics.order_trends(orders).join(analytics.customer_segments(customers), "customer_id") \
        .where(F.col("amount").isNotNull()) \
        .groupBy(F.trunc("order_date", "month").alias("order_month"), "frequency_segment", "value_segment") \
        .agg(F.sort_array(F.collect_list(F.col("amount").cast("double"))).alias("values")).collect()
    values = {tuple(r[k] for k in KEYS): r["values"] for r in amounts}
    for key, e in exact.items():
        a = approx[key]
        for col in EXACT_COLUMNS:
            if isinstance(e[col], float):
                assert a[col] == pytest.approx(e[col], rel=1e-9, nan_ok=True), col
            else:
                assert a[col] == e[col], col
        assert abs(a["unique_customers"] - e["unique_customers"]) <= 0.05 * e["unique_customers"]
        vals = values.get(key, [])
        if not vals:
            assert a["median_order_value"] is None
            continue
        n, middle = len(vals), (len(vals) - 1) / 2
        ranks = [i for i, v in enumerate(vals) if abs(v - a["median_order_value"]) < 1e-9]
        assert ranks and min(abs(i - middle) for i in ranks) <= 0.01 * n + 0.5
