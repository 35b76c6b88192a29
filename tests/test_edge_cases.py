"""Edge cases of the marts and the report, on small built rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright.functions import frequency_segment, value_segment
from martwright.operators import analytics, marts, staging
from martwright.sources.landed import SCHEMAS

from .shop_rows import T0, landed_frames


def build(spark, customers, orders, extra_payments=()):
    c, o, p = landed_frames(spark, customers, orders, extra_payments)
    om = marts.orders_mart(staging.stage_orders(o), staging.stage_payments(p))
    return marts.customers_mart(staging.stage_customers(c), om), om, p


def test_unpaid_order_orphan_payment_unknown_customer_unlisted_method(spark):
    customers = [(1, "A", "B")]
    orders = [(10, 1, "2018-01-05", "completed", []),                     # unpaid
              (11, 99, "2018-01-06", "placed", [("credit_card", 500)]),    # unknown customer
              (12, 1, "2018-01-07", "shipped", [("voucher", 700), ("coupon", 1050)])]
    orphan = [(900, 12345, "credit_card", 111, T0)]
    cm, om, _ = build(spark, customers, orders, orphan)
    rows = {r["order_id"]: r for r in om.collect()}
    assert all(rows[10][c] is None for c in ("credit_card_amount", "coupon_amount", "bank_transfer_amount",
                                              "gift_card_amount", "amount"))
    assert 11 in rows and 12345 not in rows
    assert rows[12]["amount"] == Decimal("17.50") and rows[12]["coupon_amount"] == Decimal("10.50")
    assert rows[12]["credit_card_amount"] == Decimal("0.00")
    cust = cm.collect()
    assert len(cust) == 1 and cust[0]["number_of_orders"] == 2
    assert cust[0]["customer_lifetime_value"] == Decimal("17.50")
    report = analytics.customer_analytics(cm, om).collect()
    assert sum(r["total_orders"] for r in report) == 2   # the unknown customer's order is dropped


def test_same_day_orders_give_zero_lifespan(spark):
    cm, _, _ = build(spark, [(1, "A", "B")],
                     [(1, 1, "2018-01-01", "completed", [("coupon", 100)]),
                      (2, 1, "2018-01-01", "completed", [("coupon", 100)])])
    r = analytics.customer_lifetime_analysis(cm).first()
    assert r["customer_lifespan_days"] == 0 and r["daily_value_rate"] is None
    assert r["avg_days_between_orders"] == 0.0


@pytest.mark.parametrize("n,label", [(1, "One Time"), (2, "Low Frequency"), (4, "Low Frequency"),
                                     (5, "Medium Frequency"), (9, "Medium Frequency"),
                                     (10, "High Frequency"), (None, "One Time")])
def test_frequency_bounds(spark, n, label):
    df = spark.createDataFrame([(n,)], "n bigint")
    assert df.select(frequency_segment("n")).first()[0] == label


@pytest.mark.parametrize("v,label", [("49.99", "Minimal Value"), ("50.00", "Low Value"),
                                     ("99.99", "Low Value"), ("100.00", "Medium Value"),
                                     ("199.99", "Medium Value"), ("200.00", "High Value"),
                                     (None, "Minimal Value")])
def test_value_bounds(spark, v, label):
    df = spark.createDataFrame([(Decimal(v) if v else None,)], "v decimal(28,2)")
    assert df.select(value_segment("v")).first()[0] == label


def test_lifespan_bands(spark):
    start = dt.date(2018, 1, 1)
    customers, orders = [], []
    for cid, span in [(1, 30), (2, 31), (3, 90), (4, 91)]:
        customers.append((cid, "X", "Y"))
        orders.append((cid * 10, cid, start.isoformat(), "completed", [("coupon", 100)]))
        orders.append((cid * 10 + 1, cid, (start + dt.timedelta(days=span)).isoformat(), "completed",
                       [("coupon", 100)]))
    cm, _, _ = build(spark, customers, orders)
    prof = analytics.segment_lifetime_profile(analytics.customer_lifetime_analysis(cm)).first()
    assert (prof["new_customers_30_days"], prof["customers_30_90_days"], prof["customers_90_plus_days"]) == (1, 2, 1)


def test_equal_amounts_are_not_an_increase(spark):
    _, om, _ = build(spark, [(1, "A", "B")],
                     [(1, 1, "2018-01-01", "completed", [("coupon", 100)]),
                      (2, 1, "2018-01-02", "completed", [("coupon", 100)])])
    assert [r["increased"] for r in analytics.order_trends(om).orderBy("order_id").collect()] == [0, 0]


def test_month_without_revenue_has_null_share(spark):
    cm, om, _ = build(spark, [(1, "A", "B")],
                      [(1, 1, "2018-01-01", "completed", [("coupon", 0)])])
    r = analytics.customer_analytics(cm, om).first()
    assert float(r["monthly_total_revenue"]) == 0 and r["revenue_share_by_segment"] is None


def test_latest_version_wins(spark):
    rows = [(1, 7, dt.date(2018, 1, 1), "placed", dt.datetime(2018, 1, 1)),
            (1, 7, dt.date(2018, 1, 1), "placed", dt.datetime(2018, 1, 1)),     # re-delivery
            (1, 8, dt.date(2018, 1, 3), "Shipped ", dt.datetime(2018, 2, 1))]   # later correction
    df = spark.createDataFrame(rows, SCHEMAS["shop_orders"])
    out = staging.stage_orders(df).collect()
    assert len(out) == 1 and (out[0]["customer_id"], out[0]["status"]) == (8, "Shipped ")


def test_payments_cents_to_currency(spark):
    rows = [(1, 1, "coupon", 1050, T0), (2, 1, "coupon", -300, T0), (3, 1, "coupon", None, T0)]
    out = {r["payment_id"]: r["amount"] for r in
           staging.stage_payments(spark.createDataFrame(rows, SCHEMAS["shop_payments"])).collect()}
    assert out == {1: Decimal("10.50"), 2: Decimal("-3.00"), 3: None}
