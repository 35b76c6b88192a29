"""Hand-worked results on a five-customer example."""

import datetime as dt
from decimal import Decimal

import pytest

from martwright.operators import analytics, marts, staging

from .shop_rows import landed_frames


@pytest.fixture()
def example(spark):
    c, o, p = landed_frames(spark)
    orders = marts.orders_mart(staging.stage_orders(o), staging.stage_payments(p))
    customers = marts.customers_mart(staging.stage_customers(c), orders)
    return customers, orders


def test_customer_rows(example):
    customers, _ = example
    rows = {r["customer_id"]: r for r in analytics.customer_lifetime_analysis(customers).collect()}
    expected = {
        11: (2, Decimal("110.00"), "Low Frequency", "Medium Value", 30, 110 / 30, 30.0),
        12: (1, Decimal("12.50"), "One Time", "Minimal Value", 0, None, None),
        13: (2, Decimal("60.00"), "Low Frequency", "Low Value", 10, 6.0, 10.0),
        14: (5, Decimal("200.00"), "Medium Frequency", "High Value", 70, 200 / 70, 17.5),
        15: (None, None, "One Time", "Minimal Value", None, None, None),
    }
    for cid, (n, value, freq, seg, span, rate, gap) in expected.items():
        r = rows[cid]
        assert (r["number_of_orders"], r["customer_lifetime_value"]) == (n, value)
        assert (r["frequency_segment"], r["value_segment"], r["customer_lifespan_days"]) == (freq, seg, span)
        assert r["daily_value_rate"] == pytest.approx(rate) if rate is not None else r["daily_value_rate"] is None
        assert r["avg_days_between_orders"] == pytest.approx(gap) if gap is not None else \
            r["avg_days_between_orders"] is None


def test_order_payment_split(example):
    _, orders = example
    r = orders.where("order_id = 310").first()
    assert (r["credit_card_amount"], r["coupon_amount"], r["bank_transfer_amount"],
            r["gift_card_amount"], r["amount"]) == tuple(Decimal(x) for x in ("5", "7", "0", "9", "21"))


def test_trends_of_one_customer(example):
    _, orders = example
    rows = analytics.order_trends(orders, chunk_rows=1000).where("customer_id = 14") \
        .orderBy("order_sequence").collect()
    assert [float(r["amount"]) for r in rows] == [20, 40, 30, 50, 60]
    assert [r["rolling_avg_amount"] for r in rows] == pytest.approx([30, 35, 40, 45, 140 / 3])
    assert [r["increased"] for r in rows] == [0, 1, 0, 1, 1]
    assert rows[0]["previous_order_amount"] is None and rows[-1]["next_order_amount"] is None


def test_report_rows_of_one_segment_pair(example):
    customers, orders = example
    report = analytics.customer_analytics(customers, orders)
    rows = report.where("frequency_segment = 'Medium Frequency' and value_segment = 'High Value'").collect()
    assert [r["order_month"] for r in rows] == [dt.date(2019, 6, 1), dt.date(2019, 5, 1), dt.date(2019, 4, 1)]
    expected = [
        (1, 60, 60, None, 60, 1, 140 / 3, 60, 1.0),
        (2, 80, 40, 200**0.5, 40, 1, 42.5, 150, 80 / 150),
        (2, 60, 30, 200**0.5, 30, 1, 32.5, 172.5, 60 / 172.5),
    ]
    for r, (n, rev, mean, dev, med, inc, roll, total, share) in zip(rows, expected):
        assert r["unique_customers"] == 1 and r["total_orders"] == n
        assert float(r["total_revenue"]) == rev and r["avg_order_value"] == pytest.approx(mean)
        assert (r["order_value_stddev"] is None) if dev is None else \
            r["order_value_stddev"] == pytest.approx(dev, abs=1e-6)
        assert r["median_order_value"] == pytest.approx(med)
        assert r["orders_with_increased_value"] == inc
        assert r["avg_rolling_amount"] == pytest.approx(roll)
        assert float(r["monthly_total_revenue"]) == total
        assert r["revenue_share_by_segment"] == pytest.approx(share, abs=1e-6)
        assert r["avg_customer_lifespan_days"] == 70 and r["avg_daily_value_rate"] == pytest.approx(200 / 70)
        assert r["avg_days_between_orders"] == 17.5
        assert (r["new_customers_30_days"], r["customers_30_90_days"], r["customers_90_plus_days"]) == (0, 1, 0)


def test_report_is_sorted(example):
    customers, orders = example
    rows = analytics.customer_analytics(customers, orders).collect()
    keys = [(r["order_month"], r["frequency_segment"], r["value_segment"]) for r in rows]
    assert keys == sorted(keys, key=lambda k: (-k[0].toordinal(), k[1], k[2]))
