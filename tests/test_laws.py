"""Laws the reports obey on the sf0.01 and odd tables."""

import pytest
from pyspark.sql import functions as F

from martwright.functions import PAYMENT_METHODS
from martwright.operators import analytics
from martwright.plans import records, shop

from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def marts(spark, request):
    base = data_dir(request.param)
    customers, orders = shop._marts(spark, base)
    return base, customers, orders


def test_shares_add_to_one(marts):
    _, customers, orders = marts
    report = analytics.customer_analytics(customers, orders)
    months = report.groupBy("order_month").agg(
        F.sum("revenue_share_by_segment").alias("s"), F.min("total_revenue").alias("lo"),
        F.count_if(F.col("total_revenue").isNull()).alias("nulls"),
        F.first("monthly_total_revenue").alias("t")).collect()
    for m in months:
        if m["t"] is not None and m["t"] > 0 and m["nulls"] == 0:
            assert m["s"] == pytest.approx(1.0)


def test_method_columns_add_to_amount(spark, marts):
    base, _, _ = marts
    payments = shop.stage_payments(spark, base)
    clean = payments.groupBy("order_id").agg(
        F.bool_and(F.coalesce(F.col("payment_method").isin(*PAYMENT_METHODS), F.lit(False))
                   & F.col("amount").isNotNull()).alias("ok"))
    mart = shop.build_orders_mart(spark, base).join(clean.where("ok"), "order_id", "left_semi")
    total = sum(F.col(f"{m}_amount") for m in PAYMENT_METHODS)
    assert mart.where(total != F.col("amount")).count() == 0
    assert mart.count() > 0


def test_same_report_at_any_partition_count(spark, marts):
    _, customers, orders = marts
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = analytics.customer_analytics(customers, orders, chunk_rows=50).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = analytics.customer_analytics(customers, orders).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for k in x.asDict():
            if isinstance(x[k], float):
                assert x[k] == pytest.approx(y[k], rel=1e-9), k
            else:
                assert x[k] == y[k], k


def test_segment_history_laws(marts):
    _, customers, orders = marts
    hist = analytics.customer_segment_history(customers, orders)
    per_month = {r["month"]: r["n"] for r in hist.groupBy("month").agg(F.sum("customers").alias("n")).collect()}
    known = orders.join(customers.select("customer_id"), "customer_id")
    firsts = known.groupBy("customer_id").agg(F.trunc(F.min("order_date"), "month").alias("m"))
    for month, n in per_month.items():
        assert n == firsts.where(F.col("m") <= F.lit(month)).count()
    high = hist.where(F.col("frequency_segment") == "High Frequency").groupBy("month") \
        .agg(F.sum("customers").alias("n")).orderBy("month").collect()
    counts = [r["n"] for r in high]
    assert counts == sorted(counts)


def test_cohort_and_profile_laws(marts):
    _, customers, orders = marts
    cohorts = analytics.first_order_cohorts(customers, orders)
    assert cohorts.where(F.col("months_since") < 0).count() == 0
    assert cohorts.where((F.col("months_since") == 0)
                         & (F.col("active_customers") != F.col("cohort_size"))).count() == 0
    prof = analytics.segment_lifetime_profile(analytics.customer_lifetime_analysis(customers))
    bands = F.col("new_customers_30_days") + F.col("customers_30_90_days") + F.col("customers_90_plus_days")
    assert prof.where(bands > F.col("customers")).count() == 0
    assert prof.agg(F.sum("customers")).first()[0] == customers.count()


def test_status_breakdown_counts_every_order(spark, marts):
    base, _, orders = marts
    assert analytics.monthly_status_breakdown(orders).agg(F.sum("orders")).first()[0] == \
        shop.stage_orders(spark, base).count()


def test_summary_of_region_stats(spark, marts):
    base, _, _ = marts
    stats = records.region_run_stats(spark, base)
    s = records.region_run_summary(spark, base).first()
    assert s["total_regions"] == stats.count()
    assert s["total_records_processed"] == stats.agg(F.sum("processed_count")).first()[0]
    assert s["regions_processed"] == sorted(r["region"] for r in stats.collect())
