"""Corrected payments and erased names in stored tables."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright.operators import marts, staging
from martwright.plans import corrections, erasure
from martwright.sources.buckets import read_bucketed
from martwright.sources.landed import SCHEMAS, read_landed
from martwright.sources.tables import TableStore

from .conftest import data_dir
from .shop_rows import T0, landed_frames


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def landed(spark):
    return [read_landed(spark, data_dir("odd"), n) for n in ("shop_customers", "shop_orders", "shop_payments")]


def test_corrections_in_any_order_give_the_marts_of_the_valid_payments(spark, scratch_dir, landed):
    customers, orders, payments = landed
    fixed = read_landed(spark, data_dir("odd"), "payment_corrections")
    late = F.col("loaded_at") > F.lit("2020-01-01").cast("timestamp_ntz")
    corrections.store_correctable_marts(spark, scratch_dir, customers, orders, payments, buckets=4)
    first = corrections.apply_corrections(spark, scratch_dir, fixed.where(late))
    second = corrections.apply_corrections(spark, scratch_dir, fixed.where(~late))
    assert first.count() > 0 and second.count() > 0
    stored = [rows(read_bucketed(spark, f"{scratch_dir}/{t}")) for t in ("orders", "customers")]

    outdated = fixed.select("id", "loaded_at").distinct()
    valid = payments.join(outdated, ["id", "loaded_at"], "left_anti").unionByName(fixed)
    orders_mart = marts.orders_mart(staging.stage_orders(orders), staging.stage_payments(valid))
    assert stored == [rows(orders_mart), rows(marts.customers_mart(staging.stage_customers(customers), orders_mart))]
    assert corrections.apply_corrections(spark, scratch_dir, fixed).isEmpty()
    assert stored == [rows(read_bucketed(spark, f"{scratch_dir}/{t}")) for t in ("orders", "customers")]


def test_moved_and_voided_payments(spark, scratch_dir):
    shop = landed_frames(spark, [(1, "A", "B"), (2, "C", "D")], [
        (10, 1, "2018-01-01", "placed", [("coupon", 1000)]),
        (11, 2, "2018-01-02", "placed", [("coupon", 500), ("gift_card", 100)])])
    corrections.store_correctable_marts(spark, scratch_dir, *shop, buckets=2)
    ids = {r["amount"]: r["id"] for r in shop[2].collect()}
    # made up for the test: one payment moves, one changes its method at the moment it landed, one is new and of no order
    fixed = spark.createDataFrame([(ids[1000], 11, "coupon", 1000, T0), (ids[100], 11, "coupon", 100, T0), (999, None, "coupon", 7, T0)],
                                  SCHEMAS["payment_corrections"])
    got = {r["order_id"]: (r["amount_before"], r["amount_after"]) for r in corrections.apply_corrections(spark, scratch_dir, fixed).collect()}
    assert got == {10: (10, None), 11: (6, 16)}
    worth = {r["customer_id"]: r["customer_lifetime_value"] for r in read_bucketed(spark, f"{scratch_dir}/customers").collect()}
    assert worth == {1: None, 2: 16}


def store_names(spark, root, customers):
    store = TableStore(spark, root, "shop")
    store.write("raw_customers", customers)
    store.write("stg_customers", staging.stage_customers(customers))
    store.write("customers", store.read("stg_customers").withColumn("number_of_orders", F.lit(1)))
    return store


def test_no_file_keeps_an_erased_name(spark, scratch_dir, landed):
    customers, requests = landed[0], read_landed(spark, data_dir("odd"), "erasure_requests")
    asked = {r[0] for r in requests.select("customer_id").collect()} - {None}
    store = store_names(spark, scratch_dir, customers)
    store.write("stg_customers", staging.stage_customers(customers))  # replaces a version with names
    audit = erasure.erase_names(store, requests).collect()
    assert {r["customer_id"] for r in audit} == asked and len(audit) == len(asked)
    assert sum(r["landed_rows"] for r in audit) == customers.where(F.col("id").isin(asked)).count() > 0

    for name, key in erasure.NAMED_TABLES.items():
        files = glob.glob(f"{scratch_dir}/shop/{name}/**/*.parquet", recursive=True)
        stored = [r for f in files for r in pq.read_table(f).to_pylist()]
        assert len(stored) == store.read(name).count()
        assert all(r["first_name"] is None and r["last_name"] is None for r in stored if r[key] in asked)
    others = ~F.coalesce(F.col("id").isin(asked), F.lit(False))
    assert rows(store.read("raw_customers").where(others)) == rows(customers.where(others))
    assert rows(staging.stage_customers(store.read("raw_customers"))) == rows(store.read("stg_customers"))
    again = erasure.erase_names(store, requests)
    assert again.agg(F.sum("named_rows")).first()[0] == 0


def test_versions_of_earlier_runs_are_reported_not_removed(spark, scratch_dir, landed):
    requests = read_landed(spark, data_dir("odd"), "erasure_requests")
    old = store_names(spark, scratch_dir, landed[0])
    folder = old._find(["customers"])["customers"].path
    with pytest.raises(erasure.NamesRemainError, match=folder):
        erasure.erase_names(TableStore(spark, scratch_dir, "shop"), requests)
    assert spark.read.parquet(folder).count() > 0
