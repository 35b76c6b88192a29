"""Stored tables, seed files, the daily build, resumes and upserts."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from martwright.operators import marts, staging
from martwright.plans import build, upsert
from martwright.sources import buckets
from martwright.sources.landed import SCHEMAS
from martwright.sources.seeds import SeedLoadError, load_seed, read_seed
from martwright.sources.tables import TableStore

from .conftest import data_dir
from .shop_rows import T0, landed_frames


def test_unpublished_versions_are_never_read(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, "t")
    store.write("a", spark.range(3))
    spark.range(100).write.parquet(f"{store.root}/a/v_unfinished")      # a stopped write
    fresh = TableStore(spark, scratch_dir, "t")
    assert fresh.read("a").count() == 3
    assert [p.rsplit("/", 1)[-1] for p in fresh.unpublished("a")] == ["v_unfinished"]
    store.write("a", spark.range(5), build_id="b1")
    assert TableStore(spark, scratch_dir, "t").read("a").count() == 5
    assert TableStore(spark, scratch_dir, "t").has_commit("a", "b1")


# made-up customer rows for the test, with quoting, spaces, Unicode, empty text and NULLs
SEED_TEXT = ('id,first_name,last_name,loaded_at\n'
             '1,"Zoë ","O""Brien, Jr",2020-01-02 03:04:05.000006\n'
             '2,,"",2020-01-02 03:04:05.000000\n'
             '3,  ana,ŁUKASZ,2021-12-31 23:59:59.999999\n')


def test_seed_load_keeps_values(spark, scratch_dir):
    path = os.path.join(scratch_dir, "customers.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(SEED_TEXT)
    rows = {r["id"]: r for r in read_seed(spark, path, SCHEMAS["shop_customers"]).collect()}
    assert rows[1]["first_name"] == "Zoë " and rows[1]["last_name"] == 'O"Brien, Jr'
    assert rows[1]["loaded_at"] == dt.datetime(2020, 1, 2, 3, 4, 5, 6)
    assert rows[2]["first_name"] is None and rows[2]["last_name"] == ""
    assert rows[3]["first_name"] == "  ana"


@pytest.mark.parametrize("bad_line", ["4,a,b\n", "x,a,b,2020-01-02 03:04:05.000000\n",
                                      "5,a,b,not a time\n", "6,a,b,2020-01-02 03:04:05.000000,extra\n"])
def test_seed_load_fails_naming_the_file(spark, scratch_dir, bad_line):
    path = os.path.join(scratch_dir, "bad_customers.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(SEED_TEXT + bad_line)
    with pytest.raises(SeedLoadError, match="bad_customers.csv"):
        load_seed(spark, path, SCHEMAS["shop_customers"], TableStore(spark, scratch_dir, "raw"), "raw_customers")


def test_seed_values_may_hold_line_breaks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "broken_lines.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(SEED_TEXT + '4,"two\nlines","and\r\nmore",2020-01-02 03:04:05.000000\n')
    store = TableStore(spark, scratch_dir, "raw")
    load_seed(spark, path, SCHEMAS["shop_customers"], store, "raw_customers")
    row = store.read("raw_customers").where("id = 4").first()
    assert (row["first_name"], row["last_name"]) == ("two\nlines", "and\r\nmore")
    assert store.read("raw_customers").count() == 4


def test_seeds_without_line_breaks_are_read_in_many_tasks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "long.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("id,first_name,last_name,loaded_at\r\n")
        fh.writelines(f'{i},"a ""b"", c",{"x" * 50},2020-01-02 03:04:05.000000\r\n' for i in range(20_000))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 200_000)
    try:
        df = read_seed(spark, path, SCHEMAS["shop_customers"])
        assert df.rdd.getNumPartitions() > 3
        assert df.distinct().count() == 20_000 and df.where("""first_name = 'a "b", c'""").count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", 256 * 1024 * 1024)


def test_build_then_resume_equals_clean_run(spark, scratch_dir):
    base = data_dir("sf0.001")
    clean = build.run_shop_build(spark, base, scratch_dir, namespace="clean").tables.collect()
    build.run_shop_build(spark, base, scratch_dir, namespace="stopped", build_id="b",
                         tables=("stg_customers", "stg_orders"))
    resumed = build.resume_shop_build(spark, base, "b", scratch_dir, namespace="stopped")
    assert resumed.skipped == ["stg_customers", "stg_orders"]
    assert resumed.tables.collect() == clean
    a = TableStore(spark, scratch_dir, "clean").read("customer_analytics")
    b = TableStore(spark, scratch_dir, "stopped").read("customer_analytics")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert sum(r["checks"] for r in clean) == 31


def test_stop_on_failure_raises_and_keeps_written_tables(spark, scratch_dir):
    base = data_dir("sf0.001")
    with pytest.raises(Exception, match="failed"):
        build.run_shop_build(spark, base, scratch_dir, namespace="strict", stop_on_failure=True)
    assert TableStore(spark, scratch_dir, "strict").read("stg_customers").count() > 0


def test_upsert_moves_order_between_customers(spark, scratch_dir):
    later = dt.datetime(2018, 6, 1)
    customers = [(1, "A", "B"), (2, "C", "D")]
    orders = [(10, 1, "2018-01-01", "placed", [("coupon", 1000)]),
              (11, 2, "2018-01-02", "placed", [("coupon", 500)])]
    c, o, p = landed_frames(spark, customers, orders)
    path = f"{scratch_dir}/customers_mart"
    upsert.build_customers_mart_at(spark, path, c, o, p, buckets=4)
    # order 10 moves to customer 2, order 11 gains a payment, customer 3 appears
    o2 = o.unionByName(spark.createDataFrame([(10, 2, dt.date(2018, 1, 1), "shipped", later)],
                                             SCHEMAS["shop_orders"]))
    p2 = p.unionByName(spark.createDataFrame([(50, 11, "gift_card", 250, later)], SCHEMAS["shop_payments"]))
    c2 = c.unionByName(spark.createDataFrame([(3, "E", "F", later)], SCHEMAS["shop_customers"]))
    got = {r["customer_id"]: r for r in
           upsert.upsert_customers_mart(spark, path, c2, o2, p2, T0).collect()}
    want = {r["customer_id"]: r for r in marts.customers_mart(
        staging.stage_customers(c2),
        marts.orders_mart(staging.stage_orders(o2), staging.stage_payments(p2))).collect()}
    assert got == want and got[1]["number_of_orders"] is None and got[2]["number_of_orders"] == 2


def test_upsert_orders_in_two_steps(spark, scratch_dir):
    base = data_dir("sf0.001")
    orders = spark.read.parquet(f"{base}/shop_orders.parquet")
    payments = spark.read.parquet(f"{base}/shop_payments.parquet")
    t1, t2 = dt.datetime(2019, 6, 1), dt.datetime(2020, 6, 1)
    def cut(df, t):
        return df.where(F.col("loaded_at") <= upsert.ntz(t))
    path = f"{scratch_dir}/orders_mart"
    upsert.build_orders_mart_at(spark, path, cut(orders, t1), cut(payments, t1), buckets=4)
    upsert.upsert_orders_mart(spark, path, cut(orders, t2), cut(payments, t2), t1)
    got = upsert.upsert_orders_mart(spark, path, orders, payments, t2)
    want = marts.orders_mart(staging.stage_orders(orders), staging.stage_payments(payments))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_twice_leaves_the_same_tables(spark, scratch_dir):
    from martwright.plans import shop
    base = data_dir("sf0.001")
    first = shop.stage_shop_tables(spark, base, scratch_dir).collect()
    tables = {t: TableStore(spark, scratch_dir, "shop").read(t) for t in ("stg_customers", "stg_orders",
                                                                          "stg_payments")}
    snap = {t: sorted(df.collect()) for t, df in tables.items()}
    second = shop.stage_shop_tables(spark, base, scratch_dir).collect()
    assert first == second
    for t in snap:
        assert sorted(TableStore(spark, scratch_dir, "shop").read(t).collect()) == snap[t]
    a = build.run_shop_build(spark, base, scratch_dir, namespace="twice").tables.collect()
    before = sorted(TableStore(spark, scratch_dir, "twice").read("group_scores").collect())
    b = build.run_shop_build(spark, base, scratch_dir, namespace="twice").tables.collect()
    assert a == b
    assert sorted(TableStore(spark, scratch_dir, "twice").read("group_scores").collect()) == before


def test_merges_follow_the_stored_bucket_count(spark, scratch_dir):
    path = f"{scratch_dir}/bucketed"
    df = spark.createDataFrame([(i, i * 10) for i in range(50)], "k long, v long")
    buckets.write_bucketed(df, path, "k", buckets=4)
    assert buckets.stored_layout(spark, path) == (["k"], 4)
    fresh = spark.createDataFrame([(3, -1), (77, 770)], "k long, v long")
    buckets.merge_into_buckets(spark, path, fresh, fresh.select("k"), "k")
    got = {r["k"]: r["v"] for r in buckets.read_bucketed(spark, path).collect()}
    assert len(got) == 51 and got[3] == -1 and got[77] == 770
    assert buckets.read_bucketed(spark, path).count() == 51
    with pytest.raises(ValueError):
        buckets.merge_into_buckets(spark, path, fresh.withColumnRenamed("k", "j"),
                                   fresh.select(F.col("k").alias("j")), "j")


def test_keys_without_fresh_rows_leave_their_bucket_empty(spark, scratch_dir):
    path = f"{scratch_dir}/emptied"
    df = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k long, v string")
    buckets.write_bucketed(df, path, "k", buckets=64)
    buckets.merge_into_buckets(spark, path, df.limit(0), spark.createDataFrame([(1,), (None,)], "k long"), "k")
    assert [tuple(r) for r in buckets.read_bucketed(spark, path).collect()] == [(2, "b")]
    buckets.merge_into_buckets(spark, path, df.limit(0), df, "k")
    assert buckets.read_bucketed(spark, path).count() == 0


def test_a_merge_that_stops_before_publishing_changes_nothing(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/stopped"
    df = spark.createDataFrame([(i, 0) for i in range(20)], "k long, v int")
    buckets.write_bucketed(df, path, "k", buckets=4)
    fresh = df.where("k < 10").withColumn("v", F.lit(1))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(buckets, "_publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            buckets.merge_into_buckets(spark, path, fresh, fresh, "k")
    assert sorted(buckets.read_bucketed(spark, path).collect()) == sorted(df.collect())
    buckets.merge_into_buckets(spark, path, fresh, fresh, "k")
    assert buckets.read_bucketed(spark, path).agg(F.sum("v"), F.count("*")).first()[:] == (10, 20)


def test_writers_side_by_side_lose_no_table(spark, scratch_dir):
    def write(i):
        store = TableStore(spark, scratch_dir, "shared")
        for k in range(4):
            store.write(f"t{i}_{k}", spark.range(i * 10 + k))

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(write, range(6)))
    store = TableStore(spark, scratch_dir, "shared")
    assert {r["table_name"]: r["rows"] for r in store.published().collect()} == \
        {f"t{i}_{k}": i * 10 + k for i in range(6) for k in range(4)}
