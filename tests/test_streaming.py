"""Streams stopped midway and restarted end where one batch run ends."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martwright.operators import marts, records, staging
from martwright.sources.buckets import read_bucketed
from martwright.sources.landed import SCHEMAS
from martwright.streaming import records as srec
from martwright.streaming import shop as sshop
from martwright.streaming.landing import run_to_end

from .conftest import data_dir


def land(df, column, landing, parts, first, last):
    cuts = df.select(F.percentile_approx(column, [i / parts for i in range(1, parts)], 1000)).first()[0]
    edges = [None] + sorted(set(cuts)) + [None]
    for i in range(first, last):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(column) > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (F.col(column) <= F.lit(edges[i + 1]))
        if i == len(edges) - 2:
            cond = cond | F.col(column).isNull()
        df.where(cond).coalesce(1).write.parquet(f"{landing}/slice_{i:03d}")
    return f"{landing}/*"


def test_orders_mart_and_daily_revenue_resume(spark, scratch_dir):
    base = data_dir("sf0.001")
    orders = spark.read.schema(SCHEMAS["shop_orders"]).parquet(f"{base}/shop_orders.parquet")
    payments = spark.read.schema(SCHEMAS["shop_payments"]).parquet(f"{base}/shop_payments.parquet")
    o_land, p_land = f"{scratch_dir}/landing/orders", f"{scratch_dir}/landing/payments"
    sshop.init_mart(spark, f"{scratch_dir}/mart", 4)
    sshop.init_daily_revenue(spark, f"{scratch_dir}/daily", 4)

    def run():
        run_to_end(sshop.orders_mart_stream(spark, f"{o_land}/*", f"{p_land}/*", f"{scratch_dir}/mart",
                                            f"{scratch_dir}/ck/mart", max_files_per_trigger=1))
        run_to_end(sshop.daily_revenue_stream(spark, f"{o_land}/*", f"{p_land}/*", f"{scratch_dir}/daily",
                                              f"{scratch_dir}/ck/daily", max_files_per_trigger=1))

    land(orders, "loaded_at", o_land, 4, 0, 2)
    land(payments, "loaded_at", p_land, 4, 0, 2)
    run()                                     # stops after the first half has landed
    land(orders, "loaded_at", o_land, 4, 2, 4)
    land(payments, "loaded_at", p_land, 4, 2, 4)
    run()                                     # restarts from its checkpoints

    want = marts.orders_mart(staging.stage_orders(orders), staging.stage_payments(payments))
    got = read_bucketed(spark, f"{scratch_dir}/mart")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    daily_want = want.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.count("amount").alias("paid_orders"),
        F.sum("amount").cast("decimal(38,2)").alias("revenue"))
    daily_got = sshop.read_daily_revenue(spark, f"{scratch_dir}/daily")
    assert daily_got.exceptAll(daily_want).count() == 0 and daily_want.exceptAll(daily_got).count() == 0


def test_orders_mart_follows_corrected_and_moved_payments(spark, scratch_dir):
    day = lambda d: dt.datetime(2019, 3, d)
    order = lambda i, d: (i, 7, dt.date(2019, 3, 1), "placed", day(d))
    batches = [  # made up for the test: (orders, payments) that land together
        ([], [(1, 100, "coupon", 100, day(1))]),
        ([order(100, 2), order(200, 2)], []),
        ([], [(1, 100, "coupon", 900, day(3)), (2, 200, "credit_card", 500, day(3))]),
        ([], [(2, 100, "credit_card", 500, day(4))]),
    ]
    o_land, p_land = f"{scratch_dir}/o", f"{scratch_dir}/p"
    sshop.init_mart(spark, f"{scratch_dir}/mart", 4)
    all_orders, all_payments = [], []
    for i, (orders, payments) in enumerate(batches):
        for rows, table, landing, so_far in ((orders, "shop_orders", o_land, all_orders),
                                             (payments, "shop_payments", p_land, all_payments)):
            so_far += rows
            if rows:
                spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{landing}/slice_{i}")
        run_to_end(sshop.orders_mart_stream(spark, f"{o_land}/*", f"{p_land}/*", f"{scratch_dir}/mart",
                                            f"{scratch_dir}/ck"))
        want = marts.orders_mart(staging.stage_orders(spark.createDataFrame(all_orders, SCHEMAS["shop_orders"])),
                                 staging.stage_payments(spark.createDataFrame(all_payments, SCHEMAS["shop_payments"])))
        assert sorted(map(str, read_bucketed(spark, f"{scratch_dir}/mart").collect())) == sorted(map(str, want.collect()))


def test_waiting_files_are_merged_once_and_a_stopped_merge_is_made_up_for(spark, scratch_dir, monkeypatch):
    day = lambda d: dt.datetime(2019, 3, d)
    # made up for the test: order i lands on day i, and its payment moves to the next order a day later
    orders = [(i, 7, dt.date(2019, 3, i), "placed", day(i)) for i in range(1, 7)]
    payments = [(i, i + moved, "coupon", 100 * i, day(i + moved)) for i in range(1, 7) for moved in (0, 1)]
    for i in range(1, 5):
        spark.createDataFrame(orders[i - 1:i], SCHEMAS["shop_orders"]).coalesce(1).write.parquet(f"{scratch_dir}/o/{i}")
        spark.createDataFrame(payments[2 * i - 2:2 * i], SCHEMAS["shop_payments"]).coalesce(1).write.parquet(f"{scratch_dir}/p/{i}")
    sshop.init_daily_revenue(spark, f"{scratch_dir}/out", 2)
    run = lambda: run_to_end(sshop.daily_revenue_stream(spark, f"{scratch_dir}/o/*", f"{scratch_dir}/p/*", f"{scratch_dir}/out",
                                                        f"{scratch_dir}/ck", max_files_per_trigger=1))
    merges, merge = [], sshop.merge_into_buckets

    def stop_once(spark, path, *rows):
        merges.append(path.rsplit("/", 1)[1])
        if len(merges) == 2:
            raise RuntimeError("stopped before the days are changed")
        merge(spark, path, *rows)

    monkeypatch.setattr(sshop, "merge_into_buckets", stop_once)
    with pytest.raises(Exception, match="stopped before"):
        run()
    assert merges == ["per_order", "per_day"]
    for i in (5, 6):
        spark.createDataFrame(orders[i - 1:i], SCHEMAS["shop_orders"]).coalesce(1).write.parquet(f"{scratch_dir}/o/{i}")
    run()
    assert merges[2:] == ["per_order", "per_day"] * 2  # the stopped one again, then both new files together
    got = {r["order_date"].day: (r["orders"], r["paid_orders"], r["revenue"]) for r in sshop.read_daily_revenue(spark, f"{scratch_dir}/out").collect()}
    assert got == {1: (1, 0, None), **{d: (1, 1, d - 1) for d in range(2, 6)}, 6: (1, 0, None)}


def test_orders_mart_takes_all_waiting_files_in_one_merge(spark, scratch_dir, monkeypatch):
    day = lambda d: dt.datetime(2019, 3, d)
    for i in range(1, 5):  # made up for the test
        spark.createDataFrame([(i, 7, dt.date(2019, 3, i), "placed", day(i))], SCHEMAS["shop_orders"]).coalesce(1).write.parquet(f"{scratch_dir}/o/{i}")
    spark.createDataFrame([(1, 2, "coupon", 300, day(1))], SCHEMAS["shop_payments"]).coalesce(1).write.parquet(f"{scratch_dir}/p/1")
    sshop.init_mart(spark, f"{scratch_dir}/mart", 2)
    merges, merge = [], sshop.merge_into_buckets
    monkeypatch.setattr(sshop, "merge_into_buckets", lambda *args: (merges.append(1), merge(*args)))
    run_to_end(sshop.orders_mart_stream(spark, f"{scratch_dir}/o/*", f"{scratch_dir}/p/*", f"{scratch_dir}/mart",
                                        f"{scratch_dir}/ck", max_files_per_trigger=1))
    assert len(merges) == 1
    assert {r["order_id"]: r["amount"] for r in read_bucketed(spark, f"{scratch_dir}/mart").collect()} == {1: None, 2: 3, 3: None, 4: None}


def test_files_of_one_time_take_one_merge(spark, scratch_dir, monkeypatch):
    day = lambda d: dt.datetime(2019, 3, d)
    merges, merge = [], sshop.merge_into_buckets
    monkeypatch.setattr(sshop, "merge_into_buckets", lambda *args: (merges.append(1), merge(*args)))
    sshop.init_mart(spark, f"{scratch_dir}/mart", 2)
    for newest in (4, 7):  # the second run finds the files of the first as well
        for i in range(newest - 3, newest):  # made up for the test
            spark.createDataFrame([(i, 7, dt.date(2019, 3, i), "placed", day(i))], SCHEMAS["shop_orders"]).coalesce(1).write.parquet(f"{scratch_dir}/o/{i}")
            spark.createDataFrame([(i, i, "coupon", 100 * i, day(i))], SCHEMAS["shop_payments"]).coalesce(1).write.parquet(f"{scratch_dir}/p/{i}")
            for file in (f for table in "op" for f in Path(scratch_dir, table, str(i)).glob("part-*")):
                os.utime(file, (1_700_000_000 + newest,) * 2)  # as on file systems that keep whole seconds
        run_to_end(sshop.orders_mart_stream(spark, f"{scratch_dir}/o/*", f"{scratch_dir}/p/*", f"{scratch_dir}/mart",
                                            f"{scratch_dir}/ck", max_files_per_trigger=1))
    assert len(merges) == 2
    assert {r["order_id"]: r["amount"] for r in read_bucketed(spark, f"{scratch_dir}/mart").collect()} == {i: i for i in range(1, 7)}


def test_task_roster_and_metric_streams(spark, scratch_dir):
    base = data_dir("sf0.001")
    tasks = spark.read.schema(SCHEMAS["task_records"]).parquet(f"{base}/task_records.parquet")
    land(tasks, "processed_at", f"{scratch_dir}/tasks", 3, 0, 3)
    run_to_end(srec.task_outcome_stream(spark, f"{scratch_dir}/tasks/*", f"{scratch_dir}/task_out",
                                        f"{scratch_dir}/ck/tasks", max_files_per_trigger=1))
    got = srec.read_task_outcomes(spark, f"{scratch_dir}/task_out")
    want = records.region_run_stats(tasks)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    payloads = spark.read.schema(SCHEMAS["feed_payloads"]).parquet(f"{base}/feed_payloads.parquet")
    land(payloads, "fetched_at", f"{scratch_dir}/payloads", 3, 0, 3)
    for q in srec.roster_streams(spark, f"{scratch_dir}/payloads/*", f"{scratch_dir}/people",
                                 f"{scratch_dir}/quarantine", f"{scratch_dir}/ck/roster", max_files_per_trigger=1):
        run_to_end(q)
    parsed = records.parse_payloads(payloads)
    want_people = records.explode_people(parsed.where(~F.col("used_fallback")))
    got_people = spark.read.parquet(f"{scratch_dir}/people")
    assert got_people.exceptAll(want_people).count() == 0 and want_people.exceptAll(got_people).count() == 0
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == parsed.where("used_fallback").count()

    sources = spark.read.schema(SCHEMAS["metric_sources"]).parquet(f"{base}/metric_sources.parquet")
    land(sources, "updated_at", f"{scratch_dir}/metrics", 3, 0, 3)
    srec.init_metric_totals(spark, f"{scratch_dir}/metric_out")
    run_to_end(srec.metric_totals_stream(spark, f"{scratch_dir}/metrics/*", f"{scratch_dir}/metric_out",
                                         f"{scratch_dir}/ck/metrics", max_files_per_trigger=1))
    got = srec.read_metric_totals(spark, f"{scratch_dir}/metric_out")
    want = sources.groupBy("domain", "source_no", F.to_date("created_at").alias("created_day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"),
        F.sum("value_1").alias("sum_value_1"))
    g = {tuple(r[:3]): tuple(r[3:]) for r in got.collect()}
    w = {tuple(r[:3]): tuple(r[3:]) for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert g[k][:2] == w[k][:2]
        assert (g[k][2] is None and w[k][2] is None) or abs(g[k][2] - w[k][2]) < 1e-6 * max(1, abs(w[k][2]))


def test_metric_batches_store_only_the_ids_they_bring(spark, scratch_dir):
    day = dt.datetime(2024, 1, 1)
    row = lambda i, value: ("d", 1, i, "n", day, day, value, None, None, None, None)
    batches = [[row(i, 1.0) for i in range(200)], [row(7, 5.0)], [row(7, None), row(900, 2.0)]]  # made up for the test
    srec.init_metric_totals(spark, scratch_dir)
    stored = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["metric_sources"]).coalesce(1).write.parquet(f"{scratch_dir}/landing/slice_{i}")
        run_to_end(srec.metric_totals_stream(spark, f"{scratch_dir}/landing/*", scratch_dir, f"{scratch_dir}/ck"))
        stored.append(spark.read.option("recursiveFileLookup", "true").schema("id bigint").parquet(f"{scratch_dir}/per_id")
                      .where("id is not null").count())
    assert stored == [200, 201, 203]
    assert [tuple(r)[3:] for r in srec.read_metric_totals(spark, scratch_dir).collect()] == [(203, 201, 207.0)]
    srec.init_metric_totals(spark, scratch_dir)
    assert srec.read_metric_totals(spark, scratch_dir).count() == 0
