"""Reports that look back, on generated tables and on rows made up for the tests."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright.operators import history, scoring, sequences
from martwright.plans import shop, shop_history
from martwright.sources.landed import read_landed

from .conftest import data_dir


def test_status_periods_have_no_gaps(spark):
    day = lambda d: dt.datetime(2020, 1, d)
    rows = [(1, "placed", day(1)), (1, "placed", day(2)), (1, None, day(3)), (1, None, day(4)), (1, "placed", day(5)), (2, None, day(1)), (2, "Placed", day(2))]
    landed = spark.createDataFrame([(i, 7, day(1).date(), s, t) for i, s, t in rows + rows[:4]], "id long, user_id long, order_date date, status string, loaded_at timestamp_ntz")
    got = [tuple(r) for r in history.status_periods(landed).orderBy("order_id", "valid_from").collect()]
    assert got == [(1, "placed", day(1), day(3), False), (1, None, day(3), day(5), False), (1, "placed", day(5), None, True),
                   (2, None, day(1), day(2), False), (2, "Placed", day(2), None, True)]


def test_rows_landing_after_the_close_change_no_closed_month(spark, scratch_dir):
    base = data_dir("sf0.001")
    orders, payments = (read_landed(spark, base, n) for n in ("shop_orders", "shop_payments"))
    close = F.lit("2020-04-01").cast("timestamp_ntz")
    early = history.closed_month_revenue(orders.where(F.col("loaded_at") < close), payments.where(F.col("loaded_at") < close))
    known = lambda df: sorted(df.where("order_month < '2020-04-01'").select("order_month", "closed_orders", "closed_revenue").collect())
    assert known(early) == known(history.closed_month_revenue(orders, payments)) != []


def test_swapped_builds_swap_added_and_removed(spark):
    before = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "c", 2)], "k long, x string, y int")
    after = spark.createDataFrame([(2, "b", None), (3, "C", 2), (4, "d", 1), (5, "e", 1)], "k long, x string, y int")
    forth = {r[1]: tuple(r[2:]) for r in history.compare_tables(before, after, "k", "t").collect()}
    back = {r[1]: tuple(r[2:]) for r in history.compare_tables(after, before, "k", "t").collect()}
    assert forth == {"x": (2, 1, 2, 1), "y": (2, 1, 2, 1)} and back == {"x": (1, 2, 2, 1), "y": (1, 2, 2, 1)}
    assert {tuple(r[2:]) for r in history.compare_tables(before, before, "k", "t").collect()} == {(0, 0, 3, 0)}
    assert {tuple(r[2:]) for r in history.compare_tables(before, after.limit(0), "k", "t").collect()} == {(0, 3, 0, 0)}


def test_compared_marts(spark):
    base = data_dir("sf0.001")
    rows = shop_history.compare_shop_builds(spark, base).collect()
    assert len(rows) == 6 + 8
    today = {"customers": shop.stage_customers(spark, base).count(), "orders": shop.stage_orders(spark, base).count()}
    assert all(r["added_rows"] + r["matched_rows"] == today[r["table_name"]] for r in rows)
    assert all(r["changed_rows"] == r["removed_rows"] == r["added_rows"] == 0 for r in shop_history.compare_shop_builds(spark, base, dt.datetime(2100, 1, 1)).collect())


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_revenue_bridge_by_customer(spark, sf):
    """Against a plain walk over months and customers."""
    base = data_dir(sf)
    known = {r[0] for r in shop.stage_customers(spark, base).collect()}
    revenue = defaultdict(Decimal)
    for r in shop._orders_mart(spark, base).select("customer_id", "order_date", "amount").collect():
        if r[0] in known:
            revenue[r[0], r[1].year * 12 + r[1].month - 1] += r[2] or 0
    months = range(min(m for _, m in revenue), max(m for _, m in revenue) + 1)
    first = {}
    for c, m in revenue:
        first[c] = min(m, first.get(c, m))
    want = []
    for m in months:
        parts = [Decimal(0)] * 7
        for c in first:
            now, last = revenue.get((c, m)), revenue.get((c, m - 1))
            parts[0] += last or 0
            parts[1] += now or 0
            if now is not None:
                change = now - (last or 0)
                parts[2 if first[c] == m else 3 if last is None else 4 if change > 0 else 5] += change
            elif last is not None:
                parts[6] -= last
        want.append((dt.date(m // 12, m % 12 + 1, 1), *parts))
    got = [tuple(r) for r in shop_history.monthly_revenue_bridge(spark, base).orderBy("order_month").collect()]
    assert got == want


def test_reorder_likelihood_beats_the_mean(spark):
    base = data_dir("sf0.1")
    found = {r[0]: r[1] for r in shop_history.reorder_likelihood(spark, base).collect()}
    orders = shop.stage_orders(spark, base).where("customer_id is not null")
    last = orders.agg(F.max("order_date")).first()[0] - dt.timedelta(90)
    again = {r[0] for r in orders.where(F.col("order_date") > F.lit(last)).select("customer_id").distinct().collect()}
    mean = len(again & found.keys()) / len(found)
    error = sum((p - (c in again)) ** 2 for c, p in found.items()) / len(found)
    assert len(found) > 1000 and all(0 <= p <= 1 for p in found.values())
    assert error <= 0.9 * mean * (1 - mean)


def test_later_orders_change_no_likelihood(spark):
    from martwright.operators.reorders import reorder_likelihood
    orders, day = shop.stage_orders(spark, data_dir("sf0.01")).where("customer_id is not null"), dt.date(2020, 6, 1)
    a = {r[0]: r[1] for r in reorder_likelihood(orders, day).collect()}
    b = {r[0]: r[1] for r in reorder_likelihood(orders.where(F.col("order_date") <= F.lit(day)), day).collect()}
    assert a.keys() == b.keys() and all(abs(a[c] - b[c]) < 1e-9 for c in a)
    first = orders.agg(F.min("order_date")).first()[0]
    assert {r[1] for r in reorder_likelihood(orders, first).collect()} == {0.5}      # nothing to learn from
    assert reorder_likelihood(orders.limit(0), day).count() == 0


def test_orders_without_a_date_keep_their_place(spark):
    """In a history that is cut into chunks as in a plain one."""
    days = [None, None, None, *[dt.date(2020, 1, 1 + i % 9) for i in range(30)]]
    df = spark.createDataFrame([(i, None if i % 3 else 5, d, float(i)) for i, d in enumerate(days)], "id long, k long, d date, v double")
    cut = sequences.ordered_neighbours(df, "k", "d", "id", "v", chunk_rows=5)
    plain = sequences.plain_neighbours(df, "k", "d", "id", "v")
    assert cut.count() == len(days)
    assert sorted(map(str, cut.select(plain.columns).collect())) == sorted(map(str, plain.collect()))


def test_rows_without_a_group_are_scored(spark):
    df = spark.createDataFrame([(i, i + 1, 2 * i + 1, None if i % 2 else 1, 0.5) for i in range(20)],
                               "id long, random_value1 long, random_value2 long, group_id long, random_factor double")
    scored = scoring.group_zscore(df)
    assert scored.columns[: len(df.columns)] == df.columns
    assert scored.where("z_score is not null").groupBy("group_id").count().orderBy("group_id").collect() == [(None, 10), (1, 10)]


def test_a_missing_column_is_an_error(spark, scratch_dir):
    spark.createDataFrame([(1, "a")], "id long, first_name string").write.parquet(f"{scratch_dir}/shop_customers.parquet")
    with pytest.raises(ValueError, match="last_name, loaded_at"):
        read_landed(spark, scratch_dir, "shop_customers")
