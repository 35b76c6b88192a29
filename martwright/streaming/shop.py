"""Streaming upkeep of the orders mart and of daily revenue.

Landed orders and payments are read as one stream of keys.  The keys of each
micro-batch are stored, and lead to the orders they touch: those with a new
version, those its payments belong to, and those that earlier versions of these
payments belonged to.
Exactly these orders are computed again from all landed rows that concern them
and replaced in the stored mart.  A corrected or moved payment, late rows and a
batch that Spark replays after a stop therefore all lead to what one batch run
over the landed rows gives.

Finding and computing these orders reads all landed rows.  A stream that starts
behind, with many files waiting, therefore only stores keys until it has taken the
files that had landed at its start, and then brings all orders touched so far up
to date at once.  From then on every batch does.  Keys that a stopped stream had
stored are taken up when it starts again.

Daily revenue is a stored table of its own.  A batch withdraws what the orders it
touches counted before and adds what they count now, so only the days of these
orders change.  The changes are stored before the orders are, and each day
remembers the last ones it took in: a batch that is replayed counts once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions import PAYMENT_METHODS
from martwright.plans.upsert import recompute_orders
from martwright.session import materialize
from martwright.sources.buckets import DEFAULT_BUCKETS, merge_into_buckets, read_bucketed, write_bucketed
from martwright.sources.tables import TableStore
from martwright.streaming.landing import file_of_row, landed_rows, landing_stream, newest_files, start

MART_SCHEMA = "order_id bigint, customer_id bigint, order_date date, status string, " + ", ".join(
    f"{c} decimal(28,2)" for c in [*(f"{m}_amount" for m in PAYMENT_METHODS), "amount"])
KEY_SCHEMA = "order_id bigint, payment_id bigint, landed_in string, file string, file_time bigint"


def init_mart(spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Store an empty orders mart for a stream to fill."""
    write_bucketed(spark.createDataFrame([], MART_SCHEMA), path, "order_id", buckets)


def touched_by(keys: DataFrame, payments: DataFrame) -> DataFrame:
    """Order ids that landed keys (order_id, payment_id) concern, earlier orders of the payments included."""
    paid = keys.select(F.col("payment_id").alias("id")).where("id is not null").distinct()
    earlier = payments.join(paid, "id", "left_semi").select("order_id")
    return keys.select("order_id").union(earlier).where("order_id is not null").distinct()


class LandedKeys:
    """The stored keys of a stream's batches, and which of them the mart has not taken in yet."""

    def __init__(self, spark: SparkSession, mart_path: str, run: str, newest: dict[str, tuple[int, int]]) -> None:
        self.spark, self.run = spark, run
        self.store = TableStore(spark, mart_path, "_landed_keys")
        # what had landed when the stream started: the newest file time of each table, and how many files have it
        self.newest = newest
        stored = {r["table_name"]: r["path"] for r in self.store.published(run).select("table_name", "path").collect()}
        merged = stored.pop(f"{run}_merged", None)
        last = self.spark.read.parquet(merged).first()["epoch"] if merged else -1
        self.begun = {int(name.rsplit("_", 1)[1]): path for name, path in stored.items()}
        self.pending = {epoch: path for epoch, path in self.begun.items() if epoch > last}
        self.taken: dict[str, tuple[int, int]] = {}
        if self.begun:
            self._take(list(self.begun.values()))

    def _take(self, paths: list[str]) -> None:
        """Note the newest files behind stored keys; batches share no file, so those of one time add up."""
        for table, (time, files) in newest_files(self.spark.read.schema(KEY_SCHEMA).parquet(*paths)).items():
            known_time, known_files = self.taken.get(table, (time, 0))
            self.taken[table] = (time, known_files + files) if time == known_time else max((time, files), self.taken[table])

    def add(self, keys: DataFrame, epoch_id: int) -> None:
        """Store the keys of a batch; a replayed batch takes the place of its first write."""
        self.pending[epoch_id] = self.store.write(f"{self.run}_{epoch_id}", keys, self.run, count_rows=False)
        if epoch_id not in self.begun:
            self._take([self.pending[epoch_id]])

    def can_wait(self, epoch_id: int) -> bool:
        """Whether a later batch of this run is sure to come; one that was begun before may have changed tables and must end that."""
        return epoch_id not in self.begun and any(self.taken.get(table, (0, 0)) < files for table, files in self.newest.items())

    def read(self) -> DataFrame:
        return self.spark.read.schema(KEY_SCHEMA).parquet(*self.pending.values())

    def once(self, name: str, epoch_id: int, make: Callable[[], DataFrame]) -> DataFrame:
        """A table of a batch that a replay finds as it was; rows that landed since are left to their own batches."""
        table = f"{self.run}_{epoch_id}_{name}"
        if not self.store.has_commit(table, name):
            self.store.write(table, make(), name, count_rows=False)
        return self.store.read(table)

    def mark_merged(self, epoch_id: int) -> None:
        self.store.write(f"{self.run}_merged", self.spark.range(epoch_id, epoch_id + 1, 1, 1).toDF("epoch"), self.run, count_rows=False)
        self.pending = {}


def orders_mart_stream(spark: SparkSession, orders_path: str, payments_path: str, mart_path: str,
                       checkpoint: str, trigger: str = "availableNow", max_files_per_trigger: int | None = None,
                       follow: Callable[[DataFrame, DataFrame, Callable[[], None], int], None] | None = None) -> StreamingQuery:
    """Keep the bucketed orders mart at ``mart_path`` current as rows land.

    ``follow`` is called with the new rows of the touched orders, their ids, a
    function that puts them into the mart, and the number of the batch.
    """
    orders = landing_stream(spark, orders_path, "shop_orders", max_files_per_trigger)
    payments = landing_stream(spark, payments_path, "shop_payments", max_files_per_trigger)
    keys = orders.select(F.col("id").alias("order_id"), F.lit(None).cast("bigint").alias("payment_id"),
                         F.lit("shop_orders").alias("landed_in"), *file_of_row()) \
        .union(payments.select("order_id", F.col("id").alias("payment_id"), F.lit("shop_payments"), *file_of_row()))
    newest = {}
    for table, path in (("shop_orders", orders_path), ("shop_payments", payments_path)):
        rows = landed_rows(spark, path, table)
        if rows.inputFiles():
            newest |= newest_files(rows.select(F.lit(table).alias("landed_in"), *file_of_row()))
    landed = LandedKeys(spark, mart_path, hashlib.md5(checkpoint.encode()).hexdigest(), newest)

    def replace_touched(batch: DataFrame, epoch_id: int) -> None:
        landed.add(batch, epoch_id)
        if landed.can_wait(epoch_id):
            return
        landed_orders = landed_rows(spark, orders_path, "shop_orders")
        landed_payments = landed_rows(spark, payments_path, "shop_payments")
        if follow is None:
            touched = materialize(spark, touched_by(landed.read(), landed_payments), "touched_orders")
            merge_into_buckets(spark, mart_path, recompute_orders(landed_orders, landed_payments, touched), touched, "order_id")
        else:
            touched = landed.once("touched", epoch_id, lambda: touched_by(landed.read(), landed_payments))
            fresh = landed.once("fresh", epoch_id, lambda: recompute_orders(landed_orders, landed_payments, touched))
            follow(fresh, touched, lambda: merge_into_buckets(spark, mart_path, fresh, touched, "order_id"), epoch_id)
        landed.mark_merged(epoch_id)

    writer = keys.writeStream.option("checkpointLocation", checkpoint).foreachBatch(replace_touched)
    return start(writer, trigger, "orders_mart_upkeep")


DAY_SCHEMA = "order_date date, orders bigint, paid_orders bigint, revenue decimal(38,2), last_change string"


def init_daily_revenue(spark: SparkSession, out_root: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Store an empty table of days, and of the orders behind them, for a stream to fill."""
    init_mart(spark, f"{out_root}/per_order", buckets)
    write_bucketed(spark.createDataFrame([], DAY_SCHEMA), f"{out_root}/per_day", "order_date", buckets)


def day_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per order date, what orders counted ``after`` less what they counted ``before``."""
    signed = before.select("order_date", "amount", F.lit(-1).alias("sign")).union(after.select("order_date", "amount", F.lit(1)))
    return signed.groupBy("order_date").agg(
        F.sum("sign").alias("orders"), F.sum(F.when(F.col("amount").isNotNull(), F.col("sign")).otherwise(0)).alias("paid_orders"),
        F.coalesce(F.sum(F.col("amount") * F.col("sign")), F.lit(0)).cast("decimal(38,2)").alias("revenue"))


def apply_day_changes(spark: SparkSession, path: str, changes: DataFrame, change: str) -> None:
    """Add ``changes`` to the stored days, except to those that took in the same ``change`` before."""
    days = read_bucketed(spark, path).withColumnsRenamed({c: f"_{c}" for c in ("order_date", "orders", "paid_orders", "revenue")})
    joined = changes.join(days, F.col("order_date").eqNullSafe(F.col("_order_date")), "left")
    known = F.col("last_change").eqNullSafe(F.lit(change))
    total = lambda c: F.when(known, F.col(f"_{c}")).otherwise(F.coalesce(f"_{c}", F.lit(0)) + F.col(c)).alias(c)
    fresh = joined.select("order_date", total("orders"), total("paid_orders"), total("revenue"), F.lit(change).alias("last_change"))
    merge_into_buckets(spark, path, fresh, changes, "order_date")


def daily_revenue_stream(spark: SparkSession, orders_path: str, payments_path: str, out_root: str,
                         checkpoint: str, trigger: str = "availableNow",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the stored days under ``out_root`` current as orders and payments land."""
    mart_path, store = f"{out_root}/per_order", TableStore(spark, out_root, "day_changes")
    run = hashlib.md5(checkpoint.encode()).hexdigest()

    def follow(fresh: DataFrame, touched: DataFrame, merge: Callable[[], None], epoch_id: int) -> None:
        change = f"{run}_{epoch_id}"
        if not store.has_commit(change, run):
            before = read_bucketed(spark, mart_path).join(touched, "order_id", "left_semi")
            store.write(change, day_changes(before, fresh), build_id=run, count_rows=False)
        merge()
        apply_day_changes(spark, f"{out_root}/per_day", store.read(change), change)

    return orders_mart_stream(spark, orders_path, payments_path, mart_path, checkpoint, trigger, max_files_per_trigger, follow)


def read_daily_revenue(spark: SparkSession, out_root: str) -> DataFrame:
    """Orders, paid orders and revenue per order date."""
    return read_bucketed(spark, f"{out_root}/per_day").where("orders > 0").select(
        "order_date", "orders", "paid_orders", F.when(F.col("paid_orders") > 0, F.col("revenue")).alias("revenue"))


# Daily revenue restated over the final landed tables, for checking.
DAILY_REVENUE_SQL = """
with orders_latest as (
    select id as order_id, order_date
    from (select *, row_number() over (partition by id order by loaded_at desc) as rn
          from shop_orders) where rn = 1
),
payments_latest as (
    select order_id, cast(amount * 0.01 as decimal(18,2)) as amount
    from (select *, row_number() over (partition by id order by loaded_at desc) as rn
          from shop_payments) where rn = 1
),
per_order as (
    select o.order_id, o.order_date, sum(p.amount) as amount
    from orders_latest o left join payments_latest p on o.order_id = p.order_id
    group by o.order_id, o.order_date
)
select order_date, count(*) as orders, count(amount) as paid_orders,
       cast(sum(amount) as decimal(38,2)) as revenue
from per_order group by order_date
"""
