"""Streaming jobs over task records, roster payloads and metric rows.

* Task outcomes: each record id is kept once (streaming deduplication), then
  regions are counted by a streaming aggregation; the per-region table is
  small and is replaced whole after every micro-batch.
* Roster payloads: parsing is stateless, so person rows and quarantined
  payloads go to two file sinks, each exactly-once through its own sink log
  and checkpoint.
* Metric source totals: distinct counts are not incremental, so rows are
  aggregated per (source table, day, id) in update mode.  Every batch adds the new
  totals of the ids it touches to a stored table and leaves earlier ones where
  they are; readers take the newest of each id and sum them to days.  A batch
  therefore costs what it brings, however large the table has grown.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions import round_half_even
from martwright.operators.records import explode_people, parse_payloads
from martwright.sources.buckets import read_bucketed, write_bucketed
from martwright.sources.tables import TableStore
from martwright.streaming.landing import landing_stream, start


# -- task outcomes ------------------------------------------------------------

def task_outcome_stream(spark: SparkSession, records_path: str, out_path: str, checkpoint: str,
                        trigger: str = "availableNow",
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-region processed counts and success rates at ``out_path``."""
    rows = landing_stream(spark, records_path, "task_records", max_files_per_trigger)
    once = rows.where(F.col("region").isNotNull()).dropDuplicates(["record_id"])
    counts = once.groupBy("region").agg(
        F.count(F.lit(1)).alias("processed_count"),
        F.count_if(F.col("outcome") == F.lit("success")).alias("successes"))

    def replace(batch: DataFrame, epoch_id: int) -> None:
        write_bucketed(batch, out_path, "region", buckets=1)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint) \
        .foreachBatch(replace)
    return start(writer, trigger, "task_outcome_upkeep")


def read_task_outcomes(spark: SparkSession, out_path: str) -> DataFrame:
    return read_bucketed(spark, out_path).select(
        "region", "processed_count",
        round_half_even(F.col("successes") / F.col("processed_count"), 3).alias("success_rate"),
        F.lit("completed").alias("status"))


# -- roster payloads ------------------------------------------------------------

def roster_streams(spark: SparkSession, payloads_path: str, people_path: str, quarantine_path: str,
                   checkpoint_root_path: str, trigger: str = "availableNow",
                   max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Write one row per listed person of valid payloads and quarantine the rest."""
    payloads = landing_stream(spark, payloads_path, "feed_payloads", max_files_per_trigger)
    parsed = parse_payloads(payloads)
    people = explode_people(parsed.where(~F.col("used_fallback")))
    bad = parsed.where(F.col("used_fallback")).select("payload_id", "fetched_at", "source", "body")
    q1 = start(people.writeStream.format("parquet").outputMode("append")
               .option("path", people_path)
               .option("checkpointLocation", f"{checkpoint_root_path}/people"),
               trigger, "roster_people")
    q2 = start(bad.writeStream.format("parquet").outputMode("append")
               .option("path", quarantine_path)
               .option("checkpointLocation", f"{checkpoint_root_path}/quarantine"),
               trigger, "roster_quarantine")
    return [q1, q2]


# -- metric source totals ---------------------------------------------------------

GROUP = ["domain", "source_no", "created_day"]
PER_ID_SCHEMA = ("domain string, source_no int, created_day date, id bigint, rows bigint, "
                 "value_sum double, values bigint, written_at bigint")
PER_ID, START = "per_id", "start"


def init_metric_totals(spark: SparkSession, out_root: str) -> None:
    """Store an empty table of metric rows per id for a stream to fill; totals stored before no longer count."""
    TableStore(spark, out_root, PER_ID).write(START, spark.createDataFrame([], PER_ID_SCHEMA), count_rows=False)


def metric_totals_stream(spark: SparkSession, sources_path: str, out_root: str, checkpoint: str,
                         trigger: str = "availableNow",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep rows and the value_1 sum per source table, day and id."""
    rows = landing_stream(spark, sources_path, "metric_sources", max_files_per_trigger) \
        .withColumn("created_day", F.to_date("created_at"))
    per_id = rows.groupBy(*GROUP, "id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("value_1").alias("value_sum"),
        F.count("value_1").alias("values"))
    store, run = TableStore(spark, out_root, PER_ID), hashlib.md5(checkpoint.encode()).hexdigest()

    def add_totals(batch: DataFrame, epoch_id: int) -> None:
        # a replayed batch has the same name and so takes the place of its first write
        totals = batch.withColumn("written_at", F.lit(time.time_ns())).hint("rebalance")
        store.write(f"{run}_{epoch_id}", totals, count_rows=False)

    writer = per_id.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(add_totals)
    return start(writer, trigger, "metric_totals_upkeep")


def read_metric_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows, distinct ids and the value_1 sum (NULL if none) per source table and day."""
    batches = {r["table_name"]: r for r in TableStore(spark, out_root, PER_ID).published().collect()}
    if START not in batches:
        raise FileNotFoundError(f"no metric totals have been started at {out_root}")
    paths = [r["path"] for r in batches.values() if r["seq"] >= batches[START]["seq"]]
    newest = F.max_by(F.struct("rows", "value_sum", "values"), "written_at").alias("newest")
    per_id = spark.read.schema(PER_ID_SCHEMA).parquet(*paths).groupBy(*GROUP, "id").agg(newest).select(*GROUP, "id", "newest.*")
    return per_id.groupBy(*GROUP).agg(
        F.sum("rows").cast("long").alias("rows"), F.count("id").alias("distinct_ids"),
        F.when(F.sum("values") > 0, F.sum("value_sum")).alias("sum_value_1"))


# Final totals restated over the whole metric table, for checking.
METRIC_TOTALS_SQL = """
select domain, source_no, cast(created_at as date) as created_day, count(*) as rows,
       count(distinct id) as distinct_ids, sum(value_1) as sum_value_1
from metric_sources group by 1, 2, 3
"""
