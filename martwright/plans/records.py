"""Record jobs: roster payloads, regional run statistics, partition counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import records
from martwright.sources.landed import read_landed

PERSON_MESSAGE_SCHEMA = ("payload_id bigint, position int, craft string, name string, "
                         "message string")


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.parse_payloads(read_landed(spark, base_dir, "feed_payloads"))


def parse_feed_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parsed(spark, base_dir).select("payload_id", "fetched_at", "number", "people",
                                           "used_fallback")


def explode_roster_people(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.explode_people(_parsed(spark, base_dir))


def crew_roster_messages(spark: SparkSession, base_dir: str,
                         greeting: str = records.DEFAULT_GREETING) -> DataFrame:
    return records.roster_messages(records.explode_people(_parsed(spark, base_dir)), greeting)


def map_roster_records(spark: SparkSession, base_dir: str,
                       greeting: str = records.DEFAULT_GREETING) -> DataFrame:
    """Apply a per-person function with a bound greeting to every listed person.

    The function is defined here so that it travels to the Python workers by
    value; a caller's own function can be passed to
    :func:`martwright.operators.records.map_records` the same way.
    """
    def describe_person(record: dict, greeting: str) -> dict:
        craft, name = record.get("craft"), record.get("name")
        message = None if craft is None or name is None else \
            f"{name} is currently in space flying on the {craft}! {greeting}"
        return {"payload_id": record["payload_id"], "position": record["position"],
                "craft": craft, "name": name, "message": message}

    people = records.explode_people(_parsed(spark, base_dir))
    return records.map_records(people, describe_person, PERSON_MESSAGE_SCHEMA, greeting=greeting)


def region_run_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.region_run_stats(read_landed(spark, base_dir, "task_records"))


def region_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.summarize_runs(region_run_stats(spark, base_dir))


def partition_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.partition_row_counts(spark, records.read_manifest(spark, base_dir), base_dir)


_PARSED_CTE = """
with bodies as (
    select payload_id, fetched_at,
           case when json_valid(body) then body end as j
    from feed_payloads
),
checked as (
    select payload_id, fetched_at, j as body,
           coalesce(json_type(j) = 'OBJECT'
                    and json_type(j, '$.people') = 'ARRAY'
                    and (json_type(j, '$.number') in ('BIGINT', 'UBIGINT')
                         or (json_type(j, '$.number') = 'VARCHAR'
                             and regexp_full_match(json_extract_string(j, '$.number'), '[0-9]+')))
                    and len(list_filter(json_extract(j, '$.people[*]'), lambda p:
                            json_type(p) <> 'OBJECT'
                            or coalesce(json_type(p, '$.craft'), 'NULL') not in ('VARCHAR', 'NULL')
                            or coalesce(json_type(p, '$.name'), 'NULL') not in ('VARCHAR', 'NULL'))) = 0
                    and try_cast(json_extract_string(j, '$.number') as integer) is not null,
                    false) as valid
    from bodies
),
parsed as (
    select payload_id, fetched_at,
           case when valid then cast(json_extract_string(body, '$.number') as integer) else 0 end
               as number,
           case when valid then json_extract(body, '$.people') end as people_json,
           not valid as used_fallback
    from checked
),
people as (
    select p.payload_id, cast(u.i - 1 as integer) as position,
           json_extract_string(p.people_json, '$[' || (u.i - 1) || '].craft') as craft,
           json_extract_string(p.people_json, '$[' || (u.i - 1) || '].name') as name
    from parsed p,
         unnest(range(1, cast(json_array_length(p.people_json) as bigint) + 1)) as u(i)
    where p.people_json is not null
)
"""

EXPLODE_ROSTER_PEOPLE_SQL = _PARSED_CTE + "select * from people"

PARSE_FEED_PAYLOADS_SQL = _PARSED_CTE + """
select payload_id, fetched_at, number,
       case when used_fallback then []::struct(craft varchar, name varchar)[]
            else from_json(people_json, '[{"craft": "VARCHAR", "name": "VARCHAR"}]') end as people,
       used_fallback
from parsed
"""

VALID_ROSTER_PEOPLE_SQL = _PARSED_CTE + """
select pe.* from people pe
where pe.payload_id in (select payload_id from parsed where not used_fallback)
"""

CREW_ROSTER_MESSAGES_SQL = _PARSED_CTE + """
select payload_id, position, craft, name,
       name || ' is currently in space flying on the ' || craft || '! Hello! :)' as message
from people
"""

REGION_RUN_STATS_SQL = """
with once as (select distinct record_id, region, outcome from task_records where region is not null)
select region, count(*) as processed_count,
       round_even(count(case when outcome = 'success' then 1 end) / count(*), 3) as success_rate,
       'completed' as status
from once group by region
"""

REGION_RUN_SUMMARY_SQL = """
with once as (select distinct record_id, region, outcome from task_records where region is not null),
stats as (
    select region, count(*) as processed_count,
           round_even(count(case when outcome = 'success' then 1 end) / count(*), 3) as success_rate,
           'completed' as status
    from once group by region
)
select count(*) as total_regions, list_sort(list(region)) as regions_processed,
       cast(sum(processed_count) as bigint) as total_records_processed,
       round_even(avg(success_rate), 3) as average_success_rate,
       bool_and(status = 'completed') as all_successful
from stats
"""

PARTITION_ROW_COUNTS_SQL = """
with entries as (select distinct database, table_name, partition, date_column from partition_manifest),
dated as (
    select 'shop_orders' as table_name, 'order_date' as date_column, cast(order_date as date) as d
    from shop_orders
    union all select 'shop_payments', 'loaded_at', cast(loaded_at as date) from shop_payments
    union all select 'metric_sources', 'created_at', cast(created_at as date) from metric_sources
    union all select 'metric_sources', 'updated_at', cast(updated_at as date) from metric_sources
    union all select 'task_records', 'run_date', cast(run_date as date) from task_records
    union all select 'task_records', 'processed_at', cast(processed_at as date) from task_records
    union all select 'shop_customers', 'loaded_at', cast(loaded_at as date) from shop_customers
    union all select 'shop_orders', 'loaded_at', cast(loaded_at as date) from shop_orders
)
select e.database, e.table_name, e.partition,
       count(d.d) as rows_processed
from entries e
left join dated d
  on d.table_name = e.table_name and d.date_column = e.date_column
 and ((length(e.partition) = 10 and d.d = try_cast(e.partition as date))
      or (length(e.partition) = 7 and strftime(d.d, '%Y-%m') = e.partition))
group by 1, 2, 3
"""
