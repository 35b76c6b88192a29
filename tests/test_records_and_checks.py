"""Payload parsing, record functions, run summaries, partition counts and checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martwright.operators import quality, records
from martwright.sources.landed import SCHEMAS

T = dt.datetime(2024, 1, 1)

# made-up payload bodies for the test, valid and broken
BODIES = [
    (1, '{"number": 2, "people": [{"craft": "A", "name": "x"}, {"name": "y", "extra": 1}]}'),
    (2, '{"number": "3", "people": []}'),
    (3, '{"number": 2, "people": [{"craft": "A", "name": "x"}]'),   # truncated
    (4, "Service Unavailable"),
    (5, None),
    (6, '{"people": [{"craft": "A", "name": "x"}]}'),               # missing number
    (7, '{"number": 1.5, "people": []}'),
    (8, '{"number": 4, "people": {"craft": "A"}}'),
    (10, "{'number': 1, 'people': []}"),                            # single quotes
    (11, '{"number": 1, "people": []} done'),                       # text after the object
    (12, '{"number": 1, "people": []}, {"number": 2}'),
    (13, '{"number": 1, "people": []}] x'),
    (14, '{"number": 1, "people": [{"craft": 7, "name": "x"}]}'),   # craft is no string
    (15, '{"number": 1, "people": [{"craft": {"a": 1}}]}'),
    (16, '{"number": "-5", "people": []}'),                         # a sign is no digit
    (17, '{"number": 99999999999, "people": []}'),
    (18, '[{"number": 1, "people": []}]'),
    (19, '{"number": 1, "people": ["x"]}'),
    (20, ""),
    (9, '{"number": 9, "people": [{"craft": "Ça", "name": " Zoë "}]}'),
]


@pytest.fixture()
def payloads(spark):
    return spark.createDataFrame([(i, T, "primary", b) for i, b in BODIES], SCHEMAS["feed_payloads"])


def test_parse_and_fallback(spark, payloads):
    out = {r["payload_id"]: r for r in records.parse_payloads(payloads, fallback_number=0).collect()}
    assert not out[1]["used_fallback"] and out[1]["number"] == 2
    assert out[1]["people"][1]["craft"] is None and out[1]["people"][1]["name"] == "y"
    assert not out[2]["used_fallback"] and out[2]["number"] == 3 and out[2]["people"] == []
    for bad in (3, 4, 5, 6, 7, 8, *range(10, 21)):
        assert out[bad]["used_fallback"] and out[bad]["number"] == 0 and out[bad]["people"] == []
    assert out[9]["people"][0]["name"] == " Zoë "


def test_fallback_people_are_exploded(spark, payloads):
    parsed = records.parse_payloads(payloads, fallback_number=1, fallback_people=[("Base", "Nobody")])
    people = records.explode_people(parsed)
    assert people.where("payload_id = 4").collect()[0]["name"] == "Nobody"
    assert people.where("payload_id = 2").count() == 0
    assert [r["position"] for r in people.where("payload_id = 1").orderBy("position").collect()] == [0, 1]


def test_messages_and_record_function(spark, payloads):
    people = records.explode_people(records.parse_payloads(payloads))
    msgs = {r["payload_id"]: r["message"] for r in records.roster_messages(people, "Hi").collect()
            if r["position"] == 0}
    assert msgs[1] == "x is currently in space flying on the A! Hi"

    def shout(record, suffix):
        return {"payload_id": record["payload_id"], "loud": (record["name"] or "").upper() + suffix}

    out = records.map_records(people, shout, "payload_id bigint, loud string", suffix="!")
    assert sorted(r["loud"] for r in out.collect()) == sorted(
        [(r["name"] or "").upper() + "!" for r in people.collect()])


def test_record_functions_get_plain_values(spark):
    df = spark.createDataFrame([(1, 9007199254740993), (2, None)], "id long, big long")

    def describe(record):
        return {"id": record["id"], "big": record["big"], "kind": type(record["big"]).__name__}

    got = sorted(tuple(r) for r in records.map_records(df, describe, "id long, big long, kind string").collect())
    assert got == [(1, 9007199254740993, "int"), (2, None, "NoneType")]


def test_region_stats_and_summary(spark):
    rows = [(1, "zone_01", dt.date(2024, 1, 1), "success", T),
            (1, "zone_01", dt.date(2024, 1, 1), "success", T),     # logged twice
            (2, "zone_01", dt.date(2024, 1, 1), "failure", T),
            (3, "Zone_01", dt.date(2024, 1, 1), None, T),
            (4, None, dt.date(2024, 1, 1), "success", T)]
    stats = records.region_run_stats(spark.createDataFrame(rows, SCHEMAS["task_records"]))
    got = {r["region"]: (r["processed_count"], r["success_rate"]) for r in stats.collect()}
    assert got == {"zone_01": (2, 0.5), "Zone_01": (1, 0.0)}
    s = records.summarize_runs(stats).first()
    assert s["total_regions"] == 2 and s["regions_processed"] == ["Zone_01", "zone_01"]
    assert s["total_records_processed"] == 3 and s["average_success_rate"] == 0.25 and s["all_successful"]
    empty = records.summarize_runs(stats.where("false")).first()
    assert (empty["total_regions"], empty["regions_processed"], empty["total_records_processed"],
            empty["average_success_rate"], empty["all_successful"]) == (0, [], None, None, None)


def test_half_even_rounding(spark):
    rows = [(i, "z", dt.date(2024, 1, 1), "success" if i < 1 else "failure", T) for i in range(8)]
    stats = records.region_run_stats(spark.createDataFrame(rows, SCHEMAS["task_records"])).first()
    assert stats["success_rate"] == 0.125


def test_partition_counts(spark, tmp_path):
    base = str(tmp_path)
    orders = [(i, 1, dt.date(2018, 1, 1 + i % 3), "placed", T) for i in range(9)] + \
             [(99, 1, dt.date(2018, 2, 1), "placed", T)]
    spark.createDataFrame(orders, SCHEMAS["shop_orders"]).write.parquet(f"{base}/shop_orders.parquet")
    manifest = spark.createDataFrame([
        ("db", "shop_orders", "2018-01-02", "order_date"), ("db", "shop_orders", "2018-01", "order_date"),
        ("db", "shop_orders", "2018-01", "order_date"), ("db", "shop_orders", "2017-12-31", "order_date"),
    ], SCHEMAS["partition_manifest"])
    got = {r["partition"]: r["rows_processed"] for r in
           records.partition_row_counts(spark, manifest, base).collect()}
    assert got == {"2018-01-02": 3, "2018-01": 9, "2017-12-31": 0}


def test_checks_find_planted_faults(spark):
    df = spark.createDataFrame([(1, "placed"), (1, "placed"), (None, "Placed"), (None, None), (2, "shipped ")],
                               "id long, status string")
    assert [(r["id"], r["rows"]) for r in quality.check_unique(df, "id").collect()] == [(1, 2)]
    assert quality.check_not_null(df, "status", ["id"]).count() == 2
    bad = {r["status"]: r["rows"] for r in quality.check_accepted_values(df, "status", ["placed", "shipped"]).collect()}
    assert bad == {"Placed": 1, "shipped ": 1}
    parent = spark.createDataFrame([(1,)], "id long")
    assert [r["id"] for r in quality.check_relationships(df, "id", parent, "id").collect()] == [2]
    rules = [quality.Rule("t", "id", "unique"), quality.Rule("t", "id", "not_null"),
             quality.Rule("t", "status", "accepted_values", ("placed", "shipped")),
             quality.Rule("t", "id", "relationships", parent="p", parent_column="id")]
    report = {(r["column_name"], r["check_name"]): (r["failures"], r["passed"])
              for r in quality.quality_report(spark, {"t": df, "p": parent}, rules).collect()}
    assert report == {("id", "unique"): (1, False), ("id", "not_null"): (2, False),
                      ("status", "accepted_values"): (2, False), ("id", "relationships"): (1, False)}


def test_declared_rules_count():
    assert len(quality.DECLARED_RULES) == 31


def test_mean_rate_rounds_ties_to_even(spark):
    stats = spark.createDataFrame([("a", 5, 0.960, "completed"), ("b", 5, 0.755, "completed")],
                                  "region string, processed_count long, success_rate double, status string")
    assert records.summarize_runs(stats).first()["average_success_rate"] == 0.858


def test_an_empty_landed_table_has_no_duplicates(spark):
    report = quality.landing_duplicates(spark.createDataFrame([], "id long, name string"), "id").first()
    assert tuple(report) == (0, 0, 0, 0)
