"""Record fan-out: JSON payloads to rows, per-record functions, run summaries.

Payloads fetched from a roster service hold a count and a list of people.
They are parsed as variants (JVM side, no Python per row), which keep the type
of every value; a payload that is not a well-formed object with an integer
``number`` and a list of ``people`` is replaced as a whole by a fallback.  Lists become rows with
``posexplode``.  A caller's own Python function over records runs through
``mapInArrow`` on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.functions import greeting_message, round_half_even
from martwright.sources.landed import read_landed

PERSON = T.StructType([T.StructField("craft", T.StringType(), True),
                       T.StructField("name", T.StringType(), True)])
PEOPLE = T.ArrayType(PERSON, True)
DEFAULT_GREETING = "Hello! :)"


def _people_literal(people: Iterable[tuple[str | None, str | None]]) -> F.Column:
    items = [F.struct(F.lit(c).cast("string").alias("craft"), F.lit(n).cast("string").alias("name"))
             for c, n in people]
    return F.array(*items).cast(PEOPLE) if items else F.array().cast(PEOPLE)


def records_table(spark: SparkSession, records: Iterable, schema: T.StructType | str) -> DataFrame:
    """Rows from a literal list of values or dicts, with a declared schema."""
    return spark.createDataFrame(list(records), schema)


def parse_payloads(df: DataFrame, body_col: str = "body", fallback_number: int = 0,
                   fallback_people: Sequence[tuple[str | None, str | None]] = ()) -> DataFrame:
    """Add number, people and used_fallback parsed from a JSON body column.

    Valid: the body is one well-formed JSON object whose ``number`` is an
    integer (decimal digits in a string count) and whose ``people`` is an array
    of objects with a string or NULL, or nothing, as craft and name; other keys
    are ignored.  Anything else (NULL or broken body, text after the object,
    missing key, wrong type) takes the fallback for both fields.  ``number`` is
    kept even when it differs from the list length.
    """
    # The parser stops at the end of the first value.  In a list with a mark of
    # its own behind the body, text after the object breaks the list or moves the mark.
    mark = F.sha2(F.col(body_col), 256)
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(body_col), F.lit(', "'), mark, F.lit('"]')))
    whole = F.try_variant_get("_listed", "$[1]", "string") == mark
    number = F.try_variant_get("_listed", "$[0].number", "string")
    number_type = F.schema_of_variant(F.try_variant_get("_listed", "$[0].number", "variant"))
    integer = (number_type == "BIGINT") | ((number_type == "STRING") & number.rlike(r"\A[0-9]+\z"))
    people = F.try_variant_get("_listed", "$[0].people", "array<variant>")

    def text_or_nothing(person: F.Column, key: str) -> F.Column:
        kind = F.schema_of_variant(F.try_variant_get(person, f"$.{key}", "variant"))
        return F.coalesce(kind.isin("STRING", "VOID"), F.lit(True))

    all_people = F.forall(people, lambda p: F.coalesce(F.schema_of_variant(p).startswith("OBJECT"), F.lit(False))
                          & text_or_nothing(p, "craft") & text_or_nothing(p, "name"))
    valid = whole & integer & number.try_cast("int").isNotNull() & all_people
    found = F.transform(people, lambda p: F.struct(F.try_variant_get(p, "$.craft", "string").alias("craft"),
                                                   F.try_variant_get(p, "$.name", "string").alias("name")))
    return df.withColumn("_listed", listed).withColumn("used_fallback", ~F.coalesce(valid, F.lit(False))) \
        .withColumn("number", F.when(F.col("used_fallback"), F.lit(fallback_number))
                    .otherwise(number.try_cast("int")).cast("int")) \
        .withColumn("people", F.when(F.col("used_fallback"), _people_literal(fallback_people))
                    .otherwise(found.cast(PEOPLE))) \
        .drop("_listed")


def explode_people(parsed: DataFrame, key: str = "payload_id") -> DataFrame:
    """One row per listed person: key, position (from 0), craft, name."""
    return parsed.select(key, F.posexplode("people").alias("position", "person")).select(
        key, F.col("position").cast("int").alias("position"), "person.craft", "person.name")


def roster_messages(people: DataFrame, greeting: str = DEFAULT_GREETING) -> DataFrame:
    """Add a greeting sentence naming each person and their craft."""
    return people.withColumn("message", greeting_message("name", "craft", greeting))


def map_records(df: DataFrame, fn: Callable[..., dict], schema: T.StructType | str,
                **constants) -> DataFrame:
    """Apply ``fn(record: dict, **constants) -> dict`` to every row.

    Runs in Python workers on Arrow batches.  Values arrive as plain Python
    values, NULL as None, and the returned dicts must match ``schema``.  Prefer
    column expressions when the function can be written with them.
    """
    out_schema = schema if isinstance(schema, T.StructType) else \
        df.sparkSession.createDataFrame([], schema).schema
    arrow_schema = to_arrow_schema(out_schema)

    def apply(batches):
        for batch in batches:
            rows = [fn(record, **constants) for record in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return df.mapInArrow(apply, out_schema)


def region_run_stats(records: DataFrame, key: str = "record_id", region_col: str = "region",
                     outcome_col: str = "outcome", success: str = "success") -> DataFrame:
    """Per region: distinct records processed and the rounded share that succeeded.

    Records logged twice are identical, so they are dropped by key first (a
    map-side-combined shuffle on the record key, not on the skewed region);
    the per-region counts then combine map-side as well.
    """
    once = records.where(F.col(region_col).isNotNull()).dropDuplicates([key])
    return once.groupBy(region_col).agg(
        F.count(F.lit(1)).alias("processed_count"),
        round_half_even(F.count_if(F.col(outcome_col) == F.lit(success)) / F.count(F.lit(1)), 3)
        .alias("success_rate"),
    ).select(F.col(region_col).alias("region"), "processed_count", "success_rate",
             F.lit("completed").alias("status"))


def summarize_runs(stats: DataFrame) -> DataFrame:
    """One row over per-region results: count, sorted regions, totals, mean rate."""
    return stats.agg(
        F.count(F.lit(1)).alias("total_regions"),
        F.sort_array(F.collect_list("region")).alias("regions_processed"),
        F.sum("processed_count").cast("long").alias("total_records_processed"),
        # as decimals, since the mean of doubles can miss a tie by its last bit
        round_half_even(F.avg(F.col("success_rate").cast("decimal(10,6)")), 3).cast("double")
        .alias("average_success_rate"),
        F.bool_and(F.col("status") == F.lit("completed")).alias("all_successful"))


def partition_row_counts(spark: SparkSession, manifest: DataFrame, base_dir: str) -> DataFrame:
    """Rows of each listed table partition (a day or a month); 0 when empty.

    Only the tables that the manifest names, and the first and last date it
    lists for each, come to the Spark driver; that span is pushed down to the
    scan.  Rows are counted per day, combined map-side, and the days and their
    months are then joined to the manifest, however long it is.
    """
    month = F.length("partition") == 7
    entries = manifest.select("database", "table_name", "partition", "date_column").distinct()
    start = F.try_to_date(F.when(month, F.concat("partition", F.lit("-01"))).otherwise(F.col("partition")), "yyyy-MM-dd")
    end = F.when(month, F.add_months(start, 1)).otherwise(F.date_add(start, 1))
    spans = entries.groupBy("table_name", "date_column").agg(F.min(start).alias("first"), F.max(end).alias("end")) \
        .where("first is not null").orderBy("table_name", "date_column").collect()
    counted = spark.createDataFrame([], "table_name string, date_column string, partition string, _rows bigint")
    for span in spans:
        source, column = read_landed(spark, base_dir, span["table_name"]), F.col(span["date_column"])
        kind = source.schema[span["date_column"]].dataType
        listed = source.where((column >= F.lit(span["first"]).cast(kind)) & (column < F.lit(span["end"]).cast(kind)))
        days = listed.groupBy(F.to_date(column).alias("_day")).agg(F.count(F.lit(1)).alias("_rows"))
        periods = F.explode(F.array(F.date_format("_day", "yyyy-MM-dd"), F.date_format("_day", "yyyy-MM"))).alias("partition")
        counted = counted.union(days.select(F.lit(span["table_name"]), F.lit(span["date_column"]), periods, "_rows"))
    sums = counted.groupBy("table_name", "date_column", "partition").agg(F.sum("_rows").alias("_rows"))
    return entries.join(sums, ["table_name", "date_column", "partition"], "left") \
        .groupBy("database", "table_name", "partition").agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows_processed"))


def read_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landed(spark, base_dir, "partition_manifest")
