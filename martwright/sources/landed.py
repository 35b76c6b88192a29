"""Declared schemas of the landed input tables and a reader for them.

Input tables live as ``<name>.parquet`` under one folder.  They are read
with their declared schema, so that a drifted file fails loudly instead of
changing a query's types or filling a missing column with NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _TS, _I, _DBL = (T.LongType(), T.StringType(), T.DateType(),
                             T.TimestampNTZType(), T.IntegerType(), T.DoubleType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_customers": _schema(("id", _L), ("first_name", _S), ("last_name", _S), ("loaded_at", _TS)),
    "shop_orders": _schema(("id", _L), ("user_id", _L), ("order_date", _D), ("status", _S),
                           ("loaded_at", _TS)),
    "shop_payments": _schema(("id", _L), ("order_id", _L), ("payment_method", _S), ("amount", _L),
                             ("loaded_at", _TS)),
    "metric_sources": _schema(("domain", _S), ("source_no", _I), ("id", _L), ("name", _S),
                              ("created_at", _TS), ("updated_at", _TS), ("value_1", _DBL),
                              ("value_2", _DBL), ("value_3", _DBL), ("value_4", _DBL),
                              ("value_5", _DBL)),
    "model_graph": _schema(("model", _S), ("layer", _S), ("domain", _S),
                           ("inputs", T.ArrayType(_S, True)), ("source_no", _I),
                           ("metric_1_from", _S), ("metric_2_from", _S)),
    "score_rows": _schema(("id", _L), ("random_value1", _L), ("random_value2", _L),
                          ("group_id", _L), ("random_factor", _DBL)),
    "feed_payloads": _schema(("payload_id", _L), ("fetched_at", _TS), ("source", _S), ("body", _S)),
    "task_records": _schema(("record_id", _L), ("region", _S), ("run_date", _D), ("outcome", _S),
                            ("processed_at", _TS)),
    "payment_corrections": _schema(("id", _L), ("order_id", _L), ("payment_method", _S), ("amount", _L),
                                   ("loaded_at", _TS)),
    "erasure_requests": _schema(("request_id", _L), ("customer_id", _L), ("requested_at", _TS)),
    "partition_manifest": _schema(("database", _S), ("table_name", _S), ("partition", _S),
                                  ("date_column", _S)),
}

# Key column of each landed table, for staging and duplicate reports.
KEYS = {
    "shop_customers": "id",
    "shop_orders": "id",
    "shop_payments": "id",
    "feed_payloads": "payload_id",
    "task_records": "record_id",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema; a column that the files lack is an error."""
    path = table_path(base_dir, name)
    stored = spark.read.parquet(path)
    if name not in SCHEMAS:
        return stored
    missing = sorted(set(SCHEMAS[name].names) - set(stored.columns))
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)
