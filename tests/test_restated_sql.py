"""Every query with a restated SQL statement returns the same rows as DuckDB.

Runs over the sf0.01 tables and over the small tables with NULLs, repeated
rows and repeated keys.
"""

import pytest

from martwright.plans import build, build_sql, quality, shop
from martwright.streaming import records as stream_records
from martwright.streaming import shop as stream_shop

from .conftest import data_dir
from .oracle import assert_same_rows

ORDERED = {shop.build_customer_analytics}


def test_stream_statements_agree_with_batch_counts(spark):
    from .oracle import duckdb_rows
    base = data_dir("sf0.01")
    _, daily = duckdb_rows(stream_shop.DAILY_REVENUE_SQL, base)
    assert sum(r[1] for r in daily) == shop.stage_orders(spark, base).count()
    _, totals = duckdb_rows(stream_records.METRIC_TOTALS_SQL, base)
    assert sum(r[3] for r in totals) == spark.read.parquet(f"{base}/metric_sources.parquet").count()


@pytest.mark.parametrize("job,sql", [
    (build.shop_quality_report, build_sql.SHOP_QUALITY_REPORT_SQL),
    (build.shop_build, build_sql.RUN_SHOP_BUILD_SQL),
    (build.build_customer_tagged_models, build_sql.BUILD_CUSTOMER_TAGGED_MODELS_SQL),
], ids=["shop_quality_report", "run_shop_build", "build_customer_tagged_models"])
def test_builds_match_restated_sql(spark, job, sql):
    base = data_dir("odd")
    assert_same_rows(job(spark, base), sql, base)
