"""Shared storage locations come from the session's settings."""

from martwright.session import checkpoint_root, materialize, warehouse_root


def test_checkpoint_folder_follows_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_materialized_copies_live_under_the_checkpoint_folder(spark):
    df = materialize(spark, spark.range(5), "probe")
    files = df.inputFiles()
    assert files and all(checkpoint_root(spark).split(":")[-1] in f for f in files)
    assert df.count() == 5


def test_warehouse_root_is_the_session_setting(spark):
    assert warehouse_root(spark).endswith(spark.conf.get("spark.sql.warehouse.dir").rstrip("/").split(":")[-1])
