"""Session settings and shared storage locations.

The library never picks a machine-local folder on its own: checkpoints go to
the folder the cluster names in ``spark.checkpoint.dir`` and stored tables to
a root the caller passes, or the session's warehouse folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution (runtime
# broadcast decisions, partition coalescing and skew-join splitting), Arrow
# for the few pandas steps, and streaming state kept in RocksDB rather than
# on the JVM heap, since deduplication state grows with the number of keys.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # fewer, larger tasks on large inputs; adaptive execution coalesces
    # small shuffle partitions towards the same target size
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "martwright",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where stored tables go by default."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Reads ``spark.checkpoint.dir``; when the session leaves it unset, a
    ``_checkpoints`` folder under the warehouse is used.  On a cluster that
    must not be a folder of one machine, so it is an error there.  The folder
    is also registered with the SparkContext so that ``DataFrame.checkpoint()``
    can cut lineage there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = warehouse_root(spark) + "/_checkpoints"
        if root.startswith(("file:", "/")) and not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share, not {root}")
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a SparkContext can still write tables there
        return root.rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(spark: SparkSession, df, name: str):
    """Write ``df`` as parquet under the checkpoint folder and read it back.

    Cuts the lineage the way ``checkpoint()`` does, with a columnar file that
    later branches can prune and filter.  Each call writes a new folder.
    """
    import uuid

    path = f"{checkpoint_root(spark)}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def cut_lineage(df):
    """``df`` stored under the checkpoint folder, so that it is neither computed twice nor lost with an executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
