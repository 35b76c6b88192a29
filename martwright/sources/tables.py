"""Stored tables that readers only ever see whole.

A table is written to a fresh version folder ``<root>/<name>/v_<id>`` and
only then published by a commit of its own in the log ``<root>/_commits``.
Every commit is a new folder, so writers never touch each other's files.  Readers resolve a table through the log, so a write
that stops midway leaves an unpublished folder that nobody reads: every
reader sees either the previous version or the new one.  A restarted build
can ask which tables a given build id already published and skip them.

Many tables of one shape can be written by a single job: each is then a
partition of one folder, and still published and read by its own name.

Replaced versions stay, since earlier readers may still use them, until
:meth:`TableStore.remove_replaced` removes those that the same store object
wrote.  Folders of other runs are never deleted; unpublished ones of a stopped
run are listed by :meth:`TableStore.unpublished`.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.session import warehouse_root

COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("version", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("build_id", T.StringType(), True),
    T.StructField("rows", T.LongType(), True),
    T.StructField("committed_at", T.TimestampNTZType(), False),
    T.StructField("seq", T.LongType(), False),
    T.StructField("columns", T.StringType(), True),
    T.StructField("part_column", T.StringType(), True),
])


class Version(NamedTuple):
    """Stored rows of a table: a whole folder, or the partition of it that carries the table's name."""

    path: str
    columns: str | None
    part_column: str | None = None
    rows: int | None = None


class TableStore:
    """Versioned table folders under one root, published through a commit log."""

    def __init__(self, spark: SparkSession, root: str | None = None, namespace: str = "marts"):
        self.spark = spark
        base = (root or warehouse_root(spark)).rstrip("/")
        self.root = f"{base}/{namespace}"
        self.log_path = f"{self.root}/_commits"
        self._written: dict[str, Version] = {}
        self._made: list[tuple[str, str]] = []  # table and version folder

    # -- publishing ---------------------------------------------------------
    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(self.log_path)
        except Exception as exc:  # no commit has been made yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def _latest(self) -> DataFrame | None:
        commits = self._commits()
        if commits is None:
            return None
        w = Window.partitionBy("table_name").orderBy(F.desc("seq"), F.desc("version"))
        return commits.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")

    def stage(self, name: str, df: DataFrame, partition_by: list[str] | None = None, count_rows: bool = True) -> Version:
        """Write ``df`` as a new version of ``name`` that nobody reads until it is published.

        ``count_rows`` counts the stored rows for the commit log, at the cost
        of one more pass over the written files' footers.
        """
        path = f"{self.root}/{name}/v_{_dt.datetime.now(_dt.timezone.utc):%Y%m%d%H%M%S%f}_{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._made.append((name, path))
        version = Version(path, df.schema.json())
        return version._replace(rows=self.open(version).count()) if count_rows else version

    def publish(self, versions: Mapping[str, Version], build_id: str | None = None) -> None:
        """Make versions the ones that readers see, all of them at the same moment."""
        same = {"build_id": build_id, "seq": time.time_ns() // 1000,
                "committed_at": _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)}
        records = [{"table_name": name, "version": v.path.rsplit("/v_", 1)[-1], **same, **v._asdict()} for name, v in versions.items()]
        if records:
            # an Arrow table reaches the log without starting Python workers
            table = pa.table({c: [r[c] for r in records] for c in COMMIT_SCHEMA.names})
            self.spark.createDataFrame(table, COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
                f"{self.log_path}/{next(iter(versions))}_{uuid.uuid4().hex}")
        self._written.update(versions)

    def write(self, name: str, df: DataFrame, build_id: str | None = None,
              partition_by: list[str] | None = None, count_rows: bool = True) -> str:
        """Write ``df`` as a new version of ``name`` and publish it."""
        version = self.stage(name, df, partition_by, count_rows)
        self.publish({name: version}, build_id)
        return version.path

    def write_parts(self, folder: str, df: DataFrame, part_column: str, names: Sequence[str],
                    build_id: str | None = None) -> None:
        """Replace the tables ``names`` by the rows of ``df`` whose ``part_column`` names them, in one job.

        A table without rows is published as an empty one.
        """
        # bring the rows of a table together, so that not every task writes a file for it
        version = self.stage(folder, df.hint("rebalance", F.col(part_column)), [part_column], count_rows=False)
        rows = {r[0]: r[1] for r in self.open(version).groupBy(part_column).count().collect()}
        self.publish({n: version._replace(part_column=part_column, rows=rows.get(n, 0)) for n in names}, build_id)

    # -- reading ------------------------------------------------------------
    def open(self, version: Version) -> DataFrame:
        """All rows of a version's folder."""
        # a partitioned table without rows has no file to take its columns from
        known = version.columns
        reader = self.spark.read.schema(T.StructType.fromJson(json.loads(known))) if known else self.spark.read
        return reader.parquet(version.path)

    def _find(self, names: Sequence[str]) -> dict[str, Version]:
        found = {n: self._written[n] for n in names if n in self._written}
        missing = [n for n in names if n not in found]
        latest = self._latest() if missing else None
        if latest is not None:
            rows = latest.where(F.col("table_name").isin(missing)).select("table_name", *Version._fields).collect()
            found |= {r[0]: Version(*r[1:]) for r in rows}
        unknown = [n for n in names if n not in found]
        if unknown:
            raise FileNotFoundError(f"table {unknown[0]!r} has not been published under {self.root}")
        return found

    def read(self, name: str) -> DataFrame:
        version = self._find([name])[name]
        rows = self.open(version)
        return rows.where(F.col(version.part_column) == name).drop(version.part_column) if version.part_column else rows

    def read_parts(self, names: Sequence[str]) -> DataFrame:
        """Rows of several tables written by :meth:`write_parts`, with the column that names their table."""
        folders: dict[Version, list[str]] = {}
        for name, version in self._find(names).items():
            folders.setdefault(version._replace(rows=None), []).append(name)
        return reduce(DataFrame.unionByName, [self.open(v).where(F.col(v.part_column).isin(n)) for v, n in folders.items()])

    def stored_rows(self, names: Sequence[str]) -> int:
        """Rows of several tables together, as counted when they were written."""
        return sum(v.rows or 0 for v in self._find(names).values())

    def published(self, build_id: str | None = None) -> DataFrame:
        """Latest published version of every table, optionally of one build."""
        latest = self._latest()
        if latest is None:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        if build_id is not None:
            latest = latest.where(F.col("build_id") == build_id)
        return latest

    def published_names(self, build_id: str) -> set[str]:
        """Names of the tables whose latest version belongs to ``build_id``."""
        return {r["table_name"] for r in self.published(build_id).select("table_name").collect()}

    def has_commit(self, name: str, build_id: str) -> bool:
        """Whether any version of ``name`` was published under ``build_id``."""
        commits = self._commits()
        if commits is None:
            return False
        hit = commits.where((F.col("table_name") == name) & (F.col("build_id") == build_id))
        return hit.limit(1).count() > 0

    def _folders(self, name: str) -> list[str]:
        """Every version folder of ``name``, published or not."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(folder):
            return []
        paths = [status.getPath() for status in fs.listStatus(folder)]
        return sorted(p.toString() for p in paths if p.getName().startswith("v_"))

    def unpublished(self, name: str) -> list[str]:
        """Version folders of ``name`` that no commit points to (stopped writes)."""
        folders, commits = self._folders(name), self._commits()
        seen = set()
        if folders and commits is not None:
            seen = {_leaf(r["path"]) for r in commits.where(F.col("table_name") == name).select("path").collect()}
        return [f for f in folders if _leaf(f) not in seen]

    def replaced(self, name: str) -> list[str]:
        """Version folders of ``name`` other than the one that readers see."""
        current = _leaf(self._find([name])[name].path)
        return [f for f in self._folders(name) if _leaf(f) != current]

    def remove_replaced(self, names: Sequence[str]) -> None:
        """Remove the versions of ``names`` that this object wrote and that readers no longer see."""
        current = {v.path for v in self._find(names).values()}
        for name, path in [m for m in self._made if m[0] in names and m[1] not in current]:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            self._made.remove((name, path))


def _leaf(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query for SQL without storing rows; returns ``df`` unchanged."""
    df.createOrReplaceTempView(name)
    return df
