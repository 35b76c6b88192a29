"""Streams over landing folders, where new parquet files of a table arrive."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.sources.landed import SCHEMAS


def landing_stream(spark: SparkSession, path: str, table: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of ``table`` as files land in ``path``.

    Files are taken in arrival order; ``max_files_per_trigger`` bounds how
    many one micro-batch takes.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def landed_rows(spark: SparkSession, path: str, table: str) -> DataFrame:
    """All rows of ``table`` that have landed in ``path`` so far; none if no file has."""
    try:
        return spark.read.schema(SCHEMAS[table]).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMAS[table])


def file_of_row() -> list[F.Column]:
    """The file a row came from, and when that was last written, in milliseconds."""
    return [F.col("_metadata.file_path").alias("file"), F.unix_millis("_metadata.file_modification_time").alias("file_time")]


def newest_files(rows: DataFrame) -> dict[str, tuple[int, int]]:
    """Per table (``landed_in``) of the rows, the latest ``file_time`` and how many files have it.

    Files often share a time: some file systems keep whole seconds only.
    """
    per_time = rows.groupBy("landed_in", "file_time").agg(F.count_distinct("file").alias("files"))
    newest = per_time.groupBy("landed_in").agg(F.max(F.struct("file_time", "files")))
    return {table: tuple(files) for table, files in newest.collect()}


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


def start(writer, trigger: str, name: str) -> StreamingQuery:
    writer = writer.queryName(name)
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
