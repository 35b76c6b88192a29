"""Seed files: header CSV loaded with declared column types.

A seed is a comma-separated file with a header row, standard double-quote
quoting (a quote inside a value is doubled), NULL written as an empty
unquoted field and an empty string as ``""``, dates as ``yyyy-MM-dd`` and timestamps as
``yyyy-MM-dd HH:mm:ss.SSSSSS``.  Loading is strict: a row with the wrong
number of fields or a value that does not parse as its declared type fails
the job, and the error names the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# Reading: an unquoted empty field is NULL by itself; a value equal to
# ``nullValue`` would also become NULL, so reading uses a character no text
# field holds, and a quoted empty field stays an empty string.
READ_OPTIONS = dict(CSV_OPTIONS, nullValue="\u0000", emptyValue="")


class SeedLoadError(RuntimeError):
    """A seed file holds a row that does not fit its declared schema."""


def holds_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a value in the file may go on in the next line.

    The first line of such a value leaves a quote open, so it has an odd number
    of quotes.  A lone carriage return counts as well.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path)
    return not lines.where((quotes % 2 == 1) | line.rlike("\r(?s:.)")).isEmpty()


def read_seed(spark: SparkSession, path: str, schema: T.StructType | None = None,
              multiline: bool | None = None) -> DataFrame:
    """Read one seed file strictly (``FAILFAST``) with ``schema``.

    Without a schema, types are inferred, which needs an extra pass over the
    file and is meant for exploration only.  A file with ``multiline`` values is
    parsed in one task, any other in as many as its size asks for; left out, a
    pass over the file's lines finds out which it is.
    """
    if multiline is None:
        multiline = holds_line_breaks(spark, path)
    reader = spark.read.options(**READ_OPTIONS).option("mode", "FAILFAST")
    reader = reader.option("multiLine", "true" if multiline else "false")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def load_seed(spark: SparkSession, path: str, schema: T.StructType, store, name: str,
              build_id: str | None = None, multiline: bool | None = None) -> str:
    """Load the seed at ``path`` into table ``name`` of ``store``.

    The write is where the file is parsed, so a malformed row surfaces there;
    it is re-raised as :class:`SeedLoadError` naming the file.
    """
    df = read_seed(spark, path, schema, multiline)
    try:
        return store.write(name, df, build_id=build_id)
    except Exception as exc:
        raise SeedLoadError(f"seed file {path} does not fit its schema: {exc}") from exc
