"""Turn raw documents into training sequences, stage by stage.

``STAGES`` lists the stages in their order.  Each takes the documents that the
stage before it kept, and all but the last return documents: the same columns,
fewer rows or shorter texts.  Ids may repeat or be null: rows are told apart by
their place, so documents must come from stored files or another source that gives
its rows in the same order each time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import bestfit_packing, language_crf, phrase_dedup, rule_quality, weighted_minhash
from martwright.session import checkpoint_root

LEAST_QUALITY = 0.3
#: Mean probability of a text's main language below which it is no text in a known language.
LEAST_LANGUAGE = 0.35
#: Bytes of a passage that is cut where it occurs again: passages of over 50 words of prose have more.
PASSAGE_BYTES = 250


def _set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The documents with all columns but id and text under names that no operator uses, and the columns as they were."""
    names = {c: c if c in ("doc_id", "text") else f"_aside_{i}" for i, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(new).alias(old) for old, new in names.items()]


def _numbered(docs: DataFrame) -> DataFrame:
    """Tell rows apart that have the same id, by their place in the source."""
    return docs.withColumn("_row", F.monotonically_increasing_id())


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that look like those labelled as bad."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    ensemble = rule_quality.fit_quality(rule_quality.learning_rows(docs, labels))
    rows, columns = _set_aside(docs)
    return rule_quality.score_quality(rows, ensemble).filter(F.col("score") >= LEAST_QUALITY).select(columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the corpus is labelled with."""
    field = language_crf.fit_languages(docs.filter(~language_crf.held_out()))
    rows, columns = _set_aside(docs)
    known = (F.col("lang_pred") != language_crf.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE)
    return language_crf.identify_languages(rows, field).filter(known).select(columns)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first row of each class of near duplicates, whatever the ids of its rows."""
    rows, columns = _set_aside(_numbered(docs))
    row = columns.pop()
    rows = rows.withColumn("_number", row)
    classes = weighted_minhash.near_duplicate_classes(rows, "_number")
    return rows.join(classes.filter("_number <> class_id").select("_number"), "_number", "left_anti").select(columns)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of PASSAGE_BYTES and more wherever they occur again, and correct ``n_chars``.

    One place of each passage stays.  A cut through a character removes what is left of it.
    """
    rows, columns = _set_aside(docs)
    cut = phrase_dedup.remove_repeated_strings(rows, length=PASSAGE_BYTES, keep_first=True)
    rest = F.translate(F.make_valid_utf8(F.col("kept_bytes").cast("string")), "\ufffd", "")
    changed = F.col("n_removed") > 0
    cut = cut.withColumn("text", F.when(changed, rest).otherwise(F.col("text"))).select(*columns, changed.alias("_changed"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("_changed"), F.length("text")).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Say which training sequence each document goes to: one row per piece, with the piece's own text.

    Only texts longer than the longest sequence are cut into several pieces.
    """
    rows = _numbered(docs.select("doc_id", "text"))
    pieces = bestfit_packing.pack_words(rows, "_row")
    words = F.slice(F.regexp_extract_all("text", F.lit(r"[^ \t-\r]+"), F.lit(0)), F.col("first_word").cast("int") + 1, F.col("n_words").cast("int"))
    whole = (F.col("first_word") == 0) & (F.col("n_words") < max(bestfit_packing.LENGTHS))
    text = F.when(whole, F.col("text")).otherwise(F.array_join(words, " "))
    return rows.join(pieces, "_row").withColumn("text", text).drop("_row")


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", no_near_duplicates),
    ("repeated passages", no_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each stored as Parquet in the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
