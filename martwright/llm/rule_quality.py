"""Text quality from a sparse ensemble of rules.

Small decision trees over text statistics propose rules: every path from a root
to a node is a conjunction of comparisons such as ``upper_share > 0.3 and
distinct_share <= 0.5``.  A logistic regression with an L1 penalty weighs them
and drops most.  The rest become one Spark column expression over the
statistics, so scoring a corpus shuffles nothing.

The statistics are shares and means, taken over whole texts, none of which
depends on the language or on where a text comes from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.llm.text_arrays import RollingHash, byte_symbols, text_buffer, text_slices, word_bounds

#: Labelled rows that a classifier is fitted on at most, chosen by a hash of their text.
SAMPLE_ROWS = 5_000
TREES = 20
DEPTH = 3
LEAST_ROWS = 20
OWN = "_text_statistics"


def _among(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


#: Bytes of each kind.  Letters beyond ASCII take no part in the kinds.
KINDS = {
    "upper_share": _among(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "digit_share": _among(b"0123456789"),
    "stop_share": _among(b".,"),
    "mark_share": _among(b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~"),
    "line_share": _among(b"\n"),
}
STATISTICS = ["n_words", "word_length", "distinct_share", *KINDS]


def text_statistics(column: pa.Array) -> np.ndarray:
    """A row of STATISTICS for each text; a null text counts as empty."""
    data, offsets = text_buffer(column)
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    characters = np.maximum(total(data & 0xC0 != 0x80), 1)
    start, end, first = word_bounds(data, offsets)
    n_words = np.diff(first)
    text = np.repeat(np.arange(len(n_words)), n_words)
    hashed = RollingHash(byte_symbols(data)).of(start, end)
    order = np.lexsort((hashed, text))
    text, hashed = text[order], hashed[order]
    again = (text[1:] == text[:-1]) & (hashed[1:] == hashed[:-1])
    distinct = n_words - np.bincount(text[1:][again], minlength=len(n_words))
    words = np.maximum(n_words, 1)
    return np.column_stack([n_words, characters / words, distinct / words, *(total(k[data]) / characters for k in KINDS.values())])


def with_statistics(docs: DataFrame, text: str) -> DataFrame:
    """Add the column ``_text_statistics``, a struct of STATISTICS."""
    fields = T.StructType([T.StructField(n, T.DoubleType()) for n in STATISTICS])
    schema = T.StructType([*docs.schema, T.StructField(OWN, fields)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            values = text_statistics(part.column(text)).astype(float)
            struct = pa.StructArray.from_arrays([pa.array(v) for v in values.T.copy()], STATISTICS)
            yield pa.RecordBatch.from_arrays([*part.columns, struct], schema.names)

    return docs.mapInArrow(measure, schema)


@dataclass
class Rule:
    """Comparisons (statistic, is greater, bound) that must all hold, and the weight that then counts."""

    terms: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        held = F.lit(True)
        for name, greater, bound in self.terms:
            value = F.col(OWN)[name]
            held = held & (value > bound if greater else value <= bound)
        return F.when(held, self.weight).otherwise(0.0)


def tree_rules(x: np.ndarray, y: np.ndarray, names: list[str], rng: np.random.Generator) -> set[tuple]:
    """The conjunctions on the paths of one tree, grown on a resample with some of the statistics."""
    rows = rng.integers(0, len(y), len(y))
    x, y = x[rows], y[rows]
    use = rng.choice(len(names), max(2, len(names) // 2), replace=False)
    found: set[tuple] = set()
    nodes = [(np.arange(len(y)), ())]
    while nodes:
        at, terms = nodes.pop()
        if len(terms) == DEPTH or len(at) < 2 * LEAST_ROWS or y[at].min() == y[at].max():
            continue
        best = (1e-9, None)
        for f in use:
            order = at[np.argsort(x[at, f], kind="stable")]
            value, ones = x[order, f], np.cumsum(y[order])
            n = np.arange(1, len(at) + 1)
            cut = np.flatnonzero((value[1:] > value[:-1]) & (n[:-1] >= LEAST_ROWS) & (len(at) - n[:-1] >= LEAST_ROWS))
            if len(cut):
                # Gini gain, up to a constant factor
                left, right = ones[cut] / n[cut], (ones[-1] - ones[cut]) / (len(at) - n[cut])
                gain = n[cut] * (len(at) - n[cut]) * (left - right) ** 2 / len(at) ** 2
                i = int(np.argmax(gain))
                if gain[i] > best[0]:
                    best = gain[i], (f, float(value[cut[i]] + value[cut[i] + 1]) / 2)
        if best[1] is None:
            continue
        f, bound = best[1]
        for greater in (False, True):
            path = (*terms, (names[f], greater, bound))
            found.add(tuple(sorted(path)))
            nodes.append((at[(x[at, f] > bound) == greater], path))
    return found


def lasso_logistic(held: np.ndarray, y: np.ndarray, penalty: float, steps: int = 300) -> tuple[float, np.ndarray]:
    """Intercept and weights of an L1-penalised logistic regression, by accelerated proximal gradient steps."""
    a = np.column_stack([np.ones(len(y)), held])
    step = 4 * len(y) / np.linalg.norm(a, 2) ** 2
    w = v = np.zeros(a.shape[1])
    for k in range(steps):
        new = v - step * a.T @ (1 / (1 + np.exp(-a @ v)) - y) / len(y)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - step * penalty, 0)
        w, v = new, new + k / (k + 3) * (new - w)
    return float(w[0]), w[1:]


class RuleEnsemble:
    """Weighted rules over text statistics."""

    def __init__(self, intercept: float, rules: list[Rule]):
        self.intercept, self.rules = intercept, rules

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, names: list[str], penalty: float = 0.002, seed: int = 7) -> RuleEnsemble:
        """Fit on statistics and 0/1 labels; without two kinds of label the score is constant."""
        if not len(y) or y.min() == y.max():
            return cls(0.0 if not len(y) else float(6 * y[0] - 3), [])
        rng = np.random.default_rng(seed)
        terms = sorted(set().union(*(tree_rules(x, y, names, rng) for _ in range(TREES))))
        held = np.ones((len(y), len(terms)))
        for i, rule in enumerate(terms):
            for name, greater, bound in rule:
                held[:, i] *= (x[:, names.index(name)] > bound) == greater
        intercept, weights = lasso_logistic(held, y, penalty)
        return cls(intercept, [Rule(t, float(w)) for t, w in zip(terms, weights) if w])

    def score(self) -> Column:
        """Probability of label 1 as an expression over the statistics of a row."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + rule.column()
        return 1 / (1 + F.exp(-total))


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> RuleEnsemble:
    """Fit on rows with a 0/1 label; of more than ``sample_rows`` those whose text has the least hash."""
    chosen = labelled.filter(F.col(label).isin(0, 1)).orderBy(F.xxhash64(text)).limit(sample_rows)
    measured = with_statistics(chosen.select(F.col(text).alias("text"), F.col(label).cast("double").alias("label")), "text")
    rows = measured.select("label", f"{OWN}.*").toPandas()
    return RuleEnsemble.fit(rows[STATISTICS].to_numpy(), rows["label"].to_numpy(), STATISTICS)


def score_quality(docs: DataFrame, ensemble: RuleEnsemble, text: str = "text", score: str = "score") -> DataFrame:
    """Add the score of each text, from 0 to 1, replacing a column of that name; null texts score as empty ones."""
    return with_statistics(docs.drop(score, OWN), text).withColumn(score, ensemble.score()).drop(OWN)


def learning_rows(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Labelled documents that a classifier may learn from: crc32 of the id modulo 5 is not 0.

    At most ``sample_rows`` labels, those with the least hash of their id, are
    taken before they meet the texts, so that no text is shuffled.
    """
    usable = labels.select("doc_id", "quality").filter(F.col("quality").isin(0, 1) & ~held_out())
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document a quality score learned from four fifths of the labels, and whether it is good enough."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = score_quality(docs, fit_quality(learning_rows(docs, labels)))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
