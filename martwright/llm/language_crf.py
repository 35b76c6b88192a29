"""Language of every word and text by a linear-chain conditional random field.

Each word votes by its letters: the three-letter sequences in it, its first and
last letters, and the word itself as an entry of a learned lexicon.  Learned
transitions say how likely a text changes its language from one word to the
next, and forward-backward turns both into the probability of each language
for each word, so that texts in several languages are labelled word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.llm.text_arrays import RollingHash, byte_symbols, mixed, text_buffer, text_slices

#: Texts of each language that the field learns from at most, and runs of words taken from each.
TEXTS_PER_LANGUAGE = 250
RUNS_PER_TEXT = 7
#: Words after which a training sequence changes to another text, so that transitions see changes.
RUN_WORDS = 15
#: A run of words.  In writing without spaces, each 40 characters count as one.
RUN = re.compile(rf"(?:\S{{1,40}}\s*){{1,{RUN_WORDS}}}")
FEATURES = 2**15
UNDETERMINED = "und"


def _lower_table() -> tuple[np.ndarray, np.ndarray]:
    """Lower-case form of each byte, and which bytes belong to letters."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    letter = np.zeros(256, bool)
    letter[97:123] = letter[128:] = True
    return lower, letter


LOWER, LETTER = _lower_table()


class Words:
    """The words (runs of letters) of a text column with the hashed features of each."""

    def __init__(self, column: pa.Array):
        data, offsets = text_buffer(column)
        data = LOWER[data]
        # Capitals of the Latin-1 letters: C3 80..9E become C3 A0..BE.
        accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
        data[accented] += 0x20
        inside = np.concatenate([[False], LETTER[data], [False]])
        new_text = np.zeros(len(data) + 1, bool)
        new_text[offsets] = True
        start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | new_text[:-1]))
        self.start, self.end = start, np.flatnonzero(inside[1:-1] & (~inside[2:] | new_text[1:])) + 1
        self.first, self.offsets = np.searchsorted(start, offsets), offsets
        self.data, self.rolling = data, RollingHash(byte_symbols(data))
        self.is_letter = inside[1:-1]

    def grams(self) -> np.ndarray:
        """Feature of the three bytes around each byte; bytes beyond the word count as a blank."""
        padded = np.where(self.is_letter, self.data, 32).astype(np.uint64)
        before, after = np.append(32, padded[:-1]), np.append(padded[1:], 32)
        return _feature(before.astype(np.uint64) << np.uint64(16) | padded << np.uint64(8) | after.astype(np.uint64))

    def own(self) -> list[np.ndarray]:
        """Features of whole words: the word, its first and its last four bytes."""
        short = lambda a, b, kind: _feature(self.rolling.of(a, b) + np.uint64(kind))
        return [
            short(self.start, self.end, 1),
            short(self.start, np.minimum(self.start + 4, self.end), 2),
            short(np.maximum(self.end - 4, self.start), self.end, 3),
        ]

    def votes(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each word's features, one column per language."""
        out = sum(weights[f] for f in self.own())
        grams = self.grams()
        for k in range(weights.shape[1]):
            sums = np.concatenate([[0], np.cumsum(weights[grams, k], dtype=np.float64)])
            out[:, k] += sums[self.end] - sums[self.start]
        return out


def _feature(x: np.ndarray) -> np.ndarray:
    return (mixed(x + np.uint64(77)) % np.uint64(FEATURES)).astype(np.int64)


def marginals(votes: np.ndarray, first: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Probability of each language at each word, by forward-backward over all texts side by side.

    ``first`` bounds the words of each text, ``change[i, j]`` is the log weight
    of language j after language i.
    """
    emit = np.exp(votes - votes.max(axis=1, keepdims=True))
    step = np.exp(change - change.max())
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    start, length = first[:-1][order], length[order]
    active = np.searchsorted(-length, -np.arange(length.max(initial=0)), side="left")
    forward, backward = np.empty_like(emit), np.empty_like(emit)
    state = None
    for t, n in enumerate(active.tolist()):
        at = start[:n] + t
        state = emit[at] if t == 0 else (state[:n] @ step) * emit[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    state = np.zeros((0, votes.shape[1]))
    for t, n in reversed(list(enumerate(active.tolist()))):
        at = start[:n] + t
        joined = np.ones((n, votes.shape[1]))
        if len(state):
            joined[: len(state)] = state @ step.T
        joined /= joined.sum(axis=1, keepdims=True)
        backward[at] = joined
        state = joined * emit[at]
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


class LanguageField:
    """Feature weights and transitions of a fitted field."""

    def __init__(self, languages: list[str], weights: np.ndarray, change: np.ndarray):
        self.languages, self.weights, self.change = languages, weights, change

    @classmethod
    def fit(cls, texts: list[str], langs: list[str], passes: int = 25, rate: float = 0.3) -> LanguageField:
        """Maximise the likelihood of the words' languages by AdaGrad.

        Training sequences are made of runs of words from different texts.
        """
        languages = sorted(set(langs))
        n = len(languages)
        weights, change = np.zeros((FEATURES, n)), np.zeros((n, n))
        if n < 2:
            return cls(languages, weights, change)
        words = Words(pa.array(texts, pa.string()))
        own, grams = words.own(), words.grams()
        counts = np.diff(words.first)
        label = np.repeat([languages.index(x) for x in langs], counts)
        place = np.arange(len(label)) - np.repeat(words.first[:-1], counts)
        # Runs of words in a fixed random order; five runs make a sequence.
        run = np.repeat(np.arange(len(counts)), counts) * 1000 + place // RUN_WORDS
        order = np.lexsort((np.arange(len(run)), mixed(run.astype(np.uint64))))
        first = np.unique(np.append(np.arange(0, len(order), 5 * RUN_WORDS), len(order)))
        truth = np.eye(n)[label]
        linked = np.ones(len(order) - 1, bool)
        linked[first[1:-1] - 1] = False
        size = words.end - words.start
        letters = np.repeat(words.start - np.cumsum(size) + size, size) + np.arange(size.sum())
        owner = np.repeat(np.arange(len(size)), size)
        seen, seen_change = np.full_like(weights, 1e-6), np.full_like(change, 1e-6)
        for _ in range(passes):
            votes = words.votes(weights)[order]
            probability = marginals(votes, first, change)
            error = np.empty_like(truth)
            error[order] = truth[order] - probability
            slope = np.column_stack([
                sum(np.bincount(f, error[:, k], FEATURES) for f in own) + np.bincount(grams[letters], error[owner, k], FEATURES)
                for k in range(n)
            ]) / len(order) - 1e-6 * weights
            sure = truth[order]
            expected = probability[:-1][linked].T @ probability[1:][linked]
            slope_change = (sure[:-1][linked].T @ sure[1:][linked] - expected) / len(order) - 1e-4 * change
            seen, seen_change = seen + slope**2, seen_change + slope_change**2
            weights, change = weights + rate * slope / np.sqrt(seen), change + rate * slope_change / np.sqrt(seen_change)
        return cls(languages, weights.astype(np.float32), change)

    def read(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Of each text the language of most of its words, its share, and the number of words in another language."""
        words = Words(column)
        n_words = np.diff(words.first)
        if not self.languages or not n_words.sum():
            return [UNDETERMINED] * len(column), np.zeros(len(column)), np.zeros(len(column), np.int64)
        found = marginals(words.votes(self.weights), words.first, self.change)
        total = np.diff(np.concatenate([np.zeros((1, found.shape[1])), np.cumsum(found, axis=0)])[words.first], axis=0)
        best = total.argmax(axis=1)
        share = np.clip(total.max(axis=1) / np.maximum(n_words, 1), 0, 1)
        other = found.argmax(axis=1) != np.repeat(best, n_words)
        plain = (words.data >= 97) & (words.data <= 122)
        for i in np.flatnonzero((n_words > 0) & (np.diff(np.concatenate([[0], np.cumsum(plain)])[words.offsets]) == 0)):
            n_words[i] *= any(c.isalpha() for c in column[int(i)].as_py())  # other signs, such as dashes, are no letters
        names = [self.languages[b] if n else UNDETERMINED for b, n in zip(best, n_words)]
        return names, np.where(n_words > 0, share, 0.0), np.diff(np.concatenate([[0], np.cumsum(other)])[words.first])


def word_runs(text: str, seed: int) -> str:
    """RUNS_PER_TEXT runs of words from all over the text, chosen by the hashes of their places."""
    runs = [m.span() for m in RUN.finditer(text)]
    hashed = mixed(np.arange(len(runs), dtype=np.uint64) + np.uint64(seed % 2**64))
    return " ".join(" ".join(text[slice(*runs[i])].split()) for i in np.sort(np.argsort(hashed)[:RUNS_PER_TEXT]))


def learning_texts(labelled: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """(lang, hash, text): of each language the distinct texts with the least hashes, and of each some runs of its words."""
    rows = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    rows = rows.select(F.col(lang).alias("lang"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    least = rows.select("lang", "hash").distinct().withColumn("place", place).filter(F.col("place") <= texts_per_language)
    chosen = rows.join(F.broadcast(least.select("lang", "hash")), ["lang", "hash"])

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            runs = [word_runs(t.as_py(), h.as_py()) for t, h in zip(part.column("text"), part.column("hash"))]
            yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("hash"), pa.array(runs, pa.string())], ["lang", "hash", "text"])

    return chosen.mapInArrow(shorten, chosen.schema).dropDuplicates(["lang", "hash"])


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageField:
    """Fit on a bounded sample of the rows with a language."""
    chosen = learning_texts(labelled, text, lang, texts_per_language).toPandas().sort_values(["lang", "hash"])
    return LanguageField.fit(list(chosen["text"]), list(chosen["lang"]))


ADDED = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("n_switched", T.LongType())]


def identify_languages(docs: DataFrame, field: LanguageField, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``n_switched``, replacing columns of those names.

    ``lang_pred`` is the language with the greatest sum of word probabilities
    and ``score`` its mean probability; ``n_switched`` counts the words that are
    likelier in another language.  Texts that are null or have no letter are
    ``und`` with score 0.
    """
    names = [f.name for f in ADDED]
    kept = docs.drop(*names)
    schema = T.StructType([*kept.schema, *ADDED])
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, sent.value.read(part.column(text)))], schema.names)

    return kept.mapInArrow(read, schema)


def held_out() -> Column:
    """Documents that no language is learned from: crc32 of the id modulo 4 is 2."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its language, learned from three quarters of the documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    field = fit_languages(docs.filter(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), field)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "n_switched")
