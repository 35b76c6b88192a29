"""Byte-pair encoding and decoding by speculation and verification.

Every distinct piece of text between white space is first cut greedily into
its longest vocabulary tokens.  A cut is what byte-pair merging would give
exactly when no merge crosses the border of any two neighbours, which is
tested for all neighbours of all words at once.  Only words that fail the test
are merged step by step.

The codec follows tokenizer files of the ``tokenizers`` library that hold a
BPE model with an end-of-word suffix, lower-casing, NFC, a split pattern and
byte-level symbols, and no decoder.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.text_arrays import WORD_SPACE, text_buffer, text_slices, word_bounds

#: White space beyond ASCII, as a pattern for Arrow.
WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NO_LIMIT = np.iinfo(np.int64).max
#: Distinct words whose encoding a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Symbols up to which a word is merged without a heap.
SHORT_WORD = 40


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    stand_in = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(stand_in)) for b in range(256)]


class MergeTables:
    """The vocabulary and merges of a tokenizer file as arrays, built once and sent to the tasks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.suffix = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.pattern = pattern
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*self.vocab.values(), *self.special.values()])
        self.names = [""] * size
        for name, token in [*self.vocab.items(), *self.special.items()]:
            self.names[token] = name
        self.size = size
        #: Rank of the merge that makes a token (-1: a single symbol) and its two parts.
        self.made_at = np.full(size, -1, np.int64)
        self.first = np.full(size, -1, np.int64)
        self.second = np.full(size, -1, np.int64)
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            a, b, whole = self.vocab[left], self.vocab[right], self.vocab[left + right]
            self.ranks[a, b] = rank, whole
            self.made_at[whole], self.first[whole], self.second[whole] = rank, a, b
        pairs = sorted((a * size + b, rank) for (a, b), (rank, _) in self.ranks.items())
        self.pair_keys = np.array([key for key, _ in pairs], np.int64)
        self.pair_ranks = np.array([rank for _, rank in pairs], np.int64)
        self._build_trie()

    def _build_trie(self) -> None:
        """States of all token prefixes; tokens that merging never yields are left out."""
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        children: dict[int, int] = {}
        inner, final = [-1], [-1]
        for name, token in self.vocab.items():
            ends = name.endswith(self.suffix) and name != self.suffix
            body = name.removesuffix(self.suffix) if ends else name
            if any(c not in byte_of for c in body):
                continue
            symbols = [self.vocab[c] for c in body]
            if ends:
                symbols[-1] = self.vocab[body[-1] + self.suffix]
            if self.merge(symbols) != [token]:
                continue
            state = 0
            for c in body:
                key = state * 256 + byte_of[c]
                if key not in children:
                    children[key] = len(inner)
                    inner.append(-1)
                    final.append(-1)
                state = children[key]
            (final if ends else inner)[state] = token
        keys = sorted(children)
        self.step_keys = np.array(keys, np.int64)
        self.step_states = np.array([children[k] for k in keys], np.int64)
        self.inner, self.final = np.array(inner, np.int64), np.array(final, np.int64)

    def merge(self, symbols: list[int]) -> list[int]:
        """Exact merging: the earliest learned pair first, the leftmost of equals."""
        if len(symbols) <= SHORT_WORD:
            return self._merge_short(symbols)
        tokens, after = list(symbols), list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        heap = [(*self.ranks[p], i, p) for i, p in enumerate(zip(tokens, tokens[1:])) if p in self.ranks]
        heap = [(rank, i, whole, pair) for rank, whole, i, pair in heap]
        heapq.heapify(heap)
        while heap:
            _, i, whole, pair = heapq.heappop(heap)
            j = after[i]
            if j >= len(tokens) or (tokens[i], tokens[j]) != pair:
                continue
            tokens[i], tokens[j], after[i] = whole, -1, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(tokens) and (new := (tokens[a], tokens[b])) in self.ranks:
                    rank, merged = self.ranks[new]
                    heapq.heappush(heap, (rank, a, merged, new))
        return [t for t in tokens if t >= 0]

    def _merge_short(self, symbols: list[int]) -> list[int]:
        """The same by looking through all pairs again after each merge, which is faster for a few symbols."""
        ranks, none = self.ranks, (NO_LIMIT, -1)
        tokens = list(symbols)
        found = [ranks.get(pair, none) for pair in zip(tokens, tokens[1:])]
        while found and (best := min(found)) is not none:
            i = found.index(best)
            tokens[i : i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = ranks.get((tokens[i - 1], tokens[i]), none)
            if i < len(found):
                found[i] = ranks.get((tokens[i], tokens[i + 1]), none)
        return tokens

    def longest_matches(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy cuts of all words at once: each token with the index of its word, in order."""
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        start = ends - np.array([len(w) for w in words])
        word = np.arange(len(words))
        at, state = start.copy(), np.zeros(len(words), np.int64)
        best, best_end = np.full(len(words), -1, np.int64), start.copy()
        found_word, found_token = [], []
        while len(word):
            open_ = at < ends[word]
            key = state * 256 + data[np.minimum(at, len(data) - 1)]
            place = np.minimum(np.searchsorted(self.step_keys, key), len(self.step_keys) - 1)
            moved = open_ & (self.step_keys[place] == key)
            state = np.where(moved, self.step_states[place], 0)
            at = at + moved
            token = np.where(at == ends[word], self.final[state], self.inner[state])
            better = moved & (token >= 0)
            best, best_end = np.where(better, token, best), np.where(better, at, best_end)
            stuck = ~moved
            if stuck.any():
                found_word.append(word[stuck])
                found_token.append(best[stuck])
                at = np.where(stuck, best_end, at)
                best = np.where(stuck, -1, best)
                keep = ~stuck | (at < ends[word])
                word, at, state, best, best_end = (x[keep] for x in (word, at, state, best, best_end))
        owner, tokens = np.concatenate(found_word), np.concatenate(found_token)
        order = np.argsort(owner, kind="stable")
        return owner[order], tokens[order]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging keeps the border between each left token and its right neighbour.

        Undoes the merges of both tokens from the latest to the earliest and
        looks, at every moment, whether the pair at the border would have been
        merged before the merge undone last.
        """
        good = np.ones(len(left), bool)
        where, limit = np.arange(len(left)), np.full(len(left), NO_LIMIT)
        while len(where):
            key = left * self.size + right
            place = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            crossed = (self.pair_keys[place] == key) & (self.pair_ranks[place] < limit)
            good[where[crossed]] = False
            a, b = self.made_at[left], self.made_at[right]
            undo_left = a > b
            # A crossing merge of equal rank comes before one to its right, not before one to its left.
            limit = np.where(undo_left, a, b + 1)
            left, right = np.where(undo_left, self.second[left], left), np.where(undo_left, right, self.first[right])
            more = ~crossed & (np.maximum(a, b) >= 0)
            where, left, right, limit = where[more], left[more], right[more], limit[more]
        return good


class WordEncoder:
    """Encodes white-space separated pieces of text, remembering those seen."""

    def __init__(self, tables: MergeTables):
        self.tables = tables
        self.pattern = regex.compile(tables.pattern)
        self.special = regex.compile("(" + "|".join(map(regex.escape, tables.special)) + ")") if tables.special else None
        self.symbols = byte_symbols()
        self.known: dict[str, tuple[bytes, str]] = {}

    def words_of(self, piece: str) -> list[str | int]:
        """The words of a piece after normalisation, and the ids of special tokens in it."""
        if self.special and "<" in piece and len(parts := self.special.split(piece)) > 1:
            return [w for p in parts for w in ([self.tables.special[p]] if p in self.tables.special else self.words_of(p))]
        if not piece.isascii():
            piece = unicodedata.normalize("NFC", piece)
        # Character by character: str.lower() also looks at the neighbours of a capital sigma.
        lower = "".join(c.lower() for c in piece) if "Σ" in piece else piece.lower()
        return self.pattern.findall(lower)

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces that are not known yet, all together."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list(pieces.difference(self.known))
        cut = [self.words_of(p) for p in new]
        words = list({w for ws in cut for w in ws if isinstance(w, str)})
        encoded = dict(zip(words, self.encode_words(words)))
        names = self.tables.names
        for piece, ws in zip(new, cut):
            ids = [i for w in ws for i in (encoded[w] if isinstance(w, str) else [w])]
            self.known[piece] = pack(f"<{len(ids)}I", *ids), " ".join([names[i] for i in ids])

    def encode_words(self, words: list[str]) -> list[list[int]]:
        if not words:
            return []
        tables, data = self.tables, [w.encode("utf-8", "surrogatepass") for w in words]
        owner, tokens = tables.longest_matches(data)
        failed = np.zeros(len(words), bool)
        failed[owner[tokens < 0]] = True
        inside = (owner[1:] == owner[:-1]) & (tokens[1:] >= 0) & (tokens[:-1] >= 0)
        left, right = tokens[:-1][inside], tokens[1:][inside]
        pairs, back = np.unique(left * tables.size + right, return_inverse=True)
        good = tables.compatible(pairs // tables.size, pairs % tables.size)[back]
        failed[owner[1:][inside][~good]] = True
        bounds = np.searchsorted(owner, np.arange(len(words) + 1)).tolist()
        tokens = tokens.tolist()
        out = [tokens[a:b] for a, b in zip(bounds, bounds[1:])]
        for i in np.flatnonzero(failed):
            text = [self.symbols[b] for b in data[i]]
            text[-1] += tables.suffix
            out[i] = tables.merge([tables.vocab[c] for c in text])
        return out

    def encode(self, column: pa.Array) -> tuple[pa.Array, pa.Array]:
        """For each text its ids as little-endian 32-bit integers, and the decoded text.

        Each distinct piece of the column is encoded once; Arrow puts the results together.
        """
        column = pc.replace_substring_regex(pc.fill_null(column, ""), WIDE_SPACE, " ")
        data, offsets = text_buffer(column)
        begin, end, first = word_bounds(data, offsets)
        bounds = np.concatenate([[0], np.cumsum(end - begin)])
        pieces = pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(bounds), pa.py_buffer(data[~WORD_SPACE[data]])).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        self.learn(set(distinct))
        found = [self.known[p] for p in distinct]
        ids = pa.array([i for i, _ in found], pa.large_binary()).take(pieces.indices)
        words = pa.array([w for _, w in found], pa.large_string()).take(pieces.indices)
        said = pc.greater(pc.binary_length(words), 0)  # a piece may decode to nothing
        after = np.concatenate([[0], np.cumsum(said.to_numpy(zero_copy_only=False))])[first]
        joined = lambda parts, ends, between: pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), parts), between)
        return joined(ids, first, pa.scalar(b"", pa.large_binary())), joined(words.filter(said), after, pa.scalar(" ", pa.large_string()))


def encode_documents(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (little-endian unsigned 32-bit integers) and ``decoded`` to each row.

    A null text counts as empty and gives no ids and an empty decoded text.
    The row's other columns stay as they are, except any that are called
    ``token_ids`` or ``decoded``, which are replaced.
    """
    return _encoded(docs, tokenizer_path, text, "token_ids binary, decoded string", lambda ids, decoded: (ids, decoded))


def _encoded(docs: DataFrame, tokenizer_path: str, text: str, added: str, finish) -> DataFrame:
    tables = docs.sparkSession.sparkContext.broadcast(MergeTables(tokenizer_path))
    names = [part.split()[0] for part in added.split(", ")]
    kept = docs.drop(*names)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), added])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tables.value)
        for batch in text_slices(batches, text):
            ids, decoded = encoder.encode(batch.column(text))
            columns = list(zip(*[finish(*found) for found in zip(ids.to_pylist(), decoded.to_pylist())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], [*batch.schema.names, *names])

    return kept.mapInArrow(encode, schema)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them.

    The tokenizer file defaults to ``word_bpe_49k.json`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")

    def digest(ids: bytes, decoded: str) -> tuple[int, str, str]:
        sha = hashlib.sha256
        return len(ids) // 4, sha(ids).hexdigest(), sha(decoded.encode("utf-8", "surrogatepass")).hexdigest()

    return _encoded(docs, path, "text", "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digest).select(
        "doc_id", F.col("n_tokens"), "ids_sha256", "decoded_sha256"
    )
