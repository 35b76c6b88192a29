"""Terms of whole texts, counted text by text with array operations.

A term is a run of the bytes that its table admits, with A to Z lower-cased.
All bytes of characters beyond ASCII are admitted, so no character is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from martwright.llm.text_arrays import text_buffer

#: Bytes of text whose terms are counted at once; longer texts are counted piece by piece.
PIECE_BYTES = 16_000_000

LETTERS = np.zeros(256, bool)
LETTERS[ord("A") : ord("Z") + 1] = LETTERS[ord("a") : ord("z") + 1] = LETTERS[128:] = True
LETTERS_AND_DIGITS = LETTERS.copy()
LETTERS_AND_DIGITS[ord("0") : ord("9") + 1] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def _pieces(data: np.ndarray, admitted: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Stretches of about ``limit`` bytes that end between terms."""
    start = 0
    while start < len(data):
        end, step = start + limit, 1024
        while end < len(data):
            gaps = np.flatnonzero(~admitted[data[end : end + step]])
            if len(gaps):
                end += int(gaps[0])
                break
            end, step = end + step, 2 * step
        yield start, min(end, len(data))
        start = min(end, len(data))


def term_counts(column: pa.Array, admitted: np.ndarray, limit: int = PIECE_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Each text's distinct terms: text index, term code, occurrences; and the terms that the codes stand for.

    Nulls have no terms.  Rows are sorted by text.
    """
    data, offsets = text_buffer(column)
    parts = []
    for start, end in _pieces(data, admitted, limit):
        piece = data[start:end]
        inside = admitted[piece]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        heads = offsets[np.searchsorted(offsets, start) : np.searchsorted(offsets, end)] - start
        first[heads] = inside[heads]
        bounds = np.append(np.flatnonzero(first[inside]), np.count_nonzero(inside))
        terms = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(LOWER[piece[inside]])).dictionary_encode()
        text = np.searchsorted(offsets, np.flatnonzero(first) + start, side="right") - 1
        n_terms = max(len(terms.dictionary), 1)
        cells, n = np.unique(text * n_terms + terms.indices.to_numpy(), return_counts=True)
        parts.append((cells // n_terms, cells % n_terms, n, terms.dictionary))
    if len(parts) == 1:
        return parts[0]
    if not parts:
        none = np.zeros(0, np.int64)
        return none, none, none, pa.array([], pa.large_string())
    words = pa.chunked_array([p[3] for p in parts]).combine_chunks().dictionary_encode()
    before = np.cumsum([0, *(len(p[3]) for p in parts)])
    codes = words.indices.to_numpy()
    cells = np.concatenate([text * len(words.dictionary) + codes[code + b] for (text, code, _, _), b in zip(parts, before)])
    cells, where = np.unique(cells, return_inverse=True)
    n = np.zeros(len(cells), np.int64)
    np.add.at(n, where, np.concatenate([p[2] for p in parts]))
    return cells // len(words.dictionary), cells % len(words.dictionary), n, words.dictionary
