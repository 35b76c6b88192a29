"""Statistics over whole corpora against plain versions, on small rows made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import lexical_search, posting_lists, source_divergence, term_arrays
from tests.conftest import data_dir

LETTERS = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
LETTERS_AND_DIGITS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcDEé漢", k=rng.randint(1, 3))) for _ in range(60)]
    out = [rng.choice([" ", ", ", "7", "\n"]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(120)]
    return [*out, out[0], out[0], None, "", "1234 !?", "É" * 300, "ÀÉÎ àéî 5a5"]


@pytest.mark.parametrize("limit", [7, 100, 10**6])
@pytest.mark.parametrize("pattern,admitted", [(LETTERS, term_arrays.LETTERS), (LETTERS_AND_DIGITS, term_arrays.LETTERS_AND_DIGITS)])
def test_terms_of_texts(texts, limit, pattern, admitted):
    """Also when a text is counted in pieces."""
    text, code, n, words = term_arrays.term_counts(pa.array(texts), admitted, limit)
    got = defaultdict(Counter)
    for t, c, k in zip(text, code, n):
        got[t][words[int(c)].as_py()] += int(k)
    for i, t in enumerate(texts):
        assert got[i] == Counter(re.findall(pattern, lowered(t)))


def divergence(rows, least, listed):
    """Plain version, by the formula: every share of every term in every source."""
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        found = Counter(re.findall(LETTERS, lowered(text)))
        groups[lang].add(source)
        docs[lang].update(found.keys())
        counts[lang, source].update(found)
    out = set()
    for lang, sources in groups.items():
        kept = sorted(t for t, d in docs[lang].items() if d >= least)

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        of = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(of[s][t] - of[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(whole[t] - of[s][t], t.encode()) for t in kept if counts[lang, s][t] and of[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:listed])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("least,block", [(3, 50_000), (8, 40), (10**6, 50_000)])
def test_divergence_of_sources(spark, monkeypatch, texts, least, block):
    """With one block of terms, with many, and without any frequent term."""
    monkeypatch.setattr(source_divergence, "LEAST_BLOCK", block)
    monkeypatch.setattr(source_divergence, "MOST_BLOCK", block)
    rng = random.Random(1)
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", "", None, "a"]), t) for t in texts] + [("xx", "only", "one source"), ("en", "no terms", "77")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(3)
    got = source_divergence.source_divergence(docs, least_documents=least, listed=5).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == divergence(rows, least, 5)


def test_divergence_without_rows(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string, n long")
    assert source_divergence.source_divergence(docs).isEmpty()


def ranking(docs, items, k):
    """Plain version, by the formula."""
    found = {i: Counter(re.findall(LETTERS_AND_DIGITS, lowered(t))) for i, t in docs}
    found = {i: c for i, c in found.items() if c}
    n, length = len(found), sum(c.total() for c in found.values())
    holding = Counter(t for c in found.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in found.items():
            damping = 75 + 25 * c.total() * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * damping))
                for t in re.findall(LETTERS_AND_DIGITS, lowered(text))
            )
            scores += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("per_pass,cells", [(200_000, 8_000_000), (50, 2000)])
def test_ranked_documents(spark, monkeypatch, texts, per_pass, cells):
    """In one pass and one chunk, and in several."""
    monkeypatch.setattr(lexical_search, "TERMS_PER_PASS", per_pass)
    monkeypatch.setattr(lexical_search, "CHUNK_CELLS", cells)
    docs, items = list(enumerate(texts)), [(10 * i, t) for i, t in enumerate(texts[::5])] + [(7, "nowhere"), (8, None), (9, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string")
    got = lexical_search.rank_documents(frame, asked, 7).collect()
    assert sorted(map(tuple, got)) == ranking(docs, items, 7)
    assert lexical_search.rank_documents(frame.limit(0), asked).isEmpty()
    assert lexical_search.rank_documents(frame, asked.limit(0)).isEmpty()


def test_sums_in_common_are_taken_once():
    rng = random.Random(2)
    sets = [rng.sample(range(40), rng.randint(1, 30)) for _ in range(25)]
    plan = lexical_search.share_sums(sets, 40)
    values = rng.sample(range(1000), 40)
    for level in plan.levels:
        values += [values[a] + values[b] for a, b in level]
    assert [values[t] for t in plan.totals] == [sum(values[i] for i in s) for s in sets]
    assert len(values) - 40 < sum(len(s) - 1 for s in sets)


def exact_neighbours(rows, asks, k):
    """Plain version: every row against every query."""
    usable = sorted({(i, tuple(v)) for i, v in rows if i is not None and v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v) and any(v)})
    at = np.array([v for _, v in usable])
    out = {}
    for i, v in usable:
        if i % asks == 0:
            distance = np.sqrt(((at - v) ** 2).sum(axis=1))
            out[i] = sorted((d, j) for d, (j, _) in zip(distance.tolist(), usable) if j != i)[:k]
    return out


def test_near_vectors(spark, monkeypatch):
    """Copies of one vector make up a third of the rows; some vectors can't take part."""
    monkeypatch.setattr(posting_lists, "LIST_ROWS", 40)
    monkeypatch.setattr(posting_lists, "PART_ROWS", 30)
    monkeypatch.setattr(posting_lists, "PART_QUERIES", 7)
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(20, 8))
    vectors = [(middles[i % 20] + 0.2 * rng.normal(size=8)).tolist() for i in range(800)] + [middles[0].tolist()] * 400
    odd = [None, [], [0.0] * 8, [1.0] * 7, [None, *[1.0] * 7], [float("nan"), *[1.0] * 7], [float("inf"), *[1.0] * 7]]
    rows = list(enumerate(vectors + odd)) + [(0, vectors[0]), (None, vectors[1])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(3)
    got = defaultdict(list)
    for r in posting_lists.nearest_neighbours(frame, "vec_id % 10 = 0", 6).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.score, r.vec_id))
        assert r["rank"] == len(got[r.query_id])
    want = exact_neighbours(rows, 10, 6)
    assert got.keys() == want.keys()
    assert all(len(got[q]) == len(want[q]) and got[q] == sorted(got[q]) for q in want)
    hits = sum(len(set(got[q]) & set(want[q])) for q in want)
    assert hits >= 0.95 * sum(map(len, want.values()))
    assert all(got[q] == want[q] for q in want if q >= 800)


def test_few_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [4.0, 6.0])], "vec_id long, vector array<float>")
    got = posting_lists.nearest_neighbours(frame, "true").collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 0.0), (0, 2, 2, 5.0), (1, 1, 0, 0.0), (1, 2, 2, 5.0), (2, 1, 0, 5.0), (2, 2, 1, 5.0)]
    assert posting_lists.nearest_neighbours(frame.limit(1), "true").isEmpty()
    assert posting_lists.nearest_neighbours(frame.limit(0), "true").isEmpty()


def test_recall_on_embeddings(spark):
    """Embeddings that hardly form groups are the hardest case."""
    got = posting_lists.close_embeddings(spark, data_dir("sf0.1")).collect()
    rows = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, at = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    found = {(r.query_id, r.vec_id) for r in got}
    want = set()
    for i in np.flatnonzero(ids % 100 == 0):
        distance = ((at - at[i]) ** 2).sum(axis=1)
        distance[i] = np.inf
        want |= {(int(ids[i]), int(j)) for j in ids[np.lexsort((ids, distance))[:10]]}
    assert len(got) == len(want)
    assert len(found & want) >= 0.9 * len(want)
