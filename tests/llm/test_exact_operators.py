"""Corpus operators against brute-force versions on small rows made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import bestfit_packing, bpe_codec, cover_tree_search, phrase_dedup, stratified_shards, window_dedup


@pytest.fixture(scope="module")
def texts():
    """Texts that share passages, repeat themselves, are odd, empty or null."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=90))
    out = [" ".join(rng.choices(words, k=rng.randint(0, 160))) for _ in range(40)]
    out += [f"{a}\n{passage}  {b}" for a, b in zip(out[:9], out[9:18])] + out[:6]
    return [*out, "", None, "   ", "x" * 1500, "ab" * 700, "é" * 500, passage + "\t" + passage]


def documents(spark, texts):
    rows = [(i, t, "kept", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_removed string, _other int").repartition(3)


def test_repeated_windows(spark, texts):
    got = {r.doc_id: r for r in window_dedup.remove_repeated_windows(documents(spark, texts)).collect()}
    words = [re.findall(r"[^ \t-\r]+", t or "") for t in texts]
    first = {}
    for i, w in enumerate(words):
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    removed = 0
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(j, j + 13)}
        removed += len(gone)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept_text == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert got[i]._other == 1
    assert removed > 500


@pytest.mark.parametrize("length", [60, 400])
def test_repeated_strings(spark, texts, length):
    got = {r.doc_id: r for r in phrase_dedup.remove_repeated_strings(documents(spark, texts), length=length).collect()}
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[j : j + length] for d in data for j in range(len(d) - length + 1))
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for j in range(len(d) - length + 1):
            if seen[d[j : j + length]] > 1:
                gone[j : j + length] = b"\1" * length
        row = got[i]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))))
        assert bytes(row.kept_bytes) == bytes(b for b, g in zip(d, gone) if not g)


def test_encoding_equals_the_tokenizers_library(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["It's 42 <|endoftext|>x", "ΑΣ ÉTÉ é", "a\x1cb　c", "\u2028 x\x85\xa0y \x1f", "　", "日本語 😀!!", "The quick-brown fox's " * 3]
    rows = documents(spark, [*texts, *odd])
    library = Tokenizer.from_file(path)
    for r in bpe_codec.encode_documents(rows, path).collect():
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert bytes(r.token_ids) == b"".join(i.to_bytes(4, "little") for i in want)
        assert r.decoded == library.decode(want, skip_special_tokens=False)


def test_highest_inner_products(spark):
    rng = random.Random(5)
    rows = [(i, [rng.randint(-9, 9) for _ in range(4)]) for i in range(600)] + [(600, None), (601, [9, 9]), (None, [1, 1, 1, 1])]
    rows += [(i, [3, 3, 3, 3]) for i in range(700, 900)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = cover_tree_search.top_inner_products(frame, "vec_id % 50 = 0").collect()
    for i, v in rows:
        if i is not None and i % 50 == 0 and v:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in rows if w and len(w) == 4 and j not in (i, None))
            want = [(k + 1, j, -s) for k, (s, j) in enumerate(scores[:5])]
            assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == i) == want


def test_repeated_vectors_take_one_place(spark):
    rows = [(0, [1])] * 2 + [(1, [9])] * 6 + [(i, [i]) for i in range(2, 8)]
    found = cover_tree_search.top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), "vec_id = 0").collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in found) == [(1, 1, 9), (2, 7, 7), (3, 6, 6), (4, 5, 5), (5, 4, 4)]


def test_shards_hold_the_mixture(spark):
    rows = spark.range(1000).select("id", F.expr("case when id % 3 = 0 then 'big' when id % 10 = 1 then null else 'rest' end").alias("source"), F.lit(9).alias("slot"))
    dealt = stratified_shards.interleaved_shards(rows, 7, F.col("source"), [F.col("id")]).collect()
    assert len({r.id for r in dealt}) == 1000
    for source in ("big", None, "rest"):
        counts = Counter(r.shard for r in dealt if r.source == source)
        assert max(counts.values()) - min(counts.values()) <= 2
    for shard in range(7):
        slots = sorted(r.slot for r in dealt if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (142, 143)


def test_packing_places_every_token_once(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([0, 3, 90, 700, 5000, 9000])) for i in range(300)] + [(300, None)]
    packed = bestfit_packing.pack_rows(spark.createDataFrame(rows, "id long, n long"), "id", "n").collect()
    sequences = {}
    for i, n in rows:
        pieces = sorted((r.begin, r.size) for r in packed if r.id == i)
        assert sum(s for _, s in pieces) == (n or 0) and all(a + s == b for (a, s), (b, _) in zip(pieces, pieces[1:]))
    for r in packed:
        if r.size:
            sequences.setdefault((r.sequence_id, r.sequence_length), []).append((r.position, r.size))
    assert len(sequences) == len({name for name, _ in sequences})
    for (_, length), parts in sequences.items():
        parts.sort()
        assert length in bestfit_packing.LENGTHS and parts[-1][0] + parts[-1][1] <= length
        assert all(a + s == b for (a, s), (b, _) in zip(parts, parts[1:]))


def test_packed_words_are_named_as_words(spark):
    row = bestfit_packing.pack_words(documents(spark, ["one two three"])).first()
    assert (row.first_word, row.n_words, row.sequence_words) == (0, 4, 512)  # the fourth marks the end


def test_equal_pieces_share_the_cheapest_length():
    sequence, _, length = bestfit_packing.pack(np.full(300, 300))
    assert set(length) == {1024} and set(Counter(sequence.tolist()).values()) == {3}


@pytest.mark.parametrize("apply", [
    window_dedup.remove_repeated_windows,
    phrase_dedup.remove_repeated_strings,
    lambda d: bpe_codec.encode_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    bestfit_packing.pack_words,
    lambda d: stratified_shards.interleaved_shards(d, 3, F.col("text"), [F.col("doc_id")]),
])
def test_empty_tables_give_empty_results(spark, apply):
    assert apply(documents(spark, ["x"]).filter("doc_id < 0")).count() == 0


def test_one_place_of_a_repeated_string_stays(spark, texts):
    length = 60
    got = phrase_dedup.remove_repeated_strings(documents(spark, texts), length=length, keep_first=True).collect()
    everywhere = {r.doc_id: r.n_removed for r in phrase_dedup.remove_repeated_strings(documents(spark, texts), length=length).collect()}
    assert all(r.n_removed <= everywhere[r.doc_id] for r in got) and any(r.n_removed for r in got)
    passage = texts[-1].split("\t")[0].encode()
    assert sum(bytes(r.kept_bytes).count(passage) for r in got) == 1
    assert sum(t is not None and passage in t.encode() for t in texts) > 5
    # the outermost bytes may go with what follows a copy
    copied = [t.encode()[5:-5] for t in texts[:6] if len(t) >= length]
    assert [sum(bytes(r.kept_bytes).count(t) for r in got) for t in copied] == [1] * len(copied) != []
