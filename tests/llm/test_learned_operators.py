"""Near duplicates, fingerprints and fitted models on small rows made up for the tests."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from martwright.llm import language_crf, rule_quality, weighted_minhash, winnowing

from ..conftest import data_dir


def jaccard(a, b):
    x, y = ({tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in (a, b))
    return len(x & y) / len(x | y)


def test_near_duplicates_share_a_class(spark):
    rng = random.Random(2)
    base = [[f"w{rng.randrange(5000)}" for _ in range(200)] for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for b in base[:6]:
        for _ in range(3):
            copy = list(b)
            copy[rng.randrange(200)] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[11], "", "", None, None, "one two"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in weighted_minhash.near_duplicate_classes(rows).collect()}
    assert len(found) == len(texts)
    for i, a in enumerate(texts[:31]):
        for j, b in enumerate(texts[:i]):
            assert (found[i] == found[j]) == (jaccard(a, b) >= 0.8)
    assert found[31] == found[32] and found[33] != found[34]


def test_probability_jaccard_by_its_definition():
    rng = np.random.default_rng(1)
    for _ in range(20):
        x, y = rng.integers(0, 4, (2, 12))
        want = sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in range(12)) for i in range(12) if x[i] and y[i])
        sets = [(np.flatnonzero(v).astype(np.uint64), v[v > 0]) for v in (x, y)]
        assert abs(weighted_minhash.probability_jaccard(*sets) - want) < 1e-9


def test_sketches_of_near_duplicates_agree_often_enough_to_be_compared():
    n, size = 4000, weighted_minhash.REGISTERS
    element = np.random.default_rng(3).integers(0, 2**63, (n, 100)).astype(np.uint64)
    pairs = np.stack([element[:, :90], element[:, 10:]], axis=1)  # 80 of 100 in common
    signature = weighted_minhash.signatures(np.repeat(np.arange(2 * n), 90), pairs.ravel(), np.ones(pairs.size), 2 * n, size)
    agreement = (signature[::2] == signature[1::2]).sum(axis=1)
    assert abs(agreement.mean() / size - 0.8) < 0.01 and agreement.min() >= weighted_minhash.LEAST_AGREEMENT


def test_fingerprints_share_a_hash_where_texts_share_enough_words(spark):
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(10**6)}"
    shared = [word() for _ in range(winnowing.K + winnowing.WINDOW - 1)]
    rows = [(" ".join([word() for _ in range(i)] + shared + [word() for _ in range(9)]), " ".join(shared + [word() for _ in range(i)])) for i in range(12)]
    frame = spark.createDataFrame([*rows, (None, "")], "a string, b string")
    for c in "ab":
        frame = winnowing.with_fingerprint(frame, c, f"of_{c}").withColumn(f"of_{c}", winnowing.chosen_hashes(f"of_{c}"))
    near = [r[0] for r in frame.select(winnowing.likeness("of_a", "of_b")).collect()]
    assert all(0 < x <= 1 for x in near) and near[-1] == 1


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    languages = language_crf.document_languages(spark, data_dir("sf0.01")).join(docs.select("doc_id", "lang"), "doc_id")
    right = languages.filter("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
    labels = spark.read.parquet(data_dir("sf0.01") + "/labels.parquet")
    scored = rule_quality.document_quality(spark, data_dir("sf0.01")).join(labels, "doc_id")
    assert scored.filter("held_out").agg(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0] > 0.93


def test_words_of_two_languages_are_told_apart():
    texts = ["the cat and the dog that were with them"] * 5 + ["le chat et les chiens qui sont avec eux"] * 5
    field = language_crf.LanguageField.fit(texts, ["en"] * 5 + ["fr"] * 5)
    names, score, switched = field.read(pa.array(["the dog and the cat with them les chiens", None, "12 — ..."]))
    assert names == ["en", "und", "und"] and switched[0] == 2 and 0.5 < score[0] < 1


def test_languages_are_learned_from_whole_texts(spark):
    # Made-up texts; the French ones open with a long English notice.
    rng = random.Random(6)
    english, french = "the cat and dog that were with them is here".split(), "le chat et les chiens qui sont avec eux dans une".split()
    some = lambda words, n: " ".join(rng.choices(words, k=n))
    rows = [(some(english, 900), "en") for _ in range(20)] + [(some(english, 200) + "\n" + some(french, 700), "fr") for _ in range(20)]
    field = language_crf.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert field.read(pa.array([some(french, 30), some(english, 30)]))[0] == ["fr", "en"]


def test_copies_take_one_place_among_the_learning_texts(spark):
    rows = [(f"text number {i}", "en") for i in range(10) for _ in range(6)]
    chosen = language_crf.learning_texts(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=5).collect()
    assert len({r.text for r in chosen}) == len(chosen) == 5


def test_pipeline_keeps_one_of_each_copy(spark):
    packed = corpus_pipeline.run(spark, data_dir("sf0.001"))
    texts = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").join(packed.select("doc_id").distinct(), "doc_id")
    assert texts.count() > 100 and texts.groupBy("text").count().filter("count > 1").isEmpty()


def test_pipeline_cuts_repeated_passages_of_51_words(spark):
    rng = random.Random(7)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    shared = words(51)
    texts = [f"{words(80)} {shared} {words(80)}" for _ in range(2)] + [words(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.no_repeated_passages(spark, docs, "").collect()}
    assert kept[2] == texts[2]
    assert sorted(kept[i] == texts[i] for i in range(2)) == [False, True]      # the passage stays in one of them
    assert all(kept[i] in (texts[i], texts[i].replace(f" {shared} ", "")) for i in range(2))


def made_up_corpus(spark):
    """Repeated ids and rows, rows without an id, and columns named like those that operators add."""
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    twice, alone = words(100), words(100)
    rows = [(1, twice), (2, twice), (2, alone), (3, words(90)), (None, words(80)), (None, twice), (4, None)]
    rows += [(5, rows[3][1] + " more")] * 2
    return rows, spark.createDataFrame([(i, t, 0.5, f"{k}", 7, k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, score double, quality string, n_removed int, class_id long")


def test_near_duplicates_go_by_row(spark):
    rows, docs = made_up_corpus(spark)
    kept = corpus_pipeline.no_near_duplicates(spark, docs, "")
    assert kept.schema == docs.schema
    kept = kept.collect()
    assert all((r.doc_id, r.text) == rows[r.class_id] and (r.score, r.quality, r.n_removed) == (0.5, str(r.class_id), 7) for r in kept)
    groups = [{0, 1, 5}, {2}, {3, 7, 8}, {4}, {6}]
    assert sorted(len(g & {r.class_id for r in kept}) for g in groups) == [1] * 5 and len(kept) == 5


def test_stages_keep_columns_of_any_name(spark, scratch_dir):
    _, docs = made_up_corpus(spark)
    docs = docs.withColumn("lang", F.lit("en"))
    spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns == docs.columns
        assert all((r.score, r.quality, r.n_removed) == (0.5, str(r.class_id), 7) for r in kept.collect())
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch_dir).isEmpty()


def test_packed_pieces_carry_their_text(spark):
    long = " ".join(f"w{i}" for i in range(9000))
    docs = spark.createDataFrame([(1, "a  b\nc"), (2, long), (2, "same id"), (3, None)], "doc_id long, text string")
    packed = corpus_pipeline.packed_sequences(spark, docs, "").orderBy("doc_id", "n_words", "piece").collect()
    assert [r.text for r in packed if r.doc_id != 2] == ["a  b\nc", None]
    pieces = sorted((r.piece, r.text) for r in packed if r.doc_id == 2 and r.text != "same id")
    assert " ".join(t for _, t in pieces).strip() == long and len(pieces) == 3
