import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.llm.documents import hash_sample
from ridgeline.llm.language import fit_languages, predict_language
from ridgeline.llm.quality import N_FEATURES, AttentionModel, fit_quality, passage_features, score_quality
from ridgeline.llm.queries import document_languages, document_quality


def test_language_of_held_out_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    known = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").filter("lang is not null")
    found = document_languages(spark, tables).filter("held_out").join(known, "doc_id")
    right = found.filter("lang_pred <> 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_texts_without_letters_have_no_language(make_docs, odd_rows):
    train = make_docs([(k, "the cat sat on the mat") for k in range(5)])
    model = fit_languages(train)
    docs = make_docs([*odd_rows, (50, "12 34 !"), (51, "a catlike mat")]).withColumnRenamed("source", "lang_pred")
    found = predict_language(docs, model).collect()
    assert len(found) == len(odd_rows) + 2
    for row in found:
        letters = any(c.isalpha() for c in row["text"] or "")
        assert row["lang_pred"] == ("en" if letters else "und")
        assert 0 <= row["lang_score"] <= 1
    nothing = fit_languages(make_docs([]))
    assert {r["lang_pred"] for r in predict_language(train, nothing).collect()} == {"und"}
    assert predict_language(make_docs([]), model).count() == 0


def test_quality_of_held_out_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality").dropna()
    found = document_quality(spark, tables).filter("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.85


def test_quality_of_odd_rows(spark, make_docs, odd_rows):
    model = AttentionModel.start()
    docs = make_docs(odd_rows).withColumnRenamed("source", "quality_score")
    scores = [r["quality_score"] for r in score_quality(docs, model).collect()]
    assert len(scores) == len(odd_rows) and all(0 <= s <= 1 for s in scores)
    no_labels = spark.createDataFrame([(1, None)], "doc_id bigint, label int")
    assert fit_quality(docs, no_labels) is None
    assert {r["quality_score"] for r in score_quality(docs, None).collect()} == {1.0}
    assert score_quality(make_docs([]), model).count() == 0


@pytest.mark.parametrize("part", range(5))
def test_gradients_match_differences(part):
    rng = np.random.default_rng(0)
    x, first, labels = rng.random((9, N_FEATURES)), np.array([0, 2, 3]), np.array([1.0, 0.0, 1.0])
    model = AttentionModel.start()
    gradient = model.gradients(x, first, labels)[part].ravel()

    def loss():
        p = model.scores(x, first)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    weights = model.arrays()[part].reshape(-1)
    for k in rng.choice(len(weights), 8):
        old = weights[k]
        weights[k] = old + 1e-5
        above = loss()
        weights[k] = old - 1e-5
        below = loss()
        weights[k] = old
        assert abs((above - below) / 2e-5 - gradient[k]) < 1e-6


def features_by_hand(text):
    """Features of a text of one passage, character by character."""
    kinds = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".,;:'\"-()?"]
    data = text.encode()
    classes = [7 if b > 127 else next((k for k, c in enumerate(kinds, 1) if chr(b) in c), 0) for b in data]
    found = np.zeros(N_FEATURES)
    for a, b in zip(classes, classes[1:]):
        found[a * 8 + b] += 1 / len(data)
    found[:64] = np.sqrt(found[:64])
    words = text.lower().split()
    for lag in range(1, 5):
        found[63 + lag] = sum(a == b for a, b in zip(words, words[lag:])) / max(len(words), 1)
    return found


def test_quality_features_depend_on_the_text_alone():
    texts = ["Tick tock, tick tock: 12 o'clock!", "", "x", "\n\nA  B\tc (d)?", "é 9", "", "the the the end"]
    for order in (texts, texts[::-1], texts[3:] + texts[:3]):
        encoded = [t.encode() for t in order]
        bounds = np.cumsum([0, *map(len, encoded)])
        features, first = passage_features(np.frombuffer(b"".join(encoded), np.uint8), bounds)
        assert first.tolist() == list(range(len(texts)))
        assert np.allclose(features, [features_by_hand(t) for t in order], atol=1e-6)


def test_samples_of_labels(spark, make_docs):
    for n, share in ((2_000_000, 1e-4), (100_000_000, 2e-7)):
        found = spark.range(n).filter(hash_sample(F.col("id"), share)).count()
        assert 0.3 * n * share < found < 2 * n * share
    # A language with one row in two thousand is learnt all the same.
    common = spark.range(20_000).select("id", F.lit("a plain english text").alias("text"), F.lit("en").alias("lang"))
    rare = spark.range(10).select(F.col("id") - 100, F.lit("jedna věta česky").alias("text"), F.lit("cs").alias("lang"))
    model = fit_languages(common.union(rare).withColumnRenamed("id", "doc_id"))
    found = predict_language(make_docs([(1, "věta"), (2, "english")]), model, carry=["doc_id"]).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {1: "cs", 2: "en"}
