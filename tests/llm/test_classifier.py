"""The n-gram classifier: accuracy on documents it never saw, and odd rows. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from agrolens.llm import classifier


def made_up_text(rng, good):
    words = ["".join(rng.choice("aeioustrn") for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(8, 120))]
    if good:
        return " ".join(words)
    return rng.choice([lambda: " ".join(w + "$$" for w in words), lambda: " ".join(f"{w} {w} {w} {w}" for w in words)])()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    return [(i, made_up_text(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(1200)]


def test_scores_unseen_documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = classifier.fit_ngrams(docs.select("doc_id", "text"), docs.where("doc_id < 800").select("doc_id", "quality"))
    got = classifier.score_quality(docs, model).where("doc_id >= 800").collect()
    assert sum(r.predicted == r.quality for r in got) / len(got) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_bounds_limit_what_is_learned_from(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    seen = []
    monkeypatch.setattr(classifier, "learn", lambda examples: seen.append(examples))
    classifier.fit_ngrams(docs, docs, max_rows=50)
    classifier.fit_ngrams(docs, docs, max_ngrams=1000)
    assert len(seen[0]) == 50
    assert 0 < sum(len(b) for b, _, _ in seen[1]) <= 1000


def test_odd_rows(spark):
    texts = [None, "", " \n", "a " * 50, "a " * 50, "x" * 300_000, "fine words here"]
    docs = spark.createDataFrame([(None if i == 1 else i % 5, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, Score string")
    labels = spark.createDataFrame([(0, 1), (0, 0), (3, None), (4, 1), (None, 1), (99, 0)], "doc_id int, quality int")
    model = classifier.fit_ngrams(docs, labels)
    got = classifier.score_quality(docs, model)
    assert got.columns == ["doc_id", "text", "score", "predicted"]
    blank = {r.score for r in got.where(F.coalesce(F.trim("text"), F.lit("")).isin("", "\n")).collect()}
    assert got.count() == len(texts) and len(blank) == 1
    assert classifier.score_quality(docs.limit(0), model).count() == 0
    none = classifier.fit_ngrams(docs, labels.limit(0))
    assert none is None and {r.score for r in classifier.score_quality(docs, none).collect()} == {0.5}
