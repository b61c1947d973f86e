import random

import numpy as np
import pytest

from tests.llm.corpus import ODD_TEXTS, documents, words
from tillroll.llm import quality, rules, toxicity


def test_toxic_documents_are_found_from_positives_and_unlabelled_text(spark):
    draw = random.Random(3)
    insults = ["vilewort", "scornling", "mudbrain"]  # made up for the test
    texts, toxic = [], []
    for i in range(700):
        own = words(i, 80).split()
        if i % 7 == 0:
            for _ in range(3):
                own.insert(draw.randrange(len(own)), draw.choice(insults))
            toxic.append(i)
        texts.append(" ".join(own))
    docs = documents(spark, texts + ODD_TEXTS)
    known = spark.createDataFrame([(i,) for i in toxic if i < 500], "doc_id long")
    model = toxicity.fit_toxicity(docs, known, prior=1 / 7, members=2)
    scored = toxicity.score_toxicity(docs, model).toPandas()
    assert len(scored) == len(texts) + len(ODD_TEXTS) and scored.score.between(0, 1).all()
    unseen = scored[(scored.doc_id >= 500) & (scored.doc_id < 700)]
    assert set(unseen[unseen.predicted == 1].doc_id) == {i for i in toxic if i >= 500}


def test_toxicity_without_examples_gives_the_prior(spark):
    docs = documents(spark, ODD_TEXTS)
    none = spark.createDataFrame([], "doc_id long")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none, 0.2)).toPandas().score
    assert len(scores) == len(ODD_TEXTS) and scores.max() < 0.3


def test_additive_model_learns_single_measures_and_a_pair():
    draw = np.random.default_rng(0)
    x = draw.random((6000, 3))
    good = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)  # no measure tells it alone
    model = quality.fit_additive(x[:5000], good[:5000])
    assert ((model.scores(x[5000:]) > 0.5) == good[5000:]).mean() > 0.95


def test_quality_of_odd_and_bad_texts(spark):
    texts = [words(i, 50) if i % 3 else "%% ## " + words(i, 9).upper() for i in range(240)]
    docs = documents(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)] + [(161, None), (9999, 1)],
                                   "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).toPandas().set_index("doc_id")
    assert len(scored) == len(texts) + len(ODD_TEXTS)
    assert all(scored.predicted[i] == int(i % 3 > 0) for i in range(160, 240))
    empty = labels.where("false")
    assert quality.score_quality(docs, quality.fit_quality(docs, empty)).count() == len(scored)


@pytest.mark.parametrize("text,expected", [
    ("", (0, 0, 0, 0, 0)),
    ("a b\nc\na b\n \n \n", (5, 5, 0, 1, 0)),
    ("# é| x", (2, 5, 2, 0, 0)),
    ("a b c d e f a b c d e", (11, 11, 0, 0, 10)),
    ("a a a a a a", (6, 6, 0, 0, 6)),
])
def test_text_counts(text, expected):
    assert rules.text_counts(text) == expected


def test_rules_keep_trusted_writing_and_drop_junk(spark):
    texts = [words(i, 60) if i % 4 else "".join(f"{w}%$# " for w in words(i, 60).upper().split())
             for i in range(400)]
    docs = documents(spark, texts + ODD_TEXTS)
    trusted = spark.createDataFrame([(i,) for i in range(200) if i % 4], "doc_id long")
    found = rules.apply_quality_rules(docs, rules.fit_trigram_ratios(docs, trusted)).toPandas()
    assert len(found) == len(texts) + len(ODD_TEXTS)
    found = found.set_index("doc_id").kept
    assert all(found[i] == (i % 4 > 0) for i in range(400))
    assert not any(found[400 + i] for i in range(5))


def test_rules_count_every_trusted_document(spark):
    docs = documents(spark, [words(i, 60) for i in range(100)])
    trusted = spark.range(50).withColumnRenamed("id", "doc_id")
    more = trusted.union(spark.range(1000, 1_000_000))  # trusted as well, but without a text here
    assert np.allclose(rules.fit_trigram_ratios(docs, more), rules.fit_trigram_ratios(docs, trusted))
