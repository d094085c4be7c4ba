"""Languages on invented texts: held-out accuracy, mixtures and texts without letters."""

import random

import numpy as np
import pytest

from paddock.llm import languages as L

SYLLABLES = {"aa": ["tion", "the", "ing", "was", "her"], "bb": ["ß", "keit", "sch", "ver", "ung"],
             "cc": ["eau", "oi", "çais", "é", "que"]}


def _text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang, 80), lang) for i in range(60) for lang in SYLLABLES]
    rows += [(1, None, "aa"), (2, "text", None), (None, "text", "aa")]
    return L.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_single_languages_and_mixtures(spark, model):
    rng = random.Random(2)
    texts = [(lang, _text(rng, lang, n)) for lang in SYLLABLES for n in (4, 50, 50, 4000)]
    texts += [("bb", _text(rng, "aa", 40) + " " + _text(rng, "bb", 120)),
              ("und", None), ("und", ""), ("und", "12 34 !?"), ("und", "\n"), ("aa", _text(rng, "aa", 9).upper())]
    docs = spark.createDataFrame([(i, t, "x") for i, (_, t) in enumerate(texts)] * 2,
                                 "doc_id long, text string, share string")
    rows = L.identify(docs, model).select("row.doc_id", "language", "share", "shares").collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        expected = texts[r.doc_id][0]
        assert r.language == expected
        assert r.share == 0 if expected == "und" else 0 < r.share <= 1.000001
        if r.doc_id == 12:
            assert np.allclose(r.shares, [0.25, 0.75, 0], atol=0.06)
        elif expected != "und":
            assert r.share > 0.95


def test_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [r.language for r in L.identify(docs, L.learn(docs)).collect()] == [L.UNKNOWN]
    assert L.identify(docs.limit(0), L.learn(docs)).count() == 0
