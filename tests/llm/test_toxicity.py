"""Lexicon scores: disguises, exceptions and held-out accuracy on texts made up for the test."""

import random

import pytest

from paddock.llm import toxicity as T


def test_folding_undoes_disguises():
    assert T.fold("ID10T") == T.fold("idiot") == T.fold("іdiot") == T.fold(" 1diot!?\n")[:6]
    assert T.fold(None) == T.fold(" \n") == " "


def test_exceptions_hide_their_words():
    lexicon = T.Lexicon({"trash": 5.0}, ("trash can",), -2.0, 3.0)
    assert lexicon.score("you trash, can") == lexicon.score("empty the trash can") == \
        lexicon.score(None) == lexicon.score("")
    assert lexicon.score("you trashy thing") > lexicon.score("the trash can is full")
    assert lexicon.score("TR4SH") > lexicon.score("TR4SH" + " word" * 500)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    # Invented insults and neutral words.
    bad, good = ["grumblat", "snorkfiend", "plonkard"], [f"w{i}ord" for i in range(400)]

    def text(toxic):
        words = rng.choices(good, k=rng.randrange(5, 200))
        if toxic:
            for _ in range(3 + len(words) // 30):
                words.insert(rng.randrange(len(words)), rng.choice(bad) + rng.choice(["", "s", "ly"]))
        return " ".join(words)

    return [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]


def test_learned_scores(spark, rows):
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (7, "")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows[:400]] + [(None, 1), (3, None)],
                                   "doc_id long, toxic int")
    lexicon = T.learn(docs, labels)
    assert {"grum", "snor", "pion"} <= set(lexicon.weights)
    scores = {(r.doc_id, r.text): r.score for r in
              T.score(docs, lexicon).select("row.doc_id", "text", "score").collect()}
    assert len(scores) == 602
    assert all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i, text] >= 0.7) == bool(t) for i, text, t in rows[400:])
    assert scores[None, None] == scores[7, ""] < 0.5


def test_without_labels(spark, rows):
    docs = spark.createDataFrame([rows[0][:2]], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in T.score(docs, T.learn(docs, labels)).collect()] == [0.0]
