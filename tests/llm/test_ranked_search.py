"""Ranked documents against scores worked out for every query and document."""

import math
import random
import re
from collections import Counter

import pytest

from paddock.llm import ranked_search as R

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORDS.findall(text or "")]


def _expected(docs, queries, k):
    counted = [(i, Counter(_terms(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    number, total = len(counted), sum(n for _, _, n in counted)
    terms = {}
    for q, text in queries:
        terms.setdefault(q, set()).update(_terms(text))
    found = []
    for q, own in terms.items():
        scored = []
        for i, c, n in counted:
            m = 100 - 50 + (50 * n * number) // total
            score = 0
            for t in own & set(c):
                df = sum(t in other for _, other, _ in counted)
                w = math.floor(1000 * math.log((2 * number + 2) / (2 * df + 1)))
                score += w * ((1000000000 * c[t]) // (1000 * c[t] + 20 * m))
            if score > 0 and i is not None:
                scored.append((-score, i))
        found += [(q, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(found, key=str)


@pytest.mark.parametrize(("query_bytes", "postings"), [(R.QUERY_BYTES, R.POSTINGS), (100, 50)])
def test_ranks_equal_exhaustive_scoring(spark, query_bytes, postings):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["É1", "Zz", "a-b"]

    def text(n):
        return " ".join(vocabulary[min(int(rng.expovariate(0.1)), 62)] for _ in range(n))

    docs = [(i, text(rng.randint(1, 60))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)]  # copies tie
    docs += [(2000, None), (2001, ""), (2002, "..."), (None, text(20)), (7, text(9)),
             (2003, "w1 " * 20000)]
    queries = [(i, text(rng.randint(1, 12))) for i in range(12)]
    queries += [(3, "w1 zz"), (50, None), (51, "absent"), (52, "!"), (53, docs[7][1])]
    found = R.best_documents(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int"
                              ).repartition(3),
        spark.createDataFrame(queries, "item_id int, text string"), 10, query_bytes=query_bytes,
        postings=postings)
    assert sorted(map(tuple, found.collect()), key=str) == _expected(docs, queries, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert R.best_documents(docs.limit(0), queries).count() == 0
    assert R.best_documents(docs, queries.limit(0)).count() == 0
    assert R.best_documents(docs, queries).count() == 1
