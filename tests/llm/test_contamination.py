"""Benchmark passages against a plain search of every window in every document."""

import re

import pytest

from paddock.llm import contamination as C

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [("a", "one two three four five six seven eight nine ten eleven twelve"),
         ("b", "Short ITEM"), ("c", None), ("d", "... !"), (None, "no id here at all"),
         ("b", "another text with the same id"), ("e", "x x x x x x x x x x x"),
         ("f", "zero one two three four five six seven eight nine ten eleven"), ("g", "çà É9")]
DOCS = [
    None, "", "?!", "one two three four five six seven eight nine",
    "So: one, two; THREE four five-six seven eight nine\nten eleven! thirteen",
    "x " * 30, "a short item and a short  item", "no id here at all", "çà é9 çà É9",
    "zero one two three four five six seven eight nine ten eleven twelve thirteen",
    "another text with the same id " * 3, "short" + " item" * 5000,
]


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _expected(text):
    words = WORDS.findall(_lower(text))
    hit, items = set(), set()
    for item, item_text in ITEMS:
        own = WORDS.findall(_lower(item_text))
        size = min(len(own), C.WINDOW)
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                items.add(item)
    return len(words), sorted(hit), sorted(items - {None})


@pytest.mark.parametrize("set_bytes", [C.SET_BYTES, 150])
def test_hits_equal_a_plain_search(spark, set_bytes):
    rows = [(i % 5, t, "x") for i, t in enumerate(DOCS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hits string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    found = C.find_passages(docs, items, set_bytes=set_bytes).collect()
    assert len(found) == len(DOCS)
    for r in found:
        hit = [w for h in r["hits"] for w in range(h.first, h.after)]
        assert (r.n_words, hit, r["items"]) == _expected(r.text)
        assert r.row.hits == "x"


def test_passages_are_cut_and_copies_removed(spark):
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    docs = spark.createDataFrame([
        (1, "çé keep (one, two three four five six seven eight nine ten) and keep all of this too, " +
            "as it is a text of its own. Short item!"),
        (2, ITEMS[0][1]), (3, "clean"), (4, None)], "n long, text string")
    kept = {r.n: r.text for r in C.decontaminate(docs, items).collect()}
    assert kept == {1: "çé keep () and keep all of this too, as it is a text of its own. !",
                    3: "clean", 4: None}


def test_empty_tables(spark):
    docs = spark.createDataFrame([("some text",)], "text string")
    items = spark.createDataFrame([], "item_id long, text string")
    (row,) = C.find_passages(docs, items).collect()
    assert (row.n_words, row["hits"], row["items"]) == (2, [], [])
    assert C.find_passages(docs.limit(0), items).count() == 0
