"""Packing: whole sequences, exact ids, and bin counts against exhaustive search."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from paddock.llm import packing as P

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")


def _fewest(items, capacity):
    """Exhaustive search for the least number of bins."""
    best = [len(items)]
    items = sorted(items, reverse=True)

    def place(i, bins):
        if len(bins) >= best[0]:
            return
        if i == len(items):
            best[0] = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] >= items[i] and bins[k] not in bins[:k]:
                place(i + 1, [*bins[:k], bins[k] - items[i], *bins[k + 1:]])
        place(i + 1, [*bins, capacity - items[i]])

    place(0, [])
    return best[0]


def _counts(items):
    counts = defaultdict(int)
    for x in items:
        counts[x] += 1
    return counts


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=9))
def test_reduction_keeps_an_optimal_packing(items):
    rest = dict(_counts(items))
    fixed = sum(times for times, _ in P.reduce_lengths(rest, 20))
    left = [x for x, n in rest.items() for _ in range(n)]
    assert fixed + (_fewest(left, 20) if left else 0) == _fewest(items, 20)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_patterns_hold_every_piece_once(items):
    used = defaultdict(int)
    for times, members in P.pack_lengths(_counts(items), 50):
        assert times > 0 and sum(members) <= 50
        for x in members:
            used[x] += times
    assert used == _counts(items)


def test_documents(spark):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    words = ["the", "it's", "Größe", "x=1;", "naïve,", "2024", "don't", "\n", " ", "\t", "𝄞", "<b>"]
    texts = [None, "", " ", "a  b", "\n", "end \n", " lead", "tab\tx", "nul\0x", "x" * 5000] + [
        rng.choice(["", " "]) + rng.choice([" ", " ", ""]).join(rng.choices(words, k=k))
        for k in (1, 2, 5, 30, 30, 400, 3000)]
    texts += ["one <|endoftext|> two", "<|endoftext|>", "a  <|endoftext|><|endoftext|>\n\n b"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, texts[15])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = P.pack(P.pieces(docs, RANKS, capacity=64, keep_ids=True), 64).collect()

    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    whole = sorted(library.encode(t or "", add_special_tokens=False).ids + [2] for _, t in rows)
    docs_seen, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.length * 4 == len(r.ids)
        docs_seen[r.doc_id if "doc_id" in r else r.id].append((r.start, r.piece, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    rebuilt = []
    for key, parts in docs_seen.items():
        copies = 2 if key == 3 else 1
        parts.sort()
        assert [p for _, p, _ in parts] == sorted(list(range(len(parts) // copies)) * copies)
        for c in range(copies):
            rebuilt.append(np.frombuffer(b"".join(x for *_, x in parts[c::copies]), "<u4").tolist())
        assert all(len(x) == 256 for *_, x in parts[copies:])
    assert sorted(rebuilt) == whole
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert P.pack(P.pieces(docs, RANKS)).count() == 0
