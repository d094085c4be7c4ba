"""Shards against the best contiguous cut found by plain search."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from paddock.llm import sharding as S


def _smallest_capacity(sizes, shards):
    def fits(capacity):
        used, room = 1, capacity
        for s in sizes:
            if s > room:
                used, room = used + 1, capacity
            room -= s
        return used <= shards

    low, high = max(sizes), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def _check(spark, sizes, shards):
    rng = np.random.default_rng(len(sizes))
    hashes = np.sort(rng.integers(-2**63, 2**63 - 1, len(sizes)))
    groups = spark.createDataFrame(list(zip(hashes.tolist(), sizes, strict=True)),
                                   "hash long, size long")
    cuts = S.minimax_cuts(groups, shards)
    totals = Counter()
    for h, s in zip(hashes, sizes, strict=True):
        totals[sum(h >= c for c in cuts)] += s
    assert len(cuts) < shards
    assert max(totals.values()) == _smallest_capacity(sizes, shards)


def test_cuts_are_the_best_of_their_order(spark, monkeypatch):
    monkeypatch.setattr(S, "FIRST_BITS", 4)
    monkeypatch.setattr(S, "MORE_BITS", 3)
    rng = np.random.default_rng(1)
    _check(spark, rng.integers(8, 3000, 900).tolist(), 24)
    uneven = rng.integers(8, 100, 500).tolist()
    uneven[250] = 20_000  # a group with a third of all bytes
    _check(spark, uneven, 7)
    _check(spark, [5, 9, 3], 24)


def test_documents(spark):
    texts = [None, "", "é𝄞", *[f"text {i} " * (i % 17) for i in range(150)], *["copy"] * 90, None]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "copy", 2)],
                                 "doc_id long, text string, size int")
    rows = S.shard(docs, 5).collect()
    assert len(rows) == len(texts) + 1
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        text = "copy" if r.id is None else texts[r.id]
        data = (text or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        homes[text].add(r.shard)
    assert set(slots) <= set(range(5))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert S.shard(docs.where(F.lit(False)), 5).count() == 0
