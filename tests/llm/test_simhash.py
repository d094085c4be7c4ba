"""Fingerprints and components against all pairs."""

import random

import xxhash

from paddock.llm import simhash as S


def _plain(text):
    """The definition, word by word."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, distance):
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_documents(spark):
    rng = random.Random(7)
    words = [f"W{i}é x" for i in range(60)]
    base = [rng.choices(words, k=300) for _ in range(12)]
    texts = [None, "", " \n", "one", "One\x0btwo", "a b c", "A  b\tC", "x " * 9000]
    for b in base:
        for _ in range(5):
            copy = list(b)
            copy[rng.randrange(300)] = rng.choice(words)
            texts.append(rng.choice([" ", "\n"]).join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)) + [(5, texts[5])], "doc_id long, text string")
    rows = S.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 1
    prints = {i: _plain(t) for i, t in enumerate(texts)}
    assert {r.id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.id: r.component for r in rows} == _components(prints, 3)
    assert S.near_duplicates(docs.limit(0)).count() == 0


def test_every_close_pair_is_found_at_any_distance(spark):
    rng = random.Random(8)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for bits in range(1, 7):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = {p - 2**64 if p >> 63 else p for p in prints}
    table = spark.createDataFrame([(p,) for p in signed], "fp long")
    for distance in (1, 3, 5):
        found = {frozenset(r) for r in S.close_pairs(table, distance).collect()}
        assert found == {frozenset((a, b)) for a in signed for b in signed
                         if a != b and ((a ^ b) % 2**64).bit_count() <= distance}


def test_the_index_is_never_gathered_in_one_process(spark):
    prints = spark.range(100).withColumnRenamed("id", "fp")
    plan = S.close_pairs(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
