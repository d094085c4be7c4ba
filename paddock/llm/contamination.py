"""Finds passages of benchmark items in documents, and cuts them out.

Each item is cut into windows of consecutive words, and an item shorter than a window is one
window.  The windows form a hash set that goes to all tasks.  Every document is scanned once: a
stretch of words that the benchmark knows is looked up window by window, and a window's words
are compared in full, so a hit is certain.  A word inside any occurrence of a window is a *hit*.

A set never holds more than ``SET_BYTES`` of windows.  A larger benchmark is looked up in
several such sets, one after the other, and their hits are united.  Documents are never
shuffled.

**Odd rows.**  A null or wordless document has no words and no hits.  A null or wordless item has no
windows.  Windows of an item without an id count as hits, but no item is named for them.  Items
that share an id are named once.  Documents keep all their rows and columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.staging import staged
from paddock.llm.text_bytes import JAVA_WORD, WORD, lowered, lowered_texts, numbered

#: Words of a window.
WINDOW = 10
#: Bytes of windows, as text, in one broadcast set.
SET_BYTES = 32_000_000
#: From this share of hit words on, a document is removed whole.
MOSTLY = 0.5

_HITS = "array<struct<first:long,after:long>>"


def windows(items: DataFrame, size: int = WINDOW, id_col: str = "item_id",
            text_col: str = "text") -> DataFrame:
    """``window, item``: the distinct windows of each item, words joined by spaces."""
    cut = items.select(F.col(id_col).cast("string").alias("item"), F.regexp_extract_all(
        lowered(F.col(text_col)), F.lit(JAVA_WORD), F.lit(0)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (cut.where(F.size("words") > 0)
            .select("item", "words", F.explode(starts).alias("start"))
            .select(F.array_join(F.slice("words", F.col("start"), size), " ").alias("window"), "item")
            .distinct())


class WindowSet:
    """Windows as sequences of word numbers, each with the items that hold it."""

    def __init__(self, pairs: Iterable[tuple[str, str | None]]):
        self.numbers: dict[bytes, int] = {}
        self.items: dict[int, dict[bytes, set[str]]] = {}
        for window, item in pairs:
            key = np.array([self.numbers.setdefault(w, len(self.numbers) + 1)
                            for w in window.encode().split(b" ")], np.int64)
            found = self.items.setdefault(len(key), {}).setdefault(key.tobytes(), set())
            if item is not None:
                found.add(item)

    def occurrences(self, words: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, word after the last, items) of every window among numbered words."""
        known = np.concatenate([[0], np.cumsum(words > 0)])
        for size, items in self.items.items():
            for at in np.flatnonzero(known[size:] - known[:-size] == size):
                found = items.get(words[at:at + size].tobytes())
                if found is not None:
                    yield at, at + size, found


def _scan(batch: pa.RecordBatch, known: WindowSet) -> pa.RecordBatch:
    """The batch with the set's hits added to those it has."""
    counts, hits, items = [], [], []
    for text, old, named in zip(lowered_texts(batch["text"]), batch["hits"].to_pylist(),
                                batch["items"].to_pylist(), strict=True):
        words = numbered(text, known.numbers)
        edges, names = np.zeros(len(words) + 1, np.int64), set(named)
        for hit in old:
            edges[hit["first"]] += 1
            edges[hit["after"]] -= 1
        for first, after, found in known.occurrences(words):
            edges[first] += 1
            edges[after] -= 1
            names |= found
        inside = np.concatenate([[0], np.cumsum(edges) > 0]).astype(np.int8)
        starts, ends = (np.flatnonzero(np.diff(inside) == step) for step in (1, -1))
        counts.append(len(words))
        hits.append([{"first": a, "after": b} for a, b in zip(starts, ends, strict=True)])
        items.append(sorted(names))
    columns = {"n_words": pa.array(counts, pa.int64()),
               "hits": pa.array(hits, pa.list_(pa.struct([("first", pa.int64()),
                                                          ("after", pa.int64())]))),
               "items": pa.array(items, pa.list_(pa.string()))}
    return pa.RecordBatch.from_pydict(
        {name: columns.get(name, batch[name]) for name in batch.schema.names})


def find_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW, text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text",
                  set_bytes: int = SET_BYTES) -> DataFrame:
    """``row, text, n_words, hits, items`` for every document.

    ``row`` holds its other columns; ``hits`` the stretches of hit words, by number from 0, the
    word after the last exclusive; ``items`` the ids of items with a window in the document.
    """
    spark = docs.sparkSession
    pairs = staged(windows(items, size, item_id_col, item_text_col))
    total = pairs.agg(F.sum(F.octet_length("window") + F.coalesce(F.octet_length("item"), F.lit(0))))
    sets = -(-(total.first()[0] or 0) // set_bytes) or 1
    others = F.struct(F.lit(True).alias("__row"), *[F.col(f"`{c}`") for c in docs.columns
                                                if c != text_col])
    found = docs.select(others.alias("row"), F.col(f"`{text_col}`").alias("text"),
                        F.lit(0).cast("long").alias("n_words"), F.array().cast(_HITS).alias("hits"),
                        F.array().cast("array<string>").alias("items"))
    for k in range(sets):
        part = pairs.where(F.pmod(F.xxhash64("window", "item"), F.lit(sets)) == k)
        known = spark.sparkContext.broadcast(WindowSet(part.toLocalIterator()))

        def scan(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _scan(batch, known.value)

        found = found.mapInArrow(scan, found.schema)
        if k < sets - 1:
            found = staged(found)  # one set at a time is in a worker's memory
    return found.withColumn("row", F.col("row").dropFields("__row")) if len(docs.columns) > 1 else found


def n_hit(hits: Column) -> Column:
    """Number of hit words."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, h: n + h["after"] - h["first"])


def _cut(text: bytes, hits: list[dict]) -> bytes:
    """The text without the characters from each stretch's first word to its last."""
    at, kept, number, words = 0, [], 0, WORD.finditer(text.lower())
    for hit in hits:
        for word in words:
            number += 1
            if number == hit["first"] + 1:
                kept.append(text[at:word.start()])
            if number == hit["after"]:
                at = word.end()
                break
    return b"".join([*kept, text[at:]])


def decontaminate(docs: DataFrame, items: DataFrame, mostly: float = MOSTLY, **options) -> DataFrame:
    """The documents, in their own columns, without the benchmark's passages.

    Those with a share of hit words from ``mostly`` on are left out; from others the hit words
    are cut, with what stands between them.  ``options`` are those of :func:`find_passages`.
    """
    text_col = options.get("text_col", "text")
    found = find_passages(docs, items, **options)
    kept = found.where((F.size("hits") == 0) | (n_hit(F.col("hits")) < mostly * F.col("n_words")))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text if not hits or text is None else _cut(text.encode(), hits).decode()
                     for text, hits in zip(batch["text"].to_pylist(), batch["hits"].to_pylist(),
                                           strict=True)]
            yield batch.set_column(batch.schema.get_field_index("text"), "text",
                                   pa.array(texts, batch["text"].type))

    cleaned = kept.mapInArrow(clean, kept.schema)
    return cleaned.select(*[F.col("text").alias(text_col) if c == text_col
                            else F.col("row").getField(c).alias(c) for c in docs.columns])
