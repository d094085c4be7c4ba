"""Best documents for each of many queries, by weighted word overlap.

A document's score sums, over a query's terms, the term's *impact* there, which grows with its
number of occurrences and falls with the document's length (:func:`impacts`).

1. *Count.*  One pass over the documents counts the terms that any query has.  From the counts
   follow how many documents there are, their length, and how many hold each term.
2. *Search.*  A task takes the counted documents in blocks.  Each term's postings in a block get
   a sparse table, which gives the posting of highest impact in any stretch of documents at once.
   The sum of these maxima over a query's terms bounds every score in the stretch.  Stretches
   are taken best bound first.  The document that holds the highest maximum is scored exactly
   and splits its stretch in two.  A stretch whose bound lies below the query's k-th best score
   so far can't hold a result, and a task carries its best documents from block to block.
3. *Merge.*  The tasks' best documents are ranked together.

**Memory.**  Queries are dealt into groups of at most ``QUERY_BYTES`` of terms, each searched on
its own; a block has about ``POSTINGS`` postings.

**Odd rows.**  A null text has no terms.  Documents without a term count nowhere; those without an id
count in the statistics but are no results.  Rows that share an id are ranked each by itself.
Queries that share an id are one query with the terms of all; a query without terms has no results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.staging import staged
from paddock.llm.text_bytes import JAVA_WORD, lowered, lowered_texts, numbered

#: Bytes of terms of the queries that are searched together.
QUERY_BYTES = 16_000_000
#: Postings of a block; its tables take about 80 bytes for each.
POSTINGS = 1_000_000
#: Stretches that are split at once.
TOGETHER = 256


def weight(documents: int, holding: int) -> int:
    """A term's weight; rare terms weigh more."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weights: np.ndarray, occurrences: np.ndarray, lengths: np.ndarray, documents: int,
            total: int) -> np.ndarray:
    """The score that terms add to documents of so many terms, in whole numbers.

    ``total`` is the length of all ``documents``.
    """
    relative = 50 + 50 * lengths * documents // total
    return weights * (1_000_000_000 * occurrences // (1000 * occurrences + 20 * relative))


class Best:
    """The k best documents so far of one query: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The lowest score that can still enter."""
        return int(self.scores[-1]) if len(self.ids) == self.k else 1

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            ids = np.concatenate([self.ids, ids[good]])
            scores = np.concatenate([self.scores, scores[good]])
            order = np.lexsort((ids, -scores))[:self.k]
            self.ids, self.scores = ids[order], scores[order]


class PostingTables:
    """One block's postings, by term and then document, with tables for range maxima."""

    def __init__(self, ids: np.ndarray, document: np.ndarray, term: np.ndarray,
                 impact: np.ndarray, terms: int):
        """``document`` is a posting's position in ``ids``."""
        self.size = len(ids)
        # Documents with the same strongest term stand together, so that maxima tell more.
        strongest = np.zeros(self.size, np.int64)
        order = np.lexsort((impact, document))
        last = order[np.flatnonzero(np.diff(document[order], append=-1))]
        strongest[document[last]] = term[last] + 1
        sequence = np.lexsort((ids, strongest))
        self.ids = ids[sequence]
        place = np.empty(self.size, np.int64)
        place[sequence] = np.arange(self.size)

        keys = term * self.size + place[document]
        order = np.argsort(keys)
        self.keys, self.impact = keys[order], np.append(impact[order], 0)
        self.starts = np.searchsorted(self.keys, np.arange(terms + 1) * self.size)
        longest = int(np.diff(self.starts).max(initial=1))
        self.tables = [np.arange(len(keys), dtype=np.int32)]
        while 2 << len(self.tables) - 1 <= longest:
            half, before = 1 << len(self.tables) - 1, self.tables[-1]
            left, right = before[:-half], before[half:]
            self.tables.append(np.where(self.impact[left] >= self.impact[right], left, right))
        self.offsets = np.cumsum([0, *map(len, self.tables)])
        self.flat = np.concatenate(self.tables)

    def strongest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The posting of highest impact from ``low`` until ``high``; one past the last if none."""
        length = high - low
        level = np.frexp(np.maximum(length, 1))[1] - 1
        first = self.flat[self.offsets[level] + np.where(length > 0, low, 0)]
        second = self.flat[self.offsets[level] + np.where(length > 0, high - (1 << level), 0)]
        found = np.where(self.impact[first] >= self.impact[second], first, second)
        return np.where(length > 0, found, len(self.keys))

    def search(self, terms: np.ndarray, best: Best) -> int:
        """Offers documents to ``best`` until no other can enter; returns how many it scored."""
        terms = terms[self.starts[terms] < self.starts[terms + 1]]
        low, high = self.starts[terms][None], self.starts[terms + 1][None]
        bound, split = self._bounds(low, high)
        scored = 0
        while True:
            open_ = bound >= best.least
            low, high, bound, split = low[open_], high[open_], bound[open_], split[open_]
            if not len(bound):
                return scored
            if len(bound) > TOGETHER:
                now = np.zeros(len(bound), bool)
                now[np.argpartition(bound, -TOGETHER)[-TOGETHER:]] = True
            else:
                now = np.ones(len(bound), bool)
            at = np.searchsorted(self.keys, (terms[:, None] * self.size + split[now]).ravel())
            at = at.reshape(len(terms), -1).T
            held = (at < high[now]) & (self.keys[np.minimum(at, len(self.keys) - 1)]
                                       == terms * self.size + split[now][:, None])
            best.offer(self.ids[split[now]], (self.impact[at] * held).sum(1))
            scored += len(at)
            new_low = np.concatenate([low[now], at + held])
            new_high = np.concatenate([at, high[now]])
            new_bound, new_split = self._bounds(new_low, new_high)
            low, high = np.concatenate([low[~now], new_low]), np.concatenate([high[~now], new_high])
            bound = np.concatenate([bound[~now], new_bound])
            split = np.concatenate([split[~now], new_split])

    def _bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each stretch's highest possible score, and its document of highest impact."""
        if not low.shape[1]:
            return np.zeros(len(low), np.int64), np.zeros(len(low), np.int64)
        found = self.strongest(low, high)
        impact = self.impact[found]
        top = found[np.arange(len(found)), impact.argmax(1)]
        return impact.sum(1), self.keys[np.minimum(top, len(self.keys) - 1)] % self.size


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``query, term``: each query's distinct terms."""
    found = F.regexp_extract_all(lowered(F.col(text_col)), F.lit(JAVA_WORD), F.lit(0))
    return queries.select(F.col(id_col).alias("query"), F.explode(found).alias("term")).distinct()


def _count(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``id, length, terms, occurrences``: how often documents hold the numbered terms."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, occurrences = [], [], []
            for text in lowered_texts(batch["text"]):
                found = numbered(text, known.value)
                lengths.append(len(found))
                own, often = np.unique(found[found > 0], return_counts=True)
                terms.append(own - 1)
                occurrences.append(often)
            offsets = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(lengths, pa.int64()),
                 *(pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(lists or [[]]), pa.int64()))
                   for lists in (terms, occurrences))], ["id", "length", "terms", "occurrences"])

    return docs.mapInArrow(
        count, "id long, length long, terms array<long>, occurrences array<long>").where("length > 0")


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    held, postings = [], 0
    for batch in batches:
        held.append(batch)
        postings += len(batch["terms"].flatten())
        if postings >= most:
            yield pa.Table.from_batches(held)
            held, postings = [], 0
    if postings:
        yield pa.Table.from_batches(held)


def _search(counted: DataFrame, queries: Sequence[np.ndarray], weights: np.ndarray,
            documents: int, total: int, k: int, postings: int) -> DataFrame:
    """``number, id, score``: each task's best documents for each numbered query."""
    known = counted.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = known.value
        best = [Best(k) for _ in queries]
        for block in _blocks(batches, postings):
            terms = block["terms"].combine_chunks()
            place = np.repeat(np.arange(len(block)), np.diff(terms.offsets))
            term = terms.flatten().to_numpy()
            occurrences = block["occurrences"].combine_chunks().flatten().to_numpy()
            impact = impacts(weights[term], occurrences, block["length"].to_numpy()[place],
                             documents, total)
            tables = PostingTables(block["id"].to_numpy(), place, term, impact, len(weights))
            for own, found in zip(queries, best, strict=True):
                tables.search(own, found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best]), pa.int64()),
             *(pa.array(np.concatenate([getattr(b, part) for b in best] or [[]]), pa.int64())
               for part in ("ids", "scores"))], ["number", "id", "score"])

    return counted.where("id is not null").mapInArrow(search, "number long, id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id",
                   text_col: str = "text", query_id_col: str = "item_id",
                   query_text_col: str = "text", query_bytes: int = QUERY_BYTES,
                   postings: int = POSTINGS) -> DataFrame:
    """``query, rank, id, score``: the k best documents of each query, ties to the smaller id."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pairs = staged(query_terms(queries, query_id_col, query_text_col))
    size = pairs.agg(F.sum(F.octet_length("term") + 8)).first()[0] or 0
    groups = -(-size // query_bytes)
    names = pairs.schema["query"].dataType.simpleString()
    found = spark.createDataFrame([], f"query {names}, id long, score long, task int")
    for group in range(groups):
        numbers, terms = {}, {}
        for row in pairs.where(F.pmod(F.xxhash64("query"), F.lit(groups)) == group).toLocalIterator():
            number = numbers.setdefault(row["term"].encode(), len(numbers) + 1)
            terms.setdefault(row["query"], []).append(number - 1)
        if not terms:
            continue
        counted = staged(_count(texts, numbers))
        documents, total = counted.agg(F.count(F.lit(1)), F.sum("length")).first()
        weights = np.zeros(len(numbers), np.int64)
        held = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
        for term, holding in held.toLocalIterator():
            weights[term] = weight(documents, holding)
        ids = spark.createDataFrame(list(enumerate(terms)), f"number long, query {names}")
        hits = _search(counted, [np.array(t) for t in terms.values()], weights, documents,
                       total or 1, k, postings)
        found = found.unionByName(hits.withColumn("task", F.spark_partition_id())
                                  .join(ids, "number").select("query", "id", "score", "task"))

    # Very many tasks' results for one query are first ranked in parts.
    order = [F.desc("score"), F.asc("id")]
    part = Window.partitionBy("query", F.pmod("task", F.lit(64))).orderBy(*order)
    whole = Window.partitionBy("query").orderBy(*order)
    return (found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
            .withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= k)
            .select("query", "rank", "id", "score"))
