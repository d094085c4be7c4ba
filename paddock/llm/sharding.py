"""Splits documents into shards of near equal bytes, equal texts together.

Texts that are equal form one group, which is never split.  Groups are put in
the order of their text's hash and cut into contiguous runs, one per shard, so
that the largest shard is as small as that order allows.

The smallest feasible capacity is found by binary search.  A capacity is checked
greedily: fill a shard with groups until the next one would exceed it, then start
another.  The search runs on sums over *cells*, ranges of hash values, of which
only a bounded number reach the driver.  Taking cells as unsplittable gives a capacity
that surely works; letting them be cut anywhere gives one below which none can.
Cuts of every capacity in between fall into a few cells, and only those are
summed again in finer ranges, until each holds a single group.  The driver then
knows the cuts exactly, whatever the number of documents.

**Odd rows.**  A null text has no bytes and belongs to one group with the other null
texts (an empty text is another group).  Repeated rows and null ids each take a
place of their own.  An empty table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.staging import staged

#: Leading hash bits of the first cells, and bits by which a cell is then refined.
FIRST_BITS, MORE_BITS = 12, 6
#: A cell with over this fraction of all bytes (1 / HEAVY) is refined before others.
HEAVY = 1000
#: Bytes counted for each document besides its text.
ROW_BYTES = 8
#: Parts of a shard that are numbered separately; a part is one task's sort.
PARTS = 1024


@dataclass(frozen=True)
class Cell:
    """Groups whose hashes share ``bits`` leading bits; ``start`` is the lowest such hash."""
    start: int
    bits: int
    size: int
    groups: int


def _cells(groups: DataFrame, bits: int) -> list[Cell]:
    rows = (groups.groupBy(F.shiftright("hash", 64 - bits).alias("prefix"))
            .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("groups")).collect())
    return [Cell(r["prefix"] << (64 - bits), bits, r["size"], r["groups"]) for r in rows]


def _reach(ends: list[int], start: int, capacity: int, splittable: list[bool]) -> int:
    """How far a shard gets that begins at ``start`` bytes; ``ends`` are the cells' ends."""
    k = bisect_right(ends, start + capacity)
    if k < len(ends) and splittable[k]:
        return start + capacity
    return max(start, ends[k - 1]) if k else start


def _fits(ends: list[int], shards: int, capacity: int, splittable: list[bool]) -> bool:
    at = 0
    for _ in range(shards):
        at = _reach(ends, at, capacity, splittable)
    return at >= ends[-1]


def _smallest(ends: list[int], shards: int, least: int, splittable: list[bool]) -> int:
    low, high = least, ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _fits(ends, shards, middle, splittable):
            high = middle
        else:
            low = middle + 1
    return low


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """The lowest hash of every shard but the first, for ``groups`` of (hash, size).

    A shard that gets no group has no entry, so there can be fewer cuts.
    """
    cells = sorted(_cells(groups, FIRST_BITS), key=lambda c: c.start)
    if not cells:
        return []
    largest = groups.agg(F.max("size")).first()[0]
    while True:
        ends, total = [], 0
        for c in cells:
            total += c.size
            ends.append(total)
        least = max(largest, -(-total // shards))
        split = [c.groups > 1 for c in cells]
        sure = _smallest(ends, shards, least, [False] * len(cells))
        low = _smallest(ends, shards, least, split)
        # Where the i-th cut can lie, for any capacity from low to sure.
        unsure, first, last = set(), 0, 0
        for _ in range(shards):
            # A full shard lacks less than the largest group, or it would have taken it.
            first = max(_reach(ends, first, low, [False] * len(cells)), first + low - largest)
            last = _reach(ends, last, sure, split)
            k = bisect_right(ends, first)
            while k < len(cells) and ends[k] - cells[k].size < last:
                if split[k]:
                    unsure.add(k)
                k += 1
        if not unsure:
            break
        # A cell much above the rest holds a large group: set that apart first, as it
        # widens the ranges of all later cuts.
        unsure = {k for k in unsure if cells[k].size * HEAVY > total} or unsure
        finer = []
        for bits in {cells[k].bits for k in unsure}:
            prefixes = [cells[k].start >> (64 - bits) for k in unsure if cells[k].bits == bits]
            finer += _cells(groups.where(F.shiftright("hash", 64 - bits).isin(prefixes)),
                            min(bits + MORE_BITS, 64))
        cells = sorted([c for k, c in enumerate(cells) if k not in unsure] + finer,
                       key=lambda c: c.start)
    cuts, at = [], 0
    while at < total:
        at = _reach(ends, at, sure, [False] * len(cells))
        if at < total:
            cuts.append(cells[bisect_right(ends, at)].start)
    return cuts


def shard(docs: DataFrame, shards: int, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``id, size, text_crc32, shard, slot``; slots number each shard's rows from 0."""
    text = F.col(text_col)
    rows = staged(docs.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text, text.isNull()).alias("hash")))
    groups = staged(rows.groupBy("hash").agg(F.sum("size").alias("size")))
    cuts = minimax_cuts(groups, shards)
    number = sum(((F.col("hash") >= F.lit(c)).cast("int") for c in cuts), F.lit(0))
    return _numbered(rows.withColumn("shard", number))


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds gapless slots per shard without sorting a shard in one task."""
    # The row's own values spread its shard over the parts, also within a group of copies.
    parts = rows.withColumn("part", F.pmod(F.xxhash64("id", "hash"), F.lit(PARTS)))
    counts = parts.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part",
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot"))
    within = Window.partitionBy("shard", "part").orderBy("id", "hash")
    return (parts.withColumn("place", F.row_number().over(within) - 1)
            .join(starts, ["shard", "part"])
            .select("id", "size", "text_crc32", "shard",
                    (F.col("first_slot") + F.col("place")).alias("slot")))
