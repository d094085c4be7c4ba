"""Packs tokenized documents into as few fixed-length training sequences as it can.

Only documents longer than a sequence are cut.  What remains is bin packing, and since
lengths are small whole numbers, the whole instance is a histogram: how many pieces
have each length.  The driver packs that histogram, at most one row per length:

1. *Reduction* (Martello and Toth).  For a length, look at the sets of pieces that
   fit beside it.  If a single partner dominates all of them (it fills the sequence
   exactly, or nothing that fits could take its place with more), some best packing
   has that pair, so it is fixed for as many pieces as there are.  The instance shrinks.
2. *Best fit* for the rest, longest first, into the fullest sequence that has room.

The result is a short list of patterns with the number of times each is used.  Pieces are
numbered per length on the executors, in parts so that a very common length isn't one task,
and each number falls into one place of one pattern.

**Odd rows.**  A null text is an empty one and holds only the end token.  Repeated rows
and null ids are packed like any others.  An empty table gives no rows.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.byte_tokens import byte_tokens
from paddock.llm.staging import staged
from paddock.llm.words import slices

#: Parts in which the pieces of one length are numbered.
PARTS = 256

#: ``(times, lengths)``: so many sequences hold pieces of these lengths.
Pattern = tuple[int, list[int]]


def _dominant_partner(sizes: list[int], counts: Mapping[int, int], length: int,
                      room: int) -> int | None:
    """The one piece that belongs beside ``length``; 0 if nothing fits; None if unclear."""
    def left(x: int) -> int:
        return counts[x] - (x == length)

    fits = [x for x in sizes[:bisect_right(sizes, room)] if left(x)]
    if not fits:
        return 0
    best = fits[-1]
    if best == room:
        return best
    # Three more pieces, or two that together exceed the best single one, might do better.
    smallest = [x for x in fits[:3] for _ in range(min(3, left(x)))][:3]
    if len(smallest) == 3 and sum(smallest) <= room:
        return None
    low, high = 0, len(fits) - 1
    while low <= high:
        both = fits[low] + fits[high]
        if both > room or (low == high and left(fits[low]) < 2):
            high -= 1
        elif both > best:
            return None
        else:
            low += 1
    return best


def reduce_lengths(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Fixes dominating sequences and takes their pieces out of ``counts``."""
    fixed, changed = [], True
    while changed:
        changed = False
        for length in sorted(counts, reverse=True):
            while counts.get(length):
                sizes = sorted(counts)
                partner = _dominant_partner(sizes, counts, length, capacity - length)
                if partner is None:
                    break
                members = [length, partner] if partner else [length]
                times = (counts[length] // 2 if partner == length else
                         min(counts[x] for x in members))
                fixed.append((times, members))
                for x in members:
                    counts[x] -= times
                    if not counts[x]:
                        del counts[x]
                changed = True
    return fixed


def best_fit(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Longest first, each piece into the fullest open sequence that has room for it."""
    open_by_room: dict[int, list[Pattern]] = defaultdict(list)
    rooms: list[int] = []

    def put(pattern: Pattern, room: int) -> None:
        if not open_by_room[room]:
            insort(rooms, room)
        open_by_room[room].append(pattern)

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            k = bisect_left(rooms, length)
            if k < len(rooms):
                room = rooms[k]
                times, members = open_by_room[room].pop()
                if not open_by_room[room]:
                    del rooms[k]
            else:
                room, members = capacity, []
                times = -(-n // (capacity // length))
            each = room // length  # a sequence stays the fullest until no more fit
            full = min(times, n // each)
            if full:
                put((full, members + [length] * each), room - each * length)
                n -= full * each
            if full < times and 0 < n < each:
                put((1, members + [length] * n), room - n * length)
                n, full = 0, full + 1
            if full < times and members:
                put((times - full, members), room)
    return [p for patterns in open_by_room.values() for p in patterns]


def pack_lengths(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    rest = {k: v for k, v in counts.items() if v}
    fixed = reduce_lengths(rest, capacity)
    return fixed + best_fit(rest, capacity)


def pieces(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2,
           id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """``id, piece, start, length, ids_crc32`` and, if asked for, ``ids`` (32-bit, in bytes).

    A document is its token ids and ``end_id``; one that is too long is cut so that only
    its first piece is shorter than a sequence.
    """
    def cut(ids: np.ndarray, offsets: np.ndarray) -> list[tuple]:
        """(document, piece, start, length, crc32, ids) of each piece."""
        rows = []
        data = np.insert(ids, offsets[1:], end_id).astype("<u4").tobytes()
        for i, (a, b) in enumerate(zip((offsets[:-1] + np.arange(len(offsets) - 1)).tolist(),
                                       (offsets[1:] + np.arange(1, len(offsets))).tolist(),
                                       strict=True)):
            starts = [a, *range(a + ((b - a) % capacity or capacity), b, capacity)]
            for k, (x, y) in enumerate(zip(starts, [*starts[1:], b], strict=True)):
                part = data[4 * x:4 * y]
                rows.append((i, k, x - a, y - x, zlib.crc32(part), part if keep_ids else None))
        return rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_tokens(ranks_file)
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        names = ["id", "piece", "start", "length", "ids_crc32", "ids"]
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                columns = zip(*cut(*tokens.encode(texts)), strict=True)
                origin, *rest = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                ids = batch.column(0).slice(at, len(texts)).take(origin)
                yield pa.RecordBatch.from_arrays([ids, *rest], names)
                at += len(texts)

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, piece int, start long, length long, ids_crc32 long, ids binary")
    return found if keep_ids else found.drop("ids")


def _places(patterns: list[Pattern]) -> list[tuple[int, int, int, int, int, int]]:
    """Which numbers of each length go where: (length, from, to, each, first sequence, offset).

    Sequences that share a pattern have consecutive numbers; ``each`` pieces of the
    length stand side by side in every one of them.
    """
    rows, used, sequence = [], defaultdict(int), 0
    for times, members in patterns:
        offset = 0
        for length in dict.fromkeys(members):
            each = members.count(length)
            start = used[length]
            used[length] += times * each
            rows.append((length, start, used[length], each, sequence, offset))
            offset += each * length
        sequence += times
    return rows


def pack(found: DataFrame, capacity: int = 1024) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces as :func:`pieces` gives them."""
    spark = found.sparkSession
    found = staged(found.withColumn("part", F.pmod(F.xxhash64("id", "piece", "ids_crc32"),
                                                   F.lit(PARTS)).cast("int")))
    sizes = staged(found.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n"))
              .collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0))
                          .alias("first"))
    within = Window.partitionBy("length", "part").orderBy("id", "piece")
    numbered = (found.withColumn("place", F.row_number().over(within) - 1)
                .join(firsts, ["length", "part"])
                .withColumn("number", F.col("first") + F.col("place")))
    # The list has a few rows per length, however many documents there are.
    places = spark.createDataFrame(
        _places(pack_lengths(counts, capacity)),
        "length long, low long, high long, each long, sequence long, at long")
    at = F.col("number") - F.col("low")
    return (numbered.join(F.broadcast(places), "length")
            .where((F.col("number") >= F.col("low")) & (F.col("number") < F.col("high")))
            .withColumn("sequence_id", F.col("sequence") + F.floor(at / F.col("each")))
            .withColumn("offset", F.col("at") + F.pmod(at, F.col("each")) * F.col("length"))
            .drop("part", "place", "first", "number", "low", "high", "each", "sequence", "at"))
