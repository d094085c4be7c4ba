"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has one bit per bit position of its shingles' hashes:
the majority value among them.  Documents whose fingerprints differ in a few
bits are linked, and each set of linked documents is one component.

**Finding close fingerprints.**  For a maximum distance d the 64 bits are cut
into d // 2 + 1 segments, so that two close fingerprints differ by at most one
bit in some segment (two bits in each would already be too many).  Every
distinct fingerprint is indexed under each segment's value, and under each of
its variants with one bit deleted.  An equality join on these signatures meets
every close pair, and the exact distance is checked inside the join.  Deleting
bit j brings together only a fingerprint with a 0 and one with a 1 there, so no
pair is met twice within a segment.

**Copies.**  Equal fingerprints collapse to one row before the index, so a text
copied any number of times costs one entry there.

**Odd rows.**  A null text is an empty one; a text without words has fingerprint
zero and is linked like any other.  Repeated rows keep a row each.  A null id
takes part but never names a component unless all its members' ids are null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.staging import staged, work_root
from paddock.operators.graph import component_stars

BITS = 64
#: Seed of the shingles' 64-bit xxHash.
HASH_SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The text's 64-bit fingerprint, unsigned."""
    import xxhash

    # On bytes, lower() and split() know only ASCII letters and ASCII white space.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(s, HASH_SEED) for s in shingles])
    n = len(hashes) // 8
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(n, BITS)
    # Sums of up to 255 rows fit a byte, which numpy adds fastest.
    ones = sum(bits[i:i + 255].sum(0, dtype=np.uint8).astype(np.int64) for i in range(0, n, 255))
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3) -> DataFrame:
    """``id, fingerprint`` (a long holding the 64 bits), one row per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)],
                              dtype=np.uint64).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)],
                                             ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, fingerprint long"))


def _segments(distance: int) -> list[range]:
    n = distance // 2 + 1
    edges = [BITS * i // n for i in range(n + 1)]
    return [range(a, b) for a, b in zip(edges, edges[1:], strict=False)]


def _mask(bits) -> int:
    """A long with these bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _keep(bits) -> Column:
    return F.col("fp").bitwiseAND(F.lit(_mask(bits)).cast("long"))


def _apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """``src, dst``: pairs of the distinct fingerprints ``fp`` at most ``distance`` bits apart.

    A pair can appear once per segment.
    """
    whole, low, high = [], [], []
    for s, segment in enumerate(_segments(distance)):
        whole.append(F.struct(F.lit(-1 - s).alias("tag"), _keep(segment).alias("value")))
        for b in segment:
            entry = F.struct(F.lit(b).alias("tag"),
                             _keep([x for x in segment if x != b]).alias("value"))
            is_set = _keep([b]) != 0
            low.append(F.when(~is_set, entry))
            high.append(F.when(is_set, entry))

    def index(entries, name):
        return (prints.select(F.col("fp").alias(name),
                              F.explode(F.array_compact(F.array(*entries))).alias("e"))
                .select(name, "e.tag", "e.value"))

    left, right = index(whole + low, "src"), index(whole + high, "dst")
    same = ((left.tag == right.tag) & (left.value == right.value)
            & (_apart("src", "dst") <= distance)
            & ((left.tag >= 0) | (F.col("src") < F.col("dst"))))
    # The index has dozens of entries a fingerprint, far more than the size that Spark expects from
    # the table it is made of, so neither side may be sent whole to every executor.
    return left.join(right.hint("merge"), same).select("src", "dst")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, distance: int = 3) -> DataFrame:
    """``id, fingerprint, component``: component is the smallest id reachable by links."""
    prints = staged(fingerprints(docs, id_col, text_col, shingle))
    distinct = staged(prints.groupBy(F.col("fingerprint").alias("fp"))
                      .agg(F.min("id").alias("first_id")))
    stars = component_stars(docs.sparkSession, close_pairs(distinct.select("fp"), distance),
                            work_root(docs))
    # Only linked fingerprints have a star row; the others are their own component.
    named = (distinct.join(stars.withColumnRenamed("id", "fp"), "fp", "left")
             .withColumn("root", F.coalesce("component", "fp")))
    first = named.groupBy("root").agg(F.min("first_id").alias("component_first"))
    classes = named.join(first, "root").select(F.col("fp").alias("fingerprint"), "component_first")
    return (prints.join(classes, "fingerprint")
            .select("id", "fingerprint", F.col("component_first").alias("component")))
