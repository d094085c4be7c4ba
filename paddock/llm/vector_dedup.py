"""Near-duplicate vectors with equal labels, by sorted random projections.

Each pass gives every vector a key of random hash bits (on which side of random planes it
lies), sorts the vectors of each label by it, and compares each with its next ``window``
neighbours.  Similar vectors agree in most bits, so they often stand side by side; what
one pass parts, another brings together.  Only pairs whose cosine reaches the threshold link, and
the links of all passes are united to components.

**Passes.**  The planes go through the mean of a label's vectors, as embeddings often share a common
direction that would put most of them on the same side.  The larger a label is, the more bits two
vectors must share to stand side by side, so each label gets as many passes as a pair right at the
threshold needs to be found with a chance of ``FOUND`` (:func:`passes_needed`).

**Copies and crowds.**  Equal vectors collapse to one first.  Windows are bounded, so a crowded
component's links are counted afterwards, exactly and without listing them: if a vector's
angle to the component's mean and the farthest member's angle add up to less than the
threshold's, it is linked with every member.  Only the others are compared with
the members, in blocks of bounded size.

**Odd rows.**  Vectors that are null, zero or hold null or non-finite components, and rows with a
null label or id, link with nothing and are their own component.  Repeated rows count as
copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.staging import staged, work_root
from paddock.llm.vector_search import usable
from paddock.operators.graph import component_stars

#: Chance of finding a pair at the threshold.
FOUND = 0.999
#: Passes sorted at once, neighbours compared, and hash bits of a key.
AT_ONCE, WINDOW, BITS = 4, 24, 32
#: Members of a crowded component that are compared in one task.
BLOCK = 2048


def _unit(column: pa.Array, width: int) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def passes_needed(size: int, shared: float, threshold: float, window: int = WINDOW) -> int:
    """Passes for ``size`` vectors whose mean, as unit vectors, has the length ``shared``."""
    if size <= window + 1:
        return 1  # everyone is everyone's neighbour
    # The cosine of such a pair seen from the mean, and the chance that one plane doesn't part it.
    cosine = max(0.0, (threshold - shared ** 2) / max(1 - shared ** 2, 1e-9))
    together = (1 - math.acos(min(cosine, 1.0)) / math.pi) ** math.log2(size / window)
    enough = math.log(1 - FOUND) / math.log1p(-together) if together < 1 else 1
    return max(1, min(math.ceil(enough), -(-size // window)))


def _keys(number: int, vectors: np.ndarray) -> np.ndarray:
    """Hash bits of one pass as whole numbers, the first bit the most significant."""
    planes = np.random.default_rng(number).normal(size=(vectors.shape[1], BITS))
    return (vectors @ planes > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))


def neighbour_links(vectors: DataFrame, threshold: float, passes: range,
                    window: int = WINDOW) -> DataFrame:
    """``src, dst``: linked neighbours in these passes over (id, label, v, mean, passes)."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.diff(np.asarray(batch.column("v").offsets))
            for width in np.unique(widths):
                for number in passes:
                    own = (widths == width) & (batch.column("passes").to_numpy() > number)
                    some = batch.filter(pa.array(own))
                    if len(some):
                        mean = some.column("mean").flatten().to_numpy().reshape(-1, width)
                        keys = _keys(number, _unit(some.column("v"), width) - mean)
                        fixed = [pa.array(np.full(len(some), x, np.int64)) for x in (width, number)]
                        yield pa.RecordBatch.from_arrays(
                            [*fixed, pa.array(keys), *(some.column(c) for c in ("id", "label", "v"))],
                            ["width", "pass", "key", "id", "label", "v"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            # The rows before a batch are still within its first rows' windows.
            rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
            fresh = len(rows) - len(batch)
            last = rows.slice(max(0, len(rows) - window)).to_batches()[0]
            group = np.stack([rows[c].to_numpy() for c in ("label", "width", "pass")])
            ids, found = rows["id"].to_numpy(), []
            edges = np.flatnonzero((group[:, 1:] != group[:, :-1]).any(0)) + 1
            for a, b in zip([0, *edges], [*edges, len(rows)], strict=True):
                unit = _unit(rows["v"].slice(a, b - a).combine_chunks(), group[1, a])
                for step in range(1, min(window, b - a - 1) + 1):
                    near = np.einsum("ij,ij->i", unit[:-step], unit[step:]) >= threshold
                    near[:max(0, fresh - a - step)] = False
                    at = np.flatnonzero(near) + a
                    found.append((ids[at], ids[at + step]))
            src, dst = ([np.concatenate(x) for x in zip(*found, strict=True)] if found
                        else [np.empty(0, np.int64)] * 2)
            yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

    order = ["label", "width", "pass", "key", "id"]
    return (vectors.select("id", "label", "v", "mean", "passes")
            .mapInArrow(spread, "width long, pass long, key long, id long, label long, v array<float>")
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(compare, "src long, dst long").distinct())


def _with_passes(vectors: DataFrame, threshold: float, window: int) -> tuple[DataFrame, int]:
    """The vectors with their label's ``mean`` direction and ``passes``, and the most of these."""
    length = F.sqrt(_dot(F.col("d"), F.col("d")))
    sized = vectors.withColumns({"width": F.size("v"), "d": F.transform("v", lambda x: x.cast("double"))})
    unit = array_to_vector(F.transform("d", lambda x: x / F.col("length")))
    labels = (sized.withColumn("length", length).groupBy("label", "width")
              .agg(F.count(F.lit(1)).alias("n"), Summarizer.mean(unit).alias("m"))
              .select("label", "width", "n", vector_to_array("m").alias("mean")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            needed = [passes_needed(n, math.hypot(*mean), threshold, window) for n, mean in zip(
                batch["n"].to_pylist(), batch["mean"].to_pylist(), strict=True)]
            yield batch.append_column("passes", pa.array(needed, pa.int64()))

    labels = staged(labels.mapInArrow(
        count, "label long, width int, n long, mean array<double>, passes long"))
    most = labels.agg(F.max("passes")).first()[0] or 0
    return staged(sized.join(labels, ["label", "width"]).select(*vectors.columns, "mean", "passes")), most


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def _link_counts(members: DataFrame, threshold: float) -> DataFrame:
    """``id, n``: copies of linked vectors, itself included, for (component, id, v, copies)."""
    double = F.transform("v", lambda x: x.cast("double"))
    members = members.withColumn("v", double)
    members = staged(members.withColumn("v", F.transform(
        "v", lambda x: x / F.sqrt(_dot(F.col("v"), F.col("v"))))))
    means = (members.groupBy("component").agg(
        Summarizer.mean(array_to_vector("v")).alias("mean"))
        .select("component", vector_to_array("mean").alias("mean"))
        .withColumn("length", F.sqrt(_dot(F.col("mean"), F.col("mean")))))
    cosine = F.least(F.lit(1.0), F.greatest(
        F.lit(-1.0), _dot(F.col("v"), F.col("mean")) / F.col("length")))
    angled = members.join(means, "component").select(
        "component", "id", "v", "copies", F.coalesce(F.acos(cosine), F.lit(math.pi)).alias("angle"))
    wholes = angled.groupBy("component").agg(
        F.max("angle").alias("farthest"), F.sum("copies").alias("all_copies"),
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = staged(angled.join(wholes, "component").withColumn(
        "sure", F.col("angle") + F.col("farthest") <= math.acos(threshold) - 1e-9))
    sure = placed.where("sure").select("id", F.col("all_copies").alias("n"))

    # Only components with an unsure member are looked at again.
    loose = placed.where("angle + farthest > {0} or 2 * farthest > {0}".format(
        math.acos(threshold) - 1e-9))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    left = loose.select("component", own.alias("block"), "id", "v", "copies",
                        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"))
    right = loose.where("not sure").select(
        "component", own.alias("part"), "id", "v",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))

    def count(members: pa.Table, asking: pa.Table) -> pa.Table:
        if not len(members) or not len(asking):
            return pa.table({"id": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        width = len(members["v"][0])
        a, b = (_unit(t["v"].combine_chunks(), width) for t in (asking, members))
        linked = (a @ b.T >= threshold) | (asking["id"].to_numpy()[:, None]
                                           == members["id"].to_numpy())
        return pa.table({"id": asking["id"], "n": linked @ members["copies"].to_numpy()})

    keys = ["component", "block", "part"]
    counted = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
               .applyInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")))
    return sure.unionByName(counted)


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label",
                    window: int = WINDOW) -> DataFrame:
    """``id, n_links, component``: linked other vectors, and the smallest id reachable by links."""
    v = F.col(vector_col)
    fit = (usable(v) & F.exists(v, lambda x: x != 0) & F.col(label_col).isNotNull()
           & F.col(id_col).isNotNull())
    rows = staged(vectors.select(F.col(id_col).cast("long").alias("id"),
                                 F.col(label_col).cast("long").alias("label"),
                                 v.cast("array<float>").alias("v"), fit.alias("fit"))
                  .withColumns({"h1": F.xxhash64("label", "v"), "h2": F.xxhash64("v", "label")}))
    copies = staged(rows.where("fit").groupBy("h1", "h2").agg(
        F.min(F.struct("id", "label", "v")).alias("r"), F.count(F.lit(1)).alias("copies"))
        .select("h1", "h2", "r.*", "copies"))
    ready, most = _with_passes(copies.select("id", "label", "v"), threshold, window)
    links = vectors.sparkSession.createDataFrame([], "src long, dst long")
    for first in range(0, most, AT_ONCE):
        links = links.unionByName(staged(neighbour_links(
            ready.where(F.col("passes") > first), threshold, range(first, first + AT_ONCE), window)))
    stars = component_stars(vectors.sparkSession, links, work_root(vectors))
    stars = stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())
    linked = copies.join(stars, "id")
    counts = _link_counts(linked.select("component", "id", "v", "copies"), threshold)
    classes = (copies.select("h1", "h2", F.col("id").alias("first_id"), "copies")
               .join(stars.join(counts, "id").withColumnRenamed("id", "first_id"), "first_id", "left")
               .select("h1", "h2", (F.coalesce("n", "copies") - 1).alias("n_links"),
                       F.coalesce("component", "first_id").alias("component"), F.lit(True).alias("fit")))
    return (rows.drop("v").join(classes, ["h1", "h2", "fit"], "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component")))
