"""Connected components of an undirected graph, as iterated DataFrame joins.

Each round rewires the edges with two star steps.  The *large* step links every
larger neighbour of a vertex to the smallest vertex the first one sees; the
*small* step does the same for the smaller neighbours.  Every component
shrinks to a star around its smallest vertex within a few rounds, and the
edge list never grows.  Only a minimum per vertex is aggregated, so a vertex
with very many neighbours is combined before the shuffle; the join that
follows is a plain equality join whose skewed partitions Spark splits.

Each round's edges are written to the shared checkpoint folder, which cuts the
lineage and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sinks import files, tables


def star_edges(memberships: DataFrame, group_cols: list[str], member: str) -> DataFrame:
    """Links every member of a group to the group's smallest member.

    A group of n members yields n - 1 edges (a star) instead of all
    n * (n - 1) / 2 pairs, and connects the same vertices.
    """
    first = memberships.groupBy(*group_cols).agg(F.min(member).alias("__hub"))
    return (memberships.join(first, group_cols)
            .where(F.col(member) != F.col("__hub"))
            .select(F.col(member).alias("src"), F.col("__hub").alias("dst"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger to the smaller vertex, before and after."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.min(F.least("src", "dst")).alias("low"))
    return (both.join(lowest, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    rewired = (edges.join(lowest, "src").where(F.col("dst") != F.col("low"))
               .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
    return rewired.unionByName(lowest.select("src", F.col("low").alias("dst"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """Equal for equal edge lists: their count and an order-free checksum."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")),
                           F.sum(F.xxhash64("dst", "src").cast("decimal(38,0)"))).first())


def component_stars(spark: SparkSession, edges: DataFrame, work_root: str) -> DataFrame:
    """``id -> component`` for every vertex that is not the smallest of its component.

    ``edges`` has ``src`` and ``dst`` of one orderable type, in either
    direction; loops, repeats and edges with a null end are ignored.
    """
    current, path = tables.stage(
        spark, edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct(), work_root)
    before = _state(current)
    while before[0]:
        current, new_path = tables.stage(spark, _small_star(_large_star(current)), work_root)
        files.remove_own(spark, path)
        path, after = new_path, _state(current)
        if after == before:
            break
        before = after
    return current.select(F.col("src").alias("id"), F.col("dst").alias("component"))


def connected_components(spark: SparkSession, vertices: DataFrame, edges: DataFrame,
                         work_root: str) -> DataFrame:
    """``id -> component`` where component is the smallest vertex id it reaches.

    ``vertices`` has one column ``id``; ``edges`` has ``src`` and ``dst``.
    """
    stars = component_stars(spark, edges, work_root)
    return (vertices.select("id").distinct().join(stars, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
