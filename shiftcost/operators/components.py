"""Connected components of an undirected edge list, by alternating star operations.

Each round first links every vertex's larger neighbours to its least neighbour
(large star), then every vertex and its smaller neighbours to the least of them
(small star). Both keep the components, and the edges shrink to one star per
component in a number of rounds that grows with the logarithm of its longest
path, so long chains need few rounds. Rounds go on until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.session import materialise


def _star(edges: DataFrame, around: DataFrame) -> DataFrame:
    """``around`` (u, v): for every u, its neighbours v are linked to the least vertex m of u and them.

    The least vertices are written out before the join: both join sides are
    then plain scans, and a vertex with very many neighbours can be split.
    """
    least = materialise(around.groupBy("u").agg(F.min("v").alias("m"))
                        .select("u", F.least("u", "m").alias("m")), "components")
    return edges.join(least, "u").where(F.col("v") != F.col("m")).select("v", "m")


def _edge_summary(edges: DataFrame):
    h = F.xxhash64("u", "v")
    return edges.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(h.cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of an edge list ``(a, b)`` with the least vertex id of its component.

    Returns ``(v, label)``, one row per vertex that occurs in an edge. Edges
    with a null end are ignored; an edge from a vertex to itself makes it a
    vertex without linking it. The driver reads only one summary row per round.
    """
    named = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).dropna()
    vertices = named.select("u").union(named.select("v")).distinct()
    down = materialise(named.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                       .distinct(), "components")
    summary = _edge_summary(down)
    while True:
        both = down.union(down.select("v", "u"))
        large = _star(both.where("v > u"), both)
        large = materialise(large.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "components")
        small = _star(large.union(large.select("u", F.col("u").alias("v")).distinct()), large)
        down = materialise(small.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "components")
        before, summary = summary, _edge_summary(down)
        if summary == before:
            break
    return (vertices.withColumnRenamed("u", "v").join(down.select(F.col("u").alias("v"), F.col("v").alias("label")), "v", "left")
            .select("v", F.coalesce("label", "v").alias("label")))
