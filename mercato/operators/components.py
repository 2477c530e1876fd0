"""Connected components of a link table, by alternating star contractions.

No node's links and no component are ever gathered in one place: each round only
takes minima per node (combined before the shuffle) and joins them back, and the
links of a round are written to the shared folder before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node that is not the smallest of its component.

    ``links`` has the long columns ``a`` and ``b``; direction, repeats, self-links
    and rows with a NULL end do not matter. The result has one row (``node``,
    ``component``) per node, where ``component`` is the smallest reachable node;
    nodes that are their own component have no row. No links give no rows.
    """
    edges = materialize(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before = state
        edges = materialize(_small_star(_large_star(edges)))


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Re-links the larger end of every link to the smallest neighbour of its smaller end."""
    least = _smallest_neighbours(edges)
    return edges.join(least, edges["a"] == least["node"], "left").select(F.coalesce("least", "a").alias("a"), "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node, and all its smaller neighbours, to the smallest of them."""
    least = _smallest_neighbours(edges)
    other = edges.join(least, edges["b"] == least["node"]).where("a <> least")
    return (
        other.select(F.col("least").alias("a"), F.col("a").alias("b"))
        .union(least.select(F.col("least").alias("a"), F.col("node").alias("b")))
        .distinct()
    )
