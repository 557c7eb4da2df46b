"""Connected components of a large undirected graph, as DataFrame joins.

Alternates the large-star and small-star steps: every node links its larger
neighbours, then its smaller ones, to the smallest node it knows.  Each round
shortens all paths, so the number of rounds grows with the logarithm of the
longest path.  The edges are written to the shared folder after each round;
nothing of the graph is collected.  The joins ask for a merge: Spark would
broadcast a side of up to ten megabytes of files, which take many times that in
its driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import saved_table


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node of ``edges`` with the smallest node reachable from it.

    ``edges`` holds one link per row in the columns ``a`` and ``b``; repeated
    links, both directions and links of a node to itself are allowed, links
    with a null end are ignored.  Returns ``node`` and ``component``, one row
    for each node that has a link to another; an empty table gives no rows.
    """
    links = saved_table(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct(),
        "links",
    )
    state = _fingerprint(links)
    while state[0]:
        links = saved_table(_small_star(_large_star(links)), "links")
        before, state = state, _fingerprint(links)
        if state == before:
            break
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select("component", "component").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free hash: equal when a round changed nothing."""
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbourhood."""
    both = links.select(F.col("u").alias("n"), F.col("v").alias("w")).union(links.select("v", "u"))
    least = both.groupBy("n").agg(F.least("n", F.min("w")).alias("m"))
    return both.where("w > n").hint("merge").join(least, "n").select(F.col("w").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.hint("merge").join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()
