"""Connected components of large graphs.

Edges are rewired by alternating star rounds: a large-star step points every
neighbour above a node at the smallest node it knows, a small-star step does
the same below it. Both keep the components as they are and shorten paths
geometrically, so the number of rounds grows with the logarithm of the longest
chain. Rounds are checkpointed to the shared folder, so a lost executor costs
one round; only a count and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    pairs = F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
    return edges.join(least, "u").select(F.inline(pairs)).filter("u > v").distinct()


def connected_components(edges: DataFrame, source: str = "source", target: str = "target") -> DataFrame:
    """(node, component) for every node of an edge; the component is its smallest node.

    Edges have no direction. Edges with a NULL end and loops link nothing; a
    node that appears in no other edge is not returned.
    """
    a, b = F.col(source), F.col(target)
    stars = (
        edges.filter(a != b)
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
        .checkpoint()
    )
    mark = None
    while True:
        checksum = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        now = tuple(stars.agg(F.count(F.lit(1)), checksum).first())
        if now == mark or now[0] == 0:
            break
        mark = now
        stars = _small_star(_large_star(stars)).checkpoint()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def shared_value_components(rows: DataFrame, id_col: str = "id", value_col: str = "value") -> DataFrame:
    """(id, group_id): ids linked by equal values, transitively; group_id is the smallest id.

    Every id of a value is linked to the value's smallest id, so a value
    shared by many ids adds one edge for each of them, not one for each pair.
    Ids without any value form groups of their own.
    """
    links = rows.select(F.col(id_col).alias("id"), F.col(value_col).alias("value")).distinct()
    hubs = links.filter("value IS NOT NULL").groupBy("value").agg(F.min("id").alias("hub"))
    found = connected_components(links.join(hubs, "value"), "id", "hub")
    ids = links.select("id").distinct()
    return ids.join(found, ids["id"] == found["node"], "left").select(
        "id", F.coalesce("component", "id").alias("group_id")
    )
