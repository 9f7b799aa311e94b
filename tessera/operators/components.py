"""Connected components of an undirected graph given as a table of links.

The links are rewritten round by round until every node points at the smallest
node it can reach: each node's larger neighbours are handed to its smallest
neighbour, then each node's smaller neighbours are.  A round is two joins on
node keys and two distributed aggregations; chains shorten by about half per
round, and clusters that already form a star settle at once.  Each round's
links are checkpointed, which keeps the plan small and survives lost executors.
So are the smallest neighbours: then a join has a plain shuffle on both sides, and
adaptive execution can split the links of a node that has a large share of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Hand each node's larger neighbours to the smallest of the node and its neighbours."""
    near = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "near")
    smallest = (near.groupBy("node").agg(F.min("near").alias("_m")).select("node", F.least("node", "_m").alias("smallest"))
                .checkpoint())
    return (near.join(smallest, "node").where("near > node")
            .select(F.col("near").alias("high"), F.col("smallest").alias("low")).distinct())


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Hand each node and its smaller neighbours to the smallest of those neighbours."""
    smallest = links.groupBy("high").agg(F.min("low").alias("smallest")).checkpoint()
    moved = (links.join(smallest, "high").where("low > smallest")
             .select(F.col("low").alias("high"), F.col("smallest").alias("low")))
    return moved.unionByName(smallest.select("high", F.col("smallest").alias("low"))).distinct()


def _signature(links: DataFrame) -> tuple:
    digest = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(digest)).first())


def connected_components(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node with a link to another; the component is its smallest node.

    Direction, repeated links, self-links and links with a null end do not
    matter.  Nodes without a link to another node are not returned.
    """
    checkpoint_root(links.sparkSession)
    a, b = F.col(src), F.col(dst)
    current = (links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
               .distinct().checkpoint())
    before = _signature(current)
    while before[0]:
        current = _smaller_to_smallest(_larger_to_smallest(current)).checkpoint()
        after = _signature(current)
        if after == before:
            break
        before = after
    nodes = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.unionByName(current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
