"""Directed link graphs: edge parsing, degrees, neighbour lists and the project's PageRank.

Graphs are kept flat, one row per edge, so that a hub page never becomes one
huge adjacency row.  Degree counts are hash aggregations with a map-side
combine, which absorbs pages that receive a large share of all links.

PageRank (unnormalized, fixed rounds): nodes with out-links start at 1.0;
each round every ranked node sends ``rank / out_degree`` to each distinct
target and every node that receives something gets ``0.15 + 0.85 * received``;
nodes that receive nothing drop out.  The edge table is prepared once
(deduplicated, weighted, partitioned by source and kept), so a round
shuffles only node-sized data: the ranks to the edges, and the contributions
to their targets.  Sources with more than ``hot_out_degree`` edges are split
into salted pieces of at most about that many edges, each joined with its own
copy of the source's rank, so no single task has to process a hub's edges.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.records import whitespace_fields
from tessera.operators.components import connected_components
from tessera.operators.relational import with_group_size
from tessera.session import checkpoint_root, run_folder

# Out-degree above which a source's edges are spread over several join tasks.
HOT_OUT_DEGREE = 1_000_000


def parse_edges(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Distinct (src, dst) edges: fields 1 and 2 of each line split on whitespace runs.

    A leading whitespace gives an empty source; lines with fewer than two
    fields are dropped; extra fields are ignored; self-links are kept.
    """
    parts = whitespace_fields(line_col)
    fields = lines.select(parts.alias("_f"))
    edges = fields.where(F.size("_f") >= 2).select(F.col("_f")[0].alias("src"), F.col("_f")[1].alias("dst"))
    return edges.distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """In- and out-degree of every node appearing in ``edges`` (distinct edges expected)."""
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")))
    return ends.groupBy("node").agg(F.sum("i").cast("bigint").alias("in_degree"),
                                    F.sum("o").cast("bigint").alias("out_degree"))


def out_neighbours(edges: DataFrame) -> DataFrame:
    """Per source: its distinct targets in byte order and their number."""
    return (edges.groupBy("src")
            .agg(F.sort_array(F.collect_list("dst")).alias("targets"), F.count(F.lit(1)).alias("out_degree")))


def dangling_nodes(edges: DataFrame) -> DataFrame:
    """Nodes that receive links but have none of their own, with their in-degree."""
    return degrees(edges).where((F.col("out_degree") == 0) & (F.col("in_degree") > 0)).select("node", "in_degree")


def link_components(edges: DataFrame) -> DataFrame:
    """Every node with the smallest node of its group (links count in both directions) and the group's size."""
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    found = connected_components(edges, "src", "dst")
    grouped = nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    return with_group_size(grouped, ["component"], ["node"], "size")


def click_depths(edges: DataFrame, start: str) -> DataFrame:
    """Every node with the fewest edges that lead to it from ``start`` (``depth``; null if none do).

    The search goes level by level.  A round follows only the edges of the nodes
    that the last one reached first; what it finds is compared with the known nodes
    from its own side, so a small level never moves the large tables.  Levels are
    written to the shared folder, and a lost executor costs no more than one round.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "click-depths")
    edges.select("src", "dst").write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    nodes.where(F.col("node") == start).write.parquet(f"{folder}/levels/depth=0")
    for depth in count(1):
        frontier = spark.read.schema("node string").parquet(f"{folder}/levels/depth={depth - 1}")
        if frontier.isEmpty():
            break
        (edges.join(frontier.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node")).distinct()
         .write.parquet(f"{folder}/reached/depth={depth}"))
        reached = spark.read.schema("node string").parquet(f"{folder}/reached/depth={depth}")
        known = spark.read.schema("node string, depth int").parquet(f"{folder}/levels").join(reached, "node", "left_semi")
        reached.join(known, "node", "left_anti").write.parquet(f"{folder}/levels/depth={depth}")
    levels = spark.read.schema("node string, depth int").parquet(f"{folder}/levels")
    return nodes.join(levels, "node", "left").select("node", "depth")


class RankGraph(NamedTuple):
    """Edges prepared for PageRank rounds."""

    edges: DataFrame   # src, salt, dst, w (= 1 / out-degree of src), partitioned by (src, salt)
    hot: DataFrame     # node, pieces: sources split over several salts
    has_hot: bool      # whether any source is split at all


def prepare_rank_graph(edges: DataFrame, hot_out_degree: int = HOT_OUT_DEGREE) -> RankGraph:
    """Weight distinct edges by 1 / out-degree and salt the edges of hub sources; kept partitioned."""
    checkpoint_root(edges.sparkSession)
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    pieces = F.ceil(F.col("out_degree") / F.lit(hot_out_degree)).cast("int")
    hot = out_deg.where(F.col("out_degree") > hot_out_degree).select(F.col("src").alias("node"),
                                                                      pieces.alias("pieces"))
    # Every hot source has more than hot_out_degree edges, so the list holds at most
    # |E| / hot_out_degree rows.
    hot = hot.checkpoint(eager=True)
    has_hot = not hot.isEmpty()
    salt = F.when(F.col("out_degree") > hot_out_degree, F.pmod(F.xxhash64("dst"), pieces)).otherwise(F.lit(0))
    weighted = with_group_size(edges, ["src"], ["dst"], "out_degree").select(
        "src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("w"), salt.cast("int").alias("salt"))
    # Partitioned by exactly the key the rounds join on, with a fixed partition count, and kept
    # (memory, then disk) so the partitioning is known to every round: the edges stay where they
    # are and each round moves only the node-sized rank table.  A lost block is rebuilt from the
    # short, non-iterative lineage of the edge list.
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["src", "salt"] if has_hot else ["src"]
    prepared = weighted.repartition(partitions, *keys).persist(StorageLevel.MEMORY_AND_DISK)
    prepared.count()
    return RankGraph(prepared, hot, has_hot)


def initial_ranks(edges: DataFrame) -> DataFrame:
    """Every node with out-links at rank 1.0."""
    return edges.select(F.col("src").alias("node")).distinct().select("node", F.lit(1.0).alias("rank"))


def rank_round(graph: RankGraph, ranks: DataFrame, damping: float = 0.85) -> DataFrame:
    """One PageRank round: ``node, rank`` of every node receiving a contribution."""
    if graph.has_hot:
        salted = (ranks.join(graph.hot, "node", "left")
                  .select(F.col("node").alias("src"), "rank",
                          F.explode(F.sequence(F.lit(0), F.coalesce(F.col("pieces"), F.lit(1)) - 1)).alias("salt")))
        joined = salted.join(graph.edges, ["src", "salt"])
    else:
        joined = ranks.select(F.col("node").alias("src"), "rank").join(graph.edges, "src")
    contributions = joined.select("dst", (F.col("rank") * F.col("w")).alias("c"))
    received = contributions.groupBy("dst").agg(F.sum("c").alias("received"))
    return received.select(F.col("dst").alias("node"),
                           (F.lit(1.0 - damping) + F.lit(damping) * F.col("received")).alias("rank"))


def pagerank(edges: DataFrame, rounds: int, damping: float = 0.85, checkpoint_every: int = 3,
             hot_out_degree: int = HOT_OUT_DEGREE) -> DataFrame:
    """Ranks after ``rounds`` rounds (0 rounds: the starting ranks).

    Ranks are checkpointed to the session's checkpoint folder every
    ``checkpoint_every`` rounds (and after the last), which cuts the lineage
    (the plan would otherwise grow with every round) and lets a lost executor
    be recovered from the last checkpoint instead of from round one.
    """
    graph = prepare_rank_graph(edges, hot_out_degree)
    ranks = initial_ranks(graph.edges)
    for i in range(1, rounds + 1):
        ranks = rank_round(graph, ranks, damping)
        if checkpoint_every and (i % checkpoint_every == 0 or i == rounds):
            ranks = ranks.checkpoint(eager=True)
    if checkpoint_every:
        graph.edges.unpersist()
    return ranks


class StableRanks(NamedTuple):
    ranks: DataFrame
    rounds: int


def pagerank_until_stable(edges: DataFrame, tolerance: float = 1e-6, max_rounds: int = 50,
                          damping: float = 0.85, hot_out_degree: int = HOT_OUT_DEGREE,
                          checkpoint_every: int = 5) -> StableRanks:
    """Rounds until no rank moves by more than ``tolerance`` and the ranked set is unchanged.

    Each round's ranks are kept (memory, then disk) and compared with the
    previous ones by one aggregate over the rows of both, so only two numbers
    per round reach the driver and the comparison job also computes
    the round.  Every ``checkpoint_every`` rounds, and at the end, the ranks
    are checkpointed to the shared folder, which cuts the lineage and bounds
    the recomputation after a lost executor.
    """
    graph = prepare_rank_graph(edges, hot_out_degree)
    ranks = initial_ranks(graph.edges).checkpoint(eager=True)
    done = 0
    for i in range(1, max_rounds + 1):
        new = rank_round(graph, ranks, damping)
        new = new.checkpoint(eager=True) if i % checkpoint_every == 0 else new.persist(StorageLevel.MEMORY_AND_DISK)
        done = i
        both = ranks.select("node", F.col("rank").alias("a"), F.lit(None).cast("double").alias("b")).unionByName(
            new.select("node", F.lit(None).cast("double").alias("a"), F.col("rank").alias("b")))
        stats = both.groupBy("node").agg(F.max("a").alias("a"), F.max("b").alias("b")).agg(
            F.count_if(F.col("a").isNull() | F.col("b").isNull()).alias("moved_set"),
            F.max(F.abs(F.col("a") - F.col("b"))).alias("max_change")).first()
        ranks.unpersist()
        ranks = new
        if stats["moved_set"] == 0 and (stats["max_change"] is None or stats["max_change"] <= tolerance):
            break
    final = ranks.checkpoint(eager=True)
    ranks.unpersist()
    graph.edges.unpersist()
    return StableRanks(final, done)
