"""Jobs over a directed link list (``link_lines``: one ``src dst`` line per link).

Lines are split on whitespace runs (leading whitespace gives an empty source,
extra fields are ignored) and repeated links are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.operators.relational import top_n
from tessera.operators.triangles import neighbour_density
from tessera.sources.tables import read_table

# Page from which clicks are counted.
START_PAGE = "home"

# PageRank settings of the link jobs.
ROUNDS = 10
DAMPING = 0.85


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.parse_edges(read_table(spark, data_dir, "link_lines").select("value"))


def edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed edges."""
    return _edges(spark, data_dir)


# Edges in plain SQL: whitespace is Java's \s class; trailing whitespace gives no field.
_WS = "[ \\t\\n\\x0B\\f\\r]"
EDGES_SQL = f"""
SELECT DISTINCT f[1] AS src, f[2] AS dst
FROM (SELECT regexp_split_to_array(regexp_replace(value, '{_WS}+$', ''), '{_WS}+') AS f FROM link_lines)
WHERE len(f) >= 2
"""

EDGE_LIST_SQL = EDGES_SQL


def out_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's distinct targets (sorted) and out-degree."""
    return graph.out_neighbours(_edges(spark, data_dir))


OUT_NEIGHBOURS_SQL = f"""
SELECT src, list(dst ORDER BY dst) AS targets, count(*)::BIGINT AS out_degree FROM ({EDGES_SQL}) GROUP BY src
"""


def page_click_depth(spark: SparkSession, data_dir: str, start: str = START_PAGE) -> DataFrame:
    """Fewest clicks that lead from the start page to each page; null for pages that no path reaches."""
    return graph.click_depths(_edges(spark, data_dir), start)


def link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In- and out-degree of every page."""
    return graph.degrees(_edges(spark, data_dir))


LINK_DEGREES_SQL = f"""
WITH e AS ({EDGES_SQL}),
nodes AS (SELECT src AS node FROM e UNION SELECT dst FROM e)
SELECT node, (SELECT count(*) FROM e WHERE e.dst = nodes.node)::BIGINT AS in_degree,
       (SELECT count(*) FROM e WHERE e.src = nodes.node)::BIGINT AS out_degree
FROM nodes
"""


def dangling_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that receive links but link nowhere, with their in-degree."""
    return graph.dangling_nodes(_edges(spark, data_dir))


DANGLING_PAGES_SQL = f"""
WITH e AS ({EDGES_SQL})
SELECT dst AS node, count(*)::BIGINT AS in_degree FROM e
WHERE dst NOT IN (SELECT src FROM e) GROUP BY dst
"""


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of pages that hang together through links in either direction, to find islands."""
    return graph.link_components(_edges(spark, data_dir))


def link_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How densely the neighbours of each page link among themselves, to find link farms."""
    return neighbour_density(_edges(spark, data_dir))


LINK_TRIANGLES_SQL = f"""
WITH e AS ({EDGES_SQL}),
near AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
counts AS (SELECT a AS node, count(*)::BIGINT AS neighbours FROM near GROUP BY a),
closed AS (SELECT x.a AS node, count(*)::BIGINT AS triangles
           FROM near x JOIN near y ON y.a = x.a AND y.b > x.b JOIN near z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT node, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS density
FROM (SELECT src AS node FROM e UNION SELECT dst FROM e) LEFT JOIN counts USING (node) LEFT JOIN closed USING (node)
"""


def link_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each page after 10 rounds of the unnormalized PageRank."""
    return graph.pagerank(_edges(spark, data_dir), ROUNDS, DAMPING)


def pagerank_sql(rounds: int, damping: float = DAMPING) -> str:
    """The PageRank rounds in plain SQL, one common table expression per round."""
    parts = [f"e AS ({EDGES_SQL})",
             "w AS (SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS w FROM e)",
             "r0 AS (SELECT DISTINCT src AS node, 1.0::DOUBLE AS rank FROM e)"]
    for i in range(1, rounds + 1):
        parts.append(f"r{i} AS (SELECT w.dst AS node, {1 - damping}::DOUBLE + {damping}::DOUBLE * sum(r.rank * w.w) AS rank "
                     f"FROM r{i - 1} r JOIN w ON w.src = r.node GROUP BY w.dst)")
    return "WITH " + ",\n".join(parts) + f"\nSELECT node, rank FROM r{rounds}"


LINK_PAGERANK_SQL = pagerank_sql(ROUNDS)


def pagerank_top_pages(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The 20 highest-ranked pages after 10 rounds, ties by page name."""
    ranks = link_pagerank(spark, data_dir)
    top = top_n(ranks, n, [F.col("rank").desc(), F.col("node").asc()], rank_name="rank_pos")
    return top.select("rank_pos", "node", "rank")


PAGERANK_TOP_PAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rank DESC, node) AS INTEGER) AS rank_pos, node, rank
FROM ({LINK_PAGERANK_SQL}) ORDER BY rank DESC, node LIMIT 20
"""


def pagerank_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank rounds until no rank moves by more than 1e-6 (at most 50), with the rounds run."""
    stable = graph.pagerank_until_stable(_edges(spark, data_dir), tolerance=1e-6, max_rounds=50, damping=DAMPING)
    return stable.ranks.select("node", "rank", F.lit(stable.rounds).cast("int").alias("rounds"))
