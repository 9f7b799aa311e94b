"""How densely the neighbours of each page link among themselves.

Pages are numbered by rising number of neighbours, and each link is kept at its
lower-numbered end only.  No page then holds more than the square root of twice
the number of links, hubs included, so lists of such neighbours stay small.  A
triangle is found once, at the link between its two lower pages: it is what the lists
of both have in common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import run_folder


def neighbour_density(edges: DataFrame) -> DataFrame:
    """(node, neighbours, triangles, density) for every node of ``edges`` (src, dst).

    Direction, repeated edges and self-links don't matter.  ``triangles`` counts the pairs
    of neighbours that are neighbours of each other, and ``density`` is their share
    of all such pairs, null with fewer than two neighbours.
    """
    spark, folder = edges.sparkSession, run_folder(edges.sparkSession, "triangles")
    edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct().write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    other = (F.col("a") != F.col("b")).cast("long").alias("other")
    ends = links.select(F.col("a").alias("node"), other).unionByName(links.select(F.col("b").alias("node"), other))
    # Numbers given after a sort rise in its order; writing them keeps them the same for all later steps.
    (ends.groupBy("node").agg(F.sum("other").alias("neighbours")).orderBy("neighbours", "node")
     .withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")

    numbers = nodes.select("node", "number")
    numbered = (links.where("a <> b").join(numbers.toDF("a", "number_a"), "a").join(numbers.toDF("b", "number_b"), "b")
                .select(F.least("number_a", "number_b").alias("low"), F.greatest("number_a", "number_b").alias("high")))
    numbered.groupBy("low").agg(F.collect_list("high").alias("above")).write.parquet(f"{folder}/above")
    above = spark.read.parquet(f"{folder}/above")
    pairs = above.select("low", F.explode("above").alias("high"), "above").join(above.toDF("high", "above_high"), "high")
    closed = pairs.select("low", "high", F.array_intersect("above", "above_high").alias("tops")).where(F.size("tops") > 0)
    n = F.size("tops").cast("long")
    corners = F.concat(F.array(F.struct(F.col("low").alias("number"), n.alias("n")), F.struct(F.col("high").alias("number"), n.alias("n"))),
                       F.transform("tops", lambda top: F.struct(top.alias("number"), F.lit(1).cast("long").alias("n"))))
    found = closed.select(F.inline(corners)).groupBy("number").agg(F.sum("n").alias("triangles"))

    triangles = F.coalesce("triangles", F.lit(0).cast("long"))
    all_pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return nodes.join(found, "number", "left").select(
        "node", "neighbours", triangles.alias("triangles"), F.when(F.col("neighbours") > 1, triangles / all_pairs).alias("density"))
