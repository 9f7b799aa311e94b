"""Operators built for skewed keys give the same answers as brute force on small made-up inputs
where one key holds most rows, with ties and null keys."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tessera.operators.callbacks import reduce_by_key
from tessera.operators.graph import link_components
from tessera.operators.ratings import label_split
from tessera.operators.relational import with_group_size


def test_reduce_by_key_with_a_hot_key_and_null_keys(spark):
    rng = random.Random(11)
    # Made-up records: key 'hot' has most rows, some keys are null, values are (count, max).
    rows = [(None if rng.random() < 0.05 else ("hot" if rng.random() < 0.7 else f"k{rng.randrange(50)}"),
             1, rng.randrange(1000)) for _ in range(5000)]
    table = spark.createDataFrame(rows, "key string, n bigint, top bigint").repartition(7)
    got = reduce_by_key(table, ["key"], ["n", "top"], lambda a, b: (a[0] + b[0], max(a[1], b[1])),
                        "key string, n bigint, top bigint", max_keys=4)
    want = defaultdict(lambda: (0, -1))
    for key, n, top in rows:
        c, m = want[key]
        want[key] = (c + n, max(m, top))
    assert sorted(((r.key, r.n, r.top) for r in got.collect()), key=repr) == \
        sorted(((k, c, m) for k, (c, m) in want.items()), key=repr)


def test_group_sizes_spread_a_hot_key_over_tasks(spark):
    # Made-up rows: key 'hot' holds nine tenths of them.
    table = spark.range(20_000).select(F.when(F.col("id") % 10 > 0, "hot").otherwise(
        F.concat(F.lit("k"), F.col("id") % 70)).alias("key"), "id")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = with_group_size(table, ["key"], ["id"], "n").select("key", "n", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    counts = defaultdict(int)
    tasks = defaultdict(int)
    for row in got:
        counts[row.key] += 1
        tasks[row.task] += 1
    assert len(got) == 20_000 and all(row.n == counts[row.key] for row in got)
    assert max(tasks.values()) < 0.4 * len(got)


def test_link_components_of_chains_stars_and_lone_pages(spark):
    edges = [(f"c{k:03}", f"c{k + 1:03}") for k in range(60)] + [("hub", f"s{k}") for k in range(200)]
    edges += [("lone", "lone"), ("", "x"), ("s3", "hub")]
    got = {r.node: (r.component, r["size"]) for r in link_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert len(got) == 61 + 201 + 1 + 2
    assert all(got[f"c{k:03}"] == ("c000", 61) for k in range(61))
    assert got["hub"] == got["s199"] == ("hub", 201)
    assert got["lone"] == ("lone", 1) and got["x"] == got[""] == ("", 2)


def test_keyed_split_keeps_repeated_ratings_together(spark):
    rows = spark.range(100_000).select((F.col("id") % 50_000).alias("user"), F.lit(1).alias("item"), "id")
    parts = label_split(rows, by=["user", "item"]).groupBy("user").agg(
        F.count_distinct("part").alias("parts"), F.any_value("part").alias("part"))
    together, train = parts.agg(F.max("parts"), F.avg((F.col("part") == "train").cast("int"))).first()
    assert together == 1 and abs(train - 0.8) < 0.01
