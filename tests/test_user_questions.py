"""Click depths, page steps, retention, the log archive, nested people, recommendations, search, topics and
cross-validation, against SQL or brute force.  All rows that the tests build are made up."""

import json
import random
from collections import defaultdict, deque

import numpy as np
import pytest

from conftest import assert_same_rows, rows_of, sql_rows
from tessera.operators import graph, ratings as rating_ops
from tessera.plans import access_logs, links, people, ratings
from tessera.sources.log_archive import LogArchive, dated_lines


def _depths(edges, start):
    targets, nodes = defaultdict(set), {x for edge in edges for x in edge}
    for a, b in edges:
        targets[a].add(b)
    depth, queue = {start: 0} if start in nodes else {}, deque([start])
    while queue:
        a = queue.popleft()
        for b in targets[a]:
            if b not in depth:
                depth[b] = depth[a] + 1
                queue.append(b)
    return {x: depth.get(x) for x in nodes}


@pytest.mark.parametrize("start", ["home", "nowhere", ""])
def test_click_depths_of_a_random_graph_with_a_long_path(spark, start):
    rng = random.Random(5)
    edges = [(f"n{rng.randrange(120)}", f"n{rng.randrange(120)}") for _ in range(150)]
    edges += [("home", "n1"), ("home", "home"), ("n1", "home"), ("", "x"), ("x", "")] + [(f"p{k}", f"p{k + 1}") for k in range(12)]
    edges += [("home", "p0"), ("away", "home")]
    got = graph.click_depths(spark.createDataFrame(edges, "src string, dst string").distinct(), start)
    assert dict(got.collect()) == _depths(edges, start)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_click_depth_job(spark, request, which):
    data_dir = request.getfixturevalue(which)
    edges = [tuple(r) for r in links.edge_list(spark, data_dir).collect()]
    assert dict(links.page_click_depth(spark, data_dir).collect()) == _depths(edges, "home")


@pytest.mark.parametrize("job, sql", [
    (access_logs.log_page_transitions, access_logs.LOG_PAGE_TRANSITIONS_SQL),
    (access_logs.log_visitor_retention, access_logs.LOG_VISITOR_RETENTION_SQL),
    (access_logs.access_log_archive, access_logs.ACCESS_LOG_ARCHIVE_SQL),
])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_job_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def _line(ip, time, path):
    return f'{ip} - - [{time} +0000] "GET {path} HTTP/1.1" 200 5 "r" "a"'


def test_steps_across_the_cuts_of_one_busy_visitor(spark):
    lines = [_line("1.1.1.1", f"01/Oct/2026:{h:02}:{m:02}:{s:02}", f"/p{s % 3}") for h in (0, 1, 3) for m in range(0, 60, 7)
             for s in (0, 59)] + [_line("2.2.2.2", "01/Oct/2026:00:00:00", "/a"), _line("2.2.2.2", "01/Oct/2026:00:30:00", "/b?x"),
                                  _line("2.2.2.2", "01/Oct/2026:01:00:01", "/c")]
    got = {(r.from_page, r.to_page): (r.n, r.visitors) for r in access_logs.logs.page_steps(
        spark.createDataFrame([(x,) for x in lines], "value string")).collect()}
    assert got.pop(("/a", "/b")) == (1, 1)
    assert got == {("/p0", "/p2"): (27, 1), ("/p2", "/p0"): (25, 1)}


def test_archive_matches_each_line_once(spark):
    lines = spark.range(1).selectExpr("string(id) AS value", "'a.log' AS source")
    for kept in ("stored", "NOT stored"):
        plan = dated_lines(lines).where(kept)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_replace(") == 1


def test_load_reads_its_lines_once_and_readers_skip_replaced_loads(spark, tmp_path):
    archive, seen = LogArchive(spark, str(tmp_path / "archive")), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    good, late = _line("1.1.1.1", "01/Oct/2026:00:00:00", "/"), _line("1.1.1.1", "31/Feb/2026:00:00:00", "/")
    rows = [(good, "a"), (good, "a"), (good, "b"), (good, None), (late, "a"), ("", "b"), (None, "b"), (None, "c")]
    table = spark.createDataFrame(rows, "value string, source string")
    for _ in range(2):
        archive.load(table.mapInArrow(counted, table.schema))
    assert seen.value == 2 * len(rows)
    assert [(r.day.day, r.source) for r in archive.rows().orderBy("source").collect()] == [(1, "a"), (1, "a"), (1, "b")]
    assert rows_of(archive.rejects()) == sorted([(late, "a"), ("", "b"), (None, "b"), (None, "c")], key=repr)
    assert "dynamicpruning" in archive.rows()._jdf.queryExecution().executedPlan().toString()
    archive.load(table.limit(0))
    assert archive.rows().count() == 3


def test_archive_replaces_files_and_outlives_a_failed_load(spark, tmp_path, monkeypatch):
    archive = LogArchive(spark, str(tmp_path / "archive"))

    def load(*rows):
        archive.load(spark.createDataFrame(rows, "value string, source string"))

    assert archive.rows().count() == 0
    one, two = (_line("1.1.1.1", f"0{d}/Oct/2026:00:00:00", "/") for d in (1, 2))
    load((one, "a"), (one, "a"), ("junk", "a"), (two, "b"))
    load((two, "a"), (_line("1.1.1.1", "31/Feb/2026:00:00:00", "/"), "a"))
    stored = [(2, "a"), (2, "b")]
    assert sorted((r.day.day, r.source) for r in archive.rows().collect()) == stored
    assert archive.rejects().count() == 1
    monkeypatch.setattr("tessera.sources.log_archive.uuid.uuid4", lambda: type("Fixed", (), {"hex": "x"}))
    spark.range(1).write.parquet(str(tmp_path / "archive/rejects/load=load-x"))
    with pytest.raises(Exception):
        load((one, "a"))
    assert sorted((r.day.day, r.source) for r in archive.rows().collect()) == stored


def _person(line):
    try:
        person = json.loads(line, strict=True)
    except ValueError:
        return None
    if not isinstance(person, dict):
        return None
    text = lambda x: x if isinstance(x, str) else None
    address = person.get("address") if isinstance(person.get("address"), dict) else {}
    age, tags = person.get("age"), person.get("tags")
    return (text(person.get("name")), age if type(age) is int and abs(age) < 1 << 63 else None, text(person.get("favorite_color")),
            text(address.get("city")), text(address.get("zip")), tuple(map(text, tags)) if isinstance(tags, list) else None)


def test_nested_people(spark, tmp_path, sf_mid):
    lines = ['{"name":"A","address":{"city":"X","zip":"00120"},"tags":["a",1,null,"b"]}', '{"tags":[],"address":[1],"age":1.0}',
             '{"name":"line\\nbreak",\n"age":\r\n7}', '{"name":"raw\nbreak"}', '{"Name":"B","tags":"x"}', "[]", "{} {}", "",
             '{"address":{"zip":12,"city":null},"tags":[["a"],{"b":1}]}', '{"address":"x","age":99999999999999999999}']
    spark.createDataFrame([(x,) for x in lines], "value string").write.parquet(str(tmp_path / "person_json_lines.parquet"))
    for data_dir, values in ((str(tmp_path), lines), (sf_mid, [r[0] for r in sql_rows(sf_mid, "SELECT value FROM person_json_lines")])):
        got = rows_of(people.people_nested_convert(spark, data_dir))
        assert got == sorted((p for p in map(_person, values) if p), key=repr)


def test_recommendations_are_the_best_unrated_items(spark):
    rng = random.Random(6)
    rows = [(rng.randrange(40), rng.randrange(30), float(rng.randrange(1, 6))) for _ in range(500)] + [(99, k, 3.0) for k in range(30)]
    table = spark.createDataFrame(rows, "user_id int, item_id int, rating float")
    model = rating_ops.fit_als(table)
    users, items = ({r.id: np.array(r.features, np.float32) for r in t.collect()} for t in (model.userFactors, model.itemFactors))
    rated = defaultdict(set)
    for user, item, _ in rows:
        rated[user].add(item)
    got = defaultdict(list)
    for r in sorted(rating_ops.recommend_unrated(model, table, 10, block=7).collect(), key=lambda r: r.pos):
        assert r.pos == len(got[r.user_id]) + 1
        got[r.user_id].append((r.item_id, r.prediction))
    for user in users:
        best = sorted((float(users[user] @ items[i]) for i in set(items) - rated[user]), reverse=True)[:10]
        assert np.allclose([p for _, p in got[user]], best, atol=1e-4)
        assert not rated[user] & {i for i, _ in got[user]}
    assert not got[99]


def test_recommendation_job(spark, sf_small):
    rows = ratings.user_recommendations(spark, sf_small).collect()
    assert {r.user_id for r in rows} == {r.user_id for r in ratings.ratings_parse(spark, sf_small).select("user_id").distinct().collect()}
