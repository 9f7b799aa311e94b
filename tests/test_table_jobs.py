"""Record, catalog, graph, rating and text-feature jobs against their plain-SQL statements, plus edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of
from tessera.operators import graph
from tessera.operators.records import conform_to, delimited_named, parse_key_values, parse_people_json, parse_ratings
from tessera.plans import books, key_values, links, people, ratings


@pytest.mark.parametrize("job, sql", [
    (people.people_json_report, people.PEOPLE_JSON_REPORT_SQL),
    (people.people_older_than, people.PEOPLE_OLDER_THAN_SQL),
    (people.people_age_counts, people.PEOPLE_AGE_COUNTS_SQL),
    (people.people_age_next, people.PEOPLE_AGE_NEXT_SQL),
    (people.people_typed_view, people.PEOPLE_TYPED_VIEW_SQL),
    (people.people_colors_export, people.PEOPLE_COLORS_EXPORT_SQL),
    (people.json_to_parquet_teenagers, people.JSON_TO_PARQUET_TEENAGERS_SQL),
    (people.teenager_names_text, people.TEENAGER_NAMES_TEXT_SQL),
    (people.people_text_runtime_schema, people.PEOPLE_TEXT_RUNTIME_SCHEMA_SQL),
    (key_values.kv_table_load, key_values.KV_TABLE_LOAD_SQL),
    (key_values.kv_row_count, key_values.KV_ROW_COUNT_SQL),
    (key_values.kv_small_keys, key_values.KV_SMALL_KEYS_SQL),
    (key_values.kv_records_join, key_values.KV_RECORDS_JOIN_SQL),
    (key_values.kv_distinct_keys, key_values.KV_DISTINCT_KEYS_SQL),
    (books.books_by_category, books.BOOKS_BY_CATEGORY_SQL),
    (books.books_low_ids, books.BOOKS_LOW_IDS_SQL),
    (books.books_partitioned_export, books.BOOKS_PARTITIONED_EXPORT_SQL),
    (books.square_cube_merge, books.SQUARE_CUBE_MERGE_SQL),
    (links.edge_list, links.EDGE_LIST_SQL),
    (links.out_neighbours, links.OUT_NEIGHBOURS_SQL),
    (links.link_degrees, links.LINK_DEGREES_SQL),
    (links.dangling_pages, links.DANGLING_PAGES_SQL),
    (links.link_pagerank, links.LINK_PAGERANK_SQL),
    (links.pagerank_top_pages, links.PAGERANK_TOP_PAGES_SQL),
    (ratings.ratings_parse, ratings.RATINGS_PARSE_SQL),
    (ratings.ratings_current, ratings.RATINGS_CURRENT_SQL),
    (ratings.ratings_load_modes, ratings.RATINGS_LOAD_MODES_SQL),
    (ratings.item_mean_rmse, ratings.ITEM_MEAN_RMSE_SQL),
    (ratings.rating_item_stats, ratings.RATING_ITEM_STATS_SQL),
    (ratings.rating_user_activity, ratings.RATING_USER_ACTIVITY_SQL),
])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_jobs_match_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


# Made-up JSON lines for the test: every shape the people parser must accept or set aside.
JSON_LINES = [
    '{"name": "Ann", "age": 12}', '{"age": 30, "name": "Bo"}', '{"name": 5, "age": "12"}',
    '{"name": "C", "age": 12.5}', '{"name": "D", "age": 12.0}', '{"name": "E", "age": 1e2}',
    '{"name": "F", "age": 9223372036854775807}', '{"name": "G", "age": 9223372036854775808}',
    '{"name": "H"}', '{"name": null, "age": null}', '{"name": "I", "age": 3, "tags": ["x"], "address": {"name": "z"}}',
    '{"name": "J", "age": 4', '', 'name=K', '[1, 2]', '"L"', '{"name": "M", "age": 5} trailing', '  {"name": "N", "age": 6}  ',
]


def test_people_json_parser_edge_cases(spark):
    lines = spark.createDataFrame([(v,) for v in JSON_LINES], "value string")
    parsed = parse_people_json(lines)
    got = sorted(parsed.rows.collect(), key=repr)
    want = sorted([("Ann", 12), ("Bo", 30), (None, None), ("C", None), ("D", None), ("E", None),
                   ("F", 9223372036854775807), ("G", None), ("H", None), (None, None), ("I", 3), ("N", 6)], key=repr)
    assert [tuple(r) for r in got] == want
    rejected = {r.line for r in parsed.rejects.collect()}
    assert rejected == {'{"name": "J", "age": 4', '', 'name=K', '[1, 2]', '"L"', '{"name": "M", "age": 5} trailing'}


def test_typed_view_narrows_out_of_range_ages(spark):
    table = spark.createDataFrame([("a", 2**31), ("b", -5), (None, None)], "name string, age bigint")
    got = sorted(conform_to(table, "name string, age int").collect(), key=repr)
    assert [tuple(r) for r in got] == sorted([("a", None), ("b", -5), (None, None)], key=repr)


def test_delimited_named_columns(spark):
    lines = spark.createDataFrame([("Ann, 12",), ("",), ("Bo",), ('"x, y", 3',), ("Cy ,\t7 , z",)], "value string")
    got = [tuple(r) for r in delimited_named(lines, ["name", "age"]).collect()]
    assert got == [("Ann", "12"), ("", None), ("Bo", None), ('"x', 'y"'), ("Cy ", "7")]


def test_user_map_rows_matches_builtin_parser(spark, odd_dir):
    from tessera.operators.records import delimited_people
    mapped = {r for r in rows_of(people.user_map_rows(spark, odd_dir)) if r[1] is not None}
    lines = spark.read.parquet(f"{odd_dir}/person_text_lines.parquet")
    builtin = set(rows_of(delimited_people(lines).rows))
    assert mapped == builtin


def test_key_value_lines(spark):
    # Made-up dump lines: normal, space instead of Ctrl-A, empty value, third field, empty line.
    lines = spark.createDataFrame([("1\x01val_1",), ("2 val_2",), ("3\x01",), ("4\x01v\x01w",), ("",), ("x\x01y",)],
                                  "value string")
    got = [tuple(r) for r in parse_key_values(lines).collect()]
    assert got == [(1, "val_1"), (None, None), (3, ""), (4, "v"), (None, None), (None, "y")]


def test_catalog_load_twice_doubles_rows(spark, sf_small):
    name = "kv_twice_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    once = key_values.kv_table_load(spark, sf_small, table=name).count()
    twice = key_values.kv_table_load(spark, sf_small, table=name).count()
    assert twice == 2 * once
    spark.sql(f"DROP TABLE {name}")


def test_exports_refuse_existing_path(spark, sf_small, tmp_path):
    target = str(tmp_path / "people")
    people.people_colors_export(spark, sf_small, path=target)
    with pytest.raises(Exception):
        people.people_colors_export(spark, sf_small, path=target)
    people.people_colors_export(spark, sf_small, path=target, mode="overwrite")


# Made-up rating lines for the test.
RATING_LINES = ["1::2::4.5::1700000000", "1::2::4.5::1700000000", "3::4::7.5::1700000000000", "5::6::-1::1",
                "1::2::3", "1::2::3::4::5", "1 :: 2::3::4", "a::2::3::4", "4294967296::2::3::4", "", "7::8::.5::9",
                "7::8::1e3::9", "7::8::NaN::9"]


def test_rating_parser(spark):
    lines = spark.createDataFrame([(v,) for v in RATING_LINES], "value string")
    parsed = parse_ratings(lines)
    got = [tuple(r) for r in parsed.rows.collect()]
    assert got == [(1, 2, 4.5, 1700000000), (1, 2, 4.5, 1700000000), (3, 4, 7.5, 1700000000000), (5, 6, -1.0, 1),
                   (7, 8, 0.5, 9)]
    assert parsed.rejects.count() == len(RATING_LINES) - 5


def test_random_split_is_complete_disjoint_and_repeatable(spark, sf_mid):
    first = ratings.random_split_ratings(spark, sf_mid, seed=7)
    again = ratings.random_split_ratings(spark, sf_mid, seed=7)
    assert rows_of(first) == rows_of(again)
    total = ratings.ratings_parse(spark, sf_mid).count()
    parts = dict(first.groupBy("part").count().collect())
    assert sum(parts.values()) == total
    assert abs(parts["train"] / total - 0.8) < 0.03


def test_als_rmse_equals_rmse_of_pairs(spark, sf_small):
    pairs = ratings.als_predict_pairs(spark, sf_small)
    rows = pairs.collect()
    assert rows and all(math.isfinite(r.prediction) for r in rows)
    own = math.sqrt(sum((r.prediction - r.rating) ** 2 for r in rows) / len(rows))
    summary = ratings.als_ratings_rmse(spark, sf_small).first()
    assert summary.n_test == len(rows)
    assert abs(summary.rmse - own) < 1e-4
    assert summary.rmse < 4.5


def test_item_mean_rmse_on_small_input(spark):
    from tessera.operators.ratings import item_mean_rmse
    table = spark.createDataFrame([(1, 1.0), (1, 3.0), (2, 5.0)], "item_id int, rating float")
    row = item_mean_rmse(table).first()
    assert row.n == 3 and abs(row.rmse - math.sqrt(2 / 3)) < 1e-9


def test_pagerank_worked_case(spark):
    # a->b twice, a->c, b->c, c->a, c->e, d->a: d and then nodes fed only by d drop out.
    edges = graph.parse_edges(spark.createDataFrame(
        [("a b",), ("a b",), ("a c",), ("b c",), ("c a",), ("c e",), ("d a",)], "value string"))
    start = {r.node: r.rank for r in graph.pagerank(edges, 0).collect()}
    assert start == {"a": 1.0, "b": 1.0, "c": 1.0, "d": 1.0}
    one = {r.node: r.rank for r in graph.pagerank(edges, 1).collect()}
    assert one == pytest.approx({"a": 0.15 + 0.85 * 1.5, "b": 0.15 + 0.85 * 0.5, "c": 0.15 + 0.85 * 1.5,
                                 "e": 0.15 + 0.85 * 0.5})
    two = {r.node: r.rank for r in graph.pagerank(edges, 2).collect()}
    assert "d" not in two and set(two) == {"a", "b", "c", "e"}


def test_pagerank_hub_salting_gives_same_ranks(spark, sf_small):
    edges = links.edge_list(spark, sf_small)
    plain = rows_of(graph.pagerank(edges, 3))
    salted = rows_of(graph.pagerank(edges, 3, hot_out_degree=2))
    assert plain == salted


def test_pagerank_until_stable_stops_when_stable(spark):
    # A two-node cycle is stable from the start: ranks stay at 1.0.
    edges = graph.parse_edges(spark.createDataFrame([("x y",), ("y x",)], "value string"))
    stable = graph.pagerank_until_stable(edges)
    assert stable.rounds == 1
    assert {r.node: r.rank for r in stable.ranks.collect()} == pytest.approx({"x": 1.0, "y": 1.0})


def test_pagerank_until_stable_job(spark, sf_small):
    result = links.pagerank_until_stable(spark, sf_small)
    rounds = {r.rounds for r in result.collect()}
    assert len(rounds) == 1 and 1 <= rounds.pop() <= 50


def test_edges_follow_whitespace_split(spark):
    lines = spark.createDataFrame([(" a b",), ("a\tb  c",), ("solo",), ("",), ("x y ",), ("s s",)], "value string")
    assert sorted(tuple(r) for r in graph.parse_edges(lines).collect()) == [("", "a"), ("a", "b"), ("s", "s"), ("x", "y")]


def test_reduce_by_key_without_keys(spark):
    from tessera.operators.callbacks import reduce_by_key
    table = spark.createDataFrame([(i, i * 2) for i in range(1000)], "a bigint, b bigint").repartition(7)
    got = reduce_by_key(table, [], ["a", "b"], lambda x, y: (x[0] + y[0], max(x[1], y[1])), "a bigint, b bigint",
                        max_keys=3)
    assert [tuple(r) for r in got.collect()] == [(sum(range(1000)), 1998)]
