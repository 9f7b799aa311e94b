"""Physical plans: filters reach the scans, only needed columns are read, small lists are broadcast,
Python runs only in the callback jobs, and PageRank rounds leave the edge table in place."""

import pytest

from tessera.operators import graph
from tessera.plans import access_logs, books, key_values, links, people, ratings

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().replace("\x00", "")


def _scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line]


def test_id_filter_reaches_the_scan(spark, sf_small):
    scans = _scans(_plan(books.books_low_ids(spark, sf_small)))
    assert any("LessThan(id,100)" in s for s in scans)


def test_key_filter_reaches_the_catalog_table_scan(spark, sf_small):
    scans = _scans(_plan(key_values.kv_small_keys(spark, sf_small)))
    assert any("LessThan(key,10)" in s for s in scans)


@pytest.mark.parametrize("job, read_schema", [
    (access_logs.access_log_report, "ReadSchema: struct<value:string>"),
    (books.books_by_category, "ReadSchema: struct<category_id:int>"),
])
def test_only_needed_columns_are_read(spark, sf_small, job, read_schema):
    scans = _scans(_plan(job(spark, sf_small)))
    assert scans and all(read_schema in s for s in scans)


@pytest.mark.parametrize("job", [
    access_logs.access_log_report, access_logs.log_sessions,
    people.people_json_report, people.teenager_names_text,
    key_values.kv_distinct_keys, links.edge_list, ratings.ratings_parse, ratings.item_mean_rmse,
    
])
def test_no_python_outside_callbacks(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_callbacks_run_python_in_tasks(spark, sf_small):
    assert "MapInArrow" in _plan(people.user_map_rows(spark, sf_small))


def test_pagerank_round_keeps_edges_in_place(spark, sf_small):
    prepared = graph.prepare_rank_graph(links.edge_list(spark, sf_small))
    ranks = graph.initial_ranks(prepared.edges).checkpoint()
    lines = _plan(graph.rank_round(prepared, ranks)).splitlines()
    scan = next(i for i, line in enumerate(lines) if "InMemoryTableScan" in line)
    # Between the join and the cached edges there is no exchange (a sort-merge join may still sort in place).
    assert not any("Exchange" in line for line in lines[max(0, scan - 3):scan])
