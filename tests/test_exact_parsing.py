"""Strict parsing, stable splits, exact callbacks and the user-defined stream source on made-up rows."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.functions.logs import request_time
from tessera.functions.records import (allow_repeated_members, json_object, plain_int, rating_fields,
                                       strip_whitespace, variant_schema, whitespace_fields)
from tessera.operators import callbacks
from tessera.operators.ratings import label_split
from tessera.sources.files import convert_format
from tessera.sources.tables import json_scan
from tessera.streaming.sinks import StreamPaths, run_append
from tessera.streaming.sources import table_slices_stream


def _column(spark, values, expression):
    return [r[0] for r in spark.createDataFrame([(v,) for v in values], "value string").select(expression).collect()]


def test_only_one_whole_object_is_accepted(spark):
    good = ['{"a":1}', ' {"a":{"b":[1,2]}} ', '{}']
    bad = ['{"name":"A","age":1} {"name":"B"}', '{"a":1} junk}', '{"a":1}}', '{"a":1},0]', '{"a":1},{"b":2}', "[1]", "1", "", None,
           '{"a":', '{"a":1},']
    assert _column(spark, good + bad, json_object("value").isNotNull()) == [True] * 3 + [False] * len(bad)


def test_objects_may_repeat_a_member(spark):
    allow_repeated_members(spark)
    lines = ['{"name":"A","age":1,"age":2}', '{"a":1,"a":2} x']
    assert _column(spark, lines, json_object("value").isNotNull()) == [True, False]


def test_only_ascii_white_space_separates_fields(spark):
    lines = ["x \x85", "x \u2028", "x\u2029 y \x85", " a\t\x0b b \r\n", "", "x" + " " * 1_000_000 + "y"]
    want = [["x", "\x85"], ["x", "\u2028"], ["x\u2029", "y", "\x85"], ["", "a", "b"], [""], ["x", "y"]]
    assert _column(spark, lines, whitespace_fields("value")) == want
    assert _column(spark, [" \x85 ", "\t a\u2028\n"], strip_whitespace("value")) == ["\x85", "a\u2028"]


def test_numbers_end_with_the_field(spark):
    assert _column(spark, ["8", "8\r", "8\n", "+8", " 8"], plain_int("value")) == [8, None, None, 8, None]
    lines = ["1::2::3.5::4", "1::2::3.5::4\r", "1::2\n::3.5::4", "1::2::3.5\n::4"]
    assert _column(spark, lines, rating_fields("value").isNotNull()) == [True, False, False, False]


def test_any_white_space_before_the_zone(spark):
    times = ["01/Oct/2026:00:30:00 +0100", "01/Oct/2026:00:30:00\t+0100"]
    assert _column(spark, times, F.unix_seconds(request_time("value"))) == [1790811000] * 2


def test_schema_keeps_member_names():
    assert variant_schema("OBJECT<VOID_id: BIGINT, `a b`: ARRAY<OBJECT<x: VOID>>, n: DECIMAL(3,1)>") == (
        "STRUCT<`VOID_id`: BIGINT, `a b`: ARRAY<STRUCT<`x`: STRING>>, `n`: DECIMAL(3,1)>")


def test_split_does_not_depend_on_partitions(spark):
    rows = spark.range(100_000).withColumn("v", F.col("id") % 7)
    parts = [{r.id for r in label_split(rows.repartition(n)).where("part = 'train'").collect()} for n in (2, 5)]
    assert parts[0] == parts[1] and abs(len(parts[0]) / 100_000 - 0.8) < 0.01


def test_callbacks_keep_large_integers_beside_nulls(spark):
    big = 9007199254740993
    rows = spark.createDataFrame([(big, 1), (big - 1, 2), (None, 3), (big, 4)], "k long, v long")
    mapped = callbacks.map_rows(rows, lambda k: (k,), "k long", ["k"])
    assert sorted((r.k for r in mapped.collect()), key=str) == sorted([big, big - 1, None, big], key=str)
    reduced = callbacks.reduce_by_key(rows, ["k"], ["v"], lambda a, b: (a[0] + b[0],), "k long, v long")
    assert {tuple(r) for r in reduced.collect()} == {(big, 5), (big - 1, 2), (None, 3)}
    total = callbacks.reduce_by_key(rows, [], ["v"], lambda a, b: (a[0] + b[0],), "v long")
    assert [tuple(r) for r in total.collect()] == [(10,)]


def test_source_reads_every_file_once_across_restarts(spark, tmp_path):
    folder, paths = tmp_path / "table", StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    folder.mkdir()

    def add(name, start, modified):
        pq.write_table(pa.table({"n": list(range(start, start + 40))}), folder / name, row_group_size=10)
        os.utime(folder / name, (modified, modified))

    add("m.parquet", 0, 1_700_000_000)
    run_append(table_slices_stream(spark, str(folder), str(tmp_path / "progress")), paths)
    add("a.parquet", 40, 1_700_000_100)
    run_append(table_slices_stream(spark, str(folder), str(tmp_path / "progress")), paths)
    run_append(table_slices_stream(spark, str(folder), str(tmp_path / "progress")), paths)
    add("older.parquet", 80, 1_600_000_000)
    run_append(table_slices_stream(spark, str(folder), str(tmp_path / "progress")), paths)
    assert sorted(r.n for r in spark.read.parquet(paths.output).collect()) == list(range(120))


def test_json_files_convert_to_parquet(spark, tmp_path):
    (tmp_path / "in.json").write_text('{"name": "A", "age": 3}\n{"name": "B"}\n')
    convert_format(spark, str(tmp_path / "in.json"), "json", str(tmp_path / "out"), "parquet", schema="name string, age int")
    want = {tuple(r) for r in json_scan(spark, str(tmp_path / "in.json"), "name string, age int").collect()}
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()} == want == {("A", 3), ("B", None)}
