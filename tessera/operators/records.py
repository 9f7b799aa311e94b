"""Line tables to typed record tables, with bad lines set aside rather than failing the job.

Each parser returns a :class:`Parsed` pair: the typed rows and the rejected
lines with their text.  Both come from the same lazy plan, so a caller that
only needs the rows never pays for the rejects, and one that writes both can
cache the staged plan first.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.records import (allow_repeated_members, field, json_bigint, json_object, json_string, plain_int,
                                       rating_fields, split_literal, strip_whitespace)


class Parsed(NamedTuple):
    """Typed rows and the lines that could not be parsed (with the reason)."""

    rows: DataFrame
    rejects: DataFrame


def _split_result(staged: DataFrame, ok: str, row_columns: Sequence, line_col: str, reason: str) -> Parsed:
    rows = staged.where(F.col(ok)).select(*row_columns)
    rejects = staged.where(~F.col(ok)).select(F.col(line_col).alias("line"), F.lit(reason).alias("reason"))
    return Parsed(rows, rejects)


# Declared schema of a person record read from JSON.
PERSON_JSON_SCHEMA = "name string, age bigint"


def parse_people_json(lines: DataFrame, line_col: str = "value") -> Parsed:
    """People JSON lines to ``name string, age bigint``.

    A line is accepted when it is exactly one JSON object, in any key order.
    ``name`` is the member when it is a JSON string, ``age`` when it is a JSON
    integer within 64 bits; anything else (strings, fractions, null, missing)
    gives null.  Other members are ignored.  Empty, truncated or non-object
    lines are rejected.
    """
    allow_repeated_members(lines.sparkSession)
    obj = json_object(line_col)
    staged = lines.select(F.col(line_col), obj.alias("_obj"))
    staged = staged.select(line_col, F.col("_obj").isNotNull().alias("_ok"),
                           json_string(F.col("_obj"), "name").alias("name"),
                           json_bigint(F.col("_obj"), "age").alias("age"))
    return _split_result(staged, "_ok", ["name", "age"], line_col, "not one JSON object")


def nested_people(objects: DataFrame, object_col: str) -> DataFrame:
    """People with address and tags, typed member by member, from JSON objects read as variants.

    A member of another type than expected is null, and so is an element of ``tags``
    that is no string.  Text is kept as it is, so a zip keeps its leading zeros.
    """
    whole = F.col(object_col)
    address, tags = (F.variant_get(whole, f"$.{name}", "variant") for name in ("address", "tags"))
    is_object = F.schema_of_variant(address).startswith("OBJECT")
    elements = F.when(F.schema_of_variant(tags).startswith("ARRAY"), F.variant_get(tags, "$", "array<variant>"))
    return objects.select(
        json_string(whole, "name").alias("name"), json_bigint(whole, "age").alias("age"),
        json_string(whole, "favorite_color").alias("favorite_color"),
        F.when(is_object, F.struct(*[json_string(address, m).alias(m) for m in ("city", "zip")])).alias("address"),
        F.transform(elements, lambda x: F.when(F.schema_of_variant(x) == "STRING", F.variant_get(x, "$", "string"))).alias("tags"))


def json_string_members(lines: DataFrame, members: Sequence[str], line_col: str = "value") -> Parsed:
    """Chosen top-level string members of JSON-object lines (null when absent or not a string)."""
    allow_repeated_members(lines.sparkSession)
    obj = json_object(line_col)
    staged = lines.select(F.col(line_col), obj.alias("_obj"))
    staged = staged.select(line_col, F.col("_obj").isNotNull().alias("_ok"),
                           *[json_string(F.col("_obj"), m).alias(m) for m in members])
    return _split_result(staged, "_ok", list(members), line_col, "not one JSON object")


def delimited_named(lines: DataFrame, names: Sequence[str], separator: str = ",",
                    line_col: str = "value", trim_after_first: bool = True) -> DataFrame:
    """Delimited lines to nullable string columns named at run time.

    The line splits at every ``separator``; column i is field i (null when the
    line has fewer fields); fields after the first are trimmed of surrounding
    whitespace.  Extra fields are ignored.  Every line gives one row.
    """
    parts = split_literal(line_col, separator)
    columns = []
    for i, name in enumerate(names):
        value = field(parts, i)
        if i > 0 and trim_after_first:
            value = strip_whitespace(value)
        columns.append(value.alias(name))
    return lines.select(*columns)


def delimited_people(lines: DataFrame, separator: str = ",", line_col: str = "value") -> Parsed:
    """``name, age`` lines to ``name string, age int``.

    name is the first field unchanged; age is the second field without
    surrounding whitespace, read as a plain 32-bit integer.  Lines with fewer
    than two fields or a non-integer age are rejected.
    """
    parts = split_literal(line_col, separator)
    age = plain_int(strip_whitespace(field(parts, 1)), "int")
    staged = lines.select(F.col(line_col), field(parts, 0).alias("name"), age.alias("age"))
    staged = staged.withColumn("_ok", F.col("age").isNotNull())
    return _split_result(staged, "_ok", ["name", "age"], line_col, "fewer than two fields or age not an integer")


def conform_to(table: DataFrame, schema: StructType | str) -> DataFrame:
    """``table`` viewed as a record type: columns matched by name, narrowed where needed.

    Narrowing (for example a 64-bit age to a 32-bit field) gives null for a
    value out of range instead of failing; every field stays nullable.
    """
    target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    columns = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in target.fields]
    return table.select(*columns)


def parse_ratings(lines: DataFrame, line_col: str = "value") -> Parsed:
    """``user::item::rating::ts`` lines to typed ratings; any other shape is rejected."""
    staged = lines.select(F.col(line_col), rating_fields(line_col).alias("_r"))
    staged = staged.withColumn("_ok", F.col("_r").isNotNull())
    return _split_result(staged, "_ok", ["_r.user_id", "_r.item_id", "_r.rating", "_r.ts"], line_col,
                         "not four valid '::' fields")


def parse_key_values(lines: DataFrame, separator: str = "\x01", line_col: str = "value") -> DataFrame:
    """Separator-delimited lines to ``key int, value string``.

    key is the first field as a plain 32-bit integer (null otherwise, also for
    lines without a separator); value is the second field, null when absent,
    '' when empty.  Further fields are ignored; every line gives one row.
    """
    parts = split_literal(line_col, separator)
    return lines.select(plain_int(field(parts, 0), "int").alias("key"), field(parts, 1).alias("value"))
