"""Jobs over people records: JSON lines (``person_json_lines``) and ``name, age`` text (``person_text_lines``).

The JSON jobs share one parser (``parse_people_json``): a line must be exactly
one JSON object; name is kept only when it is a JSON string and age only when
it is a JSON integer within 64 bits.  Text jobs split at commas.  Lines that do
not parse are set aside by the parsers, never turned into errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.records import (conform_to, delimited_named, delimited_people, json_string_members,
                                       nested_people, parse_people_json)
from tessera.functions.records import allow_repeated_members, json_object, variant_schema
from tessera.operators.callbacks import map_rows
from tessera.session import run_folder
from tessera.sources.files import write_parquet
from tessera.sources.tables import read_table, sql_on_file

# Name under which the parsed people table is registered for SQL.
PEOPLE_VIEW = "people"


def _json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_json_lines").select("value")


def _text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_text_lines").select("value")


def _name_label(name: F.Column) -> F.Column:
    # format_string prints a null name as 'null', as the record's string form does.
    return F.format_string("Name: %s", name).alias("label")


def people_json_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed people table (name, age); malformed lines go to ``people_json_rejects``.

    The table is also registered as the temporary view ``people`` for SQL.
    """
    people = parse_people_json(_json_lines(spark, data_dir)).rows
    people.createOrReplaceTempView(PEOPLE_VIEW)
    return people


def people_json_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """People JSON lines that are not one JSON object, with their text."""
    return parse_people_json(_json_lines(spark, data_dir)).rejects


PEOPLE_JSON_SQL = """
WITH parsed AS (
  SELECT value, json_valid(value) AND json_type(value) = 'OBJECT' AS ok FROM person_json_lines)
SELECT CASE WHEN json_type(value, '$.name') = 'VARCHAR' THEN json_extract_string(value, '$.name') END AS name,
       CASE WHEN json_type(value, '$.age') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(CAST(json_extract(value, '$.age') AS VARCHAR) AS BIGINT) END AS age
FROM parsed WHERE ok
"""

PEOPLE_JSON_REPORT_SQL = PEOPLE_JSON_SQL


def people_older_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """People older than 21, by SQL over the registered people view."""
    people_json_report(spark, data_dir)
    return spark.sql(f"SELECT name, age FROM {PEOPLE_VIEW} WHERE age > 21")


PEOPLE_OLDER_THAN_SQL = f"SELECT name, age FROM ({PEOPLE_JSON_SQL}) WHERE age > 21"


def people_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of people per age; null ages form one group."""
    people = parse_people_json(_json_lines(spark, data_dir)).rows
    return people.groupBy("age").agg(F.count(F.lit(1)).alias("n"))


PEOPLE_AGE_COUNTS_SQL = f"SELECT age, count(*)::BIGINT AS n FROM ({PEOPLE_JSON_SQL}) GROUP BY age"


def people_age_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's name with age plus one (64-bit; null stays null, and so does the largest integer's successor)."""
    people = parse_people_json(_json_lines(spark, data_dir)).rows
    return people.select("name", F.try_add("age", F.lit(1)).alias("age_next"))


PEOPLE_AGE_NEXT_SQL = f"SELECT name, age + 1 AS age_next FROM ({PEOPLE_JSON_SQL})"


def people_typed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """People viewed as the record type (name string, age int); ages outside 32 bits become null."""
    people = parse_people_json(_json_lines(spark, data_dir)).rows
    return conform_to(people, "name string, age int")


PEOPLE_TYPED_VIEW_SQL = f"SELECT name, TRY_CAST(age AS INTEGER) AS age FROM ({PEOPLE_JSON_SQL})"


def people_json_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """People JSON read with a schema inferred from the data rather than declared.

    The schema is inferred by a distributed aggregate (``schema_of_variant_agg``
    merges the shape of every valid object); only that one schema string comes
    back to the driver.  Lines that hold one object are then read with it as
    Spark's JSON reader would, so a member of an unexpected type reads as null.
    """
    allow_repeated_members(spark)
    objects = _json_lines(spark, data_dir).select("value", json_object("value").alias("_o")).where("_o IS NOT NULL")
    inferred = objects.select(F.schema_of_variant_agg("_o")).first()[0]
    if not inferred or not inferred.startswith("OBJECT<"):
        return objects.select(F.lit(None).cast("string").alias("_corrupt_record"))
    return objects.select(F.from_json("value", variant_schema(inferred)).alias("_p")).select("_p.*")


def people_nested_convert(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """People with nested address and tags, converted from a JSON-lines file to Parquet and queried by path.

    Lines that are no JSON object are set aside with their text in ``rejects``.  Line
    breaks in an object can only stand between its members, where a space means the
    same, so each object stays one line of the file.
    """
    folder = path or run_folder(spark, "people-nested")
    allow_repeated_members(spark)
    lines = _json_lines(spark, data_dir).withColumn("whole", json_object("value").isNotNull())
    lines.where("NOT whole").select("value").write.parquet(f"{folder}/rejects")
    lines.where("whole").select(F.translate("value", "\r\n", "  ")).write.text(f"{folder}/json")
    objects = spark.read.option("singleVariantColumn", "person").json(f"{folder}/json")
    write_parquet(nested_people(objects, "person"), f"{folder}/parquet")
    return sql_on_file(spark, "parquet", f"{folder}/parquet",
                       columns="name, age, favorite_color, address.city AS city, address.zip AS zip, tags")


def people_colors_export(spark: SparkSession, data_dir: str, path: str | None = None,
                         mode: str = "errorifexists") -> DataFrame:
    """Name and favourite colour of every parsed person, saved as Parquet and read back."""
    picked = json_string_members(_json_lines(spark, data_dir), ["name", "favorite_color"]).rows
    target = path or run_folder(spark, "people-colors")
    write_parquet(picked, target, mode=mode)
    return spark.read.parquet(target)


PEOPLE_COLORS_EXPORT_SQL = """
SELECT CASE WHEN json_type(value, '$.name') = 'VARCHAR' THEN json_extract_string(value, '$.name') END AS name,
       CASE WHEN json_type(value, '$.favorite_color') = 'VARCHAR'
            THEN json_extract_string(value, '$.favorite_color') END AS favorite_color
FROM person_json_lines WHERE json_valid(value) AND json_type(value) = 'OBJECT'
"""


def json_to_parquet_teenagers(spark: SparkSession, data_dir: str, path: str | None = None,
                              mode: str = "errorifexists") -> DataFrame:
    """Parsed people written as a Parquet folder, read back by path in SQL, aged 13 to 19."""
    people = parse_people_json(_json_lines(spark, data_dir)).rows
    target = path or run_folder(spark, "people-parquet")
    write_parquet(people, target, columns=["name", "age"], mode=mode)
    teenagers = sql_on_file(spark, "parquet", target, where="age BETWEEN 13 AND 19", columns="name")
    return teenagers.select(_name_label(F.col("name")))


JSON_TO_PARQUET_TEENAGERS_SQL = f"""
SELECT 'Name: ' || coalesce(name, 'null') AS label FROM ({PEOPLE_JSON_SQL}) WHERE age BETWEEN 13 AND 19
"""


def teenager_names_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Name: <name>' for people aged 13 to 19 in the comma-separated text; bad lines set aside."""
    people = delimited_people(_text_lines(spark, data_dir)).rows
    return people.where(F.col("age").between(13, 19)).select(_name_label(F.col("name")))


def teenager_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """People text lines without a second field holding a 32-bit integer."""
    return delimited_people(_text_lines(spark, data_dir)).rejects


# Splitting and trimming as the job does: fields at every comma, age trimmed of ASCII whitespace.
_TEXT_AGE_SQL = "regexp_replace(split_part(value, ',', 2), '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')"

TEENAGER_NAMES_TEXT_SQL = f"""
SELECT 'Name: ' || split_part(value, ',', 1) AS label
FROM (SELECT value, {_TEXT_AGE_SQL} AS age_text FROM person_text_lines)
WHERE len(string_split(value, ',')) >= 2 AND regexp_full_match(age_text, '[+-]?[0-9]+')
  AND TRY_CAST(age_text AS INTEGER) BETWEEN 13 AND 19
"""


def people_text_runtime_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """People text read into two string columns named at run time ('name age'); every name labelled."""
    names = "name age".split()
    people = delimited_named(_text_lines(spark, data_dir), names)
    return people.select(_name_label(F.col("name")))


PEOPLE_TEXT_RUNTIME_SCHEMA_SQL = """
SELECT 'Name: ' || split_part(value, ',', 1) AS label FROM person_text_lines
"""


def name_and_age(value: str) -> tuple:
    """A ``name, age`` line as (name, age): age is the trimmed second field as an integer, else None."""
    parts = value.split(",")
    age_text = parts[1].strip() if len(parts) > 1 else ""
    digits = age_text[1:] if age_text[:1] in "+-" else age_text
    age = int(age_text) if digits.isascii() and digits.isdigit() and -2**31 <= int(age_text) < 2**31 else None
    return parts[0], age


def user_map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each people text line turned into one (name, age) row by a Python function."""
    return map_rows(_text_lines(spark, data_dir), name_and_age, "name string, age int")


PEOPLE_JSON_REJECTS_SQL = """
SELECT value AS line, 'not one JSON object' AS reason FROM person_json_lines
WHERE NOT CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
"""

TEENAGER_REJECTS_SQL = f"""
SELECT value AS line, 'fewer than two fields or age not an integer' AS reason
FROM (SELECT value, {_TEXT_AGE_SQL} AS age_text FROM person_text_lines)
WHERE NOT (len(string_split(value, ',')) >= 2 AND regexp_full_match(age_text, '[+-]?[0-9]+')
           AND TRY_CAST(age_text AS INTEGER) IS NOT NULL)
"""
