"""Column expressions that turn delimited, JSON and ``::``-separated lines into typed fields.

Every parser here is a JVM expression: it validates and converts a field
without leaving whole-stage code generation, and gives null (never an error)
for a field that does not convert, so that callers can route bad lines to a
quarantine instead of failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Java's \s class: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_CHARS = " \t\n\x0b\f\r"
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

# Plain decimal integer: optional sign, digits, nothing else.
PLAIN_INTEGER = "^[+-]?[0-9]+\\z"
# Decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_NUMBER = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_int(text: Column | str, type_name: str = "int") -> Column:
    """``text`` as an integer of ``type_name`` when it is a plain decimal integer in range, else null."""
    c = _col(text)
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast(type_name))


def decimal_number(text: Column | str, type_name: str = "float") -> Column:
    """``text`` as a float or double when it is a plain decimal number, else null."""
    c = _col(text)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast(type_name))


def strip_whitespace(text: Column | str) -> Column:
    """``text`` without leading and trailing whitespace (Java ``\\s``)."""
    return F.btrim(_col(text), F.lit(WHITESPACE_CHARS))


def field(parts: Column, index: int) -> Column:
    """Element ``index`` (0-based) of a split array; null when the array is shorter."""
    return F.get(parts, index)


def split_literal(text: Column | str, separator: str) -> Column:
    """``text`` split at every occurrence of the literal ``separator`` (empty fields kept)."""
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in separator)
    return F.split(_col(text), escaped, -1)


def whitespace_fields(text: Column | str) -> Column:
    """Fields split on runs of whitespace, as Java's ``split("\\\\s+")``.

    Trailing whitespace gives no field; leading whitespace gives an empty first
    field; an empty line gives one empty field.
    """
    stripped = F.rtrim(_col(text), F.lit(WHITESPACE_CHARS))
    return F.split(stripped, f"{WHITESPACE}+", -1)


# ---------------------------------------------------------------- JSON objects

def allow_repeated_members(spark: SparkSession) -> None:
    """Let the session's JSON parser take objects that repeat a member name."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_object(text: Column | str) -> Column:
    """The line parsed as a variant when it is exactly one JSON object, else null.

    The parser stops after the first value and ignores what follows.  So the line
    is parsed as the first element of an array whose second and last element is
    the line's own hash, which is found there only if the line is one value.
    Objects that repeat a member name need ``allow_repeated_members``; the last
    one counts.
    """
    c = _col(text)
    mark = F.xxhash64(c)
    pair = F.try_parse_json(F.concat(F.lit("["), c, F.lit(","), mark.cast("string"), F.lit("]")))
    first = F.variant_get(pair, "$[0]", "variant")
    is_object = F.schema_of_variant(first).startswith("OBJECT")
    return F.when(is_object & (F.try_variant_get(pair, "$[1]", "bigint") == mark), first)


def variant_schema(text: str) -> str:
    """Schema of a variant (``OBJECT<name: TYPE, ...>``) as DDL for the JSON reader.

    Objects become structs; members that were always null or of mixed types
    become strings.  Only type names change, never the members' own names.
    """
    at = 0

    def parse() -> str:
        nonlocal at
        kind = re.match(r"[A-Z_]+", text[at:])[0]
        at += len(kind)
        if kind == "ARRAY":
            at += 1
            inner = parse()
            at += 1
            return f"ARRAY<{inner}>"
        if kind == "OBJECT":
            members, at_end = [], text[at:at + 1] != "<" or text[at:at + 2] == "<>"
            at += 2 if text[at:at + 2] == "<>" else not at_end
            while not at_end:
                name = re.match(r"`(?:[^`]|``)*`|[^:]+", text[at:])[0]
                at += len(name) + 2
                members.append(f"{name if name[0] == '`' else f'`{name}`'}: {parse()}")
                at_end = text[at] == ">"
                at += 1 if at_end else 2
            return f"STRUCT<{', '.join(members)}>"
        if kind == "DECIMAL":
            size = re.match(r"\([0-9, ]+\)", text[at:])[0]
            at += len(size)
            return kind + size
        return "STRING" if kind in ("VOID", "VARIANT") else kind

    return parse()


def json_member_type(obj: Column, member: str) -> Column:
    """SQL type name of a top-level member (``BIGINT``, ``STRING``, ...); null when absent."""
    return F.schema_of_variant(F.variant_get(obj, f"$.{member}", "variant"))


def json_string(obj: Column, member: str) -> Column:
    """A top-level member when it is a JSON string, else null."""
    return F.when(json_member_type(obj, member) == "STRING",
                  F.variant_get(obj, f"$.{member}", "string"))


def json_bigint(obj: Column, member: str) -> Column:
    """A top-level member when it is a JSON integer within 64 bits, else null.

    Fractions (even ``12.0``), exponents, strings and larger integers are
    reported by the variant type as DECIMAL, DOUBLE or STRING and give null.
    """
    return F.when(json_member_type(obj, member) == "BIGINT",
                  F.variant_get(obj, f"$.{member}", "bigint"))


# -------------------------------------------------------------------- ratings

def rating_fields(text: Column | str) -> Column:
    """Struct ``user_id int, item_id int, rating float, ts bigint`` of a ``u::i::r::t`` line.

    Null unless the line splits at ``::`` into exactly four fields: plain 32-bit
    integers for user and item, a decimal rating and a plain 64-bit time, with
    no spaces anywhere.
    """
    parts = split_literal(text, "::")
    user = plain_int(field(parts, 0), "int")
    item = plain_int(field(parts, 1), "int")
    rating = decimal_number(field(parts, 2), "float")
    ts = plain_int(field(parts, 3), "bigint")
    valid = ((F.size(parts) == 4) & user.isNotNull() & item.isNotNull()
             & rating.isNotNull() & ts.isNotNull())
    return F.when(valid, F.struct(user.alias("user_id"), item.alias("item_id"),
                                  rating.alias("rating"), ts.alias("ts")))
