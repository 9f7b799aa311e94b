"""Parsing of web-server access-log lines (combined log format).

The line pattern is anchored at the start and allows any tail.  Its nine
groups are: address (digits and dots), ident, user, bracketed time with a
signed four-digit zone, quoted request (shortest), three-digit status, bytes
(digits or dashes), quoted non-empty referer and quoted non-empty agent.
Character classes are ASCII, as in Java regular expressions.

Parsing runs the pattern once per line: a single ``regexp_replace`` rewrites a
matching line into its nine groups joined by NUL characters, which ``split``
then separates.  Lines that already contain a NUL character (where that join
would be ambiguous) fall back to one ``regexp_extract`` per group.  Both paths
are JVM expressions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Combined log format, the pattern of the log-query job (Java regex syntax).
ACCESS_LOG_PATTERN = (
    '^([\\d.]+) (\\S+) (\\S+) \\[([\\w\\d:/]+\\s[+\\-]\\d{4})\\] "(.+?)" (\\d{3}) ([\\d\\-]+) '
    '"([^"]+)" "([^"]+)".*')

# The nine captured fields, in group order.
LOG_FIELDS = ("ip", "ident", "user", "time", "request", "status", "bytes", "referer", "agent")

# Format of the bracketed request time, e.g. 03/Oct/2026:23:59:01 -0430.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

_NUL = "\u0000"
# The same pattern, made to consume the whole line so the replacement is the whole result.
_WHOLE_LINE_PATTERN = ACCESS_LOG_PATTERN[:-2] + "(?s:.*)"
_JOINED_GROUPS = _NUL + _NUL.join(f"${i}" for i in range(1, len(LOG_FIELDS) + 1))


def parse_access_log(lines: DataFrame, line_col: str = "value", keep: tuple[str, ...] = (),
                     only_matched: bool = False) -> DataFrame:
    """``keep`` columns plus ``matched`` and the nine typed fields (null for unmatched lines).

    ``status`` is a 32-bit integer; ``bytes`` a 64-bit integer, null when the
    field is '-' or otherwise not an integer.  ``only_matched`` leaves out the
    lines that do not match.

    The rewritten line is staged in its own projection: it is read twice
    (prefix test and split), and staging keeps the optimizer from inlining the
    pattern match into both uses.
    """
    line = F.col(line_col)
    staged = lines.select(*keep, line.alias("_line"),
                          F.regexp_replace(line, _WHOLE_LINE_PATTERN, _JOINED_GROUPS).alias("_joined"))
    joined, raw = F.col("_joined"), F.col("_line")
    fast = F.when(joined.startswith(_NUL), F.split(F.substring(joined, 2, 1 << 30), "\\x00"))
    slow = F.when(raw.rlike(ACCESS_LOG_PATTERN),
                  F.array(*[F.regexp_extract(raw, ACCESS_LOG_PATTERN, i) for i in range(1, len(LOG_FIELDS) + 1)]))
    fields = staged.select(*keep, F.when(F.instr(raw, _NUL) > 0, slow).otherwise(fast).alias("_fields"))
    if only_matched:  # no filter can be pushed below this, so the pattern still runs once per line
        found = F.when(F.col("_fields").isNotNull(), F.array("_fields")).otherwise(F.array().cast("array<array<string>>"))
        fields = fields.select(*keep, F.explode(found).alias("_fields"))
    f = F.col("_fields")
    typed = {
        "status": f[5].cast("int"),
        "bytes": f[6].try_cast("bigint"),
    }
    columns = [F.col(k) for k in keep] + [f.isNotNull().alias("matched")]
    for i, name in enumerate(LOG_FIELDS):
        columns.append(typed.get(name, f[i]).alias(name))
    return fields.select(*columns)


def matches_log_pattern(line: Column | str) -> Column:
    """Whether a line matches the log pattern (the same test as ``matched`` of the parser)."""
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(ACCESS_LOG_PATTERN)


def request_time(time_text: Column | str) -> Column:
    """The bracketed log time as a UTC timestamp; null when it does not parse."""
    c = F.col(time_text) if isinstance(time_text, str) else time_text
    return F.try_to_timestamp(F.translate(c, "\t\n\x0b\f\r", " " * 5), F.lit(LOG_TIME_FORMAT))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
