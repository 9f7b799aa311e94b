"""Access-log analytics over parsed log lines (see ``tessera.functions.logs``).

All aggregations here are hash aggregations with a map-side partial step:
the health-probe client that writes a large share of all lines is combined
inside each task, so the hot key costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.logs import matches_log_pattern, parse_access_log, request_time, utc_day
from tessera.operators.networks import with_network
from tessera.operators.relational import predicate_fraction, top_n


def _bytes_or_zero() -> F.Column:
    return F.coalesce(F.col("bytes"), F.lit(0).cast("bigint"))


def report_records(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """One (ip, user, request, n = 1, bytes) record per line, keyed as the access-log report keys it.

    Matched lines of anonymous users ('-', in any case) and unmatched lines
    get the key of three nulls; their bytes still count (unmatched lines add
    0).  Byte fields that are not integers count 0.
    """
    parsed = parse_access_log(lines, line_col)
    named = F.col("matched") & (F.lower(F.col("user")) != "-")
    return parsed.select(
        F.when(named, F.col("ip")).alias("ip"),
        F.when(named, F.col("user")).alias("user"),
        F.when(named, F.col("request")).alias("request"),
        F.lit(1).cast("bigint").alias("n"),
        _bytes_or_zero().alias("bytes"))


def access_log_report(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Requests and bytes per (address, user, whole request); sums are 64-bit."""
    keyed = report_records(lines, line_col)
    return (keyed.groupBy("ip", "user", "request")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes")))


def matched_lines(lines: DataFrame, line_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed lines that match the log pattern.

    They are picked while parsing: a filter on the parsed flag would be pushed
    below the parse with the whole parsing expression substituted into it.
    """
    return parse_access_log(lines, line_col, keep, only_matched=True)


def unmatched_lines(lines: DataFrame, line_col: str = "value", keep: tuple[str, ...] = ("source",)) -> DataFrame:
    """Lines the pattern rejects, unchanged, for inspection (no parsing needed)."""
    return lines.where(~matches_log_pattern(line_col)).select(line_col, *keep)


def bytes_by_day_status(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Requests and bytes per UTC day (of the request time) and status over matched lines."""
    parsed = matched_lines(lines, line_col)
    return (parsed.select(utc_day(request_time("time")).alias("day"), "status", _bytes_or_zero().alias("bytes"))
            .groupBy("day", "status")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes")))


def top_requests(lines: DataFrame, n: int = 10, line_col: str = "value") -> DataFrame:
    """The ``n`` most frequent request lines with byte totals, ties by request text."""
    per_request = (matched_lines(lines, line_col)
                   .select("request", _bytes_or_zero().alias("bytes"))
                   .groupBy("request")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes")))
    return top_n(per_request, n, [F.col("n").desc(), F.col("request").asc()], rank_name="rank")


def server_error_share(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """All lines, matched lines with status 500-599, and their ratio."""
    parsed = parse_access_log(lines, line_col)
    hit = F.col("matched") & F.col("status").between(500, 599)
    return predicate_fraction(parsed, hit)


def client_error_share(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Per client address: matched lines, lines with status 400-599 and their share."""
    parsed = matched_lines(lines, line_col)
    return (parsed.groupBy("ip")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status").between(400, 599)).alias("errors"))
            .withColumn("share", F.col("errors") / F.col("n")))


def repeated_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Lines occurring more than once (compared exactly) with their number of copies."""
    return (lines.groupBy(line_col).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def approx_daily_clients(lines: DataFrame, line_col: str = "value", rsd: float = 0.02) -> DataFrame:
    """Approximate distinct client addresses per UTC day (HyperLogLog++, relative standard error ``rsd``).

    At 0.02 each sketch has 4,096 registers, so 95% of estimates fall within
    about 3.2% of the exact count; a much smaller ``rsd`` multiplies the
    sketch size (and the width of every partial-aggregation row) by four for
    each halving.
    """
    parsed = matched_lines(lines, line_col)
    return (parsed.select(utc_day(request_time("time")).alias("day"), "ip")
            .where(F.col("day").isNotNull())
            .groupBy("day").agg(F.approx_count_distinct("ip", rsd).alias("clients")))


def approx_bytes_quantiles(lines: DataFrame, line_col: str = "value", accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of bytes per status (rank error 1/accuracy)."""
    parsed = matched_lines(lines, line_col).where(F.col("bytes").isNotNull())
    q = F.percentile_approx("bytes", [0.5, 0.95, 0.99], accuracy)
    return (parsed.groupBy("status").agg(q.alias("q"))
            .select("status", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")))


def client_sessions(lines: DataFrame, gap_minutes: int = 30, line_col: str = "value") -> DataFrame:
    """Per client address, sessions of requests whose request times are at most ``gap_minutes`` apart.

    Requests are first reduced to one row per (address, minute) with their
    count and first and last time: a gap longer than a minute cannot fall
    inside a minute, so sessions cut on these rows are exact.  A client that
    writes a large share of all lines thus reaches the per-client window as at
    most one row per minute of the log's time span.
    """
    timed = (matched_lines(lines, line_col).select("ip", request_time("time").alias("ts"))
             .where(F.col("ts").isNotNull()))
    minute = F.floor(F.unix_micros("ts") / F.lit(60_000_000))
    per_minute = timed.groupBy("ip", minute.alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    by_client = Window.partitionBy("ip").orderBy("m")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_client))
    starts = per_minute.withColumn(
        "_new", F.when(gap.isNull() | (gap > F.lit(gap_minutes * 60_000_000)), 1).otherwise(0))
    numbered = starts.withColumn("session", F.sum("_new").over(by_client.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("ip", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("requests"))
            .select("ip", F.col("session").cast("int").alias("session"), "session_start", "session_end", "requests"))


# Host of an absolute URL: the part after the scheme up to the first '/', ':', '?' or '#'.
URL_HOST_PATTERN = "^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)"


def referer_hosts(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Requests and bytes per referring host (lower-cased) over matched lines with an absolute referer URL."""
    parsed = matched_lines(lines, line_col)
    host = F.lower(F.regexp_extract("referer", URL_HOST_PATTERN, 1))
    return (parsed.select(host.alias("host"), _bytes_or_zero().alias("bytes")).where(F.col("host") != "")
            .groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes")))


def page_steps(lines: DataFrame, gap_minutes: int = 30, line_col: str = "value") -> DataFrame:
    """(from_page, to_page, n, visitors): steps from one request of an address to its next one.

    Two requests make a step if they are at most ``gap_minutes`` apart.  An address's
    requests are cut into intervals of that length, and each interval also gets the first
    request of the next one, where its last step may end.  So an address that writes a
    large share of all lines is ordered by many tasks, and no step is lost at a cut.
    """
    step = gap_minutes * 60_000_000
    fields = F.split("request", " ")
    timed = (matched_lines(lines, line_col).select("ip", F.unix_micros(request_time("time")).alias("ts"), fields.alias("f"))
             .where("ts IS NOT NULL AND size(f) >= 2"))
    visits = timed.select("ip", "ts", F.substring_index(F.col("f")[1], "?", 1).alias("page"),
                          F.floor(F.col("ts") / step).alias("part"), F.lit(False).alias("guest"))
    first = visits.groupBy("ip", "part").agg(F.min(F.struct("ts", "page")).alias("first"))
    guests = first.select("ip", "first.ts", "first.page", (F.col("part") - 1).alias("part"), F.lit(True).alias("guest"))
    order = Window.partitionBy("ip", "part").orderBy("ts", "page")
    following = F.lead(F.struct("ts", "page")).over(order)
    steps = (visits.unionByName(guests).withColumn("next", following)
             .where(~F.col("guest") & (F.col("next.ts") - F.col("ts") <= step)))
    per_visitor = steps.groupBy(F.col("page").alias("from_page"), F.col("next.page").alias("to_page"), "ip").agg(
        F.count(F.lit(1)).alias("n"))
    return per_visitor.groupBy("from_page", "to_page").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("visitors"))


def visitor_retention(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Of the addresses first seen on a UTC day, how many came back a number of days later, and their share."""
    days = (matched_lines(lines, line_col).select("ip", utc_day(request_time("time")).alias("day"))
            .where("day IS NOT NULL").distinct())
    first = F.min("day").over(Window.partitionBy("ip"))  # a row for each day at most
    later = days.select(first.alias("first_day"), "day").select("first_day", F.datediff("day", "first_day").alias("days_later"))
    counts = later.groupBy("first_day", "days_later").agg(F.count(F.lit(1)).alias("visitors"))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("cohort", cohort).withColumn("share", F.col("visitors") / F.col("cohort"))


def network_traffic(lines: DataFrame, networks: DataFrame, line_col: str = "value") -> DataFrame:
    """(network, n, clients, bytes) of matched lines for the longest of ``networks`` that each address lies in.

    Lines are counted per address first, so an address that writes many is looked up once.
    """
    parsed = parse_access_log(lines, line_col, only_matched=True).select("ip", "bytes")
    clients = parsed.groupBy("ip").agg(F.count(F.lit(1)).alias("n"), F.sum(_bytes_or_zero()).alias("bytes"))
    return with_network(clients, networks).groupBy("network").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("clients"), F.sum("bytes").alias("bytes"))
