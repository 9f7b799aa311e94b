"""Jobs over web-server access logs (table ``access_logs``: value, source).

Every job reads only the columns it needs from the Parquet table; the parsing
expressions run inside the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.logs import parse_access_log
from tessera.operators import callbacks, logs
from tessera.session import run_folder
from tessera.sources.log_archive import LogArchive
from tessera.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "access_logs").select(*(columns or ("value",)))


def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split into its nine fields with a match flag; unmatched lines keep null fields."""
    return parse_access_log(_lines(spark, data_dir, "value", "source"), keep=("source",))


def access_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per (address, user, request), anonymous and unmatched lines under one null key."""
    return logs.access_log_report(_lines(spark, data_dir))


def log_bytes_by_day_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per UTC day and status over matched lines."""
    return logs.bytes_by_day_status(_lines(spark, data_dir))


def log_top_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 request lines served most often, with byte totals."""
    return logs.top_requests(_lines(spark, data_dir), 10)


def server_error_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all lines answered with a server error (status 500-599)."""
    return logs.server_error_share(_lines(spark, data_dir))


def client_error_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client address, request count and share of client or server errors."""
    return logs.client_error_share(_lines(spark, data_dir))


def log_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines occurring more than once, with their number of copies."""
    return logs.repeated_lines(_lines(spark, data_dir))


def log_unmatched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the log pattern rejects, with their source file."""
    return logs.unmatched_lines(_lines(spark, data_dir, "value", "source"))


def approx_daily_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct client addresses per UTC day."""
    return logs.approx_daily_clients(_lines(spark, data_dir))


def approx_bytes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of response bytes per status."""
    return logs.approx_bytes_quantiles(_lines(spark, data_dir))


# The log pattern in RE2 syntax (identical to the Java one; classes are ASCII in both).
_LOG_RE = ('^([\\d.]+) (\\S+) (\\S+) \\[([\\w\\d:/]+\\s[+\\-]\\d{4})\\] "(.+?)" (\\d{3}) ([\\d\\-]+) '
           '"([^"]+)" "([^"]+)"')

# Parsed access-log lines in plain SQL, shared by the statements below.
PARSED_LOGS_SQL = f"""
WITH raw AS (
  SELECT value, source, regexp_matches(value, '{_LOG_RE}') AS matched,
         regexp_extract(value, '{_LOG_RE}',
           ['ip','ident','user','time','request','status','bytes','referer','agent']) AS g
  FROM access_logs),
parsed AS (
  SELECT value, source, matched,
    CASE WHEN matched THEN g.ip END AS ip, CASE WHEN matched THEN g.ident END AS ident,
    CASE WHEN matched THEN g.user END AS "user", CASE WHEN matched THEN g.time END AS time,
    CASE WHEN matched THEN g.request END AS request,
    CASE WHEN matched THEN TRY_CAST(g.status AS INTEGER) END AS status,
    CASE WHEN matched AND regexp_full_match(g.bytes, '-?[0-9]+') THEN TRY_CAST(g.bytes AS BIGINT) END AS bytes,
    CASE WHEN matched THEN g.referer END AS referer, CASE WHEN matched THEN g.agent END AS agent,
    CASE WHEN matched THEN DATE '1970-01-01' + CAST(floor(epoch(try_strptime(g.time, '%d/%b/%Y:%H:%M:%S %z')) / 86400) AS INTEGER) END AS day
  FROM raw)
"""

ACCESS_LOG_PARSE_SQL = PARSED_LOGS_SQL + """
SELECT source, matched, ip, ident, "user", time, request, status, bytes, referer, agent FROM parsed
"""

ACCESS_LOG_REPORT_SQL = PARSED_LOGS_SQL + """
SELECT k_ip AS ip, k_user AS "user", k_request AS request, count(*)::BIGINT AS n,
       sum(coalesce(bytes, 0))::BIGINT AS bytes
FROM (SELECT CASE WHEN matched AND lower("user") <> '-' THEN ip END AS k_ip,
             CASE WHEN matched AND lower("user") <> '-' THEN "user" END AS k_user,
             CASE WHEN matched AND lower("user") <> '-' THEN request END AS k_request, bytes
      FROM parsed)
GROUP BY k_ip, k_user, k_request
"""

LOG_BYTES_BY_DAY_STATUS_SQL = PARSED_LOGS_SQL + """
SELECT day, status, count(*)::BIGINT AS n, sum(coalesce(bytes, 0))::BIGINT AS bytes
FROM parsed WHERE matched GROUP BY day, status
"""

LOG_TOP_REQUESTS_SQL = PARSED_LOGS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, request) AS INTEGER) AS rank, request, n, bytes
FROM (SELECT request, count(*)::BIGINT AS n, sum(coalesce(bytes, 0))::BIGINT AS bytes
      FROM parsed WHERE matched GROUP BY request)
ORDER BY n DESC, request LIMIT 10
"""

SERVER_ERROR_SHARE_SQL = PARSED_LOGS_SQL + """
SELECT count(*) FILTER (WHERE matched AND status BETWEEN 500 AND 599)::BIGINT AS hits,
       count(*)::BIGINT AS n,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE matched AND status BETWEEN 500 AND 599))::DOUBLE / count(*) END AS fraction
FROM parsed
"""

CLIENT_ERROR_SHARE_SQL = PARSED_LOGS_SQL + """
SELECT ip, count(*)::BIGINT AS n, count(*) FILTER (WHERE status BETWEEN 400 AND 599)::BIGINT AS errors,
       (count(*) FILTER (WHERE status BETWEEN 400 AND 599))::DOUBLE / count(*) AS share
FROM parsed WHERE matched GROUP BY ip
"""

LOG_REPEATED_LINES_SQL = """
SELECT value, count(*)::BIGINT AS copies FROM access_logs GROUP BY value HAVING count(*) > 1
"""

LOG_UNMATCHED_LINES_SQL = PARSED_LOGS_SQL + """
SELECT value, source FROM parsed WHERE NOT matched
"""


def add_counts(a: tuple, b: tuple) -> tuple:
    """Merge of two (requests, bytes) records: both summed."""
    return a[0] + b[0], a[1] + b[1]


def user_reduce_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-log records (ip, user, request, 1, bytes) merged per key by a Python merge function.

    The records are keyed as the access-log report keys them (anonymous and
    unmatched lines under the null key), so the result equals that report.
    """
    records = logs.report_records(_lines(spark, data_dir))
    return callbacks.reduce_by_key(records, ["ip", "user", "request"], ["n", "bytes"], add_counts,
                                   "ip string, user string, request string, n bigint, bytes bigint")


USER_REDUCE_BY_KEY_SQL = ACCESS_LOG_REPORT_SQL


def log_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per client address, sessions of requests separated by more than 30 minutes of request time."""
    return logs.client_sessions(_lines(spark, data_dir), gap_minutes)


LOG_SESSIONS_SQL = PARSED_LOGS_SQL + """,
timed AS (SELECT ip, try_strptime(time, '%d/%b/%Y:%H:%M:%S %z') AS ts FROM parsed WHERE matched),
per_ts AS (SELECT ip, ts, count(*) AS c FROM timed WHERE ts IS NOT NULL GROUP BY ip, ts),
marked AS (SELECT ip, ts, c, CASE WHEN lag(ts) OVER (PARTITION BY ip ORDER BY ts) IS NULL
                                    OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY ip ORDER BY ts)) > 1800000000
                               THEN 1 ELSE 0 END AS new_session
           FROM per_ts),
numbered AS (SELECT ip, ts, c, sum(new_session) OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session
             FROM marked)
SELECT ip, session::INTEGER AS session, make_timestamp(min(epoch_us(ts))) AS session_start,
       make_timestamp(max(epoch_us(ts))) AS session_end, sum(c)::BIGINT AS requests
FROM numbered GROUP BY ip, session
"""


def log_referer_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per referring host name over matched lines."""
    return logs.referer_hosts(_lines(spark, data_dir))


LOG_REFERER_DOMAINS_SQL = PARSED_LOGS_SQL + """
SELECT host, count(*)::BIGINT AS n, sum(coalesce(bytes, 0))::BIGINT AS bytes
FROM (SELECT lower(regexp_extract(referer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)', 1)) AS host, bytes
      FROM parsed WHERE matched)
WHERE host <> '' GROUP BY host
"""


def log_page_transitions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """How often visitors go from one page straight to another, and how many of them do."""
    return logs.page_steps(_lines(spark, data_dir), gap_minutes)


_TIMED_SQL = PARSED_LOGS_SQL + """,
timed AS (SELECT ip, request, epoch_us(try_strptime(time, '%d/%b/%Y:%H:%M:%S %z')) AS ts FROM parsed WHERE matched)
"""

LOG_PAGE_TRANSITIONS_SQL = _TIMED_SQL + """,
visits AS (SELECT ip, ts, split_part(string_split(request, ' ')[2], '?', 1) AS page FROM timed
           WHERE ts IS NOT NULL AND len(string_split(request, ' ')) >= 2),
steps AS (SELECT ip, ts, page, lead(ts) OVER w AS next_ts, lead(page) OVER w AS next_page
          FROM visits WINDOW w AS (PARTITION BY ip ORDER BY ts, page))
SELECT page AS from_page, next_page AS to_page, count(*)::BIGINT AS n, count(DISTINCT ip)::BIGINT AS visitors
FROM steps WHERE next_ts - ts <= 1800000000 GROUP BY page, next_page
"""


def log_visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the visitors who first came on a given day return any number of days later."""
    return logs.visitor_retention(_lines(spark, data_dir))


LOG_VISITOR_RETENTION_SQL = PARSED_LOGS_SQL + """,
days AS (SELECT DISTINCT ip, day FROM parsed WHERE matched AND day IS NOT NULL),
firsts AS (SELECT ip, min(day) AS first_day FROM days GROUP BY ip)
SELECT first_day, (day - first_day)::INTEGER AS days_later, count(*)::BIGINT AS visitors,
       any_value(cohort)::BIGINT AS cohort, count(*)::DOUBLE / any_value(cohort) AS share
FROM days JOIN firsts USING (ip) JOIN (SELECT first_day, count(*) AS cohort FROM firsts GROUP BY first_day) USING (first_day)
GROUP BY first_day, day
"""


def access_log_archive(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load every log file into a lasting table split by day, twice, and return the stored table.

    The second load replaces what the first one stored, so nothing is doubled.
    """
    archive = LogArchive(spark, path or run_folder(spark, "log-archive"))
    for _ in range(2):
        archive.load(_lines(spark, data_dir, "value", "source"))
    return archive.rows()


ACCESS_LOG_ARCHIVE_SQL = PARSED_LOGS_SQL + """
SELECT day, make_timestamp(epoch_us(try_strptime(time, '%d/%b/%Y:%H:%M:%S %z'))) AS requested_at,
       ip, "user", request, status, bytes, referer, agent, source
FROM parsed WHERE matched AND day IS NOT NULL
"""
