import pytest

from tessera.plans import access_logs as al
from tessera.operators import logs
from conftest import assert_same_rows, rows_of, sql_rows


@pytest.mark.parametrize("job, sql", [
    (al.access_log_parse, al.ACCESS_LOG_PARSE_SQL),
    (al.access_log_report, al.ACCESS_LOG_REPORT_SQL),
    (al.log_bytes_by_day_status, al.LOG_BYTES_BY_DAY_STATUS_SQL),
    (al.log_top_requests, al.LOG_TOP_REQUESTS_SQL),
    (al.server_error_share, al.SERVER_ERROR_SHARE_SQL),
    (al.client_error_share, al.CLIENT_ERROR_SHARE_SQL),
    (al.log_repeated_lines, al.LOG_REPEATED_LINES_SQL),
    (al.log_unmatched_lines, al.LOG_UNMATCHED_LINES_SQL),
    (al.log_sessions, al.LOG_SESSIONS_SQL),
    (al.log_referer_domains, al.LOG_REFERER_DOMAINS_SQL),
    (al.user_reduce_by_key, al.USER_REDUCE_BY_KEY_SQL),
])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_log_jobs_match_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


# Made-up log lines for the test, covering the awkward cases of the format.
EDGE_LINES = [
    '10.1.1.1 - "kim" [18/Jan/2013:17:56:07 +1100] "GET /a HTTP/1.1" 200 10 "r" "ag"',
    '10.1.1.2 - - [18/Jan/2013:17:56:07 +1100] "GET /b HTTP/1.1" 200 7 "r" "ag"',
    'host.example - bob [18/Jan/2013:17:56:07 +1100] "GET /c HTTP/1.1" 200 5 "r" "ag"',
    '10.1.1.3 - bob [18/Jan/2013:17:56:07 +1100] "GET /c HTTP/1.1" 200 5 "" "ag"',
    '10.1.1.4 - bob [18/Jan/2013:17:56:07 +1100] "GET /d HTTP/1.1" 200 - "r" "ag"',
    '10.1.1.5 - bob [18/Jan/2013:17:56:07 +1100] "GET /e HTTP/1.1" 200 2000000000 "r" "ag"',
    '10.1.1.5 - bob [18/Jan/2013:17:56:07 +1100] "GET /e HTTP/1.1" 200 2000000000 "r" "ag" extra',
    '10.1.1.6 - bob [18/Jan/2013:17:56:07 +1100] "GET /\x00nul HTTP/1.1" 503 3 "r" "ag"',
    'junk',
]


def test_report_edge_cases(spark):
    lines = spark.createDataFrame([(v,) for v in EDGE_LINES], "value string")
    got = {(r.ip, r.user, r.request): (r.n, r.bytes) for r in logs.access_log_report(lines).collect()}
    assert got[("10.1.1.1", '"kim"', "GET /a HTTP/1.1")] == (1, 10)
    assert got[(None, None, None)] == (4, 7)
    assert got[("10.1.1.4", "bob", "GET /d HTTP/1.1")] == (1, 0)
    assert got[("10.1.1.5", "bob", "GET /e HTTP/1.1")] == (2, 4_000_000_000)
    assert got[("10.1.1.6", "bob", "GET /\x00nul HTTP/1.1")] == (1, 3)


def test_parse_nul_line_uses_exact_fallback(spark):
    from tessera.functions.logs import parse_access_log
    lines = spark.createDataFrame([(EDGE_LINES[7],), (EDGE_LINES[0],)], "value string")
    rows = {r.ip: r for r in parse_access_log(lines).collect()}
    assert rows["10.1.1.6"].request == "GET /\x00nul HTTP/1.1" and rows["10.1.1.6"].status == 503
    assert rows["10.1.1.1"].bytes == 10 and rows["10.1.1.1"].time == "18/Jan/2013:17:56:07 +1100"


def test_approx_daily_clients_close_to_exact(spark, sf_mid):
    got = dict(rows_of(al.approx_daily_clients(spark, sf_mid)))
    exact = dict(sql_rows(sf_mid, al.PARSED_LOGS_SQL + "SELECT day, count(DISTINCT ip) FROM parsed WHERE matched AND day IS NOT NULL GROUP BY day"))
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, sf_mid):
    got = {r[0]: r[1:] for r in rows_of(al.approx_bytes_quantiles(spark, sf_mid))}
    values = {}
    for status, b in sql_rows(sf_mid, al.PARSED_LOGS_SQL + "SELECT status, bytes FROM parsed WHERE matched AND bytes IS NOT NULL"):
        values.setdefault(status, []).append(b)
    assert got.keys() == values.keys()
    for status, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, est in zip((0.5, 0.95, 0.99), got[status]):
            assert est in vs
            lo = vs.index(est) + 1
            hi = n - vs[::-1].index(est)
            exact_rank = q * n
            assert lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1


def test_sessions_cut_at_gaps(spark):
    # Made-up lines of one client: requests at 10:00, 10:20, 10:55 and 11:10 make two sessions.
    times = ["10:00:00", "10:20:00", "10:55:00", "11:10:00"]
    lines = spark.createDataFrame(
        [(f'10.9.9.9 - - [01/Oct/2026:{t} +0000] "GET / HTTP/1.1" 200 1 "r" "a"',) for t in times], "value string")
    got = sorted((r.session, r.requests) for r in logs.client_sessions(lines).collect())
    assert got == [(1, 2), (2, 2)]


def test_signed_and_malformed_byte_fields(spark):
    # Made-up lines whose byte fields are signed, dashed or doubled dashes.
    fields = ["-5", "-", "5-", "--5", "007"]
    lines = spark.createDataFrame(
        [(f'10.0.0.1 - u [01/Oct/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 {b} "r" "a"',) for b in fields], "value string")
    from tessera.functions.logs import parse_access_log
    got = [r.bytes for r in parse_access_log(lines).collect()]
    assert got == [-5, None, None, None, 7]
