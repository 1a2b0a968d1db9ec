"""Batch jobs over registration and landing-page visit lines, and over log lines.

Tables: ``reg_lines`` and ``visit_lines`` (line_id, line), ``log_lines`` (line_id, file,
received_at, value). ``*_SQL`` constants are DuckDB statements stating what the job of the
same name returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmuration.operators import clickstream as C
from murmuration.operators import logs as L
from murmuration.sources.clickstream import parse_registrations, parse_visits
from murmuration.sources.tables import read_table

# The keyword the line filter looks for.
FILTER_NEEDLE = "b"


def _regs(spark: SparkSession, root: str):
    return parse_registrations(read_table(spark, root, "reg_lines"))


def _visits(spark: SparkSession, root: str):
    return parse_visits(read_table(spark, root, "visit_lines"))


def read_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Typed registrations from tab-separated lines; unreadable lines set aside."""
    return _regs(spark, root).rows


def registration_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Registration lines that cannot be read, with their line_id."""
    return _regs(spark, root).rejects


def read_visits(spark: SparkSession, root: str) -> DataFrame:
    """Typed landing-page visits from tab-separated lines; unreadable lines set aside."""
    return _visits(spark, root).rows


def visit_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Visit lines that cannot be read, with their line_id."""
    return _visits(spark, root).rejects


def registration_visit_join(spark: SparkSession, root: str) -> DataFrame:
    """Every registration paired with every visit of the same visitor uuid."""
    return C.registration_visits(_regs(spark, root).rows, _visits(spark, root).rows)


def page_visits_by_registered(spark: SparkSession, root: str) -> DataFrame:
    """Per landing page: joined pairs, distinct visitors and distinct customers."""
    return C.page_visit_summary(registration_visit_join(spark, root))


def landing_page_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Per landing page: visits, visitors, and the registrations of visitors who saw it last."""
    return C.page_conversions(_regs(spark, root).rows, _visits(spark, root).rows)


def registration_visit_skew(spark: SparkSession, root: str) -> DataFrame:
    """Visitors by their share of all registration-visit pairs, to size the salting of that join."""
    return C.pairs_by_visitor(_regs(spark, root).rows, _visits(spark, root).rows)


def registration_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month of registration: the share of visitors who came back in each later month."""
    return C.monthly_retention(_regs(spark, root).rows, _visits(spark, root).rows)


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_lines")


def log_keyword_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines containing 'a' and lines containing 'b'."""
    return L.keyword_line_counts(_logs(spark, root))


def keyword_counts_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per log file: all lines, and lines containing 'a' and 'b'."""
    return L.keyword_counts_per_file(_logs(spark, root))


def log_lines_containing(spark: SparkSession, root: str) -> DataFrame:
    """Log lines containing 'b'."""
    return L.lines_containing(_logs(spark, root), FILTER_NEEDLE).select("line_id", "value")


def log_words(spark: SparkSession, root: str) -> DataFrame:
    """Every word occurrence of every log line with its position."""
    return L.line_words(_logs(spark, root))


_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _lenient(x: str) -> str:
    y = f"TRY_CAST(regexp_extract({x}, '^(\\d+)-(\\d+)-(\\d+)', 1) AS BIGINT)"
    m = f"TRY_CAST(regexp_extract({x}, '^(\\d+)-(\\d+)-(\\d+)', 2) AS BIGINT)"
    d = f"TRY_CAST(regexp_extract({x}, '^(\\d+)-(\\d+)-(\\d+)', 3) AS BIGINT)"
    return (
        f"CASE WHEN regexp_matches({x}, '^\\d+-\\d+-\\d+') AND {y} BETWEEN 1 AND 9999 "
        f"THEN CAST(make_date(CAST({y} AS INTEGER), 1, 1) + to_months(CAST({m} - 1 AS INTEGER)) "
        f"+ to_days(CAST({d} - 1 AS INTEGER)) AS DATE) END"
    )


_CLICK_CTES = f"""
WITH rf AS (SELECT line_id, line, string_split(line, chr(9)) AS p FROM reg_lines),
rp AS (
    SELECT line_id, line, len(p) >= 5 AS enough, {_lenient('p[1]')} AS d, p[2] AS uuid, p[3] AS cust_id,
           TRY_CAST({_TRIM.format(x='p[4]')} AS FLOAT) AS lat, TRY_CAST({_TRIM.format(x='p[5]')} AS FLOAT) AS lng
    FROM rf
), regs AS (
    SELECT line_id, d, uuid, cust_id, lat, lng FROM rp
    WHERE enough AND d IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
), vf AS (SELECT line_id, line, string_split(line, chr(9)) AS p FROM visit_lines),
vp AS (
    SELECT line_id, line, len(p) >= 3 AS enough, {_lenient('p[1]')} AS d, p[2] AS uuid,
           CASE WHEN regexp_matches({_TRIM.format(x='p[3]')}, '^[+-]?[0-9]+$')
                THEN TRY_CAST({_TRIM.format(x='p[3]')} AS INTEGER) END AS landing_page
    FROM vf
), visits AS (
    SELECT line_id, d, uuid, landing_page FROM vp WHERE enough AND d IS NOT NULL AND landing_page IS NOT NULL
), pairs AS (
    SELECT r.line_id AS reg_line_id, v.line_id AS visit_line_id, r.uuid, r.d AS reg_date, r.cust_id, r.lat, r.lng,
           v.d AS visit_date, v.landing_page
    FROM regs r JOIN visits v ON r.uuid = v.uuid
)
"""

READ_REGISTRATIONS_SQL = _CLICK_CTES + "SELECT * FROM regs"
REGISTRATION_LINE_REJECTS_SQL = _CLICK_CTES + (
    "SELECT line_id, line FROM rp WHERE line_id NOT IN (SELECT line_id FROM regs)"
)
READ_VISITS_SQL = _CLICK_CTES + "SELECT * FROM visits"
VISIT_LINE_REJECTS_SQL = _CLICK_CTES + "SELECT line_id, line FROM vp WHERE line_id NOT IN (SELECT line_id FROM visits)"
REGISTRATION_VISIT_JOIN_SQL = _CLICK_CTES + "SELECT * FROM pairs"
PAGE_VISITS_BY_REGISTERED_SQL = _CLICK_CTES + """
SELECT landing_page, count(*) AS pairs, count(DISTINCT uuid) AS visitors,
       count(DISTINCT CASE WHEN cust_id <> '' THEN cust_id END) AS customers
FROM pairs GROUP BY landing_page
"""

LANDING_PAGE_CONVERSIONS_SQL = _CLICK_CTES + """
, credited AS (
    SELECT (SELECT v.landing_page FROM visits v WHERE v.uuid = r.uuid AND v.d <= r.d ORDER BY v.d DESC, v.line_id DESC LIMIT 1) AS landing_page
    FROM regs r
), seen AS (SELECT landing_page, count(*) AS visits, count(DISTINCT uuid) AS visitors FROM visits GROUP BY ALL)
SELECT landing_page, visits, visitors, (SELECT count(*) FROM credited c WHERE c.landing_page = s.landing_page) AS registrations FROM seen s
UNION ALL
SELECT NULL, 0, 0, count(*) FROM credited WHERE landing_page IS NULL HAVING count(*) > 0
"""
REGISTRATION_VISIT_SKEW_SQL = _CLICK_CTES + """
, counted AS (
    SELECT uuid, (SELECT count(*) FROM regs r WHERE r.uuid = p.uuid) AS registrations, count(*) AS pairs FROM pairs p GROUP BY uuid
)
SELECT uuid, registrations, pairs // registrations AS visits, pairs, pairs / sum(pairs) OVER () AS share,
       row_number() OVER w AS rnk, sum(pairs) OVER w / sum(pairs) OVER () AS held
FROM counted WINDOW w AS (ORDER BY pairs DESC, uuid ROWS UNBOUNDED PRECEDING)
"""

REGISTRATION_RETENTION_SQL = _CLICK_CTES + """
, joined AS (SELECT uuid, date_trunc('month', min(d)) AS cohort FROM regs GROUP BY uuid),
counts AS (
    SELECT cohort, date_diff('month', cohort, date_trunc('month', d)) AS months_after, count(DISTINCT uuid) AS active
    FROM joined JOIN visits USING (uuid) WHERE date_trunc('month', d) > cohort GROUP BY ALL
    UNION ALL SELECT cohort, 0, count(*) FROM joined GROUP BY cohort
)
SELECT CAST(cohort AS DATE) AS cohort, CAST(months_after AS INTEGER) AS months_after, registered, active, active / registered AS share
FROM counts JOIN (SELECT cohort, count(*) AS registered FROM joined GROUP BY cohort) USING (cohort)
"""

LOG_KEYWORD_LINE_COUNTS_SQL = """
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(value, 'a')) AS lines FROM log_lines
UNION ALL
SELECT 'b', count(*) FILTER (WHERE contains(value, 'b')) FROM log_lines
"""

KEYWORD_COUNTS_PER_FILE_SQL = """
SELECT file, count(*) AS lines, count(*) FILTER (WHERE contains(value, 'a')) AS lines_a,
       count(*) FILTER (WHERE contains(value, 'b')) AS lines_b
FROM log_lines GROUP BY file
"""

LOG_LINES_CONTAINING_SQL = "SELECT line_id, value FROM log_lines WHERE contains(value, 'b')"

LOG_WORDS_SQL = """
WITH w AS (
    SELECT line_id, CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(value, ' '), ' ') END AS ws
    FROM log_lines
)
SELECT line_id, CAST(generate_subscripts(ws, 1) AS INTEGER) AS pos, unnest(ws) AS word FROM w
"""
