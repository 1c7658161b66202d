"""Jobs on visits and visitors over the raw log tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import visits as V
from loglens.plans import common as C
from loglens.plans.sql_parts import ACCESS_SQL, LOGS_SQL, REGIONS_SQL, USERS_SQL


def visitor_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of the access log, separated by more than half an idle hour."""
    return V.visitor_sessions(C.access(spark, folder), gap_minutes)


VISITOR_SESSIONS_SQL = f"""
WITH a AS (SELECT *, try_strptime(timestamp, '%d/%b/%Y:%H:%M:%S') AS time FROM ({ACCESS_SQL}) WHERE hour IS NOT NULL),
b AS (SELECT *, coalesce(time - lag(time) OVER w > INTERVAL 30 MINUTE, false) AS new FROM a
      WINDOW w AS (PARTITION BY ip, user_agent ORDER BY time, line_id)),
s AS (SELECT *, count_if(new) OVER (PARTITION BY ip, user_agent ORDER BY time, line_id) AS session FROM b)
SELECT ip, user_agent, min(time) AS session_start, max(time) AS session_end, count(*) AS requests,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       arg_min_null(request_url, (time, line_id)) AS entry_url, arg_max_null(request_url, (time, line_id)) AS exit_url
FROM s GROUP BY ip, user_agent, session
"""


def peak_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits open at once at the busiest moment of each day."""
    return V.peak_visits(visitor_sessions(spark, folder))


PEAK_VISITS_SQL = f"""
WITH s AS (SELECT session_start, session_end FROM ({VISITOR_SESSIONS_SQL})),
d AS (SELECT *, unnest(generate_series(date_trunc('day', session_start), date_trunc('day', session_end), INTERVAL 1 DAY)) AS day FROM s),
o AS (SELECT day, greatest(session_start, day) AS start, least(session_end, day + INTERVAL 86399 SECOND) AS stop FROM d),
c AS (SELECT p.day, p.start AS moment, count(*) AS n
      FROM (SELECT DISTINCT day, start FROM o) p JOIN o ON o.day = p.day AND p.start BETWEEN o.start AND o.stop
      GROUP BY p.day, p.start),
v AS (SELECT day, count(*) AS visits FROM o GROUP BY day)
SELECT CAST(v.day AS DATE) AS day, visits, max(n) AS peak, arg_min(moment, (-n, moment)) AS peak_at
FROM v JOIN c ON c.day = v.day GROUP BY v.day, visits
"""


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors first seen on each day and how many return on each later day."""
    return V.visitor_retention(C.logs(spark, folder))


VISITOR_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT ip, CAST(try_strptime(lpad(CAST(day AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS date FROM ({LOGS_SQL})),
f AS (SELECT ip, date, min(date) OVER (PARTITION BY ip) AS first FROM d WHERE date >= DATE '0001-01-01'),
c AS (SELECT first, date - first AS days_later, count(*) AS visitors FROM f GROUP BY ALL)
SELECT CAST(strftime(c.first, '%Y%m%d') AS INTEGER) AS first_day, CAST(c.days_later AS INTEGER) AS days_later,
       z.visitors AS cohort, c.visitors, c.visitors / z.visitors AS share
FROM c JOIN c z ON z.first = c.first AND z.days_later = 0
"""


def visitor_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per logged address."""
    return V.visitor_profiles(C.logs(spark, folder), C.users(spark, folder), C.regions(spark, folder))


VISITOR_PROFILES_SQL = f"""
WITH logs AS ({LOGS_SQL}), users AS ({USERS_SQL}), regions AS ({REGIONS_SQL}),
i AS (SELECT ip, info, row_number() OVER (PARTITION BY ip ORDER BY count(*) DESC, info) AS r FROM logs GROUP BY ip, info),
t AS (SELECT ip, count(*) AS requests, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes, min(day) AS first_day,
             max(day) AS last_day, count(DISTINCT day) AS active_days FROM logs GROUP BY ip),
u AS (SELECT *, row_number() OVER (PARTITION BY ip ORDER BY line_id DESC) AS r FROM users),
g AS (SELECT *, row_number() OVER (PARTITION BY ip ORDER BY line_id DESC) AS r FROM regions)
SELECT t.*, i.info AS top_info, u.browser, u.sex, u.age, g.region
FROM t JOIN i ON i.ip = t.ip AND i.r = 1 LEFT JOIN u ON u.ip = t.ip AND u.r = 1 LEFT JOIN g ON g.ip = t.ip AND g.r = 1
"""


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Where visitors go from each page of the access log."""
    return V.page_transitions(C.access(spark, folder))


PAGE_TRANSITIONS_SQL = f"""
WITH a AS (SELECT *, try_strptime(timestamp, '%d/%b/%Y:%H:%M:%S') AS time FROM ({ACCESS_SQL}) WHERE hour IS NOT NULL),
b AS (SELECT *, coalesce(time - lag(time) OVER w > INTERVAL 30 MINUTE, false) AS new FROM a
      WINDOW w AS (PARTITION BY ip, user_agent ORDER BY time, line_id)),
s AS (SELECT *, count_if(new) OVER (PARTITION BY ip, user_agent ORDER BY time, line_id) AS session FROM b),
t AS (SELECT ip, user_agent, request_url AS from_url,
             lead(request_url) OVER (PARTITION BY ip, user_agent, session ORDER BY time, line_id) AS to_url
      FROM s WHERE request_url IS NOT NULL),
n AS (SELECT from_url, to_url, count(*) AS transitions, count(DISTINCT (ip, user_agent)) AS visitors FROM t GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_url) AS share FROM n
"""


def site_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Who reads each site of the request log."""
    return V.site_audience(C.logs(spark, folder), C.users(spark, folder))


SITE_AUDIENCE_SQL = f"""
WITH u AS (SELECT * FROM ({USERS_SQL}) QUALIFY row_number() OVER (PARTITION BY ip ORDER BY line_id DESC) = 1),
l AS (SELECT ip, CASE WHEN regexp_matches(request, '^https?://', 'i')
                 THEN translate(regexp_extract(request, '^https?://([^/?#]*)', 1, 'i'),
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS site FROM ({LOGS_SQL})),
v AS (SELECT site, ip, count(*) AS requests FROM l GROUP BY ALL)
SELECT site, CAST(sum(requests) AS BIGINT) AS requests, count(*) AS visitors, CAST(count_if(sex = 'male') AS BIGINT) AS male,
       CAST(count_if(sex = 'female') AS BIGINT) AS female, CAST(median(age) AS DOUBLE) AS median_age
FROM v LEFT JOIN u USING (ip) GROUP BY site
"""
