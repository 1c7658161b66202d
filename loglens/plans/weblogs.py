"""Web-log report jobs over the raw line tables of a data folder.

Each function takes ``(spark, folder)``, reads the raw tables it needs,
parses them in the same plan and returns the report.  The ``*_SQL``
constants state the same reports in DuckDB SQL; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import weblogs as W
from loglens.plans import common as C
from loglens.plans.sql_parts import ACCESS_SQL, LOGS_SQL, REGIONS_SQL, USERS_SQL


def status_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Male and female requests per response code."""
    return W.status_by_sex(C.logs(spark, folder), C.users(spark, folder))


STATUS_BY_SEX_SQL = f"""
WITH logs AS ({LOGS_SQL}), users AS ({USERS_SQL})
SELECT l.response_code,
       CAST(count_if(u.sex = 'male') AS BIGINT) AS male,
       CAST(count_if(u.sex = 'female') AS BIGINT) AS female
FROM logs l JOIN users u ON l.ip = u.ip
GROUP BY l.response_code
"""


def bytes_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per response code of the user request log."""
    return W.bytes_by_status(C.logs(spark, folder))


BYTES_BY_STATUS_SQL = f"""
WITH logs AS ({LOGS_SQL})
SELECT response_code, count(*) AS requests, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
       CAST(count_if(size IS NULL) AS BIGINT) AS null_sizes
FROM logs GROUP BY response_code
"""


def bytes_by_ip_and_status(spark: SparkSession, folder: str) -> DataFrame:
    """Logged bytes per (address, response code), the keyed sum of the
    request log; each task adds its own rows of a key before the shuffle."""
    return W.sum_by_key(C.logs(spark, folder), ["ip", "response_code"], "size", "bytes")


BYTES_BY_IP_AND_STATUS_SQL = f"""
WITH logs AS ({LOGS_SQL})
SELECT ip, response_code, CAST(sum(size) AS BIGINT) AS bytes FROM logs GROUP BY ip, response_code
"""


def request_counters(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Redirects, client errors, server errors and rows without a size,
    counted as job counters while the bytes-by-status report is written.

    The report goes to ``output`` (default: a fresh folder below the
    checkpoint root); the counters come from that single pass.
    """
    from loglens.operators.counters import observe_counts
    from loglens.session import new_work_dir

    code = F.col("response_code")
    observed, obs = observe_counts(
        C.logs(spark, folder), "request_counters",
        redirects=code.between(300, 399),
        client_errors=code.between(400, 499),
        server_errors=code.between(500, 599),
        unknown_sizes=F.col("size").isNull(),
    )
    W.bytes_by_status(observed).write.mode("errorifexists").parquet(output or new_work_dir(spark, "bytes_by_status"))
    got = obs.get
    return spark.createDataFrame(
        [(got["rows"], got["redirects"], got["client_errors"], got["server_errors"], got["unknown_sizes"])],
        "requests bigint, redirects bigint, client_errors bigint, server_errors bigint, unknown_sizes bigint",
    )


REQUEST_COUNTERS_SQL = f"""
WITH logs AS ({LOGS_SQL})
SELECT count(*) AS requests,
       CAST(count_if(response_code BETWEEN 300 AND 399) AS BIGINT) AS redirects,
       CAST(count_if(response_code BETWEEN 400 AND 499) AS BIGINT) AS client_errors,
       CAST(count_if(response_code BETWEEN 500 AND 599) AS BIGINT) AS server_errors,
       CAST(count_if(size IS NULL) AS BIGINT) AS unknown_sizes
FROM logs
"""


def browser_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return W.browser_popularity(C.logs(spark, folder))


BROWSER_POPULARITY_SQL = f"""
WITH logs AS ({LOGS_SQL}),
c AS (SELECT info, count(*) AS requests FROM logs WHERE ip IS NOT NULL GROUP BY info)
SELECT info, requests,
       CAST(row_number() OVER (ORDER BY requests DESC, info ASC) AS INTEGER) AS rank
FROM c
"""


def top_ips(spark: SparkSession, folder: str) -> DataFrame:
    return W.top_ips(C.access(spark, folder), contains="4", k=10)


TOP_IPS_SQL = f"""
WITH access AS ({ACCESS_SQL}),
c AS (SELECT ip, count(*) AS requests FROM access WHERE contains(ip, '4') GROUP BY ip)
SELECT ip, requests, CAST(rank AS INTEGER) AS rank FROM (
  SELECT ip, requests, row_number() OVER (ORDER BY requests DESC, ip) AS rank FROM c)
WHERE rank <= 10
"""


def visitors_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return W.visitors_by_hour(C.access(spark, folder))


VISITORS_BY_HOUR_SQL = f"""
WITH access AS ({ACCESS_SQL})
SELECT hour, count(DISTINCT (ip, user_agent)) AS visitors
FROM access WHERE ip IS NOT NULL AND user_agent IS NOT NULL AND hour IS NOT NULL
GROUP BY hour
"""


def approx_visitors_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return W.approx_visitors_by_hour(C.access(spark, folder))


def status_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return W.status_by_hour(C.access(spark, folder))


STATUS_BY_HOUR_SQL = f"""
WITH access AS ({ACCESS_SQL})
SELECT hour, status, count(*) AS requests FROM access WHERE hour IS NOT NULL GROUP BY hour, status
"""


def traffic_by_ip(spark: SparkSession, folder: str) -> DataFrame:
    return W.traffic_by_ip(C.access(spark, folder))


TRAFFIC_BY_IP_SQL = f"""
WITH access AS ({ACCESS_SQL})
SELECT ip, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       CAST(count_if(bytes IS NULL) AS BIGINT) AS missing_bytes
FROM access GROUP BY ip
"""


def top_urls_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return W.top_urls_per_day(C.access(spark, folder), k=3)


TOP_URLS_PER_DAY_SQL = f"""
WITH access AS ({ACCESS_SQL}),
d AS (SELECT CAST(try_strptime(timestamp, '%d/%b/%Y:%H:%M:%S') AS DATE) AS day, request_url FROM access),
c AS (SELECT day, request_url, count(*) AS requests FROM d
      WHERE day IS NOT NULL AND request_url IS NOT NULL GROUP BY day, request_url)
SELECT day, request_url, requests, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY day ORDER BY requests DESC) AS rank FROM c) WHERE rank <= 3
"""


def years_to_hundred(spark: SparkSession, folder: str) -> DataFrame:
    """Years each joined user has left until age one hundred, via a SQL function."""
    from loglens.operators.extensions import register_years_left

    fn = register_years_left(spark)
    return W.years_to_hundred(C.logs(spark, folder), C.users(spark, folder), fn)


YEARS_TO_HUNDRED_SQL = f"""
WITH logs AS ({LOGS_SQL}), users AS ({USERS_SQL})
SELECT l.line_id, u.line_id AS visitor_line_id, l.ip, u.age, CAST(100 - u.age AS INTEGER) AS years_left
FROM logs l JOIN users u ON l.ip = u.ip
"""


def requests_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return W.requests_by_region(C.logs(spark, folder), C.regions(spark, folder))


REQUESTS_BY_REGION_SQL = f"""
WITH logs AS ({LOGS_SQL}), regions AS ({REGIONS_SQL})
SELECT r.region, count(*) AS requests, count(DISTINCT l.ip) AS addresses
FROM logs l JOIN regions r ON l.ip = r.ip GROUP BY r.region
"""


def unknown_visitor_requests(spark: SparkSession, folder: str) -> DataFrame:
    return W.unknown_visitor_requests(C.logs(spark, folder), C.users(spark, folder))


UNKNOWN_VISITOR_REQUESTS_SQL = f"""
WITH logs AS ({LOGS_SQL}), users AS ({USERS_SQL})
SELECT ip, count(*) AS requests FROM logs
WHERE ip NOT IN (SELECT ip FROM users) GROUP BY ip
"""


def idle_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return W.idle_visitors(C.users(spark, folder), C.logs(spark, folder))


IDLE_VISITORS_SQL = f"""
WITH logs AS ({LOGS_SQL}), users AS ({USERS_SQL})
SELECT DISTINCT ip, browser, sex, age FROM users
WHERE ip NOT IN (SELECT ip FROM logs)
"""


def traffic_by_day(spark: SparkSession, folder: str, first_day: int | None = None, last_day: int | None = None,
                   stored: str | None = None) -> DataFrame:
    """Daily traffic, of all days or of a range (yyyyMMdd, both ends included).

    ``stored`` names the output folder of an earlier ``ingest_user_logs``.
    Only the range's day partitions of it are read; without it, the raw lines are.
    """
    from loglens.sources.ingest import LOG_COLUMNS, read_ingested

    logs = read_ingested(spark, stored, LOG_COLUMNS) if stored else C.logs(spark, folder)
    return W.traffic_by_day(logs, first_day, last_day)


TRAFFIC_BY_DAY_SQL = f"""
WITH logs AS ({LOGS_SQL})
SELECT day, count(*) AS requests, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
       CAST(count_if(size IS NULL) AS BIGINT) AS null_sizes, count(DISTINCT ip) AS visitors
FROM logs GROUP BY day
"""


def restamp_day(spark: SparkSession, folder: str, old_day: int = 20260315, new_day: int | None = 20270101,
                output: str | None = None, database: str = "weblogs") -> DataFrame:
    """Ingest the log by day, register it, and move one day's partition to
    another day (by default the run date when ``new_day`` is None).

    Only the affected partitions change: a catalog rename when the target
    day is new, otherwise a new folder for that day.
    """
    from loglens.plans.ingest import TABLES, ingest_user_logs
    from loglens.session import new_work_dir
    from loglens.sources import sinks
    from loglens.sources.ingest import LOG_COLUMNS

    if new_day is None:
        new_day = int(spark.range(1).select(F.date_format(F.current_date(), "yyyyMMdd")).first()[0])
    path = output or new_work_dir(spark, "logs_by_day")
    ingest_user_logs(spark, folder, path)
    table = f"{database}.logs_restamped"
    sinks.register_table(spark, database, "logs_restamped", TABLES["user_log_lines"][2], f"{path}/kind=parsed",
                         ["day"])
    sinks.restamp_partition(spark, table, "day", old_day, new_day)
    return spark.table(table).select(*LOG_COLUMNS)


RESTAMP_DAY_SQL = f"""
WITH logs AS ({LOGS_SQL})
SELECT line_id, ip, CASE WHEN day = 20260315 THEN 20270101 ELSE day END AS day,
       request, size, response_code, info
FROM logs
"""


def request_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    return W.request_time_parts(C.lines(spark, folder, "user_log_lines"))


REQUEST_TIME_PARTS_SQL = f"""
WITH l AS (
  SELECT line_id, TRY_CAST(regexp_extract(value, '^[^\\t]*\\t\\t\\t(\\d{{8}})', 1) AS INTEGER) AS day,
         split_part(value, chr(9), 4) AS stamp
  FROM user_log_lines WHERE line_id IN (SELECT line_id FROM ({LOGS_SQL})))
SELECT line_id, day,
       CASE WHEN regexp_full_match(stamp, '\\d{{14}}') THEN try_strptime(stamp, '%Y%m%d%H%M%S') END AS ts,
       CAST(hour(CASE WHEN regexp_full_match(stamp, '\\d{{14}}') THEN try_strptime(stamp, '%Y%m%d%H%M%S') END)
            AS INTEGER) AS hour
FROM l
"""


def preview_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return W.preview_per_day(C.logs(spark, folder), n=10)


def replace_safari_with_chrome(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite rows through a line-oriented text transform run on the workers."""
    from loglens.operators.extensions import replace_first_via_transform

    return replace_first_via_transform(C.logs(spark, folder), "Safari", "Chrome")


REPLACE_SAFARI_WITH_CHROME_SQL = f"""
WITH logs AS ({LOGS_SQL}),
r AS (SELECT line_id, concat_ws(chr(9), coalesce(ip, '\\N'), coalesce(CAST(day AS VARCHAR), '\\N'),
        coalesce(request, '\\N'), coalesce(CAST(size AS VARCHAR), '\\N'),
        coalesce(CAST(response_code AS VARCHAR), '\\N'), coalesce(info, '\\N')) AS line FROM logs),
s AS (SELECT line_id, CASE WHEN strpos(line, 'Safari') > 0
        THEN substr(line, 1, strpos(line, 'Safari') - 1) || 'Chrome' || substr(line, strpos(line, 'Safari') + 6)
        ELSE line END AS line FROM r),
p AS (SELECT line_id, string_split(line, chr(9)) AS f FROM s)
SELECT line_id, nullif(f[1], '\\N') AS ip, TRY_CAST(nullif(f[2], '\\N') AS INTEGER) AS day,
       nullif(f[3], '\\N') AS request, TRY_CAST(nullif(f[4], '\\N') AS INTEGER) AS size,
       TRY_CAST(nullif(f[5], '\\N') AS INTEGER) AS response_code, nullif(f[6], '\\N') AS info
FROM p
"""


def custom_mean_size(spark: SparkSession, folder: str, splits: int | None = None) -> DataFrame:
    """Mean size per response code through a user-written aggregate.

    The Python aggregate runs per (response_code, split), where the split is
    a hash of line_id over ``splits`` values (default: the shuffle partition
    count; raise it with the data so each call stays small); the partial
    means are merged by built-in weighted sums.
    """
    import uuid

    from loglens.operators.extensions import register_mean_aggregate

    register_mean_aggregate(spark, "mean_of", "count_of")
    logs = C.logs(spark, folder)
    n = splits or int(spark.conf.get("spark.sql.shuffle.partitions"))
    view = f"logs_{uuid.uuid4().hex[:8]}"
    logs.createOrReplaceTempView(view)
    return spark.sql(f"""
        WITH part AS (
          SELECT response_code, count_of(size) AS n, mean_of(size) AS m
          FROM (SELECT response_code, size, pmod(xxhash64(line_id), {n}) AS split
                FROM {view} WHERE size IS NOT NULL)
          GROUP BY response_code, split)
        SELECT response_code, CAST(sum(n) AS BIGINT) AS sized, sum(m * n) / sum(n) AS mean_size
        FROM part GROUP BY response_code
    """)


CUSTOM_MEAN_SIZE_SQL = f"""
WITH logs AS ({LOGS_SQL})
SELECT response_code, count(size) AS sized, avg(size) AS mean_size FROM logs WHERE size IS NOT NULL
GROUP BY response_code
"""
