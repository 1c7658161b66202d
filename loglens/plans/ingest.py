"""Ingest jobs: raw line tables to written, typed tables in a work folder.

Each ``ingest_*`` job parses one raw source, writes parsed rows and
quarantined lines in one pass (see ``loglens.sources.ingest.write_ingest``)
under ``<checkpoint dir>/loglens/...`` unless an output folder is given, and
returns the written table read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loglens.functions.patterns import UWS_CHARS
from loglens.plans import common as C
from loglens.plans.sql_parts import ACCESS_SQL, LOGS_SQL, REGIONS_SQL, SUBNETS_SQL, USERS_SQL
from loglens.sources import ingest as I
from loglens.sources import sinks
from loglens.session import folder_names, new_work_dir

log = logging.getLogger(__name__)

# Raw source -> (typed table name, partition columns, DDL of the typed table).
TABLES = {
    "user_log_lines": ("logs", ("day",),
                       "line_id BIGINT, ip STRING, request STRING, size INT, response_code INT, info STRING, day INT"),
    "visitor_lines": ("users", (), "line_id BIGINT, ip STRING, browser STRING, sex STRING, age INT"),
    "ip_region_lines": ("regions", (), "line_id BIGINT, ip STRING, region STRING"),
    "subnet_lines": ("subnets", ("mask",), "line_id BIGINT, ip STRING, mask STRING"),
    "access_log_lines": ("access", (), "line_id BIGINT, ip STRING, timestamp STRING, request_type STRING, "
                         "request_url STRING, status STRING, bytes BIGINT, referer STRING, user_agent STRING, "
                         "hour BIGINT"),
    "article_lines": ("articles", (), "line_id BIGINT, batch_file STRING, article_id STRING, text STRING"),
}


def ingest_source(spark: SparkSession, folder: str, source: str, output: str,
                  observation: Observation | None = None) -> DataFrame:
    """Parse, write and read back one raw source, laid out by its partition columns."""
    parse, columns = I.SOURCES[source]
    I.write_ingest(parse(C.lines(spark, folder, source)), output, columns, TABLES[source][1], observation)
    return I.read_ingested(spark, output, columns)


def _ingest(spark: SparkSession, folder: str, source: str, output: str | None) -> DataFrame:
    return ingest_source(spark, folder, source, output or new_work_dir(spark, TABLES[source][0]))


def ingest_user_logs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse the user request log into the logs table, laid out by day; lines
    that do not fit go to the quarantine.  The days in the table are logged."""
    output = output or new_work_dir(spark, "logs")
    table = _ingest(spark, folder, "user_log_lines", output)
    log.info("%s holds the days %s", output, ", ".join(written_days(spark, output)))
    return table


def written_days(spark: SparkSession, output: str) -> list[str]:
    """The day partitions in the logs table at ``output``, from its folder names alone."""
    names = folder_names(spark, f"{output}/kind=parsed")
    return [name.removeprefix("day=") for name in names if name.startswith("day=")]


def ingest_visitors(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse the user file into the users table (no key enforced)."""
    return _ingest(spark, folder, "visitor_lines", output)


def ingest_ip_regions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse the address-to-region file into the regions table."""
    return _ingest(spark, folder, "ip_region_lines", output)


def ingest_subnets(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse the address and mask file into the subnets table, laid out by mask."""
    return _ingest(spark, folder, "subnet_lines", output)


def ingest_access_log(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse the combined-format access log into the access table."""
    return _ingest(spark, folder, "access_log_lines", output)


def ingest_articles(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Split article lines into article id and text."""
    return _ingest(spark, folder, "article_lines", output)


INGEST_USER_LOGS_SQL = LOGS_SQL
INGEST_VISITORS_SQL = USERS_SQL
INGEST_IP_REGIONS_SQL = REGIONS_SQL
INGEST_SUBNETS_SQL = SUBNETS_SQL
INGEST_ACCESS_LOG_SQL = f"SELECT * EXCLUDE (file_name) FROM ({ACCESS_SQL})"

_STRIP = "trim(value, '" + UWS_CHARS + "')"
INGEST_ARTICLES_SQL = f"""
SELECT line_id, batch_file, substr(s, 1, instr(s, chr(9)) - 1) AS article_id,
       substr(s, instr(s, chr(9)) + 1) AS text
FROM (SELECT line_id, batch_file, {_STRIP} AS s FROM article_lines)
WHERE instr(s, chr(9)) > 0
"""


def ingest_line_counters(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Lines read, parsed and set aside per raw source, gathered as
    observed counters of each source's single ingest pass."""
    root = output or new_work_dir(spark, "ingest")
    rows = []
    for source in I.SOURCES:
        obs = Observation(f"ingest_{source}")
        parse, columns = I.SOURCES[source]
        I.write_ingest(parse(C.lines(spark, folder, source)), f"{root}/{TABLES[source][0]}", columns,
                       TABLES[source][1], obs)
        got = obs.get
        rows.append((source, got["lines"], got["parsed"], got["lines"] - got["parsed"],
                     got["null_sizes"], got["null_bytes"], got["null_hours"]))
    return spark.createDataFrame(
        rows,
        "source string, lines bigint, parsed bigint, rejected bigint, null_sizes bigint, "
        "null_bytes bigint, null_hours bigint",
    )


INGEST_LINE_COUNTERS_SQL = f"""
WITH logs AS ({LOGS_SQL}), users AS ({USERS_SQL}), regions AS ({REGIONS_SQL}),
subnets AS ({SUBNETS_SQL}), access AS ({ACCESS_SQL}), articles AS ({INGEST_ARTICLES_SQL}),
p AS (
  SELECT 'user_log_lines' AS source, count(*) AS parsed, count_if(size IS NULL) AS null_sizes,
         0 AS null_bytes, 0 AS null_hours FROM logs
  UNION ALL SELECT 'visitor_lines', count(*), 0, 0, 0 FROM users
  UNION ALL SELECT 'ip_region_lines', count(*), 0, 0, 0 FROM regions
  UNION ALL SELECT 'subnet_lines', count(*), 0, 0, 0 FROM subnets
  UNION ALL SELECT 'access_log_lines', count(*), 0, count_if(bytes IS NULL), count_if(hour IS NULL) FROM access
  UNION ALL SELECT 'article_lines', count(*), 0, 0, 0 FROM articles),
l AS (
  SELECT 'user_log_lines' AS source, count(*) AS lines FROM user_log_lines
  UNION ALL SELECT 'visitor_lines', count(*) FROM visitor_lines
  UNION ALL SELECT 'ip_region_lines', count(*) FROM ip_region_lines
  UNION ALL SELECT 'subnet_lines', count(*) FROM subnet_lines
  UNION ALL SELECT 'access_log_lines', count(*) FROM access_log_lines
  UNION ALL SELECT 'article_lines', count(*) FROM article_lines)
SELECT l.source, CAST(l.lines AS BIGINT) AS lines, CAST(p.parsed AS BIGINT) AS parsed,
       CAST(l.lines - p.parsed AS BIGINT) AS rejected, CAST(p.null_sizes AS BIGINT) AS null_sizes,
       CAST(p.null_bytes AS BIGINT) AS null_bytes, CAST(p.null_hours AS BIGINT) AS null_hours
FROM l JOIN p ON l.source = p.source
"""

# Column order of each registered table, as the ingest jobs define it.
REGISTERED_COLUMNS = {
    "logs": I.LOG_COLUMNS,
    "users": I.USER_COLUMNS,
    "regions": I.REGION_COLUMNS,
    "subnets": I.SUBNET_COLUMNS,
    "access": I.ACCESS_COLUMNS,
    "articles": I.ARTICLE_COLUMNS,
}


def register_log_tables(spark: SparkSession, folder: str, output: str | None = None,
                        database: str = "weblogs") -> DataFrame:
    """Ingest the six sources and register them as ``database.<table>`` over
    the written files; one row per table with its columns and row count."""
    root = output or new_work_dir(spark, "registered")
    rows = []
    for source, (table, parts, ddl) in TABLES.items():
        path = f"{root}/{table}"
        ingest_source(spark, folder, source, path)
        sinks.register_table(spark, database, table, ddl, f"{path}/kind=parsed", list(parts) or None)
        cols = REGISTERED_COLUMNS[table]
        registered = spark.table(f"{database}.{table}").select(*cols)
        rows.append((table, ",".join(registered.columns), ",".join(parts), registered.count()))
    return spark.createDataFrame(rows, "table_name string, columns string, partition_columns string, row_count bigint")


def dataset_inventory(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the user-log and access-log lines as text files by file name,
    then report files, bytes and blocks per directory from file metadata."""
    root = output or new_work_dir(spark, "files")
    lines = C.lines(spark, folder, "user_log_lines").select("file_name", "line_id", "value").unionByName(
        C.lines(spark, folder, "access_log_lines").select("file_name", "line_id", "value")
    )
    sinks.write_text_files(lines, root)
    return sinks.dataset_inventory(spark, root, block_size=134217728, replication=3)


DATASET_INVENTORY_SQL = """
WITH l AS (SELECT file_name, value FROM user_log_lines UNION ALL SELECT file_name, value FROM access_log_lines),
f AS (SELECT file_name, sum(octet_length(encode(value)) + 1) AS bytes FROM l GROUP BY file_name),
d AS (SELECT CASE WHEN contains(file_name, '/') THEN regexp_extract(file_name, '^(.*)/[^/]*$', 1) ELSE '' END
             AS directory, bytes FROM f)
SELECT directory, count(*) AS files, CAST(sum(bytes) AS BIGINT) AS bytes,
       CAST(sum(bytes) * 3 AS BIGINT) AS replicated_bytes, CAST(sum(ceil(bytes / 134217728)) AS BIGINT) AS blocks
FROM d GROUP BY directory
"""


def export_status_tsv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the status-by-sex report as headerless TSV and read the lines back."""
    from loglens.operators.weblogs import status_by_sex

    out = output or new_work_dir(spark, "status_tsv")
    report = status_by_sex(C.logs(spark, folder), C.users(spark, folder))
    sinks.export_delimited(report.select("response_code", "male", "female"), out)
    return spark.read.text(out)


def _status_tsv_sql() -> str:
    from loglens.plans.weblogs import STATUS_BY_SEX_SQL

    return f"""
WITH s AS ({STATUS_BY_SEX_SQL})
SELECT concat_ws(chr(9), CAST(response_code AS VARCHAR), CAST(male AS VARCHAR), CAST(female AS VARCHAR)) AS value
FROM s
"""


EXPORT_STATUS_TSV_SQL = _status_tsv_sql()


REGISTER_LOG_TABLES_SQL = f"""
SELECT 'logs' AS table_name, 'line_id,ip,day,request,size,response_code,info' AS columns, 'day' AS partition_columns,
       (SELECT count(*) FROM ({LOGS_SQL})) AS row_count
UNION ALL SELECT 'users', 'line_id,ip,browser,sex,age', '', (SELECT count(*) FROM ({USERS_SQL}))
UNION ALL SELECT 'regions', 'line_id,ip,region', '', (SELECT count(*) FROM ({REGIONS_SQL}))
UNION ALL SELECT 'subnets', 'line_id,ip,mask', 'mask', (SELECT count(*) FROM ({SUBNETS_SQL}))
UNION ALL SELECT 'access', 'line_id,ip,timestamp,request_type,request_url,status,bytes,referer,user_agent,hour', '',
                 (SELECT count(*) FROM ({ACCESS_SQL}))
UNION ALL SELECT 'articles', 'line_id,batch_file,article_id,text', '', (SELECT count(*) FROM ({INGEST_ARTICLES_SQL}))
"""
