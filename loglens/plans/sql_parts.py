"""SQL text for DuckDB that states what the ingest steps return.

These are the typed tables as plain SQL over the raw line tables (registered
as views under their own names).  The tests compose them into full queries to
check each job against an independent engine; the classes are spelled out
because RE2 and Java disagree on ``\\s``.
"""

WS = r"[ \t\n\x0B\f\r]"
NWS = r"[^ \t\n\x0B\f\r]"
UWS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NUWS = "[^" + UWS[1:]

USER_LOG_RE = rf"^({NWS}+)\t\t\t(\d{{8}}){NWS}*\t({NWS}+)\t(\d+)\t(\d{{3}})\t({NWS}+){WS}+.*$"
VISITOR_RE = rf"^({NWS}+)\t({NWS}+)\t({NWS}+)\t(\d+).*$"
REGION_RE = rf"^({NWS}+)\t({NWS}+.*)$"
SUBNET_RE = rf"^({NWS}+)\t({NWS}+)$"
ACCESS_RE = (
    rf'^([\d.]+){WS}({NWS}*){WS}({NWS}*){WS}\[(.*?)\]{WS}"(.*?)"{WS}(\d+){WS}({NWS}*){WS}"(.*?)"{WS}"(.*?)"'
)

LOGS_SQL = f"""
SELECT line_id,
       regexp_extract(value, '{USER_LOG_RE}', 1) AS ip,
       TRY_CAST(regexp_extract(value, '{USER_LOG_RE}', 2) AS INTEGER) AS day,
       regexp_extract(value, '{USER_LOG_RE}', 3) AS request,
       TRY_CAST(regexp_extract(value, '{USER_LOG_RE}', 4) AS INTEGER) AS size,
       TRY_CAST(regexp_extract(value, '{USER_LOG_RE}', 5) AS INTEGER) AS response_code,
       regexp_extract(value, '{USER_LOG_RE}', 6) AS info
FROM user_log_lines
WHERE regexp_full_match(value, '{USER_LOG_RE}')
"""

USERS_SQL = f"""
SELECT line_id,
       regexp_extract(value, '{VISITOR_RE}', 1) AS ip,
       regexp_extract(value, '{VISITOR_RE}', 2) AS browser,
       regexp_extract(value, '{VISITOR_RE}', 3) AS sex,
       TRY_CAST(regexp_extract(value, '{VISITOR_RE}', 4) AS INTEGER) AS age
FROM visitor_lines
WHERE regexp_full_match(value, '{VISITOR_RE}')
"""

REGIONS_SQL = f"""
SELECT line_id,
       regexp_extract(value, '{REGION_RE}', 1) AS ip,
       regexp_extract(value, '{REGION_RE}', 2) AS region
FROM ip_region_lines
WHERE regexp_full_match(value, '{REGION_RE}')
"""

SUBNETS_SQL = f"""
SELECT line_id,
       regexp_extract(value, '{SUBNET_RE}', 1) AS ip,
       regexp_extract(value, '{SUBNET_RE}', 2) AS mask
FROM subnet_lines
WHERE regexp_full_match(value, '{SUBNET_RE}')
"""

ACCESS_SQL = f"""
SELECT line_id, file_name, ip, ts AS timestamp,
       CASE WHEN len(req) >= 1 THEN req[1] END AS request_type,
       CASE WHEN len(req) >= 2 THEN req[2] END AS request_url,
       status,
       CASE WHEN regexp_full_match(raw_bytes, '\\d+') THEN TRY_CAST(raw_bytes AS BIGINT) END AS bytes,
       referer, user_agent,
       CAST(hour(try_strptime(ts, '%d/%b/%Y:%H:%M:%S')) AS BIGINT) AS hour
FROM (
  SELECT line_id, file_name,
         regexp_extract(value, '{ACCESS_RE}', 1) AS ip,
         split_part(regexp_extract(value, '{ACCESS_RE}', 4), ' ', 1) AS ts,
         regexp_extract_all(regexp_extract(value, '{ACCESS_RE}', 5), '{NUWS}+') AS req,
         regexp_extract(value, '{ACCESS_RE}', 6) AS status,
         regexp_extract(value, '{ACCESS_RE}', 7) AS raw_bytes,
         regexp_extract(value, '{ACCESS_RE}', 8) AS referer,
         regexp_extract(value, '{ACCESS_RE}', 9) AS user_agent
  FROM access_log_lines
  WHERE regexp_matches(value, '{ACCESS_RE}')
)
"""
