"""Reports over the user request log (``logs``), the users table, the
address-to-region table and the access log (``access``).

Joins between the large log and the per-address tables first aggregate the
log per address, so an address that makes a tenth of all requests becomes one
row before the shuffle; the join then never sees a hot key.  Top-k reports
use ``orderBy().limit()`` (a bounded TakeOrderedAndProject) or a rank filter
that Spark turns into a WindowGroupLimit applied before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.ordering import with_positions
from loglens.sources.ingest import access_date


def status_by_sex(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Male and female requests per response code (inner join on ip).

    A log line counts once per users row with its address.  Both sides are
    reduced per address first: requests per (ip, response_code) and user rows
    per (ip, sex) class, then multiplied after a skew-free join on ip.
    """
    per_ip = logs.groupBy("ip", "response_code").agg(F.count(F.lit(1)).alias("n"))
    sexes = users.groupBy("ip").agg(
        F.count_if(F.col("sex") == "male").alias("m"),
        F.count_if(F.col("sex") == "female").alias("f"),
    )
    joined = per_ip.join(sexes, "ip")
    return (
        joined.groupBy("response_code")
        .agg(
            F.sum(F.col("n") * F.col("m")).cast("bigint").alias("male"),
            F.sum(F.col("n") * F.col("f")).cast("bigint").alias("female"),
        )
    )


def sum_by_key(df: DataFrame, keys: list[str], value: str, name: str | None = None) -> DataFrame:
    """Keyed sum as bigint; Spark adds the partial sums of each task before
    the shuffle, so a hot key moves one row per task."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(name or value))


def bytes_by_status(logs: DataFrame) -> DataFrame:
    """Requests, logged bytes and rows without a size, per response code."""
    return logs.groupBy("response_code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(F.col("size").cast("bigint")), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(F.col("size").isNull()).alias("null_sizes"),
    )


def browser_popularity(logs: DataFrame) -> DataFrame:
    """Requests per agent first token, ranked; ties by info ascending."""
    counts = logs.where(F.col("ip").isNotNull()).groupBy("info").agg(F.count(F.lit(1)).alias("requests"))
    ranked = with_positions(counts, [F.desc("requests"), F.asc("info")], "rank")
    return ranked.select("info", "requests", F.col("rank").cast("int"))


def top_ips(access: DataFrame, contains: str = "4", k: int = 10) -> DataFrame:
    """The k addresses containing a character with the most requests."""
    counts = (
        access.where(F.col("ip").contains(contains))
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return top_k(counts, [F.desc("requests"), F.asc("ip")], k)


def best_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int = 1) -> DataFrame:
    """Rows ranked within k of the best of their group, ties kept.

    The rank filter is planned as a WindowGroupLimit, so each task keeps only
    its own best rows per group before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= k).drop("_rank")


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in a total order with their 1-based position.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: each task keeps its
    own k best rows, so only k rows per task reach the final step.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def visitors_by_hour(access: DataFrame) -> DataFrame:
    """Distinct (ip, user_agent) pairs per hour of day, over all dates."""
    rows = access.where(F.col("ip").isNotNull() & F.col("user_agent").isNotNull() & F.col("hour").isNotNull())
    return rows.groupBy("hour").agg(F.count_distinct("ip", "user_agent").alias("visitors"))


def approx_visitors_by_hour(access: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per hour, in bounded memory."""
    rows = access.where(F.col("ip").isNotNull() & F.col("user_agent").isNotNull() & F.col("hour").isNotNull())
    return rows.groupBy("hour").agg(
        F.approx_count_distinct(F.struct("ip", "user_agent"), rsd).cast("bigint").alias("visitors")
    )


def status_by_hour(access: DataFrame) -> DataFrame:
    """Requests per (hour, status)."""
    return (
        access.where(F.col("hour").isNotNull())
        .groupBy("hour", "status")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def traffic_by_ip(access: DataFrame) -> DataFrame:
    """Requests, transferred bytes and rows without a byte count, per address."""
    return access.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(F.col("bytes").isNull()).alias("missing_bytes"),
    )


def top_urls_per_day(access: DataFrame, k: int = 3) -> DataFrame:
    """The most requested paths per day, keeping every path tied at rank k."""
    days = access.select(access_date(F.col("timestamp")).alias("day"), "request_url").where(
        F.col("day").isNotNull() & F.col("request_url").isNotNull()
    )
    counts = days.groupBy("day", "request_url").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("day").orderBy(F.desc("requests"))
    return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def years_to_hundred(logs: DataFrame, users: DataFrame, years_left=None) -> DataFrame:
    """Every (request, user row) pair on equal ip, with 100 - age.

    ``years_left`` maps an age column to the result; by default it is the
    built-in expression, and the SQL form registers the same expression as a
    session function.  A hot address is split by adaptive skew-join handling.
    """
    fn = years_left or (lambda age: (F.lit(100) - age).cast("int"))
    u = users.select(F.col("line_id").alias("visitor_line_id"), "ip", "age")
    return logs.select("line_id", "ip").join(u, "ip").select(
        "line_id", "visitor_line_id", "ip", "age", fn(F.col("age")).alias("years_left")
    )


def requests_by_region(logs: DataFrame, regions: DataFrame) -> DataFrame:
    """Requests and distinct addresses per region text (inner join on ip)."""
    per_ip = logs.groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
    joined = per_ip.join(regions.select("ip", "region"), "ip")
    return joined.groupBy("region").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.count_distinct("ip").alias("addresses"),
    )


def unknown_visitor_requests(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Logged addresses with no users row, with their request counts."""
    per_ip = logs.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    return per_ip.join(users.select("ip"), "ip", "left_anti")


def idle_visitors(users: DataFrame, logs: DataFrame) -> DataFrame:
    """Distinct user records whose address never appears in the log."""
    cols = ["ip", "browser", "sex", "age"]
    logged = logs.select("ip").distinct()
    return users.select(*cols).distinct().join(logged, "ip", "left_anti").select(*cols)


def traffic_by_day(logs: DataFrame, first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """Requests, bytes, null sizes and distinct addresses per day.

    With a day range the filter is on the partition column, so a
    day-partitioned table reads only those folders.
    """
    df = logs
    if first_day is not None:
        df = df.where(F.col("day") >= first_day)
    if last_day is not None:
        df = df.where(F.col("day") <= last_day)
    return df.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(F.col("size").cast("bigint")), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(F.col("size").isNull()).alias("null_sizes"),
        F.count_distinct("ip").alias("visitors"),
    )


def restamp_day(logs: DataFrame, old_day: int, new_day: int | None = None) -> DataFrame:
    """Replace one day key by another (by default the run date)."""
    target = F.lit(new_day) if new_day is not None else F.date_format(F.current_date(), "yyyyMMdd").cast("int")
    cols = [F.when(F.col("day") == old_day, target).otherwise(F.col("day")).alias("day") if c == "day" else F.col(c)
            for c in logs.columns]
    return logs.select(*cols)


def request_time_parts(lines: DataFrame) -> DataFrame:
    """Day key, timestamp and hour of each fitting user-log line."""
    from loglens.sources.ingest import parse_user_logs, user_stamp
    from loglens.functions.patterns import USER_STAMP_FORMAT

    p = parse_user_logs(lines).where("fits")
    stamp = user_stamp(p)
    ts = F.when(stamp.rlike(r"^\d{14}$"), F.try_to_timestamp(stamp, F.lit(USER_STAMP_FORMAT)))
    ts_ntz = F.when(ts.isNotNull(), F.to_timestamp_ntz(stamp, F.lit(USER_STAMP_FORMAT)))
    return p.select(
        "line_id", "day", ts_ntz.alias("ts"),
        F.when(ts.isNotNull(), F.substring(stamp, 9, 2).cast("int")).alias("hour"),
    )


def preview(df: DataFrame, n: int = 10, per: list[str] | None = None, order: list[str] | None = None) -> DataFrame:
    """Up to n rows overall, or up to n rows of every ``per`` group.

    Per group, a row_number filter is planned as a WindowGroupLimit that keeps
    at most n rows per group in every task before the shuffle.  ``order``
    (a unique column list) makes the chosen rows reproducible.
    """
    if not per:
        return (df.orderBy(*order) if order else df).limit(n)
    w = Window.partitionBy(*per).orderBy(*(order or per))
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= n).drop("_n")


def preview_per_day(logs: DataFrame, n: int = 10) -> DataFrame:
    """Up to n rows of every day.

    A row_number filter per day is planned as a WindowGroupLimit, which keeps
    at most n rows per day in every task before the shuffle.
    """
    return preview(logs.select("line_id", "day", "ip", "request"), n, per=["day"], order=["line_id"])


def replace_first(line: Column, old: str, new: str) -> Column:
    """Replace the first occurrence of ``old`` in a string column."""
    pos = F.instr(line, old)
    return F.when(pos > 0, F.overlay(line, F.lit(new), pos, F.lit(len(old)))).otherwise(line)


LOG_TEXT_COLUMNS = ["ip", "day", "request", "size", "response_code", "info"]


def render_row(cols: list[str]) -> Column:
    """A row as tab-separated text, integers in decimal and NULL as \\N."""
    return F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in cols])


def replace_first_in_row(logs: DataFrame, old: str = "Safari", new: str = "Chrome") -> DataFrame:
    """Render each log row as text, replace the first ``old`` and read it back.

    Built-in form of the row rewrite: ``instr`` and ``overlay`` on the
    rendered line, then ``split`` back into typed columns.
    """
    line = replace_first(render_row(LOG_TEXT_COLUMNS), old, new)
    parts = F.split(line, "\t", len(LOG_TEXT_COLUMNS))
    types = dict(logs.select(*LOG_TEXT_COLUMNS).dtypes)

    def field(i: int, name: str) -> Column:
        v = F.get(parts, i)
        v = F.when(v != "\\N", v)
        return (v.try_cast(types[name]) if types[name] != "string" else v).alias(name)

    return logs.select("line_id", *[field(i, c) for i, c in enumerate(LOG_TEXT_COLUMNS)])
