"""Ingest: raw text lines to typed tables, with non-fitting lines set aside.

Each ``parse_*`` function is lazy and adds a boolean ``fits`` column plus the
typed fields (NULL where the line does not fit).  ``parsed`` keeps the rows
that fit, ``rejected`` the rest.  Each line is matched once: a single
``regexp_replace`` yields all of its groups, which ``split`` cuts apart; all
of it is built-in expressions inside whole-stage code generation, and a bad
line never raises: every cast is a ``try_cast``.

``write_ingest`` writes parsed rows and quarantined lines in ONE pass over
the input into one folder laid out as ``kind=parsed`` / ``kind=rejected <file>``, so
the raw lines are read once; counters can be observed on that same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from loglens.functions import patterns as P
from loglens.functions.text import strip_unicode
from loglens.session import path_exists

LOG_COLUMNS = ["line_id", "ip", "day", "request", "size", "response_code", "info"]
USER_COLUMNS = ["line_id", "ip", "browser", "sex", "age"]
REGION_COLUMNS = ["line_id", "ip", "region"]
SUBNET_COLUMNS = ["line_id", "ip", "mask"]
ACCESS_COLUMNS = [
    "line_id", "ip", "timestamp", "request_type", "request_url", "status",
    "bytes", "referer", "user_agent", "hour",
]
ARTICLE_COLUMNS = ["line_id", "batch_file", "article_id", "text"]


def _guard(fits: Column, expr: Column, name: str) -> Column:
    return F.when(fits, expr).alias(name)


# Separator of captured groups in the one-pass parse.  A line that already
# holds it takes the slower per-group path.
_SEP = "\u0000"


def _groups(pattern: str, n: int, prefix: bool = False) -> Column:
    """array<string> of the n groups of a matching line, NULL otherwise.

    One ``regexp_replace`` rewrites a matching line to its groups joined by
    NUL and ``split`` cuts them apart, so the pattern runs once per line
    instead of once per field.
    """
    v = F.col("value")
    plain = F.instr(v, _SEP) == 0
    whole = pattern + "(?s:.*)" if prefix else pattern
    joined = F.regexp_replace(v, whole, _SEP.join(f"${i}" for i in range(1, n + 1)))
    return F.when(plain & (F.instr(joined, _SEP) > 0), F.split(joined, _SEP)).when(
        ~plain & v.rlike(pattern), F.array(*[F.regexp_extract(v, pattern, i) for i in range(1, n + 1)])
    )


def _staged(lines: DataFrame, keep: list[str], pattern: str, n: int, prefix: bool = False) -> DataFrame:
    """The lines with their groups in ``_g``.

    The one-element generator keeps later filters on the fields above the
    match; otherwise Catalyst would push them below it and rerun the pattern.
    """
    return lines.select(*keep, F.explode(F.array(_groups(pattern, n, prefix))).alias("_g"))


def _g(i: int) -> Column:
    return F.get(F.col("_g"), i - 1)


def ingest_regex(lines: DataFrame, pattern: str, columns: list[tuple[str, str]],
                 keep: list[str] | None = None) -> DataFrame:
    """Turn raw lines into a table with a layout of your own.

    ``pattern`` is a Java regular expression that must match the whole
    value; group i fills column i of ``columns`` (name, Spark SQL type), cast
    with ``try_cast``, and columns beyond the pattern's groups are NULL.
    Adds ``fits``; use ``parsed`` and ``rejected`` to split the result.
    """
    jvm = lines.sparkSession.sparkContext._jvm
    groups = min(len(columns), jvm.java.util.regex.Pattern.compile(pattern).matcher("").groupCount())
    keep = keep if keep is not None else [c for c in lines.columns if c != "value"]
    st = _staged(lines, [*keep, "value"], pattern, max(groups, 1))
    cols = []
    for i, (name, dtype) in enumerate(columns, start=1):
        v = _g(i) if i <= groups else F.lit(None).cast("string")
        cols.append((v if dtype == "string" else v.try_cast(dtype)).alias(name))
    return st.select(*keep, "value", F.col("_g").isNotNull().alias("fits"), *cols)


def parse_user_logs(lines: DataFrame) -> DataFrame:
    """User request log: ``ip\\t\\t\\tstamp\\trequest\\tsize\\tcode\\tagent``.

    ``day`` is the first 8 digits of the stamp (not the file's day), ``size``
    is NULL above the int range, ``info`` is the agent's first token.
    """
    st = _staged(lines, ["line_id", "file_name", "value"], P.USER_LOG, 6)
    return st.select(
        "line_id", "file_name", "value", F.col("_g").isNotNull().alias("fits"),
        _g(1).alias("ip"),
        _g(2).try_cast("int").alias("day"),
        _g(3).alias("request"),
        _g(4).try_cast("int").alias("size"),
        _g(5).try_cast("int").alias("response_code"),
        _g(6).alias("info"),
    )


def user_stamp(lines: DataFrame) -> Column:
    """The raw stamp field of a user log line (after the three tabs)."""
    return F.get(F.split(F.col("value"), "\t", 8), 3)


def parse_visitors(lines: DataFrame) -> DataFrame:
    """User file: ``ip\\tbrowser\\tsex\\tage[anything]``; values verbatim."""
    st = _staged(lines, ["line_id", "value"], P.VISITOR, 4)
    return st.select(
        "line_id", "value", F.col("_g").isNotNull().alias("fits"),
        _g(1).alias("ip"), _g(2).alias("browser"), _g(3).alias("sex"), _g(4).try_cast("int").alias("age"),
    )


def parse_ip_regions(lines: DataFrame) -> DataFrame:
    """Address-to-region file; region is the rest of the line, spaces kept."""
    st = _staged(lines, ["line_id", "value"], P.IP_REGION, 2)
    return st.select("line_id", "value", F.col("_g").isNotNull().alias("fits"), _g(1).alias("ip"),
                     _g(2).alias("region"))


def parse_subnets(lines: DataFrame) -> DataFrame:
    """Address and mask file; both kept verbatim, not validated."""
    st = _staged(lines, ["line_id", "value"], P.SUBNET, 2)
    return st.select("line_id", "value", F.col("_g").isNotNull().alias("fits"), _g(1).alias("ip"),
                     _g(2).alias("mask"))


def access_hour(ts: Column) -> Column:
    """Wall-clock hour of an access-log time (offset already removed).

    NULL unless the text reads as dd/MMM/yyyy:HH:mm:ss; the hour is taken from
    the text itself, so the session time zone cannot shift it.
    """
    readable = F.try_to_timestamp(ts, F.lit(P.ACCESS_TIME_FORMAT)).isNotNull()
    return F.when(readable, F.substring_index(F.substring_index(ts, ":", 2), ":", -1).try_cast("bigint"))


def access_date(ts: Column) -> Column:
    """Calendar date of an access-log time (offset already removed)."""
    return F.to_date(F.try_to_timestamp(ts, F.lit(P.ACCESS_TIME_FORMAT)))


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Combined-format access log; a prefix must match, trailing text is ignored."""
    extra = [c for c in ("file_name",) if c in lines.columns]
    st = _staged(lines, ["line_id", *extra, "value"], P.ACCESS_LOG, 9, prefix=True)
    ts = F.substring_index(_g(4), " ", 1)
    req = F.regexp_extract_all(_g(5), F.lit(f"({P.NUWS}+)"), 1)
    raw_bytes = _g(7)
    return st.select(
        "line_id", *extra, "value", F.col("_g").isNotNull().alias("fits"),
        _g(1).alias("ip"),
        ts.alias("timestamp"),
        F.get(req, 0).alias("request_type"),
        F.get(req, 1).alias("request_url"),
        _g(6).alias("status"),
        F.when(raw_bytes.rlike(r"^\d+$"), raw_bytes.try_cast("bigint")).alias("bytes"),
        _g(8).alias("referer"),
        _g(9).alias("user_agent"),
        access_hour(ts).alias("hour"),
    )


def parse_articles(lines: DataFrame) -> DataFrame:
    """Article dump: strip Unicode white space, split at the first tab."""
    s = strip_unicode("value")
    tab = F.instr(s, "\t")
    fits = F.coalesce(tab > 0, F.lit(False))
    return lines.select(
        "line_id", "batch_file", "value", fits.alias("fits"),
        _guard(fits, F.substring_index(s, "\t", 1), "article_id"),
        _guard(fits, F.substr(s, tab + 1), "text"),
    )


def parsed(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.where("fits").select(*columns)


def rejected(df: DataFrame) -> DataFrame:
    keep = [c for c in ("line_id", "file_name", "batch_file", "value") if c in df.columns]
    return df.where(~F.col("fits")).select(*keep)


# Parsers and output columns of each raw source.
SOURCES = {
    "user_log_lines": (parse_user_logs, LOG_COLUMNS),
    "visitor_lines": (parse_visitors, USER_COLUMNS),
    "ip_region_lines": (parse_ip_regions, REGION_COLUMNS),
    "subnet_lines": (parse_subnets, SUBNET_COLUMNS),
    "access_log_lines": (parse_access_log, ACCESS_COLUMNS),
    "article_lines": (parse_articles, ARTICLE_COLUMNS),
}


def logs(lines: DataFrame) -> DataFrame:
    return parsed(parse_user_logs(lines), LOG_COLUMNS)


def users(lines: DataFrame) -> DataFrame:
    return parsed(parse_visitors(lines), USER_COLUMNS)


def regions(lines: DataFrame) -> DataFrame:
    return parsed(parse_ip_regions(lines), REGION_COLUMNS)


def subnets(lines: DataFrame) -> DataFrame:
    return parsed(parse_subnets(lines), SUBNET_COLUMNS)


def access(lines: DataFrame) -> DataFrame:
    return parsed(parse_access_log(lines), ACCESS_COLUMNS)


def articles(lines: DataFrame) -> DataFrame:
    return parsed(parse_articles(lines), ARTICLE_COLUMNS)


def counter_columns(df: DataFrame) -> list[Column]:
    """Aggregates gathered by ``observe`` while the ingest pass runs."""
    cols = [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("fits")).alias("parsed"),
    ]
    zero = F.lit(0).cast("bigint")
    cols.append((F.count_if(F.col("fits") & F.col("size").isNull()) if "size" in df.columns else zero)
                .alias("null_sizes"))
    if "bytes" in df.columns:
        cols.append(F.count_if(F.col("fits") & F.col("bytes").isNull()).alias("null_bytes"))
        cols.append(F.count_if(F.col("fits") & F.col("hour").isNull()).alias("null_hours"))
    else:
        cols += [zero.alias("null_bytes"), zero.alias("null_hours")]
    return cols


def write_ingest(
    df: DataFrame,
    path: str,
    columns: list[str],
    partition_by: tuple[str, ...] = (),
    observation: Observation | None = None,
) -> None:
    """Write parsed rows under ``path/kind=parsed`` and quarantined lines
    under ``path/kind=rejected <file>`` in one pass over the input.

    Partitions are overwritten dynamically: only the partition values present
    in this input are replaced, so re-ingesting some days keeps the others,
    and a rerun gives the same table.  Quarantined lines are laid out by their
    input file, so only those of files ingested again are replaced.
    """
    raw = [c for c in ("file_name", "batch_file", "value") if c in df.columns]
    data = [c for c in columns if c not in partition_by]
    file = next((F.col(c) for c in raw if c != "value"), F.lit(None).cast("string"))
    out = df
    if partition_by:
        # Rows of a partition value come together in files of an even size; adaptive
        # execution splits a value with many rows and merges those with few.
        out = df.withColumn("value", F.when(~F.col("fits"), F.col("value"))).select(
            "fits", *dict.fromkeys([*columns, *raw])).hint("rebalance", "fits", *partition_by)
    if observation is not None:
        out = out.observe(observation, *counter_columns(out))
    out = out.select(
        F.when(F.col("fits"), F.lit("parsed")).otherwise(F.concat_ws(" ", F.lit("rejected"), file)).alias("kind"),
        *[F.col(c) for c in data],
        *[F.when(~F.col("fits"), F.col(c)).alias(f"q_{c}") for c in raw],
        *[F.col(c) for c in partition_by],
    )
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("kind", *partition_by)
        .parquet(path)
    )


# Types of the typed tables' columns; all others are text.
COLUMN_TYPES = {"line_id": "bigint", "day": "int", "size": "int", "response_code": "int", "age": "int",
                "bytes": "bigint", "hour": "bigint"}


def read_ingested(spark, path: str, columns: list[str]) -> DataFrame:
    """The parsed table written by ``write_ingest``, in its column order.

    The columns' types are declared, so a partition value such as the mask 024
    is read as it was written.
    """
    schema = ", ".join(f"`{c}` {COLUMN_TYPES.get(c, 'string')}" for c in columns)
    parsed = f"{path}/kind=parsed"
    if not path_exists(spark, parsed):  # no line fitted
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", parsed).parquet(parsed).select(*columns)


def read_quarantine(spark, path: str) -> DataFrame:
    """Lines set aside by ``write_ingest``: line_id and the raw columns."""
    df = spark.read.parquet(path).where("kind like 'rejected%'")
    raw = [c for c in df.columns if c.startswith("q_")]
    return df.select("line_id", *[F.col(c).alias(c[2:]) for c in raw])

