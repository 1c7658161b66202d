"""Visits: sessions of the access log, ways through the pages, busiest moments, returning visitors, profiles and audiences."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.patterns import ACCESS_TIME_FORMAT

VISITOR = ["ip", "user_agent"]


def wall_seconds(time: Column) -> Column:
    """Seconds since 1970 of a wall-clock time, without any time zone."""
    days = F.datediff(time, F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def visitor_sessions(access: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit of an (ip, user_agent) pair.

    A visit ends when more than ``gap_minutes`` pass without a request.  Requests
    of one visitor in the same slot of that length always belong together, so each
    task first reduces its rows to one per visitor and slot.  Only those slots are
    put in order, and a visitor with a third of all rows has no more of them than
    the log has half hours.
    """
    gap = gap_minutes * 60
    time = F.to_timestamp_ntz("timestamp", F.lit(ACCESS_TIME_FORMAT))
    rows = access.where(F.col("hour").isNotNull()).select(*VISITOR, "line_id", "bytes", "request_url", time.alias("time"))
    first = F.struct("time", "line_id")
    slots = rows.groupBy(*VISITOR, F.floor(wall_seconds(F.col("time")) / gap).alias("slot")).agg(
        F.min("time").alias("start"), F.max("time").alias("end"),
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
        F.min_by("request_url", first).alias("entry_url"), F.max_by("request_url", first).alias("exit_url"))
    in_order = Window.partitionBy(*VISITOR).orderBy("slot")
    idle = wall_seconds(F.col("start")) - wall_seconds(F.lag("end").over(in_order))
    slots = slots.withColumn("new", F.when(idle > gap, 1).otherwise(0))
    slots = slots.withColumn("session", F.sum("new").over(in_order))
    return slots.groupBy(*VISITOR, "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("requests").alias("requests"), F.sum("bytes").cast("bigint").alias("bytes"),
        F.min_by("entry_url", "slot").alias("entry_url"), F.max_by("exit_url", "slot").alias("exit_url"),
    ).drop("session")


def page_transitions(access: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How often visitors go from each page to each next page of the same visit, or leave (null).

    Visits are those of ``visitor_sessions``.  Requests without a page keep a visit
    going but are skipped.  Rows are put in order within one visitor's minute, so a
    busy visitor is spread over many tasks; a minute's last page is then followed by
    the first one of the visit's later minutes.  The minutes are summed up from the
    rows put in order, so the log is read and shuffled once for both.
    """
    time = F.to_timestamp_ntz("timestamp", F.lit(ACCESS_TIME_FORMAT))
    rows = access.where(F.col("hour").isNotNull()).select(*VISITOR, "line_id", F.col("request_url").alias("page"), time.alias("time"))
    rows = rows.withColumn("minute", F.floor(wall_seconds(F.col("time")) / 60))
    rows = rows.withColumn("next", F.expr(
        "lead(page) IGNORE NULLS OVER (PARTITION BY ip, user_agent, minute ORDER BY time, line_id)"))
    moves = rows.where("page is not null and next is not null").groupBy(*VISITOR, "page", "next").agg(F.count(F.lit(1)).alias("n"))

    at = F.when(F.col("page").isNotNull(), F.struct("time", "line_id"))
    minutes = rows.groupBy(*VISITOR, "minute").agg(
        F.min("time").alias("start"), F.max("time").alias("end"), F.min_by("page", at).alias("first"),
        F.max(F.when(F.col("next").isNull(), F.col("page"))).alias("page"))
    in_order = Window.partitionBy(*VISITOR).orderBy("start")
    idle = wall_seconds(F.col("start")) - wall_seconds(F.lag("end").over(in_order))
    minutes = minutes.withColumn("new", F.when(idle > gap_minutes * 60, 1).otherwise(0))
    minutes = minutes.withColumn("session", F.sum("new").over(in_order)).withColumn("next", F.expr(
        "lead(first) IGNORE NULLS OVER (PARTITION BY ip, user_agent, session ORDER BY start)"))
    moves = moves.unionByName(minutes.where("page is not null").select(*VISITOR, "page", "next", F.lit(1).cast("bigint").alias("n")))

    made = moves.groupBy("page", "next", *VISITOR).agg(F.sum("n").alias("n"))
    found = made.groupBy("page", "next").agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("visitors"))
    total = made.groupBy("page").agg(F.sum("n").alias("total"))
    return found.join(total, "page").select(
        F.col("page").alias("from_url"), F.col("next").alias("to_url"), "transitions", "visitors",
        (F.col("transitions") / F.col("total")).alias("share"))


def peak_visits(sessions: DataFrame) -> DataFrame:
    """Visits of each day, and how many were open in its busiest second.

    A visit is open from its first to its last second.  Starts and ends are summed
    per second first, so a day has at most 86,401 rows to add up in order.
    """
    days = F.sequence(F.to_date("session_start"), F.to_date("session_end"))
    open_ = sessions.select("session_start", "session_end", F.explode(days).alias("day"))
    midnight = wall_seconds(F.col("day").cast("timestamp_ntz"))
    start = F.greatest(wall_seconds(F.col("session_start")) - midnight, F.lit(0))
    end = F.least(wall_seconds(F.col("session_end")) - midnight, F.lit(86399))
    changes = open_.select("day", F.inline(F.array(
        F.struct(start.alias("second"), F.lit(1).alias("more"), F.lit(1).alias("visit")),
        F.struct((end + 1).alias("second"), F.lit(-1).alias("more"), F.lit(0).alias("visit")))))
    changes = changes.groupBy("day", "second").agg(F.sum("more").alias("more"), F.sum("visit").alias("visits"))
    running = changes.withColumn("open", F.sum("more").over(Window.partitionBy("day").orderBy("second")))
    found = running.groupBy("day").agg(F.sum("visits").alias("visits"), F.max("open").alias("peak"),
                                       F.min(F.struct(-F.col("open"), F.col("second").alias("second"))).alias("busiest"))
    moment = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("busiest.second"))
    return found.select("day", "visits", "peak", moment.alias("peak_at"))


def visitor_retention(logs: DataFrame) -> DataFrame:
    """How many of the visitors first seen on a day come back on each later day.

    Each address is reduced to the set of its days, which holds its first day as
    well, so the log is shuffled once and repeated requests cost nothing.
    Days that are no calendar dates are dropped.
    """
    date = F.try_to_date(F.lpad(F.col("day").cast("string"), 8, "0"), "yyyyMMdd")
    days = logs.select("ip", date.alias("date")).where(F.year("date") >= 1)
    visitors = days.groupBy("ip").agg(F.collect_set("date").alias("dates")).withColumn("first", F.array_min("dates"))
    seen = visitors.select("first", F.explode("dates").alias("date")).groupBy("first", F.datediff("date", "first").alias("days_later"))
    found = seen.agg(F.count(F.lit(1)).alias("visitors"))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first"))
    return found.withColumn("cohort", cohort).select(
        F.date_format("first", "yyyyMMdd").cast("int").alias("first_day"), "days_later", "cohort", "visitors",
        (F.col("visitors") / F.col("cohort")).alias("share"))


def visitor_profiles(logs: DataFrame, users: DataFrame, regions: DataFrame) -> DataFrame:
    """Traffic, active days and usual agent of each logged address, with its latest user record and region.

    Each table is reduced to one row per address before the joins, so an
    address listed twice still gives one row.
    """
    traffic = logs.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.size(F.collect_set("day")).cast("bigint").alias("active_days"), F.mode("info", True).alias("top_info"))
    user = users.groupBy("ip").agg(F.max_by(F.struct("browser", "sex", "age"), "line_id").alias("user"))
    region = regions.groupBy("ip").agg(F.max_by("region", "line_id").alias("region"))
    return traffic.join(user, "ip", "left").join(region, "ip", "left").select(*traffic.columns, "user.*", "region")


def site_audience(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Requests, visitors, their sex and median age per requested site; null for requests without one.

    A site is the host of an http or https address, A-Z lower-cased.  Each visitor
    counts once per site, with the latest user record of its address.  The log is
    reduced to (site, address) pairs before the join, and ages to their counts
    before a site's rows meet.
    """
    site = F.regexp_extract("request", "(?i)^https?://([^/?#]*)", 1)
    site = F.when(F.col("request").rlike("(?i)^https?://"), F.translate(site, ascii_uppercase, ascii_lowercase))
    visitors = logs.groupBy(site.alias("site"), "ip").agg(F.count(F.lit(1)).alias("requests"))
    user = users.groupBy("ip").agg(F.max_by(F.struct("sex", "age"), "line_id").alias("user")).select("ip", "user.*")
    return visitors.join(user, "ip", "left").groupBy("site").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("sex") == "male").alias("male"), F.count_if(F.col("sex") == "female").alias("female"),
        F.median("age").alias("median_age"))
