"""Visits and visitors on small logs with their edges: exact gaps, midnight, month ends."""

import datetime

from loglens.operators import visits as V
from loglens.operators.text import article_keywords

ACCESS = "line_id bigint, ip string, user_agent string, timestamp string, hour bigint, bytes bigint, request_url string"


def test_sessions_end_after_more_than_half_an_hour(spark):
    times = ["31/Mar/2026:23:29:59", "31/Mar/2026:23:59:59", "01/Apr/2026:00:29:59", "01/Apr/2026:01:00:00", "01/Apr/2026:01:00:00"]
    rows = [(i, "1.1.1.1", "a", t, int(t[12:14]), i or None, f"/{i}" if i != 4 else None) for i, t in enumerate(times)]
    rows += [(9, "1.1.1.1", "b", times[0], 23, None, None), (10, "1.1.1.1", "a", "nonsense", None, 5, "/x")]
    sessions = V.visitor_sessions(spark.createDataFrame(rows, ACCESS).repartition(5))
    at = [datetime.datetime.strptime(t, "%d/%b/%Y:%H:%M:%S") for t in times]
    assert sorted(map(tuple, sessions.collect()), key=str) == sorted([
        ("1.1.1.1", "a", at[0], at[2], 3, 3, "/0", "/2"),
        ("1.1.1.1", "a", at[3], at[4], 2, 7, "/3", None),
        ("1.1.1.1", "b", at[0], at[0], 1, 0, None, None)], key=str)
    day = datetime.date
    assert sorted(map(tuple, V.peak_visits(sessions).collect())) == [
        (day(2026, 3, 31), 2, 2, at[0]), (day(2026, 4, 1), 2, 1, datetime.datetime(2026, 4, 1))]


def test_a_busy_visitor_is_reduced_before_the_shuffle(spark):
    rows = spark.range(200_000, numPartitions=8).selectExpr(
        "id line_id", "'1.1.1.1' ip", "'a' user_agent", "date_format(timestamp_seconds(1772323200 + id div 10), 'dd/MMM/yyyy:HH:mm:ss') timestamp",
        "0L hour", "1L bytes", "'/' request_url")
    sessions = V.visitor_sessions(rows)
    plan = sessions._jdf.queryExecution().executedPlan().toString()
    first_exchange = plan.rindex("Exchange")
    assert "partial_min" in plan[first_exchange:]
    assert [r.requests for r in sessions.collect()] == [200_000]


def test_retention_counts_calendar_days(spark):
    days = {"a": [20260228, 20260301, 20260301], "b": [20260228], "c": [20251231, 20260101], "d": [20260230, 0, 20260301]}
    logs = spark.createDataFrame([(ip, d) for ip, ds in days.items() for d in ds], "ip string, day int")
    assert sorted(map(tuple, V.visitor_retention(logs).collect())) == [
        (20251231, 0, 1, 1, 1.0), (20251231, 1, 1, 1, 1.0), (20260228, 0, 2, 2, 1.0), (20260228, 1, 2, 1, 0.5), (20260301, 0, 1, 1, 1.0)]


def test_keywords_split_a_word_of_every_article(spark):
    articles = spark.createDataFrame([(i, f"a{i}", f"Common common word{i % 50} it {'odd' if i else ''}") for i in range(400)],
                                     "line_id bigint, article_id string, text string")
    found = article_keywords(articles, k=1, partitions=50)
    assert {(r.line_id, r.word, r.articles, r.occurrences) for r in found.collect()} == {(i, f"word{i % 50}", 8, 1) for i in range(400)}
    assert article_keywords(articles.limit(0)).count() == 0


def test_transitions_skip_requests_without_a_page_but_keep_the_visit(spark):
    times = ["10:00:00", "10:00:00", "10:00:30", "10:29:00", "10:58:00", "11:40:00"]
    pages = ["/a", "/b", "/b", None, "/a", "/a"]
    rows = [(i, "1.1.1.1", "x", f"01/Mar/2026:{t}", 10, 1, p) for i, (t, p) in enumerate(zip(times, pages))]
    found = V.page_transitions(spark.createDataFrame([*rows, (9, "1.1.1.1", "y", "01/Mar/2026:10:00:00", 10, 1, "/a")], ACCESS).repartition(4))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("/a", "/b", 1, 1, 0.25), ("/b", "/b", 1, 1, 0.5), ("/b", "/a", 1, 1, 0.5), ("/a", None, 3, 2, 0.75)], key=str)


def test_transitions_read_the_log_once(spark):
    rows = [(i, f"1.1.1.{i % 3}", "x", f"01/Mar/2026:10:00:{i:02}", 10, 1, f"/{i % 4}") for i in range(60)]
    found = V.page_transitions(spark.createDataFrame(rows, ACCESS))
    assert sum(r.transitions for r in found.collect()) == 60
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("Scan ExistingRDD") == 1


def test_transitions_of_repeated_lines_and_unnamed_visitors(spark):
    line = (1, None, None, "01/Mar/2026:10:00:00", 10, 1, "/a")
    rows = [line, line, (2, None, None, "01/Mar/2026:10:05:00", 10, 1, ""), (3, "1.1.1.1", None, "01/Mar/2026:10:05:00", 10, 1, None),
            (4, None, None, None, None, 1, "/b")]
    found = V.page_transitions(spark.createDataFrame(rows, ACCESS).repartition(3))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([("/a", "/a", 1, 1, 0.5), ("/a", "", 1, 1, 0.5), ("", None, 1, 1, 1.0)], key=str)
    assert V.page_transitions(spark.createDataFrame([], ACCESS)).count() == 0


def test_audience_counts_each_visitor_once_per_site(spark):
    logs = spark.createDataFrame([("a", "HTTP://News.Example/x"), ("a", "http://news.example?q"), ("b", "https://news.example"), ("b", "/local"),
                                  ("c", "http:///nowhere")], "ip string, request string")
    users = spark.createDataFrame([(1, "a", "male", 20), (2, "a", "female", 31), (3, "b", "male", 40), (4, "c", "Male", None)],
                                  "line_id bigint, ip string, sex string, age int")
    assert sorted(map(tuple, V.site_audience(logs, users).collect()), key=str) == sorted([
        ("news.example", 3, 2, 1, 1, 35.5), (None, 1, 1, 1, 0, 40.0), ("", 1, 1, 0, 0, None)], key=str)
