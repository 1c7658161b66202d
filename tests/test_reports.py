"""Reports without a fixed answer, checked by their laws."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import SF
from loglens.plans import ingest, sampling, weblogs
from loglens.session import new_work_dir
from loglens.sources import sinks


def test_approx_visitors_within_bounds(spark):
    exact = {r["hour"]: r["visitors"] for r in weblogs.visitors_by_hour(spark, SF).collect()}
    approx = {r["hour"]: r["visitors"] for r in weblogs.approx_visitors_by_hour(spark, SF).collect()}
    assert set(exact) == set(approx)
    for h, v in exact.items():
        assert abs(approx[h] - v) <= max(0.05 * v, 2)


def test_preview_per_day_takes_min_n_rows(spark):
    rows = weblogs.preview_per_day(spark, SF).collect()
    per_day = Counter(r["day"] for r in rows)
    sizes = {r["day"]: r["count"] for r in weblogs.traffic_by_day(spark, SF).select("day", F.col("requests")
                                                                                     .alias("count")).collect()}
    assert per_day == {d: min(10, n) for d, n in sizes.items()}
    assert len({r["line_id"] for r in rows}) == len(rows)


def test_sampled_reports(spark):
    full = {r["response_code"]: (r["male"], r["female"]) for r in weblogs.status_by_sex(spark, SF).collect()}
    a = sampling.sampled_status_by_sex(spark, SF, seed=1).collect()
    b = sampling.sampled_status_by_sex(spark, SF, seed=2).collect()
    for r in a:
        assert r["male"] <= full[r["response_code"]][0] and r["female"] <= full[r["response_code"]][1]
    assert sorted(map(tuple, a)) != sorted(map(tuple, b))
    logs = weblogs.traffic_by_day(spark, SF).agg(F.sum("requests")).first()[0]
    kept = sampling.sample_log_lines(spark, SF, percent=10, seed=3)
    n = kept.count()
    assert abs(n - 0.1 * logs) <= 4 * (0.09 * logs) ** 0.5 + 2
    assert sorted(r[0] for r in kept.select("line_id").collect()) == sorted(
        r[0] for r in sampling.sample_log_lines(spark, SF, percent=10, seed=3).select("line_id").collect())


def test_restamp_into_existing_day_moves_rows(spark):
    path = new_work_dir(spark, "logs_restamp_test")
    ingest.ingest_user_logs(spark, SF, path)
    sinks.register_table(spark, "restamp_test", "logs", ingest.TABLES["user_log_lines"][2], f"{path}/kind=parsed",
                         ["day"])
    before = {r["day"]: r["count"] for r in spark.table("restamp_test.logs").groupBy("day").count().collect()}
    rows = spark.table("restamp_test.logs").count()
    sinks.restamp_partition(spark, "restamp_test.logs", "day", 20260310, 20260310)
    assert spark.table("restamp_test.logs").count() == rows
    sinks.restamp_partition(spark, "restamp_test.logs", "day", 20260310, 20260311)
    after = {r["day"]: r["count"] for r in spark.table("restamp_test.logs").groupBy("day").count().collect()}
    assert 20260310 not in after
    assert after[20260311] == before[20260310] + before[20260311]
    assert sum(after.values()) == sum(before.values())


@pytest.mark.parametrize("step", ["SET LOCATION", "DROP PARTITION"])
def test_an_interrupted_restamp_can_run_again(spark, monkeypatch, step):
    path, table = new_work_dir(spark, "logs_restamp_again"), "restamp_test.again"
    ingest.ingest_user_logs(spark, SF, path)
    sinks.register_table(spark, "restamp_test", "again", ingest.TABLES["user_log_lines"][2], f"{path}/kind=parsed", ["day"])
    before = sorted(r[0] for r in spark.table(table).select("line_id").collect())
    run = type(spark).sql

    def fail_once(self, text, *args, **kwargs):
        if step in text:
            monkeypatch.setattr(type(spark), "sql", run)
            raise ConnectionError("lost")
        return run(self, text, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", fail_once)
    with pytest.raises(ConnectionError):
        sinks.restamp_partition(spark, table, "day", 20260310, 20260311)
    sinks.restamp_partition(spark, table, "day", 20260310, 20260311)
    sinks.restamp_partition(spark, table, "day", 20260310, 20260311)
    assert sorted(r[0] for r in spark.table(table).select("line_id").collect()) == before
    assert spark.table(table).where("day = 20260310").isEmpty()


def test_day_range_reads_only_its_partitions(spark):
    path = new_work_dir(spark, "logs_range_test")
    table = ingest.ingest_user_logs(spark, SF, path)
    from loglens.operators.weblogs import traffic_by_day

    df = traffic_by_day(table, 20260305, 20260307)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert sorted(r["day"] for r in df.collect()) == [20260305, 20260306, 20260307]


def test_request_counters_come_from_the_report_pass(spark):
    from loglens.sources.tables import read_table

    out = new_work_dir(spark, "counters")
    row = weblogs.request_counters(spark, SF, output=out).first()
    report = spark.read.parquet(out)
    assert row["requests"] == report.agg(F.sum("requests")).first()[0]
    assert row["unknown_sizes"] == report.agg(F.sum("null_sizes")).first()[0]
    by_code = {r["response_code"]: r["requests"] for r in report.collect()}
    assert row["client_errors"] == sum(n for c, n in by_code.items() if c is not None and 400 <= c <= 499)
    assert row["server_errors"] == sum(n for c, n in by_code.items() if c is not None and 500 <= c <= 599)
    assert read_table(spark, SF, "user_log_lines").count() >= row["requests"]


def test_observe_counts_skips_null_predicates(spark):
    from loglens.operators.counters import observe_counts

    df = spark.createDataFrame([(1,), (None,), (5,), (5,)], "x int")
    observed, obs = observe_counts(df, "t", big=F.col("x") > 2, missing=F.col("x").isNull())
    assert observed.groupBy("x").count().count() == 3
    assert obs.get == {"rows": 4, "big": 2, "missing": 1}


def test_traffic_of_a_day_range_reads_only_its_partitions(spark, tmp_path):
    from loglens.plans import ingest

    stored = str(tmp_path / "logs")
    ingest.ingest_user_logs(spark, SF, stored)
    part = weblogs.traffic_by_day(spark, SF, 20260310, 20260312, stored=stored)
    every = weblogs.traffic_by_day(spark, SF).where("day between 20260310 and 20260312")
    assert part.count() == 3 and sorted(part.collect()) == sorted(every.collect())
    scan = part._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(day" in scan


def test_expert_askers_writes_their_number(spark, tmp_path):
    from loglens.plans import forum

    users = forum.expert_askers(spark, SF, str(tmp_path / "experts"))
    assert [int(r[0]) for r in spark.read.text(str(tmp_path / "experts/total")).collect()] == [users.count()]
