"""Plan shapes: filters and column pruning reach the scan, built-in jobs run
no Python, top-k stays bounded, rank filters are limited before the shuffle."""

from conftest import SF
from loglens.plans import forum, network, text, weblogs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python(spark):
    for job in (weblogs.status_by_sex, weblogs.top_ips, weblogs.visitors_by_hour, text.whitespace_word_count,
                text.clean_word_count, weblogs.requests_by_region, weblogs.bytes_by_ip_and_status,
                network.mean_group_size):
        plan = _plan(job(spark, SF))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(forum.best_answers(spark, SF))
    assert "ReadSchema: struct<post_id:bigint,post_type_id:int,parent_id:bigint,owner_user_id:bigint,score:int>" in plan
    assert "PushedFilters: [IsNotNull(post_type_id), EqualTo(post_type_id,2), IsNotNull(parent_id)]" in plan


def test_top_k_is_bounded(spark):
    df = weblogs.top_ips(spark, SF)
    df.collect()
    assert "TakeOrderedAndProject" in _plan(df)


def test_rank_filters_limit_before_shuffle(spark):
    for job in (weblogs.top_urls_per_day, forum.best_answers, weblogs.preview_per_day):
        df = job(spark, SF)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        partial = [i for i, line in enumerate(plan.splitlines()) if "WindowGroupLimit" in line and "Partial" in line]
        assert partial, plan


def test_joins_pre_aggregate_the_log(spark):
    plan = _plan(weblogs.status_by_sex(spark, SF))
    assert plan.count("HashAggregate") >= 4


def test_graph_levels_shuffle_only_the_frontier(spark):
    from loglens.operators import graph as G
    from loglens.plans.common import lines

    # Made-up edges where source 1 follows most vertices, so it is split over salts.
    hot = spark.createDataFrame([(v, 1) for v in range(2, 300)] + [(3, 2), (4, 3)], "user_id bigint, follower_id bigint")
    cases = [(G.follower_edges(lines(spark, SF, "follower_edges")), None), (G.follower_edges(hot), 4)]
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for edges, partitions in cases:
            e, salts = G._prepared(edges, partitions)
            assert (salts is not None) == (partitions is not None)
            e.count()
            frontier = spark.createDataFrame([(1,), (12,)], "vertex bigint")
            plan = _plan(G._expand(frontier, e, salts)).splitlines()
            scan = next(i for i, line in enumerate(plan) if "InMemoryTableScan" in line)
            sort = max(i for i, line in enumerate(plan[:scan]) if "Sort [src" in line)
            assert any("SortMergeJoin" in line for line in plan[:sort])
            assert not any("Exchange" in line for line in plan[sort:scan])
            e.unpersist()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
