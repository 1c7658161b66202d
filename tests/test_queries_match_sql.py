"""Every job that has a SQL statement of its result matches it in DuckDB,
on the regular tables and on the odd copy (nulls, repeats, repeated keys)."""

import pytest

from conftest import ODD, SF
from helpers import assert_same
from loglens.plans import forum, graph, ingest, keyed, network, text, topics, visits, weblogs

CASES = [
    ("status_by_sex", weblogs.status_by_sex, weblogs.STATUS_BY_SEX_SQL),
    ("browser_popularity", weblogs.browser_popularity, weblogs.BROWSER_POPULARITY_SQL),
    ("bytes_by_status", weblogs.bytes_by_status, weblogs.BYTES_BY_STATUS_SQL),
    ("bytes_by_ip_and_status", weblogs.bytes_by_ip_and_status, weblogs.BYTES_BY_IP_AND_STATUS_SQL),
    ("request_counters", weblogs.request_counters, weblogs.REQUEST_COUNTERS_SQL),
    ("top_ips", weblogs.top_ips, weblogs.TOP_IPS_SQL),
    ("visitors_by_hour", weblogs.visitors_by_hour, weblogs.VISITORS_BY_HOUR_SQL),
    ("status_by_hour", weblogs.status_by_hour, weblogs.STATUS_BY_HOUR_SQL),
    ("traffic_by_ip", weblogs.traffic_by_ip, weblogs.TRAFFIC_BY_IP_SQL),
    ("top_urls_per_day", weblogs.top_urls_per_day, weblogs.TOP_URLS_PER_DAY_SQL),
    ("years_to_hundred", weblogs.years_to_hundred, weblogs.YEARS_TO_HUNDRED_SQL),
    ("requests_by_region", weblogs.requests_by_region, weblogs.REQUESTS_BY_REGION_SQL),
    ("unknown_visitor_requests", weblogs.unknown_visitor_requests, weblogs.UNKNOWN_VISITOR_REQUESTS_SQL),
    ("idle_visitors", weblogs.idle_visitors, weblogs.IDLE_VISITORS_SQL),
    ("traffic_by_day", weblogs.traffic_by_day, weblogs.TRAFFIC_BY_DAY_SQL),
    ("restamp_day", weblogs.restamp_day, weblogs.RESTAMP_DAY_SQL),
    ("request_time_parts", weblogs.request_time_parts, weblogs.REQUEST_TIME_PARTS_SQL),
    ("replace_safari_with_chrome", weblogs.replace_safari_with_chrome, weblogs.REPLACE_SAFARI_WITH_CHROME_SQL),
    ("custom_mean_size", weblogs.custom_mean_size, weblogs.CUSTOM_MEAN_SIZE_SQL),
    ("ingest_user_logs", ingest.ingest_user_logs, ingest.INGEST_USER_LOGS_SQL),
    ("ingest_visitors", ingest.ingest_visitors, ingest.INGEST_VISITORS_SQL),
    ("ingest_ip_regions", ingest.ingest_ip_regions, ingest.INGEST_IP_REGIONS_SQL),
    ("ingest_subnets", ingest.ingest_subnets, ingest.INGEST_SUBNETS_SQL),
    ("ingest_access_log", ingest.ingest_access_log, ingest.INGEST_ACCESS_LOG_SQL),
    ("ingest_articles", ingest.ingest_articles, ingest.INGEST_ARTICLES_SQL),
    ("ingest_line_counters", ingest.ingest_line_counters, ingest.INGEST_LINE_COUNTERS_SQL),
    ("register_log_tables", ingest.register_log_tables, ingest.REGISTER_LOG_TABLES_SQL),
    ("dataset_inventory", ingest.dataset_inventory, ingest.DATASET_INVENTORY_SQL),
    ("export_status_tsv", ingest.export_status_tsv, ingest.EXPORT_STATUS_TSV_SQL),
    ("network_addresses", network.network_addresses, network.NETWORK_ADDRESSES_SQL),
    ("octet_sums", network.octet_sums, network.OCTET_SUMS_SQL),
    ("first_octets", network.first_octets, network.FIRST_OCTETS_SQL),
    ("ip_numbers", network.ip_numbers, network.IP_NUMBERS_SQL),
    ("mask_counts", network.mask_counts, network.MASK_COUNTS_SQL),
    ("mask_summary", network.mask_summary, network.MASK_SUMMARY_SQL),
    ("mean_group_size", network.mean_group_size, network.MEAN_GROUP_SIZE_SQL),
    ("subnet_traffic", network.subnet_traffic, network.SUBNET_TRAFFIC_SQL),
    ("requests_by_containing_network", network.requests_by_containing_network, network.REQUESTS_BY_CONTAINING_NETWORK_SQL),
    ("visitor_sessions", visits.visitor_sessions, visits.VISITOR_SESSIONS_SQL),
    ("peak_visits", visits.peak_visits, visits.PEAK_VISITS_SQL),
    ("visitor_retention", visits.visitor_retention, visits.VISITOR_RETENTION_SQL),
    ("visitor_profiles", visits.visitor_profiles, visits.VISITOR_PROFILES_SQL),
    ("page_transitions", visits.page_transitions, visits.PAGE_TRANSITIONS_SQL),
    ("site_audience", visits.site_audience, visits.SITE_AUDIENCE_SQL),
    ("follow_suggestions", graph.follow_suggestions, graph.FOLLOW_SUGGESTIONS_SQL),
    ("article_index", text.article_index, text.ARTICLE_INDEX_SQL),
    ("article_keywords", text.article_keywords, text.ARTICLE_KEYWORDS_SQL),
    ("repeat_addresses", network.repeat_addresses, network.REPEAT_ADDRESSES_SQL),
    ("explode_octets", network.explode_octets, network.EXPLODE_OCTETS_SQL),
    ("sql_registered_functions", network.sql_registered_functions, network.SQL_REGISTERED_FUNCTIONS_SQL),
    ("word_count", text.word_count, text.WORD_COUNT_SQL),
    ("whitespace_word_count", text.whitespace_word_count, text.WHITESPACE_WORD_COUNT_SQL),
    ("clean_word_count", text.clean_word_count, text.CLEAN_WORD_COUNT_SQL),
    ("content_word_count", text.content_word_count, text.CONTENT_WORD_COUNT_SQL),
    ("document_frequency", text.document_frequency, text.DOCUMENT_FREQUENCY_SQL),
    ("proper_nouns", text.proper_nouns, text.PROPER_NOUNS_SQL),
    ("proper_noun_total", text.proper_noun_total, text.PROPER_NOUN_TOTAL_SQL),
    ("bfs_levels", graph.bfs_levels, graph.BFS_LEVELS_SQL),
    ("upsert_latest", keyed.upsert_latest, keyed.UPSERT_LATEST_SQL),
    ("merge_video_writes", keyed.merge_video_writes, keyed.MERGE_VIDEO_WRITES_SQL),
    ("key_range_scan", keyed.key_range_scan, keyed.KEY_RANGE_SCAN_SQL),
    ("key_history", keyed.key_history, keyed.KEY_HISTORY_SQL),
    ("latest_videos_per_tag", keyed.latest_videos_per_tag, keyed.LATEST_VIDEOS_PER_TAG_SQL),
    ("best_answers", forum.best_answers, forum.BEST_ANSWERS_SQL),
    ("expert_askers", forum.expert_askers, forum.EXPERT_ASKERS_SQL),
    ("topic_end_offsets", topics.topic_end_offsets, topics.TOPIC_END_OFFSETS_SQL),
    ("read_topic_partition", topics.read_topic_partition, topics.READ_TOPIC_PARTITION_SQL),
]


@pytest.mark.parametrize("folder", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, folder, name, job, sql):
    assert_same(job(spark, folder), duck[folder], sql)
