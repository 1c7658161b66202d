"""Message-log (topic) jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import topics as M
from loglens.plans import common as C
from loglens.session import new_work_dir


def topic_end_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return M.end_offsets(C.lines(spark, folder, "topic_messages"))


TOPIC_END_OFFSETS_SQL = """
SELECT partition_id, max(msg_offset) + 1 AS end_offset, count(*) AS messages FROM topic_messages GROUP BY partition_id
"""


def read_topic_partition(spark: SparkSession, folder: str, partition: int = 0,
                         start: int | str = "earliest") -> DataFrame:
    return M.read_partition(C.lines(spark, folder, "topic_messages"), partition, start)


READ_TOPIC_PARTITION_SQL = """
SELECT msg_offset, msg_key, value, produced_at, row_number() OVER (ORDER BY msg_offset) AS seq
FROM topic_messages WHERE partition_id = 0
"""


def write_topic(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Append every user-log line to a six-partition message log; returns the log."""
    path = output or new_work_dir(spark, "topic")
    M.append_messages(C.lines(spark, folder, "user_log_lines"), path, partitions=6)
    return M.read_log(spark, path)
