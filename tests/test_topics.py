"""Message-log laws: consecutive offsets per partition in line order, equal
keys share a partition, and a rerun appends nothing twice."""

from collections import defaultdict

from conftest import SF
from loglens.operators import topics as M
from loglens.plans.common import lines
from loglens.session import new_work_dir


def test_append_messages_laws(spark):
    src = lines(spark, SF, "user_log_lines")
    path = new_work_dir(spark, "topic_test")
    M.append_messages(src.where("line_id % 2 = 0"), path)
    M.append_messages(src, path)
    M.append_messages(src, path)
    log = M.read_log(spark, path).collect()
    assert len(log) == src.count() == len({r["line_id"] for r in log})
    by_part = defaultdict(list)
    key_part = {}
    for r in log:
        by_part[r["partition_id"]].append((r["msg_offset"], r["line_id"]))
        assert key_part.setdefault(r["msg_key"], r["partition_id"]) == r["partition_id"]
        assert r["msg_key"] == r["value"].split("\t", 1)[0]
    assert set(by_part) <= set(range(6))
    for rows in by_part.values():
        rows.sort()
        assert [o for o, _ in rows] == list(range(len(rows)))


def test_read_partition_from_offset(spark):
    msgs = lines(spark, SF, "topic_messages")
    start = 100
    got = M.read_partition(msgs, 1, start).collect()
    want = sorted(r["msg_offset"] for r in msgs.where("partition_id = 1 AND msg_offset >= 100").collect())
    assert [r["msg_offset"] for r in got] == want
    assert [r["seq"] for r in sorted(got, key=lambda r: r["msg_offset"])] == list(range(1, len(want) + 1))
    assert M.read_partition(msgs, 1, "latest").count() == 0
