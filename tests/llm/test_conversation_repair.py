"""Conversation repair against a search of all edits.  The chats are made up for these tests."""

import hashlib
import heapq
import random
import re

import pytest

from loglens.llm.conversation_repair import ASSISTANT, SYSTEM, USER, apply_repairs, cheapest_edits, digest_conversations, find_repairs


def all_edits(rows):
    """Cheapest edits of (initial, fault) rows: every sequence is tried by cost, then letters."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, i, roles = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if i < len(rows):
            initial, fault = rows[i]
            more = 3 * (fault == 3)
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, roles))
            if fault in (0, 3):
                heapq.heappush(heap, (cost + more, audit + "K", i + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(heap, (cost + 3 + more, audit + "R", i + 1, roles + role))
        for role in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", i, roles + role))


def state_machine_costs(codes):
    """Least cost by rows and role states, for conversations too long to try everything."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    costs = {"": 0}

    def insertions():
        for _ in range(3):
            for role, cost in list(costs.items()):
                costs[follows[role]] = min(costs.get(follows[role], 10**9), cost + 3)

    for code in codes:
        insertions()
        role, fault, after = " sua"[code & 3], code >> 2, {}
        for state, cost in costs.items():
            steps = [(state, 4)]
            if fault in (0, 3):
                steps.append((follows[state], 3 + fault))
                if role == follows[state] or (role == "s" and state == ""):
                    steps.append((role, fault))
            for to, more in steps:
                after[to] = min(after.get(to, 10**9), cost + more)
        costs = after
    insertions()
    return min(costs.get("", 10**9), costs.get("a", 10**9))


def test_short_conversations_equal_a_search_of_all_edits():
    draw = random.Random(3)
    for _ in range(250):
        rows = [(draw.choice("ssuuuaaa "), draw.choice([0, 0, 0, 0, 1, 2, 3])) for _ in range(draw.randint(1, 4))]
        assert cheapest_edits(bytes(" sua".index(r) + 4 * f for r, f in rows)) == all_edits(rows), rows


def test_long_conversations_cost_the_least(monkeypatch):
    draw = random.Random(4)
    for n in (64, 65, 500, 3000):
        codes = bytes(draw.choice([USER, ASSISTANT, ASSISTANT, USER, SYSTEM, USER + 12, ASSISTANT + 8]) for _ in range(n))
        cost, audit = cheapest_edits(codes)
        assert cost == state_machine_costs(codes)
        assert sum(c != "I" for c in audit) == n
    codes = bytes(draw.choice([USER, ASSISTANT, SYSTEM, USER + 12, 0]) for _ in range(40))
    whole = cheapest_edits(codes)
    for rows in (1, 2, 5, 13):
        monkeypatch.setattr("loglens.llm.conversation_repair.BLOCK_ROWS", rows)
        assert cheapest_edits(codes) == whole


@pytest.mark.parametrize("partitions", [1, 5])
def test_rows_are_repaired_and_reported(spark, partitions):
    chats = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Hello.")],
        2: [(3, "user", "One."), (1, "user", "One."), (7, "user", "and"), (None, "tool", "x.")],
        3: [(0, "user", None), (0, None, ""), (0, "user", "Why?")],
        4: [(0, "assistant", "Done.\n")],
        None: [(0, "user", "A?"), (1, "assistant", "B!")],
    }
    rows = [(c, t, r, x, 0) for c, chat in chats.items() for t, r, x in chat]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, code int").repartition(partitions)
    report = find_repairs(turns)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (4, 0, 1, 1, 3, 14, "DKDR"),
        3: (0, 2, 0, 0, 2, 11, "DKDI"),
        4: (0, 0, 0, 0, 0, 3, "IK"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = apply_repairs(turns, report)
    by_chat = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        by_chat.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert by_chat[1] == ["system:Be kind.", "user:Hi?", "assistant:Hello."]
    assert by_chat[4] == ["user:", "assistant:Done.\n"]
    for lines in by_chat.values():
        assert re.fullmatch("s?(ua)+", "".join(line[0] for line in lines))
    digests = {r.conv_id: r.sha256 for r in digest_conversations(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(lines).encode()).hexdigest() for c, lines in by_chat.items()}
    assert find_repairs(turns.limit(0)).count() == 0
