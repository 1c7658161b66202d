"""The cheapest edits that turn a damaged chat into alternating turns.

A sound conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn.  Each row may be kept, given the other role or deleted,
and empty turns may be inserted.  An iterative-deepening A* search finds the edits:
depth first, with edits in the order of their letters, under a cost bound that
grows to the least cost that the last pass could not rule out.  A table keeps, for
every place and role state that failed, what it costs at least.  The first path that
ends in a sound conversation is the answer: the cheapest, and of equally cheap ones
the first by letters.

Long conversations are searched in blocks of rows, from the last block to the
first, each with the known costs of what follows as its goal.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, CHANGE, INSERT, TRUNCATED = 4, 3, 3, 3
BLOCK_ROWS = 64
WHITE_SPACE = " \t\n\x0b\f\r"

# Role states: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = (None, "system", "user", "assistant")
SOUND_END = (0, math.inf, math.inf, 0)

_REPORT = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
_ROWS = "conv_id bigint, place bigint, edit string, role string, text string"


class _Search:
    """The cheapest edits of some rows from a role state to the costs of what follows.

    A row's code is its role's state number plus 4 times its fault: 1 blank,
    2 duplicate, 3 truncated.  Rows before ``last`` blocks end in no insertion,
    which the next block can make as well.
    """

    def __init__(self, codes: bytes, after: tuple[float, ...], last: bool):
        self.codes, self.after, self.last = codes, after, last
        least = [min(after)]
        for code in reversed(codes):
            least.append(least[-1] + (0, DELETE, DELETE, TRUNCATED)[code >> 2])
        self.least = least[::-1]
        self.failed: dict[tuple[int, int], float] = {}

    def _edits(self, i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """(letter, cost, next row, next state) of every possible edit, by letter."""
        if i == len(self.codes):
            if self.last:
                yield "I", INSERT, i, NEXT[state]
            return
        role, fault = self.codes[i] & 3, self.codes[i] >> 2
        more = TRUNCATED if fault == 3 else 0
        yield "D", DELETE, i + 1, state
        yield "I", INSERT, i, NEXT[state]
        if fault in (0, 3):
            if role and (role == NEXT[state] or (role == SYSTEM and state == START)):
                yield "K", more, i + 1, role
            yield "R", CHANGE + more, i + 1, NEXT[state]

    def _deepen(self, i: int, state: int, budget: float) -> tuple[str | None, float]:
        """The first path within ``budget``, or None and what the rest costs at least."""
        if i == len(self.codes) and self.after[state] <= budget:
            return "", self.after[state]
        known = self.failed.get((i, state), self.least[i])
        if known > budget:
            return None, known
        least = self.after[state] if i == len(self.codes) else math.inf
        for letter, cost, row, to in self._edits(i, state):
            path, rest = self._deepen(row, to, budget - cost)
            if path is not None:
                return letter + path, cost + rest
            least = min(least, cost + rest)
        self.failed[i, state] = least
        return None, least

    def from_state(self, state: int) -> tuple[float, str]:
        path, bound = None, self.least[0]
        while path is None and bound < math.inf:
            path, bound = self._deepen(0, state, bound)
        return bound, path or ""


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a whole conversation."""
    starts = range(0, max(len(codes), 1), BLOCK_ROWS)
    after, blocks = SOUND_END, []
    for start in reversed(starts):
        search = _Search(codes[start : start + BLOCK_ROWS], after, start == starts[-1])
        found = [search.from_state(state) for state in (range(4) if start else [START])]
        after = tuple(cost for cost, _ in found)
        blocks.append([path for _, path in found])
    audit, state, at = [], START, 0
    for paths in reversed(blocks):
        path = paths[state]
        audit.append(path)
        for letter in path:
            if letter in "IR":
                state = NEXT[state]
            elif letter == "K":
                state = codes[at] & 3
            at += letter != "I"
    return int(after[START]), "".join(audit)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Each conversation's rows in order, in one or more batches; the flag marks its first one."""
    last: object = batches
    for batch in batches:
        ids = batch.column("conv_id")
        keys, given = ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(given.astype(np.int8)) != 0)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
            if start < end:
                key = (given[start], keys[start])
                yield key != last, batch.slice(start, end - start)
                last = key


def _report(conv_id: int | None, codes: bytes, turns: np.ndarray) -> tuple:
    roles, faults = np.frombuffer(codes, np.uint8) & 3, np.frombuffer(codes, np.uint8) >> 2
    pairs = roles[:-1] * 4 + roles[1:]
    sound = (pairs == 4 * SYSTEM + USER) | (pairs == 4 * USER + ASSISTANT) | (pairs == 4 * ASSISTANT + USER)
    gaps = int(turns[-1] - turns[0]) - int(np.count_nonzero(np.diff(turns))) if len(turns) else 0
    counts = np.bincount(faults, minlength=4).tolist()
    return conv_id, gaps, *counts[1:], int(np.count_nonzero(~sound)), *cheapest_edits(codes)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64()] * 7 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    rows: list[tuple] = []
    conv_id, codes, turns = None, bytearray(), []
    for new, part in _parts(batches):
        if new and codes:
            rows.append(_report(conv_id, bytes(codes), np.concatenate(turns)))
            codes, turns = bytearray(), []
            if len(rows) == 5_000:
                yield packed(rows)
                rows = []
        conv_id = part.column("conv_id")[0].as_py()
        codes += part.column("code").to_numpy().tobytes()
        turns.append(part.column("turn").drop_null().to_numpy())
    if codes:
        yield packed([*rows, _report(conv_id, bytes(codes), np.concatenate(turns))])


def _ordered(turns: DataFrame) -> DataFrame:
    """Typed columns without nulls in role and text, and a digest of the text to order equal turns by."""
    turns = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                         F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    return turns.withColumn("digest", F.md5(F.col("text").cast("binary")))


def find_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and the cheapest edits that mend it.

    ``turns`` has columns conv_id, turn, role and text; others are ignored.  A
    conversation's rows are taken by turn, nulls first; equal turns by role and
    then by a digest of the text.  A null role or text is one space, and rows
    without conv_id form one conversation.  Returns a row per conversation:

    - gaps: turn numbers missing between the first and the last,
    - blank, duplicate, truncated: rows by their first fault.  They have no text,
      repeat an earlier row's role and text, or end in none of . ! ?
    - illegal: neighbours other than system-user, user-assistant, assistant-user,
      by the first letters of their roles,
    - cost, audit: the edits' total cost and letters, in order: Keep, Rerole (3),
      Delete (4, a must for blank and duplicate rows), Insert an empty turn (3);
      a truncated row that stays costs 3 more.

    A conversation passes through one task as a stream that keeps nine bytes per row.
    """
    rows = _ordered(turns)
    body = F.rtrim("text", F.lit(WHITE_SPACE))
    first = F.substring("role", 1, 1)
    role = F.when(first == "s", SYSTEM).when(first == "u", USER).when(first == "a", ASSISTANT).otherwise(START)
    fault = F.when(body == "", 1).when(F.right(body, F.lit(1)).isin(".", "!", "?"), 0).otherwise(3)
    rows = rows.select("conv_id", "turn", "role", "digest", role.alias("state"), fault.alias("fault")).repartition("conv_id")
    seen = F.expr("row_number() over (partition by conv_id, role, digest order by turn) > 1")
    rows = rows.withColumn("fault", F.when((F.col("fault") != 1) & seen, 2).otherwise(F.col("fault")))
    rows = rows.withColumn("code", (F.col("state") + 4 * F.col("fault")).cast("tinyint"))
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "digest")
    return rows.select("conv_id", "turn", "code").mapInArrow(_reports, _REPORT)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "place", "edit", "role", "text"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    audit, at, state, place, conv_id = "", 0, START, 0, None
    rows: list[tuple] = []

    def insert() -> None:
        """Make the insertions that come next."""
        nonlocal at, state, place
        while at < len(audit) and audit[at] == "I":
            state, at, place = NEXT[state], at + 1, place + 1
            rows.append((conv_id, place, "I", NAMES[state], ""))

    for new, part in _parts(batches):
        if new:
            insert()
            conv_id, audit, at, state, place = part.column("conv_id")[0].as_py(), part.column("audit")[0].as_py(), 0, START, 0
            part = part.slice(1)
        for role, text in zip(part.column("role").to_pylist(), part.column("text").to_pylist()):
            insert()
            edit, at = audit[at], at + 1
            if edit == "D":
                continue
            if edit == "R":
                state = NEXT[state]
                role = NAMES[state]
            else:
                state = " sua".index(role[0])
            place += 1
            rows.append((conv_id, place, edit, role, text))
        if len(rows) >= 1_000:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
            rows.clear()
    insert()
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired rows of all conversations: conv_id, place (from 1), edit, role and text.

    ``repairs`` is the result of ``find_repairs`` for the same ``turns``.  Every
    conversation lies in one partition with its rows in order.  Deleted rows are left out.
    """
    none = F.lit(None)
    edits = repairs.select("conv_id", F.lit(0).alias("part"), none.cast("bigint").alias("turn"), none.cast("string").alias("role"),
                           none.cast("string").alias("text"), none.cast("string").alias("digest"), "audit")
    rows = _ordered(turns).select("conv_id", F.lit(1), "turn", "role", "text", "digest", none.cast("string"))
    dealt = edits.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "digest")
    return dealt.select("conv_id", "role", "text", "audit").mapInArrow(_edited, _ROWS)


def digest_conversations(rows: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, as (conv_id, sha256).

    ``rows`` are those of ``apply_repairs``.  Texts are hashed as they stream by,
    so a conversation of any length takes no memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests, digest = [], [], hashlib.sha256()
        for new, part in _parts(batches):
            if new:
                digests.append(digest.hexdigest())
                digest = hashlib.sha256()
                ids.append(part.column("conv_id")[0].as_py())
            for i, (role, text) in enumerate(zip(part.column("role").to_pylist(), part.column("text").to_pylist())):
                digest.update(f"{role}:{text}".encode() if new and not i else f"\n{role}:{text}".encode())
        digests.append(digest.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests[1:], pa.string())], ["conv_id", "sha256"])

    return rows.select("conv_id", "role", "text").mapInArrow(run, "conv_id bigint, sha256 string")
