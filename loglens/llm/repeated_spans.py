"""Removal of long byte strings that stand earlier in the collection.

Any string of ``length`` bytes is anchored at the lowest hash of its 16-byte
substrings, so equal strings have equal anchors wherever they stand.
Neighbouring strings with the same anchor form a run.  Spark brings the runs
of each anchor together: anchors that occur once are done, and of runs with
the same bytes all but the first are repeats as a whole.  For anchors that
different runs share, the suffixes of these runs are sorted, and equal
neighbours in that order are the repeats that begin or end inside a run.

Suffixes are sorted deep-shallow: multikey quicksort, eight bytes at a time,
to a shallow depth, and blind tries for the groups that are still equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.words import hash_segments, long_words, mix, pieces, text_bytes
from loglens.operators.ordering import with_positions
from loglens.session import new_work_dir, write_and_free
from loglens.sources.tables import read_table

ANCHOR = 16
SHALLOW = 32
SORT_BYTES = 4 << 20
_U = np.uint64
_LAST = np.iinfo(_U).max


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return values if done == width else np.minimum(values[: done - width], values[width - done :])


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings that share an anchor: (text, start, size in bytes, anchor, repeated inside).

    The last is true if the anchor stands twice in the run, as only then one
    of its strings can repeat another.
    """
    none = np.empty(0, np.int64)
    if len(data) < length:
        return none, none, none, none.astype(_U), none.astype(bool)
    eight = long_words(data)
    count = len(data) - ANCHOR + 1
    grams = mix(eight[:count] * _U(0x9E3779B97F4A7C15) ^ mix(eight[8 : count + 8]))
    anchors = _lowest(grams, length - ANCHOR + 1)
    left = np.repeat(offsets[1:], np.diff(offsets))[: len(anchors)] - np.arange(len(anchors))
    inside = left >= length
    new = inside.copy()
    new[1:] &= (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    edges = offsets[1:-1]
    edges = edges[edges < len(new)]
    new[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= new[1:] | ~inside[1:]
    start = np.flatnonzero(new)
    windows = np.flatnonzero(last) + 1 - start
    anchor = anchors[start]
    spread = windows + length - ANCHOR
    first = np.cumsum(spread) - spread
    place = np.arange(int(spread.sum())) + np.repeat(start - first, spread)
    again = np.add.reduceat(grams[place] == np.repeat(anchor, spread), first) > 1 if len(start) else none.astype(bool)
    return np.searchsorted(offsets, start, side="right") - 1, start, windows + length - 1, anchor, again


class _Trie:
    """A blind trie: nodes know only the place and byte at which their strings part."""

    def __init__(self, data: bytes, length: int):
        self.data, self.length, self.root = data, length, None

    def add(self, start: int) -> None:
        text = self.data[start : start + self.length]
        if self.root is None:
            self.root = (text, [start])
            return
        node = self.root
        while isinstance(node[1], dict):
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node[0] == text:
            node[1].append(start)
            return
        low, high = 0, self.length  # the first byte at which the new string leaves the one found
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if text[low:middle] == node[0][low:middle] else (low, middle)
        other, parent, node = node[0][low], None, self.root
        while isinstance(node[1], dict) and node[0] < low:
            parent, node = node, node[1][text[node[0]]]
        leaf = (text, [start])
        if isinstance(node[1], dict) and node[0] == low:
            node[1][text[low]] = leaf
            return
        node = (low, {other: node, text[low]: leaf})
        if parent:
            parent[1][text[parent[0]]] = node
        else:
            self.root = node

    def groups(self) -> Iterator[list[int]]:
        """Starts of equal strings, in the order of the strings."""
        todo = [self.root] if self.root else []
        while todo:
            node = todo.pop()
            if isinstance(node[1], dict):
                todo += [node[1][byte] for byte in sorted(node[1], reverse=True)]
            else:
                yield node[1]


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``length`` bytes.

    Returns them in order, and for each whether it equals the one before.
    Every suffix has that many bytes; equal ones keep their order.
    """
    eight = long_words(data)
    order, group = starts.copy(), np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    for depth in range(0, min(SHALLOW, length) // 8 * 8, 8):
        word = eight[order[tied] + depth].byteswap()
        by = np.lexsort((word, group[tied]))
        order[tied], word = order[tied[by]], word[by]
        part = np.ones(len(tied), bool)
        part[1:] = (word[1:] != word[:-1]) | (np.diff(group[tied]) != 0)
        group[tied] = tied[np.flatnonzero(part)][np.cumsum(part) - 1]
        ends = np.append(part[1:], True)[: len(part)]
        tied = tied[~(part & ends)]
    same = np.zeros(len(starts), bool)
    if len(tied):
        whole = data.tobytes()
        bounds = np.append(np.flatnonzero(np.diff(group[tied], prepend=-1)), len(tied)).tolist()
        for i, j in zip(bounds[:-1], bounds[1:]):
            at, trie = int(tied[i]), _Trie(whole, length)
            for start in np.sort(order[tied[i:j]]).tolist():
                trie.add(start)
            for equal in trie.groups():
                order[at : at + len(equal)] = equal
                same[at + 1 : at + len(equal)] = True
                at += len(equal)
    return order, same


def _spans(rows: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in rows], ["row", "first", "end"])


def _sorted_repeats(length: int):
    """Strings of the given runs (anchor, row, first, bytes; by anchor) that stand in an earlier place too."""

    def find(row: np.ndarray, first: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
        sizes = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(sizes)
        windows = sizes - length + 1
        starts = np.arange(int(windows.sum())) + np.repeat(ends - sizes - np.cumsum(windows) + windows, windows)
        data = np.frombuffer(b"".join(texts), np.uint8)
        order, same = suffix_order(data, starts, length)
        run = np.searchsorted(ends, order, side="right")
        place = first[run] + order - (ends - sizes)[run]
        again = same | np.append(same[1:], False)[: len(same)]
        group = np.cumsum(~same)[again]
        row, place = row[run[again]], place[again]
        by = np.lexsort((place, row, group))
        later = np.diff(group[by], prepend=-1) == 0
        # the same place can be in the run twice only as one window, so all but the first are repeats
        row, place = row[by][later], place[by][later]
        by = np.lexsort((place, row))
        row, place = row[by], place[by]
        new = np.ones(len(row), bool)
        new[1:] = (np.diff(row) != 0) | (np.diff(place) > length)
        last = np.append(new[1:], True)[: len(new)]
        return _spans([row[new], place[new], place[last] + length])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, firsts, texts, size, anchor = [], [], [], 0, None
        for batch in batches:
            for key, row, first, text in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SORT_BYTES and key != anchor:
                    yield find(np.array(rows), np.array(firsts), texts)
                    rows, firsts, texts, size = [], [], [], 0
                anchor = key
                rows.append(row)
                firsts.append(first)
                texts.append(text)
                size += len(text)
        if rows:
            yield find(np.array(rows), np.array(firsts), texts)

    return run


def _runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=2 << 20):
            data, offsets = text_bytes(piece.column("text"))
            text, start, size, anchor, again = anchored_runs(data, offsets, length)
            number = np.arange(len(text)) - np.searchsorted(text, text)
            bits = hash_segments(data, start, size).view(np.int64)
            columns = anchor.view(np.int64), piece.column("row").to_numpy()[text], bits, number * 2 + again
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "row", "print", "tag"])

    return run


def _known_runs(length: int):
    """For texts with their repeated runs: spans of later copies, and bytes of first copies to sort."""
    names = ["anchor", "row", "first", "end", "bytes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=2 << 20):
            data, offsets = text_bytes(piece.column("text"))
            text, start, size, anchor, _ = anchored_runs(data, offsets, length)
            runs, row = piece.column("runs"), piece.column("row").to_numpy()
            given = np.repeat(np.arange(len(row)), np.diff(runs.offsets.to_numpy()))
            code = runs.flatten().to_numpy()
            at = np.searchsorted(text, given) + (code >> 1)
            later, first = (code & 1) == 1, start[at] - offsets[given]
            sort = np.flatnonzero(~later)
            bytes_of = data.tobytes()
            own = [None] * len(at)
            for i, a, n in zip(sort.tolist(), start[at[sort]].tolist(), size[at[sort]].tolist()):
                own[i] = bytes_of[a : a + n]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[at].view(np.int64)), pa.array(row[given]), pa.array(first), pa.array(first + size[at]), pa.array(own, pa.binary())], names)

    return run


_CUT = "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"


def _cut(whole_characters: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            out: list[tuple] = []
            for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                text, kept, end, removed, count = text or b"", [], 0, 0, 0
                merged: list[list[int]] = []
                for span in sorted((s["first"], s["end"]) for s in spans or []):
                    if merged and span[0] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span[1])
                    else:
                        merged.append(list(span))
                for first, stop in merged:
                    if whole_characters:
                        while first < stop and text[first] & 0xC0 == 0x80:
                            first += 1
                        while stop > first and stop < len(text) and text[stop] & 0xC0 == 0x80:
                            stop -= 1
                    kept.append(text[end:first])
                    removed, count, end = removed + stop - first, count + (stop > first), stop
                kept.append(text[end:])
                out.append((doc_id, b"".join(kept), len(text), removed, count))
            types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = [c.split()[0] for c in _CUT.split(", ")]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(zip(*out), types)), batch.column("rest")], [*names, "rest"])

    return run


def remove_repeats(docs: DataFrame, length: int = 100, whole_characters: bool = False, others: list[str] | None = None) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document of smaller doc_id, or before in the same one;
    strings are judged on the texts as given and do not cross texts.  Returns
    for each row of ``docs`` (doc_id, text): doc_id, kept (the remaining
    bytes), n_bytes, n_removed and n_spans (removed stretches).  With
    ``whole_characters``, characters that a stretch covers in part stay.

    A null text is empty.  Rows that share a doc_id, or have none, are
    documents of their own, in some fixed order.  The columns ``others`` of
    ``docs`` are returned in a struct ``rest``; any more are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                       F.struct(*(F.col(c) for c in others or ["doc_id"])).alias("rest"))
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        docs = docs.withColumn("row", F.col("doc_id"))
    else:
        docs = with_positions(docs, ["doc_id"], "row")
    found = docs.select("row", "text").mapInArrow(_runs(length), "anchor bigint, row bigint, print bigint, tag bigint")
    anchor, copies = Window.partitionBy("anchor"), Window.partitionBy("anchor", "print").orderBy("row", "run")
    # dealt by anchor alone, which serves both windows
    found = found.repartition("anchor").select("anchor", "row", "print", F.expr("tag >> 1").alias("run"), F.expr("tag & 1 = 1").alias("again"))
    found = found.withColumn("later", F.row_number().over(copies) > 1).withColumn("kinds", F.count_if(~F.col("later")).over(anchor))
    code = F.col("run") * 2 + F.col("later").cast("bigint")
    listed = found.where("later or again or kinds > 1").groupBy("row").agg(F.collect_list(code).alias("runs"))
    path = new_work_dir(spark, "repeated-runs")
    write_and_free(docs.select("row", "text").join(listed, "row").mapInArrow(
        _known_runs(length), "anchor bigint, row bigint, first bigint, end bigint, bytes binary"), path)
    known = spark.read.parquet(path)
    partial = known.where("bytes is not null").select("anchor", "row", "first", "bytes").repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(_sorted_repeats(length), "row bigint, first bigint, end bigint")
    spans = known.where("bytes is null").select("row", "first", "end").union(partial)
    spans = spans.groupBy("row").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    schema = T.StructType([*T.StructType.fromDDL(_CUT), docs.schema["rest"]])
    return docs.join(spans, "row", "left").select("doc_id", "text", "spans", "rest").mapInArrow(_cut(whole_characters), schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of ``documents`` without 100-byte repeats, with a digest of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
