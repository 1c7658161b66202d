"""Benchmark decontamination with a distributed positional inverted index.

The index holds every word of every document.  Each of its rows is the index
of one block of documents: the distinct terms in hash order and, for each,
the ascending places where it stands.  Blocks are built where their documents
are read, so nothing is shuffled, and the index is written once and can serve
any number of test sets.

A phrase of the test set is looked up in a block by its rarest term there.
Every place of that term proposes a start, and the lists of the other terms,
from rare to frequent and shifted by the term's offset in the phrase, are
intersected with the starts that are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.words import ALPHANUMERIC, TextBlock, pieces
from loglens.session import new_work_dir
from loglens.sources.tables import read_table

_INDEX = "first_row bigint, doc_ids binary, no_id binary, doc_bounds binary, terms binary, term_bounds binary, places binary"
_MATCH = "row bigint, item_id bigint, first_word bigint, end_word bigint, exact boolean"
QUERY_BYTES = 8 << 20


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 36
    for piece in pieces(batches):
        block = TextBlock(piece.column("text"), ALPHANUMERIC, lower=True)
        places = np.argsort(block.hashes, kind="stable").astype(np.int32)
        terms, bounds = np.unique(block.hashes[places], return_index=True)
        ids = piece.column("doc_id").cast(pa.int64())
        parts = [ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), block.bounds.astype(np.int64),
                 terms, np.append(bounds, len(places)).astype(np.int64), places]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row], pa.int64()), *[pa.array([x.tobytes()], pa.binary()) for x in parts]],
            [c.split()[0] for c in _INDEX.split(", ")])
        row += piece.num_rows


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the positional index of ``docs`` (doc_id, text) to ``path`` and read it."""
    index = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_index, _INDEX)
    index.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """(row, doc_id, n_words) of every indexed document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, no_id, bounds in zip(*(c.to_pylist() for c in batch.columns)):
                ids = pa.array(np.frombuffer(ids, np.int64), mask=np.frombuffer(no_id, bool))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first + np.arange(len(ids))), ids, pa.array(np.diff(np.frombuffer(bounds, np.int64)))],
                    ["row", "doc_id", "n_words"])

    return index.select("first_row", "doc_ids", "no_id", "doc_bounds").mapInArrow(
        run, "row bigint, doc_id bigint, n_words bigint")


class Phrases:
    """All windows of ``words`` consecutive words of some test items."""

    def __init__(self, items: list[tuple[int, str]], words: int):
        block = TextBlock(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC, lower=True)
        counts = block.counts
        place = np.arange(len(block.hashes)) - block.bounds[block.text]
        starts = np.flatnonzero((place == 0) | (place + words <= counts[block.text]))
        self.lengths = np.minimum(words, counts[block.text[starts]])
        at = np.minimum(starts[:, None] + np.arange(words), max(0, len(block.hashes) - 1))
        self.terms = block.hashes[at]
        self.items = np.array([i for i, _ in items], np.int64)[block.text[starts]]

    def find(self, terms: np.ndarray, bounds: np.ndarray, places: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """(phrase, first place, exact) of every match in a block."""
        none = np.empty(0, np.int64)
        if not len(terms) or not len(self.items):
            return none, none, none.astype(bool)
        rank = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        unused = np.arange(self.terms.shape[1]) >= self.lengths[:, None]
        phrase = np.flatnonzero(((terms[rank] == self.terms) | unused).all(axis=1))
        often = np.where(unused, np.iinfo(np.int64).max, np.diff(bounds)[rank])[phrase]
        order = np.argsort(often, axis=1, kind="stable")
        counts = np.take_along_axis(often, order[:, :1], axis=1)[:, 0]
        row = np.repeat(np.arange(len(phrase)), counts)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = places[bounds[rank[phrase[row], order[row, 0]]] + nth].astype(np.int64) - order[row, 0]
        exact = np.ones(len(row), bool)
        keys = np.append((np.repeat(np.arange(len(terms)), np.diff(bounds)) << 32) | places, np.iinfo(np.int64).max)
        for i in range(1, self.terms.shape[1]):
            offset = order[row, i]
            wanted = (rank[phrase[row], offset] << 32) + np.maximum(start + offset, 0)
            here = keys[np.searchsorted(keys, wanted)] == wanted
            low = np.maximum(wanted - slop, wanted >> 32 << 32)
            near = here if not slop else keys[np.searchsorted(keys, low)] <= wanted + slop
            used = i < self.lengths[phrase[row]]
            keep = near | ~used
            exact &= here | ~used
            row, start, exact = row[keep], start[keep], exact[keep]
        return phrase[row], start, exact


def find_phrases(index: DataFrame, items: DataFrame, words: int = 10, slop: int = 0) -> DataFrame:
    """Places in the indexed documents that hold a phrase of ``items``.

    A phrase is a window of ``words`` consecutive words of an item (item_id,
    text); an item of fewer words, but not none, is one phrase.  With ``slop``
    0 only exact phrases match; otherwise each word may also stand up to
    ``slop`` words from its place.  Overlapping matches of an item with the
    same ``exact`` form one row: row, item_id, first_word, end_word
    (exclusive), exact.  Items without an id are not searched.

    The test set is sent to the executors in blocks of bounded size.
    """
    spark = index.sparkSession

    def search(block: list[tuple[int, str]]) -> DataFrame:
        phrases = spark.sparkContext.broadcast(Phrases(block, words))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, docs, terms, bounds, places in zip(*(c.to_pylist() for c in batch.columns)):
                    docs, bounds = np.frombuffer(docs, np.int64), np.frombuffer(bounds, np.int64)
                    phrase, start, exact = phrases.value.find(
                        np.frombuffer(terms, np.uint64), bounds, np.frombuffer(places, np.int32), slop)
                    doc = np.searchsorted(docs, start, side="right") - 1
                    end = start + phrases.value.lengths[phrase]
                    inside = (start >= 0) & (end <= docs[np.minimum(doc + 1, len(docs) - 1)])
                    item = phrases.value.items[phrase]
                    order = np.lexsort((start, exact, item, doc))
                    order = order[inside[order]]
                    doc, item, start, end, exact = (x[order] for x in (doc, item, start, end, exact))
                    new = np.ones(len(doc), bool)
                    new[1:] = (np.diff(doc) != 0) | (np.diff(item) != 0) | (exact[1:] != exact[:-1]) | (start[1:] > end[:-1])
                    last = np.append(new[1:], True)[: len(doc)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(first + doc[new]), pa.array(item[new]), pa.array(start[new] - docs[doc[new]]),
                         pa.array(end[last] - docs[doc[new]]), pa.array(exact[new])], [c.split()[0] for c in _MATCH.split(", ")])

        return index.select("first_row", "doc_bounds", "terms", "term_bounds", "places").mapInArrow(run, _MATCH)

    found, block, size = spark.createDataFrame([], _MATCH), [], 0
    rows = items.select(F.col("item_id").cast("bigint"), "text").where("item_id is not null and text is not null")
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= QUERY_BYTES:
            found, block, size = found.union(search(block)), [], 0
    return found.union(search(block)) if block else found


def contamination(docs: DataFrame, items: DataFrame, words: int = 10) -> DataFrame:
    """Documents with the words that belong to a phrase of a test item.

    Words are runs of ASCII letters and digits and of characters outside
    ASCII; A-Z are lower-cased.  One row per row of ``docs``: row, doc_id,
    n_words, n_hit (words inside an occurrence of a phrase), item_ids (items
    with an occurring phrase, as strings in order).  A null text has no words;
    rows that share a doc_id are separate; other columns are ignored.
    """
    index = build_index(docs, new_work_dir(docs.sparkSession, "phrase-index"))
    found = find_phrases(index, items, words)
    before = Window.partitionBy("row").orderBy("first_word", "end_word").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("first_word", F.coalesce(F.max("end_word").over(before), F.lit(0)))
    hits = found.withColumn("new", F.greatest(F.lit(0), F.col("end_word") - covered)).groupBy("row").agg(
        F.sum("new").alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return indexed_documents(index).join(hits, "row", "left").select(
        "row", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-word phrases of ``benchmark`` in ``documents``, with a digest of the items found."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
