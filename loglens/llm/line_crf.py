"""Document quality from a conditional random field over lines.

Every line of a text gets yes/no features of its form: shares of capitals,
digits, symbols and punctuation, word length, repetition, its length.  A
linear-chain conditional random field labels the lines good or bad from their
own features and those of the neighbouring lines.  The score of a document is
the mean probability of good, by forward-backward, weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.words import LINES, SPACED, TextBlock, mix, pieces
from loglens.sources.tables import read_table

SAMPLE = 4_000

_CLASSES = {
    "capital": np.isin(np.arange(256), np.arange(0x41, 0x5B)),
    "digit": np.isin(np.arange(256), np.arange(0x30, 0x3A)),
    "symbol": np.isin(np.arange(256), list(b"#*$%&|<>=_~^@/\\{}[]+")),
    "stop": np.isin(np.arange(256), list(b".,;:")),
    "mark": np.isin(np.arange(256), list(b"!?\"'()-`")),
}
_STEPS = np.array([0.002, 0.01, 0.03, 0.06, 0.1, 0.15, 0.25, 0.4, 0.6, 0.8, 0.95])


def _distinct(key: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    first = np.unique(mix(key ^ mix(group.astype(np.uint64))), return_index=True)[1]
    return np.bincount(group[first], minlength=groups)


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features (lines x features), lengths and, for each text, the bounds of its non-empty lines."""
    lines, words = TextBlock(column, LINES), TextBlock(column, SPACED, lower=True)
    starts, ends, size = lines.starts, lines.starts + lines.lengths, np.maximum(lines.lengths, 1)

    def share(inside: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(inside)])
        return (total[ends] - total[starts]) / size

    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    count = last - first
    line = np.repeat(np.arange(len(starts)), count)
    own = words.hashes[np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(line))] if len(line) else words.hashes[:0]
    some = np.maximum(count, 1)
    text_words = np.maximum(words.counts, 1)
    variety = _distinct(words.hashes, words.text, len(words.counts)) / text_words
    same_lines = 1 - _distinct(lines.hashes, lines.text, len(lines.counts)) / np.maximum(lines.counts, 1)
    values = [*(share(inside[lines.data]) for inside in _CLASSES.values()),
              1 - _distinct(own, line, len(starts)) / some, 1 - variety[lines.text], same_lines[lines.text],
              np.log2(size) / 16, np.log2(text_words[lines.text]) / 20, np.minimum(size / some, 20) / 20]
    table = np.concatenate([v[:, None] > _STEPS for v in values] + [np.ones((len(starts), 1), bool)], axis=1)
    return table.astype(np.uint8), lines.lengths, lines.bounds


class LineField:
    """Weights of a two-label chain: of a line's own and its neighbours' features, and of label pairs."""

    def __init__(self, features: int):
        self.weights = np.zeros((features, 3))
        self.pairs = np.zeros((2, 2))

    def _evidence(self, table: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        before, own, after = (table @ self.weights.astype(np.float32)).T.astype(float)
        inner = np.ones(len(table) + 1, bool)
        inner[bounds] = False
        own = own.copy()
        own[1:] += np.where(inner[1:-1], before[:-1], 0)
        own[:-1] += np.where(inner[1:-1], after[1:], 0)
        return own

    def marginals(self, table: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of good for every line, and expected counts of neighbouring label pairs."""
        good = 1 / (1 + np.exp(-np.clip(self._evidence(table, bounds), -30, 30)))
        local = np.stack([1 - good, good], axis=1)
        step = np.exp(self.pairs)
        counts = np.diff(bounds)
        order = np.argsort(-counts, kind="stable")
        starts, counts = bounds[:-1][order], counts[order]
        active = np.searchsorted(-counts, -np.arange(1, counts.max(initial=0) + 1), side="right")
        forward, backward = local.copy(), np.ones_like(local)
        for t in range(1, len(active)):
            at = starts[: active[t]] + t
            value = (forward[at - 1] @ step) * local[at]
            forward[at] = value / value.sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = starts[: active[t]] + t
            value = local[at] * backward[at]
            both = forward[at - 1][:, :, None] * step * value[:, None, :]
            expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            value = value @ step.T
            backward[at - 1] = value / value.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), expected

    def fit(self, table: np.ndarray, bounds: np.ndarray, good: np.ndarray, rounds: int = 80, rate: float = 0.1) -> None:
        """Maximise the likelihood of the lines' labels, with a small penalty on weights."""
        table = table.astype(np.float32)
        inner = np.ones(len(table) + 1, bool)
        inner[bounds] = False
        inner = inner[1:-1]
        seen = np.zeros((2, 2))
        np.add.at(seen, (good[:-1][inner], good[1:][inner]), 1)
        parts = [self.weights, self.pairs]
        speed, size = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        for i in range(1, rounds + 1):
            p, expected = self.marginals(table, bounds)
            miss = (good - p).astype(np.float32)
            shifted = np.zeros((len(miss), 3), np.float32)
            shifted[:, 1] = miss
            shifted[:-1, 0] = np.where(inner, miss[1:], 0)
            shifted[1:, 2] = np.where(inner, miss[:-1], 0)
            slopes = [(table.T @ shifted) / len(table) - 1e-4 * self.weights, (seen - expected) / len(table) - 1e-3 * self.pairs]
            for part, slope, m, v in zip(parts, slopes, speed, size):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                part += rate * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-8)


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Score the rows of ``docs`` (doc_id, text) from 0 to 1 for quality.

    ``labels`` (doc_id, quality of 0 or 1) teaches the model; it is fitted to
    at most ``sample`` labelled documents, picked by a hash of their id.  All
    lines of a document are taught its label.  A text without any line, null
    or empty, scores the share of good documents in the sample.  Without
    labelled texts every score is 0.5.  Returns doc_id and score for every row.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    chosen = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("bigint").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            table, _, bounds = line_features(piece.column("text"))
            rows = [table[i:j].tobytes() for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([piece.column("quality"), pa.array(np.diff(bounds)), pa.array(rows, pa.binary())],
                                             ["quality", "lines", "features"])

    taught = docs.join(F.broadcast(chosen), "doc_id").select("text", "quality") \
        .mapInArrow(describe, "quality bigint, lines bigint, features binary").toArrow()
    width = line_features(pa.array(["x"]))[0].shape[1]
    quality, counts = taught["quality"].to_numpy(), taught["lines"].to_numpy()
    field = LineField(width)
    if counts.sum():
        table = np.frombuffer(b"".join(taught["features"].to_pylist()), np.uint8).reshape(-1, width)
        field.fit(table, np.concatenate([[0], np.cumsum(counts)]), np.repeat(quality, counts))
    usual = float(quality.mean()) if len(quality) else 0.5
    model = spark.sparkContext.broadcast(field)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            table, lengths, bounds = line_features(piece.column("text"))
            good = model.value.marginals(table.astype(np.float32), bounds)[0] if len(table) else np.empty(0)
            part = np.concatenate([[0], np.cumsum(good * lengths)])
            size = np.concatenate([[0], np.cumsum(lengths)])
            size = size[bounds[1:]] - size[bounds[:-1]]
            scores = np.where(size > 0, (part[bounds[1:]] - part[bounds[:-1]]) / np.maximum(size, 1), usual)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(np.clip(scores, 0, 1))], ["doc_id", "score"])

    return docs.mapInArrow(score, "doc_id bigint, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every row of ``documents``, learned from two thirds of ``labels``."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    labels = read_table(spark, folder, "labels")
    scored = score_quality(read_table(spark, folder, "documents"), labels.where(part != 1))
    return scored.select("doc_id", F.coalesce(part == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
