"""Language-model scores of whole documents from a gated recurrent network.

Spark counts every word of the training documents.  The counts define word
classes: each of the most frequent words is a class, the others share classes
by frequency, and words seen once share one with all unknown words.  The
network reads the classes of a text and predicts the next one; a word's
probability is that of its class times its share in the class.  Training runs
back-propagation through windows of fixed length; in training as in scoring
the state is carried from window to window, to the end of the text.

Training reads every training text once, a share of them in each round.  Each
task starts from the same weights and learns from its own blocks; the mean of what
the tasks arrive at, by their numbers of tokens, starts the next round.

The vocabulary grows with the corpus and is never sent anywhere whole.
Documents are packed in blocks, each block asks for the counts of its own
distinct words, and a window over the word answers all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.words import SPACED, TextBlock, pieces
from loglens.session import new_work_dir
from loglens.sources.tables import read_table

BLOCK_BYTES = 12 << 20
HEAD, BINS = 72, 55  # single words and frequency bins: with the rare class, 128 in all
RARE, CLASSES = HEAD + BINS, HEAD + BINS + 1
HIDDEN, WINDOW = 32, 32
SHAPES = (CLASSES + 1, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (HIDDEN, CLASSES), (CLASSES,)
WEIGHTS = sum(map(math.prod, SHAPES))
ROUNDS, RATE = 4, 0.01
TASK_TOKENS = 2_000_000  # so many give a task enough steps between two means
STEPS, MOST_STREAMS = 400, 256  # steps that a task aims at, and texts that it reads side by side at most

_BLOCK = "block bigint, doc_ids binary, no_id binary, taught binary, bounds binary, words binary, stream binary"
_CODED = ("block bigint, doc_ids binary, no_id binary, taught binary, bounds binary, classes binary, "
          "known binary, base binary, inner binary")
_LEARNED = "tokens bigint, state binary"
_SCORE = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


def _row(schema: str, values: list) -> pa.RecordBatch:
    names = [c.split()[0] for c in schema.split(", ")]
    columns = [pa.array([v], pa.int64()) if isinstance(v, int) else pa.array([v.tobytes()], pa.binary()) for v in values]
    return pa.RecordBatch.from_arrays(columns, names)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of texts: distinct words, and each text as indexes of them; 0 ends a text."""
    block = TaskContext.get().partitionId() << 32
    for piece in pieces(batches, limit=BLOCK_BYTES):
        text = TextBlock(piece.column("text"), SPACED, lower=True)
        words, stream = np.unique(text.hashes, return_inverse=True)
        stream = np.insert(stream.astype(np.int32) + 1, text.bounds[1:], 0)
        ids = piece.column("doc_id")
        yield _row(_BLOCK, [block, ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False),
                            piece.column("taught").to_numpy(zero_copy_only=False), text.bounds + np.arange(len(text.bounds)),
                            np.concatenate([np.zeros(1, np.uint64), words]), stream])
        block += 1


def _requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, taught, bounds, words, stream in zip(*(c.to_pylist() for c in batch.columns)):
            words = np.frombuffer(words, np.int64)
            taught = np.repeat(np.frombuffer(taught, bool), np.diff(np.frombuffer(bounds, np.int64)))
            n = np.bincount(np.frombuffer(stream, np.int32)[taught], minlength=len(words))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(words), block)), pa.array(np.arange(len(words), dtype=np.int32)), pa.array(words), pa.array(n)],
                ["block", "place", "word", "n"])


class Vocabulary:
    """Classes of words by their training counts, and a word's share in its class."""

    def __init__(self, head: np.ndarray, histogram: dict[int, int]):
        self.head = np.sort(head)
        counts = np.array(sorted(histogram), np.int64)
        types = np.array([histogram[c] for c in counts.tolist()], np.int64)
        self.total, self.types = int((counts * types).sum()), int(types.sum())
        once, twice = max(1, histogram.get(1, 0)), max(1, histogram.get(2, 0))
        self.unseen = once / (once + 2 * twice)  # by the share of words that are seen a first and a second time
        self.once = (1 - self.unseen) / once
        self.mass = np.bincount(self._bin(counts), counts * types, CLASSES)

    @staticmethod
    def _bin(counts: np.ndarray) -> np.ndarray:
        bins = HEAD + np.minimum(BINS - 1, 2 * np.log2(np.maximum(counts, 2)) - 2).astype(np.int64)
        return np.where(counts > 1, bins, RARE)

    def look_up(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(class, log10 share in the class, log10 of the smoothed frequency) of each word."""
        classes = self._bin(counts)
        inner = np.where(counts > 1, counts / np.maximum(self.mass[classes], 1), np.where(counts == 1, self.once, self.unseen))
        if len(self.head):
            at = np.minimum(np.searchsorted(self.head, words), len(self.head) - 1)
            single = (self.head[at] == words) & (counts > 1)
            classes, inner = np.where(single, at, classes), np.where(single, 1.0, inner)
        base = np.log10((counts + 1) / (self.total + self.types + 1))
        return classes.astype(np.uint8), np.log10(inner), base


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


class RecurrentModel:
    """A gated recurrent unit over word classes with a softmax over the next class.

    ``state`` is all that training changes: the weights, the running means of
    their slopes and squared slopes, and how far each of these means is built up.
    """

    def __init__(self, state: np.ndarray | None = None, seed: int = 7):
        if state is None:
            draw = np.random.default_rng(seed)
            read, keep, write = (draw.normal(size=shape) / np.sqrt(shape[0]) for shape in SHAPES[:3])
            parts = [read, keep, write * 0.1, np.zeros(CLASSES + 2 * WEIGHTS + 2)]
            state = np.concatenate([p.ravel() for p in parts]).astype(np.float32)
        self.state = state
        # the last row of ``read`` stands for the start of a text
        self.read, self.keep, self.write, self.usual = (
            part.reshape(shape) for part, shape in zip(np.split(state[:WEIGHTS], np.cumsum([math.prod(s) for s in SHAPES[:3]])), SHAPES))

    def step(self, state: np.ndarray, a: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state and its parts, from the rows ``a`` of ``read`` that the classes seen select."""
        g = state @ self.keep
        gates = _sigmoid(a[:, : 2 * HIDDEN] + g[:, : 2 * HIDDEN])
        z, r, own = gates[:, :HIDDEN], gates[:, HIDDEN:], g[:, 2 * HIDDEN :]
        new = np.tanh(a[:, 2 * HIDDEN :] + r * own)
        return new + z * (state - new), z, r, own, new

    def softmax(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Odds of every class after each state, and their sum.

        Outputs stay far below 80, where the odds would overflow; larger ones are cut.
        """
        out = states @ self.write
        out += self.usual
        np.minimum(out, 80, out=out)
        np.exp(out, out=out)
        return out, out @ np.ones(CLASSES, np.float32)

    def fit(self, classes: np.ndarray, bounds: np.ndarray, rates: tuple[float, float] = (RATE, 0.1 * RATE)) -> None:
        """Truncated back-propagation over all texts, in up to 256 rows of whole texts side by side.

        The state starts anew with each text.  The learning rate goes from the
        first of ``rates`` to the second.
        """
        streams = min(MOST_STREAMS, max(8, int(bounds[-1]) // (WINDOW * STEPS)))
        cuts = bounds[np.unique(np.searchsorted(bounds, np.linspace(0, bounds[-1], streams + 1)))]
        order = np.argsort(-np.diff(cuts), kind="stable")
        starts, sizes = cuts[:-1][order], np.diff(cuts)[order]
        seen = np.roll(classes, 1)
        seen[bounds[:-1]] = CLASSES
        weights, mean, square = np.split(self.state[: 3 * WEIGHTS], 3)
        built = self.state[3 * WEIGHTS :]
        state, length = np.zeros((len(starts), HIDDEN), np.float32), int(sizes.max(initial=0))
        ones = np.ones(len(starts) * WINDOW, np.float32)
        for begin in range(0, length, WINDOW):
            times = np.arange(begin, min(length, begin + WINDOW))
            active = np.searchsorted(-sizes, -times, side="left")
            at = np.concatenate([starts[:n] + t for n, t in zip(active, times)])
            steps = [slice(end - n, end) for n, end in zip(active, np.cumsum(active))]
            inputs, goes_on = self.read[seen[at]], (seen[at] != CLASSES)[:, None].astype(np.float32)
            before, after, z, r, own, new = np.empty((6, len(at), HIDDEN), np.float32)
            for n, here in zip(active, steps):
                np.multiply(state[:n], goes_on[here], out=before[here])
                state, z[here], r[here], own[here], new[here] = self.step(before[here], inputs[here])
                after[here] = state
            miss, odds = self.softmax(after)
            miss *= (1 / odds)[:, None]
            miss[np.arange(len(at)), classes[at]] -= 1
            down = miss @ self.write.T
            # what a slope of the state means for each gate, but for the slope itself
            to_new = (1 - z) * (1 - new * new)
            to_keep = np.stack([(before - new) * z * (1 - z), to_new * own * r * (1 - r), to_new * r], axis=1)
            z *= goes_on
            back = down[:0]
            for here in reversed(steps):
                down[here][: len(back)] += back
                back = down[here]
                to_keep[here] *= back[:, None]
                back = back * z[here] + (to_keep[here].reshape(-1, 3 * HIDDEN) @ self.keep.T) * goes_on[here]
            to_keep = to_keep.reshape(-1, 3 * HIDDEN)
            by = np.argsort(seen[at], kind="stable")
            first = np.flatnonzero(np.diff(seen[at][by].astype(np.int64), prepend=-1))
            keep = before.T @ to_keep
            to_keep[:, 2 * HIDDEN :] = to_new * down  # the new state reads its input without the gate r
            read = np.zeros_like(self.read)
            read[seen[at][by[first]]] = np.add.reduceat(to_keep[by], first, axis=0)
            slope = np.concatenate([read.ravel(), keep.ravel(), (after.T @ miss).ravel(), ones[: len(at)] @ miss])
            slope = np.clip(slope / (len(starts) * min(WINDOW, length)), -0.1, 0.1)
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            built += np.array([0.1, 0.01], np.float32) * (1 - built)
            rate = rates[0] + (rates[1] - rates[0]) * begin / length
            weights -= rate * (mean / built[0]) / (np.sqrt(square / built[1]) + 1e-8)

    def log10(self, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """log10 of the probability of each text's classes; texts run side by side, window by window."""
        counts = np.diff(bounds)
        order = np.argsort(-counts, kind="stable")
        starts, counts = bounds[:-1][order], counts[order]
        out = np.zeros(len(order))
        state, seen = np.zeros((len(order), HIDDEN), np.float32), np.full(len(order), CLASSES)
        for start in range(0, int(counts.max(initial=0)), WINDOW):
            states, rows, goals = [], [], []
            for t in range(start, start + WINDOW):
                active = int(np.searchsorted(-counts, -t, side="left"))
                if not active:
                    break
                state = self.step(state[:active], self.read[seen[:active]])[0]
                seen = classes[starts[:active] + t]
                states.append(state)
                rows.append(np.arange(active))
                goals.append(seen)
            goals = np.concatenate(goals)
            odds, total = self.softmax(np.concatenate(states))
            logs = np.log(np.maximum(odds[np.arange(len(goals)), goals], 1e-37) / total)
            out += np.bincount(np.concatenate(rows), logs, len(out))
        scores = np.empty(len(order))
        scores[order] = out / np.log(10)
        return scores


def _coder(vocabulary):
    def run(key: tuple, block: pa.Table, counts: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        n = np.zeros(len(counts), np.int64)
        n[counts["place"].to_numpy()] = counts["n"].to_numpy()
        classes, inner, base = vocabulary.value.look_up(np.frombuffer(row["words"], np.int64), n)
        stream, bounds = np.frombuffer(row["stream"], np.int32), np.frombuffer(row["bounds"], np.int64)
        sums = [np.concatenate([[0], np.cumsum(v[stream])]) for v in (n > 0, base, inner)]
        raw = [np.frombuffer(row[c], np.uint8) for c in ("doc_ids", "no_id", "taught", "bounds")]
        return pa.Table.from_batches([_row(_CODED, [row["block"], *raw, classes[stream], *(s[bounds[1:]] - s[bounds[:-1]] for s in sums)])])

    return run


def _taught_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Classes and bounds of all texts to learn from, a number of blocks at a time."""
    parts, sizes, n = [], [np.zeros(1, np.int64)], 0
    for batch in batches:
        for taught, bounds, classes in zip(*(c.to_pylist() for c in batch.columns)):
            taught, size = np.frombuffer(taught, bool), np.diff(np.frombuffer(bounds, np.int64))
            parts.append(np.frombuffer(classes, np.uint8)[np.repeat(taught, size)])
            sizes.append(size[taught])
            n += len(parts[-1])
            if n >= TASK_TOKENS:
                yield np.concatenate(parts), np.cumsum(np.concatenate(sizes))
                parts, sizes, n = [], sizes[:1], 0
    if n:
        yield np.concatenate(parts), np.cumsum(np.concatenate(sizes))


def _mean_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all rows: their tokens, and the mean of their states by tokens."""
    total, state = 0, np.zeros(3 * WEIGHTS + 2)
    for batch in batches:
        for tokens, part in zip(*(c.to_pylist() for c in batch.columns)):
            total += tokens
            state += (np.frombuffer(part, np.float32) - state) * (tokens / total)
    if total:
        yield _row(_LEARNED, [total, state.astype(np.float32)])


def train(coded: DataFrame, tokens: int) -> RecurrentModel:
    """The network fitted to all texts with ``taught`` in ``coded`` (block, taught, bounds, classes), which have ``tokens`` tokens."""
    context, model = coded.sparkSession.sparkContext, RecurrentModel()
    tasks = max(1, -(-tokens // (ROUNDS * TASK_TOKENS)))
    blocks = coded.select("taught", "bounds", "classes", F.pmod(F.xxhash64("block"), F.lit(ROUNDS)).alias("turn"))
    for done in range(ROUNDS if tokens else 0):
        shared = context.broadcast(model.state)
        rates = tuple(RATE * (1 - 0.9 * x / ROUNDS) for x in (done, done + 1))

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, rates=rates) -> Iterator[pa.RecordBatch]:
            own, n = RecurrentModel(shared.value.copy()), 0
            for classes, bounds in _taught_texts(batches):
                own.fit(classes, bounds, rates)
                n += len(classes)
            if n:
                yield _row(_LEARNED, [n, own.state])

        # means of about as many tasks as there are means, so that neither a task nor the driver reads all
        own_turn = blocks.where(F.col("turn") == done).drop("turn").coalesce(tasks)
        means = own_turn.mapInArrow(learn, _LEARNED).repartition(math.isqrt(tasks)).mapInArrow(_mean_state, _LEARNED)
        for mean in _mean_state(iter(means.toArrow().to_batches())):
            model = RecurrentModel(np.frombuffer(mean["state"][0].as_py(), np.float32))
        shared.unpersist()
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Score the texts of ``docs`` (doc_id, text, taught), learning from the rows with ``taught``.

    A text is its words, A-Z lower-cased, and an end; a null text is just the
    end.  Every word that no training text holds counts as the same unknown
    word.  Word counts and the network are learned from all training texts.
    Returns one row per row: doc_id, n_tokens, n_known (tokens seen in
    training), base_score (log10 probability by smoothed word counts), score
    (log10 probability by the model) and train_tokens.
    """
    spark = docs.sparkSession
    paths = [new_work_dir(spark, name) for name in ("packed-texts", "word-counts", "coded-texts")]
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce("taught", F.lit(False)).alias("taught"))
    docs.mapInArrow(_pack, _BLOCK).write.option("compression", "zstd").parquet(paths[0])
    blocks = spark.read.parquet(paths[0])
    asked = blocks.select("block", "taught", "bounds", "words", "stream").mapInArrow(
        _requests, "block bigint, place int, word bigint, n bigint")
    same = Window.partitionBy("word")
    asked.select("block", "place", "word", F.sum("n").over(same).alias("n"), (F.min("block").over(same) == F.col("block")).alias("first")) \
        .write.parquet(paths[1])
    counts = spark.read.parquet(paths[1])
    types = counts.where("first and n > 0")
    head = [r.word for r in types.orderBy(F.desc("n"), "word").select("word").limit(HEAD).collect()]
    histogram = {r.n: r.types for r in types.groupBy("n").agg(F.count("*").alias("types")).collect()}
    vocabulary = Vocabulary(np.array(head, np.int64), histogram)
    coder = _coder(spark.sparkContext.broadcast(vocabulary))
    blocks.groupBy("block").cogroup(counts.select("block", "place", "n").groupBy("block")).applyInArrow(coder, _CODED) \
        .write.parquet(paths[2])
    coded = spark.read.parquet(paths[2])

    shared = spark.sparkContext.broadcast(train(coded, vocabulary.total).state)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = RecurrentModel(shared.value)
        for batch in batches:
            for ids, no_id, bounds, classes, known, base, inner in zip(*(c.to_pylist() for c in batch.columns)):
                bounds = np.frombuffer(bounds, np.int64)
                scores = model.log10(np.frombuffer(classes, np.uint8), bounds) + np.frombuffer(inner)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(ids, np.int64), mask=np.frombuffer(no_id, bool)), pa.array(np.diff(bounds)),
                     pa.array(np.frombuffer(known, np.int64)), pa.array(np.frombuffer(base)), pa.array(scores)],
                    [c.split()[0] for c in _SCORE.split(", ")])

    scored = coded.select("doc_ids", "no_id", "bounds", "classes", "known", "base", "inner").mapInArrow(score, _SCORE)
    return scored.withColumn("train_tokens", F.lit(vocabulary.total).cast("bigint"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all ``documents``, learned from six sevenths of them."""
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_texts(read_table(spark, folder, "documents").withColumn("taught", ~apart))
    return scored.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
