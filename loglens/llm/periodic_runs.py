"""Stretches of text that repeat with a fixed period, and texts without the repeats.

Generated and scraped texts often get stuck: the same words come again and again
at a fixed distance.  Periods of up to eight words are found by comparing each
word with the one that far on.  Longer ones double from scale to scale.  At each
scale every window keeps its least word sequence.  Inside a run these minima come
again at exactly the distance of the period, so neighbouring equal minima are the
seeds, and comparing words to both sides extends a seed to its whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loglens.llm.words import SPACED, TextBlock, mix, pieces

SHORT = 8
REPEATS = 4
LEAST_WORDS = 6
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _short_runs(words: np.ndarray, period: int) -> np.ndarray:
    """(start, length, period) of every stretch in which words ``period`` apart are equal."""
    same = np.zeros(max(len(words) - period, 0) + 2, np.int8)
    same[1:-1] = words[:-period] == words[period:]
    edges = np.flatnonzero(np.diff(same))
    starts, ends = edges[::2], edges[1::2]
    return np.stack([starts, ends - starts + period, np.full(len(starts), period)], 1)


def _seeds(grams: np.ndarray, scale: int) -> np.ndarray:
    """(distance, place) of neighbouring equal minima that lie scale / 2 to scale words apart."""
    width = scale // 2
    least = grams.copy()
    step = 1
    while step < width:
        least[:-step] = np.minimum(least[:-step], least[step:])
        step *= 2
    step = 1
    while step < width:  # the greatest of the minima of all windows that hold a place
        least[step:] = np.maximum(least[step:], least[:-step])
        step *= 2
    places = np.flatnonzero(grams == least)
    places = places[np.argsort(grams[places], kind="stable")]
    apart = np.diff(places)
    found = (np.diff(grams[places]) == 0) & (apart > width) & (apart <= scale)
    return np.array(sorted(zip(apart[found].tolist(), places[:-1][found].tolist())), np.int64).reshape(-1, 2)


def _equal_words(one: np.ndarray, two: np.ndarray) -> int:
    """How many leading elements of both arrays are equal, reading no more than twice as many."""
    start, size, end = 0, 64, min(len(one), len(two))
    while start < end:
        differ = one[start : min(start + size, end)] != two[start : min(start + size, end)]
        if differ.any():
            return start + int(differ.argmax())
        start, size = start + size, 2 * size
    return end


def _long_runs(words: np.ndarray, grams: np.ndarray, scale: int) -> np.ndarray:
    runs, last, end = [], 0, 0
    for period, place in _seeds(grams, scale).tolist():
        if period == last and place + period < end:
            continue
        after = _equal_words(words[place:], words[place + period :])
        before = _equal_words(words[:place][::-1], words[: place + period][::-1])
        last, end = period, place + after + period
        runs.append((place - before, before + after + period, period))
    return np.array(runs, np.int64).reshape(-1, 3)


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs of the texts ``words[bounds[i]:bounds[i + 1]]`` as rows of
    (start, length, period), by start and then period.

    A run repeats its smallest period at least four times, has six words or
    more, and no neighbouring word extends it.  ``words`` are word hashes.
    """
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    words = mix(words ^ ((text + 1).astype(np.uint64) * _ODD))  # no word equals one of another text
    found = [_short_runs(words, period) for period in range(1, SHORT + 1)]
    places, room = np.arange(len(words)), counts[text]
    grams, size, scale = words, 1, 2 * SHORT
    while True:
        inside = room >= REPEATS * (scale // 2 + 1)
        if not inside.any():
            break
        places, room, words, grams = places[inside], room[inside], words[inside], grams[inside]
        while size < scale:
            following = np.zeros_like(grams)
            following[:-size] = grams[size:]
            grams, size = mix(grams * _ODD + following), 2 * size
        runs = _long_runs(words, grams, scale)
        runs[:, 0] = places[runs[:, 0]]
        found.append(runs)
        scale *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, REPEATS * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.ones(len(runs), bool)  # a stretch also repeats at multiples of its period
    smallest[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(piece: pa.RecordBatch) -> pa.RecordBatch:
    block = TextBlock(piece.column("text"), SPACED)
    runs = find_runs(block.hashes, block.bounds)
    change = np.zeros(len(block.hashes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(change[:-1]) == 0
    data, texts = block.data.tobytes(), []
    for i in range(len(piece)):
        words = data[block.offsets[i] : block.offsets[i + 1]].split()
        kept = keep[block.bounds[i] : block.bounds[i + 1]]
        texts.append(b" ".join(words if kept.all() else compress(words, kept.tolist())))
    text = np.searchsorted(block.bounds, runs[:, 0], "right") - 1
    starts = runs[:, 0] - block.bounds[text]
    rows = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (starts, runs[:, 1], runs[:, 2])],
                                      ["start", "length", "period"])
    bounds = pa.array(np.searchsorted(text, np.arange(len(piece) + 1)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [piece.column("doc_id"), pa.array(block.counts, pa.int64()), pa.ListArray.from_arrays(bounds, rows),
         pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each ``text``, and the text with one period of each run.

    One row per row of ``docs``, rows that share a doc_id included: doc_id,
    n_words, runs (start, length and period in words, by start and then period)
    and collapsed, the words that are left joined by single spaces.  A word
    goes if any run holds it after that run's first period.  A null or empty
    text has no words and no runs.  Other columns are ignored.  A task holds
    about 4 MB of texts at once, or one longer text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_collapse, pieces(batches))

    schema = ("doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
              "collapsed string")
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, schema)
