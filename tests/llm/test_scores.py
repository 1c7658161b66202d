"""Quality and language-model scores: counts by brute force, verdicts on held-out texts."""

import math
import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from loglens.llm.line_crf import score_quality
from loglens.llm.recurrent_lm import score_texts, train

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _repeated(words):
    windows = list(zip(*(words[i:] for i in range(5))))
    seen, inside = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            inside.update(range(i, i + 5))
    return len(inside)


def test_lines_tell_good_from_bad(spark):
    docs, labels = spark.read.parquet(f"{FOLDER}/documents.parquet"), spark.read.parquet(f"{FOLDER}/labels.parquet")
    scored = score_quality(docs, labels.where("doc_id % 3 <> 1"))
    assert scored.count() == docs.count() and scored.where("score is null or score not between 0 and 1").isEmpty()
    tested = scored.join(labels.where("doc_id % 3 = 1 and quality is not null"), "doc_id").collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in tested) > 0.9 * len(tested) > 50
    assert {r.score for r in score_quality(docs.limit(5), labels.limit(0)).collect()} == {0.5}


def test_text_scores(spark):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet").withColumn("taught", F.col("doc_id") % 5 > 0)
    rows = docs.collect()
    tokens = lambda text: re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()) + [None]
    counts = Counter(t for r in rows if r.taught for t in tokens(r.text))
    total, types = sum(counts.values()), len(counts)
    expected = sorted((r.doc_id or -1, len(t := tokens(r.text)), sum(x in counts for x in t),
                       sum(math.log10((counts[x] + 1) / (total + types + 1)) for x in t)) for r in rows)
    found = score_texts(docs).collect()
    for one, two in zip(sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.base_score) for r in found), expected, strict=True):
        assert one[:3] == two[:3] and abs(one[3] - two[3]) < 1e-4 * max(1, abs(two[3]))
    apart = [r for r in found if r.doc_id and r.doc_id % 5 == 0]
    assert sum(r.score for r in apart) > sum(r.base_score for r in apart)
    assert score_texts(docs.limit(0)).count() == 0


def test_network_learns_from_every_text_to_its_end(spark):
    texts, size = 6, 40
    bounds = np.arange(texts + 1) * size
    taught = np.arange(texts) != 2

    def weights(block=0, text=0, change=0):
        rows = [np.random.default_rng(i).integers(0, 50, texts * size).astype(np.uint8) for i in range(3)]
        rows[block][bounds[text + 1] - 1] += change
        blocks = [(i, bytearray(taught.tobytes()), bytearray(bounds.tobytes()), bytearray(r.tobytes())) for i, r in enumerate(rows)]
        coded = spark.createDataFrame(blocks, "block bigint, taught binary, bounds binary, classes binary").repartition(1).sortWithinPartitions("block")
        return train(coded, 3 * int(taught.sum()) * size).state

    same = weights()
    assert np.array_equal(weights(1, 2, 50), same)
    assert not any(np.allclose(weights(block, text, 50), same, atol=1e-6) for block, text in ((0, 0), (1, 3), (2, 5)))
