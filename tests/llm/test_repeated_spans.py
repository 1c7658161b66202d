"""Removed spans against a table of every string's first place."""

import os
import random

import numpy as np
import pytest

from loglens.llm.repeated_spans import remove_repeats, suffix_order


def _expected(texts, length):
    seen, out = {}, []
    for text in texts:
        text = (text or "").encode()
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen.setdefault(text[i : i + length], (len(out), i)) != (len(out), i):
                gone[i : i + length] = True
        edges = np.diff(np.concatenate([[0], gone]).astype(int))
        out.append((bytes(b for b, g in zip(text, gone) if not g), len(text), int(gone.sum()), int((edges == 1).sum())))
    return out


def _check(spark, rows, length):
    docs = spark.createDataFrame([(d, t, b"") for d, t in rows], "doc_id bigint, text string, kept binary").repartition(4)
    found = sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(docs, length).collect())
    rows = sorted(rows, key=lambda r: r[0])
    assert found == [(d, *e) for (d, _), e in zip(rows, _expected([t for _, t in rows], length))]


@pytest.mark.parametrize("length", [40, 100])
def test_spans_equal_brute_force(spark, length):
    draw = random.Random(length)  # made-up texts that share passages, with changes and repetition
    passages = ["".join(draw.choices("abcdé \n", k=draw.randrange(20, 400))) for _ in range(12)]
    rows = []
    for i in range(150):
        text = "".join(draw.choice([draw.choice(passages), "".join(draw.choices("abcd ", k=30)), "ab" * draw.randrange(90)]) for _ in range(6))
        at = draw.randrange(len(text) + 1)
        rows.append((i * 7 % 1009, text[:at] + draw.choice(["", "x", "the " * 80]) + text[at:]))
    _check(spark, rows + [(2000, None), (2001, ""), (2002, "z" * 99), (2003, "z" * 5000), (2004, "z" * 100)], length)


def test_given_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    _check(spark, [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()], 100)


def test_repeated_ids_and_whole_characters(spark):
    rows = [(1, "é" * 60), (1, "é" * 60), (None, "a" + "é" * 70)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = remove_repeats(docs, 100, whole_characters=True).collect()
    assert len(found) == 3 and sum(r.n_removed > 0 for r in found) >= 2
    assert all(bytes(r.kept).decode() is not None for r in found)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_suffix_order():
    draw = np.random.default_rng(2)
    data = np.concatenate([draw.integers(97, 99, 600), np.full(200, 97), draw.integers(97, 100, 300)]).astype(np.uint8)
    starts = draw.permutation(len(data) - 60)
    order, same = suffix_order(data, starts, 60)
    key = [data[s : s + 60].tobytes() for s in order]
    assert key == sorted(key) and sorted(order) == sorted(starts)
    assert same.tolist() == [False] + [a == b for a, b in zip(key[:-1], key[1:])]


def test_runs_whose_hashes_share_39_bits_are_different(spark):
    text = "This licence covers the program, its parts and all papers that come with it, for every user "
    _check(spark, [(i, f"{text}{number:08d}") for i, number in enumerate((54206, 1510595, 320206, 655618))], 100)
