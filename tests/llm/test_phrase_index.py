"""Phrase matches against a search of every window in every text."""

import random
import re

from loglens.llm.phrase_index import build_index, contamination, find_phrases


def _words(text):
    text = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def _expected(docs, items, n):
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for item_id, item in items:
            other = _words(item)
            k = min(n, len(other))
            windows = {tuple(other[i : i + k]) for i in range(len(other) - k + 1)} if k else set()
            for i in range(len(words) - k + 1 if k else 0):
                if tuple(words[i : i + k]) in windows:
                    hit.update(range(i, i + k))
                    found.add(str(item_id))
        yield doc_id or 0, len(words), len(hit), sorted(found)


def test_contamination_equals_a_full_search(spark):
    draw = random.Random(5)  # made-up words
    items = [(i, " ".join(draw.choices("abcdefg", k=draw.choice([3, 10, 25])))) for i in range(40)]
    items += [(50, ""), (51, None), (52, "..."), (53, items[0][1]), (53, items[0][1])]
    docs = [(i, " ".join(draw.choices("abcdefg", k=draw.randrange(60)))) for i in range(60)]
    docs += [(100 + i, f"Some, text-{t.upper()}! and {t}") for i, t in items if t]
    docs += [(7, None), (7, ""), (None, items[3][1]), (8, "é" * 70_000 + " " + (items[3][1] + " ") * 900)]
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id bigint, text string, row int").repartition(4)
    found = contamination(frame, spark.createDataFrame(items, "item_id bigint, text string"), 10).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r.item_ids) for r in found) == sorted(_expected(docs, items, 10))


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert [tuple(r)[1:] for r in contamination(docs, none).collect()] == [(1, 3, 0, [])]
    assert contamination(docs.limit(0), none).count() == 0


def test_words_may_stand_near_their_places(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "x one two new three four"), (3, "four three zero")],
                                 "doc_id bigint, text string").coalesce(1)
    index = build_index(docs, str(tmp_path / "index"))
    items = spark.createDataFrame([(9, "one two three four")], "item_id bigint, text string")
    assert [(r.first_word, r.end_word, r.exact) for r in find_phrases(index, items, 4).collect()] == [(0, 4, True)]
    near = {(r.row & 3, r.exact) for r in find_phrases(index, items, 4, slop=1).collect()}
    assert near == {(0, True), (1, False)}
