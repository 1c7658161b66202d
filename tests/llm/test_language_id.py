"""Languages of made-up texts, and how the other evidence decides open cases."""

import os

from loglens.llm.language_id import document_languages, identify_languages, language_code, page_languages

ROWS = "id int, text string, declared string, host string, language int"


def test_evidence_decides_in_turn(spark):
    known = [("the and of with that this " * 20, "en"), ("der die und nicht ein mit " * 20, "de-AT"), ("x", None), (None, "en")]
    rows = [(i, "der die und nicht ein", None, "a.example.de") for i in range(9)] + [(i, "the and of this", None, "b.example.com") for i in range(9)]
    rows += [(20, "der und mit die nicht ein", "en", None), (21, "zz", None, "new.example.de"), (22, "zz", None, "b.example.com"),
             (23, "zz", "DE", None), (24, "123 ...", "de", "a.example.de"), (25, None, None, None), (26, "", "??", None)]
    rows = spark.createDataFrame([(i, t, d, h) for i, t, d, h in rows], "id int, text string, declared string, host string")
    found = {r.id: r for r in identify_languages(rows, spark.createDataFrame(known, "text string, declared string")).where("id >= 20").collect()}
    assert [found[i].language for i in range(20, 27)] == ["de", "de", "en", "de", None, None, None]
    assert 0.5 < found[21].probability < 1
    none = identify_languages(rows, spark.createDataFrame([], "text string, declared string"))
    assert none.count() == rows.count() and none.where("language is not null").isEmpty()
    assert identify_languages(rows.limit(0), spark.createDataFrame(known, "text string, declared string")).count() == 0


def test_every_way_to_declare_a_language(spark):
    written = {"eng": "en", "English": "en", "en-GB": "en", "deu": "de", "ger_AT": "de", "GERMAN ": "de", "iw": "he", "cmn-Hans": "zh",
               "fil-PH": "fil", "ceb": "ceb", "yue": "yue", "haw": "haw", "Norwegian Bokmål": "nb", "und": None, "??": None, "": None}
    rows = spark.createDataFrame([*written.items()], "declared string, code string")
    assert {r.declared: r.code for r in rows.select("declared", language_code(rows.declared).alias("code")).collect()} == written


def test_languages_with_long_codes_are_learned(spark):
    known = [("the and of with that this " * 20, "English"), ("the of this and " * 20, "eng"), ("ang mga sa ng ay nang " * 20, "fil")]
    rows = spark.createDataFrame([(1, "the and of this", None, None), (2, "ang mga ng sa ay", None, None)], "id int, text string, declared string, host string")
    found = identify_languages(rows, spark.createDataFrame(known, "text string, declared string")).collect()
    assert {r.id: r.language for r in found} == {1: "en", 2: "fil"}


def test_columns_of_the_same_names_are_replaced(spark):
    known = spark.createDataFrame([("the and of with that this " * 20, "en")], "text string, declared string")
    rows = spark.createDataFrame([(7, "the and", None, None, "x", 3.0, "p")], "id int, text string, declared string, host string, language string, probability double, rest string")
    found = identify_languages(rows, known)
    assert found.columns == ["id", "declared", "host", "rest", "language", "probability"]
    assert tuple(found.first()) == (7, None, None, "p", "en", 1.0)


def test_declared_languages_are_found(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for found in (document_languages(spark, folder), page_languages(spark, folder)):
        rows = [r for r in found.collect() if r.declared and r.language]
        assert sum(r.declared[:2] == r.language for r in rows) > 0.97 * len(rows) > 100
