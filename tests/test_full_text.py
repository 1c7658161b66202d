"""The stored word index: phrases found through it are those that the texts hold."""

from loglens.operators.full_text import find_phrase, write_index
from loglens.session import new_work_dir

TEXTS = ["To be, or not to be", "be to be to be", "", None, "Élan vital: to-be", "to  be not"]


def test_phrases(spark):
    articles = spark.createDataFrame([(i, f"a{i}", t) for i, t in enumerate(TEXTS)], "line_id bigint, article_id string, text string")
    path = new_work_dir(spark, "index")
    write_index(articles, path)

    def found(phrase):
        return sorted((r.line_id, r.position) for r in find_phrase(spark, path, phrase).collect())

    assert found("TO BE") == [(0, 1), (0, 5), (1, 2), (1, 4), (4, 3), (5, 1)]
    assert found("be to be") == [(1, 1), (1, 3)]
    assert found("élan") == [(4, 1)]
    assert found("be élan") == found("unheard") == found("...") == []


def test_a_look_up_reads_only_its_word(spark):
    path = new_work_dir(spark, "index")
    write_index(spark.createDataFrame([(1, "a", "x y")], "line_id bigint, article_id string, text string"), path)
    plan = find_phrase(spark, path, "x")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(word,x)" in plan or "In(word, [x])" in plan
