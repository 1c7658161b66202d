"""The whole pipeline on a table with nulls and repeated rows, and cases placed in it."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaked = items.where("length(text) > 200").orderBy("item_id").first().text
    words = [f"word{i * i % 9973}" for i in range(400)]  # made-up texts
    rows = [(10**6, " ".join(words)), (10**6 + 1, " ".join(words[:-1])), (10**6 + 2, " ".join(f"new{i}" for i in range(99)) + " " + leaked),
            (10**6 + 3, "12 34 ..."), (10**6 + 4, " ".join(f"own{i}" for i in range(50)))]
    placed = spark.createDataFrame([(d, t, "en", "made", len(t)) for d, t in rows], docs.schema)
    docs.union(placed).write.parquet(str(tmp_path / "documents.parquet"))
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    data = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns = data.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        data = stage(spark, data, str(tmp_path)).checkpoint()
        assert data.dtypes == columns
    assert {r.doc_id for r in data.where("doc_id >= 1000000").collect()} == {10**6, 10**6 + 4}
    coded = corpus_pipeline.STAGES[-1][1](spark, data, str(tmp_path))
    assert coded.count() == data.count() > 400
    assert coded.where("n_tokens <> size(ids) or n_tokens = 0").isEmpty()


def test_odd_columns_and_missing_ids(spark, tmp_path):
    # Made-up documents: a leaked text without an id, two rows with one id, columns named like those of the operators.
    item = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([(5, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"well {item} yes"), (None, "the and of with a clean text"), (1, "b the and of"), (1, "a the and of"), (2, "the and of with this")]
    docs = spark.createDataFrame([(d, t, "en", "s", len(t), "mine", 7, "kept") for d, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, declared string, host int, language string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert {tuple(r)[5:] for r in docs.collect()} == {("mine", 7, "kept")}, name
    assert sorted((r.doc_id or 0, r.text[:1]) for r in docs.collect()) == [(0, "t"), (1, "a"), (2, "t")]
    silent = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, silent, "").count() == 3
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
