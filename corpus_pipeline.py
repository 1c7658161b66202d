"""From raw documents to token ids, in five stages.

``run`` writes each stage's result and reads it again for the next one, so a
stage starts from files and not from the plan of those before it.  Every stage
takes (spark, documents, data folder); all but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.byte_bpe import encode_documents
from loglens.llm.language_id import identify_languages, language_code
from loglens.llm.phrase_index import contamination
from loglens.llm.repeated_spans import remove_repeats
from loglens.llm.superminhash import near_duplicates
from loglens.session import new_work_dir
from loglens.sources.tables import read_table


def without(spark: SparkSession, docs: DataFrame, key: Column, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is not in ``found``, a table of one column.

    The keys are stored first.  Spark then knows their size and, if they are
    few, sends them to the texts instead of shuffling these.
    """
    path = new_work_dir(spark, "dropped")
    found.toDF("_dropped").distinct().write.parquet(path)
    return docs.join(spark.read.parquet(path), key == F.col("_dropped"), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in no language that is likelier than the rest together.

    If no document declares a language, none can be told and all are kept.
    """
    if docs.where(language_code(F.col("lang")).isNotNull()).isEmpty():
        return docs
    same = F.struct(F.xxhash64("text", "lang", "source"), F.xxhash64("source", "text", "lang"))
    rows = docs.select("text", F.col("lang").alias("declared"), F.col("source").alias("host"), same.alias("same"))
    found = identify_languages(rows, rows.select("text", "declared"))
    return without(spark, docs, same, found.where("coalesce(probability, 0) < 0.5").select("same"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one row of it.

    Of rows that share a doc_id the first in the order of all columns stays.
    Rows without a doc_id are kept.
    """
    if not docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").isEmpty():
        first = F.row_number().over(Window.partitionBy("doc_id").orderBy(*docs.columns))
        docs = docs.withColumn("_first", (first == 1) | F.col("doc_id").isNull()).where("_first").drop("_first").checkpoint()
    copies = near_duplicates(docs, words=5, percent=80).where("not kept").select("doc_id")
    return without(spark, docs, F.col("doc_id"), copies)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document holds; drop texts that vanish."""
    others = [c for c in docs.columns if c not in {"doc_id", "text", "n_chars"}]
    cut = remove_repeats(docs, whole_characters=True, others=others).withColumn("text", F.col("kept").cast("string"))
    left = cut.where("text <> ''").select("doc_id", "text", *(f"rest.{c}" for c in others), F.length("text").cast("bigint").alias("n_chars"))
    return left.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, with or without a doc_id."""
    text = F.xxhash64("text")
    texts = docs.select(text.alias("doc_id"), "text")
    return without(spark, docs, text, contamination(texts, read_table(spark, folder, "benchmark")).where("n_hit > 0").select("doc_id"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, as (doc_id, n_tokens, ids); decoding gives the text back."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = encode_documents(docs, ranks)
    return coded.select("doc_id", "n_tokens", F.split("ids", " ").cast("array<int>").alias("ids"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark phrases", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's rows."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
