"""A stored full-text index of articles, for look-ups of words and phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import word_tokens


def write_index(articles: DataFrame, path: str) -> None:
    """Write where each lower-cased Unicode word stands in each article, counted from 1.

    The table is sorted by word over all of its files, so a look-up skips the
    files and row groups of other words.  A word of very many articles fills
    several files.
    """
    words = articles.select("line_id", "article_id", F.posexplode(word_tokens(F.lower(F.col("text")))).alias("place", "word"))
    places = F.sort_array(F.collect_list(F.col("place") + 1))
    postings = words.groupBy("word", "line_id", "article_id").agg(F.count(F.lit(1)).alias("occurrences"), places.alias("positions"))
    postings = postings.repartitionByRange("word", "line_id").sortWithinPartitions("word", "line_id")
    postings.write.option("parquet.block.size", 16 << 20).parquet(path)


def find_phrase(spark: SparkSession, path: str, phrase: str) -> DataFrame:
    """Articles that hold the words of ``phrase`` one after another, and where the first of them stands.

    Reads only the index rows of these words.  A phrase without words is found nowhere.
    """
    split = spark.range(1).select(word_tokens(F.lower(F.lit(phrase))).alias("words")).first()
    offsets: dict[str, list[int]] = {}
    for offset, word in enumerate(split.words):
        offsets.setdefault(word, []).append(offset)
    rows = spark.read.parquet(path).where(F.col("word").isin(list(offsets)))
    before = F.lit(None).cast("array<int>")
    for word, places in offsets.items():
        before = F.when(F.col("word") == word, F.array(*map(F.lit, places))).otherwise(before)
    starts = rows.select("line_id", "article_id", "positions", F.explode(before).alias("offset")).select(
        "line_id", "article_id", F.explode(F.transform("positions", lambda p: p - F.col("offset"))).alias("position"))
    found = starts.groupBy("line_id", "article_id", "position").agg(F.count(F.lit(1)).alias("n"))
    return found.where(F.col("n") == len(split.words)).drop("n")
