"""Word statistics over article lines.

Tokens are exploded and counted with a plain ``groupBy().count()``: Spark
combines counts inside each task before the shuffle, so a very frequent word
costs one row per task, not one row per occurrence.  Rankings use a global
range-partitioned order rather than a single-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from loglens.functions.text import (
    PROPER_NOUN,
    ascii_tokens,
    space_tokens,
    strip_unicode,
    whitespace_tokens,
    word_tokens,
)
from loglens.operators.ordering import with_positions
from loglens.session import new_work_dir


def count_tokens(lines: DataFrame, tokens: Column, word: str = "word") -> DataFrame:
    """Occurrences of every token of an array column, over all rows."""
    return (
        lines.select(F.explode(tokens).alias(word))
        .groupBy(word)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def token_count(lines: DataFrame, tokenizer: str = "whitespace", col: str = "value") -> DataFrame:
    """Occurrences per token under one of the four tokenizers."""
    from loglens.functions.text import tokens

    return count_tokens(lines, tokens(col, tokenizer))


def rank_by_count(counts: DataFrame, count: str = "count", word: str = "word", name: str = "rank") -> DataFrame:
    """1-based rank by count descending, then word ascending (code points)."""
    return with_positions(counts, [F.desc(count), F.asc(word)], name)


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Strip, lower-case and split whole lines at single spaces; ranked."""
    tokens = space_tokens(F.lower(strip_unicode(col)))
    return rank_by_count(count_tokens(lines, tokens))


def whitespace_word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Runs of non-white-space characters, case and punctuation kept."""
    return count_tokens(lines, whitespace_tokens(col))


def clean_word_count(lines: DataFrame, col: str = "value", min_len: int = 3) -> DataFrame:
    """Lower-cased Unicode words of at least ``min_len`` code points."""
    words = F.filter(word_tokens(F.lower(F.col(col))), lambda w: F.length(w) >= min_len)
    return count_tokens(lines, words)


def stop_set(stop_words: DataFrame, col: str = "word") -> DataFrame:
    return stop_words.select(F.lower(strip_unicode(col)).alias("word")).distinct()


def content_word_count(lines: DataFrame, stop_words: DataFrame, col: str = "value") -> DataFrame:
    """Lower-cased Unicode words minus a stop list.

    Counts are reduced per word before the anti-join, so it probes one row per
    word.  The stop list carries no size bound of its own, so adaptive
    execution broadcasts it only when its measured size is under the
    broadcast threshold, and joins by sorting beyond that.
    """
    counts = count_tokens(lines, word_tokens(F.lower(F.col(col))))
    return counts.join(stop_set(stop_words), "word", "left_anti")


def document_frequency_all(articles: DataFrame, col: str = "text") -> DataFrame:
    """Number of article rows containing each word (ASCII letters only)."""
    words = F.array_distinct(ascii_tokens(col))
    return (
        articles.select(F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def document_frequency(articles: DataFrame, k: int = 10, col: str = "text") -> DataFrame:
    """The k words in the most articles, ties by word; with rank."""
    from loglens.operators.weblogs import top_k

    return top_k(document_frequency_all(articles, col), [F.desc("articles"), F.asc("word")], k)


def proper_nouns(lines: DataFrame, col: str = "value") -> DataFrame:
    """Words of one capital followed by lower-case letters, case kept."""
    words = F.filter(word_tokens(col), lambda w: w.rlike(PROPER_NOUN))
    return count_tokens(lines, words)


def observe_proper_noun_total(counts: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach job counters (total occurrences, distinct words) to a pass."""
    obs = Observation("proper_nouns")
    observed = counts.observe(
        obs,
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("distinct_words"),
    )
    return observed, obs


def article_keywords(articles: DataFrame, k: int = 10, min_len: int = 3, partitions: int | None = None) -> DataFrame:
    """The k words of each article with the highest occurrences * ln(n / articles that hold the word).

    Lower-cased Unicode words of at least ``min_len`` code points.  Words of every
    article score 0 and are left out.  The (article, word) counts are written once
    and read for both the corpus frequencies and the scores.  A word with more than
    one task's share of those rows is split over several salts when the two
    are joined; there are fewer such words than tasks, so their list is broadcast.
    """
    spark = articles.sparkSession
    words = F.filter(word_tokens(F.lower(F.col("text"))), lambda w: F.length(w) >= min_len)
    # The empty word stands once in every article, so its frequency is the number of articles.
    terms = articles.select("line_id", "article_id", F.explode(F.concat(F.array(F.lit("")), words)).alias("word"))
    stored = new_work_dir(spark, "article_terms")
    terms.groupBy("line_id", "article_id", "word").agg(F.count(F.lit(1)).alias("occurrences")).write.parquet(stored)
    terms = spark.read.parquet(stored)

    frequency = terms.groupBy("word").agg(F.count(F.lit(1)).alias("articles"))
    tasks = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = max(terms.count() // tasks, 1)
    common = frequency.where(F.col("articles") > share).select("word", F.ceil(F.col("articles") / share).cast("int").alias("salts"))
    common = F.broadcast(common)
    salt = F.pmod(F.xxhash64("line_id"), F.coalesce("salts", F.lit(1))).cast("int")
    salts = F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1)
    salted = terms.where("word <> ''").join(common, "word", "left").withColumn("salt", salt).drop("salts")
    copies = frequency.join(common, "word", "left").select("word", "articles", F.explode(salts).alias("salt"))
    total = frequency.where("word = ''").select(F.col("articles").alias("n"))
    scored = salted.join(copies, ["word", "salt"]).crossJoin(F.broadcast(total))
    score = F.round(F.col("occurrences") * F.ln(F.col("n") / F.col("articles")), 9)
    best = Window.partitionBy("line_id", "article_id").orderBy(F.desc("score"), "word")
    scored = scored.withColumn("score", score).where("score > 0").withColumn("rank", F.row_number().over(best))
    return scored.where(F.col("rank") <= k).select("line_id", "article_id", "word", "occurrences", "articles", "score", "rank")
