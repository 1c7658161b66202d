"""Word-statistics jobs over the article lines of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.patterns import UWS_CHARS
from loglens.operators import text as T
from loglens.operators.full_text import write_index
from loglens.plans import common as C
from loglens.plans.sql_parts import NUWS, UWS
from loglens.session import new_work_dir


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return T.word_count(C.lines(spark, folder, "article_lines"))


_STRIP = "trim(value, '" + UWS_CHARS.replace("'", "''") + "')"

WORD_COUNT_SQL = f"""
WITH t AS (SELECT unnest(string_split(lower({_STRIP}), ' ')) AS word FROM article_lines),
c AS (SELECT word, count(*) AS count FROM t GROUP BY word)
SELECT word, count, row_number() OVER (ORDER BY count DESC, word ASC) AS rank FROM c
"""


def whitespace_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return T.whitespace_word_count(C.lines(spark, folder, "article_lines"))


WHITESPACE_WORD_COUNT_SQL = f"""
WITH t AS (SELECT unnest(regexp_extract_all(value, '{NUWS}+')) AS word FROM article_lines)
SELECT word, count(*) AS count FROM t GROUP BY word
"""


def clean_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return T.clean_word_count(C.lines(spark, folder, "article_lines"), min_len=3)


CLEAN_WORD_COUNT_SQL = r"""
WITH t AS (SELECT unnest(regexp_extract_all(lower(value), '[\p{L}\p{Nd}_]+')) AS word FROM article_lines)
SELECT word, count(*) AS count FROM t WHERE length(word) >= 3 GROUP BY word
"""


def content_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return T.content_word_count(C.lines(spark, folder, "article_lines"), C.lines(spark, folder, "stop_words"))


CONTENT_WORD_COUNT_SQL = rf"""
WITH t AS (SELECT unnest(regexp_extract_all(lower(value), '[\p{{L}}\p{{Nd}}_]+')) AS word FROM article_lines),
s AS (SELECT DISTINCT lower(trim(word, '{UWS_CHARS}')) AS word FROM stop_words)
SELECT word, count(*) AS count FROM t WHERE word NOT IN (SELECT word FROM s) GROUP BY word
"""


def document_frequency(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Top 10 words by number of articles.

    All counts are written once as ``word<TAB>articles`` text into
    ``output`` (a new work folder by default); the top list is then taken
    from the written counts, so the articles are tokenized only once.
    """
    from loglens.operators.weblogs import top_k
    from loglens.sources.sinks import export_delimited

    out = output or new_work_dir(spark, "document_frequency")
    export_delimited(T.document_frequency_all(C.articles(spark, folder)).select("word", "articles"), out)
    parts = F.split(F.col("value"), "\t", 2)
    counts = spark.read.text(out).select(
        F.get(parts, 0).alias("word"), F.get(parts, 1).cast("bigint").alias("articles")
    )
    return top_k(counts, [F.desc("articles"), F.asc("word")], 10)


DOCUMENT_FREQUENCY_SQL = f"""
WITH a AS (
  SELECT substr(s, instr(s, chr(9)) + 1) AS text, line_id FROM (
    SELECT line_id, {_STRIP} AS s FROM article_lines) WHERE instr(s, chr(9)) > 0),
t AS (SELECT DISTINCT line_id, unnest(regexp_extract_all(
        lower(regexp_replace(text, '[^A-Za-z{UWS[1:-1]}]', '', 'g')), '[a-z]+')) AS word FROM a),
c AS (SELECT word, count(*) AS articles FROM t GROUP BY word)
SELECT word, articles, CAST(rank AS INTEGER) AS rank FROM (
  SELECT word, articles, row_number() OVER (ORDER BY articles DESC, word) AS rank FROM c) WHERE rank <= 10
"""


def proper_nouns(spark: SparkSession, folder: str) -> DataFrame:
    return T.proper_nouns(C.lines(spark, folder, "article_lines"))


PROPER_NOUNS_SQL = r"""
WITH t AS (SELECT unnest(regexp_extract_all(value, '[\p{L}\p{Nd}_]+')) AS word FROM article_lines)
SELECT word, count(*) AS count FROM t WHERE regexp_full_match(word, '\p{Lu}\p{Ll}+') GROUP BY word
"""


def proper_noun_total(spark: SparkSession, folder: str) -> DataFrame:
    """Total and distinct proper nouns, read from counters of the counting pass."""
    counts = T.proper_nouns(C.lines(spark, folder, "article_lines"))
    observed, obs = T.observe_proper_noun_total(counts)
    observed.write.format("noop").mode("overwrite").save()
    got = obs.get
    return spark.createDataFrame([(got["total"], got["distinct_words"])], "total bigint, distinct_words bigint")


PROPER_NOUN_TOTAL_SQL = f"""
WITH p AS ({PROPER_NOUNS_SQL})
SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS total, count(*) AS distinct_words FROM p
"""


def article_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The words that best characterise each article."""
    return T.article_keywords(C.articles(spark, folder), k)


ARTICLE_KEYWORDS_SQL = f"""
WITH a AS (
  SELECT line_id, substr(s, 1, instr(s, chr(9)) - 1) AS article_id, lower(substr(s, instr(s, chr(9)) + 1)) AS text
  FROM (SELECT line_id, {_STRIP} AS s FROM article_lines) WHERE instr(s, chr(9)) > 0),
t AS (SELECT line_id, article_id, unnest(regexp_extract_all(text, '[\\p{{L}}\\p{{Nd}}_]+')) AS word FROM a),
o AS (SELECT line_id, article_id, word, count(*) AS occurrences FROM t WHERE length(word) >= 3 GROUP BY ALL),
f AS (SELECT word, count(*) AS articles FROM o GROUP BY word),
r AS (SELECT line_id, article_id, word, occurrences, articles,
             round(occurrences * ln((SELECT count(*) FROM a) / articles), 9) AS score FROM o JOIN f USING (word))
SELECT *, CAST(row_number() OVER (PARTITION BY line_id ORDER BY score DESC, word) AS INTEGER) AS rank
FROM r WHERE score > 0 QUALIFY rank <= 10
"""


def article_index(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Full-text index of the articles: every word's places in each of them."""
    output = output or new_work_dir(spark, "article_index")
    write_index(C.articles(spark, folder), output)
    return spark.read.parquet(output).select("word", "line_id", "article_id", "occurrences", "positions")


ARTICLE_INDEX_SQL = f"""
WITH a AS (
  SELECT line_id, substr(s, 1, instr(s, chr(9)) - 1) AS article_id,
         regexp_extract_all(lower(substr(s, instr(s, chr(9)) + 1)), '[\\p{{L}}\\p{{Nd}}_]+') AS words
  FROM (SELECT line_id, {_STRIP} AS s FROM article_lines) WHERE instr(s, chr(9)) > 0),
t AS (SELECT line_id, article_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM a)
SELECT word, line_id, article_id, count(*) AS occurrences, list(CAST(place AS INTEGER) ORDER BY place) AS positions
FROM t GROUP BY ALL
"""
