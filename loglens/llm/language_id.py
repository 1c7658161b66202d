"""Language of a text from several kinds of evidence, joined by Bayes' rule.

* The text: how likely its three-symbol grams are in each language, by counts
  over all texts that declare a language.
* The declared language (markup or metadata), which is right most of the time.
* The host: how often texts of the host are in each language.  Hosts with few
  texts lean on the other hosts with the same address suffix, and suffixes
  with few texts on the whole collection.

All counts are grouped aggregations.  A language is named by its two-letter
code, or by three letters if it has no shorter one.  The model has 2^14 gram
classes for each language that a text declares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.language_codes import CODES, NO_LANGUAGE
from loglens.llm.page_text import visible_text
from loglens.llm.perplexity import BITS, grams, per_text
from loglens.llm.words import mix, pieces
from loglens.session import new_work_dir
from loglens.sources.tables import read_table

GRAM_CLASSES = 1 << 14
PIECE_BYTES = 1 << 20  # a task needs about fifty times as much memory
TRUST = 0.9  # how often a declared language is right
TEXT_WEIGHT = 0.3  # neighbouring grams overlap, so each counts in part
PRIOR_TEXTS = 5.0  # texts that the next wider level counts for
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)]] = True


def language_code(declared: Column) -> Column:
    """The code of a declared language, or null.

    Tags count by their first part, of two or three letters.  Longer codes of
    the same language and English names give its usual code.
    """
    written = F.lower(F.trim(declared))
    tag = F.nullif(F.regexp_extract(written, r"^([a-z]{2,3})(?:[-_].*)?$", 1), F.lit(""))
    known = F.create_map(*(F.lit(x) for pair in CODES.items() for x in pair))
    return F.coalesce(F.try_element_at(known, F.coalesce(tag, written)), F.when(~tag.isin(*NO_LANGUAGE), tag))


def _gram_classes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    codes, offsets = grams(column)
    table = (mix(np.arange(1 << 3 * BITS, dtype=np.uint64)) % np.uint64(GRAM_CLASSES)).astype(np.int32)
    return table[codes & ((1 << 3 * BITS) - 1)], offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, np.ndarray] = {}
    for piece in pieces(batches, limit=PIECE_BYTES):
        classes, offsets = _gram_classes(piece.column("text"))
        languages = piece.column("declared").dictionary_encode()
        of_byte = np.repeat(languages.indices.to_numpy(), np.diff(offsets)).astype(np.int64)
        names = languages.dictionary.to_pylist()
        counts = np.bincount(of_byte * GRAM_CLASSES + classes, minlength=len(names) * GRAM_CLASSES)
        for name, part in zip(names, counts.reshape(len(names), GRAM_CLASSES)):
            found[name] = found.get(name, 0) + part
    for name, part in found.items():
        some = np.flatnonzero(part)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(some)), pa.array(some.astype(np.int32)), pa.array(part[some])],
                                         ["declared", "gram", "n"])


def gram_model(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``texts`` (text, declared) and the log-probability of each gram class in each."""
    named = texts.select("text", language_code(F.col("declared")).alias("declared")).where("declared is not null")
    counted = named.mapInArrow(_count, "declared string, gram int, n bigint").groupBy("declared", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counted["declared"].to_pylist()))
    counts = np.full((len(languages), GRAM_CLASSES), 0.5)
    where = np.searchsorted(np.array(languages, object), np.array(counted["declared"].to_pylist(), object)) if languages else []
    counts[where, counted["gram"].to_numpy()] += counted["n"].to_numpy()
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def identify_languages(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``language`` and ``probability`` to ``rows`` (text, declared, host, ...).

    ``known`` (text, declared) teaches how texts of each language look.  A null
    or unknown ``declared`` and a null ``host`` are no evidence.  Without a
    letter in the text, or without known languages, both new columns are null.
    Returns all rows with their columns, but without ``text``, so that the
    texts are neither stored nor shuffled; columns named like the new ones
    are replaced.
    """
    spark = rows.sparkSession
    others = [c for c in rows.columns if c not in {"text", "language", "probability"}]
    languages, logs = gram_model(known)
    if not languages:
        return rows.select(*others, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))
    model = spark.sparkContext.broadcast(logs)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=PIECE_BYTES):
            classes, offsets = _gram_classes(piece.column("text"))
            scores = TEXT_WEIGHT * np.stack([per_text(row[classes].astype(float), offsets) for row in model.value], axis=1)
            raw = piece.column("text").cast(pa.large_binary()).fill_null(b"")
            letters = per_text(_LETTERS[np.frombuffer(b"".join(raw.to_pylist()), np.uint8)], offsets)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(scores) + 1) * len(languages), pa.int32()),
                                             pa.array((scores - scores.max(axis=1, keepdims=True)).ravel()))
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in ("declared", "host", "rest")), lists, pa.array(letters > 0)],
                                             ["declared", "host", "rest", "_logs", "_letters"])

    path = new_work_dir(spark, "language-evidence")
    given = rows.select("text", "declared", "host", F.struct(*others).alias("rest"))
    schema = T.StructType([*given.drop("text").schema, T.StructField("_logs", T.ArrayType(T.DoubleType())), T.StructField("_letters", T.BooleanType())])
    given.mapInArrow(read, schema).write.parquet(path)
    seen = spark.read.parquet(path)
    suffix = F.nullif(F.regexp_extract("host", r"\.([A-Za-z]+)$", 1), F.lit(""))
    best = F.array_position("_logs", F.array_max("_logs")) - 1
    totals = [F.count_if(F.col("_best") == i).cast("double") for i in range(len(languages))]
    hosts = seen.where("_letters").select("host", suffix.alias("_suffix"), best.alias("_best")) \
        .groupBy("host", "_suffix").agg(F.array(*totals).alias("_host"))

    def summed(level: DataFrame, name: str) -> Column:
        return F.array(*(F.sum(F.get(name, F.lit(i))) for i in range(len(languages))))

    def leaning(counts: str, wider: str) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counts, wider, lambda n, p: (n + PRIOR_TEXTS * p) / (total + PRIOR_TEXTS))

    suffixes = hosts.groupBy("_suffix").agg(summed(hosts, "_host").alias("_in_suffix"))
    whole = suffixes.agg(summed(suffixes, "_in_suffix").alias("_all"))
    even = F.transform(F.coalesce("_all", F.array(*[F.lit(0.0)] * len(languages))), lambda n: F.lit(1.0 / len(languages)))
    whole = whole.select(F.coalesce("_all", F.array(*[F.lit(0.0)] * len(languages))).alias("_all"), even.alias("_even")) \
        .select(leaning("_all", "_even").alias("_any"))
    suffixes = suffixes.crossJoin(F.broadcast(whole)).select(F.col("_suffix").alias("_s"), leaning("_in_suffix", "_any").alias("_by_suffix"))
    hosts = hosts.join(suffixes, F.col("_suffix").eqNullSafe(F.col("_s"))) \
        .select(F.col("host").alias("_h"), leaning("_host", "_by_suffix").alias("_prior"))

    code, names = language_code(F.col("declared")), F.array(*map(F.lit, languages))
    wrong = (1 - TRUST) / max(1, len(languages) - 1)
    said = F.when(~F.coalesce(F.array_contains(names, code), F.lit(False)), F.transform(names, lambda _: F.lit(1.0))) \
        .otherwise(F.transform(names, lambda name: F.when(name == code, F.lit(TRUST)).otherwise(F.lit(max(wrong, 1e-9)))))
    joined = seen.join(hosts, seen.host == hosts._h, "left").withColumn("_said", said)
    prior = F.coalesce("_prior", F.transform(names, lambda _: F.lit(1.0)))
    evidence = F.zip_with(F.zip_with("_logs", "_said", lambda a, b: a + F.log(b)), prior, lambda a, b: a + F.log(b))
    joined = joined.withColumn("_sum", evidence).withColumn("_top", F.array_max("_sum"))
    share = 1 / F.aggregate("_sum", F.lit(0.0), lambda a, b: a + F.exp(b - F.col("_top")))
    return joined.select(
        *(F.col("rest")[c].alias(c) for c in others), F.when(F.col("_letters"), F.get(names, F.array_position("_sum", F.col("_top")).cast("int") - 1)).alias("language"),
        F.when(F.col("_letters"), share).alias("probability"))


def document_languages(spark: SparkSession, folder: str, least: float = 0.5) -> DataFrame:
    """Language of every row of ``documents``; its source serves as host.

    ``kept`` is false if the text has no letters, or no language reaches the
    probability ``least``.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    found = identify_languages(docs, docs.select("text", "declared"))
    return found.select("doc_id", "declared", "language", "probability", F.coalesce(F.col("probability") >= least, F.lit(False)).alias("kept"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every row of ``pages`` from its visible text, markup language, host and address suffix."""
    tag = F.regexp_extract(F.col("html"), r"(?i)<html[^>]*\blang\s*=\s*[\"']?([A-Za-z_-]+)", 1)
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    pages = read_table(spark, folder, "pages").select("page_id", F.nullif(tag, F.lit("")).alias("declared"), F.nullif(host, F.lit("")).alias("host"), "html")
    known = read_table(spark, folder, "documents").select("text", F.col("lang").alias("declared"))
    return identify_languages(visible_text(pages), known).select("page_id", "host", "declared", "language", "probability")
