"""Byte-level BPE as recursive DuckDB queries over the words of each partition.

The texts of a partition are split by the tokenizer's pattern.  A recursive
query holds the distinct new words as rows of (place, token).  Each
step joins neighbouring tokens with the merge table and contracts the leftmost
pair of lowest rank of each word, until no word has a pair left.  Ordered
aggregation then gives each word's ids and, joined with the vocabulary, the
bytes that they decode to.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.words import pieces
from loglens.sources.tables import read_table

# White space is the Unicode property, as in the tokenizer's own regular expressions.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_WORDS = 600_000
QUERY_WORDS = 40_000
LONG_WORD = 200

# A row's place is its word's number * 256 + its position in the word, so that
# neighbours differ by 1; a pair is its first token * 65536 + its second one.
ENCODE = """
WITH RECURSIVE step(place, token, open) AS (
    SELECT place, token, true FROM word_tokens
    UNION ALL
    (
        WITH best AS (
            SELECT one.place >> 8 AS word, min((merged << 8) | (one.place & 255)) AS best
            FROM step AS one
            JOIN step AS two ON two.place = one.place + 1
            JOIN merges ON pair = (one.token << 16) | two.token
            WHERE one.open
            GROUP BY word
        )
        SELECT place - (best IS NOT NULL AND place & 255 > best & 255)::BIGINT,
               CASE WHEN place & 255 = best & 255 THEN best >> 8 ELSE token END,
               best IS NOT NULL
        FROM step LEFT JOIN best ON word = place >> 8
        WHERE open AND (best IS NULL OR place & 255 <> (best & 255) + 1)
    )
)
SELECT place >> 8 AS word, string_agg(token || ' ' || hex, ' ' ORDER BY place) AS tokens
FROM step JOIN vocabulary USING (token) WHERE NOT open GROUP BY word
"""


class ByteBpe:
    """Encodes words with a rank file; keeps the words that it has seen until it is closed."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.bytes = [self.ranks[bytes([b])] for b in range(256)]
        self.known: dict[str, tuple[int, str, bytes]] = {}
        self.split = regex.compile(PATTERN).findall
        merges = [(self.ranks[t[:i]] << 16 | self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                  for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        self.merges = dict(zip(("pair", "merged"), (pa.array(x, pa.int64()) for x in zip(*merges))))
        self.vocabulary = {"token": pa.array(self.ranks.values(), pa.int64()), "hex": pa.array([t.hex() for t in self.ranks])}
        self.db: duckdb.DuckDBPyConnection | None = None

    def close(self) -> None:
        """Give back the memory of the database and of the words seen; both are made again for the next texts."""
        self.known = {}
        if self.db is not None:
            self.db.close()
            self.db = None

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS FROM given")
        self.db.unregister("given")

    def _long(self, word: bytes) -> list[int]:
        """The same contraction for one very long word, with a heap of its pairs."""
        parts: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (rank := self.ranks.get(pair := parts[i] + parts[after[i]])) is not None:
                heapq.heappush(heap, (rank, i, pair))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= len(parts) or len(parts[i]) + len(parts[j]) != len(pair):
                continue
            parts[i], parts[j], after[i] = pair, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [self.ranks[part] for part in parts if part is not None]

    def learn(self, words: list[str]) -> None:
        """Encode and decode new words."""
        if self.db is None:
            self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
            self._table("merges", **self.merges)
            self._table("vocabulary", **self.vocabulary)
        place, token = [], []
        for i, word in enumerate(words):
            data = word.encode()
            whole = self.ranks.get(data)
            if whole is not None or len(data) > LONG_WORD:
                ids = self._long(data) if whole is None else [whole]
                self.known[word] = len(ids), " ".join(map(str, ids)), b"".join(map(self.tokens.__getitem__, ids))
            else:
                place += range(i << 8, (i << 8) + len(data))
                token += map(self.bytes.__getitem__, data)
        self._table("word_tokens", place=pa.array(place, pa.int64()), token=pa.array(token, pa.int64()))
        for i, tokens in self.db.execute(ENCODE).fetchall():
            tokens = tokens.split(" ")
            self.known[words[i]] = len(tokens) // 2, " ".join(tokens[::2]), bytes.fromhex("".join(tokens[1::2]))

    def encode(self, texts: list[str]) -> list[list[tuple[int, str, bytes]]]:
        """For each text its words' (number of tokens, ids, decoded bytes)."""
        words = [self.split(text) for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        new = sorted({w for text in words for w in text} - self.known.keys())
        for start in range(0, len(new), QUERY_WORDS):
            self.learn(new[start : start + QUERY_WORDS])
        return [[self.known[w] for w in text] for text in words]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> ByteBpe:
    return ByteBpe(path)


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode ``text`` by the rank file ``ranks`` and decode the ids again.

    One row per row of ``docs``: doc_id, n_tokens, ids (decimal, joined by
    spaces) and decoded (bytes).  A null text is empty, strings of special
    tokens are ordinary text, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = _tokenizer(ranks).encode(piece.column("text").fill_null("").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array([sum(w[0] for w in text) for text in words], pa.int64()),
                 pa.array([" ".join([w[1] for w in text]) for text in words], pa.string()),
                 pa.array([b"".join([w[2] for w in text]) for text in words], pa.binary())],
                ["doc_id", "n_tokens", "ids", "decoded"])
        _tokenizer(ranks).close()  # the process waits for other tasks, perhaps of other jobs

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return docs.mapInArrow(run, "doc_id bigint, n_tokens bigint, ids string, decoded binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the byte-level tokens of ``documents`` and of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_documents(read_table(spark, folder, "documents"), ranks).select(
        "doc_id", "n_tokens", F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
