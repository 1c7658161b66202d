"""Token ids in binary files: byte planes, compressed one by one, with an index.

A written folder holds one row per chunk of whole documents, in ascending
doc_id order.  The ids of a chunk are cut into blocks of a fixed number of
ids.  Each block is transposed, so that the lowest bytes of all its ids come
first, then the next ones, and each of these planes is compressed with
zstandard; planes above the highest id of a block are not stored.  The other
columns are the chunk's index: where it starts among all ids of its part of
the files, and the id and length of each document.  The files are Parquet, so
that Spark commits them, reads them in parallel and skips chunks by doc_id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.words import pieces
from loglens.session import new_work_dir
from loglens.sources.tables import read_table

BLOCK_IDS = 65_536
CACHED_WORDS, CACHED_STEMS = 1_000_000, 1_000_000
_CHUNK = ("part int, chunk int, first_id bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
          "blocks array<array<binary>>")


def pack(ids: np.ndarray) -> list[list[bytes]]:
    """The compressed byte planes of each block of ids (unsigned 32-bit)."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    out = []
    for start in range(0, len(ids), BLOCK_IDS):
        block = ids[start : start + BLOCK_IDS].astype("<u4")
        used = max(1, (int(block.max()).bit_length() + 7) // 8)
        planes = np.ascontiguousarray(block.view(np.uint8).reshape(-1, 4).T[:used])
        out.append([squeeze(plane.tobytes()) for plane in planes])
    return out


def unpack(blocks: list[list[bytes]]) -> np.ndarray:
    """The ids from which ``pack`` made the planes."""
    expand, out = zstandard.ZstdDecompressor().decompress, [np.empty(0, "<u4")]
    for planes in blocks:
        rows = [np.frombuffer(expand(plane), np.uint8) for plane in planes]
        block = np.zeros((len(rows[0]), 4), np.uint8)
        for i, row in enumerate(rows):
            block[:, i] = row
        out.append(block.view("<u4")[:, 0])
    return np.concatenate(out)


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases, drops white space and
    never joins a letter with punctuation or anything across white space;
    others are refused.  Each word of a text is looked up once, and what a piece
    of texts adds to the known words is encoded together.  Strings of special
    tokens in a text are ordinary text."""

    ENDS = b".,;:!?|#$%&*"
    BETWEEN = "\x01"  # stands between words that are encoded together
    TOGETHER = 100

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        whole, one, dot, two, between = (self._ids(text) for text in ("Ab.\n cD", "ab", ".", "cd", self.BETWEEN))
        if whole != one + dot + two or len(between) != 1:
            raise ValueError(f"{path} does not encode word by word in small letters")
        self.between, self.end = between[0], np.array([end_id], "<u4").tobytes()
        self.stems: dict[bytes, bytes] = {}
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbers({b"\n": 0})  # no word; stands for the end of a text
        self.ids, self.sizes = np.frombuffer(self.end, "<u4"), np.ones(1, np.int64)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_parts(self, parts: list[bytes]) -> None:
        """Add the ids of new words and word parts to ``stems``."""
        plain = [part for part in parts if self.BETWEEN.encode() not in part]
        groups = [plain[i : i + self.TOGETHER] for i in range(0, len(plain), self.TOGETHER)]
        texts = [b" \x01 ".join(group).decode() for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            cuts, raw = (4 * np.flatnonzero(ids == self.between)).tolist(), ids.tobytes()
            self.stems.update((part, raw[i:j]) for part, i, j in zip(group, [0, *(c + 4 for c in cuts)], [*cuts, len(raw)], strict=True))
        for part in set(parts).difference(plain):
            self.stems[part] = np.array(self._ids(part.decode()), "<u4").tobytes()

    def _learn(self, words: list[bytes]) -> None:
        pairs = []
        for word in words:
            stem = word.rstrip(self.ENDS)
            cut = stem != word and stem.decode()[-1:].isalpha()
            pairs.append((stem, word[len(stem) :]) if cut else (word, b""))
        if len(self.stems) > CACHED_STEMS:
            self.stems = {}
        self._encode_parts(list({p for pair in pairs for p in pair} - self.stems.keys()))
        found = [self.stems[a] + self.stems[b] for a, b in pairs]
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), "<u4")])
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, found), np.int64, len(found)) // 4])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with its end, and their number in each text."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        words, bounds = [], [0]
        for text in texts:
            words += text.encode().lower().split()
            words.append(b"\n")
            bounds.append(len(words))
        before = len(self.known)
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        if len(self.known) > before:
            self._learn(list(islice(self.known, before, None)))
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        first = np.cumsum(self.sizes) - self.sizes
        ids = self.ids[np.repeat(first[numbers] - ends + sizes, sizes) + np.arange(int(ends[-1]) if len(ends) else 0)]
        return ids, np.diff(np.concatenate([[0], ends])[bounds])


@lru_cache(maxsize=1)
def _encoder(path: str, end_id: int) -> WordEncoder:
    return WordEncoder(path, end_id)


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to the new folder ``path``.

    Each document ends with ``end_id``; a null text is empty.  Documents are in
    ascending doc_id order, those without an id first, and rows that share an
    id by their text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer, end_id)
        part, first = TaskContext.get().partitionId(), 0
        for chunk, piece in enumerate(pieces(batches)):
            ids, lengths = encoder.encode(piece.column("text").fill_null("").to_pylist())
            row = {"part": part, "chunk": chunk, "first_id": first, "n_ids": len(ids),
                   "doc_ids": piece.column("doc_id").to_pylist(), "lengths": lengths.tolist(), "blocks": pack(ids)}
            first += len(ids)
            yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("blocks", pa.list_(pa.list_(pa.binary())))])
    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(run, _CHUNK).write.option("compression", "none").parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row per written document: doc_id, start (ids of all documents
    before it), ids (its own, little-endian unsigned 32-bit numbers)."""
    chunks = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, blocks in zip(*(c.to_pylist() for c in batch.columns)):
                ids = unpack(blocks).tobytes()
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                own = [ids[4 * i : 4 * j] for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + bounds[:-1], pa.int64()), pa.array(own, pa.binary())],
                    ["doc_id", "start", "ids"])

    return chunks.join(F.broadcast(parts), "part").select(
        F.col("before") + F.col("first_id"), "doc_ids", "lengths", "blocks"
    ).mapInArrow(run, "doc_id bigint, start bigint, ids binary")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the word tokens of ``documents``, read them back and return a checksum of each document."""
    path = new_work_dir(spark, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_ids(read_table(spark, folder, "documents"), path, tokenizer, end_id=2)
    return read_token_ids(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
