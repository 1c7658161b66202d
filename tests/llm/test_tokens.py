"""Token ids against those of the tokenizers' own libraries."""

import base64
import json
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from loglens.llm.byte_bpe import ByteBpe, encode_documents
from loglens.llm.token_planes import BLOCK_IDS, WordEncoder, pack, read_token_ids, unpack, write_token_ids

FOLDER = os.environ["TOKENIZER_DIR"]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _documents(spark):
    data = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")).select("doc_id", "text").collect()
    draw = random.Random(1)  # made-up texts with rare characters and long words
    odd = ["".join(draw.choices("aäß \n\t  \x1c'sE9²三🙂<|>é", k=300)) for _ in range(40)]
    odd += ["", None, " ", "<|endoftext|> it's", "ab" * 3000, "the" * 200, "=" * 999, "　x  \n\n y   ", "\x01 a\x01 \x01b !\x01. end."]
    rows = [(r.doc_id, r.text) for r in data] + [(10**6 + i, t) for i, t in enumerate(odd)]
    return rows, spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id bigint, text string, ids int").repartition(4)


def test_byte_tokens_equal_the_library(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows, docs = _documents(spark)
    expected = sorted((d or -1, " ".join(map(str, library.encode_ordinary(t or ""))), (t or "").encode()) for d, t in rows)
    found = encode_documents(docs, path).collect()
    assert sorted((r.doc_id or -1, r.ids, bytes(r.decoded)) for r in found) == expected
    assert all(r.n_tokens == len(r.ids.split()) for r in found)
    assert encode_documents(docs.limit(0), path).count() == 0


def test_an_idle_tokenizer_holds_no_database():
    tokenizer = ByteBpe(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    first = tokenizer.encode(["zqxzq wvvq"])
    tokenizer.close()
    assert tokenizer.db is None
    assert tokenizer.encode(["zqxzq wvvq"]) == first
    assert b"".join(word[2] for word in tokenizer.encode([" qzzxj"])[0]) == b" qzzxj"


def test_a_closed_tokenizer_holds_no_words():
    tokenizer = ByteBpe(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    tokenizer.encode(["zqxzq wvvq"])
    assert tokenizer.known
    tokenizer.close()
    assert not tokenizer.known


def test_written_word_tokens_equal_the_library(spark, tmp_path):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rows, docs = _documents(spark)
    write_token_ids(docs, str(tmp_path / "ids"), path, end_id=2)
    expected, start = [], 0
    for d, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = library.encode(t or "", add_special_tokens=False).ids + [2]
        expected.append((start, d, ids))
        start += len(ids)
    found = read_token_ids(spark, str(tmp_path / "ids")).collect()
    assert sorted((r.start, r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected
    write_token_ids(docs.limit(0), str(tmp_path / "none"), path, end_id=2)
    assert read_token_ids(spark, str(tmp_path / "none")).count() == 0


def test_a_tokenizer_that_keeps_capitals_is_refused(tmp_path):
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as file:
        rules = json.load(file)
    rules["normalizer"] = None
    (tmp_path / "capitals.json").write_text(json.dumps(rules))
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(str(tmp_path / "capitals.json"), 2)


def test_planes_round_trip():
    draw = np.random.default_rng(0)
    for high in (1, 255, 256, 50_000, 2**24, 2**32):
        ids = draw.integers(0, high, BLOCK_IDS + 77, dtype=np.uint64).astype("<u4")
        assert (unpack(pack(ids)) == ids).all()
    assert len(unpack(pack(np.empty(0, "<u4")))) == 0
