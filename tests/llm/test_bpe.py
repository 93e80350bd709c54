"""Encoding, decoding and token files against the tokenizers library."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from epicentre.llm import bpe, queries, token_files

# Made-up texts: odd characters, marks, white space and lengths.
TEXTS = [
    None, "", " \n\t ", "Plain words, it's 12 o'clock!", "a\x1fb \x85 c d", "<|endoftext|>x <|startoftext|>",
    "é́a ÉCOLE Ünï ﬁ ½² İx ΑΣ ǅ Ŀx ŉ ſt ĳ÷×ß \u00ad\u00aa ÿŸ", "日本語のテスト 👍🏽", "x" * 3000, "ab" * 500 + " zq9" * 500, "Plain words, it's 12 o'clock!",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.tokenizer_path())


def table(spark):
    rows = [(n, t, "clash", n) for n, t in enumerate(TEXTS)] + [(None, "no id", "clash", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, id long")


def test_ids_and_decoding_match_library(spark, library):
    found = {r["doc_id"]: r for r in bpe.text_digests(table(spark), queries.tokenizer_path()).collect()}
    ids = {r["doc_id"]: r["token_ids"] for r in bpe.encoded(table(spark), queries.tokenizer_path()).collect()}
    assert len(found) == len(ids) == len(TEXTS) + 1
    for n, text in enumerate(TEXTS):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids[n] == expected
        assert found[n]["n_tokens"] == len(expected)
        assert found[n]["ids_sha256"] == hashlib.sha256(" ".join(map(str, expected)).encode()).hexdigest()
        decoded = library.decode(expected, skip_special_tokens=False)
        assert found[n]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_decoded_texts_match_library(spark, library):
    tokens = bpe.encoded(table(spark), queries.tokenizer_path())
    texts = {r["doc_id"]: r["text"] for r in bpe.decoded(tokens, queries.tokenizer_path()).collect()}
    for n, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert texts[n] == library.decode(ids, skip_special_tokens=False)


def test_whole_documents_table_matches_library(spark, sf001, library):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()
    found = {r["doc_id"]: r["ids_sha256"] for r in queries.encode_decode(spark, sf001).collect()}
    for doc in docs:
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids
        assert found[doc["doc_id"]] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_token_files_round_trip(spark, library, scratch):
    manifest = token_files.write_token_files(table(spark), queries.tokenizer_path(), scratch, 2)
    rows = sorted(token_files.read_token_files(manifest, scratch).collect(), key=lambda r: r["doc_id"])
    assert [r["doc_id"] for r in rows] == list(range(len(TEXTS)))
    start = 0
    for row, text in zip(rows, TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        start += len(ids)
    part = manifest.orderBy("first_id").first()
    doc, ids = token_files.read_token_record(scratch, part["file"], part["n_docs"] - 1)
    assert doc == part["first_id"] + part["n_docs"] - 1
    assert zlib.crc32(ids.astype("<u4").tobytes()) == zlib.crc32(rows[doc]["token_ids"])


def test_damaged_record_is_noticed(tmp_path):
    good = token_files.framed(b"12345678abcd")
    for at in (0, 9, 14, len(good) - 1):
        (tmp_path / "f").write_bytes(good[:at] + bytes([good[at] ^ 1]) + good[at + 1:])
        with open(tmp_path / "f", "rb") as stream, pytest.raises(ValueError):
            token_files.read_record(stream)


def test_empty_table(spark, scratch):
    none = table(spark).limit(0)
    assert bpe.text_digests(none, queries.tokenizer_path()).count() == 0
    manifest = token_files.write_token_files(none, queries.tokenizer_path(), scratch, 2)
    assert token_files.read_token_files(manifest, scratch).count() == 0
