"""Token alignment against whole-text encoding and a plain count of overlapping tokens."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from epicentre.llm import queries
from epicentre.llm.alignment import PairHash, aligned_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def encoders():
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=FILES[1])


def spans(lengths):
    ends = np.cumsum(lengths).tolist()
    return list(zip([0, *ends], ends))


def plain(encoders, texts):
    """Rows of results, from whole texts and all pairs of neighbouring tokens."""
    a, b = encoders
    docs = []
    for text in texts:
        encoding = a.encode(" " + text, add_special_tokens=False) if text else None
        ids = b.encode(text) if text else []
        parts = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                 for i, p in zip(ids, map(b.id_to_piece, ids))]
        if not text or b"".join(parts) != (" " + text).encode():
            docs.append(([], [], [], ""))
            continue
        own_a, own_b = spans([len(t) for t in encoding.tokens]), spans(list(map(len, parts)))
        links = [(i, j) for i, (s, e) in zip(encoding.ids, own_a) for j, (u, v) in zip(ids, own_b) if s < v and u < e]
        groups, left_a, left_b = [], [], []
        shared = {e for _, e in own_a} & {e for _, e in own_b}
        ends = sorted(shared)
        for n, end in enumerate(ends):
            start = ends[n - 1] if n else 0
            left_a = [i for i, (s, e) in zip(encoding.ids, own_a) if start <= s and e <= end]
            left_b = [i for i, (s, e) in zip(ids, own_b) if start <= s and e <= end]
            groups.append(f"{','.join(map(str, left_a))}|{','.join(map(str, left_b))}")
        docs.append((encoding.ids, ids, links, ";".join(groups)))
    counts = Counter(link for doc in docs for link in doc[2])
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(len(x), len(y), len(g.split(";")) if g else 0, len(k), sum(counts[p] == best[p[1]] for p in k),
             sum(counts[p] for p in k), g) for x, y, k, g in docs]


# Made-up texts: odd white space, marks that tokenizers treat in their own way, and long runs.
TEXTS = [None, "", " ", "a", "the cat  sat\n on\tthe mat.\r\n x;\r\n", "▁ is no blank", "<s>a</s> <0x41> <|endoftext|>",
         "日本語のテキスト は 空白 を 持たない", "é  x   y", "\n\n  indented\n\tcode() {\r", "a\x00b \x1c c",
         "the cat sat", "the cat sat", "👍🏽 ok", "x" * 1500, "don't we'll I'M", "long words " * 100, "  ", "a" + " " * 50 + "b "]


def test_matches_whole_text_encoding(spark, encoders):
    rows = [(n, text, "x") for n, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string")
    want = plain(encoders, TEXTS)
    for size in (1 << 21, 50):
        found = {r["doc_id"]: tuple(r)[1:] for r in aligned_tokens(docs, *FILES, slice_pairs=size).collect()}
        assert [found[n] for n in range(len(TEXTS))] == want
    assert aligned_tokens(docs.limit(0), *FILES).count() == 0


def test_very_long_texts(spark):
    # Made-up texts without a place to cut, and one of many words.
    texts = ["x" * 200_000, " " * 200_000 + "y", "some words and more " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = aligned_tokens(docs, *FILES).collect()
    assert all(r["n_a"] > 0 and r["n_b"] > 0 and r["n_links"] >= max(r["n_a"], r["n_b"]) for r in found)


def test_repeated_rows_and_missing_ids_count(spark, encoders):
    docs = spark.createDataFrame([(None, "the cat"), (1, "the cat"), (1, "the cat")], "doc_id long, text string")
    found = sorted(tuple(r)[1:] for r in aligned_tokens(docs, *FILES).collect())
    assert found == sorted(plain(encoders, ["the cat"] * 3))


def test_perfect_hash_gives_every_pair_its_place():
    pairs = np.unique(np.random.default_rng(3).integers(0, 1 << 48, 100_000, dtype=np.uint64))
    index = PairHash(pairs)
    assert sorted(index.places(pairs).tolist()) == list(range(len(pairs)))
    assert (index.places(pairs + np.uint64(1 << 50)) == -1).all()
    assert len(PairHash(pairs[:0]).places(pairs[:0])) == 0


def test_whole_documents_table(spark, sf001, encoders):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) < 3000 or text is null")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    found = {r["doc_id"]: tuple(r)[1:] for r in aligned_tokens(docs, *FILES).collect()}
    assert [found[i] for i in texts] == plain(encoders, texts.values())
    rows = queries.tokenizer_alignment(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    same = {r["doc_id"]: r for r in rows}
    for doc, values in found.items():
        assert same[doc]["groups_sha256"] == (values[6] and hashlib.sha256(values[6].encode()).hexdigest())
