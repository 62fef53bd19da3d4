"""Encoding by distinct marked words against the library's own encoding. All texts are made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from txnlake.llm import sentence_pieces
from txnlake.llm.token_files import tokenizer_file

ODD = [None, "", " ", "  ", "a", " a", "a ", "  a   b  ", "a\tb\n c", "\n", "▁x ▁▁ y▁", "ﬁ é é　b", "🙂漢字 🙂", "x\0y"]
ODD += ["<s> a</s> <0x0A> <unk>", "x" * 3000, " " * 500, "many words " * 3000, "tied", "tied", "\r\n {\r\n"]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


def test_marked_words_encode_like_whole_texts(model):
    rng = random.Random(0)
    letters = "ab eéT  ▁.,\n\t漢🙂1<s>'-"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(5000)]
    ids, offsets = sentence_pieces.encode_texts(model, texts)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == model.encode(texts)


def test_ids_and_decoded_texts_equal_the_library(spark, model, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "SLICE_BYTES", 50)
    rows = [(i, t, "kept") for i, t in enumerate(ODD)] + [(0, None, "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    path = tokenizer_file("piece_bpe_32k.model")
    got = sentence_pieces.decode(sentence_pieces.encode(docs, path), path).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = model.encode(ODD[r.doc_id] or "")
        assert (r.ids, r.decoded) == (ids, model.decode(ids))


def test_checksums(spark, model):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    for r in sentence_pieces.digests(docs, tokenizer_file("piece_bpe_32k.model")).collect():
        ids = model.encode(ODD[r.doc_id] or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(model.decode(ids).encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = tokenizer_file("piece_bpe_32k.model")
    assert sentence_pieces.decode(sentence_pieces.encode(docs, path), path).filter(F.col("ids").isNotNull()).count() == 0
