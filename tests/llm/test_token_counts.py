"""Token counts against the SentencePiece library."""

import os
import random
import time

import pyarrow as pa
import pytest
import sentencepiece

from touchline.llm import token_counts as tc

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_odd_texts_match_the_library(library, monkeypatch):
    monkeypatch.setattr(tc, "REMEMBERED_PRETOKENS", 500)
    rng = random.Random(1)
    texts = ["", None, " ", "  ", "    a", "a" * 3000, "=" * 3001, " " * 900 + "x", "\n\n\n", "▁▁a ▁ b", "<s>hi</s> <unk>", "日本語テキスト 🎉🎉 x", "a\tb\r\n c", "\x00\x01", "ha" * 999, "é"]
    texts += ["".join(rng.choices("ab =  ▁\n-.theiné🎉_*#0", k=rng.randint(1, 60))) for _ in range(5000)]
    with open(MODEL, "rb") as f:
        counter = tc.TextTokenCounter(f.read())
    for start in range(0, len(texts), 1000):
        part = texts[start : start + 1000]
        assert counter(pa.array(part, pa.string())).tolist() == [len(library.encode(t or "")) for t in part]


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "日本語中文字"])
def test_a_megabyte_without_spaces_takes_seconds(library, letters):
    # Made up for the test: random letters, as in encoded data.
    text = "".join(random.Random(5).choices(letters, k=1_000_000 // len(letters[0].encode())))
    with open(MODEL, "rb") as f:
        counter = tc.TextTokenCounter(f.read())
    start = time.process_time()
    assert counter(pa.array([text])).tolist() == [len(library.encode(text))]
    assert time.process_time() - start < 30


def test_documents_match_the_library(spark, sample_dir, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()}
    for r in tc.document_token_counts(spark, sample_dir).collect():
        n = len(library.encode(texts[r.doc_id]))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 4096)


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "two words", 5), (1, "two words", 5), (2, None, 5)], "doc_id long, text string, n_tokens int")
    counted = tc.count_tokens(docs, MODEL, limit=1)
    assert [(r.n_tokens, r.over_limit) for r in counted.collect()] == [(2, True), (2, True), (0, False)]
    assert tc.count_tokens(docs.limit(0), MODEL).count() == 0
