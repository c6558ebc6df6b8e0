"""Token counts against encoding whole texts, on texts made up for the test."""

from __future__ import annotations

import os

import pytest
import sentencepiece

from tests.compare import data_dir
from visitlens.llm import token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a\n\nb  \n c", "\t\r\n", "the cat sat on the mat", "<s> not </s> special <unk> <0x0A>",
    "▁▁a ▁b▁ ", "naïve café é ﬁ", "中文 没有 空格", "🙂🙂 ok", "x" * 5000, "word " * 5000, "a\x00b", "　wide hard", "the cat sat on the mat",
]


def test_counts_equal_whole_encodings(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "FREQUENT", 3)
    whole = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    # Other columns may have any name.
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_bytes long, body string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.body) for r in token_counts.count_tokens(docs, MODEL, ["doc_id", "body"]).collect()}
    assert got == {i: (len((t or "").encode()), len(whole.encode(t or "")), "x") for i, t in enumerate(TEXTS)}


def test_full_caches_do_not_change_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED", 2)
    with open(MODEL, "rb") as file:
        lengths = token_counts.PieceLengths(file.read(), {"the": 1})
    text = "the cat saw the dog and the cat unbelievably ran"
    assert lengths.count(text) == len(lengths.encode(text))
    assert len(lengths) <= 3


def test_frequent_pre_tokens_over_all_texts(spark):
    docs = spark.createDataFrame([("b a a",), ("a b  c",), (None,)] * 3, "text string").repartition(4)
    assert sorted(token_counts.frequent_pre_tokens(docs, size=3)) == ["a", "b"]


def test_registered_columns_and_empty_table(spark):
    out = token_counts.document_tokens(spark, data_dir("odd"))
    assert dict(out.dtypes) == {"doc_id": "bigint", "n_bytes": "bigint", "n_tokens": "bigint", "over_limit": "boolean"}
    assert all(r.over_limit == (r.n_tokens > 4096) for r in out.collect())
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), MODEL, ["doc_id"]).collect() == []


def test_models_that_change_texts_are_refused(monkeypatch):
    with open(MODEL, "rb") as file:
        model = file.read()
    token_counts.check_model(model)
    monkeypatch.setattr(sentencepiece.SentencePieceProcessor, "normalize", lambda self, text: text.lower().strip())
    with pytest.raises(ValueError, match="changes texts"):
        token_counts.check_model(model)
