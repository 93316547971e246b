"""Test token counts from vectorized BPE merging against SentencePiece."""

import base64
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from matinee.llm import queries, token_counts
from matinee.llm.tables import tokenizer_path
from matinee.llm.token_counts import count_tokens
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_edge_case_texts,
    collect_columns,
    assert_same_rows,
    table,
)
from tests.support import plan_of


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_MODEL))


@pytest.mark.parametrize(
    "texts", [make_edge_case_texts(), [None, ""], []], ids=["odd", "blank", "empty"]
)
def test_counts_match_sentencepiece(spark, library, texts):
    docs = table(spark, [(None, text) for text in texts], DOCUMENT_SCHEMA, "n_tokens")
    result = count_tokens(docs, tokenizer_path(queries.PIECE_MODEL))
    assert "Exchange" not in plan_of(result)
    assert_same_rows(
        collect_columns(result, "text", "n_tokens"),
        [(t, len(library.encode(t or ""))) for t in texts],
    )


def test_long_texts_without_spaces_use_vectorized_merge(library, monkeypatch):
    rng = random.Random(4)
    scripts = [
        "的一是不了人我在有他。，",
        "のにはをたがでてとし日本語",
        "การที่และในของมี",
    ]
    texts = ["".join(rng.choices(script, k=100_000)) for script in scripts]
    texts.append(base64.b64encode(rng.randbytes(75_000)).decode())
    monkeypatch.delattr(token_counts._MergeTable, "_merge_by_heap")
    merge_table = token_counts._MergeTable(
        **token_counts._load_model(tokenizer_path(queries.PIECE_MODEL))
    )
    counts = merge_table.count(pa.array([f" {text}" for text in texts]))
    assert counts.tolist() == [len(library.encode(text)) for text in texts]


def test_document_token_counts_match_sentencepiece(spark, library, medium_dir):
    expected = []
    for row in spark.read.parquet(f"{medium_dir}/documents.parquet").collect():
        n_tokens = len(library.encode(row.text))
        expected.append((row.doc_id, len(row.text.encode()), n_tokens, n_tokens > 4096))
    assert_same_rows(
        map(tuple, queries.document_token_counts(spark, medium_dir).collect()), expected
    )
