"""Tests for the byte-level BPE prefix encoder: parity with tiktoken and round-trip decoding."""

import base64
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken

from matinee.llm import byte_bpe, queries
from matinee.llm.tables import tokenizer_path
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_edge_case_texts,
    collect_columns,
    assert_same_rows,
    table,
)
from tests.support import plan_of


def make_tiktoken_encoder(name: str):
    lines = map(bytes.split, Path(tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def in_two_steps(docs, path):
    return byte_bpe.decode(byte_bpe.encode(docs, path), path)


@pytest.mark.parametrize(
    ("name", "code"),
    [
        (queries.BYTE_RANKS, byte_bpe.round_trip),
        ("byte_bpe_multi_50k.tiktoken", in_two_steps),
    ],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name, code):
    texts = make_edge_case_texts()
    path = tokenizer_path(name)
    ref_encode = make_tiktoken_encoder(name)
    docs = table(
        spark, [(None, text) for text in texts], DOCUMENT_SCHEMA, "token_ids", "decoded"
    )
    result = code(docs, path)
    assert plan_of(result).count("makeValid") == 1 and "Exchange" not in plan_of(result)
    assert_same_rows(
        collect_columns(result, "text", "token_ids", "decoded"),
        [(text, ref_encode(text or ""), (text or "").encode()) for text in texts],
    )


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
@pytest.mark.parametrize("few_words", [0, 300, 10**9])
def test_batched_and_per_word_encoding_match_tiktoken(monkeypatch, name, few_words):
    monkeypatch.setattr(byte_bpe, "FEW_WORDS", few_words)
    rng = random.Random(11)
    ref_encode = make_tiktoken_encoder(name)
    alphabets = ["ab", "etaoinshr", "01", "-=.", " \n", "éüß", "日本語の", "😀\0"]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(40)))
        for alphabet in alphabets * 300
    ]
    texts += [char * n for char in "a0-. " for n in range(70)]
    encoder = byte_bpe._load_batch_encoder(tokenizer_path(name))
    batches = [pa.array(texts), pa.array([""]), pa.array([], pa.string())]
    encoded = pa.concat_arrays(
        byte_bpe._encode_batches(batches, encoder, byte_bpe.SPLIT_PATTERN)
    )
    assert encoded.to_pylist() == [ref_encode(text) for text in [*texts, ""]]


def test_reencode_matches_full_encoding_after_appends_and_edits(spark):
    rng = random.Random(7)
    path = tokenizer_path(queries.BYTE_RANKS)
    rows = [(None, "new"), ("gone", None), ("a" * 999, "a" * 1000)]
    rows += [("it'", "it's"), ("x  ", "x  y")]
    for text in make_edge_case_texts()[-300:]:
        start, end = sorted(rng.choices(range(len(text) + 1), k=2))
        rows.append(
            (text, text[:start] + rng.choice(["", " ", "the", "é ß", "'"]) + text[end:])
        )
    initial = byte_bpe.reencode(
        table(spark, rows, "text string, later string", "last_tokens"), path
    )
    updated = byte_bpe.reencode(initial.withColumn("text", initial["later"]), path)
    ref_encode = make_tiktoken_encoder(queries.BYTE_RANKS)
    assert_same_rows(
        collect_columns(updated, "text", "token_ids"),
        [(new, ref_encode(new or "")) for _, new in rows],
    )


def test_reencode_ignores_incompatible_prefix_tables(spark):
    path = tokenizer_path(queries.BYTE_RANKS)
    ref_encode = make_tiktoken_encoder(queries.BYTE_RANKS)
    # Invalid prefix tables: unknown IDs, a null, a partial UTF-8 character, and one token per byte.
    prefix_tables = [[10**9], [-5, 3], [None], [127], [83, 71, 68]]
    schema = "text string, last_tokens array<int>, table_hash bigint"
    invalid_docs = table(spark, [("the", ids, 0) for ids in prefix_tables], schema)
    other_vocab_docs = byte_bpe.reencode(
        invalid_docs, tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    for docs in (invalid_docs, invalid_docs.drop("table_hash"), other_vocab_docs):
        assert (
            collect_columns(byte_bpe.reencode(docs, path), "token_ids")
            == [(ref_encode("the"),)] * 5
        )


def test_edit_recomputes_only_affected_prefix_entries():
    computed_counts = []

    class CountingEncoder(byte_bpe._PrefixEncoder):
        def extend(self, prefix_table, word):
            computed_counts.append(len(word) - len(prefix_table))
            return super().extend(prefix_table, word)

    encoder = CountingEncoder(
        **byte_bpe._load_vocabulary(tokenizer_path(queries.BYTE_RANKS))
    )
    old_words, new_words = (
        regex.findall(byte_bpe.SPLIT_PATTERN, f"{'so it ' * 99}{word}{' goes on' * 99}")
        for word in ("understands", "understanding")
    )
    cached = encoder.update([], [], old_words)
    computed_counts.clear()
    updated = encoder.update(cached, old_words, new_words)
    assert computed_counts == [len("ing")]
    assert updated == encoder.update([], [], new_words)


def test_handles_unknown_token_ids_and_empty_input(spark):
    path = tokenizer_path(queries.BYTE_RANKS)
    rows = [(None,), ([-1],), ([64, 50_256],), ([None],), ([],), ([64],)]
    decoded = byte_bpe.decode(table(spark, rows, "token_ids array<int>"), path)
    assert collect_columns(decoded, "decoded") == [(None,)] * 4 + [(b"",), (b"a",)]
    assert in_two_steps(table(spark, [], DOCUMENT_SCHEMA), path).collect() == []


def test_round_trip_query_returns_expected_digests(spark, small_dir):
    ref_encode = make_tiktoken_encoder(queries.BYTE_RANKS)
    expected = []
    for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        ids = ref_encode(row.text)
        digests = (
            hashlib.sha256(s.encode()) for s in (" ".join(map(str, ids)), row.text)
        )
        expected.append(
            (row.doc_id, len(ids), *[digest.hexdigest() for digest in digests])
        )
    assert_same_rows(
        map(tuple, queries.byte_bpe_round_trip(spark, small_dir).collect()), expected
    )
