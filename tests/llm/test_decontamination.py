"""Tests for decontamination against a brute-force search of every window at every position."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import decontamination
from matinee.llm.decontamination import (
    drop_contaminated,
    longest_matches,
    mark_contamination,
)
from matinee.llm.suffix_array import SuffixArray
from matinee.llm.words import LETTERS_AND_DIGITS, split_words
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    PASSTHROUGH_VALUE,
    make_edge_case_texts,
    collect_columns,
    generate_text,
    assert_same_rows,
    table,
)
from tests.support import plan_of

ITEM_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ["n_words", "n_hit", "longest_match", "item_ids", "contaminated"]
WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD_PATTERN.findall((text or "").encode().lower())


def common_length(left, right):
    mismatches = (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def brute_force_contamination(text, items, window):
    words = words_of(text)
    matched_positions = set()
    longest = 0
    item_ids = set()
    for item_id, item in items:
        item = words_of(item)
        for start in range(len(item)):
            for pos in range(len(words)):
                if words[pos] != item[start]:
                    continue
                if (n := common_length(item[start:], words[pos:])) >= min(
                    window, len(item)
                ):
                    matched_positions |= set(range(pos, pos + n))
                    longest = max(longest, n)
                    item_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(matched_positions),
        longest,
        sorted(item_ids),
        bool(matched_positions),
    )


def make_contaminated_corpus():
    rng = random.Random(3)
    template = generate_text(rng, 12)
    texts = [generate_text(rng, rng.randint(10, 40)) for _ in range(8)]
    items = [
        *enumerate(texts, 8),
        (8, texts[0]),
        (100, f"{template} x"),
        (20, f"y {template}"),
    ]
    items += [
        (None, "Nameless item"),
        (1, None),
        (2, "..."),
        (3, "Grüße, 42!"),
        (3, "same id"),
    ]
    docs = [
        *[
            f"{generate_text(rng, 30)} {text.upper()}\n{generate_text(rng, 5)}"
            for text in texts[:3]
        ],
        *[" ".join(texts[3].split()[:n]) for n in (9, 10)],
        "-".join(texts[4].split()) + " " + texts[5],
        *[template] * 3,
        "GRüße 42 nameless ITEM",
        "GRÜßE 42 same, id",
        "nameless",
        "item",
        None,
        "",
        "?!",
        *[generate_text(rng, 80) for _ in range(10)],
    ]
    return [*enumerate(docs), (0, docs[0]), (None, texts[6])], items


@pytest.fixture(params=["broadcast", "tiles"])
def either_way(request, monkeypatch):
    if request.param == "tiles":
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", 700)


def test_mark_contamination_matches_brute_force(spark, either_way):
    rows, items = make_contaminated_corpus()
    docs = table(spark, rows, DOCUMENT_SCHEMA, *RESULT_COLUMNS, "spans")
    marked = mark_contamination(docs, table(spark, items, ITEM_SCHEMA))
    actual = collect_columns(marked, "doc_id", *RESULT_COLUMNS, "text", "spans")
    assert_same_rows(
        [row[:-2] for row in actual],
        [
            (doc_id, *brute_force_contamination(text, items, 10))
            for doc_id, text in rows
        ],
    )
    for *_, text, spans in actual:
        assert all(left.end < right.start for left, right in zip(spans, spans[1:]))
        for span in spans:
            passage = text.encode()[span.start_byte : span.end_byte].decode()
            assert words_of(passage) == words_of(text)[span.start : span.end]
            assert passage[0].isalnum() and passage[-1].isalnum()


def test_returns_longest_match_and_first_location_per_item(spark, either_way):
    rows, items = make_contaminated_corpus()
    best_matches = {}
    for item_id, item in items:
        item, key = words_of(item), "" if item_id is None else str(item_id)
        for doc_id, words in [(doc_id, words_of(text)) for doc_id, text in rows]:
            for start in range(len(item)):
                for pos in [
                    pos for pos, word in enumerate(words) if word == item[start]
                ]:
                    n = common_length(item[start:], words[pos:])
                    match = -n, start, doc_id is None, doc_id, pos
                    best_matches[key] = min(best_matches.get(key, match), match)
    actual = longest_matches(
        table(spark, rows, DOCUMENT_SCHEMA), table(spark, items, ITEM_SCHEMA)
    )
    assert_same_rows(
        map(tuple, actual.collect()),
        [
            (key, -n, start, doc_id, pos)
            for key, (n, start, _, doc_id, pos) in best_matches.items()
        ],
    )


def test_drop_contaminated_preserves_clean_documents_without_shuffle(spark):
    rows, items = make_contaminated_corpus()
    docs = table(spark, rows, DOCUMENT_SCHEMA, "contaminated", "row")
    clean_docs = drop_contaminated(docs, table(spark, items, ITEM_SCHEMA))
    assert clean_docs.columns == docs.columns and "Exchange" not in plan_of(clean_docs)
    assert_same_rows(
        collect_columns(clean_docs, "doc_id", "text", "contaminated"),
        [
            (*row, PASSTHROUGH_VALUE)
            for row in rows
            if not brute_force_contamination(row[1], items, 10)[-1]
        ],
    )


def test_handles_empty_input(spark):
    docs = table(spark, [(1, "a b")], DOCUMENT_SCHEMA)
    items = table(spark, [(1, "a b")], ITEM_SCHEMA)
    assert mark_contamination(docs.limit(0), items).collect() == []
    assert collect_columns(
        mark_contamination(docs, items.limit(0)), *RESULT_COLUMNS
    ) == [(2, 0, 0, [], False)]
    assert longest_matches(docs, items.limit(0)).collect() == []


def detect_in_single_shard(texts, items, window):
    block = pa.table({"item_id": [str(n) for n in range(len(items))], "text": items})
    results = decontamination._mark_shard(
        pa.array(texts), decontamination._BenchmarkBlock(block), window
    )
    return [
        (
            row["n_words"],
            sum(span["end"] - span["start"] for span in row["spans"]),
            row["longest_match"],
            sorted(row["item_ids"]),
            bool(row["spans"]),
        )
        for row in results.to_pylist()
    ]


TEXT_STRATEGY = st.lists(st.sampled_from("aab c"), max_size=30).map(" ".join)
TEXT_LIST_STRATEGY = st.lists(TEXT_STRATEGY, min_size=1, max_size=5)


@settings(max_examples=300, deadline=None)
@given(
    TEXT_LIST_STRATEGY,
    TEXT_LIST_STRATEGY,
    st.integers(1, 7),
    st.sampled_from([40, 1 << 20]),
)
def test_repetitive_texts_match_brute_force_for_any_shard_size(
    texts, items, window, shard_bytes
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
        actual = detect_in_single_shard(texts, items, window)
    assert actual == [
        brute_force_contamination(text, list(enumerate(items)), window)
        for text in texts
    ]


def test_long_texts_and_items_are_not_truncated():
    long_text = generate_text(random.Random(1), 150_000)
    actual = detect_in_single_shard(
        [f"q {long_text} q", "a " * 200_000], [long_text, "a " * 100_000], 10
    )
    assert actual == [
        (150_002, 150_000, 150_000, ["0"], True),
        (200_000, 200_000, 100_000, ["1"], True),
    ]


def test_split_words_matches_reference_regex():
    texts = make_edge_case_texts()
    words = split_words(pa.array(texts), LETTERS_AND_DIGITS)
    assert words.counts().tolist() == [len(words_of(text)) for text in texts]
    assert words.dictionary.take(words.numbers).to_pylist() == [
        word for text in texts for word in words_of(text)
    ]


def test_suffixes_are_sorted():
    # Word IDs are b=0, a=1, n=2, and the end sentinel is 3.
    index = SuffixArray(
        split_words(pa.array(["b a n a n a"]), LETTERS_AND_DIGITS), depth=6
    )
    assert index.order.tolist() == [0, 1, 3, 5, 2, 4, 6]
