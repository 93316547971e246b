"""Test the source divergence audit against a brute-force sum over the full vocabulary."""

import random
import re
from collections import Counter, defaultdict

import pytest

from matinee.llm import divergence
from matinee.llm.divergence import audit_sources, count_terms
from tests.llm.support import (
    make_edge_case_texts,
    generate_text,
    assert_same_rows,
    table,
)

SCHEMA = "text string, lang string, source string"
CONFLICTING_COLUMNS = [
    "term",
    "n",
    "item",
    "value",
    "rank",
    "part",
    "copies",
    "holders",
]


def excess(p, q):
    return (p - q) ** 2 // q


def brute_force_divergence(rows, min_documents=3, top_terms=200):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(
            rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    result = []
    for lang, sources in term_counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        probs = {}
        for name, counts in [
            *sources.items(),
            (None, sum(sources.values(), Counter())),
        ]:
            total = sum(counts[term] + 1 for term in vocabulary)
            probs[name] = [
                1 + 10**9 * (counts[term] + 1) // total for term in vocabulary
            ]
        for source, counts in sources.items():
            pairs = [
                (-sum(map(excess, probs[source], probs[other])), other.encode())
                for other in sources.keys() - {source}
            ]
            terms = [
                (-excess(p, q), term)
                for term, p, q in zip(vocabulary, probs[source], probs[None])
                if counts[term] and p > q
            ]
            for part, items in ("pair", sorted(pairs)), (
                "term",
                sorted(terms)[:top_terms],
            ):
                result += [
                    (lang, source, part, item.decode(), -value, rank)
                    for rank, (value, item) in enumerate(items, 1)
                ]
    return result


def make_edge_case_rows():
    rng = random.Random(8)
    sources = ["web", "books", "Zeitung", "école", "\N{GRINNING FACE}", "￮", "", None]
    rows = [
        (generate_text(rng, 1 + n % 60), rng.choice("ab"), rng.choice(sources))
        for n in range(300)
    ]
    rows += [
        (text, rng.choice(["a", "", None]), rng.choice(sources))
        for text in make_edge_case_texts()
    ]
    rows += [
        ("The same TEXT the", rng.choice("ab"), rng.choice(sources[:3]))
        for _ in range(400)
    ]
    rows += [
        ("123", "a", "wordless"),
        (None, "a", "blank"),
        ("rare", "c", "x"),
        ("once", "c", "y"),
    ]
    rows += [("all alone", "d", "x")] * 3 + [("one", "e", "x")] * 3 + [(None, "e", "y")]
    return rows


@pytest.mark.parametrize("is_split", [False, True])
def test_audit_matches_brute_force(spark, monkeypatch, is_split):
    if is_split:
        monkeypatch.setattr(divergence, "LANE_COUNTS", 200)
        monkeypatch.setattr(divergence, "BLOCK_SOURCES", 2)
    rows = make_edge_case_rows()
    audit = audit_sources(
        table(spark, rows, SCHEMA, *CONFLICTING_COLUMNS), top_terms=25
    )
    assert_same_rows(
        map(tuple, audit.collect()), brute_force_divergence(rows, top_terms=25)
    )


def test_duplicate_texts_are_counted_per_source(spark):
    rows = [("a A b", "en", "x")] * 3
    rows += [("a A b", "en", "y"), ("a A b", "fr", "y"), ("b", "en", "y")]
    assert_same_rows(
        map(tuple, count_terms(table(spark, rows, SCHEMA)).collect()),
        [
            ("en", "x", "a", 6, 3),
            ("en", "x", "b", 3, 3),
            ("en", "y", "a", 2, 1),
            ("en", "y", "b", 2, 2),
            ("fr", "y", "a", 2, 1),
            ("fr", "y", "b", 1, 1),
        ],
    )


def test_probabilities_are_exact_for_trillions_of_words(spark):
    n = 10**12 + 1
    total = 3 * 10**13
    vocab_size = 10**8 + 7
    df = spark.createDataFrame(
        [(n, total, vocab_size)], "n long, total long, vocabulary long"
    )
    expected = 1 + 10**9 * (n + 1) // (total + vocab_size)
    assert (
        df.select(divergence._smoothed_probability("n", "total")).first()[0] == expected
    )


def test_empty_input_returns_empty_audit(spark):
    assert audit_sources(table(spark, [], SCHEMA)).collect() == []
