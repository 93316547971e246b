"""Test the tiled Jaccard join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import chain, combinations

import pytest

from matinee.llm import jaccard_join, relay
from matinee.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_columns,
    generate_text,
    assert_same_rows,
    brute_force_component_ids,
    table,
)

RESULT_COLUMNS = ("n_shingles", "component_id")


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, " \t\n"),
    (5, "One two"),
    (6, "one\x0b\x0cTWO\r\n"),
    (7, "one\xa0two"),
    (8, "É"),
    (9, "é"),
    (10, "a a a a a a a a"),
    (11, "a a a a a"),
    (12, "a a a a"),
    (13, "a a a a \0"),
    # Sharing 9 of 12 shingles exactly meets the 75% threshold; 8 of 11 falls below it.
    (15, make_numbered_words(0, 16)),
    (14, make_numbered_words(0, 13)),
    (16, make_numbered_words(100, 115)),
    (17, make_numbered_words(100, 112)),
    (18, "said twice"),
    (18, "said twice"),
    (18, "another text"),
    (None, "said twice"),
    (None, "without any id"),
    (19, make_numbered_words(1000, 201_000)),
    (20, make_numbered_words(1000, 161_000)),
    (21, "x" * 300_000 + "y"),
    (22, "x" * 300_000 + "z"),
]


def brute_force_jaccard_join(rows, width, min_percent):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})

    def is_similar(a: int, b: int) -> bool:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and 100 * overlap >= min_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    ids = [doc_id for doc_id, _ in rows]
    links = {pair for pair in combinations(range(len(ids)), 2) if is_similar(*pair)}
    n_links = Counter(chain.from_iterable(links))
    components = brute_force_component_ids(ids, lambda *pair: pair in links)
    return [
        (ids[n], len(shingle_sets[n]), components[n], n_links[n])
        for n in range(len(ids))
    ]


def make_overlapping_texts(rng: random.Random) -> list[str]:
    """Generate a near-duplicate cluster, edit chains, and texts dominated by a shared passage."""

    def apply_random_edits(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = generate_text(
                rng, rng.randint(0, 2)
            ).split()
        return " ".join(words)

    original = generate_text(rng, 130)
    passage = generate_text(rng, 56)
    texts = [apply_random_edits(original, rng.randint(0, 6)) for _ in range(200)]
    for _ in range(12):
        texts.append(generate_text(rng, rng.randint(20, 140)))
        for _ in range(12):
            texts.append(apply_random_edits(texts[-1], rng.randint(1, 3)))
    return texts + [
        f"{passage} {generate_text(rng, rng.randint(5, 24))}" for _ in range(120)
    ]


@pytest.mark.parametrize(
    ("width", "min_percent", "count_links"),
    [(5, 75, False), (2, 90, False), (4, 80, True)],
)
def test_groups_match_brute_force(spark, monkeypatch, width, min_percent, count_links):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    monkeypatch.setattr(relay, "MAX_FAN_OUT", width * 2 - 2)
    monkeypatch.setattr(relay, "MAX_TASKS", 3)
    rng = random.Random(width)
    texts = make_overlapping_texts(rng)
    rows = [*zip(rng.sample(range(100, 10_000), len(texts)), texts), *EDGE_CASE_ROWS]
    expected = brute_force_jaccard_join(rows, width, min_percent)
    assert 30 < len({row[2] for row in expected}) < 300
    columns = (*RESULT_COLUMNS, "n_links") if count_links else RESULT_COLUMNS
    docs = table(spark, rows, DOCUMENT_SCHEMA, *columns)
    grouped = group_near_duplicates(docs, width, min_percent, count_links)
    assert_same_rows(
        collect_columns(grouped, "doc_id", *columns),
        [row[: 3 + count_links] for row in expected],
    )


def test_keeps_one_row_per_group(spark):
    deduplicated = drop_near_duplicates(table(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA))
    dropped_rows = {
        (None, "said twice"),
        *(row for row in EDGE_CASE_ROWS if row[0] in (6, 11, 15, 20)),
    }
    assert_same_rows(
        collect_columns(deduplicated, "doc_id", "text"),
        set(EDGE_CASE_ROWS) - dropped_rows,
    )


def test_empty_input_and_invalid_threshold(spark):
    assert group_near_duplicates(table(spark, [], DOCUMENT_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="min_percent"):
        group_near_duplicates(table(spark, [], DOCUMENT_SCHEMA), min_percent=0)
