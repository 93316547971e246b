"""Helpers for small test corpora. All texts, URLs and vectors in this directory are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Column names that collide with the operators' internal columns or require escaping.
PASSTHROUGH_COLUMNS = [
    "key",
    "_key",
    "Found",
    "whole",
    "digest",
    "id",
    "node",
    "parts",
    "draw",
    "a.b",
    "`",
]
PASSTHROUGH_VALUE = "untouched"


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, *output_cols: str
) -> DataFrame:
    """Create a DataFrame with extra columns colliding with internal names and ``output_cols``."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns(
        {name: lit(PASSTHROUGH_VALUE) for name in [*PASSTHROUGH_COLUMNS, *output_cols]}
    )


def collect_columns(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as tuples, asserting that the passthrough columns are unchanged."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    rows = df.collect()
    assert all(
        row[name] == PASSTHROUGH_VALUE for row in rows for name in PASSTHROUGH_COLUMNS
    )
    return [tuple(row[name] for name in columns) for row in rows]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka to mi ra su ne lo vi"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def brute_force_component_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list:
    """Return the minimum ID in each row's connected component, comparing all pairs of rows."""
    components = [{row} for row in range(len(ids))]
    for a, b in combinations(range(len(ids)), 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]


def make_edge_case_texts() -> list[str | None]:
    """Return texts that cover common tokenizer edge cases."""
    rng = random.Random(1)
    alphabet = (
        "aab  \n\t'sße1.é漢\N{GRINNING FACE}\x00\x1f\x85\xa0\N{LOWER ONE EIGHTH BLOCK}"
    )
    unicode_sample = [
        chr(code) for code in range(1, 0x20000, 37) if not 0xD800 <= code < 0xE000
    ]
    return [
        None,
        "",
        " ",
        "Hello world",
        "Hello world",
        "  It's 12345 o'clock,\r\n\r\n   they'll say.  ",
        "<s> </s> <unk> <0x41> <|endoftext|>",
        "a" * 3001,
        " " * 3001 + "x",
        "=" * 700 + "-=" * 333,
        "".join(rng.choices("etaoinsh", k=20_000)),
        " ".join(unicode_sample),
        generate_text(rng, 200_000),
        *["".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(400)],
    ]
