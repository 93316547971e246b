"""Test Poisson replication against the inverse CDF, target proportions and edge cases."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from matinee.llm.mixing import mix_sources, repetition_rates
from tests.llm.support import collect_columns, table
from tests.support import plan_of

SCHEMA = "doc_id bigint, text string, source string"
RESULT_COLUMNS = ("copy_no", "n_copies", "shuffle_key")


def inverse_poisson(rate: float, uniform: float) -> int:
    count, cdf = 0, math.exp(-rate)
    while cdf <= uniform:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_copy_counts_match_inverse_cdf_and_target_weights(spark):
    sources = (
        ["web"] * 6000
        + ["books"] * 1000
        + [None] * 500
        + ["rare"] * 2
        + ["unwanted"] * 9
    )
    docs = table(
        spark,
        [(n, "ten chars.", s) for n, s in enumerate(sources)],
        SCHEMA,
        *RESULT_COLUMNS,
    )
    weights = {"web": 3, "books": 4, None: 1, "rare": 2, "absent": 5}
    mixed = mix_sources(docs, weights, total=100_000, seed=3)
    rows = collect_columns(mixed, "doc_id", "source", *RESULT_COLUMNS)

    rates = {"web": 0.5, "books": 4.0, None: 2.0, "rare": 1000.0}
    hashes = docs.select(
        "doc_id", "source", xxhash64(lit(3), "doc_id", "text")
    ).collect()
    expected = {
        doc_id: inverse_poisson(rates[source], (hash_value % 2**64 >> 11) / 2**53)
        for doc_id, source, hash_value in hashes
        if source in rates
    }
    assert sorted((row[0], row[2], row[3]) for row in rows) == [
        (doc_id, copy + 1, n)
        for doc_id, n in sorted(expected.items())
        for copy in range(n)
    ]
    for source, n in Counter(row[1] for row in rows).items():
        assert n == pytest.approx(1000 * weights[source], rel=0.1)

    assert [row[4] for row in rows] == sorted(row[4] for row in rows)
    assert sum(row[1] == "rare" for row in rows[:1000]) == pytest.approx(200, abs=50)
    assert "Python" not in plan_of(mixed) and "Arrow" not in plan_of(mixed)


def test_temperature_flattens_source_distribution(spark):
    docs = spark.createDataFrame(
        [(1, "x" * 16, "large"), (2, "x" * 4, "small")], SCHEMA
    )
    rates = dict(repetition_rates(docs, temperature=2).collect())
    assert rates == pytest.approx(
        {"large": 20 * (4 / 6) / 16, "small": 20 * (2 / 6) / 4}
    )


def test_edge_case_sampling_is_independent_of_partitioning(spark):
    rows = [(1, "x" * 500_000, "a"), (None, "y", "a"), (2, None, "a"), (3, "", "empty")]
    docs = table(spark, rows + [(4, "z", "a")] * 2, SCHEMA)
    mixed, mixed_repartitioned = (
        collect_columns(mix_sources(df, total=6e6), "doc_id", "copy_no")
        for df in (docs, docs.repartition(5))
    )
    assert mixed == mixed_repartitioned
    assert {doc_id for doc_id, _ in mixed} == {1, None, 2, 4}
    assert {n for (doc_id, _), n in Counter(mixed).items() if doc_id == 4} == {2}


def test_empty_input_and_empty_or_negative_weights(spark):
    assert mix_sources(table(spark, [], SCHEMA)).isEmpty()
    assert mix_sources(table(spark, [(1, "x", "a")], SCHEMA), {}).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mix_sources(table(spark, [], SCHEMA), {"a": -1})
