"""Test importance resampling against a reference that loops over features and sorts all rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from matinee.llm import queries, selection
from matinee.llm.importance import (
    gumbel_sample,
    fit_log_ratios,
    resample,
    add_importance_weights,
)
from matinee.llm.selection import Median, select_kth_key, weighted_median
from matinee.scratch import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_edge_case_texts,
    collect_columns,
    generate_text,
    assert_same_rows,
    table,
)

RESULT_COLUMNS = ["n_features", "weight", "score", "rank"]


def hash_ngram_features(text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    return [
        zlib.crc32(ngram) % 10_000
        for ngram in words + list(map(b" ".join, zip(words, words[1:])))
    ]


def brute_force_importance(rows, targets, percent=25, min_words=20):
    features = [hash_ngram_features(text) for _, text in rows]
    source_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngram_features(text)
    )
    n_source = source_counts.total() + 10_000
    n_target = target_counts.total() + 10_000
    ratios = [
        (target_counts[b] + 1) * n_source / ((source_counts[b] + 1) * n_target)
        for b in range(10_000)
    ]
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    scored = []
    for (doc_id, _), buckets in zip(rows, features):
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        hash_key = f"7:{'' if doc_id is None else doc_id}"
        hash_value = int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))
        scored.append([doc_id, len(buckets), weight, weight + noise, None])
    eligible = [row for row in scored if (row[1] + 1) // 2 >= min_words]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0], row[1]))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], 1):
        row[4] = rank
    return list(map(tuple, scored))


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(5)
    rows = [
        *enumerate(make_edge_case_texts()),
        *[(-7, generate_text(rng, 9))] * 150,
        (None, generate_text(rng, 30)),
    ]
    targets = [generate_text(rng, 200), None, "", "Hello world"]
    docs = table(
        spark,
        rows,
        DOCUMENT_SCHEMA,
        *RESULT_COLUMNS,
        "n_words",
        "row",
        "eligible",
        "serial",
    )
    log_ratios = fit_log_ratios(docs, table(spark, enumerate(targets), DOCUMENT_SCHEMA))
    sampled = gumbel_sample(
        add_importance_weights(docs, log_ratios), percent=40, min_words=3
    )
    assert_same_rows(
        collect_columns(sampled, "doc_id", *RESULT_COLUMNS),
        brute_force_importance(rows, targets, 40, 3),
    )


def test_query_matches_brute_force(spark, medium_dir):
    docs = pq.read_table(f"{medium_dir}/documents.parquet")
    benchmark = pq.read_table(f"{medium_dir}/benchmark.parquet")
    rows = list(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
    result = queries.benchmark_like_sample(spark, medium_dir)
    assert result.dtypes == [(name, "bigint") for name in ["doc_id", *RESULT_COLUMNS]]
    assert_same_rows(
        map(tuple, result.collect()),
        brute_force_importance(rows, benchmark["text"].to_pylist()),
    )


def test_cutoff_can_fall_within_duplicate_rows(spark):
    docs = table(spark, [(1, "a b c")] * 10, DOCUMENT_SCHEMA)
    sampled = resample(docs, docs.limit(0), percent=39, min_words=1)
    assert_same_rows(
        collect_columns(sampled, "text", "rank"),
        [("a b c", rank) for rank in (1, 2, 3)],
    )


def test_sample_is_biased_toward_target_distribution(spark):
    rng = random.Random(2)
    target_syllables = "zu pe qo ix"
    rows = [
        (
            n,
            (
                generate_text(rng, 300, target_syllables)
                if n % 4 == 0
                else generate_text(rng, 300)
            ),
        )
        for n in range(200)
    ]
    target = table(
        spark, [(0, generate_text(rng, 100_000, target_syllables))], DOCUMENT_SCHEMA
    )
    sampled = collect_columns(
        resample(table(spark, rows, DOCUMENT_SCHEMA), target, percent=10), "doc_id"
    )
    assert len(sampled) == 20 and sum(doc_id % 4 == 0 for (doc_id,) in sampled) >= 15


def test_no_eligible_documents(spark):
    docs = table(spark, [(1, "too short"), (2, None)], DOCUMENT_SCHEMA)
    assert collect_columns(
        gumbel_sample(add_importance_weights(docs, fit_log_ratios(docs, docs))), "rank"
    ) == [(None,), (None,)]
    assert resample(docs.limit(0), docs).collect() == []


def test_medians_are_weighted_by_key_count():
    assert weighted_median([Median((1,), 1), Median((2,), 1), Median((9,), 5)]) == (9,)
    assert weighted_median([Median((3,), 2), Median((1,), 2)]) == (1,)


@pytest.mark.parametrize("place", [1, 777, 2000])
def test_each_iteration_prunes_a_quarter_of_sorted_skewed_keys(
    spark, monkeypatch, place
):
    rng = random.Random(place)
    leading_values = [
        rng.choice([0, 0, rng.randint(-(2**62), 2**62)]) for _ in range(2000)
    ]
    keys = sorted((value, rng.randint(0, 99)) for value in leading_values)
    partitions = [keys[:3], keys[3:60], keys[60:]]
    dfs = [
        spark.createDataFrame(partition, "a bigint, b bigint").coalesce(1)
        for partition in partitions
    ]
    remaining = []

    def weighted_median_spy(medians):
        remaining.append(sum(median.n_keys for median in medians))
        return weighted_median(medians)

    monkeypatch.setattr(selection, "weighted_median", weighted_median_spy)
    monkeypatch.setattr(selection, "HELD_KEYS", 100)
    keys_df = materialize(dfs[0].union(dfs[1]).union(dfs[2]))
    assert select_kth_key(keys_df, place) == keys[place - 1]
    assert all(
        after <= 0.75 * before for before, after in zip(remaining, remaining[1:])
    )
    assert keys_df.count() == 2000
