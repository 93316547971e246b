"""Test skewed joins where one hot key has a third of the rows, with AQE disabled."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from matinee.llm import line_dedup, lookups, mixing, warc
from matinee.llm.embedding_dedup import group_near_embeddings
from matinee.llm.jaccard_join import group_near_duplicates
from tests.llm.support import DOCUMENT_SCHEMA, collect_columns, assert_same_rows, table

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
IDS, HOT_IDS = range(300), range(100)


@pytest.fixture(autouse=True)
def short_lanes(monkeypatch):
    monkeypatch.setattr(lookups, "MIN_LANE_ROWS", 4)


def max_rows_per_partition(df, id_column: str, ids: range) -> int:
    """Return the largest number of rows with the given IDs in any one partition."""
    conf = df.sparkSession.conf
    original_settings = {name: conf.get(name) for name in SHUFFLE_JOIN_SETTINGS}
    try:
        for name, value in SHUFFLE_JOIN_SETTINGS.items():
            conf.set(name, value)
        rows = df.withColumn("task", spark_partition_id()).collect()
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)
    return max(Counter(row.task for row in rows if row[id_column] in ids).values())


def test_salted_join_matches_left_join_and_spreads_hot_and_null_keys(spark):
    keys = [0] * 100 + [None] * 100 + list(range(1, 101))
    df = spark.createDataFrame(
        list(zip(IDS, keys, keys)), "id bigint, key bigint, lane bigint"
    )
    counts = df.filter("key < 90").groupBy("key").count()
    joined = lookups.salted_join(df, counts, "key", col("count"), col("id"))
    assert_same_rows(joined.collect(), df.join(counts, "key", "left").collect())
    assert max_rows_per_partition(df.join(counts, "key", "left"), "id", HOT_IDS) == 100
    assert max_rows_per_partition(joined, "id", HOT_IDS) < 50
    assert max_rows_per_partition(joined, "id", range(100, 200)) < 50


def test_broadcast_respects_max_hot_keys(spark, monkeypatch):
    broadcast_rows = []
    monkeypatch.setattr(lookups, "MAX_HOT_KEYS", 5)
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda hot_keys: broadcast_rows.extend(hot_keys.collect()) or hot_keys,
    )
    df = spark.range(300).withColumn("key", expr("if(id < 100, 0, id div 10)"))
    lookups.salted_join(df, df.groupBy("key").count(), "key", col("count"), col("id"))
    assert [row.key for row in broadcast_rows] == [0]


def test_dominant_source_does_not_skew_partitions(spark, monkeypatch):
    joined = []

    def look_up_spy(*args):
        joined.extend(lookups.look_up(*args))
        return joined

    monkeypatch.setattr(mixing, "look_up", look_up_spy)
    rows = [(n, "kato", "web" if n in HOT_IDS else f"site{n}") for n in IDS]
    mixing.mix_sources(table(spark, rows, f"{DOCUMENT_SCHEMA}, source string"))
    assert max_rows_per_partition(joined[0], "doc_id", HOT_IDS) < 50


def test_duplicate_texts_do_not_skew_partitions(spark):
    docs = table(
        spark,
        [(n, "kato" if n in HOT_IDS else f"mira{n}") for n in IDS],
        DOCUMENT_SCHEMA,
    )
    grouped = group_near_duplicates(docs)
    assert_same_rows(
        collect_columns(grouped, "doc_id", "component_id"),
        [(n, n * (n >= 100)) for n in IDS],
    )
    assert max_rows_per_partition(grouped, "doc_id", HOT_IDS) < 50


def test_duplicate_vectors_do_not_skew_partitions(spark):
    rows = [(n, [1.0, 2.0], 0 if n in HOT_IDS else n) for n in IDS]
    vectors = table(spark, rows, "vec_id bigint, embedding array<float>, label int")
    grouped = group_near_embeddings(vectors)
    assert_same_rows(
        collect_columns(grouped, "vec_id", "n_links"),
        [(n, 99 * (n < 100)) for n in IDS],
    )
    assert max_rows_per_partition(grouped, "vec_id", HOT_IDS) < 50


def test_frequent_line_with_near_duplicates_does_not_skew_partitions(
    spark, monkeypatch
):
    max_fractions = []

    def salted_join_spy(*args, **kwargs):
        joined = lookups.salted_join(*args, **kwargs).withColumn("any", lit(0))
        max_fractions.append(
            max_rows_per_partition(joined, "any", range(1)) / joined.count()
        )
        return joined.drop("any")

    monkeypatch.setattr(line_dedup, "salted_join", salted_join_spy)
    rows = [(n, f"All rights reserved {chr(0x4E00 + max(n - 149, 0))}") for n in IDS]
    cleaned = line_dedup.dedup_lines(table(spark, rows, DOCUMENT_SCHEMA))
    assert_same_rows(
        collect_columns(cleaned, "doc_id", "n_removed"), [(n, int(n > 0)) for n in IDS]
    )
    assert len(max_fractions) == 6 and max(max_fractions) < 0.3


def test_warc_revisits_of_one_payload_do_not_skew_partitions(spark, tmp_path):
    rows = [
        (n, f"http://example.com/{n}", "kato" if n in HOT_IDS else f"m{n}") for n in IDS
    ]
    archive_dir = str(tmp_path / "archives")
    warc.write_warc(
        table(spark, rows, "page_id bigint, url string, html string"), archive_dir
    )
    index = warc.build_page_index(warc.read_warc(spark, archive_dir))
    actual = index.select("page_id", "payload_bytes", "refers_to").collect()
    assert_same_rows(map(tuple, actual), [(n, 4, 99 if n < 99 else None) for n in IDS])
    assert max_rows_per_partition(index, "page_id", HOT_IDS) < 50
