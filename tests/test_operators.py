"""Test ranking, graph and text operators on worst-case inputs."""

import random
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, least, lit

from matinee.functions import text
from matinee.operators import documents, graph, reserves
from matinee.operators.content_index import ContentIndex
from matinee.operators.ranking import number_rows, top_k
from matinee.operators.stop_words import StopWords
from matinee.operators.title_index import TitleIndex
from tests.support import assert_rows


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE coalescing so small shuffles span multiple partitions, as they would at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_numbers_are_consecutive_across_partitions(spark, uncoalesced):
    df = spark.range(1000).select(least("id", lit(100)).alias("key"), "id")
    expected = [
        (i, i, 1, 1) if i < 100 else (100, i, 1000 - i, 900) for i in range(1000)
    ]
    assert_rows(number_rows(df, ["key"], [desc("id")]), expected)


def test_top_k_treats_scores_within_float_tolerance_as_ties(spark):
    df = spark.sql(
        "VALUES (0, 2, 0.1d + 0.2d), (0, 1, 0.3d), (0, 3, 0.300000001d) AS t(key, id, score)"
    )
    assert_rows(
        top_k(df, ["key"], "score", "id", 2).select("rank", "id"), [(1, 3), (2, 1)]
    )


def test_content_index_groups_vectors_within_float_tolerance(spark):
    vectors = spark.sql(
        "VALUES (1L, 'a', 0.1d + 0.2d), (2, 'a', 0.3d) t(movie_id, term, weight)"
    )
    assert_rows(
        ContentIndex.build(vectors.select("movie_id"), vectors).groups, [(1, 2)]
    )


def test_connected_components_handles_long_path(spark):
    path = random.Random(0).sample(range(10, 610), 600)
    edges = pa.table({"a": [*path[:-1], 2, 3], "b": [*path[1:], 1, 3]})
    assert_rows(
        graph.connected_components(spark.createDataFrame(edges)),
        [(2, 1), *[(node, 10) for node in range(11, 610)]],
    )


def test_k_core_prunes_long_chain_and_keeps_ring(spark, monkeypatch):
    monkeypatch.setattr(graph, "PASSES_BEFORE_SHORTCUT", 2)
    chain = [(user, user + offset) for user in range(500) for offset in range(3)]
    ring = [
        (-1 - user, -1 - (user + offset) % 20)
        for user in range(20)
        for offset in range(3)
    ]
    users, movies = zip(*chain, *ring)
    edges = spark.createDataFrame(pa.table({"user_id": users, "movie_id": movies}))
    assert_rows(graph.k_core(edges, 3), ring)


def test_title_search_handles_single_character_patterns(spark):
    searches = spark.range(5).selectExpr(
        "id AS search_id", "concat(id, '$') AS title_regex"
    )
    movies = spark.range(30).selectExpr(
        "id AS movie_id", "concat('Part ', id) AS title"
    )
    assert_rows(
        TitleIndex.build(movies).search(searches),
        [(i, True, 3, i, f"Part {i}") for i in range(5)],
    )


def test_new_rating_of_popular_movie_pairs_only_with_same_user_history(spark):
    pairs = spark.range(1000).selectExpr(
        "id AS user_id", "explode(array(0, id + 1)) AS movie_id"
    )
    existing = pairs.withColumn("rating", lit(2.0)).where(
        "user_id <> 7 OR movie_id <> 0"
    )
    updates = spark.sql("VALUES (7L, 0L, 3d) AS cells(user_id, movie_id, rating)")
    assert_rows(
        reserves.product_changes(reserves.merge_user_histories(existing, updates)),
        [(0, 8, 6.0)],
    )


def test_strip_accents_uses_udf_only_for_potentially_decomposable_text(
    spark, monkeypatch
):
    def fake_pandas_udf(_):
        return lambda _: lambda column: concat(lit("sent "), column)

    unaccented = [
        "plain ASCII",
        "\u00a35 \u2013 \u201c\u6f22\u5b57\u201d \N{GRINNING FACE}",
        "",
        None,
    ]
    texts = spark.createDataFrame(
        [(value,) for value in [*unaccented, "caf\u00e9"]], "text string"
    )
    unchanged = [(value,) for value in unaccented]
    assert_rows(texts.select(text.strip_accents(col("text"))), [*unchanged, ("cafe",)])
    monkeypatch.setattr(F, "pandas_udf", fake_pandas_udf)
    assert_rows(
        texts.select(text.strip_accents(col("text"))), [*unchanged, ("sent caf\u00e9",)]
    )


def test_characters_that_bypass_udf_need_no_normalization():
    bypass_re = re.compile(
        re.sub(r"\\x\{(\w+)\}", r"\\U000\1", text.DECOMPOSABLE_PATTERN).replace("^", "")
    )
    characters = "".join(bypass_re.findall("".join(map(chr, range(0x20000)))))
    assert len(characters) > 20_000 and unicodedata.is_normalized("NFD", characters)
    assert not any(
        unicodedata.category(character)[0] == "M" for character in characters
    )


def test_ngrams_span_document_chunks(spark, monkeypatch):
    monkeypatch.setattr(documents, "PIECE_BITS", 0)
    movies = spark.sql("VALUES (1L, 'War') AS movies(movie_id, genres)")
    tags = spark.sql(
        "VALUES (1L, 1L, 'mud'), (1, 2, 'the'), (1, 3, 'rain'), (1, 4, 'cold night')"
    ).toDF("movie_id", "line_no", "tag")
    term_config = documents.TermConfig(" ", (3, 4))
    expected = ["war mud rain", "mud rain cold", "rain cold night"]
    expected += ["war mud rain cold", "mud rain cold night"]
    assert_rows(
        documents.term_counts(movies, tags, StopWords.english(spark), term_config),
        [(1, term, 1) for term in expected],
    )
