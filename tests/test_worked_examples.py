"""Tests on small datasets with hand-computed expected results."""

from datetime import datetime

import pytest
from pyspark.sql.functions import collect_list, sort_array

from matinee.operators import item_cf, matrix
from matinee.plans import corpus, ratings
from matinee.sources.store import Table
from tests.support import assert_rows, write_input_tables

THREE_USERS = [(1, 1, 5.0), (1, 3, 3.0), (2, 1, 4.0), (2, 4, 2.0), (3, 2, 1.0)]
# Includes two duplicate (user, movie) pairs, a rating of 0 and a movie rated by only one user.
FIVE_USERS = [
    *[(1, 1, 5.0), (1, 2, 3.0), (1, 2, 4.0), (1, 3, 1.0)],
    *[(2, 1, 4.0), (2, 2, 5.0), (2, 4, 2.0)],
    *[(3, 2, 2.0), (3, 3, 3.0), (3, 4, 3.5)],
    *[(4, 1, 0.0), (4, 4, 4.5)],
    *[(5, 5, 4.0), (5, 5, 5.0)],
]
MOVIES = [
    (1, "Robot Tale (1995)", "Animation|Comedy"),
    (2, "Robot Tale 2 (1999)", "Animation|Comedy"),
    (3, "Night, The (1950)", "Film-Noir|Sci-Fi"),
    (4, "Café Orbit (2001)", "Comedy|Sci-Fi"),
    (5, "Untitled (2010)", "(no genres listed)"),
    (6, "Twin Tale (2003)", "Animation|Comedy"),
    (7, "Blank (2020)", None),
]
TAGS = [
    (1, 1, 1, "Robots"),
    (2, 2, 1, "the Café"),
    (3, 3, 1, "robots"),
    (4, 2, 4, "Space"),
    (5, 3, 4, "café"),
]
STOP_WORDS = [(word, name) for word in ("the", "no") for name in ("clean", "vector")]
REQUESTS = [
    (1, "cf", 4, None, 2),
    (2, "content", 1, None, 1),
    (3, "content", 1, None, 1, 5.0),
    *[(4, "similar", None, 2, 1)] * 2,
    (5, "CF", 4),
    (6, "cf", 4, None, 0),
]
RULES = [
    (1, 1, "block"),
    (2, 3, "boost", 2.0),
    (3, 2, "boost", 3.0, None, datetime(2025, 1, 1)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("example"),
        ratings=FIVE_USERS,
        movies=MOVIES,
        movie_tags=TAGS,
        stop_words=STOP_WORDS,
        title_searches=[(1, "Robot Tale"), (2, "robot tale")],
        list_requests=REQUESTS,
        movie_rules=RULES,
    )


@pytest.fixture(scope="module")
def site(spark, folder):
    """Return a function that runs a job on the example dataset."""
    return lambda job, **kwargs: job(spark, folder, f"{folder}/out", **kwargs)


def assert_rows_approx(actual, expected):
    assert_rows(actual, expected, tolerance=1e-6)


def test_cosine_similarities_and_predictions_for_three_users(spark, tmp_path):
    cells = matrix.rated_cells(
        spark.read.parquet(
            f"{write_input_tables(tmp_path, ratings=THREE_USERS)}/ratings.parquet"
        )
    )
    assert_rows_approx(
        item_cf.similarity_matrix(cells), [(1, 3, 1, 0.780869), (1, 4, 1, 0.624695)]
    )

    neighbors = item_cf.neighbors(cells)
    assert_rows_approx(
        item_cf.recommend(cells, neighbors, 10), [(1, 1, 4, 5.0), (2, 1, 3, 4.0)]
    )
    pairs = spark.sql(
        "VALUES (1L, 1L), (1, 2), (99, 1), (1, 99) AS pairs(user_id, movie_id)"
    )
    expected = [(1, 1, 4.123047, 2), (1, 2, 0.0, 0), (99, 1, 0.0, 0), (1, 99, 0.0, 0)]
    assert_rows_approx(item_cf.predict(pairs, cells, neighbors), expected)


def test_ratings_profile(site):
    assert_rows_approx(
        site(ratings.ratings_profile), [(7, 14, 5, 5, 5, 11, 14 / 25, 14 / 30, 3.0, 2)]
    )


def test_accent_folding_removes_only_canonical_decomposition_marks(spark, tmp_path):
    cases = {
        "Amélie": "Amelie",
        "Amélie": "Amelie",
        "ação": "acao",
        "Łódź": "Łodz",
        "한": "한",
    }
    cases |= {
        text: text for text in ("Straße", "øre", "œuf", "ﬁn", "đa", "का", "", None)
    }
    result = corpus.corpus_fold_accents(
        spark, write_input_tables(tmp_path, documents=enumerate(cases))
    )
    assert_rows(result, enumerate(cases.values()))


def test_cleaning_keeps_punctuation_and_splits_on_unicode_whitespace(spark, tmp_path):
    cases = {
        "The  Café, the, END": "cafe, the, end",
        "x y\tz\x1f w​v": "x y z w​v",
        "İZ ΟΔΟΣ": "iz οδος",
    }
    input_dir = write_input_tables(
        tmp_path, documents=enumerate(cases), stop_words=STOP_WORDS
    )
    assert_rows(corpus.corpus_clean(spark, input_dir), enumerate(cases.values()))


def test_bigrams_are_built_after_removing_default_stop_words(spark, tmp_path):
    texts = ["lord of the rings", "sci-fi's", "3d", "x_y", "a"]
    result = corpus.corpus_tfidf(
        spark, write_input_tables(tmp_path, documents=enumerate(texts))
    )
    terms = result.groupBy("doc_id").agg(sort_array(collect_list("term")))
    assert_rows(
        terms,
        enumerate(
            [["lord", "lord rings", "rings"], ["fi", "sci", "sci fi"], ["3d"], ["x_y"]]
        ),
    )
