"""A naive Bayes classifier that predicts a genre from a movie's tags.

The model is a table of counts, so a movie's own labels can be subtracted from it. Every labelled
movie therefore gets a leave-one-out prediction, and accuracy on those movies is held-out accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    log1p,
    lower,
    size,
    struct,
    when,
)

from matinee.functions import text
from matinee.functions.genres import parse_genres
from matinee.functions.scores import quantize_score
from matinee.scratch import materialize, materialize_with_metrics

# Number of most frequent genres that are candidates for every movie, regardless of its tags.
COMMON_GENRES = 32


def predict_genres(movies: DataFrame, tags: DataFrame, smoothing: float) -> DataFrame:
    """Return ``movie_id, labelled, predicted_genre, is_right`` for each tagged movie in ``movies``.

    ``smoothing`` is each word's pseudo-count, in movies, distributed according to the genre priors.
    """
    tags = tags.filter(col("tag").isNotNull())
    tagged_movies, metrics = materialize_with_metrics(
        movies.join(tags.select("movie_id").distinct(), "movie_id")
        .select("movie_id", parse_genres().alias("genres"))
        .withColumn("labelled", size("genres") > 0),
        labelled=count_if("labelled"),
    )
    tokens = text.tokens(text.strip_accents(lower("tag")))
    words = materialize(
        tags.select("movie_id", explode(tokens).alias("word")).distinct()
    )
    labels = tagged_movies.select("movie_id", explode("genres").alias("genre"))
    genre_counts = materialize(labels.groupBy("genre").agg(count("*").alias("n_genre")))
    word_counts = materialize(
        words.join(labels, "movie_id")
        .groupBy("word", "genre")
        .agg(count("*").alias("n_both"))
    )

    common_genres = [
        row.genre
        for row in genre_counts.orderBy(desc("n_genre"), "genre").take(COMMON_GENRES)
    ]
    default_candidates = tagged_movies.select(
        "movie_id", explode(lit(common_genres).cast("array<string>")).alias("genre")
    )
    held_out_count = array_contains("genres", col("genre")).cast("int")
    prior = (col("n_genre") - held_out_count) / (
        metrics["labelled"] - col("labelled").cast("int")
    )
    word_score = log1p((col("n_both") - held_out_count) / (smoothing * col("prior")))
    predictions = (
        words.join(word_counts, "word")
        .unionByName(default_candidates, allowMissingColumns=True)
        .join(tagged_movies, "movie_id")
        .join(genre_counts, "genre")
        .filter(col("n_genre") > held_out_count)
        .withColumn("prior", prior)
        .groupBy("movie_id", "genre", "prior")
        .agg((log("prior") + coalesce(F.sum(word_score), lit(0.0))).alias("score"))
        .groupBy("movie_id")
        .agg(
            F.min(struct(-quantize_score("score"), "genre"))["genre"].alias(
                "predicted_genre"
            )
        )
    )
    is_correct = when(col("labelled"), array_contains("genres", col("predicted_genre")))
    return tagged_movies.join(predictions, "movie_id", "left").select(
        "movie_id", "labelled", "predicted_genre", is_correct.alias("is_right")
    )
