"""Reference DuckDB SQL for the jobs in ``ratings``, used as expected results in tests."""

HAS_IDS = "user_id IS NOT NULL AND movie_id IS NOT NULL"
IS_RATED = f"{HAS_IDS} AND rating > 0 AND rating <= 5"

CELLS = f"""
SELECT user_id, movie_id, max(rating) AS rating FROM ratings WHERE {IS_RATED} GROUP BY ALL
"""

DETAILS = "SELECT movie_id, title, replace(genres, '|', ' ') AS genres FROM movies"

GENRE_SET = """
list_filter(list_distinct(string_split(coalesce(genres, ''), '|')),
            lambda g: g NOT IN ('', '(no genres listed)'))
"""

MOVIE_GENRES = f"SELECT movie_id, title, unnest({GENRE_SET}) AS genre FROM movies"

USER_ITEM_MATRIX = f"""
SELECT user_id, movie_id, max(rating) AS rating, count(*) AS n_rows
FROM ratings WHERE {HAS_IDS} AND rating BETWEEN 0 AND 5 GROUP BY ALL
"""

RATINGS_PER_USER = """
SELECT user_id, count(movie_id) AS num_ratings, count(DISTINCT movie_id) AS num_movies
FROM ratings WHERE user_id IS NOT NULL GROUP BY ALL
"""

RATINGS_PROFILE = f"""
WITH shape AS (
    SELECT count(DISTINCT user_id) AS u, count(DISTINCT movie_id) AS i,
           count(*) FILTER (rating > 0) AS z, max((user_id = 0)::INT) AS zero_id
    FROM ({USER_ITEM_MATRIX})
), activity AS ({RATINGS_PER_USER})
SELECT (SELECT count(*) FROM movies) AS n_movies,
       (SELECT count(*) FROM ratings) AS n_ratings,
       (SELECT count(*) FROM movie_tags) AS n_tags,
       u AS matrix_users, i AS matrix_movies, z AS nonzero_cells,
       1 - z / nullif(u * i, 0) AS sparsity,
       (u * i - z + zero_id) / nullif(u * (i + 1), 0) AS sparsity_with_id_column,
       (SELECT median(num_ratings) FROM activity) AS median_ratings,
       (SELECT num_ratings FROM activity GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
           AS mode_ratings
FROM shape
"""

USER_RATING_VECTORS = f"""
SELECT user_id,
       coalesce(list(movie_id ORDER BY movie_id) FILTER (rating > 0), []) AS movie_ids,
       coalesce(list(rating ORDER BY movie_id) FILTER (rating > 0), []) AS ratings,
       sqrt(sum(rating * rating)) AS norm
FROM ({USER_ITEM_MATRIX}) GROUP BY user_id
"""

_TOP_COLUMNS = ", ".join(
    f"coalesce(max(rating) FILTER (place = {rank}), 0) AS top_{rank}"
    for rank in range(1, 11)
)

USER_ITEM_PIVOT = f"""
WITH matrix AS ({USER_ITEM_MATRIX}), chart AS (
    SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS place
    FROM matrix GROUP BY movie_id QUALIFY place <= 10
)
SELECT user_id, {_TOP_COLUMNS}, (SELECT list(movie_id ORDER BY place) FROM chart) AS movie_ids
FROM matrix LEFT JOIN chart USING (movie_id) GROUP BY user_id
"""

USER_TOP_RATED = f"""
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id)::INT AS rank,
       movie_id, title, rating, genres
FROM ratings LEFT JOIN ({DETAILS}) USING (movie_id)
WHERE {HAS_IDS} AND rating BETWEEN 0 AND 5 QUALIFY rank <= 5
"""

LIKED_MOVIES = f"""
SELECT user_id, movie_id, count(*) AS n_likes, sum(rating / 5) AS weight
FROM ratings JOIN movies USING (movie_id)
WHERE {HAS_IDS} AND rating BETWEEN 4 AND 5 GROUP BY ALL
"""

USER_GENRE_AFFINITY = f"""
SELECT user_id, genre, count(*) AS n_movies, count(*) FILTER (rating >= 4) AS n_liked,
       avg(rating) AS mean_rating, count(*) / max(n_cells) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n_cells FROM ({CELLS}))
JOIN ({MOVIE_GENRES}) USING (movie_id) GROUP BY user_id, genre
"""
