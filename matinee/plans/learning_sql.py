"""Reference queries for testing the parts of the ``learning`` jobs that SQL can express."""

from matinee.plans.collaborative_sql import build_predictions_sql
from matinee.plans.content_sql import SIMILARITIES
from matinee.plans.evaluation_sql import HOLDOUT_CTES
from matinee.plans.ratings_sql import CELLS

_BIAS_ITERATION_CTES = "".join(f""", movies_{step + 1} AS (
        SELECT movie_id, count(*) AS n, sum(rating - mean - bias) / (count(*) + 10) AS bias
        FROM cells JOIN users_{step} USING (user_id) GROUP BY movie_id
    ), users_{step + 1} AS (
        SELECT user_id, count(*) AS n, sum(rating - mean - bias) / (count(*) + 10) AS bias
        FROM cells JOIN movies_{step + 1} USING (movie_id) GROUP BY user_id
    )""" for step in range(10))

BASELINE_BIASES = f"""
WITH cells AS (SELECT *, avg(rating) OVER () AS mean FROM ({CELLS})),
     users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM cells) {_BIAS_ITERATION_CTES}
SELECT kind, user_id AS entity_id, n AS n_cells, bias + (SELECT avg(rating) FROM cells) AS baseline
FROM (SELECT 'user' AS kind, * FROM users_10 UNION ALL SELECT 'movie', * FROM movies_10)
"""

BLEND_FEATURES = f"""
{HOLDOUT_CTES}, by_content AS (
    SELECT user_id, t.movie_id, sum(similarity * r.rating) / nullif(sum(similarity), 0) AS estimate
    FROM test t JOIN ratings r USING (user_id)
    JOIN ({SIMILARITIES}) s ON s.anchor_id = t.movie_id AND s.movie_id = r.movie_id GROUP BY ALL
)
SELECT user_mean, coalesce(mean, (SELECT avg(rating) FROM ratings)) AS movie_mean,
       coalesce(predicted_rating, user_mean) AS cf, coalesce(estimate, user_mean) AS content, rating
FROM test
JOIN (SELECT user_id, avg(rating) AS user_mean FROM ratings GROUP BY ALL) USING (user_id)
LEFT JOIN (SELECT movie_id, avg(rating) AS mean FROM ratings GROUP BY ALL) USING (movie_id)
LEFT JOIN ({build_predictions_sql()}) USING (user_id, movie_id)
LEFT JOIN by_content USING (user_id, movie_id)
"""
