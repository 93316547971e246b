"""Brute-force DuckDB reference queries for testing the jobs in ``evaluation``."""

from matinee.plans.collaborative_sql import (
    CF_RECOMMEND,
    RANKED_NEIGHBORS,
    build_neighbor_ratings_sql,
    build_predictions_sql,
    rank_by,
)
from matinee.plans.content_sql import (
    CONTENT_RECOMMEND,
    build_content_recommendations_sql,
    build_content_vectors_sql,
)
from matinee.plans.lists_sql import COMBINED_RECOMMENDATIONS, GENRE_OVERLAP
from matinee.plans.maintenance_sql import before_cutoff
from matinee.plans.ratings_sql import CELLS, GENRE_SET, IS_RATED, MOVIE_GENRES

TEMPORAL_SPLIT = f"""
SELECT user_id, movie_id, max(rating) AS rating,
       if(row_number() OVER (own ORDER BY max(ts) DESC NULLS LAST, movie_id DESC)
          <= count(*) OVER own // 5, 'test', 'train') AS split
FROM ratings WHERE {IS_RATED} GROUP BY user_id, movie_id WINDOW own AS (PARTITION BY user_id)
"""

# Shadows ``ratings`` with the training split in any query that starts with these CTEs.
HOLDOUT_CTES = f"""
WITH halves AS ({TEMPORAL_SPLIT}), test AS (FROM halves WHERE split = 'test'),
     ratings AS (FROM halves WHERE split = 'train')
"""

_ERROR_METRICS = """
(SELECT count(*) FROM test) AS n_test, count(error) AS n_predicted,
sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
"""

EVAL_RATING_ERROR = f"""
{HOLDOUT_CTES}, errors AS (
    SELECT 'global_mean' AS model, rating - (SELECT avg(rating) FROM ratings) AS error FROM test
    UNION ALL
    SELECT 'user_mean', rating - (SELECT avg(rating) FROM ratings WHERE user_id = t.user_id)
    FROM test t
    UNION ALL
    SELECT 'movie_mean', rating - (SELECT avg(rating) FROM ratings WHERE movie_id = t.movie_id)
    FROM test t
    UNION ALL
    SELECT 'item_cf', rating - predicted_rating
    FROM test JOIN ({build_predictions_sql()}) USING (user_id, movie_id)
)
SELECT model, {_ERROR_METRICS}
FROM (SELECT unnest(['global_mean', 'user_mean', 'movie_mean', 'item_cf']) AS model)
LEFT JOIN errors USING (model) GROUP BY model
"""

EVAL_NEIGHBOR_SWEEP = f"""
{HOLDOUT_CTES}, lengths AS (SELECT unnest([5, 10, 20, 40, 80]) AS k), errors AS (
    SELECT k, t.rating - sum(similarity * e.rating) / sum(similarity) AS error
    FROM test t JOIN ({build_neighbor_ratings_sql(f"{RANKED_NEIGHBORS} QUALIFY rank <= 80")}) e
    USING (user_id, movie_id) JOIN lengths ON neighbor_rank <= k
    GROUP BY k, user_id, movie_id, t.rating
)
SELECT k, {_ERROR_METRICS} FROM lengths LEFT JOIN errors USING (k) GROUP BY k
"""

_PREDICTION_METRICS = """
count(*) AS n_test, count(predicted_rating) AS n_predicted,
sqrt(avg((predicted_rating - rating) ^ 2)) AS rmse, avg(abs(predicted_rating - rating)) AS mae
"""
_LOG2_BUCKET = "coalesce(2 ^ floor(log2(nullif(n, 0))), 0)::BIGINT"

EVAL_COLD_START = f"""
{HOLDOUT_CTES}, sized AS (
    SELECT *, 'user' AS side, (SELECT count(*) FROM ratings WHERE user_id = t.user_id) AS n
    FROM test t
    UNION ALL
    SELECT *, 'movie', (SELECT count(*) FROM ratings WHERE movie_id = t.movie_id) FROM test t
)
SELECT side, {_LOG2_BUCKET} AS min_cells, {_PREDICTION_METRICS}
FROM sized LEFT JOIN ({build_predictions_sql()}) USING (user_id, movie_id) GROUP BY ALL
"""

EVAL_MODEL_AGEING = f"""
SELECT (age // 7 + 1)::INT AS week, {_PREDICTION_METRICS}
FROM (
    SELECT user_id, movie_id, max(rating) AS rating, min(load_day) - DATE '2024-12-01' AS age
    FROM ratings WHERE {IS_RATED} GROUP BY ALL
) LEFT JOIN ({before_cutoff(build_predictions_sql())}) USING (user_id, movie_id) WHERE age >= 0 GROUP BY ALL
"""

_RECOMMENDATIONS = f"""
SELECT 'cf' AS model, user_id, rank, movie_id FROM ({CF_RECOMMEND})
UNION ALL
SELECT 'content', user_id, rank, movie_id FROM ({CONTENT_RECOMMEND})
"""

# Requires the ``test``, ``models`` and ``lists`` CTEs to be defined first.
PER_USER_METRICS = """
per_user AS (
    SELECT model, user_id, count(rank) / 10 AS precision, count(rank) / count(*) AS recall,
           coalesce(sum(1 / log2(rank + 1)), 0)
           / list_sum([1 / log2(r + 2) FOR r IN range(least(count(*), 10))]) AS ndcg
    FROM (FROM test, models WHERE rating >= 4) LEFT JOIN lists USING (model, user_id, movie_id)
    GROUP BY model, user_id
)
"""

_MEAN_RANKING_METRICS = """
count(user_id) AS n_users, avg(precision) AS precision_at_10, avg(recall) AS recall_at_10,
avg(ndcg) AS ndcg_at_10
"""

EVAL_RANKING_METRICS = f"""
{HOLDOUT_CTES}, models AS (SELECT unnest(['cf', 'content', 'popular']) AS model), lists AS (
    {_RECOMMENDATIONS}
    UNION ALL
    SELECT 'popular', user_id, {rank_by("user_id", "n", "movie_id")}, movie_id
    FROM (FROM (SELECT DISTINCT user_id FROM test),
               (SELECT movie_id, count(*) AS n FROM ratings GROUP BY ALL))
    ANTI JOIN ratings USING (user_id, movie_id) QUALIFY rank <= 10
), {PER_USER_METRICS}
SELECT model, {_MEAN_RANKING_METRICS} FROM models LEFT JOIN per_user USING (model) GROUP BY model
"""

EVAL_CONTENT_SEPARATOR = f"""
{HOLDOUT_CTES}, fused AS ({build_content_vectors_sql("")}), spaced AS ({build_content_vectors_sql(" ")}), models AS (
    SELECT 'fused' AS model, count(DISTINCT term) AS n_terms FROM fused
    UNION ALL SELECT 'spaced', count(DISTINCT term) FROM spaced
), lists AS (
    SELECT 'fused' AS model, * FROM ({build_content_recommendations_sql("FROM fused")})
    UNION ALL SELECT 'spaced', * FROM ({build_content_recommendations_sql("FROM spaced")})
), {PER_USER_METRICS}, compared AS (
    SELECT *, round(ndcg, 9) > min(round(ndcg, 9)) OVER (PARTITION BY user_id) AS better
    FROM per_user
)
SELECT model AS variant, n_terms, {_MEAN_RANKING_METRICS}, count(*) FILTER (better) AS n_better
FROM models LEFT JOIN compared USING (model) GROUP BY model, n_terms
"""

EVAL_COVERAGE_DIVERSITY = f"""
WITH cells AS ({CELLS}), entries AS (
    SELECT l.*, {GENRE_SET} AS genres, m.movie_id AS listed_id,
           (SELECT count(*) FROM cells WHERE movie_id = l.movie_id) AS n
    FROM ({_RECOMMENDATIONS}) l LEFT JOIN movies m ON l.movie_id = m.movie_id
), distances AS (
    SELECT model, user_id, avg(1 - {GENRE_OVERLAP}) AS distance
    FROM entries a JOIN entries b USING (model, user_id) WHERE a.rank < b.rank GROUP BY ALL
)
SELECT model, count(DISTINCT user_id) AS n_users,
       count(DISTINCT listed_id) / nullif((SELECT count(*) FROM movies), 0) AS coverage,
       avg(log2(((SELECT count(DISTINCT user_id) FROM cells) + 1) / (n + 1))) AS novelty,
       (SELECT avg(distance) FROM distances d WHERE d.model = m.model) AS diversity
FROM (SELECT unnest(['cf', 'content']) AS model) m LEFT JOIN entries USING (model) GROUP BY model
"""

EVAL_POPULARITY_BIAS = f"""
WITH bands AS (
    SELECT movie_id, {_LOG2_BUCKET} AS min_raters, unnest(['cf', 'content']) AS model
    FROM (SELECT movie_id, count(user_id) AS n
          FROM movies FULL JOIN ({CELLS}) USING (movie_id) GROUP BY ALL)
)
SELECT model, min_raters, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT movie_id) FILTER (rank > 0) AS n_recommended, count(rank) AS n_entries,
       count(rank) / nullif(sum(count(rank)) OVER (PARTITION BY model), 0) AS share
FROM bands LEFT JOIN ({_RECOMMENDATIONS}) USING (model, movie_id) GROUP BY model, min_raters
"""

EVAL_SERENDIPITY = f"""
WITH tastes AS (
    SELECT user_id, list(genre) AS liked
    FROM ({CELLS}) JOIN ({MOVIE_GENRES}) USING (movie_id) WHERE rating >= 4 GROUP BY ALL
), entries AS (
    SELECT model, user_id, {GENRE_SET} AS offered FROM ({_RECOMMENDATIONS}) JOIN movies USING (movie_id)
)
SELECT model, count(*) AS n_entries,
       avg((NOT list_has_all(liked, offered))::INT) AS some_new_genre,
       avg((NOT list_has_any(liked, offered))::INT) AS only_new_genres
FROM entries JOIN tastes USING (user_id) WHERE len(offered) > 0 GROUP BY model
"""

CF_CONTENT_AGREEMENT = f"""
SELECT user_id, count(predicted_rating)::INT AS n_cf, count(content_score)::INT AS n_content,
       coalesce(list(movie_id ORDER BY movie_id)
                FILTER (predicted_rating + content_score IS NOT NULL), []) AS shared_ids,
       count(predicted_rating + content_score) / count(*) AS jaccard
FROM ({COMBINED_RECOMMENDATIONS}) GROUP BY user_id
"""

AB_TEST_READOUT = """
WITH entrants AS (
    SELECT experiment, user_id, min(arm) AS arm, epoch_us(min(assigned_at)) AS entered
    FROM experiment_users WHERE COLUMNS(*) IS NOT NULL
    GROUP BY experiment, user_id HAVING count(DISTINCT arm) = 1
), arms AS (
    SELECT experiment, arm, count(*) AS n_users, count(*) FILTER (converted) AS n_converted,
           avg(converted::INT) AS rate
    FROM (
        SELECT *, EXISTS (
            FROM ratings WHERE user_id = e.user_id AND movie_id IS NOT NULL
            AND rating BETWEEN 4 AND 5
            AND ts::HUGEINT * 1000000 - entered BETWEEN 0 AND 14 * 86400000000 - 1) AS converted
        FROM entrants e
    ) GROUP BY ALL
), compared AS (
    SELECT a.*, a.rate - c.rate AS lift, 1 / a.n_users + 1 / c.n_users AS spread,
           (a.n_converted + c.n_converted) / (a.n_users + c.n_users) AS p
    FROM arms a LEFT JOIN arms c
    ON a.experiment = c.experiment AND c.arm = 'control' AND a.arm <> 'control'
)
SELECT * EXCLUDE (spread, p), lift / nullif(sqrt(p * (1 - p) * spread), 0) AS z_score FROM compared
"""
