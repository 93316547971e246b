"""Brute-force DuckDB reference SQL for testing the job in ``tuning``."""

from matinee.plans.collaborative_sql import (
    RANKED_NEIGHBORS,
    build_ranked_candidates_sql,
)
from matinee.plans.content_sql import (
    CONTENT_RECOMMEND,
    build_content_recommendations_sql,
    build_content_vectors_sql,
)
from matinee.plans.evaluation_sql import HOLDOUT_CTES, PER_USER_METRICS

_CF_VARIANTS = [
    f"FROM ({build_ranked_candidates_sql(f'FROM ({RANKED_NEIGHBORS}) WHERE {rank_filter}')}) WHERE rank <= 10"
    for rank_filter in [
        "rank <= 20",
        *[f"rank BETWEEN 2 AND {k + 1}" for k in (5, 10, 20)],
    ]
]
_CONTENT_VARIANTS = [
    CONTENT_RECOMMEND,
    *[
        f"{build_content_recommendations_sql(build_content_vectors_sql(' ', n))} AND content_score > 0"
        for n in (1, 2, 3)
    ],
]
_MODELS = [
    ("cf", "predicted_rating", _CF_VARIANTS),
    ("content", "content_score", _CONTENT_VARIANTS),
]
_ALL_RECOMMENDATIONS = " UNION ALL ".join(
    f"""SELECT {{'name': '{model}', 'setting': {variant_index}}} AS model, user_id, rank, movie_id,
               {score_column} AS score FROM ({variant_sql})"""
    for model, score_column, variants in _MODELS
    for variant_index, variant_sql in enumerate(variants)
)
_NDCG_COLUMNS = ", ".join(
    f"max(ndcg) FILTER (model.setting = {n}) AS ndcg_{n}" for n in range(4)
)

CHOOSE_SETTINGS_AND_RECOMMEND = f"""
WITH quality AS (
    {HOLDOUT_CTES}, lists AS ({_ALL_RECOMMENDATIONS}), models AS (
        SELECT {{'name': name, 'setting': setting::INT}} AS model
        FROM unnest(['cf', 'content']) a(name), range(4) b(setting)
    ), {PER_USER_METRICS}
    SELECT model, avg(ndcg) AS ndcg FROM models LEFT JOIN per_user USING (model) GROUP BY model
), winners AS (
    SELECT first(model ORDER BY round(ndcg, 9) DESC, model.setting) AS winner, {_NDCG_COLUMNS}
    FROM quality GROUP BY model.name
)
SELECT winner.name AS model, user_id, rank, movie_id, score, winner.setting AS setting,
       COLUMNS('ndcg_')
FROM ({_ALL_RECOMMENDATIONS}) JOIN winners ON model = winner
"""
