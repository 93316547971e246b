"""Brute-force DuckDB reference SQL for testing the job in ``releases``."""

from matinee.plans.collaborative_sql import CF_RECOMMEND
from matinee.plans.content_sql import CONTENT_RECOMMEND
from matinee.plans.ingest_sql import DELIVERED_MOVIES, DELIVERED_RATINGS, DELIVERED_TAGS
from matinee.plans.maintenance_sql import CATALOG_UPSERT

_RECOMMENDATIONS = f"""
SELECT 'cf' AS model, user_id, rank, movie_id, predicted_rating AS score, title
FROM ({CF_RECOMMEND})
UNION ALL SELECT 'content', user_id, rank, movie_id, content_score, title FROM ({CONTENT_RECOMMEND})
"""

APPLY_DELIVERIES_AND_RECOMMEND = f"""
WITH places AS (
    SELECT line_id, row_number() OVER (ORDER BY file_name, file_line, line_id) AS place
    FROM csv_lines
), new_movies AS MATERIALIZED (
    SELECT movie_id, title, genres FROM (
        SELECT movie_id, title, genres, 0 AS place FROM ({CATALOG_UPSERT})
        UNION ALL SELECT movie_id, title, genres, place
        FROM ({DELIVERED_MOVIES}) JOIN places USING (line_id) WHERE accepted
    ) QUALIFY place = max(place) OVER (PARTITION BY movie_id)
), new_ratings AS MATERIALIZED (
    SELECT user_id, movie_id, rating FROM ratings
    UNION ALL SELECT user_id, movie_id, rating FROM ({DELIVERED_RATINGS}) WHERE accepted
), new_tags AS MATERIALIZED (
    SELECT [0, line_no] AS line_no, movie_id, tag FROM movie_tags
    UNION ALL SELECT [1, place], movie_id, tag
    FROM ({DELIVERED_TAGS}) JOIN places USING (line_id) WHERE accepted
)
SELECT n.*, o.rank AS old_rank
FROM (
    WITH movies AS (FROM new_movies), ratings AS (FROM new_ratings), movie_tags AS (FROM new_tags)
    FROM ({_RECOMMENDATIONS})
) n LEFT JOIN ({_RECOMMENDATIONS}) o USING (model, user_id, movie_id)
"""
