"""DuckDB reference queries for testing the first-run output of the jobs in ``maintenance``."""

from matinee.plans.collaborative_sql import CF_NEIGHBORS, CF_RECOMMEND
from matinee.plans.content_sql import CONTENT_VECTORS, CONTENT_VOCABULARY
from matinee.plans.ingest_sql import DELIVERED_RATINGS
from matinee.plans.ratings_sql import USER_ITEM_MATRIX


def before_cutoff(query: str) -> str:
    return (
        f"WITH ratings AS (FROM ratings WHERE load_day < '2024-12-01') FROM ({query})"
    )


MATRIX_MERGE_DELIVERIES = f"""
SELECT user_id, movie_id, greatest(o.rating, d.rating) AS rating, o.rating AS old_rating,
       CASE WHEN o.rating IS NULL THEN 'inserted' WHEN d.rating > o.rating THEN 'raised'
            ELSE 'kept' END AS outcome
FROM ({USER_ITEM_MATRIX}) o FULL JOIN (
    SELECT user_id, movie_id, max(rating) AS rating
    FROM ({DELIVERED_RATINGS}) WHERE accepted GROUP BY ALL
) d USING (user_id, movie_id)
"""

CATALOG_UPSERT = """
WITH winners AS (
    FROM movie_changes WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT movie_id, title, genres, change_id FROM winners WHERE change_kind = 'upsert'
UNION ALL
SELECT *, NULL FROM movies ANTI JOIN winners USING (movie_id)
"""

CF_NEIGHBORS_REFRESH = f"""
SELECT movie_id, neighbor_id, o.rank AS old_rank, n.rank AS new_rank, n.similarity,
       CASE WHEN o.rank IS NULL THEN 'added' WHEN n.rank IS NULL THEN 'dropped'
            ELSE 'kept' END AS status
FROM ({before_cutoff(CF_NEIGHBORS)}) o FULL JOIN ({CF_NEIGHBORS}) n USING (movie_id, neighbor_id)
"""

CONTENT_VOCABULARY_REFRESH = f"""
SELECT term, coalesce(o.df, 0) AS old_df, coalesce(n.df, 0) AS new_df, n.idf
FROM ({CONTENT_VOCABULARY}) o
FULL JOIN (WITH movies AS ({CATALOG_UPSERT}) FROM ({CONTENT_VOCABULARY})) n USING (term)
"""

CONTENT_VECTORS_REFRESH = f"WITH movies AS ({CATALOG_UPSERT}) FROM ({CONTENT_VECTORS})"

_LISTS = f"""
SELECT user_id, list(movie_id ORDER BY rank) AS ids FROM ({CF_RECOMMEND}) GROUP BY user_id
"""

RECOMMENDATION_CACHE_REFRESH = f"""
SELECT user_id, n_requests, coalesce(n.ids, []) AS movie_ids,
       n.ids IS DISTINCT FROM o.ids AS changed
FROM (
    SELECT user_id, count(DISTINCT request_id) AS n_requests FROM list_requests
    WHERE approach = 'cf' AND user_id IS NOT NULL GROUP BY user_id HAVING n_requests >= 3
) LEFT JOIN ({before_cutoff(_LISTS)}) o USING (user_id) LEFT JOIN ({_LISTS}) n USING (user_id)
"""
