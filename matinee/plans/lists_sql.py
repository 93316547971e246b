"""Brute-force DuckDB reference queries for testing the jobs in ``lists``."""

from matinee.plans.collaborative_sql import (
    CF_NEIGHBORS,
    CF_RECOMMEND,
    rank_by,
    build_ranked_candidates_sql,
)
from matinee.plans.content_sql import (
    CONTENT_RECOMMEND,
    RANKED_SIMILAR,
    build_ranked_unseen_sql,
)
from matinee.plans.ratings_sql import CELLS, GENRE_SET, MOVIE_GENRES, USER_TOP_RATED

USER_REPORT = f"""
SELECT user_id, 'top_rated' AS section, rank, movie_id, rating AS score, title, genres
FROM ({USER_TOP_RATED})
UNION ALL
SELECT user_id, 'cf', rank, movie_id, predicted_rating, title, genres FROM ({CF_RECOMMEND})
UNION ALL
SELECT user_id, 'content', rank, movie_id, content_score, title, genres FROM ({CONTENT_RECOMMEND})
"""

_ROWS_PER_REQUEST = """
SELECT request_id AS user_id, r.movie_id, rating / 5 AS weight
FROM requests JOIN ratings r USING (user_id)
WHERE approach = 'content' AND min_rating BETWEEN 0 AND 5
"""
_LIKES_PER_REQUEST = f"{_ROWS_PER_REQUEST} AND rating BETWEEN min_rating AND 5"


def build_served_lists_sql(neighbors_sql: str) -> str:
    return f"""
WITH requests AS (
    SELECT DISTINCT * REPLACE (coalesce(top_n, 10) AS top_n, coalesce(min_rating, 4) AS min_rating)
    FROM list_requests
), answers AS (
    SELECT request_id, rank, l.movie_id, predicted_rating AS score
    FROM requests JOIN ({build_ranked_candidates_sql(neighbors_sql)}) l USING (user_id) WHERE approach = 'cf'
    UNION ALL
    SELECT user_id, rank, movie_id, content_score
    FROM ({build_ranked_unseen_sql(_LIKES_PER_REQUEST, _ROWS_PER_REQUEST)})
    UNION ALL
    SELECT request_id, rank, l.movie_id, similarity
    FROM requests r JOIN ({RANKED_SIMILAR}) l ON anchor_id = r.movie_id WHERE approach = 'similar'
)
SELECT a.*, title
FROM answers a LEFT JOIN movies USING (movie_id) JOIN requests USING (request_id)
WHERE rank <= top_n
"""


SERVE_LIST_REQUESTS = build_served_lists_sql(CF_NEIGHBORS)

COMBINED_RECOMMENDATIONS = f"""
SELECT user_id, movie_id, predicted_rating, content_score
FROM ({CF_RECOMMEND}) FULL JOIN ({CONTENT_RECOMMEND}) USING (user_id, movie_id)
"""

HYBRID_RECOMMEND = f"""
SELECT user_id, {rank_by("user_id", "(cf_part + content_part) / 2", "movie_id")},
       movie_id, cf_part, content_part, (cf_part + content_part) / 2 AS score
FROM (
    SELECT *, coalesce(predicted_rating / max(predicted_rating) OVER own, 0) AS cf_part,
           coalesce(content_score / nullif(max(content_score) OVER own, 0), 0) AS content_part
    FROM ({COMBINED_RECOMMENDATIONS}) WINDOW own AS (PARTITION BY user_id)
) QUALIFY rank <= 10
"""

GENRE_OVERLAP = """
len(list_intersect(a.genres, b.genres)) / greatest(len(list_distinct(a.genres || b.genres)), 1)
"""

_MMR_SCORE = "0.7 * predicted_rating / 5 + 0.3 * (1 - overlap)"
_IS_SELECTED = f"""
row_number() OVER (PARTITION BY user_id, turn ORDER BY round({_MMR_SCORE}, 9) DESC, movie_id) = 1
"""

DIVERSIFIED_RECOMMEND = f"""
WITH RECURSIVE pools AS (
    SELECT user_id, movie_id, predicted_rating, {GENRE_SET} AS genres,
           1 AS turn, 0::DOUBLE AS overlap
    FROM ({build_ranked_candidates_sql()}) LEFT JOIN movies USING (movie_id) WHERE rank <= 30
    UNION ALL
    SELECT user_id, a.movie_id, a.predicted_rating, a.genres,
           a.turn + 1, greatest(a.overlap, {GENRE_OVERLAP})
    FROM pools a JOIN (FROM pools QUALIFY {_IS_SELECTED}) b USING (user_id)
    WHERE a.movie_id <> b.movie_id AND a.turn < 10
)
SELECT user_id, turn AS rank, movie_id, predicted_rating, {_MMR_SCORE} AS gain
FROM pools QUALIFY {_IS_SELECTED}
"""

BUSINESS_RERANK = f"""
WITH active AS (
    FROM movie_rules
    WHERE coalesce(valid_from <= '2025-01-01', true) AND coalesce(valid_to > '2025-01-01', true)
), boosts AS (
    SELECT movie_id, arg_max(factor, rule_id) AS boost FROM active
    WHERE rule_kind = 'boost' AND factor > 0 AND factor <= 10 GROUP BY ALL
), scored AS (
    SELECT user_id, movie_id, predicted_rating, coalesce(boost, 1) AS factor,
           predicted_rating * factor AS score
    FROM ({build_ranked_candidates_sql()}) LEFT JOIN boosts USING (movie_id)
    WHERE movie_id NOT IN (SELECT movie_id FROM active WHERE rule_kind = 'block')
)
SELECT user_id, {rank_by("user_id", "score", "movie_id")}, * EXCLUDE (user_id)
FROM scored QUALIFY rank <= 10
"""

COLD_START_FILL = f"""
WITH cells AS ({CELLS}), lists AS ({CF_RECOMMEND}), offers AS (
    FROM (SELECT user_id FROM ratings UNION SELECT user_id FROM list_requests),
         (SELECT movie_id, count(*) AS n FROM cells JOIN movies USING (movie_id) GROUP BY ALL)
    WHERE user_id IS NOT NULL
), entries AS (
    SELECT user_id, movie_id, 'cf' AS source, rank AS place FROM lists
    UNION ALL
    SELECT user_id, movie_id, 'popular', -n FROM offers
    ANTI JOIN cells USING (user_id, movie_id) ANTI JOIN lists USING (user_id, movie_id)
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY source, place, movie_id)::INT AS rank,
       movie_id, source
FROM entries QUALIFY rank <= 10
"""

GENRE_TOP_MOVIES = f"""
WITH cells AS ({CELLS}), scored AS (
    SELECT movie_id, count(*) AS n_raters,
           (sum(rating) + 10 * (SELECT avg(rating) FROM cells)) / (count(*) + 10) AS score
    FROM cells GROUP BY movie_id
)
SELECT genre, {rank_by("genre", "score", "movie_id")}, movie_id, title, n_raters, score
FROM scored JOIN ({MOVIE_GENRES}) USING (movie_id) QUALIFY rank <= 10
"""
