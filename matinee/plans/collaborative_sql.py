"""Brute-force DuckDB reference queries used to test the ``collaborative`` jobs."""

from matinee.plans.ratings_sql import CELLS, DETAILS, IS_RATED


def rank_by(partition_key: str, score: str, tiebreaker: str) -> str:
    """Build a SQL ``rank`` column that orders each partition by rounded score, descending."""
    order = f"round({score}, 9) DESC, {tiebreaker}"
    return f"row_number() OVER (PARTITION BY {partition_key} ORDER BY {order})::INT AS rank"


def _build_cosine_sql(cells: str, key: str, feature: str) -> str:
    return f"""
    WITH scaled AS (
        SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY {key})) AS norm
        FROM ({cells}) QUALIFY norm >= 1e-9
    )
    SELECT a.{key}, b.{key} AS neighbor_id, count(*) AS n_common,
           sum(a.rating * b.rating) / max(a.norm * b.norm) AS similarity
    FROM scaled a JOIN scaled b USING ({feature}) GROUP BY 1, 2
    """


_MOVIE_COSINES = _build_cosine_sql(CELLS, "movie_id", "user_id")
_WEIGHTED_MEAN = "sum(similarity * rating) / sum(similarity)"

CF_ITEM_SIMILARITY = f"""
SELECT movie_id, neighbor_id AS other_id, n_common, similarity
FROM ({_MOVIE_COSINES}) WHERE movie_id < neighbor_id
"""

RANKED_NEIGHBORS = f"""
SELECT movie_id,
       {rank_by("movie_id", "similarity + (movie_id = neighbor_id)::INT", "neighbor_id")},
       neighbor_id, similarity
FROM ({_MOVIE_COSINES})
"""

CF_NEIGHBORS = f"FROM ({RANKED_NEIGHBORS}) WHERE rank <= 20"


def build_neighbor_ratings_sql(
    neighbors: str = CF_NEIGHBORS, cells: str = CELLS
) -> str:
    """Build SQL that joins each movie's neighbours to all user ratings of those neighbours."""
    return f"""
    SELECT user_id, l.movie_id, neighbor_id, l.rank AS neighbor_rank, similarity, rating
    FROM ({neighbors}) l JOIN ({cells}) c ON c.movie_id = l.neighbor_id
    """


def build_predictions_sql(neighbors: str = CF_NEIGHBORS) -> str:
    return f"""
    SELECT user_id, movie_id, {_WEIGHTED_MEAN} AS predicted_rating, count(*)::INT AS support
    FROM ({build_neighbor_ratings_sql(neighbors)}) GROUP BY ALL
    """


def build_ranked_candidates_sql(neighbors: str = CF_NEIGHBORS) -> str:
    return f"""
    SELECT user_id, {rank_by("user_id", "predicted_rating", "movie_id")}, movie_id, predicted_rating
    FROM ({build_predictions_sql(neighbors)}) ANTI JOIN ({CELLS}) USING (user_id, movie_id)
    """


CF_PREDICT_RATINGS = f"""
SELECT DISTINCT request_id, user_id, movie_id,
       coalesce(predicted_rating, 0) AS predicted_rating, coalesce(support, 0) AS support
FROM prediction_requests LEFT JOIN ({build_predictions_sql()}) USING (user_id, movie_id)
"""

CF_RECOMMEND = f"""
SELECT * FROM ({build_ranked_candidates_sql()}) LEFT JOIN ({DETAILS}) USING (movie_id) WHERE rank <= 10
"""

CF_EXPLANATIONS = f"""
SELECT user_id, rank, r.movie_id, neighbor_id AS because_id, m.title AS because_title,
       rating AS because_rating, similarity * rating / sum(similarity * rating) OVER entry AS share,
       (count(*) OVER entry)::INT AS support
FROM ({CF_RECOMMEND}) r JOIN ({build_neighbor_ratings_sql()}) USING (user_id, movie_id)
LEFT JOIN movies m ON m.movie_id = neighbor_id
WINDOW entry AS (PARTITION BY user_id, rank)
QUALIFY row_number() OVER (entry ORDER BY round(similarity * rating, 9) DESC, neighbor_id) = 1
"""

_CENTERED_CELLS = f"""
SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS rating FROM ({CELLS})
"""

CF_CENTERED_NEIGHBORS = f"""
SELECT movie_id, {rank_by("movie_id", "similarity", "neighbor_id")},
       neighbor_id, n_common, similarity
FROM ({_build_cosine_sql(_CENTERED_CELLS, "movie_id", "user_id")})
WHERE movie_id <> neighbor_id AND n_common >= 3 AND similarity > 0.000001 QUALIFY rank <= 20
"""

_TIME_DECAYED_CELLS = f"""
SELECT user_id, movie_id,
       rating * pow(0.5, (max(ts) OVER (PARTITION BY user_id) - ts) / 15552000) AS rating
FROM (
    SELECT user_id, movie_id, max(rating) AS rating,
           max(ts) FILTER (ts BETWEEN 1 AND 4102444799) AS ts
    FROM ratings WHERE {IS_RATED} GROUP BY ALL
) WHERE ts IS NOT NULL
"""

TIME_DECAYED_RECOMMEND = f"""
SELECT user_id, {rank_by("user_id", "sum(similarity * rating)", "movie_id")},
       movie_id, sum(similarity * rating) AS score
FROM ({build_neighbor_ratings_sql(cells=_TIME_DECAYED_CELLS)}) ANTI JOIN ({CELLS}) USING (user_id, movie_id)
GROUP BY user_id, movie_id QUALIFY rank <= 10
"""

USER_NEIGHBORS = f"""
SELECT user_id, {rank_by("user_id", "similarity", "neighbor_id")}, neighbor_id, n_common, similarity
FROM ({_build_cosine_sql(CELLS, "user_id", "movie_id")})
WHERE user_id <> neighbor_id AND n_common >= 3 QUALIFY rank <= 20
"""

USER_BASED_RECOMMEND = f"""
WITH cells AS ({CELLS}), advice AS (
    SELECT n.user_id, movie_id, {_WEIGHTED_MEAN} AS predicted_rating, count(*)::INT AS support
    FROM ({USER_NEIGHBORS}) n JOIN cells c ON c.user_id = n.neighbor_id GROUP BY ALL
)
SELECT user_id, {rank_by("user_id", "predicted_rating", "movie_id")},
       movie_id, predicted_rating, support
FROM advice ANTI JOIN cells USING (user_id, movie_id) QUALIFY rank <= 10
"""

NEIGHBOR_GRAPH_COMPONENTS = f"""
WITH RECURSIVE links AS (FROM ({CF_NEIGHBORS}) WHERE rank <= 4), mutual AS (
    SELECT a.movie_id, a.neighbor_id
    FROM links a JOIN links b ON a.movie_id = b.neighbor_id AND a.neighbor_id = b.movie_id
), reached AS (
    FROM mutual
    UNION
    SELECT r.movie_id, m.neighbor_id FROM reached r JOIN mutual m ON r.neighbor_id = m.movie_id
)
SELECT movie_id, min(neighbor_id) AS family_id, count(*) AS family_size FROM reached GROUP BY ALL
"""

NEIGHBOR_GRAPH_CENTRALITY = f"""
WITH RECURSIVE links AS ({CF_NEIGHBORS}), edges AS (
    SELECT movie_id, neighbor_id, similarity / sum(similarity) OVER (PARTITION BY movie_id) AS share
    FROM links WHERE rank > 1
), nodes AS (
    SELECT movie_id, max(rank) = 1 AS dangling, count(*) OVER () AS n FROM links GROUP BY movie_id
), scores AS (
    SELECT *, 0 AS step, 1 / n AS score FROM nodes
    UNION ALL
    SELECT s.movie_id, dangling, n, step + 1,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(dangling, score, 0)) OVER () / n)
    FROM scores s LEFT JOIN (
        SELECT neighbor_id, sum(score * share) AS inflow
        FROM scores JOIN edges USING (movie_id) GROUP BY ALL
    ) ON s.movie_id = neighbor_id WHERE step < 20
)
SELECT movie_id, score, (SELECT count(*) FROM edges WHERE neighbor_id = s.movie_id) AS n_incoming
FROM scores s WHERE step = 20
"""
