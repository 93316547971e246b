"""Brute-force DuckDB reference queries used to test the ``content`` jobs."""

from matinee.plans.collaborative_sql import rank_by
from matinee.plans.corpus_sql import CORPUS_CLEAN, term_counts, build_tfidf_sql
from matinee.plans.ratings_sql import CELLS, DETAILS, LIKED_MOVIES

MOVIE_TAG_TEXT = """
SELECT movie_id, coalesce(string_agg(lower(tag), ' ' ORDER BY line_no), '') AS tags,
       count(tag) AS n_tags
FROM movie_tags WHERE movie_id IS NOT NULL GROUP BY movie_id
"""


def _build_documents_cte(separator: str = "") -> str:
    return f"""
    WITH documents AS (
        SELECT movie_id AS doc_id, concat(genres, '{separator}', tags) AS text
        FROM ({DETAILS}) LEFT JOIN ({MOVIE_TAG_TEXT}) USING (movie_id)
    )
    """


CONTENT_DOCUMENTS = f"""
{_build_documents_cte()} SELECT doc_id AS movie_id, cleaned AS content FROM ({CORPUS_CLEAN})
"""

CONTENT_TERM_COUNTS = f"""
{_build_documents_cte()}
SELECT doc_id AS movie_id, term, len(string_split(term, ' '))::INT AS n_words, tf
FROM ({term_counts()})
"""

CONTENT_VOCABULARY = f"""
SELECT term, count(*) AS df, ln((1 + (SELECT count(*) FROM movies)) / (1 + count(*))) + 1 AS idf
FROM ({CONTENT_TERM_COUNTS}) GROUP BY term
"""


def build_content_vectors_sql(separator: str = "", max_ngram: int = 2) -> str:
    weights = (
        f"SELECT doc_id AS movie_id, term, weight FROM ({build_tfidf_sql(max_ngram)})"
    )
    return f"{_build_documents_cte(separator)} {weights}"


def build_similarities_sql(vectors: str) -> str:
    return f"""
    WITH vectors AS ({vectors})
    SELECT anchor_id, movie_id, coalesce(dot, 0) AS similarity
    FROM (SELECT a.movie_id AS anchor_id, b.movie_id FROM movies a, movies b) LEFT JOIN (
        SELECT a.movie_id AS anchor_id, b.movie_id, sum(a.weight * b.weight) AS dot
        FROM vectors a JOIN vectors b USING (term) GROUP BY 1, 2
    ) USING (anchor_id, movie_id)
    """


CONTENT_VECTORS = build_content_vectors_sql()
SIMILARITIES = build_similarities_sql(CONTENT_VECTORS)

RANKED_SIMILAR = f"""
SELECT anchor_id, {rank_by("anchor_id", "similarity", "movie_id")},
       movie_id, title, genres, similarity
FROM ({SIMILARITIES}) JOIN ({DETAILS}) USING (movie_id) WHERE anchor_id <> movie_id
"""

CONTENT_SIMILAR_MOVIES = f"{RANKED_SIMILAR} QUALIFY rank <= 10"

CONTENT_SIMILARITY_PAIRS = f"""
WITH twins AS (
    SELECT min(movie_id) AS id, count(*) AS n
    FROM ({CONTENT_DOCUMENTS}) GROUP BY content
)
SELECT a.id AS group_id, b.id AS other_id, similarity,
       if(a.id = b.id, a.n * (a.n - 1) // 2, a.n * b.n) AS n_pairs
FROM ({SIMILARITIES}) JOIN twins a ON a.id = anchor_id JOIN twins b ON b.id = movie_id
WHERE round(similarity, 9) >= 0.5 AND (a.id < b.id OR (a.id = b.id AND a.n > 1))
"""


def build_ranked_unseen_sql(
    likes: str, seen: str, vectors: str = CONTENT_VECTORS
) -> str:
    """Build SQL that ranks all unseen movies by content score for each user in ``likes``."""
    return f"""
    SELECT user_id, {rank_by("user_id", "content_score", "movie_id")},
           movie_id, title, content_score, genres
    FROM (
        SELECT user_id, s.movie_id, sum(weight * similarity) AS content_score
        FROM ({likes}) l JOIN ({build_similarities_sql(vectors)}) s ON l.movie_id = s.anchor_id GROUP BY ALL
    ) ANTI JOIN ({seen}) USING (user_id, movie_id) JOIN ({DETAILS}) USING (movie_id)
    """


def build_content_recommendations_sql(vectors: str) -> str:
    return f"FROM ({build_ranked_unseen_sql(LIKED_MOVIES, 'FROM ratings', vectors)}) WHERE rank <= 10"


CONTENT_RECOMMEND = build_content_recommendations_sql(CONTENT_VECTORS)

CONTENT_EXPLANATIONS = f"""
WITH weights AS ({CONTENT_VECTORS}), reasons AS (
    SELECT user_id, rank, r.movie_id, anchor_id AS because_id,
           weight * similarity / content_score AS share
    FROM ({CONTENT_RECOMMEND}) r JOIN ({LIKED_MOVIES}) l USING (user_id)
    JOIN ({SIMILARITIES}) s ON s.anchor_id = l.movie_id AND s.movie_id = r.movie_id
    WHERE content_score > 0
    QUALIFY row_number() OVER (
        PARTITION BY user_id, rank ORDER BY round(weight * similarity, 9) DESC, anchor_id) = 1
)
SELECT r.*, a.term
FROM reasons r JOIN weights a ON a.movie_id = r.movie_id
JOIN weights b ON b.movie_id = because_id AND a.term = b.term
QUALIFY row_number() OVER (
    PARTITION BY user_id, rank ORDER BY round(a.weight * b.weight, 9) DESC, a.term) = 1
"""

USER_CONTENT_PROFILES = f"""
SELECT user_id, {rank_by("user_id", "sum(l.weight * v.weight)", "term")},
       term, sum(l.weight * v.weight) AS weight
FROM ({LIKED_MOVIES}) l JOIN ({CONTENT_VECTORS}) v USING (movie_id)
GROUP BY user_id, term QUALIFY rank <= 10
"""

COLD_START_NEW_MOVIES = f"""
WITH means AS (SELECT movie_id, avg(rating) AS mean FROM ({CELLS}) GROUP BY ALL), donors AS (
    SELECT *, {rank_by("anchor_id", "similarity", "movie_id")}
    FROM ({SIMILARITIES}) JOIN means USING (movie_id) WHERE similarity > 0 QUALIFY rank <= 10
)
SELECT m.movie_id, count(rank)::INT AS n_donors, arg_min(d.movie_id, rank) AS closest_id,
       sum(similarity * mean) / sum(similarity) AS estimated_rating
FROM (FROM movies ANTI JOIN means USING (movie_id)) m LEFT JOIN donors d ON anchor_id = m.movie_id
GROUP BY m.movie_id
"""

LAUNCH_CANDIDATES = f"""
WITH vectors AS ({CONTENT_VECTORS}), related AS (
    SELECT a.movie_id AS anchor_id, b.movie_id, sum(a.weight * b.weight) AS similarity
    FROM vectors a JOIN (FROM vectors ANTI JOIN ({CELLS}) USING (movie_id)) b USING (term)
    GROUP BY ALL
)
FROM (
    SELECT r.movie_id, user_id, sum(weight * similarity) AS content_score
    FROM ({LIKED_MOVIES}) l JOIN related r ON l.movie_id = anchor_id GROUP BY ALL
) ANTI JOIN ratings USING (user_id, movie_id)
"""

TITLE_SEARCH = """
SELECT search_id, try(regexp_matches('', title_regex)) IS NOT NULL AS valid,
       count(movie_id) AS n_matches, min(movie_id) AS movie_id, arg_min(title, movie_id) AS title
FROM title_searches LEFT JOIN movies ON try(regexp_matches(title, title_regex))
GROUP BY search_id, title_regex
"""

SIMILAR_BY_TITLE = f"""
SELECT search_id, rank, anchor_id, l.movie_id, l.title, genres, similarity
FROM ({TITLE_SEARCH}) s JOIN ({RANKED_SIMILAR}) l ON anchor_id = s.movie_id WHERE rank <= 5
"""
