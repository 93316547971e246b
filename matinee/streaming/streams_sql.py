"""DuckDB reference queries for tests: each stream's expected output after processing all input."""

from matinee.plans.collaborative_sql import (
    CF_NEIGHBORS,
    CF_PREDICT_RATINGS,
    rank_by,
    build_ranked_candidates_sql,
)
from matinee.plans.content_sql import CONTENT_DOCUMENTS, CONTENT_VECTORS, MOVIE_TAG_TEXT
from matinee.plans.ingest_sql import DELIVERED_MOVIES, DELIVERED_RATINGS, DELIVERED_TAGS
from matinee.plans.maintenance_sql import before_cutoff
from matinee.plans.ratings_sql import HAS_IDS

STREAM_CSV_INGEST = f"""
SELECT file_name, file_kind, count(*) FILTER (accepted) AS n_accepted,
       count(*) FILTER (file_line <> 1 AND accepted IS NOT TRUE) AS n_rejected
FROM csv_lines LEFT JOIN (
    ({DELIVERED_RATINGS}) UNION ALL BY NAME ({DELIVERED_TAGS})
    UNION ALL BY NAME ({DELIVERED_MOVIES})
) USING (line_id) GROUP BY ALL
"""

STREAM_USER_ITEM_MATRIX = f"""
SELECT user_id, movie_id, max(rating) AS rating, count(*) AS n_rows, max(load_day) AS last_load_day
FROM ratings WHERE {HAS_IDS} AND rating BETWEEN 0 AND 5 GROUP BY ALL
"""

STREAM_CONTENT_DOCUMENTS = f"""
SELECT movie_id, content, coalesce(n_tags, 0) AS n_tags
FROM ({CONTENT_DOCUMENTS}) LEFT JOIN ({MOVIE_TAG_TEXT}) USING (movie_id)
"""

STREAM_TRENDING_MOVIES = f"""
WITH delays AS (
    SELECT *, load_day - DATE '1970-01-01' - floor(ts / 86400) AS delay FROM ratings
), counts AS (
    SELECT date_trunc('week', load_day - delay::INT)::DATE AS week_start, movie_id,
           count(DISTINCT user_id) AS n_likers
    FROM delays WHERE {HAS_IDS} AND rating BETWEEN 4 AND 5 AND delay BETWEEN 0 AND 7 GROUP BY ALL
)
SELECT week_start, {rank_by("week_start", "n_likers", "movie_id")}, movie_id, n_likers
FROM counts QUALIFY rank <= 10
"""

STREAM_RATING_SESSIONS = f"""
WITH pauses AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts), 0) AS pause
    FROM ratings WHERE {HAS_IDS} AND rating BETWEEN 0 AND 5 AND ts BETWEEN 1 AND 4102444799
), numbered AS (
    SELECT *, sum((pause > 1800)::INT) OVER (PARTITION BY user_id ORDER BY ts) AS sitting
    FROM pauses
)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS started_at,
       make_timestamp(max(ts) * 1000000) AS ended_at, count(*) AS n_ratings,
       avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, sitting
"""

STREAM_PREDICTION_FEEDBACK = """
SELECT request_id, q.user_id, q.movie_id, rating, make_timestamp(ts * 1000000) AS rated_at
FROM prediction_requests q LEFT JOIN ratings r
ON q.user_id = r.user_id AND q.movie_id = r.movie_id AND rating > 0 AND rating <= 5
AND ts::HUGEINT * 1000000 - epoch_us(requested_at) BETWEEN 0 AND 7 * 86400000000
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts, rating DESC) = 1
"""

STREAM_CF_NEIGHBORS = CF_NEIGHBORS

STREAM_CONTENT_VECTORS = CONTENT_VECTORS

STREAM_CF_PREDICTIONS = CF_PREDICT_RATINGS

STREAM_CF_RECOMMEND = (
    f"{build_ranked_candidates_sql(before_cutoff(CF_NEIGHBORS))} QUALIFY rank <= 10"
)
