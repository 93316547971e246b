"""Brute-force DuckDB reference SQL for testing the jobs in ``replay``."""

from datetime import date

from matinee.plans.collaborative_sql import CF_NEIGHBORS
from matinee.plans.lists_sql import build_served_lists_sql

NEXT_MOVIE_RECOMMEND = """
WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800 AS opens FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0 AND 5
        AND ts BETWEEN 1 AND 4102444799
), firsts AS (
    SELECT user_id, sitting, movie_id, min(ts) AS ts FROM (
        SELECT *, count(nullif(opens, false)) OVER (PARTITION BY user_id ORDER BY ts) AS sitting
        FROM gaps
    ) GROUP BY ALL
), steps AS (
    SELECT *, lag(movie_id) OVER (PARTITION BY user_id, sitting ORDER BY ts, movie_id) AS last_id
    FROM firsts
), transitions AS (
    SELECT *, n_users / sum(n_users) OVER (PARTITION BY last_id) AS probability
    FROM (SELECT last_id, movie_id, count(DISTINCT user_id) AS n_users FROM steps GROUP BY ALL)
), latest AS (
    SELECT user_id, last(movie_id ORDER BY ts, movie_id) AS last_id FROM firsts GROUP BY user_id
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY n_users DESC, movie_id)::INT AS rank,
       last_id, movie_id, n_users, probability
FROM latest JOIN transitions USING (last_id) ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank <= 10
"""

REQUEST_DAYS = """
SELECT DISTINCT requested_at::DATE AS day FROM list_requests WHERE requested_at IS NOT NULL
"""


def _build_daily_responses_sql(day: date) -> str:
    month_start = f"DATE '{day.replace(day=1)}'"
    neighbors_sql = f"WITH ratings AS (FROM ratings WHERE load_day < {month_start}) FROM ({CF_NEIGHBORS})"
    return f"""(
    WITH ratings AS (FROM ratings WHERE load_day < '{day}'),
        movie_tags AS (FROM movie_tags WHERE ts < epoch({month_start})),
        list_requests AS (FROM list_requests WHERE requested_at::DATE = '{day}')
    FROM ({build_served_lists_sql(neighbors_sql)})
    )"""


def build_replayed_lists_sql(days: list[date]) -> str:
    """Build SQL for the served lists with like attribution, given the `REQUEST_DAYS` result."""
    return f"""
    WITH shown AS MATERIALIZED (
        FROM ({" UNION ALL ".join(map(_build_daily_responses_sql, days))})
        JOIN (SELECT DISTINCT request_id, user_id, requested_at FROM list_requests)
        USING (request_id)
    ), credits AS (
        SELECT request_id, rank FROM shown JOIN ratings USING (user_id, movie_id)
        WHERE rating BETWEEN 4 AND 5
            AND ts::HUGEINT * 1000000 - epoch_us(requested_at) BETWEEN 0 AND 14 * 86400e6 - 1
        QUALIFY 1 = row_number() OVER (
            PARTITION BY user_id, movie_id, ts ORDER BY requested_at DESC, request_id DESC)
    )
    SELECT request_id, rank, user_id, movie_id, score,
           EXISTS (FROM credits c WHERE c.request_id = s.request_id AND c.rank = s.rank) AS credited
    FROM shown s
    """
