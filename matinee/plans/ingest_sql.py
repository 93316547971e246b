"""DuckDB reference queries for testing the jobs in ``ingest``."""

_ID = '([0-9]+|"[0-9]+")'
_RATING = r'([0-9]+(?:\.[0-9]+)?|"[0-9]+(?:\.[0-9]+)?")'
_TIME = '([0-9]*|"[0-9]*")'
_TEXT = '([^",]*|"(?:[^"]|"")*")'


def _build_parse_fields_sql(kind: str, *field_patterns: str) -> str:
    line_pattern = ",".join(field_patterns)
    field_exprs = ", ".join(
        f"regexp_extract(raw_line, '^{line_pattern}$', {i + 1})"
        for i in range(len(field_patterns))
    )
    return f"""
    SELECT line_id, regexp_full_match(raw_line, '{line_pattern}') AS well_formed,
           list_transform([{field_exprs}], lambda x: nullif(
               CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
    FROM csv_lines WHERE file_kind = '{kind}' AND file_line <> 1
    """


_EVENT_FITS = """
well_formed AND try_cast(f[1] AS BIGINT) IS NOT NULL AND try_cast(f[2] AS BIGINT) IS NOT NULL
AND (f[4] IS NULL OR try_cast(f[4] AS DOUBLE) <= 4102444799)
"""

# The wording of rejection messages is unspecified, so these three queries omit ``reason``.
DELIVERED_RATINGS = f"""
SELECT line_id, {_EVENT_FITS} AND try_cast(f[3] AS DOUBLE) <= 5 AS accepted,
       if(accepted, f[1], NULL)::BIGINT AS user_id, if(accepted, f[2], NULL)::BIGINT AS movie_id,
       if(accepted, f[3], NULL)::DOUBLE AS rating,
       make_timestamp(if(accepted, f[4], NULL)::BIGINT * 1000000) AS rated_at
FROM ({_build_parse_fields_sql("ratings", _ID, _ID, _RATING, _TIME)})
"""

DELIVERED_TAGS = f"""
SELECT line_id, {_EVENT_FITS} AS accepted,
       if(accepted, f[1], NULL)::BIGINT AS user_id, if(accepted, f[2], NULL)::BIGINT AS movie_id,
       if(accepted, f[3], NULL) AS tag,
       make_timestamp(if(accepted, f[4], NULL)::BIGINT * 1000000) AS tagged_at
FROM ({_build_parse_fields_sql("tags", _ID, _ID, _TEXT, _TIME)})
"""

DELIVERED_MOVIES = f"""
SELECT line_id, well_formed AND try_cast(f[1] AS BIGINT) IS NOT NULL AS accepted,
       if(accepted, f[1], NULL)::BIGINT AS movie_id, if(accepted, f[2], NULL) AS title,
       if(accepted, replace(f[3], '|', ' '), NULL) AS genres
FROM ({_build_parse_fields_sql("movies", _ID, _TEXT, _TEXT)})
"""

DATA_QUALITY_AUDIT = r"""
WITH of_ratings AS (
    SELECT 'ratings' AS table_name, count(*) AS n_rows,
           count(*) FILTER (user_id IS NULL OR r.movie_id IS NULL) AS null_id,
           count(*) FILTER (rating IS NULL OR rating NOT BETWEEN 0 AND 5) AS bad_rating,
           count(*) FILTER (ts IS NULL OR ts NOT BETWEEN 1 AND 4102444799) AS bad_time,
           count(r.movie_id) - count(m.movie_id) AS unlisted_movie,
           (SELECT count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
            WHERE user_id IS NOT NULL AND movie_id IS NOT NULL) AS repeated_pair
    FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
), of_tags AS (
    SELECT 'movie_tags' AS table_name, count(*) AS n_rows,
           count(*) FILTER (user_id IS NULL OR t.movie_id IS NULL) AS null_id,
           count(t.movie_id) - count(m.movie_id) AS unlisted_movie,
           count(*) FILTER (regexp_full_match(coalesce(tag, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]*'))
               AS blank_tag
    FROM movie_tags t LEFT JOIN movies m ON t.movie_id = m.movie_id
), of_movies AS (
    SELECT 'movies' AS table_name, count(*) AS n_rows,
           count(*) FILTER (coalesce(title, '') = '') AS no_title,
           count(*) FILTER (coalesce(genres, '') IN ('', '(no genres listed)')) AS no_genres,
           (SELECT count(*) FROM movies ANTI JOIN ratings USING (movie_id)) AS never_rated
    FROM movies
)
SELECT table_name, check_name, n_rows, n_failed
FROM (FROM of_ratings UNION ALL BY NAME FROM of_tags UNION ALL BY NAME FROM of_movies)
UNPIVOT (n_failed FOR check_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
"""
