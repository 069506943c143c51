"""DuckDB reference queries over the dataset's tables for the final results of the streaming jobs."""

from stayreel.plans.shared_sql import (
    GENRES_CTES,
    NAME_COUNTRY,
    PLAUSIBLE_RATED_AT,
    TAKEN_AT,
    VISITS_CTES,
    located_cte,
)

PHOTO_INTAKE_TALLY = f"""
SELECT folder, count(*) FILTER (complete) AS accepted, count(*) FILTER (NOT complete) AS rejected,
    count(*) FILTER (complete AND {TAKEN_AT} IS NULL) AS undated
FROM (SELECT folder, len(f) = 6 AS complete, f[4] AS date_taken
      FROM (SELECT folder, string_split(line, chr(9)) AS f FROM photo_lines))
GROUP BY folder"""

REVISED_VISITS = f"WITH {VISITS_CTES} SELECT owner, visit_no, country, started_at, ended_at FROM visits"

CURRENT_COUNTRIES = f"""
WITH {located_cte()}
SELECT owner, last(country ORDER BY taken_at, country) AS country, max(taken_at) AS last_seen_at,
    count(DISTINCT located.country) AS countries
FROM located GROUP BY owner"""

DAILY_PHOTOS = f"""
SELECT country, taken_day, count(DISTINCT photo_id) AS photos
FROM (SELECT photo_id, {NAME_COUNTRY} AS country, ({TAKEN_AT})::DATE AS taken_day
      FROM photos JOIN places USING (place_id))
WHERE country <> '' AND taken_day IS NOT NULL GROUP BY ALL"""

GENRE_MEANS = f"""
WITH {GENRES_CTES}
SELECT genre, count(*) AS ratings, avg(rating) AS avg_rating FROM genre_ratings WHERE isfinite(rating) GROUP BY genre"""

GENRE_LEADERS = f"""
WITH {GENRES_CTES}
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, title NULLS LAST, movie_id) AS rank,
    movie_id, title, count(*) AS n
FROM genre_ratings GROUP BY genre, movie_id, title QUALIFY rank <= 5"""

TRENDING_MOVIES = f"""
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id) AS rank,
    movie_id, count(*) AS n
FROM (SELECT movie_id, (rated_at // 604800 - unnest(range(4))) * 604800 AS window_start
      FROM ratings WHERE {PLAUSIBLE_RATED_AT})
GROUP BY window_start, movie_id QUALIFY rank <= 5"""

RATING_SESSIONS = f"""
WITH gaps AS (
    SELECT user_id, rated_at, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS gap
    FROM ratings WHERE {PLAUSIBLE_RATED_AT}
)
SELECT user_id, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at, count(*) AS ratings
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY rated_at) AS pauses FROM gaps)
GROUP BY user_id, pauses"""
