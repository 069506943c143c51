"""DuckDB reference queries over the dataset's tables for the user-defined function and script jobs."""

from stayreel.plans.shared_sql import (
    DATED_CTE,
    TAG_LIST,
    URL_COUNTRY,
    located_cte,
    visits_cte,
)

TITLE_PARTS = r"""
SELECT movie_id, if(parses, trim(title[:-8], ' '), NULL) AS name,
    if(parses, try_cast(title[-5:-2] AS INT), NULL) AS release_year, NOT parses AS failed
FROM (SELECT movie_id, trim(title, ' ') AS title, regexp_matches(trim(title, ' '), ' \(\d{4}\)$') IS TRUE AS parses
      FROM movies)"""

PHOTO_TAGS = f"""
SELECT photo_id, generate_subscripts(pieces, 1)::INT AS tag_no, unnest(pieces) AS tag
FROM (SELECT photo_id, {TAG_LIST} AS pieces FROM photos)"""

RATING_SUMMARIES = """
SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating,
    first(rating ORDER BY votes DESC, rating DESC) AS modal_rating
FROM (SELECT *, count(*) OVER (PARTITION BY movie_id, rating) AS votes FROM ratings WHERE isfinite(rating))
GROUP BY movie_id"""

ALBUMS = f"""
WITH RECURSIVE {DATED_CTE}, moments AS MATERIALIZED (SELECT DISTINCT owner, taken_at FROM dated),
day_later AS MATERIALIZED (
    SELECT a.owner, a.taken_at AS opened_at, b.taken_at AS next_at
    FROM moments AS a ASOF JOIN moments AS b ON a.owner = b.owner AND a.taken_at + INTERVAL 1 DAY <= b.taken_at
), albums AS (
    SELECT owner, 1::BIGINT AS album_no, min(taken_at) AS opened_at FROM moments GROUP BY owner
    UNION ALL SELECT owner, album_no + 1, next_at FROM albums JOIN day_later USING (owner, opened_at)
)
SELECT albums.owner, album_no, opened_at, max(taken_at) AS closed_at, count(*) AS photos
FROM dated ASOF JOIN albums ON dated.owner = albums.owner AND taken_at >= opened_at GROUP BY ALL"""

VISIT_LENGTHS = f"""
WITH {located_cte(country=URL_COUNTRY)}, {visits_cte()} SELECT owner, country, seconds / 86400 AS duration FROM visits"""

RUN_LENGTH_STATS = f"""
WITH photo_fields AS (
    SELECT f[2] AS owner, f[4] AS date_taken, nullif(f[5], '') AS place_id
    FROM (SELECT string_split(line, chr(9)) AS f FROM photo_lines)
), place_fields AS (
    SELECT f[1] AS place_id, f[7] AS place_url FROM (SELECT string_split(line, chr(9)) AS f FROM place_lines)
), {located_cte("photo_fields", "place_fields", URL_COUNTRY)}, {visits_cte()}
SELECT owner, country, count(*) AS visits,
    max(days) AS max_days, min(days) AS min_days, avg(days) AS avg_days, sum(days) AS total_days
FROM (SELECT *, date_diff('second', started_at, last_at) / 86400 AS days FROM runs) GROUP BY owner, country"""
