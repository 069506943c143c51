"""DuckDB reference queries for the ingestion jobs and audits, run against the dataset's tables."""

from stayreel.plans.shared_sql import (
    FILE_PHOTOS_CTE,
    FILE_PLACES_CTE,
    NAME_COUNTRY,
    PLAUSIBLE_RATED_AT,
    QUOTED_MOVIES,
    RAW_URL_COUNTRY,
    TAKEN_AT,
    parse_decimal_sql,
    trim_sql,
    parse_integer_sql,
)

TYPED_PHOTOS = f"""
WITH {FILE_PHOTOS_CTE}
SELECT photo_id, owner, tags, date_taken, place_id, {parse_integer_sql("trim(accuracy, ' ')", "INT")} AS accuracy,
    {TAKEN_AT} AS taken_at
FROM file_photos"""

TYPED_PLACES = f"""
WITH {FILE_PLACES_CTE}
SELECT place_id, woe_id, {parse_decimal_sql("trim(latitude, ' ')")} AS latitude,
    {parse_decimal_sql("trim(longitude, ' ')")} AS longitude, place_name,
    {parse_integer_sql("trim(place_type_id, ' ')", "INT")} AS place_type_id, place_url
FROM file_places"""

TYPED_MOVIES = f"""
SELECT f[1] AS movie_id, f[2] AS title, list_transform(string_split(f[3], '|'), lambda g: {trim_sql("g")}) AS genres
FROM ({QUOTED_MOVIES})"""

TYPED_RATINGS = f"""
SELECT f[1] AS user_id, f[2] AS movie_id, {parse_decimal_sql("f[3]")} AS rating,
    {parse_integer_sql("f[4]", "BIGINT")} AS rated_at
FROM (SELECT list_transform(string_split(line, ','), lambda field: {trim_sql("field")}) AS f FROM rating_lines)
WHERE len(f) = 4"""

PHOTO_EXTRACT = f"WITH {FILE_PHOTOS_CTE} SELECT owner || ', ' || date_taken || ', ' || place_id AS value FROM file_photos"

PHOTOS_PER_YEAR = f"""
WITH {FILE_PHOTOS_CTE}
SELECT coalesce(year({TAKEN_AT}), 0)::INT AS taken_year, count(*) AS photos,
    count(DISTINCT nullif(owner, '')) AS owners, sum(length(tags))::BIGINT AS tag_chars
FROM file_photos GROUP BY ALL"""

MALFORMED_LINES = f"""
WITH lines AS (
    SELECT 'photo_lines' AS source, line, string_split(line, chr(9)) AS f, 6 AS expected FROM photo_lines
    UNION ALL SELECT 'place_lines', line, string_split(line, chr(9)), 7 FROM place_lines
    UNION ALL SELECT 'movie_lines', line, string_split(line, ','), 3 FROM movie_lines
    UNION ALL SELECT 'rating_lines', line, string_split(line, ','), 4 FROM rating_lines
)
SELECT source, line, if(len(f) = expected, 'bad_rating', 'field_count') AS reason, len(f)::INT AS fields, count(*) AS n
FROM lines WHERE len(f) <> expected OR (source = 'rating_lines' AND {parse_decimal_sql(trim_sql("f[3]"))} IS NULL)
GROUP BY ALL"""

PHOTO_LOSS_AUDIT = f"""
WITH outcomes AS (
    SELECT batch_no, CASE
        WHEN coalesce(owner, '') = '' THEN 'no_owner'
        WHEN place_id IS NULL OR place_id NOT IN (SELECT place_id FROM places) THEN 'unknown_place'
        WHEN place_id NOT IN (SELECT place_id FROM places WHERE {NAME_COUNTRY} <> '') THEN 'no_country'
        WHEN {TAKEN_AT} IS NULL THEN 'bad_date'
        ELSE 'usable' END AS outcome
    FROM photos
)
SELECT batch_no, outcome, count(*) AS photos, count(*) / sum(count(*)) OVER (PARTITION BY batch_no) AS share
FROM outcomes GROUP BY batch_no, outcome"""

RATING_AUDIT = f"""
SELECT batch_no, count(*) AS ratings,
    count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
    count(*) FILTER ((rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)) IS NOT TRUE) AS bad_rating,
    count(*) FILTER (({PLAUSIBLE_RATED_AT}) IS NOT TRUE) AS bad_time,
    count(*) FILTER (arrival > 1) AS repeats
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY batch_no) AS arrival FROM ratings)
GROUP BY batch_no"""

COUNTRY_SOURCE_CONFLICTS = f"""
WITH spellings AS (
    SELECT coalesce(string_split(place_name, ',')[-1], '') AS name_country,
        coalesce({RAW_URL_COUNTRY}, '') AS url_country,
        (SELECT count(*) FROM photos WHERE photos.place_id = places.place_id) AS n
    FROM places
)
SELECT name_country, url_country,
    trim(name_country, ' ') <> '' AND trim(name_country, ' ') = replace(url_country, '+', ' ') AS agree,
    count(*) AS places, sum(n)::BIGINT AS photos
FROM spellings GROUP BY name_country, url_country"""
