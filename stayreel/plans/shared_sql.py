"""DuckDB SQL fragments from which the ``sql`` modules state what each query returns.

They spell the definitions out in the plainest way, with no regard for scale, and share no code with the jobs.
"""

TAKEN_AT = r"""
    CASE WHEN regexp_full_match(date_taken, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?') AND date_taken NOT LIKE '0000%'
         THEN try_strptime(date_taken, '%Y-%m-%d %H:%M:%S') END"""

NAME_COUNTRY = "trim(string_split(place_name, ',')[-1], ' ')"
RAW_URL_COUNTRY = "string_split(place_url, '/')[2]"
URL_COUNTRY = f"replace({RAW_URL_COUNTRY}, '+', ' ')"
TAG_LIST = "list_filter(string_split(tags, ' '), lambda tag: tag <> '')"
PLAUSIBLE_RATED_AT = "rated_at BETWEEN 1 AND 4102444799"
VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"


def parse_decimal_sql(text: str) -> str:
    """The text as a finite decimal number, else null."""
    well_formed = rf"regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"CASE WHEN {well_formed} AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"


def parse_integer_sql(text: str, sql_type: str) -> str:
    """The text as a whole number of a type, else null."""
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN try_cast({text} AS {sql_type}) END"


def trim_sql(text: str) -> str:
    """The text without spaces and tabs at its ends."""
    return f"trim({text}, ' ' || chr(9))"


def distance_km_sql(start: str, end: str) -> str:
    """The great-circle distance between two rows or structs with a latitude and a longitude."""
    return f"""2 * 6371 * asin(least(1, sqrt(
        sin(radians({end}.latitude - {start}.latitude) / 2) ** 2
        + cos(radians({start}.latitude)) * cos(radians({end}.latitude))
        * sin(radians({end}.longitude - {start}.longitude) / 2) ** 2)))"""


FILE_PHOTOS_CTE = """
file_photos AS (
    SELECT folder, f[1] AS photo_id, f[2] AS owner, f[3] AS tags, f[4] AS date_taken, f[5] AS place_id, f[6] AS accuracy
    FROM (SELECT folder, string_split(line, chr(9)) AS f FROM photo_lines) WHERE len(f) = 6
)"""

FILE_PLACES_CTE = """
file_places AS (
    SELECT f[1] AS place_id, f[2] AS woe_id, f[3] AS latitude, f[4] AS longitude, f[5] AS place_name,
        f[6] AS place_type_id, f[7] AS place_url
    FROM (SELECT string_split(line, chr(9)) AS f FROM place_lines) WHERE len(f) = 7
)"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'
_CSV_RECORD = f"'^{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}$'"

QUOTED_MOVIES = f"""
SELECT list_transform(
    [regexp_extract(line, {_CSV_RECORD}, 1), regexp_extract(line, {_CSV_RECORD}, 2), regexp_extract(line, {_CSV_RECORD}, 3)],
    lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
) AS f
FROM movie_lines WHERE regexp_matches(line, {_CSV_RECORD})"""

DATED_CTE = f"""
dated AS (SELECT * FROM (SELECT *, {TAKEN_AT} AS taken_at FROM photos) WHERE owner <> '' AND taken_at IS NOT NULL)"""


def located_cte(
    photos: str = "photos", places: str = "places", country: str = NAME_COUNTRY
) -> str:
    """The table ``located``: the joined photos that have an owner, a country and a real time."""
    return f"""
located AS (
    SELECT * FROM (
        SELECT p.*, {TAKEN_AT} AS taken_at, {country} AS country FROM {photos} AS p JOIN {places} USING (place_id)
    ) WHERE owner <> '' AND country <> '' AND taken_at IS NOT NULL
)"""


def visits_cte(keys: str = "owner") -> str:
    """The table ``visits``, from ``located``."""
    return f"""
sightings AS (
    SELECT {keys}, taken_at, country, count(*) AS photos,
        country IS DISTINCT FROM lag(country) OVER (PARTITION BY {keys} ORDER BY taken_at, country) AS arrives
    FROM located GROUP BY {keys}, taken_at, country
), runs AS (
    SELECT {keys}, visit_no, country, min(taken_at) AS started_at, max(taken_at) AS last_at,
        sum(photos)::BIGINT AS photos
    FROM (SELECT *, (sum(arrives::INT) OVER (PARTITION BY {keys} ORDER BY taken_at, country))::BIGINT AS visit_no
          FROM sightings)
    GROUP BY ALL
), visits AS (
    SELECT *, date_diff('second', started_at, ended_at) AS seconds
    FROM (SELECT *, coalesce(lead(started_at) OVER (PARTITION BY {keys} ORDER BY visit_no), last_at) AS ended_at
          FROM runs)
)"""


def visit_stats(keys: str = "owner") -> str:
    """The table ``stats``, from ``visits``. A tenth of a day is 8640 seconds."""
    return f"""
stats AS (
    SELECT {keys}, country, count(*) AS visits,
        (max(seconds) + 4320) // 8640 / 10 AS max_days,
        (min(seconds) + 4320) // 8640 / 10 AS min_days,
        (sum(seconds) + 4320 * count(*)) // (8640 * count(*)) / 10 AS avg_days,
        (sum(seconds) + 4320) // 8640 / 10 AS total_days,
        min(visit_no) AS first_visit
    FROM visits GROUP BY {keys}, country
)"""


VISITS_CTES = f"{located_cte()}, {visits_cte()}"

GENRES_CTES = """
movie_genres AS (
    SELECT DISTINCT movie_id, title, trim(piece, ' ') AS genre
    FROM (SELECT *, unnest(string_split(genres, '|')) AS piece FROM movies) WHERE trim(piece, ' ') <> ''
), genre_ratings AS (SELECT * FROM ratings JOIN movie_genres USING (movie_id))"""
