"""DuckDB queries that select the models' training and evaluation data from the dataset's tables."""

from stayreel.plans.shared_sql import GENRES_CTES, NAME_COUNTRY, VISITS_CTES

_IS_LATEST_BATCH = "batch_no = (SELECT max(batch_no) FROM ratings)"

VALID_RATINGS = f"""
SELECT user_id, movie_id, rating, {_IS_LATEST_BATCH} AS held_out FROM ratings WHERE rating BETWEEN 0.5 AND 5"""

TRAIN_INTERACTIONS = (
    f"SELECT user_id, movie_id FROM ratings WHERE NOT {_IS_LATEST_BATCH}"
)

HOLDOUT_INTERACTIONS = f"SELECT user_id, movie_id FROM ratings WHERE {_IS_LATEST_BATCH}"

CATALOG_MOVIES = "SELECT movie_id FROM movies"

CATALOG_GENRES = f"WITH {GENRES_CTES} SELECT movie_id, genre FROM movie_genres"

RATED_GENRES = f"WITH {GENRES_CTES} SELECT user_id, movie_id, genre FROM genre_ratings"

LABELLED_PHOTOS = f"""
WITH labels AS (
    SELECT place_id, min({NAME_COUNTRY}) AS country FROM places WHERE {NAME_COUNTRY} <> ''
    GROUP BY place_id HAVING count(DISTINCT {NAME_COUNTRY}) = 1
)
SELECT photo_id, tags, country,
    photo_id IN (SELECT photo_id FROM photos WHERE batch_no = (SELECT max(batch_no) FROM photos)) AS held_out
FROM photos LEFT JOIN labels USING (place_id) WHERE trim(tags, ' ') <> ''"""

OWNER_ROUTES = f"WITH {VISITS_CTES} SELECT owner, list(country ORDER BY visit_no) AS route FROM visits GROUP BY owner"
