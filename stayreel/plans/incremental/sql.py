"""DuckDB reference queries over the dataset's tables for the incremental jobs' results after the final batch."""

from stayreel.plans.shared_sql import (
    FILE_PLACES_CTE,
    GENRES_CTES,
    VISITS_CTES,
    located_cte,
    visit_stats,
    visits_cte,
)

CURRENT_PHOTOS = """
SELECT photo_id, owner, tags, date_taken, place_id, accuracy, batch_no FROM photos
QUALIFY row_number() OVER (
    PARTITION BY photo_id ORDER BY batch_no DESC, date_taken DESC NULLS LAST, place_id DESC NULLS LAST,
        tags DESC NULLS LAST, owner DESC NULLS LAST, accuracy DESC NULLS LAST
) = 1"""

CURRENT_VISIT_STATS = (
    f"WITH {VISITS_CTES}, {visit_stats()} SELECT * EXCLUDE (first_visit) FROM stats"
)

REVISED_GENRE_MEANS = f"""
WITH {GENRES_CTES}, latest AS (
    SELECT * FROM ratings WHERE isfinite(rating)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, batch_no DESC, rating DESC
    ) = 1
)
SELECT genre, count(*) AS ratings, avg(rating) AS avg_rating
FROM latest JOIN movie_genres USING (movie_id) GROUP BY genre"""

_VISIT_TOTALS = "SELECT owner, country, count(*) AS visits, sum(seconds)::BIGINT AS seconds FROM visits GROUP BY ALL"

EDITION_CHANGES = f"""
SELECT owner, country,
    CASE WHEN earlier.visits IS NULL THEN 'added' WHEN later.visits IS NULL THEN 'removed' ELSE 'changed' END AS change,
    coalesce(earlier.visits, 0) AS old_visits, coalesce(later.visits, 0) AS new_visits,
    coalesce(earlier.seconds, 0) AS old_seconds, coalesce(later.seconds, 0) AS new_seconds
FROM (WITH {VISITS_CTES} {_VISIT_TOTALS}) AS earlier
FULL JOIN (WITH {FILE_PLACES_CTE}, {located_cte(places="file_places")}, {visits_cte()} {_VISIT_TOTALS}) AS later
USING (owner, country) WHERE old_visits <> new_visits OR old_seconds <> new_seconds"""
