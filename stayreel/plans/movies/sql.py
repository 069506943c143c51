"""Reference DuckDB SQL for the expected results of the movie queries over the dataset tables."""

from stayreel.plans.shared_sql import (
    GENRES_CTES,
    PLAUSIBLE_RATED_AT,
    QUOTED_MOVIES,
    parse_decimal_sql,
    trim_sql,
)

_UNQUOTED_MOVIES = "SELECT string_split(line, ',') AS f FROM movie_lines"


def _genre_means_sql(movie_fields_sql: str) -> str:
    return f"""
WITH pieces AS (
    SELECT f[1] AS movie_id, unnest(string_split(f[3], '|')) AS genre FROM ({movie_fields_sql}) WHERE len(f) = 3
), given AS (
    SELECT f[2] AS movie_id, {parse_decimal_sql(trim_sql("f[3]"))} AS rating
    FROM (SELECT string_split(line, ',') AS f FROM rating_lines) WHERE len(f) = 4
)
SELECT genre, count(*) AS n, avg(rating) AS avg_rating
FROM pieces JOIN given USING (movie_id) WHERE rating IS NOT NULL GROUP BY genre"""


GENRE_AVG_RATING = (
    f"SELECT genre, avg_rating FROM ({_genre_means_sql(_UNQUOTED_MOVIES)})"
)

GENRE_QUOTING_EFFECT = f"""
SELECT genre, coalesce(p.n, 0) AS plain_ratings, p.avg_rating AS plain_avg_rating,
    coalesce(q.n, 0) AS quoted_ratings, q.avg_rating AS quoted_avg_rating
FROM ({_genre_means_sql(_UNQUOTED_MOVIES)}) AS p FULL JOIN ({_genre_means_sql(QUOTED_MOVIES)}) AS q USING (genre)"""

GENRE_TOP_MOVIES = f"""
WITH pieces AS (
    SELECT f[1] AS movie_id, f[2] AS title, {trim_sql("unnest(string_split(f[3], '|'))")} AS genre
    FROM (SELECT string_split({trim_sql("line")}, ',') AS f FROM movie_lines) WHERE len(f) = 3
), counts AS (
    SELECT {trim_sql("f[2]")} AS movie_id, count(*) AS n
    FROM (SELECT string_split(line, ',') AS f FROM rating_lines) WHERE len(f) = 4 GROUP BY ALL
)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY n DESC, title, movie_id) AS rank, title, n
FROM pieces JOIN counts USING (movie_id) QUALIFY rank <= 5"""

GENRE_TOP_MOVIES_NESTED = f"""
SELECT genre, list(struct_pack(title, n) ORDER BY rank) AS top_movies FROM ({GENRE_TOP_MOVIES}) GROUP BY genre"""

GENRE_AVG_WITH_ERRORS = f"""
WITH {GENRES_CTES}, centred AS (
    SELECT *, avg(rating) OVER (PARTITION BY genre) AS avg_rating FROM genre_ratings WHERE isfinite(rating)
), raters AS (
    SELECT genre, avg_rating, user_id, count(*) AS n, sum(rating - avg_rating) AS excess FROM centred GROUP BY ALL
)
SELECT genre, avg_rating, sqrt(count(*) / nullif(count(*) - 1, 0) * sum(excess ** 2)) / sum(n) AS standard_error,
    sum(n)::BIGINT AS ratings, count(*) AS raters
FROM raters GROUP BY genre, avg_rating"""

GENRE_SCORECARD = f"""
WITH {GENRES_CTES}, sizes AS (SELECT genre, count(*) AS movies FROM movie_genres GROUP BY genre),
means AS (
    SELECT genre, count(*) AS given, avg(rating) FILTER (isfinite(rating)) AS avg_rating
    FROM genre_ratings GROUP BY genre
), leaders AS (
    SELECT genre, list(struct_pack(movie_id, title, n) ORDER BY n DESC, title NULLS LAST, movie_id)[:5] AS top_movies
    FROM (SELECT genre, movie_id, title, count(*) AS n FROM genre_ratings GROUP BY ALL) GROUP BY genre
)
SELECT genre, movies, coalesce(given, 0) AS ratings, avg_rating, coalesce(top_movies, []) AS top_movies
FROM sizes LEFT JOIN means USING (genre) LEFT JOIN leaders USING (genre)"""

GENRE_BEST_RATED = f"""
WITH {GENRES_CTES}
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY avg(rating) DESC, count(*) DESC, movie_id) AS rank,
    movie_id, title, count(*) AS n, avg(rating) AS avg_rating
FROM genre_ratings WHERE isfinite(rating) GROUP BY genre, movie_id, title HAVING n >= 10 QUALIFY rank <= 5"""

GENRE_YEARLY_TREND = f"""
WITH {GENRES_CTES}, years AS (
    SELECT genre, year(make_timestamp(rated_at * 1000000))::INT AS rated_year, count(*) AS n, sum(rating) AS total
    FROM genre_ratings WHERE isfinite(rating) AND {PLAUSIBLE_RATED_AT} GROUP BY ALL
)
SELECT genre, rated_year, n AS ratings, total / n AS avg_rating,
    (SELECT total / n FROM years WHERE genre = this.genre AND rated_year = this.rated_year - 1) AS prior_avg_rating,
    (SELECT sum(total) / sum(n) FROM years WHERE genre = this.genre AND rated_year <= this.rated_year)
        AS running_avg_rating
FROM years AS this"""

GENRE_RATING_DISTRIBUTION = f"""
WITH {GENRES_CTES}
SELECT DISTINCT genre, rating, count(*) OVER (PARTITION BY genre, rating) AS n,
    count(*) OVER (PARTITION BY genre, rating) / count(*) OVER (PARTITION BY genre) AS share,
    cume_dist() OVER (PARTITION BY genre ORDER BY rating) AS cumulative_share
FROM genre_ratings WHERE isfinite(rating)"""

MOVIE_RATING_STATS = """
SELECT movie_id, title, count(*) AS ratings, count(DISTINCT user_id) AS raters,
    avg(rating) FILTER (isfinite(rating)) AS avg_rating
FROM movies JOIN ratings USING (movie_id) GROUP BY ALL"""

# Input for computing the reference debiased scores.
FINITE_RATINGS = "SELECT user_id, movie_id, rating FROM ratings WHERE isfinite(rating)"

SIMILAR_MOVIES = """
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM (SELECT DISTINCT movie_id, user_id FROM ratings)
), pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared_raters,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences AS a JOIN audiences AS b USING (user_id) WHERE a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size HAVING count(*) >= 5
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id) AS rank,
    other_movie_id, shared_raters, similarity
FROM pairs QUALIFY rank <= 5"""

# The exact set of qualifying pairs. The approximate query may miss a few.
EXACT_SIMILAR_RATERS = """
WITH sets AS (SELECT user_id, list(DISTINCT movie_id) AS movies FROM ratings GROUP BY ALL HAVING len(movies) >= 10)
SELECT a.user_id AS user_a, b.user_id AS user_b, len(list_intersect(a.movies, b.movies)) AS shared_movies,
    shared_movies / (len(a.movies) + len(b.movies) - shared_movies) AS similarity
FROM sets AS a JOIN sets AS b ON a.user_id < b.user_id WHERE similarity >= 0.7"""

USER_FAVOURITE_GENRES = f"""
WITH {GENRES_CTES}, finite AS (SELECT * FROM genre_ratings WHERE isfinite(rating))
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, avg_rating DESC, genre) AS rank,
    genre, n, avg_rating, genre_avg_rating
FROM (SELECT user_id, genre, count(*) AS n, avg(rating) AS avg_rating FROM finite GROUP BY ALL)
JOIN (SELECT genre, avg(rating) AS genre_avg_rating FROM finite GROUP BY genre) USING (genre)
QUALIFY rank <= 3"""

_HISTORY_ORDER = "rated_at NULLS FIRST, movie_id, rating NULLS FIRST"

USER_RATING_HISTORIES = f"""
SELECT user_id, count(*) AS n, list(struct_pack(rated_at, movie_id, rating) ORDER BY {_HISTORY_ORDER}) AS history
FROM ratings GROUP BY user_id"""

USER_RATING_HISTORY_PAGES = f"""
SELECT user_id, (position + 99) // 100 AS page_no, count(*) AS n,
    list(struct_pack(rated_at, movie_id, rating) ORDER BY position) AS history
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {_HISTORY_ORDER}) AS position FROM ratings)
GROUP BY user_id, page_no"""
