"""Reference DuckDB SQL for the expected results of the place queries over the dataset tables."""

from stayreel.plans.shared_sql import (
    DATED_CTE,
    NAME_COUNTRY,
    TAG_LIST,
    URL_COUNTRY,
    VALID_COORDINATES,
    distance_km_sql,
    located_cte,
    visit_stats,
    visits_cte,
)

TOP_PLACES_WITH_TAGS = f"""
WITH kept AS (
    SELECT place_id, owner, tags, {NAME_COUNTRY} AS country FROM photos JOIN places USING (place_id)
    WHERE owner <> '' AND {NAME_COUNTRY} <> ''
), winners AS (
    SELECT country, row_number() OVER (PARTITION BY country ORDER BY count(DISTINCT owner) DESC, place_id) AS rank,
        place_id, count(DISTINCT owner) AS owners
    FROM kept GROUP BY country, place_id QUALIFY rank <= 5
), tag_users AS (
    SELECT place_id, tag, count(DISTINCT owner) AS users
    FROM (SELECT place_id, owner, unnest({TAG_LIST}) AS tag FROM kept) GROUP BY ALL
)
SELECT winners.*, coalesce(top_tags, []) AS top_tags
FROM winners LEFT JOIN (
    SELECT place_id, list(tag ORDER BY users DESC, tag)[:5] AS top_tags FROM tag_users GROUP BY place_id
) USING (place_id)"""

PLACE_ROLLUP = """
WITH paths AS (
    SELECT place_id, depth::INT AS depth, '/' || coalesce(array_to_string(levels[1:depth], '/'), '') AS path
    FROM (SELECT place_id, string_split(coalesce(place_url, ''), '/')[2:] AS levels, unnest(range(4)) AS depth
          FROM places)
    WHERE len(levels) >= depth AND NOT list_contains(levels[1:depth], '')
)
SELECT path, depth, count(*) AS photos, count(DISTINCT nullif(owner, '')) AS owners
FROM photos JOIN paths USING (place_id) GROUP BY ALL"""

DESTINATION_CLUSTERS = f"""
WITH RECURSIVE visitors AS (SELECT DISTINCT place_id, owner FROM photos WHERE owner <> ''),
points AS (
    SELECT place_id, latitude, longitude FROM places
    WHERE {VALID_COORDINATES} AND place_id IN (SELECT place_id FROM visitors GROUP BY place_id HAVING count(*) >= 3)
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY latitude, longitude) = 1
), links AS MATERIALIZED (
    SELECT a.place_id, b.place_id AS other FROM points AS a JOIN points AS b ON {distance_km_sql("a", "b")} <= 50
), reached AS (
    SELECT * FROM links
    UNION SELECT reached.place_id, links.other FROM reached JOIN links ON reached.other = links.place_id
), members AS (SELECT place_id, min(other) AS destination_id, count(*) AS places FROM reached GROUP BY place_id)
SELECT members.*, crowds.visitors FROM members JOIN (
    SELECT destination_id, count(DISTINCT owner) AS visitors FROM members JOIN visitors USING (place_id) GROUP BY ALL
) AS crowds USING (destination_id)"""

# Exact counts used as ground truth for the approximate query.
EXACT_TAG_USES = f"""
SELECT tag, count(*) AS uses FROM (SELECT unnest(list_distinct({TAG_LIST})) AS tag FROM photos) GROUP BY tag"""

# Input for computing the reference PageRank scores.
PLACE_TRAILS = f"""
WITH {DATED_CTE} SELECT list(place_id ORDER BY taken_at, place_id) FROM dated WHERE place_id <> '' GROUP BY owner"""

CANONICAL_COUNTRY_VISITS = f"""
WITH parsed AS (
    SELECT place_id, nullif(trim(replace({NAME_COUNTRY}, chr(160), ' '), ' '), '') AS name,
        nullif(trim(try(url_decode({URL_COUNTRY})), ' '), '') AS url,
        lower(trim(regexp_replace(replace(place_name, chr(160), ' '), ' *, *', ',', 'g'), ' ')) AS full_name,
        lower(regexp_replace(url, ' *, *', ',', 'g')) AS folded_url
    FROM places
), spelled AS (
    SELECT *, coalesce(
        (SELECT arg_max(folded_url, length(folded_url)) FROM (SELECT DISTINCT folded_url FROM parsed)
         WHERE ends_with(',' || this.full_name, ',' || folded_url)),
        lower(name)
    ) AS folded
    FROM parsed AS this
), canonical AS (
    SELECT place_id, coalesce(
        (SELECT url FROM spelled WHERE folded = this.folded AND url IS NOT NULL
         GROUP BY url ORDER BY bool_or(folded_url = folded) DESC, count(*) DESC, url LIMIT 1),
        (SELECT min(name) FROM spelled WHERE folded = this.folded),
        url
    ) AS spelling
    FROM spelled AS this
), {located_cte(places="canonical", country="spelling")}, {visits_cte()}, {visit_stats()}
SELECT * EXCLUDE (first_visit) FROM stats"""
