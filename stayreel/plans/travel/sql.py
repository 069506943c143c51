"""Reference DuckDB SQL that computes the expected results of the travel queries from the dataset tables."""

from stayreel.plans.shared_sql import (
    DATED_CTE,
    FILE_PHOTOS_CTE,
    FILE_PLACES_CTE,
    NAME_COUNTRY,
    RAW_URL_COUNTRY,
    TAKEN_AT,
    URL_COUNTRY,
    VALID_COORDINATES,
    VISITS_CTES,
    distance_km_sql,
    located_cte,
    visit_stats,
    visits_cte,
)

_LOCATED_FROM_FILES_CTES = (
    f"{FILE_PHOTOS_CTE}, {FILE_PLACES_CTE}, {located_cte('file_photos', 'file_places')}"
)

COUNTRY_VISITS = f"WITH {_LOCATED_FROM_FILES_CTES}, {visits_cte()}, {visit_stats()} SELECT * EXCLUDE (first_visit) FROM stats"

COUNTRY_VISITS_PER_FOLDER = f"""
WITH {_LOCATED_FROM_FILES_CTES}, {visits_cte("folder, owner")}, {visit_stats("folder, owner")}
SELECT * EXCLUDE (first_visit) FROM stats"""

USER_TIMELINES = f"""
WITH {FILE_PHOTOS_CTE}, {FILE_PLACES_CTE}
SELECT owner, row_number() OVER (PARTITION BY owner ORDER BY date_taken, country) AS seq, date_taken, country
FROM (SELECT owner, date_taken, {NAME_COUNTRY} AS country FROM file_photos JOIN file_places USING (place_id))"""

TIMELINE_STAGE_LINES = f"""
WITH {FILE_PHOTOS_CTE}, {FILE_PLACES_CTE}, timelines AS ({USER_TIMELINES}), lines AS (
    SELECT 'raw' AS stage, line, NULL::BIGINT AS line_no FROM photo_lines
    UNION ALL SELECT 'lookup', concat_ws(chr(9), place_id, {NAME_COUNTRY}), NULL FROM file_places
    UNION ALL SELECT 'parsed', concat_ws(chr(9), place_id, owner, date_taken), NULL FROM file_photos
    UNION ALL SELECT 'by_date', concat_ws(chr(9), date_taken, owner, country),
        row_number() OVER (ORDER BY date_taken, owner, country) FROM timelines
    UNION ALL SELECT 'by_owner', concat_ws(chr(9), owner, date_taken, country),
        row_number() OVER (ORDER BY owner, seq) FROM timelines
    UNION ALL SELECT 'timelines', concat_ws(chr(9), owner, date_taken, country, seq),
        row_number() OVER (ORDER BY owner, seq) FROM timelines
)
SELECT stage, line, count(*) AS n, min(line_no) AS first_line_no FROM lines GROUP BY stage, line"""

VISIT_REPORT = f"""
WITH by_position AS (
    SELECT f[2] AS owner, f[4] AS date_taken, nullif(f[5], '') AS place_id
    FROM (SELECT string_split(line, chr(9)) AS f FROM photo_lines)
), {located_cte("by_position", country=URL_COUNTRY)}, {visits_cte()}, {visit_stats()}
SELECT owner || ' ' || string_agg(
    printf('%s(%d,%.1f,%.1f,%.1f,%.1f)', country, visits, max_days, min_days, avg_days, total_days),
    ', ' ORDER BY first_visit
) AS answer
FROM stats GROUP BY owner"""

VISITED_COUNTRIES = f"""
SELECT DISTINCT owner, {RAW_URL_COUNTRY} AS country, 1::BIGINT AS n FROM photos JOIN places USING (place_id)
ORDER BY owner NULLS FIRST, country NULLS FIRST LIMIT 5"""

PLACE_LOOKUP_TABLE = f"SELECT place_id, {URL_COUNTRY} AS country FROM places"

PHOTOS_BY_DATE = f"""
WITH {located_cte()}
SELECT row_number() OVER (ORDER BY taken_at, owner, country) AS seq, taken_at, owner, country FROM located"""

PHOTOS_CLUSTERED_BY_OWNER = f"""
WITH {located_cte()}
SELECT owner, count(*) AS photos,
    min(taken_at) AS first_at, first(country ORDER BY taken_at, country) AS first_country,
    max(taken_at) AS last_at, last(country ORDER BY taken_at, country) AS last_country
FROM located GROUP BY owner"""

FIRST_VISITS = f"""
SELECT owner, {RAW_URL_COUNTRY} AS country, epoch(min({TAKEN_AT}))::BIGINT AS first_epoch, count(*) AS photos
FROM photos JOIN places USING (place_id) GROUP BY ALL"""

VISIT_DURATIONS = f"WITH {VISITS_CTES} SELECT owner, visit_no, country, started_at, ended_at, seconds, photos FROM visits"

VISIT_SUMMARY_NESTED = f"""
WITH {VISITS_CTES}, {visit_stats()}, nested AS (
    SELECT owner,
        list(struct_pack(country, visits, max_days, min_days, avg_days, total_days) ORDER BY first_visit) AS countries
    FROM stats GROUP BY owner
)
SELECT owner, coalesce(countries, []) AS countries
FROM (SELECT DISTINCT owner FROM photos JOIN places USING (place_id) WHERE owner <> '' AND {NAME_COUNTRY} <> '')
LEFT JOIN nested USING (owner)"""

_PHOTOS_EXCLUDING_BLIPS = f"""
WITH {VISITS_CTES}, blips AS (
    SELECT * FROM visits WINDOW route AS (PARTITION BY owner ORDER BY visit_no)
    QUALIFY seconds < 3600 AND lag(country) OVER route = lead(country) OVER route
)
SELECT located.* FROM located ANTI JOIN blips
ON located.owner = blips.owner AND located.country = blips.country AND taken_at BETWEEN started_at AND last_at"""

VISIT_STATS_WITHOUT_BLIPS = f"""
WITH located AS ({_PHOTOS_EXCLUDING_BLIPS}), {visits_cte()}, {visit_stats()} SELECT * EXCLUDE (first_visit) FROM stats"""

COUNTRY_STAY_SUMMARY = f"""
WITH {VISITS_CTES}
SELECT country, count(*) AS visits, count(DISTINCT owner) AS visitors,
    count(DISTINCT owner) FILTER (own_visits > 1) AS returning_visitors,
    avg(seconds) / 86400 AS avg_days, median(seconds::DOUBLE) / 86400 AS median_days
FROM (SELECT *, count(*) OVER (PARTITION BY owner, country) AS own_visits FROM visits) GROUP BY country"""

STAY_SURVIVAL_CURVES = f"""
WITH {VISITS_CTES}, lengths AS (
    SELECT country, (seconds + 86399) // 86400 AS days, visit_no < max(visit_no) OVER (PARTITION BY owner) AS departed,
        count(*) OVER (PARTITION BY country ORDER BY (seconds + 86399) // 86400 DESC) AS at_risk
    FROM visits
)
SELECT *, product(1 - departures / at_risk) OVER (PARTITION BY country ORDER BY days) AS still_there
FROM (SELECT country, days, at_risk, count(*) FILTER (departed) AS departures FROM lengths GROUP BY ALL)"""

COUNTRY_FLOWS = f"""
WITH {located_cte()}, steps AS (
    SELECT owner, lag(country) OVER (PARTITION BY owner ORDER BY taken_at, country) AS from_country,
        country AS to_country
    FROM located
)
SELECT from_country, to_country, count(*) AS moves, count(DISTINCT owner) AS owners,
    count(*) / sum(count(*)) OVER (PARTITION BY from_country) AS share
FROM steps WHERE from_country <> to_country GROUP BY from_country, to_country"""

TOP_VISITORS_PER_COUNTRY = f"""
WITH {VISITS_CTES}
SELECT country, row_number() OVER (PARTITION BY country ORDER BY sum(seconds) DESC, owner) AS rank, owner,
    count(*) AS visits, sum(seconds)::BIGINT AS total_seconds
FROM visits GROUP BY country, owner QUALIFY rank <= 5"""

COUNTRY_MONTHLY_PRESENCE = f"""
WITH {VISITS_CTES}, months AS (
    SELECT *, unnest(generate_series(date_trunc('month', started_at)::TIMESTAMP, ended_at, INTERVAL 1 MONTH)) AS opens
    FROM visits
), pieces AS (
    SELECT country, owner, opens::DATE AS month_start,
        date_diff('second', greatest(started_at, opens), least(ended_at, opens + INTERVAL 1 MONTH)) AS length
    FROM months
)
SELECT country, month_start, count(DISTINCT owner) AS owners, sum(length)::BIGINT AS seconds
FROM pieces WHERE length > 0 GROUP BY ALL"""

# Exact baselines for validating the two approximate queries.
EXACT_COUNTRY_VISITORS = f"""
WITH {located_cte()}
SELECT country, taken_year, count(DISTINCT owner) AS visitors
FROM (SELECT country, unnest([year(taken_at), 0]) AS taken_year, owner FROM located) GROUP BY ALL"""

SORTED_STAY_LENGTHS = f"WITH {VISITS_CTES} SELECT country, list(seconds ORDER BY seconds) FROM visits GROUP BY country"

FREQUENT_COUNTRY_SETS = f"""
WITH RECURSIVE {located_cte()}, been AS (SELECT DISTINCT owner, country FROM located),
everyone AS (SELECT count(DISTINCT owner) AS n FROM been),
supported AS (
    SELECT owner, [country] AS countries FROM been
    UNION ALL
    SELECT owner, list_append(countries, country) FROM supported JOIN been USING (owner) WHERE country > countries[-1]
    QUALIFY count(*) OVER (PARTITION BY countries, country) >= (SELECT greatest(5, n / 100) FROM everyone)
)
SELECT countries, count(*) AS owners, count(*) / (SELECT n FROM everyone) AS share
FROM supported WHERE len(countries) > 1 GROUP BY countries"""

_VISITS_WITH_HOME_CTES = f"""
{VISITS_CTES}, homes AS (
    SELECT owner, country AS home_country FROM visits GROUP BY owner, country
    QUALIFY row_number() OVER (PARTITION BY owner ORDER BY sum(seconds) DESC, country) = 1
), with_home AS (SELECT *, country <> home_country AS abroad FROM visits JOIN homes USING (owner))"""

OWNER_TRAVEL_PROFILES = f"""
WITH {_VISITS_WITH_HOME_CTES}
SELECT owner, home_country, count(DISTINCT country) AS countries, count(*) AS visits,
    sum(seconds * abroad::INT)::BIGINT AS abroad_seconds,
    sum(seconds * abroad::INT) / nullif(sum(seconds), 0) AS abroad_share
FROM with_home GROUP BY ALL"""

TRIPS_ABROAD = f"""
WITH {_VISITS_WITH_HOME_CTES}, counted AS (
    SELECT *, count(*) FILTER (NOT abroad) OVER (PARTITION BY owner ORDER BY visit_no) AS times_home,
        max(visit_no) OVER (PARTITION BY owner) AS last_visit
    FROM with_home
)
SELECT owner, row_number() OVER (PARTITION BY owner ORDER BY times_home) AS trip_no, min(started_at) AS started_at,
    sum(seconds)::BIGINT AS seconds, string_agg(country, ' > ' ORDER BY visit_no) AS route,
    max(visit_no) < max(last_visit) AS returned
FROM counted WHERE abroad GROUP BY owner, times_home"""

IMPOSSIBLE_MOVES = f"""
WITH {DATED_CTE}, points AS (
    SELECT *, row_number() OVER (PARTITION BY owner ORDER BY taken_at, place_id, latitude, longitude) AS step
    FROM (SELECT DISTINCT owner, taken_at, place_id, latitude, longitude
          FROM dated JOIN places USING (place_id) WHERE {VALID_COORDINATES})
), moves AS (
    SELECT a.owner, a.taken_at AS from_at, b.taken_at AS to_at, a.place_id AS from_place_id, b.place_id AS to_place_id,
        {distance_km_sql("a", "b")} AS km
    FROM points AS a JOIN points AS b ON a.owner = b.owner AND a.step + 1 = b.step
)
SELECT * FROM moves WHERE km > 100 AND km * 3600 > 1000 * date_diff('second', from_at, to_at)"""

LOCATE_UNPLACED_PHOTOS = f"""
WITH {DATED_CTE}, {located_cte()}, known AS (SELECT owner, taken_at, max(country) AS country FROM located GROUP BY ALL)
SELECT u.photo_id, u.owner, u.taken_at, known.country
FROM (SELECT * FROM dated ANTI JOIN (SELECT place_id FROM places WHERE {NAME_COUNTRY} <> '') USING (place_id)) AS u
ASOF LEFT JOIN known ON u.owner = known.owner AND u.taken_at >= known.taken_at"""

_COMPANIONS_CTES = f"""
{DATED_CTE}, presence AS (SELECT DISTINCT owner, place_id, taken_at::DATE AS day FROM dated WHERE place_id <> ''),
companions AS (
    SELECT a.owner AS owner_a, b.owner AS owner_b, count(DISTINCT day) AS shared_days,
        min(day) AS first_day, max(day) AS last_day
    FROM presence AS a JOIN presence AS b USING (place_id, day)
    WHERE a.owner < b.owner GROUP BY ALL HAVING shared_days >= 3
)"""

TRAVEL_COMPANIONS = f"WITH {_COMPANIONS_CTES} SELECT * FROM companions"

COMPANION_GROUPS = f"""
WITH RECURSIVE {_COMPANIONS_CTES},
links AS (SELECT owner_a AS owner, owner_b AS other FROM companions UNION SELECT owner_b, owner_a FROM companions),
reached AS (
    SELECT * FROM links UNION SELECT reached.owner, links.other FROM reached JOIN links ON reached.other = links.owner
)
SELECT owner, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY owner"""

EVENT_STATE_DURATIONS = """
WITH changes AS (
    SELECT user_id, event_type, ts, max(ts) OVER (PARTITION BY user_id) AS last_ts
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
    QUALIFY event_type IS DISTINCT FROM lag(event_type) OVER (PARTITION BY user_id ORDER BY ts, event_type)
), lengths AS (
    SELECT user_id, event_type,
        epoch_us(coalesce(lead(ts) OVER (PARTITION BY user_id ORDER BY ts, event_type), last_ts))
            - epoch_us(ts) AS micros
    FROM changes
)
SELECT user_id, event_type, count(*) AS stays, max(micros) AS max_micros, min(micros) AS min_micros,
    avg(micros) AS avg_micros, sum(micros)::BIGINT AS total_micros
FROM lengths GROUP BY ALL"""
