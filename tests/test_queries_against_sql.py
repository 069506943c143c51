"""Test that every deterministic query returns the same columns, types and rows as its reference SQL."""

import pytest

from stayreel.cli import get_named_queries
from stayreel.plans.custom import queries as custom
from stayreel.plans.custom import sql as custom_sql
from stayreel.plans.incremental import queries as incremental
from stayreel.plans.incremental import sql as incremental_sql
from stayreel.plans.ingest import queries as ingest
from stayreel.plans.ingest import sql as ingest_sql
from stayreel.plans.movies import queries as movies
from stayreel.plans.movies import sql as movies_sql
from stayreel.plans.places import queries as places
from stayreel.plans.places import sql as places_sql
from stayreel.plans.travel import queries as travel
from stayreel.plans.travel import sql as travel_sql
from stayreel.streaming import queries as streaming
from stayreel.streaming import sql as streaming_sql
from tests.awkward_data import write_dataset
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    travel.country_visits: travel_sql.COUNTRY_VISITS,
    travel.country_visits_per_folder: travel_sql.COUNTRY_VISITS_PER_FOLDER,
    travel.user_timelines: travel_sql.USER_TIMELINES,
    travel.export_timeline_stages: travel_sql.TIMELINE_STAGE_LINES,
    travel.visit_report: travel_sql.VISIT_REPORT,
    travel.visited_countries: travel_sql.VISITED_COUNTRIES,
    travel.place_lookup_table: travel_sql.PLACE_LOOKUP_TABLE,
    travel.photos_by_date: travel_sql.PHOTOS_BY_DATE,
    travel.photos_clustered_by_owner: travel_sql.PHOTOS_CLUSTERED_BY_OWNER,
    travel.first_visits: travel_sql.FIRST_VISITS,
    travel.visit_durations: travel_sql.VISIT_DURATIONS,
    travel.visit_summary_nested: travel_sql.VISIT_SUMMARY_NESTED,
    travel.visit_stats_without_blips: travel_sql.VISIT_STATS_WITHOUT_BLIPS,
    travel.country_stay_summary: travel_sql.COUNTRY_STAY_SUMMARY,
    travel.stay_survival_curves: travel_sql.STAY_SURVIVAL_CURVES,
    travel.country_flows: travel_sql.COUNTRY_FLOWS,
    travel.top_visitors_per_country: travel_sql.TOP_VISITORS_PER_COUNTRY,
    travel.country_monthly_presence: travel_sql.COUNTRY_MONTHLY_PRESENCE,
    travel.frequent_country_sets: travel_sql.FREQUENT_COUNTRY_SETS,
    travel.owner_travel_profiles: travel_sql.OWNER_TRAVEL_PROFILES,
    travel.trips_abroad: travel_sql.TRIPS_ABROAD,
    travel.impossible_moves: travel_sql.IMPOSSIBLE_MOVES,
    travel.locate_unplaced_photos: travel_sql.LOCATE_UNPLACED_PHOTOS,
    travel.travel_companions: travel_sql.TRAVEL_COMPANIONS,
    travel.companion_groups: travel_sql.COMPANION_GROUPS,
    travel.event_state_durations: travel_sql.EVENT_STATE_DURATIONS,
    places.top_places_with_tags: places_sql.TOP_PLACES_WITH_TAGS,
    places.place_rollup: places_sql.PLACE_ROLLUP,
    places.destination_clusters: places_sql.DESTINATION_CLUSTERS,
    places.canonical_country_visits: places_sql.CANONICAL_COUNTRY_VISITS,
    movies.genre_avg_rating: movies_sql.GENRE_AVG_RATING,
    movies.genre_top_movies: movies_sql.GENRE_TOP_MOVIES,
    movies.genre_top_movies_nested: movies_sql.GENRE_TOP_MOVIES_NESTED,
    movies.genre_quoting_effect: movies_sql.GENRE_QUOTING_EFFECT,
    movies.genre_avg_with_errors: movies_sql.GENRE_AVG_WITH_ERRORS,
    movies.genre_scorecard: movies_sql.GENRE_SCORECARD,
    movies.genre_best_rated: movies_sql.GENRE_BEST_RATED,
    movies.genre_yearly_trend: movies_sql.GENRE_YEARLY_TREND,
    movies.genre_rating_distribution: movies_sql.GENRE_RATING_DISTRIBUTION,
    movies.movie_rating_stats: movies_sql.MOVIE_RATING_STATS,
    movies.similar_movies: movies_sql.SIMILAR_MOVIES,
    movies.user_favourite_genres: movies_sql.USER_FAVOURITE_GENRES,
    movies.user_rating_histories: movies_sql.USER_RATING_HISTORIES,
    movies.user_rating_history_pages: movies_sql.USER_RATING_HISTORY_PAGES,
    ingest.ingest_photos: ingest_sql.TYPED_PHOTOS,
    ingest.ingest_places: ingest_sql.TYPED_PLACES,
    ingest.ingest_movies: ingest_sql.TYPED_MOVIES,
    ingest.ingest_ratings: ingest_sql.TYPED_RATINGS,
    ingest.photo_extract: ingest_sql.PHOTO_EXTRACT,
    ingest.compact_photo_files: ingest_sql.PHOTOS_PER_YEAR,
    ingest.reject_malformed: ingest_sql.MALFORMED_LINES,
    ingest.photo_loss_audit: ingest_sql.PHOTO_LOSS_AUDIT,
    ingest.rating_audit: ingest_sql.RATING_AUDIT,
    ingest.country_source_conflicts: ingest_sql.COUNTRY_SOURCE_CONFLICTS,
    custom.custom_row_function: custom_sql.TITLE_PARTS,
    custom.custom_row_expander: custom_sql.PHOTO_TAGS,
    custom.custom_aggregate: custom_sql.RATING_SUMMARIES,
    custom.custom_history_function: custom_sql.ALBUMS,
    custom.script_transform: custom_sql.VISIT_LENGTHS,
    custom.script_visit_job: custom_sql.RUN_LENGTH_STATS,
    incremental.apply_gazetteer_update: incremental_sql.EDITION_CHANGES,
    incremental.photo_upsert: incremental_sql.CURRENT_PHOTOS,
    incremental.visit_stats_incremental: incremental_sql.CURRENT_VISIT_STATS,
    incremental.genre_avg_with_revisions: incremental_sql.REVISED_GENRE_MEANS,
    streaming.stream_photo_ingest: streaming_sql.PHOTO_INTAKE_TALLY,
    streaming.stream_country_visits: streaming_sql.REVISED_VISITS,
    streaming.stream_current_country: streaming_sql.CURRENT_COUNTRIES,
    streaming.stream_country_daily_photos: streaming_sql.DAILY_PHOTOS,
    streaming.stream_genre_avg_rating: streaming_sql.GENRE_MEANS,
    streaming.stream_genre_top_movies: streaming_sql.GENRE_LEADERS,
    streaming.stream_trending_movies: streaming_sql.TRENDING_MOVIES,
    streaming.stream_rating_sessions: streaming_sql.RATING_SESSIONS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, dataset, query):
    assert_matches_sql(query(spark, dataset), EXPECTED_SQL[query], dataset)


@pytest.mark.parametrize("name", get_named_queries())
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    assert get_named_queries()[name](spark, write_dataset(tmp_path, {})).collect() == []
