"""Entry points that run the ML jobs on a dataset directory. Predictions use held-out data so they can be evaluated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trim

from stayreel.operators.joins import filter_by_keys, spread_join
from stayreel.plans.learning import countries
from stayreel.plans.learning.genres import predict_genres
from stayreel.plans.learning.ratings import RatingModel, filter_valid_ratings
from stayreel.plans.learning.recommendations import recommend
from stayreel.plans.learning.segments import segment_users, build_taste_profiles
from stayreel.plans.learning.themes import compute_country_topics
from stayreel.plans.travel.locating import located_photos
from stayreel.plans.travel.visits import find_visits
from stayreel.sources.dataset import (
    load_table,
    load_movies_and_ratings,
    load_photos_and_places,
)
from stayreel.sources.workspace import materialize


def _is_latest_batch(df: DataFrame) -> Column:
    return col("batch_no") == lit(df.agg(F.max("batch_no")).first()[0])


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ratings in the latest batch with a model trained on earlier batches."""
    ratings = load_table(spark, data_dir, "ratings")
    is_latest = _is_latest_batch(ratings)
    valid_ratings = filter_valid_ratings(ratings)
    return RatingModel.fit(valid_ratings.filter(~is_latest)).predict(
        valid_ratings.filter(is_latest)
    )


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen movies per user, based on all batches except the latest."""
    movies, ratings = load_movies_and_ratings(spark, data_dir)
    return recommend(movies, ratings.filter(~_is_latest_batch(ratings)))


def predict_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each movie's genre from its title and raters, to fill in missing labels and validate existing ones."""
    return predict_genres(*load_movies_and_ratings(spark, data_dir))


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six segments by the genres they rate."""
    return segment_users(
        build_taste_profiles(*load_movies_and_ratings(spark, data_dir))
    )


def predict_photo_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict countries for the latest batch's photos from their tags, excluding all their versions from training."""
    photos, places = load_photos_and_places(spark, data_dir)
    latest_ids = materialize(
        photos.filter(_is_latest_batch(photos)).select("photo_id").distinct()
    )
    tagged_photos = photos.filter(trim("tags") != "").select(
        "photo_id", "owner", "tags", "place_id"
    )
    train_photos = spread_join(tagged_photos, latest_ids, "photo_id", "left_anti")
    model = countries.TagModel.fit(
        countries.label_photos_with_country(train_photos, places)
    )
    return model.predict(filter_by_keys(tagged_photos, latest_ids))


def predict_place_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict countries for places missing from the gazetteer, using the tags of photos taken there."""
    return countries.predict_missing_countries(*load_photos_and_places(spark, data_dir))


def predict_next_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last visited country from earlier visits, for each owner with enough history."""
    return countries.backtest_next_countries(
        find_visits(located_photos(*load_photos_and_places(spark, data_dir)))
    )


def tag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on the tags and return each country's topic distribution."""
    return compute_country_topics(*load_photos_and_places(spark, data_dir))
