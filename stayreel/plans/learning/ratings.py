"""Predict how users will rate movies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, least, lit

from stayreel.operators.joins import spread_join
from stayreel.sources.workspace import materialize

LOWEST, HIGHEST = 0.5, 5.0


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows whose rating is within the valid range."""
    return ratings.filter(col("rating").between(LOWEST, HIGHEST))


@dataclass(frozen=True)
class RatingModel:
    """Baseline predictor: the global ``mean`` plus a movie offset and a user offset (bias terms)."""

    mean: float
    movie_offsets: DataFrame
    user_offsets: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, damping: float = 3.0, num_iterations: int = 2
    ) -> RatingModel:
        """Fit the movie and user offsets alternately, each on the residuals of the other.

        ``damping`` is a pseudo-count of average ratings, which shrinks the offsets of rare IDs towards zero.
        """
        mean = ratings.agg(
            coalesce(avg("rating"), lit((LOWEST + HIGHEST) / 2))
        ).first()[0]
        centred = ratings.select(
            "user_id", "movie_id", (col("rating") - mean).alias("excess")
        )

        def fit_offsets(key: str, fixed_offsets: DataFrame | None) -> DataFrame:
            with_offsets = centred.withColumn("offset", lit(0.0))
            if fixed_offsets is not None:
                with_offsets = spread_join(
                    centred, fixed_offsets, fixed_offsets.columns[0]
                )
            offset = F.sum(col("excess") - col("offset")) / (count("*") + damping)
            return materialize(with_offsets.groupBy(key).agg(offset.alias("offset")))

        user_offsets = None
        for _ in range(max(1, num_iterations)):
            movie_offsets = fit_offsets("movie_id", user_offsets)
            user_offsets = fit_offsets("user_id", movie_offsets)
        return cls(mean, movie_offsets, user_offsets)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Predict a rating for each distinct user-movie pair, clipped to the valid range. Unseen IDs get a zero offset."""
        df = pairs.select("user_id", "movie_id").distinct()
        df = spread_join(
            df, self.movie_offsets.toDF("movie_id", "movie_offset"), "movie_id", "left"
        )
        df = spread_join(
            df, self.user_offsets.toDF("user_id", "user_offset"), "user_id", "left"
        )
        estimate = (
            self.mean
            + coalesce("movie_offset", lit(0))
            + coalesce("user_offset", lit(0))
        )
        clipped = least(greatest(estimate, lit(LOWEST)), lit(HIGHEST))
        return df.select("user_id", "movie_id", clipped.alias("predicted_rating"))
