"""Validation of raw ratings, tags and the catalogue.

Every row read ends in exactly one place: the typed table or a quarantine
with the first reason that applies.  Catalogue membership is a left join with
the catalogue's distinct ids, which are bounded by the catalogue and broadcast
after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ratings import is_plain_decimal, is_valid_rating_text, parsed_rating
from ..functions.text import is_blank
from .common import bounded_broadcast

_IN_CATALOG = "_in_catalog"


def catalog_ids(movies: DataFrame) -> DataFrame:
    """Distinct non-NULL catalogue ids, flagged for membership joins."""
    return (
        movies.where(F.col("movie_id").isNotNull())
        .select("movie_id")
        .distinct()
        .withColumn(_IN_CATALOG, F.lit(True))
    )


def with_catalog_flag(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add boolean ``in_catalog``: whether ``movie_id`` is a catalogue id."""
    ids = bounded_broadcast(catalog_ids(movies), bound=movies)
    joined = df.join(ids, on="movie_id", how="left")
    return joined.withColumn("in_catalog", F.coalesce(F.col(_IN_CATALOG), F.lit(False))).drop(
        _IN_CATALOG
    )


def in_catalog(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows whose ``movie_id`` is a catalogue id (semi join; NULL never matches)."""
    ids = bounded_broadcast(catalog_ids(movies).select("movie_id"), bound=movies)
    return df.join(ids, on="movie_id", how="left_semi")


def parse_ratings(ratings: DataFrame) -> DataFrame:
    """Every rating row with its text parsed to DOUBLE (NULL when malformed)."""
    return ratings.select(
        "user_id", "movie_id", parsed_rating("rating").alias("rating"), "rated_at"
    )


def classify_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Raw rating rows with ``value`` (parsed rating) and ``reason``.

    ``reason`` is NULL for a valid row, otherwise the first that applies:
    ``missing_id``, ``bad_rating``, ``out_of_range``, ``unknown_movie``.
    """
    parsed = ratings.withColumn("value", parsed_rating("rating"))
    flagged = with_catalog_flag(parsed, movies)
    reason = (
        F.when(F.col("user_id").isNull() | F.col("movie_id").isNull(), F.lit("missing_id"))
        .when(~F.coalesce(is_plain_decimal("rating"), F.lit(False)), F.lit("bad_rating"))
        .when(~is_valid_rating_text("rating"), F.lit("out_of_range"))
        .when(~F.col("in_catalog"), F.lit("unknown_movie"))
    )
    return flagged.withColumn("reason", reason).drop("in_catalog")


def valid_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows with both ids, a half-star rating and a catalogue movie.

    Columns ``user_id, movie_id, rating DOUBLE, rated_at``; repeats are kept.
    """
    checked = ratings.where(
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & is_valid_rating_text("rating")
    )
    return in_catalog(checked, movies).select(
        "user_id", "movie_id", F.col("rating").try_cast("double").alias("rating"), "rated_at"
    )


def ratings_quarantine(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rejected rating rows with the raw text and the reason."""
    return (
        classify_ratings(ratings, movies)
        .where(F.col("reason").isNotNull())
        .select("user_id", "movie_id", "rating", "rated_at", "reason")
    )


def classify_tags(tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Tag rows with ``reason``: NULL when usable, else ``blank_tag`` or
    ``unknown_movie`` (the first that applies)."""
    flagged = with_catalog_flag(tags, movies)
    reason = F.when(is_blank("tag"), F.lit("blank_tag")).when(
        ~F.col("in_catalog"), F.lit("unknown_movie")
    )
    return flagged.withColumn("reason", reason).drop("in_catalog")


def catalog_key_problems(movies: DataFrame) -> DataFrame:
    """One row per catalogue key problem: NULL ids and ids that occur twice."""
    nulls = movies.where(F.col("movie_id").isNull()).select(
        F.col("movie_id"), F.lit("null_movie_id").alias("problem"), F.lit(1).cast("bigint").alias("n")
    )
    repeats = (
        movies.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("movie_id", F.lit("repeated_movie_id").alias("problem"), "n")
    )
    return nulls.unionByName(repeats)
