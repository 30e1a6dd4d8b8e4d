"""Tagged reviews and their positive and negative counts per movie.

A *review* is a rating row paired with a tag row of the same user and movie:
a rating with three tags is three reviews, an untagged rating none, and
repeated rows multiply.  A review is positive when its parsed rating is at or
above the threshold (4.0), negative below it, and counts for neither side when
the rating text does not parse.

Counting does not materialise the pairs.  The tag side is first reduced to one
row per (user, movie) with its number of tag rows (a partial, map-side
aggregation, so the blockbuster's tags collapse before the shuffle); each
rating row then joins that table once -- it gains a multiplicity instead of
being repeated -- and a movie's count is the sum of the multiplicities of its
positive or negative rating rows.  When the reduced tag table is small, Spark
broadcasts it and the ratings are filtered where they are read, never
shuffled; when it is not, both sides meet in one sort-merge join on
(user, movie), whose keys are not skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ratings import POSITIVE_THRESHOLD, parsed_rating, sentiment
from ..functions.shares import percentage, share_text
from .common import bounded_broadcast
from .validation import in_catalog

_PAIR = ["user_id", "movie_id"]


def _with_ids(df: DataFrame) -> DataFrame:
    return df.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())


def tagged_reviews(
    ratings: DataFrame,
    movies: DataFrame,
    tags: DataFrame,
    threshold: float = POSITIVE_THRESHOLD,
) -> DataFrame:
    """Every (rating row, tag row) pair of one user and one catalogue movie.

    Columns ``user_id, movie_id, rating, tag, title, genres, sentiment``.  This
    is the review relation itself, so its size is the number of pairs; the
    counting operators below never build it.
    """
    r = _with_ids(ratings).select(*_PAIR, parsed_rating("rating").alias("rating"))
    t = _with_ids(tags).select(*_PAIR, "tag")
    catalog = bounded_broadcast(movies.select("movie_id", "title", "genres"), bound=movies)
    pairs = r.join(t, on=_PAIR, how="inner").join(catalog, on="movie_id", how="inner")
    return pairs.select(
        "user_id",
        "movie_id",
        "rating",
        "tag",
        "title",
        "genres",
        sentiment("rating", threshold).alias("sentiment"),
    )


def tag_multiplicity(tags: DataFrame) -> DataFrame:
    """Per (user, movie): number of tag rows (a NULL tag still pairs)."""
    return _with_ids(tags).groupBy(*_PAIR).agg(F.count(F.lit(1)).alias("n_tags"))


def sentiment_counts(
    ratings: DataFrame,
    movies: DataFrame,
    tags: DataFrame,
    threshold: float = POSITIVE_THRESHOLD,
) -> DataFrame:
    """Positive and negative review counts per catalogue movie.

    One row per movie with at least one review whose rating parses; one side
    may be 0, never both.  Columns ``movie_id, positive_count, negative_count``.
    """
    rated = _with_ids(ratings).select(*_PAIR, parsed_rating("rating").alias("_r"))
    pairs = rated.where(F.col("_r").isNotNull()).join(tag_multiplicity(tags), on=_PAIR, how="inner")
    weight = F.col("n_tags")
    per_movie = pairs.groupBy("movie_id").agg(
        F.sum(F.when(F.col("_r") >= threshold, weight).otherwise(F.lit(0))).alias("positive_count"),
        F.sum(F.when(F.col("_r") < threshold, weight).otherwise(F.lit(0))).alias("negative_count"),
    )
    return in_catalog(per_movie, movies)


def movie_summary(movies: DataFrame, counts: DataFrame) -> DataFrame:
    """Every catalogue movie with its counts; both NULL without a rated review."""
    return movies.select("movie_id", "title", "genres").join(
        counts.select("movie_id", "positive_count", "negative_count"), on="movie_id", how="left"
    )


def summarize_movies(
    ratings: DataFrame,
    movies: DataFrame,
    tags: DataFrame,
    threshold: float = POSITIVE_THRESHOLD,
) -> DataFrame:
    """The movie summary straight from the three tables."""
    return movie_summary(movies, sentiment_counts(ratings, movies, tags, threshold))


def with_percentages(summary: DataFrame) -> DataFrame:
    """Add ``positive_percentage`` and ``negative_percentage`` (unrounded)."""
    return summary.withColumn(
        "positive_percentage", percentage("positive_count", "negative_count")
    ).withColumn("negative_percentage", percentage("negative_count", "positive_count"))


def with_share_texts(summary: DataFrame) -> DataFrame:
    """Add display texts ``positive_text`` and ``negative_text``."""
    return summary.withColumn(
        "positive_text", share_text("positive_count", "negative_count")
    ).withColumn("negative_text", share_text("negative_count", "positive_count"))
