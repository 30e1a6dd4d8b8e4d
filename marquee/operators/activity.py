"""Rating and tagging activity: current ratings, per-movie and per-day counts,
repeats, orphans, the tag vocabulary and approximate statistics.

Every aggregate here is an ordinary ``groupBy`` whose partial (map-side)
aggregation collapses a hot key -- the blockbuster movie, a busy day, a heavy
user -- before the shuffle, so no task ever receives a hot key's raw rows.
Distinct counts are computed in two levels (first per key and value, then per
key) for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ratings import POSITIVE_THRESHOLD, is_valid_rating_text, utc_day
from ..functions.text import normalized_tag
from .catalog import genre_matches
from .common import bounded_broadcast
from .validation import with_catalog_flag

# Accuracy of percentile_approx: its rank error is at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000
# log2 of the number of HLL buckets: relative standard error about 1.04 / sqrt(2**14) = 0.8%.
HLL_LG_CONFIG_K = 14


def current_ratings(valid: DataFrame) -> DataFrame:
    """One row per (user, movie) of valid ratings: the rating of the latest
    ``rated_at`` (ties by higher rating) and the number of valid rows.

    The latest row is ``max(struct(rated_at, rating))``, so arrival order never
    matters and a late row never replaces a later one.
    """
    latest = F.max(F.struct("rated_at", "rating"))
    return (
        valid.groupBy("user_id", "movie_id")
        .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("n_versions"))
        .select(
            "user_id",
            "movie_id",
            F.col("_latest.rating").alias("rating"),
            F.col("_latest.rated_at").alias("rated_at"),
            "n_versions",
        )
    )


def movie_rating_stats(movies: DataFrame, valid: DataFrame) -> DataFrame:
    """Per catalogue movie: valid ratings, distinct raters, mean, and ratings
    of 4 stars or more (0, 0, NULL, 0 without valid ratings)."""
    per_user = valid.groupBy("movie_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("s"),
        F.count_if(F.col("rating") >= POSITIVE_THRESHOLD).alias("p"),
    )
    per_movie = per_user.groupBy("movie_id").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_users"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
        F.sum("p").alias("n_positive"),
    )
    return movies.select("movie_id").join(per_movie, on="movie_id", how="left").select(
        "movie_id",
        F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
        F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
        "mean_rating",
        F.coalesce("n_positive", F.lit(0)).cast("bigint").alias("n_positive"),
    )


def classified_for_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows with ``is_valid`` and ``is_positive`` flags."""
    flagged = with_catalog_flag(ratings, movies)
    valid = (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.coalesce(is_valid_rating_text("rating"), F.lit(False))
        & F.col("in_catalog")
    )
    positive = F.col("rating").try_cast("double") >= POSITIVE_THRESHOLD
    return flagged.withColumn("is_valid", valid).withColumn(
        "is_positive", F.col("is_valid") & positive
    )


def daily_rating_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per UTC day of ``rated_at``: all rows, valid rows, positive valid rows."""
    flagged = classified_for_counts(ratings, movies)
    return (
        flagged.groupBy(utc_day("rated_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if("is_valid").alias("n_valid"),
            F.count_if("is_positive").alias("n_positive"),
        )
    )


def repeated_ratings(ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs rated more than once: rows, distinct texts, exact
    repeats (rows minus distinct (text, rated_at)), first and last time."""
    pairs = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    per_version = pairs.groupBy("user_id", "movie_id", "rating", "rated_at").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_version.groupBy("user_id", "movie_id")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count_distinct("rating").alias("n_texts"),
            F.count(F.lit(1)).alias("_versions"),
            F.min("rated_at").alias("first_at"),
            F.max("rated_at").alias("last_at"),
        )
        .where(F.col("n_rows") > 1)
        .select(
            "user_id",
            "movie_id",
            F.col("n_rows").cast("bigint").alias("n_rows"),
            "n_texts",
            (F.col("n_rows") - F.col("_versions")).cast("bigint").alias("exact_repeats"),
            "first_at",
            "last_at",
        )
    )


def orphan_references(ratings: DataFrame, tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Per source table and unknown movie id: rows and distinct users."""
    ids = bounded_broadcast(
        movies.where(F.col("movie_id").isNotNull()).select("movie_id").distinct(), bound=movies
    )

    def orphans(df: DataFrame, source: str) -> DataFrame:
        per_user = (
            df.where(F.col("movie_id").isNotNull())
            .join(ids, on="movie_id", how="left_anti")
            .groupBy("movie_id", "user_id")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        return per_user.groupBy("movie_id").agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count("user_id").alias("n_users"),
        ).select(F.lit(source).alias("source"), "movie_id", "n_rows", "n_users")

    return orphans(ratings, "movie_ratings").unionByName(orphans(tags, "movie_tags"))


def tag_vocabulary(tags: DataFrame) -> DataFrame:
    """Per normalised tag: rows, distinct movies and distinct users."""
    normal = tags.where(F.col("tag").isNotNull()).select(
        normalized_tag("tag").alias("tag"), "movie_id", "user_id"
    ).where(F.col("tag") != "")
    per_pair = normal.groupBy("tag", "movie_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_movie = per_pair.groupBy("tag", "movie_id").agg(F.sum("n").alias("n"))
    rows_movies = per_movie.groupBy("tag").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count("movie_id").alias("n_movies")
    )
    users = (
        per_pair.select("tag", "user_id")
        .distinct()
        .groupBy("tag")
        .agg(F.count("user_id").alias("n_users"))
    )
    return rows_movies.join(users, on="tag", how="inner").select("tag", "n_rows", "n_movies", "n_users")


def rating_quantiles(valid: DataFrame) -> DataFrame:
    """Per movie with valid ratings: exact count, approximate median and 90th
    percentile, each an observed rating with rank error at most n / 10000."""
    q = F.percentile_approx("rating", [0.5, 0.9], QUANTILE_ACCURACY)
    return valid.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), q.alias("_q")).select(
        "movie_id",
        "n_ratings",
        F.col("_q")[0].alias("median_rating"),
        F.col("_q")[1].alias("p90_rating"),
    )


def distinct_raters_by_genre(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre term: estimated distinct users with a valid rating on a movie
    whose genres contain the term.

    Each movie's raters are summarised once in a HyperLogLog sketch (partial
    aggregation, so the blockbuster's rows never meet in one task); the term
    estimate unions the sketches of its movies, which are catalogue-bounded.
    """
    sketches = valid.groupBy("movie_id").agg(
        F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch")
    )
    matches = genre_matches(movies).select("genre", "movie_id")
    per_term = (
        matches.join(sketches, on="movie_id", how="inner")
        .groupBy("genre")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users"))
    )
    terms = matches.select("genre").distinct()
    return terms.join(per_term, on="genre", how="left").select(
        "genre", F.coalesce("approx_users", F.lit(0)).cast("bigint").alias("approx_users")
    )
