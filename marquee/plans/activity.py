"""Jobs that count rating and tagging activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import activity, validation
from ..sources import read_movies, read_ratings, read_tags
from ._sql import GENRE_TERMS_CTE, HALF_STAR, PARSED_RATING, VALID_RATINGS_CTE

MOVIE_RATING_STATS_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT m.movie_id, count(v.user_id) AS n_ratings, count(DISTINCT v.user_id) AS n_users,
       avg(v.rating) AS mean_rating, count(*) FILTER (WHERE v.rating >= 4.0) AS n_positive
FROM movie_catalog m LEFT JOIN valid v USING (movie_id)
GROUP BY m.movie_id
"""


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogue movie: valid ratings, raters, mean and 4+ star ratings."""
    movies = read_movies(spark, tables_dir)
    valid = validation.valid_ratings(read_ratings(spark, tables_dir), movies)
    return activity.movie_rating_stats(movies, valid)


DAILY_RATING_COUNTS_SQL = f"""
WITH p AS (SELECT *, {PARSED_RATING} AS v FROM movie_ratings),
f AS (
  SELECT CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day,
         (user_id IS NOT NULL AND movie_id IS NOT NULL AND coalesce({HALF_STAR.format(r="v")}, false)
          AND movie_id IN (SELECT movie_id FROM movie_catalog)) AS ok, v
  FROM p
)
SELECT day, count(*) AS n_rows, count(*) FILTER (WHERE ok) AS n_valid,
       count(*) FILTER (WHERE ok AND v >= 4.0) AS n_positive
FROM f GROUP BY day
"""


def daily_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of rating time: all rows, valid rows, positive ratings."""
    return activity.daily_rating_counts(read_ratings(spark, tables_dir), read_movies(spark, tables_dir))


REPEATED_RATINGS_SQL = """
SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT rating) AS n_texts,
       count(*) - count(DISTINCT row(rating, rated_at)) AS exact_repeats,
       min(rated_at) AS first_at, max(rated_at) AS last_at
FROM movie_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY user_id, movie_id HAVING count(*) > 1
"""


def repeated_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs rated more than once, with exact repeats told from re-ratings."""
    return activity.repeated_ratings(read_ratings(spark, tables_dir))


ORPHAN_REFERENCES_SQL = """
SELECT 'movie_ratings' AS source, movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM movie_ratings
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movie_catalog WHERE movie_id IS NOT NULL)
GROUP BY movie_id
UNION ALL
SELECT 'movie_tags', movie_id, count(*), count(DISTINCT user_id)
FROM movie_tags
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movie_catalog WHERE movie_id IS NOT NULL)
GROUP BY movie_id
"""


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating and tag rows referring to movies missing from the catalogue."""
    return activity.orphan_references(
        read_ratings(spark, tables_dir), read_tags(spark, tables_dir), read_movies(spark, tables_dir)
    )


def tag_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised tags with their use counts, movies and users."""
    return activity.tag_vocabulary(read_tags(spark, tables_dir))


def approx_movie_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie: exact count and approximate median and 90th percentile."""
    movies = read_movies(spark, tables_dir)
    valid = validation.valid_ratings(read_ratings(spark, tables_dir), movies)
    return activity.rating_quantiles(valid)


# Exact distinct raters per genre term; the approximate job stays within a few
# percent of these counts.
EXACT_DISTINCT_RATERS_BY_GENRE_SQL = f"""
WITH {VALID_RATINGS_CTE}, {GENRE_TERMS_CTE}
SELECT t.genre, count(DISTINCT v.user_id) AS approx_users
FROM terms t JOIN movie_catalog m ON contains(m.genres, t.genre)
LEFT JOIN valid v ON v.movie_id = m.movie_id
GROUP BY t.genre
"""


def approx_distinct_raters_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre term: estimated distinct users who validly rated its movies."""
    movies = read_movies(spark, tables_dir)
    valid = validation.valid_ratings(read_ratings(spark, tables_dir), movies)
    return activity.distinct_raters_by_genre(valid, movies)


# Jobs of this module, runnable by name (``python -m marquee JOB ...``).
JOBS = (
    "movie_rating_stats",
    "daily_rating_counts",
    "repeated_ratings",
    "orphan_references",
    "tag_vocabulary",
    "approx_movie_rating_quantiles",
    "approx_distinct_raters_by_genre",
)
