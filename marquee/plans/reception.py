"""Jobs that report how movies were received.

Each job reads the input tables from ``tables_dir`` and returns its result as a
DataFrame; jobs that maintain a table also write it to the store (see
:mod:`marquee.sources.storage`) and return the written table.  Each job's
``*_SQL`` constant states the same result in SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ratings import LEGACY_THRESHOLD, POSITIVE_THRESHOLD, parsed_rating
from ..operators import catalog, reports, sentiment
from ..operators.common import bounded_broadcast
from ..sources import read_movies, read_ratings, read_tags, table_location, write_table
from ..sources.storage import write_lines
from ._sql import GENRE_TERMS_CTE, PARSED_RATING, REPORTS_CTE, SENTIMENT_COUNTS_CTE


def _inputs(spark: SparkSession, tables_dir: str):
    return read_movies(spark, tables_dir), read_ratings(spark, tables_dir), read_tags(spark, tables_dir)


# --- rated movies and tagged reviews ---------------------------------------

RATED_MOVIES_SQL = f"""
SELECT r.user_id, r.movie_id, {PARSED_RATING.replace("rating,", "r.rating,")} AS rating,
       r.rated_at, m.title, m.genres
FROM movie_ratings r JOIN movie_catalog m ON r.movie_id = m.movie_id
"""


def rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating of a catalogue movie with the movie's title and genres."""
    movies = read_movies(spark, tables_dir)
    ratings = read_ratings(spark, tables_dir)
    catalog_rows = bounded_broadcast(movies.select("movie_id", "title", "genres"), bound=movies)
    return ratings.join(catalog_rows, on="movie_id", how="inner").select(
        "user_id",
        "movie_id",
        parsed_rating("rating").alias("rating"),
        "rated_at",
        "title",
        "genres",
    )


TAGGED_REVIEWS_SQL = f"""
SELECT r.user_id, r.movie_id, {PARSED_RATING.replace("rating,", "r.rating,")} AS rating,
       t.tag, m.title, m.genres,
       CASE WHEN {PARSED_RATING.replace("rating,", "r.rating,")} >= 4.0 THEN 'positive'
            WHEN {PARSED_RATING.replace("rating,", "r.rating,")} < 4.0 THEN 'negative' END AS sentiment
FROM movie_ratings r
JOIN movie_tags t ON r.user_id = t.user_id AND r.movie_id = t.movie_id
JOIN movie_catalog m ON r.movie_id = m.movie_id
"""


def tagged_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rating of a catalogue movie paired with each tag of that user on it."""
    movies, ratings, tags = _inputs(spark, tables_dir)
    return sentiment.tagged_reviews(ratings, movies, tags)


SENTIMENT_COUNTS_SQL = (
    "WITH" + SENTIMENT_COUNTS_CTE.format(threshold="4.0") + "\nSELECT * FROM counts"
)


def sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative tagged-review counts per movie with a rated review."""
    movies, ratings, tags = _inputs(spark, tables_dir)
    return sentiment.sentiment_counts(ratings, movies, tags)


# --- the movie summary ------------------------------------------------------

MOVIE_SUMMARY_SQL = (
    "WITH"
    + SENTIMENT_COUNTS_CTE.format(threshold="4.0")
    + """
SELECT m.movie_id, m.title, m.genres, c.positive_count, c.negative_count
FROM movie_catalog m LEFT JOIN counts c USING (movie_id)"""
)

MOVIE_SUMMARY_LEGACY_SQL = MOVIE_SUMMARY_SQL.replace("4.0", "3.5")


def build_movie_summary(
    spark: SparkSession, tables_dir: str, threshold: float = POSITIVE_THRESHOLD
) -> DataFrame:
    movies, ratings, tags = _inputs(spark, tables_dir)
    return sentiment.summarize_movies(ratings, movies, tags, threshold)


def movie_summary(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the movie summary table (every catalogue movie with its counts)."""
    location = table_location(spark, tables_dir, "movie_summary", root)
    return write_table(build_movie_summary(spark, tables_dir), location)


def movie_summary_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier summary, splitting positive from negative at 3.5 stars."""
    return build_movie_summary(spark, tables_dir, LEGACY_THRESHOLD)


SENTIMENT_PERCENTAGES_SQL = (
    "WITH"
    + REPORTS_CTE
    + """
SELECT movie_id, positive_count, negative_count, positive_percentage, negative_percentage
FROM reports"""
)


def sentiment_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movie summary's counts with positive and negative shares in percent."""
    summary = sentiment.with_percentages(build_movie_summary(spark, tables_dir))
    return summary.select(
        "movie_id", "positive_count", "negative_count", "positive_percentage", "negative_percentage"
    )


FORMATTED_SHARES_SQL = (
    "WITH"
    + SENTIMENT_COUNTS_CTE.format(threshold="4.0")
    + """,
s AS (
  SELECT m.movie_id, c.positive_count AS p, c.negative_count AS n
  FROM movie_catalog m LEFT JOIN counts c USING (movie_id)
)
SELECT movie_id,
  CASE WHEN p + n > 0 THEN printf('%d (%d.%02d%%)', p,
       ((20000 * p + p + n) // (2 * (p + n))) // 100, ((20000 * p + p + n) // (2 * (p + n))) % 100)
  END AS positive_text,
  CASE WHEN p + n > 0 THEN printf('%d (%d.%02d%%)', n,
       ((20000 * n + p + n) // (2 * (p + n))) // 100, ((20000 * n + p + n) // (2 * (p + n))) % 100)
  END AS negative_text
FROM s"""
)


def formatted_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and shares as display text, such as '3 (60.00%)'."""
    summary = sentiment.with_share_texts(build_movie_summary(spark, tables_dir))
    return summary.select("movie_id", "positive_text", "negative_text")


# --- catalogue-side pieces --------------------------------------------------

TITLE_OWNERS_SQL = """
SELECT title, min(movie_id) AS movie_id, count(*) AS n_movies
FROM movie_catalog WHERE title IS NOT NULL GROUP BY title
"""


def title_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct title with its lowest movie id and how many movies share it."""
    return catalog.title_owners(read_movies(spark, tables_dir)).select("title", "movie_id", "n_movies")


MOVIE_TAG_SAMPLES_SQL = (
    "WITH"
    + REPORTS_CTE
    + """
SELECT movie_id, tags FROM reports"""
)


def movie_tag_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue movie with up to three sample tags in a fixed order."""
    return catalog.tag_samples(read_movies(spark, tables_dir), read_tags(spark, tables_dir))


TAG_COUNTS_SQL = """
SELECT m.movie_id, CAST(least(count(t.tag), 3) AS INTEGER) AS tag_count
FROM movie_catalog m LEFT JOIN movie_tags t ON t.movie_id = m.movie_id
GROUP BY m.movie_id
"""


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue movie with its non-NULL tag count, capped at three."""
    return catalog.tag_counts(read_movies(spark, tables_dir), read_tags(spark, tables_dir))


GENRE_MATCHES_SQL = (
    "WITH"
    + GENRE_TERMS_CTE
    + """
SELECT t.genre, m.movie_id, m.genres
FROM terms t JOIN movie_catalog m ON contains(m.genres, t.genre)"""
)


def genre_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every genre search term with each movie whose genres text contains it."""
    return catalog.genre_matches(read_movies(spark, tables_dir))


# --- reports ------------------------------------------------------------------

MOVIE_REPORT_SQL = (
    "WITH"
    + REPORTS_CTE
    + """,
owners AS (SELECT title, min(movie_id) AS movie_id FROM movie_catalog WHERE title IS NOT NULL GROUP BY title)
SELECT r.movie_id, o.title, r.genres, r.positive_count, r.positive_percentage,
       r.negative_count, r.negative_percentage, r.tags
FROM owners o JOIN reports r USING (movie_id)"""
)


def movie_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reception report of every distinct title."""
    movies, ratings, tags = _inputs(spark, tables_dir)
    return reports.movie_report(movies, ratings, tags)


GENRE_TOP_MOVIES_SQL = (
    "WITH"
    + REPORTS_CTE
    + ","
    + GENRE_TERMS_CTE
    + """,
ranked AS (
  SELECT t.genre, r.*,
         row_number() OVER (PARTITION BY t.genre
                            ORDER BY r.positive_count DESC NULLS LAST, r.movie_id) AS rank
  FROM terms t JOIN reports r ON contains(r.genres, t.genre)
)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, genres, positive_count,
       positive_percentage, negative_count, negative_percentage, tags
FROM ranked WHERE rank <= 5"""
)


def genre_top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each genre term, the five movies with the most positive reviews."""
    movies, ratings, tags = _inputs(spark, tables_dir)
    return reports.genre_top_movies(movies, ratings, tags)


def export_movie_reports_json(
    spark: SparkSession, tables_dir: str, root: str | None = None
) -> DataFrame:
    """Write every title's report as JSON lines; return ``movie_id, record``."""
    movies, ratings, tags = _inputs(spark, tables_dir)
    records = reports.report_records(reports.movie_report(movies, ratings, tags))
    return write_lines(records, table_location(spark, tables_dir, "movie_reports_json", root))


GENRE_SENTIMENT_SQL = (
    "WITH"
    + SENTIMENT_COUNTS_CTE.format(threshold="4.0")
    + ","
    + GENRE_TERMS_CTE
    + """,
per_term AS (
  SELECT t.genre, count(*) AS n_movies, count(c.movie_id) AS n_rated,
         coalesce(sum(c.positive_count), 0) AS positive_count,
         coalesce(sum(c.negative_count), 0) AS negative_count
  FROM terms t JOIN movie_catalog m ON contains(m.genres, t.genre)
  LEFT JOIN counts c ON c.movie_id = m.movie_id
  GROUP BY t.genre
)
SELECT genre, n_movies, n_rated, CAST(positive_count AS BIGINT) AS positive_count,
       CAST(negative_count AS BIGINT) AS negative_count,
       CASE WHEN positive_count + negative_count > 0
            THEN positive_count / (positive_count + negative_count) * 100 END AS positive_percentage
FROM per_term"""
)


def genre_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative review counts summed over each genre term's movies."""
    movies, ratings, tags = _inputs(spark, tables_dir)
    counts = sentiment.sentiment_counts(ratings, movies, tags)
    matches = catalog.genre_matches(movies)
    per_term = (
        matches.join(bounded_broadcast(counts, bound=movies), on="movie_id", how="left")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("n_movies"),
            F.count("positive_count").alias("n_rated"),
            F.coalesce(F.sum("positive_count"), F.lit(0)).cast("bigint").alias("positive_count"),
            F.coalesce(F.sum("negative_count"), F.lit(0)).cast("bigint").alias("negative_count"),
        )
    )
    total = F.col("positive_count") + F.col("negative_count")
    return per_term.withColumn(
        "positive_percentage",
        F.when(total > 0, F.col("positive_count") / total * F.lit(100.0)),
    )


def export_genre_reports_json(
    spark: SparkSession, tables_dir: str, root: str | None = None
) -> DataFrame:
    """Write, per genre term, the genre lookup's response -- a JSON array of up
    to five movie records, best liked first -- as JSON lines; return
    ``genre, record``."""
    movies, ratings, tags = _inputs(spark, tables_dir)
    tops = reports.genre_top_movies(movies, ratings, tags)
    records = reports.ranked_records(tops, "genre", reports.RECORD_KEYS)
    return write_lines(records, table_location(spark, tables_dir, "genre_reports_json", root))


# Jobs of this module, runnable by name (``python -m marquee JOB ...``).
JOBS = (
    "rated_movies",
    "tagged_reviews",
    "sentiment_counts",
    "movie_summary",
    "movie_summary_legacy",
    "sentiment_percentages",
    "formatted_shares",
    "title_owners",
    "movie_tag_samples",
    "tag_counts",
    "genre_matches",
    "movie_report",
    "genre_top_movies",
    "export_movie_reports_json",
    "genre_sentiment",
    "export_genre_reports_json",
)
