"""Jobs that validate raw input and write typed tables and quarantines.

Every loading job accounts for every row it reads: each one ends in the typed
table or in a quarantine with a reason.  Writes overwrite the job's tables in
the store, so a job that is re-run after a failure leaves no partial state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity, requests, reviews, validation
from ..sources import (
    read_movies,
    read_ratings,
    read_review_corpus,
    read_review_dump,
    read_service_requests,
    read_tags,
    table_location,
    write_table,
)
from ._sql import HALF_STAR, PARSED_RATING, SPACE, VALID_RATINGS_CTE


class RowCountMismatch(RuntimeError):
    """Written and quarantined rows do not add up to the rows read."""


class CatalogKeyError(ValueError):
    """The catalogue has a NULL or repeated movie id."""


def _check_accounted(read: DataFrame, *written: DataFrame) -> None:
    n_read = read.count()
    n_written = sum(df.count() for df in written)
    if n_read != n_written:
        raise RowCountMismatch(f"read {n_read} rows but wrote {n_written}")


# --- catalogue ----------------------------------------------------------------

LOAD_MOVIE_CATALOG_SQL = "SELECT movie_id, title, genres FROM movie_catalog"


def load_movie_catalog(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Check the catalogue's key and write it as the typed catalogue table.

    Fails, writing nothing, when a movie id is NULL or occurs twice.
    """
    movies = read_movies(spark, tables_dir)
    problems = validation.catalog_key_problems(movies).limit(5).collect()
    if problems:
        shown = ", ".join(f"{p.problem}={p.movie_id}" for p in problems)
        raise CatalogKeyError(f"catalogue key check failed: {shown}")
    location = table_location(spark, tables_dir, "movie_catalog", root)
    return write_table(movies.select("movie_id", "title", "genres"), location)


# --- ratings -------------------------------------------------------------------

PARSE_RATINGS_SQL = f"""
SELECT user_id, movie_id, {PARSED_RATING} AS rating, rated_at FROM movie_ratings
"""


def parse_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating row with its text parsed to a number (NULL when malformed)."""
    return validation.parse_ratings(read_ratings(spark, tables_dir))


LOAD_RATINGS_SQL = f"WITH {VALID_RATINGS_CTE} SELECT * FROM valid"

RATINGS_QUARANTINE_SQL = f"""
WITH p AS (SELECT *, {PARSED_RATING} AS v FROM movie_ratings)
SELECT user_id, movie_id, rating, rated_at,
  CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'missing_id'
       WHEN v IS NULL THEN 'bad_rating'
       WHEN NOT {HALF_STAR.format(r="v")} THEN 'out_of_range'
       WHEN movie_id NOT IN (SELECT movie_id FROM movie_catalog WHERE movie_id IS NOT NULL)
         THEN 'unknown_movie'
  END AS reason
FROM p
WHERE user_id IS NULL OR movie_id IS NULL OR v IS NULL OR NOT {HALF_STAR.format(r="v")}
   OR movie_id NOT IN (SELECT movie_id FROM movie_catalog WHERE movie_id IS NOT NULL)
"""


def load_ratings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write valid ratings as the typed ratings table and the rest, with a
    reason, to the ratings quarantine; fail if the two do not add up."""
    movies = read_movies(spark, tables_dir)
    raw = read_ratings(spark, tables_dir)
    classified = validation.classify_ratings(raw, movies)
    valid = classified.where(F.col("reason").isNull()).select(
        "user_id", "movie_id", F.col("value").alias("rating"), "rated_at"
    )
    rejected = classified.where(F.col("reason").isNotNull()).select(
        "user_id", "movie_id", "rating", "rated_at", "reason"
    )
    written = write_table(valid, table_location(spark, tables_dir, "ratings", root))
    quarantined = write_table(
        rejected, table_location(spark, tables_dir, "ratings_quarantine", root)
    )
    _check_accounted(raw, written, quarantined)
    return written


def ratings_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected rating rows with the reason each was rejected."""
    return validation.ratings_quarantine(read_ratings(spark, tables_dir), read_movies(spark, tables_dir))


CURRENT_RATINGS_SQL = f"""
WITH {VALID_RATINGS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, rating DESC) AS n,
         count(*) OVER (PARTITION BY user_id, movie_id) AS n_versions
  FROM valid
)
SELECT user_id, movie_id, rating, rated_at, n_versions FROM ranked WHERE n = 1
"""


def current_ratings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the current-ratings table: the latest valid rating per user and movie."""
    movies = read_movies(spark, tables_dir)
    valid = validation.valid_ratings(read_ratings(spark, tables_dir), movies)
    location = table_location(spark, tables_dir, "current_ratings", root)
    return write_table(activity.current_ratings(valid), location)


# --- tags ------------------------------------------------------------------------

LOAD_TAGS_SQL = f"""
SELECT user_id, movie_id, tag, tagged_at FROM movie_tags
WHERE tag IS NOT NULL AND regexp_replace(tag, '^{SPACE}+|{SPACE}+$', '', 'g') <> ''
  AND movie_id IN (SELECT movie_id FROM movie_catalog)
"""


def load_tags(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write usable tags as the typed tags table; quarantine blank and orphan tags."""
    movies = read_movies(spark, tables_dir)
    raw = read_tags(spark, tables_dir)
    classified = validation.classify_tags(raw, movies)
    usable = classified.where(F.col("reason").isNull()).select(
        "user_id", "movie_id", "tag", "tagged_at"
    )
    rejected = classified.where(F.col("reason").isNotNull()).select(
        "user_id", "movie_id", "tag", "tagged_at", "reason"
    )
    written = write_table(usable, table_location(spark, tables_dir, "tags", root))
    quarantined = write_table(rejected, table_location(spark, tables_dir, "tags_quarantine", root))
    _check_accounted(raw, written, quarantined)
    return written


# --- reviews ---------------------------------------------------------------------

LOAD_LABELED_REVIEWS_SQL = "SELECT id, document, label FROM review_corpus WHERE label IN (0, 1)"


def load_labeled_reviews(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write reviews labelled 0 or 1 as a typed table; quarantine other labels."""
    corpus = read_review_corpus(spark, tables_dir)
    written = write_table(
        reviews.labelled(corpus), table_location(spark, tables_dir, "labeled_reviews", root)
    )
    quarantined = write_table(
        reviews.label_quarantine(corpus),
        table_location(spark, tables_dir, "labeled_reviews_quarantine", root),
    )
    _check_accounted(corpus, written, quarantined)
    return written


EXPORT_REVIEWS_TSV_SQL = r"""
SELECT id, coalesce(regexp_replace(document, '[\t\r\n]', ' ', 'g'), '') AS document, label
FROM review_corpus WHERE label IN (0, 1)
"""


def export_reviews_tsv(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write labelled reviews as a tab-separated folder with header lines and
    return the rows written."""
    rows = reviews.tsv_rows(read_review_corpus(spark, tables_dir))
    reviews.write_tsv(rows, table_location(spark, tables_dir, "labeled_reviews_tsv", root))
    return rows


LOAD_REVIEW_DUMP_SQL = """
SELECT id, source_file, author, stars, text, written_at,
       votes.up AS votes_up, votes.down AS votes_down
FROM review_dump
"""


def load_review_dump(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the raw JSON review records as a flat typed table."""
    flat = reviews.flat_review_dump(read_review_dump(spark, tables_dir))
    return write_table(flat, table_location(spark, tables_dir, "review_dump", root))


# --- service requests ------------------------------------------------------------------

LOAD_SERVICE_REQUESTS_SQL = r"""
WITH p AS (
  SELECT request_id, received_at, route, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json(body) END AS j
  FROM service_requests
),
f AS (
  SELECT *,
    CASE WHEN route = '/movie' AND json_type(j) = 'OBJECT' AND json_type(j, '$.movie') = 'VARCHAR'
         THEN json_extract_string(j, '$.movie') END AS title,
    CASE WHEN route = '/genre' AND json_type(j) = 'OBJECT' AND json_type(j, '$.genre') = 'VARCHAR'
         THEN json_extract_string(j, '$.genre') END AS genre,
    CASE WHEN route = '/recommendation' AND json_type(j) = 'OBJECT' THEN
      CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract_string(j, '$.user_id') AS BIGINT)
           WHEN json_type(j, '$.user_id') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(j, '$.user_id'), '[0-9]+')
             THEN TRY_CAST(json_extract_string(j, '$.user_id') AS BIGINT)
      END
    END AS user_id
  FROM p
)
SELECT request_id, received_at, route, title, genre, user_id FROM f
WHERE route IN ('/movie', '/genre', '/recommendation')
  AND j IS NOT NULL AND coalesce(title, genre, CAST(user_id AS VARCHAR)) IS NOT NULL
"""


def load_service_requests(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the parsed query requests; quarantine malformed and non-query requests."""
    raw = read_service_requests(spark, tables_dir)
    parsed = write_table(
        requests.parsed_requests(raw), table_location(spark, tables_dir, "requests", root)
    )
    quarantined = write_table(
        requests.request_quarantine(raw),
        table_location(spark, tables_dir, "requests_quarantine", root),
    )
    _check_accounted(raw, parsed, quarantined)
    return parsed


# Jobs of this module, runnable by name (``python -m marquee JOB ...``).
JOBS = (
    "load_movie_catalog",
    "parse_ratings",
    "load_ratings",
    "ratings_quarantine",
    "current_ratings",
    "load_tags",
    "load_labeled_reviews",
    "export_reviews_tsv",
    "load_review_dump",
    "load_service_requests",
)
