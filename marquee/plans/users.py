"""Jobs that profile users: tendency, watch history, seeds and candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import recommend, users
from ..sources import read_movies, read_ratings, read_tags
from ._sql import PARSED_RATING

USER_RATING_TENDENCY_SQL = f"""
SELECT user_id, avg(r) AS average_rating,
       CASE WHEN avg(r) >= 4.0 THEN 'high' ELSE 'low' END AS rating_type
FROM (SELECT user_id, {PARSED_RATING} AS r FROM movie_ratings) p
WHERE user_id IS NOT NULL AND r IS NOT NULL
GROUP BY user_id
"""


def user_rating_tendency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's mean rating and whether they tend to rate high or low."""
    return users.user_rating_tendency(read_ratings(spark, tables_dir))


WATCHED_MOVIES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres
FROM movie_ratings r LEFT JOIN movie_catalog m ON r.movie_id = m.movie_id
WHERE r.user_id IS NOT NULL AND r.movie_id IS NOT NULL
"""


def watched_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating row with the movie's title and genres where known."""
    return users.watched_movies(read_ratings(spark, tables_dir), read_movies(spark, tables_dir))


_WATCHED_GENRES_CTE = """
watched AS (
  SELECT r.user_id, m.genres, count(*) AS n_ratings
  FROM movie_ratings r JOIN movie_catalog m ON r.movie_id = m.movie_id
  WHERE r.user_id IS NOT NULL AND m.genres IS NOT NULL
  GROUP BY r.user_id, m.genres
),
seeds AS (
  SELECT user_id, genres AS seed_genres, n_ratings FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_ratings DESC, genres) AS k
    FROM watched) WHERE k = 1
)"""

WATCHED_GENRES_SQL = f"WITH {_WATCHED_GENRES_CTE} SELECT * FROM watched"


def watched_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and whole genres string, how many ratings they gave."""
    return users.watched_genres(read_ratings(spark, tables_dir), read_movies(spark, tables_dir))


SEED_GENRES_SQL = f"WITH {_WATCHED_GENRES_CTE} SELECT * FROM seeds"


def seed_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's most watched genres string, the source of recommendations."""
    return users.user_seeds(read_ratings(spark, tables_dir), read_movies(spark, tables_dir))


_UNSEEN_CTE = f"""{_WATCHED_GENRES_CTE},
candidates AS (
  SELECT s.user_id, s.seed_genres, m.movie_id
  FROM seeds s JOIN movie_catalog m ON m.genres = s.seed_genres
  WHERE NOT EXISTS (SELECT 1 FROM movie_ratings r
                    WHERE r.user_id = s.user_id AND r.movie_id = m.movie_id)
)"""

CANDIDATE_COUNTS_SQL = f"""
WITH {_UNSEEN_CTE}
SELECT s.user_id, s.seed_genres, count(c.movie_id) AS n_candidates
FROM seeds s LEFT JOIN candidates c USING (user_id)
GROUP BY s.user_id, s.seed_genres
"""


def candidate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's number of unseen movies sharing their seed genres string."""
    return users.candidate_counts(read_ratings(spark, tables_dir), read_movies(spark, tables_dir))


TOP_UNSEEN_BY_MEAN_RATING_SQL = f"""
WITH {_UNSEEN_CTE},
scores AS (
  SELECT movie_id, avg(r) AS score FROM (
    SELECT movie_id, {PARSED_RATING} AS r FROM movie_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL) WHERE r IS NOT NULL
  GROUP BY movie_id
),
ranked AS (
  SELECT c.user_id, c.movie_id, s.score,
         row_number() OVER (PARTITION BY c.user_id ORDER BY s.score DESC, c.movie_id) AS rank
  FROM candidates c JOIN scores s USING (movie_id)
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, score FROM ranked WHERE rank <= 5
"""


def top_unseen_by_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's top five candidates ranked by each movie's mean rating."""
    ratings = read_ratings(spark, tables_dir)
    movies = read_movies(spark, tables_dir)
    return recommend.top_unseen_by_score(ratings, movies, recommend.movie_mean_scores(ratings))


STAND_IN_ERROR_METRICS_SQL = f"""
WITH t AS (
  SELECT movie_id, {PARSED_RATING} AS r FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
),
v AS (SELECT * FROM t WHERE r IS NOT NULL),
m AS (SELECT movie_id, avg(r) AS mu FROM v GROUP BY movie_id)
SELECT count(*) AS n, sqrt(avg((mu - r) * (mu - r))) AS rmse, avg(abs(mu - r)) AS mae
FROM v JOIN m USING (movie_id)
"""


def stand_in_error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of predicting every rating by its movie's mean rating."""
    return recommend.stand_in_error_metrics(read_ratings(spark, tables_dir))


USER_PROFILES_SQL = f"""
WITH {_WATCHED_GENRES_CTE},
rs AS (
  SELECT user_id, count(*) AS n_ratings, count(r) AS n_parsed, avg(r) AS average_rating
  FROM (SELECT user_id, {PARSED_RATING} AS r FROM movie_ratings WHERE user_id IS NOT NULL)
  GROUP BY user_id
),
ts AS (
  SELECT user_id, count(*) AS n_tags, count(DISTINCT movie_id) AS n_tagged_movies
  FROM movie_tags WHERE user_id IS NOT NULL AND tag IS NOT NULL GROUP BY user_id
),
u AS (
  SELECT user_id FROM movie_ratings WHERE user_id IS NOT NULL
  UNION SELECT user_id FROM movie_tags WHERE user_id IS NOT NULL
)
SELECT u.user_id, coalesce(rs.n_ratings, 0) AS n_ratings, coalesce(rs.n_parsed, 0) AS n_parsed,
       rs.average_rating,
       CASE WHEN rs.average_rating >= 4.0 THEN 'high' WHEN rs.average_rating < 4.0 THEN 'low' END
         AS rating_type,
       s.seed_genres, coalesce(ts.n_tags, 0) AS n_tags,
       coalesce(ts.n_tagged_movies, 0) AS n_tagged_movies
FROM u LEFT JOIN rs USING (user_id) LEFT JOIN seeds s USING (user_id) LEFT JOIN ts USING (user_id)
"""


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per user: rating volume, average, tendency, seed, tagging."""
    return users.user_profiles(
        read_ratings(spark, tables_dir), read_tags(spark, tables_dir), read_movies(spark, tables_dir)
    )


# Jobs of this module, runnable by name (``python -m marquee JOB ...``).
JOBS = (
    "user_rating_tendency",
    "watched_movies",
    "watched_genres",
    "seed_genres",
    "candidate_counts",
    "top_unseen_by_mean_rating",
    "stand_in_error_metrics",
    "user_profiles",
)
