"""Choosing and judging recommenders by what users did later.

A model learns from ratings before some moment and is measured on later ones, of users
and movies that it knows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ..functions.ratings import POSITIVE_THRESHOLD
from .recommend import fit_recommender, predict_ratings, rank_seed_movies, top_unseen_by_score

TRAININGS_AT_ONCE = 4  # one training's short steps leave most of a cluster idle
SETTING_COLUMNS = "rank int, regularization double, n_validation bigint, validation_rmse double, chosen boolean, test_rmse double, n_test bigint, mean_rmse double"


def rmse_on(model: ALSModel, later: DataFrame) -> Row:
    """``n`` rows of ``later`` whose user and movie the model knows, and its ``rmse`` there."""
    diff = F.col("prediction").cast("double") - F.col("rating")
    return predict_ratings(model, later).agg(F.count("*").alias("n"), F.sqrt(F.avg(diff * diff)).alias("rmse")).first()


def mean_rating_rmse(train: DataFrame, later: DataFrame) -> Row:
    """``n`` and ``rmse`` over the same rows when each movie's mean rating in ``train`` is
    the prediction."""
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("mean"))
    known = later.join(train.select("user_id").distinct(), "user_id", "left_semi").join(means, "movie_id")
    diff = F.col("rating") - F.col("mean")
    return known.agg(F.count("*").alias("n"), F.sqrt(F.avg(diff * diff)).alias("rmse")).first()


def tune_recommender(
    train: DataFrame, validation: DataFrame, test: DataFrame, ranks: list[int], regularizations: list[float]
) -> tuple[DataFrame, ALSModel | None]:
    """Measure each setting on ``validation``, then train the best again on ``train`` and
    ``validation`` together and measure it on ``test``.

    All three have ``user_id, movie_id, rating``.  Returns one row per setting and the
    final model; errors over no rows are null, and without any there is no model.  Equal
    errors go to the lower rank, then the lower regularisation.
    """
    empty = train.isEmpty()

    def measure(setting: tuple[int, float]) -> tuple:
        rank, regularization = setting
        found = Row(n=0, rmse=None)
        if not empty:
            found = rmse_on(fit_recommender(train, rank=rank, regParam=regularization), validation)
        return rank, regularization, found.n, found.rmse

    with ThreadPoolExecutor(TRAININGS_AT_ONCE) as pool:
        measured = list(pool.map(measure, product(ranks, regularizations)))
    best = min((m for m in measured if m[3] is not None), key=lambda m: (m[3], m[:2]), default=None)
    history = train.unionByName(validation)
    model = fit_recommender(history, rank=best[0], regParam=best[1]) if best else None
    by_model, by_mean = rmse_on(model, test) if best else None, mean_rating_rmse(history, test)
    rows = [(*m, m is best, by_model.rmse if m is best else None, by_mean.n, by_mean.rmse) for m in measured]
    return train.sparkSession.createDataFrame(rows, SETTING_COLUMNS), model


def likes_per_movie(history: DataFrame) -> DataFrame:
    """``movie_id, score``: how many users rated the movie 4.0 or more; 0 for movies that
    were only rated lower."""
    rated = history.groupBy("movie_id", "user_id").agg(F.max("rating").alias("best"))
    return rated.groupBy("movie_id").agg(F.count_if(F.col("best") >= POSITIVE_THRESHOLD).alias("score"))


def recommendation_hit_rate(model: ALSModel, movies: DataFrame, history: DataFrame, outcome: DataFrame, k: int = 5) -> DataFrame:
    """How many of the movies recommended from ``history`` the same users like in
    ``outcome``: by the ``model`` trained on the history, and by the ``most_liked`` of the
    same candidates.  Both frames have ``user_id, movie_id, rating``.

    Candidates are a user's unseen movies of their seed genres string that anyone has
    rated in the history, so both methods serve the same users as many movies.
    """
    picked = rank_seed_movies(model, movies, history, k=k).select(F.lit("model").alias("method"), "user_id", "movie_id")
    popular = top_unseen_by_score(history, movies, likes_per_movie(history), k)
    picked = picked.unionByName(popular.select(F.lit("most_liked").alias("method"), "user_id", "movie_id"))
    liked = outcome.where(F.col("rating") >= POSITIVE_THRESHOLD).select("user_id", "movie_id").distinct()
    judged = picked.join(liked.withColumn("hit", F.lit(1)), ["user_id", "movie_id"], "left")
    per_user = judged.groupBy("method", "user_id").agg(F.count("*").alias("n"), F.count("hit").alias("hits"))
    methods = history.sparkSession.createDataFrame([("model",), ("most_liked",)], "method string")
    found = per_user.groupBy("method").agg(F.count("*").alias("users"), F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    counts = {"n_users": "users", "n_recommended": "n", "n_hits": "hits"}
    return methods.join(found, "method", "left").select(
        "method", *[F.coalesce(old, F.lit(0)).cast("bigint").alias(new) for new, old in counts.items()], F.try_divide("hits", "n").alias("hit_rate")
    )
