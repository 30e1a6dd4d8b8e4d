"""Movies liked by the same users.

The similarity of two movies is the share of common users among all who like either.
Common users are counted exactly.  Each user's liked movies are cut into stretches of
bounded length, and every pair of stretches is a row of its own: most users are one row,
while the pairs of someone who likes thousands of movies are spread over many tasks.
Counts add up within tasks before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ratings import POSITIVE_THRESHOLD
from .common import top_k

STRETCH = 128  # liked movies of a user that meet as many others in one row


def common_users(likes: DataFrame, least: int = 1) -> DataFrame:
    """``a, b, n_common`` for movies ``a < b`` that at least ``least`` users both like;
    ``likes`` has distinct pairs ``user_id, movie_id``."""
    # Movies with fewer likes than that have no such pair.
    known = likes.groupBy("movie_id").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    liked = likes.join(known.select("movie_id"), "movie_id", "left_semi")
    lists = liked.groupBy("user_id").agg(F.array_sort(F.collect_list("movie_id")).alias("movies")).where(F.size("movies") > 1)
    last = F.floor((F.size("movies") - 1) / STRETCH).cast("int")
    starts = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("movies", i * STRETCH + 1, STRETCH))
    cut = lists.select("user_id", starts.alias("parts"))
    pairs = cut.select("user_id", "parts", F.posexplode("parts").alias("i", "left")).select(
        "user_id", "i", "left", F.posexplode(F.slice("parts", F.col("i") + 1, F.size("parts"))).alias("j", "right")
    )
    spread = pairs.repartition("user_id", "i", "j")
    both = spread.select(F.explode("left").alias("a"), "right").select("a", F.explode("right").alias("b")).where("a < b")
    return both.groupBy("a", "b").agg(F.count("*").alias("n_common")).where(F.col("n_common") >= least)


def movies_liked_together(current: DataFrame, k: int = 5, least_common: int = 3) -> DataFrame:
    """For each movie the ``k`` others with the highest similarity, ties by lower id.

    ``current`` has one rating per user and movie; 4.0 or more is a like.  Pairs with
    fewer than ``least_common`` common users are left out as chance.
    """
    likes = current.where(F.col("rating") >= POSITIVE_THRESHOLD).select("user_id", "movie_id")
    totals = likes.groupBy("movie_id").agg(F.count("*").alias("n"))
    pairs = common_users(likes, least_common)
    pairs = pairs.join(totals.select(F.col("movie_id").alias("a"), F.col("n").alias("n_a")), "a")
    pairs = pairs.join(totals.select(F.col("movie_id").alias("b"), F.col("n").alias("n_b")), "b")
    similarity = F.col("n_common") / (F.col("n_a") + F.col("n_b") - F.col("n_common"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("movie_id"), F.col("b").alias("similar_movie_id")),
                              F.struct(F.col("b").alias("movie_id"), F.col("a").alias("similar_movie_id"))))
    found = pairs.select(sides.alias("side"), "n_common", similarity.alias("similarity")).select("side.*", "n_common", "similarity")
    best = top_k(found, ["movie_id"], [F.col("similarity").desc(), F.col("similar_movie_id")], k)
    return best.select("movie_id", "rank", "similar_movie_id", "n_common", "similarity")
