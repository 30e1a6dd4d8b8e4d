"""Finding movies for people: against SQL, and against every candidate tried."""

from __future__ import annotations

import time
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.operators import selection, together


def test_every_pair_of_a_user_with_many_likes_counts(spark):
    n = 2 * together.STRETCH + 5
    likes = spark.range(n).select(F.explode(F.array(F.lit(1), F.lit(2))).alias("user_id"), F.col("id").alias("movie_id"))
    found = together.common_users(likes, 2)
    assert found.count() == n * (n - 1) // 2 and found.where("n_common <> 2 or a >= b").count() == 0


def test_tuning_without_later_ratings_chooses_nothing(spark):
    train = spark.createDataFrame([(1, 1, 4.0), (2, 1, 3.0)], "user_id long, movie_id long, rating double")
    measured, model = selection.tune_recommender(train, train.limit(0), train.limit(0), [2], [0.1])
    assert [tuple(r) for r in measured.collect()] == [(2, 0.1, 0, None, False, None, 0, None)] and model is None
