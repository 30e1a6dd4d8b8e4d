"""Hot keys never reach one task as raw rows.

A separate Spark session writes its event log to a scratch folder and runs the
main aggregations over made-up ratings in which one movie holds a third of all
rows and one user another third.  From the log, the records each shuffle task
reads must stay far below the hot keys' row counts: partial aggregation and
partial per-group limits collapse hot keys before the shuffle.
"""

from __future__ import annotations

import glob
import json
import os
import subprocess
import sys
from pathlib import Path

import marquee

REPO = Path(marquee.__file__).resolve().parents[1]
ROWS = 90_000

SCRIPT = r"""
import sys
from pyspark.sql import SparkSession, functions as F

log_dir, rows = sys.argv[1], int(sys.argv[2])
spark = (
    SparkSession.builder.master("local[4]")
    .config("spark.ui.enabled", "false")
    .config("spark.eventLog.enabled", "true")
    .config("spark.eventLog.dir", log_dir)
    .config("spark.eventLog.compress", "false")
    .config("spark.sql.shuffle.partitions", "32")
    .config("spark.sql.adaptive.enabled", "false")
    .config("spark.sql.autoBroadcastJoinThreshold", "-1")
    .getOrCreate()
)
from marquee.operators import activity, catalog, sentiment, users, validation

# Made-up tables: movie 1 holds a third of the ratings and tags, user 0 another third.
ids = spark.range(0, rows, 1, 8)
movie = F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.lit(2) + F.col("id") % 1000)
user = F.when(F.col("id") % 3 == 1, F.lit(0)).otherwise(F.lit(1) + F.col("id") % 5000)
ratings = ids.select(
    user.cast("bigint").alias("user_id"),
    movie.cast("bigint").alias("movie_id"),
    ((F.col("id") % 10) / 2 + 0.5).cast("string").alias("rating"),
    F.timestamp_seconds(F.lit(1_600_000_000) + F.col("id")).alias("rated_at"),
)
tags = ids.where(F.col("id") % 2 == 0).select(
    user.cast("bigint").alias("user_id"),
    movie.cast("bigint").alias("movie_id"),
    F.concat(F.lit("t"), (F.col("id") % 7).cast("string")).alias("tag"),
    F.timestamp_seconds(F.lit(1_600_000_000) + F.col("id")).alias("tagged_at"),
)
movies = spark.range(1, 1002).select(
    F.col("id").alias("movie_id"),
    F.concat(F.lit("Movie "), F.col("id").cast("string")).alias("title"),
    F.when(F.col("id") % 2 == 0, F.lit("Drama")).otherwise(F.lit("Action|Drama")).alias("genres"),
)
valid = validation.valid_ratings(ratings, movies)
for df in (
    activity.movie_rating_stats(movies, valid),
    sentiment.sentiment_counts(ratings, movies, tags),
    catalog.tag_samples(movies, tags),
    users.user_rating_tendency(ratings),
    activity.rating_quantiles(valid),
    activity.current_ratings(valid),
    activity.daily_rating_counts(ratings, movies),
    activity.repeated_ratings(ratings),
    activity.tag_vocabulary(tags),
    activity.orphan_references(ratings, tags, movies),
    users.seeds_with_seen(ratings, movies),
    users.user_profiles(ratings, tags, movies),
):
    df.write.format("noop").mode("overwrite").save()
spark.stop()
"""


TRAINING = r"""
import sys
from pyspark.sql import SparkSession

log_dir, users = sys.argv[1], int(sys.argv[2])
spark = (
    SparkSession.builder.master("local[4]")
    .config("spark.ui.enabled", "false")
    .config("spark.eventLog.enabled", "true")
    .config("spark.eventLog.dir", log_dir)
    .config("spark.eventLog.compress", "false")
    .config("spark.checkpoint.dir", log_dir + "/../checkpoints")
    .getOrCreate()
)
from marquee.operators import recommend

# Made-up ratings: everyone rates movie 0 and one of a hundred others.
ratings = spark.range(0, 2 * users, 1, 8).selectExpr(
    "id div 2 AS user_id", "if(id % 2 = 0, 0, 1 + id div 2 % 100) AS movie_id", "1.0D + id % 7 % 5 AS rating"
)
recommend.fit_recommender(ratings, maxIter=2)
spark.stop()
"""


def _shuffle_reads(script: str, folder: Path, size: int, metrics: tuple[str, ...]) -> list[tuple[int, int]]:
    """What each task of ``script`` read from shuffles, the sum of ``metrics``, and its stage."""
    log_dir = folder / "events"
    log_dir.mkdir()
    done = subprocess.run(
        [sys.executable, "-c", script, str(log_dir), str(size)],
        capture_output=True,
        text=True,
        timeout=900,
        cwd=REPO,
        env={**os.environ, "PYTHONPATH": str(REPO)},
    )
    assert done.returncode == 0, done.stderr[-3000:]
    # The log is one file, or a folder of rolling files.
    files = [f for f in glob.glob(str(log_dir / "**" / "*"), recursive=True) if os.path.isfile(f)]
    assert files
    reads = []
    for name in sorted(files):
        with open(name, encoding="utf-8") as fh:
            for line in fh:
                if not line.startswith("{"):
                    continue
                event = json.loads(line)
                if event.get("Event") != "SparkListenerTaskEnd":
                    continue
                shuffle = (event.get("Task Metrics") or {}).get("Shuffle Read Metrics") or {}
                reads.append((sum(shuffle.get(metric, 0) for metric in metrics), event.get("Stage ID")))
    assert reads and max(reads)[0] > 0
    return reads


def test_hot_keys_are_collapsed_before_shuffles(tmp_path):
    reads = _shuffle_reads(SCRIPT, tmp_path, ROWS, ("Total Records Read",))
    # A hot key holds ROWS / 3 = 30,000 rows, an even share of the rows over 32
    # shuffle partitions is about 2,800; the largest shuffle task stays near the
    # even share, far below a hot key.
    most, stage = max(reads)
    assert most < ROWS / 3 / 4, (most, stage)


def test_training_never_gathers_the_factors_of_a_movies_raters(tmp_path):
    raters = 100_000
    reads = _shuffle_reads(TRAINING, tmp_path, raters, ("Local Bytes Read", "Remote Bytes Read"))
    most, stage = max(reads)
    assert most < raters * 10 * 4 / 4, (most, stage)  # ten FLOAT factors for each rater
