"""Structured Streaming jobs that keep tables current as rows arrive.

Every job reads its fact table(s) as a stream of appended files, keeps its
progress in a checkpoint folder in the store, processes whatever is available
(``availableNow``) and returns the table it maintains.  Started again, a job
resumes from its checkpoint: files already processed are not read again, and a
micro-batch interrupted half way is replayed with the same result.

* Appends write each micro-batch to its own ``batch_id=<n>`` partition, so a
  replay overwrites instead of duplicating.
* Keyed tables are maintained from a streaming aggregation whose state holds
  each key's complete value; each micro-batch writes only the updated keys (see
  :mod:`.upsert`).  Late rows simply update their key -- nothing is dropped for
  its event time -- and the outcome does not depend on batch boundaries or
  arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ratings import (
    POSITIVE_THRESHOLD,
    parsed_rating,
    rating_type,
    utc_day,
)
from ..operators import activity, reports, requests, sentiment, validation
from ..operators.validation import in_catalog
from ..sources import (
    read_movies,
    read_ratings,
    read_tags,
    table_location,
    write_table,
)
from ..sources.tables import read_table_stream
from .upsert import BATCH, changes_sink, read_batch, read_latest, read_or_none, write_changes

# 2024-01-01 00:00:00 UTC in epoch seconds: rows before it form the first load
# of the refreshed movie summary, later rows are merged in afterwards.
REFRESH_CUTOFF_EPOCH_SECONDS = 1_704_067_200


def _stream_checkpoint(spark: SparkSession, tables_dir: str, name: str, root: str | None) -> str:
    return table_location(spark, tables_dir, f"_streams/{name}", root)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _append_batches(outputs: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]):
    """foreachBatch function writing each output of a micro-batch to its own
    ``batch_id`` partition (idempotent on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for location, select in outputs.values():
                select(batch).write.mode("overwrite").parquet(f"{location}/{BATCH}={batch_id}")
        finally:
            batch.unpersist()

    return write


def _read_appended(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    with_batch = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    table = read_or_none(spark, location)
    if table is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(with_batch).parquet(location).select(*schema.fieldNames())


def _keep_keyed(
    rows: DataFrame, tables_dir: str, name: str, keys: list[str], schema: str, root: str | None
) -> DataFrame:
    """Run an aggregated stream into the keyed table ``name`` and return that table.  Its
    progress lies beside it, so that neither outlives the other."""
    spark = rows.sparkSession
    location = table_location(spark, tables_dir, f"keyed/{name}", root)
    writer = rows.writeStream.outputMode("update").foreachBatch(changes_sink(location, keys))
    _run(writer, f"{location}/progress")
    table = read_latest(spark, location, keys)
    return spark.createDataFrame([], schema) if table is None else table


# --- validated ratings ----------------------------------------------------------

VALID_RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)


def stream_load_ratings(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Validate ratings as they arrive: valid rows are appended to the ratings
    table, rejected rows with their reason to the quarantine."""
    movies = read_movies(spark, tables_dir)
    stream = read_table_stream(spark, tables_dir, "movie_ratings", max_files_per_trigger)
    classified = validation.classify_ratings(stream, movies)
    valid_loc = table_location(spark, tables_dir, "stream_ratings", root)
    quarantine_loc = table_location(spark, tables_dir, "stream_ratings_quarantine", root)
    outputs = {
        "valid": (
            valid_loc,
            lambda b: b.where(F.col("reason").isNull()).select(
                "user_id", "movie_id", F.col("value").alias("rating"), "rated_at"
            ),
        ),
        "quarantine": (
            quarantine_loc,
            lambda b: b.where(F.col("reason").isNotNull()).select(
                "user_id", "movie_id", "rating", "rated_at", "reason"
            ),
        ),
    }
    _run(
        classified.writeStream.foreachBatch(_append_batches(outputs)),
        _stream_checkpoint(spark, tables_dir, "load_ratings", root),
    )
    return _read_appended(spark, valid_loc, VALID_RATINGS_SCHEMA)


# --- current ratings ------------------------------------------------------------------


def stream_upsert_current_ratings(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain the current-ratings table from the rating stream: each
    micro-batch writes the pairs it touched, with their latest valid rating
    (by ``rated_at``, ties by higher rating) and number of valid rows."""
    movies = read_movies(spark, tables_dir)
    stream = read_table_stream(spark, tables_dir, "movie_ratings", max_files_per_trigger)
    valid = validation.classify_ratings(stream, movies).where(F.col("reason").isNull()).select(
        "user_id", "movie_id", F.col("value").alias("rating"), "rated_at"
    )
    current = activity.current_ratings(valid)
    schema = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, n_versions bigint"
    table = _keep_keyed(current, tables_dir, "current_ratings", ["user_id", "movie_id"], schema, root)
    return table.select("user_id", "movie_id", "rating", "rated_at", "n_versions")


# --- tagged-review counts -----------------------------------------------------------------


def stream_sentiment_counts(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep per-movie positive and negative tagged-review counts current as
    ratings and tags arrive, whichever of a pair arrives first.

    Both streams feed one aggregation per (user, movie): positive and negative
    rating rows and tag rows, so the state holds each pair's totals.  A movie's
    counts are the sums of ``rating rows x tag rows`` over its pairs.  Each
    micro-batch writes the pairs it changed, and the new counts of their movies:
    those before the batch, less what the pairs gave then, plus what they give now.
    A replayed batch starts from the same earlier rows, so nothing is counted twice.
    """
    movies = read_movies(spark, tables_dir)
    r = parsed_rating("rating")
    rating_rows = read_table_stream(spark, tables_dir, "movie_ratings", max_files_per_trigger).select(
        "user_id",
        "movie_id",
        F.coalesce((r >= POSITIVE_THRESHOLD).cast("long"), F.lit(0)).alias("n_pos"),
        F.coalesce((r < POSITIVE_THRESHOLD).cast("long"), F.lit(0)).alias("n_neg"),
        F.lit(0).cast("long").alias("n_tags"),
    )
    tag_rows = read_table_stream(spark, tables_dir, "movie_tags", max_files_per_trigger).select(
        "user_id",
        "movie_id",
        F.lit(0).cast("long").alias("n_pos"),
        F.lit(0).cast("long").alias("n_neg"),
        F.lit(1).cast("long").alias("n_tags"),
    )
    rows = rating_rows.unionByName(tag_rows).where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
    )
    pairs = in_catalog(rows, movies).groupBy("user_id", "movie_id").agg(
        F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg"), F.sum("n_tags").alias("n_tags")
    )
    pair_keys = ["user_id", "movie_id"]
    pairs_at = table_location(spark, tables_dir, "keyed/review_pairs", root)
    counts_at = table_location(spark, tables_dir, "keyed/sentiment_counts", root)

    def given(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(
            "movie_id",
            (sign * F.col("n_pos") * F.col("n_tags")).alias("positive_count"),
            (sign * F.col("n_neg") * F.col("n_tags")).alias("negative_count"),
        )

    def write(batch: DataFrame, batch_id: int) -> None:
        session, earlier = batch.sparkSession, batch_id - 1
        write_changes(batch, pairs_at, pair_keys, batch_id)
        changed = read_batch(session, pairs_at, batch_id)
        parts = given(changed, 1).unionByName(
            given(read_latest(session, pairs_at, pair_keys, earlier, only=changed), -1)
        )
        before = read_latest(session, counts_at, ["movie_id"], earlier, only=changed)
        if before is not None:
            parts = parts.unionByName(before)
        counts = parts.groupBy("movie_id").agg(
            F.sum("positive_count").alias("positive_count"), F.sum("negative_count").alias("negative_count")
        )
        write_changes(counts, counts_at, ["movie_id"], batch_id)

    _run(pairs.writeStream.outputMode("update").foreachBatch(write), f"{counts_at}/progress")
    table = read_latest(spark, counts_at, ["movie_id"])
    if table is None:
        return spark.createDataFrame([], "movie_id bigint, positive_count bigint, negative_count bigint")
    return table.where(F.col("positive_count") + F.col("negative_count") > 0)


# --- user tendency ---------------------------------------------------------------------------


def stream_user_tendency(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep each user's running average rating and high/low tendency current."""
    stream = read_table_stream(spark, tables_dir, "movie_ratings", max_files_per_trigger)
    parsed = stream.select("user_id", parsed_rating("rating").alias("r")).where(
        F.col("user_id").isNotNull() & F.col("r").isNotNull()
    )
    sums = parsed.groupBy("user_id").agg(F.sum("r").alias("total"), F.count(F.lit(1)).alias("n"))
    schema = "user_id bigint, total double, n bigint"
    table = _keep_keyed(sums, tables_dir, "user_tendency", ["user_id"], schema, root)
    average = F.col("total") / F.col("n")
    return table.select(
        "user_id", average.alias("average_rating"), rating_type(average).alias("rating_type")
    )


# --- daily counts -------------------------------------------------------------------------------


def stream_daily_rating_counts(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count rating activity per UTC day of ``rated_at`` as rows arrive; a late
    row updates its own day whenever it arrives."""
    movies = read_movies(spark, tables_dir)
    stream = read_table_stream(spark, tables_dir, "movie_ratings", max_files_per_trigger)
    flagged = activity.classified_for_counts(stream, movies)
    per_day = flagged.groupBy(utc_day("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("is_valid").alias("n_valid"),
        F.count_if("is_positive").alias("n_positive"),
    )
    schema = "day date, n_rows bigint, n_valid bigint, n_positive bigint"
    table = _keep_keyed(per_day, tables_dir, "daily_rating_counts", ["day"], schema, root)
    return table.select("day", "n_rows", "n_valid", "n_positive")


# --- hourly windows with a lateness allowance ---------------------------------------------------


def stream_windowed_rating_counts(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    lateness: str = "1 day",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Final hourly rating counts by event time.

    A window is written once, when the watermark (latest ``rated_at`` seen
    minus ``lateness``) passes its end; rows that arrive after their window was
    written are dropped, never written as a second row.  Rows within the
    allowance are always counted.  Columns ``window_start, window_end, n_rows,
    n_valid``.
    """
    movies = read_movies(spark, tables_dir)
    stream = read_table_stream(spark, tables_dir, "movie_ratings", max_files_per_trigger)
    flagged = activity.classified_for_counts(stream, movies)
    hourly = (
        flagged.withWatermark("rated_at", lateness)
        .groupBy(F.window("rated_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("is_valid").alias("n_valid"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n_rows",
            "n_valid",
        )
    )
    location = table_location(spark, tables_dir, "stream_hourly_rating_counts", root)
    _run(
        hourly.writeStream.outputMode("append").format("parquet").option("path", location),
        _stream_checkpoint(spark, tables_dir, "hourly_rating_counts", root),
    )
    schema = "window_start timestamp, window_end timestamp, n_rows bigint, n_valid bigint"
    table = read_or_none(spark, location)
    if table is None:
        return spark.createDataFrame([], schema)
    return table.select("window_start", "window_end", "n_rows", "n_valid")


# --- movie lookups as they arrive -----------------------------------------------------------------------

ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("positive_count", T.LongType()),
        T.StructField("positive_percentage", T.DoubleType()),
        T.StructField("negative_count", T.LongType()),
        T.StructField("negative_percentage", T.DoubleType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)


def stream_answer_movie_requests(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Answer movie lookups as they arrive from the reports as they stand.

    The title reports are computed once when the job starts and written as a
    snapshot table; each micro-batch of requests joins that snapshot, appends
    its answers, and appends malformed query requests to a quarantine.
    """
    movies = read_movies(spark, tables_dir)
    snapshot = write_table(
        reports.movie_report(movies, read_ratings(spark, tables_dir), read_tags(spark, tables_dir)),
        table_location(spark, tables_dir, "title_reports_snapshot", root),
    )
    stream = read_table_stream(spark, tables_dir, "service_requests", max_files_per_trigger)
    classified = requests.classify_requests(stream)
    answers_loc = table_location(spark, tables_dir, "stream_movie_answers", root)
    quarantine_loc = table_location(spark, tables_dir, "stream_request_quarantine", root)
    outputs = {
        "answers": (
            answers_loc,
            lambda b: b.where(F.col("reason").isNull() & (F.col("route") == "/movie"))
            .select("request_id", "title")
            .join(snapshot, on="title", how="inner")
            .select(*ANSWER_SCHEMA.fieldNames()),
        ),
        "quarantine": (
            quarantine_loc,
            lambda b: b.where(F.col("reason").isin("bad_json", "missing_field")).select(
                "request_id", "received_at", "route", "body", "reason"
            ),
        ),
    }
    _run(
        classified.writeStream.foreachBatch(_append_batches(outputs)),
        _stream_checkpoint(spark, tables_dir, "movie_answers", root),
    )
    return _read_appended(spark, answers_loc, ANSWER_SCHEMA)


# --- incremental refresh of the written movie summary ----------------------------------------------


def refresh_movie_summary(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the summary of the first load (rows before 2024), then merge in
    later ratings and tags, writing only the movies they touch.

    A later row may pair with an earlier one, so a touched movie's counts are
    recomputed from all of its rows; the set of touched movies is bounded by
    the catalogue.  Rows of untouched movies keep their first-written values.
    """
    movies = read_movies(spark, tables_dir)
    ratings = read_ratings(spark, tables_dir)
    tags = read_tags(spark, tables_dir)
    cutoff = F.timestamp_seconds(F.lit(REFRESH_CUTOFF_EPOCH_SECONDS))
    location = table_location(spark, tables_dir, "keyed/movie_summary", root)

    first = sentiment.summarize_movies(
        ratings.where(F.col("rated_at") < cutoff), movies, tags.where(F.col("tagged_at") < cutoff)
    )
    write_changes(first, location, ["movie_id"], 0)

    touched = (
        ratings.where(F.col("rated_at") >= cutoff)
        .select("movie_id")
        .unionByName(tags.where(F.col("tagged_at") >= cutoff).select("movie_id"))
        .where(F.col("movie_id").isNotNull())
        .distinct()
    )
    touched = in_catalog(touched, movies)
    changed = sentiment.summarize_movies(
        ratings.join(touched, on="movie_id", how="left_semi"),
        movies.join(touched, on="movie_id", how="left_semi"),
        tags.join(touched, on="movie_id", how="left_semi"),
    )
    write_changes(changed, location, ["movie_id"], 1)
    return read_latest(spark, location, ["movie_id"]).select(
        "movie_id", "title", "genres", "positive_count", "negative_count"
    )


# Jobs of this module, runnable by name (``python -m marquee JOB ...``).
JOBS = (
    "stream_load_ratings",
    "stream_upsert_current_ratings",
    "stream_sentiment_counts",
    "stream_user_tendency",
    "stream_daily_rating_counts",
    "stream_windowed_rating_counts",
    "stream_answer_movie_requests",
    "refresh_movie_summary",
)
