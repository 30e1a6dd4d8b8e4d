"""Fixed schemas of the input tables and readers that apply them.

Every reader binds columns by name and casts once at the source, so the rest of
the library can rely on types.  Input folders hold one Parquet file (or folder)
per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIE_CATALOG = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

MOVIE_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.StringType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)

MOVIE_TAGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("tagged_at", T.TimestampType()),
    ]
)

REVIEW_CORPUS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("document", T.StringType()),
        T.StructField("label", T.IntegerType()),
    ]
)

REVIEW_DUMP = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("stars", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField(
            "votes",
            T.StructType(
                [T.StructField("up", T.IntegerType()), T.StructField("down", T.IntegerType())]
            ),
        ),
    ]
)

SERVICE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "movie_catalog": MOVIE_CATALOG,
    "movie_ratings": MOVIE_RATINGS,
    "movie_tags": MOVIE_TAGS,
    "panel_ratings": MOVIE_RATINGS,
    "review_corpus": REVIEW_CORPUS,
    "review_dump": REVIEW_DUMP,
    "service_requests": SERVICE_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside an input folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema (columns bound by name)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_catalog")


def read_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_ratings")


def read_panel_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "panel_ratings")


def read_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_tags")


def read_review_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_corpus")


def read_review_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_dump")


def read_service_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "service_requests")


def _is_local_file(path: str) -> bool:
    import os

    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in path and os.path.isfile(local)


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one input table as a stream of appended files, with its fixed schema.

    A table stored as a folder of files is streamed as that folder; a table
    stored as a single file is streamed from its parent folder with a file-name
    filter, since a file stream source watches folders.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_local_file(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))
    return reader.parquet(path)
