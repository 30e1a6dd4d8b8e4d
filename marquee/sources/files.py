"""Readers for the text formats the service's data arrives in.

MovieLens-style CSV exports (``movies.csv``, ``ratings.csv``, ``tags.csv``),
tab-separated labelled reviews and multi-line JSON review files.  Each reader
returns the same typed columns as the Parquet tables in :mod:`.tables`, so every
operator works on either.

CSV fields are selected by header name, never by position: an explicit CSV
schema would bind by position and silently shift columns of a file that has
extra or reordered columns.  Quoted CSV fields may hold commas and doubled
quotes (``escape='"'``).  The TSV reader disables quoting, because review text
may hold an unmatched double quote that would otherwise swallow later fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import REVIEW_CORPUS, REVIEW_DUMP


def _csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV as text columns.  Files whose quoted fields may hold line breaks need
    ``multi_line`` and one task each; others are split."""
    return spark.read.csv(
        path,
        header=True,
        escape='"',
        multiLine=multi_line,
        inferSchema=False,
        enforceSchema=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _epoch_seconds(raw: DataFrame, name: str) -> Column:
    """A column of epoch seconds as a timestamp; NULL if the files lack it."""
    return F.timestamp_seconds((F.col(name) if name in raw.columns else F.lit(None)).try_cast("bigint"))


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """``movieId,title,genres`` -> ``movie_id, title, genres``."""
    raw = _csv(spark, path)
    return raw.select(
        F.col("movieId").try_cast("bigint").alias("movie_id"),
        F.col("title"),
        F.col("genres"),
    )


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """``userId,movieId,rating,timestamp`` -> ``user_id, movie_id, rating, rated_at``.

    The rating stays raw text; :func:`marquee.functions.ratings.parsed_rating`
    turns it into a number the same way for every source.
    """
    raw = _csv(spark, path, multi_line=False)
    return raw.select(
        F.col("userId").try_cast("bigint").alias("user_id"),
        F.col("movieId").try_cast("bigint").alias("movie_id"),
        F.col("rating"),
        _epoch_seconds(raw, "timestamp").alias("rated_at"),
    )


def read_tags_csv(spark: SparkSession, path: str) -> DataFrame:
    """``userId,movieId,tag,timestamp`` -> ``user_id, movie_id, tag, tagged_at``."""
    raw = _csv(spark, path)
    return raw.select(
        F.col("userId").try_cast("bigint").alias("user_id"),
        F.col("movieId").try_cast("bigint").alias("movie_id"),
        F.col("tag"),
        _epoch_seconds(raw, "timestamp").alias("tagged_at"),
    )


def read_labeled_reviews_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated ``id, document, label`` with a header and no quoting."""
    raw = spark.read.csv(
        path,
        sep="\t",
        header=True,
        quote="",
        inferSchema=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return raw.select(
        F.col("id").try_cast("bigint").alias("id"),
        F.col("document"),
        F.col("label").try_cast("int").alias("label"),
    ).select([F.col(f.name).cast(f.dataType) for f in REVIEW_CORPUS.fields])


def read_review_json(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """JSON review records (an object or an array of objects per file).

    The fixed schema is applied at the source instead of being inferred, so a
    file that happens to lack a field still yields every column.  ``source_file``
    is what the record says, or else the name of the file it came from.
    """
    raw = spark.read.json(path, schema=REVIEW_DUMP, multiLine=multi_line, recursiveFileLookup=True)
    file_name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1)
    return raw.withColumn("source_file", F.coalesce("source_file", file_name)).select(*REVIEW_DUMP.fieldNames())


def read_lines_below_header(spark: SparkSession, path: str, header: str) -> DataFrame:
    """``line`` for each line of text files but the ``header``, empty ones included.  Lines
    end at a line feed, a carriage return or both."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return lines.where(F.col("line") != header)
