"""Jobs that import the service's text files into typed tables.

Each job takes the folder that holds the files.  What it writes goes to the store, under
the name of that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ratings import parsed_rating
from ..operators import reviews
from ..sources import ensure_checkpoint_dir, files, table_location, write_table

DATASET_COLUMNS = {"user_id": "bigint", "movie_id": "bigint", "title": "string", "genres": "string", "rating": "double", "tag": "string"}


def import_csv_dataset(spark: SparkSession, files_dir: str, root: str | None = None) -> DataFrame:
    """Import ``movies.csv``, ``ratings.csv`` and ``tags.csv``, each a file or a folder of
    files with header lines, into one typed table each.

    Returns all their rows, with the ``source`` each came from; columns that a source lacks
    are NULL.  Text is kept character for character, but empty text is NULL.
    """
    folder = files_dir.rstrip("/")

    def text(name: str):
        return F.nullif(F.col(name), F.lit("")).alias(name)

    imported = {
        "movies": files.read_movies_csv(spark, f"{folder}/movies.csv").select("movie_id", text("title"), text("genres")),
        "ratings": files.read_ratings_csv(spark, f"{folder}/ratings.csv").select("user_id", "movie_id", parsed_rating("rating").alias("rating")),
        "tags": files.read_tags_csv(spark, f"{folder}/tags.csv").select("user_id", "movie_id", text("tag")),
    }
    found = None
    for source, rows in imported.items():
        table = write_table(rows, table_location(spark, files_dir, f"imported_{source}", root))
        columns = [(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in DATASET_COLUMNS.items()]
        part = table.select(F.lit(source).alias("source"), *columns)
        found = part if found is None else found.unionByName(part)
    return found


def import_review_json(spark: SparkSession, files_dir: str, root: str | None = None) -> DataFrame:
    """Import a folder of JSON files, each an array of review records that may span several
    lines, into one flat typed table."""
    records = files.read_review_json(spark, files_dir)
    return write_table(reviews.flat_review_dump(records), table_location(spark, files_dir, "imported_reviews", root))


def import_reviews_tsv(spark: SparkSession, files_dir: str, root: str | None = None) -> DataFrame:
    """Import a folder of tab-separated labelled reviews: whole reviews into a typed table,
    broken lines into a quarantine with their reason.  Returns every line with both."""
    ensure_checkpoint_dir(spark, root)
    lines = reviews.classify_tsv_lines(files.read_lines_below_header(spark, files_dir, reviews.TSV_HEADER)).checkpoint()
    whole, broken = lines.where("reason is null"), lines.where("reason is not null")
    write_table(whole.select("id", "document", "label"), table_location(spark, files_dir, "imported_labels", root))
    write_table(broken.select("line", "reason"), table_location(spark, files_dir, "imported_labels_quarantine", root))
    return lines


# Jobs of this module, runnable by name (``python -m marquee JOB ...``).
JOBS = ("import_csv_dataset", "import_review_json", "import_reviews_tsv")
