"""Jobs over the labelled review corpus and the raw JSON review records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import labelling, reviews
from ..sources import read_review_corpus, read_review_dump, table_location, write_table

LABEL_COUNTS_SQL = "SELECT label, count(*) AS n_reviews FROM review_corpus GROUP BY label"


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per label value, to see the balance of positive and negative."""
    return reviews.label_counts(read_review_corpus(spark, tables_dir))


NEGATIVE_REVIEWS_SQL = "SELECT id, document, label FROM review_corpus WHERE label = 0"


def reviews_by_label(spark: SparkSession, tables_dir: str, label: int = 0) -> DataFrame:
    """Reviews with one label: 0 (negative, the default) or 1 (positive)."""
    return reviews.reviews_with_label(read_review_corpus(spark, tables_dir), label)


REVIEWS_IN_BATCH_SQL = """
SELECT id, document, label FROM review_corpus
WHERE id IN (SELECT id FROM review_dump WHERE id IS NOT NULL)
"""


def reviews_in_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled reviews that also occur in the raw JSON records, each once."""
    return reviews.reviews_in_batch(
        read_review_corpus(spark, tables_dir), read_review_dump(spark, tables_dir)
    )


REVIEW_LOOKUP_SQL = """
SELECT d.id, c.id IS NOT NULL AS found, c.document, c.label
FROM (SELECT DISTINCT id FROM review_dump WHERE id IS NOT NULL) d
LEFT JOIN review_corpus c ON c.id = d.id
"""


def review_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw record id with the labelled review it names, or found = false."""
    return reviews.review_lookup(
        read_review_dump(spark, tables_dir), read_review_corpus(spark, tables_dir)
    )


LABELLER = "models/review_labeller"


def label_raw_reviews(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Label the raw review records by a model learned from the labelled reviews.

    One labelled review in five is held out of a first training; the accuracy there is
    written beside the final model, which learns from all of them.
    """
    labelled = read_review_corpus(spark, tables_dir)
    held_out = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    location = table_location(spark, tables_dir, LABELLER, root)
    trial = labelling.fit_labeller(labelled.where(~held_out))
    write_table(labelling.accuracy(trial, labelled.where(held_out)), f"{location}_accuracy")
    model = labelling.fit_labeller(labelled)
    model.write().overwrite().save(location)
    return labelling.with_labels(model, read_review_dump(spark, tables_dir).select("id", "source_file", "text"))


# Jobs of this module, runnable by name (``python -m marquee JOB ...``).
JOBS = (
    "label_raw_reviews",
    "label_counts",
    "reviews_by_label",
    "reviews_in_batch",
    "review_lookup",
)
