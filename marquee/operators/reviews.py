"""Operators on the labelled review corpus and the raw JSON review records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import flatten_for_tsv

LABELS = (0, 1)


def labelled(reviews: DataFrame) -> DataFrame:
    """Reviews labelled 0 (negative) or 1 (positive), unchanged."""
    return reviews.where(F.col("label").isin(*LABELS)).select("id", "document", "label")


def label_quarantine(reviews: DataFrame) -> DataFrame:
    """Reviews whose label is NULL or not 0/1, with reason ``bad_label``."""
    return reviews.where(~F.coalesce(F.col("label").isin(*LABELS), F.lit(False))).select(
        "id", "document", "label", F.lit("bad_label").alias("reason")
    )


def reviews_with_label(reviews: DataFrame, label: int) -> DataFrame:
    """Reviews carrying ``label`` (a NULL label never matches)."""
    return reviews.where(F.col("label") == F.lit(label)).select("id", "document", "label")


def review_by_id(reviews: DataFrame, review_id: int, label: int | None = None) -> DataFrame:
    """Look one review up by id, optionally also requiring a label."""
    cond = F.col("id") == F.lit(review_id)
    if label is not None:
        cond = cond & (F.col("label") == F.lit(label))
    return reviews.where(cond).select("id", "document", "label")


def label_counts(reviews: DataFrame) -> DataFrame:
    """Number of reviews per stored label value, NULL and unexpected ones included."""
    return reviews.groupBy("label").agg(F.count(F.lit(1)).alias("n_reviews"))


def tsv_rows(reviews: DataFrame) -> DataFrame:
    """Labelled reviews ready for a tab-separated file: tabs and line breaks in
    the document become spaces and a NULL document becomes ''."""
    return labelled(reviews).select("id", flatten_for_tsv("document").alias("document"), "label")


def write_tsv(rows: DataFrame, location: str) -> None:
    """Write ``rows`` as UTF-8 tab-separated text files, each with a header line.

    Fields hold no tab or line break, so no quoting is needed; quoting, white
    space trimming and the quoted empty value are all switched off so that
    every character is written as it is.
    """
    (
        rows.write.mode("overwrite")
        .option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("escapeQuotes", False)
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("encoding", "UTF-8")
        .csv(location)
    )


TSV_HEADER = "id\tdocument\tlabel"


def classify_tsv_lines(lines: DataFrame) -> DataFrame:
    """Tab-separated review lines with ``reason``, the first that applies: ``fields`` without
    exactly three, ``bad_id``, ``bad_label``; or NULL, and then their ``id``, ``document`` (NULL
    if empty) and ``label``."""
    fields = F.split("line", "\t", -1)
    number = F.when(fields[0].rlike(r"^-?[0-9]+\z"), fields[0].try_cast("bigint"))
    reason = (
        F.when(F.size(fields) != 3, "fields").when(number.isNull(), "bad_id").when(~fields[2].isin("0", "1"), "bad_label")
    )
    values = {"id": number, "document": F.nullif(fields[1], F.lit("")), "label": fields[2].try_cast("int")}
    whole = F.col("reason").isNull()
    return lines.select("line", reason.alias("reason")).select("line", "reason", *[F.when(whole, v).alias(c) for c, v in values.items()])


def flat_review_dump(records: DataFrame) -> DataFrame:
    """Raw review records with the votes struct split into two columns."""
    return records.select(
        "id",
        "source_file",
        "author",
        "stars",
        "text",
        "written_at",
        F.col("votes.up").alias("votes_up"),
        F.col("votes.down").alias("votes_down"),
    )


def reviews_in_batch(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """Labelled-corpus reviews whose id occurs in the raw records, each once.

    The record ids are de-duplicated first (a partial aggregation), so an id
    repeated by many records never meets the join as one hot key.
    """
    ids = records.where(F.col("id").isNotNull()).select("id").distinct()
    return reviews.join(ids, on="id", how="left_semi").select("id", "document", "label")


def review_lookup(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each distinct non-NULL record id with the corpus review it names, if any."""
    ids = records.where(F.col("id").isNotNull()).select("id").distinct()
    found = reviews.select("id", "document", "label", F.lit(True).alias("_found"))
    return ids.join(found, on="id", how="left").select(
        "id",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        "document",
        "label",
    )
