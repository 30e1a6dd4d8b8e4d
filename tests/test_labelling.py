"""Labels learned from labelled reviews."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.plans import reviews
from marquee.sources import read_review_dump, table_location


def test_raw_reviews_get_labels_that_agree_with_their_stars(spark, data_root):
    tables = f"{data_root}/sf0.1"
    found = reviews.label_raw_reviews(spark, tables)
    assert found.columns == ["id", "source_file", "text", "probability", "predicted_label"]
    records = read_review_dump(spark, tables)
    kept = records.select("id", "source_file", "text")
    assert found.count() == records.count() and found.select(*kept.columns).exceptAll(kept).isEmpty()
    measured = spark.read.parquet(table_location(spark, tables, reviews.LABELLER + "_accuracy")).first()
    assert measured.n_reviews > 2000 and measured.accuracy > 0.8
    stars = records.where("text is not null and stars is not null").groupBy("text").agg(F.min("stars").alias("least"), F.max("stars").alias("most"))
    known = found.where("predicted_label is not null").join(stars, "text")
    agree = known.agg(F.avg((F.when(F.col("predicted_label") == 1, F.col("most") >= 6).otherwise(F.col("least") <= 5)).cast("int"))).first()[0]
    assert agree >= 0.7
    assert found.groupBy("text").agg(F.count_distinct("probability").alias("n")).where("n > 1").isEmpty()


def test_blank_texts_get_no_label(spark, odd_dir):
    found = reviews.label_raw_reviews(spark, odd_dir)
    blank = F.col("text").isNull() | F.col("text").rlike(r"^\s*\z")
    assert found.where(blank != F.col("probability").isNull()).isEmpty()
    assert found.where(blank != F.col("predicted_label").isNull()).isEmpty()
    assert found.where("probability not between 0 and 1").isEmpty()
