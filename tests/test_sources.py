"""Readers of the text formats: write tables out, read them back, compare."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from marquee.sources import files, read_movies, read_ratings, read_review_corpus, read_tags


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_movies_csv_round_trip(spark, odd_dir, tmp_path):
    movies = read_movies(spark, odd_dir)
    path = str(tmp_path / "movies")
    movies.select(F.col("movie_id").alias("movieId"), "title", "genres").write.csv(
        path, header=True, escape='"', quoteAll=True, ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    back = files.read_movies_csv(spark, path)
    assert _rows(back) == _rows(movies)


def test_ratings_and_tags_csv_round_trip(spark, mid_dir, tmp_path):
    ratings = read_ratings(spark, mid_dir).where(F.col("rating").isNotNull())
    path = str(tmp_path / "ratings")
    ratings.select(
        F.col("user_id").alias("userId"),
        F.col("movie_id").alias("movieId"),
        "rating",
        F.unix_seconds("rated_at").alias("timestamp"),
    ).write.csv(path, header=True, escape='"', quoteAll=True, ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False)
    back = files.read_ratings_csv(spark, path)
    # CSV cannot tell an empty field from a missing one: '' reads back as NULL
    # (both parse to a NULL rating).
    want = ratings.select(
        "user_id",
        "movie_id",
        F.when(F.col("rating") != "", F.col("rating")).alias("rating"),
        F.timestamp_seconds(F.unix_seconds("rated_at")).alias("rated_at"),
    )
    assert _rows(back) == _rows(want)

    tags = read_tags(spark, mid_dir).where(F.col("tag").isNotNull())
    tpath = str(tmp_path / "tags")
    tags.select(
        F.col("user_id").alias("userId"),
        F.col("movie_id").alias("movieId"),
        "tag",
        F.unix_seconds("tagged_at").alias("timestamp"),
    ).write.csv(tpath, header=True, escape='"', quoteAll=True, ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False)
    tback = files.read_tags_csv(spark, tpath)
    assert tback.count() == tags.count()
    assert _rows(tback.select("user_id", "movie_id", "tag")) == _rows(
        tags.select("user_id", "movie_id", F.when(F.col("tag") != "", F.col("tag")).alias("tag"))
    )


def test_csv_columns_bind_by_name(spark, tmp_path):
    # Made-up file whose columns come in another order, with an extra column.
    path = tmp_path / "movies.csv"
    path.write_text('genres,extra,title,movieId\n"Drama|War",x,"Quote ""Me"", Please (1999)",7\n', encoding="utf-8")
    back = files.read_movies_csv(spark, str(path)).collect()
    assert [tuple(r) for r in back] == [(7, 'Quote "Me", Please (1999)', "Drama|War")]


def test_tsv_reader_keeps_unmatched_quotes(spark, tmp_path):
    # Made-up reviews: an unmatched double quote must not swallow the label.
    path = tmp_path / "reviews.tsv"
    path.write_text('id\tdocument\tlabel\n1\tgreat "movie\t1\n2\tbad\t0\n', encoding="utf-8")
    back = files.read_labeled_reviews_tsv(spark, str(path)).collect()
    assert [tuple(r) for r in back] == [(1, 'great "movie', 1), (2, "bad", 0)]


def test_labeled_tsv_export_reads_back(spark, odd_dir, tmp_path):
    from marquee.operators.reviews import tsv_rows, write_tsv

    rows = tsv_rows(read_review_corpus(spark, odd_dir))
    path = str(tmp_path / "export")
    write_tsv(rows, path)
    back = files.read_labeled_reviews_tsv(spark, path).withColumn(
        "document", F.coalesce("document", F.lit(""))
    )
    assert _rows(back) == _rows(rows)


def test_review_json_reader(spark, tmp_path):
    # Made-up review records: one file with an array, one with a single object
    # that lacks some fields.
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "a.json").write_text(
        json.dumps(
            [
                {"id": 1, "author": "kim", "stars": 9, "text": "좋다\nreally", "written_at": "2020-01-02T03:04:05Z",
                 "votes": {"up": 3, "down": None}},
                {"id": None, "author": "", "stars": 2, "text": "meh", "written_at": "2021-01-01T00:00:00Z"},
            ],
            ensure_ascii=False,
        ),
        encoding="utf-8",
    )
    (folder / "b.json").write_text(json.dumps({"id": 5, "written_at": "2022-05-05T00:00:00Z"}), encoding="utf-8")
    back = files.read_review_json(spark, str(folder)).orderBy("source_file", "stars").collect()
    assert [r.source_file for r in back] == ["a.json", "a.json", "b.json"]
    assert back[1].text == "좋다\nreally" and back[1].votes.up == 3 and back[1].votes.down is None
    assert back[0].id is None and back[2].id == 5 and back[2].author is None
    assert os.path.basename(str(folder)) == "raw"
