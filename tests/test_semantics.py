"""Semantics on small made-up tables, with the odd cases spelled out.

Every table here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.operators import activity, catalog, sentiment, validation

T0 = dt.datetime(2020, 1, 1)


def _t(days: int) -> dt.datetime:
    return T0 + dt.timedelta(days=days)


@pytest.fixture(scope="module")
def movies(spark):
    return spark.createDataFrame(
        [
            (1, "Alpha (1990)", "Action|Neo-Noir"),
            (2, "Beta (1991)", "Comedy"),
            (3, "Alpha (1990)", "Drama|War"),
            (4, "Gamma (1992) ", "comedy"),
            (5, "Delta (1993)", None),
            (6, "Gamma (1992)", "Docudrama"),
        ],
        "movie_id bigint, title string, genres string",
    )


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.createDataFrame(
        [
            (10, 1, "4.0", _t(1)),
            (10, 1, "4.0", _t(1)),  # exact repeat
            (11, 1, " 3.5", _t(2)),
            (12, 2, "abc", _t(3)),  # does not parse
            (13, 3, "5", _t(4)),
            (14, 4, "2.0", _t(5)),
            (15, 99, "4.5", _t(6)),  # movie not in the catalogue
            (None, 1, "4.0", _t(7)),
            (16, 6, "4.00", _t(8)),
            (16, 6, "1.0", _t(2)),  # arrives later but was rated earlier
            (16, 6, "3.0", _t(8)),  # same instant as 4.00
        ],
        "user_id bigint, movie_id bigint, rating string, rated_at timestamp",
    )


@pytest.fixture(scope="module")
def tags(spark):
    return spark.createDataFrame(
        [
            (10, 1, "tense", _t(1)),
            (10, 1, "tense", _t(1)),  # repeated tag row
            (10, 1, "dark", _t(1)),
            (11, 1, "slow", _t(2)),
            (12, 2, "odd", _t(3)),
            (13, 3, None, _t(4)),  # NULL tag still pairs
            (20, 4, "quirky", _t(5)),  # a user who never rated movie 4
            (20, 4, "quirky", _t(5)),
            (16, 6, "true story", _t(8)),
        ],
        "user_id bigint, movie_id bigint, tag string, tagged_at timestamp",
    )


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_review_counts(ratings, movies, tags):
    counts = _by(sentiment.sentiment_counts(ratings, movies, tags), "movie_id")
    # movie 1: two equal 4.0 ratings x three tag rows = 6 positive; 3.5 x one tag = 1 negative.
    assert (counts[1].positive_count, counts[1].negative_count) == (6, 1)
    # movie 2: the only review's rating does not parse, so no row.
    assert 2 not in counts
    # movie 3: a NULL tag still pairs; movie 4's tags come from a user who never rated it.
    assert (counts[3].positive_count, counts[3].negative_count) == (1, 0)
    assert 4 not in counts
    # movie 6: three ratings x one tag: 4.00 positive, 1.0 and 3.0 negative.
    assert (counts[6].positive_count, counts[6].negative_count) == (1, 2)
    assert 99 not in counts


def test_summary_keeps_nulls_and_zeros(ratings, movies, tags):
    summary = _by(sentiment.with_percentages(sentiment.summarize_movies(ratings, movies, tags)), "movie_id")
    assert len(summary) == 6
    assert summary[2].positive_count is None and summary[2].positive_percentage is None
    assert summary[3].negative_count == 0 and summary[3].positive_percentage == 100.0
    assert summary[1].positive_percentage == pytest.approx(6 / 7 * 100)
    assert summary[1].positive_percentage + summary[1].negative_percentage == pytest.approx(100.0)


def test_legacy_threshold_moves_reviews_not_totals(ratings, movies, tags):
    legacy = _by(sentiment.sentiment_counts(ratings, movies, tags, threshold=3.5), "movie_id")
    assert (legacy[1].positive_count, legacy[1].negative_count) == (7, 0)


def test_tagged_review_rows(ratings, movies, tags):
    rows = sentiment.tagged_reviews(ratings, movies, tags).collect()
    per_movie = {}
    for r in rows:
        per_movie[r.movie_id] = per_movie.get(r.movie_id, 0) + 1
    assert per_movie == {1: 7, 2: 1, 3: 1, 6: 3}
    assert {r.sentiment for r in rows if r.movie_id == 2} == {None}


def test_title_owner_is_lowest_id_and_exact(movies):
    owners = _by(catalog.title_owners(movies), "title")
    assert owners["Alpha (1990)"].movie_id == 1 and owners["Alpha (1990)"].n_movies == 2
    assert owners["Gamma (1992) "].movie_id == 4 and owners["Gamma (1992)"].movie_id == 6


def test_tag_samples_order_repeats_and_empty(movies, tags):
    samples = _by(catalog.tag_samples(movies, tags), "movie_id")
    assert samples[1].tags == ["dark", "tense", "tense"]
    assert samples[4].tags == ["quirky", "quirky"]
    assert samples[3].tags == [] and samples[5].tags == []
    capped = _by(catalog.tag_counts(movies, tags), "movie_id")
    assert {k: v.tag_count for k, v in capped.items()} == {1: 3, 2: 1, 3: 0, 4: 2, 5: 0, 6: 1}


def test_genre_substring_matching(spark, movies):
    terms = spark.createDataFrame(
        [("Noir",), ("comedy",), ("Comedy",), ("",), ("Drama|War",), ("Drama",), ("Sci",), (None,)],
        "genre string",
    )
    got = {}
    for r in catalog.match_genres(terms, movies).collect():
        got.setdefault(r.genre, set()).add(r.movie_id)
    assert got["Noir"] == {1}
    assert got["comedy"] == {4} and got["Comedy"] == {2}
    assert got[""] == {1, 2, 3, 4, 6}
    assert got["Drama|War"] == {3}
    assert got["Drama"] == {3}
    assert "Sci" not in got


def test_ratings_validation_reasons(ratings, movies):
    reasons = [(r.user_id, r.movie_id, r.rating, r.reason) for r in validation.ratings_quarantine(ratings, movies).collect()]
    assert sorted(reasons, key=repr) == sorted(
        [(12, 2, "abc", "bad_rating"), (15, 99, "4.5", "unknown_movie"), (None, 1, "4.0", "missing_id")], key=repr
    )
    assert validation.valid_ratings(ratings, movies).count() == ratings.count() - 3


def test_current_rating_ignores_arrival_order(ratings, movies):
    current = {
        (r.user_id, r.movie_id): r
        for r in activity.current_ratings(validation.valid_ratings(ratings, movies)).collect()
    }
    # User 16 on movie 6: two rows at the latest instant, the higher rating wins;
    # the row that arrived last was rated earlier and does not replace them.
    assert current[(16, 6)].rating == 4.0 and current[(16, 6)].n_versions == 3
    assert current[(16, 6)].rated_at == _t(8)
    assert current[(10, 1)].n_versions == 2 and current[(11, 1)].rating == 3.5


def test_review_by_id(spark):
    from marquee.operators import reviews

    # Made-up labelled reviews.
    corpus = spark.createDataFrame(
        [(7, "good", 1), (8, "bad", 0), (9, None, None)], "id bigint, document string, label int"
    )
    assert [tuple(r) for r in reviews.review_by_id(corpus, 7).collect()] == [(7, "good", 1)]
    assert reviews.review_by_id(corpus, 7, label=0).count() == 0
    assert [tuple(r) for r in reviews.reviews_with_label(corpus, 0).collect()] == [(8, "bad", 0)]
    assert {r.label: r.n_reviews for r in reviews.label_counts(corpus).collect()} == {1: 1, 0: 1, None: 1}


def test_ranking_genres_reads_ratings_once(spark, small_dir):
    from marquee.plans import reception

    plan = reception.genre_top_movies(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("rated_at") == 1  # a column that only the scan of ratings lists
