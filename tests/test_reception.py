"""Reception jobs against the SQL that states their results, on the regular and the odd tables."""

from __future__ import annotations

import json

import pytest
from marquee.plans import reception
from tests.oracle import assert_same, rows_of_spark, rows_of_sql

CASES = [
    (reception.rated_movies, reception.RATED_MOVIES_SQL),
    (reception.tagged_reviews, reception.TAGGED_REVIEWS_SQL),
    (reception.sentiment_counts, reception.SENTIMENT_COUNTS_SQL),
    (reception.movie_summary, reception.MOVIE_SUMMARY_SQL),
    (reception.movie_summary_legacy, reception.MOVIE_SUMMARY_LEGACY_SQL),
    (reception.sentiment_percentages, reception.SENTIMENT_PERCENTAGES_SQL),
    (reception.formatted_shares, reception.FORMATTED_SHARES_SQL),
    (reception.title_owners, reception.TITLE_OWNERS_SQL),
    (reception.movie_tag_samples, reception.MOVIE_TAG_SAMPLES_SQL),
    (reception.tag_counts, reception.TAG_COUNTS_SQL),
    (reception.genre_matches, reception.GENRE_MATCHES_SQL),
    (reception.movie_report, reception.MOVIE_REPORT_SQL),
    (reception.genre_top_movies, reception.GENRE_TOP_MOVIES_SQL),
    (reception.genre_sentiment, reception.GENRE_SENTIMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_summary_legacy_totals_equal_summary(spark, mid_dir):
    now = {r.movie_id: r for r in reception.movie_summary(spark, mid_dir).collect()}
    old = {r.movie_id: r for r in reception.movie_summary_legacy(spark, mid_dir).collect()}
    assert now.keys() == old.keys()
    for k, r in now.items():
        o = old[k]
        if r.positive_count is None:
            assert o.positive_count is None and o.negative_count is None
        else:
            assert r.positive_count + r.negative_count == o.positive_count + o.negative_count


def test_share_text_rounds_half_up(spark):
    from pyspark.sql import functions as F

    from marquee.functions import share_text

    df = spark.createDataFrame(
        [(1, 31), (1, 7), (3, 2), (0, 5), (12, 0), (1, 2), (None, None)], "p bigint, n bigint"
    )
    got = [r[0] for r in df.select(share_text("p", "n")).collect()]
    assert got == [
        "1 (3.13%)",
        "1 (12.50%)",
        "3 (60.00%)",
        "0 (0.00%)",
        "12 (100.00%)",
        "1 (33.33%)",
        None,
    ]
    assert df.select(F.lit(1)).count() == 7


def test_export_json_records_parse_back(spark, mid_dir):
    got = reception.export_movie_reports_json(spark, mid_dir)
    report = {r.movie_id: r for r in reception.movie_report(spark, mid_dir).collect()}
    rows = got.collect()
    assert len(rows) == len(report)
    for r in rows:
        rec = json.loads(r.record)
        assert set(rec) == {
            "title",
            "genres",
            "positive_count",
            "positive_percentage",
            "negative_count",
            "negative_percentage",
            "tags",
        }
        want = report[r.movie_id]
        assert rec["title"] == want.title and rec["tags"] == list(want.tags)
        assert rec["positive_count"] == want.positive_count


def test_no_cartesian_product_in_genre_plans(spark, mid_dir):
    import contextlib
    import io

    df = reception.genre_top_movies(spark, mid_dir)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    plan = buf.getvalue()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan
    assert rows_of_spark(df) == rows_of_sql(mid_dir, reception.GENRE_TOP_MOVIES_SQL)


def test_export_genre_reports_round_trip(spark, mid_dir):
    got = {r.genre: json.loads(r.record) for r in reception.export_genre_reports_json(spark, mid_dir).collect()}
    tops: dict[str, list] = {}
    for r in reception.genre_top_movies(spark, mid_dir).collect():
        tops.setdefault(r.genre, []).append(r)
    assert got.keys() == tops.keys()
    for genre, rows in tops.items():
        rows.sort(key=lambda r: r.rank)
        records = got[genre]
        assert [x["title"] for x in records] == [r.title for r in rows]
        assert [x["positive_count"] for x in records] == [r.positive_count for r in rows]
        assert [x["tags"] for x in records] == [list(r.tags) for r in rows]
        assert all(set(x) == {"title", "genres", "positive_count", "positive_percentage",
                              "negative_count", "negative_percentage", "tags"} for x in records)


def _steps_above(plan: str, column: str) -> list[str]:
    """Plan lines from the scan that reads ``column`` up to the root, nearest first."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if "FileScan" in line and f"{column}#" in line)
    depth, above = len(lines[at]) - len(lines[at].lstrip(" :+-*()0123456789")), []
    for line in reversed(lines[:at]):
        own = len(line) - len(line.lstrip(" :+-*()0123456789"))
        if own < depth:
            depth = own
            above.append(line)
    return above
