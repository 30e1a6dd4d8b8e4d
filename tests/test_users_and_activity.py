"""User and activity jobs against the SQL that states their results."""

from __future__ import annotations

import math

import pytest

from marquee.plans import activity, users
from tests.oracle import assert_same, duck

CASES = [
    (users.user_rating_tendency, users.USER_RATING_TENDENCY_SQL),
    (users.watched_movies, users.WATCHED_MOVIES_SQL),
    (users.watched_genres, users.WATCHED_GENRES_SQL),
    (users.seed_genres, users.SEED_GENRES_SQL),
    (users.candidate_counts, users.CANDIDATE_COUNTS_SQL),
    (users.top_unseen_by_mean_rating, users.TOP_UNSEEN_BY_MEAN_RATING_SQL),
    (users.stand_in_error_metrics, users.STAND_IN_ERROR_METRICS_SQL),
    (users.user_profiles, users.USER_PROFILES_SQL),
    (activity.movie_rating_stats, activity.MOVIE_RATING_STATS_SQL),
    (activity.daily_rating_counts, activity.DAILY_RATING_COUNTS_SQL),
    (activity.repeated_ratings, activity.REPEATED_RATINGS_SQL),
    (activity.orphan_references, activity.ORPHAN_REFERENCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_distinct_raters_within_bound(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {r.genre: r.approx_users for r in activity.approx_distinct_raters_by_genre(spark, tables_dir).collect()}
    con = duck(tables_dir)
    exact = dict(con.execute(activity.EXACT_DISTINCT_RATERS_BY_GENRE_SQL).fetchall())
    assert got.keys() == exact.keys()
    for term, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(got[term] - n) <= allowed, (term, got[term], n)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_quantiles_within_rank_bound(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {r.movie_id: r for r in activity.approx_movie_rating_quantiles(spark, tables_dir).collect()}
    con = duck(tables_dir)
    from marquee.plans._sql import VALID_RATINGS_CTE

    rows = con.execute(
        f"WITH {VALID_RATINGS_CTE} SELECT movie_id, list(rating ORDER BY rating) FROM valid GROUP BY movie_id"
    ).fetchall()
    assert len(rows) == len(got)
    for movie_id, values in rows:
        r = got[movie_id]
        n = len(values)
        assert r.n_ratings == n
        for q, v in ((0.5, r.median_rating), (0.9, r.p90_rating)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and any(abs(p - target) <= slack for p in positions), (movie_id, q, v)


def test_tag_vocabulary_by_brute_force(spark, odd_dir):
    import unicodedata

    from marquee.sources import read_tags

    rows = read_tags(spark, odd_dir).collect()
    want: dict[str, list] = {}
    for r in rows:
        if r.tag is None:
            continue
        t = unicodedata.normalize("NFC", r.tag).strip().lower()
        if not t:
            continue
        e = want.setdefault(t, [0, set(), set()])
        e[0] += 1
        e[1].add(r.movie_id)
        e[2].add(r.user_id)
    got = {r.tag: (r.n_rows, r.n_movies, r.n_users) for r in activity.tag_vocabulary(spark, odd_dir).collect()}
    assert got == {k: (v[0], len(v[1]), len(v[2])) for k, v in want.items()}


def test_tag_vocabulary_folds_spellings(spark):
    from marquee.operators.activity import tag_vocabulary

    # Made-up tags: case, padding and a decomposed accent fold together.
    df = spark.createDataFrame(
        [(1, 10, "Funny"), (2, 10, "  funny"), (3, 11, "FUNNY "), (1, 12, "cr\u00e8me"),
         (2, 12, "Cre\u0300me"), (3, 12, "sci fi"), (3, 12, "sci-fi"), (4, 13, "   "), (4, 13, None)],
        "user_id bigint, movie_id bigint, tag string",
    )
    got = {r.tag: (r.n_rows, r.n_movies, r.n_users) for r in tag_vocabulary(df).collect()}
    assert got == {
        "funny": (3, 2, 3),
        "cr\u00e8me": (2, 1, 2),
        "sci fi": (1, 1, 1),
        "sci-fi": (1, 1, 1),
    }
