"""Streaming jobs: split the fact tables into files, stream half, add the rest,
resume, and compare the final tables with the batch answers."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from marquee.plans import loading, reception
from marquee.streaming import jobs, upsert
from tests.oracle import rows_of_spark, rows_of_sql

PARTS = 4


def _split(src: str, dst_dir: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    n = table.num_rows
    names = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        name = os.path.join(dst_dir, f"part-{i:03d}.parquet")
        names.append((name, table.slice(lo, hi - lo)))
    return names


@pytest.fixture(scope="module")
def streamed(spark, mid_dir):
    """A folder whose fact tables are folders of files, half of them present."""
    base = tempfile.mkdtemp(prefix="marquee-stream-")
    tables = os.path.join(base, "tables")
    os.makedirs(tables)
    shutil.copy(os.path.join(mid_dir, "movie_catalog.parquet"), tables)
    pending = []
    for name in ("movie_ratings", "movie_tags", "service_requests"):
        folder = os.path.join(tables, f"{name}.parquet")
        os.makedirs(folder)
        pieces = _split(os.path.join(mid_dir, f"{name}.parquet"), folder, PARTS)
        for path, piece in pieces[: PARTS // 2]:
            pq.write_table(piece, path)
        pending.extend(pieces[PARTS // 2:])
    yield {"tables": tables, "root": os.path.join(base, "store"), "pending": pending}


def _complete(streamed):
    for path, piece in streamed["pending"]:
        if not os.path.exists(path):
            pq.write_table(piece, path)


def test_rerun_is_idempotent(spark, streamed, mid_dir):
    _complete(streamed)
    first = rows_of_spark(jobs.stream_load_ratings(spark, streamed["tables"], root=streamed["root"]))
    again = rows_of_spark(jobs.stream_load_ratings(spark, streamed["tables"], root=streamed["root"]))
    assert first == again == rows_of_sql(mid_dir, loading.LOAD_RATINGS_SQL)


def test_refresh_movie_summary(spark, mid_dir, tmp_path):
    got = jobs.refresh_movie_summary(spark, mid_dir, root=str(tmp_path))
    assert rows_of_spark(got) == rows_of_sql(mid_dir, reception.MOVIE_SUMMARY_SQL)


def test_windowed_counts_are_hourly(spark, mid_dir, tmp_path):
    got = jobs.stream_windowed_rating_counts(spark, mid_dir, root=str(tmp_path)).collect()
    for r in got:
        assert (r.window_end - r.window_start).total_seconds() == 3600
        assert 0 <= r.n_valid <= r.n_rows


def test_upsert_survives_a_failed_batch(spark, mid_dir, tmp_path, monkeypatch):
    """A micro-batch that fails after writing part of its output is replayed on
    restart from the rows before it, so nothing is counted twice."""
    real = jobs.write_changes
    calls = {"n": 0}

    def flaky(changes, location, keys, batch_id):
        real(changes, location, keys, batch_id)
        calls["n"] += 1
        if calls["n"] == 5:
            raise RuntimeError("simulated failure after the third batch wrote its pairs")

    tables = tmp_path / "tables"
    tables.mkdir()
    shutil.copy(os.path.join(mid_dir, "movie_catalog.parquet"), tables)
    for name in ("movie_ratings", "movie_tags"):
        folder = tables / f"{name}.parquet"
        folder.mkdir()
        for path, piece in _split(os.path.join(mid_dir, f"{name}.parquet"), str(folder), PARTS):
            pq.write_table(piece, path)

    monkeypatch.setattr(upsert, "COMPACT_EVERY", 2)
    monkeypatch.setattr(jobs, "write_changes", flaky)
    root = str(tmp_path / "store")
    with pytest.raises(Exception):
        jobs.stream_sentiment_counts(spark, str(tables), root=root, max_files_per_trigger=1)
    assert calls["n"] == 5
    monkeypatch.setattr(jobs, "write_changes", real)
    final = jobs.stream_sentiment_counts(spark, str(tables), root=root, max_files_per_trigger=1)
    assert rows_of_spark(final) == rows_of_sql(mid_dir, reception.SENTIMENT_COUNTS_SQL)


def test_a_keyed_table_survives_stops_while_writing(spark, tmp_path):
    place, schema = str(tmp_path / "table"), "k long, v string"

    def write(rows, batch_id):
        upsert.write_changes(spark.createDataFrame(rows, schema), place, ["k"], batch_id)

    def table():
        return dict(map(tuple, upsert.read_latest(spark, place, ["k"]).collect()))

    assert upsert.read_latest(spark, place, ["k"]) is None
    write([(1, "a"), (2, "a"), (None, "a")], 0)
    write([(2, "b")], 1)
    assert upsert.read_batch(spark, place, 1).count() == 1
    assert table() == {1: "a", 2: "b", None: "a"}
    # A compaction that stopped before its mark leaves rows that nobody reads.
    spark.createDataFrame([(1, "partial")], schema).write.parquet(f"{place}/compacted/up_to=1")
    assert table() == {1: "a", 2: "b", None: "a"}
    upsert.compact(spark, place, ["k"], 1)
    assert upsert.compacted_up_to(spark, place) == 1
    # A batch that stopped after some of its rows is written again as a whole.
    write([(1, "c")], 2)
    write([(1, "c"), (3, "c")], 2)
    upsert.compact(spark, place, ["k"], 1)
    assert table() == {1: "c", 2: "b", 3: "c", None: "a"}


def test_windowed_counts_drop_rows_later_than_the_allowance(spark, tmp_path):
    import datetime as dt

    import pandas as pd

    # Made-up ratings in three files, streamed one file per micro-batch.
    tables = tmp_path / "tables"
    (tables / "movie_ratings.parquet").mkdir(parents=True)
    spark.createDataFrame([(1, "A", "X")], "movie_id bigint, title string, genres string").toPandas().to_parquet(
        tables / "movie_catalog.parquet"
    )
    base = dt.datetime(2021, 3, 1, 10, 0)
    batches = [
        [(1, 1, "4.0", base), (2, 1, "3.0", base + dt.timedelta(minutes=10))],
        [(3, 1, "5.0", base + dt.timedelta(days=3))],  # moves the watermark to day 2
        [(5, 1, "1.0", base + dt.timedelta(days=3, minutes=5))],  # the 10:00 window is emitted
        [(4, 1, "2.0", base + dt.timedelta(minutes=20))],  # too late: dropped
    ]
    for i, rows in enumerate(batches):
        frame = pd.DataFrame(rows, columns=["user_id", "movie_id", "rating", "rated_at"])
        frame["rated_at"] = pd.to_datetime(frame["rated_at"]).dt.tz_localize("UTC").astype("datetime64[us, UTC]")
        path = tables / "movie_ratings.parquet" / f"part-{i}.parquet"
        frame.to_parquet(path)
        # Files are taken in modification-time order: make the arrival order explicit.
        os.utime(path, (1_600_000_000 + 100 * i, 1_600_000_000 + 100 * i))
    got = jobs.stream_windowed_rating_counts(
        spark, str(tables), root=str(tmp_path / "store"), max_files_per_trigger=1
    ).collect()
    counts = {r.window_start: r.n_rows for r in got}
    # The 10:00 window is final once the watermark passes it: the row at 10:20
    # arriving afterwards is too late and is dropped.
    assert counts == {base: 2}
