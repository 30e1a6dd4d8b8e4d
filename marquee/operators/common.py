"""Helpers shared by the operators: per-group top-k and checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast; a session may lower
# or raise it with this setting.
BROADCAST_MAX_ROWS_CONF = "spark.marquee.broadcastMaxRows"
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000


def top_k(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group, numbered 1..k in ``rank_col``.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before the
    shuffle (WindowGroupLimit), so a group holding a third of all rows still
    ships at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def broadcast_max_rows(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_MAX_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_ROWS


def bounded_broadcast(
    df: DataFrame,
    max_rows: int | None = None,
    bound: DataFrame | None = None,
    rows_per_bound_row: int = 1,
) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its size; a larger side is
    left to Spark's own join choice (sort-merge, re-planned by adaptive
    execution).

    The check counts rows of ``bound`` -- a cheap frame such that ``df`` has at
    most ``rows_per_bound_row`` rows per row of it by construction, such as the
    catalogue for a per-movie aggregate, or the distinct requested keys for a
    top-5 answer per key -- or of ``df`` itself when no bound is given.
    """
    limit = broadcast_max_rows(df) if max_rows is None else max_rows
    limit = max(1, limit // max(1, rows_per_bound_row))
    probe = df if bound is None else bound
    if probe.count() <= limit:  # counted each time, as tables grow
        return F.broadcast(df)
    return df


def array_of_first(values: Column, order: Column) -> Column:
    """Helper for ordered ``collect_list``: sort (order, value) pairs, keep values."""
    return F.transform(
        F.array_sort(F.collect_list(F.struct(order.alias("o"), values.alias("v")))),
        lambda s: s["v"],
    )
