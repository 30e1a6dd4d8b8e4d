"""Keyed tables that take in changed rows, for streaming and incremental jobs.

A micro-batch writes only the rows it changed, each with its key's complete new
values, to a folder of its own (``changes/batch_id=<n>``).  The table is the latest
row of every key.  A batch replayed after a stop overwrites its own folder and nothing
else, so no row is lost or counted twice.

Every ``COMPACT_EVERY`` batches the latest rows are written together, so that readers
open few folders.  A mark written last makes readers use them; until then they read the
changes, and a folder with a mark is never written again.  Superseded folders stay until
an operator removes them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import read_or_none

BATCH = "batch_id"
COMPACT_EVERY = 32


def write_changes(changes: DataFrame, location: str, keys: Sequence[str], batch_id: int) -> None:
    """Take the rows of one batch, one per key, into the table at ``location``."""
    if batch_id and batch_id % COMPACT_EVERY == 0:
        compact(changes.sparkSession, location, keys, batch_id - 1)
    changes.write.mode("overwrite").parquet(f"{location}/changes/{BATCH}={batch_id}")


def changes_sink(location: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that keeps the table at ``location``."""
    return lambda batch, batch_id: write_changes(batch, location, keys, batch_id)


def compacted_up_to(spark: SparkSession, location: str) -> int:
    """The last batch whose rows have been written together with all earlier ones, or -1."""
    marks = read_or_none(spark, f"{location}/marks")
    return -1 if marks is None else marks.agg(F.coalesce(F.max("up_to"), F.lit(-1))).first()[0]


def compact(spark: SparkSession, location: str, keys: Sequence[str], up_to: int) -> None:
    """Write the latest rows as of batch ``up_to`` together, unless that is done."""
    if compacted_up_to(spark, location) >= up_to:
        return
    rows = read_latest(spark, location, keys, up_to)
    if rows is not None:
        rows.write.mode("overwrite").parquet(f"{location}/compacted/up_to={up_to}")
        spark.range(0, 1, 1, 1).write.mode("overwrite").parquet(f"{location}/marks/up_to={up_to}")


def read_batch(spark: SparkSession, location: str, batch_id: int) -> DataFrame:
    """The rows that one batch wrote."""
    return spark.read.parquet(f"{location}/changes/{BATCH}={batch_id}")


def read_latest(
    spark: SparkSession,
    location: str,
    keys: Sequence[str],
    up_to: int | None = None,
    only: DataFrame | None = None,
) -> DataFrame | None:
    """The table at ``location``: the latest row of every key, of all batches or those up
    to ``up_to``, of all keys or those in ``only``.  None when nothing is written yet."""
    changes = read_or_none(spark, f"{location}/changes")
    if changes is None:
        return None
    values = [c for c in changes.columns if c not in (*keys, BATCH)]
    start = compacted_up_to(spark, location)
    rows = changes.where(F.col(BATCH) > start)
    if up_to is not None:
        rows = rows.where(F.col(BATCH) <= up_to)
    if start >= 0:
        together = spark.read.parquet(f"{location}/compacted/up_to={start}")
        rows = rows.unionByName(together.withColumn(BATCH, F.lit(start)))
    if only is not None:
        rows = rows.join(only.select(*keys), list(keys), "left_semi")
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("latest"))
    return latest.select(*keys, "latest.*")
