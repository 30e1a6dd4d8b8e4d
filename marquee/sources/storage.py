"""Where jobs write their tables, quarantines and models.

Jobs write under one *store root*, a folder that every executor can reach:

1. the ``root`` argument when a caller passes one;
2. otherwise the session's ``spark.checkpoint.dir`` (the shared folder a
   cluster names for checkpoints);
3. otherwise the session's ``spark.sql.warehouse.dir``.

Inside the root each input folder gets its own namespace, so jobs over
different inputs never overwrite each other's tables::

    <root>/marquee/<input name>-<hash of input path>/<table>

Writes are idempotent overwrites: re-running a job after a lost executor or a
failed attempt replaces the whole table, never appends to it.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

STORE_FOLDER = "marquee"


def store_root(spark: SparkSession, root: str | None = None) -> str:
    """Resolve the folder under which tables and models are written."""
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def dataset_key(tables_dir: str) -> str:
    """A short, readable, collision-resistant name for one input folder."""
    clean = tables_dir.rstrip("/")
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", clean.rsplit("/", 1)[-1]) or "input"
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def table_location(
    spark: SparkSession, tables_dir: str, table: str, root: str | None = None
) -> str:
    """Folder of written table ``table`` for the input folder ``tables_dir``."""
    return f"{store_root(spark, root)}/{STORE_FOLDER}/{dataset_key(tables_dir)}/{table}"


def write_table(df: DataFrame, location: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``location`` with ``df`` as Parquet and return the written table."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    return df.sparkSession.read.parquet(location)


def read_or_none(spark: SparkSession, location: str) -> DataFrame | None:
    """The Parquet table at ``location``, or None when nothing is written there yet."""
    try:
        return spark.read.parquet(location)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_lines(records: DataFrame, location: str, compression: str | None = None) -> DataFrame:
    """Write each row's ``record`` as one line of text; return the rows written, which are
    saved as a compressed table of their own in the session's checkpoint folder."""
    folder = ensure_checkpoint_dir(records.sparkSession)
    records = write_table(records, f"{folder}/lines-{uuid.uuid4().hex}")
    records.select("record").write.mode("overwrite").text(location, compression=compression)
    return records


def ensure_checkpoint_dir(spark: SparkSession, root: str | None = None) -> str:
    """Return the session's checkpoint folder, naming one under the store root
    only when the session has none (as in a local test session)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{store_root(spark, root)}/{STORE_FOLDER}/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()
