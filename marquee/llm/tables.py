"""Reading the text tables and naming columns without clashes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.storage import store_root


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` (documents, labels, benchmark, pages, embeddings)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 250, size: str = "4m") -> Iterator[None]:
    """Jobs that run within the block hand long values to Python in batches of few rows,
    and of ``size`` bytes at most unless a single row is larger.  Executors keep memory of
    the size of the largest batch outside their heap."""
    before = {name: spark.conf.get(name) for name in (_BATCH_ROWS, _BATCH_BYTES)}
    allowed = int(before[_BATCH_ROWS])
    spark.conf.set(_BATCH_ROWS, str(min(rows, allowed) if allowed > 0 else rows))
    spark.conf.set(_BATCH_BYTES, size)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new folder that all executors share, removed when the block ends.  Whatever is
    still read after that must have been written elsewhere by then."""
    folder = f"{store_root(spark)}/marquee/{purpose}-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
