"""From raw documents to training tokens, in five stages.

Toxic documents go; of near duplicates one stays; documents that repeat benchmark
passages go; personal data gets pseudonyms; the rest is encoded for training.
``STAGES`` lists the stages as ``(name, function)``; each function takes ``(spark, docs,
tables_dir)`` and returns what it keeps, with the columns of ``docs`` except for the
last.  ``run`` applies them in order, each to the written result of the one before.
"""

from __future__ import annotations

import functools
import secrets
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.byte_pairs import byte_pair_encoder, default_ranks
from marquee.llm.decontamination import without_contaminated
from marquee.llm.pseudonyms import replace_personal_data
from marquee.llm.simhash import one_of_each_group
from marquee.llm.tables import free_name, read_text_table, small_batches
from marquee.llm.toxicity import without_toxic
from marquee.sources.storage import ensure_checkpoint_dir, store_root

KEY_SETTING = "spark.marquee.pseudonymKey"
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _in_small_batches(stage: Stage) -> Stage:
    """Run a stage that hands texts to Python at once, few texts at a time.  Stages share
    their executors, which keep memory for the largest batch they ever had."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        ensure_checkpoint_dir(spark)
        with small_batches(spark):
            return stage(spark, docs, tables_dir).checkpoint()

    return run_stage


@_in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents, judged by a model learned from the labelled ones."""
    return without_toxic(docs, read_text_table(spark, tables_dir, "labels"))


@_in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_of_each_group(docs, shingle_words=3, max_bits=2)


@_in_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    return without_contaminated(docs, read_text_table(spark, tables_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give personal data pseudonyms under the key in ``spark.marquee.pseudonymKey``, or a
    random one that is kept nowhere if the session names none.
    A column ``n_chars`` follows the text, as some pseudonyms differ in length."""
    hidden = replace_personal_data(docs, spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32))
    if "n_chars" in docs.columns:
        size = F.coalesce(F.length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
        hidden = hidden.withColumn("n_chars", size)
    return hidden


@_in_small_batches
def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each text's token ids, and whether they decode to the text again."""
    name = free_name(docs, "coded")
    docs = docs.withColumn(name, byte_pair_encoder(spark, default_ranks())(F.col("text")))
    ids, text = F.col(name)["ids"], F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.withColumns(
        {"token_ids": ids, "n_tokens": (F.octet_length(ids) / 4).cast("long"), "round_trip": F.col(name)["decoded"] == text}
    ).drop(name)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", hide_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``.  Each stage's result is
    written to a new folder under the session's shared folder."""
    folder = f"{store_root(spark)}/marquee/corpus-{uuid.uuid4().hex}"
    docs = read_text_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
