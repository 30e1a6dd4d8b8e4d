"""All stages of the corpus pipeline, one after the other."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from marquee.llm.tables import read_text_table


def test_each_stage_keeps_columns_and_whole_rows(spark, odd_dir):
    docs = read_text_table(spark, odd_dir, "documents").withColumn("coded", F.lit("mine"))
    columns = docs.columns
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, odd_dir).checkpoint()
        assert kept.columns == columns and 0 < kept.count() <= docs.count()
        docs = kept
    coded = STAGES[-1][1](spark, docs, odd_dir)
    assert coded.columns == [*columns, "token_ids", "n_tokens", "round_trip"]
    assert coded.where("round_trip and coded = 'mine'").count() == docs.count()


def test_the_whole_pipeline_removes_some_documents_and_encodes_the_rest(spark, small_dir):
    out = run(spark, small_dir)
    assert 0 < out.count() < read_text_table(spark, small_dir, "documents").count()
    assert out.where("round_trip").count() == out.count()
