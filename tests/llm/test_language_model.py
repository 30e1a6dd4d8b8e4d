"""The word model against plain counting, and against an even simpler model."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm.language_model import BATCH_BYTES, COUNTED, _answers, _pack, _pack_counts, _unpack_counts, document_scores, mixture_weights, score_texts
from marquee.llm.tables import small_batches


def plain_words(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def sentences(n: int) -> list[str]:
    """Made-up texts in which each word tells much about the next."""
    dice, follows = random.Random(4), {i: [(7 * i + k) % 60 for k in (1, 5, 11)] for i in range(60)}
    texts = []
    for _ in range(n):
        at, words = dice.randrange(60), []
        for _ in range(dice.randrange(60)):
            words.append(f"W{at}")
            at = dice.choice(follows[at]) if dice.random() < 0.9 else dice.randrange(60)
        texts.append(" ".join(words))
    return texts


def test_counts_and_base_scores_equal_plain_counting(spark):
    texts = [None, "", " \t", "new WORDS new", *sentences(300), "same text"] + ["same text"] * 50
    rows = [(i if i % 50 else None, t, None if i == 9 else i % 5 != 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id long, words string, train boolean").withColumns({"purpose": F.lit("x"), "slice": F.lit(0)})
    got = score_texts(docs.repartition(4), F.col("train"), "id", "words").collect()
    counts = Counter(w for _, t, train in rows if train for w in plain_words(t))
    n = sum(counts.values())

    def expected(row):
        words = plain_words(row[1])
        base = sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in words)
        return (row[0], not row[2], len(words), sum(w in counts for w in words), n, round(base, 6))

    found = [(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got]
    assert sorted(found, key=repr) == sorted(map(expected, rows), key=repr)
    assert all(r.score <= 0 for r in got)
    unseen = [r for r in got if r.held_out and r.n_tokens > 10]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)


def test_a_pair_that_was_seen_is_likelier_than_one_that_was_not(spark):
    train = [(i, t, True) for i, t in enumerate(["a b", "b c a", "a b c", "c a b"] * 20)]
    asked = [(100, "a b c", False), (101, "c b a", False), (102, "a never c", False)]
    docs = spark.createDataFrame(train + asked, "doc_id long, text string, train boolean")
    scores = {r.doc_id: r.score for r in score_texts(docs, F.col("train")).collect()}
    assert 0 > scores[100] > scores[101] > scores[102] > -20


def test_weights_find_the_mixture_that_made_the_words():
    dice = np.random.default_rng(1)
    first, second = np.array([0.7, 0.1, 0.1, 0.1]), np.array([0.05, 0.05, 0.1, 0.8])
    words = dice.choice(4, 100_000, p=0.3 * first + 0.7 * second)
    found = mixture_weights(np.full(4, 5), np.stack([first, second], axis=1), np.bincount(words, minlength=4))
    assert found[5] == pytest.approx([0.3, 0.7], abs=0.02)
    assert found[6].tolist() == found[5].tolist() and found[4].tolist() == [0.5, 0.5]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = score_texts(docs, F.lit(False)).orderBy("doc_id").collect()
    assert [(r.n_known, r.train_tokens, r.base_score, r.score) for r in got] == [(0, 0, 0.0, 0.0)] * 2
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_documents_that_were_held_out_are_likelier_than_by_word_counts(spark, mid_dir):
    found = document_scores(spark, mid_dir).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > found[1]


def test_long_values_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["n"])

    long_texts = spark.range(0, 20, 1, 1).selectExpr("repeat('x', 1000000) AS text")
    with small_batches(spark):
        found = [r.n for r in long_texts.mapInArrow(sizes, "n long").collect()]
    assert sum(found) >= 20_000_000 and max(found) < 6_000_000


def test_tasks_hand_back_long_values_in_small_batches():
    n, keys = 40, np.arange(200_000, dtype=np.uint64)
    packed = [_pack(keys + np.uint64(i)) for i in range(n)], [_pack(np.ones(len(keys), np.uint32))] * n
    asked = pa.table([range(n), [0] * n, [COUNTED] * n, *packed], ["slice", "block", "purpose", "keys", "counts"])
    answered = _answers(asked)
    assert answered.num_rows == n and answered.nbytes > 5 * BATCH_BYTES
    assert max(batch.nbytes for batch in answered.to_batches()) <= BATCH_BYTES


def test_counts_take_no_more_bytes_than_they_need():
    for most, size in ((0, 1), (255, 1), (256, 2), (70_000, 4), (2**40, 8)):
        counts = np.array([1, most, 0], np.uint64)
        packed = _pack_counts(counts)
        assert len(packed) == 1 + 3 * size and _unpack_counts(packed).tolist() == counts.tolist()
