"""Runs of repeated words against every stretch and period tried in turn."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from marquee.llm.periodic_runs import periodic_runs, runs_of_words, strongest_run


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Follow each period over the text; of a stretch with several, the least counts."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            stop = at
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            start, length = at - period, stop - at + period
            if stop > at and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at = stop + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_every_period_tried():
    dice = random.Random(3)
    for trial in range(3000):
        words = [dice.choice("abc"[: 1 + trial % 3]) for _ in range(dice.randrange(40))]
        while dice.random() < 0.7:
            part = [dice.choice("abcdefgh") for _ in range(dice.randrange(1, 30))]
            times = dice.uniform(2, 7)
            words += (part * 8)[: int(times * len(part))] + [dice.choice("xab")] * dice.randrange(8)
        words = [w.encode() for w in words]
        assert periodic_runs(words) == plain_runs(words), words


def test_a_long_text_of_one_word_takes_no_longer_than_others():
    began = time.monotonic()
    assert periodic_runs([b"so"] * 300_000) == [(0, 300_000, 1)]
    assert time.monotonic() - began < 20


def test_texts_and_odd_rows(spark):
    texts = [None, "", " \n", "a b c", "na na na na na na hey", "x\u00a0y " * 4, "x\u00a0y " * 6, "go on " * 4 + "go " * 5, "x y " * 4]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("runs", F.lit(1))
    found = docs.select("id", runs_of_words(F.col("text")).alias("f")).select("id", "f.*", strongest_run(F.col("f.runs")).alias("best"))
    rows = {r.id: r for r in found.collect()}
    runs = {i: [tuple(x) for x in r.runs] for i, r in rows.items()}
    # A no-break space is part of a word.
    assert [runs[i] for i in range(6)] == [[], [], [], [], [(0, 6, 1)], []]
    assert runs[6] == [(0, 6, 1)] and rows[6].collapsed == "x\u00a0y"
    assert runs[7] == [(0, 9, 2)] and tuple(rows[7].best) == (0, 9, 2)
    assert runs[8] == [(0, 8, 2)] and rows[8].collapsed == "x y"
    assert [rows[i].collapsed for i in range(5)] == ["", "", "", "a b c", "na hey"]
    assert rows[0].best is None and docs.limit(0).select(runs_of_words(F.col("text"))).count() == 0
