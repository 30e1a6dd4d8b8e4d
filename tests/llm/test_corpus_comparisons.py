"""Operators that compare texts or vectors, against plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from marquee.llm import language_id, repeats, simhash, toxicity, vector_search
from marquee.llm.components import star_components


def groups_of(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_star_components_reach_the_smallest_node(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 200), (5, 5)]
    nodes = {n for link in links for n in link}
    found = dict(star_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == groups_of(links, nodes)
    assert star_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_close_fingerprints_are_linked_with_and_without_crowding(spark):
    draw = random.Random(3)
    values = {draw.getrandbits(64) for _ in range(30)}
    values |= {v ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for v in list(values) for _ in range(6)} | {0, 3}
    values = [v - (1 << 64) if v >> 63 else v for v in values]
    close = [(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2]
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for crowded in (simhash.CROWDED, 1):
        links = simhash.close_fingerprints(distinct, 2, crowded).collect()
        assert groups_of(links, values) == groups_of(close, values)


def test_fingerprints_are_votes_over_all_shingles(spark):
    texts = [None, "", " \t", "One", "one two", "a b c d e f", "A b  c\nd e f", "a b a b a b a", "é x y"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    for i, text in enumerate(texts):
        own = (text or "").lower().split()
        shingles = [" ".join(own[j : j + 3]) for j in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
        assert rows[i].fingerprint % (1 << 64) == bits
    assert [rows[i].component_id for i in (0, 1, 2, 5, 6)] == [0, 0, 0, 5, 5]
    kept = simhash.one_of_each_group(docs.unionByName(docs))
    assert kept.count() == len({r.component_id for r in rows.values()})


def test_long_repeats_go_byte_for_byte(spark):
    draw = random.Random(1)

    def rubbish(n):
        return "".join(draw.choices("abcdé ", k=n))

    shared, other = rubbish(700), rubbish(420)
    texts = [
        None, "", "short", rubbish(399), rubbish(3000), rubbish(50) + shared + rubbish(80), shared[100:] + other, other,
        rubbish(500) + shared[:450], "x" * 900, "x" * 402, *[rubbish(1000)] * 2, rubbish(90) + other + rubbish(9) + other,
        shared[:350] + "!" + shared[351:],
    ]
    edited = rubbish(1500)
    for _ in range(25):  # near copies, each with a few edits and its own beginning and end
        own = list(edited[draw.randrange(40) : draw.randrange(1400, 1500)])
        for at in draw.choices(range(len(own)), k=3):
            own[at] = draw.choice(["", "?", "ab"])
        texts.append("".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 400] for t in raw for i in range(len(t) - 399))
    for row in repeats.remove_repeats(docs).collect():
        text = raw[row.doc_id]
        gone = {j for i in range(len(text) - 399) if seen[text[i : i + 400]] > 1 for j in range(i, i + 400)}
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert sum(s.last - s.first + 1 for s in row.spans) == len(gone)


def test_sorted_suffixes_are_marked_by_their_neighbours_in_any_batches():
    rows = [(1, 1), (1, 1), (1, 2), (2, 5), (3, 5), (3, 6), (3, 6), (3, 6), (4, 0)]
    table = pa.table(
        {"anchor": [a for a, _ in rows], "content": [c for _, c in rows], "whole": [False] * 8 + [True], "mixed": [False] * 9}
    )
    for size in range(1, 10):
        marked = pa.Table.from_batches(repeats._scan(iter(table.to_batches(max_chunksize=size))))
        assert marked["anchor"].to_pylist() == [a for a, _ in rows]
        assert marked["whole"].to_pylist() == [True, True, False, False, False, True, True, True, True]
        assert marked["mixed"].to_pylist() == [True, True, True, False, True, True, False, False, True]
    assert not list(repeats._scan(iter([])))


def test_levels_of_equal_size_merge_and_keep_their_marks(spark, tmp_path):
    levels = repeats.SuffixLevels(str(tmp_path))
    columns = "anchor long, content long, h1 long, h2 long, first long, last long"
    for number in range(5):
        levels.add(spark.createDataFrame([(7, 7, number, 0, 0, 0), (number, 0, number, 0, 9, 9)], columns))
    assert [size for size, _ in levels.levels] == [4, 1]
    assert levels.matches().where("whole").select("h1", "first").distinct().count() == 5


def test_texts_are_cut_without_handing_them_to_python(spark):
    docs = spark.createDataFrame([(1, "a" * 900), (2, "short")], "doc_id long, text string")
    plan = repeats.remove_repeats(docs)._jdf.queryExecution().optimizedPlan().toString()
    handed = [line for line in plan.splitlines() if "ArrowEvalPython" in line]
    assert handed and not any("text#" in line for line in handed)


def test_the_repeat_report_covers_every_document(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    report = repeats.repeat_report(spark, small_dir)
    raw = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen = Counter(t[i : i + 400] for t in raw.values() for i in range(len(t) - 399))
    rows = report.collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = raw[row.doc_id]
        gone = {j for i in range(len(text) - 399) if seen[text[i : i + 400]] > 1 for j in range(i, i + 400)}
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        assert (row.n_bytes, row.n_removed, row.kept_sha256) == (len(text), len(gone), hashlib.sha256(kept).hexdigest())
        assert row.n_spans == sum(i - 1 not in gone for i in gone)


def test_nearest_vectors_equal_a_full_comparison(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(0, 0.2, (600, 8)).astype(np.float32)
    vectors[100:300] = vectors[100]  # ties among many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, [1.0, 2.0]), (950, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    scaled = np.floor(vectors.astype(float) * 256).astype(int)
    ids, wanted = np.arange(600), []
    for q in range(0, 600, 50):
        scores = scaled @ scaled[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        wanted += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    for block in (5, 1000):
        found = vector_search.nearest_vectors(df, df.where("vec_id % 50 = 0"), query_block=block)
        assert sorted(map(tuple, found.collect())) == wanted
    assert vector_search.nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, mid_dir):
    found = language_id.document_languages(spark, mid_dir).where("held_out")
    right = found.join(spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert right.where("lang = lang_pred").count() >= 0.95 * right.count()


def test_texts_without_letters_have_no_language(spark):
    pieces = {bytes([i]): i for i in range(256)} | {b"the": 256, b"der": 257}
    rows = [("the cat the dog", "en"), ("der hund der", "de"), (None, "en"), ("x", None)]
    docs = spark.createDataFrame([(t,) for t in (None, "", "12 — !", "the the", "der", "é" * 500)], "text string")
    training = spark.createDataFrame(rows, "text string, lang string")
    found = [r.language.lang for r in language_id.identify_languages(docs, training, pieces).collect()]
    assert found[:5] == ["und", "und", "und", "en", "de"]
    nothing = language_id.identify_languages(docs, training.limit(0), pieces)
    assert {r.language.lang for r in nothing.collect()} == {"und"}


def test_toxic_words_are_learned_from_labels(spark, mid_dir):
    scores = toxicity.toxicity_scores(spark, mid_dir).where("held_out")
    rated = scores.join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").where("toxic is not null")
    assert rated.where("predicted = toxic").count() >= 0.9 * rated.count()
    assert scores.where("score not between 0 and 1").count() == 0


def test_without_both_labels_every_text_scores_their_share(spark):
    rows = spark.createDataFrame([("fine", 0), (None, 0), ("odd", None)], "text string, toxic int")
    docs = rows.select("text").withColumn("toxicity", F.lit("clash"))
    for labelled in (rows, rows.limit(0)):
        assert {r.toxicity for r in toxicity.fit_toxicity(labelled).score(docs).collect()} == {0.0}
