"""The manifest against the same trees built one node at a time."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from marquee.llm.merkle import folded_root, merkle_manifest

FIELDS = ["doc_id", "source", "text"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree and, per leaf, its siblings from the leaf upwards."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, own in enumerate(at):
            start = own // 16 * 16
            paths[leaf] += nodes[start:own] + nodes[own + 1 : start + 16]
            at[leaf] = own // 16
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))) for s in sources}
    trees = {s: plain_tree([leaf_of(r) for r in own[s]]) for s in sources}
    root, higher = plain_tree([trees[s][0] for s in sources])
    return [
        (r[0], leaf_of(r), trees[s][0], root, "".join(path + higher[i]))
        for i, s in enumerate(sources)
        for r, path in zip(own[s], trees[s][1])
    ]


def listed(spark, rows: list[tuple]):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    # Names that the operator might use itself.
    docs = docs.withColumns({"tree": F.lit(1), "digest": F.lit("x"), "KEPT0": F.lit(2)})
    return merkle_manifest(docs, FIELDS)


@pytest.mark.parametrize("hot, others", [(1, 0), (16, 1), (17, 3), (300, 20)])
def test_manifest_equals_trees_built_node_by_node(spark, hot, others):
    rows = [(i, "hot", f"text {i}") for i in range(hot)]
    rows += [(1000 + i, f"é{i % 19}" if i % 2 else f"z{i}", "A" * i) for i in range(others)]
    found = listed(spark, rows)
    got = [(r.doc_id, r.leaf, r.subroot, r.root, "".join(p.left + p.right for p in r.proof)) for r in found.collect()]
    assert sorted(got) == sorted(plain_manifest(rows))
    assert not found.where(folded_root(F.col("leaf"), F.col("proof")) != F.col("root")).count()
    assert not found.where(folded_root(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).count()


def test_nulls_repeated_rows_and_an_empty_table(spark):
    rows = [(None, None, None), (None, None, "a"), (3, None, ""), (3, None, ""), (3, "", "b"), (4, "", None), *[(7, "s", "same")] * 40]
    found = listed(spark, rows)
    got = [(r.doc_id, r.leaf, r.subroot, r.root, "".join(p.left + p.right for p in r.proof)) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(plain_manifest(rows), key=repr)
    assert listed(spark, []).count() == 0
