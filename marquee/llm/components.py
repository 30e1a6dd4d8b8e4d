"""Connected components of a large graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``, where ``root`` is the
    smallest node of its component.

    Each round hangs the larger neighbours of every node below the smallest one near
    it, then does the same with the smaller neighbours, until every component is a star
    around its smallest node.  The rounds grow with the logarithm of the longest path,
    links never outnumber those of the start, and a node with very many neighbours is
    reduced to its minimum before rows are joined to it.
    """
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    down = down.checkpoint()
    state = _state(down)
    while True:
        down = _smaller_neighbours(_larger_neighbours(down)).checkpoint()
        before, state = state, _state(down)
        if state == before:
            roots = down.select(F.col("b").alias("node")).distinct()
            return down.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                roots.withColumn("root", F.col("node"))
            )


def _state(down: DataFrame) -> tuple:
    hashed = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(down.agg(F.count("*"), F.sum(hashed)).first())


def _larger_neighbours(down: DataFrame) -> DataFrame:
    both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _smaller_neighbours(down: DataFrame) -> DataFrame:
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
