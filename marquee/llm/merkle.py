"""A manifest of a dataset as Merkle trees, by which any row can be checked on its own.

Every row is a leaf, the digest of its fields.  The leaves of each source are put in
order, and every 16 neighbouring nodes become their parent, until one is left: the
source's root.  The sources' roots likewise become the root of the dataset.  A row's
proof is what it takes to get from its leaf to that root: the other children of each
parent on the way up.

Nodes carry their place in the tree.  At each level a node finds its siblings at fixed
distances before and after itself, as far as its slot in the run of 16 and the run's
length allow, and the first of each run makes the parent.  Windows span 256 nodes at
most, so a source that holds most rows is spread over as many tasks as any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import free_name
from marquee.sources.storage import ensure_checkpoint_dir

FAN_OUT = 16
_STRETCH = FAN_OUT**2  # neighbouring nodes that one window spans
_PROOF = "array<struct<left:string,right:string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of fields as text.  Each is led by its length, and null differs from any
    text, so different rows never read alike."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The dataset's root as it follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, counted from 0 in each ``tree`` by ``order``, and the tree's ``size``.

    Rows are sorted over all tasks; only the number of rows of each tree in each
    partition is added up to tell where a partition's rows continue.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    dealt = dealt.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)).checkpoint()
    parts = dealt.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size")
    )
    placed = dealt.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift"))
    return placed.drop("at", "part", "shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``run``, the parent's place, and the digests ``left`` and ``right`` of a node
    under the same parent, joined."""
    slot = F.col("place") % FAN_OUT
    length = F.least(F.lit(FAN_OUT), F.col("size") - F.col("place") + slot)
    near = Window.partitionBy("tree", F.floor(F.col("place") / _STRETCH)).orderBy("place")
    left = [F.when(slot >= k, F.lag("digest", k).over(near)) for k in range(FAN_OUT - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("digest", k).over(near)) for k in range(1, FAN_OUT)]
    return nodes.withColumns(
        {"left": F.concat_ws("", *left), "right": F.concat_ws("", *right), "run": F.floor(F.col("place") / FAN_OUT)}
    )


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of each level, from the leaves up to where every tree has one node."""
    levels = [leaves.checkpoint()]
    while levels[-1].where("size > 1").limit(1).count():
        first = _with_siblings(levels[-1].where("size > 1")).where(F.col("place") % FAN_OUT == 0)
        parents = first.select(
            "tree",
            F.col("run").alias("place"),
            F.ceil(F.col("size") / FAN_OUT).alias("size"),
            F.sha2(F.concat("digest", "right"), 256).alias("digest"),
        )
        levels.append(parents.checkpoint())
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """``(tree, top)``: each tree's last node."""
    tops = levels[0].where("size = 1").select("tree", F.col("digest").alias("top"))
    for nodes in levels[1:]:
        tops = tops.unionByName(nodes.where("size = 1").select("tree", F.col("digest").alias("top")))
    return tops


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with what ``above`` holds for their tree, and the ``proof`` there led by
    the siblings on the way up.  Parents hand their proof down to their children."""
    carried = [c for c in above.columns if c not in ("tree", "proof")]
    found = None
    for nodes in reversed(levels):
        here = nodes.where("size = 1").join(above, "tree")
        if found is not None:
            parents = found.select("tree", F.col("place").alias("run"), F.col("proof").alias("higher"), *carried)
            children = _with_siblings(nodes.where("size > 1")).join(parents, ["tree", "run"])
            proof = F.concat(F.array(F.struct("left", "right")), "higher")
            here = here.unionByName(children.withColumn("proof", proof).drop("left", "right", "run", "higher"))
        found = here
    return found


def merkle_manifest(docs: DataFrame, fields: list[str], source: str = "source", order: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """One row per row of ``docs``: the columns ``keep`` (``order`` if not given), its
    ``leaf`` over ``fields``, the ``subroot`` of its source, the ``root`` of the dataset, and
    its ``proof``, an array of the siblings to the ``left`` and ``right`` at each level.

    A source's leaves stand by ``order``, null first, then by their digests, so repeated
    rows and ids have a place too.  Rows without a source form a tree of their own,
    before all others.  A tree of one leaf is that leaf.  An empty table has an empty
    manifest.  Columns of ``docs`` may have any names.
    """
    keep = [order] if keep is None else keep
    ensure_checkpoint_dir(docs.sparkSession)
    kept = {free_name(docs, f"kept{i}"): name for i, name in enumerate(keep)}
    # Null has the least name of all, and Spark compares text by its UTF-8 bytes.
    tree = F.coalesce(F.concat(F.lit("."), F.col(source).cast("string")), F.lit(""))
    leaves = docs.select(
        tree.alias("tree"), F.col(order).alias("ordered"), row_digest(*map(F.col, fields)).alias("digest"), *[F.col(c).alias(k) for k, c in kept.items()]
    )
    levels = _climb(_placed(leaves, ["ordered", "digest"]))
    subroots = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("named"), F.col("top").alias("digest"))
    upper = _climb(_placed(subroots, ["named"]))
    root = _tops(upper).select("tree", F.col("top").alias("root"), F.array().cast(_PROOF).alias("proof"))
    sources = _descend(upper, root).select(F.col("named").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return _descend(levels, sources.checkpoint()).select(
        *[F.col(k).alias(c) for k, c in kept.items()], F.col("digest").alias("leaf"), "subroot", "root", "proof"
    )
