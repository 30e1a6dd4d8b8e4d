"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of the text's word
shingles.  Two texts are linked if their fingerprints differ in few bits, and a group
is everything reachable over links.

Fingerprints are first made distinct, so copies cost one row.  Each is cut into blocks,
two more than the bits that may differ: by the pigeonhole principle a close pair agrees
on two blocks at least, so joining on every pair of blocks finds it, and the bits that
differ are then counted.  Where very many fingerprints share two blocks, pairs would
grow with the square of their number; there each fingerprint instead meets the others at
the values one step away from it, which links the same texts with a fixed number of rows
per fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import star_components
from marquee.llm.tables import free_name, read_text_table
from marquee.llm.words import utf8

HASH_SEED = 42
CROWDED = 64  # fingerprints that may share two blocks before they meet by neighbours
_SLICE = 65_536


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """Majority vote over all shingles, repeats included; 0 for a text without words.
    Words end at ASCII white space, A-Z count as lower case."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    shingles = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shingles)), repeat(HASH_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _SLICE):
        part = hashes[at : at + _SLICE].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit fingerprint of a text as a (signed) long."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((fingerprint_of(t, shingle_words) for t in utf8(texts)), pa.int64())

    return fingerprints.asNondeterministic()(text)


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def close_fingerprints(distinct: DataFrame, max_bits: int, crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the distinct values of ``fingerprint``
    within ``max_bits`` (0 to 2) of each other, directly or through a third value."""
    cuts = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    masks = [sum(((1 << (cuts[i + 1] - cuts[i])) - 1) << cuts[i] for i in two) for two in combinations(range(max_bits + 2), 2)]
    keys = F.array(
        *[F.struct(F.lit(i).alias("n"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("bits")) for i, m in enumerate(masks)]
    )
    keyed = distinct.select("fingerprint", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").checkpoint()
    few = keyed.join(shared.where(F.col("size") <= crowded), "key").select("key", "fingerprint")
    pairs = (
        few.withColumnRenamed("fingerprint", "a")
        .join(few.withColumnRenamed("fingerprint", "b"), "key")
        .where((F.col("a") < F.col("b")) & (_differing("a", "b") <= max_bits))
        .select("a", "b")
    )
    many = keyed.join(shared.where(F.col("size") > crowded), "key").select("fingerprint").distinct()
    steps = F.array(*[_signed(1 << i) for i in range(64)], _signed(0))
    near = many.select("fingerprint", F.explode(F.transform(steps, lambda s: F.col("fingerprint").bitwiseXOR(s))).alias("at"))
    if max_bits < 2:
        # Values two steps apart meet in the middle; with a smaller distance only a
        # value itself is met.
        own = many.select(F.col("fingerprint").alias("b"))
        met = near.join(own, F.col("at") == F.col("b")).select(F.col("fingerprint").alias("a"), "b")
        met = met.where((F.col("a") < F.col("b")) & (_differing("a", "b") <= max_bits))
    else:
        least = near.groupBy("at").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
        met = near.join(least, "at").select("a", F.col("fingerprint").alias("b")).where("a < b")
    return pairs.unionByName(met).distinct()


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its ``fingerprint`` and ``component_id``,
    the smallest id of its group.

    Texts without words (null, empty, white space) have fingerprint 0 and are linked
    like any other.  Repeated rows are members of one group; a group in which all ids
    are null has a null id.
    """
    prints = docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle_words).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = close_fingerprints(distinct.select("fingerprint"), max_bits)
    stars = star_components(links)
    rooted = distinct.join(stars.select(F.col("node").alias("fingerprint"), "root"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep the row with the smallest id of each group of near duplicates, with all its
    columns.  Of several rows with that id one stays; rows without an id stay."""
    kept = near_duplicate_groups(docs, doc_id, text, shingle_words, max_bits)
    kept = kept.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("kept_id")).distinct()
    turn = free_name(docs, "turn")
    named = docs.where(F.col(doc_id).isNotNull()).join(kept, F.col(doc_id) == F.col("kept_id"), "left_semi")
    return named.dropDuplicates([doc_id]).unionByName(docs.where(F.col(doc_id).isNull())).select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, two bits."""
    groups = near_duplicate_groups(read_text_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
