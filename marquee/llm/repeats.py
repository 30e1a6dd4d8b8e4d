"""Removal of long byte strings that stand in more than one place.

A sparse suffix array lists suffixes of texts in the order of what they begin with, told
by hashes.  It holds only anchors: of the 200-byte strings inside any 400 bytes, the one
with the smallest hash.  The choice depends on those 400 bytes alone, so two equal strings
have equal anchors, and one suffix in a hundred is enough to find every match.

The index is a family of levels, each a sorted array.  A batch of texts adds one, and two
levels that hold equally many batches merge into one of twice the size, so a suffix is
rewritten only a logarithmic number of times.  A merge scans the sorted suffixes and
compares neighbours, which is where matches show: where a neighbour agrees in all that
surrounds the anchor, the whole stretch is repeated.  Where only the anchor agrees, the
stretch is compared in blocks of 16 neighbouring strings.  All strings of a block share a
core; where the core stands once, none of them is repeated, and only blocks that share a
core but not their edges are compared string by string.

The order goes on to the text and place of a suffix, so Spark may cut the sorted array
anywhere, and an anchor that stands in a third of all texts is shared out over many tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read_text_table, scratch_folder, small_batches
from marquee.llm.words import utf8
from marquee.sources.storage import store_root

MATCH_BYTES = 400
BATCHES = 4
_ANCHOR_BYTES = 200
_BLOCK = 16  # neighbouring strings compared at once
_PIECE = 1 << 22  # bytes of a text hashed at a time
_PLACE = np.uint64((1 << 24) - 1)
_ODD = 0x9E3779B97F4A7C15
_UNITS = "array<struct<anchor:bigint,content:bigint,first:bigint,last:bigint>>"
_BLOCKS = "array<struct<begin:bigint,core:bigint,before:binary,after:binary>>"
_CUT = "struct<spans:array<struct<first:bigint,last:bigint>>,between:array<struct<first:bigint,last:bigint>>>"


class RollingHash:
    """Hashes of all strings of a text, each from two sums over its beginning."""

    def __init__(self, text: bytes):
        values = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64)[np.frombuffer(text, np.uint8)]
        steps = np.full(len(text) + 1, _ODD, np.uint64)
        steps[0] = 1
        powers = np.multiply.accumulate(steps)
        steps[1:] = pow(_ODD, -1, 1 << 64)
        self.back = np.multiply.accumulate(steps)
        self.sums = np.concatenate([[np.uint64(0)], np.add.accumulate(values * powers[:-1])])

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        h = (self.sums[start + size] - self.sums[start]) * self.back[start]
        h = (h ^ h >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        return h ^ h >> np.uint64(29)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    padded = np.concatenate([values, np.full(-len(values) % width, ~np.uint64(0))]).reshape(-1, width)
    up = np.minimum.accumulate(padded, axis=1).ravel()
    down = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(down[:count], up[width - 1 : width - 1 + count])


def anchored_stretches(text: bytes) -> list[tuple[np.ndarray, ...]]:
    """Anchors of a text: hash of the anchor, hash of all the matches around it, and the
    first and last start of a match that has this anchor."""
    found = []
    for at in range(0, len(text) - MATCH_BYTES + 1, _PIECE):
        piece = text[at : at + _PIECE + MATCH_BYTES - 1]
        hashes = RollingHash(piece)
        anchors = hashes.of(np.arange(len(piece) - _ANCHOR_BYTES + 1), _ANCHOR_BYTES)
        ordered = anchors & ~_PLACE | np.arange(len(anchors), dtype=np.uint64)
        place = (_least(ordered, MATCH_BYTES - _ANCHOR_BYTES + 1) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        last = np.concatenate([first[1:] - 1, [len(place) - 1]])
        place = place[first]
        content = hashes.of(first, last - first + MATCH_BYTES)
        content = content * np.uint64(_ODD) + (place - first).astype(np.uint64)
        found.append((anchors[place].view(np.int64), content.view(np.int64), first + at, last + at))
    return found


def _stretches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        sizes, columns = [0], []
        for text in utf8(texts):
            found = anchored_stretches(text or b"")
            columns += found
            sizes.append(sizes[-1] + sum(len(c[0]) for c in found))
        joined = [np.concatenate(c) for c in zip(*columns)] if columns else [np.zeros(0, np.int64)] * 4
        units = pa.StructArray.from_arrays([pa.array(c) for c in joined], ["anchor", "content", "first", "last"])
        yield pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), units)


def blocks_of(text: bytes, first: np.ndarray, last: np.ndarray) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Blocks of the strings that start in stretches of a text: where the block begins, the
    hash of what its strings share, and the bytes before and after that.

    Blocks are counted from the anchor, so equal strings hold the same place in theirs.
    """
    hashes, edge = RollingHash(text), _BLOCK - 1
    for a, b in zip(first.tolist(), last.tolist()):
        anchors = hashes.of(np.arange(b, a + MATCH_BYTES - _ANCHOR_BYTES + 1), _ANCHOR_BYTES) & ~_PLACE
        anchor = b + int(anchors.argmin())
        begins = np.arange(a - (a - anchor) % _BLOCK, b + 1, _BLOCK)
        cores = hashes.of(begins + edge, MATCH_BYTES - edge).view(np.int64)
        for begin, core in zip(begins.tolist(), cores.tolist()):
            end = begin + MATCH_BYTES
            yield begin, core, text[max(begin, 0) : begin + edge], text[end : end + edge]


def _blocks(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, ranges in batches:
        sizes, found = [0], []
        for text, own in zip(utf8(texts), ranges):
            found += blocks_of(text, *(own.values.field(c).to_numpy() for c in ("first", "last")))
            sizes.append(len(found))
        kinds = {"begin": pa.int64(), "core": pa.int64(), "before": pa.binary(), "after": pa.binary()}
        columns = zip(*found) if found else [[]] * len(kinds)
        blocks = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))
        yield pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), blocks)


def _spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The bytes covered by matches that start in the ranges, and the stretches between."""
    span = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    for sizes, ranges in batches:
        rows = []
        for size, own in zip(sizes.to_pylist(), ranges):
            spans: list[list[int]] = []
            for r in sorted(own.as_py() or (), key=lambda r: r["first"]):
                if spans and r["first"] <= spans[-1][1] + 1:
                    spans[-1][1] = max(spans[-1][1], r["last"] + MATCH_BYTES - 1)
                else:
                    spans.append([r["first"], r["last"] + MATCH_BYTES - 1])
            edges = [0, *(x for a, b in spans for x in (a, b + 1)), size]
            between = [(a, b - 1) for a, b in zip(edges[::2], edges[1::2]) if a < b]
            rows.append({k: [{"first": a, "last": b} for a, b in v] for k, v in (("spans", spans), ("between", between))})
        yield pa.array(rows, pa.struct([("spans", span), ("between", span)]))


def _saved(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to a new part of ``folder``, which all executors share."""
    part = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(part)
    return df.sparkSession.read.parquet(part)


def _with_flags(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Sorted suffixes, marked by what their neighbours show.  The first and the last have
    an unknown neighbour, so they count as ``mixed`` and are compared in blocks."""
    anchor, content = (rows[c].to_numpy() for c in ("anchor", "content"))
    near = anchor[1:] == anchor[:-1]
    same = near & (content[1:] == content[:-1])
    no, yes, mixed = [False], [True], near & ~same
    found = {
        "whole": np.concatenate([no, same]) | np.concatenate([same, no]),
        "mixed": np.concatenate([yes, mixed]) | np.concatenate([mixed, yes]),
    }
    columns = [pa.array(rows[c].to_numpy(zero_copy_only=False) | found[c]) if c in found else rows[c] for c in rows.schema.names]
    return pa.RecordBatch.from_arrays(columns, rows.schema.names)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks sorted suffixes.  A batch's last row waits for the next batch, and the row
    before it stays in sight."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            skip = sum(r.num_rows for r in rest) - 1 if rest else 0
            rows = pa.Table.from_batches([*rest, batch]).combine_chunks().to_batches()[0]
            yield _with_flags(rows)[skip:-1]
            rest = [rows[-2:]]
    for rows in rest:
        yield _with_flags(rows)[-1:]


class SuffixLevels:
    """The family of levels, kept in ``folder``; ``add`` takes in a batch of suffixes.

    ``whole`` marks suffixes whose stretch stands elsewhere too, ``mixed`` those next to
    another stretch with the same anchor.  Marks last through merges."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.levels: list[tuple[int, DataFrame]] = []

    def _merged(self, parts: list[DataFrame]) -> DataFrame:
        together = reduce(DataFrame.unionByName, parts)
        ordered = together.orderBy("anchor", "content", "h1", "h2", "first")
        return _saved(ordered.mapInArrow(_scan, together.schema), self.folder)

    def add(self, suffixes: DataFrame) -> None:
        parts, size = [suffixes.withColumns({"whole": F.lit(False), "mixed": F.lit(False)})], 1
        while self.levels and self.levels[-1][0] == size:
            parts.append(self.levels.pop()[1])
            size *= 2
        self.levels.append((size, self._merged(parts)))

    def matches(self) -> DataFrame:
        """All suffixes that have a mark once every level is merged."""
        if len(self.levels) > 1:
            self.levels = [(sum(n for n, _ in self.levels), self._merged([level for _, level in self.levels]))]
        return self.levels[0][1].where("whole or mixed").drop("anchor", "content")


def repeated_ranges(texts: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``(h1, h2, ranges)``: for each row with repeats, named by two hashes, the starts of
    all its 400-byte strings that also start elsewhere, as ranges.

    The ranges are written to a folder of their own, which stays; all other tables written
    on the way are removed as soon as nothing needs them."""
    spark = texts.sparkSession
    with small_batches(spark), scratch_folder(spark, "repeats") as folder:
        with scratch_folder(spark, "suffixes") as sorted_suffixes:
            units = texts.select("h1", "h2", F.explode(F.arrow_udf(_stretches, _UNITS)("text")).alias("u"))
            units = _saved(units.select("h1", "h2", "u.*"), sorted_suffixes)
            index = SuffixLevels(sorted_suffixes)
            for number in range(batches):
                index.add(units.where(F.pmod("h2", F.lit(batches)) == number))
            found = _saved(index.matches(), folder)
        compared = found.where("mixed").groupBy("h1", "h2").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
        blocks = texts.join(compared, ["h1", "h2"]).select(
            "h1", "h2", F.explode(F.arrow_udf(_blocks, _BLOCKS)("text", "ranges")).alias("b")
        )
        blocks = _saved(blocks.select("h1", "h2", "b.*"), folder)
        parts = [found.where("whole").select("h1", "h2", "first", "last"), *repeated_in_blocks(blocks, folder)]
        ranges = reduce(DataFrame.unionByName, parts).groupBy("h1", "h2")
        return _saved(ranges.agg(F.collect_set(F.struct("first", "last")).alias("ranges")), f"{store_root(spark)}/marquee/repeated-ranges")


def repeated_in_blocks(blocks: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Starts of repeated strings, as ranges: of blocks that stand elsewhere as a whole, and
    of single strings in blocks that share only their core with another."""
    same = ["core", "before", "after"]
    place = F.struct("h1", "h2", "begin")
    kinds = _saved(blocks.groupBy(*same).agg(F.min(place).alias("one"), F.max(place).alias("other")), folder)
    # The strings of a block that the text has room for, beginning with the first.
    first = F.col("begin") + (_BLOCK - 1) - F.octet_length("before")
    last = F.col("begin") + F.octet_length("after")
    whole = blocks.join(kinds.where("one <> other").select(*same), same)
    shared = kinds.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    step = F.explode(F.sequence(F.lit(_BLOCK - 1) - F.octet_length("before"), F.octet_length("after"))).alias("step")
    strings = kinds.join(shared, "core").select("one.*", *same, step)
    rest = F.lit(_BLOCK - 1) - F.col("step")
    ends = [F.substring("before", -rest, rest), F.substring("after", F.lit(1), F.col("step"))]
    strings = _saved(strings.select("h1", "h2", (F.col("begin") + F.col("step")).alias("first"), F.xxhash64("core", "step", *ends).alias("hash")), folder)
    twice = strings.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    single = strings.join(twice, "hash").select("h1", "h2", "first", F.col("first").alias("last"))
    return whole.select("h1", "h2", first.alias("first"), last.alias("last")), single


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes``, the ``spans`` of bytes covered by a
    400-byte string that also starts elsewhere, and the bytes ``kept``.

    Copies of a text of 400 bytes or more lose everything.  Null and empty texts have no
    bytes.  Repeated rows are copies of each other.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    named = docs.select(
        F.col(doc_id).alias("doc_id"), content.alias("text"), F.octet_length(content).cast("long").alias("n_bytes"),
        F.xxhash64(content).alias("h1"), F.xxhash64(F.lit(7), doc_id).alias("h2"),
    )
    known = repeated_ranges(named.where(F.col("n_bytes") >= MATCH_BYTES))
    cut = F.arrow_udf(_spans, _CUT).asNondeterministic()("n_bytes", "ranges")
    cut = named.join(known, ["h1", "h2"], "left").select("doc_id", "n_bytes", "text", cut.alias("cut"))
    # Texts are cut where they are: only ranges go to Python.
    content = F.col("text").cast("binary")
    parts = F.transform(
        "cut.between", lambda p: F.substring(content, (p["first"] + 1).cast("int"), (p["last"] - p["first"] + 1).cast("int")).cast("string")
    )
    return cut.select("doc_id", "n_bytes", "cut.spans", F.array_join(parts, "").cast("binary").alias("kept"))


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once long repeated strings are removed: figures, a digest
    of the bytes, and the text they spell."""
    cut = remove_repeats(read_text_table(spark, tables_dir, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    spelled = F.make_valid_utf8(F.col("kept").cast("string"))
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), spelled.alias("text"))
