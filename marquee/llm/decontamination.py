"""Benchmark decontamination: find passages of test items in training texts.

Every item's text gives windows of consecutive words.  Texts are taken in shards, each
shard gets an FM-index, and all windows are searched in it at once.  Words that occur in
no window, and runs of words shorter than any window they could belong to, cannot be
part of a match and are left out of the index, which makes it small.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.fm_index import FMIndex
from marquee.llm.tables import free_name, read_text_table
from marquee.llm.words import utf8, words_of

WINDOW_WORDS = 13
BLOCK_WORDS = 2_000_000  # words of test items sent to the tasks at a time
CONTAMINATED_SHARE = 20  # a text is contaminated if one word in so many is hit
_SHARD_BYTES = 4_000_000
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_HITS = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<first:bigint,last:bigint>>,cleaned:string>"


@dataclass
class Windows:
    """The distinct windows of a block of test items, as numbers of their words."""

    items: list[str]
    vocabulary: dict[bytes, int]
    phrases: dict[int, np.ndarray]  # by length, one window per row
    owners: dict[int, list[list[int]]]  # the items that have each of those windows
    least: np.ndarray  # length of the shortest window with each word


def windows_of(items: list[tuple[str, bytes | None]], size: int) -> Windows:
    owners: dict[tuple[bytes, ...], set[int]] = {}
    for number, (_, text) in enumerate(items):
        words = words_of(text)
        for at in range(max(1, len(words) - size + 1) if words else 0):
            owners.setdefault(tuple(words[at : at + size]), set()).add(number)
    vocabulary = {w: i for i, w in enumerate(sorted({w for ws in owners for w in ws}), 1)}
    by_length: dict[int, list[tuple[bytes, ...]]] = {}
    for window in owners:
        by_length.setdefault(len(window), []).append(window)
    phrases = {n: np.array([[vocabulary[w] for w in ws] for ws in same]) for n, same in by_length.items()}
    least = np.full(len(vocabulary) + 1, np.iinfo(np.int64).max)
    for n, numbers in phrases.items():
        np.minimum.at(least, numbers.ravel(), n)
    shared = {n: [sorted(owners[ws]) for ws in same] for n, same in by_length.items()}
    return Windows([item for item, _ in items], vocabulary, phrases, shared, least)


def _runs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], ids > 0, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _search(texts: list[list[bytes]], windows: Windows) -> dict[int, tuple[np.ndarray, set[int]]]:
    """By number of text: which of its words are hit, and the items found in it."""
    parts, homes = [], []
    for number, words in enumerate(texts):
        ids = np.fromiter(map(windows.vocabulary.get, words, repeat(0)), np.int64, len(words))
        starts, ends = _runs(ids)
        ids[ids > 0] *= windows.least[ids[ids > 0]] <= np.repeat(ends - starts, ends - starts)
        for a, b in zip(*_runs(ids)):
            parts += [ids[a:b], [0]]
            homes.append((number, a, b - a + 1))
    if not parts:
        return {}
    index = FMIndex(np.concatenate(parts))
    number, first, length = np.array(homes).T
    begins = np.cumsum(length) - length
    hits: dict[int, tuple[np.ndarray, set[int]]] = {}
    for size, phrases in windows.phrases.items():
        phrase, place = index.search(phrases)
        run = np.searchsorted(begins, place, side="right") - 1
        text, word = number[run], first[run] + place - begins[run]
        for t, p in np.unique(np.stack([text, phrase], axis=1), axis=0).tolist():
            hits.setdefault(t, (np.zeros(len(texts[t]) + 1, np.int64), set()))[1].update(windows.owners[size][p])
        order = np.argsort(text, kind="stable")
        cuts = np.flatnonzero(np.diff(text[order])) + 1
        for own in np.split(order, cuts) if len(order) else []:
            change = hits[int(text[own[0]])][0]
            np.add.at(change, word[own], 1)
            np.add.at(change, word[own] + size, -1)
    return {t: (np.cumsum(change)[:-1] > 0, items) for t, (change, items) in hits.items()}


def _cut(text: bytes, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at : places[first][0]])
        at = places[last][1]
    return b"".join([*kept, text[at:]]).decode()


def _shards(texts: Iterator[bytes | None], size: int) -> Iterator[list[bytes | None]]:
    shard, total = [], 0
    for text in texts:
        shard.append(text)
        total += len(text or b"")
        if total >= size:
            yield shard
            shard, total = [], 0
    yield shard


def _blocks(items: DataFrame, size: int) -> Iterator[list[tuple[str, bytes]]]:
    block, words = [], 0
    for item, text in items.toLocalIterator():
        block.append((item, (text or "").encode()))
        words += len(text or "") // 4
        if words >= size:
            yield block
            block, words = [], 0
    yield block


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    into: str = "hits",
    window_words: int = WINDOW_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add a column ``into`` that tells what of each text occurs in ``benchmark``.

    ``n_words`` and ``n_hit`` count its words and those inside a window that occurs,
    ``items`` lists the ids of the items found (sorted as strings), ``spans`` the first
    and last word of each passage to remove, and ``cleaned`` is the text without them,
    null if nothing was found.  An item shorter than a window is one window; null texts
    and texts without words have none.  Items without an id count as one, with an empty
    id.  A column named ``into`` is replaced.  The items
    are sent out ``block_words`` at a time, each time over all texts.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text"))
    hits = F.lit(None).cast(_HITS)
    out = docs
    for block in _blocks(items, block_words):
        windows = windows_of(block, window_words)
        out = out.withColumn(into, _scanner(spark.sparkContext.broadcast(vars(windows)))(F.col(text), hits))
        hits = F.col(into)
    return out


def _scanner(shared: Broadcast) -> Callable[[Column, Column], Column]:
    """The column function that searches texts for a block of windows and adds to what
    earlier blocks have found."""

    @F.arrow_udf(_HITS)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        windows = Windows(**shared.value)
        for texts, earlier in batches:
            results = []
            for raw in _shards(utf8(texts), _SHARD_BYTES):
                words = [words_of(t) for t in raw]
                found = _search(words, windows)
                for i, own in enumerate(words):
                    before = earlier[len(results)].as_py()
                    results.append(_result(raw[i], len(own), found.get(i), windows.items, before))
            yield pa.array(results, earlier.type)

    return scan.asNondeterministic()


def _result(text, n_words: int, found, names: list[str], earlier: dict | None) -> dict:
    if not found:
        return earlier or {"n_words": n_words, "n_hit": 0, "items": [], "spans": [], "cleaned": None}
    hit, items = found
    items = {names[i] for i in items}
    if earlier:
        items.update(earlier["items"])
        for span in earlier["spans"]:
            hit[span["first"] : span["last"] + 1] = True
    first, end = _runs(hit.astype(np.int64))
    spans = [(int(a), int(b) - 1) for a, b in zip(first, end)]
    return {
        "n_words": n_words, "n_hit": int(hit.sum()), "items": sorted(items),
        "spans": [{"first": a, "last": b} for a, b in spans], "cleaned": _cut(text, spans),
    }


def contaminated(hits: Column) -> Column:
    """Whether at least one word in ``CONTAMINATED_SHARE`` is hit."""
    return (hits["n_hit"] > 0) & (CONTAMINATED_SHARE * hits["n_hit"] >= hits["n_words"])


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Drop contaminated rows; all others stay as they are."""
    hits = free_name(docs, "hits")
    return benchmark_hits(docs, benchmark, text, hits).where(~contaminated(F.col(hits))).drop(hits)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and which items do."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, read_text_table(spark, tables_dir, "benchmark"))
    hits = F.col("hits")
    return found.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        hits["n_hit"].alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ",").cast("binary"), 256).alias("items_sha256"),
        contaminated(hits).alias("contaminated"),
    )
