"""Byte-level BPE encoding and decoding with the ranks of a published vocabulary.

A text splits into pieces, and within a piece the neighbouring byte strings whose
join has the lowest rank merge first, until no join is in the vocabulary.  The merges
are folded over the distinct words of a task, all words together, and remembered;
decoding joins the byte strings of the ids.  The work stays in the tasks that read the texts: nothing is
shuffled, and the vocabulary is the only thing sent to them.
"""

from __future__ import annotations

import base64
import gc
import heapq
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read_text_table

RANK_FILE = "byte_bpe_50k.tiktoken"

_SPACE = r"\t-\r \x85\xa0  -     　"
# Texts split first at white space (a blank stays with the word after it), then each
# word, which repeats often, into contractions, letters, numbers and the rest.
_WORDS = rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+|\s+"

REMEMBERED_WORDS = 150_000  # per task; the memory is emptied when full
LONGEST_REMEMBERED = 64
_SLICE_CHARACTERS = 1_000_000  # texts whose new words are folded together
_NO_JOIN = np.iinfo(np.int64).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks, from lines of base64 text and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def default_ranks() -> dict[bytes, int]:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece.  The heap holds joins by rank, then place; joins whose parts
    have changed since are passed over, so a piece of n bytes takes n log n steps."""
    if piece in ranks:
        return [ranks[piece]]
    end = len(piece)
    after = list(range(1, end + 1))  # start of a part -> start of the next one
    before = list(range(-1, end - 1))
    joins: list[tuple[int, int, int]] = []

    def offer(left: int) -> None:
        right = after[left]
        if right < end:
            rank = ranks.get(piece[left : after[right]])
            if rank is not None:
                heapq.heappush(joins, (rank, left, after[right]))

    for left in range(end - 1):
        offer(left)
    gone = bytearray(end)
    while joins:
        _, left, stop = heapq.heappop(joins)
        right = after[left]
        if gone[left] or right >= end or after[right] != stop:
            continue
        gone[right] = 1
        after[left] = stop
        if stop < end:
            before[stop] = left
        offer(left)
        if before[left] >= 0:
            offer(before[left])
    ids, at = [], 0
    while at < end:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


def join_arrays(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted pairs of ids that join, what each pair makes, and the id of each byte."""
    joins = [
        (ranks[piece[:cut]] << 32 | ranks[piece[cut:]], rank)
        for piece, rank in ranks.items()
        for cut in range(1, len(piece))
        if piece[:cut] in ranks and piece[cut:] in ranks
    ]
    pairs, joined = np.array(sorted(joins), np.int64).reshape(-1, 2).T.copy()
    return pairs, joined, np.array([ranks[bytes([i])] for i in range(256)], np.int64)


class Merges:
    """The vocabulary's joins as sorted arrays: which two ids make which one."""

    def __init__(self, pairs: np.ndarray, joined: np.ndarray, single: np.ndarray):
        self.pairs, self.joined, self.bytes = pairs, joined, single

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each join, ``_NO_JOIN`` where the vocabulary lacks it."""
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == pairs, self.joined[at], _NO_JOIN)

    def fold(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of pieces that all have the same length.

        In each step every piece merges its best join, the leftmost of equals, and so
        loses one part; pieces without a join are done.
        """
        done = [b""] * len(pieces)
        rows = np.arange(len(pieces))
        ids = self.bytes[np.frombuffer(b"".join(pieces), np.uint8).reshape(len(pieces), -1)]
        ranks = self.ranks_of(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), _NO_JOIN)
            ended = best == _NO_JOIN
            packed, width = ids[ended].astype("<u4").tobytes(), 4 * ids.shape[1]
            for i, row in enumerate(rows[ended].tolist()):
                done[row] = packed[i * width : (i + 1) * width]
            rows, ids, ranks, at, best = (x[~ended] for x in (rows, ids, ranks, at, best))
            if not len(rows):
                break
            every, columns = np.arange(len(rows)), np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
            ids[every, at] = best
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= at[:, None]), axis=1)
            for left in (at - 1, at):
                near = (left >= 0) & (left < ids.shape[1] - 1)
                row, left = every[near], left[near]
                ranks[row, left] = self.ranks_of(ids[row, left], ids[row, left + 1])
        return done


class _WordIds(dict):
    """Packed ids of the words seen so far."""

    def __init__(self, ranks: dict[bytes, int], merges: Merges):
        super().__init__()
        self.ranks, self.merges = ranks, merges
        self.pieces = regex.compile(_PIECES)

    def learn(self, words: set[str]) -> None:
        """Fold the merges of all new words together, one length of piece at a time."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        new = words.difference(self)
        split = {w: self.pieces.findall(w) for w in new if not (w[1:].isalpha() and (w[0] == " " or w[0].isalpha()))}
        by_length: dict[int, dict[bytes, str]] = {}
        for piece in new.difference(split).union(*split.values()).difference(self):
            packed = piece.encode()
            if packed in self.ranks:
                self[piece] = self.ranks[packed].to_bytes(4, "little")
            elif len(packed) > LONGEST_REMEMBERED:
                self[piece] = np.array(merged(packed, self.ranks), "<u4").tobytes()
            else:
                by_length.setdefault(len(packed), {})[packed] = piece
        for pieces in by_length.values():
            self |= zip(pieces.values(), self.merges.fold(list(pieces)))
        self |= {word: b"".join(map(self.__getitem__, pieces)) for word, pieces in split.items()}


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= _SLICE_CHARACTERS:
            yield part
            part, size = [], 0
    yield part


def _encoded(batches: Iterator[pa.Array], ranks: dict[bytes, int], merges: tuple) -> Iterator[pa.Array]:
    find, ids = re.compile(_WORDS).findall, _WordIds(ranks, Merges(*merges))
    # Words and ids make no cycles; looking for some would take a third of the time.
    gc.disable()
    for texts in batches:
        for part in _slices(texts):
            words = [find(text) for text in part]
            ids.learn(set().union(*words))
            yield pa.array([b"".join(map(ids.__getitem__, own)) for own in words], pa.binary())
        yield None  # the batch ends
    gc.enable()


def _decoded(packed: pa.Array, pieces: dict[int, bytes]) -> pa.Array:
    each = (np.frombuffer(p.as_buffer(), "<u4").tolist() if p.is_valid else None for p in packed)
    return pa.array((None if ids is None else b"".join(map(pieces.__getitem__, ids)) for ids in each), pa.binary())


def byte_pair_encoder(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A column function from texts to ``ids`` and the bytes that these decode to again,
    ``decoded``, in one struct.

    Ids are packed as little-endian unsigned 32-bit integers in one binary value;
    ``numpy.frombuffer(ids, "<u4")`` reads them.  A null text encodes like an empty
    one, to no ids.  Strings of special tokens are ordinary text.
    """
    shared = spark.sparkContext.broadcast((ranks, join_arrays(ranks)))

    @F.arrow_udf("struct<ids:binary,decoded:binary>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, parts = {rank: piece for piece, rank in shared.value[0].items()}, []
        for ids in _encoded(batches, *shared.value):
            if ids is None:
                yield pa.concat_arrays(parts)
                parts = []
            else:
                parts.append(pa.StructArray.from_arrays([ids, _decoded(ids, pieces)], ["ids", "decoded"]))

    return encode.asNondeterministic()  # so that no plan runs it twice


def byte_pair_decoder(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A column function from packed ids to the bytes they stand for; null to null."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = {rank: piece for piece, rank in shared.value.items()}
        for packed in batches:
            yield _decoded(packed, pieces)

    return decode.asNondeterministic()


def token_digests(spark: SparkSession, tables_dir: str, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of both show that the round
    trip keeps each text."""
    ranks = ranks or default_ranks()
    docs = read_text_table(spark, tables_dir, "documents")
    coded = docs.select("doc_id", byte_pair_encoder(spark, ranks)("text").alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
