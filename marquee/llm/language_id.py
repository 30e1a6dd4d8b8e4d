"""Language identification by unigram pieces, summed over all segmentations.

A language gives each piece of a published vocabulary a probability.  A word's
probability, with the blank before it, is the sum over every way to cut it into pieces,
found by a forward pass over its bytes, and a text's is the product over its words.  The
pieces' probabilities are their expected shares in the language's training texts, taken
over all segmentations as well, with pieces of equal weight to begin with.

Many words take each step of a pass together, so a pass over them is array work.  All
sums are logarithms, so words of any length and rare pieces stay in range.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.byte_pairs import read_ranks
from marquee.llm.tables import free_name, read_text_table
from marquee.llm.words import utf8, words_of

PIECE_FILE = "byte_bpe_multi_50k.tiktoken"
UNKNOWN = "und"

_PIECE_WEIGHT = np.log(1e-3)  # before anything is learned: fewer pieces are likelier
_SMOOTHING = 0.1
_SLICE_BYTES = 1_000_000  # of texts taken apart at a time
_STRETCH = 1 << 16  # bytes of words segmented at a time
_REMEMBERED = 12_000_000  # bytes of words whose counts or scores a task holds
_WORD_COST = 80  # bytes that holding a word takes beside its own
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


class Pieces:
    """A vocabulary as a tree of prefixes.

    Nodes are numbered by the length of their prefix and then by its bytes, so the edges,
    written as a parent's number and a byte, ascend with the numbers of their children.
    """

    def __init__(self, pieces: Iterable[bytes]):
        names = list(pieces)
        prefixes = sorted({p[:n] for p in names for n in range(1, len(p) + 1)}, key=lambda p: (len(p), p))
        node = {b"": 0} | {prefix: i for i, prefix in enumerate(prefixes, 1)}
        self.edges = np.array([node[p[:-1]] << 8 | p[-1] for p in prefixes], np.int64)
        self.piece = np.full(len(node), -1)
        self.piece[[node[p] for p in names]] = range(len(names))
        self.longest = max(map(len, names))
        self.size = len(names)

    def matches(self, text: np.ndarray, room: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Starts, length and numbers of the pieces in ``text``, shortest first; a piece at a
        byte is no longer than the ``room`` there."""
        at, node = np.arange(len(text)), np.zeros(len(text), np.int64)
        for n in range(self.longest):
            fits = room[at] > n
            at, node = at[fits], node[fits]
            edge = node << 8 | text[at + n]
            child = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            known = self.edges[child] == edge
            at, node = at[known], child[known] + 1
            piece = self.piece[node]
            yield at[piece >= 0], n + 1, piece[piece >= 0]


class Segmentations:
    """All ways to cut words into pieces.  A word of n bytes has n + 1 places to cut."""

    def __init__(self, words: list[bytes], pieces: Pieces):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.last = np.cumsum(lengths + 1) - 1  # the place after each word
        self.owner = np.repeat(np.arange(len(words)), lengths + 1)
        self.done = np.arange(len(self.owner)) - (self.last - lengths)[self.owner]  # bytes before a place
        self.left = lengths[self.owner] - self.done
        places = np.flatnonzero(self.left)
        found = list(pieces.matches(np.frombuffer(b"".join(words), np.uint8), self.left[places]))
        self.start = places[np.concatenate([at for at, _, _ in found])]
        self.end = self.start + np.repeat([n for _, n, _ in found], [len(at) for at, _, _ in found])
        self.piece = np.concatenate([piece for _, _, piece in found])

    def _sums(self, weights: np.ndarray, source: np.ndarray, target: np.ndarray, steps: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Summed weight of all ways to each place, a column per column of ``weights``, from
        places that are fewer ``steps`` away; those of the first places may be ``known``."""
        sums = np.zeros((len(self.owner), weights.shape[1]))
        sums[: len(known)] = known
        order = np.argsort(steps[target] * len(sums) + target)
        order = order[target[order] >= len(known)]
        source, target, piece = source[order], target[order], self.piece[order]
        groups = np.flatnonzero(np.diff(target, prepend=-1))
        bounds = np.append(groups, len(target))
        turns = np.flatnonzero(np.diff(steps[target[groups]], prepend=-1))
        for first, last in zip(turns, np.append(turns[1:], len(groups))):
            a, b = bounds[first], bounds[last]
            ways = sums[source[a:b]] + weights[piece[a:b]]
            sums[target[groups[first:last]]] = np.logaddexp.reduceat(ways, groups[first:last] - a, axis=0)
        return sums

    def forward(self, weights: np.ndarray, known: np.ndarray | None = None) -> np.ndarray:
        """Log of the summed weight of all segmentations of what stands before each place."""
        nothing = np.zeros((0, weights.shape[1]))
        return self._sums(weights, self.start, self.end, self.done, nothing if known is None else known)

    def expected(self, counts: np.ndarray, n_pieces: int) -> np.ndarray:
        """Expected uses of each piece, words weighted by ``counts`` (a column each)."""
        weights = np.full((n_pieces, 1), _PIECE_WEIGHT)
        before = self.forward(weights)[:, 0]
        after = self._sums(weights, self.end, self.start, self.left, np.zeros((0, 1)))[:, 0]
        word = self.owner[self.start]
        share = np.exp(before[self.start] + _PIECE_WEIGHT + after[self.end] - before[self.last][word])
        return np.stack([np.bincount(self.piece, share * own[word], n_pieces) for own in counts.T], axis=1)


def spelled_words(text: bytes | None) -> list[bytes]:
    """The words of a text that are not plain numbers, each after a blank."""
    return [b" " + w for w in words_of(text) if not w.isdigit()]


def _slices(rows: Iterable[tuple], size: int) -> Iterator[list[tuple]]:
    """Rows in parts of about ``size`` bytes, by the length of their first column's texts."""
    part, held = [], 0
    for row in rows:
        part.append(row)
        held += len(row[0] or b"")
        if held >= size:
            yield part
            part, held = [], 0
    yield part


def _held(words: Iterable[bytes]) -> int:
    return sum(len(w) + _WORD_COST for w in words)


def expected_uses(counters: list[Counter], pieces: Pieces) -> np.ndarray:
    """Expected uses of each piece (row) in counted words, a column per counter.  Words of
    more than 65,536 bytes are taken in stretches here, but not where texts are scored."""
    uses = np.zeros((pieces.size, len(counters)))
    stretches = ((w[at : at + _STRETCH], w) for w in set().union(*counters) for at in range(0, len(w), _STRETCH))
    for part in _slices(stretches, _STRETCH):
        if part:
            counts = np.array([[c[w] for c in counters] for _, w in part], float)
            uses += Segmentations([s for s, _ in part], pieces).expected(counts, pieces.size)
    return uses


def learn_pieces(texts: DataFrame, pieces: Pieces) -> tuple[list[str], np.ndarray]:
    """Languages in the rows ``(text, lang)``, and the log probability of each piece (row)
    in each of them (column).  All rows count; only sums leave the tasks."""
    languages = sorted(r[0] for r in texts.select("lang").distinct().collect())
    shared = texts.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, column = shared.value, {lang: i for i, lang in enumerate(languages)}
        uses = np.zeros((pieces.size, len(languages)))
        counters = [Counter() for _ in languages]
        for batch in batches:
            for part in _slices(zip(utf8(batch["text"]), batch["lang"].to_pylist()), _SLICE_BYTES):
                for text, lang in part:
                    counters[column[lang]].update(spelled_words(text))
                if sum(map(_held, counters)) > _REMEMBERED:
                    uses += expected_uses(counters, pieces)
                    counters = [Counter() for _ in languages]
        uses += expected_uses(counters, pieces)
        used = np.flatnonzero(uses.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(uses[used, i]) for i in range(len(languages)))],
            ["piece", *(f"u{i}" for i in range(len(languages)))],
        )

    columns = [f"u{i}" for i in range(len(languages))]
    counted = texts.mapInArrow(count, ", ".join(["piece long", *(f"{c} double" for c in columns)]))
    uses = np.full((pieces.size, len(languages)), _SMOOTHING)
    for row in counted.groupBy("piece").agg(*[F.sum(c) for c in columns]).toLocalIterator() if languages else ():
        uses[row[0]] += row[1:]
    return languages, np.log(uses / uses.sum(axis=0))


def word_scores(words: list[bytes], pieces: Pieces, weights: np.ndarray) -> np.ndarray:
    """Log probability of each word (row), a column per column of ``weights``.

    A long word is passed over in stretches.  Each begins with the places from which a piece
    may still reach beyond the last one, whose sums are known."""
    scores = np.zeros((len(words), weights.shape[1]))
    for part in _slices(((w, i) for i, w in enumerate(words) if len(w) <= _STRETCH), _STRETCH):
        if part:
            own = Segmentations([w for w, _ in part], pieces)
            scores[[i for _, i in part]] = own.forward(weights)[own.last]
    for i, word in enumerate(words):
        if len(word) > _STRETCH:
            at, sums = 0, Segmentations([word[:_STRETCH]], pieces).forward(weights)
            while at + _STRETCH < len(word):
                at += _STRETCH + 1 - pieces.longest
                sums = Segmentations([word[at : at + _STRETCH]], pieces).forward(weights, sums[-pieces.longest :])
            scores[i] = sums[-1]
    return scores


class _WordScores:
    """Log probabilities of the words seen so far, a column per language."""

    def __init__(self, pieces: Pieces, weights: np.ndarray):
        self.pieces, self.weights = pieces, weights
        self.forget()

    def forget(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.scores = np.zeros((0, self.weights.shape[1]))
        self.held = 0

    def learn(self, words: set[bytes]) -> None:
        if self.held > _REMEMBERED:
            self.forget()
        new = list(words.difference(self.rows))
        self.rows |= zip(new, range(len(self.scores), len(self.scores) + len(new)))
        self.scores = np.concatenate([self.scores, word_scores(new, self.pieces, self.weights)])
        self.held += _held(new)

    def of(self, words: list[bytes]) -> np.ndarray:
        return self.scores[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(axis=0)


def has_letter(text: bytes | None) -> bool:
    return bool(text) and (bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode(errors="replace"))))


def _predictor(shared: Broadcast):
    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, pieces, weights = shared.value
        scores = _WordScores(pieces, weights)
        for texts in batches:
            names, sure = [], []
            for part in _slices(((t,) for t in utf8(texts)), _SLICE_BYTES):
                words = [spelled_words(t) if has_letter(t) else [] for (t,) in part]
                if languages:
                    scores.learn(set().union(*words))
                for own in words:
                    if own and languages:
                        logs = scores.of(own)
                        best = int(logs.argmax())
                        names.append(languages[best])
                        sure.append(float(1 / np.exp(logs - logs[best]).sum()))
                    else:
                        names.append(UNKNOWN)
                        sure.append(0.0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(sure, pa.float64())], ["lang", "score"])

    return predict.asNondeterministic()


def identify_languages(
    docs: DataFrame, training: DataFrame, pieces: Iterable[bytes], text: str = "text", into: str = "language"
) -> DataFrame:
    """Add ``into`` (``lang``, ``score``) to every row, by the languages of ``training``.

    ``training`` has the columns ``text`` and ``lang``; rows without a language are left
    out.  ``score`` is the chance of the predicted language if all are equally common.
    Texts that are null or have no letter are ``und`` with score 0, as is every text if
    nothing could be learned; between equal languages the first name wins.  The
    vocabulary ``pieces`` must hold every single byte.  A column named ``into`` is
    replaced.
    """
    vocabulary = Pieces(pieces)
    languages, weights = learn_pieces(training.select("text", "lang").where("lang is not null"), vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((languages, vocabulary, weights))
    return docs.withColumn(into, _predictor(shared)(F.col(text)))


def document_languages(spark: SparkSession, tables_dir: str, pieces: Iterable[bytes] | None = None) -> DataFrame:
    """The language of every document.  One document in four, chosen by the checksum of
    its id, is held out of training."""
    pieces = pieces or read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
    docs = read_text_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    training = docs.where(~F.coalesce(held_out, F.lit(False)))
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    found = free_name(rows, "language")
    out = identify_languages(rows, training, pieces, into=found)
    return out.select("doc_id", "held_out", F.col(found)["lang"].alias("lang_pred"), F.col(found)["score"].alias("score"))
