"""Stretches of a text in which the same few words come again and again.

A run of period q is a stretch of words that repeats every q words, at least four times
over, and that no neighbouring word continues.  Texts are read word by word.  Each word
has earlier occurrences, at certain lags; a lag that was active at the word before grows
by one match, and a lag that ends after enough matches is a run, reported at once.

Frequent words have very many earlier occurrences, nearly all of them chance.  So an
occurrence counts only together with the words before it: for contexts of 4, 8, 16...
words, the nearest place where the whole context stood before.  Inside a run whose period
is no longer than the context, that place is exactly one period back: a nearer one would
give the run a shorter period.  Each context thus answers for periods from half its length
up to its length, a word has one lag per context at most, and no run is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.llm.words import utf8

REPEATS = 4  # times that a run's words stand one after the other
LEAST_WORDS = 6
_CONTEXT = 4
_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_FOUND = f"struct<runs:{_RUNS},collapsed:string>"


def _numbered(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair, the same for equal pairs."""
    return np.unique(left * (int(right.max()) + 1) + right, return_inverse=True)[1]


def earlier_occurrences(words: list[bytes]) -> dict[int, list[tuple[int, int]]]:
    """For words whose context stood before: the lags to its nearest place, each with the
    number of words in the context."""
    numbers: dict[bytes, int] = {}
    names = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    found: dict[int, list[tuple[int, int]]] = {}
    size = 1
    # names[i] stands for the context of the given size that begins at word i.
    while len(names) > size and 2 * size * (REPEATS - 1) <= REPEATS * len(words):
        names = _numbered(names[:-size], names[size:])
        size *= 2
        if size < _CONTEXT:
            continue
        order = np.argsort(names, kind="stable")
        again = np.flatnonzero(names[order[1:]] == names[order[:-1]])
        if not len(again):
            break  # no longer context stands twice either
        at, lag = order[again + 1], order[again + 1] - order[again]
        near = (lag <= size) & ((lag > size // 2) | (size == _CONTEXT))
        for i, p in zip((at[near] + size - 1).tolist(), lag[near].tolist()):
            found.setdefault(i, []).append((p, size))
    return found


def periodic_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period."""
    runs: list[tuple[int, int, int]] = []
    active: dict[int, int] = {}  # lag -> words in a row that equal the one so far back

    def end(lag: int, matches: int, at: int) -> None:
        if matches + lag >= max(LEAST_WORDS, REPEATS * lag):
            runs.append((at - matches - lag, matches + lag, lag))

    last = -1
    for at, lags in sorted(earlier_occurrences(words).items()):
        before, active = active, {}
        for lag, context in lags:
            active[lag] = before.pop(lag) + 1 if at == last + 1 and lag in before else context
        for lag, matches in before.items():
            end(lag, matches, last + 1)
        last = at
    for lag, matches in active.items():
        end(lag, matches, last + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, of each run only its first period."""
    kept, at = [], 0
    for begin, stop in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:begin]
        at = max(at, stop)
    return b" ".join(kept + words[at:])


def runs_of_words(text: Column) -> Column:
    """A struct of a text's ``runs``, an array of ``(start, length, period)`` in words by
    start and period, and the text ``collapsed``: its words joined by single blanks,
    without those that only repeat what a run began with.

    Words end at ASCII white space; letter case counts.  Null, empty and blank texts have
    no runs and collapse to an empty text.
    """

    @F.arrow_udf(_FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            starts, lengths, periods, sizes, collapsed = [], [], [], [0], []
            for text in utf8(texts):
                words = (text or b"").split()
                runs = periodic_runs(words)
                for column, values in zip((starts, lengths, periods), zip(*runs)):
                    column += values
                sizes.append(len(starts))
                collapsed.append(_collapsed(words, runs))
            units = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (starts, lengths, periods)], ["start", "length", "period"])
            runs = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), units)
            yield pa.StructArray.from_arrays([runs, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return find.asNondeterministic()(text)  # so that no plan runs it twice


def strongest_run(runs: Column) -> Column:
    """The run that repeats most often for its period; of equals the first; else null."""
    nothing = F.lit(None).cast(_RUNS[6:-1])
    return F.aggregate(
        runs,
        nothing,
        lambda best, run: F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best),
    )
