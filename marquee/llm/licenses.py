"""License and copyright notices in texts, by ordered signature rules.

A signature is a regular expression over a text's words.  It runs only on texts that
hold one of its keywords, so most texts cost one look-up per word.  Signatures know
identifiers, addresses and sentences of license texts, names of licenses, and notices
that name none; a name counts together with the words that refer to it, which decide how
sure it is.  Where detections overlap, those
that lie inside a longer one of the same rank, or inside any of a higher rank, are
dropped: "licensed under the Apache License 2.0" is one detection, not three, and "GNU
Lesser General Public License 3" names no GPL.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.license_rules import LICENSE_WORDS, ORDINARY, license_marks, license_names
from marquee.llm.tables import read_text_table
from marquee.llm.words import utf8, words_of

# Notices reported wherever their words stand in a row, whatever else is found there.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Ways to refer to a license, most telling first: the words before its name, and confidence.
REFERENCES = (
    (r"(?:is |are )?(?:dual )?licen[sc]ed (?:to you )?under (?:the )?(?:terms of (?:the )?)?", 0.95),
    (r"(?:released|distributed|published|available|provided) under (?:the )?(?:terms of (?:the )?)?", 0.9),
    (r"subject to (?:the )?(?:terms (?:and conditions )?of (?:the )?)?", 0.85),
    (r"under (?:the )?(?:terms of (?:the )?)?", 0.8),
    (r"(?:see|read) (?:the )?", 0.6),
)
REFERENCE_BYTES = 100  # more than any of them takes
NAME_CONFIDENCE = 0.7  # of a name that nothing refers to
MARK_CONFIDENCE = 0.95
# Notices that name no license.
NOTICES = (
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)\d\d(?: (?:19|20)\d\d)?", 0.6),
    ("reserved", "reserved", r"(?:all|some|no) rights (?:are )?reserved", 0.6),
    ("public-domain", "domain", r"(?:in|into|to) the public domain", 0.7),
    ("proprietary", "proprietary", r"proprietary and confidential", 0.8),
    ("no-redistribution", "redistribution", r"redistribution (?:is )?(?:prohibited|not permitted)", 0.8),
)
PHRASE_CONFIDENCE = 0.5

_MARK, _NAME, _NOTICE = range(3)  # ranks
_LICENSE_WORDS = frozenset(w.encode() for w in LICENSE_WORDS)

_RESULT = (
    "struct<n_words:bigint,phrases:array<struct<label:string,first:bigint>>,"
    "detections:array<struct<label:string,first:bigint,words:bigint,confidence:double>>>"
)


@dataclass(frozen=True)
class Signature:
    """A rule; of two detections in one place the one with the lower order counts.
    Marks, names and notices have a rank each."""

    order: int
    rank: int
    label: str
    keywords: frozenset[bytes]  # words of which a text holds one
    ordinary: frozenset[bytes]  # the same for texts that also speak of a license
    pattern: re.Pattern[bytes]
    confidence: float

    def may_match(self, held: set[bytes]) -> bool:
        return not held.isdisjoint(self.keywords) or not (
            held.isdisjoint(self.ordinary) or held.isdisjoint(_LICENSE_WORDS)
        )


def _whole_words(pattern: str) -> re.Pattern[bytes]:
    return re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode())


@cache
def signatures() -> tuple[Signature, ...]:
    """All rules in order of priority."""
    rules = [(_MARK, *mark, MARK_CONFIDENCE) for mark in license_marks()]
    rules += [(_NAME, *name, NAME_CONFIDENCE) for name in license_names()]
    rules += [(_NOTICE, label, key, pattern, sure) for label, key, pattern, sure in NOTICES]
    return tuple(
        Signature(
            i, rank, label, frozenset(k.encode() for k in keys.split() if k not in ORDINARY),
            frozenset(k.encode() for k in keys.split() if k in ORDINARY), _whole_words(pattern), sure,
        )
        for i, (rank, label, keys, pattern, sure) in enumerate(rules)
    )


@cache
def _references() -> tuple[tuple[re.Pattern[bytes], float], ...]:
    return tuple((re.compile(rf"(?<![^ ])(?:{way})\Z".encode()), sure) for way, sure in REFERENCES)


def _referred(text: bytes, start: int) -> tuple[int, float]:
    """Where the reference to the name at ``start`` begins, and how sure it makes it."""
    for way, sure in _references():
        if found := way.search(text, max(0, start - REFERENCE_BYTES), start):
            return found.start(), sure
    return start, NAME_CONFIDENCE


def _within(place: tuple[int, int], others: list[tuple[int, int]]) -> bool:
    """Whether a place lies inside a longer one of ``others``, which are in order and apart."""
    at = bisect_right(others, place[0], key=lambda o: o[0])
    return bool(at) and others[at - 1] != place and others[at - 1][1] >= place[1]


def detect(text: bytes, held: set[bytes], rules: Iterable[Signature]) -> list[tuple[int, int, Signature, float]]:
    """Places ``(start, end, rule, confidence)`` in a text of words joined by blanks, without
    those that lie inside one of an earlier rule or a longer one of a rule of the same rank."""
    kept: list[tuple[int, int, Signature, float]] = []
    starts: list[int] = []
    reach: list[int] = []  # furthest end of the places kept that start here or before
    for rule in rules:
        if rule.may_match(held):
            new = []
            for found in rule.pattern.finditer(text):
                a, b = found.span()
                if not (at := bisect_right(starts, a)) or reach[at - 1] < b:
                    a, sure = _referred(text, a) if rule.rank == _NAME else (a, rule.confidence)
                    new.append((a, b, rule, sure))
            if new:
                places = [n[:2] for n in new]
                kept = [k for k in kept if k[2].rank != rule.rank or not _within(k[:2], places)]
                kept = sorted(kept + new, key=lambda k: (k[0], k[2].order))
                starts, reach = [k[0] for k in kept], list(accumulate((k[1] for k in kept), max))
    return kept


def license_notices(text: Column) -> Column:
    """``n_words`` of a text, the ``phrases`` and the ``detections`` in it, with their
    first word (counted from 0).  Null and empty texts have none."""

    @F.arrow_udf(_RESULT)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rules = signatures()
        phrases = [(label, _whole_words(p), p.encode().split()[-1]) for p, label in PHRASES.items()]
        keywords = _LICENSE_WORDS.union(*(r.keywords | r.ordinary for r in rules), (last for _, _, last in phrases))
        place = pa.struct([("label", pa.string()), ("first", pa.int64())])
        found = pa.struct(
            [("label", pa.string()), ("first", pa.int64()), ("words", pa.int64()), ("confidence", pa.float64())]
        )
        for texts in batches:
            sizes, standing, detected = [], [], []
            for raw in utf8(texts):
                words = words_of(raw)
                sizes.append(len(words))
                held = keywords.intersection(words)
                own = b" ".join(words) if held else b""
                ends = list(accumulate(len(w) + 1 for w in words)) if held else []
                standing.append(
                    [
                        {"label": label, "first": bisect_right(ends, m.start())}
                        for label, pattern, last in phrases
                        if last in held
                        for m in pattern.finditer(own)
                    ]
                )
                detected.append(
                    [
                        {"label": r.label, "first": bisect_right(ends, a), "words": own.count(b" ", a, b) + 1,
                         "confidence": sure}
                        for a, b, r, sure in (detect(own, held, rules) if held else ())
                    ]
                )
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(standing, pa.list_(place)), pa.array(detected, pa.list_(found))],
                ["n_words", "phrases", "detections"],
            )

    return scan.asNondeterministic()(text)


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document says about its license.  ``score`` is the chance that at least
    one notice is real, taking their confidences as independent."""
    docs = read_text_table(spark, tables_dir, "documents")
    scanned = docs.select("doc_id", license_notices(F.col("text")).alias("n")).select("doc_id", "n.*")
    starts = F.transform("phrases", lambda p: p["first"])
    base = F.transform("phrases", lambda p: p["label"])
    doubts = F.concat(
        F.transform("phrases", lambda p: F.lit(1 - PHRASE_CONFIDENCE)),
        F.transform("detections", lambda d: 1 - d["confidence"]),
    )

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.concat(base, F.transform("detections", lambda d: d["label"]))).alias("labels"),
        (1 - F.aggregate(doubts, F.lit(1.0).cast("double"), lambda a, d: a * d)).alias("score"),
        "detections",
    )
