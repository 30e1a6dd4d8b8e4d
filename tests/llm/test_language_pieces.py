"""Sums over segmentations, against listing every segmentation of made-up words."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from marquee.llm import language_id
from marquee.llm.language_id import Pieces, Segmentations, expected_uses, word_scores

VOCABULARY = [bytes([i]) for i in range(256)] + [b" a", b"ab", b"abc", b" abcabcabc", b"bca", "é".encode(), b"cab"]
WORDS = [b" a", b" abcabcabcab", b" xyz", b" caf\xc3\xa9", b" bcabca", b"b"]


def segmentations(word):
    if not word:
        return [[]]
    return [[p, *rest] for p in VOCABULARY if word.startswith(p) for rest in segmentations(word[len(p) :])]


@pytest.fixture(scope="module")
def weights():
    return np.log(np.random.default_rng(2).dirichlet(np.ones(len(VOCABULARY)), 3).T)


def test_a_words_score_sums_every_segmentation(weights):
    number = {p: i for i, p in enumerate(VOCABULARY)}
    scores = word_scores(WORDS, Pieces(VOCABULARY), weights)
    for word, found in zip(WORDS, scores):
        ways = [np.exp(sum(weights[number[p]] for p in way)) for way in segmentations(word)]
        assert np.allclose(found, np.log(sum(ways)))


def test_expected_uses_weigh_every_segmentation():
    counters = [Counter({w: i + 1 for i, w in enumerate(WORDS)}), Counter(WORDS[:2])]
    found = expected_uses(counters, Pieces(VOCABULARY))
    for column, counts in enumerate(counters):
        wanted = Counter()
        for word, count in counts.items():
            ways = segmentations(word)
            chances = np.array([1e-3 ** len(way) for way in ways])
            for way, chance in zip(ways, chances / chances.sum()):
                for piece in way:
                    wanted[piece] += count * chance
        assert np.allclose(found[:, column], [wanted[p] for p in VOCABULARY])


def test_long_words_score_alike_in_stretches(weights, monkeypatch):
    pieces = Pieces(VOCABULARY)
    words = [b" " + b"abcabcabcxbca" * n for n in (1, 3, 40)]
    whole = word_scores(words, pieces, weights)
    monkeypatch.setattr(language_id, "_STRETCH", 17)
    assert np.allclose(word_scores(words, pieces, weights), whole)
    assert np.isfinite(word_scores([b" " + b"q" * 9000], pieces, weights)).all()
    assert word_scores([], pieces, weights).shape == (0, 3)
