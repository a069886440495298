"""Recompression: texts as short sequences of symbols that equal passages have in common.

First every run of one repeated word becomes a symbol, then round after round neighbouring symbols
are joined wherever the left one falls in one half of all names and the right one in the other. A
symbol is named by a hash of what it is made of, so each Spark task gives the same passage the same
names without asking the others.

At its edges a passage may be joined with its surroundings, but further in its symbols depend on its
own words only. For each symbol the range of words that decided on it is kept; a window of words that
contains the whole range has this symbol wherever it occurs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reviewlens.llm.common import mix
from reviewlens.llm.word_hashes import run_hashes

ROUNDS = 4


class Symbols(NamedTuple):
    """Names and lengths of the symbols, and the words ``low`` to ``high`` that decided on it."""

    names: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


def compress(words: np.ndarray, first: np.ndarray, rounds: int = ROUNDS) -> Symbols:
    """Symbols of texts whose words stand one after another; text i starts at word ``first[i]``.

    What the edge of a text decides counts as decided by a word beyond it.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    length = np.diff(np.append(start, len(words)))
    names = np.where(length > 1, mix(words[start] + length.astype(np.uint64)), words[start])
    text, low, high = text[start], start - 1, start + length + 1
    for k in range(rounds):
        right = (mix(names + np.uint64(k)) >> np.uint64(63)).astype(bool)
        beside = text[1:] == text[:-1]
        joined = np.append(~right[:-1] & right[1:] & beside, False)  # with the next symbol
        taken = np.append(False, joined[:-1])  # by the symbol before
        # Left alone because of a neighbour, or of the text's edge.
        low_before = np.where(np.append(False, beside), np.append(0, low[:-1]), first[text] - 1)
        high_after = np.where(np.append(beside, False), np.append(high[1:], 0), first[text + 1] + 1)
        low = np.where(right & ~taken, low_before, low)
        alone = ~right & ~joined
        high_next = np.append(high[1:], 0)
        high = np.where(alone, high_after, np.where(joined, high_next, high))
        pairs = np.flatnonzero(joined)
        names[pairs] = mix(names[pairs] * np.uint64(0xA0761D6478BD642F) + names[pairs + 1])
        length[pairs] += length[pairs + 1]
        left = ~taken
        names, text, length, low, high = (x[left] for x in (names, text, length, low, high))
    return Symbols(names, length, low, high)


def window_starts(first: np.ndarray, window: int) -> np.ndarray:
    """The first words of all windows that lie within one text."""
    counts = np.maximum(np.diff(first) - window + 1, 0)
    return np.repeat(first[:-1] - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())


def window_anchors(words: np.ndarray, symbols: Symbols, starts: np.ndarray, window: int) -> np.ndarray:
    """Name of the symbol that stands for each window: the longest of those that the
    window decides on alone, then the one whose hash is largest. Equal windows have equal anchors. A
    window that holds no such symbol is its own anchor."""
    rank = (np.minimum(symbols.length, 255).astype(np.uint64) << np.uint64(56)) | (mix(symbols.names) >> np.uint64(8))
    # Both ends of the ranges rise, so the symbols of a window are neighbours: from a up to b.
    a = np.searchsorted(symbols.low, starts)
    b = np.searchsorted(symbols.high, starts + window, "right")
    own = run_hashes(words, window)
    names = own[starts] if len(starts) else own[:0]
    best = np.arange(len(rank))  # the best of the next ``width`` symbols
    width = 1
    while (of_width := np.flatnonzero((b - a >= width) & (b - a < 2 * width))).size or (b - a >= 2 * width).any():
        one, other = best[a[of_width]], best[b[of_width] - width]
        names[of_width] = symbols.names[np.where(rank[other] > rank[one], other, one)]
        later = best[np.minimum(np.arange(len(best)) + width, len(best) - 1)]
        best = np.where(rank[later] > rank[best], later, best)
        width *= 2
    return names
