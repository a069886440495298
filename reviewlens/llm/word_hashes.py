"""Words of many texts at once as 64-bit hashes, computed on the bytes of an Arrow batch."""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reviewlens.llm.common import mix

#: Bytes hashed at a time: so few that the steps in between stay in a processor's cache.
CHUNK = 1 << 16
BASE = np.uint64(0xD1342543DE82EF95)
INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))
IS_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
#: The same for A-Z as for a-z.
CASELESS = VALUES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


class Words(NamedTuple):
    """``hashes``, ``starts`` and ``ends`` (bytes in ``data``) of all words; text i has the words from
    ``first[i]`` up to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray


@functools.lru_cache(maxsize=4)
def powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def split_words(texts: pa.Array, ignore_case: bool = False) -> Words:
    """Words are runs of anything but ASCII white space. A null text has none."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    inside = np.zeros(len(data) + 2, bool)  # a place before the first byte and one after the last
    inside[1:-1] = IS_WORD[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    hashes = np.empty(len(starts), np.uint64)
    values = CASELESS if ignore_case else VALUES
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + CHUNK, "right")))
        low, high = int(starts[at]), int(ends[to - 1])
        count = max(CHUNK, 1 << (high - low).bit_length())
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * powers(int(BASE), count)[:high - low], out=sums[1:])
        own = starts[at:to] - low
        hashes[at:to] = (sums[ends[at:to] - low] - sums[own]) * powers(int(INVERSE), count)[own]
        at = to
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, bounds), data)


def run_hashes(hashes: np.ndarray, length: int, seed: int = 0x8CB92BA72F3D8DD7) -> np.ndarray:
    """A hash for each run of ``length`` neighbours; element i is the run that starts at i."""
    count = max(0, len(hashes) - length + 1)
    out = np.full(count, length, np.uint64)
    for k in range(length):
        out = out * np.uint64(seed) + hashes[k:k + count]
    return mix(out)
