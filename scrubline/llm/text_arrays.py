"""Words and sentences of many texts at once, as numpy arrays over their UTF-8 bytes.

Texts of an Arrow batch lie one after another in one buffer. Working on that
buffer in slices of half a megabyte keeps memory small and needs no Python
object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_random = np.random.default_rng(20240229)
#: A 64-bit code for each byte value.
BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: First two UTF-8 bytes of characters that are written without spaces between words:
#: Myanmar, Thai and Lao, Tibetan, Khmer, Chinese and Japanese with their wide punctuation.
UNSPACED = np.zeros(1 << 16, bool)
for _low, _high in ((0xE180, 0xE182), (0xE0B8, 0xE0BF), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xEFBC, 0xEFBD), (0xF0A0, 0xF0B3)):
    UNSPACED[_low : _high + 1] = True
#: The wide forms of ``.``, ``!`` and ``?``.
WIDE_STOPS = np.array([0xE38082, 0xEFBC81, 0xEFBC9F])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins and the last ends; NULL is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), bounds


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts ``first..last`` of about ``size`` bytes, with their bytes and bounds; a long text stays whole."""
    data, bounds = buffers(column)
    first, n = 0, len(column)
    while first < n:
        last = max(int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1, first + 1)
        yield first, last, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``codes[start:end]`` for each range, from one running polynomial sum."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(BASE, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(INVERSE, len(codes) + 1)[starts] + (ends - starts).astype(np.uint64))


@dataclass(frozen=True)
class Words:
    """Where words start and end, the text each is in, and their hashes."""

    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    hashes: np.ndarray


def words_of(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Runs of bytes other than ASCII white space, compared without regard to the case of A-Z."""
    edge = np.ones(len(data) + 1, bool)
    edge[:-1] = WHITE[data]
    inside = ~edge
    first = inside.copy()
    first[1:] &= edge[:-1]
    last = inside[:-1] & edge[1:]
    begins = bounds[:-1][bounds[:-1] < len(data)]
    first[begins] |= inside[begins]
    before = begins[begins > 0] - 1
    last[before] |= inside[before]
    starts, ends = np.flatnonzero(first[: len(data)]), np.flatnonzero(last) + 1
    hashes = range_hashes(BYTE_CODES[LOWER[data]], starts, ends)
    return Words(starts, ends, np.searchsorted(bounds, starts, side="right") - 1, hashes)


def split_unspaced(data: np.ndarray, words: Words) -> tuple[Words, np.ndarray, np.ndarray]:
    """``words`` with each character of a script without spaces apart; which those are, and which of them end a sentence."""
    at = np.zeros(0, np.int64)
    if len(data) and data.max() >= 0xE0:
        at = np.flatnonzero(UNSPACED[data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]])
    if not len(at):
        none = np.zeros(len(words.starts), bool)
        return words, none, none
    after = at + np.where(data[at] >= 0xF0, 4, 3)
    after = after[after < words.ends[np.searchsorted(words.starts, at, side="right") - 1]]
    starts = np.unique(np.concatenate([words.starts, at, after]))
    owners = np.searchsorted(words.starts, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), words.ends[owners])
    alone, stops = np.zeros((2, len(starts)), bool)
    places = np.searchsorted(starts, at)
    alone[places] = True
    stops[places] = np.isin(data[at].astype(np.int64) << 16 | data[at + 1].astype(np.int64) << 8 | data[at + 2], WIDE_STOPS)
    hashes = range_hashes(BYTE_CODES[LOWER[data]], starts, ends)
    return Words(starts, ends, words.texts[owners], hashes), alone, stops


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words; a shorter text's words are one run."""
    words = words_of(data, bounds)
    firsts = np.searchsorted(words.texts, np.arange(len(bounds)))
    n = len(words.hashes)
    runs = np.zeros(n, np.uint64)
    padded = np.append(words.hashes, np.zeros(size, np.uint64))
    for k in range(size):
        runs = runs * np.uint64(BASE) + padded[k : k + n]
    runs = mix(runs)
    sets = []
    for first, last in zip(firsts[:-1], firsts[1:], strict=True):
        if last - first >= size:
            sets.append(np.unique(runs[first : last - size + 1]))
        elif last > first:
            value = np.uint64(last - first)
            with np.errstate(over="ignore"):
                for word in words.hashes[first:last]:
                    value = value * np.uint64(BASE) + word
            sets.append(mix(np.array([value])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


@dataclass(frozen=True)
class Sentences:
    """Where sentences start (each reaches to the next start in its text), their texts, lengths in half words and hashes."""

    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    half_words: np.ndarray
    hashes: np.ndarray


def cuts_by_words(hashes: np.ndarray, opens: np.ndarray, most_words: int) -> np.ndarray:
    """Where to cut sentences of more than ``most_words`` words, so that no part is longer.

    Of any ``most_words`` neighbouring places in a sentence, the one whose two words
    hash lowest is a cut. So a passage is cut alike whatever stands before it.
    """
    cuts = np.zeros(len(hashes), bool)
    n = len(hashes) - most_words + 1
    if n < 1:
        return cuts
    pairs = hashes.copy()
    pairs[1:] += hashes[:-1] * np.uint64(BASE)
    pairs = mix(pairs)
    sentences = np.cumsum(opens)
    # A window of places lies inside a sentence if none of them opens one.
    inside = np.flatnonzero(~opens[:n] & (sentences[:n] == sentences[most_words - 1 :]))
    lowest, at = pairs[inside], inside.copy()
    for k in range(1, most_words):
        value = pairs[inside + k]
        lower = value <= lowest
        lowest[lower] = value[lower]
        at[lower] = inside[lower] + k
    cuts[at] = True
    return cuts


def sentences_of(data: np.ndarray, bounds: np.ndarray, most_words: int = 16, exact: bool = False) -> Sentences:
    """Cut texts after ``.``, ``!``, ``?`` and line breaks, and sentences of more than ``most_words`` words into parts.

    Hashes compare the words only, and the words choose where long sentences are cut. Each character of a
    script without spaces is a word there, of half the length. If ``exact``, hashes compare every byte up to
    the next sentence, and long sentences are cut after every ``most_words`` words.
    """
    words = words_of(data, bounds)
    alone = stops = np.zeros(len(words.starts), bool)
    if not exact:
        words, alone, stops = split_unspaced(data, words)
    n = len(words.starts)
    if not n:
        none = np.zeros(0, np.int64)
        return Sentences(none, none, none, none, np.zeros(0, np.uint64))
    lines = np.cumsum(data == 10)
    stop = np.isin(data[words.ends - 1], np.frombuffer(b".!?", np.uint8)) | stops
    opens = np.ones(n, bool)
    opens[1:] = stop[:-1] | (lines[words.starts[1:]] > lines[words.ends[:-1] - 1]) | (words.texts[1:] != words.texts[:-1])
    if exact:
        at = np.arange(n)
        opens |= (at - np.maximum.accumulate(np.where(opens, at, 0))) % most_words == 0
    else:
        opens |= cuts_by_words(words.hashes, opens, most_words)
    firsts = np.flatnonzero(opens)
    lasts = np.append(firsts[1:], n)
    texts = words.texts[firsts]
    starts = words.starts[firsts].copy()
    leading = np.ones(len(firsts), bool)
    leading[1:] = texts[1:] != texts[:-1]
    starts[leading] = bounds[texts[leading]]
    ends = np.append(starts[1:], 0)
    trailing = np.append(leading[1:], True)
    ends[trailing] = bounds[texts[trailing] + 1]
    hashes = range_hashes(BYTE_CODES[data], starts, ends) if exact else range_hashes(words.hashes, firsts, lasts)
    return Sentences(starts, ends, texts, np.add.reduceat(np.where(alone, 1, 2), firsts), hashes)
