"""Sets of hashed word shingles, computed for a whole Arrow column at once.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
A 64-bit hash stands for each run of ``width`` words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PIECE_BYTES = 8_000_000
_WORDS_BYTES = 1_000_000
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_EXACT_LETTER = np.random.default_rng(20240229).integers(1, 2**64, 256, np.uint64)
_LETTER = _EXACT_LETTER.copy()
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base ** 2, ... modulo 2 ** 64; the longest list so far is kept."""
    if len(_POWERS.get(base, ())) < n:
        steps = np.full(2 * n, base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][:n]


def _letter_sums(data: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """For every place in ``data``, the sum of all letters before it, each times its power of the base."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * _powers(_BASE, len(data)), out=sums[1:])
    return sums


def _word_hashes(data: np.ndarray, letters: np.ndarray = _LETTER) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of a text, which is read in pieces of at most about 1 MB."""
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        stop = int(np.searchsorted(ends, first + _WORDS_BYTES, "right"))
        if stop > at:
            sums, inverse = _letter_sums(data[first : ends[stop - 1]], letters), _powers(_INVERSE, ends[stop - 1] - first)
            begin, end = starts[at:stop] - first, ends[at:stop] - first
            hashes[at:stop] = (sums[end] - sums[begin]) * inverse[begin]
        else:
            # A single word longer than a piece.
            stop, hashes[at] = at + 1, 0
            for place in range(0, ends[at] - first, _WORDS_BYTES):
                part = _letter_sums(data[first + place : min(first + place + _WORDS_BYTES, ends[at])], letters)[-1:]
                hashes[at : at + 1] += part * np.uint64(pow(_BASE, place, 2**64))
        at = stop
    return starts, mixed(hashes + (ends - starts).astype(np.uint64))


def runs_of(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` word hashes; there must be as many."""
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = mixed(total + words[i : len(words) - width + 1 + i])
    return total


def _set_of(data: np.ndarray, width: int) -> np.ndarray:
    words = _word_hashes(data)[1]
    return np.unique(runs_of(words, min(width, len(words)))) if len(words) else words


def pieces(batches: Iterable[pa.RecordBatch], column: int, row_bytes: int = 0) -> Iterator[pa.RecordBatch]:
    """All rows of ``batches`` in pieces of about 8 MB, which bounds what a task derives from them at once.

    A row counts with the text in ``column`` plus ``row_bytes``; only its first text can make a piece longer.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes.astype(np.int64) + row_bytes) // _PIECE_BYTES
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=False):
            yield batch.slice(start, end - start)


def each_text(texts: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text; none for NULL."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for a, b, valid in zip(offsets[:-1], offsets[1:], texts.is_valid().to_numpy(zero_copy_only=False), strict=True):
        yield data[a:b] if valid else data[:0]


def exact_word_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of every word in the UTF-8 bytes of a text, with case as it is."""
    return _word_hashes(data, _EXACT_LETTER)[1]


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """The hash of every word of each text, in order."""
    return [_word_hashes(data)[1] if len(data) else np.zeros(0, np.uint64) for data in each_text(texts)]


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``width`` words has one shingle of all of them; NULL
    and texts without words have none.
    """
    return [_set_of(data, width) if len(data) else np.zeros(0, np.uint64) for data in each_text(texts)]
