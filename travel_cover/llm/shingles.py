"""Word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes other than the ASCII blanks 0x20 and 0x09-0x0D, with
A-Z lower-cased; a document's set holds the hashes of its distinct runs of
`size` words, or of its whole word sequence when it has fewer. Texts are read
in pieces of about a megabyte cut at blanks, so memory does not grow with the
length of a text beyond eight bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 20
#: Texts whose sets a task holds at once.
TEXTS = 1000
_U = np.uint64
_FACTOR = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(20260501)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)
_BYTE[65:91] = _BYTE[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_BLANK] = 0


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of `TEXTS` at most."""
    for batch in batches:
        for low in range(0, len(batch), TEXTS):
            yield batch.slice(low, TEXTS)


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def _power(which: str, n: int) -> np.ndarray:
    """The first n powers of the factor ("up") or of its inverse ("down")."""
    if which not in _tables or len(_tables[which]) < n:
        factor = _FACTOR if which == "up" else pow(_FACTOR, -1, 1 << 64)
        _tables[which] = _powers(factor, max(n, PIECE + 1))
    return _tables[which][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums and orders of them look random."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _words(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words of `data`; no word crosses a
    position in `cuts`."""
    inside = ~_BLANK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = cuts[cuts < len(data)]
    first[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    summed = np.add.reduceat(_BYTE[data] * _power("up", len(data)), starts)
    return mix(summed * _power("down", len(data))[starts]), starts


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashes of each text's words in order; a null text has none."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i, n = 0, len(texts)
    while i < n:
        stop = max(i + 1, int(np.searchsorted(offsets, offsets[i] + PIECE, "right")) - 1)
        low, high = int(offsets[i]), int(offsets[stop])
        if high - low <= PIECE:
            hashes, starts = _words(data[low:high], offsets[i:stop] - low)
            yield from np.split(hashes, np.searchsorted(starts, offsets[i + 1 : stop] - low))
        else:
            yield _long_text(data[low:high])
        i = stop


def _long_text(data: np.ndarray) -> np.ndarray:
    parts, low = [], 0
    while low < len(data):
        high = min(low + PIECE, len(data))
        while high < len(data):  # a word longer than a piece stays whole
            blanks = np.flatnonzero(_BLANK[data[low:high]])
            if len(blanks):
                high = low + int(blanks[-1]) + 1
                break
            high = min(high + PIECE, len(data))
        parts.append(_words(data[low:high], np.empty(0, np.int64))[0])
        low = high
    return np.concatenate(parts)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct shingle hashes of one text's word hashes."""
    if not len(words):
        return words
    span = min(size, len(words))
    out = np.full(len(words) - span + 1, span, np.uint64)
    for j in range(span):
        out = (out * _U(_FACTOR)) ^ words[j : len(words) - span + 1 + j]
        out ^= out >> _U(29)
    out = np.sort(mix(out))
    fresh = np.ones(len(out), bool)
    np.not_equal(out[1:], out[:-1], out=fresh[1:])
    return out[fresh]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    return (shingles(words, size) for words in word_hashes(texts))


def set_key(shingles: np.ndarray) -> int:
    """A fingerprint of a whole set; among a billion different sets, 0.03
    pairs are expected to share one."""
    return int(mix(np.array([shingles.sum() + np.uint64(len(shingles))])).view(np.int64)[0])


def smallest_alike(percent: int) -> int:
    """The size from which two different sets can be similar."""
    return -(-percent // (100 - percent)) if percent < 100 else 1 << 62


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit for each of two to four times as many classes as there are
    shingles: whether the class holds an odd number of them."""
    classes = 64 << max(0, (len(shingles) * 2 - 1) // 64).bit_length()
    odd = np.bincount((shingles & _U(classes - 1)).astype(np.int64), minlength=classes) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def differing_bits(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """In how many bits each sketch (row) of `x` differs from each of `y`;
    never more than the number of shingles that only one of the sets has.
    Folding halves onto each other brings longer sketches to the shorter length."""
    while x.shape[1] != y.shape[1]:
        if x.shape[1] > y.shape[1]:
            x = x[:, : x.shape[1] // 2] ^ x[:, x.shape[1] // 2 :]
        else:
            y = y[:, : y.shape[1] // 2] ^ y[:, y.shape[1] // 2 :]
    return np.bitwise_count(x[:, None, :] ^ y[None, :, :]).sum(axis=2, dtype=np.int64)
