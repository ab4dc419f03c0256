"""Words of whole texts as 64-bit hashes, computed for a batch of texts at once.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; the letters A-Z count as a-z.  Hashing works on
the bytes of all texts of a batch in one numpy pass, so the cost per word does
not depend on Python objects.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BLOCK_BYTES = 1 << 19
TEXTS_AT_ONCE = 500


def in_parts(rows: int, size: int = TEXTS_AT_ONCE) -> Iterator[slice]:
    """Slices of a batch, so that what is made for its texts stays small."""
    return (slice(i, i + size) for i in range(0, rows, size))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = np.asarray(x, np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(BASE, BLOCK_BYTES)
_DOWN = _powers(pow(BASE, -1, 1 << 64), BLOCK_BYTES)


def byte_set(values: bytes) -> np.ndarray:
    """A lookup table: which of the 256 bytes are among ``values``."""
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


SPACE = byte_set(b" \t\n\v\f\r")


def _hash_block(raw: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = ~gaps[raw]
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, end = edge[::2], edge[1::2]
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _UP[:len(raw)], out=total[1:])
    return start, end, mix((total[end] - total[start]) * _DOWN[start])


def _hash_long_word(raw: np.ndarray) -> np.ndarray:
    value, power = 0, 1
    for i in range(0, len(raw), BLOCK_BYTES):
        part = raw[i:i + BLOCK_BYTES].astype(np.uint64) + np.uint64(1)
        value += power * int((part * _UP[:len(part)]).sum(dtype=np.uint64))
        power = power * pow(BASE, len(part), 1 << 64) % (1 << 64)
    return mix(np.array([value % (1 << 64)], np.uint64))


def hash_words(data: bytes, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, hashes) of the words in ``data``, runs of bytes outside ``gaps``.

    Blocks that end with a gap are hashed one by one, so the memory needed
    beyond the result does not grow with the text.
    """
    raw = np.frombuffer(data, np.uint8)
    found, i = [], 0
    while i < len(raw):
        j = min(i + BLOCK_BYTES, len(raw))
        cut = np.flatnonzero(gaps[raw[i:j]])
        if j < len(raw) and not len(cut):  # one word fills the block and goes on
            while j < len(raw):
                cut = np.flatnonzero(gaps[raw[j:j + BLOCK_BYTES]])
                j = min(j + (cut[0] if len(cut) else BLOCK_BYTES), len(raw))
                if len(cut):
                    break
            found.append((np.array([i]), np.array([j]), _hash_long_word(raw[i:j])))
        else:
            if j < len(raw):
                j = i + cut[-1] + 1
            start, end, hashes = _hash_block(raw[i:j], gaps)
            found.append((start + i, end + i, hashes))
        i = j
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and each text's first index.

    The second array has one entry more than ``texts``; the words of text
    ``i`` are ``hashes[first[i]:first[i + 1]]``.  A null text has no words.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    start, _, hashes = hash_words(b" ".join(raw))
    ends = np.cumsum([len(x) + 1 for x in raw], dtype=np.int64)
    return hashes, np.concatenate([[0], np.searchsorted(start, ends)])


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and the text each belongs to.

    A text of fewer words is one shingle of all its words; one without words
    has none.
    """
    n = np.diff(first)
    doc = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(hashes)) - first[:-1][doc]
    keep = place <= np.maximum(n[doc] - width, 0)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    value = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        word = padded[k:k + len(hashes)]
        value = value * np.uint64(BASE) + np.where(place + k < n[doc], word, np.uint64(k + 1))
    return mix(value[keep]), doc[keep]
