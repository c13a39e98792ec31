"""Word hashing without a Python loop over words: prefix sums over a text's bytes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BYTE_VALUE = np.random.default_rng(5).integers(1, 2**63, 257, dtype=np.uint64)
_BLOCK_BYTES = 1_000_000

#: Byte classes: 0 separates words, any other value stands for the byte (256 for the zero byte).
NOT_SPACE = np.array([0 if b in b" \t\n\v\f\r" else b or 256 for b in range(256)])
LETTERS_AND_DIGITS = np.array(
    [b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 0 for b in range(256)]
)


@lru_cache(maxsize=4)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.cumprod(np.full(size, base, dtype=np.uint64)) for base in (_FACTOR, pow(_FACTOR, -1, 2**64))
    )


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of an odd number modulo 2**64, and of its inverse."""
    up, down = _power_table(1 << max(20, count.bit_length()))
    return up[:count], down[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit sums over all bits."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def hash_words(
    text: bytes, classes: np.ndarray, beginnings: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its hashes: one for each beginning of so many bytes, then the whole word's.

    Works through blocks of about 1 MB that end between words.
    """
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros((0, len(beginnings) + 1), np.uint64)], 0
    while at < len(text):
        stop = at + _BLOCK_BYTES
        if stop < len(text):
            stop = max(text.rfind(b" ", at, stop), text.rfind(b"\n", at, stop)) + 1 or text.find(b" ", stop) + 1 or len(text)
        first, found = _hash_block(text[at:stop], classes, beginnings)
        starts.append(first + at)
        hashes.append(found)
        at = stop
    return np.concatenate(starts), np.concatenate(hashes)


def _hash_block(data: bytes, classes: np.ndarray, beginnings: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    kinds = classes[np.frombuffer(data, dtype=np.uint8)]
    inside = np.concatenate([[False], kinds > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[kinds] * up[:-1])])
    stops = [np.minimum(ends, starts + length) for length in beginnings] + [ends]
    return starts, np.stack([mix((sums[stop] - sums[starts]) * down[starts]) for stop in stops], axis=1)


def hash_texts(texts: list[bytes], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of several texts end to end, and the borders between texts (one more than there are texts)."""
    starts, hashes = hash_words(b"\n".join(texts), classes)
    offsets = np.cumsum([0] + [len(text) + 1 for text in texts])
    return hashes[:, 0], np.searchsorted(starts, offsets)
