"""Word shingles of Arrow text columns as 64-bit hashes, computed with numpy.

Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``, with ``A-Z``
lower-cased.  A word's hash is a polynomial over its bytes, read off prefix sums, so
the cost is a few array passes however long the words are.  A text of fewer words
than the shingle width has one shingle: its whole word sequence.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_SPACES = b" \t\n\v\f\r"


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser, so that every bit of a hash depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables():
    """Per-byte values, white-space flags, and powers of the base with their inverses."""
    codes = np.arange(256, dtype=np.uint64)
    upper = (codes >= 65) & (codes <= 90)
    values = mix(np.where(upper, codes + np.uint64(32), codes) + np.uint64(0x9E3779B97F4A7C15))
    spaces = np.zeros(256, bool)
    spaces[list(_SPACES)] = True
    base = 0x9E3779B97F4A7C15 | 1
    steps = np.full(BLOCK_BYTES + 1, base, np.uint64)
    steps[0] = 1
    back = np.full(BLOCK_BYTES + 1, pow(base, -1, 1 << 64), np.uint64)
    back[0] = 1
    return values, spaces, np.cumprod(steps), np.cumprod(back)


def _block_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    values, _, powers, inverse = _tables()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[:len(data)], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverse[starts]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the column, and for each text the index of its first word (plus the end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    _, is_space, powers, _ = _tables()
    inside = ~is_space[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts[edges] = inside[edges]
    starts = np.flatnonzero(starts)
    stops = np.zeros(len(data) + 1, bool)
    stops[1:] = inside
    stops[1:-1] &= ~inside[1:]
    last = offsets[1:][offsets[1:] > 0]
    stops[last] = inside[last - 1]
    ends = np.flatnonzero(stops)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, origin + BLOCK_BYTES, "right")))
        if ends[upto - 1] - origin > BLOCK_BYTES:
            hashes[at] = _long_word(data[origin:ends[at]])
        else:
            block = slice(at, upto)
            hashes[block] = _block_hashes(data[origin:ends[upto - 1]], starts[block] - origin, ends[block] - origin)
        at = upto
    return mix(hashes), np.searchsorted(starts, offsets)


def _long_word(data: np.ndarray) -> np.uint64:
    """A word longer than a block: its blocks' hashes, hashed in turn."""
    total = np.uint64(len(data))
    for at in range(0, len(data), BLOCK_BYTES):
        part = data[at:at + BLOCK_BYTES]
        one = _block_hashes(part, np.array([0]), np.array([len(part)]))
        total = mix(one + total * np.uint64(0xD6E8FEB86659FD93))[0]
    return total


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, ascending, one text after the other; and their offsets.

    Hashes have 63 bits, so they keep their order as signed numbers.
    """
    words, first = word_hashes(texts)
    count = np.diff(first)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(words) - width + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(width):
        rolled += words[k:k + n] * factors[k]
    rolled = mix(rolled) >> np.uint64(1)
    sets, sizes = [], np.zeros(len(count) + 1, np.int64)
    for i, (at, size) in enumerate(zip(first[:-1].tolist(), count.tolist())):
        if size >= width:
            own = np.sort(rolled[at:at + size - width + 1])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif size:
            own = mix((words[at:at + size] * factors[:size]).sum(keepdims=True) + np.uint64(size)) >> np.uint64(1)
        else:
            continue
        sets.append(own)
        sizes[i + 1] = len(own)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.cumsum(sizes)


def slices(sizes: np.ndarray, most: int = 4 << 20):
    """Row ranges of at most ``most`` bytes each; a longer row has a range of its own."""
    at, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > at and total + size > most:
            yield at, i
            at, total = i, 0
        total += size
    if len(sizes) > at:
        yield at, len(sizes)
