"""Patched frame-of-reference coding of token ids.

Values are coded in blocks of 128. A block stores its minimum, a bit width and the
differences to the minimum in that width. The width is that of a percentile of the
differences, whichever of ``PERCENTILES`` makes the block smallest; the differences that do not
fit are patched from an exception list (place in the block, whole difference). The start
of every block's words is indexed, so a reader can decode any block by itself.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 128
LANES = 4
STEPS = BLOCK // LANES
#: Ranks, among the 128 differences of a block in rising order, that may set the width.
PERCENTILES = (127, 126, 124, 121, 115, 108, 96)
EXCEPTION_BITS = 40
HEAD = struct.Struct("<QQQ")


def encode(values: np.ndarray) -> bytes:
    """The coded form of an array of unsigned 32-bit values."""
    n = len(values)
    blocks = np.zeros((-(-n // BLOCK), BLOCK), np.uint32)
    blocks.ravel()[:n] = values
    if n % BLOCK:
        blocks.ravel()[n:] = values[-1]
    low = blocks.min(axis=1, initial=2**32 - 1).astype(np.uint32)
    rest = blocks - low[:, None]
    bits = np.frexp(rest.astype(np.float64))[1].astype(np.uint8)  # length of each difference in bits
    ranked = np.sort(bits, axis=1)[:, PERCENTILES].astype(np.int64)
    cost = ranked * BLOCK + (BLOCK - 1 - np.array(PERCENTILES)) * EXCEPTION_BITS
    width = ranked[np.arange(len(blocks)), cost.argmin(axis=1)].astype(np.uint8)
    row, place = np.nonzero(bits > width[:, None])
    patches = rest[row, place]
    rest[row, place] = 0
    starts = np.concatenate([[0], np.cumsum(width.astype(np.uint64) * LANES)]).astype(np.uint64)
    words = np.zeros(int(starts[-1]), np.uint32)
    for w in np.unique(width[width > 0]):
        which = np.flatnonzero(width == w)
        words[(starts[which][:, None] + np.arange(int(w) * LANES, dtype=np.uint64)).astype(np.int64)] = pack(rest[which], int(w))
    counts = np.bincount(row, minlength=len(blocks)).astype(np.uint8)
    parts = (low, width, starts[:-1].astype(np.uint32), counts, place.astype(np.uint8), patches, words)
    return HEAD.pack(n, len(patches), len(words)) + b"".join(x.tobytes() for x in parts)


def pack(rows: np.ndarray, w: int) -> np.ndarray:
    """Rows of 128 values of at most ``w`` bits as rows of ``4 * w`` words; lane i holds every fourth value."""
    values = rows.reshape(-1, STEPS, LANES)
    out = np.zeros((len(rows), w, LANES), np.uint32)
    for k in range(STEPS):
        word, shift = divmod(k * w, 32)
        out[:, word] |= values[:, k] << np.uint32(shift)
        if shift + w > 32:
            out[:, word + 1] |= values[:, k] >> np.uint32(32 - shift)
    return out.reshape(len(rows), w * LANES)


def unpack(words: np.ndarray, w: int) -> np.ndarray:
    """The inverse of :func:`pack`."""
    rows = words.reshape(-1, w, LANES)
    out = np.empty((len(rows), STEPS, LANES), np.uint32)
    mask = np.uint32(2**w - 1)
    for k in range(STEPS):
        word, shift = divmod(k * w, 32)
        value = rows[:, word] >> np.uint32(shift)
        if shift + w > 32:
            value = value | (rows[:, word + 1] << np.uint32(32 - shift))
        out[:, k] = value & mask
    return out.reshape(len(rows), BLOCK)


def decode(data: bytes) -> np.ndarray:
    """The values that :func:`encode` was given."""
    n, n_patches, n_words = HEAD.unpack_from(data)
    m, at = -(-n // BLOCK), HEAD.size

    def part(kind: type, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, count, at)
        at += found.nbytes
        return found

    low, width, starts = part(np.uint32, m), part(np.uint8, m), part(np.uint32, m)
    counts, place, patches, words = part(np.uint8, m), part(np.uint8, n_patches), part(np.uint32, n_patches), part(np.uint32, n_words)
    rest = np.zeros((m, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        which = np.flatnonzero(width == w)
        rest[which] = unpack(words[starts[which].astype(np.int64)[:, None] + np.arange(int(w) * LANES)], int(w))
    rest[np.repeat(np.arange(m), counts), place] = patches
    return (rest + low[:, None]).ravel()[:n]
