"""Compress token ids with a context-mixing range coder.

Ids are cut into blocks. Each block starts with an empty memory and carries its
own checksum, so it can be read without the others. Within a block, the id that
last followed the same two ids and the one that last followed the same single
id are predictions; how often each came true lately decides how much of the
probability it gets. The rest goes by how frequent every id is among all blocks
coded together. All blocks advance side by side, one id at a time, as arrays.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 1024
SHARES = 16  # the probability is dealt out in sixteenths
UNIT = 1 << 20
PRECISION = np.uint64((SHARES * UNIT).bit_length() - 1)
SLOTS = 1024
HEAD = struct.Struct("<4sIII")
MAGIC = b"DFT1"


class Mixer:
    """Predictions and their weights for blocks that advance side by side; symbol 0 means none."""

    def __init__(self, blocks: int, counts: np.ndarray) -> None:
        self.counts = np.concatenate([[0], counts]).astype(np.int64)
        self.below = np.cumsum(self.counts) - self.counts
        self.memory = np.zeros((2, blocks * SLOTS), np.int32)
        self.trust = np.full((2, blocks), 1024, np.int64)
        self.base = np.arange(blocks, dtype=np.int64) * SLOTS
        self.slots = np.stack([self.base, self.base])
        self.last = np.zeros(blocks, np.int64)

    def predict(self, n: int) -> None:
        """Predict the next symbol of the first ``n`` blocks."""
        self.guess = np.stack([self.memory[0].take(self.slots[0, :n]), self.memory[1].take(self.slots[1, :n])]).astype(np.int64)
        one = (self.trust[0, :n] * 13) >> 12
        two = (self.trust[1, :n] * (13 - one)) >> 12
        self.weight = np.stack([one, two]) * (self.guess > 0)
        self.rest = SHARES - self.weight[0] - self.weight[1]
        self.weight *= UNIT

    def interval(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the symbols' probability starts and how large it is, in units of 1 / (SHARES * UNIT)."""
        before, same = self.weight * (self.guess < symbol), self.weight * (self.guess == symbol)
        return self.rest * self.below.take(symbol) + before[0] + before[1], self.rest * self.counts.take(symbol) + same[0] + same[1]

    def symbol_at(self, value: np.ndarray, inverse: np.ndarray) -> np.ndarray:
        """The symbols whose intervals hold ``value``."""
        swap = self.guess[0] > self.guess[1]
        low, high = np.where(swap, self.guess[::-1], self.guess)
        add_low, add_high = np.where(swap, self.weight[::-1], self.weight)
        own_low = value - self.rest * self.below.take(low)
        after = own_low >= self.rest * self.counts.take(low) + add_low
        value = value - np.where(after | (own_low >= 0), np.minimum(add_low, np.maximum(own_low, 0)), 0)
        own_high = value - self.rest * self.below.take(high)
        value = value - np.minimum(add_high, np.maximum(own_high, 0))
        # Both are small enough for an exact quotient in floating point, which is faster.
        return inverse.take((value / self.rest).astype(np.int64)).astype(np.int64)

    def learn(self, symbol: np.ndarray) -> None:
        n = len(symbol)
        self.trust[:, :n] += ((self.guess == symbol) * 4095 - self.trust[:, :n]) >> 4
        for memory, slot in zip(self.memory, self.slots, strict=True):
            memory[slot[:n]] = symbol
        one = symbol * 40503
        self.slots[0, :n] = self.base[:n] + ((one + self.last[:n] * 30011 >> 4) & (SLOTS - 1))
        self.slots[1, :n] = self.base[:n] + (one >> 4 & (SLOTS - 1))
        self.last[:n] = symbol


def _scaled(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of UNIT, none below 1."""
    scaled = 1 + (counts * (UNIT - len(counts)) // max(1, counts.sum()))
    scaled[np.argmax(scaled)] += UNIT - scaled.sum()
    return scaled


def _different(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids in ascending order, the place of each id among them, and how often each occurs."""
    if ids.max() >= 1 << 24:  # too wide for a table with one entry per possible id
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    values = np.flatnonzero(counts)
    place = np.zeros(len(counts), np.int64)
    place[values] = np.arange(len(values))
    return values, place.take(ids), counts[values]


def _sizes(total: int) -> np.ndarray:
    """Ids in each block; only the last may be shorter."""
    return np.minimum(BLOCK, total - np.arange(0, total, BLOCK))


def _shift(low: np.ndarray, width: np.ndarray, among: np.ndarray | None = None) -> np.ndarray:
    """Which blocks (``among`` some) have 16 settled bits; a range too small to go on is cut where it would cross a border."""
    l, w = (low, width) if among is None else (low[among], width[among])
    settled = (l ^ (l + w)) < np.uint64(1 << 48)
    small = ~settled & (w < np.uint64(1 << 32))
    if small.any():
        w[small] = (np.uint64(0) - l[small]) & np.uint64((1 << 32) - 1)
        settled |= small
        if among is not None:
            width[among] = w
    which = np.flatnonzero(settled)
    return which if among is None else among[which]


def encode(ids: np.ndarray) -> bytes:
    """Compress unsigned 32-bit ids, at least one, of fewer than 2**20 different values."""
    values, symbols, counts = _different(ids.astype(np.uint32))
    sizes = _sizes(len(ids))
    padded = np.zeros(len(sizes) * BLOCK, np.int64)
    padded[: len(ids)] = symbols + 1
    rows = np.ascontiguousarray(padded.reshape(-1, BLOCK).T)
    mixer = Mixer(len(sizes), _scaled(counts))
    low, width = np.zeros(len(sizes), np.uint64), np.full(len(sizes), 2**64 - 1, np.uint64)
    out, at = np.zeros((2 * BLOCK + 8, len(sizes)), "<u2"), np.zeros(len(sizes), np.int64)
    for step in range(int(sizes[0])):
        n = len(sizes) if step < sizes[-1] else len(sizes) - 1
        symbol, l, w = rows[step, :n], low[:n], width[:n]
        mixer.predict(n)
        start, size = mixer.interval(symbol)
        w >>= PRECISION
        l += start.astype(np.uint64) * w
        w *= size.astype(np.uint64)
        which = _shift(l, w)
        while len(which):
            out[at[which], which] = l[which] >> np.uint64(48)
            at[which] += 1
            l[which] <<= np.uint64(16)
            w[which] <<= np.uint64(16)
            which = _shift(l, w, which)
        mixer.learn(symbol)
    for shift in (48, 32, 16, 0):
        out[at, np.arange(len(sizes))] = low >> np.uint64(shift)
        at += 1
    sums = [zlib.crc32(ids[i : i + BLOCK].astype("<u4").tobytes()) for i in range(0, len(ids), BLOCK)]
    table = zlib.compress(values.astype("<u4").tobytes() + _scaled(counts).astype("<u4").tobytes())
    blocks = np.column_stack([at, sums]).astype("<u4").tobytes()
    return HEAD.pack(MAGIC, len(ids), len(values), len(table)) + table + blocks + b"".join(o[:a].tobytes() for o, a in zip(np.ascontiguousarray(out.T), at, strict=True))


def decode(data: bytes) -> np.ndarray:
    """The ids that ``encode`` compressed; raises ValueError if a block's checksum doesn't fit."""
    magic, total, different, packed = HEAD.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token file")
    table = np.frombuffer(zlib.decompress(data[HEAD.size : HEAD.size + packed]), "<u4")
    values, counts = table[:different], table[different:].astype(np.int64)
    sizes = _sizes(total)
    place = HEAD.size + packed
    length, sums = np.frombuffer(data, "<u4", 2 * len(sizes), place).reshape(-1, 2).T.astype(np.int64)
    words = np.concatenate([np.frombuffer(data, "<u2", offset=place + 8 * len(sizes)), np.zeros(4, np.uint16)]).astype(np.uint64)
    at = np.cumsum(length) - length
    code = np.zeros(len(sizes), np.uint64)
    for _ in range(4):
        code = (code << np.uint64(16)) | words[at]
        at += 1
    inverse = np.repeat(np.arange(1, different + 1, dtype=np.int32), counts)
    mixer = Mixer(len(sizes), counts)
    low, width = np.zeros(len(sizes), np.uint64), np.full(len(sizes), 2**64 - 1, np.uint64)
    rows = np.ones((BLOCK, len(sizes)), np.int64)
    for step in range(int(sizes[0])):
        n = len(sizes) if step < sizes[-1] else len(sizes) - 1
        l, w, c = low[:n], width[:n], code[:n]
        mixer.predict(n)
        w >>= PRECISION
        value = np.minimum((c - l) // w, np.uint64(SHARES * UNIT - 1)).astype(np.int64)
        symbol = mixer.symbol_at(value, inverse)
        start, size = mixer.interval(symbol)
        l += start.astype(np.uint64) * w
        w *= size.astype(np.uint64)
        which = _shift(l, w)
        while len(which):
            c[which] = (c[which] << np.uint64(16)) | words[at[which]]
            at[which] += 1
            l[which] <<= np.uint64(16)
            w[which] <<= np.uint64(16)
            which = _shift(l, w, which)
        mixer.learn(symbol)
        rows[step, :n] = symbol
    ids = values[rows.T.ravel()[:total] - 1]
    for i, expected in enumerate(sums.tolist()):
        if zlib.crc32(ids[i * BLOCK : (i + 1) * BLOCK].tobytes()) != expected:
            raise ValueError(f"block {i} is damaged")
    return ids
