"""An adaptive range coder for token ids.

Ids are cut into blocks. Each block starts with an empty model and has its own
checksum, so it can be decoded alone. Before each id the model mixes three
predictions: the id that last followed the two ids before it, the one that last
followed the id before it, and the frequency of each id in the file. The first
two are weighed by how often they were right at the same confidence. The mix
divides the coder's range, and the id's part of it becomes the new range.

All blocks of a file advance together, one id a step, as numpy vectors. Only
integers are used, so every machine decodes the same.

File: magic, counts, frequency table, sizes and checksums of the blocks, data.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

MAGIC = b"IDR1"
#: Ids in a block.
BLOCK = 4096

_SLOTS = 4096
_TOTAL, _PLAIN = 24, 20  # bits of the whole mix and of the frequencies
_WEIGHT = 15 << (_TOTAL - 16)  # predictions get up to 15/16 of the mix
_CONFIDENCE = 8
_U = np.uint64


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and frequencies that sum to 2**_PLAIN, each at least 1."""
    names, counts = np.unique(ids, return_counts=True)
    if len(names) > 1 << (_PLAIN - 1):
        raise ValueError("too many different ids for one file")
    spare = (1 << _PLAIN) - len(names)
    parts = 1 + counts * spare // counts.sum()
    parts[counts.argmax()] += (1 << _PLAIN) - parts.sum()
    return names.astype(np.uint32), parts.astype(np.uint32)


#: The odds that follow each, after a miss and then after a hit; likewise for the confidence.
_ODDS = np.arange(4096, dtype=np.int32)
_ODDS = np.concatenate([_ODDS - (_ODDS >> 5), _ODDS + (4095 - _ODDS >> 5)])
_SURE = np.concatenate([np.zeros(_CONFIDENCE), np.minimum(np.arange(_CONFIDENCE) + 1, _CONFIDENCE - 1)]).astype(np.int32)


class _Model:
    """Predictions and their confidence for every block side by side.

    Row 0 of each pair follows two ids, row 1 one id. A slot holds the guessed
    id and, in its low three bits, the confidence. Contexts wrap at 32 bits, as
    only their low bits count.
    """

    def __init__(self, blocks: int):
        rows = np.arange(2 * blocks).reshape(2, blocks)
        self.slots, self.places = rows * _SLOTS, rows * _CONFIDENCE
        self.table = np.full(2 * blocks * _SLOTS, -_CONFIDENCE, np.int32)
        self.right = np.full(2 * blocks * _CONFIDENCE, 2048, np.int32)
        self.last, self.before = np.zeros(blocks, np.int32), np.zeros(blocks, np.int32)

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The two guessed ids and the end of each one's part, for the first n blocks."""
        last = self.last[:n] * 40503
        self.at = np.empty((2, n), np.int64)
        self.at[0], self.at[1] = last + self.before[:n] * 60493 >> 3, last >> 4
        self.at &= _SLOTS - 1
        self.at += self.slots[:, :n]
        state = self.table.take(self.at)
        self.guess, self.sure = state >> 3, state & (_CONFIDENCE - 1)
        self.place = self.places[:, :n] + self.sure
        self.odds = self.right.take(self.place)
        first, second = self.odds
        one = first * _WEIGHT
        return self.guess, one, one + (((4096 - first) * second >> 12) + 1) * _WEIGHT

    def learn(self, ids: np.ndarray) -> None:
        """Take the true ids of the step that was predicted last."""
        n = len(ids)
        hit = (self.guess == ids).astype(np.int32)
        self.right[self.place] = _ODDS.take(self.odds + (hit << 12))
        self.table[self.at] = _SURE.take(self.sure + (hit << 3)) + (ids << 3)
        self.before[:n] = self.last[:n]
        self.last[:n] = ids


def _settle(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Blocks whose 16 top bits are final; a range that gets too narrow is cut so that they are."""
    done = (low ^ (low + width)) < _U(1 << 48)
    narrow = width < _U(1 << 32)
    if narrow.any():
        narrow &= ~done
        width[narrow] = (~low[narrow] + _U(1)) & _U((1 << 32) - 1)
        done |= narrow
    return done.nonzero()[0]


def _shift(low: np.ndarray, width: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Drop final bits, 16 at a time; yields the blocks that drop some, and their range's start before."""
    done = _settle(low, width)
    while len(done):
        lows, widths = low[done], width[done]
        yield done, lows
        lows, widths = lows << _U(16), widths << _U(16)
        more = _settle(lows, widths)
        low[done], width[done] = lows, widths
        done = done[more]


def encode(ids: np.ndarray) -> bytes:
    """The bytes of a file that holds ``ids``."""
    ids = np.asarray(ids, np.uint32)
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return MAGIC + struct.pack("<QII", 0, 0, 0)
    names, parts = _frequencies(ids)
    ends = np.append(0, np.cumsum(parts)).astype(np.int64)
    grid = np.zeros(blocks * BLOCK, np.int32)
    grid[: len(ids)] = np.searchsorted(names, ids)
    grid = np.ascontiguousarray(grid.reshape(blocks, BLOCK).T)
    model = _Model(blocks)
    low, width = np.zeros(blocks, _U), np.full(blocks, (1 << 64) - 1, _U)
    out, sizes = np.zeros((blocks, 2 * BLOCK + 8), np.uint16), np.zeros(blocks, np.int64)
    for step in range(min(BLOCK, len(ids))):
        n = blocks if (blocks - 1) * BLOCK + step < len(ids) else blocks - 1
        true = grid[step, :n]
        guess, one, two = model.predict(n)
        a, b = guess == true
        start, size = np.where(a, 0, one).astype(np.int64), np.where(a, one, two - one).astype(np.int64)
        plain = (~(a | b)).nonzero()[0]
        own, used = true[plain], two[plain].astype(np.int64)
        rest = (1 << _TOTAL) - used
        begin = ends[own] * rest >> _PLAIN
        start[plain], size[plain] = used + begin, (ends[own + 1] * rest >> _PLAIN) - begin
        lows, widths = low[:n], width[:n]
        unit = widths >> _U(_TOTAL)
        lows += start.view(_U) * unit
        np.multiply(size.view(_U), unit, out=widths)
        for done, top in _shift(lows, widths):
            out[done, sizes[done]] = top >> _U(48)
            sizes[done] += 1
        model.learn(true)
    for _ in range(4):
        out[np.arange(blocks), sizes] = low >> _U(48)
        sizes += 1
        low <<= _U(16)
    sums = [zlib.crc32(ids[at : at + BLOCK].astype("<u4").tobytes()) for at in range(0, len(ids), BLOCK)]
    table = zlib.compress(names.astype("<u4").tobytes() + parts.astype("<u4").tobytes())
    return b"".join([MAGIC, struct.pack("<QII", len(ids), len(names), len(table)), table, sizes.astype("<u4").tobytes(),
                     np.array(sums, "<u4").tobytes(), *(out[i, : sizes[i]].astype("<u2").tobytes() for i in range(blocks))])


def decode(data: bytes) -> np.ndarray:
    """The ids in a file's bytes; a block that does not match its checksum is an error."""
    if data[:4] != MAGIC:
        raise ValueError("not a file of token ids")
    count, kinds, size = struct.unpack_from("<QII", data, 4)
    blocks = -(-count // BLOCK)
    if not blocks:
        return np.zeros(0, np.uint32)
    table = np.frombuffer(zlib.decompress(data[20 : 20 + size]), "<u4")
    names, parts = table[:kinds], table[kinds:].astype(np.int64)
    ends = np.append(0, np.cumsum(parts))
    slots = np.repeat(np.arange(kinds, dtype=np.int32), parts)
    at = 20 + size
    sizes, sums = np.frombuffer(data, "<u4", 2 * blocks, at).reshape(2, blocks).astype(np.int64)
    units = np.append(np.frombuffer(data, "<u2", int(sizes.sum()), at + 8 * blocks), np.zeros(8, np.uint16))
    place = np.cumsum(sizes) - sizes
    # ``code`` counts from the start of the range.
    low, width, code = np.zeros(blocks, _U), np.full(blocks, (1 << 64) - 1, _U), np.zeros(blocks, _U)
    for _ in range(4):
        code = code << _U(16) | units[place].astype(_U)
        place += 1
    model = _Model(blocks)
    grid = np.zeros((BLOCK, blocks), np.int32)
    for step in range(min(BLOCK, count)):
        n = blocks if (blocks - 1) * BLOCK + step < count else blocks - 1
        guess, one, two = model.predict(n)
        lows, widths, codes = low[:n], width[:n], code[:n]
        unit = widths >> _U(_TOTAL)
        value = np.minimum(codes // unit, _U((1 << _TOTAL) - 1)).view(np.int64)
        a = value < one
        true = np.where(a, *guess)
        start, size = np.where(a, 0, one).astype(np.int64), np.where(a, one, two - one).astype(np.int64)
        plain = (value >= two).nonzero()[0]
        used = two[plain].astype(np.int64)
        rest = (1 << _TOTAL) - used
        # Both numbers have fewer than 53 bits, so the quotient's whole part is exact.
        own = slots[((((value[plain] - used + 1) << _PLAIN) - 1) / rest).astype(np.int64)]
        begin = ends[own] * rest >> _PLAIN
        true[plain], start[plain], size[plain] = own, used + begin, (ends[own + 1] * rest >> _PLAIN) - begin
        skipped = start.view(_U) * unit
        lows += skipped
        codes -= skipped
        np.multiply(size.view(_U), unit, out=widths)
        for done, _ in _shift(lows, widths):
            codes[done] = codes[done] << _U(16) | units[np.minimum(place[done], len(units) - 1)]
            place[done] += 1
        model.learn(true)
        grid[step, :n] = true
    ids = names[grid.T.ravel()[:count]]
    for i, expected in enumerate(sums.tolist()):
        if zlib.crc32(ids[i * BLOCK : (i + 1) * BLOCK].astype("<u4").tobytes()) != expected:
            raise ValueError(f"block {i} is damaged")
    return ids
