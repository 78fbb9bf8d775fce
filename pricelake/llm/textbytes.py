"""Word spans and rolling hashes over UTF-8 bytes, vectorised with numpy.

All functions work on one text as a ``uint8`` array and cost a few passes over
its bytes. Hashes are polynomial, modulo 2**64, so the hash of any span comes
from two prefix sums; ``mix`` spreads them before they are compared or ranked.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: True for the six ASCII white-space bytes that separate words.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A fixed random value per byte, so that hashes of short spans differ well.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _geometric(ratio: int, n: int) -> np.ndarray:
    out = np.full(n, ratio, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _reserve(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), 4096)
        _powers, _inverses = _geometric(_BASE, size), _geometric(_INVERSE, size)


def as_bytes(text: str | bytes | None) -> np.ndarray:
    """A text's UTF-8 bytes; null counts as empty."""
    raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text or b""
    return np.frombuffer(raw, np.uint8)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` derives the hash of any span.

    ``data`` holds bytes, or 64-bit hashes of longer items such as words.
    """
    _reserve(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    values = BYTE_VALUES[data] if data.dtype == np.uint8 else data
    np.cumsum(values * _powers[: len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end): equal bytes give equal values."""
    return mix((prefix[ends] - prefix[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes at every position that has so many."""
    prefix = prefix_hashes(data)
    n = len(data) - size + 1
    return mix((prefix[size:] - prefix[:n]) * _inverses[:n])


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the words of a text, in order."""
    starts, ends = runs(~SPACE[data])
    return span_hashes(prefix_hashes(data), starts, ends)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each window of ``size`` consecutive items."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(_BASE) + hashes[k : k + n])
    return out


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, in three passes."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])
