"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than ASCII white space. Working on one buffer
of bytes for a whole batch keeps the cost at a few nanoseconds a byte, where a
loop over words in Python costs a hundred times more.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_CHUNK_BYTES = 1 << 18  # a task holds some twenty arrays with eight bytes for each of these

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(_WHITE_SPACE)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, _CHUNK_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        _POWERS[base] = have
    return have[:n]


class Words:
    """The words of a list of texts: one entry per word, in order.

    ``data`` holds the bytes (A-Z lowered if asked), word ``k`` is
    ``data[starts[k]:ends[k]]``, and text ``i`` owns the words
    ``first[i]:first[i + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], lower: bool = True,
                 separators: np.ndarray = _IS_SPACE):
        raw = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        self.data = _LOWER[raw] if lower else raw
        space = separators[raw]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            edges = np.concatenate([[0], edges])
        self.starts, self.ends = edges[::2], edges[1::2]
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        at = np.concatenate([[0], np.cumsum(lengths + 1)])
        self.first = np.searchsorted(self.starts, at)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.prefix_hashes(None)[0]

    def prefix_hashes(self, *lengths: int | None) -> list[np.ndarray]:
        """Hashes of the first bytes of each word, one array per length; None
        stands for the whole word. A shorter word is hashed whole."""
        n = len(self.data)
        sums = np.empty(n + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(_BYTE_VALUE[self.data] * _powers(_BASE, n), out=sums[1:])
        before, scale = sums[self.starts], _powers(_BASE_INVERSE, n)[self.starts]
        out = []
        for longest in lengths:
            ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
            size = (ends - self.starts).astype(np.uint64)
            out.append(mix(((sums[ends] - before) * scale) ^ size))
        return out


def word_batches(texts: Sequence[bytes], lower: bool = True,
                 separators: np.ndarray = _IS_SPACE) -> Iterator[tuple[int, int, Words]]:
    """``(from, to, words)`` for runs of texts of about a quarter of a megabyte each,
    so that memory stays bounded by the longest text."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > _CHUNK_BYTES:
            yield begin, i, Words(texts[begin:i], lower, separators)
            begin, size = i, 0
        size += len(text) + 1
    if begin < len(texts):
        yield begin, len(texts), Words(texts[begin:], lower, separators)


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` neighbouring entries (order matters)."""
    out = np.zeros(max(0, len(hashes) - n + 1), dtype=np.uint64)
    for k in range(n):
        out *= np.uint64(0x9FB21C651E98DF25)
        out += hashes[k:len(hashes) - n + 1 + k]
    return mix(out)


def as_bytes(column) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8; null counts as empty."""
    import pyarrow as pa

    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def release_memory() -> None:
    """Give memory of finished Arrow batches back to the system.

    Python workers wait for further tasks and would keep it while the stages
    after theirs need it.
    """
    import pyarrow as pa

    pa.default_memory_pool().release_unused()
