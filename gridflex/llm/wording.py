"""Fast word handling on UTF-8 bytes for tasks that read whole texts.

A word is a run of bytes other than the six ASCII white-space characters, so
words never depend on a locale or a Unicode version. Words are hashed for many
texts at once with array arithmetic; no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# Bytes hashed in one go; bounds the size of the temporary arrays.
SLICE = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, made longer when needed."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE + 1)
            cls.up, cls.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        return cls.up, cls.down


def _hash_slice(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.empty(len(data) + 2, dtype=np.int8)
    inside[0] = inside[-1] = 0
    inside[1:-1] = ~SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _Powers.of(len(data) + 1)
    total = np.empty(len(data) + 1, dtype=np.uint64)
    total[0] = 0
    np.cumsum(_BYTES[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), starts


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash and byte offset of every word of ``data``.

    Long data is hashed slice by slice, cut at white space; only a single word
    longer than a slice makes a longer one.
    """
    view = np.frombuffer(data, dtype=np.uint8)
    hashes, offsets, at = [], [], 0
    while at < len(view):
        end = min(at + SLICE, len(view))
        while end < len(view):
            gaps = np.flatnonzero(SPACE[view[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
                break
            end = min(end + SLICE, len(view))
        h, s = _hash_slice(view[at:end])
        hashes.append(h)
        offsets.append(s + at)
        at = end
    if not hashes:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    return np.concatenate(hashes), np.concatenate(offsets)


def hashed_texts(texts: Iterable[str | None], lower: bool = False) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn; null texts have none.

    Short texts are joined and hashed together, up to ``SLICE`` bytes at once.
    """
    pending: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        hashes, offsets = word_hashes(b"\n".join(pending))
        bounds = np.cumsum([0] + [len(x) + 1 for x in pending])
        cuts = np.searchsorted(offsets, bounds)
        for i in range(len(pending)):
            yield hashes[cuts[i] : cuts[i + 1]]

    for text in texts:
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        data = data.lower() if lower else data
        if pending and size + len(data) > SLICE:
            yield from flush()
            pending, size = [], 0
        pending.append(data)
        size += len(data) + 1
    if pending:
        yield from flush()


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, in order."""
    count = max(0, len(words) - length + 1)
    total = np.full(count, length, dtype=np.uint64)
    for i in range(length if count else 0):
        total = total * np.uint64(_BASE) + words[i : i + count]
        total ^= total >> np.uint64(29)
    return mix(total)


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of every ``length`` consecutive words.

    A shorter, non-empty sequence is one shingle as a whole; no words, no shingles.
    """
    if len(words) == 0:
        return np.empty(0, dtype=np.uint64)
    return np.unique(windows(words, min(len(words), length)))
