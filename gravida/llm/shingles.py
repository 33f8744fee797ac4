"""Words and word shingles of an Arrow string column as 64-bit hashes, computed by numpy.

Words are runs of bytes other than space and tab to carriage return; A-Z count
as a-z. A text's shingles are its windows of `width` words; a text with fewer
words has its whole word sequence as its only shingle, and one without words
has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
#: Texts are hashed in runs of about this many bytes, which bounds memory.
RUN_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random value per byte, and the same with A-Z as a-z.
BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_VALUES = BYTES.copy()
_VALUES[65:91] = BYTES[97:123]
#: Bytes that end a word.
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_powers: list[np.ndarray] = []


def _powers_up_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        n = max(n, RUN_BYTES + 1)
        _powers.clear()
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            each = np.full(n, base, dtype=np.uint64)
            each[0] = 1
            _powers.append(np.multiply.accumulate(each))
    return _powers


def text_runs(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) for runs of rows of bounded size; null is empty.

    `lower` puts letters of all scripts into lower case.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(int(np.searchsorted(ends, before + RUN_BYTES, side="right")), at + 1)
        run = texts.slice(at, to - at).fill_null("").cast(pa.large_string())
        run = pc.utf8_lower(run) if lower else run
        offsets = np.frombuffer(run.buffers()[1], dtype=np.int64)[run.offset : run.offset + len(run) + 1]
        data = run.buffers()[2]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        yield at, data[offsets[0] : offsets[-1]], offsets - offsets[0]
        at = to


class Parts:
    """Hashes of any parts of a run of bytes."""

    def __init__(self, data: np.ndarray, values: np.ndarray):
        up, self._down = _powers_up_to(len(data) + 1)
        self._total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=self._total[1:])

    def part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from start to end, wherever they stand."""
        return mix((self._total[end] - self._total[start]) * self._down[start])


class Words(Parts):
    """The words of a run of texts: row i has those from bounds[i] to bounds[i + 1]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES):
        super().__init__(data, _VALUES)
        inside = np.concatenate(([False], ~breaks[data], [False]))
        edge = inside[1:] != inside[:-1]
        # A row's end also ends its last word.
        inner = offsets[1:-1]
        inner = inner[(inner > 0) & (inner < len(data))]
        joined = np.unique(inner[inside[inner] & inside[inner + 1]])
        self.start = np.flatnonzero(edge & inside[1:])
        self.end = np.flatnonzero(edge & inside[:-1])
        if len(joined):
            self.start = np.sort(np.concatenate((self.start, joined)))
            self.end = np.sort(np.concatenate((self.end, joined)))
        self.bounds = np.searchsorted(self.start, offsets)

    def hashes(self) -> np.ndarray:
        return self.part(self.start, self.end)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each window of `width` words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + hashes[i : i + n]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) for every row."""
    for first, data, offsets in text_runs(texts):
        words = Words(data, offsets)
        hashes = words.hashes()
        all_windows = windows(hashes, width)
        for i in range(len(offsets) - 1):
            a, b = int(words.bounds[i]), int(words.bounds[i + 1])
            if b - a >= width:
                yield first + i, distinct(all_windows[a : b - width + 1])
            elif b > a:
                yield first + i, mix(windows(hashes[a:b], b - a) + np.uint64(b - a))
            else:
                yield first + i, np.zeros(0, dtype=np.uint64)


class Lookup:
    """Finds which of many hashes are among the kept ones."""

    def __init__(self, kept: np.ndarray):
        self.kept = distinct(kept)
        self._possible = np.zeros(1 << 22, dtype=bool)
        self._possible[self._short(self.kept)] = True

    def _short(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self._possible) - 1)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places in hashes, numbers in kept) of those that are kept."""
        at = np.flatnonzero(self._possible[self._short(hashes)])
        if not len(at):
            return at, at
        number = np.minimum(np.searchsorted(self.kept, hashes[at]), len(self.kept) - 1)
        same = self.kept[number] == hashes[at]
        return at[same], number[same]
