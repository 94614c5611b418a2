"""Words and lines of many texts as numpy arrays.

Texts of an Arrow batch lie one after another in a single byte buffer. Words
and lines are found in that buffer with array operations and identified by a
64-bit hash of their bytes, so no Python object is made per word. White space
is the six ASCII characters space, tab, line feed, vertical tab, form feed and
carriage return; every other character belongs to a word.

A segment's hash is a polynomial in its bytes: prefix sums of
``table[byte] * BASE**position`` give every segment's value by one subtraction,
and multiplying by the inverse power removes its place in the buffer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15 | 3
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
FOLDED = EXACT.copy()
FOLDED[ord("A") : ord("Z") + 1] = EXACT[ord("a") : ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = EXACT) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for every pair of ``starts`` and ``ends``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(table[data] * _power(BASE, len(data)), out=sums[1:])
    inverse = _power(pow(BASE, -1, 1 << 64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass(frozen=True)
class TextBlock:
    """Some rows of a batch with the bytes of their texts; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n(self) -> int:
        return self.rows.num_rows

    def segments(self, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest runs of bytes that are no ``breaks`` and stay within a text: text index, start, end."""
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = ~breaks
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        return np.searchsorted(self.offsets, starts, side="right") - 1, starts, ends

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every word: its text's index, start and end."""
        return self.segments(SPACE[self.data])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of a per-byte array over each text."""
        sums = np.zeros(len(values) + 1, dtype=np.int64)
        np.cumsum(values, out=sums[1:])
        return np.diff(sums[self.offsets])


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut batches into blocks of whole texts of about ``max_bytes``; a longer text is a block of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield TextBlock(
                batch.slice(first, last - first),
                data[offsets[first] : offsets[last]],
                offsets[first : last + 1] - offsets[first],
            )
            first = last


class WordTokens:
    """Token ids of words, worked out once per distinct word and looked up with array operations.

    ``encode`` turns a list of words into their lists of ids; ``cut`` finds the
    words of a block. What is known is forgotten when it grows over
    ``max_words``, so memory stays bounded.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        max_words: int = 1 << 20,
        cut: Callable[[TextBlock], tuple[np.ndarray, np.ndarray, np.ndarray]] = TextBlock.words,
    ) -> None:
        self.encode, self.max_words, self.cut = encode, max_words, cut
        self._forget()

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.ids, self.sizes = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)

    def look_up(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the words of a block: text index and number of ids of each word, and all ids in order."""
        text, starts, ends = self.cut(block)
        if not len(text):
            return text, text, np.zeros(0, dtype=np.uint32)
        distinct, first, which = np.unique(
            segment_hashes(block.data, starts, ends), return_index=True, return_inverse=True
        )
        if len(self.place) > self.max_words:
            self._forget()
        keys = distinct.tolist()
        new = [k for k, key in enumerate(keys) if key not in self.place]
        if new:
            raw = block.data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            found = self.encode([raw[a:b].decode("utf-8", "replace") for a, b in spans])
            self.place.update(zip((keys[k] for k in new), range(len(self.place), len(self.place) + len(new)), strict=True))
            self.sizes = np.concatenate([self.sizes, np.array([len(x) for x in found], dtype=np.int64)])
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), dtype=np.uint32)])
        begins = np.cumsum(self.sizes) - self.sizes
        word = np.fromiter((self.place[key] for key in keys), dtype=np.int64, count=len(keys))[which]
        sizes = self.sizes[word]
        shift = np.repeat(begins[word] - (np.cumsum(sizes) - sizes), sizes)
        return text, sizes, self.ids[shift + np.arange(len(shift))]
