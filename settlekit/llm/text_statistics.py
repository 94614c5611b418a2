"""Counts that describe a text's form: words, symbols, capitals and repetition.

All counts cover the whole text; a null text counts as empty. Words are runs of
characters other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from settlekit.llm.shipping import shipped
from settlekit.llm.word_arrays import SPACE, TextBlock, mix, segment_hashes, text_blocks

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper",
    "n_digits",
    "n_marks",
    "n_lines",
    "n_distinct_words",
]
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?;:=_@^~{}[]()/\\+"


def _table(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


_SYMBOL = _table(SYMBOLS)
_MARK = _table(MARKS)
_UPPER = _table(bytes(range(ord("A"), ord("Z") + 1)))
_DIGIT = _table(b"0123456789")
_FIRST_BYTE = _table(bytes([*range(0x80), *range(0xC0, 0x100)]))


def repeats(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether its text holds an equal item anywhere, and whether one comes earlier."""
    keys = mix(hashes + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    anywhere, earlier = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    anywhere[order[1:][same]] = anywhere[order[:-1][same]] = True
    earlier[order[1:][same]] = True
    return anywhere, earlier


def count_block(block: TextBlock) -> dict[str, np.ndarray]:
    """The counts of every text of a block."""
    data, n = block.data, block.n
    text, starts, ends = block.words()
    hashes = segment_hashes(data, starts, ends)
    of_text = lambda where, mask: np.bincount(where[mask], minlength=n)

    covered = np.zeros(len(text), dtype=bool)
    if len(text) >= 3:
        whole = np.flatnonzero(text[2:] == text[:-2])
        windows = mix(mix(hashes[whole] * np.uint64(3) + hashes[whole + 1]) + hashes[whole + 2])
        twice = whole[repeats(text[whole], windows)[0]]
        for k in range(3):
            covered[twice + k] = True

    line_text, line_starts, line_ends = block.segments(data == 0x0A)
    words_before = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    with_word = words_before[1] > words_before[0]
    line_text, line_starts, line_ends = line_text[with_word], line_starts[with_word], line_ends[with_word]
    seen = repeats(line_text, segment_hashes(data, line_starts, line_ends))[1]
    return {
        "n_words": np.bincount(text, minlength=n),
        "word_chars": block.per_text(_FIRST_BYTE[data] & ~SPACE[data]),
        "n_symbols": block.per_text(_SYMBOL[data]),
        "n_dup_lines": of_text(line_text, seen),
        "n_repeat_words": of_text(text, covered),
        "n_upper": block.per_text(_UPPER[data]),
        "n_digits": block.per_text(_DIGIT[data]),
        "n_marks": block.per_text(_MARK[data]),
        "n_lines": np.bincount(line_text, minlength=n),
        "n_distinct_words": of_text(text, ~repeats(text, hashes)[1]),
    }


def free_names(taken: list[str], *wanted: str) -> list[str]:
    """The wanted column names, each with as many underscores added as set it apart from ``taken``."""
    used, names = {c.lower() for c in taken}, []
    for name in wanted:
        while name.lower() in used:
            name += "_"
        names.append(name)
    return names


def with_statistics(docs: DataFrame, keep: list[str], into: str = "text_counts", text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` and a struct column holding :data:`COUNTS`.

    Rows come back as they are, repeated ones too.
    """
    counts = T.StructType([T.StructField(c, T.LongType(), False) for c in COUNTS])
    schema = T.StructType([docs.schema[c] for c in keep]).add(into, counts, False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            found = count_block(block)
            added = pa.StructArray.from_arrays([pa.array(found[c], pa.int64()) for c in COUNTS], COUNTS)
            yield pa.RecordBatch.from_arrays([*(block.rows.column(c) for c in keep), added], [*keep, into])

    return shipped(docs.select(*dict.fromkeys([*keep, text]))).mapInArrow(run, schema)
