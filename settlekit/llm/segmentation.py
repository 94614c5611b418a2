"""Texts as SentencePiece ids: the N best segmentations, decoding, and token counts.

All white space is kept, so decoding gives back the exact text. As the model
expects, one space is put before every text. Texts are cut only where no piece
can reach across: before spaces that follow another character, and around line
feeds, tabs, vertical tabs and form feeds. Each partition works out every
distinct word with its spaces once and keeps it for later texts; nothing is
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from settlekit.llm.pieces import Pieces, best_segmentations, count_tokens, n_best
from settlekit.llm.shipping import shipped
from settlekit.llm.word_arrays import TextBlock, WordTokens, text_blocks

N_BEST = 3
#: Characters that no piece joins with others.
ALONE = np.zeros(256, dtype=bool)
ALONE[[ord(c) for c in "\t\n\v\f"]] = True


def after_space(block: TextBlock) -> TextBlock:
    """``block`` with one space before every text that isn't empty."""
    filled = np.diff(block.offsets) > 0
    data = np.insert(block.data, block.offsets[:-1][filled], ord(" "))
    return TextBlock(block.rows, data, block.offsets + np.append([0], np.cumsum(filled)))


def spaced_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word with the spaces before it, and what stands alone: its text's index, start and end."""
    space, alone = block.data == ord(" "), ALONE[block.data]
    begins = np.ones(len(block.data), dtype=bool)
    begins[1:] = (space[1:] & ~space[:-1]) | alone[1:] | alone[:-1]
    begins[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    return np.searchsorted(block.offsets, starts, side="right") - 1, starts, np.append(starts, len(block.data))[1:]


@lru_cache(maxsize=1)
def _pieces(model: str) -> Pieces:
    return Pieces.load(model)


@lru_cache(maxsize=1)
def _word_counts(model: str) -> WordTokens:
    """Token counts of words, kept while the worker process lives."""
    return WordTokens(lambda words: [[n] for n in count_tokens(words, _pieces(model))], cut=spaced_words)


@lru_cache(maxsize=1 << 16)
def _word_alternatives(model: str, word: str, n: int) -> list[tuple[float, list[int]]]:
    return n_best(word, n, _pieces(model))


def _with_gap(ids: list[int], best: float, second: float) -> list[int]:
    """The bits of two 32-bit numbers, the best log-probability and what the second best lacks, before the ids."""
    return [*np.array([best, best - second], dtype=np.float32).view(np.uint32).tolist(), *ids]


@lru_cache(maxsize=1)
def _word_segmentations(model: str) -> WordTokens:
    """Best segmentations of words, each after :func:`_with_gap`'s numbers, kept while the worker process lives."""
    return WordTokens(
        lambda words: [_with_gap(*x) for x in best_segmentations(words, _pieces(model))], 1 << 19, spaced_words
    )


def token_counts(docs: DataFrame, model: str) -> DataFrame:
    """Per row: ``doc_id``, ``n_words`` and ``n_tokens`` of the whole text; 0 for null and empty texts.

    Tokens include all white space; words are what stands between it.
    ``model`` is the path of a SentencePiece model file that executors can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            text, _, counts = _word_counts(model).look_up(after_space(block))
            columns = [
                block.rows.column("doc_id").cast(pa.int64()),
                pa.array(np.bincount(block.words()[0], minlength=block.n), pa.int64()),
                pa.array(np.bincount(text, weights=counts, minlength=block.n).astype(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    return shipped(docs.select("doc_id", "text")).mapInArrow(run, "doc_id bigint, n_words bigint, n_tokens bigint")


def combine(
    ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, gaps: np.ndarray, alternatives, n: int
) -> list[tuple[float, np.ndarray]]:
    """The ``n`` best segmentations of a text: what each loses against the best, and its ids.

    Words are segmented independently, so the n best segmentations of a text
    differ from the best one only in the n - 1 words whose second choice costs
    least. ``alternatives(k)`` gives word k's own n best.
    """
    cheapest = np.argsort(gaps, kind="stable")[: n - 1] if len(gaps) else []
    cheapest = sorted(int(k) for k in cheapest if np.isfinite(gaps[k]))
    options = [alternatives(k) for k in cheapest]
    choices = []
    for chosen in product(*(range(len(o)) for o in options)):
        loss = sum(o[0][0] - o[c][0] for o, c in zip(options, chosen, strict=True))
        choices.append((loss, chosen))
    results = []
    for loss, chosen in sorted(choices)[:n]:
        parts, at = [], 0
        for k, option, c in zip(cheapest, options, chosen, strict=True):
            if c:
                parts += [ids[at : starts[k]], np.array(option[c][1], dtype=ids.dtype)]
                at = starts[k] + sizes[k]
        results.append((loss, np.concatenate([*parts, ids[at:]]) if parts else ids))
    return results


def n_best_segmentations(docs: DataFrame, model: str, n: int = N_BEST) -> DataFrame:
    """Per row and rank from 1 to ``n``: ``doc_id``, ``rank``, ``log_probability`` and ``ids``.

    A text has fewer ranks if it has fewer segmentations; null and empty texts
    have one without ids. ``ids`` are little-endian unsigned 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(after_space, text_blocks(batches)):
            text, sizes, values = _word_segmentations(model).look_up(block)
            _, word_starts, word_ends = spaced_words(block)
            heads = np.cumsum(sizes) - sizes
            best, gaps = (values[heads + k].view(np.float32).astype(np.float64) for k in (0, 1))
            inside = np.ones(len(values), dtype=bool)
            inside[heads] = inside[heads + 1] = False
            ids, sizes = values[inside].astype("<u4"), sizes - 2
            starts = np.cumsum(sizes) - sizes
            bounds = np.searchsorted(text, np.arange(block.n + 1))
            totals = np.bincount(text, weights=best, minlength=block.n)
            rows: list[tuple[int, int, float, bytes]] = []
            for doc in range(block.n):
                low, high = bounds[doc], bounds[doc + 1]
                first = starts[low] if low < len(starts) else len(ids)
                last = starts[high] if high < len(starts) else len(ids)

                def alternatives(k: int, low: int = low) -> list[tuple[float, list[int]]]:
                    word = block.data[word_starts[low + k] : word_ends[low + k]].tobytes().decode("utf-8", "replace")
                    return _word_alternatives(model, word, n)

                found = combine(ids[first:last], starts[low:high] - first, sizes[low:high], gaps[low:high], alternatives, n)
                rows += ((doc, rank, totals[doc] - loss, x.tobytes()) for rank, (loss, x) in enumerate(found, 1))
            doc, rank, score, encoded = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column("doc_id").cast(pa.int64()).take(pa.array(doc)),
                    pa.array(rank, pa.int32()),
                    pa.array(score, pa.float64()),
                    pa.array(encoded, pa.binary()),
                ],
                ["doc_id", "rank", "log_probability", "ids"],
            )

    schema = "doc_id bigint, rank int, log_probability double, ids binary"
    return shipped(docs.select("doc_id", "text")).mapInArrow(run, schema)


def decoded(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the ``text`` its ``ids`` stand for in place of them."""
    kept = [c for c in encoded.columns if c != "ids"]
    schema = ", ".join([*(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in kept), "text string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = _pieces(model)
            texts = [pieces.decode(np.frombuffer(x.as_buffer(), dtype="<u4").tolist()) for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts)], [*kept, "text"])

    return shipped(encoded).mapInArrow(run, schema)
