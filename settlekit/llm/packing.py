"""Documents packed into training sequences by first-fit decreasing.

A document is its token ids and an end id. It is cut into pieces of a full
sequence and a rest. Pieces are dealt at random into groups of bounded size,
and each group is packed on its own: pieces from long to short, each into the
first sequence with room for it. A tournament tree over the sequences' free
room finds that sequence in logarithmic time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.shipping import shipped
from settlekit.llm.word_arrays import WordTokens, text_blocks

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_PIECES = 4096


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> WordTokens:
    """Token ids of words, kept while the worker process lives."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(tokenizer)
    return WordTokens(lambda words: [e.ids for e in encoder.encode_batch_fast(words, add_special_tokens=False)])


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Per piece of at most ``size`` tokens: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``.

    ``tokenizer`` is the file of a tokenizer that drops white space; executors
    read it at that path. ``ids`` are little-endian unsigned 32-bit numbers. A
    null or empty text is the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            text, sizes, ids = _word_ids(tokenizer).look_up(block)
            tokens = np.bincount(text, weights=sizes, minlength=block.n).astype(np.int64) + 1
            ends = np.cumsum(tokens)
            all_ids = np.full(int(ends[-1]), end_id, dtype="<u4")
            inside = np.ones(len(all_ids), dtype=bool)
            inside[ends - 1] = False
            all_ids[inside] = ids
            pieces = -(-tokens // size)
            doc = np.repeat(np.arange(block.n), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
            begins = np.append((ends - tokens)[doc] + start, ends[-1])
            values = pa.Array.from_buffers(
                pa.large_binary(), len(doc), [None, pa.py_buffer(begins * 4), pa.py_buffer(all_ids)]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column("doc_id").cast(pa.int64()).take(pa.array(doc)),
                    pa.array(start),
                    pa.array(np.diff(begins)),
                    pa.array(tokens[doc]),
                    values.cast(pa.binary()),
                ],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return shipped(docs.select("doc_id", "text")).mapInArrow(run, schema)


def first_fit(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """For each length in turn: the first bin of capacity ``size`` with room for it, and its offset there."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [size] * (2 * leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins.append(node - leaves)
        offsets.append(size - room[node])
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, groups: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; sequences are filled from 0 without gaps."""
    group = F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups))

    def place(table: pa.Table) -> pa.Table:
        doc = table.column("doc_id").fill_null(-1).to_numpy()
        start, length = (table.column(c).to_numpy() for c in ("start", "length"))
        order = np.lexsort((start, doc, -length))
        bins, offsets = first_fit(length[order].tolist(), size)
        sequence = table.column("group").to_numpy() * (1 << 31) + np.array(bins)
        packed = table.take(pa.array(order)).drop_columns(["group"])
        return packed.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets, pa.int64()))

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, sequence_id bigint, offset bigint"
    return pieces.withColumn("group", group).groupBy("group").applyInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's tokens, packed: one row per piece with its ids and its place.

    The number of groups follows from the number and total size of the texts, so
    a group holds ``GROUP_PIECES`` pieces at most on average, of any corpus.
    Repeated rows are packed each. An empty table gives an empty result.
    """
    rows, octets = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = 1 + (rows + octets // size) // GROUP_PIECES
    return pack(token_pieces(docs, tokenizer, size), groups, size)
