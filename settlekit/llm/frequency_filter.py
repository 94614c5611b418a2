"""A language model of word pairs whose counts are in a log-frequency Bloom filter.

The filter holds word pairs with their counts on a logarithmic scale: a pair is
inserted once for every level up to its own, and reading it probes level after
level until one is missing. Filters never miss what was inserted, and a false
hit is rarer the higher the level. Counts up to four are levels of their own.

A word's probability after another is a mixture of the pair's share among all
that followed the first word, and of the second word's share of all tokens. It
is the word's own probability times a factor for the pair, so a text's score is
its score by single words plus the logarithms of those factors.

Every pair of the training texts enters the filter, so it grows with them. It
is made of segments of bounded size; a hash deals the pairs to segments. Texts
are not scored where they are: each pair to be looked up travels to its segment
once, packed into seven bytes with all else that its factor needs, and only sums
per text come back. No segment is read twice and no process holds more than one.

Two tables of bounded size are sent to all workers: exact counts of words and
of pairs that make up at least one in ``MAX_FREQUENT`` of the training tokens.
Rarer words' exact counts are looked up by a join. In the factor of a pair, a
rarer word counts as being as frequent as the table's rarest, which makes the
pair's probability too small, never too large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.llm.shipping import shipped
from settlekit.llm.word_arrays import FOLDED, TextBlock, mix, segment_hashes, text_blocks
from settlekit.session import work_dir

MAX_FREQUENT = 1 << 20
#: A pair found less often stays out of the table of frequent pairs in any case.
MIN_FREQUENT_PAIR = 4096
#: Training tokens for each segment beyond the first ``MIN_SEGMENTS``.
SEGMENT_TOKENS = 1 << 22
MIN_SEGMENTS = 64
#: Tokens whose pairs a worker sorts by segment at once.
DEALT_TOKENS = 1 << 20
#: Ratio of neighbouring count levels above the first four.
STEP = 1.25
BITS_PER_ENTRY = 16
PROBES = 6
#: Weight of word pairs against single words, after a frequent word and after another.
PAIR_WEIGHT = 0.5
RARE_PAIR_WEIGHT = 0.1

#: What stands for the end of a text.
END = np.uint64(0x5851F42D4C957F2D)
#: A packed pair is the lower bits of its hash and a value, in seven bytes; the upper bits of the hash give its segment.
VALUE_BITS, HASH_BITS, PACKED_BYTES = np.uint64(16), np.uint64(40), 7
_LOW = (np.uint64(1) << HASH_BITS) - np.uint64(1)
_VALUE = (np.uint64(1) << VALUE_BITS) - np.uint64(1)


def _levels() -> np.ndarray:
    """The least count of each level."""
    found = [1]
    while found[-1] < 1 << 60:
        found.append(max(found[-1] + 1, int(found[-1] * STEP)))
    return np.array(found, dtype=np.float64)


LEVELS = _levels()
#: What a level is read as: the geometric mean of its least and largest count.
LEVEL_COUNTS = np.append(0, np.sqrt(LEVELS * np.append(LEVELS[1:] - 1, LEVELS[-1])))


def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(3) + second)


@dataclass(frozen=True)
class FrequencyFilter:
    """The bits of a filter; their number is a power of two."""

    bits: np.ndarray

    @classmethod
    def build(cls, ngrams: np.ndarray, counts: np.ndarray) -> FrequencyFilter:
        levels = np.searchsorted(LEVELS, counts, side="right")
        size = 1 << max(int(levels.sum() * BITS_PER_ENTRY) - 1, 63).bit_length()
        made = cls(np.zeros(size // 8, dtype=np.uint8))
        for level in range(1, int(levels.max(initial=0)) + 1):
            for place in made._places(ngrams[levels >= level], level):
                np.bitwise_or.at(made.bits, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))
        return made

    def counts(self, ngrams: np.ndarray) -> np.ndarray:
        """The middle of each n-gram's level; 0 where it isn't in the filter."""
        found, alive, level = np.zeros(len(ngrams), dtype=np.int64), np.arange(len(ngrams)), 0
        while len(alive) and level < len(LEVELS):
            level += 1
            hit = np.ones(len(alive), dtype=bool)
            for place in self._places(ngrams[alive], level):
                hit &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
            alive = alive[hit]
            found[alive] = level
        return LEVEL_COUNTS[found]

    def _places(self, ngrams: np.ndarray, level: int) -> Iterator[np.ndarray]:
        """The bits that stand for n-grams at a level."""
        first = mix(ngrams + np.uint64(level * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF))
        second = mix(first) | np.uint64(1)
        for k in range(PROBES):
            yield (first + np.uint64(k) * second) & np.uint64(len(self.bits) * 8 - 1)


def tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every token: the words with A-Z in lower case, then one end per text."""
    text, starts, ends = block.words()
    hashes = segment_hashes(block.data, starts, ends, FOLDED)
    places = np.searchsorted(text, np.arange(block.n), side="right")
    return np.insert(text, places, np.arange(block.n)), np.insert(hashes, places, END)


def before(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The token before each token; a text begins after an end."""
    previous = np.roll(hashes, 1)
    previous[np.flatnonzero(np.diff(text, prepend=-1))] = END
    return previous


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each wanted value: its place in the sorted ``known``, and whether it is there."""
    place = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
    return place, (known[place] == wanted) if len(known) else np.zeros(len(wanted), dtype=bool)


def _table(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """``ngram`` and ``n`` of all ``rows``, sorted by the n-gram's hash."""
    found = rows.toPandas()
    ngrams = found["ngram"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(ngrams)
    return ngrams[order], found["n"].to_numpy(dtype=np.float64)[order]


@dataclass(frozen=True)
class FrequentCounts:
    """Exact counts of frequent words and pairs, the count from which a word is frequent, and the smoothed total."""

    words: np.ndarray
    word_counts: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray
    least: float
    mass: float

    def word(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's count, 0 if it is not frequent, and whether it is."""
        distinct, which = np.unique(hashes, return_inverse=True)
        place, found = _find(self.words, distinct)
        counts = np.where(found, self.word_counts[place] if len(self.words) else 0.0, 0.0)
        return counts[which], found[which]

    def pair(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count and whether it is frequent."""
        place, found = _find(self.pairs, hashes)
        return np.where(found, self.pair_counts[place] if len(self.pairs) else 0.0, 0.0), found

    def weights(self, text: np.ndarray, n: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logarithms of a pair's factor: to base 10 without the pair, and to base 2 what each of its occurrences adds.

        With weight w, previous word's count c and the word's own probability q
        the factor is (1 - w) * (1 + pairs * w / ((1 - w) * c * q)).
        """
        first = np.diff(text, prepend=-1) != 0
        end, known_end = self.word(np.array([END]))
        previous = np.where(first, end[0], np.roll(n, 1))
        known = np.where(first, known_end[0], np.roll(found, 1))
        weight = np.where(known, PAIR_WEIGHT, RARE_PAIR_WEIGHT if self.least > 1 else 0.0)
        expected = np.where(known, previous, self.least) * (np.where(found, n, self.least) + 0.5) / self.mass
        with np.errstate(divide="ignore"):
            return np.log10(1 - weight), np.maximum(np.log2(weight / ((1 - weight) * expected)), -127.0)


def _word_counts(docs: DataFrame) -> DataFrame:
    """How often (``n``) each word (``ngram``) occurs in the texts of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _gathered(batches, lambda block: (tokens(block)[1],)):
            words, n = np.unique(found[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n, pa.int64())], ["ngram", "n"])

    return shipped(docs.select("text")).mapInArrow(run, "ngram bigint, n bigint").groupBy("ngram").agg(F.sum("n").alias("n"))


def _gathered(
    batches: Iterator[pa.RecordBatch], arrays: Callable[[TextBlock], tuple[np.ndarray, ...]]
) -> Iterator[tuple[np.ndarray, ...]]:
    """``arrays`` of blocks, joined until the first ones hold ``DEALT_TOKENS`` items."""
    held, size = [], 0
    for block in text_blocks(batches):
        held.append(arrays(block))
        size += len(held[-1][0])
        if size >= DEALT_TOKENS:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def _segments_of(pairs: np.ndarray, segments: int) -> np.ndarray:
    return ((pairs >> HASH_BITS) % np.uint64(segments)).astype(np.int64)


def _slices(values: np.ndarray, bounds: np.ndarray, width: int = 8) -> pa.Array:
    """The lowest ``width`` bytes of each of the ``values`` between every two neighbouring ``bounds``."""
    data = pa.py_buffer(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize)[:, :width]))
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * width), data]).cast(pa.binary())


def _unpacked(pairs: pa.Scalar) -> np.ndarray:
    """Packed pairs as whole numbers."""
    packed = np.frombuffer(pairs.as_buffer(), dtype=np.uint8).reshape(-1, PACKED_BYTES)
    whole = np.zeros((len(packed), 8), dtype=np.uint8)
    whole[:, :PACKED_BYTES] = packed
    return whole.view(np.uint64).ravel()


def _pair_filter(docs: DataFrame, segments: int, frequent: int) -> DataFrame:
    """Per segment with pairs: its ``bits``, and ``frequent`` pairs that occur at least that often, with their counts."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(block: TextBlock) -> tuple[np.ndarray]:
            text, hashes = tokens(block)
            return (pair(before(text, hashes), hashes),)

        for (found,) in _gathered(batches, pairs):
            found, n = np.unique(found, return_counts=True)
            # A count too large for its bits is spread over several entries.
            parts = -(-n // int(_VALUE))
            part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            found, n = np.repeat(found, parts), np.repeat(n // parts, parts) + (part < np.repeat(n % parts, parts))
            segment = _segments_of(found, segments)
            order = np.argsort(segment, kind="stable")
            packed = (found[order] & _LOW) << VALUE_BITS | n[order].astype(np.uint64)
            bounds = np.searchsorted(segment[order], np.arange(segments + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(segments)), _slices(packed, bounds, PACKED_BYTES)], ["segment", "pairs"]
            )

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        packed = np.concatenate([_unpacked(pairs) for pairs in rows.column("pairs")])
        distinct, which = np.unique(packed >> VALUE_BITS, return_inverse=True)
        counts = np.bincount(which, weights=packed & _VALUE)
        common = counts >= frequent
        lists = lambda values: pa.array([values], pa.list_(pa.int64()))
        return pa.table(
            {
                "segment": pa.array([key[0].as_py()], pa.int64()),
                "bits": pa.array([FrequencyFilter.build(distinct, counts).bits.tobytes()], pa.binary()),
                "frequent": lists(distinct[common].astype(np.int64)),
                "counts": lists(counts[common].astype(np.int64)),
            }
        )

    dealt = shipped(docs.select("text")).mapInArrow(deal, "segment bigint, pairs binary")
    return dealt.groupBy("segment").applyInArrow(build, "segment bigint, bits binary, frequent array<bigint>, counts array<bigint>")


def _placed(pairs: np.ndarray, segments: int) -> np.ndarray:
    """A pair's segment and the lower bits of its hash, which name it there."""
    return _segments_of(pairs, segments).astype(np.uint64) << HASH_BITS | (pairs & _LOW)


def _prints(block: TextBlock) -> np.ndarray:
    """A 64-bit hash of every text."""
    return segment_hashes(block.data, block.offsets[:-1], block.offsets[1:]).view(np.int64)


def _pair_factors(docs: DataFrame, filter_segments: DataFrame, segments: int, sent: Broadcast) -> DataFrame:
    """``print`` of each text and the sum ``factors`` over its pairs that are in the filter, one row per row of ``docs``.

    Every pair that is not frequent goes to its segment, and sums per text come back.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: FrequentCounts = sent.value

        def events(block: TextBlock) -> tuple[np.ndarray, ...]:
            text, hashes = tokens(block)
            n, found = known.word(hashes)
            each = known.weights(text, n, found)[1]
            pairs = pair(before(text, hashes), hashes)
            rest = ~known.pair(_placed(pairs, segments))[1]
            value = ((each[rest] + 128) * 256).astype(np.uint64)
            return pairs[rest], value, np.bincount(text[rest], minlength=block.n), _prints(block)

        for number, (pairs, value, sizes, prints) in enumerate(_gathered(batches, events)):
            n = len(sizes)
            segment, text = _segments_of(pairs, segments), np.repeat(np.arange(n), sizes)
            order = np.argsort(segment, kind="stable")
            packed = (pairs[order] & _LOW) << VALUE_BITS | value[order]
            bounds = np.searchsorted(segment[order], np.arange(segments + 1))
            per_text = np.bincount(segment * n + text, minlength=segments * n).astype(np.uint32)
            # The texts' hashes travel with the first segment's pairs alone.
            names = np.append(0, np.full(segments, n)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(segments)),
                    pa.array(np.full(segments, TaskContext.get().partitionId() << 32 | number)),
                    _slices(packed, bounds, PACKED_BYTES),
                    _slices(per_text, np.arange(segments + 1) * n, 4),
                    _slices(prints, names),
                ],
                ["segment", "batch", "pairs", "sizes", "prints"],
            )

    def answer(questions: pa.Table, segment: pa.Table) -> pa.Table:
        bits = [np.frombuffer(b.as_buffer(), dtype=np.uint8) for b in segment.column("bits")] or [np.zeros(8, dtype=np.uint8)]
        read, sums = FrequencyFilter(bits[0]), []
        for packed, sizes in zip(questions.column("pairs"), questions.column("sizes"), strict=True):
            packed, sizes = _unpacked(packed), np.frombuffer(sizes.as_buffer(), dtype=np.uint32)
            n = read.counts(packed >> VALUE_BITS)
            factor = np.log10(1 + n * np.exp2((packed & _VALUE) / 256 - 128))
            text = np.repeat(np.arange(len(sizes)), sizes)
            sums.append(np.bincount(text, weights=factor, minlength=len(sizes)).astype(np.float32).tobytes())
        return pa.table({"segment": questions.column("segment"), "batch": questions.column("batch"), "sums": sums, "prints": questions.column("prints")})

    def gather(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("segment")
        factors = sum(np.frombuffer(s.as_buffer(), dtype=np.float32).astype(np.float64) for s in rows.column("sums"))
        prints = np.frombuffer(b"".join(rows.column("prints").to_pylist()), dtype=np.int64)
        return pa.table({"print": prints, "factors": factors})

    asked = shipped(docs.select("text")).mapInArrow(ask, "segment bigint, batch bigint, pairs binary, sizes binary, prints binary")
    answered = (
        asked.groupBy("segment")
        .cogroup(filter_segments.select("segment", "bits").groupBy("segment"))
        .applyInArrow(answer, "segment bigint, batch bigint, sums binary, prints binary")
    )
    return answered.groupBy("batch").applyInArrow(gather, "print bigint, factors double")


def _single_words(docs: DataFrame, segments: int, sent: Broadcast) -> DataFrame:
    """What is known of each row of ``docs`` from the tables of frequent words and pairs, and its ``rare`` words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: FrequentCounts = sent.value
        for block in text_blocks(batches):
            text, hashes = tokens(block)
            n, found = known.word(hashes)
            without, each = known.weights(text, n, found)
            together, _ = known.pair(_placed(pair(before(text, hashes), hashes), segments))
            per_text = lambda values: np.bincount(text, weights=values, minlength=block.n)
            rare = ~found
            offsets = np.append([0], np.cumsum(np.bincount(text[rare], minlength=block.n))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    *(block.rows.column(c) for c in ("doc_id", "held_out")),
                    pa.array(_prints(block)),
                    pa.array(np.bincount(text, minlength=block.n), pa.int64()),
                    pa.array(per_text(found).astype(np.int64)),
                    pa.array(per_text(np.where(found, np.log10((n + 0.5) / known.mass), 0.0))),
                    pa.array(per_text(without + np.log10(1 + together * np.exp2(each)))),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[rare].view(np.int64))),
                ],
                ["doc_id", "held_out", "print", "n_tokens", "n_known", "base_score", "factors", "rare"],
            )

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, print bigint, n_tokens bigint, "
        "n_known bigint, base_score double, factors double, rare array<bigint>"
    )
    return shipped(docs).mapInArrow(score, schema)


def language_scores(docs: DataFrame, training: Column) -> DataFrame:
    """Score the whole text of every row with what the rows where ``training`` holds teach.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (single words with additive
    smoothing, exact counts) and ``score`` (the filter's model), both as the
    log10 probability of the text with its end. Null texts count as empty.
    Without training rows all scores are 0. Repeated rows are scored each.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "language-model")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    taught = docs.where(F.coalesce(training, F.lit(False)))
    words = stored(_word_counts(taught), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    least, segments = max(total / MAX_FREQUENT, 1.0), MIN_SEGMENTS + total // SEGMENT_TOKENS
    mass = total + 0.5 * (distinct + 1)
    model = stored(_pair_filter(taught, segments, max(MIN_FREQUENT_PAIR, -(-total // MAX_FREQUENT))), "filter")
    frequent = model.select("segment", F.explode(F.arrays_zip("frequent", "counts")).alias("pair")).select(
        (F.shiftleft("segment", int(HASH_BITS)) + F.col("pair.frequent")).alias("ngram"), F.col("pair.counts").alias("n")
    )
    known = FrequentCounts(*_table(words.where(F.col("n") >= least)), *_table(frequent), least, mass)
    sent = spark.sparkContext.broadcast(known)

    asked = docs.select("doc_id", "text", (~F.coalesce(training, F.lit(False))).alias("held_out"))
    scored = stored(_single_words(asked, segments, sent).withColumn("row", F.monotonically_increasing_id()), "scored")
    looked_up = (
        scored.select("row", F.explode("rare").alias("ngram"))
        .join(words.where(F.col("n") < least), "ngram", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("more_known"),
            F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(float(mass)))).alias("more_base"),
        )
    )
    # Equal texts have equal factors, and each row of them brought its own.
    by_filter = _pair_factors(docs, model, segments, sent).groupBy("print").agg(F.avg("factors").alias("more_factors"))
    base = F.col("base_score") + F.coalesce("more_base", F.lit(0.0))
    return scored.join(looked_up, "row", "left").join(by_filter, "print", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("bigint").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("factors") + F.coalesce("more_factors", F.lit(0.0))).alias("score"),
    )
