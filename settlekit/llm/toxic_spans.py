"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals.

Only whole documents are labelled, so tokens get their labels first. A word
family is a word or the words with a common beginning. A family found in a far
larger share of toxic than of clean documents is a mark, and words of marked
families in toxic documents are toxic tokens; all other tokens are not.

The field is trained on sentences with those labels. A token's score is the sum
of the weights of its families, and a weight for toxic neighbours links tokens.
Forward and backward passes give each token's probability of being toxic. A
document's score is a logistic function of how many toxic tokens are expected
in it and of their share.

Training uses at most ``SAMPLE_ROWS`` labelled documents, those whose hashed
ids are smallest, without near copies of one another, and ``SENTENCES``
sentences of each. Scoring covers every row and whole texts in one pass without
a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.shipping import shipped
from settlekit.llm.text_statistics import repeats
from settlekit.llm.word_arrays import FOLDED, TextBlock, mix, segment_hashes, text_blocks
from settlekit.session import work_dir

SAMPLE_ROWS = 20_000
#: Sentences of a document that training reads: one without marks, the others with.
SENTENCES = 8
SENTENCE_TOKENS = 64
#: Bytes of the word beginnings that make families.
BEGINNINGS = (4, 5, 6, 7, 8)
#: A mark's share of toxic documents against its share of clean ones, and how many deviations it lies above chance.
MIN_LIFT = 4.0
MIN_DEVIATIONS = 5.0
MAX_MARKS = 50_000
PENALTY = 1e-6
#: Documents that score this or more count as toxic.
CUT = 0.3
#: Less likely tokens count as clean in a document's score, so that very long texts don't add up to toxic ones.
FAINT = 0.005
#: Tokens at least so likely to be toxic belong to a span.
SPAN_CUT = 0.5

_SEPARATORS = np.zeros(256, dtype=bool)
_SEPARATORS[[c for c in range(0x80) if not chr(c).isalnum()]] = True
_STOPS = np.zeros(256, dtype=bool)
_STOPS[list(b".!?\n")] = True
_CONTINUED = np.zeros(256, dtype=bool)
_CONTINUED[0x80:0xC0] = True


@dataclass(frozen=True)
class Tokens:
    """Tokens of a block: text index, start and end, the distinct word of each, and the first token of each sentence."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word: np.ndarray
    sentences: np.ndarray
    #: One row per distinct word: the hashes of its families, 0 where it has no such beginning.
    families: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> Tokens:
        # Capital letters with accents differ from small ones in one bit of their second byte.
        data = block.data.copy()
        accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[1:] != 0x97)) + 1
        data[accented] |= 0x20
        text, starts, ends = block.segments(_SEPARATORS[data])
        whole = segment_hashes(data, starts, ends, FOLDED)
        distinct, first, word = np.unique(whole, return_index=True, return_inverse=True)
        families = [distinct]
        for size in BEGINNINGS:
            cut = np.minimum(starts[first] + size, ends[first])
            hashes = mix(segment_hashes(data, starts[first], cut, FOLDED) + np.uint64(size))
            families.append(np.where(starts[first] + size <= ends[first], hashes, np.uint64(0)))
        stops = np.append(0, np.cumsum(_STOPS[data]))[starts]
        begins = np.diff(stops, prepend=-1).astype(bool) | np.diff(text, prepend=-1).astype(bool)
        sentence = np.flatnonzero(begins)
        place = np.arange(len(text)) - np.repeat(sentence, np.diff(np.append(sentence, len(text))))
        return cls(text, starts, ends, word, np.flatnonzero(place % SENTENCE_TOKENS == 0), np.stack(families, axis=1))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(np.append(self.sentences, len(self.text)))


def _known(families: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each family: its place in the sorted ``known``, and whether it is there."""
    place = np.minimum(np.searchsorted(known, families), max(len(known) - 1, 0))
    return place, (known[place] == families) & (families != 0) if len(known) else np.zeros(families.shape, dtype=bool)


def marginals(scores: np.ndarray, first: np.ndarray, sizes: np.ndarray, stay: float) -> tuple[np.ndarray, float]:
    """Probability of each token to be toxic, and the expected number of toxic tokens after a toxic one.

    ``first`` and ``sizes`` are the sentences' first tokens and lengths. A
    labelling's weight is the exponential of its toxic tokens' ``scores`` plus
    ``stay`` for every two of them in a row.
    """
    likely, runs, together = np.zeros(len(scores)), 0.0, np.exp(stay)
    order = np.argsort(sizes, kind="stable")
    for part in np.array_split(order, 8):
        if not len(part):
            continue
        place = np.arange(sizes[part].max())[:, None]
        inside = place < sizes[part]
        token = np.where(inside, first[part] + place, 0)
        odds = np.where(inside, np.exp(np.clip(scores[token], -30, 30)), 0.0)
        # Weight of all labellings up to (and from) each token that leave it clean or make it toxic, scaled to sum to 1.
        ahead, back = np.zeros((2, *odds.shape)), np.ones((2, *odds.shape))
        clean, toxic = np.ones(len(part)), np.zeros(len(part))
        for t in range(len(odds)):
            clean, toxic = clean + toxic, (clean + together * toxic) * odds[t]
            total = clean + toxic
            clean, toxic = clean / total, toxic / total
            ahead[0, t], ahead[1, t] = clean, toxic
        for t in range(len(odds) - 1, 0, -1):
            clean, toxic = back[0, t], back[1, t] * odds[t]
            total = clean + toxic
            back[0, t - 1], back[1, t - 1] = 1.0, (clean + together * toxic) / total
        both = ahead * back
        likely[token[inside]] = (both[1] / both.sum(axis=0))[inside]
        pair = ahead[1, :-1] * odds[1:] * back[1, 1:] * together
        rest = ahead[0, :-1] * (back[0, 1:] + odds[1:] * back[1, 1:]) + ahead[1, :-1] * back[0, 1:]
        runs += float((pair / (pair + rest)).sum())
    return likely, runs


@dataclass(frozen=True)
class SpanModel:
    """Weights of the known families, the score of a token without any, the weight of toxic neighbours, and the document's score."""

    families: np.ndarray
    weights: np.ndarray
    base: float
    stay: float
    document: tuple[float, float, float]

    def likely(self, tokens: Tokens) -> np.ndarray:
        """Every token's probability of being toxic."""
        place, known = _known(tokens.families, self.families)
        weights = np.where(known, self.weights[place] if len(self.weights) else 0.0, 0.0).sum(axis=1)
        return marginals((self.base + weights)[tokens.word], tokens.sentences, tokens.sizes, self.stay)[0]

    def score(self, expected: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Scores of documents from their expected number of toxic tokens and their number of tokens."""
        return 1 / (1 + np.exp(-np.clip(document_features(expected, tokens) @ np.array(self.document), -30, 30)))


def document_features(expected: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(expected)), np.log(expected + 0.1), np.log((expected + 0.05) / (tokens + 50))], axis=1)


def train_field(tokens: Tokens, toxic: np.ndarray, steps: int = 150) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Families, weights, base score and neighbour weight that make the labels ``toxic`` of ``tokens`` likeliest.

    Gradient steps with adaptive sizes on the penalised log-likelihood, which has one maximum.
    """
    known = np.unique(tokens.families[tokens.families != 0])
    place, used = _known(tokens.families, known)
    word, column = np.nonzero(used)
    place = place[word, column]
    inner = np.ones(len(toxic), dtype=bool)
    inner[tokens.sentences] = False
    runs = float((toxic[1:] & toxic[:-1] & inner[1:]).sum())
    labelled = np.bincount(tokens.word, weights=toxic, minlength=len(tokens.families))
    point = np.zeros(len(known) + 2)
    point[-2] = -4.0
    slow, square = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, steps + 1):
        weights = np.bincount(word, weights=point[place], minlength=len(tokens.families)) + point[-2]
        likely, expected_runs = marginals(weights[tokens.word], tokens.sentences, tokens.sizes, point[-1])
        missing = labelled - np.bincount(tokens.word, weights=likely, minlength=len(labelled))
        slope = np.concatenate(
            [np.bincount(place, weights=missing[word], minlength=len(known)), [missing.sum(), runs - expected_runs]]
        ) / len(toxic) - PENALTY * point
        slow, square = 0.9 * slow + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        point += 0.2 * (slow / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    heavy = np.abs(point[:-2]) > 0.01
    return known[heavy], point[:-2][heavy], float(point[-2]), float(point[-1])


def _logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Weights of least logistic loss, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (p - labels) / len(p) + 1e-4 * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features / len(p) + 1e-4 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return tuple(weights.tolist())


def _sample(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Stored ``doc_id``, ``toxic`` and ``text`` of the labelled documents to learn from, one of each group of near copies."""
    spark = docs.sparkSession
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(SAMPLE_ROWS)
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds three smallest hashes of word pairs; near copies share most of them."""
        for block in text_blocks(batches):
            text, starts, ends = block.words()
            words = segment_hashes(block.data, starts, ends, FOLDED)
            pairs = mix(words + mix(np.append(words[1:], np.uint64(0))))
            filled, first = np.unique(text, return_index=True)
            signs = []
            for k in range(3):
                least = np.zeros(block.n, dtype=np.uint64)
                if len(first):
                    least[filled] = np.minimum.reduceat(mix(pairs + np.uint64(k)), first)
                signs.append(pa.array(least.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*block.rows.columns, *signs], ["doc_id", "toxic", "text", "s0", "s1", "s2"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("bigint"), "toxic", "text")
    shipped(texts).mapInArrow(
        sign, "doc_id bigint, toxic int, text string, s0 bigint, s1 bigint, s2 bigint"
    ).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    firsts = signed.select("doc_id", "s0", "s1", "s2")
    for k in range(3):
        firsts = firsts.join(firsts.groupBy(f"s{k}").agg(F.min("doc_id").alias("doc_id")), [f"s{k}", "doc_id"], "left_semi")
    signed.join(F.broadcast(firsts.select("doc_id").distinct()), "doc_id").select("doc_id", "toxic", "text").write.parquet(
        f"{folder}/sample"
    )
    return spark.read.parquet(f"{folder}/sample")


def _marks(sample: DataFrame) -> np.ndarray:
    """Sorted hashes of the families that set toxic documents apart from clean ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            tokens = Tokens.of(block)
            families = tokens.families[tokens.word].ravel()
            text = np.repeat(tokens.text, tokens.families.shape[1])
            once = ~repeats(text, families)[1] & (families != 0)
            found, which = np.unique(families[once], return_inverse=True)
            toxic = block.rows.column("toxic").to_numpy()[text[once]]
            n = [np.bincount(which[toxic == k], minlength=len(found)) for k in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *(pa.array(x, pa.int64()) for x in n)], ["family", "toxic", "clean"])

    counts = shipped(sample).mapInArrow(count, "family bigint, toxic bigint, clean bigint").groupBy("family").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    bad, all_rows = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    if not bad or bad == all_rows:
        return np.zeros(0, dtype=np.uint64)
    share = (F.col("toxic") + F.col("clean")) / all_rows
    above = (F.col("toxic") - share * bad) / F.sqrt(share * (1 - share) * bad + 1)
    marked = counts.where(
        (above >= MIN_DEVIATIONS) & (F.col("toxic") * (all_rows - bad) >= MIN_LIFT * (F.col("clean") + 0.5) * bad)
    )
    rows = marked.orderBy(above.desc(), "family").limit(MAX_MARKS).select("family").toPandas()
    return np.sort(rows["family"].to_numpy(dtype=np.int64).view(np.uint64))


def _sentences(sample: DataFrame, marks: np.ndarray) -> DataFrame:
    """``toxic`` and ``text`` of some sentences of each document, those with marked words first."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            tokens = Tokens.of(block)
            if not len(tokens.text):
                continue
            marked = _known(tokens.families, marks)[1].any(axis=1)[tokens.word]
            hit = np.logical_or.reduceat(marked, tokens.sentences)
            text = tokens.text[tokens.sentences]
            order = np.lexsort((mix(np.arange(len(text), dtype=np.uint64)), ~hit, text))
            rank = np.arange(len(text)) - np.searchsorted(text[order], text[order])
            plain = ~hit[order]
            first_plain = plain & (np.diff(text[order] * 2 + plain, prepend=-1) != 0)
            chosen = order[(~plain & (rank < SENTENCES - 1)) | first_plain]
            raw, last = block.data.tobytes(), tokens.sentences + tokens.sizes - 1
            spans = zip(tokens.starts[tokens.sentences[chosen]].tolist(), tokens.ends[last[chosen]].tolist(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("toxic").take(pa.array(text[chosen])), pa.array([raw[a:b] for a, b in spans], pa.binary())],
                ["toxic", "text"],
            )

    return shipped(sample).mapInArrow(choose, "toxic int, text binary")


def fit(docs: DataFrame, labels: DataFrame) -> SpanModel | None:
    """Learn from ``labels`` (``doc_id``, ``toxic``) and the texts of ``docs``.

    Null or unknown labels and labels without a document are left out; of
    several labels of one document the highest counts. None without toxic or
    without clean documents.
    """
    folder = work_dir(docs.sparkSession, "toxic-sample")
    sample = _sample(docs, labels, folder)
    marks = _marks(sample)
    rows = _sentences(sample, marks).toPandas().sort_values(["text", "toxic"])
    if rows["toxic"].nunique() < 2:
        return None
    batch = pa.RecordBatch.from_pydict({"text": pa.array(rows["text"].tolist(), pa.large_binary())})
    (block,) = text_blocks(iter([batch]), max_bytes=1 << 62)
    tokens = Tokens.of(block)
    marked = _known(tokens.families, marks)[1].any(axis=1)[tokens.word]
    families, weights, base, stay = train_field(tokens, marked & (rows["toxic"].to_numpy()[tokens.text] == 1))
    field = SpanModel(families, weights, base, stay, (0.0, 0.0, 0.0))
    seen = _expected(sample, field, ["toxic"]).select("toxic", "expected", "tokens").toPandas().sort_values(["toxic", "expected", "tokens"])
    features = document_features(seen["expected"].to_numpy(), seen["tokens"].to_numpy())
    return SpanModel(families, weights, base, stay, _logistic(features, seen["toxic"].to_numpy()))


def _expected(docs: DataFrame, model: SpanModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with each text's ``expected`` toxic tokens, its ``tokens``, its ``score`` and its toxic ``spans``."""
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    span = "struct<start:bigint,length:bigint,probability:double>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            tokens = Tokens.of(block)
            likely = model.likely(tokens)
            expected = np.bincount(tokens.text, weights=np.where(likely < FAINT, 0, likely), minlength=block.n)
            n = np.bincount(tokens.text, minlength=block.n)
            toxic = np.flatnonzero(likely >= SPAN_CUT)
            # Neighbours of one sentence make one span, whose probability is that of its likeliest token.
            inner = np.ones(len(likely), dtype=bool)
            inner[tokens.sentences] = False
            first = np.flatnonzero(~((np.diff(toxic, prepend=-2) == 1) & inner[toxic]))
            last = np.append(first[1:], len(toxic))[: len(first)] - 1
            chars = np.append(0, np.cumsum(~_CONTINUED[block.data]))
            start, end = chars[tokens.starts[toxic[first]]], chars[tokens.ends[toxic[last]]]
            text = tokens.text[toxic[first]]
            spans = pa.StructArray.from_arrays(
                [
                    pa.array(start - chars[block.offsets[text]]),
                    pa.array(end - start),
                    pa.array(np.maximum.reduceat(likely[toxic], first) if len(first) else np.zeros(0)),
                ],
                ["start", "length", "probability"],
            )
            offsets = np.append(0, np.cumsum(np.bincount(text, minlength=block.n))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    *(block.rows.column(c) for c in keep),
                    pa.array(expected),
                    pa.array(n, pa.int64()),
                    pa.array(model.score(expected, n)),
                    pa.ListArray.from_arrays(pa.array(offsets), spans),
                ],
                [*keep, "expected", "tokens", "score", "spans"],
            )

    columns = f"{schema}, expected double, tokens bigint, score double, spans array<{span}>"
    return shipped(docs.select(*keep, "text")).mapInArrow(run, columns)


def score_documents(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """``doc_id``, ``score`` and toxic ``spans`` (start and length in characters, probability) of every row.

    Null and empty texts are scored as texts without tokens and repeated rows
    each; an empty table gives an empty result. Without a model scores are 0
    and there are no spans.
    """
    field = model or SpanModel(np.zeros(0, dtype=np.uint64), np.zeros(0), -30.0, 0.0, (-30.0, 0.0, 0.0))
    return _expected(docs, field, ["doc_id"]).select("doc_id", "score", "spans")
