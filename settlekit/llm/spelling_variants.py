"""Spelling variants: words one edit apart, grouped under the form that is written far more often.

Two words are near when exactly one inserted, deleted or replaced letter turns
one into the other. Then their letter counts differ by one letter at most in
each direction, so the squared distance of the two count vectors is at most 2.
Products of blocks of count vectors give all those distances at once; the few
pairs that pass are verified letter by letter.

Only blocks that can hold near words meet. A word's shape is how many of its
letters fall into each of ``CLASSES`` classes; one edit keeps the shape, moves
one letter to another class, or adds one letter. So a block meets blocks of its
own length and the next, and of those only the neighbouring shapes. Large
shapes are cut into tiles of ``TILE_WORDS`` words, so no task holds more than
one tile and the words that it is compared with.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.llm.shipping import shipped
from settlekit.session import work_dir

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Letters of Western European languages; the range also holds the signs for times and divided by.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
#: A form is written at least so many times as often as its variant.
TIMES = 5
CLASSES = 5
TILE_WORDS = 1024
#: Words that a tile is compared with at once.
MET_WORDS = 4096


def letter_runs(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``min_letters`` letters, with A-Z in lower case.

    Whole texts are read; a null or empty text has no runs.
    """
    lowered = F.translate("text", CAPITALS, CAPITALS.lower())
    runs = F.regexp_extract_all(lowered, F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each word, padded with -1, and the words' lengths."""
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    codes = np.full((len(words), int(sizes.max(initial=0)) + 1), -1, dtype=np.int32)
    codes[np.arange(codes.shape[1]) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.int32)
    return codes, sizes


def _one_edit(short: np.ndarray, long: np.ndarray, sizes: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether one edit separates the words in each row; ``longer``: the second has one letter more."""
    width = short.shape[1]
    inside = np.arange(width) < sizes[:, None]
    same = (short == long) | ~inside
    replaced = (~same).sum(axis=1) == 1
    shifted = np.ones_like(same)
    shifted[:, :-1] = short[:, :-1] == long[:, 1:]
    shifted |= ~inside
    begin = np.logical_and.accumulate(same, axis=1).sum(axis=1)
    end = np.logical_and.accumulate(shifted[:, ::-1], axis=1).sum(axis=1)
    return np.where(longer, begin + end >= width, replaced)


def near_words(words: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of a word and another word that are exactly one edit apart."""
    codes, sizes = _codes(words + others)
    letters, place = np.unique(codes[codes >= 0], return_inverse=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(owner * len(letters) + place, minlength=len(sizes) * len(letters)).reshape(len(sizes), -1)
    # Single precision is exact for sums below 2 ** 24.
    counts = counts.astype(np.float32 if sizes.max(initial=0) < 2048 else np.float64)
    norms, one = np.square(counts).sum(axis=1)[:, None], np.ones((len(sizes), 1), dtype=counts.dtype)
    n = len(words)
    squared = np.hstack([counts, norms, one])[:n] @ np.hstack([-2 * counts, one, norms])[n:].T
    a, b = np.nonzero(squared <= 2)
    longer = sizes[n + b] - sizes[a]
    a, b, longer = (x[np.abs(longer) <= 1] for x in (a, b, longer))
    near = np.zeros(len(a), dtype=bool)
    step = max(1, (1 << 22) // codes.shape[1])
    for low in range(0, len(a), step):
        part = slice(low, low + step)
        first, second = a[part], n + b[part]
        swap = longer[part] < 0
        short, long = np.where(swap, second, first), np.where(swap, first, second)
        near[part] = _one_edit(codes[short], codes[long], sizes[short], longer[part] != 0)
    return a[near], b[near]


def _shape(word: Column) -> Column:
    """How many letters of a word fall into each class; letters outside ``LETTERS`` are in the last one."""
    letters = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))]
    known = [F.length(word) - F.length(F.translate(word, "".join(letters[k::CLASSES]), "")) for k in range(CLASSES - 1)]
    return F.array(*known, F.length(word) - sum(known, F.lit(0)))


def _meets(shape: Column) -> Column:
    """The shapes whose words look for near words among those of ``shape``: every two near words meet once."""
    moved = lambda to, out: F.array(*(shape[k] + int(k == to) - int(k == out) for k in range(CLASSES)))
    return F.array(
        shape,
        *(moved(to, out) for out in range(CLASSES) for to in range(out)),
        *(moved(None, out) for out in range(CLASSES)),
    )


def _compare(table: pa.Table) -> pa.Table:
    """Near words of one tile among the words of all tiles that meet it, in both directions."""
    table = table.combine_chunks()
    lists, own = table.column("words"), table.column("own").to_pylist()
    tiles = [(row.values.field("word").to_pylist(), row.values.field("n").to_numpy()) for row in lists]
    words, n = tiles[own.index(True)]
    found = {"word": [], "near": [], "near_n": []}

    def meet(others: list[str], others_n: np.ndarray, itself: bool) -> None:
        a, b = near_words(words, others)
        found["word"] += [words[i] for i in a]
        found["near"] += [others[i] for i in b]
        found["near_n"].append(others_n[b])
        if not itself:
            found["word"] += [others[i] for i in b]
            found["near"] += [words[i] for i in a]
            found["near_n"].append(n[a])

    meet(words, n, True)
    held, held_n = [], []
    for (others, others_n), itself in zip(tiles, own, strict=True):
        if not itself:
            held += others
            held_n.append(others_n)
        if len(held) >= MET_WORDS:
            meet(held, np.concatenate(held_n), False)
            held, held_n = [], []
    if held:
        meet(held, np.concatenate(held_n), False)
    return pa.table(
        {
            "word": pa.array(found["word"], pa.string()),
            "near": pa.array(found["near"], pa.string()),
            "near_n": np.concatenate(found["near_n"]),
        }
    )


def near_pairs(counts: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every ordered pair of near words of ``counts`` (``word``, ``n``).

    Words must be distinct. A word has at most as many near words as single
    edits with the letters in use can make, however large the table is.
    """
    shaped = counts.select("word", "n", _shape(F.col("word")).alias("shape"))
    sizes = shaped.groupBy("shape").agg(F.ceil(F.count(F.lit(1)) / TILE_WORDS).cast("int").alias("tiles"))
    tiles = (
        shaped.join(sizes, "shape")
        .groupBy("shape", F.pmod(F.xxhash64("word"), "tiles").alias("tile"))
        .agg(F.collect_list(F.struct("word", "n")).alias("words"))
    )
    met = (
        tiles.withColumn("home", F.explode(_meets(F.col("shape"))))
        .join(sizes.select(F.col("shape").alias("home"), "tiles"), "home")
        .withColumn("home_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .where("home <> shape OR home_tile <= tile")
        .select("home", "home_tile", "words", F.expr("home = shape AND home_tile = tile").alias("own"))
    )
    return shipped(met).groupBy("home", "home_tile").applyInArrow(_compare, "word string, near string, near_n bigint")


def variant_forms(words: DataFrame, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """One row per distinct word of at least ``MIN_LETTERS`` letters found ``min_count`` times or more.

    ``words`` has one row per occurrence in ``word``. Returns ``word``; ``form``,
    its most frequent near word (the first in code-point order of equals) if
    that has at least ``times`` its count, else null; ``root``, where following
    forms ends, the word itself without a form; ``n``, ``n_near`` (number of near
    words) and ``form_n``. Null words are left out and an empty table gives an
    empty result.
    """
    spark = words.sparkSession
    folder = work_dir(spark, "spelling-variants")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = stored(
        words.where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count),
        "counts",
    )
    nearest = near_pairs(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    )
    frequent = -F.col("best.minus_n") >= times * F.col("n")
    forms = stored(
        counts.join(nearest, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(frequent, -F.col("best.minus_n")).alias("form_n"),
        ),
        "forms",
    )
    # Every step doubles the distance that a root has been followed over; counts grow with each form, so chains are short.
    roots, step, moving = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 0, True
    while moving:
        step += 1
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        followed = stored(roots.join(onward, "root", "left").select("word", "root", "onward"), f"roots-{step}")
        moving = not followed.where("onward IS NOT NULL").isEmpty()
        roots = followed.select("word", F.coalesce("onward", "root").alias("root"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
