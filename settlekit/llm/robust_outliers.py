"""Quality rules with robust multivariate outliers per language and source.

A document fails the base rules when it has fewer than 50 words, or when more
than half of its words lie in three-word windows that repeat within the text.
Every other document is judged against its peers: five transformed statistics
form a vector, a minimum-covariance-determinant estimate describes the bulk of
each language and source, and a vector whose squared Mahalanobis distance
exceeds a chi-square quantile is rejected.

The estimate covers all rows and no group meets in one task. Equal vectors of a
group count once, so many copies of one text can't pass for the bulk. The
vectors are dealt at random into blocks of about ``BLOCK_ROWS``; each block
finds its half-sample of least determinant by concentration steps; the
half-samples' sums are pooled per group; one reweighting pass over all vectors
of the group then gives the final mean and covariance. Groups with fewer than
``MIN_ROWS`` vectors are pooled with the other small sources of their language,
and small languages with each other; a pool that is still too small is judged by
an estimate over all vectors of the table. The fewer vectors an estimate has,
the wider its covariance is taken.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.llm.shipping import shipped
from settlekit.llm.text_statistics import free_names, with_statistics
from settlekit.session import work_dir

FEATURES = ["word_length", "symbols", "repetition", "capitals", "marks"]
#: Smallest spread of each feature that counts: most texts have no symbol or repeated line at all.
FLOORS = [0.08, 0.05, 0.15, 0.05, 0.06]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_ROWS = 100
BLOCK_ROWS = 4096
HALF = 0.5
#: The covariance of n vectors is widened by this number divided by n.
WIDENED = 10
REWEIGHT_QUANTILE = 0.975
REJECT_QUANTILE = 1 - 1e-6

_P = len(FEATURES)
_PAIRS = [(i, j) for i in range(_P) for j in range(i + 1)]
_SUMS = ["n", *(f"s{i}" for i in range(_P)), *(f"c{i}_{j}" for i, j in _PAIRS)]


def chi_square_quantile(share: float, degrees: int) -> float:
    """Quantile of the chi-square distribution (Wilson and Hilferty's approximation)."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(share) * math.sqrt(spread)) ** 3


def chi_square_share(value: float, degrees: int) -> float:
    """Share of the chi-square distribution below ``value``, by the same approximation."""
    spread = 2 / (9 * degrees)
    return NormalDist().cdf(((value / degrees) ** (1 / 3) - 1 + spread) / math.sqrt(spread))


def truncation_factor(share: float) -> float:
    """What the covariance of the inner ``share`` of normal vectors is multiplied by to estimate the whole."""
    return share / chi_square_share(chi_square_quantile(share, _P), _P + 2)


def base_failed(counts: Column) -> Column:
    """Whether a text breaks the base rules on length and repetition."""
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def feature_vector(counts: Column) -> Column:
    """The transformed statistics: log word length and the angular transform of four shares."""
    words = F.greatest(counts["n_words"], F.lit(1))
    chars = F.greatest(counts["word_chars"], F.lit(1))
    angle = lambda part, whole: F.asin(F.sqrt(F.least(part / whole, F.lit(1.0))))
    return F.array(
        F.log(chars / words),
        angle(counts["n_symbols"], chars),
        angle(counts["n_repeat_words"], words),
        angle(counts["n_upper"], chars),
        angle(counts["n_marks"], chars),
    )


def least_determinant_subset(x: np.ndarray, starts: int = 5, steps: int = 20) -> np.ndarray:
    """Rows of ``x`` whose covariance has the least determinant found among subsets of share ``HALF``.

    Concentration steps run from the rows nearest to the scaled median and from
    ``starts`` small random subsets with a fixed seed.
    """
    h = max(_P + 1, math.ceil(HALF * len(x)))
    if h >= len(x):
        return np.arange(len(x))
    floor = np.diag(np.square(FLOORS))
    draw = np.random.default_rng(7)
    scale = np.maximum(np.median(np.abs(x - np.median(x, axis=0)), axis=0) * 1.4826, FLOORS)
    near = np.argsort(np.square((x - np.median(x, axis=0)) / scale).sum(axis=1), kind="stable")[:h]
    best, least = near, math.inf
    for start in [near, *(draw.choice(len(x), 3 * _P, replace=len(x) < 3 * _P) for _ in range(starts))]:
        subset = start
        for _ in range(steps):
            away = x - x[subset].mean(axis=0)
            distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(np.cov(x[subset].T) + floor), away)
            closest = np.sort(np.argpartition(distance, h - 1)[:h])
            if np.array_equal(closest, subset):
                break
            subset = closest
        determinant = np.linalg.det(np.cov(x[subset].T) + floor)
        if determinant < least:
            best, least = subset, determinant
    return best


def _block_sums(pool, rows: pd.DataFrame) -> pd.DataFrame:
    x = np.stack(rows["features"].to_numpy())
    x = x[np.lexsort(x.T)]
    kept = x[least_determinant_subset(x)]
    cross = kept.T @ kept
    sums = [float(len(kept)), *kept.sum(axis=0), *(cross[i, j] for i, j in _PAIRS)]
    return pd.DataFrame([[pool[0], *sums]], columns=["pool", *_SUMS])


def _models(sums: DataFrame, share: float) -> DataFrame:
    """Mean and whitening matrix of every pool from its sums over the inner ``share`` of rows."""
    factor = truncation_factor(share)

    def run(batches):
        for batch in batches:
            means, whitenings = [], []
            for row in batch[_SUMS].to_numpy():
                n, mean = row[0], row[1 : 1 + _P] / row[0]
                cov = np.zeros((_P, _P))
                for value, (i, j) in zip(row[1 + _P :], _PAIRS, strict=True):
                    cov[i, j] = cov[j, i] = value / n - mean[i] * mean[j]
                whole = cov * factor * (1 + WIDENED / n) + np.diag(np.square(FLOORS))
                means.append(mean.tolist())
                whitenings.append(np.linalg.inv(np.linalg.cholesky(whole)).ravel().tolist())
            yield pd.DataFrame({"pool": batch["pool"], "mean": means, "whitening": whitenings})

    return shipped(sums).mapInPandas(run, "pool string, mean array<double>, whitening array<double>")


def squared_distance(features: Column, mean: Column, whitening: Column) -> Column:
    """Squared Mahalanobis distance, from a row-major whitening matrix that is lower triangular."""
    total = F.lit(0.0)
    for i in range(_P):
        part = F.lit(0.0)
        for j in range(i + 1):
            part = part + whitening[i * _P + j] * (features[j] - mean[j])
        total = total + part * part
    return total


def _total(sums: DataFrame) -> DataFrame:
    return sums.groupBy("pool").agg(*(F.sum(c).alias(c) for c in _SUMS))


def _pools(stats: DataFrame) -> DataFrame:
    """For each language and source: the pool it is judged in."""
    groups = stats.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    small = F.col("n") < MIN_ROWS
    rest = F.sum(F.when(small, F.col("n")).otherwise(0)).over(Window.partitionBy("lang"))
    pool = (
        F.when(~small, F.to_json(F.struct("lang", "source")))
        .when(rest >= MIN_ROWS, F.to_json(F.struct("lang", F.lit(True).alias("small_sources"))))
        .otherwise(F.lit("small languages"))
    )
    return groups.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), pool.alias("pool"))


def fit(stats: DataFrame, counts: str = "text_counts") -> DataFrame:
    """One row per language and source: its pool's mean and whitening matrix.

    ``stats`` has ``lang``, ``source`` and the text counts of every document.
    Its distinct vectors are stored in the session's shared work folder.
    """
    spark = stats.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        folder = work_dir(spark, name)
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    judged = stats.where(~base_failed(F.col(counts)))
    vectors = stored(
        judged.select("lang", "source", feature_vector(F.col(counts)).alias("features")).distinct(), "outlier-vectors"
    )
    pools = _pools(vectors)
    same = vectors["lang"].eqNullSafe(F.col("_lang")) & vectors["source"].eqNullSafe(F.col("_source"))
    pooled = stored(vectors.join(pools, same).select("pool", "features").distinct(), "pooled-vectors")
    small = pooled.groupBy("pool").agg(F.count(F.lit(1)).alias("pool_rows")).where(F.col("pool_rows") < MIN_ROWS)
    if not small.isEmpty():
        small = stored(small.select(F.col("pool").alias("small_pool")), "small-pools")
        in_small = F.col("pool") == F.col("small_pool")
        everything = pooled.select(F.lit("all vectors").alias("pool"), "features").distinct()
        pooled = stored(pooled.join(small, in_small, "left_anti").unionByName(everything), "pools-and-all-vectors")
        pools = pools.join(small, in_small, "left").select(
            "_lang", "_source", F.when(F.col("small_pool").isNull(), F.col("pool")).otherwise("all vectors").alias("pool")
        )
    sizes = pooled.groupBy("pool").agg(F.count(F.lit(1)).alias("pool_rows"))
    blocks = F.ceil(F.col("pool_rows") / BLOCK_ROWS)
    dealt = pooled.join(F.broadcast(sizes), "pool").select(
        "pool", F.pmod(F.xxhash64("features"), blocks).alias("block"), "features"
    )
    sums = (
        dealt.groupBy("pool", "block")
        .applyInPandas(_block_sums, ", ".join(["pool string", *(f"{c} double" for c in _SUMS)]))
    )
    features = F.col("features")
    # Every block gets a copy of its pool's model, so a large pool is reweighted by as many tasks as it has blocks.
    every_block = F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("block")
    first = _models(_total(sums), HALF).join(sizes, "pool")
    inner = dealt.join(first.select("pool", every_block, "mean", "whitening"), ["pool", "block"]).where(
        squared_distance(features, F.col("mean"), F.col("whitening")) <= chi_square_quantile(REWEIGHT_QUANTILE, _P)
    )
    weighted = inner.select(
        "pool",
        F.lit(1.0).alias("n"),
        *(features[i].alias(f"s{i}") for i in range(_P)),
        *((features[i] * features[j]).alias(f"c{i}_{j}") for i, j in _PAIRS),
    )
    final = _models(_total(weighted), REWEIGHT_QUANTILE)
    return stored(pools.join(final, "pool").select("_lang", "_source", "mean", "whitening"), "outlier-models")


def judge(stats: DataFrame, models: DataFrame, counts: str = "text_counts", into: str = "verdict") -> DataFrame:
    """``stats`` with a struct column: ``base_failed``, ``distance`` (null without a model) and ``kept``."""
    matched = stats.join(
        models, stats["lang"].eqNullSafe(models["_lang"]) & stats["source"].eqNullSafe(models["_source"]), "left"
    )
    distance = squared_distance(feature_vector(stats[counts]), models["mean"], models["whitening"])
    near = F.coalesce(distance, F.lit(0.0)) <= chi_square_quantile(REJECT_QUANTILE, _P)
    failed = base_failed(stats[counts])
    verdict = F.struct(failed.alias("base_failed"), distance.alias("distance"), (~failed & near).alias("kept"))
    return matched.select(*(stats[c] for c in stats.columns), verdict.alias(into))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per document: its counts, whether the base rules reject it, its distance and the verdict.

    Null or empty texts have no words and fail the base rules. Null languages
    and sources form groups of their own. Repeated rows are judged alike and
    all returned; an empty table gives an empty result; further columns of
    ``docs`` are not read.
    """
    spark = docs.sparkSession
    stored = work_dir(spark, "text-counts")
    with_statistics(docs, ["doc_id", "lang", "source"]).write.parquet(stored)
    stats = spark.read.parquet(stored)
    return judge(stats, fit(stats)).select("doc_id", "lang", "source", "text_counts.*", "verdict.*")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their own columns, whatever their names.

    Texts are never shuffled for it: their statistics are computed once for the
    estimates and once more in the pass that filters.
    """
    counts, verdict = free_names(docs.columns, "text_counts", "verdict")
    models = fit(with_statistics(docs, ["lang", "source"]))
    judged = judge(with_statistics(docs, docs.columns, counts), models, counts, verdict)
    return judged.where(F.col(verdict)["kept"]).select(*docs.columns)
