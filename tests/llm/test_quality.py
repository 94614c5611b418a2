"""Text counts, outlier rules and the pairwise ranking, against plain Python and labelled rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from settlekit.llm import pairwise_ranking, robust_outliers
from tests.llm.conftest import prose, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def junk(seed: int, words: int) -> str:
    """Made-up shouting with symbols."""
    return " ".join(f"{w.upper()}##$" for w in prose(seed, words).split())


def test_counts_and_base_rules_match_plain_python(spark, odd_docs):
    texts = {(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()}
    found = robust_outliers.quality_verdicts(odd_docs).collect()
    assert len(found) == odd_docs.count()
    expected = {i: counts(text) for i, text in texts}
    for r in found:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == expected[r.doc_id]
        assert r.base_failed == (got[0] < 50 or 100 * got[4] > 50 * got[0])
        assert not (r.base_failed and r.kept)


def test_outliers_go_and_the_bulk_stays(spark):
    good = [(i, prose(i, 100 + i % 50), "en", "a" if i % 3 else "b") for i in range(400)]
    bad = [(1000 + i, junk(i, 120), "en", "a") for i in range(12)]
    docs = table(spark, good + bad)
    kept = {r.doc_id for r in robust_outliers.keep_good_documents(docs).collect()}
    assert kept == {i for i, *_ in good}
    assert robust_outliers.keep_good_documents(docs).columns == docs.columns


def test_a_third_of_copies_does_not_set_the_bulk(spark):
    good = [(i, prose(i, 100 + i % 50), "en", "a") for i in range(400)]
    bad = [(1000 + i, junk(7, 120), "en", "a") for i in range(200)]
    kept = {r.doc_id for r in robust_outliers.keep_good_documents(table(spark, good + bad)).collect()}
    assert kept == {i for i, *_ in good}
    copies = [(2000 + i, prose(7, 120), "en", "a") for i in range(200)]
    kept = {r.doc_id for r in robust_outliers.keep_good_documents(table(spark, good + copies)).collect()}
    assert kept == {i for i, *_ in good + copies}


def test_a_third_of_varied_junk_goes(spark):
    good = [(i, prose(i, 100 + i % 50), "en", "a") for i in range(400)]
    bad = [(1000 + i, junk(i, 120), "en", "a") for i in range(200)]
    kept = {r.doc_id for r in robust_outliers.keep_good_documents(table(spark, good + bad)).collect()}
    assert kept == {i for i, *_ in good}


def test_outliers_of_a_small_table_and_of_a_small_language_go(spark):
    good = [(i, prose(i, 100 + i % 50), "en", "a") for i in range(60)]
    bad = [(1000 + i, junk(i, 120), "en", "a") for i in range(5)]
    kept = {r.doc_id for r in robust_outliers.keep_good_documents(table(spark, good + bad)).collect()}
    assert kept == {i for i, *_ in good}
    many = [(2000 + i, prose(i, 100 + i % 50), "fr", "b") for i in range(200)]
    kept = {r.doc_id for r in robust_outliers.keep_good_documents(table(spark, good[:8] + bad + many)).collect()}
    assert kept == {i for i, *_ in good[:8] + many}
    for few in (1, 2, 7, 12):
        assert robust_outliers.keep_good_documents(table(spark, good[:few])).count() == few


def test_verdicts_match_a_plain_estimate(spark):
    """One pool that fits in a block: the estimate without blocks, sums and pools."""
    docs = table(spark, [(i, (junk if i % 9 == 0 else prose)(i, 80 + i % 70), "en", "a") for i in range(300)])
    found = robust_outliers.quality_verdicts(docs)
    counts = F.struct(*robust_outliers.with_statistics(docs, []).schema["text_counts"].dataType.names)
    rows = found.select("doc_id", "base_failed", "kept", "distance", robust_outliers.feature_vector(counts).alias("x")).collect()
    judged = [r for r in rows if not r.base_failed]
    x = np.unique(np.array([r.x for r in judged]), axis=0)
    x = x[np.lexsort(x.T)]
    floor = np.diag(np.square(robust_outliers.FLOORS))

    def squared(inner: np.ndarray, share: float, of: np.ndarray) -> np.ndarray:
        spread = np.cov(inner.T, bias=True) * robust_outliers.truncation_factor(share) * (1 + robust_outliers.WIDENED / len(inner))
        away = of - inner.mean(axis=0)
        return np.einsum("ij,jk,ik->i", away, np.linalg.inv(spread + floor), away)

    half = x[robust_outliers.least_determinant_subset(x)]
    inner = x[squared(half, robust_outliers.HALF, x) <= robust_outliers.chi_square_quantile(robust_outliers.REWEIGHT_QUANTILE, 5)]
    expected = squared(inner, robust_outliers.REWEIGHT_QUANTILE, np.array([r.x for r in judged]))
    assert np.allclose([r.distance for r in judged], expected, rtol=1e-6)
    limit = robust_outliers.chi_square_quantile(robust_outliers.REJECT_QUANTILE, 5)
    assert [r.kept for r in judged] == (expected <= limit).tolist() and not all(r.kept for r in judged)


def test_least_determinant_subset_leaves_out_a_cluster():
    draw = np.random.default_rng(1)
    rows = np.vstack([draw.normal(0, 0.2, (300, 5)), draw.normal(3, 0.05, (60, 5))])
    assert (robust_outliers.least_determinant_subset(rows) < 300).all()


def test_ranking_learns_and_scores_rows_it_never_saw(spark, odd_docs):
    rows = [(i, prose(i, 60 + i), "en", "a") if i % 4 else (i, junk(i, 60 + i), "en", "a") for i in range(200)]
    docs = table(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(150)] + [(None, 1), (7, None)], "doc_id bigint, quality int")
    model = pairwise_ranking.fit(docs, labels)
    scores = {r.doc_id: r.score for r in pairwise_ranking.score_documents(docs, model).collect()}
    right = [(scores[i] >= pairwise_ranking.CUT) == (i % 4 > 0) for i in range(150, 200)]
    assert sum(right) >= 48
    odd = pairwise_ranking.score_documents(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert pairwise_ranking.keep_good_documents(odd_docs, model).columns == odd_docs.columns


def test_without_rows_or_labels(spark, no_docs, odd_docs):
    assert robust_outliers.quality_verdicts(no_docs).count() == 0
    no_labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert pairwise_ranking.fit(odd_docs, no_labels) is None
    assert pairwise_ranking.score_documents(odd_docs, None).where(F.col("score") != 0.5).count() == 0
