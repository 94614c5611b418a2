"""Spelling variants, vector clusters and toxic spans against plain Python and held-out rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from settlekit.llm import jobs, spelling_variants, toxic_spans, vector_clusters
from tests.llm.conftest import odd_rows, prose, table


def edits(a: str, b: str) -> int:
    """Levenshtein distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        above, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            above, row[j + 1] = row[j + 1], min(row[j] + 1, row[j + 1] + 1, above + (x != y))
    return row[-1]


def expected_forms(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and edits(w, v) == 1] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


def test_forms_match_plain_python(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "TILE_WORDS", 7)
    monkeypatch.setattr(spelling_variants, "MET_WORDS", 20)
    draw = random.Random(4)
    # Chains of forms, ties, an anagram, a swap of two letters, accents, letters outside the range and a very long word.
    counts = {"letter": 1000, "lettes": 150, "lettesx": 30, "lettexsx": 6, "tetler": 5, "leettr": 5, "lÉtter": 9, "лetter": 9}
    counts |= {"éclair": 40, "eclair": 8, "eclai": 99, "x" * 3000: 5, "x" * 3001: 25, "rarely": 4}
    while len(counts) < 250:
        counts["".join(draw.choices("abc", k=draw.randint(6, 8)))] = draw.choice([5, 5, 6, 30, 200])
    words = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    found = spelling_variants.variant_forms(spark.createDataFrame(words, "word string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert {tuple(r) for r in found.collect()} == expected_forms(kept)


def test_letter_runs_of_odd_texts(spark, odd_docs, no_docs):
    rows = table(spark, [(1, "Straße, ÀBCDEF-x1abcdef2 short", "de", "a")])
    assert {r.word for r in spelling_variants.letter_runs(rows).collect()} == {"straße", "Àbcdef", "abcdef"}
    assert spelling_variants.variant_forms(spelling_variants.letter_runs(odd_docs)).count() > 0
    assert spelling_variants.variant_forms(spelling_variants.letter_runs(no_docs)).count() == 0


def nearest(x: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    distances = [sum((a - b) ** 2 for a, b in zip(x, c, strict=True)) for c in centroids]
    return distances.index(min(distances)), min(distances)


def test_nearest_centroids_with_ties():
    draw = np.random.default_rng(2)
    for dimensions, k, spread in itertools.product([1, 3, 16], [1, 2, 9], [2, 1000]):
        vectors, centroids = (draw.integers(-spread, spread + 1, (n, dimensions)) for n in (200, k))
        best, distance = vector_clusters.nearest_centroids(vectors, centroids)
        expected = [nearest(x, centroids.tolist()) for x in vectors.tolist()]
        assert list(zip(best.tolist(), distance.tolist(), strict=True)) == expected


def test_clusters_match_plain_python(spark, tmp_path):
    draw = random.Random(8)
    rows = [(i, [draw.gauss(i % 5, 0.4) for _ in range(64)]) for i in range(300)]
    rows += [(900, rows[3][1]), (901, [0.5] * 64), (901, [0.5] * 64), (902, [-0.5] * 64)]
    bad = [(903, None), (904, []), (905, [0.1] * 63), (906, [None] + [0.1] * 63), (907, [math.nan] * 64), (908, [math.inf] * 64)]
    vectors = spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<double>").withColumn("cluster", F.lit("other"))
    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")

    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    centroids = [v for _, v in sorted(whole, key=lambda r: (digest(f"3:{r[0]}"), r[1]))[:8]]
    for _ in range(10):
        members = [[] for _ in centroids]
        for _, v in whole:
            members[nearest(v, centroids)[0]].append(v)
        centroids = [[sum(c) // len(m) for c in zip(*m, strict=True)] if m else old for m, old in zip(members, centroids, strict=True)]
    final = [(i, *nearest(v, centroids)) for i, v in whole]
    inertia = [sum(d for _, c, d in final if c == k) for k in range(8)]
    expected = [(i, c, d, inertia[c], sum(inertia), digest(",".join(map(str, centroids[c])))) for i, c, d in final]
    assert sorted(tuple(r) for r in jobs.vector_clusters_job(spark, str(tmp_path)).collect()) == sorted(expected)


def test_clusters_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0] * 64), (None, [2.0] * 64)], "vec_id bigint, embedding array<float>")
    found, model = vector_clusters.cluster_vectors(few)
    assert {(r.vec_id, r.distance) for r in found.collect()} == {(1, 0), (None, 0)} and len(model.centroids) == 2
    assert vector_clusters.cluster_vectors(few.limit(0))[0].count() == 0


def test_marginals_match_all_labellings():
    draw = np.random.default_rng(3)
    sizes, stay = np.array([1, 4, 2, 6]), 0.7
    scores, first = draw.normal(0, 2, sizes.sum()), np.cumsum(sizes) - sizes
    likely, runs = toxic_spans.marginals(scores, first, sizes, stay)
    expected, expected_runs = np.zeros(len(scores)), 0.0
    for begin, size in zip(first, sizes, strict=True):
        all_labels = np.array(list(itertools.product([0, 1], repeat=int(size))))
        in_a_row = (all_labels[:, 1:] * all_labels[:, :-1]).sum(axis=1)
        weight = np.exp(all_labels @ scores[begin : begin + size] + stay * in_a_row)
        expected[begin : begin + size] = weight @ all_labels / weight.sum()
        expected_runs += weight @ in_a_row / weight.sum()
    assert np.allclose(likely, expected) and math.isclose(runs, expected_runs)


def rude(seed: int, words: int) -> str:
    """Made-up text with made-up insults, which share their beginning."""
    draw = random.Random(seed)
    return " ".join("Zwurp" + draw.choice(["el", "ing", "ata", "os"]) if draw.random() < 0.1 else w for w in prose(seed, words).split())


def test_toxic_documents_and_spans_are_found(spark, odd_docs, no_docs):
    texts = [(i, (prose if i % 5 else rude)(i, 60 + i % 40), "en", "a") for i in range(600)]
    # Many near copies of one toxic text must not make its ordinary words toxic.
    texts += [(1000 + i, f"{rude(5, 90)} {i}", "en", "a") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0 or i >= 1000)) for i, *_ in texts if i % 4] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    docs = table(spark, texts)
    model = toxic_spans.fit(docs, labels)
    found = {r.doc_id: r for r in toxic_spans.score_documents(docs, model).collect()}
    held_out = [i for i in range(600) if i % 4 == 0]
    assert sum((found[i].score >= toxic_spans.CUT) == (i % 5 == 0) for i in held_out) >= 0.98 * len(held_out)
    text = dict((i, t) for i, t, *_ in texts)
    marked = [text[i][s.start : s.start + s.length] for i in held_out for s in found[i].spans]
    assert len(marked) > 100 and sum("Zwurp" in m for m in marked) >= 0.95 * len(marked)
    odd = toxic_spans.score_documents(odd_docs, model).collect()
    assert len(odd) == 20 + len(odd_rows()) and all(0 <= r.score < toxic_spans.CUT for r in odd)
    assert toxic_spans.score_documents(no_docs, model).count() == 0


def test_toxicity_without_labels(spark, odd_docs, no_docs):
    no_labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxic_spans.fit(odd_docs, no_labels) is None and toxic_spans.fit(no_docs, no_labels) is None
    clean = spark.createDataFrame([(1, 0), (2, 0)], "doc_id bigint, toxic int")
    assert toxic_spans.fit(odd_docs, clean) is None
    assert toxic_spans.score_documents(odd_docs, None).where("score > 1e-6 OR size(spans) > 0").count() == 0
