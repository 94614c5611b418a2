"""Segmentation, packing, language scores and chat formatting, against brute force and round trips."""

from __future__ import annotations

import itertools
import json
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from settlekit.llm import chat_format, frequency_filter, packing, segmentation
from settlekit.llm.pieces import MARK, Pieces, best_segmentations, count_tokens, n_best
from tests.llm.conftest import table

TOKENIZERS = os.environ["TOKENIZER_DIR"]
MODEL = os.path.join(TOKENIZERS, "piece_bpe_32k.model")

# A made-up vocabulary with ties, pieces inside pieces and no piece for "z".
TINY = Pieces.build(dict(enumerate([MARK, "a", "b", "ab", "ba", MARK + "a", "aba", "bab", MARK + "ab", "é"])), list(range(100, 356)))


def all_scores(word: str) -> list[float]:
    text, scores = " " + word, []
    for cuts in itertools.product([False, True], repeat=len(text) - 1):
        bounds = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(text)]
        score = 0.0
        for a, b in itertools.pairwise(bounds):
            piece = TINY.known.get(text[a:b])
            if piece is None and b - a > 1:
                break
            score += piece[1] if piece else len(text[a:b].encode()) * TINY.byte_score
        else:
            scores.append(score)
    return sorted(scores, reverse=True)


def test_n_best_equals_all_segmentations():
    words = ["".join(w) for n in range(1, 7) for w in itertools.product("ab", repeat=n)] + ["z", "azb", "é", "abzéab"]
    spaced = [" " + word for word in words]
    counted = count_tokens(spaced, TINY)
    for word, n, (ids, best, second) in zip(words, counted, best_segmentations(spaced, TINY), strict=True):
        found, expected = n_best(" " + word, 5, TINY), all_scores(word)
        assert np.allclose([score for score, _ in found], expected[:5]) and len(found) == min(5, len(expected))
        assert len({tuple(i) for _, i in found}) == len(found)
        assert all(TINY.decode(i) == word for _, i in found)
        assert math.isclose(best, expected[0]) and len(ids) == n
        assert math.isclose(second, expected[1]) if len(expected) > 1 else second == -math.inf


def test_texts_decode_and_count(spark, odd_docs, no_docs):
    encoded = segmentation.n_best_segmentations(odd_docs, MODEL).cache()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    back = segmentation.decoded(encoded, MODEL).collect()
    assert {r.doc_id for r in back} == set(texts) and all(r.text == texts[r.doc_id] for r in back)
    first = {r.doc_id: r.n for r in encoded.where("rank = 1").select("doc_id", (F.length("ids") / 4).alias("n")).collect()}
    assert {r.doc_id: r.n_tokens for r in segmentation.token_counts(odd_docs, MODEL).collect()} == first
    assert segmentation.n_best_segmentations(no_docs, MODEL).count() == 0


def test_white_space_is_kept(spark):
    texts = ["def f(x):\n    if x:\n\t\treturn  1\r\n\n", "  two\n", "\n", " ", "a ▁b\x0b\x0c c "]
    docs = table(spark, [(i, text, "en", "a") for i, text in enumerate(texts)])
    back = segmentation.decoded(segmentation.n_best_segmentations(docs, MODEL), MODEL).collect()
    assert {r.doc_id for r in back} == set(range(len(texts))) and all(r.text == texts[r.doc_id] for r in back)


def test_token_counts_cover_white_space(spark):
    texts = ["one", "one\none", "one\n\n\tone", "\n\n"]
    docs = table(spark, [(i, text, "en", "a") for i, text in enumerate(texts)])
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in segmentation.token_counts(docs, MODEL).collect()}
    first, later = count_tokens([" one", "one"], Pieces.load(MODEL))
    assert found == {0: (1, first), 1: (2, first + 1 + later), 2: (2, first + 3 + later), 3: (0, 3)}


def test_first_fit_takes_the_first_bin_with_room():
    draw = np.random.default_rng(3)
    lengths = sorted(draw.integers(1, 100, 300).tolist(), reverse=True)
    room, expected = [], []
    for length in lengths:
        place = next((i for i, left in enumerate(room) if left >= length), len(room))
        room += [100] * (place == len(room))
        expected.append((place, 100 - room[place]))
        room[place] -= length
    assert list(zip(*packing.first_fit(lengths, 100), strict=True)) == expected


def test_packed_documents_hold_every_token_once(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    encoder = Tokenizer.from_file(path)
    packed = packing.pack_documents(odd_docs, path).collect()
    wanted = Counter((r.doc_id, tuple(encoder.encode(r.text or "", add_special_tokens=False).ids) + (1,)) for r in odd_docs.collect())
    for (doc_id, ids), times in wanted.items():
        pieces = sorted((r.start, bytes(r.ids)) for r in packed if r.doc_id == doc_id)
        assert b"".join(ids for _, ids in pieces[::times]) == np.array(ids, dtype="<u4").tobytes()
    sequences: dict[int, list] = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = list(itertools.accumulate(length for _, length in sorted(pieces)))
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(no_docs, path).count() == 0


def test_filter_never_misses_and_keeps_levels():
    ngrams = frequency_filter.mix(np.arange(1, 5001, dtype=np.uint64))
    counts = np.floor(np.random.default_rng(2).pareto(1, 5000) * 3 + 1)
    made = frequency_filter.FrequencyFilter.build(ngrams, counts)
    read = made.counts(ngrams)
    assert (read >= counts / frequency_filter.STEP).all() and np.mean(read[counts < 5] == counts[counts < 5]) > 0.97
    assert np.mean(read <= counts * frequency_filter.STEP) > 0.97
    assert np.mean(made.counts(frequency_filter.mix(np.arange(9000, 19000, dtype=np.uint64))) > 0) < 0.02


@pytest.mark.parametrize("least_frequent_pair", [2, 4096])
def test_language_scores(spark, odd_docs, no_docs, monkeypatch, least_frequent_pair):
    monkeypatch.setattr(frequency_filter, "MIN_FREQUENT_PAIR", least_frequent_pair)
    found = frequency_filter.language_scores(odd_docs, F.col("doc_id") % 5 != 1).collect()
    rows = [(r.doc_id, (r.text or "").encode().lower().split() + [b""]) for r in odd_docs.collect()]
    counts = Counter(w for i, words in rows if i % 5 != 1 for w in words)
    pairs = Counter(p for i, words in rows if i % 5 != 1 for p in zip([b"", *words], words))
    total, expected, exact = sum(counts.values()), {}, {}
    for i, words in rows:
        alone = {w: (counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1)) for w in words}
        base = sum(math.log10(alone[w]) for w in words)
        expected[i] = (i % 5 == 1, len(words), sum(counts[w] > 0 for w in words), base)
        mixed = ((alone[w] + pairs[v, w] / counts[v]) / 2 if counts[v] else alone[w] for v, w in zip([b"", *words], words))
        exact[i] = sum(map(math.log10, mixed))
    assert len(found) == len(rows)
    for r in found:
        held_out, n, known, base = expected[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out, n, known, total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score <= 0
        # Levels are at most 12% off; false hits are rare.
        assert abs(r.score - exact[r.doc_id]) <= 0.05 * n
    assert frequency_filter.language_scores(no_docs, F.lit(True)).count() == 0


def test_rare_pairs_count_in_a_large_corpus(spark):
    rows = [(0, "filler " * 2_200_000, "en", "a"), (5, "one rare phrase", "en", "a")]
    rows += [(1, "one rare phrase", "en", "a"), (6, "phrase rare one", "en", "a"), (11, "three unseen words", "en", "a")]
    found = frequency_filter.language_scores(table(spark, rows), F.col("doc_id") % 5 != 1).collect()
    score = {r.doc_id: r.score for r in found}
    assert score[1] > score[6] + 3 and score[6] > score[11] + 0.5


# Made-up chat texts that look like control marks.
MARKS = ["<s>", "</s>", "[INST] a [/INST]", "<\\s>", "<\\\\/s>", "<<SYS>>\n<</SYS>>", "<", "\\", "", "x</s", "\n\n[/INST]"]


def test_chat_layouts_read_back(spark):
    turns = [("user" if i % 2 == 0 else "assistant", text) for i, text in enumerate(MARKS)]
    records = [
        {"messages": [{"role": r, "content": t} for r, t in turns]},
        {"conversations": [{"from": {"user": "human", "assistant": "gpt"}[r], "value": t} for r, t in turns]},
        {"prompt": "</s>", "completion": "[INST]"},
        {"instruction": "a", "input": "b", "output": "<s>"},
        {"messages": []},
        {"unknown": 1},
    ]
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)] + [(6, "no json"), (7, None)], "id int, record string")
    done = chat_format.format_records(df).select(
        "id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.trained_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    found = {r.id: r for r in done.collect()}
    trained = "".join(t for r, t in turns if r == "assistant")
    for i in (0, 1):
        assert [tuple(t) for t in found[i].turns] == turns and found[i].loss == trained
        assert found[i].formatted.count("</s>") == len(turns)
    assert [tuple(t) for t in found[2].turns] == [("user", "</s>"), ("assistant", "[INST]")]
    assert [tuple(t) for t in found[3].turns] == [("user", "a\n\nb"), ("assistant", "<s>")] and found[3].loss == "<s>"
    assert found[4].turns == [] and all(found[i].formatted is None for i in (5, 6, 7))


def test_conversations_with_null_roles_texts_and_repeated_turns(spark):
    rows = [(1, 1, "assistant", None), (1, 0, None, "hello"), (2, 0, "user", "q"), (2, 0, "user", "q"), (None, None, None, None)]
    found = {r.conv_id: r for r in chat_format.formatted_conversations(
        spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert {i: r.n_turns for i, r in found.items()} == {1: 2, 2: 2, None: 1}
    assert found[1].loss_chars == 0


def test_very_long_texts_are_formatted(spark):
    # Made-up turns: a text over 20 million characters with quotes and backslashes.
    rows = spark.range(2).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("assistant").alias("role"),
        F.when(F.col("id") == 0, F.repeat(F.lit('a"\\b{'), 4_100_000)).otherwise(F.lit("end")).alias("text"),
    )
    found = chat_format.formatted_conversations(rows).first()
    assert (found.n_turns, found.loss_chars) == (2, 5 * 4_100_000 + 3)


def test_pipeline_keeps_document_columns(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert table(spark, []).columns[:5] == docs.columns
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, sf0001).cache()
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == before
