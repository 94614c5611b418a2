"""Near copies, equal texts and shared lines, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import defaultdict

from settlekit.functions.components import connected_components
from settlekit.llm import chunk_recipes, near_duplicates, repeated_lines
from tests.llm.conftest import odd_rows, prose, table

SPACE = " \t\n\x0b\f\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, k: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1)))


def groups(rows, k: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(text, k) for i, text, *_ in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def edited(text: str, seed: int, share: float) -> str:
    """The text with a share of its words replaced, made up for the test."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(10**6)}" if draw.random() < share else w for w in text.split())


def near_copies() -> list[tuple]:
    base, other = prose(1, 200), prose(2, 150)
    rows = [(i, edited(base, i, 0.01 + 0.09 * (i % 10) / 10), "en", "a") for i in range(90)]
    rows += [(100 + i, edited(other, i, 0.04), "en", "a") for i in range(10)]
    rows += [(200 + i, other, "en", "a") for i in range(5)] + [(300 + i, prose(300 + i, 60), "en", "a") for i in range(20)]
    return rows


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 16)
    rows = near_copies() + odd_rows()
    for k in (2, 5):
        found = near_duplicates.near_duplicate_groups(table(spark, rows), k, 80).collect()
        expected = groups(rows, k, 80)
        assert len(found) == len(rows)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_one_of_each_group_stays(spark, no_docs):
    rows = near_copies() + odd_rows() + [(None, "no id", "en", "a")]
    docs = table(spark, rows)
    kept = near_duplicates.keep_one_of_each_group(docs, 5, 80)
    expected = groups([r for r in rows if r[0] is not None], 5, 80)
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(None) == 1
    assert sorted(i for i in ids if i is not None) == sorted(i for i, (_, c) in expected.items() if i == c)
    assert kept.columns == docs.columns
    assert near_duplicates.keep_one_of_each_group(no_docs).count() == 0


def test_components_of_stars_and_chains(spark):
    links = [(0, i) for i in range(1, 50)] + [(i, i + 1) for i in range(100, 160)] + [(7, 7), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    members = defaultdict(set)
    for node, component in found.items():
        members[component].add(node)
    assert sorted(map(sorted, members.values())) == [list(range(50)), list(range(100, 161)), [200, 201]]


def test_equal_texts(spark, no_docs):
    long = prose(9, 5000)
    rows = odd_rows() + [(1, long, "en", "a"), (2, long.replace(" ", "\t \n"), "en", "b"), (3, long + "x", "en", "a"), (4, long, "en", "a")]
    found = chunk_recipes.duplicate_recipes(table(spark, rows)).collect()
    texts = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for i, text, *_ in rows]
    same = defaultdict(list)
    for i, text in texts:
        same[text].append(i)
    expected = sorted((i, min(same[t]), len(same[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(same)
    assert chunk_recipes.duplicate_recipes(no_docs).count() == 0


def test_shared_lines_go(spark, no_docs):
    shared = "This made-up line stands in many documents of the test."
    rows = [(i, f"{prose(i, 12)}\n {shared.upper() if i % 2 else shared}\t\nshort\n{shared}", "en", "a") for i in range(6)]
    rows += [(10 + i, f"held by four documents only, so all of them keep it {'.' * 9}\nshort", "en", "a") for i in range(4)]
    docs = table(spark, rows + odd_rows())
    found = {r.doc_id: r for r in repeated_lines.drop_shared_lines(docs).collect()}
    for i, text, *_ in rows + odd_rows():
        lines = (text or "").split("\n")
        if i < 5:
            lines = [line for line in lines if line.strip(SPACE).translate(LOWER) != shared.lower()]
        assert found[i].kept_text == "\n".join(lines) and found[i].kept_text_lines == len(lines)
    assert repeated_lines.drop_shared_lines(no_docs).count() == 0
