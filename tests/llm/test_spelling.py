"""Spelling variants against a comparison of all pairs."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ferrule.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(occurrences):
    counts = {w: n for w, n in Counter(occurrences).items() if w and n >= 3 and len(w) >= 5}
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if one_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(others, key=lambda x: (-counts[x], x)) for w, others in near.items() if others}
    forms = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}
    rows = []
    for word in counts:
        root = word
        while root in forms:
            root = forms[root]
        rows.append((word, forms.get(word), root, counts[word], len(near[word]), counts.get(forms.get(word))))
    return sorted(rows, key=lambda r: r[0])


@pytest.fixture(scope="module")
def occurrences():
    """Made-up words: small edits of a few stems, accents, other scripts, a very long word, nulls and rare words."""
    random = np.random.default_rng(8)
    words = ["colour", "color", "colur", "naïves", "naives", "привет", "приветы", "a" * 3000, "a" * 3001, "stone", "notes", "tones"]
    for stem in ("analysis", "catalogue", "eeeeeeee"):
        for _ in range(150):
            i, letter = random.integers(len(stem)), "aeiouqz"[random.integers(7)]
            words.append([stem[:i] + stem[i + 1:], stem[:i] + letter + stem[i:], stem[:i] + letter + stem[i + 1:]][random.integers(3)])
    return [w for k, w in enumerate(words) for _ in range(1 << k % 7)] + [None] * 5 + ["tiny"] * 9


@pytest.mark.parametrize("subtree, leaf", [(20_000, 32), (4, 2)])
def test_variants_match_a_comparison_of_all_pairs(spark, occurrences, monkeypatch, subtree, leaf):
    monkeypatch.setattr(spelling, "SUBTREE_WORDS", subtree)
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf)
    words = spark.createDataFrame([(w, "x") for w in occurrences], "word string, N string").repartition(4)
    found = sorted((tuple(r) for r in spelling.spelling_variants(words).collect()), key=lambda r: r[0])
    assert found == plain_variants(occurrences)


def test_no_words_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
