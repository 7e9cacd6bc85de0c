"""Spelling variants: words that differ by one inserted, deleted or replaced letter.

Letters fall into groups, and a word's vector counts its letters in each. One
changed letter adds one to a group and takes one from another at most. The
words lie in a trie of their vectors, one group to a level. A depth-first search
takes many words down together and lets each deviate by one letter too many and
one too few; whatever shares a leaf with it is then compared letter by letter.

Every pair is found once: from the word that has the first surplus in its
partner's direction. Spark deals out the trie's subtrees and sends each word to
all those it may reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.llm.common import durable, let

# A letter's group is its code point modulo this number, which parts the common letters of Latin texts.
GROUPS = 16
# Subtrees of more words are cut a level deeper.
SUBTREE_WORDS = 20_000
# Words to a leaf, and pairs compared at a time; these bound the time and memory of a task.
LEAF_WORDS = 32
PAIRS = 1 << 17


def letter_counts(words: list[str]) -> np.ndarray:
    """The vectors of words, one row each."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32) % GROUPS
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(owner * GROUPS + letters, minlength=len(words) * GROUPS).reshape(-1, GROUPS).astype(np.int32)


def search(stored: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (asked, stored) of vectors that one changed letter may join; ``stored`` is in lexicographic order.

    A deficit is allowed only after a surplus, since the partner finds the other case.
    """
    nothing = np.zeros(len(asked), dtype=np.int32)
    open_nodes = [(0, len(stored), 0, np.arange(len(asked)), nothing, nothing)]
    order = 1 << np.arange(GROUPS, 0, -1)  # the first difference outweighs all later ones
    while open_nodes:
        low, high, level, rows, surplus, deficit = open_nodes.pop()
        if level < GROUPS and high - low > LEAF_WORDS:
            column = stored[low:high, level]
            starts = np.flatnonzero(np.diff(column, prepend=-1))
            for start, end in zip(starts, [*starts[1:], high - low], strict=True):
                change = column[start] - asked[rows, level]
                more, fewer = surplus + np.maximum(change, 0), deficit + np.maximum(-change, 0)
                kept = (more <= 1) & (fewer <= more)
                if kept.any():
                    open_nodes.append((low + start, low + end, level + 1, rows[kept], more[kept], fewer[kept]))
            continue
        for first in range(low, high, PAIRS):
            leaf = stored[first:min(high, first + PAIRS)]
            step = max(1, PAIRS // len(leaf))
            for i in range(0, len(rows), step):
                part = slice(i, i + step)
                change = leaf[None, :, level:] - asked[rows[part], None, level:]
                more = surplus[part, None] + np.maximum(change, 0).sum(axis=2)
                fewer = deficit[part, None] + np.maximum(-change, 0).sum(axis=2)
                right_side = (surplus[part, None] > 0) | (change @ order[level:] >= 0)
                a, b = np.nonzero((more <= 1) & (fewer <= more) & right_side)
                yield rows[part][a], first + b


def _halves(words: list[str], dropped: int) -> np.ndarray:
    """Hashes of the first and the last half of each word, as halves of a word that is ``dropped`` letters shorter."""
    cut = [(len(w) - dropped) // 2 for w in words]
    return np.array([[hash(w[:k]) for w, k in zip(words, cut)], [hash(w[k + dropped:]) for w, k in zip(words, cut)]])


def _candidates(frame: pd.DataFrame) -> pd.DataFrame:
    """Pairs of words of one subtree with close vectors and an equal half, which one changed letter always leaves."""
    words, counts = frame["word"].to_numpy(dtype=object), frame["n"].to_numpy()
    vectors, sizes = letter_counts(words.tolist()), frame["word"].str.len().to_numpy()
    home = np.flatnonzero(~frame["guest"].to_numpy())
    home = home[np.lexsort(vectors[home].T[::-1])]
    halves = np.stack([_halves(words.tolist(), 0), _halves(words.tolist(), 1)])
    kept = [np.empty((2, 0), dtype=int)]
    for a, b in search(vectors[home], vectors) if len(home) else ():
        b = home[b]
        longer = sizes[b] - sizes[a]
        half = (halves[0, 0, a] == halves[longer, 0, b]) | (halves[0, 1, a] == halves[longer, 1, b])
        kept.append(np.stack([a[half], b[half]]))
    a, b = np.concatenate(kept, axis=1)
    # Words with equal vectors find each other, and themselves.
    once = (vectors[a] != vectors[b]).any(axis=1) | (words[a] < words[b])
    a, b = a[once], b[once]
    return pd.DataFrame({"a": words[a], "a_n": counts[a], "b": words[b], "b_n": counts[b]})


def _vector(word: Column) -> Column:
    groups = F.transform(F.split(word, ""), lambda letter: F.ascii(letter) % GROUPS)
    return let(groups, lambda found: F.transform(F.sequence(F.lit(0), F.lit(GROUPS - 1)), lambda g: F.size(F.filter(found, lambda x: x == g))))


def _reachable(depth: int) -> Column:
    """The subtrees that a word may visit: its own, those with one letter more in a group, and one fewer in a later group."""
    changes = [[0] * depth]
    for i in range(depth):
        changes.append([int(k == i) for k in range(depth)])
        changes += [[int(k == i) - int(k == j) for k in range(depth)] for j in range(i + 1, depth)]
    ways = F.array(*[F.array(*map(F.lit, way)) for way in changes])
    visited = F.transform(ways, lambda way, i: F.struct(F.zip_with(F.slice("vector", 1, depth), way, lambda a, b: a + b).alias("node"), (i > 0).alias("guest")))
    return F.filter(visited, lambda visit: F.array_min(visit["node"]) >= 0)


def near_words(counted: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n): every pair of the given distinct words (word, n) that one changed letter joins, once."""
    words = durable(counted.select("word", "n", _vector(F.col("word")).alias("vector")))
    depth = 3
    while depth < GROUPS:
        largest = words.groupBy(F.slice("vector", 1, depth)).count().agg(F.max("count").alias("n")).first()["n"]
        if (largest or 0) <= SUBTREE_WORDS:
            break
        depth += 1
    visits = words.select("word", "n", F.explode(_reachable(depth)).alias("visit")).select("word", "n", "visit.*")
    pairs = visits.groupBy("node").applyInPandas(_candidates, "a string, a_n bigint, b string, b_n bigint")
    return pairs.filter(F.levenshtein("a", "b", 1) == 1)


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms ends. Each form is at least twice as frequent, so chains are short and never close."""
    roots = durable(forms.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = durable(roots.join(further, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Groups the words of a corpus by their more frequent spelling.

    ``words`` has one row per occurrence in column word; other columns are
    ignored, nulls and short or rare words left out. Returns each distinct word
    with its count n, its number of near words, its form (the most frequent near
    word, if at least twice as frequent as itself; of equals the first by code
    point), the form's count, and the root that its chain of forms leads to.
    """
    counted = durable(words.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count))
    pairs = durable(near_words(counted))
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("rank"), F.col("b").alias("near")).alias("other")).union(
        pairs.select(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("rank"), F.col("a").alias("near")).alias("other"))
    )
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
    ruled = F.when(-F.col("best.rank") >= 2 * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.rank")).alias("form_n")))
    forms = durable(counted.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), ruled.alias("f")).select("word", "n", "n_near", "f.*"))
    return forms.join(_roots(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")
