"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighing as much as it occurs. Every sample
draws gamma-distributed numbers from a word's hash and picks the word that is
cheapest at its weight. Two texts pick the same word at the same level with a
probability equal to their generalised Jaccard similarity: the sum of the
smaller weights over that of the larger. The share of equal samples in two
fingerprints therefore estimates it; with 128 samples the standard error is
0.044 at most.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.llm.common import replaced

SAMPLES = 128
# Each word and sample picks one of 2^DRAW_BITS stored draws; two words of a text rarely share one.
DRAW_BITS = 18
# Different words of a text looked at together; bounds the memory of a task.
TOGETHER = 1 << 9


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly."""
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


class Sampler:
    """Fingerprints texts one by one from a fixed store of random draws."""

    def __init__(self, samples: int = SAMPLES):
        self.lanes = mixed(np.arange(1, samples + 1, dtype=np.uint64)).astype(np.uint32)[:, None]
        even = (mixed(np.arange(1, (5 << DRAW_BITS) + 1, dtype=np.uint64) << np.uint64(20)) >> np.uint64(11)) + 0.5
        a, b, c, d, shift = np.split(even / 2.0**53, 5)
        # Both the step of a word's grid of levels and its toll follow a gamma distribution of shape 2.
        step, toll = -np.log(a * b), np.log(-np.log(c * d))
        # In order of the price at weight 1, so that words that occur once are compared by the number of their draw.
        order = np.argsort(toll - step * (1 - shift))
        self.step, self.toll, self.shift = (x[order].astype(np.float32) for x in (step, toll, shift))

    def prices(self, draws: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The logarithm of what each word costs at its weight, and the point of its own grid that the weight reaches.

        A slightly different weight mostly keeps both.
        """
        step, shift = self.step.take(draws), self.shift.take(draws)
        level = np.floor(np.log(weights).astype(np.float32) / step + shift)
        return self.toll.take(draws) - step * (level - shift + 1), level

    def cheapest(self, words: list[bytes], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest price in each sample, and a mark of the word and level that have it."""
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], dtype=np.uint64)
        draws = (hashes.astype(np.uint32) ^ self.lanes) * np.uint32(0x9E3779B1)
        draws ^= draws >> np.uint32(15)
        draws += (hashes >> np.uint64(32)).astype(np.uint32)
        draws *= np.uint32(0x85EBCA77)
        draws >>= np.uint32(32 - DRAW_BITS)
        first = (draws if weights.max() == 1 else self.prices(draws, weights)[0]).argmin(axis=1)
        price, level = self.prices(np.take_along_axis(draws, first[:, None], axis=1)[:, 0], weights[first])
        mark = mixed(hashes[first] + mixed(level.astype(np.int64).view(np.uint64))) >> np.uint64(48)
        return price, np.maximum(mark, np.uint64(1))

    def fingerprint(self, text: bytes | None) -> np.ndarray:
        """The marks of the cheapest words; 0 only for a text without words."""
        counts = Counter((text or b"").lower().split())
        once, more = [w for w, n in counts.items() if n == 1], [w for w, n in counts.items() if n > 1]
        best, marks = np.full(len(self.lanes), np.inf, dtype=np.float32), np.zeros(len(self.lanes), dtype=np.uint64)
        for words in (once, more):
            for i in range(0, len(words), TOGETHER):
                part = words[i:i + TOGETHER]
                price, mark = self.cheapest(part, np.array([counts[w] for w in part], dtype=float))
                marks, best = np.where(price < best, mark, marks), np.minimum(price, best)
        return marks.astype(np.uint16).view(np.int16)


def add_fingerprints(
    df: DataFrame, text: str = "text", name: str = "fingerprint", samples: int = SAMPLES,
    read: Callable[[Any], bytes | None] | None = None, keep: Callable[[bytes | None], bytes | None] | None = None,
) -> DataFrame:
    """Adds the fingerprint of a text column, an array of small integers.

    Words are parted by white space; only A-Z are lower-cased. Equal texts have
    equal fingerprints. Null, empty and blank texts share one that no other
    text has. An input column called ``name`` is replaced, and rows keep their order.

    ``read`` makes the text from a value that isn't one yet. With ``keep`` its
    result takes the text's place in the column, so that no whole text goes on.
    """
    value = F.col(f"`{text}`")
    rows = df.select(*replaced(df, [name, text] if keep else [name]), (value if read else value.cast("binary")).alias("_value"))
    schema = rows.drop("_value")
    if keep:
        schema = schema.withColumn(text, F.lit(None).cast("binary"))
    schema = schema.withColumn(name, F.lit(None).cast("array<smallint>")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(samples)
        for batch in batches:
            marks, kept = [], []
            for x in batch.column(batch.num_columns - 1):
                found = read(x.as_py()) if read else x.as_py()
                marks.append(sampler.fingerprint(found))
                if keep:
                    kept.append(keep(found))
            flat = pa.array(np.concatenate(marks) if marks else np.empty(0, dtype=np.int16))
            ends = pa.array(np.arange(len(marks) + 1, dtype=np.int32) * samples)
            columns = [*batch.columns[:-1], *([pa.array(kept, pa.binary())] if keep else []), pa.ListArray.from_arrays(ends, flat)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(run, schema)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated generalised Jaccard similarity of two texts, from their fingerprints."""
    same = F.zip_with(a, b, lambda x, y: x == y)
    return F.size(F.filter(same, lambda x: x)) / F.size(same)


def as_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as text, four digits a sample."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x.cast("int").bitwiseAND(0xFFFF)), 4, "0"))), "")
