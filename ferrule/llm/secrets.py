"""Secrets in texts, found by fixed patterns and two character models.

Assignments to password-like names, access keys and long hexadecimal strings
are always reported. Beside them, every long unbroken string is scored by two
character Markov models, one of random strings and one of ordinary words and
identifiers. A string whose log-likelihood ratio speaks clearly for random is
reported too. Both models are counted from labelled samples with Spark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.session import read_table

KINDS = ["assign", "access", "hex", "random"]
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# A candidate is at least so long, and random by at least so many nats in all.
SHORTEST = 16
MARGIN = 12.0
# Pseudo-counts for each follower of a character.
SMOOTHING = 0.5

Span = tuple[int, int, int]  # place in KINDS, start, end in code points

_NAMES = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+")
_WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{6,}+")
_CODE = np.full(128, -1)
_CODE[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by place and then kind."""
    lowered = text.lower()
    spans = []
    if any(name in lowered for name in _NAMES):
        spans = [(0, *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(1, *m.span()) for m in _ACCESS.finditer(text)]
    spans += [(2, *m.span()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], s[0]))


def _pairs(value: str) -> np.ndarray:
    """Codes of all neighbouring characters."""
    codes = _CODE[np.frombuffer(value.encode("ascii"), np.uint8)]
    return codes[:-1] * len(ALPHABET) + codes[1:]


def labelled_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, random): every different word of all texts, and whether a pattern found it to be a secret anywhere."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words: set[str] = set()
            secrets: set[str] = set()
            for value in frame[text].dropna():
                spans = pattern_spans(value)
                found = [value[a:b] for k, a, b in spans if k > 0]
                found += [m[2] for m in _ASSIGN.finditer(value) if len(m[2]) >= SHORTEST] if any(k == 0 for k, _, _ in spans) else []
                secrets.update(x for s in found for x in _STRING.findall(s))
                words.update(_WORD.findall(value))
            yield pd.DataFrame([(w, False) for w in words - secrets] + [(s, True) for s in secrets], columns=["word", "random"])

    words = docs.select(F.col(f"`{text}`").alias(text)).mapInPandas(run, "word string, random boolean")
    return words.groupBy("word").agg(F.max("random").alias("random"))


def labelled_pairs(docs: DataFrame, text: str = "text") -> DataFrame:
    """(random, pair, n): character pairs of secrets that patterns found, and of all other words.

    The patterns are the labels. Each different string of the whole table
    counts once, so the numbers don't depend on how the table is split, and
    each task sends only its totals.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, len(ALPHABET) ** 2), dtype=np.int64)
        for frame in frames:
            for word, random in zip(frame["word"], frame["random"]):
                np.add.at(totals[int(random)], _pairs(word), 1)
        random, pair = np.nonzero(totals)
        yield pd.DataFrame({"random": random.astype(bool), "pair": pair, "n": totals[random, pair]})

    return labelled_words(docs, text).mapInPandas(run, "random boolean, pair bigint, n bigint")


def train(pairs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every character pair; the table has at most two rows for each pair."""
    size = len(ALPHABET)
    counts = np.zeros((2, size * size))
    for row in pairs.groupBy("random", "pair").agg(F.sum("n").alias("n")).collect():
        counts[int(row["random"]), row["pair"]] = row["n"]
    counts = counts.reshape(2, size, size) + SMOOTHING
    chance = np.log(counts / counts.sum(axis=2, keepdims=True))
    return (chance[1] - chance[0]).reshape(-1)


def randomness(value: str, ratios: np.ndarray) -> float:
    """How much likelier the string is as a random one, in nats."""
    return float(ratios[_pairs(value)].sum())


def find_spans(text: str | None, ratios: np.ndarray) -> tuple[list[Span], list[Span]]:
    """(pattern spans, random strings beside them)."""
    if not text:
        return [], []
    base = pattern_spans(text)
    taken = bytearray(len(text)) if base else b""
    for _, a, b in base:
        taken[a:b] = b"x" * (b - a)
    strings = (m for m in _STRING.finditer(text) if not any(taken[m.start() : m.end()]))
    return base, [(3, *m.span()) for m in strings if randomness(m[0], ratios) > MARGIN]


def find_secrets(docs: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """Replaces the text by ``base`` and ``added``, arrays of (kind, start, end) in code points; null has none."""
    others = [c for c in docs.columns if c != text and c.lower() not in ("base", "added")]
    kind = "array<struct<kind:string,start:bigint,end:bigint>>"
    schema = docs.select(*[f"`{c}`" for c in others], F.lit(None).cast(kind).alias("base"), F.lit(None).cast(kind).alias("added")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        rows = lambda found: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in found]
        for batch in batches:
            found = [find_spans(x.as_py(), ratios) for x in batch.column(batch.schema.get_field_index(text))]
            kept = [batch.column(batch.schema.get_field_index(c)) for c in others]
            yield pa.RecordBatch.from_arrays([*kept, pa.array([rows(b) for b, _ in found], spans), pa.array([rows(a) for _, a in found], spans)], names=[*others, "base", "added"])

    return docs.mapInArrow(run, schema)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by pattern and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(docs, train(labelled_pairs(docs)))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    ordered = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("k"), s["end"].alias("end"), s["kind"].alias("kind"))))
    written = lambda spans: F.array_join(F.transform(ordered(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.concat("base", "added")).alias("spans"))
