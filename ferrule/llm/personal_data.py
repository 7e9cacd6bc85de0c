"""Personal data in texts, found by fixed patterns and a semi-Markov random field.

E-mail addresses, IP addresses, payment cards and phone numbers that follow the
usual patterns are always reported. A semi-Markov conditional random field adds
spans that the patterns miss: it scores whole candidate segments, and a dynamic
programme with a bounded segment length picks boundaries and kinds together.
The field is trained on a bounded sample of stretches whose spans the patterns
have labelled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.session import read_table

KINDS = ["email", "ip", "card", "phone"]
# The longest entity, in atoms (runs of letters, digits or white space, single other characters).
LONGEST = 24
# Stretches of text that the field is trained on.
SAMPLE = 3000

Span = tuple[int, int, int]  # place in KINDS, start, end in code points

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Neighbouring words that all hold a digit or an @, with any white space and lone punctuation marks between them;
# possessive, so linear on any text.
_MARK = r"[!-/:-?\[-`{-~\u00b7\u2010-\u2027\u2044\u2212]"
STRETCH = rf"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\s++(?:{_MARK}\s++)*+[^\s0-9@]*+[0-9@]\S*+)*"
_MARKED = re.compile(STRETCH)
_ATOM = re.compile(r"[^\W\d_]+|[0-9]+|\s+|.", re.DOTALL)


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Walks back from each @, which takes linear time for any text."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and then place."""
    spans = [(0, a, b) for a, b in _emails(text)]
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(_is_octet(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def _features(text: str, a: int, b: int) -> list[float]:
    """What the whole segment looks like, and whether it breaks a word at its ends."""
    s = text[a:b]
    digits = "".join(c for c in s if "0" <= c <= "9")
    letters = sum(c.isalpha() for c in s)
    n, parts = len(digits), s.split(".")
    edge = (a > 0 and text[a - 1].isalnum() and s[0].isalnum()) + (b < len(text) and text[b].isalnum() and s[-1].isalnum())
    near = (a > 0 and text[a - 1] in ".-@+") + (b + 1 < len(text) and text[b] in ".-@" and text[b + 1].isalnum())
    left, at, right = s.partition("@")
    clean = letters == 0 and s[-1].isdigit() and (s[0].isdigit() or s[0] in "+(")
    return [
        1.0,
        float(edge),
        float(near),
        float(bool(at and left and "." in right[1:-1] and right.count("@") == 0 and not re.search(r"[^\w.%+@-]", s))),
        float(clean and len(parts) == 4 and all(p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts)),
        float(clean and 13 <= n <= 19 and s[0] not in "+("),
        float(clean and 13 <= n <= 19 and passes_luhn(digits)),
        float(clean and s[0] == "+"),
        float(clean and 9 <= n <= 15 and any(c in s for c in " ()-")),
        float(clean and "(" in s and ")" in s),
        float(n == 0),
        float(letters > 0 and not at),
    ]


def _segments(text: str) -> tuple[int, list[tuple[int, int]], np.ndarray, list[int]]:
    """Atoms, candidate segments (first, last atom), their features and the atoms' borders."""
    borders = [0, *(m.end() for m in _ATOM.finditer(text))]
    n = len(borders) - 1
    places, rows = [], []
    for j in range(1, n + 1):
        for i in range(max(0, j - LONGEST), j):
            a, b = borders[i], borders[j]
            # An entity of two atoms or more starts and ends in letters, digits or an opening mark.
            if b - a > 5 and (text[b - 1].isalnum()) and (text[a].isalnum() or text[a] in "+("):
                places.append((i, j))
                rows.append(_features(text, a, b))
    return n, places, np.array(rows, dtype=float), borders


def _gradient(sample: tuple, gold: list[tuple[int, int]], weights: np.ndarray) -> np.ndarray:
    """Observed minus expected features of one labelled stretch."""
    n, places, rows, _ = sample
    scores = rows @ weights.T
    flat = np.logaddexp.reduce(scores, axis=1)
    ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = behind[n] = 0.0
    ending: list[list[int]] = [[] for _ in range(n + 1)]
    starting: list[list[int]] = [[] for _ in range(n + 1)]
    for k, (i, j) in enumerate(places):
        ending[j].append(k)
        starting[i].append(k)
    for j in range(1, n + 1):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[places[k][0]] + flat[k] for k in ending[j])])
    for i in range(n - 1, -1, -1):
        behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[places[k][1]] + flat[k] for k in starting[i])])
    i, j = np.array(places).T
    expected = np.exp(ahead[i][:, None] + scores + behind[j][:, None] - ahead[n])
    observed = np.zeros_like(expected)
    for k, kind in gold:
        observed[k, kind] = 1.0
    return (observed - expected).T @ rows


def train(stretches: list[str], rounds: int = 12, rate: float = 0.5, penalty: float = 1e-3) -> np.ndarray:
    """Weights per kind and feature, by ascending the likelihood of the pattern-labelled stretches."""
    prepared = []
    for text in stretches:
        sample = _segments(text)
        if sample[1]:
            place = {(sample[3][i], sample[3][j]): k for k, (i, j) in enumerate(sample[1])}
            gold, done = [], 0
            for kind, a, b in sorted(pattern_spans(text), key=lambda s: (s[1], -s[2])):
                if (a, b) in place and a >= done:
                    gold.append((place[a, b], kind))
                    done = b
            prepared.append((sample, gold))
    weights = np.zeros((len(KINDS), len(_features("0", 0, 1))))
    weights[:, 0] = -3.0
    steps = np.full_like(weights, 1e-6)
    for _ in range(rounds):
        for first in range(0, len(prepared), 50):
            batch = prepared[first : first + 50]
            slope = sum(_gradient(sample, gold, weights) for sample, gold in batch) / len(batch) - penalty * weights
            steps += slope * slope
            weights += rate * slope / np.sqrt(steps)
    return weights


def decode(text: str, weights: np.ndarray) -> list[Span]:
    """The best set of segments of one stretch: boundaries and kinds together."""
    n, places, rows, borders = _segments(text)
    if not places:
        return []
    scores = rows @ weights.T
    kinds, tops = scores.argmax(axis=1), scores.max(axis=1)
    best, came, k = [0.0] * (n + 1), [-1] * (n + 1), 0
    for j in range(1, n + 1):
        best[j] = best[j - 1]
        while k < len(places) and places[k][1] == j:
            if (value := best[places[k][0]] + tops[k]) > best[j]:
                best[j], came[j] = value, k
            k += 1
    spans, j = [], n
    while j:
        if came[j] < 0:
            j -= 1
        else:
            i = places[came[j]][0]
            spans.append((int(kinds[came[j]]), borders[i], borders[j]))
            j = i
    return spans


def find_spans(text: str | None, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """(pattern spans, spans that the field adds beside them)."""
    if not text or not _MARKED.search(text):
        return [], []
    base = pattern_spans(text)
    taken = bytearray(len(text))
    for _, a, b in base:
        taken[a:b] = b"x" * (b - a)
    added = []
    for m in _MARKED.finditer(text):
        for kind, a, b in decode(m[0], weights):
            a, b = a + m.start(), b + m.start()
            if not any(taken[a:b]):
                added.append((kind, a, b))
    return base, added


def labelled_stretches(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> list[str]:
    """At most ``sample`` stretches with digits or @ signs, chosen by hash from all documents."""
    found = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(STRETCH), F.lit(0))).alias("s")).filter(F.length("s").between(7, 200))
    return [r[0] for r in found.distinct().orderBy(F.xxhash64("s")).limit(sample).collect()]


def find_personal_data(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Replaces the text by ``base`` and ``added``, arrays of (kind, start, end) in code points; null has none."""
    others = [c for c in docs.columns if c != text and c.lower() not in ("base", "added")]
    kind = "array<struct<kind:string,start:bigint,end:bigint>>"
    schema = docs.select(*[f"`{c}`" for c in others], F.lit(None).cast(kind).alias("base"), F.lit(None).cast(kind).alias("added")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        rows = lambda found: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in found]
        for batch in batches:
            found = [find_spans(x.as_py(), weights) for x in batch.column(batch.schema.get_field_index(text))]
            kept = [batch.column(batch.schema.get_field_index(c)) for c in others]
            yield pa.RecordBatch.from_arrays([*kept, pa.array([rows(b) for b, _ in found], spans), pa.array([rows(a) for _, a in found], spans)], names=[*others, "base", "added"])

    return docs.mapInArrow(run, schema)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by pattern and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train(labelled_stretches(docs)))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    ordered = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(rank(s).alias("k"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    written = lambda spans: F.array_join(F.transform(ordered(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.concat("base", "added")).alias("spans"))
