"""Benchmark passages in training documents, found with Aho-Corasick automata.

Questions and answers are normalised to lower-case words and cut into windows
of ten words. The windows of a group of items form one automaton, and each
document's text runs through it once. Most benchmarks are one group; a larger
one is cut into groups of bounded size that are searched one after another.
Matches are mapped back to words and to places in the original text, so a
caller can cut a passage or drop the document.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from ferrule.session import read_table

WINDOW = 10
# Benchmark text of one automaton, which lives in every worker's memory and takes about 400 bytes for each byte.
GROUP_BYTES = 1024 * 1024

# Digits, ASCII letters (made small) and all non-ASCII bytes belong to words; the rest separates them.
_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
FOUND = StructType([
    StructField("n_words", LongType()), StructField("n_hit", LongType()), StructField("items", ArrayType(StringType())),
    StructField("spans", ArrayType(SPAN)), StructField("contaminated", BooleanType()),
])


def group_items(items: Iterable[tuple[str, bytes | None]], window: int = WINDOW) -> list[list[tuple[str, bytes]]]:
    """The items in groups of at most ``GROUP_BYTES``; at least one group.

    A longer item is cut into pieces that overlap by a window less one word, so
    every window is whole in one of them.
    """
    groups, size = [[]], 0
    for name, text in items:
        pieces = [text or b""]
        if len(pieces[0]) > GROUP_BYTES:
            words = pieces[0].translate(_LETTERS).split()
            step = max(1, GROUP_BYTES * len(words) // len(pieces[0]))
            pieces = [b" ".join(words[i : i + step + window - 1]) for i in range(0, max(1, len(words) - window + 1), step)]
        for piece in pieces:
            if groups[-1] and size + len(piece) > GROUP_BYTES:
                groups.append([])
                size = 0
            groups[-1].append((name, piece))
            size += len(piece)
    return groups


def build_automaton(items: list[tuple[str, bytes | None]], window: int = WINDOW) -> ahocorasick.Automaton:
    """All word windows of the items; each leads to its word count and the items that hold it."""
    held: dict[bytes, set[int]] = {}
    for k, (_, text) in enumerate(items):
        words = (text or b"").translate(_LETTERS).split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            held.setdefault(b" ".join(words[i : i + window]), set()).add(k)
    automaton = ahocorasick.Automaton()
    for run, owners in held.items():
        automaton.add_word(f" {run.decode('latin-1')} ", (run.count(b" ") + 1, tuple(owners)))
    if held:
        automaton.make_automaton()
    return automaton


def scan(text: bytes | None, automaton: ahocorasick.Automaton) -> tuple[int, set[int], list[tuple[int, int]]]:
    """Words, items found and the hit words as runs (first, last + 1)."""
    words = (text or b"").translate(_LETTERS).split()
    if not words or not len(automaton):
        return len(words), set(), []
    line = f" {b' '.join(words).decode('latin-1')} "
    found = list(automaton.iter(line))
    if not found:
        return len(words), set(), []
    gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    last = np.searchsorted(gaps, [end for end, _ in found])
    runs = join_runs(len(words), last - [n for _, (n, _) in found], last)
    return len(words), {k for _, (_, owners) in found for k in owners}, runs


def join_runs(n_words: int, first: np.ndarray, last: np.ndarray) -> list[tuple[int, int]]:
    """Runs of words without overlaps or touching ends, in order."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last, -1)
    hit = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0])).astype(np.int8)))
    return [(int(a), int(b)) for a, b in edges.reshape(-1, 2)]


def passages(text: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of words as code point spans of the original text."""
    letters = np.frombuffer(text.translate(_LETTERS), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([0], letters, [0])).astype(np.int8)))
    points = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    return [(int(points[edges[2 * a]]), int(points[edges[2 * b - 1]])) for a, b in runs]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Adds ``found`` to each document: words, words hit, items, spans and whether any was hit.

    ``benchmark`` has item_id and text. Items without words are never found,
    an item shorter than a window counts as one window, and a null text has no
    words. With several groups of items a task keeps its documents in a
    temporary file and reads them once for each group.
    """
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).distinct().collect()
    items = group_items(((r[0] or "", None if r[1] is None else bytes(r[1])) for r in rows), window)
    groups = [docs.sparkSession.sparkContext.broadcast(group) for group in items]
    others = [c for c in docs.columns if c.lower() != "found"]
    schema = StructType([*(docs.schema[c] for c in others), StructField("found", FOUND)])
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(span)), ("contaminated", pa.bool_())])

    def texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
        for value in batch.column(batch.schema.get_field_index(text)):
            yield value.as_py().encode() if value.is_valid else None

    def search(batches: Iterable[pa.RecordBatch], group: list[tuple[str, bytes]]) -> Iterator[tuple[pa.RecordBatch, list]]:
        automaton = build_automaton(group, window)
        for batch in batches:
            scanned = [scan(value, automaton) for value in texts(batch)]
            yield batch, [(n, {group[k][0] for k in owners}, runs) for n, owners, runs in scanned]

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list]]:
        with tempfile.TemporaryFile() as file:
            ends = [0]
            for batch in batches:
                with pa.ipc.new_stream(pa.PythonFile(file, "w"), batch.schema) as writer:
                    writer.write_batch(batch)
                ends.append(file.tell())

            def stored() -> Iterator[pa.RecordBatch]:
                for start, end in zip(ends, ends[1:]):
                    file.seek(start)
                    yield pa.ipc.open_stream(file.read(end - start)).read_next_batch()

            hits: dict[tuple[int, int], tuple[set[str], list[tuple[int, int]]]] = {}
            for group in groups:
                for b, (_, found) in enumerate(search(stored(), group.value)):
                    for k, (_, names, runs) in enumerate(found):
                        if names:
                            known = hits.setdefault((b, k), (set(), []))
                            known[0].update(names)
                            known[1].extend(runs)
            for b, batch in enumerate(stored()):
                found = []
                for k, value in enumerate(texts(batch)):
                    n = len((value or b"").translate(_LETTERS).split())
                    names, runs = hits.get((b, k), (set(), []))
                    found.append((n, names, join_runs(n, *np.array(runs).T) if runs else []))
                yield batch, found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in search(batches, groups[0].value) if len(groups) == 1 else search_all(batches):
            out = []
            for value, (n, names, runs) in zip(texts(batch) if any(runs for *_, runs in found) else [None] * len(found), found, strict=True):
                spans = passages(value, runs) if runs else []
                out.append({"n_words": n, "n_hit": sum(b - a for a, b in runs), "items": sorted(names), "spans": [{"start": a, "end": b} for a, b in spans], "contaminated": bool(runs)})
            columns = [batch.column(batch.schema.get_field_index(c)) for c in others]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(out, kind)], names=[*others, "found"])

    return docs.mapInArrow(run, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that share no window with the benchmark, with their own columns."""
    whole = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), F.col(f"`{text}`").alias("text"))
    return find_benchmark(whole, benchmark).filter("not found.contaminated").select("row.*")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For every document how much of it comes from which benchmark items."""
    found = find_benchmark(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"), "found.contaminated", "found.spans",
    )
