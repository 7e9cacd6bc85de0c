"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
Two texts are linked when their fingerprints differ in at most ``radius`` bits.

Fingerprints are compared within buckets that agree on whole blocks of bits:
with ``radius + 2`` blocks, two of which every close pair must share, no link
can be missed. A bucket that is still large is cut again by blocks of its free
bits, after which it can't hold more than 65,536 different fingerprints.
Inside a bucket bit planes are stored vertically, 64 fingerprints to a word,
and carry-save counters update 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm.common import durable, row_key
from ferrule.llm.components import connected_components
from ferrule.session import read_table

BITS = 64
SHINGLE = 3
RADIUS = 2
HASH_SEED = 42
# A bucket with more different fingerprints than this is cut once more.
LARGE_BUCKET = 4096
# Words compared at a time; bounds the memory of a task.
SLICE = 1 << 16


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """Majority bits of the hashes of all word shingles; 0 for a text without words.

    Only A-Z are lower-cased. A text shorter than a shingle counts as one.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(islice(words, i, None) for i in range(shingle))) if len(words) > shingle else [words]
    count, ones = 0, np.zeros(BITS, dtype=np.int64)
    hashes = (xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs)
    while len(part := np.fromiter(islice(hashes, SLICE), dtype="<u8")):
        count += len(part)
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def add_fingerprints(df: DataFrame, text: str, shingle: int = SHINGLE) -> DataFrame:
    """Replaces the text by its fingerprint, a signed 64-bit number in column ``fp``."""
    others = [c for c in df.columns if c != text]
    schema = df.select(*[f"`{c}`" for c in others], F.lit(0).cast("bigint").alias("fp")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            prints = np.array([fingerprint(x.as_py(), shingle) for x in texts], dtype=np.uint64).view(np.int64)
            kept = [batch.column(batch.schema.get_field_index(c)) for c in others]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(prints)], names=[*others, "fp"])

    return df.withColumn(text, F.col(f"`{text}`").cast("binary")).mapInArrow(run, schema)


def block_masks(free: int, blocks: int, radius: int) -> list[int]:
    """Masks of which every pair within ``radius`` differing bits, all in ``free``, shares one."""
    places = [i for i in range(BITS) if free >> i & 1]
    parts = [sum(1 << places[i] for i in range(len(places) * k // blocks, len(places) * (k + 1) // blocks)) for k in range(blocks)]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _root_labels(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Joins the labels of linked members until each group has its smallest one."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        open_ = low != high
        if not open_.any():
            return label
        np.minimum.at(label, high[open_], low[open_])
        while not np.array_equal(label, nearer := label[label]):
            label = nearer
        a, b = a[open_], b[open_]


def close_groups(prints: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each distinct fingerprint of a bucket the index of the first member of its group.

    Every 64 fingerprints form a block with one word per bit plane. A member's
    distances to a block are counted in carry-save words ``radius + 1`` levels
    deep; a block leaves the comparison once all its lanes are too far.
    """
    n = len(prints)
    blocks = -(-n // 64)
    varying = int(np.bitwise_or.reduce(prints ^ prints[0]))
    planes = [i for i in range(BITS) if varying >> i & 1]
    bits = [(prints >> np.uint64(i)) & np.uint64(1) for i in planes]
    lanes = np.uint64(1) << (np.arange(n, dtype=np.uint64) % np.uint64(64))
    starts = np.arange(0, n, 64)
    stored = [np.bitwise_or.reduceat(lanes * bit, starts) for bit in bits]
    filled = np.bitwise_or.reduceat(lanes, starts)
    label = np.arange(n)
    step = max(1, SLICE // blocks)
    for first in range(0, n, step):
        member = np.repeat(np.arange(first, min(n, first + step)), blocks)
        block = np.tile(np.arange(blocks), len(member) // blocks)
        later = block >= member // 64  # links run both ways: one side is enough
        member, block = member[later], block[later]
        near = filled[block]
        # level[k] marks lanes with more than k differing bits so far
        level = [np.zeros(len(member), dtype=np.uint64) for _ in range(radius + 1)]
        for k, (bit, plane) in enumerate(zip(bits, stored, strict=True)):
            carry = plane[block] ^ (np.uint64(0) - bit[member])
            for i in range(radius + 1):
                level[i], carry = level[i] | carry, level[i] & carry
            if k % 8 == 7:
                alive = (near & ~level[radius]) != 0
                member, block, near, level = member[alive], block[alive], near[alive], [x[alive] for x in level]
        near &= ~level[radius]
        row, lane = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        label = _root_labels(n, member[row], block[row] * 64 + lane, label)
    return label


def _links(buckets: DataFrame, radius: int) -> DataFrame:
    """(a, b) links that join the close fingerprints of each bucket, fewer than it has members."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for members in frame["members"]:
                prints = np.sort(np.asarray(members, dtype=np.int64)).view(np.uint64)
                label = close_groups(prints, radius)
                moved = np.flatnonzero(label != np.arange(len(prints)))
                if len(moved):
                    yield pd.DataFrame({"a": prints[moved].view(np.int64), "b": prints[label[moved]].view(np.int64)})

    return buckets.select("members").mapInPandas(run, "a bigint, b bigint")


def _keyed(prints: DataFrame, masks: Column) -> DataFrame:
    return prints.select("fp", F.explode(masks).alias("mask")).select("fp", "mask", F.col("fp").bitwiseAND(F.col("mask")).alias("key"))


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links that connect all distinct fingerprints (column fp) within ``radius`` bits, directly or in steps."""
    everything = (1 << BITS) - 1
    masks = block_masks(everything, radius + 2, radius)
    keyed = _keyed(prints, F.array(*[F.lit(_signed(m)).cast("bigint") for m in masks]))
    sizes = durable(keyed.groupBy("mask", "key").count().filter("count > 1"))
    gather = lambda rows: rows.groupBy("mask", "key").agg(F.collect_list("fp").alias("members")).filter(F.size("members") > 1)
    links = _links(gather(keyed.join(sizes.filter(F.col("count") <= LARGE_BUCKET), ["mask", "key"], "left_semi")), radius)
    large = keyed.join(sizes.filter(F.col("count") > LARGE_BUCKET), ["mask", "key"], "left_semi")
    finer = F.array(*[
        F.struct(F.lit(_signed(m)).cast("bigint").alias("mask"), F.array(*[F.lit(_signed(m | x)).cast("bigint") for x in block_masks(everything ^ m, radius + 2, radius)]).alias("next"))
        for m in masks
    ])
    nested = F.get(F.filter(finer, lambda x: x["mask"] == F.col("mask")), F.lit(0))["next"]
    return links.union(_links(gather(_keyed(large, nested)), radius))


def group_prints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(fp, root) for every distinct fingerprint that has a close neighbour."""
    linked = connected_components(near_links(durable(prints.select("fp").distinct()), radius))
    return linked.select(F.col("node").alias("fp"), F.col("component").alias("root"))


def near_duplicates(prints: DataFrame, order: Column, radius: int = RADIUS) -> DataFrame:
    """Adds ``first``, the smallest ``order`` of each row's group, to materialised rows with an ``fp``.

    Minima are taken per fingerprint, then per group, before anything is
    joined back, so copies of one text cost one row each way.
    """
    least = durable(prints.groupBy("fp").agg(F.min(order).alias("least")))
    rooted = least.join(group_prints(least, radius), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    firsts = rooted.groupBy("root").agg(F.min("least").alias("first"))
    return prints.join(rooted.join(firsts, "root").select("fp", "first"), "fp")


def keep_one(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of every group of near duplicates: that with the smallest key.

    Null keys come last, ties fall to the row's hash, and of equal rows one
    stays. Texts without words, null included, form one group.
    """
    named = docs.select(row_key(docs).alias("_row"), F.col(f"`{key}`").alias("_key"), F.col(f"`{text}`").alias("_text"))
    prints = durable(add_fingerprints(named, "_text"))
    order = F.struct(F.col("_key").isNull().alias("none"), F.col("_key").alias("key"), F.col("_row").alias("row"))
    chosen = near_duplicates(prints, order).filter(F.col("first.row") == F.col("_row")).select("_row").distinct()
    whole = docs.select(row_key(docs).alias("_row"), F.struct(*[f"`{c}`" for c in docs.columns]).alias("_doc"))
    return whole.join(chosen, "_row", "left_semi").groupBy("_row").agg(F.first("_doc").alias("_doc")).select("_doc.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, root, "documents")
    prints = durable(add_fingerprints(docs.select("doc_id", "text"), "text"))
    found = near_duplicates(prints, F.col("doc_id"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))
