"""The trie of conversation openings: which conversations share their first turns.

Turns lie in blocks of positional columns. One SQL ROLLUP over the columns of
all blocks aggregates every prefix at once; ``grouping_id`` says how long each
is. A block is keyed by the node at which the block before it ends, so
conversations may have any length.

A node belongs to the smallest conversation in it, and whoever owns a node owns
every later one on its own path. Sums over a whole subtree therefore become
sums over the conversations in it, and a second ROLLUP yields them without
walking the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrule.llm.common import durable

# Turns to a block. Each row is expanded once per column, so wider blocks cost more than longer chains of them.
WIDTH = 8
COLUMNS = [f"t{i}" for i in range(WIDTH)]

ROLLUP = f"""
SELECT block, before, {', '.join(COLUMNS)}, {WIDTH} - bit_count(grouping_id()) AS level, {{figures}}
FROM {{{{blocks}}}} GROUP BY block, before, ROLLUP({', '.join(COLUMNS)})
"""


def _steps(turns: DataFrame) -> DataFrame:
    """Each turn with its depth, a 128-bit hash of place and content, its text's bytes, and the totals before it.

    The key of a prefix is the XOR of its turns' hashes. Only hashes and sizes
    are sorted, never texts; a long conversation spills instead of filling memory.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    lean = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
        F.octet_length(text).cast("bigint").alias("size"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = lean.withColumn("depth", F.row_number().over(order).cast("bigint"))
    step = F.struct(F.xxhash64("depth", "a").alias("x"), F.xxhash64("depth", "b").alias("y"), "size")
    earlier = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    before = F.struct(
        F.coalesce(F.bit_xor("step.x").over(earlier), zero).alias("x"), F.coalesce(F.bit_xor("step.y").over(earlier), zero).alias("y"),
        F.coalesce(F.sum("step.size").over(earlier), zero).alias("size"),
    )
    return placed.select("conv_id", "depth", step.alias("step")).withColumn("before", before)


def _blocks(steps: DataFrame, members: DataFrame) -> DataFrame:
    """One row per conversation and block of turns; a conversation without turns has one empty block."""
    place = (F.col("depth") - 1) % WIDTH
    rows = steps.groupBy("conv_id", F.floor((F.col("depth") - 1) / WIDTH).alias("block")).agg(
        F.min_by("before", "depth").alias("before"), *[F.max(F.when(place == i, F.col("step"))).alias(c) for i, c in enumerate(COLUMNS)]
    )
    zero = F.lit(0).cast("bigint")
    start = F.struct(zero.alias("x"), zero.alias("y"), zero.alias("size"))
    return members.join(rows, "conv_id", "left").withColumn("block", F.coalesce("block", zero)).withColumn("before", F.coalesce("before", start))


def _nodes(blocks: DataFrame, figures: str) -> DataFrame:
    """All prefixes of all conversations with the given aggregates.

    A level whose last column is empty holds conversations that ended earlier,
    and level 0 of a later block repeats the last node of the block before.
    """
    found = blocks.sparkSession.sql(ROLLUP.format(figures=figures), blocks=blocks)
    last = F.get(F.array(*COLUMNS), F.col("level") - 1)
    return found.withColumn("last", F.when(F.col("level") > 0, last)).filter("last IS NOT NULL OR (level = 0 AND block = 0)").withColumn(
        "depth", F.col("block") * WIDTH + F.col("level")
    )


def _xor(part: str) -> Column:
    """One half of a node's key."""
    key = F.col(f"before.{part}")
    for c in COLUMNS:
        key = key.bitwiseXOR(F.coalesce(F.col(f"{c}.{part}"), F.lit(0)))
    return key


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and for each conversation the node at which it ends.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored.
    Null turns come first, equal ones in a fixed order; null roles and texts
    count as empty; repeated rows are turns of their own; turns without a
    conv_id belong to no conversation. ``members`` (conv_id) may name
    conversations without turns, which end at the root. No conversations, no nodes.

    Nodes have a key (x, y), depth, conv_id (the smallest member),
    parent_conv_id, n_convs, n_children, n_leaves and saved_tokens: the text
    bytes that a store of this subtree saves by keeping shared turns once.
    """
    steps = durable(_steps(turns))
    named = steps.select("conv_id") if members is None else steps.select("conv_id").union(members.select("conv_id").filter("conv_id IS NOT NULL"))
    lengths = steps.groupBy("conv_id").agg(F.count("*").alias("length"), F.bit_xor("step.x").alias("x"), F.bit_xor("step.y").alias("y"))
    ends = durable(named.distinct().join(lengths, "conv_id", "left").na.fill(0, ["length", "x", "y"]))
    blocks = durable(_blocks(steps, ends.select("conv_id", "length")))

    owners = _nodes(blocks, "min(conv_id) AS conv_id, max(length) AS deepest")
    owned = owners.groupBy("conv_id").agg(F.min("depth").alias("first"), F.max((F.col("depth") == F.col("deepest")).cast("int")).alias("leaf"))
    # Bytes of the turns that a conversation shares with a smaller one.
    shared = F.sum(F.when(F.col("first").isNull() | (F.col("depth") < F.col("first")), F.col("step.size")))
    facts = ends.select("conv_id").join(owned, "conv_id", "left").join(steps.select("conv_id", "depth", "step"), "conv_id", "left").groupBy("conv_id").agg(
        F.coalesce(shared, F.lit(0)).alias("shared"), F.coalesce(F.max("leaf"), F.lit(0)).alias("leaf")
    )
    figures = "min(struct(conv_id, shared)) AS owner, count(*) AS n_convs, sum(leaf) AS n_leaves, sum(shared) AS shared"
    found = _nodes(blocks.join(facts, "conv_id"), figures)
    above = F.col("before.size") - F.coalesce("last.size", F.lit(0))
    for c in COLUMNS:
        above = above + F.coalesce(F.col(f"{c}.size"), F.lit(0))
    nodes = durable(found.select(
        _xor("x").alias("x"), _xor("y").alias("y"), "depth", F.col("owner.conv_id").alias("conv_id"), "n_convs", "n_leaves",
        (F.col("shared") - F.col("owner.shared") - (F.col("n_convs") - 1) * above).alias("saved_tokens"),
        _xor("x").bitwiseXOR(F.coalesce("last.x", F.lit(0))).alias("px"), _xor("y").bitwiseXOR(F.coalesce("last.y", F.lit(0))).alias("py"),
    ))
    inner = nodes.filter("depth > 0").groupBy(F.col("px").alias("x"), F.col("py").alias("y"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    parents = nodes.join(inner, ["x", "y", "depth"]).select(
        F.col("x").alias("px"), F.col("y").alias("py"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id")
    )
    whole = nodes.join(inner, ["x", "y", "depth"], "left").join(parents, ["px", "py", "depth"], "left")
    return whole.drop("px", "py").na.fill(0, ["n_children"]), ends.select("conv_id", "x", "y", F.col("length").alias("depth"))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conv_ids that end at each node.

    Ids stream through the hash in order, so a node may end any number of them.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, digest = None, None
        for frame in frames:
            done = []
            for node, ids in frame.groupby(["x", "y", "depth"], sort=False)["conv_id"]:
                joined = ",".join(map(str, ids)).encode()
                if node == key:
                    digest.update(b"," + joined)
                    continue
                if key is not None:
                    done.append((*key, digest.hexdigest()))
                key, digest = node, hashlib.sha256(joined)
            yield pd.DataFrame(done, columns=["x", "y", "depth", "ends_sha256"])
        if key is not None:
            yield pd.DataFrame([(*key, digest.hexdigest())], columns=["x", "y", "depth", "ends_sha256"])

    ordered = ends.repartition("x", "y", "depth").sortWithinPartitions("x", "y", "depth", "conv_id")
    return ordered.select("x", "y", "depth", "conv_id").mapInPandas(run, "x bigint, y bigint, depth bigint, ends_sha256 string")


def conversation_nodes(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Every node of the trie with a digest of the conversations that end there; see ``prefix_trie``."""
    nodes, ends = prefix_trie(turns, members)
    return nodes.join(_digests(ends), ["x", "y", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
