"""Mixing sources to target weights.

Each source gets a target number of words. Its documents, in random order, are
cut into blocks, and the target says how many blocks the mix draws: whole
passes over the source first, then some blocks more, the last of them in part.
A splitting tree deals these exact quotas to the output shards, so each shard
is a random sample of the mix, takes its own blocks from the source's permuted
list, and is shuffled by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrule.llm.common import broadcast_within, durable, replaced, row_key, words_of
from ferrule.llm.hypergeometric import split_quotas
from ferrule.session import read_table

# Blocks that each source is cut into; only their totals are handled one by one.
BLOCKS = 256
SHARDS = 16
# No source, and so no document, is used more often than this.
MOST_PASSES = 3
# Parts that a shard is shuffled in for each million rows of the mix.
PARTS_PER_MILLION = 64


def word_count(text: Column) -> Column:
    """White-space separated words of a text; 0 for null."""
    return F.size(words_of(text)).cast("bigint")


def source_targets(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Adds ``target`` to sources (source, size): shares of all words by weight.

    No target passes ``MOST_PASSES`` times its source's size; what is cut off
    goes to the others by weight. With sources sorted by the weight at which
    they fill up, the common level is the largest that any cut gives.
    """
    cap = F.col("size") * F.lit(float(MOST_PASSES))
    known = sizes.join(weights, sizes["source"].eqNullSafe(weights["source"])).select(sizes["source"], "size", "weight", cap.alias("cap"))
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    full, whole = F.coalesce(F.sum("cap").over(before), F.lit(0.0)), Window.partitionBy()
    left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = known.withColumn("level", (F.sum("size").over(whole) - full) / left)
    return levels.select("source", "size", F.least("cap", F.col("weight") * F.max("level").over(whole)).alias("target"))


def _block(key: Column) -> Column:
    """The block of a row: a range of the random order that its hash gives."""
    return F.floor((key / 2.0 ** 64 + 0.5) * BLOCKS).cast("int")


def plan_draws(rows: DataFrame, weights: DataFrame, seed: int, shards: int) -> tuple[DataFrame, DataFrame]:
    """What the mix takes: (sources with targets, blocks with the draws made of them).

    ``rows`` has source, key and size. A draw names its pass and its shard;
    ``upto`` is the last key that the partial draw of a source takes.
    """
    blocks = durable(rows.groupBy("source", _block(F.col("key")).alias("block")).agg(F.sum("size").alias("words")))
    sources = durable(source_targets(blocks.groupBy("source").agg(F.sum("words").alias("size")), weights))

    # Blocks lie in random order already; running totals show where the last pass ends.
    order = Window.partitionBy("source").orderBy("block")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(F.lit(0.0))
    passes = F.floor(rate + 1e-9)
    rest = F.greatest(F.col("target") - passes * F.col("size"), F.lit(0.0))
    placed = (
        blocks.alias("b").join(sources.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source")))
        .select("b.source", "block", "words", passes.alias("passes"), rest.alias("rest"))
        .withColumn("before", F.sum("words").over(order) - F.col("words"))
        .withColumn("extra", (F.col("before") < F.col("rest") - 0.5).cast("int"))
    )
    cut = durable(placed.filter((F.col("extra") == 1) & (F.col("before") + F.col("words") > F.col("rest"))).select("source", "block", (F.col("rest") - F.col("before")).alias("open")))
    inside = Window.partitionBy("r.source").orderBy("key")
    partial = (
        rows.alias("r").join(F.broadcast(cut.alias("c")), F.col("r.source").eqNullSafe(F.col("c.source")) & (_block(F.col("key")) == F.col("block")))
        .select("r.source", "key", "block", "open", (F.sum("size").over(inside) - F.col("size") / 2).alias("middle"))
        .filter("middle <= open").groupBy("source", "block").agg(F.max("key").alias("upto"))
    )
    lowest = F.lit(-(1 << 63))
    drawn = durable(
        placed.alias("p").join(cut.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")) & (F.col("p.block") == F.col("c.block")), "left")
        .join(partial.alias("u"), F.col("p.source").eqNullSafe(F.col("u.source")) & (F.col("p.block") == F.col("u.block")), "left")
        .select("p.source", "p.block", (F.col("passes") + F.col("extra")).cast("int").alias("times"), F.when(F.col("c.open").isNotNull(), F.coalesce("u.upto", lowest)).alias("upto"))
        .filter("times > 0")
    )

    # Each source's draws are listed in random order, and the tree says how many each shard takes next.
    listed = drawn.select("*", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("pass"))
    turn = Window.partitionBy("source").orderBy("pass", F.xxhash64(F.lit(seed), "pass", "block"))
    listed = listed.withColumn("turn", F.row_number().over(turn) - 1)
    quotas = F.sort_array(F.collect_list(F.struct(F.col("source").isNull().alias("none"), "source", "n")))
    root = drawn.groupBy("source").agg(F.sum("times").alias("n")).agg(quotas.alias("q"), F.sum("n").alias("all"))
    sizes = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: F.floor((k + 1) * F.col("all") / shards) - F.floor(k * F.col("all") / shards))
    root = durable(root.filter("all > 0").select("q", sizes.alias("sizes"), F.col("q.n").alias("quotas")))
    names = F.broadcast(root.select(F.posexplode("q.source").alias("at", "source")))
    share = split_quotas(root, shards, seed).select("bin", F.posexplode("counts").alias("at", "n")).join(names, "at")
    filled = share.withColumn("end", F.sum("n").over(Window.partitionBy("source").orderBy("bin")))
    ends = filled.groupBy("source").agg(F.sort_array(F.collect_list("end")).alias("ends"))
    sent = listed.alias("l").join(F.broadcast(ends.alias("e")), F.col("l.source").eqNullSafe(F.col("e.source")))
    draw = F.struct("pass", F.size(F.filter("ends", lambda end: end <= F.col("turn"))).alias("shard"), (F.col("pass") == F.col("times")).alias("last"))
    return sources, durable(sent.groupBy("l.source", "block").agg(F.collect_list(draw).alias("draws"), F.first("upto").alias("upto")))


def draw_rows(df: DataFrame, weights: DataFrame, source: str = "source", text: str = "text", seed: int = 0, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """(rows, sources): every row packed as ``row``, with its words as ``size`` and its ``draws`` (pass and shard).

    ``weights`` has one row for each source, null included. Rows are placed by
    a hash of their values, so reruns agree; equal rows are taken alike.
    """
    key = row_key(df, seed)
    sized = durable(df.select(F.col(f"`{source}`").alias("source"), key.alias("key"), word_count(F.col(f"`{text}`")).alias("size")))
    sources, blocks = plan_draws(sized, weights, seed, shards)
    whole = df.select(F.struct(*[f"`{c}`" for c in df.columns]).alias("row"), F.col(f"`{source}`").alias("source"), key.alias("key"))
    whole = whole.withColumn("block", _block(F.col("key")))
    # At most 256 rows for each source.
    small = broadcast_within(blocks, 200)
    met = whole.alias("w").join(small.alias("b"), F.col("w.source").eqNullSafe(F.col("b.source")) & (F.col("w.block") == F.col("b.block")), "left")
    taken = F.filter("b.draws", lambda d: ~d["last"] | F.col("b.upto").isNull() | (F.col("w.key") <= F.col("b.upto")))
    return met.select("row", "w.source", "w.key", F.coalesce(taken, F.array().cast("array<struct<pass:int,shard:int,last:boolean>>")).alias("draws")), sources


def cyclic_weights(df: DataFrame, source: str = "source", cycle: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """(source, weight) with weights that repeat along the sorted sources, null last."""
    names = df.select(F.col(f"`{source}`").alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return names.select("source", F.get(F.array(*map(F.lit, cycle)), place % len(cycle)).alias("weight"))


def mix(df: DataFrame, weights: DataFrame, source: str = "source", text: str = "text", seed: int = 0, shards: int = SHARDS) -> DataFrame:
    """The mixed rows with ``mix_shard``: rows drawn more than once repeat, others are left out.

    Rows of a shard lie together in random order. An empty table stays empty;
    sources without any words are not drawn.
    """
    rows, _ = draw_rows(df, weights, source, text, seed, shards)
    parts = max(shards, -(-df.count() * PARTS_PER_MILLION // 1_000_000))
    drawn = rows.select("row", "key", F.explode("draws").alias("draw"))
    order = F.xxhash64(F.lit(seed + 1), "key", "draw.pass")
    spread = drawn.withColumn("order", order).repartition(parts, F.col("draw.shard"), F.pmod("order", F.lit(-(-parts // shards))))
    kept = replaced(df, ["mix_shard"])
    return spread.sortWithinPartitions("draw.shard", "order").select(*[f"row.{c}" for c in kept], F.col("draw.shard").alias("mix_shard"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document how many of its words the mix takes, next to its source's target."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    rows, sources = draw_rows(docs, cyclic_weights(docs))
    sized = rows.select("row.doc_id", "source", word_count(F.col("row.text")).alias("size"), F.size("draws").alias("times"))
    return sized.alias("r").join(broadcast_within(sources, 100).alias("s"), F.col("r.source").eqNullSafe(F.col("s.source"))).select(
        "doc_id", "r.size", F.col("s.size").cast("bigint").alias("source_size"), F.col("s.target").cast("double").alias("target"),
        (F.col("r.size") * F.col("times")).cast("bigint").alias("taken"),
    )
