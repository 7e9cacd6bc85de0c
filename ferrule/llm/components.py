"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.llm.common import durable


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links the neighbours of every node to the smallest of them.

    Minima come from a partial aggregate, so a node with very many links is
    one row after the map side; the join back may be split by the planner.
    """
    ways = edges if not larger_only else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ways.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = ways.join(least, "a")
    moved = linked.filter(F.col("b") > F.col("a")) if larger_only else linked
    pairs = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger_only:
        pairs = pairs.union(least.select("a", F.col("m").alias("b")))
    return pairs.filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b); component is the smallest node.

    Alternates large and small stars until nothing changes, which takes about
    as many rounds as the logarithm of the longest chain. The edges never
    outgrow the input, and each round is written to the checkpoint folder.
    """
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    state = F.struct(F.count("*").alias("n"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0)).alias("x"))
    seen = None
    while True:
        current = durable(_star(_star(current, larger_only=True), larger_only=False))
        now = current.agg(state.alias("s")).first()["s"]
        if now == seen or now["n"] == 0:
            break
        seen = now
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
