"""Generated keys and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.session import checkpoint_root

# Rows a side may hold to be broadcast; larger sides are left to the planner,
# which shuffles them (with AQE splitting skewed partitions).
BROADCAST_ROW_LIMIT = 2_000_000

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def assign_surrogate_keys(df: DataFrame, order_cols: list[str], id_col: str) -> DataFrame:
    """Number rows 1..n in ascending order of ``order_cols`` (NULLs last).

    Strings compare by code point (Spark compares UTF-8 bytes, which orders the
    same way). Identical rows take consecutive ids in any order.

    The sort is range partitioned, so its boundaries come from a sample; the
    sorted rows are checkpointed to pin them before the per-partition offsets
    are counted. Offsets are one number per partition, so the only data that
    reaches the driver is bounded by the partition count.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_cols]).checkpoint(eager=True)
    with_pos = ordered.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_pid", F.shiftright(F.col("_mid"), _POS_BITS).cast("int")
    )
    counts = {r["_pid"]: r["n"] for r in with_pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    offset_col = (
        F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1)
        if offsets
        else F.lit(0).cast("long")
    )
    pos = F.col("_mid").bitwiseAND((1 << _POS_BITS) - 1)
    return with_pos.select((offset_col + pos + 1).cast("long").alias(id_col), *df.columns)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Larger inputs are returned unchanged, so the planner shuffles them instead.
    The check reads at most ``max_rows + 1`` rows.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
