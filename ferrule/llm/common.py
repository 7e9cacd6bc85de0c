"""Small helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from ferrule.session import checkpoint_root

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# A table is broadcast only when its rows are counted and stay within this many bytes.
BROADCAST_BYTES = 32 * 1024 * 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def total(values: Column, kind: str = "bigint") -> Column:
    """Sum of an array's elements; 0 for an empty one."""
    return F.aggregate(values, F.lit(0).cast(kind), lambda a, b: a + b)


def words_of(text: Column) -> Column:
    """The white-space separated words of a text, in order; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{WHITE_SPACE}]+"), lambda w: w != "")


def row_key(df: DataFrame, seed: int = 0) -> Column:
    """A 64-bit hash of a whole row; equal rows have equal keys.

    Depends on the values alone, so a task that runs again after a lost
    executor places its rows as before. Maps and variants can't be hashed and
    are left out.
    """
    parts = [F.lit(seed)]
    for field in df.schema.fields:
        if not isinstance(field.dataType, (MapType, VariantType)):
            column = F.col(f"`{field.name}`")
            parts += [column.isNull(), column]
    return F.xxhash64(*parts)


def durable(df: DataFrame) -> DataFrame:
    """The rows, written once to the shared checkpoint folder and cut off from their lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_within(df: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Marks a materialised table for broadcast if its counted rows fit the limit.

    Beyond it the planner joins by shuffle, where skewed keys are split.
    """
    return F.broadcast(df) if df.count() * row_bytes <= limit else df


def replaced(df: DataFrame, names: list[str]) -> list[str]:
    """The columns of ``df`` that stay when result columns of these names are added."""
    taken = {n.lower() for n in names}
    return [f"`{c}`" for c in df.columns if c.lower() not in taken]
