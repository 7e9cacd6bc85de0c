"""A uniform shuffle of all rows into shards of exact sizes.

Rows lie in blocks. A communication matrix says how many rows each block sends
to each shard; it is drawn so that every shard gets its exact size and the
result is as random as a shuffle of single rows. Each block is permuted and
dealt out by the matrix, the rows are exchanged, and each shard is permuted
again, in cells, so that no task ever holds a whole shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrule.llm.common import durable, replaced, row_key
from ferrule.llm.hypergeometric import split_quotas
from ferrule.session import read_table

# Rows to a block, and about as many to a cell of a shard.
BLOCK_ROWS = 8192


def _dealt(rows: DataFrame, matrix: DataFrame, cells: int, seed: int) -> DataFrame:
    """Adds shard and cell to rows with a ``key`` and a ``block``."""
    local = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed), "key"))
    placed = rows.withColumn("rank", F.row_number().over(local) - 1).join(matrix, "block")
    shard = F.size(F.filter("ends", lambda end: end <= F.col("rank")))
    cell = F.pmod(F.xxhash64(F.lit(seed + 1), "key"), F.lit(cells))
    return placed.withColumn("shard", shard).withColumn("cell", cell).drop("block", "rank", "ends")


def shard_rows(df: DataFrame, shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds ``shard`` (0 to shards - 1, sizes at most one apart) and ``slot``, a gapless place in the shard.

    Blocks and permutations come from hashes of the row's values, so a lost
    task repeats its part exactly. Equal rows are interchangeable. An empty
    table stays empty; fewer rows than shards leave some shards empty.
    """
    keys = durable(df.select(row_key(df, seed).alias("key")))
    rows = keys.count()
    blocks, cells = max(1, -(-rows // block_rows)), max(1, -(-rows // (shards * block_rows)))
    block = F.pmod(F.xxhash64(F.lit(seed + 2), "key"), F.lit(blocks))
    counts = df.sparkSession.range(blocks).withColumnRenamed("id", "block").join(keys.groupBy(block.alias("block")).count(), "block", "left")
    listed = F.sort_array(F.collect_list(F.struct("block", F.coalesce("count", F.lit(0)).alias("n"))))
    sizes = F.array(*[F.lit(rows // shards + (k < rows % shards)) for k in range(shards)])
    table = split_quotas(counts.agg(listed["n"].alias("sizes"), sizes.alias("quotas")), blocks, seed)
    ends = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda k: F.aggregate(F.slice("counts", F.lit(1), k), F.lit(0).cast("bigint"), lambda a, b: a + b))
    matrix = durable(table.select(F.col("bin").cast("bigint").alias("block"), ends.alias("ends")))

    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    filled = _dealt(keys.withColumn("block", block), matrix, cells, seed).groupBy("shard", "cell").count()
    starts = durable(filled.select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))

    kept = F.struct(*replaced(df, ["shard", "slot"]))
    whole = df.select(row_key(df, seed).alias("key"), kept.alias("row")).withColumn("block", block)
    inner = Window.partitionBy("shard", "cell").orderBy(F.xxhash64(F.lit(seed + 3), "key"))
    placed = _dealt(whole, matrix, cells, seed).withColumn("place", F.row_number().over(inner) - 1).join(starts, ["shard", "cell"])
    return placed.select("row.*", "shard", (F.col("first") + F.col("place")).cast("bigint").alias("slot"))


def shard_documents(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """All documents in shards of equal row counts, in random order."""
    docs = read_table(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    return shard_rows(docs.select("doc_id", "text"), shards).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
