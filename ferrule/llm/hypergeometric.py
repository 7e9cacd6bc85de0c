"""Exact random contingency tables, drawn with SQL expressions.

``split_quotas`` deals counted categories into bins of fixed sizes as if every
single item had been shuffled: all row and column sums hold exactly, and the
counts follow the multivariate hypergeometric law. It works down a tree: a
node's categories are divided between the left and the right half of its bins,
which takes one draw per category, until each leaf is one bin.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.llm.common import let, total

# Logarithms of 0! to 15!; larger ones come from Stirling's series.
_SMALL = [math.log(math.factorial(i)) for i in range(16)]


def uniform(*key: Column) -> Column:
    """A number in [0, 1) that depends on the key alone."""
    return F.pmod(F.xxhash64(*key), F.lit(1 << 52)).cast("double") / float(1 << 52)


def _log_factorial(n: Column) -> Column:
    x = F.greatest(n, F.lit(16)).cast("double")
    series = x * F.log(x) - x + 0.5 * F.log(2 * math.pi * x) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n < 16, F.get(F.array(*map(F.lit, _SMALL)), n.cast("int"))).otherwise(series)


def hypergeometric(u: Column, population: Column, marked: Column, drawn: Column) -> Column:
    """How many of ``drawn`` items are marked, by inverting the distribution at ``u``.

    Walks up from twelve standard deviations below the mean, where less than
    one part in 10^30 is left out.
    """
    args = F.struct(u.alias("u"), population.alias("n"), marked.alias("k"), drawn.alias("d"))

    def bounded(a: Column) -> Column:
        n, k, d = a["n"].cast("double"), a["k"].cast("double"), a["d"].cast("double")
        mean = d * k / F.greatest(n, F.lit(1.0))
        wide = 12 * F.sqrt(mean * (n - k) / F.greatest(n, F.lit(1.0)) * (n - d) / F.greatest(n - 1, F.lit(1.0))) + 12
        low = F.greatest(F.lit(0), a["d"] + a["k"] - a["n"], F.floor(mean - wide))
        return F.struct(a.alias("a"), low.alias("low"), F.least(a["d"], a["k"], F.ceil(mean + wide)).alias("high"))

    def walk(b: Column) -> Column:
        a, low = b["a"], b["low"]
        n, k, d = a["n"], a["k"], a["d"]
        f = _log_factorial
        log_p = f(k) - f(low) - f(k - low) + f(n - k) - f(d - low) - f(n - k - d + low) - f(n) + f(d) + f(n - d)
        start = F.struct(F.exp(log_p).alias("p"), F.lit(0.0).alias("sum"), low.alias("at"))

        def step(s: Column, i: Column) -> Column:
            up = s["sum"] + s["p"]
            ratio = (k - i).cast("double") * (d - i) / ((i + 1).cast("double") * (n - k - d + i + 1))
            return F.struct((s["p"] * ratio).alias("p"), up.alias("sum"), F.when(up <= a["u"], i + 1).otherwise(s["at"]).alias("at"))

        return F.when(low >= b["high"], low).otherwise(F.aggregate(F.sequence(low, b["high"] - 1), start, step, lambda s: s["at"]))

    return let(let(args, bounded), walk)


def _share(quotas: Column, drawn: Column, *key: Column) -> Column:
    """How many of each category are among ``drawn`` items taken from all of them."""
    empty = F.array().cast("array<bigint>")
    start = F.struct(total(quotas).alias("left"), drawn.alias("open"), empty.alias("taken"))

    def take(s: Column, i: Column) -> Column:
        have = F.get(quotas, i)
        got = hypergeometric(uniform(*key, i), s["left"], have, s["open"])
        return let(got, lambda g: F.struct((s["left"] - have).alias("left"), (s["open"] - g).alias("open"), F.concat(s["taken"], F.array(g)).alias("taken")))

    return F.aggregate(F.sequence(F.lit(0), F.size(quotas) - 1), start, take, lambda s: s["taken"])


def _halve(nodes: DataFrame, *key: Column) -> DataFrame:
    """Divides the categories of every node between the halves of its bins."""
    half = F.ceil(F.size("sizes") / 2).cast("int")
    left = F.slice("sizes", F.lit(1), half)
    right = F.slice("sizes", half + 1, F.size("sizes"))

    def halves(got: Column) -> Column:
        rest = F.zip_with("quotas", got, lambda q, g: q - g)
        return F.array(
            F.struct(F.col("bin").alias("bin"), left.alias("sizes"), got.alias("quotas")),
            F.struct((F.col("bin") + half).alias("bin"), right.alias("sizes"), rest.alias("quotas")),
        )

    share = _share(F.col("quotas"), total(left), *key, F.col("bin"))
    return nodes.select(F.explode(let(share, halves)).alias("x")).select("x.*").filter(F.size("sizes") > 0)


def split_quotas(root: DataFrame, bins: int, seed: int = 0) -> DataFrame:
    """(bin, counts) for each of ``bins`` bins.

    ``root`` is one row with arrays ``sizes`` (a whole number per bin) and
    ``quotas`` (one per category) of equal sum.
    """
    nodes = root.select(F.lit(0).alias("bin"), F.col("sizes").cast("array<bigint>"), F.col("quotas").cast("array<bigint>"))
    depth = max(0, bins - 1).bit_length()
    for level in range(depth):
        nodes = _halve(nodes, F.lit(seed), F.lit(level))
        if level == 8 and depth > 10:
            nodes = nodes.repartition("bin")  # large tables: the lower levels are drawn side by side
    return nodes.select("bin", F.col("quotas").alias("counts"))
