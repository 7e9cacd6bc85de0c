"""URL filter: fixed rules first, then a tree of path templates for each host.

A template is a path with its variable segments replaced by a wildcard. Counts
of labelled good and bad pages give every template a purity, smoothed towards
that of the branch above it, up to the host and all pages. Branches that don't
differ from the one above merge into it. Pages of an impure template are
blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm.common import durable
from ferrule.session import read_table

# (verdict, host and path): a rule holds for a host, its subdomains and all paths that begin so.
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]

# A segment with fewer pages under its branch is taken as variable, and a branch with fewer pages isn't split.
SUPPORT = 20
# Pages of the branch above that a template's own labels are mixed with.
PRIOR = 10.0
# Standard errors by which a branch must differ to stand for itself.
DIFFERENCE = 2.0
# Templates with a smaller share of good pages are blocked.
PURITY = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty without a ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def grow_branches(tree: DataFrame) -> DataFrame:
    """Moves every path to the template of its next segment; ``parts`` are the segments left, null once a path has ended."""
    tree = tree.withColumn("part", F.get("parts", F.lit(0)))
    common = tree.groupBy("host", "template", "part").agg(F.sum("n").alias("found")).filter(F.col("found") >= SUPPORT)
    variable = F.col("part").rlike(r"^[0-9]+(\.[a-z]+)?$|^[0-9a-f-]{16,}$")
    ended, small = F.col("part").isNull(), F.col("pages") < SUPPORT
    name = (
        F.when(ended, "").when(small, F.expr("repeat('/*', size(parts))"))
        .when(F.col("found").isNull() | variable, "/*").otherwise(F.concat(F.lit("/"), "part"))
    )
    left = F.when(~ended & ~small, F.expr("slice(parts, 2, size(parts))"))
    return tree.join(common, ["host", "template", "part"], "left").withColumns({"template": F.concat("template", name), "parts": left}).drop("part", "found")


def rate_branches(tree: DataFrame) -> DataFrame:
    """Moves ``purity`` from that of the branch above to the template's own where its labels differ; adds its ``pages``."""
    sums = tree.groupBy("host", "template").agg(F.sum("good").alias("g"), F.sum(F.col("good") + F.col("bad")).alias("seen"), F.sum("n").alias("pages"))
    rated = tree.drop("pages").join(sums, ["host", "template"])
    error = F.sqrt(F.col("purity") * (1 - F.col("purity")) / F.greatest("seen", F.lit(1)))
    differs = (F.col("seen") > 0) & (F.abs(F.col("g") / F.greatest("seen", F.lit(1)) - F.col("purity")) > DIFFERENCE * error)
    own = (F.col("g") + PRIOR * F.col("purity")) / (F.col("seen") + PRIOR)
    return rated.withColumn("purity", F.when(differs, own).otherwise(F.col("purity"))).drop("g", "seen")


def rate_paths(urls: DataFrame) -> DataFrame:
    """(host, path, template, purity) for distinct (host, path) rows with counts ``n``, ``good`` and ``bad``.

    Goes down the tree level by level until every path has ended. Pages that
    end at a branch are rated once more apart from those below it.
    """
    all_ = urls.agg(F.sum("good").alias("g"), F.sum("bad").alias("b")).first()
    start = ((all_["g"] or 0) + PRIOR) / ((all_["g"] or 0) + (all_["b"] or 0) + PRIOR)
    parts = F.filter(F.split("path", "/"), lambda part: part != "")
    tree = rate_branches(urls.withColumns({"parts": parts, "template": F.lit(""), "purity": F.lit(float(start))}))
    rated = None
    while rated is None or not tree.isEmpty():
        level = durable(rate_branches(grow_branches(tree)))
        ended = level.filter("parts is null").select("host", "path", "template", "purity")
        rated = ended if rated is None else rated.union(ended)
        tree = level.filter("parts is not null")
    return rated


def judge_urls(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str]], url: str = "url") -> DataFrame:
    """Adds host, path, rule, template, purity and verdict to pages.

    ``labels`` has url and good (boolean) for some pages, repeated ones
    counting each time. A null url, or one without a ://, has an empty host and
    path and forms a template of its own. Without any labels all purities are 1.
    """
    host, path = host_and_path(F.col(f"`{url}`"))
    place = lambda df, name: df.withColumns(dict(zip(("host", "path"), host_and_path(F.col(name)), strict=True)))
    seen = pages.select(host.alias("host"), path.alias("path"), F.lit(1).alias("n"), F.lit(0).alias("good"), F.lit(0).alias("bad"))
    marked = place(labels, "url").select("host", "path", F.lit(0).alias("n"), F.col("good").cast("int").alias("good"), (~F.col("good")).cast("int").alias("bad"))
    counts = seen.union(marked).groupBy("host", "path").agg(*[F.sum(c).alias(c) for c in ("n", "good", "bad")])
    rated = rate_paths(durable(counts))
    packed = pages.select(F.struct(*[f"`{c}`" for c in pages.columns]).alias("row"), host.alias("host"), path.alias("path"))
    judged = packed.join(rated, ["host", "path"]).withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("found.verdict", F.when(F.col("purity") < PURITY, "block").otherwise("allow"))
    return judged.select("row", "host", "path", "found.rule", "template", "purity", verdict.alias("verdict"))


def article_labels(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(url, good) for pages whose article is a labelled document, compared without tags and white space."""
    bare = lambda text: F.xxhash64(F.regexp_replace(text, r"\s+", ""))
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    keys = docs.select("doc_id", bare(F.col("text")).alias("key"))  # hashed first, so no text is shuffled
    marked = keys.join(labels, "doc_id").select("key", good.alias("good")).dropna()
    known = marked.groupBy("key").agg((F.avg(F.col("good").cast("int")) >= 0.5).alias("good"))
    article = F.regexp_replace(F.regexp_extract("html", r"(?s)</h1>(.*)</article>", 1), r"<[^>]*>", "")
    for entity, sign in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&amp;", "&")):
        article = F.replace(article, F.lit(entity), F.lit(sign))
    return pages.select("url", bare(article).alias("key")).join(known, "key").select("url", "good")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    pages = read_table(spark, root, "pages")
    labels = durable(article_labels(pages, read_table(spark, root, "documents"), read_table(spark, root, "labels")))
    return judge_urls(pages.select("page_id", "url"), labels, RULES).select("row.page_id", "host", "path", "rule", "verdict", "template", "purity")
