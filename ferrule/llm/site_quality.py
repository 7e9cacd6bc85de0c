"""Document quality from a text classifier and the record of its site.

A logistic regression over words and simple shares of the text gives each
document its own evidence. What the documents of a site, and of a section of
it, usually look like shifts that evidence. Small sites say little, so their
averages are shrunk towards the section's site and the site's towards all
documents, by as much as sites are seen to differ (empirical Bayes).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm.common import broadcast_within, durable, let, row_key
from ferrule.session import read_table

# Labelled documents that the classifier is fitted on, at most.
SAMPLE = 20_000
# Words that it looks at: those that tell good from bad documents most clearly.
VOCABULARY = 2000
SHARES = ["marks", "capitals", "digits", "distinct", "word_length"]


def text_features(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``words``, the different words of a text, and shares that show junk; null counts as empty."""
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    split = F.filter(F.split(F.lower(value), r"[^\p{L}]+"), lambda w: w != "")
    words = let(split, lambda w: F.struct(F.array_distinct(w).alias("different"), F.size(w).alias("n")))
    size = F.greatest(F.length(value), F.lit(1))
    counted = df.withColumn("_w", words)
    n = F.greatest(F.col("_w.n"), F.lit(1))
    return counted.select(
        *[f"`{c}`" for c in df.columns], F.col("_w.different").alias("words"),
        F.least(20 * F.regexp_count(value, F.lit(r"[#*$%&|<>!]")) / size, F.lit(2.0)).alias("marks"),
        F.least(5 * F.regexp_count(value, F.lit(r"\p{Lu}")) / size, F.lit(2.0)).alias("capitals"),
        F.least(5 * F.regexp_count(value, F.lit(r"[0-9]")) / size, F.lit(2.0)).alias("digits"),
        (F.size("_w.different") / n).alias("distinct"),
        F.least(size / n / 10, F.lit(2.0)).alias("word_length"),
    )


def telling_words(chosen: DataFrame, size: int = VOCABULARY) -> list[str]:
    """Words of at least five documents whose share of good ones is furthest from the average, in standard errors."""
    share = chosen.agg(F.avg("good")).first()[0]
    counts = chosen.select("good", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    distance = F.abs(F.col("good") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    return [r[0] for r in counts.filter("n >= 5").orderBy(distance.desc(), "word").limit(size).select("word").collect()]


def fit_classifier(docs: DataFrame, labels: DataFrame, text: str = "text", sample: int = SAMPLE) -> PipelineModel | None:
    """A classifier of ``good`` (boolean), fitted on the documents of at most ``sample`` labels chosen by hash.

    ``docs`` and ``labels`` share doc_id. None if the labels hold only one
    answer, or there are none.
    """
    known = labels.select("doc_id", F.col("good").cast("double").alias("good")).dropna()
    known = durable(known.orderBy(row_key(known)).limit(sample))
    # The sample's size is bounded, so the documents stay where they are.
    chosen = docs.select("doc_id", F.col(f"`{text}`").alias("text")).join(F.broadcast(known), "doc_id").drop("doc_id")
    chosen = durable(text_features(chosen).drop("text"))
    if chosen.select("good").distinct().count() < 2:
        return None
    words = CountVectorizerModel.from_vocabulary(telling_words(chosen) or ["the"], inputCol="words", outputCol="counted")
    return Pipeline(stages=[
        words.setBinary(True),
        VectorAssembler(inputCols=["counted", *SHARES], outputCol="features"),
        LogisticRegression(labelCol="good", featuresCol="features", standardization=False, regParam=2e-4, maxIter=40),
    ]).fit(chosen)


def evidence(df: DataFrame, model: PipelineModel | None, text: str = "text") -> DataFrame:
    """Adds ``evidence``, the classifier's probability of good; even without a model."""
    if model is None:
        return df.withColumn("evidence", F.lit(0.5))
    packed = df.select(F.struct(*[f"`{c}`" for c in df.columns]).alias("row"), F.col(f"`{text}`").alias("text"))
    scored = model.transform(text_features(packed))
    bounded = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-6)), F.lit(1 - 1e-6))
    return scored.select("row.*", bounded.alias("evidence"))


def _strength(groups: DataFrame, above: Column) -> float:
    """How many documents the average above is worth, by the method of moments.

    Groups that differ no more than chance would have them make it very large.
    """
    spread = F.sum(F.col("n") * (F.col("mean") - above) ** 2)
    row = groups.agg(spread.alias("between"), F.sum(F.col("n") * F.col("noise")).alias("within"), F.sum("n").alias("n"), F.count("*").alias("k")).first()
    if not row["n"]:
        return 1.0
    noise = row["within"] / row["n"]
    extra = max((row["between"] - row["k"] * noise) / row["n"], 0.0)
    return min(max(noise / extra if extra > 0 else 1e6, 1.0), 1e6)


def shrink(scored: DataFrame, site: str, section: str) -> DataFrame:
    """Adds ``posterior`` to materialised rows with ``evidence``.

    Null sites and sections are groups of their own. Only sums per section are
    shuffled, so a site that holds most documents is one row after the map side.
    """
    keys = [F.col(f"`{site}`").alias("site"), F.col(f"`{section}`").alias("section")]
    squares = F.sum(F.col("evidence") ** 2)
    sections = durable(scored.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("evidence").alias("sum"), squares.alias("squares")))
    mean, noise = F.col("sum") / F.col("n"), F.greatest(F.col("squares") / F.col("n") - (F.col("sum") / F.col("n")) ** 2, F.lit(1e-6))
    whole = sections.agg(F.sum("sum").alias("sum"), F.sum("n").alias("n")).first()
    level = whole["sum"] / whole["n"] if whole["n"] else 0.5
    sites = sections.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("n", "sum", "squares")]).withColumns({"mean": mean, "noise": noise})
    weight = _strength(sites, F.lit(level))
    sites = sites.select("site", ((F.col("sum") + weight * level) / (F.col("n") + weight)).alias("above"))
    joined = sections.alias("a").join(sites.alias("b"), F.col("a.site").eqNullSafe(F.col("b.site"))).select("a.*", "above").withColumns({"mean": mean, "noise": noise})
    weight = _strength(joined, F.col("above"))
    usual = joined.select("site", "section", ((F.col("sum") + weight * F.col("above")) / (F.col("n") + weight)).alias("usual"))
    logit = lambda p: F.log(p / (1 - p))
    met = scored.alias("d").join(
        broadcast_within(durable(usual), 200).alias("u"),
        F.col(f"d.`{site}`").eqNullSafe(F.col("u.site")) & F.col(f"d.`{section}`").eqNullSafe(F.col("u.section")),
    )
    total = logit(F.col("evidence")) + logit(F.col("usual")) - logit(F.lit(level))
    return met.select("d.*", F.col("usual").alias("site_quality"), (1 / (1 + F.exp(-total))).alias("posterior"))


def site_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a document is good and not toxic, with its source as site and its language as section."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    model = fit_classifier(docs, labels.select("doc_id", good.alias("good")))
    scored = durable(evidence(docs.select("doc_id", "source", "lang", "text"), model).drop("text"))
    return shrink(scored, "source", "lang").select("doc_id", "source", "evidence", "site_quality", F.col("posterior").alias("quality"), (F.col("posterior") >= 0.5).alias("kept"))
