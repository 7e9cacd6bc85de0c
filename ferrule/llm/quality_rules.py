"""Quality rules combined by weak supervision.

Each rule looks at simple figures of a text and votes good (1), bad (-1) or
abstains (0). No labels are needed: expectation-maximisation over the counts of
vote patterns estimates how accurate each rule is, and a document's posterior
probability of being good weighs the votes by those accuracies. One broken
rule no longer rejects a document that all others vouch for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm.common import WHITE_SPACE, durable, let, total, words_of
from ferrule.session import read_table

SYMBOLS = "#*$%&|<>"
FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclaims"]


def _repeated_words(w: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    Each window becomes one number, its hash above and its position below;
    sorted, equal windows are neighbours. That takes n log n steps for any
    text, however repetitive, and leaves over 40 bits of hash for a million words.
    """

    def covered(bits: Column) -> Column:
        def window(i: Column) -> Column:
            key = F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
            return F.call_function("shiftleft", key, bits).bitwiseOR(i.cast("bigint"))

        def shared(s: Column) -> Column:
            alike = lambda i: F.call_function("shiftright", F.get(s, i).bitwiseXOR(F.get(s, i + 1)), bits) == 0
            place = lambda x: x.bitwiseXOR(F.call_function("shiftleft", F.call_function("shiftright", x, bits), bits))
            pairs = F.transform(F.filter(F.sequence(F.lit(0), F.size(s) - 2), alike), lambda i: F.array(place(F.get(s, i)), place(F.get(s, i + 1))))
            at = F.array_distinct(F.flatten(pairs))
            return F.size(F.array_distinct(F.flatten(F.transform(at, lambda i: F.array(i, i + 1, i + 2)))))

        return let(F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), window)), shared)

    return F.when(F.size(w) < 4, F.lit(0)).otherwise(let(F.length(F.bin(F.size(w))), covered))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """The figures that the rules look at, as (_row, _figures); a null text counts as empty."""
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    marks = F.regexp_replace(value, r"[^#*$%&|<>!\p{Lu}]+", "")
    count = lambda of, chars: F.char_length(of) - F.char_length(F.translate(of, chars, ""))
    figures = F.struct(
        let(words_of(F.col(text)), lambda w: F.struct(
            F.size(w).alias("n"), total(F.transform(w, lambda x: F.char_length(x).cast("bigint"))).alias("chars"),
            _repeated_words(w).alias("repeated"),
        )).alias("words"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))).alias("lines"),
        let(marks, lambda m: F.struct(
            count(m, SYMBOLS).alias("symbols"), count(m, "!").alias("exclaims"),
            F.char_length(F.translate(m, SYMBOLS + "!", "")).alias("capitals"),
        )).alias("marks"),
    )
    named = lambda f: {
        "n_words": f["words"]["n"], "word_chars": f["words"]["chars"], "n_symbols": f["marks"]["symbols"],
        "n_dup_lines": f["lines"]["again"], "n_repeat_words": f["words"]["repeated"], "n_lines": f["lines"]["n"],
        "n_capitals": f["marks"]["capitals"], "n_exclaims": f["marks"]["exclaims"],
    }
    return docs.select(
        F.struct(*[f"`{c}`" for c in docs.columns]).alias("_row"),
        let(figures, lambda f: F.struct(*[c.cast("bigint").alias(n) for n, c in named(f).items()])).alias("_figures"),
    )


def rule_votes(f: Column) -> Column:
    """One vote per rule over the figures ``f``: 1 good, -1 bad, 0 abstains."""
    words = F.greatest(f["n_words"], F.lit(1))
    chars = F.greatest(f["word_chars"], F.lit(1))
    length = f["word_chars"] / words
    symbols, exclaims = f["n_symbols"] / words, f["n_exclaims"] / words
    marks = (f["n_symbols"] + f["n_exclaims"]) / chars
    capitals, repeats = f["n_capitals"] / chars, f["n_repeat_words"] / words
    again = f["n_dup_lines"] / F.greatest(f["n_lines"], F.lit(1))
    vote = lambda bad, good=F.lit(False): F.when(bad, -1).when(good, 1).otherwise(0)
    return F.array(
        vote(f["n_words"] < 20),
        vote((length < 2.5) | (length > 15)),
        vote(symbols > 0.1),
        vote(capitals > 0.3),
        vote(exclaims > 0.1),
        vote(repeats > 0.3),
        vote(again > 0.3),
        # How much of the text is marks instead of letters.
        vote(marks > 0.03, marks < 0.01),
        # Reads like prose: few marks, few repeats, mostly small letters.
        vote(
            (symbols > 0.1) | (exclaims > 0.1) | (repeats > 0.3) | (capitals > 0.3),
            (symbols < 0.02) & (exclaims < 0.02) & (repeats < 0.2) & (capitals < 0.15),
        ),
    )


def _posterior(votes: Column, model: Column) -> Column:
    """Probability of good under a model of the good share and each rule's accuracy."""
    weight = F.aggregate(
        F.zip_with(votes, model["accuracy"], lambda v, a: v * F.log(a / (1 - a))), F.lit(0.0), lambda x, y: x + y
    )
    return 1 / (1 + F.exp(-(F.log(model["share"] / (1 - model["share"])) + weight)))


def fit_rules(votes: DataFrame, rounds: int = 40) -> DataFrame:
    """Posterior quality of every vote pattern in ``votes`` (a column ``votes``).

    Expectation-maximisation runs over the pattern counts, of which there are
    at most three to the number of rules, however many documents were counted.
    Accuracies stay above chance, which keeps good and bad from trading places.
    Returns (votes, posterior).
    """
    counts = votes.groupBy("votes").agg(F.count("*").cast("double").alias("n"))
    patterns = counts.agg(F.collect_list(F.struct("votes", "n")).alias("patterns"))
    p = F.col("patterns")
    rules = F.size(F.get(p, F.lit(0))["votes"])
    start = F.struct(F.lit(0.8).alias("share"), F.transform(F.sequence(F.lit(1), rules), lambda _: F.lit(0.8)).alias("accuracy"))

    def round_of(model: Column) -> Column:
        expected = F.transform(p, lambda x: F.struct(x["votes"].alias("v"), x["n"].alias("n"), _posterior(x["votes"], model).alias("good")))

        def refit(e: Column) -> Column:
            def accuracy(j: Column) -> Column:
                vote = lambda x: F.get(x["v"], j - 1)
                right = F.transform(e, lambda x: x["n"] * F.when(vote(x) == 1, x["good"]).when(vote(x) == -1, 1 - x["good"]).otherwise(0.0))
                cast = F.transform(e, lambda x: x["n"] * F.abs(vote(x)))
                return F.least(F.greatest((total(right, "double") + 8) / (total(cast, "double") + 10), F.lit(0.6)), F.lit(0.99))

            share = total(F.transform(e, lambda x: x["n"] * x["good"]), "double") / total(F.transform(e, lambda x: x["n"]), "double")
            return F.struct(
                F.least(F.greatest(share, F.lit(0.05)), F.lit(0.95)).alias("share"),
                F.transform(F.sequence(F.lit(1), rules), accuracy).alias("accuracy"),
            )

        return let(expected, refit)

    fitted = patterns.filter(F.size(p) > 0).select(p, F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, lambda m, _: round_of(m)).alias("model"))
    single = fitted.select("model", F.explode(p).alias("x"))
    return single.select("x.votes", _posterior(F.col("x.votes"), F.col("model")).alias("posterior"))


def judge(measured: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Adds ``_posterior`` and ``_kept`` to measured rows.

    Texts under 50 words, or with over half their words in repeated windows,
    fail outright; the posterior decides on the others.
    """
    voted = measured.withColumn("_votes", rule_votes(F.col("_figures")))
    fitted = durable(fit_rules(voted.select(F.col("_votes").alias("votes"))))
    # At most one row for each pattern of votes, so the table is always small.
    judged = voted.join(F.broadcast(fitted.withColumnRenamed("votes", "_votes")), "_votes", "left")
    failed = (F.col("_figures.n_words") < 50) | (100 * F.col("_figures.n_repeat_words") > 50 * F.col("_figures.n_words"))
    return judged.select(
        "_row", "_figures", failed.alias("_failed"), F.col("posterior").alias("_posterior"),
        (~failed & (F.col("posterior") >= threshold)).alias("_kept"),
    )


def keep_good(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that the rules keep, with their own columns only.

    Null and empty texts have no words and are rejected; repeated rows share
    one verdict; an empty table stays empty.
    """
    return judge(measure(docs, text), threshold).filter("_kept").select("_row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Figures, posterior quality and verdict of every document."""
    docs = read_table(spark, root, "documents")
    figures = durable(measure(docs).select(F.struct("_row.doc_id").alias("_row"), "_figures"))
    return judge(figures).select(
        "_row.doc_id", *[f"_figures.{n}" for n in FIGURES[:5]],
        F.col("_failed").alias("base_failed"), F.col("_kept").alias("kept"), F.col("_posterior").alias("quality"),
    )
