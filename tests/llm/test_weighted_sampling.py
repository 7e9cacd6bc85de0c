"""Fingerprints against the exact generalised Jaccard similarity."""

import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ferrule.llm.weighted_sampling import Sampler, add_fingerprints, as_hex, likeness


def exact(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / sum((a | b).values())


def test_equal_samples_estimate_the_similarity():
    random = np.random.default_rng(5)
    sampler, errors = Sampler(512), []
    for k in range(60):
        words = [f"w{k}.{i}" for i in range(80) for _ in range(random.integers(1, 6))]
        changed = [w for w in words if random.random() > k / 80] + [f"new{k}.{i}" for i in range(k)]
        a, b = " ".join(words), " ".join(changed)
        errors.append((sampler.fingerprint(a.encode()) == sampler.fingerprint(b.encode())).mean() - exact(a, b))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.035


def test_odd_texts_and_columns(spark):
    """Made-up texts: null, empty, blank, copies, a very long one, and a column that the result replaces."""
    long = " ".join(f"w{i % 70_000}" for i in range(200_000))
    texts = [None, "", " \n", "one", "one", "One two", long, long + " end", "naïve Ö"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("FINGERPRINT", F.lit("old")).repartition(3)
    found = add_fingerprints(df)
    assert found.columns == ["id", "text", "fingerprint"]
    marks = {r["id"]: r["hex"] for r in found.select("id", as_hex("fingerprint").alias("hex")).collect()}
    assert marks[0] == marks[1] == marks[2] == "0" * 512 and marks[3] == marks[4] != marks[5]
    one = found.select(F.col("id").alias("a"), F.col("fingerprint").alias("x")).join(found, F.col("id") >= F.col("a"))
    near = {(r["a"], r["id"]): r["near"] for r in one.select("a", "id", likeness("x", "fingerprint").alias("near")).collect()}
    assert near[0, 1] == near[3, 4] == 1 and near[0, 3] == near[3, 8] == 0 and near[6, 7] > 0.95 and 0.3 < near[3, 5] < 0.7
    assert add_fingerprints(df.limit(0)).count() == 0


def test_texts_can_arrive_and_stay_compressed(spark):
    texts = ["one two two three", "", "Größe und Gewicht"]
    df = spark.createDataFrame([(i, t, zlib.compress(t.encode())) for i, t in enumerate(texts)], "id int, text string, small binary")
    plain = {r.id: r.fingerprint for r in add_fingerprints(df).collect()}
    rows = add_fingerprints(df.drop("text"), "small", read=zlib.decompress, keep=lambda t: t[:3]).collect()
    assert {r.id: r.fingerprint for r in rows} == plain
    assert {r.id: bytes(r.small) for r in rows} == {i: t.encode()[:3] for i, t in enumerate(texts)}
