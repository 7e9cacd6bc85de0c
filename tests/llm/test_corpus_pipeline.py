"""The whole pipeline on the smallest tables."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_pipeline_ends_in_even_shards(spark, data_dir):
    rows = corpus_pipeline.run(spark, f"{data_dir}/sf0.001").toPandas()
    sizes = rows.groupby("shard").size()
    assert len(rows) > 50 and sizes.max() - sizes.min() <= 1
    assert rows.groupby("shard")["slot"].max().add(1).equals(sizes.astype("int64"))
