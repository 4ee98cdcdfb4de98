"""Stored results are reused while their input is unchanged and recomputed when it changes."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from paddock.sources.storage import materialize


def _versions(store):
    return [v for name in store._fs.children(store.location("results")) for v in
            store.committed_versions(f"results/{name}")]


def test_reuse_until_input_changes(spark, store):
    # A made-up input folder of small Parquet files.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    spark.range(10).write.parquet(folder)

    def build():
        return spark.read.parquet(folder).agg(F.count(F.lit(1)).alias("n"))

    assert materialize(store, "n", build).first().n == 10
    assert materialize(store, "n", build).first().n == 10
    assert len(_versions(store)) == 1
    spark.range(5).write.mode("append").parquet(folder)
    assert materialize(store, "n", build).first().n == 15
    assert len(_versions(store)) == 2
    assert materialize(store, "n", build, force_refresh=True).first().n == 15
    assert len(_versions(store)) == 3
