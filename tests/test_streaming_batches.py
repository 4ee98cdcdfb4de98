"""Streams and merges over many batches equal one pass over the whole feed.

Each feed table is split, in delivery order, into several files; the stream
reads one file per micro-batch, so the merges run batch after batch against
their stored state. The expected result is the reference SQL over the
unsplit table.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from compare_frames import frames_equal
from paddock.plans import merges
from paddock.sources.schemas import FEED_TABLES
from paddock.streaming import jobs

PLANS = Path(merges.__file__).parent
FEEDS = ["sf0.01", "odd"]
PARTS = 3


def _sql(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


def _expected(feed_dir: str, name: str):
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{feed_dir}/{t}.parquet'")
    return con.execute(_sql(name)).df()


@pytest.fixture(scope="module", params=FEEDS)
def split_feed(request):
    """(whole feed folder, folder with every table split into delivery-ordered files)."""
    feed_dir = Path(os.environ["TEST_DATA_DIR"]) / request.param
    out = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for t in FEED_TABLES:
        rows = pq.read_table(feed_dir / f"{t}.parquet")
        rows = rows.take(pc.sort_indices(rows, sort_keys=[("received_at", "ascending")]))
        step = -(-rows.num_rows // PARTS)
        for i in range(PARTS):
            pq.write_table(rows.slice(i * step, step), out / f"{t}_{i}.parquet")
    return str(feed_dir), str(out)


@pytest.mark.parametrize("table, sql", [("jvd_ra", "races_current"), ("jvd_se", "starts_current"),
                                        ("jvd_um", "horses_current")])
def test_current_table_over_many_batches(spark, store, split_feed, table, sql):
    feed_dir, parts_dir = split_feed
    q = jobs.run_current_table(spark, parts_dir, table, store, "t", f"{store.location('t')}/_checkpoint",
                               max_files_per_trigger=1)
    q.awaitTermination()
    assert len(q.recentProgress) >= PARTS
    got = merges.read_current(store, "t", table).toPandas()
    ok, msg = frames_equal(got, _expected(feed_dir, sql))
    assert ok, msg


def test_upsert_twice_changes_nothing(spark, store, split_feed):
    feed_dir, parts_dir = split_feed
    records = spark.read.parquet(f"{feed_dir}/jvd_se.parquet")
    merges.upsert(store, "s", "jvd_se", records)
    merges.upsert(store, "s", "jvd_se", records)
    got = merges.read_current(store, "s", "jvd_se").toPandas()
    ok, msg = frames_equal(got, _expected(feed_dir, "starts_current"))
    assert ok, msg


def test_daily_merge_rerun_is_idempotent(spark, store, split_feed):
    feed_dir, _ = split_feed
    first = merges.starts_daily_merge(spark, feed_dir, store=store).toPandas()
    again = merges.starts_daily_merge(spark, feed_dir, store=store).toPandas()
    expected = _expected(feed_dir, "starts_current")
    for got in (first, again):
        ok, msg = frames_equal(got, expected)
        assert ok, msg
