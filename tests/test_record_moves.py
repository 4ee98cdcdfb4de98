"""What is moved, cached and written on the way to stored tables."""

from __future__ import annotations

import re
import uuid

import pytest
from pyspark.sql import functions as F

from paddock.operators import current, performance
from paddock.plans import merges, quality, refresh
from paddock.sources.feed import Feed, read_feed
from paddock.sources.storage import TableStore
from paddock.streaming import jobs as streams


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def ranges(df) -> int:
    return int(re.search(r"rangepartitioning\(.*, (\d+)\)", plan(df))[1])


JOBS = [merges.starts_current, merges.starts_daily_merge, streams.stream_finish_distribution, streams.stream_starts_current]
SORTED_ONCE = [streams.stream_jockey_course_stats, streams.stream_finish_distribution, streams.stream_starts_current]
STATISTICS = [(streams.stream_sire_track_condition_stats, "sire_counts"), (streams.stream_jockey_course_stats, "jockey_counts")]


@pytest.mark.parametrize("job", JOBS)
def test_whole_start_records_move_once_into_the_stored_table(spark, data_dir, store, monkeypatch, job):
    stored, replace = [], TableStore.replace_partitions

    def seen(self, df, name, partition_by, gathered=False):
        stored.append((plan(df), gathered))
        replace(self, df, name, partition_by, gathered)

    monkeypatch.setattr(TableStore, "replace_partitions", seen)
    job(spark, str(data_dir / "sf0.001"), store=store)
    for moves, gathered in stored:
        assert gathered and moves.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in moves
    assert stored


@pytest.mark.parametrize("job", SORTED_ONCE)
def test_whole_records_are_sorted_once_on_their_way_into_folders(spark, data_dir, store, monkeypatch, job):
    writes, replace = [], TableStore.replace_partitions

    def seen(self, df, name, partition_by, gathered=False):
        session, table = df.sparkSession, f"stored_{uuid.uuid4().hex}"
        df.createOrReplaceTempView("arriving")
        session.sql(f"CREATE TABLE {table} USING parquet PARTITIONED BY (_slice) AS SELECT * FROM arriving LIMIT 0")
        writes.append(session.sql(f"EXPLAIN INSERT INTO {table} TABLE arriving").first()[0])
        replace(self, df, name, partition_by, gathered)

    monkeypatch.setattr(TableStore, "replace_partitions", seen)
    job(spark, str(data_dir / "sf0.001"), store=store)
    assert writes and all("WriteFiles" in w and w.count("Sort [") == 1 for w in writes)


def test_more_records_are_sorted_in_more_tasks_not_in_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(current, "TASK_RECORDS", 1000)
    horses = spark.range(20_000).selectExpr("string(id) AS ketto_toroku_bango", "timestamp'2020-01-01' AS received_at")
    sizes = current.current_in_order(horses, "jvd_um").groupBy(F.spark_partition_id()).count().collect()
    assert sum(n for _, n in sizes) == 20_000 and max(n for _, n in sizes) < 2000


def test_tasks_grow_before_there_are_too_many_ranges_to_write_directly(spark, monkeypatch):
    monkeypatch.setattr(current, "TASK_RECORDS", 50)
    horses = spark.range(20_000).selectExpr("string(id) AS ketto_toroku_bango", "timestamp'2020-01-01' AS received_at")
    assert ranges(current.current_in_order(horses, "jvd_um")) == 200
    monkeypatch.setattr(current, "MOST_RECORDS", 80)
    assert ranges(current.current_in_order(horses, "jvd_um")) == 250


@pytest.mark.parametrize("job", [streams.stream_finish_distribution, streams.stream_starts_current])
def test_a_stream_deals_many_records_into_ranges_that_are_written_directly(spark, scratch_dir, store, monkeypatch, job):
    monkeypatch.setattr(current, "TASK_RECORDS", 1)
    stored, replace = [], TableStore.replace_partitions
    starts = spark.range(500).selectExpr("'2020' AS kaisai_nen", "string(id) AS ketto_toroku_bango", "timestamp'2020-01-01' AS received_at")
    starts.write.parquet(f"{scratch_dir}/jvd_se.parquet")

    def seen(self, df, name, partition_by, gathered=False):
        stored.append(ranges(df))
        replace(self, df, name, partition_by, gathered)

    monkeypatch.setattr(TableStore, "replace_partitions", seen)
    job(spark, scratch_dir, store=store)
    assert stored == [200]


def test_the_nightly_run_moves_whole_records_once(spark, data_dir, store, monkeypatch):
    stored, save = {}, TableStore.save

    def seen(self, df, name, partition_by=None):
        stored[name.rsplit("/", 1)[-1]] = plan(df)
        return save(self, df, name, partition_by)

    monkeypatch.setattr(TableStore, "save", seen)
    refresh.nightly_refresh(spark, str(data_dir / "sf0.001"), store=store)
    for name in refresh.CURRENT.values():
        assert stored[name].count("Exchange") == 1 and "Exchange rangepartitioning" in stored[name]


@pytest.mark.parametrize("job, sums", STATISTICS)
def test_a_stream_batch_is_read_from_storage_not_cached_whole(spark, data_dir, store, monkeypatch, job, sums):
    plans, count = [], getattr(performance, sums)

    def seen(races, starts, *others):
        plans.append(plan(starts))
        return count(races, starts, *others)

    monkeypatch.setattr(performance, sums, seen)
    job(spark, str(data_dir / "sf0.001"), store=store)
    assert plans and not any("InMemoryTableScan" in p for p in plans)


def test_clean_records_of_a_year_are_gathered_before_they_are_written(spark, data_dir, store, scratch_dir):
    records = read_feed(spark, str(data_dir / "sf0.001"), "jvd_se")
    records.repartition(5).write.parquet(f"{scratch_dir}/jvd_se.parquet")
    written = {}
    write = store.write
    store.write = lambda df, name, partition_by=None: written.setdefault(name.rsplit("/", 1)[-1], write(df, name, partition_by))
    quality.feed_format_violations(spark, scratch_dir, store=store)
    clean = spark.read.parquet(written["jvd_se_clean"])
    assert len(clean.inputFiles()) == clean.select("kaisai_nen").distinct().count()
