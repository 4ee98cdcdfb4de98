"""Merges and stored results keep every record: late deliveries, stops midway, rewritten files."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import functions as F

from paddock.plans.merges import merge_daily_batches, upsert
from paddock.sources.schemas import FEED_SCHEMAS
from paddock.sources.storage import materialize
from paddock.streaming.jobs import record_stream, stream_finish_distribution


def start(spark, hour: int, horse: str, year: str = "2020"):
    """One made-up start record, delivered at the given hour of one day."""
    values = {
        "kaisai_nen": year, "kaisai_tsukihi": "0105", "keibajo_code": "05", "race_bango": "11",
        "ketto_toroku_bango": horse, "umaban": "01", "data_kubun": "7", "make_date": "20200106",
        "received_at": dt.datetime(2020, 1, 6, hour),
    }
    schema = FEED_SCHEMAS["jvd_se"]
    return spark.createDataFrame([tuple(values.get(f) for f in schema.fieldNames())], schema)


def test_records_that_arrive_later_on_a_merged_day_are_merged(spark, store):
    morning, evening = start(spark, 9, "2017100001"), start(spark, 18, "2017100002")
    assert merge_daily_batches(store, "starts", "jvd_se", morning).count() == 1
    assert merge_daily_batches(store, "starts", "jvd_se", morning.union(evening)).count() == 2
    assert merge_daily_batches(store, "starts", "jvd_se", morning.union(evening)).count() == 2


def test_a_merge_stopped_before_its_commit_leaves_the_table_as_it_was(spark, store):
    store.replace_partitions(start(spark, 9, "a").union(start(spark, 9, "b", "2021")), "t", "kaisai_nen")
    store.replace_partitions(start(spark, 10, "c"), "t", "kaisai_nen")
    live = store.live_location("t").removeprefix("file:")
    newest = sorted(os.listdir(live))[-1]
    read = lambda: {(r.kaisai_nen, r.ketto_toroku_bango) for r in store.read_live("t", FEED_SCHEMAS["jvd_se"]).collect()}
    assert read() == {("2020", "c"), ("2021", "b")}
    os.rename(f"{live}/{newest}/_SUCCESS", f"{live}/{newest}/_stopped")
    assert read() == {("2020", "a"), ("2021", "b")}


def test_rows_with_an_empty_year_are_kept_as_they_are(spark, store):
    upsert(store, "t", "jvd_se", start(spark, 9, "a", ""))
    upsert(store, "t", "jvd_se", start(spark, 9, "b", "").union(start(spark, 9, "c", "202x")))
    rows = upsert(store, "t", "jvd_se", start(spark, 10, "d", "2021")).collect()
    assert {(r.kaisai_nen, r.ketto_toroku_bango) for r in rows} == {("", "a"), ("", "b"), ("202x", "c"), ("2021", "d")}


def test_a_corrected_finish_with_an_empty_year_counts_once(spark, store, scratch_dir):
    finish = lambda hour, code: start(spark, hour, "a", "").withColumn("kakutei_chakujun", F.lit(code))
    for number, record in enumerate((finish(9, "01"), finish(10, "02"))):
        record.write.parquet(f"{scratch_dir}/jvd_se-{number}.parquet")
        found = stream_finish_distribution(spark, scratch_dir, store)
    assert [(r.kakutei_chakujun, r["count"]) for r in found.collect()] == [("02", 1)]


def test_a_change_in_a_subquery_table_recomputes_the_stored_result(spark, store, scratch_dir):
    spark.range(5).write.parquet(f"{scratch_dir}/outer")
    spark.range(3).write.parquet(f"{scratch_dir}/inner")
    query = f"select max(id) + (select count(*) from parquet.`{scratch_dir}/inner`) as n from parquet.`{scratch_dir}/outer`"
    stored = lambda: materialize(store, "n", lambda: spark.sql(query)).first().n
    assert stored() == 7
    spark.range(5).write.mode("append").parquet(f"{scratch_dir}/inner")
    assert stored() == 12


def test_a_stream_reads_files_of_any_age(spark, store, scratch_dir):
    def run() -> None:
        stream = record_stream(spark, scratch_dir, "jvd_se").writeStream.format("parquet")
        stream = stream.option("checkpointLocation", f"{scratch_dir}/log").trigger(availableNow=True)
        stream.start(f"{scratch_dir}/out").awaitTermination()

    for number, age in enumerate((0, 30)):
        file = f"{scratch_dir}/jvd_se-{number}.parquet"
        start(spark, 9, str(number)).coalesce(1).write.parquet(f"{scratch_dir}/{number}")
        shutil.copy(*glob.glob(f"{scratch_dir}/{number}/part-*"), file)
        then = dt.datetime.now().timestamp() - age * 86400
        os.utime(file, (then, then))
        run()
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 2
