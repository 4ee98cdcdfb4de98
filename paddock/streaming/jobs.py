"""Structured Streaming jobs over feed record files as they arrive.

Sources are Parquet files appended to a folder; a table's files match
``<table>*.parquet`` (the feed's own ``<table>.parquet`` included). Every
query keeps its progress in a checkpoint folder, so a restart resumes after
the last committed micro-batch.

* **Current tables** merge each micro-batch into the stored table with the
  latest-version upsert of :mod:`paddock.plans.merges`. Spark may replay a
  micro-batch after a failure; the upsert is idempotent, so a replay changes
  nothing, and a record older than the stored version loses whichever
  arrives first. Nothing is dropped for lateness: there is no watermark.
* **Counts over current rows of one table** (finish codes, races per
  course) are maintained by change: each micro-batch compares its newest
  version of every key with the stored current row, retracts the group of
  every superseded row and adds the group of its replacement, and adds the
  summed changes to the stored counts. The work per batch is the batch and
  the year partitions it touches, not the history.
* **Jockey and sire statistics** are maintained by change too: the sums over
  the races a micro-batch touches are taken before and after it, and the
  stored sums move by the difference. A superseded version stops counting,
  and a race or horse row arriving after its starts still attaches them.
* :func:`run_current_aggregate` is the general form for any statistic of
  the current tables: it refreshes the whole aggregate on each trigger.
* **Format violations** are stateless per record: each micro-batch is
  exploded into bad fields, repeats are dropped by Spark's streaming
  deduplication (its state holds violations only), and the file sink
  commits each batch exactly once.

``run_*`` functions start a query and return it; the ``stream_*`` jobs run
a query over everything available (``availableNow``) and return the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.functions import codes
from paddock.operators import distribution as D
from paddock.operators import performance as P
from paddock.operators import quality as Q
from paddock.operators.current import current_table
from paddock.operators.extracts import in_years
from paddock.plans.merges import read_current, upsert
from paddock.sources.schemas import FEED_KEYS, FEED_SCHEMAS, HORSE_ID, RACE_KEY, START_KEY
from paddock.sources.storage import TableStore, digest


def record_stream(
    spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming DataFrame of the record files of ``table`` in ``source_dir``."""
    # Files may arrive long after the date they carry; the default skips those older than a week.
    reader = spark.readStream.schema(FEED_SCHEMAS[table]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")


def start_query(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool) -> StreamingQuery:
    """Run ``on_batch`` on every micro-batch, over all files so far or once a minute."""
    w = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def run_current_table(
    spark: SparkSession,
    source_dir: str,
    table: str,
    store: TableStore,
    name: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the stored current table ``name`` up to date from ``table``'s record stream."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        upsert(store, name, table, batch)
        store.expire(name)

    return start_query(record_stream(spark, source_dir, table, max_files_per_trigger), merge, checkpoint, available_now)


def _feed_union(spark: SparkSession, source_dir: str, tables: Sequence[str], max_files: int | None) -> DataFrame:
    """One stream of several tables: a ``feed`` name plus one struct column per table."""
    parts = []
    for t in tables:
        s = record_stream(spark, source_dir, t, max_files)
        cols = [F.lit(t).alias("feed")]
        for other in tables:
            if other == t:
                cols.append(F.struct(*s.columns).alias(other))
            else:
                cols.append(F.lit(None).cast(FEED_SCHEMAS[other]).alias(other))
        parts.append(s.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stored_rows(batch: DataFrame, store: TableStore, base: str, tables: Sequence[str]) -> dict[str, DataFrame]:
    """The rows per table of a micro-batch of :func:`_feed_union`, stored as ``base/batch``.

    A batch is used many times, mostly for a few of its columns. From storage
    only these are read, while a cache would hold all columns uncompressed.
    """
    stored = store.save(batch, f"{base}/batch")
    store.expire(f"{base}/batch", keep=1)
    return {t: stored.where(F.col("feed") == t).select(f"{t}.*") for t in tables}


def run_current_aggregate(
    spark: SparkSession,
    source_dir: str,
    tables: Sequence[str],
    store: TableStore,
    base: str,
    result_name: str,
    compute: Callable[[dict[str, DataFrame]], DataFrame],
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain ``compute(current tables)`` as records of ``tables`` stream in.

    Each micro-batch is merged into the stored current table of every feed
    it carries; the aggregate is then recomputed from the stored tables and
    stored as a new version of ``base/result_name``.
    """

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        for t, rows in _stored_rows(batch, store, base, tables).items():
            if not rows.isEmpty():
                upsert(store, f"{base}/{t}", t, rows)
        current = {t: read_current(store, f"{base}/{t}", t) for t in tables}
        current = {t: (df if df is not None else spark.createDataFrame([], FEED_SCHEMAS[t])) for t, df in current.items()}
        store.write(compute(current), f"{base}/{result_name}")
        for name in (result_name, *tables):
            store.expire(f"{base}/{name}")

    stream = _feed_union(spark, source_dir, tables, max_files_per_trigger)
    return start_query(stream, on_batch, checkpoint, available_now)


def _changes(latest: DataFrame, stored: DataFrame | None, table: str) -> tuple[DataFrame, DataFrame | None]:
    """Rows entering and rows leaving the current table when ``latest`` is merged."""
    if stored is None:
        return latest, None
    key = FEED_KEYS[table]
    new = latest.select(*key, F.struct(*latest.columns).alias("_new"))
    old = stored.select(*key, F.struct(*stored.columns).alias("_old"))
    changed = new.join(old, key, "left").where(
        F.col("_old").isNull() | (F.col("_old.received_at") < F.col("_new.received_at"))
    )
    return changed.select("_new.*"), changed.where(F.col("_old").isNotNull()).select("_old.*")


def run_current_counts(
    spark: SparkSession,
    source_dir: str,
    table: str,
    store: TableStore,
    base: str,
    groups: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain row counts per group over the current rows of ``table``.

    ``groups(rows)`` gives the group columns of the rows that count, one row
    per counted row. The counts (``base/counts``: group columns, ``n`` and
    the ``epoch`` that wrote them) change by the rows each micro-batch adds
    to and removes from the current table (``base/table``). The counts are
    stored before the table is merged; a replayed epoch whose counts are
    already stored only repeats the idempotent merge, so no change is
    counted twice. Groups that fall to 0 stay stored with ``n = 0``.
    """
    table_name, counts_name = f"{base}/table", f"{base}/counts"

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(*FEED_SCHEMAS[table].fieldNames())
        counts = store.read(counts_name)
        # Empty counts carry no epoch, but then no change was ever counted,
        # so applying the batch again is safe.
        applied = None if counts is None else counts.agg(F.max("epoch")).first()[0]
        if applied is None or applied < epoch_id:
            stored = read_current(store, table_name, table, rows)
            plus, minus = _changes(current_table(rows, table), stored, table)
            delta = groups(plus).withColumn("_d", F.lit(1))
            if minus is not None:
                delta = delta.unionByName(groups(minus).withColumn("_d", F.lit(-1)))
            keys = [c for c in delta.columns if c != "_d"]
            delta = delta.groupBy(*keys).agg(F.sum("_d").alias("_d"))
            if counts is None:
                merged = delta.select(*keys, F.col("_d").alias("n"))
            else:
                c, d = counts.alias("c"), delta.alias("d")
                on = [F.col(f"c.{k}").eqNullSafe(F.col(f"d.{k}")) for k in keys]
                merged = c.join(d, on, "full_outer").select(
                    *[F.coalesce(F.col(f"c.{k}"), F.col(f"d.{k}")).alias(k) for k in keys],
                    (F.coalesce(F.col("c.n"), F.lit(0)) + F.coalesce(F.col("d._d"), F.lit(0))).alias("n"),
                )
            store.write(merged.withColumn("epoch", F.lit(epoch_id).cast("bigint")), counts_name)
        upsert(store, table_name, table, rows)
        for name in (counts_name, table_name):
            store.expire(name)

    return start_query(record_stream(spark, source_dir, table, max_files_per_trigger), on_batch, checkpoint, available_now)


def _race_changes(rows: dict[str, DataFrame], stored: dict[str, DataFrame]):
    """Race keys that a batch touches, and their races and starts before and after it."""
    touched = rows["jvd_ra"].select(*RACE_KEY).union(rows["jvd_se"].select(*RACE_KEY)).distinct()
    # Calendar years of one batch: a handful of values.
    years = [r[0] for r in touched.select("kaisai_nen").distinct().collect()]
    before = {
        t: stored[t].where(F.col("kaisai_nen").isin(years)).join(touched, RACE_KEY, "left_semi").select(*stored[t].columns)
        for t in ("jvd_ra", "jvd_se")
    }
    after = {t: current_table(before[t].unionByName(rows[t]), t) for t in before}
    return touched, before, after


def _run_joined_counts(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    base: str,
    tables: Sequence[str],
    keys: Sequence[str],
    changes: Callable[[dict[str, DataFrame], dict[str, DataFrame]], tuple[list[DataFrame], list[DataFrame]]],
    checkpoint: str,
    available_now: bool,
    max_files_per_trigger: int | None,
) -> StreamingQuery:
    """Maintain sums per group ``keys`` over joined current tables by what each micro-batch changes.

    ``changes(rows, stored)`` takes a micro-batch's rows per table and the
    stored current tables, and gives the sums to subtract and those to add.
    As in :func:`run_current_counts`, the sums (``base/counts``) carry their
    epoch and are stored before the tables are merged, so a replay counts
    nothing twice, and groups that fall to 0 stay stored.
    """
    counts_name = f"{base}/counts"

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = _stored_rows(batch, store, base, tables)
        counts = store.read(counts_name)
        applied = None if counts is None else counts.agg(F.max("epoch")).first()[0]
        if applied is None or applied < epoch_id:
            current = {t: read_current(store, f"{base}/{t}", t) for t in tables}
            stored = {t: spark.createDataFrame([], FEED_SCHEMAS[t]) if df is None else df for t, df in current.items()}
            minus, plus = changes(rows, stored)
            sums = [c for c in plus[0].columns if c not in keys]
            total = plus[0] if counts is None else counts.drop("epoch").unionByName(plus[0])
            for part in plus[1:]:
                total = total.unionByName(part)
            for part in minus:
                total = total.unionByName(part.select(*keys, *[(-F.col(c)).alias(c) for c in sums]))
            total = total.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
            store.write(total.withColumn("epoch", F.lit(epoch_id).cast("bigint")), counts_name)
            store.expire(counts_name)
        for t in tables:
            if not rows[t].isEmpty():
                upsert(store, f"{base}/{t}", t, rows[t])
                store.expire(f"{base}/{t}")

    stream = _feed_union(spark, source_dir, list(tables), max_files_per_trigger)
    return start_query(stream, on_batch, checkpoint, available_now)


def run_jockey_counts(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    base: str,
    years_range: int,
    as_of_year: int,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the sums behind every jockey's recent statistics.

    A micro-batch changes only the starts of the races it touches; their sums
    before the batch are subtracted and those after it added.
    """

    def changes(rows, stored):
        _, before, after = _race_changes(rows, stored)
        return tuple([P.jockey_counts(x["jvd_ra"], x["jvd_se"], years_range, as_of_year)] for x in (before, after))

    return _run_joined_counts(spark, source_dir, store, base, ("jvd_ra", "jvd_se"), P.JOCKEY_GROUP, changes,
                              checkpoint, available_now, max_files_per_trigger)


def run_sire_counts(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    base: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the sums behind the sire statistics, one row per group and horse.

    A micro-batch changes the starts of the races it touches, and the other
    starts of horses that are new or get another sire. A sire with many
    horses costs no more than the horses that change.
    """
    parents = [HORSE_ID, "ketto_joho_01a", "ketto_joho_01b"]

    def changes(rows, stored):
        touched, before, after = _race_changes(rows, stored)
        old = stored["jvd_um"]
        new = current_table(old.unionByName(rows["jvd_um"]), "jvd_um")
        moved = new.select(*parents).subtract(old.select(*parents)).select(HORSE_ID)
        others = stored["jvd_se"].join(touched, RACE_KEY, "left_anti").join(moved, HORSE_ID, "left_semi")
        return tuple(
            [P.sire_counts(x["jvd_ra"], x["jvd_se"], horses), P.sire_counts(stored["jvd_ra"], others, horses)]
            for x, horses in ((before, old), (after, new))
        )

    return _run_joined_counts(spark, source_dir, store, base, ("jvd_ra", "jvd_se", "jvd_um"), [*P.SIRE_GROUP, HORSE_ID],
                              changes, checkpoint, available_now, max_files_per_trigger)


def run_format_violations(
    spark: SparkSession,
    source_dir: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Quarantine malformed start fields on arrival into a Parquet sink."""
    records = record_stream(spark, source_dir, "jvd_se", max_files_per_trigger)
    bad = Q.format_violations(records)  # streaming dropDuplicates: state holds violations only
    w = bad.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.outputMode("append").start()


# --- jobs over a feed folder -------------------------------------------------


def _base(store: TableStore, feed_dir: str, job: str) -> str:
    return f"streams/{digest(feed_dir)}/{job}"


def _run_current(spark: SparkSession, feed_dir: str, table: str, store: TableStore | None) -> DataFrame:
    store = store or TableStore(spark)
    base = _base(store, feed_dir, f"{table}_current")
    q = run_current_table(spark, feed_dir, table, store, f"{base}/table", f"{store.location(base)}/_checkpoint")
    q.awaitTermination()
    out = read_current(store, f"{base}/table", table)
    return out if out is not None else spark.createDataFrame([], FEED_SCHEMAS[table])


def stream_races_current(spark: SparkSession, feed_dir: str, store: TableStore | None = None) -> DataFrame:
    """Current race table kept up to date from the race record stream."""
    return _run_current(spark, feed_dir, "jvd_ra", store)


def stream_starts_current(spark: SparkSession, feed_dir: str, store: TableStore | None = None) -> DataFrame:
    """Current starts table kept up to date from the start record stream."""
    return _run_current(spark, feed_dir, "jvd_se", store)


def stream_payouts_current(spark: SparkSession, feed_dir: str, store: TableStore | None = None) -> DataFrame:
    """Current payout table kept up to date from the payout record stream."""
    return _run_current(spark, feed_dir, "jvd_hr", store)


def _run_counts(spark: SparkSession, feed_dir: str, job: str, table: str, groups, store: TableStore | None,
                max_files_per_trigger: int | None):
    store = store or TableStore(spark)
    base = _base(store, feed_dir, job)
    q = run_current_counts(spark, feed_dir, table, store, base, groups, f"{store.location(base)}/_checkpoint",
                           max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return store.read(f"{base}/counts")


def stream_finish_distribution(spark: SparkSession, feed_dir: str, store: TableStore | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Finish-code distribution over current starts, all codes, as start records stream in."""
    counts = _run_counts(spark, feed_dir, "finish_distribution", "jvd_se",
                         lambda rows: rows.select("kakutei_chakujun"), store, max_files_per_trigger)
    if counts is None:
        return D.finish_distribution(spark.createDataFrame([], FEED_SCHEMAS["jvd_se"]), limit=None)
    live = counts.where(F.col("n") > 0).select("kakutei_chakujun", F.col("n").alias("count"))
    return D.with_share(live, "count").select("kakutei_chakujun", "count", "percentage").orderBy(
        F.col("kakutei_chakujun").asc_nulls_last()
    )


def stream_races_by_course(spark: SparkSession, feed_dir: str, start_year: str = "2020", end_year: str = "2024",
                           store: TableStore | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Race counts per course over current races of a year range, as race records stream in."""
    counts = _run_counts(spark, feed_dir, f"races_by_course_{start_year}_{end_year}", "jvd_ra",
                         lambda rows: in_years(rows, start_year, end_year).select("keibajo_code"), store,
                         max_files_per_trigger)
    if counts is None:
        return D.races_by_course(spark.createDataFrame([], FEED_SCHEMAS["jvd_ra"]), start_year, end_year)
    return counts.where(F.col("n") > 0).select(
        "keibajo_code",
        codes.course_name(F.col("keibajo_code")).alias("course_name"),
        F.col("n").alias("race_count"),
    ).orderBy(F.col("keibajo_code").asc_nulls_last())


def stream_sire_track_condition_stats(spark: SparkSession, feed_dir: str, store: TableStore | None = None,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Sire performance by surface and going, as race, start and horse records stream in."""
    store = store or TableStore(spark)
    base = _base(store, feed_dir, "sire_counts")
    q = run_sire_counts(spark, feed_dir, store, base, f"{store.location(base)}/_checkpoint",
                        max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    counts = store.read(f"{base}/counts")
    if counts is None:
        counts = P.sire_counts(*[spark.createDataFrame([], FEED_SCHEMAS[t]) for t in ("jvd_ra", "jvd_se", "jvd_um")])
    return P.sire_rates(counts)


def stream_jockey_course_stats(spark: SparkSession, feed_dir: str, years_range: int = 5, min_races: int = 3,
                               as_of_year: int | None = None, store: TableStore | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Every jockey's recent statistics, as race and start records stream in.

    ``as_of_year`` (default: the current year) is fixed when the job starts so
    that refreshes agree.
    """
    as_of_year = as_of_year or spark.range(1).select(F.year(F.current_date())).first()[0]
    store = store or TableStore(spark)
    base = _base(store, feed_dir, f"jockey_counts_{years_range}_{as_of_year}")
    q = run_jockey_counts(spark, feed_dir, store, base, years_range, as_of_year, f"{store.location(base)}/_checkpoint",
                          max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    counts = store.read(f"{base}/counts")
    if counts is None:
        counts = P.jockey_counts(*[spark.createDataFrame([], FEED_SCHEMAS[t]) for t in ("jvd_ra", "jvd_se")])
    return P.jockey_rates(counts, min_races)


def stream_feed_format_violations(spark: SparkSession, feed_dir: str, store: TableStore | None = None) -> DataFrame:
    """Malformed start fields quarantined as records stream in; the sink's committed rows."""
    store = store or TableStore(spark)
    base = store.location(_base(store, feed_dir, "format_violations"))
    q = run_format_violations(spark, feed_dir, f"{base}/quarantine", f"{base}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/quarantine").select(*START_KEY, "received_at", "column_name", "bad_value")
