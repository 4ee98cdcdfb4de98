"""Named tables on shared storage: atomic replace and digest-keyed results.

A stored name is a folder; every write adds a new *version* folder inside it
and Spark's job commit marks a complete version with ``_SUCCESS``. Readers
take the newest complete version, so they never see a half-written table,
and a write never overwrites a path its own plan is reading. Older versions
stay until :meth:`TableStore.expire` or the operator removes them.

The store's root defaults to the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), falling back to the SQL warehouse.
"""

from __future__ import annotations

import hashlib
import json
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

_VERSION_PREFIX = "v-"
_VERSION = "_version"
#: Folder column of live tables. The column they are partitioned by stays in the
#: files as it is, since a folder name can't tell empty text from NULL.
SLICE = "_slice"
#: Newest versions that :meth:`TableStore.expire` leaves for readers still at work.
KEPT_VERSIONS = 10


def default_root(spark: SparkSession) -> str:
    """Shared folder for stored tables: ``spark.checkpoint.dir``, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/paddock"


def slice_of(column: str) -> Column:
    """The folder of a live table that holds a row: its digits, or `other` for any other value."""
    text = F.col(column).cast("string")
    return F.coalesce(F.when(text.rlike(r"\A[0-9]+\z"), text), F.lit("other"))


def digest(*parts: Any) -> str:
    """Short stable digest of JSON-serialisable parts."""
    text = json.dumps(parts, sort_keys=True, default=str, ensure_ascii=False)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


class _FileSystem:
    """The Hadoop file system of a path, through the session's JVM."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self.path(p)))

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self.path(p))]

    def delete(self, p: str) -> None:
        self._fs.delete(self.path(p), True)

    def fingerprint(self, files: Sequence[str]) -> list[Any]:
        """Digest per folder of its files' names, sizes and modification times.

        One listing per folder, not one call per file. Added, removed and
        rewritten files change it, also those rewritten at the same size.
        """
        found = []
        for folder in sorted({f.rsplit("/", 1)[0] for f in files}):
            listed = self._fs.listStatus(self.path(folder))
            found.append((folder, digest(*sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in listed))))
        return found


class TableStore:
    """Versioned named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")
        self._fs = _FileSystem(spark, self.root)
        self._written: dict[str, list[str]] = {}

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def committed_versions(self, name: str) -> list[str]:
        """Complete versions of ``name``, oldest first."""
        loc = self.location(name)
        names = sorted(v for v in self._fs.children(loc) if v.startswith(_VERSION_PREFIX))
        return [f"{loc}/{v}" for v in names if self._fs.exists(f"{loc}/{v}/_SUCCESS")]

    def latest_version(self, name: str) -> str | None:
        """The newest complete version of ``name``; older ones are not looked at."""
        loc = self.location(name)
        names = sorted((v for v in self._fs.children(loc) if v.startswith(_VERSION_PREFIX)), reverse=True)
        return next((f"{loc}/{v}" for v in names if self._fs.exists(f"{loc}/{v}/_SUCCESS")), None)

    def exists(self, name: str) -> bool:
        return self.latest_version(name) is not None

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] | None = None) -> str:
        """Store ``df`` as the newest version of ``name``; returns its folder."""
        version = f"{self.location(name)}/{_VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(version)
        self._written.setdefault(name, []).append(version)
        return version

    def expire(self, name: str, keep: int = KEPT_VERSIONS) -> None:
        """Delete versions of ``name`` that this store object wrote and later ones replaced.

        The newest ``keep`` of them stay, and so does every version that still
        holds a live partition. Versions of earlier runs are left alone.
        """
        written = self._written.get(name, [])
        if len(written) <= keep:
            return
        in_use = {p.rsplit("/", 1)[0] for p in (self._live_partitions(name) or {}).values()}
        for version in [v for v in written[:-keep] if v not in in_use]:
            self._fs.delete(version)
            written.remove(version)

    def live_location(self, name: str) -> str:
        return f"{self.location(name)}/live"

    def _live_partitions(self, name: str) -> dict[str, str] | None:
        """Folder of the newest complete version of every partition; None before the first commit."""
        location = self.live_location(name)
        versions = sorted(v for v in self._fs.children(location) if v.startswith(f"{_VERSION}="))
        complete = [f"{location}/{v}" for v in versions if self._fs.exists(f"{location}/{v}/_SUCCESS")]
        if not complete:
            return None
        return {p: f"{version}/{p}" for version in complete for p in self._fs.children(version) if "=" in p}

    def read_live(
        self, name: str, schema: StructType | None = None, slices: Sequence[str] | None = None
    ) -> DataFrame | None:
        """The live partitioned table ``name``, or None before its first commit.

        With ``slices`` (values of :func:`slice_of`) only their folders are read.
        """
        partitions = self._live_partitions(name)
        if not partitions:
            return None
        wanted = None if slices is None else {f"{SLICE}={s}" for s in slices}
        folders = [folder for p, folder in partitions.items() if wanted is None or p in wanted]
        if not folders:
            first = next(iter(partitions.values()))
            return self.read_live(name, schema, [first.rsplit("=", 1)[1]]).limit(0)
        reader = self.spark.read
        stored = (reader if schema is None else reader.schema(schema)).parquet(*folders)
        return stored if schema is None else stored.select(*schema.fieldNames())

    def replace_partitions(self, df: DataFrame, name: str, partition_by: str, gathered: bool = False) -> None:
        """Replace, in the live table ``name``, exactly the partitions ``df`` has rows for.

        Rows are partitioned by :func:`slice_of` the column ``partition_by``.
        The new partitions are written as a version folder of their own, which
        readers use once Spark's job commit has marked it complete. Nothing is
        moved or deleted, so a stop at any moment leaves the table as it was,
        and the cost of a merge is the size of the partitions it changes.
        Superseded partitions stay until the operator removes them.

        Rows are gathered by partition first, so the number of files follows
        the size of the data, not the number of tasks. ``gathered`` says that
        they already carry their folder in the column :data:`SLICE` and come in
        ranges of it, and saves that move. If each task has them in order of it
        too, Spark writes them as they come; otherwise it sorts them once more.
        """
        version = f"{self.live_location(name)}/{_VERSION}={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        rows = df if gathered else df.withColumn(SLICE, slice_of(partition_by)).hint("rebalance", F.col(SLICE))
        rows.write.partitionBy(SLICE).parquet(version)
        self._written.setdefault(name, []).append(version)

    def stage(self, df: DataFrame) -> DataFrame:
        """Store an intermediate result in a folder of its own and return it read back, without its history."""
        folder = f"{self.root}/stages/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        """The newest complete version of ``name``, or None when nothing is stored.

        With ``schema`` (needed for tables partitioned by a text column) the
        partition values are read as that schema says, and columns come back
        in its order.
        """
        version = self.latest_version(name)
        if version is None:
            return None
        if schema is None:
            return self.spark.read.parquet(version)
        return self.spark.read.schema(schema).parquet(version).select(*schema.fieldNames())

    def save(self, df: DataFrame, name: str, partition_by: Sequence[str] | None = None) -> DataFrame:
        """Replace ``name`` with ``df`` and return the stored table read back."""
        schema = df.schema
        self.write(df, name, partition_by)
        return self.read(name, schema)

    def input_fingerprint(self, df: DataFrame) -> list[Any]:
        """Fingerprint of the files a plan reads, those of its subqueries included."""
        files = set(df.inputFiles())
        datasets = self.spark.sparkContext._jvm.org.apache.spark.sql.classic.Dataset
        subqueries = df._jdf.queryExecution().optimizedPlan().subqueriesAll()
        for i in range(subqueries.size()):
            files.update(datasets.ofRows(df.sparkSession._jsparkSession, subqueries.apply(i)).inputFiles())
        return self._fs.fingerprint(sorted(files))


def materialize(
    store: TableStore,
    name: str,
    build: Callable[[], DataFrame],
    params: dict[str, Any] | None = None,
    force_refresh: bool = False,
    order_by: Sequence[Column | str] | None = None,
    identity: str | None = None,
) -> DataFrame:
    """Return the stored result of ``build()``, computing and storing it first when needed.

    The result is stored under ``name`` plus a digest of ``identity`` (the
    query text or job name), ``params`` and a fingerprint of the files the
    plan reads. A repeated call with the same values
    on unchanged input returns the stored rows; changed values or changed
    input make a new digest and are computed afresh; ``force_refresh``
    recomputes even on a hit. Stored rows carry no order, so ``order_by``
    is applied after reading back.
    """
    df = build()
    key = digest(identity or name, params or {}, store.input_fingerprint(df))
    stored_name = f"results/{name}-{key}"
    cached = None if force_refresh else store.read(stored_name, df.schema)
    if cached is None:
        log.info("materializing %s as %s", name, stored_name)
        store.write(df, stored_name)
        cached = store.read(stored_name, df.schema)
    else:
        log.info("reusing stored %s", stored_name)
    return cached.orderBy(*order_by) if order_by else cached


def materialized_query(
    spark: SparkSession,
    query: str,
    name: str,
    params: dict[str, Any] | None = None,
    force_refresh: bool = False,
    store: TableStore | None = None,
    order_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Run Spark SQL ``query`` with named ``params`` through :func:`materialize`."""
    store = store or TableStore(spark)
    return materialize(
        store,
        name,
        lambda: spark.sql(query, args=params or {}),
        params=params,
        force_refresh=force_refresh,
        order_by=order_by,
        identity=query,
    )
