"""Parallel landing of a feed table from its source store.

A relational source is read in slices by race year, one JDBC query per
slice, so the read runs as parallel tasks instead of one connection pulling
the whole table. A text column cannot drive Spark's numeric range
partitioning, so the slices are explicit predicates; together they cover
every value: each year of the expected span, everything below and above it
(however odd the text), and NULL.

The landed copy is Parquet partitioned by race year, read back with the
explicit all-text schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.feed import read_feed
from paddock.sources.schemas import FEED_SCHEMAS, partition_column
from paddock.sources.storage import TableStore, digest


def year_slices(first_year: int, last_year: int, column: str = "kaisai_nen") -> list[str]:
    """Disjoint SQL predicates on a text year column that together match every row."""
    lo, hi = f"{first_year:04d}", f"{last_year:04d}"
    slices = [f"{column} < '{lo}'"]
    slices += [f"{column} = '{y:04d}'" for y in range(first_year, last_year + 1)]
    # Anything between two listed years that is not one of them (e.g. '2020 ')
    # and everything past the last year.
    slices.append(
        f"{column} > '{lo}' AND {column} < '{hi}' AND {column} NOT IN ("
        + ", ".join(f"'{y:04d}'" for y in range(first_year, last_year + 1))
        + ")"
    )
    slices.append(f"{column} > '{hi}'")
    slices.append(f"{column} IS NULL")
    return slices


def read_jdbc_sliced(
    spark: SparkSession,
    url: str,
    table: str,
    first_year: int,
    last_year: int,
    properties: dict[str, str] | None = None,
    source_table: str | None = None,
) -> DataFrame:
    """Read a feed table from a database, one task per year slice.

    Columns are cast to the feed schema (all text, ``received_at`` a
    timestamp) and put in feed order.
    """
    props = dict(properties or {})
    df = spark.read.jdbc(url, source_table or table, predicates=year_slices(first_year, last_year), properties=props)
    schema = FEED_SCHEMAS[table]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def land(store: TableStore, name: str, table: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as a columnar table in slices by year; return it read back.

    The slice repeats the year, so the year itself is stored as delivered:
    as a folder name, an empty one would come back as NULL.
    """
    part = partition_column(table)
    sliced = rows.withColumn("_slice", F.col(part)).hint("rebalance", F.col("_slice")) if part else rows
    store.write(sliced, name, partition_by=["_slice"] if part else None)
    return store.read(name, FEED_SCHEMAS[table])


def table_load(
    spark: SparkSession, feed_dir: str, table: str = "jvd_se", store: TableStore | None = None
) -> DataFrame:
    """Land a feed table from its files, rows unchanged, exact repeats kept."""
    store = store or TableStore(spark)
    return land(store, f"landed/{digest(feed_dir)}/{table}", table, read_feed(spark, feed_dir, table))
