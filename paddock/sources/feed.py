"""Reading the raw racing feed.

A feed folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``
(a single file or a directory of files). Each row is one delivered record;
a key may have been delivered many times (cards, results, corrections and
exact re-deliveries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.sources.schemas import FEED_SCHEMAS, FEED_TABLES


def feed_path(feed_dir: str, table: str) -> str:
    """Location of one feed table inside a feed folder."""
    if table not in FEED_SCHEMAS:
        raise ValueError(f"unknown feed table {table!r}; expected one of {FEED_TABLES}")
    return f"{feed_dir.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, feed_dir: str, table: str) -> DataFrame:
    """Every delivered record of ``table``, read with its explicit schema.

    Columns come back in the schema's order; extra columns in the files are
    ignored and missing ones read as NULL.
    """
    schema = FEED_SCHEMAS[table]
    return spark.read.schema(schema).parquet(feed_path(feed_dir, table)).select(*schema.fieldNames())


def read_stored(spark: SparkSession, feed_dir: str, table: str) -> DataFrame:
    """``table`` exactly as stored, with the schema its files carry."""
    return spark.read.parquet(feed_path(feed_dir, table))


class Feed:
    """The five feed tables of one folder, raw or reduced to current versions."""

    def __init__(self, spark: SparkSession, feed_dir: str):
        self.spark = spark
        self.feed_dir = feed_dir

    def raw(self, table: str) -> DataFrame:
        return read_feed(self.spark, self.feed_dir, table)

    def current(self, table: str) -> DataFrame:
        from paddock.operators.current import current_table

        return current_table(self.raw(table), table)

    @property
    def races(self) -> DataFrame:
        return self.current("jvd_ra")

    @property
    def starts(self) -> DataFrame:
        return self.current("jvd_se")

    @property
    def horses(self) -> DataFrame:
        return self.current("jvd_um")

    @property
    def payouts(self) -> DataFrame:
        return self.current("jvd_hr")

    @property
    def stallions(self) -> DataFrame:
        return self.current("jvd_hn")
