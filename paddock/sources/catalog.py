"""The feed tables as a catalog: registered views, their names and columns.

Registering a feed folder makes its five tables queryable by name from
Spark SQL (:func:`parameterized_query`) for the life of the session.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from paddock.sources.feed import read_feed, read_stored
from paddock.sources.schemas import FEED_TABLES


def register_feed(spark: SparkSession, feed_dir: str, tables=FEED_TABLES) -> list[str]:
    """Register each feed table of ``feed_dir`` as a temporary view of its name."""
    for t in tables:
        read_feed(spark, feed_dir, t).createOrReplaceTempView(t)
    return list(tables)


def list_tables(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Names of the registered feed tables, read back from the session catalog."""
    register_feed(spark, feed_dir)
    names = sorted(t.name for t in spark.catalog.listTables() if t.name in FEED_TABLES)
    return spark.createDataFrame([(n,) for n in names], StructType([StructField("table_name", StringType())]))


def table_schema(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per table and column as stored: name, type and 1-based position."""
    rows = []
    for t in FEED_TABLES:
        for pos, c in enumerate(read_stored(spark, feed_dir, t).schema, start=1):
            rows.append((t, c.name, c.dataType.simpleString(), pos))
    schema = StructType(
        [
            StructField("table_name", StringType()),
            StructField("column_name", StringType()),
            StructField("data_type", StringType()),
            StructField("position", IntegerType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def parameterized_query(
    spark: SparkSession, feed_dir: str, query: str, params: dict[str, Any] | None = None
) -> DataFrame:
    """Run Spark SQL text with named ``:param`` values over the registered feed tables.

    Values are bound as literals by Spark, never pasted into the text.
    """
    register_feed(spark, feed_dir)
    return spark.sql(query, args=params or {})
