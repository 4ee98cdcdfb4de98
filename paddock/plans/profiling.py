"""Profiling and catalog jobs over a feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import distribution as D
from paddock.operators import profiling as PR
from paddock.sources import catalog
from paddock.sources.feed import Feed, read_feed, read_stored
from paddock.sources.schemas import FEED_TABLES
from paddock.sources.storage import TableStore, digest


def _stored_tables(spark: SparkSession, feed_dir: str) -> dict[str, DataFrame]:
    return {t: read_stored(spark, feed_dir, t) for t in FEED_TABLES}


def table_row_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows (repeats and old versions included) and columns of every feed table."""
    return PR.table_row_counts(_stored_tables(spark, feed_dir)).withColumn(
        "column_count", F.col("column_count").cast("int")
    )


def race_year_range(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Span of race years over every stored race row."""
    return PR.race_year_range(read_feed(spark, feed_dir, "jvd_ra"))


def table_sample(spark: SparkSession, feed_dir: str, n: int = 5) -> DataFrame:
    """A few stored rows of the race table."""
    return PR.table_sample(read_feed(spark, feed_dir, "jvd_ra"), n)


def approx_distinct_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated distinct values of every column of every feed table."""
    return PR.approx_distinct_profile(_stored_tables(spark, feed_dir))


def list_tables(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Names of the registered feed tables."""
    return catalog.list_tables(spark, feed_dir)


def table_schema(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Columns of every feed table with type and position."""
    return catalog.table_schema(spark, feed_dir)


# Example of caller-supplied SQL: current races per course in a year range.
RACES_PER_COURSE_SQL = """
SELECT keibajo_code, count(*) AS race_count
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango ORDER BY received_at DESC) AS version_rank
  FROM jvd_ra
  WHERE kaisai_nen BETWEEN :start_year AND :end_year
) WHERE version_rank = 1
GROUP BY keibajo_code
ORDER BY keibajo_code
"""


def parameterized_query(
    spark: SparkSession,
    feed_dir: str,
    query: str = RACES_PER_COURSE_SQL,
    params: dict | None = None,
) -> DataFrame:
    """Run SQL text with named values over the registered feed tables."""
    return catalog.parameterized_query(
        spark, feed_dir, query, params if params is not None else {"start_year": "2020", "end_year": "2024"}
    )


def database_profile(spark: SparkSession, feed_dir: str, store: TableStore | None = None) -> DataFrame:
    """Profile every feed table: size, shape and the race year span.

    Side tables are written next to it: the column list of every table, up
    to five sample rows of each, and the finish-code distribution of the
    current starts.
    """
    store = store or TableStore(spark)
    run = f"profiles/{digest(feed_dir)}"
    tables = _stored_tables(spark, feed_dir)
    store.write(catalog.table_schema(spark, feed_dir), f"{run}/table_schema")
    for name, df in tables.items():
        store.write(PR.table_sample(df), f"{run}/samples/{name}")
    store.write(D.finish_distribution(Feed(spark, feed_dir).starts), f"{run}/finish_distribution")
    return PR.table_profile(tables)
