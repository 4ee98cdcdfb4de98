"""Table profiling: sizes, shapes, year span, samples and distinct counts.

Profiles describe tables as stored: every row counts, exact repeats and
superseded versions included.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count of every table, one row each."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def race_year_range(races: DataFrame) -> DataFrame:
    """Smallest and largest race year as text, and the number of distinct years."""
    return races.agg(
        F.min("kaisai_nen").alias("min_year"),
        F.max("kaisai_nen").alias("max_year"),
        F.count_distinct("kaisai_nen").alias("year_count"),
    )


def table_sample(df: DataFrame, n: int = 5, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Up to ``n`` stored rows for a quick look; the first ``n`` in ``order_by`` if given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def _sketchable(df: DataFrame, c: str) -> Column:
    # Sketches take text, integers or bytes; a timestamp counts by its
    # microseconds, anything else by its text form.
    t = df.schema[c].dataType.typeName()
    if t in ("string", "integer", "long", "binary"):
        return F.col(c)
    if t == "timestamp":
        return F.unix_micros(F.col(c))
    return F.col(c).cast("string")


def approx_distinct_profile(tables: Mapping[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values of every column of every table.

    One HyperLogLog sketch (Apache DataSketches) per column, all columns of a
    table in one pass; sketches merge across partitions, so the work is one
    scan and a tiny final merge. With ``lg_k=14`` the relative standard
    error is about 0.8%, so an estimate strays past 5% only beyond six
    standard errors, and each sketch stays under 20 KB.
    """
    parts = []
    for name, df in tables.items():
        estimates = df.agg(
            *[F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, c), lg_k)).alias(c) for c in df.columns]
        )
        stacked = estimates.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("distinct_estimate"))
                        for c in df.columns
                    ]
                )
            ).alias("p")
        )
        parts.append(stacked.select(F.lit(name).alias("table_name"), "p.column_name", "p.distinct_estimate"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile(tables: Mapping[str, DataFrame], races_table: str = "jvd_ra") -> DataFrame:
    """Row count, column count and, for the race table, its year span.

    The year span is one aggregate over the race table, attached to that
    table's row as scalar subqueries (Spark merges them into one scan), so
    no join is needed.
    """
    span = race_year_range(tables[races_table])
    is_races = F.col("table_name") == F.lit(races_table)
    return table_row_counts(tables).select(
        "table_name",
        "row_count",
        F.col("column_count").cast("int").alias("column_count"),
        *[F.when(is_races, span.select(c).scalar()).alias(c) for c in ("min_year", "max_year", "year_count")],
    )
