"""Year slices of a sliced table load: disjoint, and together covering every row."""

from __future__ import annotations

import duckdb
import pytest

from paddock.sources.loading import year_slices

# Made-up year texts for the test: regular years, padded and malformed text, empty and NULL.
YEARS = ["1999", "2009", "2010", "2015", "2020", "2020 ", " 2020", "2021", "2023", "2024", "9999", "abcd", "", None]


@pytest.mark.parametrize("first, last", [(2010, 2023), (2020, 2020), (2015, 2016)])
def test_year_slices_match_every_row_exactly_once(first, last):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (kaisai_nen VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [(y,) for y in YEARS])
    slices = year_slices(first, last)
    hits = {i: 0 for i in range(len(YEARS))}
    for pred in slices:
        rows = con.execute(f"SELECT rowid FROM t WHERE {pred}").fetchall()
        for (rowid,) in rows:
            hits[rowid] += 1
    assert all(n == 1 for n in hits.values()), {YEARS[i]: n for i, n in hits.items() if n != 1}
    # One slice per year of the span, so the years load in parallel.
    assert sum(f"= '{y:04d}'" in p for p in slices for y in range(first, last + 1)) == last - first + 1


def test_table_load_keeps_rows_unchanged(spark, data_dir, store):
    from paddock.sources.loading import table_load

    feed_dir = str(data_dir / "odd")
    landed = table_load(spark, feed_dir, store=store)
    source = spark.read.parquet(f"{feed_dir}/jvd_se.parquet").select(*landed.columns)
    assert landed.exceptAll(source).count() == 0
    assert source.exceptAll(landed).count() == 0
