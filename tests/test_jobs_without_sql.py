"""Jobs whose result no exact SQL states: checked by brute force, round trip or error bound.

The brute-force side runs in DuckDB and pandas over the same Parquet files,
starting from the reference SQL of the current tables, so it shares no code
with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

import duckdb
import pandas as pd
import pytest
from compare_frames import frames_equal

from paddock.plans import extracts, features, profiling
from paddock.sources.schemas import FEED_TABLES

PLANS = Path(features.__file__).parent
FEEDS = ["sf0.01", "odd"]


def _duck(feed_dir: str):
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{feed_dir}/{t}.parquet'")
    return con


def _sql(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


def _pivot(long: pd.DataFrame, row: str, column: str) -> pd.DataFrame:
    clean = long.dropna(subset=[row, column])
    wide = clean.pivot_table(index=row, columns=column, values="race_count", aggfunc="mean", fill_value=0)
    wide = wide.astype(float).reset_index()
    wide.columns.name = None
    return wide


@pytest.mark.parametrize("feed", FEEDS)
def test_encode_categorical_matches_brute_force(spark, data_dir, feed):
    feed_dir = str(data_dir / feed)
    got = features.encode_categorical(spark, feed_dir).toPandas()
    starts = _duck(feed_dir).execute(_sql("starts_current")).df()
    values = sorted(v for v in starts["seibetsu_code"].dropna().unique())
    expected = starts[["kaisai_nen", "kaisai_tsukihi", "keibajo_code", "race_bango", "ketto_toroku_bango",
                       "seibetsu_code"]].copy()
    for v in values:
        expected[f"seibetsu_code_{v}"] = (expected["seibetsu_code"] == v).fillna(False).astype(bool)
    # The source columns come first and are kept; one indicator follows per value.
    assert list(got.columns) == list(expected.columns)
    ok, msg = frames_equal(got[list(expected.columns)], expected)
    assert ok, msg


@pytest.mark.parametrize("feed", FEEDS)
def test_table_sample_rows_come_from_the_table(spark, data_dir, feed):
    feed_dir = str(data_dir / feed)
    got = profiling.table_sample(spark, feed_dir)
    races = spark.read.parquet(f"{feed_dir}/jvd_ra.parquet").select(*got.columns)
    n = races.count()
    assert got.count() == min(5, n)
    # Every sampled row is a stored row (multiset containment).
    assert got.exceptAll(races).count() == 0


@pytest.mark.parametrize("feed", FEEDS)
def test_approx_distinct_profile_within_error_bound(spark, data_dir, feed):
    feed_dir = str(data_dir / feed)
    got = profiling.approx_distinct_profile(spark, feed_dir).toPandas()
    con = _duck(feed_dir)
    checked = 0
    for t in FEED_TABLES:
        cols = [r[0] for r in con.execute(f"DESCRIBE {t}").fetchall()]
        exact = con.execute("SELECT " + ", ".join(f'count(DISTINCT "{c}")' for c in cols) + f" FROM {t}").fetchone()
        for c, n in zip(cols, exact):
            est = got[(got.table_name == t) & (got.column_name == c)].distinct_estimate
            assert len(est) == 1, (t, c)
            assert abs(float(est.iloc[0]) - n) <= max(2.0, 0.05 * n), (t, c, float(est.iloc[0]), n)
            checked += 1
    assert checked == len(got)


@pytest.mark.parametrize("feed", FEEDS)
def test_approx_sire_runner_counts_within_error_bound(spark, data_dir, feed):
    feed_dir = str(data_dir / feed)
    got = extracts.approx_sire_runner_counts(spark, feed_dir).toPandas()
    con = _duck(feed_dir)
    exact = con.execute(
        f"""
        WITH s AS ({_sql("starts_current")}), h AS ({_sql("horses_current")})
        SELECT h.ketto_joho_01a AS sire_id, count(DISTINCT s.ketto_toroku_bango) AS n
        FROM s JOIN h USING (ketto_toroku_bango)
        GROUP BY h.ketto_joho_01a
        """
    ).df()
    assert len(got) == len(exact)
    # Horses with no recorded sire form one group of their own.
    estimates = {None if pd.isna(k) else k: v for k, v in zip(got.sire_id, got.runners_estimate)}
    for sire, n in zip(exact.sire_id, exact.n):
        est = estimates[None if pd.isna(sire) else sire]
        assert abs(est - n) <= max(1.0, 0.05 * n), (sire, est, n)


@pytest.mark.parametrize("feed", FEEDS)
def test_feature_extractor_round_trip(spark, data_dir, store, feed):
    feed_dir = str(data_dir / feed)
    loaded = features.feature_extractor(spark, feed_dir, store=store)
    feed_obj = features.Feed(spark, feed_dir)
    fresh = features.StartFeatures(store).extract(features._start_rows(feed_obj), feed_obj.horses)
    assert loaded.schema.simpleString() == fresh.schema.simpleString()
    assert loaded.exceptAll(fresh).count() == 0
    assert fresh.exceptAll(loaded).count() == 0
    # One feature row per current start that has a current race.
    con = _duck(feed_dir)
    n = con.execute(
        f"""
        WITH s AS ({_sql("starts_current")}), r AS ({_sql("races_current")})
        SELECT count(*) FROM s JOIN r USING (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango)
        """
    ).fetchone()[0]
    assert loaded.count() == n
    bad_ids = loaded.where(
        "race_id <> concat(kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango)"
        " OR horse_race_id <> concat(race_id, '_', ketto_toroku_bango)"
    )
    assert bad_ids.count() == 0


def test_missing_feature_table_loads_as_none(spark, store):
    assert features.FeatureTables(store).load("no-such-table") is None
