"""Feature transforms on small hand-made frames, checked against pandas.

pandas is the model here: ``pandas.cut`` for bins, the textbook formulas for
scaling. The rows include NULL, NaN, constant columns and repeated values,
both hand-picked and generated with hypothesis.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paddock.operators import features as FE

VALUES = [3.0, None, 7.5, float("nan"), 3.0, 12.0, 0.0, 7.5, -4.0, 12.0]


def _frame(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id int, x double")


def _by_id(df, column):
    return {r["id"]: r[column] for r in df.select("id", column).collect()}


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("bins", [1, 3, 10])
@pytest.mark.parametrize("values", [VALUES, [5.0, 5.0, None], [0.0, 0.0], [None, float("nan")]])
def test_bin_equal_width_matches_pandas_cut(spark, bins, values):
    got = _by_id(FE.bin_equal_width(_frame(spark, values), "x", bins), "x_bin")
    s = pd.Series(values, dtype="float64")
    if s.notna().any():
        expected = pd.cut(s, bins, labels=False)
    else:
        expected = pd.Series([None] * len(values))
    for i, e in enumerate(expected):
        e = None if pd.isna(e) else int(e)
        assert _same(got[i], e), (i, values[i], got[i], e)


def test_bin_equal_width_with_labels(spark):
    labels = ["low", "mid", "high"]
    got = _by_id(FE.bin_equal_width(_frame(spark, VALUES), "x", 3, labels=labels), "x_bin")
    expected = pd.cut(pd.Series(VALUES, dtype="float64"), 3, labels=labels)
    for i, e in enumerate(expected):
        assert _same(got[i], None if pd.isna(e) else str(e)), (i, got[i], e)


def test_bin_by_edges_matches_pandas_cut(spark):
    edges = [-5.0, 0.0, 7.5, 12.0]
    labels = ["neg", "small", "big"]
    got = _by_id(FE.bin_by_edges(_frame(spark, VALUES), "x", edges, labels), "x_bin")
    expected = pd.cut(pd.Series(VALUES, dtype="float64"), edges, labels=labels)
    for i, e in enumerate(expected):
        assert _same(got[i], None if pd.isna(e) else str(e)), (i, got[i], e)


def test_bin_by_edges_rejects_bad_edges(spark):
    with pytest.raises(ValueError):
        FE.bin_by_edges(_frame(spark, VALUES), "x", [0.0, 0.0, 1.0])


@pytest.mark.parametrize("values", [VALUES, [5.0, 5.0, None]])
def test_normalize_min_max_matches_formula(spark, values):
    got = _by_id(FE.normalize_min_max(_frame(spark, values), "x"), "x_norm")
    s = pd.Series(values, dtype="float64")
    lo, hi = s.min(), s.max()
    for i, v in enumerate(s):
        e = None if pd.isna(v) or hi == lo else (v - lo) / (hi - lo)
        assert _same(got[i], e) or abs(got[i] - e) < 1e-12, (i, got[i], e)


@pytest.mark.parametrize("values", [VALUES, [5.0, 5.0, None], [2.0]])
def test_normalize_standard_matches_formula(spark, values):
    got = _by_id(FE.normalize_standard(_frame(spark, values), "x"), "x_norm")
    s = pd.Series(values, dtype="float64")
    mean, sd = s.mean(), s.std(ddof=1)
    for i, v in enumerate(s):
        e = None if pd.isna(v) or not np.isfinite(sd) or sd == 0 else (v - mean) / sd
        assert _same(got[i], e) or abs(got[i] - e) < 1e-12, (i, got[i], e)


def test_encode_categorical_keeps_source_and_skips_null(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, "a")], "id int, c string")
    out = FE.encode_categorical(df, "c", prefix="p")
    assert out.columns == ["id", "c", "p_a", "p_b"]
    rows = {r["id"]: (r["p_a"], r["p_b"]) for r in out.collect()}
    assert rows == {1: (True, False), 2: (False, False), 3: (False, True), 4: (True, False)}


def test_encode_categorical_gives_colliding_names_a_suffix(spark):
    df = spark.createDataFrame([(1, "a"), (2, "A")], "c_a int, c string")
    out = FE.encode_categorical(df, "c")
    assert out.columns == ["c_a", "c", "c_A_2", "c_a_3"]
    assert [tuple(r)[2:] for r in out.orderBy("c_a").collect()] == [(False, True), (True, False)]


# Generated columns: small and large magnitudes, repeats, NULLs and NaNs.
_values = st.lists(
    st.one_of(
        st.none(),
        st.just(float("nan")),
        st.integers(-1000, 1000).map(float),
        st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False),
    ),
    min_size=1,
    max_size=25,
)
_settings = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@_settings
@given(values=_values, bins=st.integers(1, 12))
def test_bin_equal_width_matches_pandas_cut_generated(spark, values, bins):
    s = pd.Series(values, dtype="float64")
    if not s.notna().any():
        return
    got = _by_id(FE.bin_equal_width(_frame(spark, values), "x", bins), "x_bin")
    for i, e in enumerate(pd.cut(s, bins, labels=False)):
        assert _same(got[i], None if pd.isna(e) else int(e)), (i, values[i], got[i], e)


@_settings
@given(values=_values)
def test_scalings_match_formulas_generated(spark, values):
    s = pd.Series(values, dtype="float64")
    lo, hi, mean, sd = s.min(), s.max(), s.mean(), s.std(ddof=1)
    minmax = _by_id(FE.normalize_min_max(_frame(spark, values), "x"), "x_norm")
    standard = _by_id(FE.normalize_standard(_frame(spark, values), "x"), "x_norm")
    for i, v in enumerate(s):
        e1 = None if pd.isna(v) or hi == lo else (v - lo) / (hi - lo)
        e2 = None if pd.isna(v) or not np.isfinite(sd) or sd == 0 else (v - mean) / sd
        assert _same(minmax[i], e1) or math.isclose(minmax[i], e1, rel_tol=1e-9, abs_tol=1e-12), (i, minmax[i], e1)
        assert _same(standard[i], e2) or math.isclose(standard[i], e2, rel_tol=1e-7, abs_tol=1e-9), (i, standard[i], e2)
