"""Feature transforms for model-ready tables.

Each transform appends columns to a DataFrame and returns a new frame; the
input is never changed. Whole-table statistics (min, max, mean, standard
deviation) are scalar subqueries: one aggregate over the input, planned with
the query (Spark merges the subqueries of one frame into a single scan) and
never gathered on the Python side.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.sources.schemas import HORSE_ID, RACE_KEY
from paddock.sources.storage import TableStore


def race_id(df: DataFrame, name: str = "race_id") -> DataFrame:
    """Append the race id: the four race-key parts joined with no separator.

    NULL when any part is NULL.
    """
    return df.withColumn(name, F.concat(*[F.col(k) for k in RACE_KEY]))


def horse_race_id(df: DataFrame, name: str = "horse_race_id") -> DataFrame:
    """Append the start id: race id, ``_``, horse id (NULL when a part is NULL)."""
    return df.withColumn(name, F.concat(*[F.col(k) for k in RACE_KEY], F.lit("_"), F.col(HORSE_ID)))


def encode_categorical(
    df: DataFrame,
    column: str,
    prefix: str | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Append one boolean indicator per category, named ``{prefix}_{value}``.

    Categories are the sorted distinct non-NULL values of ``column`` (pass
    ``categories`` to fix them); NULL matches none. The source column is
    kept. A name that differs only in case from an existing column or an
    earlier indicator gets a suffix: ``_2``, ``_3`` and so on.
    """
    prefix = prefix or column
    if categories is None:
        found = df.where(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("v")).distinct()
        categories = [r.v for r in found.orderBy("v").collect()]
    names, seen = [], {c.lower() for c in df.columns}
    for v in categories:
        name, number = f"{prefix}_{v}", 1
        while name.lower() in seen:
            number += 1
            name = f"{prefix}_{v}_{number}"
        names.append(name)
        seen.add(name.lower())
    value = F.col(column).cast("string")
    return df.select("*", *[F.coalesce(value == F.lit(v), F.lit(False)).alias(n) for v, n in zip(categories, names)])


def _clean(c: str) -> Column:
    # NaN counts as missing, as it does in pandas.
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def normalize_min_max(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Append ``(x - min) / (max - min)`` over the whole frame as ``{column}_norm``.

    Missing values stay missing; a constant column gives NULL everywhere.
    """
    out = out or f"{column}_norm"
    x = _clean(column)
    lo, hi = df.agg(F.min(x)).scalar(), df.agg(F.max(x)).scalar()
    return df.withColumn(out, F.when(hi != lo, (x - lo) / (hi - lo)))


def normalize_standard(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Append ``(x - mean) / sample standard deviation`` as ``{column}_norm``.

    NULL when x is missing or the deviation is 0 or undefined (one value).
    """
    out = out or f"{column}_norm"
    x = _clean(column)
    mean, sd = df.agg(F.avg(x)).scalar(), df.agg(F.stddev_samp(x)).scalar()
    return df.withColumn(out, F.when(sd != 0, (x - mean) / sd))


def interval_labels(edges: Sequence[float]) -> list[str]:
    """The text ``(lo, hi]`` of every bin, with as many decimals (at least three) as make all edges differ."""
    if any(isinstance(e, float) for e in edges):
        edges = [float(e) for e in edges]

    def shown(edge: float, decimals: int) -> float:
        # Below 1, zeros after the point do not count as decimals.
        zeros = -math.floor(math.log10(abs(edge))) - 1 if 0 < abs(edge) < 1 else 0
        return round(edge, decimals + zeros) if math.isfinite(edge) else edge

    texts = next(t for d in range(3, 20) if len(set(t := [shown(e, d) for e in edges])) == len(edges) or d == 19)
    return [f"({lo}, {hi}]" for lo, hi in zip(texts, texts[1:])]


def bin_by_edges(
    df: DataFrame,
    column: str,
    edges: Sequence[float],
    labels: Sequence | None | bool = None,
    out: str | None = None,
) -> DataFrame:
    """Append ``{column}_bin``: the right-closed interval ``(lo, hi]`` holding x.

    ``labels`` names the intervals (one fewer than the edges); ``None`` shows
    the interval itself and ``False`` its 0-based index. Values at or below
    the first edge, above the last, or missing get no bin.
    """
    if len(edges) < 2 or any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError("edges must increase monotonically")
    if labels not in (None, False):
        if len(labels) != len(edges) - 1:
            raise ValueError("labels must be one fewer than the edges")
        if len(set(labels)) != len(labels):
            raise ValueError("labels must be unique")
    out = out or f"{column}_bin"
    if labels is None:
        labels = interval_labels(edges)
    x, found = _clean(column), F.lit(None)
    for i in reversed(range(len(edges) - 1)):
        inside = (x > F.lit(float(edges[i]))) & (x <= F.lit(float(edges[i + 1])))
        found = F.when(inside, F.lit(i if labels is False else labels[i])).otherwise(found)
    return df.withColumn(out, found)


_EDGES = "__bin_edges"


def bin_equal_width(
    df: DataFrame, column: str, bins: int, labels: Sequence | None | bool = False, out: str | None = None
) -> DataFrame:
    """Append ``{column}_bin`` from ``bins`` equal-width right-closed bins.

    Edges run evenly from the minimum to the maximum and the first is lowered
    by 0.1% of the range so the minimum falls in bin 0; when min = max both
    ends first move out by 0.1% of the value (0.001 at zero). The edges are
    computed once, by one scalar subquery inside the plan. ``labels`` are as in
    :func:`bin_by_edges`; showing the intervals (``None``) reads the edges first.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    if labels not in (None, False) and len(labels) != bins:
        raise ValueError("labels must be one per bin")
    x = _clean(column)
    stats = df.agg(F.min(x).alias("mn"), F.max(x).alias("mx"))
    mn, mx = F.col("mn"), F.col("mx")
    same = mn == mx

    def pad(v: Column) -> Column:
        return F.when(v == 0, F.lit(0.001)).otherwise(F.abs(v) * 0.001)

    ends = stats.select(
        F.when(same, mn - pad(mn)).otherwise(mn).alias("lo"),
        F.when(same, mx + pad(mx)).otherwise(mx).alias("hi"),
        same.alias("same"),
    )
    lo, hi = F.col("lo"), F.col("hi")
    step = (hi - lo) / F.lit(float(bins))
    # A spread range lowers its first edge so the minimum lands in bin 0; a
    # constant one was already widened on both sides.
    first = F.when(F.col("same"), lo).otherwise(lo - (hi - lo) * F.lit(0.001))
    inner = [lo + F.lit(float(i)) * step for i in range(1, bins)]
    limits = ends.select(F.array(first, *inner, hi).alias("edges"))
    if labels is None:
        found = limits.first()["edges"]
        labels = [""] * bins if found[0] is None else interval_labels(found)
    # One scalar subquery yields all edges, attached as a column once so the
    # bin expression below reads a plain column.
    staged = df.withColumn(_EDGES, limits.scalar())
    edges = F.col(_EDGES)
    # Edges never decrease, so the right-closed bin holding x is the number
    # of edges below x, less one.
    index = F.size(F.filter(edges, lambda e: e < x)) - 1
    inside = (x > edges.getItem(0)) & (x <= edges.getItem(bins))
    value = index if labels is False else F.element_at(F.array(*[F.lit(v) for v in labels]), index + 1)
    out = out or f"{column}_bin"
    return staged.withColumn(out, F.when(inside, value)).drop(_EDGES)


class FeatureExtractor(ABC):
    """A user hook turning race and horse tables into one feature table.

    Subclasses implement :meth:`extract`; :meth:`save` and :meth:`load` keep
    named feature tables in a :class:`~paddock.sources.storage.TableStore`.
    Apply an extractor with ``races.transform(lambda r: ex.extract(r, horses))``
    or call it directly.
    """

    def __init__(self, store: TableStore):
        self.store = store

    @abstractmethod
    def extract(self, race_data: DataFrame, horse_data: DataFrame) -> DataFrame:
        """Build the feature table."""

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` under ``name``, replacing older tables; returns it read back."""
        return self.store.save(df, f"features/{name}")

    def load(self, name: str) -> DataFrame | None:
        """The table stored under ``name``, or None when nothing is stored."""
        return self.store.read(f"features/{name}")
