"""Strength ratings against a solution by full matrices, and by hand."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from paddock.operators import ratings
from paddock.operators.ratings import strength_ratings

SCHEMA = "kaisai_nen string, kaisai_tsukihi string, keibajo_code string, race_bango string, ketto_toroku_bango string, kakutei_chakujun string"


def solved(finishes: dict[tuple, list[tuple[str, int]]]) -> dict[str, tuple[int, int, float]]:
    """Duels, duels won and strength of every horse, by Newton's method over all duels."""
    number = {h: i for i, h in enumerate(sorted({h for race in finishes.values() for h, _ in race}))}
    duels = [
        (number[a], number[b]) if x < y else (number[b], number[a])
        for race in finishes.values() for (a, x), (b, y) in combinations(race, 2) if x != y
    ]
    won, lost = (np.array([d[i] for d in duels], int) for i in (0, 1))
    r = np.zeros(len(number))
    for _ in range(50):
        miss = 1 / (1 + np.exp(r[won] - r[lost]))
        slope, curve, weight = -r, np.eye(len(r)), miss * (1 - miss)
        for side, other, sign in ((won, lost, 1), (lost, won, -1)):
            np.add.at(slope, side, sign * miss)
            np.add.at(curve, (side, side), weight)
            np.add.at(curve, (side, other), -weight)
        r = r + np.linalg.solve(curve, slope)
    wins, losses = (np.bincount(x, minlength=len(r)) for x in (won, lost))
    return {h: (wins[i] + losses[i], wins[i], math.exp(r[i])) for h, i in number.items()}


def compare(rows, expected) -> None:
    found = {r.ketto_toroku_bango: r for r in rows}
    assert found.keys() == expected.keys() and len(rows) == len(found)
    for horse, (duels, won, strength) in expected.items():
        assert (found[horse].duels, found[horse].duels_won) == (duels, won)
        assert found[horse].strength == pytest.approx(strength, rel=0.01)


def test_dead_heats_lone_runners_and_invalid_finishes(spark, store):
    races = {("2020", "0101", "01", "01"): [("a", 1), ("b", 2), ("c", 2)], ("2020", "0101", "01", "02"): [("d", 1)]}
    races |= {("2020", "02", "01", f"{i:02}"): [("a", 1), ("e", 2)] for i in range(40)}
    rows = [(*race, horse, f"{finish:02}") for race, runners in races.items() for horse, finish in runners]
    rows += [("2020", "0101", "01", "01", "x", finish) for finish in ("00", "99", None, " 1")]
    found = strength_ratings(spark.createDataFrame(rows, SCHEMA), store.stage).collect()
    compare(found, solved(races))
    assert {r.ketto_toroku_bango: r.strength for r in found}["d"] == 1


def test_horses_and_races_in_many_blocks(spark, store, monkeypatch):
    monkeypatch.setattr(ratings, "BLOCK_RUNS", 60)
    draw = np.random.default_rng(1)
    races = {
        ("2020", "0101", "01", f"{i:02}"): [(f"h{h:02}", place) for place, h in enumerate(draw.permutation(40)[: 2 + i % 9], 1)]
        for i in range(50)
    }
    rows = [(*race, horse, f"{finish:02}") for race, runners in races.items() for horse, finish in runners]
    compare(strength_ratings(spark.createDataFrame(rows, SCHEMA), store.stage).collect(), solved(races))


def test_no_starts(spark, store):
    assert strength_ratings(spark.createDataFrame([], SCHEMA), store.stage).count() == 0
