"""One scale for all horses, from who beat whom.

Two horses with valid, different finishes in one race are a duel. Each horse
gets a rating r; it beats another with the chance 1 / (1 + exp(r_other - r)).
The ratings make the duels likeliest, less half the sum of their squares, which
makes them unique. They are found by conjugate gradients.

Horses and races are dealt into blocks of bounded size. In each pass a block of
horses sends every block of races the ratings of its runners, and gets back
what their duels add up to. Both are plain arrays in an agreed order, so ids
and finishes of the runs are not looked up again, and no task holds all horses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import columns as C
from paddock.sources.schemas import HORSE_ID, RACE_KEY

#: Largest slope left at the end. No rating is farther from its true value than
#: that, as every row of the curvature matrix sums to 1 and only its diagonal is positive.
SLOPE = 0.008
PASSES = 500
#: Runs in a block of horses or races, on average.
BLOCK_RUNS = 400_000
#: Pairs of runners that are compared at once.
PAIRS = 1_000_000

#: What a block of races learns of a run, and what it answers: slope of the duels'
#: likelihood, its change along the direction, and its change with the own rating.
RUNNER = np.dtype([("race", "<i4"), ("finish", "<i4"), ("r", "<f4"), ("d", "<f4")])
ANSWER = np.dtype([("slope", "<f4"), ("change", "<f4"), ("curve", "<f4")])
STATE = ["r", "d", "g", "h", "w"]


def runs_with_duels(starts: DataFrame) -> DataFrame:
    """Every valid finish of the current starts, with its duels in the race and those it won."""
    valid = starts.where(C.valid_finish()).select(*RACE_KEY, HORSE_ID, C.finish_number().alias("finish"))
    race = Window.partitionBy(*RACE_KEY)
    one = F.count(F.lit(1))
    equal = one.over(Window.partitionBy(*RACE_KEY, "finish"))
    not_behind = one.over(race.orderBy("finish").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return valid.select("*", (one.over(race) - equal).alias("duels"), (one.over(race) - not_behind).alias("won"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _batch(**columns) -> pa.RecordBatch:
    types = {bytes: pa.binary(), float: pa.float64(), int: pa.int32()}
    return pa.RecordBatch.from_pydict({k: pa.array(v, types[type(v[0])]) for k, v in columns.items()})


def _layout(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each block of horses as arrays, in the order of the blocks of races."""
    for batch in batches:
        for i in range(batch.num_rows):
            races, race, finish, horse = (c.to_numpy() for c in batch.column(1).slice(i, 1).flatten().flatten())
            order = np.lexsort((race, races))
            arrays = {"races": races, "race": race, "finish": finish, "horse": horse}
            yield _batch(block=[batch.column(0)[i].as_py()], **{k: [v[order].astype("<i4").tobytes()] for k, v in arrays.items()})


def _array(row: dict, name: str, kind: str = "<i4") -> np.ndarray:
    return np.frombuffer(row[name], kind)


def _send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each block of horses tells the blocks of races that its horses ran in."""
    for row in _rows(batches):
        horse = _array(row, "horse")
        runners = np.empty(len(horse), RUNNER)
        runners["race"], runners["finish"] = _array(row, "race"), _array(row, "finish")
        runners["r"], runners["d"] = (_array(row, c, "<f8")[horse] for c in "rd")
        races, first = np.unique(_array(row, "races"), return_index=True)
        parts = [part.tobytes() for part in np.split(runners, first[1:])]
        yield _batch(races=races.tolist(), block=[row["block"]] * len(parts), runners=parts)


def _compared(runners: np.ndarray) -> np.ndarray:
    """The answer for every runner, from the duels with the others of its race."""
    order = np.argsort(runners["race"], kind="stable")
    first = np.flatnonzero(np.diff(runners["race"][order], prepend=-1))
    sizes = np.diff(first, append=len(order))
    answers = np.zeros(len(runners), ANSWER)
    for size in np.unique(sizes):
        fields = first[sizes == size]
        for some in np.array_split(fields, -(-len(fields) * size * size // PAIRS)):
            at = order[some[:, None] + np.arange(size)]
            finish, r, d = (runners[c][at] for c in ("finish", "r", "d"))
            ahead = finish[:, :, None] < finish[:, None, :]
            duel = finish[:, :, None] != finish[:, None, :]
            chance = 1 / (1 + np.exp(np.clip(r[:, None, :] - r[:, :, None], -80, 80)))
            curve = duel * chance * (1 - chance)
            answers["slope"][at] = (ahead - duel * chance).sum(axis=2)
            answers["change"][at] = (curve * (d[:, :, None] - d[:, None, :])).sum(axis=2)
            answers["curve"][at] = curve.sum(axis=2)
    return answers


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        parts = [np.frombuffer(p["runners"], RUNNER) for p in row["parts"]]
        answers = np.split(_compared(np.concatenate(parts)), np.cumsum([len(p) for p in parts])[:-1])
        yield _batch(block=[p["block"] for p in row["parts"]], races=[row["races"]] * len(parts), answers=[a.tobytes() for a in answers])


def _receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slope g of every horse, its change h along d and w with the own rating, and their sums in the block."""
    for row in _rows(batches):
        horse, r, d = _array(row, "horse"), _array(row, "r", "<f8"), _array(row, "d", "<f8")
        found = np.frombuffer(b"".join(p["answers"] for p in sorted(row["parts"], key=lambda p: p["races"])), ANSWER)
        slope, change, curve = (np.bincount(horse, found[c], len(r)) for c in ANSWER.names)
        g, h, w = slope - r, change + d, curve + 1
        sums = {"top": np.abs(g).max(), "gd": g @ d, "hd": h @ d, "gg": g @ (g / w), "gh": g @ (h / w), "hh": h @ (h / w)}
        yield _batch(block=[row["block"]], **{k: [v.tobytes()] for k, v in zip(STATE, (r, d, g, h, w))}, **{k: [float(v)] for k, v in sums.items()})


def _moved(step: float, kept: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Ratings after a step along the direction, and the next direction."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            r, d, g, h, w = (_array(row, c, "<f8") for c in STATE)
            yield _batch(block=[row["block"]], r=[(r + step * d).tobytes()], d=[((g - step * h) / w + kept * d).tobytes()])

    return run


def _first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal ratings, and a direction by the share of duels won."""
    for batch in batches:
        for i in range(batch.num_rows):
            horse, duels, won = (c.to_numpy() for c in batch.column(1).slice(i, 1).flatten().flatten())
            d = np.zeros(len(horse))
            d[horse] = (won - duels / 2) / (1 + duels / 4)
            yield _batch(block=[batch.column(0)[i].as_py()], r=[np.zeros(len(d)).tobytes()], d=[d.tobytes()])


def _ratings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        r = _array(row, "r", "<f8")
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(r), row["block"], "i4")), pa.array(np.arange(len(r), dtype="i4")), pa.array(r)], names=["block", "horse", "r"])


def strength_ratings(starts: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per horse with a valid finish: duels, duels_won, and strength = exp(r).

    A horse without duels has strength 1. ``stage`` stores an intermediate
    table, so a lost executor costs one pass.
    """
    runs = stage(runs_with_duels(starts))
    blocks = 1 + runs.count() // BLOCK_RUNS
    block_of = lambda *key: F.pmod(F.xxhash64(*key), F.lit(blocks)).cast("int")
    horses = runs.groupBy(HORSE_ID).agg(F.sum("duels").alias("duels"), F.sum("won").alias("duels_won")).withColumn("block", block_of(HORSE_ID))
    horses = stage(horses.withColumn("horse", F.row_number().over(Window.partitionBy("block").orderBy(HORSE_ID)) - 1))
    races = runs.select(HORSE_ID, "finish", block_of(*RACE_KEY).alias("races"), *RACE_KEY)
    races = races.withColumn("race", F.dense_rank().over(Window.partitionBy("races").orderBy(*RACE_KEY)))
    numbered = races.select(HORSE_ID, "races", "race", "finish").join(horses.select(HORSE_ID, "block", "horse"), HORSE_ID)
    packed = numbered.groupBy("block").agg(F.collect_list(F.struct("races", "race", "finish", "horse")))
    layout = stage(packed.mapInArrow(_layout, "block int, races binary, race binary, finish binary, horse binary"))
    # Kept where the messages of its block arrive, so that it is not moved in every pass.
    layout = layout.repartition(blocks, "block").persist()
    state = stage(horses.groupBy("block").agg(F.collect_list(F.struct("horse", "duels", "duels_won"))).mapInArrow(_first, "block int, r binary, d binary"))
    sums = ["top", "gd", "hd", "gg", "gh", "hh"]
    met_schema = ", ".join(["block int", *[f"{c} binary" for c in STATE], *[f"{c} double" for c in sums]])
    try:
        for _ in range(PASSES):
            sent = layout.join(state, "block").mapInArrow(_send, "races int, block int, runners binary")
            sent = sent.repartition(blocks, "races").groupBy("races").agg(F.collect_list(F.struct("block", "runners")).alias("parts"))
            answers = sent.mapInArrow(_answer, "block int, races int, answers binary").repartition(blocks, "block")
            answers = answers.groupBy("block").agg(F.collect_list(F.struct("races", "answers")).alias("parts"))
            met = stage(layout.select("block", "horse").join(state, "block").join(answers, "block").mapInArrow(_receive, met_schema))
            total = met.agg(F.max("top").alias("top"), *[F.sum(c).alias(c) for c in sums[1:]]).first()
            if total.top is None or total.top <= SLOPE:
                rated = met.select("block", "r").mapInArrow(_ratings, "block int, horse int, r double")
                strength = F.exp(F.coalesce("r", F.lit(0.0))).alias("strength")
                return horses.join(rated, ["block", "horse"], "left").select(HORSE_ID, "duels", "duels_won", strength)
            step = total.gd / total.hd
            left = total.gg - 2 * step * total.gh + step * step * total.hh
            state = met.select("block", *STATE).mapInArrow(_moved(step, left / total.gg), "block int, r binary, d binary")
    finally:
        layout.unpersist()
    raise RuntimeError(f"ratings did not settle within {PASSES} passes")
