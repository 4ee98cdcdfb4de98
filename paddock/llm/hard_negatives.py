"""Hard negatives for contrastive training, mined exactly by the threshold algorithm.

An anchor's positives are its nearest rows of the same label. Its hard
negatives are rows of other labels that score nearly as high as a positive,
but not so high that they are likely mislabelled: their scores lie in a window
below that of the positive.

Candidates lie in blocks, each with one list of rows per dimension, sorted by
that component. An anchor reads the lists from the ends that its own signs
favour and scores every row it meets. The components where it stands in the
lists bound the score of all rows not met yet (the threshold). It stops once
the threshold is below the last row wanted in every one of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from paddock.llm.frames import column, cut_lineage
from paddock.llm.top_k import best, exact_type, quantized

#: Candidates per block, and anchors that meet a block together.
BLOCK_ROWS = 16_384
ANCHOR_ROWS = 2_048
#: Rows of every list that an anchor reads first; later looks read several times as many.
FIRST_DEPTH = 32
GROWTH = 4
#: Anchors whose scores are held at once when they meet a whole block.
TOGETHER = 128


class LabelledBlock:
    """Candidate vectors with their labels and one sorted list of rows per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.longest = np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max())

    def thresholds(self, anchors: np.ndarray, depth: int) -> np.ndarray:
        """The highest score that a row can have which no anchor's list shows down to this depth."""
        dims = np.arange(anchors.shape[1])
        high, low = self.vectors[self.order[-depth], dims], self.vectors[self.order[depth - 1], dims]
        return np.maximum(anchors, 0) @ high + np.minimum(anchors, 0) @ low

    def met(self, anchor: np.ndarray, depth: int) -> np.ndarray:
        """Rows in the first places of the anchor's lists."""
        up = anchor > 0
        return np.unique(np.concatenate([self.order[-depth:, up].ravel(), self.order[:depth, ~up].ravel()]))

    def windows(
        self, rows: np.ndarray | slice, scores: np.ndarray, own: int, label: int, bounds: np.ndarray, same: bool, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the first k of some rows in every window, by score, then by id."""
        ids = self.ids[rows]
        usable = ((self.labels[rows] == label) == same) & (ids != own)
        ids, scores = ids[usable], scores[usable]
        found = []
        for low, high in bounds:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            top = inside[best(scores[inside], ids[inside], k)]
            found.append((ids[top], scores[top]))
        return found

    def search(
        self, anchors: np.ndarray, own: np.ndarray, labels: np.ndarray, bounds: np.ndarray, same: bool, k: int
    ) -> list[list[tuple[np.ndarray, np.ndarray]]]:
        """The first k rows in every window (anchor, window, low and high) of every anchor."""
        found: list = [None] * len(anchors)
        open_ = np.arange(len(anchors))
        reach = np.sqrt((anchors.astype(float) ** 2).sum(axis=1)) * self.longest
        depth = FIRST_DEPTH
        while len(open_) and depth * anchors.shape[1] < len(self.ids):
            limits = self.thresholds(anchors[open_], depth)
            # No row scores above `reach`, so a threshold above it can't end a search.
            for i, limit in zip(open_[limits < reach[open_]], limits[limits < reach[open_]]):
                rows = self.met(anchors[i], depth)
                tops = self.windows(rows, self.vectors[rows] @ anchors[i], own[i], labels[i], bounds[i], same, k)
                ends = [scores[-1] if len(scores) == k else low for (_, scores), (low, _) in zip(tops, bounds[i])]
                if all(limit < end for end in ends):
                    found[i] = tops
            open_ = np.array([i for i in open_ if found[i] is None], int)
            depth *= GROWTH
        # Further down, the lists have shown every row of the block.
        for start in range(0, len(open_), TOGETHER):
            some = open_[start : start + TOGETHER]
            for i, scores in zip(some, anchors[some] @ self.vectors.T):
                found[i] = self.windows(slice(None), scores, own[i], labels[i], bounds[i], same, k)
        return found


def packed(rows: DataFrame, number: str, size: int, columns: list[str]) -> DataFrame:
    """Pack rows into blocks of about size rows whose vectors have equal dimensions."""
    count = max(1, -(-rows.count() // size))
    dealt = rows.withColumn(number, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
    groups = dealt.groupBy(F.size("vector").alias("dims"), number).agg(F.collect_list(F.struct(*columns, "vector")).alias("rows"))
    return groups.select("dims", number, *[F.col(f"rows.{c}").alias(f"{number}_{c}") for c in columns],
                         F.flatten("rows.vector").alias(f"{number}_vector"))


def first_in_windows(candidates: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """The first k rows in every window of every anchor, of its own label or of all others.

    candidates come from :func:`packed`. anchors have id, label, vector and
    windows, an array of (low, high), equally long for all. Returns anchor,
    window (its place in the array), id, score and rank.
    """
    asked = packed(anchors, "part", ANCHOR_ROWS, ["id", "label", "windows"])
    # Every block of candidates meets every block of anchors of its dimensions, each pair on its own.
    parts = asked.groupBy("dims").agg(F.collect_set("part").alias("parts"))
    pairs = candidates.join(parts, "dims").withColumn("part", F.explode("parts")).join(asked, ["dims", "part"])
    bounds = F.flatten(F.transform(F.flatten("part_windows"), lambda w: F.array(w["low"], w["high"])))
    kind = anchors.schema["id"].dataType
    inputs = pairs.repartition("block", "part").select(
        "dims", "block_id", "block_label", "block_vector", "part_id", "part_label", "part_vector", bounds.alias("bounds")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                dims = batch.column(0)[i].as_py()
                ids, labels, values, own, own_labels, asking, limits = (
                    batch.column(c)[i].values.to_numpy() for c in range(1, 8)
                )
                block = LabelledBlock(ids, labels, values.reshape(-1, dims))
                limits = limits.reshape(len(own), -1, 2)
                found = block.search(asking.reshape(-1, dims), own, own_labels, limits, same, k)
                tops = [top for windows in found for top in windows]
                sizes = [len(top[0]) for top in tops]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(np.repeat(own, limits.shape[1]), sizes)),
                        pa.array(np.repeat(np.tile(np.arange(limits.shape[1], dtype=np.int32), len(own)), sizes)),
                        pa.array(np.concatenate([top[0] for top in tops]).astype(own.dtype)),
                        pa.array(np.concatenate([top[1] for top in tops]).astype(np.int64)),
                    ],
                    names=["anchor", "window", "id", "score"],
                )

    found = inputs.mapInArrow(run, f"anchor {kind.simpleString()}, window int, id {kind.simpleString()}, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """The hardest negatives for every anchor and each of its nearest positives.

    A score is the inner product of floor(scale * x) over the components. The
    positives are the anchor's first rows of the same label; for each of them
    the negatives are the first rows of other labels whose score lies between
    the two percentages of the positive's. Higher scores come first, ties go
    to the smaller key. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.

    Rows with a null key or label, or a vector that is null, empty or holds
    null or non-finite components, take no part; only vectors of equal length
    are compared. Exact repeats of a row count once. An anchor without
    positives, or a positive without negatives in its window, has no rows.
    """
    group = column(label) if isinstance(vectors.schema[label].dataType, IntegralType) else F.xxhash64(column(label))
    rows = vectors.where(column(label).isNotNull()).select(
        column(key).alias("id"), group.cast("long").alias("label"), quantized(column(vector), scale).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )
    rows = cut_lineage(rows.where("vector is not null and id is not null").distinct())
    rows = rows.withColumn("vector", F.col("vector").cast(f"array<{exact_type(rows)}>"))
    candidates = cut_lineage(packed(rows, "block", BLOCK_ROWS, ["id", "label"]))
    anchors = rows.where("asks").drop("asks")

    everything = F.struct(F.lit(-(2**63)).alias("low"), F.lit(2**63 - 1).alias("high"))
    near = cut_lineage(first_in_windows(candidates, anchors.withColumn("windows", F.array(everything)), True, positives))
    ranked = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("near"))
    # Scores are whole, so a window runs from the lower percentage rounded up to the higher one rounded down.
    least, most = (f"{percent} * near[i].score" for percent in window)
    windows = F.expr(
        f"transform(sequence(0, {positives} - 1), i -> if(i < size(near),"
        f" struct(({least} + pmod(-{least}, 100)) div 100 as low, ({most} - pmod({most}, 100)) div 100 as high),"
        f" struct({2**63 - 1} as low, -{2**63 - 1} as high)))"
    )
    asking = anchors.join(ranked, F.col("id") == F.col("anchor")).select("id", "label", "vector", windows.alias("windows"))
    far = first_in_windows(candidates, asking, False, negatives)
    positive = near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"),
                           F.col("score").alias("positive_score"))
    return far.join(positive, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
