"""Exact search for the rows of highest inner product, by the threshold algorithm.

Every block of candidates is kept as one list per dimension, sorted by that
component. A query reads its lists from their favourable ends, scores all rows
met so far, and stops when no row still unseen could enter its k best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.frames import column, cut_lineage

#: Candidates per block, and queries that meet a block together.
BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096
#: Rows of every list that a query reads first; later looks read several times as many.
FIRST_DEPTH = 32
GROWTH = 4


def quantized(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null unless all components are finite numbers."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= kth)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def exact_type(rows: DataFrame) -> str:
    """The smallest number type in which all inner products of the rows' vectors are exact."""
    largest = F.greatest(F.array_max("vector").cast("double"), -F.array_min("vector").cast("double"))
    dims, component = rows.agg(F.max(F.size("vector")), F.max(largest)).first()
    highest = (dims or 0) * (component or 0.0) ** 2
    return "float" if highest <= 2**24 else "double" if highest <= 2**53 else "bigint"


class SortedLists:
    """A block of candidate vectors with one sorted list of rows per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids and scores of the k best rows, or None if the lists don't end the search early."""
        rows, used = len(self.ids), np.flatnonzero(query)
        up = query[used] > 0
        depth = FIRST_DEPTH
        while depth * len(used) < rows:
            # From the top where the query is positive, from the bottom where it is negative.
            met = np.unique(
                np.concatenate([self.order[-depth:, used[up]].ravel(), self.order[:depth, used[~up]].ravel()])
            )
            met = met[self.ids[met] != own]
            scores = self.vectors[met] @ query
            edge = np.where(up, self.order[-depth, used], self.order[depth - 1, used])
            bound = self.vectors[edge, used] @ query[used]
            top = best(scores, self.ids[met], k)
            if len(top) == k and scores[top[-1]] > bound:
                return self.ids[met[top]], scores[top]
            depth *= GROWTH
        return None

    def search_all(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Results of many queries; those that met most rows are scored against the whole block together."""
        for start in range(0, len(queries), 256):
            some = queries[start : start + 256]
            found = [self.search(q, o, k) for q, o in zip(some, own[start : start + 256])]
            rest = [i for i, f in enumerate(found) if f is None]
            for i, scores in zip(rest, some[rest] @ self.vectors.T if rest else ()):
                others = np.flatnonzero(self.ids != own[start + i])
                top = others[best(scores[others], self.ids[others], k)]
                found[i] = self.ids[top], scores[top]
            yield from found


def blocks(rows: DataFrame, number: str, size: int) -> DataFrame:
    """Pack rows (id, vector) into blocks of about size rows and equal dimensions."""
    total = rows.count()
    count = max(1, -(-total // size))
    dealt = rows.withColumn(number, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
    packed = dealt.groupBy(number, F.size("vector").alias("dims")).agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
    return packed.select(number, "dims", F.col("rows.id").alias("ids"), F.flatten("rows.vector").alias("values"))


def search(
    vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20, scale: int = 64
) -> DataFrame:
    """The k rows of highest integer inner product for every query row, itself left out.

    Components are turned into floor(scale * x). Vectors that are null, empty
    or hold null or non-finite components take no part; only vectors of equal
    length are compared. Returns query_id, rank (from 1), the key and score.
    Ties go to the smaller key. Scores are exact as far as they fit in 64 bits.
    """
    rows = cut_lineage(
        vectors.select(
            column(key).alias("id"), quantized(column(vector), scale).alias("vector"), is_query.alias("asks")
        ).where("vector is not null and id is not null")
    )
    rows = rows.withColumn("vector", F.col("vector").cast(f"array<{exact_type(rows)}>"))
    queries = blocks(rows.where("asks").select("id", "vector"), "part", QUERY_ROWS)
    candidates = blocks(rows.select("id", "vector"), "block", BLOCK_ROWS)
    asked = queries.select("part", "dims", F.col("ids").alias("query_ids"), F.col("values").alias("query_values"))
    # Every block of candidates meets every block of queries of its dimensions.
    parts = asked.groupBy("dims").agg(F.collect_set("part").alias("parts"))
    met = candidates.join(parts, "dims").withColumn("part", F.explode("parts")).join(asked, ["dims", "part"])
    inputs = met.select("dims", "ids", "values", "query_ids", "query_values").repartition("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                dims = batch.column(0)[i].as_py()
                ids, values, own, asking = (batch.column(c)[i].values.to_numpy() for c in range(1, 5))
                lists = SortedLists(ids, values.reshape(-1, dims))
                found = list(lists.search_all(asking.reshape(-1, dims), own, k))
                counts = [len(f[0]) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(own, counts)),
                        pa.array(np.concatenate([f[0] for f in found])),
                        pa.array(np.concatenate([f[1] for f in found]).astype(np.int64)),
                    ],
                    names=["query_id", key, "score"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    found = inputs.mapInArrow(run, f"query_id {kind}, `{key}` {kind}, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), column(key))
    return (
        found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
    )
