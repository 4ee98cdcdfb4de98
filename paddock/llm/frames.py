"""Helpers shared by the text operators: apply a function to whole texts, cut lineage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Bytes of text that one call of a text function works on; a longer text comes alone.
CHUNK_BYTES = 4_000_000
#: Characters of one text that are worked on together where a text can be taken in parts.
PART_CHARACTERS = 500_000


def column(name: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def chunks(batch: pa.RecordBatch, texts: int, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about size bytes of text in column number texts."""
    sizes = pc.fill_null(pc.binary_length(batch.column(texts)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def text_parts(text: str) -> Iterator[str]:
    """A text in parts of at most PART_CHARACTERS, cut behind a space where there is one."""
    start = 0
    while len(text) - start > PART_CHARACTERS:
        stop = text.rfind(" ", start, start + PART_CHARACTERS) + 1 or start + PART_CHARACTERS
        yield text[start:stop]
        start = stop
    yield text[start:]


def part_groups(texts: Sequence[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """The parts of many texts in groups of about PART_CHARACTERS, with the number of each part's text."""
    owners, group, size = [], [], 0
    for number, text in enumerate(texts):
        for part in text_parts(text or ""):
            owners.append(number)
            group.append(part)
            size += len(part)
            if size >= PART_CHARACTERS:
                yield owners, group
                owners, group, size = [], [], 0
    if group:
        yield owners, group


def annotate(
    docs: DataFrame,
    text: str,
    function: Callable[[pa.Array], Sequence],
    fields: Sequence[T.StructField],
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Append what a function computes from each text.

    function takes an Arrow array of texts (nulls included) and returns one
    array or list per field, in the order of the texts. The result has the
    carried input columns (default: all) in the struct column `row`, so their
    names can't clash with those of the fields.
    """
    carried = F.struct(*[column(c).alias(c) for c in (docs.columns if carry is None else carry)])
    rows = docs.select(carried.alias("row"), column(text).cast("string").alias("text"))
    schema = T.StructType([rows.schema["row"], *fields])
    kinds = [to_arrow_type(f.dataType) for f in fields]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, 1):
                found = function(part.column(1))
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(found, kinds)]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names=names)

    return rows.mapInArrow(run, schema)


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """At most limit rows, picked by a hash of all their values; all rows if there are no more."""
    share = limit / max(rows.count(), 1)
    if share >= 1:
        return rows
    return rows.where(F.pmod(F.xxhash64(*map(column, rows.columns)), F.lit(1 << 40)) < int(share * (1 << 40))).limit(limit)


def with_once(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Append a column that is computed once per row, however often it is used.

    Spark may copy an expression to each place that uses its column, even into
    a function that runs per array element. It copies nothing across an explode.
    """
    return frame.select("*", F.explode(F.array(value)).alias(name))


def cut_lineage(frame: DataFrame, by: str | None = None, compression: str = "snappy") -> DataFrame:
    """Write the frame to a new folder on shared storage and read it from there.

    The folder lies under the one named in spark.checkpoint.dir, or under the
    SQL warehouse in a session without that setting. Rows of each value of the
    column `by` get a folder of their own, so that a filter on it reads no others.
    Keys and ids take up less room with the compression zstd.
    """
    spark = frame.sparkSession
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{shared.rstrip('/')}/stage-{uuid.uuid4().hex}"
    # With room for many distinct values, repeated 64-bit keys take few bytes.
    writer = frame.write.option("parquet.dictionary.page.size", 8 << 20).option("compression", compression)
    (writer.partitionBy(by) if by else writer).parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
