"""Current versions: the latest delivered record of every key.

The feed re-delivers records (cards before a race, results after it, later
corrections, and exact repeats). Rows with the same key and ``received_at``
are identical, so keeping one row with the greatest ``received_at`` per key
gives the current table whatever the row order or file layout.

The plan is a ``row_number`` window filtered to 1. Spark turns that into a
partial per-partition top-1 before the shuffle and a final top-1 after it,
so a key delivered a million times moves one row per input partition, not a
million rows, and a hot key cannot swamp one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.schemas import FEED_KEYS

_RANK = "__version_rank"
#: Whole records that a task sorts at most, on average, while ranges are few: about 1 KB of memory each.
TASK_RECORDS = 250_000
#: Most whole records that a task sorts where fewer would make too many ranges to be written directly.
MOST_RECORDS = 1_000_000
#: Fewest records that are worth a task of their own.
LEAST_RECORDS = 50_000


def latest_per_key(df: DataFrame, key: list[str], order: str | Column = "received_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value."""
    order_col = F.col(order) if isinstance(order, str) else order
    w = Window.partitionBy(*key).orderBy(order_col.desc_nulls_last())
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def current_table(df: DataFrame, table: str) -> DataFrame:
    """Current versions of a feed table, all columns unchanged."""
    return latest_per_key(df, FEED_KEYS[table])


def current_in_order(
    df: DataFrame, table: str, records: int | None = None, folder: str | None = None
) -> DataFrame:
    """Current versions in ranges of the key, for a table that is stored with all its columns.

    Whole records move once and are sorted only in the small ranges they end
    up in. Sorting them before the move as well, as :func:`current_table` does,
    would spill most of them to disk. All versions of one key meet in one task.

    The number of ranges follows the number of ``records`` (counted when not
    given), so a large table has more tasks, not larger ones that spill. Up to
    ``spark.shuffle.sort.bypassMergeThreshold`` ranges are written directly; with
    more, Spark first sorts what each task reads by range, and whole records
    spill then. So tasks grow to :data:`MOST_RECORDS` before there are more ranges.

    ``folder`` names a column that follows from the key and tells in which
    folder a row will be stored. It then leads the order, so that the rows of
    one folder come together and need no second sort when they are written.
    """
    records = df.count() if records is None else records
    context = df.sparkSession.sparkContext
    direct = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    ranges = max(
        2,
        min(direct, -(-records // TASK_RECORDS)),
        -(-records // MOST_RECORDS),
        min(context.defaultParallelism, records // LEAST_RECORDS),
    )
    key = [*([folder] if folder else []), *FEED_KEYS[table]]
    return latest_per_key(df.repartitionByRange(ranges, *key), key)


def current_where(df: DataFrame, table: str, condition: Column) -> DataFrame:
    """Current rows of ``table`` that satisfy ``condition``.

    For a condition on a non-key column (a jockey, say) a correction may
    move a key in or out, so the test must apply to the current version.
    Only keys with at least one matching version can pass, so the versions
    of those keys alone are ranked: the small key set is found first and
    semi-joined back, and the full table is never shuffled.
    """
    key = FEED_KEYS[table]
    candidates = df.where(condition).select(*key).distinct()
    return current_table(df.join(candidates, key, "left_semi"), table).where(condition)
