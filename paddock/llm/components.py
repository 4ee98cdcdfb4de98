"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.frames import cut_lineage

#: Rows that one task handles; small graphs use few tasks and leave few files.
TASK_ROWS = 500_000


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as rows (node, component).

    links has the columns a and b. In every round a node takes the smallest
    label among its neighbours and then the label of that label, so the
    distance covered doubles.
    """
    tasks = links.count() // TASK_ROWS + 1
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(tasks)
    both = cut_lineage(both.distinct().coalesce(tasks))
    lowest = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component"))
    labels = cut_lineage(lowest.coalesce(tasks))
    while True:
        near = both.join(labels, both.b == labels.node).coalesce(tasks).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near.coalesce(tasks), labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("mid")
        )
        jump = labels.select(F.col("node").alias("mid"), F.col("component").alias("far"))
        new = lower.coalesce(tasks).join(jump, "mid").select("node", "old", F.least("mid", "far").alias("component"))
        new = cut_lineage(new.coalesce(tasks))
        labels = new.select("node", "component")
        if new.where("old <> component").isEmpty():
            return labels
