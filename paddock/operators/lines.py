"""Descent: founders of male lines and the results of their offspring."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import columns as C
from paddock.sources.schemas import HORSE_ID, STALLION_ID


def founders(parents: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The last known ancestor of every id: (id, founder_id), NULL where the path runs into a circle.

    ``parents`` has one row per id with its ``parent`` (NULL, blank or unknown
    ids end the path). Pointer doubling: in every round each open path takes
    over the pointer of the ancestor it has reached, so the rounds grow with
    the logarithm of the longest line. ``stage`` stores a round's result.
    """
    known = parents.select(F.col("id").alias("parent"))
    linked = parents.where(F.trim("parent") != "").join(known, "parent", "left_semi").select("id", F.col("parent").alias("up"))
    paths = parents.select("id").join(linked, "id", "left")
    paths = stage(paths.select("id", "up", F.when(F.col("up").isNull(), F.col("id")).alias("founder_id")))
    left = paths.where("founder_id is null").count()
    while left:
        reached = paths.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("founder_id").alias("_founder"))
        moved = paths.where("founder_id is null").join(reached, "up").select("id", F.col("_up").alias("up"), F.col("_founder").alias("founder_id"))
        paths = stage(paths.where("founder_id is not null").unionByName(moved))
        before, left = left, paths.where("founder_id is null").count()
        # Every line has a path of each length up to its longest, so only circles can leave a round without success.
        if left == before:
            break
    return paths.select("id", "founder_id")


def sire_line_stats(
    stallions: DataFrame, horses: DataFrame, starts: DataFrame, stage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Stallions, runners, starts and wins per male line, named by its founder.

    Valid finishes of horses whose sire is a stallion of the line count.
    Stallions whose line runs into a circle share the founder NULL.
    """
    register = stallions.select(
        F.col(STALLION_ID).alias("id"), F.col("hanshoku_toroku_bango_chichi").alias("parent"), C.trim_spaces("bamei").alias("name")
    )
    lines = founders(register.select("id", "parent"), stage)
    # One row per horse before any join, so a line's distinct runners are a plain count.
    runs = starts.where(C.valid_finish()).groupBy(HORSE_ID).agg(
        F.count(F.lit(1)).alias("starts"), F.count_if(C.finish_number() == 1).alias("wins")
    )
    sires = horses.select(HORSE_ID, F.col("ketto_joho_01a").alias("id"))
    runners = runs.join(sires, HORSE_ID).join(lines, "id").select("founder_id", F.lit(0).alias("stallions"), F.lit(1).alias("horses"), "starts", "wins")
    members = lines.select("founder_id", F.lit(1).alias("stallions"), *[F.lit(0).alias(c) for c in ("horses", "starts", "wins")])
    sums = members.unionByName(runners).groupBy("founder_id").agg(*[F.sum(c).alias(c) for c in ("stallions", "horses", "starts", "wins")])
    names = register.select(F.col("id").alias("founder_id"), F.col("name").alias("founder_name"))
    return sums.join(names, "founder_id", "left").select(
        "founder_id", "founder_name", "stallions", "horses", "starts", "wins",
        F.coalesce(C.percent(F.col("wins"), F.col("starts")), F.lit(0.0)).alias("win_rate"),
    )


def ancestor_lines(parents: DataFrame, starts: DataFrame, steps: int) -> DataFrame:
    """Every line that climbs from an id to one of its ancestors: (id, line), itself first.

    ``parents`` has one row per id and known ``parent``. A line has up to
    ``steps`` members and never the same one twice.
    """
    level = starts.select("id", F.array("id").alias("line"))
    lines = level
    for _ in range(steps - 1):
        up = parents.select(F.col("id").alias("_last"), "parent")
        level = level.withColumn("_last", F.element_at("line", -1)).join(up, "_last")
        level = level.where(~F.array_contains("line", F.col("parent"))).select("id", F.array_append("line", F.col("parent")).alias("line"))
        lines = lines.unionByName(level)
    return lines


def inbreeding(
    horses: DataFrame, stallions: DataFrame, stage: Callable[[DataFrame], DataFrame], generations: int = 5
) -> DataFrame:
    """Inbreeding coefficient and common ancestors of every horse.

    Each pair of lines that meets in an ancestor only, one through the sire in
    a steps and one through the dam in b steps, adds 0.5 ** (a + b - 1). Of a
    dam only her sire is known, from her foal's row. A family (sire, dam and
    dam's sire) is worked out once, however many foals it has.
    """
    known = lambda name, alias: F.when(F.trim(name) != "", F.col(name)).alias(alias)
    family = horses.select(HORSE_ID, known("ketto_joho_01a", "sire"), known("ketto_joho_02a", "dam"), known("ketto_joho_05a", "dam_sire"))
    register = stallions.select(
        F.col(STALLION_ID).alias("id"), F.explode(F.array_distinct(F.array("hanshoku_toroku_bango_chichi", "hanshoku_toroku_bango_haha"))).alias("parent")
    ).where(F.trim("parent") != "")
    families = stage(family.drop(HORSE_ID).where("sire is not null and dam is not null").distinct())
    climbed = families.select(F.col("sire").alias("id")).union(families.select("dam_sire")).where("id is not null").distinct()
    lines = stage(ancestor_lines(register, climbed, generations))

    of_sire = families.join(lines.withColumnRenamed("id", "sire"), "sire").select("sire", "dam", "dam_sire", F.col("line").alias("up"))
    through_dam = families.join(lines.where(F.size("line") < generations).withColumnRenamed("id", "dam_sire"), "dam_sire")
    through_dam = through_dam.where(~F.array_contains("line", F.col("dam"))).select(
        "sire", "dam", "dam_sire", F.array_prepend("line", F.col("dam")).alias("down")
    )
    of_dam = through_dam.unionByName(families.withColumn("down", F.array("dam")))
    last = lambda line: F.element_at(line, -1)
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"d.{c}")) for c in ("sire", "dam", "dam_sire")]
    pairs = of_sire.alias("s").join(of_dam.alias("d"), [*same, last("up") == last("down")])
    pairs = pairs.where(F.size(F.array_intersect("up", "down")) == 1)
    sums = pairs.groupBy("s.sire", "s.dam", "s.dam_sire").agg(
        F.sum(F.pow(F.lit(0.5), F.size("up") + F.size("down") - 1)).alias("inbreeding"),
        F.count_distinct(last("up")).alias("common_ancestors"),
    )
    f, s = family.alias("f"), sums.alias("s")
    of = [F.col(f"f.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("sire", "dam", "dam_sire")]
    return f.join(s, of, "left").select(
        HORSE_ID, F.coalesce("inbreeding", F.lit(0.0)).alias("inbreeding"), F.coalesce("common_ancestors", F.lit(0)).cast("bigint").alias("common_ancestors")
    )
