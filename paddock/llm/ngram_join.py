"""Group documents that share most of their word shingles: an exact set-similarity join.

Texts become sets of shingles in one global order, rare ones first. Two sets
that are similar enough share a shingle near their starts, so only sets with
such a common shingle can link. Each group of candidates is put into a prefix
tree; a set walks down the tree, counts the shingles it shares with a branch
once for all sets below, and leaves a branch as soon as too few can follow.

The job moves shingles, not pairs of documents, and compares whole sets only
where a link may still be missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.llm.frames import chunks, column, cut_lineage
from paddock.llm.shingles import HASH_BITS, mix, shingle_sets

#: Sets link when LEAST / 100 of their union is common to both.
LEAST = 75
#: Share of a set's shingles that its start holds beyond the least; similar sets share so many more.
EXTRA = 0.1
#: Shingles kept in the list of common ones, and how often one must occur in a chunk to be counted.
COMMON_SHINGLES = 500_000
COMMON_IN_CHUNK = 3
#: Times that sets without a link left to find are taken out of the groups.
FILTER_ROUNDS = 2
#: Sets that one task compares with each other at a time.
BLOCK_SETS = 1_000
#: Bits of the filter that tells which sets are needed; a full filter only lets more sets pass.
FILTER_BITS = 26


def least_common(sizes: Column) -> Column:
    """Shingles at its start that a set of this size has in common with any set it links with."""
    return F.ceil(EXTRA * F.ceil(LEAST / 100 * sizes))


def needed(sizes: np.ndarray | int) -> np.ndarray | int:
    """Shared shingles that two sets need, given the sum of their sizes."""
    return -(-LEAST * sizes // (100 + LEAST))


class CommonShingles:
    """Puts shingles in global order: by the magnitude of how often they occur, then by hash."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        order = np.argsort(hashes)
        self.hashes = hashes[order].astype(np.uint64)
        magnitude = np.minimum(np.log2(np.maximum(counts[order], 1)) / 3 + 1, 7).astype(np.uint64)
        self.marked = self.hashes | magnitude << np.uint64(HASH_BITS)

    def ordered(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The sets with every hash marked by its magnitude, each set in global order."""
        if not len(self.hashes) or not len(hashes):
            return hashes
        places = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        common = self.hashes[places] == hashes
        marked = np.where(common, self.marked[places], hashes)
        ends = np.cumsum(sizes)
        for row in np.flatnonzero(np.add.reduceat(np.append(common, False), np.minimum(ends - sizes, len(common))) * (sizes > 0)):
            marked[ends[row] - sizes[row] : ends[row]].sort()
        return marked


def set_ids(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit id per set; equal sets have equal ids."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(1)))])
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def map_sets(docs: DataFrame, text: str, function, schema: str, keys: list[Column]) -> DataFrame:
    """Call function(keys, hashes, sizes) for every chunk of texts; it returns arrays for the schema."""
    rows = docs.select(column(text).cast("string").alias("text"), *keys)
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, 0):
                arrays = function(part.columns[1:], *shingle_sets(part.column(0)))
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in arrays], names=names)

    return rows.mapInArrow(run, schema)


def common_shingles(docs: DataFrame, text: str) -> CommonShingles:
    """The most frequent shingles of all texts. They only set an order, so estimates will do."""

    def count(_, hashes, sizes):
        found, counts = np.unique(hashes, return_counts=True)
        often = counts >= COMMON_IN_CHUNK
        return found[often].view(np.int64), counts[often]

    counted = map_sets(docs, text, count, "shingle long, n long", []).groupBy("shingle").agg(F.sum("n").alias("n"))
    top = cut_lineage(counted.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES)).toPandas()
    return CommonShingles(top["shingle"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64))


def signatures(docs: DataFrame, text: str, common: CommonShingles) -> DataFrame:
    """Rows (shingle, id): the first shingles of every set.

    Sets that link have at least least_common of these in common.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def first(_, hashes, sizes):
        ids = set_ids(hashes, sizes)
        marked, starts = shared.value.ordered(hashes, sizes), np.cumsum(sizes) - sizes
        _, once = np.unique(ids, return_index=True)
        once = once[sizes[once] > 0]
        lengths = sizes[once] - -(-LEAST * sizes[once] // 100) + np.ceil(EXTRA * sizes[once]).astype(np.int64)
        places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(starts[once], lengths)
        return marked[places].view(np.int64), np.repeat(ids[once], lengths)

    return map_sets(docs, text, first, "shingle long, id long", [])


def candidate_groups(signature: DataFrame, sizes: DataFrame) -> DataFrame:
    """Rows (shingle, weight, hub, id): sets that share a first shingle and could link.

    A set that shares too few of its first shingles with all others together
    is left out: it has a passage in common with them at most. Shingles with
    the same sets are one group; weight is their number. The hub is the
    smallest id of the group.
    """
    within = Window.partitionBy("shingle")
    seen = signature.repartition("shingle").dropDuplicates(["shingle", "id"]).withColumn("sets", F.count("*").over(within))
    shared = cut_lineage(seen.where("sets > 1").drop("sets"))
    counts = shared.groupBy("id").agg(F.count("*").alias("common"))
    able = counts.join(sizes, "id").where(F.col("common") >= least_common(F.col("n_shingles"))).select("id").distinct()
    members = F.sum(F.xxhash64("id").cast("decimal(20,0)")).over(within)
    left = shared.join(able, "id", "left_semi").withColumns(
        {"sets": F.count("*").over(within), "members": members, "hub": F.min("id").over(within)}
    )
    left = cut_lineage(left.where("sets > 1").withColumn("members", F.xxhash64("members", "sets", "hub")).drop("sets"))
    groups = left.where("id = hub").groupBy("members").agg(F.min("shingle").alias("shingle"), F.count("*").alias("weight"))
    return cut_lineage(left.join(groups, ["members", "shingle"]).select("shingle", "weight", "hub", "id"))


def sets_of(docs: DataFrame, text: str, common: CommonShingles, ids: DataFrame) -> DataFrame:
    """Rows (id, shingles) with the whole sets, at least for the given ids."""
    slot = F.pmod("id", F.lit(1 << FILTER_BITS))
    words = ids.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("id", F.lit(64)).cast("int"))).alias("bits")
    ).toPandas()
    wanted = np.zeros(1 << FILTER_BITS - 6, np.int64)
    wanted[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    context = docs.sparkSession.sparkContext
    shared, filtered = context.broadcast(common), context.broadcast(wanted.view(np.uint64))

    def whole(_, hashes, sizes):
        every = set_ids(hashes, sizes)
        ids, once = np.unique(every, return_index=True)
        place = ids & ((1 << FILTER_BITS) - 1)
        passed = (filtered.value[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) > 0
        ids, once = ids[passed], once[passed]
        marked, ends = shared.value.ordered(hashes, sizes), np.cumsum(sizes)
        return ids, pa.array([marked[ends[i] - sizes[i] : ends[i]].tobytes() for i in once], pa.binary())

    found = map_sets(docs, text, whole, "id long, shingles binary", [])
    return cut_lineage(found.join(ids.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]))


class Node:
    """A branch of the prefix tree: a run of shingles, the sets that end there and what follows."""

    __slots__ = ("run", "ends", "next", "shortest", "longest")

    def __init__(self, run: np.ndarray, size: int):
        self.run, self.ends, self.next = run, [], {}
        self.shortest = self.longest = size


class PrefixTree:
    """Sets in global order, stored with common beginnings shared."""

    def __init__(self):
        self.root = Node(np.zeros(0, np.uint64), 0)
        self.root.shortest = 1 << 62

    def add(self, shingles: np.ndarray, number: int) -> None:
        node, start, size = self.root, 0, len(shingles)
        while True:
            node.shortest, node.longest = min(node.shortest, size), max(node.longest, size)
            if start == size:
                node.ends.append((number, size))
                return
            below = node.next.get(shingles[start])
            if below is None:
                below = node.next[shingles[start]] = Node(shingles[start:], size)
                below.ends.append((number, size))
                return
            rest = shingles[start : start + len(below.run)]
            differs = np.flatnonzero(below.run[: len(rest)] != rest)
            same = differs[0] if len(differs) else len(rest)
            if same < len(below.run):
                upper = Node(below.run[:same], below.shortest)
                upper.longest = below.longest
                below.run = below.run[same:]
                upper.next[below.run[0]] = below
                below, node.next[shingles[start]] = upper, upper
            node, start = below, start + same

    def similar(self, shingles: np.ndarray) -> Iterator[int]:
        """Numbers of the stored sets that link with this one."""
        size = len(shingles)
        branches = [(self.root, 0, 0, 0)]
        while branches:
            node, depth, passed, common = branches.pop()
            if len(node.run):
                places = np.searchsorted(shingles, node.run)
                common += int((shingles[np.minimum(places, size - 1)] == node.run).sum())
                depth += len(node.run)
                passed = int(np.searchsorted(shingles, node.run[-1], "right"))
            for number, other in node.ends:
                if common >= needed(size + other):
                    yield number
            for below in node.next.values():
                # What can still be shared is bounded by what is left on both sides.
                if common + min(size - passed, below.longest - depth) >= needed(size + below.shortest):
                    branches.append((below, depth, passed, common))


def link_members(ids: list[int], parts: list[int], sets: list[bytes]) -> list[tuple[int, int]]:
    """Links that join the sets of one group as far as they are similar; parts are components known before."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (y := above.get(x, x)) != x:
            x = y
        return x

    tree, links, separate = PrefixTree(), [], set()
    for number, (part, packed) in enumerate(zip(parts, sets)):
        shingles = np.frombuffer(packed, np.uint64)
        if separate - {top(part)}:
            for other in tree.similar(shingles):
                mine, its = top(part), top(parts[other])
                if mine != its:
                    links.append((ids[number], ids[other]))
                    above[mine] = its
                    separate.discard(mine)
                    if separate <= {its}:
                        break
        separate.add(top(part))
        tree.add(shingles, number)
    return links


def link_groups(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) within groups of rows (group, part, id); each group fits a task."""
    members = groups.join(sets, "id").select("group", "part", "id", "shingles")
    sorted_members = members.repartition("group").sortWithinPartitions("group", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, ([], [], [])

        def links() -> pa.RecordBatch:
            found = link_members(held[1], held[0], held[2])
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

        for batch in batches:
            for group, *member in zip(*(c.to_pylist() for c in batch.columns)):
                if group != current:
                    yield links()
                    current, held = group, ([], [], [])
                for values, value in zip(held, member):
                    values.append(value)
        yield links()

    return sorted_members.mapInArrow(run, "a long, b long")


def best_partners(groups: DataFrame) -> DataFrame:
    """Rows (id, hub): for every set the hub with which it shares most of its first shingles."""
    shared = groups.where("id <> hub").groupBy("id", "hub").agg(F.sum("weight").alias("weight"))
    return shared.groupBy("id").agg(F.max_by("hub", F.struct("weight", "hub")).alias("hub"))


def stars(partners: DataFrame) -> DataFrame:
    """Groups of each hub with the sets it suits best; a popular hub meets them in several shares."""
    sizes = partners.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("shares"))
    dealt = partners.join(sizes, "hub").select("hub", "id", F.pmod(F.xxhash64("id"), F.col("shares")).cast("int").alias("share"))
    hubs = sizes.select("hub", F.col("hub").alias("id"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    return dealt.unionByName(hubs).select(F.struct("hub", "share").alias("group"), F.col("id").alias("part"), "id")


def in_blocks(members: DataFrame) -> DataFrame:
    """Groups (group, part, id) for all pairs of members (name, part, id) of one name but different parts.

    A name with many members is split into blocks that meet in pairs. A large
    part has blocks of its own, which need not meet each other.
    """
    parts = members.groupBy("name", "part").agg(F.count("*").alias("n"))
    names = parts.groupBy("name").agg(F.count("*").alias("parts"), F.sum("n").alias("total")).where("parts > 1")
    large = F.col("n") > BLOCK_SETS
    among = F.when(large, F.ceil(F.col("n") / BLOCK_SETS)).otherwise(F.ceil(F.col("total") / BLOCK_SETS))
    split = parts.join(names, "name").select("name", "part", F.when(large, F.col("part")).alias("whole"), among.alias("among"))
    share = F.pmod(F.xxhash64(F.when(F.col("whole").isNull(), F.col("part")).otherwise(F.col("id"))), F.col("among"))
    dealt = cut_lineage(members.join(split, ["name", "part"]).withColumn("block", F.struct("whole", share.alias("share"))))
    blocks = dealt.select("name", "block").distinct()
    others = blocks.select("name", F.col("block").alias("other"))
    met = blocks.join(others, "name").where("block <= other and (block.whole is null or not block.whole <=> other.whole)")
    tasks = met.select("name", F.struct("name", "block", "other").alias("group"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    keys = [F.col("t.name") == F.col("m.name"), F.col("t.block").eqNullSafe(F.col("m.block"))]
    return tasks.alias("t").join(dealt.alias("m"), keys).select("group", "part", "id")


def across_clusters(groups: DataFrame, clusters: DataFrame, sizes: DataFrame) -> DataFrame:
    """Members (name, id) of groups that hold several clusters.

    A set stays only while it shares enough first shingles with other
    clusters; otherwise it has no link left to find.
    """
    left = groups.join(clusters, groups.id == clusters.node).join(sizes, "id")
    left = left.select("shingle", "weight", "id", "n_shingles", F.col("component").alias("cluster"))
    for _ in range(FILTER_ROUNDS):
        spans = left.groupBy("shingle").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high"))
        left = cut_lineage(left.join(spans.where("low <> high").select("shingle"), "shingle"))
        common = left.groupBy("id", "n_shingles").agg(F.sum("weight").alias("common"))
        left = left.join(common.where(F.col("common") >= least_common(F.col("n_shingles"))).select("id"), "id", "left_semi")
    return left.select(F.col("shingle").alias("name"), "id")


def links(groups: DataFrame, sets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar sets.

    First every set meets its best partner, which joins nearly all copies.
    Best partners also form clusters; different components of a cluster are
    compared in full. Last come sets that could link across clusters.
    """
    partners = cut_lineage(best_partners(groups))
    first = cut_lineage(link_groups(stars(partners), sets))
    known = components(first)
    clusters = components(partners.select(F.col("id").alias("a"), F.col("hub").alias("b")))
    within = clusters.select(F.struct(F.lit("cluster"), "component").alias("name"), F.col("node").alias("id"))
    across = across_clusters(groups, clusters, sizes).select(F.struct(F.lit("shingle"), "name").alias("name"), "id")
    members = within.union(across)
    parts = members.join(known, members.id == known.node, "left").select("name", "id", F.coalesce("component", "id").alias("part"))
    return first.unionByName(cut_lineage(link_groups(in_blocks(parts), sets)))


def join(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, n_shingles and component_id, the smallest key it is linked to.

    A null text or one without words has no shingles and links with nothing,
    so it is its own component. Equal texts are compared once.
    """
    common = common_shingles(docs, text)
    key_name = column(key).cast("long").alias("key")
    identified = cut_lineage(
        map_sets(docs, text, lambda keys, h, n: (keys[0], n.astype(np.int64), set_ids(h, n)), "key long, n_shingles long, id long", [key_name])
    )
    sizes = identified.select("id", "n_shingles").distinct()
    groups = candidate_groups(signatures(docs, text, common), sizes)
    sets = sets_of(docs, text, common, groups)
    linked = components(links(groups, sets, sizes))
    named = identified.join(linked, identified.id == linked.node, "left").select(
        "key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).alias("part")
    )
    named = cut_lineage(named)
    lowest = named.where("part is not null").groupBy("part").agg(F.min("key").alias("lowest"))
    return named.join(lowest, "part", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("lowest", "key").alias("component_id")
    )
