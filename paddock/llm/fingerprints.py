"""Document fingerprints by one-permutation MinHash, in SQL functions only.

Every shingle of five words is hashed once. Its hash picks a bin and competes
for the bin's minimum. Empty bins borrow from full ones, drawn by hashing the
bin's own number, so texts with the same full bins borrow alike. Of every
minimum the lowest four bits are kept, one hexadecimal digit per bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.frames import column

SHINGLE_WORDS = 5
#: Bins, and the number of a hash's leading bits that choose among them.
BINS = 256
BIN_BITS = 8
#: Chance that two unrelated minima share their lowest four bits.
CHANCE = 1 / 16
#: Full bins that an empty one tries before it compares all of them.
DRAWS = 8
#: Rows of neighbouring keys that are ordered together.
GROUP = 256


def bin_of(value: Column) -> Column:
    return F.shiftright(value, 64 - BIN_BITS) + BINS // 2


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Append the fingerprint of a text column: BINS hexadecimal digits.

    Words are what white space separates; a text of fewer than five is one
    shingle. Null, empty and blank texts have the fingerprint of no words.
    """
    kept = [column(c) for c in docs.columns]
    words = docs.select(*kept, F.split(F.coalesce(F.trim(column(text)), F.lit("")), r"\s+").alias("_words"))
    shingle = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE_WORDS)])
    last = F.greatest(F.size("_words") - SHINGLE_WORDS, F.lit(0))
    hashed = words.select(*kept, F.sort_array(F.transform(F.sequence(F.lit(0), last), shingle)).alias("_hashes"))
    # The smallest hash of each bin, by bin.
    first_of_bin = lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get("_hashes", i - 1)))
    minima = hashed.select(*kept, F.filter("_hashes", first_of_bin).alias("_minima"))
    until = lambda i: F.coalesce(bin_of(F.get("_minima", i + 1)), F.lit(BINS))
    nothing = lambda n: F.array_repeat(F.lit(None).cast("long"), n.cast("int"))
    spread = F.flatten(
        F.concat(
            F.array(nothing(bin_of(F.get("_minima", F.lit(0))))),
            F.transform("_minima", lambda x, i: F.concat(F.array(x), nothing(until(i) - bin_of(x) - 1))),
        )
    )
    binned = minima.select(*kept, "_minima", spread.alias("_bins"))
    draw = lambda b, attempt: F.get("_bins", F.pmod(F.hash(b, F.lit(attempt)), F.lit(BINS)))
    compared = lambda b: F.array_min(
        F.transform("_minima", lambda x: F.struct(F.xxhash64(b, bin_of(x)).alias("order"), x.alias("value")))
    )["value"]
    filled = F.transform("_bins", lambda x, b: F.coalesce(x, *[draw(b, a) for a in range(DRAWS)], compared(b)))
    full = binned.select(*kept, filled.alias("_filled"))
    digits = F.transform("_filled", lambda x: F.hex(x.bitwiseAND(F.lit(15))))
    return full.select(*kept, F.lower(F.array_join(digits, "")).alias(name))


def likeness(one: str, other: str) -> Column:
    """Estimated Jaccard similarity of the shingles of two fingerprints, 0 to 1.

    Digits that agree by chance are taken out of the share of equal digits.
    """
    same = F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substr(one, i, F.lit(1)) == F.substr(other, i, F.lit(1)))
    return F.greatest(F.lit(0.0), (F.size(same) / BINS - CHANCE) / (1 - CHANCE))


def next_lower(keys: DataFrame, key: str) -> DataFrame:
    """Each distinct whole-number key with the next lower one as `lower`; the lowest gets the highest.

    Keys are ordered within groups of neighbours, and the groups in the same
    way, so no task sorts them all.
    """
    # Groups are keys in their turn, so the key has a name of its own here.
    keys = keys.select(column(key).cast("long").alias("_key")).distinct()
    if keys.count() <= GROUP:
        order = Window.partitionBy(F.lit(0)).orderBy(F.desc("_key"))
        whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        lower = F.coalesce(F.lead("_key").over(order), F.first("_key").over(whole))
        return keys.select(F.col("_key").alias(key), lower.alias("lower"))
    grouped = keys.withColumn("_group", F.floor(F.col("_key") / GROUP))
    highest = grouped.groupBy("_group").agg(F.max("_key").alias("_highest"))
    following = next_lower(highest.select("_group"), "_group").join(highest.withColumnRenamed("_group", "lower"), "lower")
    inner = F.lead("_key").over(Window.partitionBy("_group").orderBy(F.desc("_key")))
    return (
        grouped.withColumn("_inner", inner)
        .join(following.select("_group", "_highest"), "_group")
        .select(F.col("_key").alias(key), F.coalesce("_inner", "_highest").alias("lower"))
    )


def with_next(docs: DataFrame, columns: list[str], key: str = "doc_id") -> DataFrame:
    """Append the next row's value of each column as `next_<column>`, by descending key.

    After the last row comes the first. Keys are distinct whole numbers. Rows
    move once, to the group of their neighbours; the first of each group is
    also sent to the group before it. Returns the key, the columns and their next values.
    """
    kept = [column(key).alias(key), *[column(c).alias(c) for c in columns]]
    rows = docs.select(*kept, F.floor(column(key) / GROUP).alias("_group"))
    highest = rows.groupBy("_group").agg(F.max(key).alias("_highest"))
    before = next_lower(highest.select("_group"), "_group").select(F.col("_group").alias("_before"), F.col("lower").alias("_group"))
    guests = highest.join(before, "_group").select(F.col("_highest").alias(key), "_before")
    places = F.array(
        F.struct(F.col("_group").alias("group"), F.lit(False).alias("guest")),
        F.when(F.col("_before").isNotNull(), F.struct(F.col("_before").alias("group"), F.lit(True).alias("guest"))),
    )
    placed = rows.join(guests, key, "left").withColumn("_place", F.explode(F.filter(places, lambda p: p.isNotNull())))
    order = Window.partitionBy("_place.group").orderBy("_place.guest", F.desc(key))
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return placed.withColumns(following).where("not _place.guest").select(key, *columns, *following)


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text, and compare it with that and with the next document.

    The edited text has the last half of the code points replaced by the first
    ones of the next document. A null text counts as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(with_fingerprint(texts, "text", "fingerprint"), ["text", "fingerprint"])
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.char_length("text") - half), F.left("next_text", half))
    changed = rows.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited")
    )
    return with_fingerprint(changed, "edited", "edited_fingerprint").select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
