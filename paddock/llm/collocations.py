"""Phrases whose words occur together more often than apart, mined by dynamic itemset counting.

The corpus is dealt into shards that are scanned in a circle. Single words are
counted from the first scan on. A longer phrase becomes active as soon as both
phrases one word shorter inside it have reached the threshold, and is then
counted over one full circle, so that every shard counts once. Most long
phrases thus start after the first shard instead of after the whole corpus,
and phrases with a rare part are never counted.

When a phrase became active follows from when its parts reached the threshold.
Tasks look that up in a table of fixed size, by hashed place. Phrases that
share a place start together: some are then counted in vain, none is missed,
and each is still counted over exactly one circle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.frames import chunks, column, cut_lineage

#: Language of documents without one.
UNDETERMINED = "und"
#: Kinds of bytes: word, blank, end of a piece. All others belong to words.
WORD, BLANK, STOP = range(3)
KINDS = np.zeros(256, np.uint8)
KINDS[[32, 9]] = BLANK
KINDS[[*b".,;:!?\n\v\f\r"]] = STOP
#: Bytes of text that are cut into words together.
SLICE_BYTES = 4_000_000
#: Places of the table that tells when phrases of one length reached the threshold.
PLACES = 1 << 24
NEVER = 255
#: Bits by which each further word's key is shifted to find a phrase's place.
SHIFT = 13

#: Places for the keys of words that a task has listed already; a word may be listed more than once.
LISTED = 1 << 21

CORPUS = "shard int, keys array<bigint>, codes binary, words array<struct<key: bigint, lang: string, word: string>>, " \
         "sizes array<struct<lang: string, n: bigint>>"


def one_list(values: pa.Array) -> pa.Array:
    """All values as the list of a single row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def slices(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut text into parts of about SLICE_BYTES that end behind a word; a longer word stays whole."""
    start = 0
    while start < len(data):
        stop = min(start + SLICE_BYTES, len(data))
        while stop < len(data):
            between = np.flatnonzero(KINDS[data[start:stop]])
            if len(between):
                stop = start + int(between[-1]) + 1
                break
            stop = min(2 * stop - start, len(data))
        yield start, stop
        start = stop


def corpus_rows(langs: pa.Array, texts: pa.Array, shards: int, listed: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Words of some documents in rows that end between pieces.

    Each row has the distinct keys of its words and, in two halves of 16 bits,
    the number of each word's key; key 0 stands between pieces.
    """
    lower = pc.ascii_lower(pc.fill_null(texts, ""))
    begins = np.cumsum(pc.binary_length(lower).to_numpy().astype(np.int64) + 1)
    data = np.frombuffer(pc.binary_join(one_list(lower), "\n")[0].as_buffer(), np.uint8)
    langs = langs.dictionary_encode()
    names, of_document = langs.dictionary, langs.indices.to_numpy()
    seeds = np.array([xxhash.xxh64_intdigest(n, seed=1) for n in names.to_pylist()], np.uint64)
    rest = np.zeros(0, np.uint64)
    for start, stop in slices(data):
        kind = KINDS[data[start:stop]]
        word = kind == WORD
        edges = np.diff(np.concatenate([[False], word, [False]]).view(np.int8))
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        letters = data[start:stop][word]
        offsets = np.concatenate([[0], np.cumsum(last - first)]).astype("<i4")
        words = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
        spelled = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in spelled], np.uint64)
        of_word, lang = words.indices.to_numpy(), of_document[np.searchsorted(begins, first + start, "right")]
        keys = np.zeros(stop - start, np.uint64)
        keys[first] = np.maximum(hashes[of_word] ^ seeds[lang], 1)
        shown = kind == STOP
        shown[first] = True
        keys = np.concatenate([rest, keys[shown]])
        cut = len(keys) if stop == len(data) else int(np.flatnonzero(np.concatenate([[True], keys == 0]))[-1])
        keys, rest = keys[:cut], keys[cut:]

        met = np.zeros(len(names) * len(spelled), bool)
        met[lang * np.int64(len(spelled)) + of_word] = True
        in_lang, number = np.divmod(np.flatnonzero(met), max(len(spelled), 1))
        entry = np.maximum(hashes[number] ^ seeds[in_lang], 1)
        at = (entry & np.uint64(LISTED - 1)).astype(np.int64)
        new = listed[at] != entry
        listed[at] = entry
        in_lang, number = in_lang[new], number[new]
        entries = pa.StructArray.from_arrays(
            [pa.array(entry[new].view(np.int64)), names.take(pa.array(in_lang)),
             words.dictionary.take(pa.array(number))], ["key", "lang", "word"],
        )
        sizes = pa.StructArray.from_arrays([names, pa.array(np.bincount(lang, minlength=len(names)))], ["lang", "n"])
        shard = pa.array([int(np.bitwise_xor.reduce(keys) % np.uint64(shards))], pa.int32())
        distinct, codes = np.unique(keys, return_inverse=True)
        halves = (codes & 0xFFFF).astype("<u2").tobytes() + (codes >> 16).astype("<u2").tobytes()
        yield pa.RecordBatch.from_arrays(
            [shard, one_list(pa.array(distinct.view(np.int64))), pa.array([halves], pa.binary()), one_list(entries), one_list(sizes)],
            names=["shard", "keys", "codes", "words", "sizes"],
        )


def encode(docs: DataFrame, text: str, lang: str, shards: int) -> DataFrame:
    """The corpus as 64-bit keys of words, each of one language, dealt into shards and stored.

    Each row has the words of several documents, spells those that are new to
    its task, and tells how many words of each language it has.
    """
    name = F.coalesce(column(lang).cast("string"), F.lit(UNDETERMINED))
    rows = docs.select(name.alias("lang"), column(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = np.zeros(LISTED, np.uint64)
        for batch in batches:
            for part in chunks(batch, 1, SLICE_BYTES):
                yield from corpus_rows(part.column(0), part.column(1), shards, listed)

    return cut_lineage(rows.mapInArrow(run, CORPUS), by="shard", compression="zstd")


def places(words: list[np.ndarray]) -> np.ndarray:
    """Where the table has phrases, given by the keys of their first words, their second ones, and so on."""
    mixed = reduce(np.bitwise_xor, [w >> np.uint64(SHIFT * i) for i, w in enumerate(words)])
    return (mixed & np.uint64(PLACES - 1)).astype(np.int64)


def place(words: list[str]) -> Column:
    """The same as a column."""
    return reduce(Column.bitwiseXOR, [F.shiftright(w, SHIFT * i) for i, w in enumerate(words)]).bitwiseAND(F.lit(PLACES - 1))


def count_active(
    distinct: np.ndarray, code: np.ndarray, reached: dict[int, np.ndarray], scan: int, shards: int, longest: int
) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """Length, words and numbers of the phrases that are active in a scan."""
    keys = distinct[code]
    if scan < shards:
        yield 1, [distinct[distinct != 0]], np.bincount(code, minlength=len(distinct))[distinct != 0]
    whole = keys != 0
    since = np.where(whole, reached[1][places([distinct])][code], NEVER).astype(int)
    for length in range(2, longest + 1):
        # A phrase starts after both of its parts have reached the threshold.
        since = np.maximum(since[:-1], since[1:])
        at = np.flatnonzero((since != NEVER) & (since < scan) & (scan <= since + shards))
        number = code[at]
        for i in range(1, length):
            number = number * len(distinct) + code[at + i]
            if i < length - 1:
                number = np.unique(number, return_inverse=True)[1]
        _, first, times = np.unique(number, return_index=True, return_counts=True)
        yield length, [keys[at[first] + i] for i in range(length)], times
        if length < longest:
            inside = np.flatnonzero(since != NEVER)
            since[inside] = reached[length][places([keys[inside + i] for i in range(length)])]


def count_phrases(corpus: DataFrame, shards: int, longest: int, least: int) -> dict[int, DataFrame]:
    """Phrases of each length that occur at least `least` times, with their numbers."""
    spark = corpus.sparkSession
    names = [f"w{i}" for i in range(1, longest + 1)]
    schema = ", ".join(["length int", *[f"{w} bigint" for w in names], "n bigint"])
    reached = {length: np.full(PLACES, NEVER, np.uint8) for length in range(1, longest)}
    # The scan after which each length has been counted over a full circle.
    until = {1: shards - 1}
    counted: list[DataFrame] = []
    totals: dict[int, DataFrame] = {}

    def activate(length: int, phrases: DataFrame) -> None:
        """Note phrases that have reached the threshold; longer ones with them are counted from the next scan on."""
        # At most one row per place of the table.
        at = phrases.select(place(names[:length]).cast("int").alias("at")).distinct().toArrow()["at"].to_numpy()
        new = at[reached[length][at] == NEVER]
        reached[length][new] = scan
        if len(new):
            until[length + 1] = scan + shards

    scan = 0
    while len(totals) < longest:
        shared = spark.sparkContext.broadcast(reached)

        def run(batches: Iterator[pa.RecordBatch], scan: int = scan, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    distinct = batch.column(0)[row].values.to_numpy().view(np.uint64)
                    low, high = np.frombuffer(batch.column(1)[row].as_buffer(), "<u2").reshape(2, -1).astype(np.int64)
                    for length, words, times in count_active(distinct, high << 16 | low, shared.value, scan, shards, longest):
                        none = np.zeros(len(times), np.uint64)
                        words = [w.view(np.int64) for w in (*words, *[none] * (longest - length))]
                        lengths = np.full(len(times), length, np.int32)
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (lengths, *words, times)], names=["length", *names, "n"])

        # Counts of a scan are kept as the tasks found them and added up once, when their circle is complete.
        counted.append(cut_lineage(corpus.where(F.col("shard") == scan % shards).select("keys", "codes").mapInArrow(run, schema), "length", "zstd"))
        shared.destroy()
        for length in range(1, longest + 1):
            if length in totals:
                continue
            if len(totals) == length - 1 and scan >= until.get(length, 0):
                rows = reduce(DataFrame.unionByName, counted).where(F.col("length") == length)
                added = rows.groupBy(*names[:length]).agg(F.sum("n").alias("n"))
                totals[length] = cut_lineage(added.where(F.col("n") >= least))
                if length < longest:
                    activate(length, totals[length])
            elif length < longest:
                # Some are frequent enough in a single row of documents.
                activate(length, counted[-1].where((F.col("length") == length) & (F.col("n") >= least)))
        scan += 1
    return totals


def mine(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    longest: int = 3,
    least: int = 10,
    covered: int = 50,
    first: int = 2000,
    shards: int = 3,
) -> DataFrame:
    """The phrases of each language whose words attract each other most.

    A-Z are lower-cased. Texts are split at . , ; : ! ? and line breaks into
    pieces, and pieces at spaces and tabs into words. A phrase has 2 to
    `longest` words of one piece and occurs a >= `least` times. Cut in two
    parts that occur l and r times, it scores floor(1000000 * a * a / (l * r));
    its lowest-scoring cut counts, the first of equal ones. A phrase inside a
    longer one that occurs at least `covered` percent as often is left out.

    Returns the `first` phrases per language by score, a, and the phrase in
    byte order: lang, rank (from 1), phrase, a, l, r, n (all words of the
    language) and score. A null language is `und`; null and empty texts have
    no words; repeated rows count again. Words are told apart by 64-bit hashes.
    Counts may have up to 15 digits.
    """
    corpus = encode(docs, text, lang, shards)
    counts = count_phrases(corpus, shards, longest, least)
    names = [f"w{i}" for i in range(1, longest + 1)]

    def renamed(length: int, start: int, n: str) -> DataFrame:
        """Phrases of a length, their words named as those of a longer phrase from some word on."""
        return counts[length].select(*[F.col(names[i]).alias(names[start + i]) for i in range(length)], F.col("n").alias(n))

    phrases = []
    for length in range(2, longest + 1):
        found, cuts = renamed(length, 0, "a"), []
        for k in range(1, length):
            found = found.join(renamed(k, 0, f"l{k}"), names[:k]).join(renamed(length - k, k, f"r{k}"), names[k:length])
            score = F.expr(f"(cast(a as decimal(15,0)) * cast(a as decimal(15,0)) * 1000000BD)"
                           f" div (cast(l{k} as decimal(15,0)) * cast(r{k} as decimal(15,0)))")
            cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
        worst = F.array_min(F.array(*cuts))
        longer = [
            counts[more].select(*[F.col(names[start + i]).alias(names[i]) for i in range(length)], F.col("n").alias("longer"))
            for more in range(length + 1, longest + 1)
            for start in range(more - length + 1)
        ]
        if longer:
            around = reduce(DataFrame.union, longer).groupBy(*names[:length]).agg(F.max("longer").alias("longer"))
            found = found.join(around, names[:length], "left")
            found = found.where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
        found = found.withColumn("cut", worst)
        words = [F.col(w) if i < length else F.lit(None).cast("bigint").alias(w) for i, w in enumerate(names)]
        phrases.append(found.select(*words, "a", "cut.l", "cut.r", "cut.score"))

    frequent = counts[1].select(F.col("w1").alias("key"))
    entries = corpus.select(F.explode("words").alias("entry")).select("entry.*")
    spelled = cut_lineage(entries.join(frequent, "key", "left_semi").dropDuplicates(["key"]))
    found = reduce(DataFrame.union, phrases)
    for i, name in enumerate(names):
        columns = [F.col("key").alias(name), F.col("word").alias(f"t{i}"), *([F.col("lang")] if i == 0 else [])]
        found = found.join(spelled.select(*columns), name, "left")
    found = found.withColumn("phrase", F.concat_ws(" ", *[f"t{i}" for i in range(longest)]))
    # Each share of a language finds its first phrases, so that no task sorts all of a large one.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for group in (["lang", share], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= first)
    sizes = corpus.select(F.explode("sizes").alias("size")).groupBy("size.lang").agg(F.sum("size.n").alias("n"))
    return found.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
