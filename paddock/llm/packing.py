"""Pack tokenized documents into as few sequences of a fixed length as possible.

Best-fit decreasing in bulk: documents and open sequences are sorted by length
and by free space, every length looks up the smallest free space that holds
it, and equal lengths take equal spaces in the order of their ranks. Spaces
are then updated and the sweep goes on. Rows of one length are
interchangeable, so the sweep runs over counts per length (never more than
the sequence length has values), and Spark gives each row the place of its
rank.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.frames import chunks, column, cut_lineage
from paddock.llm.part_ids import PART_LENGTH, REMEMBERED_CHARACTERS, PartIds

#: Tokens per sequence.
CAPACITY = 2048
#: The id that ends every document.
END_OF_TEXT = 0
LETTERS = regex.compile(r"\p{L}+|\P{L}+")

PIECES = T.StructType(
    [
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ]
)


class WordIds:
    """Token ids of texts, looked up word by word.

    The tokenizer folds case, drops white space and joins nothing across it,
    so a text's ids are those of its parts between spaces. A word's letters
    and its punctuation are also apart, so most new words need no encoding.
    """

    def __init__(self, path: str):
        self.parts = PartIds(path)
        self.tokenizer = self.parts.tokenizer
        self.words: dict[str, bytes] = {}
        self.characters = 0

    @staticmethod
    def split(word: str) -> list[str]:
        """Letters and the rest, where the tokenizer surely separates them.

        An apostrophe can bind the letters after it, and normalization can
        join or change characters at a border; such words stay whole.
        """
        plain = word.isascii() or (unicodedata.is_normalized("NFC", word) and len(word.lower()) == len(word))
        return LETTERS.findall(word) if plain and "'" not in word else [word]

    def packed(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        if self.characters > REMEMBERED_CHARACTERS:
            self.words, self.characters = {}, 0
        found = list(map(self.words.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        split = [self.split(words[i]) for i in new]
        distinct = list(dict.fromkeys(chain.from_iterable(split)))
        ids = dict(zip(distinct, self.parts.packed(distinct)))
        for i, parts in zip(new, split):
            found[i] = ids[parts[0]] if len(parts) == 1 else b"".join([ids[p] for p in parts])
            if len(words[i]) <= PART_LENGTH:
                self.words[words[i]] = found[i]
                self.characters += len(words[i])
        return found

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids end; a null text has none."""
        split = pc.split_pattern(pc.ascii_lower(pc.fill_null(texts, "")), " ")
        words = split.flatten().dictionary_encode()
        packed = self.packed(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.array([len(p) // 4 for p in packed], np.int64)
        of_word = words.indices.to_numpy()
        counts = sizes[of_word]
        ends = np.concatenate([[0], np.cumsum(counts)])
        shift = (np.cumsum(sizes) - sizes)[of_word] - ends[:-1]
        ids = np.frombuffer(b"".join(packed), "<u4")[np.repeat(shift, counts) + np.arange(ends[-1])]
        return ids, ends[np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Tokenize every whole text, end it with END_OF_TEXT and cut what is longer than a sequence.

    tokenizer is the path of a tokenizers file, present on every machine
    (default: word_bpe_49k.json in TOKENIZER_DIR). Returns one row per piece:
    the key, piece (from 0), start (tokens of the document before it), length
    and the CRC-32 of its ids. A null text is one piece of one token.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = docs.select(column(key).alias(key), column(text).cast("string").alias("_text"))
    schema = T.StructType([rows.schema[key], *PIECES])
    end = np.array([END_OF_TEXT], "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, 1):
                source, found, first = [], [], 0
                ids, ends = word_ids(path).texts(part.column(1))
                for row, last in enumerate(ends.tolist()):
                    document = np.concatenate([ids[first:last], end])
                    first = last
                    for number, start in enumerate(range(0, len(document), capacity)):
                        piece = document[start : start + capacity]
                        source.append(row)
                        found.append((number, start, len(piece), zlib.crc32(piece)))
                columns = [pa.array(x, k) for x, k in zip(zip(*found), [pa.int32(), pa.int64(), pa.int64(), pa.int64()])]
                keys = part.column(0).take(pa.array(source, pa.int64()))
                yield pa.RecordBatch.from_arrays([keys, *columns], names=schema.names)

    return rows.mapInArrow(run, schema)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place all lengths, longest first, each into the smallest free space that holds it.

    counts has the number of rows per length. Returns runs (length, first rank,
    number of rows, first sequence, offset): from the first rank on, rows of
    that length go to consecutive sequences, all at the same offset.
    """
    spaces: list[tuple[int, int, int]] = []  # free space, first sequence, number of sequences
    placed, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(spaces, (length, -1, 0))
            if at == len(spaces):
                opened = -(-left // (capacity // length))
                space, first, number = capacity, sequences, opened
                sequences += opened
            else:
                space, first, number = spaces.pop(at)
            taken = min(left, number)
            placed.append((length, rank, taken, first, capacity - space))
            if taken < number:
                insort(spaces, (space, first + taken, number - taken))
            if space > length:
                insort(spaces, (space - length, first, taken))
            rank, left = rank + taken, left - taken
    return placed


def pack(pieces: DataFrame, key: str = "doc_id", length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Give every row a sequence_id and an offset in it.

    length must lie between 1 and capacity. Rows of a sequence follow each
    other without gaps from offset 0. An empty table stays empty; repeated
    rows each get a place of their own.
    """
    spark = pieces.sparkSession
    # A share of each length, so that no task ranks all rows of a common one.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = cut_lineage(pieces.withColumn("_share", F.pmod(F.xxhash64(*[column(c) for c in pieces.columns]), F.lit(shares))))
    by_share = rows.groupBy(column(length).alias("_length"), F.col("_share").alias("_part")).agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_share.select("_length", "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    counts = {r["_length"]: r["n"] for r in by_share.groupBy("_length").agg(F.sum("_rows").alias("n")).collect()}
    placed = spark.createDataFrame(
        best_fit(counts, capacity), "_length long, _rank long, _taken long, _sequence long, offset long"
    )
    order = Window.partitionBy(length, "_share").orderBy(*[column(c) for c in pieces.columns])
    ranked = rows.withColumn("_row", F.row_number().over(order) - 1).join(
        before, (column(length) == F.col("_length")) & (F.col("_share") == F.col("_part"))
    )
    place = F.col("_before") + F.col("_row")
    runs = F.broadcast(placed.withColumnRenamed("_length", "_of"))
    inside = (column(length) == F.col("_of")) & (place >= F.col("_rank")) & (place < F.col("_rank") + F.col("_taken"))
    return ranked.join(runs, inside).select(
        *[column(c) for c in pieces.columns], (F.col("_sequence") + place - F.col("_rank")).alias("sequence_id"), "offset"
    )
