"""Write the token ids of a corpus as compressed shards that can be searched without unpacking them.

Documents are tokenized, put in order of their key and cut into shards. A
shard's ids are kept as a wavelet matrix: one plane of bits per binary digit
of the ids, each plane ordered by the digits before it, with a small directory
of running counts. The one file gives any id by its position, counts an id in
any range and lists the places of an id, and it can be decoded as a whole.

Shards are rows of a Parquet table, one per file, so Spark writes and reads
them on any storage and a lost task leaves nothing behind.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.frames import chunks, column, cut_lineage
from paddock.llm.part_ids import PartIds

#: The id that ends every document.
END_OF_TEXT = 0
#: Tokens after which a shard is complete; it ends with a whole document.
SHARD_TOKENS = 4_000_000
#: Bytes of text that are cut into pieces together.
SLICE_BYTES = 4_000_000
#: Bits between two entries of a plane's directory, as 64-bit words and as a power of two.
BLOCK_WORDS, BLOCK_SHIFT = 8, 9
#: Kinds of bytes: letters, digits, other visible signs, apostrophes, the space, and other white space.
#: Bytes of characters beyond ASCII are of no known kind.
UNKNOWN, LETTER, DIGIT, SIGN, APOSTROPHE, SPACE, BREAK = range(7)
KINDS = np.zeros(256, np.uint8)
KINDS[33:127] = SIGN
KINDS[[*range(65, 91), *range(97, 123)]] = LETTER
KINDS[48:58] = DIGIT
KINDS[39], KINDS[32], KINDS[9:14] = APOSTROPHE, SPACE, BREAK


class WaveletMatrix:
    """A sequence of ids as bit planes with running counts, highest binary digit first."""

    def __init__(self, length: int, zeros: np.ndarray, ones: np.ndarray, words: np.ndarray):
        self.length = length
        self.zeros = zeros  # per plane: how many of its bits are 0
        self.ones = ones  # per plane and block: ones before the block
        self.words = words  # per plane and block: the bits, as BLOCK_WORDS words

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        length, digits = len(ids), max(int(ids.max(initial=0)).bit_length(), 1)
        blocks = (length >> BLOCK_SHIFT) + 1
        zeros, planes = np.zeros(digits, np.int64), np.zeros((digits, blocks * BLOCK_WORDS * 8), np.uint8)
        for plane in range(digits):
            bit = (ids >> (digits - 1 - plane)) & 1 == 1
            bits = np.packbits(bit, bitorder="little")
            planes[plane, : len(bits)] = bits
            rest = np.flatnonzero(~bit)
            zeros[plane] = len(rest)
            ids = ids[np.concatenate([rest, np.flatnonzero(bit)])]
        words = planes.view("<u8").reshape(digits, blocks, BLOCK_WORDS)
        counts = np.bitwise_count(words).sum(axis=2, dtype=np.uint32)
        return cls(length, zeros, np.cumsum(counts, axis=1, dtype=np.uint32) - counts, words)

    def to_bytes(self) -> bytes:
        """Number of ids, planes and blocks, then zeros, directory and bits; all little-endian."""
        head = struct.pack("<3q", self.length, *self.ones.shape)
        return head + self.zeros.astype("<i8").tobytes() + self.ones.astype("<u4").tobytes() + self.words.tobytes()

    @classmethod
    def from_bytes(cls, content: bytes | memoryview) -> WaveletMatrix:
        length, digits, blocks = struct.unpack_from("<3q", content)
        zeros = np.frombuffer(content, "<i8", digits, 24)
        ones = np.frombuffer(content, "<u4", digits * blocks, 24 + 8 * digits)
        words = np.frombuffer(content, "<u8", digits * blocks * BLOCK_WORDS, 24 + 8 * digits + ones.nbytes)
        return cls(length, zeros, ones.reshape(digits, blocks), words.reshape(digits, blocks, BLOCK_WORDS))

    def rank(self, plane: int, places: np.ndarray) -> np.ndarray:
        """How many bits of a plane are 1 before each place."""
        block = places >> BLOCK_SHIFT
        used = np.clip((places & ((1 << BLOCK_SHIFT) - 1))[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64).astype(np.uint64)
        mask = np.where(used == 64, ~np.uint64(0), (np.uint64(1) << (used & np.uint64(63))) - np.uint64(1))
        return self.ones[plane, block] + np.bitwise_count(self.words[plane, block] & mask).sum(axis=1, dtype=np.int64)

    def select(self, plane: int, bit: int, numbers: np.ndarray) -> np.ndarray:
        """Place of the bit of each number (from 0) among the equal bits of a plane."""
        before = self.ones[plane].astype(np.int64)
        if not bit:
            before = (np.arange(len(before)) << BLOCK_SHIFT) - before
        found = []
        for some in np.array_split(numbers, len(numbers) // 4096 + 1):
            block = np.searchsorted(before, some, "right") - 1
            bits = np.unpackbits(self.words[plane, block].view(np.uint8), axis=1, bitorder="little") == bit
            inside = np.cumsum(bits, axis=1, dtype=np.int32) > (some - before[block])[:, None]
            found.append((block << BLOCK_SHIFT) + inside.argmax(axis=1))
        return np.concatenate(found)

    def access(self, places: Sequence[int] | np.ndarray) -> np.ndarray:
        """The ids at some places."""
        places = np.asarray(places, np.int64)
        ids = np.zeros(len(places), np.int64)
        for plane, zeros in enumerate(self.zeros):
            ones = self.rank(plane, places)
            bit = self.rank(plane, places + 1) > ones
            places = np.where(bit, zeros + ones, places - ones)
            ids = ids << 1 | bit
        return ids

    def span(self, token: int, start: int, stop: int) -> np.ndarray:
        """Where the token's occurrences between two places end up below the last plane."""
        edges = np.array([start, stop] if token >> len(self.zeros) == 0 else [0, 0], np.int64)
        for plane, zeros in enumerate(self.zeros):
            ones = self.rank(plane, edges)
            edges = zeros + ones if token >> (len(self.zeros) - 1 - plane) & 1 else edges - ones
        return edges

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Occurrences of a token from start up to, but not at, stop."""
        first, last = self.span(token, start, self.length if stop is None else stop)
        return max(int(last - first), 0)

    def find(self, token: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Places of a token from start up to, but not at, stop, in ascending order."""
        places = np.arange(*self.span(token, start, self.length if stop is None else stop))
        for plane in reversed(range(len(self.zeros)) if len(places) else ()):
            bit = token >> (len(self.zeros) - 1 - plane) & 1
            places = self.select(plane, bit, places - self.zeros[plane] if bit else places)
        return places

    def decode(self) -> np.ndarray:
        """All ids, from the last plane up."""
        ids = np.zeros(self.length, "<u4")
        for plane in reversed(range(len(self.zeros))):
            bit = np.unpackbits(self.words[plane].reshape(-1).view(np.uint8), count=self.length, bitorder="little") == 1
            above = np.empty_like(ids)
            above[np.flatnonzero(~bit)] = ids[: self.zeros[plane]]
            above[np.flatnonzero(bit)] = ids[self.zeros[plane] :] | np.uint32(1 << (len(self.zeros) - 1 - plane))
            ids = above
        return ids


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """After which bytes UTF-8 text can be cut so that a byte-level tokenizer encodes the parts separately.

    Such tokenizers first cut a text into runs of letters, of digits or of
    other signs, each with one space before it, and white space. A cut is safe
    at any border of two runs. Letters of the Latin-1 block count as letters;
    no text is cut beside other characters beyond ASCII, except before a space
    that a known character follows.
    """
    kind = KINDS[data]
    latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    kind[latin] = kind[latin + 1] = LETTER
    before, after = kind[:-1], kind[1:]
    visible = (kind > UNKNOWN) & (kind < SPACE)
    cut = visible[:-1] & (before != after) & (after != UNKNOWN)
    # An apostrophe binds some letters after it and belongs to the signs beside it.
    cut &= (before != APOSTROPHE) | (after >= SPACE)
    cut &= (before != SIGN) | (after != APOSTROPHE)
    # One line break between two words is a part; of several, the last one is on its own.
    cut[1:] |= visible[:-2] & (before[1:] == BREAK) & visible[2:]
    # A word takes the space before it along.
    cut[:-1] |= (after[:-1] == SPACE) & visible[2:]
    return cut


@lru_cache(maxsize=2)
def part_ids(path: str) -> PartIds:
    return PartIds(path)


def token_ids(texts: pa.Array, parts: PartIds) -> tuple[np.ndarray, np.ndarray]:
    """Byte-level ids of all texts in a row, and where each text's ids end; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    total = int(ends[-1]) if len(ends) else 0
    if not total:
        return np.zeros(0, "<u4"), np.zeros(len(ends), np.int64)
    first = int(np.frombuffer(texts.buffers()[1], "<i8")[texts.offset])
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first : first + total]
    cut = np.ones(total + 1, bool)
    cut[1:-1] = safe_cuts(data)
    cut[ends] = True
    cuts = np.flatnonzero(cut)
    found, counts, start = [], [], 0
    while start < len(cuts) - 1:
        stop = max(int(np.searchsorted(cuts, cuts[start] + SLICE_BYTES, "right")), start + 2)
        ids, sizes = parts.concatenated(data, cuts[start:stop])
        found.append(ids)
        counts.append(sizes)
        start = stop - 1
    before = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
    return np.concatenate(found), before[np.searchsorted(cuts, ends)]


def encode(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """The key and the token ids of every whole text, END_OF_TEXT included, as little-endian integers.

    tokenizer is the path of a byte-level tokenizers file, present on every
    machine (default: byte_bpe_50k.json in TOKENIZER_DIR). A null text counts
    as empty. The column `width` has the bytes per id: 2 if the vocabulary allows.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = docs.select(column(key).alias("key"), column(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, 1):
                parts = part_ids(path)
                width = 2 if parts.tokenizer.get_vocab_size() <= 1 << 16 else 4
                ids, ends = token_ids(part.column(1), parts)
                end = END_OF_TEXT.to_bytes(width, "little")
                packed = [x.tobytes() + end for x in np.split(ids.astype(f"<u{width}"), ends[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([width] * len(packed), pa.int32()), pa.array(packed, pa.binary())], names=schema.names
                )

    schema = T.StructType([rows.schema["key"], T.StructField("width", T.IntegerType()), T.StructField("ids", T.BinaryType())])
    return rows.mapInArrow(run, schema)


def write(encoded: DataFrame, folder: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Write encoded documents to a new folder, in ascending order of their keys.

    Each file holds one shard: its number (part, place), the keys of its
    documents, the number of tokens of each, of all, and their wavelet matrix.
    Documents stay whole. Repeated keys keep a place each; null keys come first.
    """
    rows = cut_lineage(encoded, compression="zstd")
    total = rows.agg(F.sum(F.octet_length("ids") / F.col("width"))).first()[0] or 0
    ordered = rows.repartitionByRange(int(total // shard_tokens) + 1, "key").sortWithinPartitions("key", "ids")
    schema = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("place", T.IntegerType()),
            T.StructField("keys", T.ArrayType(rows.schema["key"].dataType)),
            T.StructField("lengths", T.ArrayType(T.LongType())),
            T.StructField("tokens", T.LongType()),
            T.StructField("content", T.BinaryType()),
        ]
    )

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, keys, ids, tokens = TaskContext.get().partitionId(), 0, [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(ids))
            lengths = pa.array([len(i) for i in ids], pa.int64())
            values = [pa.concat_arrays(keys), lengths]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in values]
            fixed = [pa.array([part], pa.int32()), pa.array([place], pa.int32())]
            rest = [pa.array([matrix.length], pa.int64()), pa.array([matrix.to_bytes()], pa.binary())]
            return pa.RecordBatch.from_arrays([*fixed, *lists, *rest], names=schema.names)

        for batch in batches:
            first = 0
            widths = batch.column(1).to_pylist()
            for row, (width, packed) in enumerate(zip(widths, batch.column(2).to_pylist()), 1):
                ids.append(np.frombuffer(packed, f"<u{width}"))
                tokens += len(ids[-1])
                if tokens >= shard_tokens or row == batch.num_rows:
                    keys.append(batch.column(0).slice(first, row - first))
                    first = row
                if tokens >= shard_tokens:
                    yield shard()
                    place, keys, ids, tokens = place + 1, [], [], 0
        if ids:
            yield shard()

    ordered.mapInArrow(shards, schema).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of a folder, one row each."""
    return spark.read.parquet(folder)


def digest(shards: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document, decoded from the shards.

    Returns the key, start (the number of tokens of all documents before it),
    n_tokens and the CRC-32 of its ids as 32-bit integers.
    """
    schema = T.StructType(
        [
            T.StructField(key, shards.schema["keys"].dataType.elementType),
            *[T.StructField(n, T.IntegerType()) for n in ("part", "place")],
            *[T.StructField(n, T.LongType()) for n in ("inside", "n_tokens", "ids_crc32")],
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, lengths = batch.column(2)[row].values, batch.column(3)[row].values.to_numpy()
                ids = WaveletMatrix.from_bytes(batch.column(4)[row].as_buffer()).decode()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(document) for document in np.split(ids, ends[:-1])]
                number = [pa.array([batch.column(c)[row].as_py()] * len(keys), pa.int32()) for c in (0, 1)]
                rest = [pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays([keys, *number, *rest], names=schema.names)

    found = shards.select("part", "place", "keys", "lengths", "content").mapInArrow(run, schema)
    # Only the sizes of the shards, one row for millions of tokens, meet in one task.
    earlier = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "place", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    return found.join(starts, ["part", "place"]).select(
        column(key), (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )


def occurrences(shards: DataFrame, token: int, key: str = "doc_id") -> DataFrame:
    """Every place of a token: the key of its document and the offset there; no shard is unpacked."""
    of_key = T.StructField(key, shards.schema["keys"].dataType.elementType)
    schema = T.StructType([of_key, T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ends = np.cumsum(batch.column(1)[row].values.to_numpy())
                places = WaveletMatrix.from_bytes(batch.column(2)[row].as_buffer()).find(token)
                owner = np.searchsorted(ends, places, "right")
                offsets = places - np.concatenate([[0], ends])[owner]
                yield pa.RecordBatch.from_arrays([batch.column(0)[row].values.take(pa.array(owner)), pa.array(offsets)], names=schema.names)

    return shards.select("keys", "lengths", "content").mapInArrow(run, schema)


def new_folder(spark: SparkSession) -> str:
    """A folder for shards that doesn't exist yet, on shared storage."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{shared.rstrip('/')}/token-shards-{uuid.uuid4().hex}"
