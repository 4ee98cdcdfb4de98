"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

Encoding is a monoid: the ids of two neighbouring byte strings determine the
ids of their concatenation. A long piece is encoded half by half, and two
halves are joined by encoding anew only a window around their border.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.frames import annotate, column

#: Splits a text into pieces that are encoded separately.
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A cheaper cut into words that no piece crosses; most words repeat.
WORD = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Pieces up to this many bytes are merged directly; their encodings are remembered.
LEAF_BYTES = 6
#: Windows above this many bytes keep their possible merges in a heap.
HEAP_BYTES = 128
#: Words longer than this many characters are not remembered.
WORD_LENGTH = 32
#: Encodings that a worker remembers, of words and of windows, before it starts anew.
REMEMBERED = 600_000


class BytePairEncoder(dict):
    """Maps a word with its space to its token ids, packed as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.windows: dict[bytes, list[int]] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.token = {rank: token for token, rank in ranks.items()}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        letters = word.isalpha() or (word[0] == " " and word[1:].isalpha())
        pieces = [word] if letters else PIECE.findall(word)
        if len(pieces) > 1:
            packed = b"".join([self[piece] for piece in pieces])
        else:
            packed = array("i", self.encode_piece(word.encode())).tobytes()
        if len(word) <= WORD_LENGTH:
            self[word] = packed
        return packed

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        rank = self.ranks.get(piece)
        return self.tree(piece) if rank is None else [rank]

    def tree(self, piece: bytes) -> list[int]:
        """Encode both halves, then join them.

        The left part of a long piece is a power of two long, so that runs of
        one character are cut where their tokens end.
        """
        size = len(piece)
        if size <= LEAF_BYTES:
            return self.window(piece)
        middle = size // 2 if size < HEAP_BYTES else 1 << (size - 1).bit_length() - 1
        return self.join(self.tree(piece[:middle]), self.tree(piece[middle:]))

    def window(self, piece: bytes) -> list[int]:
        """Encode a few bytes, or look them up: word parts repeat far more often than words."""
        ids = self.windows.get(piece)
        if ids is None:
            ids = self.merge(piece) if len(piece) <= HEAP_BYTES else self.merge_long(piece)
            if len(piece) <= WORD_LENGTH:
                if len(self.windows) >= REMEMBERED:
                    self.windows.clear()
                self.windows[piece] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Merge the neighbours of lowest rank, leftmost first, until none can merge."""
        ranks, never = self.ranks, 1 << 31
        rank = ranks.get
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [rank(piece[i : i + 2], never) for i in range(len(piece) - 1)]
        while pairs and (best := min(pairs)) < never:
            i = pairs.index(best)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], never)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], never)
        return [ranks[p] for p in parts]

    def merge_long(self, piece: bytes) -> list[int]:
        """The same merges for a long window, with the candidates in a heap."""
        ranks, size = self.ranks, len(piece)
        end = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        heap = [(r, i, i + 1, i + 2) for i in range(size - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, middle, stop = heappop(heap)
            if end[i] != middle or middle >= size or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < size:
                before[stop] = i
            for a in (before[i], i):
                if a >= 0 and (b := end[a]) < size and (r := ranks.get(piece[a : end[b]])) is not None:
                    heappush(heap, (r, a, b, end[b]))
        found, i = [], 0
        while i < size:
            found.append(ranks[piece[i : end[i]]])
            i = end[i]
        return found

    def stable(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their bytes are encoded together.

        A sequence whose neighbours are all stable is the encoding of its
        bytes: the first merge across a border would also happen in the
        encoding of the two tokens beside that border.
        """
        known = self.neighbours.get((left, right))
        if known is None:
            if len(self.neighbours) >= REMEMBERED:
                self.neighbours.clear()
            known = self.merge(self.token[left] + self.token[right]) == [left, right]
            self.neighbours[left, right] = known
        return known

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of the concatenation: widen the window until both its borders are stable."""
        if self.stable(left[-1], right[0]):
            return left + right
        width = 1
        while True:
            a, b = max(len(left) - width, 0), min(width, len(right))
            middle = self.window(b"".join([self.token[t] for t in left[a:] + right[:b]]))
            if (a == 0 or self.stable(left[a - 1], middle[0])) and (
                b == len(right) or self.stable(middle[-1], right[b])
            ):
                return left[:a] + middle + right[b:]
            width *= 2


@lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return BytePairEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def rank_file(folder: str | None, name: str) -> str:
    """Path of a vocabulary file; the folder defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, text: str = "text", ranks: str | None = None, carry: list[str] | None = None) -> DataFrame:
    """Append the token ids of every whole text as `ids`; input columns are in `row`.

    ranks is the path of the rank file, present on every machine (default:
    byte_bpe_multi_50k.tiktoken in TOKENIZER_DIR). A null text counts as
    empty and has no ids.
    """
    path = ranks or rank_file(None, "byte_bpe_multi_50k.tiktoken")

    def ids(texts: pa.Array) -> list[pa.Array]:
        words = encoder(path)
        packed = [b"".join(map(words.__getitem__, WORD.findall(t or ""))) for t in texts.to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
        return [pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), "<i4"))]

    return annotate(docs, text, ids, [T.StructField("ids", T.ArrayType(T.IntegerType()))], carry)


def join_bytes(parts: list[bytes]) -> bytes:
    """Concatenate up the tree: short runs at once, then their halves."""
    if len(parts) <= 4096:
        return b"".join(parts)
    middle = len(parts) // 2
    return join_bytes(parts[:middle]) + join_bytes(parts[middle:])


def decode(encoded: DataFrame, ids: str = "ids", ranks: str | None = None) -> DataFrame:
    """Append the bytes that the ids stand for as `decoded`; null ids decode to no bytes."""
    path = ranks or rank_file(None, "byte_bpe_multi_50k.tiktoken")
    source = encoded.select(*[column(c) for c in encoded.columns if c != "decoded"])
    position = source.columns.index(ids)
    schema = T.StructType([*source.schema.fields, T.StructField("decoded", T.BinaryType())])

    def run(batches):
        token = encoder(path).token
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [join_bytes([token[i] for i in row or ()]) for row in part.column(position).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=schema.names)

    return source.mapInArrow(run, schema)


def digest(decoded: DataFrame) -> DataFrame:
    """One row per document: number of tokens and SHA-256 of its ids and of its decoded bytes."""
    return decoded.select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
