"""Token ids of text parts that a tokenizer encodes on their own, each encoded once and remembered."""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

#: Characters of remembered parts after which a worker starts anew.
REMEMBERED_CHARACTERS = 5_000_000
#: Longer parts rarely repeat and are not remembered.
PART_LENGTH = 40


def is_word(part: str) -> bool:
    """Letters only, in lower case too, but for one space before them."""
    word = part[1:] if part[:1] == " " else part
    return word.isalpha() and word.lower().isalpha()


class PartIds:
    """Looks up the ids of parts; new ones are encoded together.

    The tokenizer must be a byte-level one that never cuts a run of letters,
    one space before it included. Words then skip its search for such cuts,
    which takes half of the time.
    """

    def __init__(self, path: str):
        # Every core has a task of its own, so threads inside one only cost time.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        # Their names in a text are then ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.uncut = Tokenizer.from_file(path)
        self.uncut.encode_special_tokens = True
        self.uncut.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {}
        self.characters = 0

    def packed(self, parts: list[str]) -> list[bytes]:
        """Ids of each part as 32-bit integers."""
        if self.characters > REMEMBERED_CHARACTERS:
            self.known, self.characters = {}, 0
        found = list(map(self.known.get, parts))
        new: dict[bool, list[int]] = {True: [], False: []}
        for i, ids in enumerate(found):
            if ids is None:
                new[is_word(parts[i])].append(i)
        for words, places in new.items():
            tokenizer = self.uncut if words else self.tokenizer
            encoded = tokenizer.encode_batch_fast([parts[i] for i in places], add_special_tokens=False)
            for i, part in zip(places, encoded):
                found[i] = array("I", part.ids).tobytes()
                if len(parts[i]) <= PART_LENGTH:
                    self.known[parts[i]] = found[i]
                    self.characters += len(parts[i])
        return found

    def concatenated(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive parts of UTF-8 text, given by their edges, and the number of ids of each."""
        offsets = pa.py_buffer((edges - edges[0]).astype("<i4"))
        text = pa.py_buffer(data[edges[0] : edges[-1]])
        parts = pa.StringArray.from_buffers(len(edges) - 1, offsets, text).dictionary_encode()
        packed = self.packed(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        of_part = parts.indices.to_numpy()
        counts = sizes[of_part]
        shift = (np.cumsum(sizes) - sizes)[of_part] - (np.cumsum(counts) - counts)
        return np.frombuffer(b"".join(packed), "<u4")[np.repeat(shift, counts) + np.arange(counts.sum())], counts
