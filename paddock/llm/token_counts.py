"""Count the tokens of texts under a unigram vocabulary, without building the tokens.

Aho-Corasick enumerates the vocabulary pieces inside each word; dynamic
programming keeps, for every end position, only the best score and its number
of pieces.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from paddock.llm.frames import annotate

#: The character that stands for a space inside pieces.
SPACE = "▁"
#: What an unknown character costs below the worst piece of the vocabulary.
UNKNOWN_PENALTY = 10.0
#: Word counts that a worker remembers before it starts anew.
REMEMBERED = 400_000
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCounter(dict):
    """Maps a word, spaces before it included, to its number of tokens.

    Ties go to the piece that starts first, as in the tokenizers library: of
    two equal scores at one end position, the earlier start was seen first and
    only a strictly better one replaces it. A character that no single-character
    piece covers counts as one token per UTF-8 byte.

    Words are counted apart from each other, which is exact as long as no
    piece holds a space after another character.
    """

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("a piece of the vocabulary crosses a word border")
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.single = {piece for piece in scores if len(piece) == 1}
        self.matches = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = self.count(word)
        if len(word) <= 64:
            self[word] = count
        return count

    def count(self, word: str) -> int:
        """Number of tokens on the best path through one word."""
        size = len(word)
        found: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        for last, piece in self.matches.iter(word):
            found[last + 1].append(piece)
        best, pieces = [0.0] * (size + 1), [0] * (size + 1)
        for end in range(1, size + 1):
            character = word[end - 1]
            top, number = None, 0
            for length, score in sorted(found[end], reverse=True):
                total = best[end - length] + score
                if top is None or total > top:
                    top, number = total, pieces[end - length] + 1
            if character not in self.single:
                total = best[end - 1] + self.unknown
                if top is None or total > top:
                    top, number = total, pieces[end - 1] + len(character.encode())
            best[end], pieces[end] = top, number
        return pieces[size]

    def count_text(self, text: str) -> int:
        """Number of tokens of a whole text; it is read as if a space stood before it."""
        return sum(map(self.__getitem__, WORD.findall(SPACE + text.replace(" ", SPACE)))) if text else 0


def vocabulary(path: str) -> dict[str, float]:
    """Ordinary pieces and their scores from a sentencepiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ordinary = [
        i
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    return {model.id_to_piece(i): model.get_score(i) for i in ordinary}


@lru_cache(maxsize=2)
def counter(path: str) -> PieceCounter:
    return PieceCounter(vocabulary(path))


def count_tokens(
    docs: DataFrame, text: str = "text", model: str | None = None, carry: list[str] | None = None
) -> DataFrame:
    """Append the number of tokens of every whole text as `n_tokens`; input columns are in `row`.

    model is the path of a sentencepiece model file, present on every machine,
    whose pieces and scores are used as a unigram vocabulary (default:
    piece_bpe_32k.model in TOKENIZER_DIR). Null and empty texts have 0 tokens.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def counts(texts: pa.Array) -> list[np.ndarray]:
        words = counter(path)
        return [np.array([words.count_text(t or "") for t in texts.to_pylist()], np.int64)]

    return annotate(docs, text, counts, [T.StructField("n_tokens", T.LongType())], carry)
