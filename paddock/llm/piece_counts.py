"""Count the tokens of texts under a given table of pieces and integer scores.

A text is cut into pieces of the table and unknown characters so that the total
score is greatest; of equal cuts, the one with the fewest tokens counts, then
the one with the fewest unknown characters. Aho-Corasick lists the pieces that
end at each character, and dynamic programming keeps the best totals there.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from paddock.llm.frames import annotate

#: What an unknown character costs below the lowest score of the table.
UNKNOWN_PENALTY = 10_000
#: Characters of parts whose totals a worker remembers before it starts anew, and the longest such part.
REMEMBERED, LONGEST = 8_000_000, 40
COUNTS = ["token_count", "unknown_count", "total_score"]


class PieceTotals(dict):
    """Maps a part of a text to its (score, -tokens, -unknown characters)."""

    def __init__(self, scores: dict[str, int]):
        super().__init__()
        self.scores = {piece: score for piece, score in scores.items() if piece}
        self.unknown = min(self.scores.values(), default=0) - UNKNOWN_PENALTY
        self.longest = max(map(len, self.scores), default=1)
        self.size = 0
        self.matches = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            self.matches.add_word(piece, (len(piece), score))
        if self.scores:
            self.matches.make_automaton()
        # No piece reaches across the front of a blank that stands in pieces at their start alone.
        inside = {c for piece in self.scores for c in piece[1:]}
        blanks = "".join(c for c in " \t\n\r" if c not in inside)
        self.parts = re.compile(f"(?s:.)[^{blanks}]*" if blanks else "(?s:.+)")

    def __missing__(self, part: str) -> tuple[int, int, int]:
        total = self.best(part)
        if len(part) <= LONGEST:
            if self.size > REMEMBERED:
                self.clear()
                self.size = 0
            self[part] = total
            self.size += len(part)
        return total

    def best(self, part: str) -> tuple[int, int, int]:
        """Totals of the best cut; only those of the last few characters are kept."""
        ring = self.longest + 1
        totals = [(0, 0, 0)] * ring
        ends = self.matches.iter(part) if self.scores else iter(())
        last, found = next(ends, (-1, None))
        for at, character in enumerate(part):
            top = None
            if character not in self.scores:
                score, tokens, unknown = totals[at % ring]
                top = (score + self.unknown, tokens - 1, unknown - 1)
            while last == at:
                length, worth = found
                score, tokens, unknown = totals[(at + 1 - length) % ring]
                total = (score + worth, tokens - 1, unknown)
                if top is None or total > top:
                    top = total
                last, found = next(ends, (-1, None))
            totals[(at + 1) % ring] = top
        return totals[len(part) % ring]

    def of_text(self, text: str) -> tuple[int, int, int]:
        """Number of tokens, number of unknown characters and total score of a whole text."""
        score = tokens = unknown = 0
        for match in self.parts.finditer(text):
            s, t, u = self[match[0]]
            score, tokens, unknown = score + s, tokens - t, unknown - u
        return tokens, unknown, score


@lru_cache(maxsize=1)
def totals_of(pieces: tuple[tuple[str, int], ...]) -> PieceTotals:
    return PieceTotals(dict(pieces))


def count_pieces(docs: DataFrame, pieces: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Append token_count, unknown_count and total_score of every whole text; input columns are in `row`.

    pieces has the columns piece and score; a vocabulary fits every worker, so
    all of it is sent there. Nothing is normalised. The counts are 0 for an
    empty text and null for a null one. With an empty table every character is unknown.
    """
    rows = pieces.select("piece", "score").where("piece is not null and score is not null").collect()
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted((r.piece, int(r.score)) for r in rows)))

    def counts(texts: pa.Array) -> list[list[int | None]]:
        totals = totals_of(shared.value)
        found = [(None, None, None) if t is None else totals.of_text(t) for t in texts.to_pylist()]
        return [list(column) for column in zip(*found)]

    return annotate(docs, text, counts, [T.StructField(name, T.LongType()) for name in COUNTS], carry)
