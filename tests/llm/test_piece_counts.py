"""Token counts under a table of pieces, against every possible cut."""

from __future__ import annotations

import random

from paddock.llm.piece_counts import PieceTotals, count_pieces


def brute_force(text: str, scores: dict[str, int]) -> tuple[int, int, int]:
    """Tokens, unknown characters and score of the best of all cuts."""
    def cuts(rest: str):
        if not rest:
            yield 0, 0, 0
        for size in range(1, len(rest) + 1):
            known = rest[:size] in scores
            if known or size == 1:
                worth = scores[rest[:size]] if known else min(scores.values(), default=0) - 10_000
                for score, tokens, unknown in cuts(rest[size:]):
                    yield score + worth, tokens - 1, unknown - (not known)
    score, tokens, unknown = max(cuts(text))
    return -tokens, -unknown, score


def test_equals_the_best_of_all_cuts():
    draw = random.Random(5)
    for blanks in (" ", " a"):
        for _ in range(150):
            texts = ["".join(draw.choices("ab \né", k=draw.randint(1, 3))) for _ in range(6)]
            scores = {t: -draw.randint(1, 4) for t in texts if blanks == " a" or not set(t[1:]) & {" ", "\n"}}
            text = "".join(draw.choices("ab \né😀", k=9))
            assert PieceTotals(scores).of_text(text) == brute_force(text, scores), (text, scores)


def test_odd_texts(spark):
    pieces = spark.createDataFrame([("ab", -2), ("a", -1), (" b", -3)], "piece string, score long")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "ab b"), (4, "x" * 100_000), (5, "\n")], "token_count long, text string")
    found = {r.row.token_count: r[1:] for r in count_pieces(docs, pieces).collect()}
    assert found == {1: (None,) * 3, 2: (0, 0, 0), 3: (2, 0, -5), 4: (100_000, 100_000, -10_003 * 100_000), 5: (1, 1, -10_003)}
    assert count_pieces(docs.limit(0), pieces).count() == 0
