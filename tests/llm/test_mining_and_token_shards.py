"""Hard negatives, phrases and token shards against plain versions of their results, on small made-up tables."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from paddock.llm import collocations, hard_negatives, token_shards

WORDS = "the of and river stone light under green small walk house rain window paper seven".split()


def expected_negatives(rows: dict[int, tuple[int, np.ndarray]], anchors, scale: int) -> list[tuple]:
    whole = {i: np.floor(scale * v).astype(int) for i, (_, v) in rows.items()}
    found = []
    for anchor in anchors:
        order = sorted((-int(whole[anchor] @ v), i) for i, v in whole.items() if i != anchor)
        for score, positive in [x for x in order if rows[x[1]][0] == rows[anchor][0]][:5]:
            inside = [(s, i) for s, i in order if rows[i][0] != rows[anchor][0] and -30 * score <= -100 * s <= -90 * score]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(inside[:10], 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [1.0, 0.02])
def test_hard_negatives_equal_brute_force(spark, spread):
    """Also with vectors of one strong component, where the threshold ends most searches."""
    draw = np.random.default_rng(3)
    vectors = draw.normal(0, 0.2, (900, 4)).round(2) * [1, spread, spread, spread]
    rows = {i: (int(draw.integers(0, 3)), v) for i, v in enumerate(vectors)}
    table = [(i, label, v.tolist(), "clash") for i, (label, v) in rows.items()]
    table += table[:30] + [(901, None, [0.1] * 4, ""), (902, 1, None, ""), (903, 1, [], ""), (904, 1, [0.1, None, 0.1, 0.1], "")]
    table += [(905, 1, [float("nan")] * 4, ""), (906, 1, [float("inf")] * 4, ""), (None, 1, [0.1] * 4, "")]
    frame = spark.createDataFrame(table, "vec_id long, label int, embedding array<double>, rank string")
    found = hard_negatives.mine(frame, frame.vec_id % 50 == 0)
    assert sorted(map(tuple, found.collect())) == expected_negatives(rows, range(0, 900, 50), 256)
    assert hard_negatives.mine(frame.where("false"), frame.vec_id % 50 == 0).count() == 0


def test_the_threshold_ends_searches_of_vectors_with_one_strong_component(monkeypatch):
    draw = np.random.default_rng(5)
    vectors = np.floor(draw.normal(0, 50, (8000, 4)) * [1, 0.02, 0.02, 0.02])
    block = hard_negatives.LabelledBlock(np.arange(8000), np.zeros(8000, int), vectors)
    looks = []
    monkeypatch.setattr(block, "windows", lambda rows, *rest, f=block.windows: looks.append(rows) or f(rows, *rest))
    everything = np.tile([[[-(2**63), 2**63 - 1]]], (20, 1, 1))
    block.search(vectors[:20], np.arange(20), np.zeros(20, int), everything, True, 5)
    whole = sum(isinstance(rows, slice) for rows in looks)
    assert whole <= 2


def expected_phrases(rows, least: int, first: int) -> list[tuple]:
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    expected = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {part for p, a in phrases.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        found = []
        for p, a in phrases.items():
            if p not in inside:
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        expected += [(lang, rank, p.decode(), -a, l, r, sizes[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(found)[:first], 1)]
    return sorted(expected)


def test_phrases_equal_brute_force(spark, monkeypatch):
    # Small slices, so that texts are cut inside pieces.
    draw = random.Random(2)
    signs = [" ", " ", " ", " ", "  ", "\t", ", ", ".\n", "!"]
    texts = ["".join(w.title() + draw.choice(signs) for w in draw.choices(WORDS[:9], k=draw.randint(0, 60))) for _ in range(150)]
    rows = [(t, draw.choice(["en", "de", None])) for t in texts] + [(None, "en"), ("", None), (" .\t", "fr"), ("É é É", "fr")] * 2
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "text string, lang string, phrase string").repartition(5)
    found = collocations.mine(frame, least=4, first=40)
    assert sorted(map(tuple, found.collect())) == expected_phrases(rows, 4, 40)
    assert collocations.mine(frame.where("false")).count() == 0


def test_phrases_of_a_long_text_cross_its_slices(monkeypatch):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 50)
    text = " ".join(WORDS * 8) + ". " + "x" * 200 + " end"
    rows = list(collocations.corpus_rows(pa.array(["en"]), pa.array([text]), 3, np.zeros(collocations.LISTED, np.uint64)))
    codes = [np.frombuffer(r.column(2)[0].as_py(), "<u2").reshape(2, -1)[0] for r in rows]
    words = [np.count_nonzero(r.column(1)[0].values.to_numpy()[code]) for r, code in zip(rows, codes)]
    assert len(rows) > 2 and [n for n in words if n] == [len(WORDS) * 8, 2]
    assert sum(size["n"] for r in rows for size in r.column(4)[0].as_py()) == len(WORDS) * 8 + 2


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    exact.encode_special_tokens = True
    return exact


def test_part_by_part_ids_equal_those_of_whole_texts(tokenizer):
    signs = [" ", " ", "ab", "'s", "\n", "\t", "　", "\xa0", "é", "漢", "😀", "1", ".", "\x85", "ж", "\x1c", "“", "×", "("]
    draw = random.Random(1)
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 30))) for _ in range(4000)] + [None, "<|endoftext|>"]
    parts = token_shards.part_ids(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids, ends = token_shards.token_ids(pa.array(texts).slice(7), parts)
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts[7:]]
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == expected


def test_shards_give_back_every_document(spark, scratch_dir, tokenizer):
    texts = [None, "", " ", "same text", "same text", "word " * 3000, *[" ".join(WORDS[: i % 15]) for i in range(60)]]
    rows = [(i * 3 - 20, t, 1) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([*rows, (None, "no key", 1)], "doc_id long, text string, start int").repartition(4)
    token_shards.write(token_shards.encode(frame), f"{scratch_dir}/shards", shard_tokens=500)
    shards = token_shards.read(spark, f"{scratch_dir}/shards")
    assert shards.count() > 3
    start, expected, places = 0, [], []
    house = tokenizer.encode(" house", add_special_tokens=False).ids[0]
    for key, text, _ in [(None, "no key", 1), *rows]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        places += [(key, i) for i, token in enumerate(ids) if token == house]
        start += len(ids)
    order = lambda row: (row[0] is not None, *row[1:])
    assert sorted(map(tuple, token_shards.digest(shards).collect()), key=order) == expected
    assert sorted(map(tuple, token_shards.occurrences(shards, house).collect())) == places


def test_an_empty_table_gives_no_shards(spark, scratch_dir):
    none = spark.createDataFrame([], "doc_id long, text string")
    token_shards.write(token_shards.encode(none), f"{scratch_dir}/none")
    assert token_shards.digest(token_shards.read(spark, f"{scratch_dir}/none")).count() == 0


@pytest.mark.parametrize("ids", [[], [0], [5], [0] * 512, [7, 50000] * 3000, list(range(1500))])
def test_a_wavelet_matrix_answers_without_unpacking(ids):
    ids = np.array(ids, "<u4")
    matrix = token_shards.WaveletMatrix.from_bytes(token_shards.WaveletMatrix.of(ids).to_bytes())
    assert (matrix.decode() == ids).all() and matrix.length == len(ids)
    assert (matrix.access(range(len(ids))) == ids).all()
    for token in {*ids[:3].tolist(), 6, 1 << 30}:
        assert matrix.find(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, 1, len(ids) // 2) == (ids[1 : len(ids) // 2] == token).sum() or not len(ids)
