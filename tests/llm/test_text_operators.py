"""The text operators against plain versions of their results, on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from paddock.llm import (
    byte_bpe,
    fingerprints,
    frames,
    language_id,
    license_scan,
    ngram_join,
    packing,
    quality,
    secret_scan,
    token_counts,
    top_k,
)

WORDS = "the of and river stone light under green small walk house rain window paper seven".split()
#: Made-up texts: null, empty, blank, one word, repeated, very long, other scripts.
ODD = [None, "", " \n\t ", "word", "same text twice here now", "same text twice here now", "a" * 5000, "é ñ ß 漢字 😀", "x y"]


def prose(words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    copies = [prose(120, 1) + f" tail {i}" for i in range(12)]
    return [*ODD, *[prose(60 + i, 50 + i) for i in range(20)], *copies, prose(9000, 3)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with extra columns that bear the names of outputs."""
    rows = [(i * 7, t, "clash", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, score double").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def test_byte_ids_equal_those_of_tiktoken_and_decode_to_the_text(docs, texts, empty):
    found = byte_bpe.decode(byte_bpe.encode(docs))
    ranks = byte_bpe.encoder(byte_bpe.rank_file(None, "byte_bpe_multi_50k.tiktoken")).ranks
    exact = tiktoken.Encoding("test", pat_str=byte_bpe.PIECE.pattern, mergeable_ranks=ranks, special_tokens={})
    for row in found.select("row.doc_id", "ids", "decoded").collect():
        text = texts[row.doc_id // 7] or ""
        assert row.ids == exact.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert byte_bpe.digest(byte_bpe.decode(byte_bpe.encode(empty))).count() == 0


def test_token_counts_equal_the_unigram_tokenizer(docs, texts):
    scores = token_counts.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [("<unk>", 0.0), *[(f"<0x{i:02X}>", 0.0) for i in range(256)], *scores.items()]
    exact = Tokenizer(models.Unigram(pieces, 0, True))
    for row in token_counts.count_tokens(docs).select("row.doc_id", "n_tokens").collect():
        text = texts[row.doc_id // 7]
        assert row.n_tokens == (len(exact.encode("▁" + text.replace(" ", "▁")).ids) if text else 0)


def test_near_duplicates_equal_brute_force(docs, texts, empty):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    component = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and 100 * len(one & other) >= 75 * len(one | other):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    found = by_id(ngram_join.join(docs))
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {
        i * 7: (len(s), component[i] * 7) for i, s in enumerate(sets)
    }
    assert ngram_join.join(empty).count() == 0


def test_sequences_are_full_and_without_gaps(docs, empty):
    rows = packing.pack(packing.token_pieces(docs)).toPandas().sort_values(["sequence_id", "offset"])
    grouped = rows.groupby("sequence_id")["length"]
    assert (rows["offset"] == grouped.cumsum() - rows["length"]).all()
    assert grouped.sum().max() <= packing.CAPACITY
    assert rows["sequence_id"].nunique() == -(-rows["length"].sum() // packing.CAPACITY)
    assert set(rows["doc_id"]) == {r.doc_id for r in docs.collect()}
    assert packing.pack(packing.token_pieces(empty)).count() == 0


def test_word_ids_equal_the_tokenizer(texts):
    import pyarrow as pa

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = packing.WordIds(path)
    some = [*texts, "it's x'sty 'LL É́a İ ab''s), end.", "ΑΣ Σ \x1c x"]
    ids, ends = words.texts(pa.array(some))
    for text, found in zip(some, np.split(ids, ends[:-1])):
        assert found.tolist() == words.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = {i: draw.normal(0, 0.2, 6).round(1).tolist() for i in range(300)}
    unusable = {300: None, 301: [], 302: [0.1, None, 0.0], 303: [float("nan")] * 6, 304: [float("inf")] * 6}
    rows = spark.createDataFrame([*vectors.items(), *unusable.items()], "vec_id long, embedding array<float>")
    found = top_k.search(rows, rows.vec_id % 20 == 0, k=5).collect()
    whole = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items()}
    expected = []
    for query in range(0, 300, 20):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, found)) == expected


@pytest.mark.parametrize("size", [300.0, 3e6])
def test_top_k_is_exact_for_large_components(spark, size):
    draw = np.random.default_rng(5)
    vectors = [(size + draw.integers(0, 9, 8) / 64).tolist() for _ in range(120)]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    whole = [[int(64 * x) for x in v] for v in vectors]
    scores = sorted((-sum(a * b for a, b in zip(whole[0], v)), i) for i, v in enumerate(whole) if i)
    found = top_k.search(rows, rows.vec_id == 0, k=20).orderBy("rank").collect()
    assert [(-r.score, r.vec_id) for r in found] == scores[:20]


def test_the_next_document_is_found_among_many_groups_of_ids(spark):
    ids = [-5, *range(0, 300 * 257, 257), 1 << 62]
    rows = fingerprints.with_next(spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string"), ["text"])
    assert sorted((r.doc_id, r.next_text) for r in rows.collect()) == [(i, f"text {ids[k - 1]}") for k, i in enumerate(ids)]


def test_fingerprints_follow_the_edited_and_the_next_text(docs, texts):
    found = by_id(fingerprints.compare_edited(docs))
    order = [t or "" for t in texts][::-1]
    shingles = lambda t: {tuple(t.split()[i : i + 5]) for i in range(max(len(t.split()) - 4, 1))}
    for place, text in enumerate(order):
        following = order[(place + 1) % len(order)]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = found[(len(order) - 1 - place) * 7]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingles(text), shingles(edited)
        assert row.near_edited == pytest.approx(len(a & b) / len(a | b), abs=0.2)
    assert found[4 * 7].fingerprint == found[5 * 7].fingerprint


def test_languages_are_told_apart_and_noise_is_rejected(spark):
    other = "der die und fluss stein licht unter klein gehen haus regen fenster papier sieben".split()
    rows = [(prose(40, i), "en") for i in range(60)]
    rows += [(" ".join(random.Random(i).choices(other, k=40)), "de") for i in range(60)] + [(None, "de"), ("text", None)]
    models = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    names, scores, accepted = models.identify(
        ["small green river", "der kleine regen und haus", "Xq9 zzkqj wvxq pqzx jjkq xvw qqz", None, "", "12 !", "x"]
    )
    assert names[:2] == ["en", "de"] and names[3:6] == ["und"] * 3 and names[6] != "und"
    assert accepted.tolist()[:6] == [True, True, False, False, False, False]
    assert ((0 <= scores) & (scores <= 1)).all()


def test_a_long_text_is_scored_in_parts(spark, monkeypatch):
    rows = [(prose(40, i), "en") for i in range(60)] + [(prose(40, i).translate(str.maketrans("aeiou", "eioua")), "xx") for i in range(60)]
    models = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    some = [prose(500, 1), None, "", "x" * 3000, prose(3, 2)]
    (whole, sizes), _ = models.cross_entropy(some), monkeypatch.setattr(frames, "PART_CHARACTERS", 600)
    parts, same_sizes = models.cross_entropy(some)
    assert np.abs(whole - parts).max() < 0.05 and np.abs(sizes - same_sizes).max() <= 5


def test_empty_and_unlabelled_tables_have_defined_results(spark, docs, empty, scratch_dir):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string")).withColumn("n_chars", F.length("text")).drop("row", "score")
    none = language_id.identify(unlabelled, language_id.train(unlabelled)).select("lang_pred", "score", "accepted").distinct().collect()
    assert [tuple(r) for r in none] == [("und", 0.0, True)]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    assert {r.score for r in quality.score(docs, quality.train(docs.withColumn("quality", F.lit(None)))).collect()} == {1.0}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, unlabelled.where("false"), scratch_dir).count() == 0


def test_quality_is_learned_from_labels(spark, docs):
    rows = [(prose(60, i), 1) for i in range(150)] + [(prose(60, i).upper().replace(" ", "!! "), 0) for i in range(150)]
    model = quality.train(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, quality int"))
    good, bad = model.score([prose(80, 900), prose(80, 901).upper().replace(" ", "!! ")])
    assert good > 0.9 and bad < 0.1
    scores = [r.score for r in quality.score(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)


def test_pipeline_drops_documents_that_are_more_likely_bad(spark, scratch_dir, monkeypatch):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    rows = spark.createDataFrame([(1, "0.2"), (2, "0.45"), (3, "0.65"), (4, "0.95")], "doc_id long, text string")
    monkeypatch.setattr(quality, "train", lambda labelled: None)
    monkeypatch.setattr(quality, "score", lambda docs, model: docs.selectExpr("struct(*) as row", "double(text) as score"))
    assert sorted(by_id(corpus_pipeline.keep_good_quality(spark, rows, scratch_dir))) == [3, 4]


def test_secrets_are_found_and_redacted(spark):
    # Made-up credentials.
    key, token = "AKIA" + "Q7XK2M9ZP4LT8RWB", "hG7xQz9Lk2Pq8Rt5Vb3Nm6Wd1Yc4"
    text = f'use {key} or Password = "abcdef123456!" then {token} and password: short'
    model = secret_scan.RandomnessModel.train(secret_scan.random_strings(2000), [*WORDS, "configuration_value", "1234567890123456"])
    assert [(k, text[s:e]) for k, s, e in secret_scan.find(text, model)] == [
        ("access", key),
        ("assign", 'Password = "abcdef123456'),
        ("random", token),
    ]
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, prose(50, 2))], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secret_scan.redact(rows, model).collect()}
    assert clean[1] == "use [SECRET] or [SECRET]!\" then [SECRET] and password: short"
    assert clean[2] is None and clean[3] == "" and clean[4] == prose(50, 2)


def test_unknown_keys_in_the_sample_hide_no_others(spark):
    # Made-up keys of no known form, and made-up identifiers.
    draw = random.Random(4)
    keys = ["k7" + "".join(draw.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789", k=20)) for _ in range(900)]
    names = [f"{draw.choice(WORDS)}_{draw.randint(1, 99)}_{draw.choice(WORDS)}-{draw.choice(WORDS)}{i}" for i in range(900)]
    rows = [(f"{prose(20, i)} {keys[i]} {names[i]}",) for i in range(400)]
    model = secret_scan.RandomnessModel.train(*secret_scan.labelled_samples(spark.createDataFrame(rows, "text string")))
    assert sum(map(model.is_secret, keys[400:])) >= 495
    assert sum(map(model.is_secret, names[400:])) <= 5


def test_license_notices_are_found(docs, spark):
    model = license_scan.train(docs)
    rows = [(1, prose(30, 1) + "\nReleased under the MIT License."), (2, None), (3, ""), (4, "The river under the license of light.")]
    found = by_id(license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string"), model))
    assert {k: r.licenses for k, r in found.items()} == {1: ["mit"], 2: [], 3: [], 4: []}


def test_license_notices_are_found_anywhere_in_long_lines(docs, spark):
    model = license_scan.train(docs)
    listed = [(family, notice) for family, notice in license_scan.examples() if family != license_scan.NONE]
    rows = [(i, f"{prose(1000 + i, i)}. {notice} {prose(i * 4, i)}") for i, (_, notice) in enumerate(listed)]
    found = by_id(license_scan.scan(spark.createDataFrame([*rows, (-1, prose(3000, 9))], "doc_id long, text string"), model))
    assert {k: r.licenses for k, r in found.items()} == {-1: []} | {i: [family] for i, (family, _) in enumerate(listed)}


def test_wrapped_license_texts_are_found(docs, spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice."""
    commented = "\n".join(f" * {line}" for line in mit.splitlines())
    rows = [(1, mit), (2, gpl), (3, bsd), (4, f"{prose(50, 1)}\r\n\r\n{commented}\n{prose(50, 2)}"), (5, f"{mit}\n\n{gpl}")]
    found = by_id(license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string"), license_scan.train(docs)))
    assert {k: r.licenses for k, r in found.items()} == {1: ["mit"], 2: ["gpl"], 3: ["bsd"], 4: ["mit"], 5: ["gpl", "mit"]}
    assert found[5].n_paragraphs == 2
