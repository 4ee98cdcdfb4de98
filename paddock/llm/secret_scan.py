"""Find secrets in texts: known forms by pattern, random strings by character models.

Two Markov models over characters, one of random strings and one of ordinary
identifiers, are trained from samples. A string whose log-likelihood ratio per
character is above a threshold, set between the scores of random and of
ordinary strings, counts as a secret. Keys among the ordinary samples are
recognized and left out of both the model and the threshold.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.frames import annotate, bounded_sample, column

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
#: Words of which every assignment holds one; most texts hold none and need no pattern.
ASSIGNED_WORDS = ("passw", "secret", "token", "api_key", "apikey")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Strings that the character models judge.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Words and numbers side by side; a random string seldom has this form.
PLAIN = re.compile(r"(?:[A-Za-z]*[0-9]*(?:[+/_=-]|$))*")
#: Share of random strings that may score below the limit of ordinary ones.
MISSED = 0.001
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
MIN_ASSIGNED = 12

SPAN = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]
)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of every secret of a known form."""
    spans = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in ASSIGNED_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    return spans


def transitions(samples: Iterable[str]) -> np.ndarray:
    """Log-probability of each character after each other one, ASCII only, add-half smoothed."""
    counts = np.full((128, 128), 0.5)
    for sample in samples:
        codes = np.frombuffer(("\0" + sample).encode("ascii", "replace"), np.uint8)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return np.log(counts / counts.sum(1, keepdims=True))


def random_strings(number: int, seed: int = 7) -> list[str]:
    """Random strings over the alphabets that keys are commonly written in."""
    alphabets = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", "0123456789abcdef"]
    alphabets += [string.ascii_uppercase + string.digits, string.ascii_letters + string.digits + "-_"]
    draw = random.Random(seed)
    return ["".join(draw.choices(alphabets[i % len(alphabets)], k=draw.randint(16, 64))) for i in range(number)]


@dataclass
class RandomnessModel:
    """Tells random strings from ordinary identifiers."""

    ratio: np.ndarray  # log-likelihood ratio of each character after each other one
    threshold: float

    @classmethod
    def train(cls, secrets: Iterable[str], ordinary: Iterable[str], passes: int = 10) -> RandomnessModel:
        """Fit both models and set the threshold between the scores of their strings.

        The ordinary samples may hold any number of unknown keys. The first
        model of ordinary strings learns only from words and numbers; each
        further one from all samples that don't score like random strings.
        """
        secrets, ordinary = list(secrets), list(ordinary)
        of_secrets, kept = transitions(secrets), [s for s in ordinary if PLAIN.fullmatch(s)]
        for _ in range(passes):
            model = cls(of_secrets - transitions(kept), 0.0)
            limit = float(np.quantile([model.score(s) for s in secrets], MISSED))
            scores = {s: model.score(s) for s in ordinary}
            before, kept = kept, [s for s in ordinary if scores[s] < limit]
            if kept == before:
                break
        highest = max([0.0, *(scores[s] for s in kept if len(s) >= 16)])
        model.threshold = (min(highest, limit) + limit) / 2
        return model

    def score(self, text: str) -> float:
        """Log-likelihood ratio per character; above the threshold the string is random."""
        codes = np.frombuffer(("\0" + text).encode("ascii", "replace"), np.uint8)
        return float(self.ratio[codes[:-1], codes[1:]].mean())

    def is_secret(self, text: str) -> bool:
        """Long strings of mixed characters that look random; words and plain numbers never do."""
        has_digit = any(c.isdigit() for c in text)
        return has_digit and not text.isdigit() and self.score(text) > self.threshold


def find(text: str | None, model: RandomnessModel) -> list[tuple[str, int, int]]:
    """All spans by start, then kind; a random string that overlaps a known form is part of that."""
    if not text:
        return []
    spans = pattern_spans(text)
    taken = sorted(spans)
    for m in CANDIDATE.finditer(text):
        if not m[0].isalpha() and model.is_secret(m[0]) and all(m.end() <= s or e <= m.start() for s, _, e in taken):
            spans.append((m.start(), 3, m.end()))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def labelled_samples(docs: DataFrame, text: str = "text", max_documents: int = 4000) -> tuple[list[str], list[str]]:
    """Secrets and ordinary identifiers from a bounded sample of documents.

    Values caught by the patterns are labelled secret, joined by random
    strings over the usual key alphabets; all other runs of eight or more
    identifier characters count as ordinary, though some may be keys of unknown form. At most max_documents texts of up to
    100,000 characters are read, one partition at a time.
    """
    texts = docs.select(column(text).alias("text")).where("length(text) between 1 and 100000")
    sample = bounded_sample(texts, max_documents)
    secrets, ordinary = random_strings(4000), {"identifier", "configuration_value", "index-of-first-item"}
    for row in sample.toLocalIterator():
        spans = pattern_spans(row["text"])
        secrets += [row["text"][start:end] for start, kind, end in spans if kind]
        for m in re.finditer(r"[A-Za-z0-9+/_=-]{8,}", row["text"]):
            if not any(m.start() < e and s < m.end() for s, _, e in spans):
                ordinary.add(m[0])
    return secrets, sorted(ordinary)


def scan(docs: DataFrame, model: RandomnessModel, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Append the secrets of every whole text as `spans` (kind, start, end); input columns are in `row`.

    Positions count code points, end exclusive. Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def spans(texts: pa.Array) -> list[list]:
        return [[[dict(zip(SPAN.names, s)) for s in find(t, shared.value)] for t in texts.to_pylist()]]

    return annotate(docs, text, spans, [T.StructField("spans", T.ArrayType(SPAN))], carry)


def redact(docs: DataFrame, model: RandomnessModel, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The same table with every secret in the text replaced by a mark; texts without one stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(value: str | None) -> str | None:
        parts, last = [], 0
        for _, start, end in find(value, shared.value):
            if start >= last:
                parts += [value[last:start], mark]
            last = max(last, end)
        return "".join([*parts, value[last:]]) if parts else value

    def cleaned(texts: pa.Array) -> list[list]:
        return [[clean(t) for t in texts.to_pylist()]]

    found = annotate(docs, text, cleaned, [T.StructField("cleaned", T.StringType())])
    columns = [F.col("cleaned").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns]
    return found.select(*columns)


def digest(scanned: DataFrame) -> DataFrame:
    """One row per document: spans of each known form, a digest of these, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    known = F.filter("spans", lambda s: s.kind != "random")
    return scanned.select(
        "row.doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
