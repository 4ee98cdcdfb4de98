"""Language identification by interpolated Kneser-Ney character models.

One model per language predicts each character from the ones before it. A
text gets the language whose model has the lowest cross-entropy per
character; a text that even this model predicts far worse than its training
texts is rejected.

Characters are 16-bit codes, so an n-gram of four is one 64-bit key. The
models share sorted arrays of these keys, each key with one value per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.frames import annotate, bounded_sample, chunks, column, cut_lineage, part_groups

#: Characters per n-gram; four 16-bit codes fill a key.
ORDER = 4
#: Language of a text without letters.
UNDETERMINED = "und"
#: A text is rejected when its cross-entropy exceeds that of training texts by this share
#: of it and this many deviations; texts of two languages stay below.
REJECT_SHARE = 0.5
REJECT_DEVIATIONS = 8.0


@cache
def letter_codes() -> np.ndarray:
    """The code of every character: letters keep 16 bits of their code point, all else is 0."""
    points = np.arange(0x110000)
    letters = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    return np.where(letters, np.maximum((points ^ (points >> 16)) & 0xFFFF, 1), 0).astype(np.uint16)


def ngram_keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the n-grams that end at each character, and the number of characters of each text.

    Letters are lower-cased; every run of other characters counts as one
    space, and each text begins with one. Texts without letters have no characters.
    """
    if not texts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lower = [(t or "").lower() for t in texts]
    points = np.frombuffer("\n".join(["", *lower]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = letter_codes()[points]
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in lower])])
    kept = (codes != 0) | np.concatenate([[True], codes[:-1] != 0])
    kept[starts[:-1]] = True
    sizes = np.add.reduceat(kept, starts[:-1], dtype=np.int64) 
    codes = codes[kept].astype(np.uint64)
    owner_start = np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.arange(len(codes)) - owner_start
    keys = codes.copy()
    for back in range(1, ORDER):
        before = np.zeros_like(codes)
        before[back:] = codes[:-back]
        before[place < back] = 0
        keys |= before << np.uint64(16 * back)
    keep = np.repeat(sizes > 1, sizes) & (place > 0)
    return keys[keep], np.where(sizes > 1, sizes - 1, 0)


def count_ngrams(docs: DataFrame, text: str = "text", label: str = "lang") -> DataFrame:
    """Count the n-grams of every labelled text per label; each task adds up its own first."""
    rows = docs.select(column(label).cast("string").alias("label"), column(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, 1):
                labels = part.column(0).to_numpy(zero_copy_only=False)
                for owners, texts in part_groups(part.column(1).to_pylist()):
                    keys, sizes = ngram_keys(texts)
                    of_key = np.repeat(labels[owners], sizes)
                    for name in set(labels[owners]):
                        grams, counts = np.unique(keys[of_key == name], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)],
                            names=["label", "gram", "n"],
                        )

    counted = rows.where("label is not null and text is not null").mapInArrow(run, "label string, gram long, n long")
    return counted.groupBy("label", "gram").agg(F.sum("n").alias("n"))


@dataclass
class Level:
    """All n-grams of one order: log-probability and back-off weight per language."""

    grams: np.ndarray  # sorted keys
    log_p: np.ndarray  # (grams, languages): of the last character after the others
    contexts: np.ndarray  # sorted keys
    log_backoff: np.ndarray  # (contexts, languages): what the shorter context's probability is multiplied by


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted keys in a sorted array, and which of them are there."""
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return places, keys[places] == wanted


@dataclass
class LanguageModels:
    """Kneser-Ney models of several languages, scored together."""

    languages: list[str]
    levels: list[Level]  # from single characters up
    sharpness: float = 1.0
    typical: np.ndarray | None = None  # cross-entropy of training texts per language
    spread: np.ndarray | None = None  # deviation of one character's share of it, and between texts

    @classmethod
    def fit(cls, languages: list[str], label: np.ndarray, gram: np.ndarray, n: np.ndarray) -> LanguageModels:
        """Build the models from counts of the longest n-grams, given per language number."""
        levels, width = [], len(languages)
        counts = {ORDER: (label, gram.astype(np.uint64), n.astype(np.float64))}
        for order in range(ORDER - 1, 0, -1):
            # Shorter n-grams count the distinct characters seen before them.
            of, longer, _ = counts[order + 1]
            shorter = longer & np.uint64((1 << 16 * order) - 1)
            rows = np.rec.fromarrays([of, shorter])
            distinct, times = np.unique(rows, return_counts=True)
            counts[order] = distinct.f0.astype(int), distinct.f1, times.astype(np.float64)
        symbols = np.unique(counts[1][1])
        for order in range(1, ORDER + 1):
            of, keys, times = counts[order]
            once, twice = (times == 1).sum(), (times == 2).sum()
            discount = once / (once + 2 * twice) if once else 0.5
            grams, row = np.unique(keys, return_inverse=True)
            contexts, parent = np.unique(grams >> np.uint64(16), return_inverse=True)
            seen, total, kinds = (np.zeros((size, width)) for size in (len(grams), len(contexts), len(contexts)))
            seen[row, of] = times
            np.add.at(total, parent, seen)
            np.add.at(kinds, parent, seen > 0)
            known = total > 0
            share = np.where(known, discount * kinds / np.where(known, total, 1), 1.0)
            if levels:
                lower = cls(languages, levels).log_probability(grams & np.uint64((1 << 16 * (order - 1)) - 1))
                lower = np.exp(lower)
            else:
                lower = np.full((len(grams), width), 1 / (len(symbols) + 1))
            own = np.maximum(seen - discount, 0) / np.where(known, total, 1)[parent]
            log_p = np.log(own + share[parent] * lower).astype(np.float32)
            levels.append(Level(grams, log_p, contexts, np.log(share).astype(np.float32)))
        return cls(languages, levels)

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        """Log-probability of each key's last character after the others, per language."""
        found = np.zeros((len(keys), len(self.languages)), np.float32)
        rest = np.arange(len(keys))
        for order in range(len(self.levels), 0, -1):
            level, wanted = self.levels[order - 1], keys[rest] & np.uint64((1 << 16 * order) - 1)
            places, there = look_up(level.grams, wanted)
            found[rest[there]] += level.log_p[places[there]]
            rest, wanted = rest[~there], wanted[~there]
            if not len(rest):
                return found
            places, there = look_up(level.contexts, wanted >> np.uint64(16))
            found[rest[there]] += level.log_backoff[places[there]]
        found[rest] -= np.log(len(self.levels[0].grams) + 1)
        return found

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of every text under each language, and its number of characters."""
        total, characters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for owners, parts in part_groups(texts):
            keys, sizes = ngram_keys(parts)
            sums = np.zeros((len(keys) + 1, len(self.languages)))
            np.cumsum(self.log_probability(keys), axis=0, dtype=np.float64, out=sums[1:])
            ends = np.cumsum(sizes)
            np.add.at(total, owners, sums[ends - sizes] - sums[ends])
            np.add.at(characters, owners, sizes)
        return total / np.maximum(characters, 1)[:, None], characters

    def calibrate(self, texts: list[str], labels: list[str]) -> None:
        """Fit the confidence and the limits of rejection on labelled texts; a language without any rejects nothing."""
        self.typical, self.spread = np.full(len(self.languages), np.inf), np.zeros((2, len(self.languages)))
        if not texts:
            return
        some = [self.cross_entropy(texts[i : i + 100]) for i in range(0, len(texts), 100)]
        entropy, sizes = (np.concatenate(x) for x in zip(*some))
        truth = np.array([self.languages.index(x) for x in labels])
        used = sizes > 0
        entropy, sizes, truth = entropy[used], sizes[used], truth[used]
        rows, losses = np.arange(len(truth)), {}
        for sharpness in np.geomspace(0.1, 100, 31):
            losses[sharpness] = -np.log(self.posterior(entropy, sizes, sharpness)[rows, truth] + 1e-9).mean()
        self.sharpness = float(min(losses, key=losses.get)) if len(truth) else 1.0
        own = entropy[rows, truth]
        for language in set(truth.tolist()):
            values, lengths = own[truth == language], sizes[truth == language]
            self.typical[language] = middle = np.median(values)
            # Short texts vary by their length, long ones by their contents.
            self.spread[0, language] = np.sqrt(np.mean((values - middle) ** 2 * lengths))
            self.spread[1, language] = np.median(np.abs(values - middle)) * 1.5

    @staticmethod
    def posterior(entropy: np.ndarray, sizes: np.ndarray, sharpness: float) -> np.ndarray:
        logits = -entropy * sharpness * np.sqrt(np.maximum(sizes, 1))[:, None]
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, confidence and acceptance of every text.

        Models of no language at all tell nothing apart and reject nothing.
        """
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        entropy, sizes = self.cross_entropy(texts)
        best = entropy.argmin(1)
        rows = np.arange(len(best))
        score = np.where(sizes > 0, self.posterior(entropy, sizes, self.sharpness)[rows, best], 0.0)
        limit = np.hypot(self.spread[0][best] / np.sqrt(np.maximum(sizes, 1)), self.spread[1][best]) * REJECT_DEVIATIONS
        limit += self.typical[best] * (1 + REJECT_SHARE)
        accepted = (sizes > 0) & (entropy[rows, best] <= limit)
        names = [self.languages[b] if size else UNDETERMINED for b, size in zip(best, sizes)]
        return names, score, accepted


def train(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_ngrams: int = 1_000_000,
    calibration_texts: int = 2000,
) -> LanguageModels:
    """Learn one model per label from all labelled texts.

    Every text is counted. Each model keeps its max_ngrams most frequent
    n-grams, whatever other languages have, which bounds what is sent to the
    tasks. Confidence and rejection are calibrated on at most calibration_texts
    labelled texts of up to 100,000 characters. Without any labelled text there
    is no language to tell apart, and every text is accepted as `und`.
    """
    counted = count_ngrams(docs, text, label)
    # Each share of a language finds its most frequent n-grams, so that no task sorts all of a large one.
    for group in (["label", F.pmod("gram", F.lit(32))], ["label"]):
        order = Window.partitionBy(*group).orderBy(F.desc("n"), "gram")
        counted = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= max_ngrams)
    counts = cut_lineage(counted.select("label", "gram", "n")).toArrow().to_pandas()
    if counts.empty:
        return LanguageModels([], [])
    languages = sorted(counts["label"].unique())
    models = LanguageModels.fit(
        languages,
        counts["label"].map(languages.index).to_numpy(),
        counts["gram"].to_numpy().view(np.uint64),
        counts["n"].to_numpy(),
    )
    labelled = docs.select(column(text).alias("text"), column(label).cast("string").alias("label"))
    usable = labelled.where(F.col("label").isin(languages) & F.length("text").between(1, 100_000))
    sample = bounded_sample(usable, calibration_texts).toPandas()
    models.calibrate(sample["text"].tolist(), sample["label"].tolist())
    return models


def identify(docs: DataFrame, models: LanguageModels, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Append lang_pred, score (0 to 1) and accepted to every row; input columns are in `row`.

    A null text or one without letters gets `und`, score 0 and is not accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    fields = [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("accepted", T.BooleanType()),
    ]
    return annotate(docs, text, lambda texts: shared.value.identify(texts.to_pylist()), fields, carry)
