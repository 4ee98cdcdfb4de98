"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every token has a fixed random vector. A word's vector is the sum of those of
its neighbours in the training texts, so words used alike lie close together.
A document is described by the mean and the spread of its word vectors; a
two-layer network turns that into a probability, which is then calibrated by
a temperature.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.frames import annotate, bounded_sample, column, cut_lineage, text_parts

TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|\n|_+")
#: Length of word vectors, non-zero entries of a token's random vector, neighbours to each side.
DIMENSIONS = 48
NON_ZERO = 6
WINDOW = 2
#: Words seen less often in the training texts share the vector of their kind.
MIN_COUNT = 5
HIDDEN = 32
KINDS = ["lower", "Title", "UPPER", "digits", "marks"]


def kind(token: str) -> int:
    """What a token looks like: the class that rare words fall back to."""
    if token.isalpha():
        return 2 if len(token) > 1 and token.isupper() else int(token[0].isupper())
    return 3 if token[0].isdigit() else 4


@dataclass
class QualityModel:
    """Word vectors and the network that reads their pool."""

    words: dict[str, int]  # token to row of vectors; the first rows stand for the kinds
    vectors: np.ndarray
    layers: list[np.ndarray] | None = None
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    temperature: float = 1.0

    @classmethod
    def index(cls, texts: list[str], max_words: int, seed: int = 11) -> QualityModel:
        """Build word vectors from the neighbours of each word."""
        counts: dict[str, int] = {}
        for text in texts:
            for token in TOKEN.findall(text):
                counts[token] = counts.get(token, 0) + 1
        frequent = sorted((w for w, n in counts.items() if n >= MIN_COUNT), key=lambda w: (-counts[w], w))[:max_words]
        model = cls({w: i + len(KINDS) for i, w in enumerate(frequent)}, np.zeros((0, DIMENSIONS), np.float32))
        rows, draw = len(frequent) + len(KINDS), np.random.default_rng(seed)
        places = draw.integers(0, DIMENSIONS, (NON_ZERO, rows))
        signs = draw.choice([-1.0, 1.0], (NON_ZERO, rows))
        total = np.zeros(rows * DIMENSIONS)
        tokens = np.concatenate([np.zeros(0, np.int64), *(model.tokens(text)[0] for text in texts)])
        for start in range(0, len(tokens), 2_000_000):
            part = tokens[start : start + 2_000_000]
            for distance in range(WINDOW + 1):
                left, right = part[: len(part) - distance], part[distance:]
                for place, sign in zip(places, signs):
                    total += np.bincount(right * DIMENSIONS + place[left], sign[left], len(total))
                    # The order of neighbours matters: what follows is turned by one place.
                    total += np.bincount(left * DIMENSIONS + (place[right] + 1) % DIMENSIONS, sign[right], len(total))
        total = total.reshape(rows, DIMENSIONS)
        model.vectors = (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)
        return model

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Row of every token's vector, and a number that tells tokens apart within this text."""
        row, rows, own = self.words.get, [], []
        for part in text_parts(text):
            tokens = TOKEN.findall(part)
            rows.append(np.array([i if (i := row(t)) is not None else kind(t) for t in tokens], np.int64))
            own.append(np.fromiter(map(hash, tokens), np.int64, len(tokens)))
        return np.concatenate(rows), np.concatenate(own)

    def pool(self, texts: list[str | None]) -> np.ndarray:
        """Mean and spread of the word vectors of each text, how often a token returns at once, and how short the text is."""
        pooled = np.zeros((len(texts), 2 * DIMENSIONS + 3), np.float32)
        for row, text in enumerate(texts):
            tokens, own = self.tokens(text or "")
            rows, times = np.unique(tokens, return_counts=True)
            if len(rows):
                share = (times / times.sum()).astype(np.float32)
                found = self.vectors[rows]
                mean = share @ found
                spread = np.sqrt(np.maximum(share @ found**2 - mean**2, 0))
                repeats = [(own[d:] == own[:-d]).sum() / len(own) for d in (1, 2)]
                pooled[row] = np.concatenate([mean, spread, repeats, [len(own) ** -0.5]])
        return pooled

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        hidden = np.tanh((pooled - self.centre) / self.scale @ first + first_bias)
        return hidden @ second + second_bias[0]

    def fit(self, pooled: np.ndarray, labels: np.ndarray, epochs: int = 150, rate: float = 3e-3, seed: int = 5) -> None:
        """Train the network with Adam on four fifths of the rows; the rest set the temperature."""
        draw = np.random.default_rng(seed)
        order = draw.permutation(len(labels))
        held, used = order[: len(order) // 5], order[len(order) // 5 :]
        self.centre, self.scale = pooled[used].mean(0), pooled[used].std(0) + 1e-3
        inputs, truth = (pooled[used] - self.centre) / self.scale, labels[used].astype(np.float32)
        self.layers = [
            draw.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)).astype(np.float32),
            np.zeros(HIDDEN, np.float32),
            draw.normal(0, HIDDEN**-0.5, HIDDEN).astype(np.float32),
            np.zeros(1, np.float32),
        ]
        mean, square, step = [np.zeros_like(x) for x in self.layers], [np.zeros_like(x) for x in self.layers], 0
        for _ in range(epochs):
            for batch in np.array_split(draw.permutation(len(used)), max(1, len(used) // 128)):
                first, first_bias, second, second_bias = self.layers
                hidden = np.tanh(inputs[batch] @ first + first_bias)
                error = (sigmoid(hidden @ second + second_bias[0]) - truth[batch]) / len(batch)
                back = np.outer(error, second) * (1 - hidden**2)
                slopes = [inputs[batch].T @ back + 1e-3 * first, back.sum(0), hidden.T @ error + 1e-3 * second, error.sum(keepdims=True)]
                step += 1
                for i, slope in enumerate(slopes):
                    mean[i] = 0.9 * mean[i] + 0.1 * slope
                    square[i] = 0.999 * square[i] + 0.001 * slope**2
                    change = mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
                    self.layers[i] = self.layers[i] - rate * change
        if len(held):
            logits, truth = self.logits(pooled[held]), labels[held]
            loss = lambda t: -np.log(np.where(truth == 1, sigmoid(logits / t), sigmoid(-logits / t)) + 1e-7).mean()
            self.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality for every text; 1 if the model has learned from no labels."""
        if self.layers is None:
            return np.ones(len(texts))
        return sigmoid(self.logits(self.pool(texts)) / self.temperature).astype(np.float64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(
    docs: DataFrame,
    text: str = "text",
    label: str = "quality",
    max_texts: int = 6000,
    max_characters: int = 30_000_000,
    max_words: int = 100_000,
) -> QualityModel:
    """Learn from a bounded sample of labelled texts, picked by hash.

    The sample has at most max_texts whole texts and max_characters
    characters, none of them with more than a tenth of these; the vocabulary
    has at most max_words words. Labels other than 0 and 1 and null texts are
    left out. When nothing is left, nothing speaks against any text.
    """
    labelled = docs.select(column(text).alias("text"), column(label).cast("int").alias("label"))
    sample = cut_lineage(bounded_sample(labelled.where("label in (0, 1) and text is not null"), max_texts))
    order = Window.partitionBy(F.lit(0)).orderBy(F.xxhash64("text", "label")).rowsBetween(Window.unboundedPreceding, 0)
    sized = sample.where(F.length("text") <= max_characters // 10).withColumn("size", F.sum(F.length("text")).over(order))
    rows = sized.where(F.col("size") <= max_characters).select("text", "label").toPandas()
    if rows.empty:
        return QualityModel({}, np.zeros((0, DIMENSIONS), np.float32))
    texts = rows["text"].tolist()
    model = QualityModel.index(texts, max_words)
    model.fit(model.pool(texts), rows["label"].to_numpy())
    return model


def score(docs: DataFrame, model: QualityModel, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Append the probability of good quality as `score`; input columns are in `row`.

    Null and empty texts get the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs, text, lambda texts: [shared.value.score(texts.to_pylist())], [T.StructField("score", T.DoubleType())], carry
    )
