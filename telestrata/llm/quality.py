"""Document quality from a linear-chain conditional random field over lines.

Every line is described by its own make-up and that of its neighbours; the chain labels each line good
or bad, so that a bad passage among good ones is found as a run. A document's quality is the mean
probability of a good line, weighted by length, turned into a probability by a logistic fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telestrata.llm.samples import labelled_sample, text_bytes, text_slices

TRAINING_TEXTS = 2_500  # of each label, at most
STEPS, RATE, SHRINK = 150, 0.08, 1e-4
UPPER, LOWER, DIGIT, SPACE, MARK = range(5)


def _classes() -> np.ndarray:
    table = np.full(256, MARK, np.uint8)
    table[0x80:] = LOWER  # letters of other scripts
    for first, last, kind in (("A", "Z", UPPER), ("a", "z", LOWER), ("0", "9", DIGIT)):
        table[ord(first):ord(last) + 1] = kind
    table[[9, 10, 11, 12, 13, 32]] = SPACE
    return table


CLASSES = _classes()
OWN = 12  # features of a line by itself


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, weights, starts): a row for each line, its length, and where each text's lines start.

    An empty text has one empty line.
    """
    data, starts = text_bytes(texts)
    # a line begins where its text does and after each newline
    begins = np.sort(np.concatenate([starts[:-1], np.flatnonzero(data == 10) + 1]), kind="stable")
    # a newline that ends a text begins a last, empty line of that text: it sorts before the next text's own start
    text_of = np.cumsum(np.bincount(_first_lines(data, starts), minlength=len(begins))) - 1
    ends = np.append(begins[1:], starts[-1])
    size = (ends - begins).astype(np.float32)
    kinds, padded = CLASSES[data], np.maximum(size, 1)

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(flags, dtype=np.int64))
        return (sums[ends] - sums[begins]).astype(np.float32)

    letters = np.maximum(total(kinds <= LOWER), 1)
    marks, again = kinds == MARK, np.zeros(len(data), bool)
    again[1:] = (data[1:] == data[:-1]) & marks[1:]
    starts_word = np.zeros(len(data), bool)
    starts_word[1:] = (kinds[1:] != SPACE) & (kinds[:-1] == SPACE)
    words = total(starts_word) + 1
    lone = np.zeros(len(data), bool)
    lone[1:-1] = marks[1:-1] & (kinds[:-2] == SPACE) & (kinds[2:] == SPACE)
    # the same line earlier in the text
    prints = total(data.astype(np.int64) * (np.arange(len(data)) - np.repeat(begins, ends - begins) + 7) % 1009)
    key = text_of.astype(np.int64) << 40 | (prints.astype(np.int64) % (1 << 24)) << 16 | size.astype(np.int64) % (1 << 16)
    _, first, inverse = np.unique(key, return_index=True, return_inverse=True)
    repeated = (first[inverse] != np.arange(len(key))) & (size > 8)
    own = np.stack([
        np.ones(len(size), np.float32), np.log1p(size) / 5, total(kinds == UPPER) / letters, total(marks) / padded,
        np.minimum(total(again) / words, 2), total(kinds == DIGIT) / padded, np.minimum(total(lone) / words * 3, 2), repeated,
        np.minimum(padded / words / 10, 2), total(marks) / padded > 0.12, np.minimum(total(data == ord("!")) / words, 2), size < 2,
    ], axis=1).astype(np.float32)
    around = np.zeros((len(own), 3 * OWN), np.float32)
    around[:, :OWN] = own
    same = text_of[1:] == text_of[:-1]
    around[1:, OWN:2 * OWN][same] = own[:-1][same]
    around[:-1, 2 * OWN:][same] = own[1:][same]
    return around, size + 1, np.searchsorted(text_of, np.arange(len(texts) + 1))


def _first_lines(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Number of each text's first line among all lines."""
    newlines = np.append(0, np.cumsum(data == 10))
    return newlines[starts[:-1]] + np.arange(len(starts) - 1)


def _chain(scores: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once: each line's label probabilities, expected label changes."""
    order = np.argsort(-np.diff(starts), kind="stable")
    first, count = starts[:-1][order], np.diff(starts)[order]
    factor, step = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(moves)
    forward, backward = np.empty_like(factor), np.ones_like(factor)
    longest = int(count[0]) if len(count) else 0
    active = np.searchsorted(-count, -np.arange(longest), "left")  # texts with more than t lines
    for t in range(longest):
        at = first[:active[t]] + t
        now = factor[at] if t == 0 else (forward[at - 1] @ step) * factor[at]
        forward[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        at = first[:active[t]] + t
        now = (factor[at] * backward[at]) @ step.T
        backward[at - 1] = now / now.sum(axis=1, keepdims=True)
    shares = forward * backward
    shares /= shares.sum(axis=1, keepdims=True)
    later = np.ones(len(scores), bool)
    later[starts[:-1]] = False
    later = np.flatnonzero(later)
    pairs = forward[later - 1][:, :, None] * step * (factor[later] * backward[later])[:, None, :]
    return shares, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


@dataclass
class QualityModel:
    weights: np.ndarray  # (feature, label)
    moves: np.ndarray  # (label, next label)
    slope: float
    offset: float

    def goodness(self, texts: pa.Array) -> np.ndarray:
        """Length-weighted mean probability of a good line, as a logit."""
        features, sizes, starts = line_features(texts)
        return _goodness(_chain(features @ self.weights, starts, self.moves)[0], sizes, starts)


def _goodness(shares: np.ndarray, sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    mean = np.add.reduceat(shares[:, 1] * sizes, starts[:-1]) / np.add.reduceat(sizes, starts[:-1])
    mean = np.clip(mean, 1e-4, 1 - 1e-4)
    return np.log(mean / (1 - mean))


def _train(features: np.ndarray, sizes: np.ndarray, starts: np.ndarray, good: np.ndarray, prior: float) -> QualityModel:
    """Every line of a text takes the text's label; Adam on the mean log likelihood of the chains."""
    label = np.repeat(good, np.diff(starts))
    # long texts have many lines, all texts count alike
    each = np.repeat(1 / np.diff(starts), np.diff(starts))[:, None] / len(good)
    observed = features.T @ (np.stack([1 - label, label], axis=1) * each)
    later = np.ones(len(label), bool)
    later[starts[:-1]] = False
    stays = np.bincount(label[later].astype(int), minlength=2).astype(float)
    params = [np.zeros((features.shape[1], 2)), np.zeros((2, 2))]
    means, squares = ([np.zeros_like(p) for p in params] for _ in range(2))
    for step in range(1, STEPS + 1):
        shares, changes = _chain(features @ params[0], starts, params[1])
        slopes = [observed - features.T @ (shares * each) - SHRINK * params[0],
                  (np.diag(stays) - changes) / max(1, later.sum()) - 0.02 * params[1]]
        for i, slope in enumerate(slopes):
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.99 * squares[i] + 0.01 * slope ** 2
            params[i] += RATE * (means[i] / (1 - 0.9 ** step)) / (np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-8)
    logit = _goodness(_chain(features @ params[0], starts, params[1])[0], sizes, starts)
    # logistic fit by Newton steps, each class weighted as in all labelled rows
    weight = np.where(good == 1, prior / max(good.mean(), 1e-9), (1 - prior) / max(1 - good.mean(), 1e-9))
    x, fit = np.stack([logit, np.ones_like(logit)], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        curve = (x * (weight * np.maximum(chance * (1 - chance), 1e-6))[:, None]).T @ x + 1e-3 * len(x) * np.eye(2)
        fit = fit + np.linalg.solve(curve, x.T @ (weight * (good - chance)) - 1e-3 * len(x) * (fit - [1, 0]))
    return QualityModel(params[0].astype(np.float32), params[1].astype(np.float32), float(fit[0]), float(fit[1]))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Fit on at most ``TRAINING_TEXTS`` labelled texts of each class (1 good, 0 bad)."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found, sizes, _ = line_features(batch.column("text").slice(i, 1))
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(i, 1), batch.column("label").slice(i, 1),
                                                  pa.array([found.tobytes()], pa.binary()), pa.array([sizes.tobytes()], pa.binary())],
                                                 ["key", "label", "lines", "sizes"])

    usable = labels.where(F.col(label).isin(0, 1))
    counts = {r[label]: r["count"] for r in usable.groupBy(label).count().collect()}
    prior = counts.get(1, 0) / max(1, sum(counts.values()))
    rows = (labelled_sample(docs, usable, key, label, text, TRAINING_TEXTS)
            .select(F.xxhash64(key).alias("key"), F.col(label).cast("int").alias("label"), F.coalesce(text, F.lit("")).alias("text"))
            .mapInArrow(features, "key long, label int, lines binary, sizes binary").toPandas().sort_values(["key", "label"]))
    if rows["label"].nunique() < 2:  # nothing to tell apart
        return QualityModel(np.zeros((3 * OWN, 2), np.float32), np.zeros((2, 2), np.float32), 0.0, 5.0 if prior > 0.5 else -5.0)
    sizes = [np.frombuffer(s, np.float32) for s in rows["sizes"]]
    return _train(np.frombuffer(b"".join(rows["lines"]), np.float32).reshape(-1, 3 * OWN), np.concatenate(sizes),
                  np.cumsum([0, *map(len, sizes)]), rows["label"].to_numpy(dtype=float), prior)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability, 0 to 1, that each whole text is good; NULL counts as an empty text.

    A column already named ``score`` is replaced.
    """
    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [model.goodness(part) for part in text_slices(texts)]
            logits = np.concatenate(found) if found else np.zeros(0)
            yield pa.array(1 / (1 + np.exp(-(model.slope * logits + model.offset))), pa.float64())
    return docs.withColumn(score, scored(F.col(text)))
