"""Toxic text detection with a small convolutional network over hashed word embeddings.

Words are hashed to embeddings; filters of several widths slide over the whole text and keep their
strongest response (max pooling), so one insult in a long document counts as much as in a short one.
The network is trained in numpy on a bounded sample. The score at which a text is called toxic is
calibrated for each language on all labelled texts, each scored by a network that has not learnt from
it, and moved to 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telestrata.llm.language import LETTERS
from telestrata.llm.samples import freed, freeing, labelled_sample, text_bytes, text_slices

TRAINING_TEXTS = 4_000  # of each label, at most
WIDTHS = (1, 2, 3)
FILTERS = 8  # of each width
EMBEDDING = 12
SLOTS = 1 << 18  # of the table that finds a word's embedding by its hash
LEAST_TEXTS = 4  # rarer words share one embedding
EPOCHS, STEPS, BATCH, RATE = 6, 600, 64, 0.01  # both at least: few texts are read more often
FOLDS = 4  # of the sample; each is scored by a network that has learnt from the others
LEVELS = 64  # to a unit of the logit, by which scored texts are counted
OWN_WEIGHT = 20  # toxic texts of a language that weigh as much as those of all languages
STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words of all texts, and where each text's words start."""
    data, starts = text_bytes(texts)
    codes = LETTERS[data].astype(np.uint64)
    inside = np.append(data * 0, 0).astype(bool)
    inside[:-1] = codes != ord(" ")
    cut = np.zeros(len(data) + 1, bool)  # a text's first byte begins a word even if a letter precedes it
    cut[starts] = True
    begins = inside[:-1] & (cut[:-1] | ~np.append(False, inside[:-2]))
    ends = inside[:-1] & (cut[1:] | ~inside[1:])
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # a polynomial over positions, taken relative to the word's start
    power = np.cumprod(np.full(len(data) + 1, STEP | np.uint64(1)))
    inverse = np.cumprod(np.full(len(data) + 1, np.uint64(pow(int(STEP | np.uint64(1)), -1, 1 << 64))))
    sums = np.append(np.uint64(0), np.cumsum(codes * power[:-1]))
    hashes = (sums[ends] - sums[begins]) * inverse[begins]
    hashes ^= hashes >> np.uint64(31)
    return hashes * STEP, np.searchsorted(begins, starts)


@dataclass
class ToxicityModel:
    """Fitted network. ``marks`` holds, by slot, the rest of the hash of the one word known there."""
    marks: np.ndarray
    number: np.ndarray  # slot -> row of responses
    responses: np.ndarray  # (word, width, place in the filter, filter), flattened
    output: np.ndarray
    bias: float
    shifts: dict[str, float] = field(default_factory=dict)  # by language; "" holds for the others

    def words(self, hashes: np.ndarray) -> np.ndarray:
        slot = (hashes >> np.uint64(46)).astype(np.int64)
        return np.where(self.marks[slot] == hashes.astype(np.uint32), self.number[slot], 0)

    def logits(self, texts: pa.Array) -> np.ndarray:
        found = [self.raw(self.words(hashes), starts) for hashes, starts in map(word_hashes, text_slices(texts))]
        return np.concatenate(found) if found else np.zeros(0)

    def raw(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        pooled = _pool(self.responses[words], starts)[0]
        return pooled @ self.output + self.bias


def _places() -> list[tuple[int, int]]:
    return [(width, place) for width in WIDTHS for place in range(width)]


def _pool(responses: np.ndarray, starts: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Strongest response of each filter in each text, 0 at least, and its position if asked for."""
    count = len(starts) - 1
    pooled = np.zeros((count, len(WIDTHS) * FILTERS), np.float32)
    best = np.full(pooled.shape, -1, np.int64) if where else None
    column = 0
    for i, width in enumerate(WIDTHS):
        last = starts[1:] - width + 1  # where a filter of this width can start, in each text
        some = np.flatnonzero(last > starts[:-1])
        if len(some):
            total = responses[:len(responses) - width + 1, column:column + FILTERS].copy()
            for place in range(1, width):
                at = column + place * FILTERS
                total += responses[place:len(responses) - width + 1 + place, at:at + FILTERS]
            target = slice(i * FILTERS, (i + 1) * FILTERS)
            if where:
                for text in some:
                    part = total[starts[text]:last[text]]
                    top = part.argmax(axis=0)
                    value = part[top, np.arange(FILTERS)]
                    pooled[text, target] = np.maximum(value, 0)
                    best[text, target] = np.where(value > 0, top + starts[text], -1)
            else:
                edges = np.stack([starts[:-1][some], last[some]], axis=1).ravel()
                edges = edges[:-1] if edges[-1] == len(total) else edges
                pooled[some, target] = np.maximum(np.maximum.reduceat(total, edges, axis=0)[::2], 0)
        column += width * FILTERS
    return pooled, best


def _train(words: list[np.ndarray], toxic: np.ndarray, vocabulary: int, seed: int = 5):
    """Adam on the log loss; only the words under each filter's strongest response move."""
    rng = np.random.default_rng(seed)
    places = _places()
    params = [rng.normal(0, 0.1, (vocabulary, EMBEDDING)), rng.normal(0, 0.4, (EMBEDDING, len(places) * FILTERS)),
              rng.normal(0, 0.3, len(WIDTHS) * FILTERS), np.zeros(1)]
    params = [p.astype(np.float32) for p in params]
    means, squares = ([np.zeros_like(p) for p in params] for _ in range(2))
    step = 0
    for _ in range(max(EPOCHS, -(-STEPS * BATCH // len(words)))):
        order = rng.permutation(len(words))
        for at in range(0, len(order), BATCH):
            batch = order[at:at + BATCH]
            embedding, filters, output, bias = params
            flat = np.concatenate([words[i] for i in batch]) if len(batch) else np.zeros(0, np.int64)
            starts = np.cumsum([0, *(len(words[i]) for i in batch)])
            if not len(flat):
                continue
            pooled, best = _pool(embedding[flat] @ filters, starts, where=True)
            error = 1 / (1 + np.exp(-(pooled @ output + bias))) - toxic[batch]
            slope = error[:, None] * output / len(batch)
            by_filter, by_word = np.zeros_like(filters), []
            for column, (width, place) in enumerate(places):
                for one in range(FILTERS):
                    chosen = WIDTHS.index(width) * FILTERS + one
                    rows = np.flatnonzero(best[:, chosen] >= 0)
                    under = flat[best[rows, chosen] + place]
                    by_filter[:, column * FILTERS + one] = slope[rows, chosen] @ embedding[under]
                    by_word.append((under, slope[rows, chosen][:, None] * filters[:, column * FILTERS + one]))
            moved, inverse = np.unique(np.concatenate([w for w, _ in by_word]), return_inverse=True)
            by_embedding = np.zeros((len(moved), EMBEDDING), np.float32)
            np.add.at(by_embedding, inverse, np.concatenate([g for _, g in by_word]))
            step += 1
            for i, (rows, slope) in enumerate([(moved, by_embedding), (slice(None), by_filter),
                                               (slice(None), pooled.T @ error / len(batch)), (slice(None), error.mean(keepdims=True))]):
                means[i][rows] = 0.9 * means[i][rows] + 0.1 * slope
                squares[i][rows] = 0.99 * squares[i][rows] + 0.01 * slope ** 2
                params[i][rows] -= (RATE * (means[i][rows] / (1 - 0.9 ** step))
                                    / (np.sqrt(squares[i][rows] / (1 - 0.99 ** step)) + 1e-6))
    return params


def _levels(logits: np.ndarray) -> np.ndarray:
    return np.rint(np.clip(logits, -40, 40) * LEVELS).astype(np.int32)


def _threshold(levels: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> float:
    """The logit from which on calling a text toxic gives the best F1, without calling more texts toxic than are."""
    falling, place = np.unique(-levels, return_inverse=True)
    hit, called = np.cumsum(np.bincount(place, toxic * counts)), np.cumsum(np.bincount(place, counts))
    quality = 2 * hit / (called + hit[-1])
    quality[1:][called[1:] > 1.1 * hit[-1]] = -1
    best = int(quality.argmax())
    below = falling[best + 1] if best + 1 < len(falling) else falling[best] + LEVELS
    return float(-(falling[best] + below) / 2 / LEVELS)


def _unseen_levels(spark: SparkSession, words: list[np.ndarray], toxic: np.ndarray, fold: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """Each sample text's level by a network that has learnt from the other folds; the folds are fitted side by side."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held in batch.column("id").to_pylist():
                own, learn = np.flatnonzero(fold == held), np.flatnonzero(fold != held)
                embedding, filters, output, bias = _train([words[i] for i in learn], toxic[learn], len(model.responses))
                other = replace(model, responses=embedding @ filters, output=output, bias=float(bias[0]))
                found = [other.raw(words[i], np.array([0, len(words[i])]))[0] for i in own]
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(_levels(np.array(found)), pa.int32())], ["at", "level"])

    found = spark.range(0, int(fold.max()) + 1, 1, int(fold.max()) + 1).mapInArrow(freeing(scored), "at long, level int").toPandas()
    return found.sort_values("at")["level"].to_numpy()


def _count_levels(docs: DataFrame, labels: DataFrame, model: ToxicityModel, key: str, text: str, label: str, language: str) -> DataFrame:
    """(language, label, level, count) of all labelled texts. Scores meet the labels, so that no text travels."""
    @F.arrow_udf("int")
    def level(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(_levels(model.logits(texts)), pa.int32())
            freed(None)

    scored = docs.select(key, F.coalesce(language, F.lit("")).alias("language"), level(F.col(text)).alias("level"))
    return (scored.join(labels.select(key, F.col(label).cast("int").alias("label")), key)
            .groupBy("language", "label", "level").agg(F.count("*").alias("count")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 language: str = "language") -> ToxicityModel:
    """Fit on at most ``TRAINING_TEXTS`` labelled texts of each class; ``docs`` carries each text's language.

    All labelled texts count for the thresholds, also those beyond the sample.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays(
                    [row.column("key"), row.column("label"), row.column("language"),
                     pa.array([word_hashes(row.column("text"))[0].tobytes()], pa.binary())], ["key", "label", "language", "words"])

    labels = labels.where(F.col(label).isin(0, 1)).select(key, label).dropna().distinct()
    packed = docs.select(key, F.struct(F.coalesce(text, F.lit("")).alias("text"), F.coalesce(language, F.lit("")).alias("language")).alias("_t"))
    rows = (labelled_sample(packed, labels, key, label, "_t", TRAINING_TEXTS)
            .select(F.xxhash64(key).alias("key"), F.col(label).cast("int").alias("label"), "_t.language", "_t.text")
            .mapInArrow(features, "key long, label int, language string, words binary").toPandas().sort_values(["key", "label"]))
    toxic = rows["label"].to_numpy(dtype=np.float32)
    texts = [np.frombuffer(w, np.uint64) for w in rows["words"]]

    marks, number = np.zeros(SLOTS, np.uint32), np.zeros(SLOTS, np.int32)
    seen, counts = np.unique(np.concatenate([np.unique(t) for t in texts] or [np.zeros(0, np.uint64)]), return_counts=True)
    order = np.argsort(counts, kind="stable")
    known = seen[order][counts[order] >= LEAST_TEXTS]  # where two share a slot, the more frequent word comes last and stays
    slot = (known >> np.uint64(46)).astype(np.int64)
    marks[slot], number[slot] = known.astype(np.uint32), np.arange(1, len(known) + 1)
    model = ToxicityModel(marks, number, np.zeros((len(known) + 1, len(_places()) * FILTERS), np.float32),
                          np.zeros(len(WIDTHS) * FILTERS, np.float32), -5.0)
    if len(set(toxic)) < 2:  # nothing to tell apart
        model.bias = 5.0 if toxic.any() else -5.0
        return model
    words = [model.words(t) for t in texts]
    embedding, filters, model.output, bias = _train(words, toxic, len(known) + 1)
    model.responses, model.bias = embedding @ filters, float(bias[0])

    spark, fold = docs.sparkSession, rows.groupby("label").cumcount().to_numpy() % FOLDS
    counted = rows[["language", "label"]].assign(level=_unseen_levels(spark, words, toxic, fold, model), count=1)
    if rows.groupby("label")["key"].nunique().max() >= TRAINING_TEXTS:  # there may be labelled texts beyond the sample
        taught = spark.createDataFrame(rows[["key", "label"]].drop_duplicates().values.tolist(), "_key long, _label int")
        others = labels.join(F.broadcast(taught), (F.xxhash64(key) == F.col("_key")) & (F.col(label) == F.col("_label")), "left_anti")
        counted = pd.concat([counted, _count_levels(docs, others, model, key, text, label, language).toPandas()])
    threshold = lambda part: _threshold(*(part[name].to_numpy() for name in ("level", "label", "count")))
    model.shifts[""] = threshold(counted)
    for name, own in counted.groupby("language"):
        toxic_texts = int((own["label"] * own["count"]).sum())
        if toxic_texts and name:  # the fewer there are, the closer the threshold stays to the common one
            weight = toxic_texts / (toxic_texts + OWN_WEIGHT)
            model.shifts[name] = weight * threshold(own) + (1 - weight) * model.shifts[""]
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", language: str = "language",
                   score: str = "score") -> DataFrame:
    """``docs`` with each whole text's toxicity, 0 to 1; 0.5 is the threshold of the text's language.

    NULL and empty texts are scored as texts without words. A column already named ``score`` is replaced.
    """
    @F.arrow_udf("double")
    def scored(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        common = model.shifts.get("", 0.0)
        for texts, languages in batches:
            shift = np.array([model.shifts.get(name, common) for name in languages.to_pylist()])
            logits = model.logits(texts) - shift
            yield pa.array(1 / (1 + np.exp(-np.clip(logits, -40, 40))), pa.float64())
            freed(None)
    return docs.withColumn(score, scored(F.col(text), F.col(language)))
