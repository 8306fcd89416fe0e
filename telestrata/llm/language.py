"""Language identification with string kernels.

Two texts are compared by the character n-grams that both hold, for several n at once (a blended-spectrum
presence kernel, normalised by the number of n-grams in each text). A small set of landmark texts
stands for the training texts (Nyström), and kernel ridge regression fits one scorer per language
against the rest.

The kernel is linear in a text's presence vector, so the landmarks and their regression weights are
multiplied once, after the fit; scoring a batch of texts is then one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telestrata.llm.samples import freed, freeing, labelled_sample, text_bytes, text_slices, unused_name

UNDETERMINED = "und"
GRAM_SIZES = (2, 3, 4)
SLOTS = 1 << 14  # n-grams are hashed to so many presence bits
TRAINING_TEXTS = 1_000  # per language, at most
LANDMARKS = 100  # per language, at most
BLOCK = 256  # training texts that are unpacked at a time
RIDGE = 1e-3
SHARPNESS = 6.0  # turns regression scores into shares that add up to 1
FULL_GRAMS = 500  # n-grams from which on a text's scores no longer grow with its length


def _letters() -> np.ndarray:
    """Each byte in lower case if it belongs to a letter, else a space."""
    table = np.full(256, ord(" "), np.uint32)
    table[ord("a"):ord("z") + 1] = table[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    table[0x80:] = np.arange(0x80, 0x100)
    return table


LETTERS = _letters()


def presence(texts: pa.Array) -> np.ndarray:
    """(text, slot) booleans: which hashed n-grams each text holds."""
    data, starts = text_bytes(texts)
    found = np.zeros(len(texts) * SLOTS, bool)
    codes = LETTERS[data]
    base = np.repeat(np.arange(len(texts), dtype=np.int64) * SLOTS, np.diff(starts))
    grams = codes.copy()
    for size in range(2, max(GRAM_SIZES) + 1):
        grams = grams[:-1] * np.uint32(0x01000193) + codes[size - 1:]
        if size in GRAM_SIZES and len(grams):
            within = base[:len(grams)] == base[size - 1:]  # not across two texts
            slots = (grams * np.uint32(0x9E3779B1)) >> np.uint32(18)
            found[(base[:len(grams)] + slots)[within]] = True
    return found.reshape(len(texts), SLOTS)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (slot, language)

    @classmethod
    def fit(cls, bits: np.ndarray, languages: np.ndarray) -> LanguageModel:
        """``bits`` are presence vectors, eight slots to a byte; ``languages`` their labels."""
        names = sorted(set(languages))
        if not names:
            return cls([], np.zeros((SLOTS, 0), np.float32))

        def unit(packed: np.ndarray) -> np.ndarray:
            found = np.unpackbits(packed, axis=1).astype(np.float32)
            found /= np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))
            return found

        marks = unit(bits[np.concatenate([np.flatnonzero(languages == n)[:LANDMARKS] for n in names])])
        # unpacked in blocks, as all vectors at once would take hundreds of megabytes
        to_marks = np.concatenate([unit(bits[at:at + BLOCK]) @ marks.T for at in range(0, len(bits), BLOCK)]).astype(np.float64)
        among = (marks @ marks.T).astype(np.float64)
        each = np.array([1 / np.sum(languages == n) for n in languages])  # languages count alike
        target = np.where(languages[:, None] == np.array(names), 1.0, -1.0)
        left = to_marks.T @ (to_marks * each[:, None]) + RIDGE * (among + np.eye(len(marks)) * 1e-3)
        alpha = np.linalg.solve(left, to_marks.T @ (target * each[:, None]))
        return cls(names, (marks.T @ alpha).astype(np.float32))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best language's index, its share and the contrast between the languages, for each text.

        The contrast is about 1 or more for a text in a known language, however short, about half of that for
        one in two of them, and near 0 if the n-grams speak for no language more than for another.
        """
        found = presence(texts).astype(np.float32)
        grams = np.maximum(found.sum(axis=1, keepdims=True), 1)
        scores = (found @ self.weights) / np.sqrt(grams)
        contrast = np.ptp(scores, axis=1) / 2 / np.sqrt(np.minimum(grams[:, 0] / FULL_GRAMS, 1))
        if len(self.languages) == 1:  # nothing to compare with
            contrast = np.ones(len(scores))
        shares = np.exp(SHARPNESS * (scores - scores.max(axis=1, keepdims=True)))
        shares /= shares.sum(axis=1, keepdims=True)
        return shares.argmax(axis=1), shares.max(axis=1).astype(np.float64), contrast.astype(np.float64)


def fit_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Fit on at most ``TRAINING_TEXTS`` texts of each language; rows with a NULL language teach nothing."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.packbits(row).tobytes() for part in text_slices(batch.column("text")) for row in presence(part)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(packed, pa.binary())], ["label", "bits"])

    rows = (labelled_sample(docs, docs, key, language, text, TRAINING_TEXTS)
            .select(F.col(language).alias("label"), F.coalesce(text, F.lit("")).alias("text"))
            .mapInArrow(freeing(features), "label string, bits binary").toPandas())
    rows = rows.sort_values(["label", "bits"])  # the same fit whatever order the tasks end in
    bits = np.frombuffer(b"".join(rows["bits"]), np.uint8).reshape(len(rows), SLOTS // 8)
    return LanguageModel.fit(bits, rows["label"].to_numpy(dtype=object))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang_pred",
                       score: str = "score", contrast: str | None = None) -> DataFrame:
    """``docs`` with the predicted language of every whole text and its share of the evidence, 0 to 1.

    ``contrast`` names a further column that tells, at any length of text, whether it is in a known language at
    all (see ``LanguageModel.predict``).

    NULL texts and texts without a letter get ``und`` and 0, as does everything if the model knows no
    language. Columns already named ``language`` or ``score`` are replaced.
    """
    @F.arrow_udf("language string, score double, contrast double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array(model.languages, dtype=object)
        for texts in batches:
            found = [model.predict(part) for part in text_slices(texts)]
            best, share, apart = (np.concatenate([f[i] for f in found]) if found else np.zeros(0) for i in range(3))
            yield pa.StructArray.from_arrays([pa.array(names[best.astype(int)], pa.string()), pa.array(share, pa.float64()),
                                              pa.array(apart, pa.float64())], ["language", "score", "contrast"])
            freed(None)

    # evaluated once, by one worker, even where a later filter uses the result as well
    predicted = predicted.asNondeterministic()
    further = {} if contrast is None else {contrast: F.lit(0.0)}
    if not model.languages:
        return docs.withColumns({language: F.lit(UNDETERMINED), score: F.lit(0.0), **further})
    known, found = unused_name(docs, "_known"), unused_name(docs, "_found")
    results = {language: ("language", F.lit(UNDETERMINED)), score: ("score", F.lit(0.0)), **{name: ("contrast", none) for name, none in further.items()}}
    return (docs.withColumns({known: F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), found: predicted(F.col(text))})
            .withColumns({name: F.when(F.col(known), F.col(f"{found}.{part}")).otherwise(none) for name, (part, none) in results.items()})
            .drop(known, found))
