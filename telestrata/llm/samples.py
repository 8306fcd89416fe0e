"""Bounded samples of labelled rows, texts as arrays of bytes, and memory that tasks give back, for this package."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


Result = TypeVar("Result")


def freed(result: Result) -> Result:
    """``result``, after memory that this process no longer uses has gone back to the system.

    Spark keeps Python workers for later tasks, so what one task leaves allocated would count against the next.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim is not None:
        trim(0)
    return result


def freeing(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A task's ``function`` on batches that gives its memory back after every batch."""
    def run(batches: Iterator) -> Iterator:
        for found in function(batches):
            yield found
            del found
            freed(None)
        freed(None)
    return run


def unused_name(docs: DataFrame, stem: str) -> str:
    """``stem``, with underscores in front until no column of ``docs`` is called so."""
    taken = {name.lower() for name in docs.columns}
    while stem.lower() in taken:
        stem = "_" + stem
    return stem


def outside_fold(key: str, folds: int, held_out: int) -> Column:
    """True for rows that a model may learn from: the key's CRC-32 falls outside the held-out fold."""
    return F.crc32(F.col(key).cast("string")) % folds != held_out


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, label: str, text: str, per_class: int,
                    seed: int = 29) -> DataFrame:
    """(key, label, text): at most ``per_class`` keys of each label value, chosen by a seeded hash.

    Keys are chosen before any text is read, so only the sample's texts travel. NULL keys and labels are
    left out; a key that is labelled twice is used once for each of its labels.

    Each label's share of keys with the smallest hashes, a little more than needed, is taken where the keys
    lie. So the rows that meet to be ranked are bounded, however many rows a label has.
    """
    pairs = labels.select(key, label).dropna()
    enough = per_class + 8 * per_class ** 0.5 + 16
    counts = pairs.distinct().groupBy(label).agg((F.lit(enough) / F.count("*")).alias("_share"))
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(2.0 ** 53)
    order = Window.partitionBy(label).orderBy("_place", key)
    chosen = (pairs.join(F.broadcast(counts), label).withColumn("_place", place).where("_place < _share")
              .select(key, label, "_place").distinct().withColumn("_n", F.row_number().over(order))
              .where(F.col("_n") <= per_class).select(key, label))
    return docs.select(key, text).join(F.broadcast(chosen), key).select(key, label, text)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts, with the end last."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[starts[0]:starts[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return data, starts - starts[0]


def text_slices(column: pa.Array, most_bytes: int = 1_000_000, most_texts: int = 512) -> Iterator[pa.Array]:
    """Cut a column into runs of texts of about ``most_bytes`` in all; a longer text stands alone."""
    _, starts = text_bytes(column)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(starts, starts[at] + most_bytes, "right")) - 1
        end = min(max(end, at + 1), at + most_texts, len(column))
        yield column.slice(at, end - at)
        at = end
