"""Repeated passages across documents, found with an enhanced suffix array and its interval tree.

A passage is a string of at least ``shortest`` bytes that occurs in several documents. Sorting all suffixes
of a large corpus in one place is out of the question, so the corpus is first cut so that equal strings meet:

* Each string of ``shortest`` bytes is owned by an anchor, the shorter string inside it with the lowest hash.
  Equal strings have equal anchors. Neighbouring strings mostly share theirs; together they form a cell.
* Anchors that occur once can own no repeat. Only cells of repeated anchors are kept, about the share of text that
  is repeated, and cells with the same anchor go to the same task.
* There the suffixes of all distinct cells are sorted, and a stack walks their common-prefix lengths to give the tree
  of intervals: each interval is a string with all its places. Those whose places all follow the same byte can be
  extended to the left and are skipped; the rest are the maximal repeats.

Documents travel in compressed blocks of a few megabytes with all their columns. A cell that several documents of a
block hold is sent once, by the first of them, so a passage that many documents share does not pile up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telestrata.llm.samples import freed, freeing, text_bytes, unused_name
from telestrata.session import ensure_checkpoint_dir

BLOCK_BYTES = 4_000_000
ANCHOR = 20  # bytes of an anchor
CHUNK = 1_000_000  # bytes that are hashed at once
ANCHORS_PER_TASK = 2_000_000
CELL_BYTES_PER_TASK = 3_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
RESULTS = "n_bytes long, n_removed long, n_spans long, kept binary"


def _packed(numbers: np.ndarray) -> bytes:
    """Integers that mostly grow by little, compressed."""
    return zstandard.compress(np.diff(numbers, prepend=0).astype(np.int64).tobytes())


def _numbers(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(packed), np.int64))


def _blocks(text: str):
    """Rows (block, size, rows): record batches of about ``BLOCK_BYTES`` of text, compressed."""
    return lambda batches: _cut(batches, text)


def _cut(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    task, made = TaskContext.get().partitionId(), 0
    held: list[pa.RecordBatch] = []
    size = 0

    def packed() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            for part in held:
                writer.write_batch(part)
        return pa.RecordBatch.from_arrays([pa.array([task << 32 | made]), pa.array([size]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                          ["block", "size", "rows"])

    for batch in batches:
        starts, at = text_bytes(batch.column(text))[1], 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(starts, starts[at] + BLOCK_BYTES - size, "right")) - 1)
            held.append(batch.slice(at, end - at))
            size += int(starts[end] - starts[at])
            at = end
            if size >= BLOCK_BYTES * 3 // 4:
                yield packed()
                held, size, made = [], 0, made + 1
    if held:
        yield packed()


def _unpack(rows: bytes, text: str) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    table = pa.ipc.open_stream(rows).read_all().combine_chunks()
    column = table[text].combine_chunks()
    return table, *text_bytes(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column)


class Hasher:
    """Hashes of any stretch of up to ``CHUNK`` bytes and a little more, from running sums."""

    power = inverse = np.zeros(0, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.power) <= len(data):  # the same for all data
            Hasher.power = np.cumprod(np.full(len(data) + 1, BASE))
            Hasher.inverse = np.cumprod(np.full(len(data) + 1, np.uint64(pow(int(BASE), -1, 1 << 64))))
        self.sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * self.power[:len(data)]))

    def of(self, begins: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        hashes = (self.sums[ends] - self.sums[begins]) * self.inverse[begins]
        return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def cells(data: np.ndarray, starts: np.ndarray, shortest: int) -> tuple[np.ndarray, ...]:
    """(anchor hash, content hash, begin, end) of every cell; ``end`` is where its last string ends."""
    found = []
    last_start = np.repeat(starts[1:] - shortest, np.diff(starts))  # of a string that stays in its text
    for at in range(0, max(0, len(data) - shortest + 1), CHUNK):
        part = data[at:at + CHUNK + shortest - 1]
        strings = len(part) - shortest + 1
        hasher = Hasher(part)
        grams = len(part) - ANCHOR + 1
        hashes = hasher.of(slice(0, grams), slice(ANCHOR, ANCHOR + grams))
        # the lowest hash in each string; the place in the low bits gives the leftmost of equals
        low = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(grams, dtype=np.uint64)
        width, want = 1, shortest - ANCHOR + 1
        while 2 * width <= want:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if width < want:
            low = np.minimum(low[:len(low) - (want - width)], low[want - width:])
        anchor = (low[:strings] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        anchor[np.arange(at, at + strings) > last_start[at:at + strings]] = -1
        edges = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        ends = np.append(edges[1:], strings) + shortest - 1
        real = anchor[edges] >= 0
        edges, ends = edges[real], ends[real]
        found.append((hashes[anchor[edges]], hasher.of(edges, ends), edges + at, ends + at))
    return tuple(np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.uint64 if i < 2 else np.int64) for i in range(4))


def _by_bucket(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """(bucket, places) for the anchors of each bucket."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    names, first = np.unique(bucket[order], return_index=True)
    yield from zip(names.tolist(), np.split(order, first[1:]), strict=True) if len(names) else ()


def _prints(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 32-bit prints of anchors and whether each occurs again in the same block."""
    names, counts = np.unique((hashes >> np.uint64(32)).astype(np.uint32), return_counts=True)
    return names, counts > 1


def _anchors(shortest: int, buckets: int, text: str):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                hashes = cells(*_unpack(rows.as_py(), text)[1:], shortest)[0]
                out = [(bucket, block, *(x.tobytes() for x in _prints(hashes[places]))) for bucket, places in _by_bucket(hashes, buckets)]
                yield pa.RecordBatch.from_pylist([dict(zip(("bucket", "block", "prints", "again"), o, strict=True)) for o in out],
                                                 pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("prints", pa.binary()), ("again", pa.binary())]))
    return anchors


def _repeated(rows: pd.DataFrame) -> pd.DataFrame:
    """Which of each block's anchors occur again, there or in another block: a bit for each, in their order."""
    prints = [np.frombuffer(p, np.uint32) for p in rows["prints"]]
    names, inverse, counts = np.unique(np.concatenate(prints), return_inverse=True, return_counts=True)
    twice = np.zeros(len(names), bool)
    twice[inverse[np.frombuffer(b"".join(rows["again"]), bool)]] = True
    bits = np.split((twice | (counts > 1))[inverse], np.cumsum([len(p) for p in prints])[:-1])
    return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "bits": [np.packbits(b).tobytes() for b in bits]})


PARTS = pa.schema([("task", pa.int64()), ("block", pa.int64()), ("begins", pa.binary()), ("ends", pa.binary()), ("orders", pa.binary()), ("text", pa.binary())])


def _repeated_cells(shortest: int, buckets: int, tasks: int, text: str):
    def repeated_cells(blocks: pa.Table, marks: pa.Table) -> pa.Table:
        """Cells of repeated anchors, for the task that sorts them; places that are settled here come without text."""
        table, data, starts = _unpack(blocks["rows"][0].as_py(), text)
        anchor, content, begins, ends = cells(data, starts, shortest)
        bits = dict(zip(marks["bucket"].to_pylist(), marks["bits"].to_pylist(), strict=True))
        held = np.zeros(len(anchor), bool)
        for bucket, places in _by_bucket(anchor, buckets):
            names, _ = _prints(anchor[places])
            again = np.unpackbits(np.frombuffer(bits[bucket], np.uint8), count=len(names)).astype(bool)
            held[places] = again[np.searchsorted(names, (anchor[places] >> np.uint64(32)).astype(np.uint32))]
        anchor, content, begins, ends = (x[held] for x in (anchor, content, begins, ends))
        orders = table.column(table.num_columns - 1).to_numpy()[np.searchsorted(starts, begins, "right") - 1]
        # of equal cells, the one in the first document speaks for all; those of later documents repeat it whole
        order = np.lexsort((begins, orders, content, anchor))
        anchor, content, begins, ends, orders = (x[order] for x in (anchor, content, begins, ends, orders))
        fresh = np.append(True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1]))[:len(anchor)]
        speaker = np.flatnonzero(fresh)[np.cumsum(fresh) - 1] if len(fresh) else np.zeros(0, np.int64)
        later = orders > orders[speaker]
        block = blocks["block"][0].as_py()
        later = np.flatnonzero(later)[np.argsort(begins[later], kind="stable")]
        out = [(block % tasks, begins[later], ends[later], orders[:0], b"")]
        same = np.flatnonzero(orders == orders[speaker])  # also its other places in the first document
        same = same[np.argsort(begins[same], kind="stable")]
        for task, places in _by_bucket(anchor[same] >> np.uint64(7), tasks):
            places = same[places]
            where, _ = _spread(begins[places], ends[places] - begins[places])
            out.append((task, begins[places], ends[places], orders[places], zstandard.compress(data[where].tobytes())))
        return pa.Table.from_pylist([dict(task=t, block=block, begins=_packed(b), ends=_packed(e - b), orders=_packed(o), text=x)
                                     for t, b, e, o, x in out], PARTS)
    return repeated_cells


def suffix_array(text: np.ndarray, ends: np.ndarray, places: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes that start at ``places`` and stop at their cell's end; common-prefix lengths of neighbours.

    The length at i belongs to suffixes i - 1 and i; the first is 0.
    """
    padded = np.append(text, np.zeros(longest + 16, np.uint8)).astype(np.uint64)
    word = np.zeros(len(padded) - 8, np.uint64)
    for i in range(8):
        word |= padded[i:i + len(word)] << np.uint64(56 - 8 * i)
    size = ends - places
    words = []
    for at in range(0, longest, 8):
        left = np.clip(size - at, 0, 8).astype(np.uint64)
        mask = np.where(left > 0, ~np.uint64(0) << (np.uint64(64) - np.maximum(left, np.uint64(1)) * np.uint64(8)), np.uint64(0))
        words.append(word[np.minimum(places + at, len(word) - 1)] & mask)
    order = np.lexsort((size, *words[::-1]))
    common, going = np.zeros(len(order), np.int64), np.ones(max(0, len(order) - 1), bool)
    for one in words:
        one = one[order]
        differ = one[1:] ^ one[:-1]
        equal = np.full(len(differ), 8)
        for i in range(8):
            equal -= differ >= np.uint64(1 << 8 * i)
        common[1:] += np.where(going, equal, 0)
        going &= differ == 0
    common[1:] = np.minimum(common[1:], np.minimum(size[order][1:], size[order][:-1]))
    return order, common


def maximal_repeats(common: np.ndarray, before: np.ndarray, orders: np.ndarray, shortest: int) -> list[tuple[int, int, int, int]]:
    """(length, first, last, smallest order) of the interval of each maximal repeat, by one stack scan.

    ``before`` is the byte to the left of each suffix, or -1 where it is not known; such a place and places with
    different bytes make an interval that cannot be extended to the left.
    """
    found = []
    stack: list[tuple[int, int, int, int]] = []  # length, first, smallest order, the byte before all (-1: they differ)
    repeats = np.append(common >= shortest, False)
    edges = np.flatnonzero(repeats | np.append(False, repeats[:-1]))[int(repeats[0]):]
    lengths = np.where(repeats[edges], np.append(common, 0)[edges], 0).tolist()
    for at, length, least, byte in zip(edges.tolist(), lengths, orders[edges - 1].tolist(), before[edges - 1].tolist(), strict=True):
        first = at - 1  # this suffix goes to the longer of the intervals on its two sides
        while stack and stack[-1][0] >= length:
            size, first, smallest, same = stack.pop()
            least, byte = min(least, smallest), byte if byte == same else -1
            if size == length:
                break
            if byte < 0:
                found.append((size, first, at - 1, least))
        if length:
            stack.append((length, first, least, byte))
    return found


def _spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers start, start + 1, ... of each range, and which range each comes from."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner], owner


def _later_places(shortest: int):
    def later_places(rows: pd.DataFrame) -> pd.DataFrame:
        """Spans of each block that repeat a string of an earlier document."""
        settled = rows[rows["text"].map(len) == 0]
        settled = pd.DataFrame([(k, b.tobytes(), (b + _numbers(n)).tobytes()) for k, b, n in
                                zip(settled["block"], settled["begins"].map(_numbers), settled["ends"], strict=True)],
                               columns=["block", "begins", "ends"])
        rows = rows[rows["text"].map(len) > 0]
        if not len(rows):
            return settled
        begins = [_numbers(b) for b in rows["begins"]]
        block = np.repeat(rows["block"].to_numpy(), list(map(len, begins)))
        begins, size, orders = (np.concatenate(x) for x in (begins, [_numbers(n) for n in rows["ends"]], [_numbers(o) for o in rows["orders"]]))
        text, at = np.frombuffer(b"".join(map(zstandard.decompress, rows["text"])), np.uint8), np.cumsum(size) - size

        # distinct cells, each with its earliest document
        names = np.array([hash(text[a:a + n].tobytes()) for a, n in zip(at.tolist(), size.tolist(), strict=True)], np.int64)
        order = np.lexsort((orders, size, names))
        fresh = np.append(True, (names[order][1:] != names[order][:-1]) | (size[order][1:] != size[order][:-1]))
        cell = np.empty(len(order), np.int64)
        cell[order] = np.cumsum(fresh) - 1
        kept = order[fresh]

        strings = size[kept] - shortest + 1
        places, owner = _spread(at[kept], strings)
        rank, common = suffix_array(text, (at + size)[kept][owner], places, int(size.max()))
        before = np.where(places > at[kept][owner], text[places - 1].astype(np.int64), -1)
        repeats = np.array(maximal_repeats(common, before[rank], orders[kept][owner][rank], shortest), np.int64).reshape(-1, 4)
        # the earliest document that holds each string
        earliest = orders[kept][owner].copy()
        inside, repeat = _spread(repeats[:, 1], repeats[:, 2] - repeats[:, 1] + 1)
        for step in range(int(repeats[:, 0].max(initial=0)) - shortest + 1):
            long_enough = repeats[repeat, 0] - shortest >= step
            inside, repeat = inside[long_enough], repeat[long_enough]
            np.minimum.at(earliest, rank[inside] + step, repeats[repeat, 3])

        # every cell that came in, with the strings that an earlier document has
        first = np.cumsum(strings) - strings
        string, source = _spread(first[cell], strings[cell])
        removed = earliest[string] < orders[source]
        string, source = (string - first[cell[source]])[removed], source[removed]
        edge = np.append(True, (source[1:] != source[:-1]) | (string[1:] != string[:-1] + 1))[:len(source)]
        last = np.append(edge[1:], True)[:len(source)]
        spans = pd.DataFrame({"block": block[source[edge]], "begin": begins[source[edge]] + string[edge],
                              "end": begins[source[edge]] + string[last] + shortest})
        found = pd.DataFrame([(b, s["begin"].to_numpy().tobytes(), s["end"].to_numpy().tobytes()) for b, s in spans.groupby("block")],
                             columns=["block", "begins", "ends"])
        return pd.concat([settled, found])
    return later_places


def _without(names: list[str], text: str, whole_characters: bool):
    def without(blocks: pa.Table, spans: pa.Table) -> pa.Table:
        """The documents of a block, with what is left of each text."""
        table, data, starts = _unpack(blocks["rows"][0].as_py(), text)
        change = np.zeros(len(data) + 1, np.int32)
        for column, step in (("begins", 1), ("ends", -1)):
            at, counts = np.unique(np.frombuffer(b"".join(spans[column].to_pylist()), np.int64), return_counts=True)
            change[at] += (step * counts).astype(np.int32)
        removed = np.cumsum(change[:-1]) > 0
        if whole_characters:  # of up to four bytes, all but the first marked as such
            later = (data[1:] & 0xC0) == 0x80
            for _ in range(3):
                removed[1:] |= removed[:-1] & later
            for _ in range(3):
                removed[:-1] |= removed[1:] & later
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        inner = starts[(starts > 0) & (starts < len(data))]
        begins[inner] = removed[inner]
        gone, runs = (np.append(0, np.cumsum(x))[starts] for x in (removed, begins))
        left = data[~removed].tobytes()
        edges = (starts - gone).tolist()
        kept = [left[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return pa.table({**{n: table[n] for n in names}, "n_bytes": np.diff(starts), "n_removed": np.diff(gone), "n_spans": np.diff(runs),
                         "kept": pa.array(kept, pa.binary())})
    return without


def remove_repeats(docs: DataFrame, shortest: int = 50, key: str = "doc_id", text: str = "text",
                   whole_characters: bool = False) -> DataFrame:
    """``docs`` with (n_bytes, n_removed, n_spans, kept): each text without what an earlier document has.

    A byte is removed if it lies in a string of ``shortest`` bytes that also starts in a document with a smaller key.
    Strings are those of the input, not of what is left. ``kept`` holds the remaining bytes, which may cut a
    character unless ``whole_characters`` removes all of it. A NULL text counts as empty, a NULL key as the largest; rows with equal keys do not remove from
    each other. Columns already named as a result are replaced, all others are returned as they are.
    """
    if shortest < 2 * ANCHOR:
        raise ValueError(f"shortest must be at least {2 * ANCHOR}")
    ensure_checkpoint_dir(docs.sparkSession)
    results = [r.split()[0] for r in RESULTS.split(", ")]
    docs = docs.drop(*results)
    names = docs.columns
    blocks = (docs.withColumn(unused_name(docs, "_order"), F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)))
              .mapInArrow(freeing(_blocks(text)), "block long, size long, rows binary").checkpoint())
    total = blocks.agg(F.sum("size")).first()[0] or 0
    buckets = total * 2 // (shortest - ANCHOR + 2) // ANCHORS_PER_TASK + 1
    marks = (blocks.select("block", "rows").mapInArrow(freeing(_anchors(shortest, buckets, text)), "bucket long, block long, prints binary, again binary")
             .groupBy("bucket").applyInPandas(lambda rows: freed(_repeated(rows)), "block long, bucket long, bits binary"))
    tasks = total // CELL_BYTES_PER_TASK + 1
    repeated_cells, later_places, without = _repeated_cells(shortest, buckets, tasks, text), _later_places(shortest), _without(names, text, whole_characters)
    parts = (blocks.groupBy("block").cogroup(marks.withColumnRenamed("block", "of_block").groupBy("of_block"))
             .applyInArrow(lambda block, marks: freed(repeated_cells(block, marks)),
                           "task long, block long, begins binary, ends binary, orders binary, text binary"))
    spans = parts.groupBy("task").applyInPandas(lambda rows: freed(later_places(rows)), "block long, begins binary, ends binary")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", " + RESULTS
    return (blocks.groupBy("block").cogroup(spans.withColumnRenamed("block", "of_block").groupBy("of_block"))
            .applyInArrow(lambda block, places: freed(without(block, places)), schema))
