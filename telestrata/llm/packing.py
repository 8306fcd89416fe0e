"""Pack documents into fixed windows of tokens that hold the sources in their target proportions.

Documents wait in one queue per source. Each round gives every queue a credit of its share of a window
(deficit round-robin); a queue places its next document once its credit covers it, and keeps what is left
for later windows. A long document is cut where its source's credit ends, so that single windows hold the
mixture too. Windows are filled to the last token: a document that does not fit goes on in the next window.

The corpus is dealt into lanes that are packed in parallel. Every task deals the documents of each
source over all lanes in turn, so each lane can follow the mixture by itself, and a lane starts from
the credit that the lanes before it have left over. Only the last window of a lane can be short.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections import Counter, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telestrata.llm.samples import freed, freeing
from telestrata.llm.words import LATER, PLAIN_PIECES, slices
from telestrata.session import ensure_checkpoint_dir

TOKENS_PER_LANE = 1_000_000  # each lane may end with a padded sequence: 0.2 % of its tokens at most
MEMO_WORDS = 500_000
LEAST_PIECES = 8  # to a window: no document is cut into smaller ones to keep the mixture
# what a vocabulary file says if its texts are lower-cased and its words are encoded one by one
LOWER_CASED_WORDS = {
    "normalizers": ["NFC", "Replace", "Lowercase"],
    "pattern": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
}


class TextTokenizer:
    """Encodes texts by a vocabulary file of the tokenizers library.

    If the vocabulary encodes lower-cased words one by one, each distinct word goes through the
    library once while a bounded memo holds it; other vocabularies and texts go through it whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.size = self.library.get_vocab_size()
        self.added = [t["content"] for t in spec.get("added_tokens", [])]
        splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        self.by_word = {
            "normalizers": [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])],
            "pattern": splits[0].get("pattern", {}).get("Regex"),
        } == LOWER_CASED_WORDS and spec["model"].get("end_of_word_suffix") == "</w>"
        self.ends_word = np.zeros(self.size, bool)
        for token, i in self.library.get_vocab().items():
            self.ends_word[i] = token.endswith("</w>")
        self.memo: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode words in lines of many; each word ends with a token that marks a word's end."""
        lines = [" ".join(words[i:i + 1000]) for i in range(0, len(words), 1000)]
        if lines:
            ids = np.concatenate(self._whole(lines))
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            data = ids.tobytes()
            self.memo.update(zip(words, [data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)], strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return self._whole(texts)
        plain = [not LATER.search(t) and not any(a in t for a in self.added) for t in texts]
        words = [PLAIN_PIECES.findall(t.lower()) if p else () for t, p in zip(texts, plain, strict=True)]
        distinct = set().union(*words)
        if len(self.memo) + len(distinct) > MEMO_WORDS:
            self.memo.clear()
        self._learn(list(distinct - self.memo.keys()))
        return [np.frombuffer(b"".join(map(self.memo.__getitem__, w)), "<u4") if p else self._whole([t])[0]
                for t, w, p in zip(texts, words, plain, strict=True)]


@functools.lru_cache(maxsize=2)
def load(path: str) -> TextTokenizer:
    return TextTokenizer(path)


def _tokenize(vocabulary: str, end_id: int, key_type: pa.DataType):
    """(key, source, deal, n, ids): ids in 16 bits each if the vocabulary allows."""
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer = load(vocabulary)
        width = "<u2" if max(tokenizer.size, end_id + 1) <= 1 << 16 else "<u4"
        task = TaskContext.get().partitionId()
        dealt: Counter = Counter()
        for batch in batches:
            texts = [t or "" for t in batch.column(2).to_pylist()]
            for a, b in slices(texts):
                ids = [np.append(i, end_id).astype(width) for i in tokenizer.encode(texts[a:b])]
                sources = batch.column(1)[a:b].to_pylist()
                deal = []
                for source in sources:  # each task starts with a lane of its own for each source
                    deal.append(zlib.crc32(b"%d %d" % (task, source)) + dealt[source])
                    dealt[source] += 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b].cast(key_type), pa.array(sources, pa.int64()), pa.array(deal, pa.int64()),
                     pa.array(map(len, ids), pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())],
                    ["key", "source", "deal", "n", "ids"])
    return tokenize


def fill_windows(queues: dict[int, deque], shares: dict[int, float], credit: dict[int, float],
                 window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Deficit round-robin: (document, start, length, window number, offset) of every piece.

    ``queues`` holds (document, tokens) by source, ``credit`` what each source is owed at the start.
    """
    least = max(1, window // LEAST_PIECES)
    number = offset = start = 0
    begun: dict[int, int] = {}
    while queues:
        offered = sum(shares[s] for s in queues)
        for source in list(queues):
            queue = queues[source]
            credit[source] += window * shares[source] / offered
            while queue:
                document, tokens = queue[0]
                start = begun.get(source, 0)
                length = min(tokens - start, window - offset)
                if credit[source] < length and len(queues) > 1:
                    length = min(int(credit[source]), tokens - start - least)
                    if length < least:
                        break
                yield document, start, length, number, offset
                credit[source] -= length
                offset += length
                if offset == window:
                    number, offset = number + 1, 0
                if start + length == tokens:
                    queue.popleft()
                    begun[source] = 0
                else:
                    begun[source] = start + length
            if not queue:
                del queues[source]


def _pack_lane(window: int, narrow: bool):
    def pack(docs: pa.Table, owed: pa.Table) -> pa.Table:
        load.cache_clear()  # texts are encoded by now, and a worker may still hold the tokenizer that it used
        order = np.lexsort((docs["deal"].to_numpy(), docs["source"].to_numpy()))
        sources, sizes = docs["source"].to_numpy(), docs["n"].to_numpy()
        queues: dict[int, deque] = {}
        for i in order.tolist():
            queues.setdefault(int(sources[i]), deque()).append((i, int(sizes[i])))
        shares, credit = (dict(zip(owed["of_source"].to_pylist(), owed[c].to_pylist(), strict=True)) for c in ("share", "credit"))
        pieces = list(fill_windows(queues, shares, credit, window))
        row, start, length, number, offset = (np.array(c, np.int64) for c in zip(*pieces, strict=True))
        ids = docs["ids"].to_pylist()
        data = [np.frombuffer(ids[r], "<u2" if narrow else "<u4", n, s * (2 if narrow else 4)).astype("<u4").tobytes()
                for r, s, n, *_ in pieces]
        lane = docs["lane"][0].as_py() << 32
        return pa.table({"key": docs["key"].take(pa.array(row)), "start": start, "length": length,
                         "doc_tokens": sizes[row], "sequence_id": lane + number, "offset": offset,
                         "ids": pa.array(data, pa.binary())})
    return pack


def pack_sequences(docs: DataFrame, vocabulary: str, window: int = 2048, end_id: int = 1, key: str = "doc_id",
                   source: str = "source", text: str = "text") -> DataFrame:
    """(key, start, length, doc_tokens, sequence_id, offset, ids): every piece of every document.

    A document's tokens are its text's ids and ``end_id``. ``start`` counts its tokens before the piece,
    ``offset`` those before it in its sequence; ``ids`` holds the piece's tokens as little-endian unsigned
    32-bit integers. Target proportions are the sources' shares of all tokens, so that every document is
    used once. A NULL text counts as empty, rows with a NULL source form a source of their own, repeated
    rows are each packed, an empty table gives no rows. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key_type = dict(docs.dtypes)[key]
    from pyspark.sql.pandas.types import to_arrow_type
    arrow_key = to_arrow_type(docs.schema[key].dataType)
    tokens = (docs.select(F.col(key).alias("key"), F.xxhash64(source).alias("source"), F.col(text).alias("text"))
              .mapInArrow(freeing(_tokenize(vocabulary, end_id, arrow_key)),
                          f"key {key_type}, source long, deal long, n long, ids binary").checkpoint())
    total, narrow = tokens.agg(F.sum("n"), F.coalesce(F.max(F.octet_length("ids") < 4 * F.col("n")), F.lit(True))).first()
    lanes = -(-(total or 0) // TOKENS_PER_LANE) or 1
    dealt = tokens.withColumn("lane", F.pmod("deal", F.lit(lanes)))

    # what the lanes before have left each source short of its share, or ahead of it
    held = dealt.groupBy("lane", "source").agg(F.sum("n").alias("n"))
    lane_before = (held.groupBy("lane").agg(F.sum("n").alias("_lane"))
                   .select("lane", (F.sum("_lane").over(Window.orderBy("lane")) - F.col("_lane")).alias("_before")))
    of_source = Window.partitionBy("source")
    owed = (held.withColumn("share", F.sum("n").over(of_source) / F.lit(float(total or 1)))
            .withColumn("_placed", F.sum("n").over(of_source.orderBy("lane")) - F.col("n"))
            .join(lane_before, "lane")
            .select(F.col("lane").alias("of_lane"), F.col("source").alias("of_source"), "share", (F.col("share") * F.col("_before") - F.col("_placed")).alias("credit")))
    pack_lane = _pack_lane(window, narrow)
    return (dealt.groupBy("lane").cogroup(owed.groupBy("of_lane"))
            .applyInArrow(lambda documents, credits: freed(pack_lane(documents, credits)), f"key {key_type}, start long, length long, doc_tokens long, "
                                                      "sequence_id long, offset long, ids binary")
            .withColumnRenamed("key", key))
