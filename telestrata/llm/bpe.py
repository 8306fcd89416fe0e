"""Byte-level BPE encoding and decoding with a segment tree over adjacent pairs.

A piece of text is a row of tokens; the leaves of its tree hold the merge rank of each token and its
right neighbour, and every inner node the lower of its two children. The root therefore names the
leftmost pair of lowest rank. Merging it changes three leaves, each passed up in logarithmic time, until
no pair can be merged. Short pieces of like length are worked on together, one tree per row of an array; a long
piece has a tree of its own.

Every distinct piece is encoded once per worker process while a bounded memo holds it.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telestrata.llm.samples import freed, text_slices, unused_name
from telestrata.llm.words import LATER, SPACED_PIECES

MEMO_PIECES = 200_000
BYTES_AT_ONCE = 250_000  # of text that is split and held as pieces at a time
LONG_PIECE = 512  # bytes from which on a piece is merged by itself
NONE = np.iinfo(np.int64).max
ADDED = "\ud800"  # marks an added token among pieces; no text can hold it


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, and that byte.

    Printable bytes stand for themselves; the others take the letters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary file in JSON form."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.letters = letters
        self.added = {ADDED + text: np.uint32(i).tobytes() for text, i in added.items()}
        self.added_split = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")
        self.bytes_of = [b""] * (1 + max([*vocab.values(), *added.values()]))
        for token, i in vocab.items():
            if token not in added:
                self.bytes_of[i] = bytes(letters[c] for c in token)
        for text, i in added.items():
            self.bytes_of[i] = text.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)  # by rank
        order = np.argsort(keys, kind="stable")
        self.pairs = np.append(keys[order], NONE)  # sorted; the last one ends every search
        self.rank_of = np.append(order, 0)
        self.memo = dict(self.added)
        self.path = path

    @functools.cached_property
    def splitter(self):
        """The vocabulary's own splitter, for characters whose class depends on the Unicode version."""
        from tokenizers import Tokenizer
        return Tokenizer.from_file(self.path).pre_tokenizer

    def _keys(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """rank * width + place of each pair of tokens; NONE where they never merge or one is missing (-1)."""
        wanted = left << 32 | right
        at = np.searchsorted(self.pairs, wanted)
        return np.where((self.pairs[at] == wanted) & (right >= 0), self.rank_of[at] * width + place, NONE)

    @staticmethod
    def _set_leaf(tree: np.ndarray, rows: np.ndarray, leaf: np.ndarray, keys: np.ndarray | int) -> None:
        """Set one leaf in each row's tree and pass the change up to the root."""
        flat, start = tree.reshape(-1), rows * tree.shape[1]
        node = leaf + tree.shape[1] // 2
        flat[start + node] = keys
        for _ in range(tree.shape[1].bit_length() - 2):
            sibling = flat[start + (node ^ 1)]
            keys = np.minimum(keys, sibling)
            node = node >> 1
            flat[start + node] = keys

    @functools.cached_property
    def rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs[:-1].tolist(), self.rank_of[:-1].tolist(), strict=True))

    def _merge_long(self, piece: bytes, width: int) -> bytes:
        """Token ids of one piece of at most ``width`` bytes, a power of two."""
        tokens, merged, ranks = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist(), self.merged, self.rank_by_pair
        size = len(tokens)
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        tree = [NONE] * (2 * width)

        def key(place: int) -> int:
            follower = after[place]
            rank = ranks.get(tokens[place] << 32 | tokens[follower]) if follower < size else None
            return NONE if rank is None else rank * width + place

        def set_leaf(place: int, value: int) -> None:
            node = width + place
            tree[node] = value
            while node > 1:
                value = min(value, tree[node ^ 1])
                node >>= 1
                if tree[node] == value:  # so are all above it
                    return
                tree[node] = value

        tree[width:width + size] = map(key, range(size))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < NONE:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            follower = after[at] = after[gone]
            tokens[at], tokens[gone] = int(merged[rank]), -1
            if follower < size:
                before[follower] = at
            set_leaf(gone, NONE)
            set_leaf(at, key(at))
            if before[at] >= 0:
                set_leaf(before[at], key(before[at]))
        return np.array([t for t in tokens if t >= 0], "<u4").tobytes()

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Token ids (little-endian, 32 bits) of pieces of at most ``width`` bytes, a power of two."""
        n = len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        tokens = np.full((n, width + 1), -1, np.int64)  # the last column stays empty
        tokens[:, :width][np.arange(width) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.minimum(np.arange(1, width + 2), width) + np.zeros((n, 1), np.int64)
        before = np.arange(-1, width) + np.zeros((n, 1), np.int64)

        # node 1 is the root, node i has children 2i and 2i + 1; a key is rank * width + place
        tree = np.full((n, 2 * width), NONE, np.int64)
        tree[:, width:] = self._keys(tokens[:, :width], tokens[:, 1:], np.arange(width), width)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2

        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            follower = after[rows, gone]
            tokens[rows, at], tokens[rows, gone] = self.merged[rank], -1
            after[rows, at], before[rows, follower] = follower, at
            self._set_leaf(tree, rows, gone, NONE)
            self._set_leaf(tree, rows, at, self._keys(tokens[rows, at], tokens[rows, follower], at, width))
            previous = before[rows, at]
            some = previous >= 0
            row, leaf, nearest = rows[some], previous[some], at[some]
            self._set_leaf(tree, row, leaf, self._keys(tokens[row, leaf], tokens[row, nearest], leaf, width))
            rows = rows[tree[rows, 1] < NONE]
        kept = tokens >= 0
        ids = tokens[kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(axis=1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces into the memo, those of like length together."""
        by_width: dict[int, list[str]] = {}
        for piece in pieces:
            by_width.setdefault(max(2, 1 << (len(piece.encode()) - 1).bit_length()), []).append(piece)
        for width, group in by_width.items():
            if width > LONG_PIECE:
                self.memo.update((piece, self._merge_long(piece.encode(), width)) for piece in group)
                continue
            step = max(1, 500_000 // width)
            for i in range(0, len(group), step):
                part = group[i:i + step]
                self.memo.update(zip(part, self._merge([p.encode() for p in part], width), strict=True))

    def _pieces(self, text: str) -> list[str]:
        if not LATER.search(text):
            return SPACED_PIECES.findall(text)
        return [bytes(self.letters[c] for c in piece).decode() for piece, _ in self.splitter.pre_tokenize_str(text)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            if self.added and self.added_split.search(text):  # every second part is an added token
                parts = self.added_split.split(text)
                split.append([p for i, part in enumerate(parts) for p in ([ADDED + part] if i % 2 else self._pieces(part))])
            else:
                split.append(self._pieces(text))
        distinct = set().union(*split)
        if len(self.memo) + len(distinct) > MEMO_PIECES:
            self.memo = dict(self.added)
        self._learn(distinct - self.memo.keys())
        return [b"".join(map(self.memo.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@functools.lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    return ByteBpe(path)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with a binary column ``ids``: the text's token ids as little-endian unsigned 32-bit integers.

    ``decoded`` names a further column that holds what the ids decode to, for checks of the round trip; one
    worker does both, so the vocabulary is held once. A NULL or empty text has no ids. Columns that are already
    called as a result are replaced.
    """
    def encoded(part: pa.Array, bpe: ByteBpe) -> pa.Array:
        found = bpe.encode(part.fill_null("").to_pylist())
        columns = {"ids": pa.array(found, pa.binary())}
        if decoded:
            columns["decoded"] = pa.array(map(bpe.decode, found), pa.string())
        return pa.StructArray.from_arrays([*columns.values()], [*columns])

    results = {ids: "ids"} | ({decoded: "decoded"} if decoded else {})
    returned = "struct<ids: binary, decoded: string>" if decoded else "struct<ids: binary>"

    @F.arrow_udf(returned)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(vocabulary)
        for texts in batches:
            parts = [encoded(part, bpe) for part in text_slices(texts, BYTES_AT_ONCE)]
            yield pa.concat_arrays(parts) if parts else encoded(texts, bpe)
            del parts
            freed(None)

    found = unused_name(docs, "_encoded")
    return (docs.withColumn(found, encode(F.col(text)))
            .withColumns({name: F.col(f"{found}.{part}") for name, part in results.items()}).drop(found))


def decode_ids(docs: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with a column ``text`` decoded from ``ids`` as ``encode_texts`` gives them; NULL gives ''."""
    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(vocabulary)
        for rows in batches:
            yield pa.array([bpe.decode(i or b"") for i in rows.to_pylist()], pa.string())
            freed(None)
    return docs.withColumn(text, decoded(F.col(ids)))
