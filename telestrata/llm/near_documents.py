"""Near-duplicate documents by word shingles: a chosen-path set similarity join.

Documents are sets of word shingles, and those with equal sets are folded into one. In each of several
independent trees, a document follows branches that its minwise tokens choose: two documents take the same
branch with a probability equal to their similarity. A node that is small enough is compared exhaustively;
a larger one branches again. The number of trees is set so that a pair at the threshold is missed
less often than the target allows.

Three sizes are kept apart so that nothing grows with the number of pairs:

* Branching needs only a few minwise tokens a document, and nodes are counted, never gathered.
* Inside a node, documents are compared by sketches. The node returns groups of documents that may be
  near, one row per document.
* Each document that is in such a group then sends its whole set to its group once, where links are confirmed on
  the full sets. Documents that are already connected are not compared again.

Groups of any size are cut into blocks, and each pair of blocks meets in one task, so no task gathers
an unbounded group and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telestrata.llm.samples import freed, freeing, text_bytes, text_slices
from telestrata.operators.graph import connected_components
from telestrata.operators.lookups import bounded_broadcast
from telestrata.session import ensure_checkpoint_dir

SKETCH = 96  # minwise values of a sketch
TREES = 12  # a pair of similarity 0.75 meets in one of them with 99.995 % at depth 2, and with 99 % at depth 4
DEPTH = 4  # levels of branching before a node is cut into blocks
SMALL_NODE = 400  # documents that are compared exhaustively in one task
BLOCK = 1_500  # documents of a larger group that are held at once
SMALL_TOGETHER = 20_000  # documents of small groups that one call compares, group by group
MARGIN = 0.17  # sketches this far below the threshold are still confirmed on full sets (4 standard errors)
CLUSTER_SHINGLES = 2_000_000  # shingles of a group that are held at once
BROADCAST_KEYS = 2_000_000  # more rows than this are joined by a shuffle
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 64-bit hashes of each text's shingles, sorted, and where each text's set starts.

    Words are runs of characters that are not ASCII white space; A-Z count as a-z. A text with fewer words
    than a shingle has is one shingle by itself, a text without words has none.
    """
    data, starts = text_bytes(texts)
    codes = data.astype(np.uint64)
    codes[(data >= 65) & (data <= 90)] += np.uint64(32)
    solid = (data != 32) & ((data < 9) | (data > 13))
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = starts[(starts > 0) & (starts < len(data))]  # two texts touch here
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    power = np.cumprod(np.full(len(data) + 1, MULTIPLIER))
    inverse = np.cumprod(np.full(len(data) + 1, np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))))
    sums = np.append(np.uint64(0), np.cumsum((codes + np.uint64(1)) * power[:-1]))
    tokens = _mix((sums[ends] - sums[begins]) * inverse[begins] + (ends - begins).astype(np.uint64))
    word_starts = np.searchsorted(begins, starts)
    counts = np.diff(word_starts)
    rolled = np.zeros(len(tokens), np.uint64)  # a shingle starting at each word; it may run into the next text
    for i in range(words):
        rolled[:len(tokens) - i] = _mix(rolled[:len(tokens) - i] * MULTIPLIER + tokens[i:] + np.uint64(1))
    text_of = np.repeat(np.arange(len(texts)), counts)
    whole = np.arange(len(tokens)) + words <= word_starts[1:][text_of]
    sets, owners = rolled[whole], text_of[whole]
    few = np.flatnonzero((counts > 0) & (counts < words))
    short = np.zeros(len(few), np.uint64)
    for i in range(words - 1):
        there = counts[few] > i
        short[there] = _mix(short[there] * MULTIPLIER + tokens[word_starts[few[there]] + i] + np.uint64(1))
    sets, owners = np.concatenate([sets, _mix(short + counts[few].astype(np.uint64))]), np.concatenate([owners, few])
    order = np.lexsort((sets, owners))
    sets, owners = sets[order], owners[order]
    fresh = np.ones(len(sets), bool)
    fresh[1:] = (sets[1:] != sets[:-1]) | (owners[1:] != owners[:-1])
    return sets[fresh], np.searchsorted(owners[fresh], np.arange(len(texts) + 1))


def _keys() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(11)
    return rng.integers(0, 1 << 63, SKETCH, np.uint64) * np.uint64(2) + np.uint64(1), rng.integers(0, 1 << 63, SKETCH, np.uint64)


def sketches(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """(text, value): the smallest hash of each set under each of ``SKETCH`` hash functions."""
    found = np.zeros((len(starts) - 1, SKETCH), np.uint32)
    some = np.flatnonzero(np.diff(starts))
    if len(some):
        for i, (times, plus) in enumerate(zip(*_keys(), strict=True)):
            found[some, i] = np.minimum.reduceat(((sets * times + plus) >> np.uint64(32)).astype(np.uint32), starts[some])
    return found


def _digests(words: int, with_sets: bool):
    """(key, digest, n) and a sketch or the whole set of each text."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                sets, starts = shingles(texts, words)
                sizes = np.diff(starts)
                # two sums over mixed hashes name a set
                sums = [np.append(np.uint64(0), np.cumsum(_mix(sets * MULTIPLIER + np.uint64(i)))) for i in (1, 2)]
                digest = [((s[starts[1:]] - s[starts[:-1]]) ^ sizes.astype(np.uint64)).view(np.int64) for s in sums]
                if with_sets:
                    data = [sets[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
                else:
                    data = [row.tobytes() for row in sketches(sets, starts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), *map(pa.array, digest), pa.array(sizes), pa.array(data, pa.binary())],
                    ["key", "digest", "check", "n", "data"])
                at += len(texts)
    return digests


def _merge(group: np.ndarray, a: int, others: np.ndarray) -> None:
    """Join the groups of ``others`` to that of ``a``; a group is named by its smallest member."""
    names = np.unique(np.append(group[others], group[a]))
    group[np.isin(group, names)] = names[0]


def _each_group(compare):
    """Apply ``compare`` (nodes' data -> smallest member of each one's group) to every part of a batch of groups."""
    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["part", "node"]).sort_values(["part", "node"])
        nodes, data, part = rows["node"].to_numpy(), rows["data"].to_numpy(), rows["part"].to_numpy()
        edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
        found = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - a > 1:
                group = compare(data[a:b])
                some = np.flatnonzero(np.bincount(group, minlength=b - a)[group] > 1)
                found.append((nodes[a + some], nodes[a + group[some]]))
        node, group = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
        return pd.DataFrame({"node": node, "group": group})
    return linked


def _alike(threshold: float):
    """Groups of documents whose sketches may reach the threshold."""
    def alike(data: np.ndarray) -> np.ndarray:
        values = np.frombuffer(b"".join(data), np.uint32).reshape(len(data), SKETCH)
        group = np.arange(len(data))
        least = (threshold - MARGIN) * SKETCH
        # documents close to the node's most common values come first: they connect most of a large group at once
        common = np.sort(values, axis=0)[len(data) // 2]
        for i in np.argsort(-(values == common).sum(axis=1), kind="stable"):
            apart = np.flatnonzero(group != group[i])
            near = apart[(values[apart] == values[i]).sum(axis=1) >= least]
            if len(near):
                _merge(group, i, near)
        return group
    return alike


def _confirmed(threshold: float):
    """Groups of documents linked by the similarity of their full sets."""
    percent = round(threshold * 100)

    def confirmed(data: np.ndarray) -> np.ndarray:
        sets = [np.frombuffer(d, np.uint64) for d in data]
        sizes = np.array([len(s) for s in sets])
        flat, starts = np.concatenate(sets), np.cumsum([0, *sizes])
        group = np.arange(len(sets))
        tokens, flat = np.unique(flat, return_inverse=True)
        shared = np.bincount(flat, minlength=len(tokens))
        centre = np.add.reduceat(shared[flat] > len(sets) / 3, starts[:-1]) / sizes
        marked = np.zeros(len(tokens), bool)
        for i in np.argsort(-centre, kind="stable"):
            own = flat[starts[i]:starts[i + 1]]
            apart = np.flatnonzero((group != group[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])))
            if not len(apart):
                continue
            marked[own] = True
            if len(apart) * 4 > len(sets):
                both = np.add.reduceat(marked[flat], starts[:-1], dtype=np.int64)[apart]
            else:
                both = np.array([np.count_nonzero(marked[flat[starts[j]:starts[j + 1]]]) for j in apart])
            marked[own] = False
            near = apart[100 * both >= percent * (sizes[apart] + sizes[i] - both)]
            if len(near):
                _merge(group, i, near)
        return group
    return confirmed


def _linked(rows: DataFrame, by: str, blocks: Column, batches: int, compare) -> DataFrame:
    """(node, group): nodes that ``compare`` links to others of the same ``by``.

    Large groups are cut into ``blocks`` blocks and each pair of blocks is a task's work; groups of one block are
    compared many to a call.
    """
    each_group = _each_group(compare)
    part = F.when(F.col("_blocks") == 1, F.col(by)).otherwise(
        F.xxhash64(by, F.least("_own", "_other"), F.greatest("_own", "_other")))
    return (rows.withColumn("_blocks", blocks).withColumn("_own", F.pmod(F.xxhash64(F.lit(3), "node"), "_blocks").cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .select("node", "data", part.alias("part"),
                    F.when(F.col("_blocks") == 1, F.pmod(F.xxhash64(by), F.lit(batches))).otherwise(part).alias("call"))
            .groupBy("call").applyInPandas(lambda rows: freed(each_group(rows)), "node long, group long").distinct().checkpoint())


def _components(linked: DataFrame) -> DataFrame:
    return connected_components(linked.select("node", F.concat_ws("/", F.lit("g"), "group").alias("group")), "node", "group")


def _leaves(documents: DataFrame, trees: int) -> DataFrame:
    """(leaf, n, node): documents that share a node of a tree, where the tree stops branching.

    At each level of each tree, another minwise token of its sketch picks a document's branch.
    """
    token = lambda tree, level: F.xxhash64(F.substring("data", (tree * DEPTH + level) % SKETCH * 4 + 1, 4))
    at_level = lambda level: F.array(*(token(tree, level) for tree in range(trees)))
    open_nodes = (documents.select("node", F.posexplode(at_level(0)).alias("tree", "token"))
                  .select("node", "tree", F.xxhash64("tree", "token").alias("leaf")))
    found = None
    for level in range(1, DEPTH + 1):
        sizes = open_nodes.groupBy("leaf").agg(F.count("*").alias("n")).where("n > 1")
        held = open_nodes.join(sizes, "leaf").checkpoint()
        large = held.where(F.col("n") > SMALL_NODE)
        last = level == DEPTH or large.isEmpty()
        done = (held if last else held.where(F.col("n") <= SMALL_NODE)).select("leaf", "n", "node")
        found = done if found is None else found.unionByName(done)
        if last:
            break
        open_nodes = (large.join(documents.select("node", at_level(level).alias("tokens")), "node")
                      .select("node", "tree", F.xxhash64("leaf", F.get("tokens", F.col("tree"))).alias("leaf")))
    return found


def link_near_documents(docs: DataFrame, threshold: float = 0.75, words: int = 5, trees: int = TREES, key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row of ``docs``.

    Texts are linked if the Jaccard similarity of their shingle sets is at least ``threshold`` (whole percents).
    ``component_id`` is the smallest key reachable by links. NULL texts and texts without a word have no
    shingles and link with nothing. Repeated rows are linked like any others. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    schema = f"key {dict(docs.dtypes)[key]}, digest long, check long, n long, data binary"
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = texts.mapInArrow(freeing(_digests(words, with_sets=False)), schema).withColumn("node", F.xxhash64("digest", "check")).checkpoint()
    distinct = (rows.where("n > 0").groupBy("node")
                .agg(F.min("key").alias("key"), F.first("n").alias("n"), F.first("data").alias("data")).checkpoint())

    leaves = _leaves(distinct, trees)
    # nodes of different trees often hold the same documents: each combination is compared once
    once = (leaves.groupBy("leaf").agg(*(F.bit_xor(F.xxhash64(F.lit(i), "node")).alias(f"_{i}") for i in (1, 2)))
            .groupBy("_1", "_2").agg(F.min("leaf").alias("leaf")).select("leaf"))
    compared = leaves.join(once, "leaf").join(distinct.select("node", "data"), "node")
    total = distinct.agg(F.count("*"), F.sum("n")).first()
    may = _linked(compared, "leaf", F.ceil(F.col("n") / BLOCK).cast("int"), total[0] // SMALL_TOGETHER + 1, _alike(threshold))

    # only documents that may have a partner send their whole sets, each to its own cluster
    wanted = _components(may).join(distinct.select("node", "key", "n"), "node").checkpoint()
    sizes = wanted.groupBy("component").agg(F.sum("n").alias("shingles"))
    wanted = wanted.drop("n").join(sizes, "component")
    sets = (texts.join(bounded_broadcast(wanted.select("key").distinct(), BROADCAST_KEYS), "key", "left_semi")
            .mapInArrow(freeing(_digests(words, with_sets=True)), schema).select(F.xxhash64("digest", "check").alias("node"), "data")
            .join(bounded_broadcast(wanted.drop("key"), BROADCAST_KEYS), "node"))
    linked = _linked(sets, "component", F.ceil(F.col("shingles") / CLUSTER_SHINGLES).cast("int"),
                     (total[1] or 0) // CLUSTER_SHINGLES + 1, _confirmed(threshold))
    joined = _components(linked).join(distinct.select("node", "key"), "node")
    joined = joined.join(joined.groupBy("component").agg(F.min("key").alias("component_id")), "component").select("node", "component_id")
    known = distinct.select("node", "key").join(joined, "node", "left").select("node", F.coalesce("component_id", "key").alias("component_id"))
    return (rows.select("key", "n", F.when(F.col("n") > 0, F.col("node")).alias("node")).join(known, "node", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False))))


def keep_one(docs: DataFrame, links: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows that ``links`` does not keep; of rows equal in key and text, one stays.

    Rows without a key stay: nothing tells them apart.
    """
    links = links.select(key, "kept").checkpoint()
    dropped = links.where(F.col(key).isNotNull() & ~F.col("kept")).select(key).distinct()
    repeated = links.where("kept").groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1").select(key)
    left = docs.join(bounded_broadcast(dropped, BROADCAST_KEYS), key, "left_anti")
    again = bounded_broadcast(repeated, BROADCAST_KEYS)
    return (left.join(again, key, "left_anti")
            .unionByName(left.join(again, key, "left_semi").dropDuplicates([key, text])).select(docs.columns))
