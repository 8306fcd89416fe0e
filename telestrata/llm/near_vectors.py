"""Near-duplicate vectors found with navigable small-world graphs.

Only vectors of one block (say, of one label) are compared. Equal vectors are folded into one first, so
a vector with many copies costs as much as any other. The distinct vectors of a block are cut into
shards, each shard gets a hierarchical navigable small-world graph, and every vector is searched for in
every shard of its block. A beam search keeps the best candidates met so far and widens where they are
all still near enough; an audit compares a part of the answers with an exhaustive scan, and the whole search is
repeated with twice the beam until the audit passes. Each pair found is confirmed by its exact cosine.

Links stay inside the task that found them: it returns each vector's number of links and a group of linked
vectors, one row per vector, however many pairs there are.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telestrata.operators.graph import connected_components
from telestrata.operators.lookups import BROADCAST_MAX_ROWS
from telestrata.session import ensure_checkpoint_dir

SHARD_VECTORS = 8_192
NEIGHBOURS = 16  # kept for each vector in each layer, twice as many in the lowest
BEAM = 32
AUDITED = 128  # vectors of each search that are also compared with the whole shard
RECALL = 0.995  # of the audited links that the search has to find
SCAN = 64  # a widened beam costs as much as a look at so many rows for each of its places; then every row is looked at
AT_ONCE = 1_024  # searches that advance together
SLACK = 1e-4  # searches use single precision; pairs this close below the threshold are checked too


class SmallWorld:
    """A navigable small-world graph over unit vectors.

    Rows are in random order, so each layer is a prefix of the rows, ``2 * NEIGHBOURS`` times as large as the
    one above. Rows enter in batches that double in size; a batch searches the graph of the rows before
    it and meets its own rows by a plain product.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        size, sizes = len(vectors), []
        while size > 4 * NEIGHBOURS:
            sizes.append(size)
            size //= 2 * NEIGHBOURS
        self.sizes = sizes or [len(vectors)]
        self.layers = [np.full((n, NEIGHBOURS * (2 if i == 0 else 1)), -1, np.int32) for i, n in enumerate(self.sizes)]
        start = 0
        while start < len(vectors):
            end = min(len(vectors), max(2 * start, 4 * NEIGHBOURS), start + AT_ONCE)
            self._insert(start, end)
            start = end

    def _insert(self, start: int, end: int) -> None:
        new = self.vectors[start:end]
        entry = np.zeros((len(new), 1), np.int32)
        for layer in range(len(self.layers) - 1, -1, -1):
            last = min(end, self.sizes[layer])
            if start:
                found, _ = self._beam(new, entry, BEAM, layer, min(start, self.sizes[layer]))
                entry = found[:, :1]
            else:
                found = np.zeros((len(new), 0), np.int32)
            if last <= start:
                continue
            own = np.broadcast_to(np.arange(start, last, dtype=np.int32), (last - start, last - start))
            near = new[:last - start] @ new[:last - start].T
            np.fill_diagonal(near, -2)
            take = min(BEAM, last - start - 1)
            if take > 0:
                top = np.argpartition(-near, take - 1, axis=1)[:, :take]
                own = np.take_along_axis(own, top, axis=1)
            else:
                own = own[:, :0]
            links = self.layers[layer]
            rows = np.arange(start, last)
            links[rows] = self._diverse(rows, np.concatenate([found[:last - start], own], axis=1), links.shape[1])
            # the rows that were chosen learn of the new ones
            back, fresh = links[rows].ravel(), np.repeat(rows, links.shape[1])
            fresh, back = fresh[back >= 0], back[back >= 0]
            order = np.argsort(back, kind="stable")
            fresh, back = fresh[order], back[order]
            touched, first, count = np.unique(back, return_index=True, return_counts=True)
            step = max(1, 2_000_000 // (int(count.max(initial=1)) * 16))
            for i in range(0, len(touched), step):
                part, many = touched[i:i + step], count[i:i + step]
                extra = np.full((len(part), int(many.max())), -1, np.int32)
                extra[np.arange(extra.shape[1]) < many[:, None]] = fresh[first[i]:first[i] + many.sum()]
                links[part] = self._diverse(part, np.concatenate([links[part], extra], axis=1), links.shape[1])

    def _diverse(self, rows: np.ndarray, options: np.ndarray, keep: int) -> np.ndarray:
        """Up to ``keep`` of the options for each row: near ones first, and none nearer to one chosen before than to the row."""
        options = np.sort(options, axis=1)
        options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
        near = np.einsum("rd,rod->ro", self.vectors[rows], self.vectors[options])
        near[(options < 0) | (options == rows[:, None])] = -2
        order = np.argsort(-near, axis=1, kind="stable")[:, :2 * keep]
        options, near = np.take_along_axis(options, order, axis=1), np.take_along_axis(near, order, axis=1)
        among = np.einsum("rad,rbd->rab", self.vectors[options], self.vectors[options])
        chosen, real = np.zeros(options.shape, bool), near > -2
        for i in range(options.shape[1]):
            chosen[:, i] = real[:, i] & ~((among[:, i] > near[:, i:i + 1]) & chosen).any(axis=1) & (chosen.sum(axis=1) < keep)
        # places left over go to the nearest of the rest
        order = np.argsort(np.where(chosen, 0, np.where(real, 1, 2)), axis=1, kind="stable")[:, :keep]
        options = np.where(np.take_along_axis(real, order, axis=1), np.take_along_axis(options, order, axis=1), -1)
        return np.pad(options, ((0, 0), (0, keep - options.shape[1])), constant_values=-1)

    def _beam(self, queries: np.ndarray, entry: np.ndarray, beam: int, layer: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` rows below ``limit`` that each query meets in a layer, and their cosines."""
        links = self.layers[layer]
        ids = np.full((len(queries), beam), -1, np.int32)
        near = np.full(ids.shape, -2, np.float32)
        ids[:, :entry.shape[1]] = entry
        near[:, :entry.shape[1]] = np.einsum("qd,qed->qe", queries, self.vectors[entry])
        opened = ids < 0
        active = np.arange(len(queries))
        while len(active):
            next_one = np.where(opened[active], -3, near[active]).argmax(axis=1)
            opened[active, next_one] = True
            met = links[ids[active, next_one]]
            met = np.where(met < limit, met, -1)
            known = (met[:, :, None] == ids[active][:, None, :]).any(axis=2)
            close = np.einsum("qd,qmd->qm", queries[active], self.vectors[met])
            close[known | (met < 0)] = -2
            all_near = np.concatenate([near[active], close], axis=1)
            all_ids = np.concatenate([ids[active], np.where(close > -2, met, -1)], axis=1)
            all_opened = np.concatenate([opened[active], close <= -2], axis=1)
            order = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[active], ids[active], opened[active] = (np.take_along_axis(a, order, axis=1) for a in (all_near, all_ids, all_opened))
            active = active[~opened[active].all(axis=1)]
        order = np.argsort(-near, axis=1, kind="stable")
        return np.take_along_axis(ids, order, axis=1), np.take_along_axis(near, order, axis=1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        entry = np.zeros((len(queries), 1), np.int32)
        for layer in range(len(self.layers) - 1, 0, -1):
            entry = self._beam(queries, entry, 4, layer, self.sizes[layer])[0][:, :1]
        return self._beam(queries, entry, min(beam, len(self.vectors)), 0, len(self.vectors))


def near_pairs(graph: SmallWorld, exact: np.ndarray, queries: np.ndarray, threshold: float) -> np.ndarray:
    """(query, row) booleans: pairs of unit vectors found in ``graph`` whose cosine reaches ``threshold``."""
    audited = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    truth = queries[audited] @ exact.T >= threshold
    found = np.zeros((len(queries), len(exact)), bool)
    single, beam = queries.astype(np.float32), BEAM
    while True:
        left, width = np.arange(len(queries)), beam
        while len(left):
            wider = []
            step = max(16, AT_ONCE * BEAM // width)
            for part in np.split(left, range(step, len(left), step)):
                if width > BEAM and SCAN * width >= len(exact):
                    found[part] |= single[part] @ graph.vectors.T >= threshold - SLACK
                    continue
                rows, near = graph.search(single[part], width)
                hits = (near >= threshold - SLACK) & (rows >= 0)
                asking, place = np.nonzero(hits)
                found[part[asking], rows[asking, place]] = True
                wider.append(part[hits.all(axis=1)])  # no vector beyond the threshold: some may be missing
            left, width = np.concatenate(wider) if wider else left[:0], 2 * width
        if (found[audited] & truth).sum() >= RECALL * truth.sum() or beam >= len(exact):
            break
        beam *= 2
    asking, rows = np.nonzero(found)
    for at in range(0, len(asking), 1 << 16):
        part = slice(at, at + (1 << 16))
        found[asking[part], rows[part]] = np.einsum("pd,pd->p", queries[asking[part]], exact[rows[part]]) >= threshold
    return found


def _groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The component of every row and every column that has a link, named by its first row; else -1."""
    of_row, of_column = (np.full(n, -1, np.int64) for n in linked.shape)
    for row in np.flatnonzero(linked.any(axis=1)):
        front = np.array([row]) if of_row[row] < 0 else np.zeros(0, np.int64)
        while len(front):
            of_row[front] = row
            columns = np.flatnonzero(linked[front].any(axis=0) & (of_column < 0))
            of_column[columns] = row
            front = np.flatnonzero(linked[:, columns].any(axis=1) & (of_row < 0))
    return of_row, of_column


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for a shard: its nodes, copies, unit vectors and graph."""
    rows = rows.sort_values(["order", "node"])
    unit = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    largest = np.abs(unit).max(axis=1, keepdims=True)  # keeps squares of very large or small components in range
    unit = unit / largest
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    packed = pickle.dumps((rows["node"].to_numpy(), rows["copies"].to_numpy(), unit, SmallWorld(unit)))
    return pd.DataFrame({"block": rows["block"].iloc[:1], "shard": rows["shard"].iloc[:1], "graph": [packed]})


def _links(threshold: float):
    def links(shards: pd.DataFrame) -> pd.DataFrame:
        """Links between two shards, or within one; a row for each vector that has any."""
        sides = [pickle.loads(g) for g in shards.sort_values("shard")["graph"]]
        (nodes, copies, unit, graph), (others, their_copies, their_unit, their_graph) = sides[0], sides[-1]
        linked = near_pairs(their_graph, their_unit, unit, threshold)
        if len(sides) > 1:
            linked |= near_pairs(graph, unit, their_unit, threshold).T
        else:
            linked |= linked.T.copy()
            np.fill_diagonal(linked, True)  # so that a vector as a row and as a column is one
        of_row, of_column = _groups(linked)
        counts = np.array([their_copies[row].sum() for row in linked], np.int64)
        if len(sides) == 1:
            counts -= copies
            some = np.flatnonzero(counts > 0)
            return pd.DataFrame({"node": nodes[some], "n": counts[some], "group": nodes[of_row[some]]})
        back = np.array([copies[column].sum() for column in np.ascontiguousarray(linked.T)], np.int64)
        some, also = np.flatnonzero(of_row >= 0), np.flatnonzero(of_column >= 0)
        return pd.DataFrame({"node": np.concatenate([nodes[some], others[also]]), "n": np.concatenate([counts[some], back[also]]),
                             "group": nodes[np.concatenate([of_row[some], of_column[also]])]})
    return links


def link_near_vectors(vectors: DataFrame, threshold: float, key: str = "vec_id", vector: str = "embedding",
                      block: str = "label") -> DataFrame:
    """(key, n_links, component_id, kept) for every row of ``vectors``.

    Rows are linked if their ``block`` is equal and not NULL and their cosine is at least ``threshold``.
    ``n_links`` counts the other rows linked to a row, ``component_id`` is the smallest key reachable by
    links. Vectors that are NULL, empty or zero, or hold a component that is NULL or not finite, link with nothing; nor do
    vectors of different length. Repeated rows are linked like any others. Other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    value = F.transform(vector, lambda x: x.cast("double"))
    usable = (F.col(block).isNotNull() & F.coalesce(
        F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(value, lambda x: x != 0), F.lit(False)))
    rows = vectors.select(F.col(key).alias("id"), F.when(usable, F.xxhash64(block, F.size(vector))).alias("block"),
                          F.when(usable, value).alias("vector"))
    # two hashes name a distinct vector of a block; copies of one vector are spread over tasks before they are counted
    rows = rows.withColumn("node", F.when(F.col("block").isNotNull(), F.concat_ws("-", "block", F.xxhash64("vector"), F.hash("vector"))))
    distinct = (rows.where("block is not null").groupBy("node")
                .agg(F.first("block").alias("block"), F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("id"))
                .checkpoint())
    shards = distinct.groupBy("block").agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("shards"))
    graphs = (distinct.join(F.broadcast(shards) if shards.count() <= BROADCAST_MAX_ROWS else shards, "block")
              .withColumn("order", F.xxhash64("node")).withColumn("shard", F.pmod("order", "shards").cast("int"))
              .groupBy("block", "shard").applyInPandas(_build, "block long, shard int, graph binary").checkpoint())
    # every pair of shards of a block meets in one task
    met = (graphs.join(F.broadcast(shards) if shards.count() <= BROADCAST_MAX_ROWS else shards, "block")
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
           .select("block", F.least("shard", "other").alias("low"), F.greatest("shard", "other").alias("high"), "shard", "graph"))
    found = met.groupBy("block", "low", "high").applyInPandas(_links(threshold), "node string, n long, group string").checkpoint()
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    members = (connected_components(found.select("node", F.concat_ws("/", F.lit("g"), "group").alias("group")), "node", "group")
               .join(distinct.select("node", "id"), "node"))
    members = members.join(members.groupBy("component").agg(F.min("id").alias("component_id")), "component")
    known = (distinct.select("node", "copies", "id").join(counts, "node", "left").join(members.select("node", "component_id"), "node", "left")
             .select("node", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))
    return (rows.select("id", "node").join(known, "node", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False))))
