"""Exact top-k search by inner product, accumulated term at a time.

A row is a sparse list of weighted terms (here: vector components that are not zero). Candidates are
dealt into blocks, and each block keeps one posting list per term. For a block of queries, every term
scatters its weighted postings into a dense array of scores; a partition selection then takes the best
of the block, and a bounded merge takes the best of all blocks. Every query meets every candidate, so
the result is exact. Work is (queries x candidates); blocks bound the memory of a task at any size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 2_048
QUERIES_AT_ONCE = 256  # rows of the dense score array


def _terms(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(term, row, weight) of every component that is not zero, ordered by term."""
    sizes = vectors.map(len).to_numpy(dtype=np.int64)
    weights = np.concatenate([np.asarray(v, dtype=np.int64) for v in vectors])
    rows = np.repeat(np.arange(len(sizes)), sizes)
    terms = np.arange(len(weights)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    used = np.flatnonzero(weights)
    used = used[np.argsort(terms[used], kind="stable")]
    return terms[used], rows[used], weights[used]


def _postings(vectors: pd.Series) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    terms, rows, weights = _terms(vectors)
    names, starts = np.unique(terms, return_index=True)
    return {int(t): (r, w) for t, r, w in
            zip(names, np.split(rows, starts[1:]), np.split(weights, starts[1:]), strict=True)} if len(names) else {}


def _accumulate(queries: pd.Series, postings: dict, candidates: int) -> np.ndarray:
    """Dense (query, candidate) inner products, one term after another."""
    scores = np.zeros((len(queries), candidates), dtype=np.int64)
    for term, (asking, weight) in _postings(queries).items():
        if term in postings:
            rows, weights = postings[term]
            if len(rows) == candidates and len(asking) == len(queries):
                scores += weight[:, None] * weights
            else:
                scores[np.ix_(asking, rows)] += weight[:, None] * weights
    return scores


def _best_of_block(k: int):
    def best(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            ids = candidates["id"].to_numpy()
            postings = _postings(candidates["terms"])
            for at in range(0, len(queries), QUERIES_AT_ONCE):
                part = queries.iloc[at:at + QUERIES_AT_ONCE]
                scores = _accumulate(part["terms"], postings, len(ids))
                for asking, form, row in zip(part["id"].to_numpy(), part["form"].to_numpy(), scores, strict=True):
                    rows = np.flatnonzero(ids != asking)
                    if len(rows) > k:  # all that reach the k-th best score, so that ties are settled by id
                        rows = rows[row[rows] >= -np.partition(-row[rows], k - 1)[k - 1]]
                    rows = rows[np.lexsort((ids[rows], -row[rows]))[:k]]
                    found.append(pd.DataFrame({"query_id": asking, "form": form, "id": ids[rows], "score": row[rows]}))
        return pd.concat(found) if found else pd.DataFrame(
            {c: pd.Series(dtype="int64") for c in ("query_id", "form", "id", "score")})
    return best


def top_matches(queries: DataFrame, candidates: DataFrame, k: int, key: str = "vec_id",
                terms: str = "terms") -> DataFrame:
    """(query_id, rank, ``key``, score): the ``k`` candidates of highest inner product per query.

    ``terms`` is an array of integers; a missing position counts as 0. A candidate with the query's own
    id is left out. Ties go to the smaller id. Rows whose id or terms are NULL take no part; repeated
    candidates each take a rank, repeated queries are answered once. Fewer than ``k`` candidates
    give fewer rows; an empty side gives none.
    """
    def rows_of(df: DataFrame) -> DataFrame:
        return (df.where(F.col(key).isNotNull() & F.col(terms).isNotNull())
                .select(F.col(key).cast("long").alias("id"), F.col(terms).cast("array<bigint>").alias("terms"))
                .withColumn("form", F.xxhash64("id", "terms")))

    queries, candidates = rows_of(queries).distinct(), rows_of(candidates)
    q_blocks = -(-queries.count() // QUERIES_PER_BLOCK) or 1
    c_blocks = -(-candidates.count() // CANDIDATES_PER_BLOCK) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = (queries.withColumn("q", F.pmod("form", F.lit(q_blocks)).cast("int")).withColumn("c", every(c_blocks)))
    # repeated candidates share an id, so the row's place spreads them, not the id
    offered = (candidates.withColumn("c", F.pmod(F.monotonically_increasing_id(), F.lit(c_blocks)).cast("int"))
               .withColumn("q", every(q_blocks)))
    best = (asked.groupBy("q", "c").cogroup(offered.groupBy("q", "c"))
            .applyInPandas(_best_of_block(k), "query_id long, form long, id long, score long"))
    order = Window.partitionBy("query_id", "form").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
