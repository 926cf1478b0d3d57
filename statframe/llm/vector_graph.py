"""Nearest neighbours by beam search over robustly pruned graphs, one per shard.

Vectors are dealt to shards by the hash of their id.  A task builds its
shard's graph: greedy searches propose neighbours for each vector, and pruning
keeps one only if no kept neighbour is clearly closer to it, so that edges lead
in different directions.  Every query then walks each shard's graph with a
beam, and the best of all shards are its answer.

Nearness is the inner product.  For building and walking, a vector gets one
more component that gives all of a shard the same length, which makes the
order by inner product the order by distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statframe.sources.tables import read_table

N_NEAREST = 20
# Vectors a shard holds about; a shard and its graph fit well into one task.
SHARD_VECTORS = 5_000
DEGREE = 32
# How much closer a kept neighbour must be to a candidate to displace it.
RELAXATION = 1.2
BUILD_BEAM = 64
SEARCH_BEAM = 160
# Searches that walk in step.
BATCH = 256


class PrunedGraph:
    """A directed neighbour graph over the rows of a matrix of equally long vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors = vectors.astype(np.float32)
        n = len(vectors)
        rng = np.random.default_rng(seed)
        self.entry = int(np.argmax(self.vectors @ self.vectors.mean(axis=0))) if n else 0
        self.links = np.full((n, DEGREE), -1, dtype=np.int32)
        if n > 1:
            start = rng.integers(0, n - 1, (n, min(DEGREE, n - 1)), dtype=np.int32)
            self.links[:, :start.shape[1]] = start + (start >= np.arange(n)[:, None])
            for batch in np.array_split(rng.permutation(n), -(-n // BATCH)):
                self._insert(batch)

    def _insert(self, batch: np.ndarray) -> None:
        """Link each vector of the batch to pruned neighbours, and these back to it."""
        found, _ = self.search(self.vectors[batch], BUILD_BEAM)
        self._prune(batch, np.concatenate([found, self.links[batch]], axis=1))
        sources = np.repeat(batch, DEGREE)
        targets = self.links[batch].ravel()
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        order = np.argsort(targets, kind="stable")
        sources, targets = sources[order], targets[order]
        nodes, first, count = np.unique(targets, return_index=True, return_counts=True)
        incoming = np.full((len(nodes), count.max(initial=0)), -1, dtype=np.int32)
        row = np.repeat(np.arange(len(nodes)), count)
        incoming[row, np.arange(len(targets)) - np.repeat(first, count)] = sources
        for part in np.array_split(np.arange(len(nodes)), -(-len(nodes) // BATCH)):
            self._prune(nodes[part], np.concatenate([self.links[nodes[part]], incoming[part]],
                                                    axis=1))

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray) -> None:
        """Keep up to ``DEGREE`` candidates: the nearest, less those a kept one covers."""
        candidates = np.sort(candidates, axis=1)
        repeated = np.zeros(candidates.shape, dtype=bool)
        repeated[:, 1:] = candidates[:, 1:] == candidates[:, :-1]
        candidates = np.where(repeated | (candidates == nodes[:, None]), -1, candidates)
        own = self.vectors[candidates]
        gap = np.where(candidates < 0, np.inf,
                       ((own - self.vectors[nodes][:, None]) ** 2).sum(axis=2))
        kept = np.full((len(nodes), DEGREE), -1, dtype=np.int32)
        rows, alive = np.arange(len(nodes)), gap.copy()
        for k in range(DEGREE):
            best = alive.argmin(axis=1)
            left = np.isfinite(alive[rows, best])
            if not left.any():
                break
            kept[left, k] = candidates[rows, best][left]
            between = ((own - own[rows, best][:, None]) ** 2).sum(axis=2)
            alive[RELAXATION ** 2 * between <= gap] = np.inf
            alive[rows, best] = np.inf
        self.links[nodes] = kept

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers near each query, nearest first (-1 where there are no more), and
        their distances.  All queries take a step at once."""
        n_queries, n = len(queries), len(self.vectors)
        rows = np.arange(n_queries)
        found = np.full((n_queries, beam), -1, dtype=np.int32)
        gaps = np.full((n_queries, beam), np.inf, dtype=np.float32)
        walked = np.ones((n_queries, beam), dtype=bool)
        seen = np.zeros((n_queries, n + 1), dtype=bool)
        seen[:, -1] = True  # the place of the missing link, -1
        found[:, 0], walked[:, 0], seen[:, self.entry] = self.entry, False, True
        gaps[:, 0] = ((queries - self.vectors[self.entry]) ** 2).sum(axis=1)
        while len(rows):
            step = np.where(walked[rows], np.inf, gaps[rows]).argmin(axis=1)
            going = ~walked[rows, step]
            rows, step = rows[going], step[going]
            if not len(rows):
                break
            walked[rows, step] = True
            new = self.links[found[rows, step]]
            fresh = ~seen[rows[:, None], new]
            seen[rows[:, None], new] = True
            gap = np.where(fresh, ((self.vectors[new] - queries[rows][:, None]) ** 2).sum(axis=2),
                           np.inf).astype(np.float32)
            all_gaps = np.concatenate([gaps[rows], gap], axis=1)
            order = np.argpartition(all_gaps, beam - 1, axis=1)[:, :beam]
            pick = np.arange(len(rows))[:, None]
            found[rows] = np.concatenate([found[rows], new], axis=1)[pick, order]
            walked[rows] = np.concatenate([walked[rows], ~fresh], axis=1)[pick, order]
            gaps[rows] = all_gaps[pick, order]
        order = np.argsort(gaps, axis=1, kind="stable")
        found, gaps = np.take_along_axis(found, order, 1), np.take_along_axis(gaps, order, 1)
        return np.where(np.isfinite(gaps), found, -1), gaps


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray,
                 queries: np.ndarray, n_nearest: int) -> pd.DataFrame:
    """The nearest vectors of one shard for each query, but for the query's own row.

    Equal vectors stand for one node of the graph.  Of their ids the smallest
    are enough, as ties go to them.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    distinct, member = np.unique(vectors, axis=0, return_inverse=True)
    by_node = np.argsort(member, kind="stable")
    first = np.searchsorted(member[by_node], np.arange(len(distinct) + 1))
    # Scaled by powers of two only where needed, so that squares stay finite.
    scale = np.abs(distinct).max()
    scaled = distinct / scale
    lengths = (scaled ** 2).sum(axis=1)
    graph = PrunedGraph(np.column_stack([scaled, np.sqrt(np.maximum(lengths.max() - lengths, 0))]))
    parts = []
    for at in range(0, len(queries), BATCH):
        block = queries[at:at + BATCH]
        norm = np.abs(block).max(axis=1, keepdims=True)
        unit = block / norm / np.sqrt(((block / norm) ** 2).sum(axis=1, keepdims=True))
        aimed = np.column_stack([unit * np.sqrt(lengths.max()), np.zeros(len(block))])
        found, _ = graph.search(aimed.astype(np.float32), max(SEARCH_BEAM, 2 * n_nearest))
        for query_id, query, nodes in zip(query_ids[at:at + BATCH], block, found):
            nodes = nodes[nodes >= 0]
            score = distinct[nodes] @ query
            nodes = nodes[np.argsort(-score, kind="stable")[:n_nearest + 1]]
            rows = np.concatenate([by_node[first[k]:first[k + 1]][:n_nearest + 1] for k in nodes])
            rows = rows[ids[rows] != query_id]
            score = (vectors[rows] * query).sum(axis=1)
            best = np.lexsort((ids[rows], -score))[:n_nearest]
            parts.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows][best],
                                       "score": score[best]}))
    return pd.concat(parts) if parts else pd.DataFrame(columns=["query_id", "vec_id", "score"])


def usable_vectors(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors (as doubles) that are whole, finite and not zero."""
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    rows = embeddings.select(F.col(f"`{id_col}`").cast("bigint").alias("vec_id"),
                             vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return rows.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite
                       & F.exists("vector", lambda x: x != 0))


def nearest_vectors(embeddings: DataFrame, is_query, id_col: str = "vec_id",
                    vector_col: str = "embedding", n_nearest: int = N_NEAREST,
                    shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``n_nearest`` rows of largest inner product for each query row.

    ``is_query`` is a condition on ``vec_id``.  Columns: query_id, rank (from 1),
    vec_id and score.  Vectors that are null, zero or not finite take no part;
    vectors are compared with those of the same length only.  A repeated
    (id, vector) row counts once.
    """
    rows = usable_vectors(embeddings, id_col, vector_col).distinct()
    n_shards = max(1, round(rows.count() / shard_vectors))
    vectors = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards))).withColumn(
        "width", F.size("vector"))
    queries = rows.filter(is_query).withColumn("width", F.size("vector")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)).cast("array<bigint>")))

    def search(members: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if members.empty or asked.empty:
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        return search_shard(members["vec_id"].to_numpy(), np.stack(members["vector"]),
                            asked["vec_id"].to_numpy(), np.stack(asked["vector"]), n_nearest)

    found = vectors.groupBy("shard", "width").cogroup(
        queries.groupBy("shard", "width")).applyInPandas(
            search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(
        F.col("rank") <= n_nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
