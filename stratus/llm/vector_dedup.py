"""Near-duplicate vectors within a label, by a robust-pruned graph.

* Vectors are dealt to clusters around pivots of their label: each to its nearest and to all
  that may be the nearest of a vector it links with, so that a cluster holds every link of
  those nearest to it.
* Every cluster builds a flat graph: a vector keeps those near neighbours that no other
  kept neighbour leads to.  A vector's adjacency lists from all its clusters are united.
* Each vector's links are then searched in its nearest cluster: greedily from the
  cluster's medoid towards the vector, then along edges for as long as they stay near the
  range, beginning at the vector itself as well.
* Every search is audited: some vectors are compared with all others of the cluster, and if
  less than ``RECALL`` of their links were found the whole cluster is compared directly.
  Every link is verified by its cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.llm.storage import stored

#: Vectors for each pivot, and pivots in all: beyond that clusters grow and are cut into parts.
CLUSTER, PIVOTS = 2_000, 8_192
#: Vectors that one task compares others with.
PART = 6_000
#: Near neighbours considered and kept, and how much longer a way over a kept one may be.
NEAR, DEGREE, ALPHA = 48, 20, 1.2
#: How far below the range edges are followed.
SLACK = 0.06
AUDITED, RECALL = 50, 0.995
ROWS = 256


def robust_graph(x: np.ndarray) -> np.ndarray:
    """Neighbours of each unit vector, ``DEGREE`` to a row, padded with the vector itself."""
    n = len(x)
    near = min(NEAR, n - 1)
    graph = np.tile(np.arange(n)[:, None], (1, DEGREE))
    if near < 1:
        return graph
    for a in range(0, n, ROWS):
        own = np.arange(a, min(a + ROWS, n))
        similar = x[own] @ x.T
        similar[np.arange(len(own)), own] = -np.inf
        found = np.argpartition(-similar, near - 1, 1)[:, :near]
        gap = 2 - 2 * np.take_along_axis(similar, found, 1)
        order = np.argsort(gap, 1, kind="stable")
        found, gap = np.take_along_axis(found, order, 1), np.take_along_axis(gap, order, 1)
        between = 2 - 2 * (x[found] @ x[found].transpose(0, 2, 1))
        alive = np.ones(found.shape, bool)
        each = np.arange(len(own))
        for k in range(min(DEGREE, near)):
            first = alive.argmax(1)
            has = alive[each, first]
            graph[own[has], k] = found[each, first][has]
            alive &= ALPHA**2 * between[each, first] > gap
            alive[each, first] = False
    return graph


def search_range(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) of positions with a cosine of at least ``least``."""
    n = len(x)
    medoid = int((x @ x.mean(0)).argmax())
    at = np.full(len(queries), medoid)
    score = x[queries] @ x[medoid]
    moving = np.arange(len(queries))
    while len(moving):
        nexts = graph[at[moving]]
        scores = np.einsum("qd,qkd->qk", x[queries[moving]], x[nexts])
        best = scores.argmax(1)
        gain = scores[np.arange(len(moving)), best]
        better = gain > score[moving] + 1e-12
        moving, best, gain, nexts = moving[better], best[better], gain[better], nexts[better]
        at[moving], score[moving] = nexts[np.arange(len(moving)), best], gain
    seen = np.zeros(len(queries) * n, bool)
    frontier = np.unique(np.concatenate([np.arange(len(queries)) * n + queries, np.arange(len(queries)) * n + at]))
    seen[frontier] = True
    hits = []
    while len(frontier):
        kept = []
        for a in range(0, len(frontier), 1 << 16):
            pair = frontier[a : a + (1 << 16)]
            cosine = np.einsum("pd,pd->p", x[queries[pair // n]], x[pair % n])
            hits.append(pair[cosine >= least])
            kept.append(pair[cosine >= least - SLACK])
        fresh = []
        for pair in kept:
            nexts = ((pair // n * n)[:, None] + graph[pair % n]).ravel()
            nexts = np.unique(nexts[~seen[nexts]])
            seen[nexts] = True
            fresh.append(nexts)
        frontier = np.concatenate(fresh)
    hits = np.concatenate(hits)
    hits = hits[queries[hits // n] != hits % n]
    return hits // n, hits % n


def compare_all(x: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """As ``search_range``, comparing every query with every vector."""
    found = []
    for a in range(0, len(queries), ROWS):
        own = queries[a : a + ROWS]
        close = x[own] @ x.T >= least
        close[np.arange(len(own)), own] = False
        q, v = np.nonzero(close)
        found.append((q + a, v))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(float)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _dealt(classes: DataFrame, least: float) -> DataFrame:
    """Deal every vector to the clusters where it may have links: cluster, home (whether it is the nearest)."""
    # Linked vectors are at most one link's angle apart, so each one's nearest pivot is at most two further from the other than its own.
    reach = 2 * np.arccos(least) + 1e-6
    share = max(1.0, classes.count() / CLUSTER / PIVOTS)
    sizes = classes.groupBy("label").agg(F.count("*").alias("size"))
    # About one vector in CLUSTER, and at most about PIVOTS.
    sampled = classes.join(F.broadcast(sizes.where(F.col("size") > CLUSTER)), "label").where(
        F.pmod(F.xxhash64("key", F.lit(5)), F.lit(int(CLUSTER * share))) == 0
    )
    pivots = {label: _unit(own.embedding) for label, own in sampled.select("label", "embedding").toPandas().groupby("label")}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, own in batch.groupby("label"):
                if label not in pivots:
                    yield own.assign(cluster=0, home=True)
                    continue
                angle = np.arccos(np.clip(_unit(own.embedding) @ pivots[label].T, -1, 1))
                nearest, near = angle.argmin(1), angle <= angle.min(1, keepdims=True) + reach
                for k in np.flatnonzero(near.any(0)):
                    yield own[near[:, k]].assign(cluster=k, home=nearest[near[:, k]] == k)

    return classes.mapInPandas(run, "key long, label int, embedding array<float>, copies long, cluster int, home boolean")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links (other
    rows of its label with a cosine of at least ``least``), component_id (the smallest vec_id
    reachable over links) and kept (whether that is its own).

    Vectors that are null, zero or hold null or non-finite components, and those without a
    label, link with nothing.  Equal vectors are linked without being compared.
    """
    fine = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists("embedding", lambda c: c != 0)
    key = F.when(F.coalesce(fine & F.col("label").isNotNull(), F.lit(False)), F.xxhash64("label", "embedding"))
    rows = vectors.select("vec_id", "label", "embedding", key.alias("key"))
    classes = stored(
        rows.where("key is not null").groupBy("key", "label", "embedding").agg(F.count("*").alias("copies"))
    )
    dealt = stored(_dealt(classes, least))
    parts = dealt.groupBy("label", "cluster").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("key", F.lit(9)), F.col("parts")).cast("int")
    cells = stored(dealt.join(F.broadcast(parts), ["label", "cluster"]).withColumn("part", part))
    place = ["label", "cluster", "part"]

    def build(cell: pd.DataFrame) -> pd.DataFrame:
        keys = cell.key.to_numpy()
        return pd.DataFrame({"key": keys, "nexts": list(keys[robust_graph(_unit(cell.embedding))])})

    lists = cells.groupBy(*place).applyInPandas(build, "key long, nexts array<long>")
    graph = lists.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("nexts"))).alias("nexts"))
    # In a cluster of several parts each part also meets the home vectors of the others.
    there = cells.join(graph, "key").withColumn("guest", F.lit(False))
    guests = (
        cells.where("home and parts > 1").withColumn("own", F.col("part"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("part != own").drop("own")
        .withColumns({"nexts": F.array().cast("array<long>"), "guest": F.lit(True)})
    )

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["guest", "key"], ignore_index=True)
        x, keys, copies = _unit(cell.embedding), cell.key.to_numpy(), cell.copies.to_numpy()
        homes, guest = np.flatnonzero(cell.home), cell.guest.to_numpy()
        if guest.any():
            q, v = compare_all(x, homes, least)
            q, v = q[~guest[v]], v[~guest[v]]
        else:
            at = pd.Series(np.arange(len(keys)), keys)
            width = max(map(len, cell.nexts))
            edges = np.tile(np.arange(len(keys))[:, None], (1, width))
            for i, own in enumerate(cell.nexts):
                here = at.reindex(own).dropna().to_numpy(int)
                edges[i, : len(here)] = here
            q, v = search_range(x, edges, homes, least)
            audited = np.arange(0, len(homes), max(1, len(homes) // AUDITED))
            truth = len(compare_all(x, homes[audited], least)[0])
            if np.isin(q, audited).sum() < RECALL * truth:
                q, v = compare_all(x, homes, least)
        links = np.bincount(q, copies[v], len(homes)).astype(np.int64)
        # One edge for each vector is enough to connect it: follow the smallest linked one, to its end.
        root = np.arange(len(keys))
        while True:
            low = root.copy()
            np.minimum.at(low, homes[q], root[v])
            np.minimum.at(low, v, root[homes[q]])
            low = low[low]
            if (low == root).all():
                break
            root = low
        touched = np.union1d(homes, v)
        count = np.zeros(len(keys), np.int64)
        count[homes] = links
        return pd.DataFrame({"key": keys[touched], "links": count[touched], "other": keys[root[touched]]})

    found = stored(there.unionByName(guests).groupBy(*place).applyInPandas(search, "key long, links long, other long"))
    components = connected_components(found.select(F.col("key").alias("a"), F.col("other").alias("b")))
    named = (
        classes.select("key", "copies").join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .join(components.withColumnRenamed("vertex", "key"), "key", "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "key").alias("component"))
    )
    placed = rows.select("vec_id", "key").join(named, "key", "left")
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    component = F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("smallest"))
    return placed.join(smallest, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )
