"""Exact top-k search over weighted terms by MaxScore.

A row's weights are its postings, one for each term (position) with a weight other than 0.
Every partition of the index is a shard.  For a query, a shard sorts the terms by the most
they can add to a score.  The terms at the lower end whose sum stays under the query's
k-th best score so far are non-essential: no row can enter the result by them alone.  Only
the other terms' postings are traversed; the non-essential ones are probed, largest first,
while a row can still compete.  The shards' results are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.storage import stored

#: Queries sent to all shards at a time.
QUERY_BLOCK = 4096
#: Rows searched first in a shard; each later block is twice as large and meets a higher bar.
FIRST_ROWS = 256
#: Non-essential terms probed between two tests of the bound.
PROBED = 8
#: Sums below this are exact in doubles.
EXACT = 2.0**53


class Shard:
    """Postings of some rows by term, with each term's bounds."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, weights: np.ndarray):
        order = np.lexsort((rows, ids))
        self.rows, self.ids, self.postings = rows[order], ids[order], np.ascontiguousarray(weights[order].T)
        self.low, self.high = self.postings.min(1), self.postings.max(1)
        self.size = np.maximum(np.abs(self.low.astype(float)), np.abs(self.high.astype(float)))
        self.doubles = self.postings.astype(float)

    def split(self, query: np.ndarray, floor: float) -> tuple[np.ndarray, np.ndarray, int]:
        """Terms by the most they add to a score, the sums of that, and how many terms are
        non-essential: together they stay under ``floor``."""
        most = np.maximum(np.maximum(query * self.low, query * self.high), 0)
        terms = np.argsort(most, kind="stable")
        sums = np.cumsum(most[terms])
        return terms, sums, int(np.searchsorted(sums, floor, "left")) if floor > 0 else 0

    def search(self, row: int, query: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the best k rows other than ``row`` that reach ``floor``."""
        exact = float(self.size @ np.abs(query.astype(float))) < EXACT
        postings, query = (self.doubles, query.astype(float)) if exact else (self.postings, query)
        terms, sums, cheap = self.split(query, floor if exact else 0)
        score = query[terms[cheap:]] @ postings[terms[cheap:]]
        at = np.arange(len(self.ids))
        while True:
            bound = sums[cheap - 1] if cheap else 0
            stays = score + bound >= floor
            at, score = at[stays], score[stays]
            if not cheap or not len(at):
                break
            probed = terms[max(0, cheap - PROBED) : cheap]
            score = score + query[probed] @ postings[np.ix_(probed, at)]
            cheap = max(0, cheap - PROBED)
        other = self.rows[at] != row
        at, score = at[other], score[other]
        if len(at) > 4 * k:
            enough = score >= np.partition(score, len(score) - k)[len(score) - k]
            at, score = at[enough], score[enough]
        best = np.argsort(-score, kind="stable")[:k]
        return at[best], score[best]


def top_k(index: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The ``k`` best rows of ``index`` (id long, weights array<long>) for each of its rows
    that meets the condition ``is_query``: query_id, rank (from 1), id, score.

    The score is the weights' inner product; ties go to the smaller id.  A query never finds
    its own row, though it may find others with its id.  Rows whose weights are null take no
    part; all others have equally many.  Fewer than ``k`` other rows are all returned.
    """
    index = stored(index.where("id is not null and weights is not null").withColumn("row", F.monotonically_increasing_id()))
    queries = index.where(is_query)
    blocks = queries.count() // QUERY_BLOCK + 1
    found = None
    for block in range(blocks):
        # About QUERY_BLOCK rows, whatever the size of the index.
        asked = queries.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).toArrow()
        part = stored(index.mapInArrow(_searcher(asked, k), "query_row long, query_id long, id long, row long, score long"))
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _matrix(weights: pa.Array) -> np.ndarray:
    if isinstance(weights, pa.ChunkedArray):
        weights = weights.combine_chunks()
    return weights.flatten().to_numpy(zero_copy_only=False).reshape(len(weights), -1)


def _growing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in blocks, each twice as large as the one before."""
    rows = FIRST_ROWS
    for batch in batches:
        at = 0
        while at < len(batch):
            yield batch.slice(at, rows)
            at, rows = at + rows, rows * 2


def _searcher(asked: pa.Table, k: int):
    rows, ids = asked.column("row").to_numpy(), asked.column("id").to_numpy()
    queries = _matrix(asked.column("weights")) if len(ids) else np.zeros((0, 1), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in ids]
        floors = np.full(len(ids), -np.inf)
        for batch in _growing(batches):
            shard = Shard(batch.column("row").to_numpy(), batch.column("id").to_numpy(), _matrix(batch.column("weights")))
            for q in range(len(ids)):
                at, score = shard.search(rows[q], queries[q], k, floors[q])
                if len(at):
                    new = zip((-score).tolist(), shard.ids[at].tolist(), shard.rows[at].tolist())
                    best[q] = sorted([*best[q], *new])[:k]
                    if len(best[q]) == k:
                        floors[q] = -best[q][-1][0]
        found = [(rows[q], ids[q], i, r, int(-s)) for q, own in enumerate(best) for s, i, r in own]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[c] for x in found], pa.int64()) for c in range(5)], ["query_row", "query_id", "id", "row", "score"]
        )

    return run
