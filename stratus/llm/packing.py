"""Packing documents into as few fixed-length token sequences as possible.

Only documents longer than a sequence are cut: into full sequences and one shorter piece,
their first.  All other pieces are packed by their length alone, so the plan is made from
the number of pieces of each length: a table of at most ``capacity`` rows however large the
corpus.  Best fit gives a first plan; where it may be improved, bin completion fills
sequences around their largest piece, taking only fillings that no other filling dominates,
and gives up a branch when its waste rules out a better plan.  Spark then deals the pieces,
numbered within their length, to the places of the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.components import numbered
from stratus.llm.storage import stored
from stratus.llm.tokens import encoder

CAPACITY = 2048
#: Pieces numbered together by one task.
BUCKET_ROWS = 100_000
#: Fillings tried before the best plan so far is taken.
SEARCH_STEPS = 4_000

#: A plan's entry: how many sequences are filled so, and their pieces as (length, count).
Filling = tuple[int, tuple[tuple[int, int], ...]]


def least_sequences(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no plan can go below."""
    total = sum(size * n for size, n in counts.items())
    best = -(-total // capacity)
    for small in {0, *(s for s in counts if 2 * s <= capacity)}:
        # Pieces over capacity - small share with none of at least small; what room the other large ones leave is used fully.
        alone = sum(n for s, n in counts.items() if s > capacity - small)
        large = sum(n for s, n in counts.items() if 2 * s > capacity and s <= capacity - small)
        rest = sum(s * n for s, n in counts.items() if small <= s <= capacity - small)
        best = max(best, alone + large + max(0, -(-(rest - large * capacity) // capacity)))
    return best


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Best fit of the pieces in order of decreasing length, many equal sequences at a time."""
    open_by_room: dict[int, list[list]] = {}
    rooms: list[int] = []

    def put(room: int, many: int, pieces: tuple) -> None:
        if room not in open_by_room:
            insort(rooms, room)
            open_by_room[room] = []
        open_by_room[room].append([many, pieces])

    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            k = bisect_left(rooms, size)
            if k == len(rooms):
                room, many, pieces = capacity, -(-left // (capacity // size)), ()
            else:
                room = rooms[k]
                many, pieces = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room], rooms[k]
            each = room // size
            full = min(many, left // each)
            if full:
                put(room - each * size, full, (*pieces, (size, each)))
            left -= full * each
            if full < many:
                if left:
                    put(room - left * size, 1, (*pieces, (size, left)))
                    full, left = full + 1, 0
                if full < many and pieces:
                    put(room, many - full, pieces)
    return [(many, pieces) for same in open_by_room.values() for many, pieces in same]


def completions(counts: dict[int, int], capacity: int, width: int = 8) -> list[tuple[int, ...]]:
    """Undominated fillings around the largest piece, least waste first.

    A filling is dominated if a piece outside it could take the place of a smaller one in it,
    or could still be added.  Longer pieces are tried first, ``width`` at each place, and
    three fillings without waste are enough.
    """
    sizes = sorted(counts, reverse=True)
    falling = [-s for s in sizes]
    largest, found, steps, perfect = sizes[0], set(), 0, 0

    def dominated(chosen: Counter, waste: int) -> bool:
        if not waste:
            return False
        smallest = next((s for s in reversed(sizes) if counts[s] > chosen[s]), capacity)
        longer = (sizes[bisect_left(falling, -c - waste) : bisect_left(falling, -c)] for c in chosen if c != largest)
        return smallest <= waste or any(counts[s] > chosen[s] for own in longer for s in own)

    stack = [((largest,), capacity - largest, 0)]
    while stack and steps < 200 and perfect < 3:
        chosen, room, k = stack.pop()
        steps += 1
        have, nexts = Counter(chosen), []
        for j in range(max(k, bisect_left(falling, -room)), len(sizes)):
            if have[sizes[j]] < counts[sizes[j]]:
                nexts.append(j)
                if len(nexts) == width:
                    break
        if nexts:
            stack.extend(((*chosen, sizes[j]), room - sizes[j], j) for j in reversed(nexts))
        elif not dominated(have, room):
            found.add(chosen)
            perfect += room == 0
    return sorted(found, key=lambda c: (capacity - sum(c), len(c), c)) or [(largest,)]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Filling]:
    """Fillings that together hold ``counts`` pieces of each length."""
    left = {s: n for s, n in counts.items() if n}
    best, least = best_fit(left, capacity), least_sequences(left, capacity)
    most, steps, used, waste = sum(n for n, _ in best), 0, 0, 0
    total = sum(s * n for s, n in left.items())
    if most == least:
        return best
    # Depth first, taking pieces from ``left`` and putting them back on the way up.
    path: list[Filling] = []
    untried = [completions(left, capacity)[::-1]]
    while untried and most > least and steps < SEARCH_STEPS:
        if untried[-1]:
            steps += 1
            pieces = tuple(Counter(untried[-1].pop()).items())
            many = min(left[s] // n for s, n in pieces)
            lost = many * (capacity - sum(s * n for s, n in pieces))
            if waste + lost > (most - 1) * capacity - total:
                continue
            for s, n in pieces:
                left[s] -= many * n
                if not left[s]:
                    del left[s]
            path.append((many, pieces))
            used, waste = used + many, waste + lost
            if left:
                untried.append(completions(left, capacity)[::-1])
                continue
            best, most = list(path), used
        else:
            untried.pop()
            if not path:
                break
        many, pieces = path.pop()
        used, waste = used - many, waste - many * (capacity - sum(s * n for s, n in pieces))
        for s, n in pieces:
            left[s] = left.get(s, 0) + many * n
    return best


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Encode each text, close it with ``end_id`` and cut it if it is over ``capacity``:
    one row per piece with doc_id, piece, start, length and the CRC-32 of its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, places, ids in encoder(vocabulary).encode(batch.column("text")):
                rows = []
                for i, (a, b) in enumerate(zip(places[:-1].tolist(), places[1:].tolist()), first):
                    own, size, start = ids[a:b].tobytes() + end, b - a + 1, 0
                    while start < size:
                        length = (size - start) % capacity or capacity
                        crc = zlib.crc32(own[4 * start : 4 * (start + length)])
                        rows.append((doc_ids[i], -(-start // capacity), start, length, crc))
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64(), pa.int32(), *[pa.int64()] * 3])],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of ``capacity`` tokens:
    doc_id, piece, start, length, ids_crc32, sequence_id and offset (the piece's place in
    its sequence).

    A null text counts as empty and still takes the one token that closes it.  Repeated
    rows are packed as often as they come.  Other columns are ignored.
    """
    pieces = stored(token_pieces(docs, vocabulary, capacity))
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, sequence = [], 0
    taken: Counter = Counter()
    for many, filling in plan_sequences(counts, capacity):
        offset = 0
        for length, each in filling:
            slots.append((length, taken[length], taken[length] + many * each, each, sequence, offset))
            taken[length] += many * each
            offset += length * each
        sequence += many
    buckets = max(counts.values(), default=0) // BUCKET_ROWS + 1
    placed = numbered(
        pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets))),
        ["length"], "bucket", ["doc_id", "piece", "ids_crc32"], "turn",
    )
    schema = "slot_length long, low long, high long, each long, sequence long, begin long"
    # A few rows for each length, of which there are at most ``capacity``.
    slots = F.broadcast(docs.sparkSession.createDataFrame(slots, schema))
    at = F.col("turn") - F.col("low")
    return placed.join(slots, (F.col("length") == F.col("slot_length")) & (F.col("turn") >= F.col("low")) & (F.col("turn") < F.col("high"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(at / F.col("each"))).alias("sequence_id"),
        (F.col("begin") + at % F.col("each") * F.col("length")).alias("offset"),
    )
