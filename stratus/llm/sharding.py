"""Even shards that keep linked documents together, by balanced label propagation.

Documents are linked through groups (here: equal texts).  Large groups are placed first,
the largest before all others, each in one shard or in as few as can hold it.  Every other
document begins in a hashed shard.  In each round a group's members move to the shard where most of them are,
as far as that shard's quota of linked documents allows; whole groups are admitted, in
hashed order.  At last unlinked documents level the shards to equal counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.components import numbered
from stratus.llm.storage import stored

#: Steps in which a shard's quota admits groups.
STEPS = 256
#: Groups of more than this part of a shard are placed one by one; each shard has room for few.
LARGE = 64
#: Rows numbered together by one task.
BUCKET_ROWS = 100_000
ROUNDS = 12


def place_large(sizes: dict[int, int], room: dict[int, int]) -> list[tuple[int, int, int, int]]:
    """Places (grp, low, high, shard) for the members low to high - 1 of each group, taken
    from ``room``: the tightest shard that holds all that is left, or else the emptiest."""
    places = []
    for grp, size in sorted(sizes.items(), key=lambda g: (-g[1], g[0])):
        low = 0
        while low < size and any(room.values()):
            fits = [s for s in room if room[s] >= size - low]
            shard = min(fits, key=room.get) if fits else max(room, key=room.get)
            high = min(size, low + room[shard])
            places.append((grp, low, high, shard))
            room[shard] -= high - low
            low = high
    return places


def propagate(groups: DataFrame, shards: int, room: dict[int, int], rounds: int = ROUNDS) -> DataFrame:
    """Settle ``groups`` (grp, shard, n: members there) in the shards' ``room`` and return
    (grp, home).

    A group that finds no room in any round keeps home null: its members stay where they are.
    """
    best = F.max(F.struct("n", F.xxhash64("grp", "shard").alias("tie"), "shard")).alias("best")
    settled = None
    room = dict(room)
    while rounds and any(room.values()):
        rounds -= 1
        rooms = F.array(*[F.lit(room[s]) for s in range(shards)])
        waiting = groups if settled is None else groups.join(settled, "grp", "left_anti")
        size = waiting.groupBy("grp").agg(F.sum("n").alias("size"))
        # A full shard attracts no one; ties fall the same way for all members.
        wishes = (
            waiting.join(size, "grp").where(F.element_at(rooms, F.col("shard") + 1) >= F.col("size"))
            .groupBy("grp").agg(best, F.first("size").alias("size"))
            .select("grp", "size", F.col("best.shard").alias("home"), F.pmod(F.xxhash64("grp", F.lit(rounds)), F.lit(STEPS)).alias("step"))
        )
        wishes = stored(wishes)
        asked = {}
        for r in wishes.groupBy("home", "step").agg(F.sum("size").alias("size")).orderBy("home", "step").collect():
            asked.setdefault(r.home, []).append((r.step, r.size))
        last = {s: -1 for s in range(shards)}
        for home, steps in asked.items():
            for step, size in steps:
                if size > room[home]:
                    break
                room[home] -= size
                last[home] = step
        if not asked:
            break
        admitted = wishes.where(F.col("step") <= F.element_at(F.array(*[F.lit(last[s]) for s in range(shards)]), F.col("home") + 1))
        admitted = admitted.select("grp", "home")
        settled = stored(admitted if settled is None else settled.unionByName(admitted))
    return settled if settled is not None else groups.select("grp", F.col("shard").alias("home")).limit(0)


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Deal every row of ``docs`` (doc_id, text) to one of ``shards`` shards whose counts
    differ by at most one, equal texts together as far as they fit: doc_id, size (UTF-8
    bytes and 8 more), text_crc32, shard and slot (the row's place in its shard, from 0).

    A null text counts as empty.  A text with more copies than a shard holds fills as few
    shards as it can.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id", (F.length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text, F.length(text)).alias("grp"),
    )
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    total = rows.count()
    quota, buckets = total // shards, total // shards // BUCKET_ROWS + 1
    copies = stored(rows.groupBy("grp").agg(F.count("*").alias("copies")).where("copies > 1"))
    large = F.col("copies") * LARGE > quota
    room = {s: quota for s in range(shards)}
    places = place_large({r.grp: r.copies for r in copies.where(large).collect()}, room)
    linked = rows.join(copies, "grp", "left").withColumn("grp", F.when(F.col("copies").isNotNull(), F.col("grp")))
    linked = linked.withColumn("large", F.coalesce(large, F.lit(False))).drop("copies")
    linked = stored(linked.withColumn("shard", F.pmod(F.xxhash64("row", F.lit(3)), F.lit(shards)).cast("int")))
    others = linked.where("not large")
    homes = propagate(others.where("grp is not null").groupBy("grp", "shard").agg(F.count("*").alias("n")), shards, room)
    placed = linked.where("large").withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(shards * buckets)))
    placed = numbered(placed, ["grp"], "bucket", ["row"], "at").drop("bucket").alias("d")
    # At most LARGE groups for each shard, and few places for each.
    places = F.broadcast(docs.sparkSession.createDataFrame(places, "grp long, low long, high long, home int")).alias("p")
    placed = placed.join(places, F.expr("d.grp = p.grp and at >= low and at < high"), "left").select("d.*", "home").drop("at")
    moved = others.join(homes, "grp", "left").unionByName(placed).drop("large").withColumn("shard", F.coalesce("home", "shard"))
    # Settled groups come first in their shard, so that only other documents leave it.
    place = F.when(F.col("home").isNotNull(), 0).otherwise(buckets) + F.pmod(F.xxhash64("row"), F.lit(buckets))
    moved = stored(numbered(moved.withColumn("bucket", place), ["shard"], "bucket", ["row"], "slot").drop("home", "grp"))
    held = {r.shard: r["count"] for r in moved.groupBy("shard").count().collect()}
    due = {s: quota + (s < total % shards) for s in range(shards)}
    stays = F.col("slot") < F.element_at(F.array(*[F.lit(due[s]) for s in range(shards)]), F.col("shard") + 1)
    spare = moved.where(~stays).withColumn("all", F.lit(0)).withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(shards * buckets)))
    spare = numbered(spare.drop("slot"), ["all"], "bucket", ["row"], "turn")
    # Free places of the shards, one after the other.
    shard, slot, begin = F.lit(None).cast("int"), F.lit(None).cast("long"), 0
    for s in range(shards):
        free = max(0, due[s] - held.get(s, 0))
        here = (F.col("turn") >= begin) & (F.col("turn") < begin + free)
        shard, slot = F.when(here, s).otherwise(shard), F.when(here, F.col("turn") - begin + held.get(s, 0)).otherwise(slot)
        begin += free
    columns = ["doc_id", "size", "text_crc32", "shard", "slot"]
    return moved.where(stays).select(*columns).unionByName(spare.withColumn("shard", shard).withColumn("slot", slot).select(*columns))
