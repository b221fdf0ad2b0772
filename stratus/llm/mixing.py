"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

The sources' targets compete for blocks of ``BLOCK`` words over the whole corpus: every block
goes to the source with the highest quotient target / (2 k + 1), k being the blocks it has.
Documents are dealt to shards, and a source's quota is shared among its shards by their words,
each shard taking over what the ones before it left by rounding.  A shard's share then selects
words from its documents in seeded order, beginning again at the first when all are taken.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.storage import stored

BLOCK = 64
#: Words of a shard; the number of shards grows with the corpus.
SHARD_WORDS = 8_000_000
WORD = r"[^\x20\x09-\x0D]+"


def sainte_lague(weights: np.ndarray, blocks: int, most: np.ndarray) -> np.ndarray:
    """Deal ``blocks`` to ``weights`` by highest quotients, at most ``most`` to each; the
    earlier of equal quotients wins.

    Seats with quotient above a bar d number floor(weight / d / 2 + 1/2); the bar is found
    by bisection, and the few blocks that remain go out one by one.
    """
    weights = np.asarray(weights, float)
    blocks = min(blocks, int(most[weights > 0].sum()))
    seats = np.zeros(len(weights), np.int64)
    if blocks <= 0:
        return seats
    low, high = 0.0, 2 * weights.max() + 1
    for _ in range(200):
        bar = (low + high) / 2
        if bar in (low, high):
            break
        dealt = np.minimum(np.floor(weights / bar / 2 + 0.5), most).astype(np.int64)
        if dealt.sum() <= blocks:
            high, seats = bar, dealt
        else:
            low = bar
    for _ in range(blocks - int(seats.sum())):
        quotient = np.where(seats < most, weights / (2 * seats + 1), -1)
        seats[int(quotient.argmax())] += 1
    return seats


def source_targets(sizes: DataFrame, weights: tuple[int, ...], repeats: int) -> DataFrame:
    """Target words of each source (source, source_size), null included.

    In code point order (null last) the sources weigh ``weights``, repeating.  They share
    all words by weight; a source stops at ``repeats`` times its size and the excess is
    shared again among the rest.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    sized = stored(sizes.withColumn("weight", weight.cast("double")))
    total = sized.agg(F.sum("source_size")).first()[0] or 0
    limit, per_weight = F.col("source_size") * float(repeats), 0.0
    while True:
        full = F.col("weight") * per_weight >= limit
        left, open_weight = sized.agg(
            total - F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if not open_weight or left / open_weight <= per_weight * (1 + 1e-12):
            break
        per_weight = left / open_weight
    return sized.select("source", "source_size", F.least(limit, F.col("weight") * per_weight).alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3, seed: int = 17, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source): doc_id, source, size (words),
    source_size, target (its source's words in the mix) and taken (words the mix takes of
    the document, repeats counted; never over ``repeats`` times its size), besides the
    columns named in ``keep``.

    Null and empty texts have size 0 and are never taken.  Null is a source of its own.
    The same input gives the same mix.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sized = docs.select("doc_id", "source", *keep, size.alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("turn"))
    sized = sized if keep else stored(sized)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, weights, repeats))
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    shards = total // SHARD_WORDS + 1
    sized = sized.withColumn("shard", F.pmod(F.xxhash64("turn"), F.lit(shards)))
    cells = sized.groupBy("source", "shard").agg(F.sum("size").alias("cell"))
    # One row for each source.
    own = targets.orderBy(F.col("source").isNull(), "source").collect()
    wanted, most = np.array([r.target for r in own]), np.array([r.source_size * repeats for r in own], np.int64)
    blocks = sainte_lague(wanted, round(wanted.sum() / BLOCK), -(-most // BLOCK))
    whole = [(*r, int(n)) for r, n in zip(own, np.minimum(blocks * BLOCK, most))]
    targets = docs.sparkSession.createDataFrame(whole, "source string, source_size long, target double, whole long")
    same = F.col("t.source").eqNullSafe(F.col("c.source"))
    cells = cells.alias("c").join(targets.alias("t"), same).select("c.*", "t.source_size", "t.target", "t.whole")
    upto = F.sum("cell").over(Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0))
    share = "cast(whole as decimal(19, 0)) * (%s) div greatest(source_size, 1)"
    cells = stored(cells.withColumn("upto", upto).withColumn("quota", F.expr(f"{share % 'upto'} - {share % 'upto - cell'}")))
    before = Window.partitionBy("shard", "source").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    same = F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.shard") == F.col("c.shard"))
    rounds, rest = F.expr("quota div greatest(cell, 1)"), F.col("quota") % F.greatest("cell", F.lit(1))
    part = F.greatest(F.lit(0), F.least(rest - F.col("start"), F.col("size")))
    return placed.alias("d").join(cells.alias("c"), same).select(
        "d.doc_id", "d.source", *keep, "size", "source_size", "target", (rounds * F.col("size") + part).alias("taken")
    )


def first_words(text: Column, n: Column) -> Column:
    """The first ``n`` words of ``text``, which has more, with the white space between them."""
    space = r"[\x20\x09-\x0D]+"
    text = F.regexp_replace(text, "^" + space, "")
    rest = F.element_at(F.split(text, space, (n + 1).cast("int")), -1)
    return F.regexp_replace(F.substring(text, F.lit(1), F.length(text) - F.length(rest)), space + "$", "")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it, with the columns of
    ``docs``.  Where the mix takes part of a document, the copy holds its first words."""
    others = [c for c in docs.columns if c not in ("doc_id", "source")]
    mixed = mix_sources(docs.select("doc_id", "source", "text", F.struct(*[F.col(f"`{c}`") for c in others]).alias("others")), weights, repeats, keep=("text", "others"))
    copies = mixed.where("taken > 0").withColumn("copy", F.explode(F.expr("sequence(1L, (taken + size - 1) div size)")))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    text = F.when(left >= F.col("size"), F.col("text")).otherwise(first_words(F.col("text"), left))
    columns = {"text": text, "doc_id": F.col("doc_id"), "source": F.col("source")}
    return copies.select(*[columns.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns])
