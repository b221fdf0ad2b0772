"""Near-duplicate documents by MinHash: one-permutation hashing with optimal
densification, banded buckets and star-shaped candidate edges.

Each document's distinct word shingles are hashed once.  The hash range is cut into
``BINS`` bins whose minima form the signature; an empty bin copies the bin that its own
fixed sequence of random probes meets first.  Bands of ``ROWS`` bins give the buckets.  A
bucket never emits all its pairs: every member is compared with the bucket's centre, the one
that has most company in all its buckets.  Members of buckets that stay unconnected then meet by
their rarest shingles, of which similar sets always share one: first around centres again, and
at last every member with all that are not yet in its component.  So documents that are alike
only in a common template hardly meet, and no pair that shares a bucket is left out.
Candidates are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.llm.hashing import Words, hashed_words, mix, sequence_hashes
from stratus.llm.storage import stored

#: 24 bands of 4 bins: a pair of similarity 0.8 shares no bucket with probability 3e-6.
BANDS, ROWS = 24, 4
BINS = BANDS * ROWS
#: Shingles compared by one task for one centre; a larger group is split.
GROUP_SHINGLES = 2_000_000

_EDGES = np.array([(b << 64) // BINS for b in range(BINS)], np.uint64)
_PROBES = np.random.default_rng(11).integers(0, BINS, (4096, BINS))
_BAND = mix(np.arange(1, BINS + 1, dtype=np.uint64)).reshape(BANDS, ROWS)


def shingle_set(words: Words, i: int, size: int) -> np.ndarray:
    """Sorted hashes of text i's distinct shingles; fewer words than ``size`` make one
    shingle, no words none."""
    own = words.of(i)
    return np.unique(sequence_hashes(own, min(size, len(own)))) if len(own) else own


def band_buckets(shingles: np.ndarray) -> np.ndarray:
    """The bucket of each band for a sorted, non-empty shingle set."""
    first = np.searchsorted(shingles, _EDGES)
    filled = np.append(first[1:], len(shingles)) > first
    source = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    for k in range(0, len(_PROBES), 64):
        if not len(empty):
            break
        probes = _PROBES[k : k + 64, empty]
        hits = filled[probes]
        found = hits.any(0)
        source[empty[found]] = probes[hits.argmax(0), np.arange(len(empty))][found]
        empty = empty[~found]
    source[empty] = np.flatnonzero(filled)[0]
    signature = shingles[first[source]].reshape(BANDS, ROWS)
    return mix((mix(signature) * _BAND).sum(1, dtype=np.uint64) + _BAND[:, 0])


def _signatures(docs: DataFrame, shingle: int, lower: bool) -> DataFrame:
    """Per row: its key, set size, a 128-bit name of the set, and the set's buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, others, buckets = [], [], [], []
            for words in hashed_words(batch.column("text"), lower):
                for i in range(words.first, words.last):
                    own = shingle_set(words, i, shingle)
                    sizes.append(len(own))
                    names.append(int(own.sum(dtype=np.uint64)))
                    others.append(int(mix(own ^ np.uint64(99)).sum(dtype=np.uint64)))
                    buckets.append(band_buckets(own).view(np.int64) if len(own) else np.zeros(0, np.int64))
            signed = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (names, others)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()), *signed,
                 pa.array(buckets, pa.list_(pa.int64()))],
                ["doc_id", "row_key", "n_shingles", "set_a", "set_b", "buckets"],
            )

    return docs.mapInArrow(
        run, "doc_id long, row_key long, n_shingles long, set_a long, set_b long, buckets array<long>"
    )


def _confirmed(texts: DataFrame, pairs: DataFrame, shingle: int, lower: bool, percent: int) -> DataFrame:
    """The ``pairs`` (a, b, n_a: a's set size) whose full sets are similar enough.

    Each centre b's text meets its candidates in sorted order, so a task holds one
    centre's set at a time; a centre with many candidates is dealt to several tasks.
    """
    parts = pairs.groupBy("b").agg(F.ceil(F.sum("n_a") / GROUP_SHINGLES).cast("int").alias("parts"))
    routes = pairs.join(parts, "b").select(
        F.col("a").alias("key"), "b", F.pmod(F.xxhash64("a"), F.col("parts")).cast("int").alias("part"), F.lit(1).alias("member")
    )
    routes = routes.unionByName(
        parts.select(F.col("b").alias("key"), "b", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("member"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = None
        for batch in batches:
            keys, centres, member = (batch.column(c).to_numpy() for c in ("key", "b", "member"))
            links = []
            for words in hashed_words(batch.column("text"), lower):
                for i in range(words.first, words.last):
                    own = shingle_set(words, i, shingle)
                    if not member[i]:
                        centre = own
                        continue
                    small, large = sorted((len(own), len(centre)))
                    if 100 * small >= percent * large:
                        shared = len(np.intersect1d(own, centre, assume_unique=True))
                        if 100 * shared >= percent * (small + large - shared):
                            links.append((keys[i], centres[i]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"]
            )

    return (
        texts.join(routes.hint("shuffle_hash"), "key")
        .repartition("b", "part")
        .sortWithinPartitions("b", "part", "member")
        .select("key", "b", "member", "text")
        .mapInArrow(run, "a long, b long")
    )


def _in_company(members: DataFrame) -> DataFrame:
    """The ``members`` of buckets that hold several, with the bucket's size."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(sizes, "bucket")


def _labelled(members: DataFrame, parts: DataFrame | None) -> DataFrame:
    """``members`` with the component each belongs to so far, at first its own."""
    if parts is None:
        return members.withColumn("component", F.col("key"))
    named = members.join(parts.withColumnRenamed("vertex", "key"), "key", "left")
    return named.withColumn("component", F.coalesce("component", "key"))


def _similar_sizes(other: str, percent: int) -> str:
    """Whether the set sizes of ``who`` and ``other`` allow a link."""
    return f"100 * least(who.n, {other}.n) >= {percent} * greatest(who.n, {other}.n)"


def _pairs(met: DataFrame, other: str) -> DataFrame:
    """Distinct pairs (a, b, n_a) of ``who`` and ``other``; b is the one with more company."""
    pairs = met.select(F.greatest("who", other).alias("a"), F.least("who", other).alias("b"))
    return pairs.select(F.col("a.key").alias("a"), F.col("b.key").alias("b"), F.col("a.n").alias("n_a")).distinct()


def _star_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of each bucket's centre with its members of other components."""
    centres = members.groupBy("bucket").agg(F.min(F.struct("who", "component")).alias("c"))
    met = members.join(centres, "bucket").where("component != c.component").where(_similar_sizes("c.who", percent))
    return _pairs(met, "c.who")


def _apart(members: DataFrame) -> DataFrame:
    """Members of buckets with several components, and the bucket's most common one."""
    component = F.col("component")
    kinds = members.groupBy("bucket").agg(F.min(component).alias("low"), F.max(component).alias("high"), F.mode(component).alias("main"))
    return members.join(kinds.where("low < high").select("bucket", "main"), "bucket")


def _remaining_pairs(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """All pairs of different components that meet by a rare shingle and share a band's bucket."""
    members = _apart(members)
    # Of two components one is not the most common.
    others = members.where("component != main").select("bucket", F.struct("who", "component", "at").alias("o"))
    met = members.join(others, "bucket").where("component != o.component").where(_similar_sizes("o.who", percent))
    # All that two sets share stands at or after the first shingle they share, in both.
    enough = f"{100 + percent} * least(who.n - at, o.who.n - o.at) >= {percent} * (who.n + o.who.n)"
    pairs = _pairs(met.where(enough), "o.who")
    for end in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("key").alias(end), F.col("buckets").alias(f"{end}_buckets")), end)
    return pairs.where(F.arrays_overlap("a_buckets", "b_buckets")).select("a", "b", "n_a")


def _shingles(texts: DataFrame, shingle: int, lower: bool) -> DataFrame:
    """(key, n, bucket): each text's distinct shingles, of which it has n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text"), lower):
                own = [shingle_set(words, i, shingle).view(np.int64) for i in range(words.first, words.last)]
                keys = batch.column("key").slice(words.first, len(own))
                yield pa.RecordBatch.from_arrays([keys, pa.array(own, pa.list_(pa.int64()))], ["key", "own"])

    sets = stored(texts.select("key", "text").mapInArrow(run, "key long, own array<long>"))
    return sets.select("key", F.size("own").alias("n"), F.explode("own").alias("bucket"))


def rare_buckets(shingles: DataFrame, percent: int) -> DataFrame:
    """(key, bucket, at) such that any two sets of ``shingles`` (key, n, bucket) that are
    ``percent`` % alike share a bucket; ``at`` is the bucket's place in the set.

    All sets rank their shingles alike, from rare to common.  Similar sets share at least
    ``percent`` % of either's shingles, so the first one shared is among those that remain when
    all others but one are left out.  Shingles that the same sets hold, such as those of a copied
    passage, stand together and make one bucket.  Should two of these get one name, their sets
    only meet more often.
    """
    held = F.bit_xor(F.xxhash64("key")).alias("held")
    named = stored(shingles.groupBy("bucket").agg(F.count("*").alias("size"), held).where("size > 1"))
    shared = shingles.join(named, "bucket").groupBy("key", "n", "size", "held").agg(F.count("*").alias("many"))
    onwards = Window.partitionBy("key").orderBy(F.desc("size"), F.desc("held"))
    placed = shared.withColumn("at", F.col("n") - F.sum("many").over(onwards))
    return placed.where(f"100 * (n - at) >= {percent} * n").select("key", F.xxhash64("size", "held").alias("bucket"), "at")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, lower: bool = True) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, row_key, n_shingles,
    component_id (the smallest doc_id reachable over links of at least ``percent`` %
    similarity), kept (whether that is the row's own) and first (true for one row_key of each
    component).  row_key names a row by its doc_id and text.

    Null and empty texts have no shingles and link with nothing.  Repeated rows get equal
    results.  A null doc_id ranks after all others; a component of null ids has a null
    component_id.  Other columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    rows = stored(_signatures(docs, shingle, lower))
    sets = ["set_a", "set_b", "n_shingles"]
    same = rows.where("n_shingles > 0").groupBy(*sets)
    classes = stored(same.agg(F.min("row_key").alias("key"), F.any_value("buckets").alias("buckets")))
    members = _in_company(classes.select("key", F.col("n_shingles").alias("n"), F.explode("buckets").alias("bucket")))
    # Sorts first who has most company.
    who = F.struct((-F.col("company")).alias("order"), "key", "n").alias("who")
    met = stored(members.groupBy("key", "n").agg(F.sum("size").alias("company")).select("key", who))
    members = stored(members.select("key", "bucket").join(met, "key"))
    # Only documents that share a bucket are ever compared.
    texts = docs.select(F.col("row_key").alias("key"), "text")
    texts = stored(texts.join(met.select("key").hint("shuffle_hash"), "key", "left_semi").dropDuplicates(["key"]))
    links, parts = None, None
    for step in ("bands", "rare shingles", "all others"):
        named = _labelled(members, parts)
        if step == "rare shingles":
            apart = stored(_apart(named).select("key").distinct())
            crowd = stored(texts.join(apart.hint("shuffle_hash"), "key", "left_semi"))
            members = stored(rare_buckets(_shingles(crowd, shingle, lower), percent).join(met, "key"))
            named = _labelled(members, parts)
        pairs = _remaining_pairs(named, classes, percent) if step == "all others" else _star_pairs(named, percent)
        found = stored(_confirmed(texts, stored(pairs), shingle, lower, percent))
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            parts = stored(connected_components(links))
    named = classes.drop("buckets")
    if links is not None:
        named = named.join(parts.withColumnRenamed("vertex", "key"), "key", "left")
        named = named.withColumn("key", F.coalesce("component", "key")).drop("component")
    placed = rows.select("doc_id", "row_key", *sets).join(named, sets, "left")
    ranked = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    smallest = placed.where("key is not null").groupBy("key").agg(F.min(ranked).alias("s"))
    component = F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("s.doc_id"))
    return placed.join(smallest, "key", "left").select(
        "doc_id", "row_key", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"),
        F.coalesce(F.col("row_key") == F.col("s.row_key"), F.lit(True)).alias("first"),
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns kept, without all but one of each group of near
    duplicates: the one with the smallest doc_id stays."""
    first = near_duplicates(docs, shingle, percent).where("first").select("row_key").distinct()
    named = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.struct("*").alias("row"))
    return named.join(first.hint("shuffle_hash"), "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
