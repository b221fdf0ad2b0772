"""Phrases whose words occur together far more often than apart, from FM-indexes of shards.

* Each shard of texts becomes an index over its words: the Burrows-Wheeler transform of their
  codes, with suffixes sorted as deep as the longest phrase needs.  A phrase is an interval of
  the index, and the interval's length is its count.
* Phrases grow by one word at a time.  The interval of k + 1 words is where that of the first k
  words, extended to the right, meets that of the last k, extended to the left through the
  transform.  One pass over an index so counts all its phrases of k + 1 words.
* The counts are summed over the shards.  Only phrases that are frequent in the whole corpus go
  back to the shards that hold them and grow further; no rarer phrase lies inside a frequent one.
* Most word pairs are rare, so a shard has nearly as many of them as words.  Shards deal their
  counts to groups by a hash of the phrase, and send each group one compressed list, which takes
  a few bytes per phrase.  The indexes move once and then stay where they are.

A phrase's extensions also tell whether it ever stands alone, or only inside a longer one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.hashing import mix, span_hashes, text_buffers, text_slices
from stratus.llm.storage import briefly_stored, stored
from stratus.session import cut_lineage

#: Bytes of text in one shard; a longer text is a shard of its own.
SHARD_BYTES = 4 << 20
#: Shards are numbered by task, with so many bits for their number there.
SHARD_BITS = 13
#: Phrases are dealt to groups that hold about so many occurrences, or fewer.
GROUP_SIZE = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
#: Bytes that end a piece, and those between the words of a piece.
_STOP, _BLANK = np.zeros(256, bool), np.zeros(256, bool)
_STOP[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BLANK[[0x20, 0x09]] = True


def _compressed(values: np.ndarray) -> bytes:
    """``values`` in few bytes: the high bytes of numbers, which are mostly equal, stand together."""
    planes = values.reshape(-1).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _restored(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), np.uint8)
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind)[:, 0]


def packed(rows: np.ndarray, *others: np.ndarray) -> bytes:
    """Columns of whole numbers, compressed; the first ascends."""
    return _compressed(np.array([np.diff(rows, prepend=0), *others], "<i8"))


def unpacked(data: bytes, columns: int) -> np.ndarray:
    """The ``columns`` that ``packed`` was given."""
    numbers = _restored(data, "<i8").reshape(columns, -1)
    numbers[0] = np.cumsum(numbers[0])
    return numbers


def transformed(codes: np.ndarray, depth: int) -> np.ndarray:
    """Burrows-Wheeler transform of ``codes``: what stands before each suffix, with suffixes
    sorted by their first ``depth`` codes or more.  Code 0 ends a piece, and comparison with it;
    the last code must be 0."""
    rank, reach = codes.astype(np.int64), 1
    left = np.flatnonzero(codes == 0)  # where each suffix's piece ends
    left = left[np.searchsorted(left, np.arange(len(codes)))] - np.arange(len(codes))
    order = np.argsort(rank, kind="stable")
    while reach < depth:
        onward = np.zeros(len(codes), np.int64)
        onward[:-reach] = np.where(left[:-reach] >= reach, rank[reach:] + 1, 0)
        keys = rank * (len(codes) + 2) + onward
        order = np.argsort(keys, kind="stable")
        rank[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) != 0)
        reach *= 2
    return codes[order - 1]


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word; hashing takes many times a word's bytes, so some words at a time."""
    hashes = []
    for k in range(0, len(starts), 100_000):
        own, last = starts[k : k + 100_000], ends[k : k + 100_000]
        hashes.append(span_hashes(_BYTE[data[own[0] : last[-1]]], own - own[0], last - own[0]))
    return np.concatenate(hashes)


def _texts_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes between each start and end as strings."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    places = np.repeat(starts - offsets[:-1], np.diff(offsets)) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[places])])


def _indexes(docs: DataFrame, depth: int) -> DataFrame:
    """One row per shard: its transform, the first word's first row in the index, and for each
    word, in the index's order, its language, its text and its count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << SHARD_BITS
        for batch in batches:
            texts, langs = batch.column("text"), batch.column("lang").dictionary_encode()
            ends_at = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
            for first, last in text_slices(np.concatenate([[0], ends_at]), SHARD_BYTES):
                cuts, data = text_buffers(texts.slice(first, last - first))
                # A line feed after each text, so that no piece runs into the next one.
                part = np.insert(_LOWER[data[cuts[0] : cuts[-1]]], cuts[1:] - cuts[0], 0x0A)
                cuts = cuts - cuts[0] + np.arange(len(cuts))
                stop = _STOP[part]
                edges = np.diff((~stop & ~_BLANK[part]).astype(np.int8), prepend=0)
                starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
                if not len(starts):
                    continue
                lang = langs.indices.to_numpy()[first + np.searchsorted(cuts, starts, "right") - 1]
                keys = mix(_word_hashes(part, starts, ends) + lang.astype(np.uint64))
                _, where, which, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
                # Frequent words get small codes, which compress well.
                by_count = np.argsort(-counts, kind="stable")
                where, which, counts = where[by_count], np.argsort(by_count)[which], counts[by_count]
                piece = np.cumsum(stop)[starts]
                closes = np.flatnonzero(np.diff(piece, append=-1)) + 1
                bwt = transformed(np.insert(which + 1, closes, 0), depth).astype("<i4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard]), pa.array([_compressed(bwt)]), pa.array([len(closes)]), *(
                        pa.LargeListArray.from_arrays(pa.array([0, len(x)], pa.int64()), x).cast(pa.list_(x.type))
                        for x in (
                            langs.dictionary.take(pa.array(lang[where])), _texts_of(part, starts[where], ends[where]).cast(pa.string()),
                            pa.array(counts),
                        )
                    )],
                    ["shard", "bwt", "first", "langs", "words", "counts"],
                )
                shard += 1

    return docs.mapInArrow(run, "shard long, bwt binary, first long, langs array<string>, words array<string>, counts array<long>")


def _dealt(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group with the ascending places of its members."""
    order = np.argsort(groups, kind="stable")
    cuts = np.flatnonzero(np.diff(groups[order], prepend=-1, append=-1))
    for first, last in zip(cuts[:-1], cuts[1:]):
        yield int(groups[order[first]]), order[first:last]


def _words(indexes: DataFrame, groups: int) -> DataFrame:
    """For each shard and group one list of words: their texts, after their language and a line
    feed, and their first rows, counts and lengths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, first, langs, words, counts in zip(*(batch.column(c) for c in ("shard", "first", "langs", "words", "counts"))):
                texts = pc.binary_join_element_wise(langs.values, words.values, "\n")
                cuts, data = text_buffers(texts)
                n = counts.values.to_numpy()
                row = first.as_py() + np.cumsum(n) - n
                hashes = _word_hashes(data, cuts[:-1], cuts[1:])
                lists = []
                for group, own in _dealt((hashes % np.uint64(groups)).astype(np.int64)):
                    ends, text = text_buffers(texts.take(pa.array(own)))
                    lists.append((group, shard.as_py(), packed(row[own], n[own], np.diff(ends)), _compressed(text[ends[0] : ends[-1]])))
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*lists))], ["group", "shard", "numbers", "texts"])

    return indexes.select("shard", "first", "langs", "words", "counts").mapInArrow(run, "group long, shard long, numbers binary, texts binary")


def _grown(held: DataFrame, groups: int) -> DataFrame:
    """For each shard and group one list of the phrases one word longer than those ``held`` by the
    shards (shard, bwt, held: lists of their first rows, counts and names): their first rows,
    counts, and the names of their beginnings and ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, bwt, own in zip(*(batch.column(c) for c in ("shard", "bwt", "held"))):
                bwt = _restored(bwt.as_py(), "<i4")
                row, n, name = np.concatenate([unpacked(part, 3) for part in own.as_py()], axis=1)
                left = np.full(len(bwt), -1)
                left[np.repeat(row - np.cumsum(n) + n, n) + np.arange(n.sum())] = np.repeat(name, n)
                right = left[np.argsort(bwt, kind="stable")]
                both = (left >= 0) & (right >= 0)
                begins = both & ((np.diff(left, prepend=-2) != 0) | (np.diff(right, prepend=-2) != 0))
                rows = np.flatnonzero(begins)
                if len(rows):
                    sizes = np.bincount(np.cumsum(begins)[both] - 1, minlength=len(rows))
                    left, right = left[rows], right[rows]
                    hashes = mix(mix(left.astype(np.uint64)) + right.astype(np.uint64))
                    lists = [
                        (group, shard.as_py(), packed(rows[own], sizes[own], left[own], right[own]))
                        for group, own in _dealt((hashes % np.uint64(groups)).astype(np.int64))
                    ]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*lists))], ["group", "shard", "numbers"])

    return held.mapInArrow(run, "group long, shard long, numbers binary")


def _summed(lists: DataFrame, groups: int, least: int) -> tuple[DataFrame, DataFrame]:
    """The phrases of ``lists`` found ``least`` times over all shards (name, f, and text or left and
    right), and for each shard that holds some of them, lists of their first rows, counts and names."""
    texts = "texts" in lists.columns

    def run(group: pa.Table) -> pa.Table:
        parts = [unpacked(part.as_py(), 3 if texts else 4) for part in group["numbers"]]
        row, n, *key = np.concatenate(parts, axis=1)
        if texts:
            data = np.concatenate([_restored(part.as_py(), "u1") for part in group["texts"]])
            offsets = np.concatenate([[0], np.cumsum(key[0])])
            keys = pa.Array.from_buffers(pa.large_string(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        else:
            keys = pa.array(key[0] * (key[1].max() + 1) + key[1])
        which = keys.dictionary_encode().indices.to_numpy()
        _, place = np.unique(which, return_index=True)
        f = np.zeros(len(place), np.int64)
        np.add.at(f, which, n)
        found = np.flatnonzero(f >= least)
        found = found[np.argsort(-f[found], kind="stable")]  # frequent phrases get small names
        name = np.full(len(f), -1)
        name[found] = group["group"][0].as_py() + groups * np.arange(len(found))
        phrases = {"name": name[found], "f": f[found]}
        if texts:
            phrases["text"] = keys.take(pa.array(place[found])).cast(pa.string())
        else:
            phrases["left"], phrases["right"] = key[0][place[found]], key[1][place[found]]
        names, last, held = name[which], 0, []
        for shard, part in zip(group["shard"], parts):
            first, last = last, last + part.shape[1]
            own = first + np.flatnonzero(names[first:last] >= 0)
            if len(own):
                held.append((shard.as_py(), packed(row[own], n[own], names[own])))
        held = pa.table({"shard": pa.array([x for x, _ in held], pa.int64()), "held": pa.array([x for _, x in held], pa.binary())})
        return pa.concat_tables([pa.table(phrases), held], promote_options="default")

    columns = ["name", "f", "text"] if texts else ["name", "f", "left", "right"]
    types = ", ".join(f"{c} {'string' if c == 'text' else 'long'}" for c in columns)
    summed = stored(lists.groupBy("group").applyInArrow(run, f"{types}, shard long, held binary"))
    held = summed.where("shard is not null").groupBy("shard").agg(F.collect_list("held").alias("held"))
    return summed.where("shard is null").select(columns), held


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, list[DataFrame]]:
    """The number of words per language (lang, words), and for each length up to ``longest`` the
    phrases of ``docs`` (lang, text) found ``least`` times or more: name, lang, phrase, its last
    word, f, the names left and right of its first and last words but one, and the counts of its
    beginnings (heads) and ends (tails) by length."""
    indexes = _indexes(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"), longest)
    with briefly_stored(indexes) as indexes:
        totals = indexes.select(F.inline(F.arrays_zip("langs", "counts"))).toDF("lang", "n")
        totals = stored(totals.groupBy("lang").agg(F.sum("n").alias("words")))
        groups = _groups(totals.agg(F.sum("words")))
        words, held = _summed(_words(indexes, groups), groups, least)
        indexes = dealt_by_shard(indexes.select("shard", "bwt"))
    phrase = F.substring_index("text", "\n", -1)
    words = words.select("name", F.expr("substr(text, 1, length(text) - length(substring_index(text, '\n', -1)) - 1)").alias("lang"), phrase.alias("phrase"), "f")
    levels = [words.select("*", F.col("phrase").alias("last"), F.array("f").alias("heads"), F.array("f").alias("tails"))]
    for _ in range(longest - 1):
        groups = _groups(levels[-1].agg(F.sum("f")))
        new, held = _summed(_grown(indexes.join(held, "shard"), groups), groups, least)
        left = levels[-1].select(F.col("name").alias("left"), "lang", F.col("phrase").alias("begin"), "heads")
        right = levels[-1].select(F.col("name").alias("right"), "last", "tails")
        levels.append(stored(new.join(left, "left").join(right, "right").select(
            "name", "lang", F.concat_ws(" ", "begin", "last").alias("phrase"), "last", "f", "left", "right",
            F.concat("heads", F.array("f")).alias("heads"), F.concat("tails", F.array("f")).alias("tails"),
        )))
    return totals, levels


def dealt_by_shard(indexes: DataFrame) -> DataFrame:
    """``indexes`` stored as dealt by shard, so that joins on the shard don't shuffle them again.
    Joins can't tell how an adaptive plan has dealt its rows, so this one step has a fixed plan."""
    conf = indexes.sparkSession.conf
    parts, adaptive = int(conf.get("spark.sql.shuffle.partitions")), conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return cut_lineage(indexes.repartition(parts, "shard"))
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def _groups(occurrences: DataFrame) -> int:
    """The number of groups for so many ``occurrences`` (one row)."""
    return 1 + (occurrences.first()[0] or 0) // GROUP_SIZE


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, inside: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words of each language of ``docs`` (lang, text).

    Texts are lower-cased (A-Z) and cut into pieces at stops and line ends; phrases lie within a
    piece.  A phrase found a times, at least ``least``, that is cut into parts found l and r times
    among n words, scores 1000 a n / (l r), rounded down; its lowest cut counts, of equal ones the
    first.  Phrases are left out if a longer one holds them at least ``inside`` percent of the
    time.  Returns lang, rank (from 1; equal scores by a, then phrase), phrase, a, l, r, n, score.

    Rows without lang count as ``und``; null and empty texts hold no words, repeated rows count
    each time, further columns are ignored, and no words give no rows.
    """
    totals, levels = frequent_phrases(docs, longest, least)
    kept = []
    for k, phrases in enumerate(levels[1:], 2):
        own = phrases.select("name", "lang", "phrase", "f", "heads", "tails")
        if k < longest:
            longer = levels[k].select(F.explode(F.array("left", "right")).alias("name"), F.col("f").alias("within"))
            longer = longer.groupBy("name").agg(F.max("within").alias("within"))
            own = own.join(longer, "name", "left").where(f"within is null or 100 * within < {inside} * f").drop("within")
        kept.append(own)
    candidates = kept[0]
    for own in kept[1:]:
        candidates = candidates.unionByName(own)
    # Products of counts may pass 64 bits, so they are decimals.
    cuts = """transform(sequence(1, size(heads) - 1), k -> struct(
        (cast(1000 * f as decimal(19)) * cast(words as decimal(19)))
            div (cast(heads[k - 1] as decimal(19)) * cast(tails[size(heads) - k - 1] as decimal(19))) as score,
        k, heads[k - 1] as l, tails[size(heads) - k - 1] as r))"""
    scored = candidates.join(totals, "lang").withColumn("cut", F.array_min(F.expr(cuts)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("f"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "cut.l", "cut.r", F.col("words").alias("n"), "cut.score"
    )
