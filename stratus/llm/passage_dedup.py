"""Removal of passages that repeat an earlier document, with repeated-phrase automata.

A passage repeats when ``window`` consecutive words also start in a document with a
smaller doc_id.  The steps:

* Every document samples phrases of ``PHRASE`` words: of each ``window`` words, the phrase
  with the least hash.  Two documents that share a window therefore sample a common phrase.
* Phrases sampled from two different texts are confirmed as recurring and go to the
  documents that hold them.  Each shard of documents compiles its phrases into an
  Aho-Corasick automaton, and its documents stream through to find every occurrence.
* Only windows around occurrences can repeat.  They are compared over the whole corpus by
  a 64-bit hash of their words, pre-aggregated to the smallest doc_id.

Exact copies of a text take no part in this: all but the first lose every word.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratus.llm.hashing import Words, hashed_words, sequence_hashes, text_buffers
from stratus.llm.storage import stored

PHRASE = 20
#: Rank of a row without doc_id: after all others.
LAST = 2**63 - 1


def sampled_phrases(words: np.ndarray, window: int) -> np.ndarray:
    """Starts of the phrases that have the least hash of some ``window`` words."""
    if len(words) < window:
        return np.zeros(0, np.int64)
    hashes = sequence_hashes(words, PHRASE)
    span = window - PHRASE + 1
    # Least value of every span, by doubling: of 2, 4, 8 ... values, then of two overlapping runs.
    least, have = hashes, 1
    while have * 2 <= span:
        least, have = np.minimum(least[:-have], least[have:]), have * 2
    if have < span:
        least = np.minimum(least[: len(least) - (span - have)], least[span - have :])
    held = np.zeros(len(hashes), bool)
    for shift in range(span):
        held[shift : shift + len(least)] |= hashes[shift : shift + len(least)] == least
    return np.flatnonzero(held)


def _samples(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, phrases = [], []
            for words in hashed_words(batch.column("text")):
                for i in range(words.first, words.last):
                    own = words.of(i)
                    sizes.append(len(own))
                    at = sampled_phrases(own, window)
                    phrases.append(np.unique(sequence_hashes(own, PHRASE)[at]).view(np.int64) if len(at) else at)
            yield pa.RecordBatch.from_arrays(
                [batch.column("rank"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(phrases, pa.list_(pa.int64()))],
                ["rank", "text_key", "n_words", "phrases"],
            )

    return docs.mapInArrow(run, "rank long, text_key long, n_words long, phrases array<long>")


def compiled(shard: str, starts: np.ndarray) -> ahocorasick.Automaton:
    """Automaton of the phrases at ``starts``; a word is one character of ``shard``."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for at in starts.tolist():
        automaton.add_word(shard[at : at + PHRASE])
    automaton.make_automaton()
    return automaton


def _shard_windows(words: Words, phrases: pa.ListArray, window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(text, starts, hashes) of the windows around recurring phrases in one shard."""
    codes = np.unique(words.hashes, return_inverse=True)[1] + 0x10000
    shard = codes.astype("<u4").tobytes().decode("utf-32-le")
    recurring = []
    for i in range(words.first, words.last):
        hashes = sequence_hashes(words.of(i), PHRASE)
        own = phrases[i].values.to_numpy().view(np.uint64)
        recurring.append(np.flatnonzero(np.isin(hashes, own)) + words.bounds[i - words.first])
    starts = np.concatenate(recurring)
    if not len(starts):
        return
    automaton = compiled(shard, starts)
    for i in range(words.first, words.last):
        a, b = words.bounds[i - words.first], words.bounds[i - words.first + 1]
        found = np.array([end for end, _ in automaton.iter(shard[a:b])], np.int64) - PHRASE + 1
        edges = np.zeros(b - a + 2, np.int64)
        np.add.at(edges, np.maximum(found - (window - PHRASE), 0), 1)
        np.add.at(edges, found + 1, -1)
        near = np.flatnonzero(np.cumsum(edges)[: max(b - a - window + 1, 0)])
        if len(near):
            yield i, near, sequence_hashes(words.of(i), window)[near]


def _windows(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank, key = batch.column("rank").to_numpy(), batch.column("text_key").to_numpy()
            phrases = batch.column("phrases")
            for words in hashed_words(batch.column("text")):
                for i, starts, hashes in _shard_windows(words, phrases, window):
                    n = len(starts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (hashes.view(np.int64), np.full(n, rank[i]), np.full(n, key[i]), starts.astype(np.int32))],
                        ["hash", "rank", "text_key", "start"],
                    )

    return docs.select("rank", "text_key", "text", "phrases").mapInArrow(run, "hash long, rank long, text_key long, start int")


def _cut(docs: DataFrame, window: int) -> DataFrame:
    """Take the words of repeated windows out of each text; column ``others`` passes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_buffers(batch.column("text"))
            data = data.tobytes() if batch.column("repeats").null_count < len(batch) else b""
            texts, removed = [], []
            for words in hashed_words(batch.column("text")):
                for i in range(words.first, words.last):
                    repeats = batch.column("repeats")[i]
                    if not repeats.is_valid:
                        texts.append(batch.column("text")[i].as_py())
                        removed.append(0)
                        continue
                    a, b = words.bounds[i - words.first], words.bounds[i - words.first + 1]
                    edges = np.zeros(b - a + 1, np.int64)
                    starts = repeats.values.to_numpy()
                    if len(starts):
                        np.add.at(edges, starts, 1)
                        np.add.at(edges, starts + window, -1)
                    else:
                        edges[0] = 1
                    kept = np.concatenate([[0], np.cumsum(edges)[:-1] == 0, [0]]).astype(np.int8)
                    runs = np.diff(kept)
                    base = offsets[words.first]
                    spans = zip(words.starts[a + np.flatnonzero(runs == 1)], words.ends[a + np.flatnonzero(runs == -1) - 1])
                    texts.append(b" ".join(data[base + s : base + e] for s, e in spans).decode())
                    removed.append(int(b - a - kept.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(removed, pa.int64()), pa.array(texts, pa.string()), batch.column("others")],
                ["doc_id", "n_words", "n_removed", "text", "others"],
            )

    schema = StructType().add("doc_id", "long").add("n_words", "long").add("n_removed", "long").add("text", "string")
    return docs.mapInArrow(run, schema.add("others", docs.schema["others"].dataType))


def remove_repeated_passages(docs: DataFrame, window: int = 50, keep: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` (doc_id, text) without the words of passages that repeat an earlier
    document: doc_id, n_words (before), n_removed, the remaining text, and the columns
    named in ``keep``.

    One row comes back for each row.  A text that loses nothing stays as it is, null
    included; otherwise the remaining passages are joined by one space.  Rows of equal
    doc_id never take words from each other; a null doc_id ranks after all others.  Texts
    under ``window`` words never change.  Other columns of ``docs`` are ignored.
    """
    others = F.struct(*keep, F.lit(0).alias("_none")).alias("others")
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(LAST)).alias("rank"), F.xxhash64("text").alias("text_key"), "text", others)
    samples = stored(_samples(docs.drop("others"), window))
    long = samples.where(F.col("n_words") >= window)
    owners = stored(long.groupBy("text_key").agg(F.min("rank").alias("owner")))
    firsts = long.join(owners, "text_key").where("rank = owner").select("rank", "text_key", F.explode("phrases").alias("phrase"))
    recurring = (
        firsts.groupBy("phrase").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high")).where("low < high").select("phrase")
    )
    held = firsts.join(recurring, "phrase").groupBy("rank", "text_key").agg(F.collect_set("phrase").alias("phrases"))
    windows = stored(_windows(docs.drop("others").join(held.hint("shuffle_hash"), ["rank", "text_key"]), window))
    first = windows.groupBy("hash").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where("first < last")
    repeats = (
        windows.join(first, "hash").where("rank > first")
        .groupBy("rank", "text_key").agg(F.collect_set("start").alias("repeats"))
    )
    copies = long.join(owners, "text_key").where("rank > owner").select("rank", "text_key").distinct()
    changes = (
        samples.select("rank", "text_key", "n_words").distinct()
        .join(repeats, ["rank", "text_key"], "left")
        .join(copies.withColumn("copy", F.lit(True)), ["rank", "text_key"], "left")
        .withColumn("repeats", F.when(F.col("copy"), F.array().cast("array<int>")).otherwise(F.col("repeats")))
        .drop("copy")
    )
    cut = _cut(docs.join(changes.hint("shuffle_hash"), ["rank", "text_key"]).select("doc_id", "text", "n_words", "repeats", "others"), window)
    return cut.select("doc_id", "n_words", "n_removed", "text", *[F.col(f"others.`{c}`") for c in keep])
