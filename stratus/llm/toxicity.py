"""Toxicity scores from weak supervision.

* Terms (words and beginnings of words, so that inflected and compound forms count) that
  set the toxic documents of a bounded labelled sample apart form many small lexicons.
  Each lexicon, each pattern of writing and the sample's human label is a voter that speaks
  up or stays silent.
* A generative label model estimates, taking no voter for the truth, how often each voter speaks up in
  toxic and in other documents, and which voters repeat one another; those count for less.
* A linear classifier over all terms and patterns is trained on the model's posteriors and
  scores every document whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.hashing import Words, hashed_words, mix

#: Labelled documents that the voters and models are fitted on, at most.
SAMPLE = 8_000
#: Lengths in bytes of the word beginnings that count as terms.
BEGINNINGS = (2, 3, 4, 5, 6, 7, 8)
TERMS, VOTERS = 600, 30
#: Bits of the table that counts terms while fitting.
TABLE_BITS = 22


def _terms(words: Words) -> Iterator[np.ndarray]:
    """Hashes of every word, then of every word's beginning of each length."""
    yield words.hashes
    for n in BEGINNINGS:
        own = mix(words.prefix_hashes(n) + np.uint64(n))
        own[words.ends - words.starts < n] = 0
        yield own


def _patterns(words: Words) -> np.ndarray:
    """Per text: exclamation marks for each word, and capitals for each byte."""
    marks = np.stack([words.data == 0x21, (words.data >= 0x41) & (words.data <= 0x5A)])
    sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(marks, 1)], 1)[:, words.cuts]
    sizes = np.stack([np.diff(words.bounds), np.diff(words.cuts)])
    return (np.diff(sums) / np.maximum(sizes, 1)).T


def features(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For some texts at a time, the first one's index and a row per text: how often it
    holds each of the sorted ``terms`` (up to 3), then its patterns."""
    likely = np.zeros(1 << 16, bool)
    likely[(terms >> np.uint64(48)).astype(np.int64)] = True
    for words in hashed_words(texts, lower=True):
        n = words.last - words.first
        counts = np.zeros(n * len(terms))
        for own in _terms(words):
            at = np.flatnonzero(likely[(own >> np.uint64(48)).astype(np.int64)])
            which = np.minimum(np.searchsorted(terms, own[at]), len(terms) - 1)
            hit = terms[which] == own[at]
            text = np.searchsorted(words.bounds, at[hit], "right") - 1
            counts += np.bincount(text * len(terms) + which[hit], minlength=len(counts))
        yield words.first, np.hstack([np.minimum(counts.reshape(n, -1), 3), _patterns(words)])


def telling_terms(texts: pa.Array, toxic: np.ndarray, most: int = TERMS) -> np.ndarray:
    """The terms held by the toxic texts far more often than by the others, best first."""
    shift = np.uint64(64 - TABLE_BITS)
    held = np.zeros((2, 1 << TABLE_BITS), np.float32)
    names = np.zeros(1 << TABLE_BITS, np.uint64)
    for words in hashed_words(texts, lower=True):
        kinds = [*_terms(words)]
        for i in range(words.first, words.last):
            a, b = words.bounds[i - words.first], words.bounds[i - words.first + 1]
            own = np.unique(np.concatenate([k[a:b] for k in kinds]))
            place = (own >> shift).astype(np.int64)
            held[int(toxic[i]), place] += 1
            if toxic[i]:
                names[place] = own
    at = np.flatnonzero(held[1] >= 3)  # few of the table's places, so the rest takes little memory
    good, bad = held[:, at] / np.maximum([[(~toxic).sum()], [toxic.sum()]], 1)
    gain = (bad - good) / np.sqrt((bad + good) / max(toxic.sum(), 1) + 1e-6)
    gain[bad < 4 * good] = 0
    best = np.argsort(-gain, kind="stable")[:most]
    return names[at[best[gain[best] > 0]]]


def posterior(votes: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Probability that each row is toxic, from the votes alone (rows x voters, boolean).

    Expectation maximisation of a two-class model with one speaking rate per voter and
    class.  Voters that agree beyond what the classes explain share their weight.
    """
    belief = np.clip(votes.mean(1) * 3, 0.02, 0.98)
    weight = np.ones(votes.shape[1])
    for _ in range(rounds):
        rates = []
        for own in (1 - belief, belief):
            rates.append((own @ votes + 0.5) / (own.sum() + 1))
        expected = np.outer(1 - belief, rates[0]) + np.outer(belief, rates[1])
        rest = votes - expected
        scale = np.sqrt((rest**2).mean(0)) + 1e-9
        linked = np.clip((rest.T @ rest) / len(votes) / np.outer(scale, scale), 0, 1)
        weight = 1 / (1 + linked.sum(1) - np.diag(linked))
        odds = np.log(belief.mean() / (1 - belief.mean()))
        odds = odds + votes @ (weight * np.log(rates[1] / rates[0])) + ~votes @ (weight * np.log((1 - rates[1]) / (1 - rates[0])))
        belief = np.clip(1 / (1 + np.exp(-np.clip(odds, -30, 30))), 1e-4, 1 - 1e-4)
    return belief


@dataclass
class Classifier:
    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for first, rows in features(texts, self.terms):
            out[first : first + len(rows)] = 1 / (1 + np.exp(-np.clip(rows @ self.weights + self.bias, -30, 30)))
        return out


#: Scores all texts 0.
SILENT = Classifier(np.ones(1, np.uint64), np.zeros(3), -30.0)


def fit_classifier(texts: pa.Array, toxic: np.ndarray) -> Classifier:
    """Fit voters, label model and linear classifier; without toxic texts all score 0."""
    terms = telling_terms(texts, toxic)
    if not len(terms):
        return SILENT
    order = np.argsort(terms)
    rows = np.vstack([r for _, r in features(texts, terms[order])])
    lexicon = np.empty(len(terms), np.int64)
    lexicon[np.argsort(order)] = np.arange(len(terms)) % VOTERS
    votes = [(rows[:, np.flatnonzero(lexicon == v)] > 0).sum(1) >= 1 for v in range(min(VOTERS, len(terms)))]
    votes += [rows[:, k] > np.quantile(rows[:, k], 0.95) for k in (-2, -1)]
    votes.append(toxic)
    target = posterior(np.stack(votes, 1))
    # Newton's method for logistic regression with a small penalty on the weights.
    x = np.hstack([rows, np.ones((len(rows), 1))])
    penalty = np.append(np.full(rows.shape[1], 0.05), 1e-6)
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(penalty), x.T @ (target - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return Classifier(terms[order], w[:-1], float(w[-1]))


MODEL_SCHEMA = "terms array<long>, weights array<double>, bias double"


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The classifier fitted on a sample (text, toxic) as one row; none without texts."""
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    sample = pa.Table.from_batches(parts)
    model = fit_classifier(sample.column("text").combine_chunks(), sample.column("toxic").to_numpy() == 1)
    yield pa.RecordBatch.from_pylist([{"terms": model.terms.view(np.int64).tolist(), "weights": model.weights.tolist(), "bias": model.bias}])


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: every fifth, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scorer(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """A function from a text column to its scores (0 to 1), fitted on ``docs`` (doc_id, text) and
    ``labels`` (doc_id, toxic), which may cover some documents.

    At most ``SAMPLE`` of those not held out are used, in the order of a hash of their ids.  Null
    and empty texts are scored too, as texts without terms.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    )
    # At most SAMPLE rows, so every task can hold them.  One task fits the model, and only that reaches the driver.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "text").limit(SAMPLE)
    fitted = sample.select("text", "toxic").mapInArrow(_fitted, MODEL_SCHEMA).collect()
    model = Classifier(np.array(fitted[0].terms, np.int64).view(np.uint64), np.array(fitted[0].weights), fitted[0].bias) if fitted else SILENT

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, held_out, score (0 to 1) and
    predicted (1 from a score of 0.5).  Rows without doc_id are scored, never fitted on; other
    columns are ignored."""
    score = toxicity_scorer(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns kept, with a score under 0.5."""
    return docs.where(toxicity_scorer(docs, labels)(F.col("text")) < 0.5)
