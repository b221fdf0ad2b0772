"""Training corpus from raw documents: toxic documents go, one document of each group of near
duplicates stays, repeated passages go, sources are mixed to their weights, and the mix is
packed into token sequences.

Null and empty texts pass the first three stages and drop out of the mix, which takes words;
no documents give no sequences; further columns, whatever their names, stay with their document
until packing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.mixing import mixed_documents
from stratus.llm.near_dedup import drop_near_duplicates
from stratus.llm.packing import pack_documents
from stratus.llm.passage_dedup import remove_repeated_passages
from stratus.llm.storage import stored
from stratus.llm.toxicity import without_toxic_documents
from stratus.sources.tables import read_input


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents not judged toxic; the labels in ``data_dir`` train the judgement."""
    return without_toxic_documents(docs, read_input(spark, data_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier one holds; those with nothing
    else go."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    named = docs.select("doc_id", "text", others.alias("row"))  # further columns may have any names
    cut = remove_repeated_passages(named, keep=("row",)).where("n_removed = 0 or n_removed < n_words")
    size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("row.n_chars")).cast("long")
    changed = {"text": F.col("text"), "n_chars": size}
    return cut.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; a part taken is a shorter text."""
    return mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences; the vocabulary lies in the folder that TOKENIZER_DIR names."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``data_dir``, storing what each one returns."""
    docs = read_input(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
