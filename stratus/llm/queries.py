"""Jobs that run the corpus operators over whole tables.

Each takes (spark, data_dir), the folder of ``documents``, ``embeddings``, ``pages`` and
``labels``, and returns one row per document, vector or page unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.collocations import collocations
from stratus.llm.license_scan import scan_licenses
from stratus.llm.mixing import mix_sources
from stratus.llm.near_dedup import near_duplicates
from stratus.llm.packing import pack_documents
from stratus.llm.passage_dedup import remove_repeated_passages
from stratus.llm.sharding import shard_documents
from stratus.llm.token_counts import count_tokens
from stratus.llm.top_k import top_k
from stratus.llm.toxicity import score_toxicity
from stratus.llm.url_rules import Rule, judge_urls
from stratus.llm.vector_dedup import near_duplicate_vectors
from stratus.sources.tables import read_input


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80% alike."""
    docs = read_input(spark, data_dir, "documents")
    return near_duplicates(docs, shingle=4).select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document loses to passages of 50 words that an earlier document holds,
    and a digest of the words that stay."""
    cut = remove_repeated_passages(read_input(spark, data_dir, "documents"), window=50)
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " ").cast("binary"), 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in each document."""
    return scan_licenses(read_input(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words a mix of all sources takes of each document, to weights 1, 2, 3, repeating."""
    return mix_sources(read_input(spark, data_dir, "documents")).drop("source")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as tokens, packed into sequences of 2,048; the vocabulary lies in the
    folder that TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_input(spark, data_dir, "documents"), vocabulary)


#: Hosts and paths judged by hand.
PAGE_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on each page's URL; pages without a rule are allowed."""
    return judge_urls(read_input(spark, data_dir, "pages"), PAGE_RULES)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal counts (law ``rows``), equal texts together."""
    dealt = shard_documents(read_input(spark, data_dir, "documents"), shards=24)
    return dealt.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; every fifth is kept from fitting."""
    docs, labels = (read_input(spark, data_dir, t) for t in ("documents", "labels"))
    return score_toxicity(docs, labels).select("doc_id", "held_out", "score", "predicted")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by integer inner product, of every fiftieth vector."""
    scaled = F.transform("embedding", lambda c: F.floor(F.lit(256.0) * c.cast("double")))
    fine = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    vectors = read_input(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.when(fine, scaled).alias("weights"))
    return top_k(vectors, "id % 50 = 0", k=5).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least 0.93."""
    return near_duplicate_vectors(read_input(spark, data_dir, "embeddings"), least=0.93)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed 2,048; the vocabulary lies in the folder that
    TOKENIZER_DIR names."""
    return count_tokens(read_input(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), limit=2048)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language, of those found 100 times or more."""
    return collocations(read_input(spark, data_dir, "documents"))
