"""The stages from raw documents to packed sequences, one after the other."""

import os
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stratus.llm.storage import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def kept(spark, small_dir):
    """What each stage keeps of documents with further columns that have unlucky names."""
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    docs = docs.withColumns({c: F.lit(c) for c in ("score", "n_words", "_row", "row", "others", "rank", "size", "a.b")})
    odd = docs.limit(2).withColumns({"doc_id": F.lit(10**9) + F.col("doc_id"), "text": F.when(F.col("doc_id") % 2 == 0, F.lit(""))})
    out = {"documents": stored(docs.unionByName(odd))}
    for name, stage in corpus_pipeline.STAGES[:4]:
        out[name] = stored(stage(spark, list(out.values())[-1], small_dir))
    return out


def test_columns_stay_with_their_document(kept):
    for df in kept.values():
        assert df.columns == kept["documents"].columns
        assert df.select("score", "n_words", "_row", "`a.b`").distinct().collect() == [("score", "n_words", "_row", "a.b")]


def _rows(df):
    return {r.doc_id: WORD.findall(r.text or "") for r in df.collect()}


def test_each_stage_does_its_work_and_leaves_the_rest(kept, spark, small_dir):
    raw, calm, single, cut = (_rows(kept[k]) for k in ("documents", "toxicity", "near_duplicates", "repeated_passages"))
    toxic = {r.doc_id for r in spark.read.parquet(os.path.join(small_dir, "labels.parquet")).where("toxic = 1").collect()}
    gone = set(raw) - set(calm)
    assert len(gone - toxic) <= 0.02 * len(raw) and len(gone & toxic) >= len(toxic & set(raw)) / 2
    shingles = {k: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for k, w in ((k, [x.lower() for x in w]) for k, w in calm.items())}

    def near(a, b):
        return 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b]) > 0

    assert not any(near(a, b) for a in single for b in single if a < b)
    assert all(any(near(a, b) for b in calm if b != a) for a in set(calm) - set(single))
    first = {}
    for k in sorted(single):
        for i in range(len(single[k]) - 49):
            first.setdefault(tuple(single[k][i : i + 50]), k)
    for k, words in single.items():
        lost = {j for i in range(len(words) - 49) if first[tuple(words[i : i + 50])] < k for j in range(i, i + 50)}
        left = [w for j, w in enumerate(words) if j not in lost]
        assert cut.get(k, []) == left


def test_no_documents_give_no_sequences(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
