"""Vector search, vector groups, URL rules and packing against brute force.  All rows are
made up for the tests."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratus.llm.packing import least_sequences, pack_documents, plan_sequences
from stratus.llm.top_k import Shard, _searcher, top_k
from stratus.llm.url_rules import Rule, build_cascade, is_listed, judge_urls
from stratus.llm.vector_dedup import near_duplicate_vectors

VECTORS = "vec_id long, embedding array<float>, label int"


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(1)
    weights = rng.integers(-40, 40, (700, 12)) * (rng.random((700, 12)) < 0.6)
    weights[40:50] = weights[3]
    rows = [(k // 2 if k < 20 else k, w.tolist()) for k, w in enumerate(weights)] + [(900, None), (None, weights[0].tolist())]
    got = top_k(spark.createDataFrame(rows, "id long, weights array<long>").repartition(4), "id % 50 = 0", k=5).collect()
    want = Counter()
    for q, (i, w) in enumerate(rows[:700]):
        if i % 50 == 0:
            scores = sorted((-int(weights[q] @ weights[o]), rows[o][0]) for o in range(700) if o != q)[:5]
            want.update((i, r, o, -s) for r, (s, o) in enumerate(scores, 1))
    assert Counter(map(tuple, got)) == want


def test_search_leaves_terms_out_within_one_batch(monkeypatch):
    rng = np.random.default_rng(4)
    weights = rng.integers(0, 60, (6000, 20)) // np.arange(1, 21) ** 2  # few terms matter
    table = pa.table({"id": np.arange(6000), "weights": weights.tolist(), "row": np.arange(6000)})
    left_out, split = [], Shard.split

    def noted(self, query, floor):
        parts = split(self, query, floor)
        left_out.append(parts[2])
        return parts

    monkeypatch.setattr(Shard, "split", noted)
    found = pa.Table.from_batches(_searcher(table.slice(0, 30), 5)(iter(table.to_batches()))).to_pylist()
    assert np.mean(np.array(left_out) > 0) > 0.7
    for q in range(30):
        scores = sorted((-int(weights[q] @ weights[o]), o) for o in range(6000) if o != q)[:5]
        assert [(-r["score"], r["id"]) for r in found if r["query_id"] == q] == scores


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    x = centres[rng.integers(0, 40, 600)] + rng.normal(size=(600, 16)) * 0.2
    x[100:140] = x[100]
    rows = [(k, v.tolist(), k % 3) for k, v in enumerate(x)]
    rows += [(700, None, 1), (701, [0.0] * 16, 1), (702, [float("nan")] * 16, 1), (703, x[5].tolist(), None), (0, x[0].tolist(), 0)]
    good = rows[:600] + rows[-1:]
    unit = np.array([r[1] for r in good], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([r[2] for r in good])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    group = np.array([r[0] for r in good])
    for _ in range(600):
        group = np.where(linked, group[None, :], 10**6).min(1)
    want = Counter((r[0], int(n) - 1, int(g)) for r, n, g in zip(good, linked.sum(1), group))
    want.update((k, 0, k) for k in (700, 701, 702, 703))
    got = near_duplicate_vectors(spark.createDataFrame(rows, VECTORS).repartition(3)).collect()
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in got) == want
    assert near_duplicate_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_vector_links_cross_clusters(spark, monkeypatch):
    monkeypatch.setattr("stratus.llm.vector_dedup.CLUSTER", 30)
    rng = np.random.default_rng(6)
    x = (rng.normal(size=(900, 4)) + 0.5).astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    rows = [(k, v.tolist(), 1) for k, v in enumerate(x)]
    got = {r.vec_id: r.n_links for r in near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    assert got == {k: int(n) - 1 for k, n in enumerate((unit @ unit.T >= 0.93).sum(1))}


def test_cascade_is_exact_over_its_keys(spark):
    keys = spark.range(5000).select(F.col("id").cast("string").alias("key"))
    listed = keys.where("key % 9 = 0")
    levels = build_cascade(listed, keys, key_bits=2)
    assert len(levels) > 4
    assert keys.where(is_listed(levels, F.col("key")) != (F.col("key") % 9 == 0)).count() == 0


def test_later_filters_do_not_grow_with_the_corpus(spark):
    listed = spark.range(5).selectExpr("concat('listed', id) as key")
    sizes = []
    for n in (3_000, 300_000):
        levels = build_cascade(listed, spark.range(n).selectExpr("cast(id as string) as key"))
        sizes.append(sum(len(level.words) for level in levels[1:]))
    assert max(sizes) <= 8


def test_url_rules(spark):
    rules = (Rule("allow", "org"), Rule("block", "a.org", "/x/"), Rule("block", "com", "/d"))
    urls = {"http://WWW.A.org/x/1?q#f": ("www.a.org", "/x/1", "a.org/x/", "block"), "http://ba.org/x/": ("ba.org", "/x/", "org/", "allow"),
            "http://a.org": ("a.org", "", None, "allow"), "//a.org/x/": ("", "", None, "allow"), "s://c.com/de://": ("c.com", "/de://", "com/d", "block"),
            "http://c.com?/d": ("c.com", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(k, u, "z") for k, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert [got[k] for k in range(len(urls))] == list(urls.values())
    assert judge_urls(pages.limit(0), rules).count() == 0


def _fewest(sizes, capacity):
    def fits(k, rooms):
        if k == len(sizes):
            return True
        for room in {r for r in rooms if r >= sizes[k]}:
            rest = list(rooms)
            rest.remove(room)
            if fits(k + 1, [*rest, room - sizes[k]]):
                return True
        return False

    return next(n for n in range(len(sizes) + 1) if fits(0, [capacity] * n))


def test_plans_use_the_fewest_sequences():
    rng = random.Random(1)
    for _ in range(150):
        sizes = sorted((rng.randint(1, 20) for _ in range(rng.randint(0, 9))), reverse=True)
        plan = plan_sequences(dict(Counter(sizes)), 20)
        held = Counter()
        for many, pieces in plan:
            assert sum(s * n for s, n in pieces) <= 20
            for s, n in pieces:
                held[s] += many * n
        assert held == Counter(sizes)
        assert least_sequences(dict(Counter(sizes)), 20) <= _fewest(sizes, 20) == sum(n for n, _ in plan)


def test_packed_tokens_are_the_tokenizers(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", None, "a  b", " a ", "it's\u00a0 x", "\n\n b", "don't  stop", "x" * 3000, "word, " * 5000, "<|endoftext|>", "été\u2003 \n y"]
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)] + [(2, "a  b", 5)], "doc_id long, text string, piece int")
    tokenizer, rows = Tokenizer.from_file(vocabulary), pack_documents(docs, vocabulary).collect()
    tokenizer.encode_special_tokens = True
    for k, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        own = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == k})
        for n, (piece, start, length, crc) in enumerate(own):
            assert (piece, start, crc) == (n, at, zlib.crc32(ids[at : at + length].tobytes()))
            assert length == 2048 or n == 0
            at += length
        assert at == len(ids)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048
    assert pack_documents(docs.limit(0), vocabulary).count() == 0
