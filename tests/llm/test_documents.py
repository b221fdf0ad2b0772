"""Operators on documents against brute force.  All texts are made up for the tests."""

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stratus.llm.license_scan import PHRASES, scan_licenses
from stratus.llm.mixing import mix_sources, mixed_documents, sainte_lague
from stratus.llm.near_dedup import drop_near_duplicates, near_duplicates, rare_buckets
from stratus.llm.passage_dedup import remove_repeated_passages
from stratus.llm.sharding import shard_documents
from stratus.llm.toxicity import held_out, score_toxicity, telling_terms

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, key string, rank string"


def _texts():
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)] + ["é", "ß.", "Über"]

    def prose(n):
        return [rng.choice(words) for _ in range(n)]

    base, passage = prose(300), prose(70)
    rows = [" ".join(base)]
    for k in range(12):  # near copies, from slightly to heavily changed
        copy = list(base)
        for _ in range(2 * k):
            copy[rng.randrange(len(copy))] = "new"
        rows.append("\n".join(copy))
    rows += [" ".join(prose(40) + passage + prose(rng.randrange(60))) for _ in range(8)]
    rows += [" ".join(prose(30_000)), "a b", "a b", "A  B", "one", " ".join(passage), " ".join(passage), "", " \n ", None, None]
    rows += [" ".join(["same"] * 200), " ".join(["same"] * 90)]
    rows += [" ".join(prose(rng.randrange(5, 120))) for _ in range(40)]
    return rows


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    rows = [(k + 1, t, None if k % 7 == 0 else f"s{k % 3}", "x", "y") for k, t in enumerate(texts)]
    rows += [rows[2], rows[25], (None, texts[0], "s1", "x", "y"), (None, "alone here", "s1", "x", "y"), (5, "another text", "s1", "x", "y")]
    random.Random(5).shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = []
    for r in rows:
        w = WORD.findall((r[1] or "").lower())
        sets.append({tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], len(s), least[g], r[0] == least[g]) for r, s, g in zip(rows, sets, group))
    got = near_duplicates(docs, shingle=4).select("doc_id", "n_shingles", "component_id", "kept")
    assert Counter(map(tuple, got.collect())) == want


def test_near_copies_are_found_among_documents_of_one_template(spark):
    rng = random.Random(8)
    template = " ".join(f"t{k}" for k in range(100))
    own = [[f"o{rng.randrange(10**9)}" for _ in range(16)] for _ in range(1500)]
    for k in range(20):  # 82% alike; all others are 75% alike
        own[1400 + k][:5] = own[k][:5]
    docs = spark.createDataFrame([(k, f"{template} {' '.join(w)}") for k, w in enumerate(own)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, shingle=4).collect()}
    assert got == {k: k - 1400 if 1400 <= k < 1420 else k for k in range(1500)}


def test_similar_sets_share_a_rare_bucket(spark):
    rng = random.Random(4)
    passage = set(range(40))  # held by all sets
    sets = {k: passage | {rng.randrange(100, 10**9) for _ in range(rng.randrange(5, 60))} for k in range(60)}
    for k in range(60):  # copies with some elements changed
        changed = rng.sample(sorted(sets[k]), rng.randrange(len(sets[k]) // 6))
        sets[100 + k] = sets[k] - set(changed) | {rng.randrange(100, 10**9) for _ in changed[::2]}
    rows = [(k, len(own), x) for k, own in sets.items() for x in own]
    held, places = defaultdict(set), defaultdict(list)
    for r in rare_buckets(spark.createDataFrame(rows, "key long, n int, bucket long"), 80).collect():
        held[r.key].add(r.bucket)
        places[r.key].append(r["at"])
    alike = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert len(alike) > 30 and all(held[a] & held[b] for a, b in alike)
    # What copies share makes few buckets, and each stands at its own place.
    assert max(map(len, held.values())) < 8
    assert all(len(set(at)) == len(at) and min(at) >= 0 for at in places.values())


def test_one_document_of_each_group_stays(docs):
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert near_duplicates(left).where("not first").count() == 0


def test_repeated_passages_match_all_windows(docs, rows):
    first, split = {}, [WORD.findall(r[1] or "") for r in rows]
    rank = [r[0] if r[0] is not None else 2**63 for r in rows]
    for i, w in zip(rank, split):
        for k in range(len(w) - 49):
            window = tuple(w[k : k + 50])
            first[window] = min(first.get(window, i), i)
    want = Counter()
    for r, i, w in zip(rows, rank, split):
        gone = set()
        for k in range(len(w) - 49):
            if first[tuple(w[k : k + 50])] < i:
                gone.update(range(k, k + 50))
        want[r[0], len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    got = remove_repeated_passages(docs, keep=("key", "rank")).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(WORD.findall(r.text or ""))) for r in got) == want
    assert {(r.key, r["rank"]) for r in got} == {("x", "y")}


def test_mix_meets_its_targets(docs, rows):
    got = mix_sources(docs).collect()
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((r[0], len(WORD.findall(r[1] or ""))) for r in rows)
    by = defaultdict(list)
    for r in got:
        by[r.source].append(r)
    assert abs(sum(v[0].target for v in by.values()) - sum(r["size"] for r in got)) < 1e-6
    for own in by.values():  # highest quotients may miss a share by a little over one block of 64
        assert abs(sum(r.taken for r in own) - own[0].target) <= 128
        assert all(0 <= r.taken <= 3 * r["size"] for r in own)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(2)).collect()))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(r.taken for r in got)


def test_small_sources_stay_in_the_mix_of_many_shards(spark, monkeypatch):
    monkeypatch.setattr("stratus.llm.mixing.SHARD_WORDS", 500)
    rows = [(k, "a b c d e f g h i j", "small" if k < 60 else "large") for k in range(3000)]
    by = defaultdict(list)
    for r in mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 1)).collect():
        by[r.source].append(r)
    assert by["small"][0].target == 1800
    for own in by.values():
        assert abs(sum(r.taken for r in own) - own[0].target) <= 64
        assert all(0 <= r.taken <= 3 * r["size"] for r in own)


def test_seats_go_to_the_highest_quotients():
    import numpy as np

    rng = random.Random(2)
    for _ in range(50):
        weights = np.array([rng.randrange(1, 60) for _ in range(5)], float)
        most, seats = np.array([rng.randrange(1, 30) for _ in range(5)]), np.zeros(5, int)
        blocks = rng.randrange(1, 40)
        for _ in range(min(blocks, most.sum())):
            seats[np.where(seats < most, weights / (2 * seats + 1), -1).argmax()] += 1
        assert (sainte_lague(weights, blocks, most) == seats).all()


def test_shards_are_even_and_keep_equal_texts_together(docs, rows):
    got = shard_documents(docs, shards=4).collect()
    raw = [(r[1] or "").encode() for r in rows]
    assert Counter((r["size"], r.text_crc32) for r in got) == Counter((len(t) + 8, zlib.crc32(t)) for t in raw)
    counts = Counter(r.shard for r in got)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in counts.items())
    homes = defaultdict(set)
    for r in got:
        homes[r["size"], r.text_crc32].add(r.shard)
    assert all(len(s) == 1 for s in homes.values())


def test_large_groups_fill_as_few_shards_as_they_can(spark):
    texts = ["a"] * 100 + ["b"] * 24 + ["c"] * 20 + [f"single {k}" for k in range(176)]  # shards of 40
    got = shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=8).collect()
    assert set(Counter(r.shard for r in got).values()) == {40}
    assert len({(r.shard, r.slot) for r in got}) == len({r.doc_id for r in got}) == len(texts)
    homes = defaultdict(set)
    for r in got:
        homes[texts[r.doc_id]].add(r.shard)
    assert [len(homes[t]) for t in "abc"] == [3, 1, 1]


def test_full_notices_are_told_apart(spark):
    conditions = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions
        and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """
    names = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission. """
    disclaimer = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
        INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
        EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
        CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS;
        OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
        NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
        merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
        to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
        OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    isc = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE
        AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
        EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING
        FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
    gpl = """you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software
        Foundation, either version 3 of the License, or (at your option) any later version."""
    want = {conditions + disclaimer: "bsd-2", conditions + names + disclaimer: "bsd-3", mit: "mit", isc: "isc", gpl: "gpl-3",
            gpl.replace("3", "2"): "gpl-2"}
    got = scan_licenses(spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")).collect()
    assert [r.labels for r in sorted(got, key=lambda r: r.doc_id)] == list(want.values())


def test_restricted_licences_are_never_taken_for_free_ones(spark):
    want = {
        "licensed under a Creative Commons Attribution-NonCommercial License": "cc-by-nc",
        "Licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
        "licensed under Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa",
        "licensed under Creative Commons Attribution 3.0": "cc-by",
        "licensed under the Creative Commons Attribution-NoDerivatives license": "cc-by-nd",
        "the GNU General Public License v3": "gpl-3",
        "licensed under Creative Commons Attribution some other license": "",
    }
    long = "word " * 200_000 + "licensed under the GNU General Public License v2"
    got = scan_licenses(spark.createDataFrame(list(enumerate([*want, long])), "doc_id long, text string")).collect()
    assert [r.labels for r in sorted(got)] == [*want.values(), "gpl-2"]


def test_license_phrases_and_templates(spark):
    texts = ["Released UNDER the\tMIT-License.", "under the mit licenses", "x cc-by-nc CC BY NC", None, "", "é" * 9,
             "Licensed under the terms of the GNU General Public License, version 3", "licensed under the gnu public license version 3",
             "licensed under the Creative Commons Attribution 4.0 International License"]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[k].base_labels for k in range(9)] == ["mit", "", "cc-by-nc", "", "", "", "", "", ""]
    assert [got[k].labels for k in range(9)] == ["mit", "", "cc-by-nc", "", "", "", "gpl-3", "", "cc-by"]
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].last_word) == (7, 2, 1, 4)
    assert got[3].score == 0 and 0 < got[8].score < got[0].score == 1 and got[3].first_word is None
    assert set(PHRASES) == {"mit", "apache-2", "cc-by-nc"}


def test_toxic_words_are_learnt(spark):
    rng = random.Random(4)
    plain = [f"word{k}" for k in range(200)]
    rows = []
    for k in range(600):
        own = [rng.choice(plain) for _ in range(60)]
        if k % 5 == 0:
            own[10:13] = rng.choices(["vile", "rotten", "nasty", "foul"], k=3)
        rows.append((k, " ".join(own), int(k % 5 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs = frame.select("doc_id", "text").unionByName(spark.createDataFrame([(1000, None), (None, "")], "doc_id long, text string"))
    scored = score_toxicity(docs, frame.select("doc_id", "toxic").unionByName(spark.createDataFrame([(1, None)], "doc_id long, toxic int")))
    kept = scored.join(frame.drop("text"), "doc_id").where("held_out").collect()
    assert len(kept) > 60 and sum(r.predicted == r.toxic for r in kept) >= 0.97 * len(kept)
    assert all(r.predicted == 0 for r in scored.where("doc_id = 1000 or doc_id is null").collect())
    assert docs.where(held_out(docs.doc_id)).count() == sum(zlib.crc32(str(k).encode()) % 5 == 0 for k in [*range(600), 1000])


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for df in (near_duplicates(none), remove_repeated_passages(none), mix_sources(none), mixed_documents(none),
               shard_documents(none), scan_licenses(none), score_toxicity(none, labels)):
        assert df.count() == 0


def test_kept_text_digest(spark, small_dir):
    from stratus.llm import queries

    got = queries.repeated_passages(spark, small_dir).where("n_removed = 0").limit(20).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in got:
        assert r.kept_sha256 == hashlib.sha256(" ".join(WORD.findall(texts[r.doc_id] or "")).encode()).hexdigest()


def test_telling_terms_take_little_memory():
    # Made-up texts; the table of counts and names takes 64 MB.
    texts = pa.array(["you are awful and rude", "what a calm and sunny day"] * 20)
    tracemalloc.start()
    terms = telling_terms(texts, np.arange(40) % 2 == 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(terms) and peak < 130 << 20


def test_toxicity_is_learnt_outside_the_driver(spark, monkeypatch):
    # Made-up texts; workers import the module anew, so only a fit in this process fails.
    monkeypatch.setattr("stratus.llm.toxicity.fit_classifier", None)
    rows = [(i, "you are awful and rude" if i % 2 else "what a calm and sunny day", i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert all(r.predicted == r.doc_id % 2 for r in score_toxicity(docs, docs).collect())
