"""Token counts, collocations and spelling variants against brute force.  All texts are made up
for the tests."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stratus.llm import collocations as module
from stratus.llm.collocations import collocations, dealt_by_shard, transformed
from stratus.llm.spelling import spelling_variants
from stratus.llm.token_counts import CHUNK, count_tokens, piece_starts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Signs that composition, lower case, contractions or special tokens treat in their own way.
SIGNS = [
    "a", "e", "s", "the", "ing", "ation", "'", "'s", "'re", "'r", "'l", "'ll", "'VE", "’s", " ", "\n", "\t", "\x1c", "\x85", "　",
    "1", "٣", "²", "ü", "É", "é", "́", "İ", "Σ", "ß", "Ǆ", "中", "가", "ᄀ", "ᅡ", "͸", "\x00", "!", "?", "-", "🎉",
    "‍", "<|endoftext|>", "<|startoftext|>", "<|end",
]


def test_token_counts_are_the_library_s(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "word " * 300_000, "x" * 3000, "'" * 700]
    texts += ["".join(rng.choice(SIGNS) for _ in range(rng.randrange(1, 40))) for _ in range(3000)]
    texts += ["".join(rng.choice("abcdeilnorstuvy'") for _ in range(rng.randrange(1, 50))) for _ in range(2000)]
    rows = [(k if k % 9 else None, t, "x") for k, t in enumerate([*texts, texts[7], texts[7]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)
    encoded = Tokenizer.from_file(VOCABULARY).encode_batch([t or "" for _, t, _ in rows], add_special_tokens=False)
    want = Counter((i, len((t or "").encode()), len(e.ids), len(e.ids) > 20) for (i, t, _), e in zip(rows, encoded))
    assert Counter(map(tuple, count_tokens(docs, VOCABULARY, limit=20).collect())) == want
    assert count_tokens(docs.limit(0), VOCABULARY).count() == 0


def test_the_scan_splits_like_a_walk_through_all_characters():
    kinds = np.random.default_rng(1).integers(0, 9, 40 * CHUNK + 7).astype(np.uint8)
    kinds[-1] = 0
    text = "".join(" a1!'srel"[k] for k in kinds)
    pieces = re.finditer(r"'s|'re|'ll|[a-z]+|1|[!']+", text)
    assert np.flatnonzero(piece_starts(kinds)).tolist() == [m.start() for m in pieces]


def _brute_collocations(rows, longest, least, inside, best):
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            found[lang].update(tuple(own[i : i + k]) for k in range(1, longest + 1) for i in range(len(own) - k + 1))
    want = []
    for lang, f in found.items():
        phrases = [p for p, a in f.items() if len(p) > 1 and a >= least]
        parts = {(q[i:j], f[q]) for q in phrases for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q)}
        gone = {p for p, a in parts if 100 * a >= inside * f[p]}
        rows = []
        for p in set(phrases) - gone:
            score, k = min((1000 * f[p] * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p), f[p[:k]], f[p[k:]]))
        want += [(lang, i, p, -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:best], 1)]
    return want


@pytest.mark.parametrize("inside", [100, 60])
def test_collocations_match_all_phrases(spark, monkeypatch, inside):
    monkeypatch.setattr("stratus.llm.collocations.SHARD_BYTES", 2000)
    rng = random.Random(6)
    words = ["Über", "of", "The", "new", "york", "x", "é", "times", "a b"]
    rows = [(None, None), ("en", ""), ("en", " ,.\n"), ("fr", "un"), ("en", "long " * 2000)]
    for k in range(300):
        text = "".join(rng.choice([*words, "new york times", "in the long run"]) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(30))
        rows += [(rng.choice(["en", "fr", None]), text)] * (1 + (k % 50 == 0))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, n string").repartition(3)
    got = collocations(docs, longest=4, least=12, inside=inside, best=150)
    assert sorted(map(tuple, got.collect())) == sorted(_brute_collocations(rows, 4, 12, inside, 150))
    assert collocations(docs.limit(0)).count() == 0


def test_shards_send_few_bytes_per_pair(spark, monkeypatch):
    rng = random.Random(3)
    words = [str(int(1000 * rng.random() ** 2)) for _ in range(100_000)]
    sent, grown = [], module._grown
    monkeypatch.setattr(module, "_grown", lambda *own: sent.append(grown(*own)) or sent[-1])
    collocations(spark.createDataFrame([("en", " ".join(words))], "lang string, text string"), longest=2, least=5)
    size = sum(len(x) if isinstance(x, bytes) else 8 for row in sent[0].collect() for x in row)
    assert 0 < size < 8 * len(set(zip(words, words[1:])))


def test_joins_leave_the_indexes_where_they_are(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    indexes = dealt_by_shard(spark.range(100).toDF("shard"))
    joined = indexes.hint("merge").join(spark.range(50).toDF("shard"), "shard")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive and joined.count() == 50


def test_transform_sorts_suffixes_as_deep_as_asked():
    rng = random.Random(2)
    codes = np.array([rng.randrange(4) for _ in range(500)] + [0])
    suffixes = [[*codes[i:].tolist(), 0] for i in range(501)]
    suffixes = [(s[: s.index(0) + 1][:8], codes[i - 1]) for i, s in enumerate(suffixes)]
    got, at = transformed(codes, 5), 0
    for beginning in sorted({tuple(s) for s, _ in suffixes}):
        before = sorted(c for s, c in suffixes if tuple(s) == beginning)
        assert sorted(got[at : at + len(before)]) == before
        at += len(before)


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(9)
    counts = Counter({"mississippi": 900, "missisippi": 80, "misisippi": 7, "aaaaaaa": 40, "aaaaaaaa": 400, "über-maß": 50, "uber-maß": 5})
    for _ in range(150):
        word = list(rng.choice(["collocation", "mississippi", "aaaaaaaa", "tokenizer"]))
        for _ in range(rng.randrange(1, 3)):
            word[rng.randrange(len(word))] = rng.choice(["", "a", "s", "é", "$", "𝔞"])
        counts["".join(word)] += rng.randrange(1, 40)
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1), ("short", 1), ("short", 1)]
    rng.shuffle(rows)
    n = {w: c for w, c in counts.items() if len(w) >= 7 and c >= 2}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if a == b or len(b) - len(a) > 1:
            return False
        k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
        return a[k:] == b[k + 1 :] or a[k + 1 :] == b[k + 1 :]

    beside = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x), default=None) for w, v in beside.items()}
    form = {w: b if b and n[b] >= 10 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n[w], len(beside[w]), n.get(form[w])) for w in n}
    words = spark.createDataFrame(rows, "word string, n int").repartition(4)
    assert set(map(tuple, spelling_variants(words).collect())) == want
    assert root("misisippi") == "mississippi"
    assert spelling_variants(words.limit(0)).count() == 0
