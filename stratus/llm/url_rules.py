"""URL rules tested by a cascade of Bloom filters, exact over all keys of the corpus.

Each rule is a key: a host followed by the beginning of a path.  The first filter encodes
the listed keys; the second those other keys of the corpus that the first lets through; the
third the listed keys that the second lets through; and so on until none is left.  A key of
the corpus is listed exactly if the first filter that turns it away is an even one.  A page
tests its few possible keys by expressions over the filters' words: no join, no Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.storage import stored

#: Least filter bits for each key, and hash functions; 10 bits let about 1 in 100 others through.
KEY_BITS, HASHES = 10, 4


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits in 64-bit words."""

    words: tuple[int, ...]
    number: int

    def positions(self, key: Column) -> list[Column]:
        bits = F.lit(64 * len(self.words))
        return [F.pmod(F.xxhash64(key, F.lit(self.number), F.lit(k)), bits) for k in range(HASHES)]

    def passes(self, key: Column) -> Column:
        words = F.array(*map(F.lit, self.words))
        tests = [F.getbit(F.element_at(words, (F.floor(p / 64) + 1).cast("int")), (p % 64).cast("int")) == 1 for p in self.positions(key)]
        return F.when(key.isNull(), False).otherwise(tests[0] & tests[1] & tests[2] & tests[3])


def build_level(keys: DataFrame, number: int, key_bits: int) -> Level | None:
    """Encode ``keys`` (column key); None if there are none.  The driver receives the
    filter's words, whose number follows the keys encoded, never the corpus."""
    n = keys.count()
    if not n:
        return None
    empty = Level((0,) * max(1, math.ceil(n * key_bits / 64)), number)
    bits = keys.select(F.explode(F.array(*empty.positions(F.col("key")))).alias("p"))
    words = bits.groupBy(F.floor(F.col("p") / 64).alias("w")).agg(F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("bits"))
    filled = {r.w: r.bits for r in words.collect()}
    return Level(tuple(filled.get(w, 0) for w in range(len(empty.words))), number)


def build_cascade(listed: DataFrame, universe: DataFrame, key_bits: int = KEY_BITS) -> list[Level]:
    """Filters that tell the keys of ``listed`` from all others of ``universe``."""
    inside, outside = listed.distinct(), stored(universe.join(listed, "key", "left_anti").distinct())
    levels: list[Level] = []
    # The first filter lets about as many others through as keys are listed, so that the
    # later ones don't grow with the corpus.
    others = outside.count() / max(1, inside.count())
    first_bits = max(key_bits, math.ceil(HASHES * others ** (1 / HASHES)))
    while (level := build_level(inside, len(levels), key_bits if levels else first_bits)) is not None:
        levels.append(level)
        inside, outside = stored(outside.where(level.passes(F.col("key")))), inside
    return levels


def is_listed(levels: list[Level], key: Column) -> Column:
    """Whether ``key`` is listed: true if it passes an odd number of filters in a row."""
    listed = F.lit(len(levels) % 2 == 1)
    for k in reversed(range(len(levels))):
        listed = F.when(levels[k].passes(key), listed).otherwise(F.lit(k % 2 == 1))
    return listed


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), letters, letters.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], default: str = "allow", key_bits: int = KEY_BITS) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): page_id, host, path, rule (the longest
    that fits, as host and path; else null) and verdict (the rule's, else ``default``).

    A rule fits its host and all subdomains where the path begins with the rule's.  A null
    url, or one without ``://``, has an empty host and path and fits no rule.  ``rules`` is
    a list kept by hand; the keys it is tested against are all those of the pages.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    # Rules of equal depth and path length share one possible key of a page.
    shapes = sorted({(r.host.count(".") + 1, len(r.path)) for r in rules})
    keys = [F.concat(F.substring_index("host", ".", -depth), F.substring("path", 1, length)) for depth, length in shapes]
    universe = split.select("host", F.substring("path", 1, max(n for _, n in shapes)).alias("path")).distinct()
    universe = stored(universe.select(F.explode(F.array(*keys)).alias("key")).distinct())

    def cascade(chosen: list[Rule]) -> list[Level]:
        return build_cascade(spark.createDataFrame([(r.host + r.path,) for r in chosen], "key string"), universe, key_bits)

    every, allowing = cascade(list(rules)), cascade([r for r in rules if r.verdict == "allow"])
    fitting = [F.when(is_listed(every, k), F.struct(F.length(k).alias("length"), k.alias("rule"))) for k in keys]
    found = F.greatest(*fitting, F.lit(None)).getField("rule") if len(fitting) > 1 else fitting[0].getField("rule")
    verdict = F.when(F.col("rule").isNull(), default).when(is_listed(allowing, F.col("rule")), "allow").otherwise("block")
    return split.withColumn("rule", found).withColumn("verdict", verdict)
