"""Spelling variants: words one edit apart, found through sorted permuterm rotations.

Every word gets an end mark, and each of its rotations is written down, which brings every place
of the word to the end of some rotation.  Two words that differ by one replaced character then
have rotations alike but for the last character, and a word that lacks a character has a rotation
that is the beginning of the longer one's.  So all words near each other at one place share a
prefix: rotations are sorted by it and scanned prefix by prefix.  In such a range all words are
near each other, and it holds at most one word for each character of the alphabet and one more,
so a row needs only the range's size and its most frequent words, never a list of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.storage import stored

#: Marks the end of a word inside its rotations; words hold no line feeds.
END = "\n"


def rotations(words: DataFrame) -> DataFrame:
    """(prefix, skipped, once, n, word) for every rotation of ``words`` (word, n).

    ``prefix`` is the whole rotation, or all but its last character, which is then
    ``skipped``.  Where a character repeats, skipping any of its run gives the same shorter
    word; ``once`` is true for the first of a run only.
    """
    return words.selectExpr(
        "word", "n",
        # Place k: after it, the rotation goes on behind the end mark.
        f"""inline(concat(
            transform(sequence(0, length(word)), k -> struct(
                concat(substr(word, k + 1), '{END}', left(word, k)) as prefix, false as skipped, false as once)),
            transform(sequence(0, length(word) - 1), k -> struct(
                concat(substr(word, k + 2), '{END}', left(word, k)) as prefix, true as skipped,
                k = 0 or substr(word, k, 1) != substr(word, k + 1, 1) as once))))""",
    )


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) of every word that has others one edit away: their number and the
    most frequent one (ties: the smallest) as (-n, word)."""
    whole = Window.partitionBy("prefix")
    ranked = whole.orderBy(F.col("own"))
    scanned = rotations(words).withColumn("own", F.struct((-F.col("n")).alias("less"), "word"))
    scanned = scanned.withColumns({
        "place": F.row_number().over(ranked),
        "first": F.first("own").over(ranked),
        "next": F.lead("own").over(ranked),
        "replaced": F.count_if("skipped").over(whole),
        "longer": F.count_if("once").over(whole),
        "shorter": F.count_if(~F.col("skipped")).over(whole),
    })
    others = F.when(F.col("skipped"), F.col("replaced") - 1 + F.when(F.col("once"), F.col("shorter")).otherwise(0)).otherwise(F.col("longer"))
    best = F.when(F.col("place") == 1, F.col("next")).otherwise(F.col("first"))
    found = scanned.select("word", others.alias("others"), best.alias("best")).where("best is not null")
    return found.groupBy("word").agg(F.sum("others").alias("n_near"), F.min("best").alias("best"))


def _ends(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) from each word ends.  Every round
    doubles the steps followed."""
    ends = stored(forms.withColumnRenamed("form", "root"))
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        if ends.join(onward, "root", "left_semi").isEmpty():
            return ends
        ends = stored(ends.join(onward, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")))


def spelling_variants(words: DataFrame, least_length: int = 7, least_n: int = 2, ratio: int = 10) -> DataFrame:
    """One row per distinct word of ``words`` (one row per occurrence, column ``word``) that has
    ``least_length`` characters and ``least_n`` occurrences.

    Columns: word; form, its most frequent near word if that occurs at least ``ratio`` times as
    often (else null; of equal ones the first in code-point order); root, where following forms
    ends (the word itself without one); n, its occurrences; n_near, how many words are near;
    form_n.  Words are near if one inserted, deleted or replaced character separates them.
    Null words and further columns are ignored; no words give no rows.
    """
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = stored(counted.where(F.col("n") >= least_n))
    near = counted.join(near_words(counted), "word", "left")
    is_form = -F.col("best.less") >= ratio * F.col("n")
    near = stored(near.select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    ))
    ends = _ends(near.where("form is not null").select("word", "form"))
    return near.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
