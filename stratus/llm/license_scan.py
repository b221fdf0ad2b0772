"""Licence notices found by matching marked-up templates.

A template is a licence's wording with markup: ``[words]`` may be absent, ``{n}`` stands for up
to n words of any kind (names, years), ``#`` for a version number or none, and ``|`` separates
other wordings of the notice.  Each wording is compiled once into an automaton over words.  A text matches where all other wording stands
exactly, word for word; case, punctuation and white space do not count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stratus.llm.hashing import text_buffers

#: Wording whose places are counted and reported, by label.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

_BSD_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met [1] redistributions of source code must retain the above copyright notice this list of "
    "conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright notice this "
    "list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution "
)
_BSD_DISCLAIMER = (
    "this software is provided by {12} as is and any express or implied warranties including but not limited to the implied "
    "warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be liable for any "
    "direct indirect incidental special exemplary or consequential damages including but not limited to procurement of "
    "substitute goods or services loss of use data or profits or business interruption however caused and on any theory of "
    "liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use "
    "of this software even if advised of the possibility of such damage"
)

#: Conditions in the names of Creative Commons licences, by label.
_CREATIVE_COMMONS = {
    "cc-by": "attribution",
    "cc-by-nc": "attribution noncommercial",
    "cc-by-nc-nd": "attribution noncommercial noderivatives",
    "cc-by-nc-sa": "attribution noncommercial sharealike",
    "cc-by-nd": "attribution noderivatives",
    "cc-by-sa": "attribution sharealike",
}
_GPL = "gnu general public license [as published by the free software foundation] [either]"

#: Notices recognised beyond the phrases, by label.
TEMPLATES = {
    "apache-2": "licensed under the apache license [version] 2 [0] [the license]",
    "bsd-2": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "bsd-3": _BSD_CONDITIONS + "[3] neither the name of {12} nor the names of {8} contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission " + _BSD_DISCLAIMER,
    "gpl-2": f"{_GPL} version 2 | {_GPL} v2",
    "gpl-3": f"{_GPL} version 3 | {_GPL} v3",
    "isc": "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies the software is provided "
    "as is and {8} disclaims all warranties with regard to this software including all implied warranties of merchantability "
    "and fitness in no event shall {8} be liable for any special direct indirect or consequential damages or any damages "
    "whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious action "
    "arising out of or in connection with the use or performance of this software",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of {8} to deal in the software without "
    "restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
    "copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions "
    "the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or "
    "substantial portions of the software the software is provided as is without warranty of any kind express or implied "
    "including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no "
    "event shall {8} be liable for any claim damages or other liability whether in an action of contract tort or otherwise "
    "arising from out of or in connection with the software or the use or other dealings in the software",
    "mpl-2": "subject to the terms of the mozilla public license [v] [version] 2 0",
    # A name ends with its version or the word license, so a longer name never counts as a shorter one.
    **{
        label: " | ".join(f"licensed under [a] [the] creative commons {name} {end}" for end in ("# [international] license", "3 0", "4 0"))
        for label, name in _CREATIVE_COMMONS.items()
    },
}

#: Bytes of text after folding: a-z, 0-9 and non-ASCII stay, A-Z fold, all others separate words.
_FOLD = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


@dataclass(frozen=True)
class Template:
    label: str
    #: Longest mandatory word: a text without it cannot match.
    rare: bytes
    automaton: re.Pattern
    mandatory: int


def compile_template(label: str, markup: str) -> Template:
    """Compile ``markup`` into an automaton over folded text; it must begin with a
    mandatory word."""
    parts = re.findall(r"\[[^]]+\]|\{\d+\}|[^\s\[\]{}]+", markup)
    if not parts or parts[0][0] in "[{":
        raise ValueError(f"a template begins with a mandatory word: {markup!r}")
    # A word's leading blanks belong to it, so absent regions leave no blanks to account for.
    pattern = re.escape(parts[0])
    for part in parts[1:]:
        if part[0] == "{":
            pattern += "(?: +[^ ]+){0,%s}?" % part[1:-1]
        elif part == "#":
            pattern += "(?: +v?[0-9]+){0,2}"
        elif part[0] == "[":
            pattern += "(?:%s)?" % "".join(" +" + re.escape(w) for w in part[1:-1].split())
        else:
            pattern += " +" + re.escape(part)
        pattern += "(?![^ ])"
    words = [p for p in parts if p[0] not in "[{#"]
    return Template(label, max(words, key=len).encode(), re.compile((pattern + "(?![^ ])").encode()), len(words))


def places(template: Template, folded: bytes) -> list[tuple[int, int]]:
    """Byte spans of every place where the template matches, overlapping ones included."""
    found, at = [], 0
    while template.rare in folded and (m := template.automaton.search(folded, at)):
        if m.start() == 0 or folded[m.start() - 1] == 0x20:
            found.append(m.span())
        at = m.start() + 1
    return found


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_words; n_base, first_word and
    last_word (places of ``phrases`` and their smallest and largest start, counted in
    words from 0; null without any); base_labels and labels (sorted, comma-joined; the
    latter with the templates' too); score, the largest share of mandatory words in a
    matched notice (1: nothing but mandatory wording, 0: no notice).

    A null text counts as empty: no words, no labels, score 0.  Other columns are ignored.
    """
    base = [compile_template(k, v) for k, v in phrases.items()]
    marked = [compile_template(k, wording) for k, v in templates.items() for wording in v.split("|")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_buffers(batch.column("text"))
            rows = []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                folded = data[a:b].tobytes().translate(_FOLD)
                black = np.frombuffer(folded, np.uint8) != 0x20
                starts = np.flatnonzero(black & ~np.concatenate([[False], black[:-1]])) if b > a else np.zeros(0, np.int64)
                hits = [(t, span) for t in base for span in places(t, folded)]
                more = [(t, span) for t in marked for span in places(t, folded)]
                at = np.searchsorted(starts, [s for _, (s, _) in hits]).tolist()
                score = max((min(1.0, t.mandatory / len(folded[s:e].split())) for t, (s, e) in hits + more), default=0.0)
                labels = {t.label for t, _ in hits}
                rows.append((len(starts), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels)),
                             ",".join(sorted(labels | {t.label for t, _ in more})), score))
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )
