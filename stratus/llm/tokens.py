"""Token ids of whole texts, by a byte-level BPE vocabulary."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from stratus.llm.hashing import hashed_words

#: How byte-level BPE splits a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Non-ASCII white space before ASCII white space: the two split together.
_MIXED_SPACE = re.compile(
    rb"(?:\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)[\t-\r ]"
)
#: Encoded words remembered by one Python worker, and their longest length in bytes.
REMEMBERED, WORD_BYTES = 400_000, 40


def merge_ranks(vocabulary: str) -> dict[bytes, int]:
    """The ids of a tokenizer file's entries by their bytes.

    The file writes a byte as a printable character: itself where it is one, else the next
    free character from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    entries = Tokenizer.from_file(vocabulary).get_vocab(with_added_tokens=False)
    return {bytes(map(byte.__getitem__, entry)): i for entry, i in entries.items() if all(c in byte for c in entry)}


class WordEncoder:
    """Encodes texts word by word and remembers words.

    A piece of byte-level BPE never runs from the end of a word into the white space after
    it, so a text's ids are those of its words, each with the white space before it.  Where
    white space of both kinds meets, the text is encoded whole.  Strings of special tokens
    are ordinary text.
    """

    def __init__(self, vocabulary: str):
        self.merges = tiktoken.Encoding("words", pat_str=PIECES, mergeable_ranks=merge_ranks(vocabulary), special_tokens={})
        self.known: dict[int, bytes] = {}

    def _new(self, key: int, word: bytes) -> bytes:
        ids = array("I", self.merges.encode_ordinary(word.decode())).tobytes()
        if len(self.known) < REMEMBERED and len(word) <= WORD_BYTES:
            self.known[key] = ids
        return ids

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Encode all ``texts``, some at a time: the first one's index, the place where each
        one's ids begin (and the last one's end), and the ids."""
        for words in hashed_words(texts):
            data, cuts = words.data.tobytes(), words.cuts
            ends = np.sort(np.concatenate([words.ends, cuts]), kind="stable")
            ends = ends[np.diff(ends, prepend=-1) > 0]
            for mixed in {int(np.searchsorted(cuts, m.start(), "right")) for m in _MIXED_SPACE.finditer(data)}:
                ends = ends[(ends <= cuts[mixed - 1]) | (ends >= cuts[mixed])]
            starts, ends = ends[:-1], ends[1:]
            keys, where, which = np.unique(words.span_hashes(starts, ends), return_index=True, return_inverse=True)
            known, new = self.known.get, self._new
            spans = zip(keys.tolist(), starts[where].tolist(), ends[where].tolist())
            pieces = [known(k) or new(k, data[a:b]) for k, a, b in spans]
            sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
            pool = np.frombuffer(b"".join(pieces), "<u4")
            counts = sizes[which]
            places = np.concatenate([[0], np.cumsum(counts)])
            shift = (np.cumsum(sizes) - sizes)[which] - places[:-1]
            ids = pool[np.repeat(shift, counts) + np.arange(places[-1])]
            yield words.first, places[np.searchsorted(ends, cuts, "left") + (cuts > 0)] if len(ends) else 0 * cuts, ids


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> WordEncoder:
    """One encoder for each Python worker."""
    return WordEncoder(vocabulary)
