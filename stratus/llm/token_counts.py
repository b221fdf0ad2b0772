"""Token counts of whole texts, by a tokenizer compiled to finite-state transducers.

The tokenizer is a word-level byte-pair encoding: texts are composed, lower-cased and split
into runs of letters, single digits, runs of other signs and English contractions; merges then
join the bytes of each piece, the last of which carries an end-of-word mark.  Two machines do
this:

* The *splitter* reads characters and marks where pieces begin.  It has few states, so each
  character is a map from states to states, all maps are known in advance, and so are their
  products.  A text is cut into chunks, the chunks' maps are composed by a parallel prefix scan,
  and every chunk then knows the state it starts in.
* The *merger* reads the bytes of a piece.  Every transition carries the number of tokens it
  settles, so the sum along a piece is its token count and no token is ever written.  Its states
  are made when a piece first needs them.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, normalizers

from stratus.llm.hashing import SLICE_BYTES, mix, span_hashes, text_buffers, text_slices

#: Kinds of characters that the splitter tells apart.  Letters that may follow an apostrophe in
#: a contraction ('s 't 'm 'd, 're 've, 'll) have kinds of their own.
SPACE, LETTER, DIGIT, OTHER, APOSTROPHE, S_T_M_D, R_V, E, L, SPECIAL = range(10)
#: States of the splitter: nothing open; inside letters; inside other signs; after an apostrophe
#: that opened a piece; after such an apostrophe and r or v; the same and l.
FRESH, WORD, SIGNS, QUOTE, QUOTE_R, QUOTE_L = range(6)
#: What a transition marks: a piece begins here, or began one character ago.
HERE, BEFORE = 1, 2
#: The character that stands for a special token; no text can hold it.
MARK = 0x110000
#: Characters in one chunk of the prefix scan.
CHUNK = 128
#: Pieces and merger states remembered by one Python worker; beyond that it starts anew.
PIECES, STATES = 1_500_000, 1_000_000


def _step(state: int, kind: int) -> tuple[int, int]:
    """The splitter's next state and its marks."""
    if state == QUOTE and kind == S_T_M_D or state == QUOTE_R and kind == E or state == QUOTE_L and kind == L:
        return FRESH, 0
    if state == QUOTE and kind in (R_V, L):
        return (QUOTE_R if kind == R_V else QUOTE_L), 0
    late = BEFORE if state in (QUOTE_R, QUOTE_L) else 0
    inside = {QUOTE: SIGNS, QUOTE_R: WORD, QUOTE_L: WORD}.get(state, state)
    if kind == SPACE:
        return FRESH, late
    if kind in (DIGIT, SPECIAL):
        return FRESH, late | HERE
    if kind in (OTHER, APOSTROPHE):
        opens = QUOTE if kind == APOSTROPHE else SIGNS
        return (SIGNS, late) if inside == SIGNS else (opens, late | HERE)
    return (WORD, late) if inside == WORD else (WORD, late | HERE)


def _compiled_splitter() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All maps from states to states that texts can cause (the first ten are those of the
    kinds), the products of each two of them, and the marks by state and kind."""
    steps = [[_step(state, kind) for state in range(6)] for kind in range(10)]
    maps = [tuple(to for to, _ in row) for row in steps]
    known = {m: k for k, m in reversed(list(enumerate(maps)))}
    products = []
    for first in maps:  # grows while new products appear
        row = []
        for kind in range(10):
            product = tuple(maps[kind][s] for s in first)
            if product not in known:
                known[product] = len(maps)
                maps.append(product)
            row.append(known[product])
        products.append(row)
    table = np.array([[known[tuple(b[s] for s in a)] for b in maps] for a in maps], np.uint8)
    return np.array(maps, np.uint8), table, np.array([[m for _, m in row] for row in steps], np.uint8).T.copy()


MAPS, PRODUCTS, MARKS = _compiled_splitter()


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each character; the last character must be a space."""
    chunks = -(-len(kinds) // CHUNK)
    padded = np.zeros(chunks * CHUNK, np.uint8)
    padded[: len(kinds)] = kinds
    padded = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T)
    done = padded.copy()  # the map of each chunk's characters up to here
    for k in range(1, CHUNK):
        done[k] = PRODUCTS[done[k - 1], padded[k]]
    total, reach = done[-1].copy(), 1
    while reach < chunks:  # after each round a total covers twice as many chunks
        total[reach:] = PRODUCTS[total[:-reach], total[reach:]]
        reach *= 2
    state = np.empty_like(done)
    state[0] = FRESH
    state[0, 1:] = MAPS[total[:-1], FRESH]
    state[1:] = MAPS[done[:-1], state[0]]
    marks = MARKS[state, padded].T.reshape(-1)[: len(kinds)]
    starts = (marks & HERE) > 0
    starts[:-1] |= (marks[1:] & BEFORE) > 0
    return starts


@dataclass
class Alphabet:
    """Every character's kind and lower case, as the tokenizer library has them.

    ``whole`` marks characters that may change with their neighbours or turn into several;
    texts that hold one are normalised by the library itself.
    """

    vocabulary: str
    special: tuple[str, ...]
    edges: np.ndarray
    edge_kinds: np.ndarray
    changed: np.ndarray
    changed_to: np.ndarray

    WHOLE = 0x80

    @cached_property
    def kinds(self) -> np.ndarray:
        return np.repeat(self.edge_kinds, np.diff(self.edges, append=MARK + 1))

    @cached_property
    def lower(self) -> np.ndarray:
        lower = np.arange(MARK + 1, dtype="<u4")
        lower[self.changed] = self.changed_to
        return lower

    @cached_property
    def normalizer(self):
        return Tokenizer.from_file(self.vocabulary).normalizer

    @cached_property
    def special_strings(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.special)) or r"(?!)")

    def normalised(self, text: str) -> np.ndarray:
        """Characters of a text after normalisation, with a mark for each special token."""
        parts = [_characters(self.normalizer.normalize_str(part)) for part in self.special_strings.split(text)]
        return np.concatenate([x for part in parts for x in (part, np.full(1, MARK, "<u4"))][:-1])


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def read_alphabet(vocabulary: str) -> Alphabet:
    """Ask the library for the kind and the lower case of every character there is."""
    tokenizer = Tokenizer.from_file(vocabulary)
    valid = np.r_[0:0xD800, 0xE000:MARK].astype("<u4")
    every = valid.tobytes().decode("utf-32-le")
    kinds = np.full(MARK + 1, OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+")):
        rest = _characters(normalizers.Replace(Regex(pattern), "").normalize_str(every))
        kinds[np.setdiff1d(valid, rest, assume_unique=True)] = kind
    for kind, signs in ((APOSTROPHE, "'"), (S_T_M_D, "stmd"), (R_V, "rv"), (E, "e"), (L, "l")):
        kinds[[ord(c) for c in signs]] = kind
    kinds[MARK] = SPECIAL
    black = valid[kinds[valid] != SPACE]
    alone = tokenizer.normalizer.normalize_str("\n".join(black.tobytes().decode("utf-32-le"))).split(" ")
    single = np.array([len(c) == 1 for c in alone])
    lower = np.arange(MARK + 1, dtype="<u4")
    lower[black[single]] = _characters("".join(c for c in alone if len(c) == 1))
    whole = np.zeros(MARK + 1, bool)
    whole[black[~single]] = True
    composing = {int(d.split()[1], 16) for d in map(unicodedata.decomposition, every) if " " in d and d[0] != "<"}
    whole[[*composing, *range(0x1161, 0x1176), *range(0x11A8, 0x11C3)]] = True
    whole[[ord(c) for c in every if unicodedata.combining(c) or unicodedata.category(c) == "Cn"]] = True
    kinds = np.where(whole, kinds | Alphabet.WHOLE, kinds)
    edges = np.flatnonzero(np.diff(kinds, prepend=255))
    changed = np.flatnonzero(lower != np.arange(MARK + 1))
    special = tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())
    return Alphabet(vocabulary, special, edges, kinds[edges], changed, lower[changed])


class Merger:
    """Counts the tokens of a piece from its bytes.

    Merging leaves two tokens side by side exactly if no merge joins their edges while both
    grow.  A piece so has one reading as tokens that may all stand side by side, and each of
    its beginnings ends in one certain token.  A state is the set of readings still open: the
    token before, the place in the tree of tokens since, and how many tokens the reading is
    ahead of the one furthest behind.
    """

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.ids: dict[str, int] = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(self.ids[a], self.ids[b]): k for k, (a, b) in enumerate(pairs)}
        self.parts = {self.ids[a + b]: (self.ids[a], self.ids[b]) for a, b in pairs}
        self.end = model["end_of_word_suffix"]
        self.beside: dict[tuple[int, int], bool] = {}
        self.edges: tuple[dict, dict] = {}, {}
        byte = _byte_of_sign()
        # The tree: children by (node, byte), and the token each node spells inside and at the end of a piece.
        self.children: dict[int, int] = {}
        self.inner, self.last = [None], [None]
        for token, number in self.ids.items():
            signs, ends = (token[: -len(self.end)], True) if token.endswith(self.end) else (token, False)
            if number in self.parts and not self._undisturbed(*self.parts[number]):
                continue  # merging never makes this token
            node = 0
            for sign in signs:
                node = self.children.setdefault(node << 8 | byte[sign], len(self.inner))
                if node == len(self.inner):
                    self.inner.append(None)
                    self.last.append(None)
            (self.last if ends else self.inner)[node] = number
        self._start_anew()

    def _start_anew(self) -> None:
        self.states: dict[tuple[int, ...], int] = {}
        self.readings: list[tuple[int, ...]] = []
        self.steps: dict[int, int] = {}
        self.ends: dict[int, int] = {}
        self._state([(-1, 0, 0)])

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens at one edge of ``token`` as it grows, each with the merge that ends it."""
        grown = self.edges[side].get(token)
        if grown is None:
            grown = [(token, float("inf"))]
            while grown[-1][0] in self.parts:
                parts = self.parts[grown[-1][0]]
                grown.append((parts[side], self.rank[parts]))
            self.edges[side][token] = grown
        return grown

    def _undisturbed(self, left: int, right: int) -> bool:
        """Whether both tokens grow whole next to each other, before any merge joins them."""
        lefts, rights = self._edge(left, 1), self._edge(right, 0)
        x, y = len(lefts) - 1, len(rights) - 1
        while x or y:
            (a, a_ends), (b, b_ends) = lefts[x], rights[y]
            joins = self.rank.get((a, b), float("inf"))
            if joins < a_ends and joins <= b_ends:  # of equal merges the left one comes first
                return False
            if a_ends <= b_ends:
                x -= 1
            else:
                y -= 1
        return True

    def _may_follow(self, left: int, right: int) -> bool:
        if left < 0:
            return True
        known = self.beside.get((left, right))
        if known is None:
            known = (left, right) not in self.rank and self._undisturbed(left, right)
            self.beside[left, right] = known
        return known

    def _state(self, readings: list[tuple[int, int, int]]) -> int:
        """The number of a state; readings come in the order of their last token's start."""
        key = tuple([x for reading in readings for x in reading])
        number = self.states.setdefault(key, len(self.readings))
        if number == len(self.readings):
            self.readings.append(key)
        return number

    def _open(self, state: int) -> Iterator[tuple[int, int, int]]:
        flat = self.readings[state]
        return zip(flat[::3], flat[1::3], flat[2::3])

    def _new_step(self, state: int, byte: int) -> int:
        """The state after one more byte inside the piece, and (last 16 bits) the tokens that
        settles."""
        still, fresh = [], []
        for before, node, ahead in self._open(state):
            node = self.children.get(node << 8 | byte)
            if node is not None:
                still.append((before, node, ahead))
                token = self.inner[node]
                if token is not None and self._may_follow(before, token):
                    fresh.append((token, 0, ahead + 1))
        settled = min(ahead for _, _, ahead in still + fresh)
        return self._state([(b, n, a - settled) for b, n, a in still + fresh]) << 16 | settled

    def _new_end(self, state: int, byte: int) -> int:
        """The tokens that the last byte of the piece settles."""
        for before, node, ahead in self._open(state):
            node = self.children.get(node << 8 | byte)
            token = None if node is None else self.last[node]
            if token is not None and self._may_follow(before, token):
                return ahead + 1
        raise ValueError("the vocabulary lacks a byte")

    def count(self, piece: bytes) -> int:
        if len(self.readings) > STATES:
            self._start_anew()
        state, tokens = 0, 0
        for byte in piece[:-1]:
            key = state << 8 | byte
            step = self.steps.get(key)
            if step is None:
                step = self.steps[key] = self._new_step(state, byte)
            state = step >> 16
            tokens += step & 0xFFFF
        key = state << 8 | piece[-1]
        end = self.ends.get(key)
        if end is None:
            end = self.ends[key] = self._new_end(state, piece[-1])
        return tokens + end


def _byte_of_sign() -> dict[str, int]:
    """Vocabulary files write a byte as a printable character: itself where it is one, else the
    next free character from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenCounter:
    """Counts the tokens of texts; remembers pieces by a hash of their characters."""

    def __init__(self, alphabet: Alphabet):
        self.alphabet = alphabet
        self.merger = Merger(alphabet.vocabulary)
        self.known: dict[int, int] = {}

    def _new(self, key: int, piece: np.ndarray) -> int:
        tokens = 1 if piece[0] == MARK else self.merger.count(piece.tobytes().decode("utf-32-le").encode())
        if len(self.known) >= PIECES:
            self.known.clear()
        self.known[key] = tokens
        return tokens

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text.  Texts are read some at a time, and long ones in parts that end
        at white space, where no piece and no character goes on."""
        offsets, data = text_buffers(texts)
        totals = np.zeros(len(texts), np.int64)
        for first, last in text_slices(offsets):
            part = data[offsets[first] : offsets[last]]
            if len(part) <= SLICE_BYTES:
                totals[first:last] = self._slice(part, offsets[first : last + 1] - offsets[first])
            else:
                totals[first] = sum(int(self._slice(p, np.array([0, len(p)]))[0]) for p in _parts(part))
        return totals

    def _slice(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Tokens between each two ``cuts`` of UTF-8 ``data``."""
        raw = data.tobytes()
        characters = _characters(raw.decode())
        bounds = cuts if len(characters) == len(data) else np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[cuts]
        kinds = self.alphabet.kinds[characters]
        # Texts to normalise by the library: those with characters that interact, and with special tokens.
        odd = set((np.searchsorted(bounds, np.flatnonzero(kinds & Alphabet.WHOLE), "right") - 1).tolist())
        if b"<" in raw:
            special = re.compile(self.alphabet.special_strings.pattern.encode())
            odd.update(int(np.searchsorted(cuts, m.start(), "right")) - 1 for m in special.finditer(raw))
        parts, done = [], 0
        for k in sorted(odd):
            new = self.alphabet.normalised(raw[cuts[k] : cuts[k + 1]].decode())
            parts += [characters[done : bounds[k]], new]
            done = bounds[k + 1]
        if odd:
            sizes = np.diff(bounds)
            sizes[sorted(odd)] = [len(p) for p in parts[1::2]]
            characters, bounds = np.concatenate([*parts, characters[done:]]), np.concatenate([[0], np.cumsum(sizes)])
        # A space after every text, so that none runs into the next.
        characters = np.insert(self.alphabet.lower[characters], bounds[1:], 0x20)
        bounds = bounds + np.arange(len(bounds))
        kinds = self.alphabet.kinds[characters] & ~np.uint8(Alphabet.WHOLE)
        begins = piece_starts(kinds)
        edges = np.flatnonzero(begins | (kinds == SPACE))
        is_start = begins[edges]
        starts, ends = edges[is_start], edges[1:][is_start[:-1]]
        keys, where, which = np.unique(
            span_hashes(mix(characters.astype(np.uint64) + np.uint64(1)), starts, ends), return_index=True, return_inverse=True
        )
        known, new = self.known.get, self._new
        spans = zip(keys.tolist(), starts[where].tolist(), ends[where].tolist())
        tokens = np.fromiter((known(k) or new(k, characters[a:b]) for k, a, b in spans), np.int64, len(keys))
        totals = np.concatenate([[0], np.cumsum(tokens[which])])
        return np.diff(totals[np.searchsorted(starts, bounds)])


def _parts(data: np.ndarray) -> Iterator[np.ndarray]:
    """A long text in parts of about SLICE_BYTES that end before ASCII white space."""
    spaces = np.flatnonzero((data == 0x20) | (data == 0x0A))
    start = 0
    while start < len(data):
        k = np.searchsorted(spaces, start + SLICE_BYTES)
        end = int(spaces[k]) if k < len(spaces) else len(data)
        yield data[start:end]
        start = end


#: The counter of this Python worker, by its vocabulary.
_counters: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes (UTF-8), n_tokens and
    over_limit (more than ``limit`` tokens).

    ``vocabulary`` is the path, on every machine, of a tokenizer file of the kind described
    above.  Counts are those of the tokenizer library for whole texts without added tokens;
    strings of special tokens in a text count as one token.  Null and empty texts have no
    tokens; repeated rows and rows without doc_id are counted like others; further columns are
    ignored.
    """
    alphabet = read_alphabet(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _counters:
            _counters.clear()
            _counters[vocabulary] = TokenCounter(alphabet)
        for batch in batches:
            texts = batch.column("text")
            sizes, tokens = np.diff(text_buffers(texts)[0]), _counters[vocabulary].counts(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (sizes, tokens, tokens > limit))], ["doc_id", "n_bytes", "n_tokens", "over_limit"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
