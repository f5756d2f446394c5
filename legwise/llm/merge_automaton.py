"""Byte-pair encoding and decoding with a tokenization automaton.

The automaton reads token ids. Its state is the token read last, and it has a
path for exactly those id sequences that byte-pair encoding produces. It is
compiled from the merge list, one gadget per merge: the merge of ``a`` and
``b`` into ``c`` closes the arc from ``a`` to ``b`` and adds ``c``, which can
be reached from wherever ``a`` could and continues wherever ``b`` could at
that moment. Gadgets are kept as such, and an arc's state is looked up through
the parts of its two tokens: a gadget counts only while both parts still stood
alone, which its rank tells.

A word is encoded by following open arcs that spell its bytes; at each byte
exactly one arc arrives, so one pass gives the only path. Decoding joins the
byte strings that label the arcs.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from legwise.llm.chunks import REMEMBERED, SPACE, chunks

_WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
_ALWAYS = 1 << 60


def _byte_names() -> dict[str, int]:
    """The visible character that stands for each byte in a vocabulary file:
    printable bytes stand for themselves, the others follow from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class MergeAutomaton:
    """The automaton of one byte-level BPE vocabulary (the ``tokenizers``
    library's JSON format, without normalizer or prefix space)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        names = _byte_names()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: bytes(names[c] for c in token) for token, i in vocab.items()}
        self.labels |= {i: token.encode() for token, i in self.special.items()}
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        self._gadgets: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        self._open: dict[int, bool] = {}
        tokens = {self.labels[i]: i for t, i in vocab.items() if len(t) == 1}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            self._add_gadget(rank, vocab[a], vocab[b], vocab[a + b], tokens)
        self._open.clear()
        self._tokens = tokens
        self._longest = max(map(len, tokens))
        self._known: dict[str, bytes] = {}

    def _add_gadget(self, rank: int, a: int, b: int, merged: int, tokens: dict[bytes, int]) -> None:
        if merged in self._parts:
            raise ValueError(f"two merges make the same token {merged}")
        reached = self._is_open(a, b)
        self._gadgets[a, b] = rank
        if reached:
            self._parts[merged] = (a, b, rank)
            tokens[self.labels[merged]] = merged

    def _is_open(self, a: int, b: int) -> bool:
        """Whether token ``b`` may follow token ``a``."""
        until_a = _ALWAYS
        while True:
            part, until = b, _ALWAYS
            while True:
                rank = self._gadgets.get((a, part), _ALWAYS)
                # Of equal merges the left one comes first: it wins against one
                # inside b, and loses against one inside a.
                if rank < until_a and rank <= until and rank < _ALWAYS:
                    return False
                if part not in self._parts:
                    break
                part, _, until = self._parts[part]
            if a not in self._parts:
                return True
            _, a, until_a = self._parts[a]

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one word: the only path of open arcs that spells it.

        Long tokens are tried first. No two paths arrive at the same byte, so
        a byte from which the end can't be reached is never tried again.
        """
        size, longest, find, passes = len(word), self._longest, self._tokens.get, self._open.get
        ids: list[int] = []
        starts: list[int] = []
        closed: set[int] = set()
        start, last = 0, size if size < longest else longest
        while start < size:
            for end in range(last, start, -1):
                token = find(word[start:end])
                if token is None or end in closed:
                    continue
                if not ids:
                    break
                arc = state << 32 | token
                is_open = passes(arc)
                if is_open is None:
                    is_open = self._open[arc] = self._is_open(state, token)
                if is_open:
                    break
            else:
                closed.add(start)
                ids.pop()
                state = ids[-1] if ids else -1
                start, last = starts.pop(), start - 1
                continue
            ids.append(token)
            starts.append(start)
            state, start = token, end
            last = end + longest if end + longest < size else size
        return ids

    def _encode_chunk(self, chunk: str) -> bytes:
        words = [chunk] if chunk[1:].isalpha() and (chunk[0] == " " or chunk[0].isalpha()) else _WORD.findall(chunk)
        found = self._known[chunk] = array("i", [i for w in words for i in self.encode_word(w.encode())]).tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text. Those of each chunk are remembered as bytes, which
        take little memory and join fast."""
        for remembered in (self._known, self._open):
            if len(remembered) > REMEMBERED:
                remembered.clear()
        known, found = self._known, []
        for part in self._split_special.split(text) if self._split_special else [text]:
            if part in self.special:
                found.append(array("i", [self.special[part]]).tobytes())
            else:
                found += [known.get(c) or self._encode_chunk(c) for c in chunks(part)]
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def automaton(definition: str) -> MergeAutomaton:
    """The automaton of a vocabulary, compiled once per Python process."""
    return MergeAutomaton(definition)


def encoded(text: Column, definition: str) -> Column:
    """The token ids of each whole text; none for null or an empty text.

    ``definition`` is the content of the vocabulary file, so executors need no
    access to the file itself.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        model = automaton(definition)
        ends, found = [0], []
        for text in texts:
            found.append(model.encode(text.as_py() or ""))
            ends.append(ends[-1] + len(found[-1]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found or [np.empty(0, np.int32)])))

    return encode(text)


def decoded(ids: Column, definition: str) -> Column:
    """The text of each id sequence; empty for null or no ids. Ids that don't
    form whole characters give U+FFFD there; unknown ids are an error."""

    @F.arrow_udf("string")
    def decode(sequences: pa.Array) -> pa.Array:
        model = automaton(definition)
        return pa.array([model.decode(s.values.to_numpy().tolist() if s.is_valid else []) for s in sequences], pa.string())

    return decode(ids)
