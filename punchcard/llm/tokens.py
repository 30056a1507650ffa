"""Token ids of whole text columns from a tokenizer file, encoding each distinct word once.

Many vocabularies drop white space and never join letters with digits or
punctuation. For those a text's ids are its parts' ids in order, so a column is
cut into parts with a few array operations and only parts not seen before go
through the tokenizer. Other vocabularies encode every text as a whole.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from punchcard.llm.words import SPACES, text_buffers, text_chunks

# Distinct parts whose ids a worker remembers; past it, it starts afresh.
REMEMBERED_PARTS = 1_000_000

PROBE = "The cat's hats, don''t we'll I'M 42nd ÉTÉ élève.. (a=b)_c naïve—so x y  é 9%\n\tend\""

ONE_WORD = re.compile("[a-zà-öø-ÿÀ-ÖØ-Þ]+")
# Byte-level vocabularies write a byte as its own Latin-1 character if that is
# visible, and the others, in order, as the characters from 256 on.
_visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _visible)}

_is_space = np.zeros(256, bool)
_is_space[list(SPACES)] = True
_is_letter = np.zeros(256, bool)
_is_letter[65:91] = _is_letter[97:123] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def cut_parts(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Parts of texts stored one after another, A-Z in lower case, and each text's part bounds.

    Parts end at ASCII white space and where an ASCII or Latin-1 letter meets
    other ASCII; an apostrophe stays with what follows it.
    """
    letter = _is_letter[data]
    latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    letter[latin] = letter[latin + 1] = True
    space = _is_space[data]
    known = letter | (data < 128)
    start = np.zeros(len(data) + 1, bool)
    start[1:-1] = (letter[1:] != letter[:-1]) & known[1:] & known[:-1] & (data[:-1] != 39)
    start[1:-1] |= space[:-1]
    start[bounds[:-1]] = True
    solid = ~space
    # A start that falls on white space moves to the next byte that is none.
    owner = np.cumsum(start[:-1], dtype=np.int32)[solid]
    firsts = np.flatnonzero(np.diff(owner, prepend=-1))
    places = np.concatenate([[0], np.cumsum(solid, dtype=np.int32)])[bounds]
    ends = np.append(firsts, len(owner)).astype(np.int32)
    parts = pa.StringArray.from_buffers(len(firsts), pa.py_buffer(ends), pa.py_buffer(_lower[data[solid]]))
    return parts, np.searchsorted(firsts, places)


class TokenIds:
    """Ids by a ``tokenizers`` file, without special tokens added."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()
        self.by_parts = True
        self.by_parts = self.column(pa.array([PROBE]))[0].tolist() == self.whole(PROBE)

    def forget(self) -> None:
        self.parts = pa.array([], pa.string())
        self.ids = np.zeros(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def part(self, text: str) -> list[int]:
        if ONE_WORD.fullmatch(text):
            word = text.lower().encode().decode("latin-1").translate(BYTE_CHARACTERS)
            return [t.id for t in self.tokenizer.model.tokenize(word)]
        return self.whole(text)

    def remember(self, parts: pa.Array) -> None:
        if len(self.parts) + len(parts) > REMEMBERED_PARTS:
            self.forget()
        found = [self.part(p) for p in parts.to_pylist()]
        self.parts = pa.concat_arrays([self.parts, parts])
        self.ids = np.concatenate([self.ids, np.fromiter((i for f in found for i in f), np.uint32)])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum([len(f) for f in found], dtype=np.int64)])

    def column(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text of a column without nulls."""
        special = np.zeros(len(texts), bool)
        for content in self.added:  # their strings inside a text are tokens of their own
            special |= pc.match_substring(texts, content).to_numpy(zero_copy_only=False)
        if not self.by_parts or special.all() or not pc.sum(pc.binary_length(texts)).as_py():
            return [np.array(self.whole(t), np.uint32) for t in texts.to_pylist()]
        offsets, data = text_buffers(texts)
        # Cutting takes many times a chunk's size, looking parts up takes time for all remembered ones:
        # so texts are cut chunk by chunk, and the parts of all chunks are looked up at once.
        coded, cuts = [], []
        for start, end in text_chunks(offsets):
            parts, bounds = cut_parts(data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start])
            coded.append(parts.dictionary_encode())
            cuts.append(bounds)
        distinct = pa.concat_arrays([c.dictionary for c in coded])
        known = pc.index_in(distinct, value_set=self.parts)
        if known.null_count:
            new = distinct.filter(known.is_null()).unique()
            if len(self.parts) + len(new) > REMEMBERED_PARTS:
                self.forget()
                new = distinct.unique()
            self.remember(new)
            known = pc.index_in(distinct, value_set=self.parts)
        places, found = known.to_numpy(), []
        for chunk, bounds in zip(coded, cuts, strict=True):
            part, places = places[chunk.indices.to_numpy()], places[len(chunk.dictionary) :]
            first, count = self.bounds[part], self.bounds[part + 1] - self.bounds[part]
            before = np.concatenate([[0], np.cumsum(count)])
            ids = self.ids[np.arange(before[-1]) + np.repeat(first - before[:-1], count)]
            found += np.split(ids, before[bounds[1:-1]])
        for row in np.flatnonzero(special).tolist():
            found[row] = np.array(self.whole(texts[row].as_py()), np.uint32)
        return found


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The worker's own instance for a file, so that its remembered parts serve later tasks too."""
    return TokenIds(path)
