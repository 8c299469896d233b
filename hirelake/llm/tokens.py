"""Token ids of whole texts, by the `tokenizers` library, a cached word at a time."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts encoded at once; larger chunks repeat fewer words but hold about ten times their size.
CHUNK_BYTES = 1 << 21
_MAX_CACHED_CHARS = 40
# Entries kept per worker, about 200 bytes each; dropping them costs time only.
_MAX_CACHE = 1_500_000
_MAX_THRIFTY_CACHE = 500_000
# Slots that tell words met before from new ones, a byte each; two words in one slot cost an entry only.
_SLOTS = 1 << 23
# Up to here, Python puts characters in lower case as the tokenizers do, and no two of them combine.
_LAST_PLAIN = "\u012f"

_encoders: dict[tuple[str, bool], TextEncoder] = {}


def encoder(path: str, thrifty: bool = False) -> TextEncoder:
    """The encoder of a tokenizer file, kept for later tasks of the same Python worker."""
    if (path, thrifty) not in _encoders:
        _encoders[path, thrifty] = TextEncoder(path, thrifty)
    return _encoders[path, thrifty]


def _byte_characters() -> dict[int, str]:
    """The printable character by which byte-level tokenizers write each byte:
    visible Latin-1 characters stand for themselves, the others follow from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {**{b: chr(b) for b in visible}, **{b: chr(256 + i) for i, b in enumerate(others)}}


def _plain(word: str) -> bool:
    """Whether putting the word in lower case is all that normalising does to it."""
    return word.isascii() or max(word) <= _LAST_PLAIN


class TextEncoder(dict):
    """Encodes texts exactly as the tokenizer does, but each cached word once.

    Both byte-level and word-end tokenizers treat the words of a text
    independently when single spaces or line ends separate them.  The mapping
    holds the ids of words already seen as unsigned 32-bit integers in the
    machine's (little-endian) byte order.  Where the tokenizer keeps white
    space, a word stands for itself with the space before it, or with the line
    end that it begins with, and a text with other white space around a word
    is encoded whole, as is one that spells out an added token.

    A `thrifty` encoder holds fewer words, and only those met repeatedly: it
    takes less memory and more time.
    """

    def __init__(self, path: str, thrifty: bool = False):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # tokens such as <|endoftext|> are found in a text before its words are
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = "|".join(re.escape(token.content) for token in added)
        self.any_case = any(token.normalized for token in added)
        self.model = self.tokenizer.model
        self.table = _byte_characters()
        # tokenizers that keep white space attach the space before a word to it
        self.space = " " if self._whole(" ") else ""
        self.line_end = self._whole("\n")
        self.marks = {m: self._letters(m) for m in ".,"}
        self.most = _MAX_THRIFTY_CACHE if thrifty else _MAX_CACHE
        self.met = bytearray(_SLOTS) if thrifty else None

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _is_run(self, word: str) -> bool:
        """Whether the word is letters only, also once normalised: some become a letter and a mark."""
        if not word.isalpha():
            return False
        return bool(self.space) or _plain(word) or self.tokenizer.normalizer.normalize_str(word).isalpha()

    def _letters(self, word: str) -> bytes:
        """Ids of one run of letters (with its space), or of one mark, straight from the model."""
        if not self.space:
            word = word.lower() if _plain(word) else self.tokenizer.normalizer.normalize_str(word)
        mapped = word.encode().decode("latin-1").translate(self.table)
        return array("I", [t.id for t in self.model.tokenize(mapped)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if self._is_run(word):
            ids = self._letters(self.space + word)
        elif word[-1:] in self.marks and self._is_run(word[:-1]):
            ids = self[word[:-1]] + self.marks[word[-1]]
        elif self.space and word[:1] == "\n":
            ids = self.line_end + (self._letters(word[1:]) if word[1:].isalpha() else self._whole(word[1:]))
        else:
            ids = self._whole(self.space + word)
        if len(word) <= _MAX_CACHED_CHARS:
            slot = hash(word) % _SLOTS
            if self.met is None or self.met[slot]:  # most words never come back
                self[word] = ids
            else:
                self.met[slot] = 1
        return ids

    def _crowded(self, word: str) -> bool:
        """Whether white space touches the separator before or after this word."""
        bare = word[1:] if word[:1] == "\n" else word
        return not bare or bare[0].isspace() or bare[-1].isspace()

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """Per text all its ids as little-endian unsigned 32-bit integers; none for null."""
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype="i8")
        first = 0
        while first < len(texts):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, side="right")))
            yield from self._encode_chunk(texts[first:last].cast(pa.large_string()).fill_null(""))
            pa.default_memory_pool().release_unused()  # else the worker holds it through later stages
            first = last

    def _encode_chunk(self, texts: pa.Array) -> Iterator[bytes]:
        spaced = pc.replace_substring(texts, "\n", self.space + "\n" if self.space else " ")
        if self.space:  # the first word has no space before it, like one after a line end
            line_end, nothing = pa.scalar("\n", spaced.type), pa.scalar("", spaced.type)
            spaced = pc.binary_join_element_wise(line_end, spaced, nothing)
        split = pc.split_pattern(spaced, " ")
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        places = coded.indices.to_numpy()
        words = coded.dictionary.to_numpy(zero_copy_only=False)
        if len(self) > self.most:  # the words of any chunk include most of the frequent ones
            known = {w: self[w] for w in words if w in self}
            self.clear()
            self.update(known)
            self.met = self.met and bytearray(_SLOTS)
        found = [self[w] if w else b"" for w in words]
        sizes = np.fromiter(map(len, found), "i8", len(found)) // 4
        table = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype("i4"), np.frombuffer(b"".join(found), "<u4"))
        ids = table.take(coded.indices).flatten().to_numpy()
        at = np.append(0, np.cumsum(sizes[places]))[bounds]
        spelled = np.zeros(len(texts), bool)
        if self.added:
            spelled = pc.match_substring_regex(texts, self.added, ignore_case=self.any_case).to_numpy(zero_copy_only=False)
        if not self.space:
            for i, (a, b) in enumerate(zip(at, at[1:], strict=False)):
                yield self._whole(texts[i].as_py()) if spelled[i] else ids[a:b].tobytes()
            return
        crowded = np.append(0, np.cumsum(np.fromiter(map(self._crowded, words), bool, len(words))[places]))[bounds]
        skip = len(self.line_end) // 4
        for i, (a, b) in enumerate(zip(at, at[1:], strict=False)):
            yield self._whole(texts[i].as_py()) if spelled[i] or crowded[i] < crowded[i + 1] else ids[a + skip : b].tobytes()
