"""Token ids of whole texts by a byte-level BPE vocabulary file.

A byte-level pre-tokenizer never lets a token cross from a visible character
into the white space after it, nor from a letter into a digit or punctuation.
Texts are therefore cut there.  The ids of each distinct word, with the white
space before it, are computed once per worker and remembered, and the ids of
many texts are put together from them in one step.  They are the same as those
of encoding each text in one go.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Bytes of text whose words are looked up together.
AT_ONCE = 1 << 23
#: Longer words, in bytes, are not remembered: they seldom come again.
LONGEST = 64
#: Such a word is one unit for the pre-tokenizer, so the vocabulary's model can take it as it is.
_LETTERS = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

_PART, _LETTER, _WHITE, _SIGN = range(4)
#: What each byte is: part of a longer character, an ASCII letter, ASCII white space or another ASCII character.
_KIND = np.array([_PART if b > 127 else _LETTER if chr(b).isalpha() else _WHITE if b in b" \t\n\v\f\r" else _SIGN
                  for b in range(256)], np.uint8)
#: Whether a word ends between two bytes, by 4 * kind of the first + kind of the second.
_CUT = np.array([right == _WHITE != left or (left, right) == (_LETTER, _SIGN) for left in range(4) for right in range(4)])
#: White space beyond ASCII, as numbers of two and of three bytes: no word ends between it and more white space.
_WIDE_SPACES = [np.array([int.from_bytes(c.encode()) for c in map(chr, [
    0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
    if len(c.encode()) == n], np.uint32) for n in (2, 3)]


def word_bounds(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where words begin in the UTF-8 bytes ``data``, and its end; ``texts`` are the bounds of the texts there."""
    kind = _KIND[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = _CUT[kind[:-1] * 4 + kind[1:]]
    after = np.flatnonzero(begins[1:-1] & (kind[:-1] == _PART)) + 1
    last = data[after - 1] | data[after - 2].astype(np.uint32) << 8
    wide = np.isin(last, _WIDE_SPACES[0]) | np.isin(last | data[after - 3].astype(np.uint32) << 16, _WIDE_SPACES[1])
    begins[after[wide]] = False
    begins[texts] = True
    return np.flatnonzero(begins)


class Encoder:
    """Encodes texts to arrays of ``dtype``, the narrowest unsigned type that holds the vocabulary.

    Strings of special tokens within a text are ordinary text.  About the first
    ``remembered`` distinct words stay in memory: the common ones come early.
    """

    def __init__(self, path: str, remembered: int = 1 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.model = self.tokenizer.model
        # How the vocabulary writes the bytes of a space and of accented letters.
        self.spelling = {i: spell(chr(i))[0][0] for i in [0x20, *range(0xC0, 0x100)]}
        self.remembered = remembered
        self.words: dict[bytes, bytes] = {}

    def _encode(self, word: bytes) -> bytes:
        text = word.decode()
        if _LETTERS.fullmatch(text):
            written = text.replace(" ", self.spelling[0x20]) if text.isascii() else text.translate(self.spelling)
            ids = [token.id for token in self.model.tokenize(written)]
        else:
            ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return array("H" if self.dtype.itemsize == 2 else "I", ids).tobytes()

    def _ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of each of the distinct ``words``, from memory where they are known."""
        ids = list(map(self.words.get, words))
        new = {w: self._encode(w) for w, known in zip(words, ids) if known is None}
        if len(self.words) < self.remembered:
            self.words.update((w, i) for w, i in new.items() if len(w) <= LONGEST)
        return [new[w] if known is None else known for w, known in zip(words, ids)]

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of a string array; none for a null or empty text."""
        texts = texts.fill_null("").cast(pa.large_binary())
        if not len(texts):
            return
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        i = 0
        while i < len(texts):
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + AT_ONCE, "right")) - 1)
            own = bounds[i:j + 1] - bounds[i]
            if own[-1]:
                part = data.slice(int(bounds[i]), int(own[-1]))
                begins = word_bounds(np.frombuffer(part, np.uint8), own)
                words = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(begins) - 1, [None, pa.py_buffer(begins), part]).dictionary_encode()
                ids = pa.array(self._ids(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(words.indices)
                ends = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(begins, own)] // self.dtype.itemsize
                together = np.frombuffer(ids.buffers()[2], self.dtype, int(ends[-1]))
            else:
                ends, together = own, np.empty(0, self.dtype)
            ends = ends.tolist()
            yield from (together[a:b] for a, b in zip(ends, ends[1:]))
            i = j

    def __call__(self, text: str | None) -> np.ndarray:
        """The ids of one text."""
        return next(self.encode_all(pa.array([text], pa.string())))


@cache
def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file, so that later tasks find its words."""
    return Encoder(path)
