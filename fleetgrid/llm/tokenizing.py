"""Exact, fast encoding of whole texts with public tokenizer files.

Both tokenizer kinds used here split a text into words before they apply any
merge, and no merge crosses a word.  So the ids of a text are the ids of its
words put together, and a word met before needs no second encoding.  Each Python
worker keeps the words it has met in a table of bounded size.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from fleetgrid.llm.word_tables import hold

# White space beyond ASCII; it joins runs of ASCII white space, so such texts are encoded in one piece.
WIDE_SPACE = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
# What makes a text more than words between single spaces and line breaks.
SPACE_RUNS = ("  ", "\n\n", " \n", "\n ", "\t", "\r", "\x0b", "\x0c")
CHUNKS = re.compile(r" ?[^ \t\n\r\x0b\f]+|[ \t\n\r\x0b\f]+(?![^ \t\n\r\x0b\f])|[ \t\n\r\x0b\f]+")
# Words of other texts with the space before them, and line breaks.  Letters end where white space, a digit or a sign follows,
# as they do for the tokenizer; an apostrophe may belong to a contraction, so such words stay whole.
WORDS = re.compile(r"\n| ?(?:[A-Za-zÀ-ÖØ-öø-ɏ]++(?=[ \n!-&(-@\[-`{-~]|\Z)|[^ \n]+)")
MARKS = frozenset(b".,;:!?")


def has_wide_space(text: str) -> bool:
    return not text.isascii() and any(x in text for x in WIDE_SPACE)


def latin(word: str) -> bool:
    """Whether the word is of Latin letters without combining marks, which both tokenizers keep in one piece."""
    return word.isalpha() and max(word) < "ɐ" and "İ" not in word


class Letters(dict):
    """Letter -> the text that stands for its bytes in a byte-level vocabulary."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, letter: str) -> str:
        normal = self.tokenizer.normalizer.normalize_str(letter) if self.tokenizer.normalizer else letter
        self[letter] = "".join(x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))
        return self[letter]


def merged(tokenizer: Tokenizer, letters: Letters, word: str, lead: str = "") -> bytes:
    """Ids of one word of Latin letters, by the vocabulary's merges alone."""
    text = word if word.isascii() else "".join(map(letters.__getitem__, word))
    return b"".join([t.id.to_bytes(4, "little") for t in tokenizer.model.tokenize(lead + text)])


def plain_ids(tokenizer: Tokenizer, text: str) -> bytes:
    """Ids as the tokenizer gives them by itself: a special token written out in the text is one id."""
    tokenizer.encode_special_tokens = False
    try:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    finally:
        tokenizer.encode_special_tokens = True


def special_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


class WordIds(dict):
    """Word -> its ids as little-endian unsigned 32-bit integers; emptied when it holds ``limit`` words.

    ``parts`` may give the ids of a word made of others, which is then not kept itself.
    """

    def __init__(self, encode, limit: int, parts=lambda word: None):
        super().__init__()
        self.encode, self.limit, self.parts = encode, limit, parts

    def __missing__(self, word):
        ids = self.parts(word)
        if ids is not None:
            return ids
        if len(self) >= self.limit:
            self.clear()
        ids = self[word] = self.encode(word)
        return ids


class SpacelessTokenizer:
    """Encoder for tokenizers that drop white space and lower-case letters."""

    def __init__(self, path: str, max_words: int = 400_000):
        self.tokenizer = Tokenizer.from_file(path)
        # Words are ordinary text, also those that are a special token only in lower case.
        self.tokenizer.encode_special_tokens = True
        self.special = special_tokens(self.tokenizer)
        self.letters = Letters(self.tokenizer)
        self.words = WordIds(self._word, max_words, self._parts)

    def _parts(self, word: bytes) -> bytes | None:
        """Ids of a word with a mark after it."""
        if word[-1] in MARKS and latin(word[:-1].decode()):
            return self.words[word[:-1]] + self.words[word[-1:]]

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if latin(text):
            return merged(self.tokenizer, self.letters, text)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers."""
        if any(token in text for token in self.special):
            return plain_ids(self.tokenizer, text)
        return b"".join(map(self.words.__getitem__, text.encode().lower().split()))


class SpacedTokenizer:
    """Encoder for byte-level tokenizers, where a word's ids include the space before it."""

    def __init__(self, path: str, max_words: int = 800_000):
        self.tokenizer = Tokenizer.from_file(path)
        # Words are ordinary text, also those that are a special token only in lower case.
        self.tokenizer.encode_special_tokens = True
        self.special = special_tokens(self.tokenizer)
        self.letters = Letters(self.tokenizer)
        self.space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" ")[0][0]
        self.words = WordIds(self._chunk, max_words)
        self.chunks = WordIds(self._chunk, max_words // 4)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _chunk(self, chunk: str) -> bytes:
        word = chunk.removeprefix(" ")
        if latin(word):
            return merged(self.tokenizer, self.letters, word, self.space if len(word) < len(chunk) else "")
        return self._ids(chunk)

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if any(token in text for token in self.special):
            return plain_ids(self.tokenizer, text)
        if has_wide_space(text):
            return self._ids(text)
        if text[0] in " \n" or text[-1] in " \n" or any(x in text for x in SPACE_RUNS):
            return b"".join(map(self.chunks.__getitem__, CHUNKS.findall(text)))
        return b"".join(map(self.words.__getitem__, WORDS.findall(text)))


@lru_cache(maxsize=4)
def _encoder(kind: type, path: str) -> SpacelessTokenizer | SpacedTokenizer:
    return kind(path)


def spaceless(path: str) -> SpacelessTokenizer:
    """One encoder a worker and file, so that tasks share the words met."""
    encoder = _encoder(SpacelessTokenizer, path)
    hold(encoder.words)
    return encoder


def spaced(path: str) -> SpacedTokenizer:
    """One encoder a worker and file, so that tasks share the words met."""
    encoder = _encoder(SpacedTokenizer, path)
    hold(encoder.words, encoder.chunks)
    return encoder
