"""Token ids of whole texts from ids of their words.

Byte-pair merges never cross the places where a tokenizer splits a text, so a
text's ids are its words' ids joined together, and most words of a corpus are
among the first few hundred thousand seen. Each Python worker keeps its words between
tasks. Texts whose white space could split differently are encoded whole.
"""

from __future__ import annotations

import ctypes
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa

#: Words that one worker remembers at most, and the longest that it remembers.
WORDS, WORD_CHARS = 800_000, 40
#: Characters of text whose new words are encoded together.
CHUNK_CHARS = 1 << 20
#: Characters that Python takes for white space and tokenizers do not, and the mark that texts are split at here.
SEPARATORS = "\x1c\x1d\x1e\x1f\x00"


class WordIds(dict):
    """Ids of a word as packed 32-bit integers, encoded at first sight."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__({"": b""})
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encode(word)).tobytes()
        if len(self) < WORDS and len(word) <= WORD_CHARS:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts exactly as the tokenizers library does with the file at ``path``, adding no special tokens.

    Special tokens that a text spells out, such as ``<|endoftext|>``, get their own ids.
    """

    def __init__(self, path: str, remembered: int = WORDS):
        # Each core runs a task of its own. Threads in every task would wait for each other and hold memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.remembered = remembered
        tokenizer = Tokenizer.from_file(path)
        self.encode = lambda texts: [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self.words = {"": b""}
        # Vocabularies that drop white space give the same ids with and without it.
        spaced, plain = self.encode([" a\n b ", "a b"])
        self.drops_space = spaced == plain
        self.doubled = re.compile(r"\s\s")

    def _split(self, text: str | None) -> list[str]:
        """Parts whose ids are the text's ids when joined."""
        if not text:
            return []
        if any(map(text.__contains__, SEPARATORS)) or (not self.drops_space and self.doubled.search(text)):
            return [text]
        return text.split() if self.drops_space else text.replace(" ", "\x00 ").replace("\n", "\x00\n\x00").split("\x00")

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; none for NULL. New words are encoded together."""
        held, size = [], 0
        for text in texts:
            held.append(self._split(text))
            size += len(text or "")
            if size >= CHUNK_CHARS:
                yield from self._join(held)
                held, size = [], 0
        yield from self._join(held)

    def _join(self, parts: list[list[str]]) -> Iterator[bytes]:
        words = self.words
        new = list(set().union(*parts).difference(words))
        words.update(zip(new, self.encode(new), strict=True))
        for part in parts:
            yield b"".join(map(words.__getitem__, part))
        room = max(self.remembered - len(words) + len(new), 0)
        for word in [w for w in new if len(w) > WORD_CHARS] + new[room:]:
            words.pop(word, None)


@lru_cache(maxsize=4)
def text_encoder(path: str, remembered: int = WORDS) -> TextEncoder:
    """The worker's encoder for a vocabulary file, which remembers the ids of so many words (about 200 bytes each)."""
    give_back_memory()
    return TextEncoder(path, remembered)


def give_back_memory() -> None:
    """Give memory that the worker has freed back to the system; what earlier steps took stays with the worker otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def release_encoders() -> None:
    """Forget the worker's encoders and give free memory back to the system.

    Spark hands Python workers from step to step, so steps that need much memory call this first.
    """
    text_encoder.cache_clear()
    give_back_memory()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
