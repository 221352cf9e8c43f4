"""Encode text as token IDs using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import re
import struct
from codecs import charmap_decode
from collections.abc import Sequence
from functools import lru_cache
from itertools import count

from tokenizers import Tokenizer, pre_tokenizers

ID_BYTES = 4
# About 100 MB per Python worker.
WORD_CACHE_SIZE = 690_000

_MAX_CACHED_WORD_LENGTH = 48
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" (?!\S)")
# A run of Latin letters followed by the end of the string or a character known not to be a letter.
_LETTERS_PATTERN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ɏ]++(?![^\x00-\x7f])")
# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE_BYTE_MAP = dict(zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], count(256)))
_BYTE_TO_UNICODE = "".join(
    chr(_UNPRINTABLE_BYTE_MAP.get(byte, byte)) for byte in range(256)
)
_ENCODED_SPACE = _BYTE_TO_UNICODE[ord(" ")]


def vocabulary_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``.

    The file must be available at the same path on every executor.
    """
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token IDs as little-endian unsigned 32-bit integers, the format passed between operators."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Caching encoder that matches ``Tokenizer.encode`` without added special tokens and is several times faster.

    A byte-level tokenizer never merges across the space before a word, so a word's token IDs are independent of
    context and can be cached. Other tokenizer types fall back to encoding the full text.
    """

    def __init__(self, path: str, cache_size: int = WORD_CACHE_SIZE) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and tokenizer.normalizer is None
        )
        self._by_word = (
            is_byte_level
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._words = _WordIdCache(tokenizer, cache_size)

    def encode(self, text: str | None) -> bytes:
        """Return the packed token IDs of the full text. Null is treated as an empty string."""
        text = text or ""
        if not self._by_word or any(token in text for token in self._added):
            return self._words.uncached(text)
        first_word, *remaining_words = (
            _SPACE_BEFORE_WORD.split(text)
            if _OTHER_SPACE.search(text)
            else text.split(" ")
        )
        return self._words.uncached(first_word) + b"".join(
            map(self._words.__getitem__, remaining_words)
        )


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> TextEncoder:
    """Return the per-worker encoder, reused so its cache stays warm across tasks."""
    return TextEncoder(path)


class _WordIdCache(dict):
    """Cache mapping each word to the packed token IDs of that word with a leading space."""

    def __init__(self, tokenizer: Tokenizer, size: int) -> None:
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._size = size
        self._ending = lru_cache(maxsize=size // 16)(self.uncached)

    def uncached(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        if len(word) > _MAX_CACHED_WORD_LENGTH:
            return self.uncached(f" {word}")
        letters_match = _LETTERS_PATTERN.match(word)
        if not letters_match:
            ids = self.uncached(f" {word}")
        elif (stem := letters_match[0]) != word:
            is_rare = stem not in self
            ids = self[stem] + self._ending(word[len(stem) :])
            if is_rare:
                return ids
        else:
            byte_level_word = (
                word
                if word.isascii()
                else charmap_decode(word.encode(), "strict", _BYTE_TO_UNICODE)[0]
            )
            ids = pack_ids(
                [
                    token.id
                    for token in self._model.tokenize(_ENCODED_SPACE + byte_level_word)
                ]
            )
        if len(self) >= self._size:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(len(self) // 4 + 1):
                self.popitem()
        self[word] = ids
        return ids
